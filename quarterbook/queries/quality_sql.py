"""DuckDB SQL equivalents of the ``quarterbook.queries.quality`` queries."""

from quarterbook.queries.common_sql import (
    ASSESSED_LEDGER,
    FILED_LEDGER,
    IN_RANGE_EXPENSES,
    dot_amount,
    in_range,
    is_valid_id,
    key,
    total,
)
from quarterbook.queries.transform_sql import ENRICH, VALIDATION_FLAGS
from quarterbook.queries.warehouse_sql import LOAD_EXPENSES, LOAD_REGISTRY

_REGISTRY_KEY_COUNTS = f"""
SELECT {key("registro_operadora")} AS operator_id, count(*) AS row_count
FROM operator_registry WHERE operator_id IS NOT NULL GROUP BY ALL
"""

FILING_QUALITY = f"""
SELECT source_file, ano, trimestre, count(*) AS row_count,
       count(*) FILTER (WHERE suspeito) AS suspect_rows,
       count(*) FILTER (WHERE bad_date) AS bad_date_rows,
       count(*) FILTER (WHERE valor_despesas = 0) AS zero_rows,
       count(*) FILTER (WHERE valor_despesas < 0) AS negative_rows,
       count(*) FILTER (WHERE valor_despesas IS NULL) AS null_amount_rows,
       count(*) FILTER (WHERE NOT {in_range("valor_despesas")}) AS outlier_rows,
       count(*) FILTER (WHERE NOT {is_valid_id("reg_ans")}) AS invalid_id_rows,
       count(*) FILTER (WHERE {is_valid_id("reg_ans")} AND r.operator_id IS NULL) AS unregistered_rows
FROM ({ASSESSED_LEDGER}) LEFT JOIN ({_REGISTRY_KEY_COUNTS}) r USING (operator_id) GROUP BY ALL
"""

REPEATED_LEDGER_ROWS = f"""
SELECT reg_ans, ano, trimestre, row_count, row_count - whole AS exact_repeats,
       whole - pairs AS same_account_repeats, pairs - amounts AS same_amount_levels
FROM (SELECT reg_ans, ano, trimestre, count(*) AS row_count,
             count(DISTINCT (source_file, received_at, data, cd_conta_contabil, descricao,
                             vl_saldo_inicial, vl_saldo_final)) AS whole,
             count(DISTINCT (cd_conta_contabil, valor_despesas)) AS pairs,
             count(DISTINCT row(valor_despesas)) AS amounts
      FROM ({ASSESSED_LEDGER}) GROUP BY ALL)
"""

RESTATED_FILINGS = f"""
SELECT operator_id, ano, trimestre, count(*) AS deliveries, (max(day) - min(day))::INTEGER AS days,
       first(amount ORDER BY received_at) AS first_total,
       last(amount ORDER BY received_at) AS latest_total, latest_total - first_total AS restated
FROM (SELECT operator_id, ano, trimestre, received_at, timezone('UTC', received_at)::DATE AS day,
             {total("valor_despesas")} AS amount
      FROM ({FILED_LEDGER}) GROUP BY ALL)
GROUP BY operator_id, ano, trimestre HAVING deliveries > 1
"""

UNMATCHED_OPERATORS = f"""
WITH spending AS (
    SELECT {key("cnpj")} AS operator_id, count(*) AS row_count,
           {total(dot_amount("valor_despesas"))} AS total_despesas
    FROM staged_expenses GROUP BY ALL),
registered AS ({_REGISTRY_KEY_COUNTS})
SELECT operator_id, 'expenses_only' AS side, {is_valid_id("operator_id")} AS well_formed, row_count,
       total_despesas
FROM spending ANTI JOIN registered USING (operator_id)
UNION ALL
SELECT operator_id, 'registry_only', {is_valid_id("operator_id")}, row_count, 0
FROM registered ANTI JOIN spending USING (operator_id)
"""

_TEXT_AGGREGATES = (
    f"count(*) AS row_count, {total(dot_amount('valor_despesas'))} AS total_despesas"
)
_TYPED_AGGREGATES = f"count(*), {total('valor_despesas')}"

RECONCILE_STAGES = f"""
WITH loaded AS ({LOAD_EXPENSES}), kept AS (FROM loaded WHERE {in_range("valor_despesas")})
SELECT 'delivered' AS stage, {_TEXT_AGGREGATES} FROM staged_expenses
UNION ALL SELECT 'valid', {_TEXT_AGGREGATES} FROM ({VALIDATION_FLAGS}) WHERE validacao_ok
UNION ALL SELECT 'enriched', {_TEXT_AGGREGATES} FROM ({ENRICH})
UNION ALL SELECT 'loaded', {_TYPED_AGGREGATES} FROM loaded
UNION ALL SELECT 'in_range', {_TYPED_AGGREGATES} FROM kept
UNION ALL SELECT 'with_state', {_TYPED_AGGREGATES} FROM kept
WHERE cnpj IN (SELECT registro_operadora FROM ({LOAD_REGISTRY}) WHERE uf IS NOT NULL)
"""

_OPERATOR_IDENTIFIERS = """
SELECT trim(registro_operadora, ' ') AS operator_id, nullif(trim(razao_social, ' '), '') AS name,
       nullif(regexp_extract(regexp_replace(cnpj, '[ ./-]', '', 'g'), '^[0-9]{14}$'), '') AS tax_id
FROM operator_registry WHERE operator_id <> ''
"""

_CONFLICT_AGGREGATES = """
count(*) AS row_count, list(DISTINCT operator_id ORDER BY operator_id) AS operator_ids,
count(DISTINCT name) AS name_count
"""

REGISTRY_CONFLICTS = f"""
WITH identities AS ({_OPERATOR_IDENTIFIERS})
SELECT 'repeated_key' AS kind, operator_id AS shared_value, {_CONFLICT_AGGREGATES}
FROM identities GROUP BY operator_id HAVING count(*) > 1
UNION ALL SELECT 'shared_tax_id', tax_id, {_CONFLICT_AGGREGATES}
FROM identities WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(DISTINCT operator_id) > 1
UNION ALL SELECT 'shared_name', name, {_CONFLICT_AGGREGATES}
FROM identities WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT operator_id) > 1
"""

OPERATOR_GROUPS = f"""
WITH RECURSIVE identities AS ({_OPERATOR_IDENTIFIERS}),
traits AS (
    SELECT operator_id, unnest(['tax ' || tax_id[:8], 'name ' || upper(name)]) AS trait
    FROM identities),
links AS (
    SELECT DISTINCT a.operator_id AS here, b.operator_id AS there
    FROM traits a JOIN traits b USING (trait)),
reach(operator_id, here) AS (
    SELECT operator_id, operator_id FROM identities
    UNION SELECT operator_id, there FROM reach JOIN links USING (here)),
members AS (SELECT operator_id, min(here) AS group_id FROM reach GROUP BY operator_id),
spending AS (
    SELECT trim(cnpj, ' ') AS operator_id, sum(valor_despesas) AS amount
    FROM ({IN_RANGE_EXPENSES}) GROUP BY ALL)
SELECT operator_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(amount) OVER (PARTITION BY group_id), 0) AS group_total
FROM members LEFT JOIN spending USING (operator_id)
"""

SIMILAR_OPERATOR_NAMES = """
WITH names AS (
    SELECT DISTINCT trim(regexp_replace(upper(strip_accents(razao_social)), '[^A-Z0-9]+', ' ', 'g'))
        AS name
    FROM operator_registry),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS gram
          FROM names))
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
"""
