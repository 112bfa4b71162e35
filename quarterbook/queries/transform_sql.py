"""DuckDB SQL equivalents of the ``quarterbook.queries.transform`` queries."""

from quarterbook.queries.common_sql import (
    dot_amount,
    is_valid_id,
    is_number,
    key,
    normalize_brazilian_number,
    parse_plain_amount,
    summary_measures,
    strip,
    total,
)

VALIDATION_FLAGS = f"""
SELECT *, registro_ans_valido AND valor_valido AS validacao_ok
FROM (
    SELECT *, {is_valid_id("cnpj")} AS registro_ans_valido,
           coalesce({is_number("valor_despesas")} AND TRY_CAST(
               split_part(lower({strip("valor_despesas")}), 'e', 1) AS DOUBLE) > 0, false)
               AS valor_valido,
           {key("razao_social")} IS NOT NULL AS razao_social_valida
    FROM staged_expenses)
"""

VALIDATE_EXPENSES = VALIDATION_FLAGS

VALIDATE_ID = f"SELECT cnpj, registro_ans_valido FROM ({VALIDATION_FLAGS})"

VALIDATE_POSITIVE = (
    f"SELECT cnpj, valor_despesas, valor_valido FROM ({VALIDATION_FLAGS})"
)

VALIDATE_NONBLANK = (
    f"SELECT cnpj, razao_social, razao_social_valida FROM ({VALIDATION_FLAGS})"
)

PARSE_AMOUNTS = f"""
SELECT cnpj, valor_despesas, {dot_amount("valor_despesas")} AS dot_amount,
       {parse_plain_amount(normalize_brazilian_number("valor_despesas"), "0")} AS local_amount,
       coalesce(dot_amount <> local_amount, true) AS differs
FROM staged_expenses
"""

COERCE_NUMERIC = f"""
SELECT * REPLACE ({dot_amount("valor_despesas")} AS valor_despesas) FROM staged_expenses
"""

DETECT_COLUMN_ROLES = """
SELECT registro_operadora AS registro, cnpj, razao_social AS razao, modalidade, uf
FROM operator_registry
"""

_EXPENSES_REGISTRY_JOIN = f"""
staged_expenses e LEFT JOIN operator_registry r ON {key("e.cnpj")} = {key("r.registro_operadora")}
"""

LEFT_ENRICH_JOIN = f"""
SELECT e.*, {key("r.registro_operadora")} AS registro_ans, nullif(r.cnpj, '') AS cnpj_real
FROM {_EXPENSES_REGISTRY_JOIN}
"""

_ENRICHED_COLUMNS = f"""
       {key("r.registro_operadora")} AS registro_ans, nullif(e.cnpj, '') AS cnpj,
       nullif(r.cnpj, '') AS cnpj_real,
       coalesce(nullif(r.razao_social, ''), nullif(e.razao_social, '')) AS razao_social,
       nullif(r.modalidade, '') AS modalidade, nullif(r.uf, '') AS uf, nullif(e.ano, '') AS ano,
       nullif(e.trimestre, '') AS trimestre, nullif(e.valor_despesas, '') AS valor_despesas,
       nullif(e.suspeito, '') AS suspeito
"""

ENRICH = f"SELECT {_ENRICHED_COLUMNS} FROM {_EXPENSES_REGISTRY_JOIN}"

ENRICH_EXPENSES = ENRICH

RESOLVE_COLUMN_COLLISIONS = f"""
SELECT * EXCLUDE (cnpj_real) REPLACE (coalesce(cnpj_real, cnpj) AS cnpj) FROM ({ENRICH})
"""

PREFER_DIMENSION_VALUE = """
SELECT e.id, e.cnpj, e.razao_social AS filed_name,
       coalesce(m.razao_social, e.razao_social) AS razao_social
FROM expense_history e LEFT JOIN operator_master m ON m.registro_operadora = trim(e.cnpj, ' ')
"""

TIDY_COLUMNS = f"""
SELECT {_ENRICHED_COLUMNS}, e.validacao_ok AS passed
FROM ({VALIDATION_FLAGS}) e
LEFT JOIN operator_registry r ON {key("e.cnpj")} = {key("r.registro_operadora")}
"""

PERIOD_TOTALS = f"""
SELECT razao_social, uf, trim(trimestre, ' ') AS trimestre,
       {total(dot_amount("valor_despesas"))} AS total_despesas
FROM ({ENRICH}) GROUP BY ALL
"""

ENTITY_PERIOD_STATS = f"""
SELECT registro_ans, count(*) AS quarters, {summary_measures("amount")}
FROM (SELECT {key("cnpj")} AS registro_ans, {total(dot_amount("valor_despesas"))} AS amount
      FROM staged_expenses GROUP BY registro_ans, trim(ano, ' '), trim(trimestre, ' '))
GROUP BY registro_ans
"""

EXPENSE_SUMMARY = f"""
SELECT razao_social, uf, {summary_measures("t.total_despesas")}
FROM ({PERIOD_TOTALS}) t GROUP BY razao_social, uf
"""

TRANSFORM_EXPENSES = EXPENSE_SUMMARY

SORT_BY_TOTAL = f"""
SELECT row_number() OVER (ORDER BY total_despesas DESC, razao_social, uf) AS rank_no, *
FROM ({EXPENSE_SUMMARY})
"""

TOP_K = f"SELECT * REPLACE (rank_no::INTEGER AS rank_no) FROM ({SORT_BY_TOTAL}) WHERE rank_no <= 20"
