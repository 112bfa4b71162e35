"""DuckDB SQL equivalents of the queries in ``quarterbook.queries.warehouse``."""

from quarterbook.queries.common_sql import (
    date,
    normalize_number,
    in_range,
    normalize_brazilian_number,
    parse_plain_amount,
    rounded_divide,
    summary_measures,
    total,
)
from quarterbook.queries.ingest_sql import CONSOLIDATE
from quarterbook.schemas import SUMMARY_MEASURES


def _text(column: str) -> str:
    return f"trim(nullif(s.{column}, ''), ' ')"


def _smallint_sql(column: str) -> str:
    is_digits = f"regexp_full_match({_text(column)}, '[0-9]+')"
    return f"CASE WHEN {is_digits} THEN TRY_CAST({_text(column)} AS SMALLINT) END"


def _audit_sql(table: str, cleaned_sql: str, checks: dict[str, str]) -> str:
    return " UNION ALL ".join(f"""SELECT '{table}' AS tabela, '{name}' AS check_name,
                   count(*) FILTER (WHERE {violation}) AS violations, count(*) AS checked_rows
            FROM ({cleaned_sql})""" for name, violation in checks.items())


def _passes_checks_sql(checks: dict[str, str]) -> str:
    return " AND ".join(f"({violation}) IS NOT TRUE" for violation in checks.values())


_SUSPECT_FLAG = "coalesce(lower(s.suspeito) IN ('true', '1', 'sim'), false)"

_CLEAN_EXPENSES = f"""
SELECT {_text("cnpj")} AS cnpj, {_text("razao_social")} AS razao_social,
       {_smallint_sql("trimestre")} AS trimestre, {_smallint_sql("ano")} AS ano,
       {parse_plain_amount(normalize_number("s.valor_despesas"), "0")} AS valor_despesas,
       {_SUSPECT_FLAG} AS suspeito
FROM staged_expenses s WHERE s.cnpj <> ''
"""
_EXPENSE_CHECKS = {
    "cnpj_length": "length(cnpj) > 20",
    "razao_social_length": "length(razao_social) > 255",
    "trimestre_range": "trimestre IS NULL OR trimestre NOT BETWEEN 1 AND 4",
    "ano_range": "ano IS NULL",
    "valor_despesas_overflow": "valor_despesas IS NULL",
}

_MEASURE_EXPRESSIONS = {
    name: parse_plain_amount(normalize_number(_text(name)), "NULL")
    for name in SUMMARY_MEASURES
}
_CLEAN_SUMMARIES = f"""
SELECT {_text("razao_social")} AS razao_social, upper({_text("uf")}) AS uf,
       {", ".join(f"{expr} AS {name}" for name, expr in _MEASURE_EXPRESSIONS.items())},
       {" OR ".join(f"(s.{name} <> '' AND {expr} IS NULL)" for name, expr in _MEASURE_EXPRESSIONS.items())}
           AS malformed
FROM staged_summaries s
"""
_SUMMARY_CHECKS = {
    "razao_social_length": "length(razao_social) > 255",
    "uf_length": "length(uf) > 2",
    "measure_format": "malformed",
}

_CLEAN_REGISTRY = f"""
SELECT {_text("registro_operadora")} AS registro_operadora, {_text("cnpj")} AS cnpj,
       {_text("razao_social")} AS razao_social,
       nullif({_text("nome_fantasia")}, '') AS nome_fantasia,
       nullif({_text("modalidade")}, '') AS modalidade, upper({_text("uf")}) AS uf,
       {date("s.data_registro_ans")} AS data_registro_ans
FROM operator_registry s
"""
_KEYED_REGISTRY = f"""
SELECT *, count(*) OVER (PARTITION BY registro_operadora) AS listings
FROM ({_CLEAN_REGISTRY}) WHERE registro_operadora IS NOT NULL
"""
_REGISTRY_CHECKS = {
    "registro_operadora_length": "length(registro_operadora) > 20",
    "cnpj_length": "length(cnpj) > 20",
    "razao_social_length": "length(razao_social) > 255",
    "nome_fantasia_length": "length(nome_fantasia) > 255",
    "modalidade_length": "length(modalidade) > 100",
    "uf_length": "length(uf) > 2",
}
_UNIQUE_KEY_CHECK = {"registro_operadora_unique": "listings > 1"}

LOAD_EXPENSES = (
    f"SELECT * FROM ({_CLEAN_EXPENSES}) WHERE {_passes_checks_sql(_EXPENSE_CHECKS)}"
)

LOAD_FACT = LOAD_EXPENSES

LOAD_SUMMARY = f"""
SELECT * EXCLUDE (malformed) FROM ({_CLEAN_SUMMARIES}) WHERE {_passes_checks_sql(_SUMMARY_CHECKS)}
"""

LOAD_REGISTRY = f"""
SELECT * FROM (
    SELECT DISTINCT * EXCLUDE (listings) FROM ({_KEYED_REGISTRY}) WHERE {_passes_checks_sql(_REGISTRY_CHECKS)})
QUALIFY count(*) OVER (PARTITION BY registro_operadora) = 1
"""

CONSTRAINT_AUDIT = f"""
SELECT *, max(violations) OVER (PARTITION BY tabela) = 0 AS loadable
FROM ({_audit_sql("despesas_consolidadas", _CLEAN_EXPENSES, _EXPENSE_CHECKS)}
      UNION ALL {_audit_sql("despesas_agregadas", _CLEAN_SUMMARIES, _SUMMARY_CHECKS)}
      UNION ALL {_audit_sql("operadoras", _KEYED_REGISTRY, _REGISTRY_CHECKS | _UNIQUE_KEY_CHECK)})
"""

TABLE_ROW_COUNTS = f"""
SELECT 'despesas_consolidadas' AS tabela, count(*) AS total_linhas FROM ({LOAD_EXPENSES})
UNION ALL SELECT 'despesas_agregadas', count(*) FROM ({LOAD_SUMMARY})
UNION ALL SELECT 'operadoras', count(*) FROM ({LOAD_REGISTRY})
"""

REBUILD_WAREHOUSE = TABLE_ROW_COUNTS

LEDGER_TO_REPORTS = f"""
SELECT (row_number() OVER (ORDER BY sum(valor_despesas) DESC, uf))::INTEGER AS rank_no, uf,
       sum(valor_despesas) AS total_despesas, count(DISTINCT e.cnpj) AS qtd_operadoras,
       {rounded_divide("sum(valor_despesas)", "count(DISTINCT e.cnpj)")} AS media_por_operadora_na_uf
FROM (SELECT trim(c.cnpj, ' ') AS cnpj, coalesce(c.valor_despesas, 0) AS valor_despesas
      FROM ({CONSOLIDATE}) c WHERE c.cnpj <> '' AND ano IS NOT NULL AND trimestre BETWEEN 1 AND 4) e
JOIN ({LOAD_REGISTRY}) o ON o.registro_operadora = e.cnpj
WHERE {in_range("valor_despesas")} AND uf IS NOT NULL
GROUP BY uf QUALIFY rank_no <= 5
"""

APPEND_NEW_QUARTERS = f"""
WITH stored AS (
    SELECT ano, trimestre, count(*) AS n, sum(valor_despesas) AS amount
    FROM expense_history GROUP BY ALL),
delivered AS (
    SELECT ano, trimestre, count(*) AS n, sum(valor_despesas) AS amount
    FROM ({LOAD_EXPENSES}) GROUP BY ALL)
SELECT ano, trimestre, s.n IS NULL AS appended, coalesce(s.n, d.n) AS row_count,
       coalesce(s.n, d.n) AS distinct_ids, coalesce(s.amount, d.amount) AS total_despesas,
       if(s.n IS NULL, 0, coalesce(d.n, 0)) AS skipped_rows
FROM stored s FULL JOIN delivered d USING (ano, trimestre)
"""

_REGISTRY_VALUE_COLUMNS = (
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "uf",
    "data_registro_ans",
)

UPSERT_REGISTRY = f"""
SELECT registro_operadora, m.id AS kept_id,
       {", ".join(f"if(r.registro_operadora IS NULL, m.{c}, r.{c}) AS {c}" for c in _REGISTRY_VALUE_COLUMNS)},
       CASE WHEN m.id IS NULL THEN 'inserted'
            WHEN r.registro_operadora IS NULL THEN 'absent'
            WHEN {" OR ".join(f"m.{c} IS DISTINCT FROM r.{c}" for c in _REGISTRY_VALUE_COLUMNS)} THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM operator_master m FULL JOIN ({LOAD_REGISTRY}) r USING (registro_operadora)
"""

REPLACE_SUMMARY = f"""
SELECT row_number() OVER (ORDER BY sum(amount) DESC, razao_social, uf) AS rank_no,
       razao_social, uf, {summary_measures("amount")}
FROM (SELECT coalesce(m.razao_social, e.razao_social) AS razao_social, uf, ano, trimestre,
             sum(valor_despesas) AS amount
      FROM expense_history e LEFT JOIN operator_master m ON m.registro_operadora = trim(e.cnpj, ' ')
      GROUP BY ALL)
GROUP BY razao_social, uf
"""

REFRESH_WAREHOUSE = f"""
WITH expenses AS (
    SELECT cnpj, razao_social, ano, trimestre, valor_despesas, false AS added FROM expense_history
    UNION ALL
    SELECT cnpj, razao_social, ano, trimestre, valor_despesas, true
    FROM ({LOAD_EXPENSES}) ANTI JOIN expense_history USING (ano, trimestre))
SELECT row_number() OVER (ORDER BY sum(amount) DESC, razao_social, uf) AS rank_no,
       razao_social, uf, {summary_measures("amount")}, {total("amount", "added")} AS added_total
FROM (SELECT coalesce(m.razao_social, e.razao_social) AS razao_social, uf, ano, trimestre, added,
             sum(valor_despesas) AS amount
      FROM expenses e LEFT JOIN ({UPSERT_REGISTRY}) m ON m.registro_operadora = trim(e.cnpj, ' ')
      GROUP BY ALL)
GROUP BY razao_social, uf
"""

TABLE_LOAD = "SELECT * FROM expense_history"

REQUIRED_KEY_FILTER = (
    "SELECT nullif(COLUMNS(*), '') FROM staged_expenses WHERE cnpj <> ''"
)

CLEAN_BOOLEAN = f"""
SELECT {_text("cnpj")} AS cnpj, nullif(s.suspeito, '') AS delivered, {_SUSPECT_FLAG} AS suspeito
FROM staged_expenses s
"""

CLEAN_DATE = f"""
SELECT {_text("registro_operadora")} AS registro_operadora,
       nullif(s.data_registro_ans, '') AS delivered,
       {date("s.data_registro_ans")} AS data_registro_ans
FROM operator_registry s
"""

CLEAN_TEXT = f"SELECT * EXCLUDE (data_registro_ans) FROM ({_CLEAN_REGISTRY})"

_LOCALE_DECIMAL_PATTERN = r"-?([0-9]+|[1-9][0-9]?[0-9]?(\.[0-9][0-9][0-9])+)(,[0-9]+)?"
_LOCALE_MEASURES = ", ".join(
    f"""CASE WHEN regexp_full_match({_text(name)}, '{_LOCALE_DECIMAL_PATTERN}')
        THEN {parse_plain_amount(normalize_brazilian_number(_text(name)), "NULL")} END AS {name}"""
    for name in SUMMARY_MEASURES
)
_RAW_MEASURES = ", ".join(f"s.{name} AS {name}_delivered" for name in SUMMARY_MEASURES)

CLEAN_LOCALE_DECIMAL = f"""
SELECT razao_social, uf, {_LOCALE_MEASURES}, {_RAW_MEASURES} FROM staged_summaries s
"""
