"""DuckDB SQL equivalents of the ``quarterbook.queries.reports`` queries."""

from quarterbook.queries.common_sql import (
    ALL_QUARTER_TOTALS,
    IN_RANGE_EXPENSES,
    IN_RANGE_QUARTER_TOTALS,
    OPERATOR_LABELS,
    cents,
    in_range,
    rounded_divide,
    strip,
    total,
)


def _top_growth(source_sql: str, amount_col: str) -> str:
    growth_expr = rounded_divide(
        "100 * (ultima_despesa - primeira_despesa)", "primeira_despesa"
    )
    return f"""
    WITH ends AS (
        SELECT cnpj,
               first({amount_col} ORDER BY ano, trimestre, {amount_col}) AS primeira_despesa,
               last({amount_col} ORDER BY ano, trimestre, {amount_col}) AS ultima_despesa
        FROM ({source_sql}) GROUP BY cnpj),
    grown AS (
        SELECT cnpj, razao_social, COLUMNS('_despesa$')::DECIMAL(20,2),
               {growth_expr}::DECIMAL(20,2) AS crescimento_percentual
        FROM ends JOIN ({OPERATOR_LABELS}) USING (cnpj)
        WHERE primeira_despesa > 0 AND {in_range("primeira_despesa")}
              AND {in_range("ultima_despesa")})
    SELECT (row_number() OVER (ORDER BY crescimento_percentual DESC, cnpj))::INTEGER AS rank_no, *
    FROM grown QUALIFY rank_no <= 5
    """


def _flag_above_mean(source_sql: str, amount_col: str) -> str:
    above_mean_expr = (
        f"{cents(amount_col)} * count(*) OVER () > sum({cents(amount_col)}) OVER ()"
    )
    return f"SELECT *, {above_mean_expr} AS above FROM ({source_sql})"


def _count_above_mean(source_sql: str, amount_col: str) -> str:
    return f"""
    SELECT cnpj, count(*) FILTER (WHERE above) AS trimestres_acima_media,
           count(*) AS total_trimestres
    FROM ({_flag_above_mean(source_sql, amount_col)}) GROUP BY cnpj HAVING trimestres_acima_media >= 2
    """


def _rank_by_count(counts_sql: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY trimestres_acima_media DESC, razao_social, cnpj))::INTEGER
               AS rank_no,
           cnpj, razao_social, trimestres_acima_media, total_trimestres
    FROM ({counts_sql}) JOIN ({OPERATOR_LABELS}) USING (cnpj) QUALIFY rank_no <= 20
    """


def _endpoint_row(direction: str) -> str:
    return f"""
    SELECT cnpj, ano, trimestre, valor_despesas, id, suspeito FROM expense_history
    QUALIFY row_number() OVER (
        PARTITION BY cnpj ORDER BY (ano, trimestre, valor_despesas, id) {direction}) = 1
    """


TOP_GROWTH = _top_growth("SELECT * FROM expense_history", "valor_despesas")

TOP_GROWTH_BY_QUARTER = _top_growth(ALL_QUARTER_TOTALS, "total_despesas")

STATE_ENTITY_TOTALS = f"""
SELECT cnpj, sum(valor_despesas) AS total_despesas, l.razao_social, uf
FROM ({IN_RANGE_EXPENSES}) JOIN ({OPERATOR_LABELS}) l USING (cnpj) GROUP BY ALL
"""

STATE_SUMMARY = f"""
SELECT uf, sum(t.total_despesas) AS total_despesas, count(*) AS qtd_operadoras,
       {rounded_divide("sum(t.total_despesas)", "count(*)")} AS media_por_operadora_na_uf
FROM ({STATE_ENTITY_TOTALS}) t GROUP BY uf
"""

STATE_DISTRIBUTION = f"""
SELECT (row_number() OVER (ORDER BY total_despesas DESC, uf))::INTEGER AS rank_no, *
FROM ({STATE_SUMMARY}) WHERE uf <> 'SEM_UF' QUALIFY rank_no <= 5
"""

CONDITIONAL_COUNTS = _count_above_mean(IN_RANGE_EXPENSES, "valor_despesas")

ABOVE_AVERAGE = _rank_by_count(CONDITIONAL_COUNTS)

ABOVE_AVERAGE_BY_QUARTER = _rank_by_count(
    _count_above_mean(IN_RANGE_QUARTER_TOTALS, "total_despesas")
)

MARK_ABOVE_MEAN = f"""
SELECT id, valor_despesas, above AS acima_media FROM ({_flag_above_mean(IN_RANGE_EXPENSES, "valor_despesas")})
"""

LABEL_EXPENSES = f"""
SELECT id, cnpj, l.razao_social, uf, valor_despesas, above::INTEGER AS acima_media
FROM ({_flag_above_mean(IN_RANGE_EXPENSES, "valor_despesas")}) JOIN ({OPERATOR_LABELS}) l USING (cnpj)
"""

FIRST_ROW_PER_KEY = _endpoint_row("ASC")

LAST_ROW_PER_KEY = _endpoint_row("DESC")

OPERATOR_ENDPOINTS = f"""
SELECT cnpj, f.id AS first_id, f.ano AS first_ano, f.trimestre AS first_trimestre,
       f.valor_despesas AS first_amount, l.id AS last_id, l.ano AS last_ano,
       l.trimestre AS last_trimestre, l.valor_despesas AS last_amount,
       (last_amount - first_amount)::DOUBLE * 100 / nullif(first_amount, 0)::DOUBLE AS growth_pct
FROM ({FIRST_ROW_PER_KEY}) f JOIN ({LAST_ROW_PER_KEY}) l USING (cnpj)
"""

ENDPOINT_GROWTH = (
    f"SELECT cnpj, first_amount, last_amount, growth_pct FROM ({OPERATOR_ENDPOINTS})"
)

FIRST_AND_LAST_QUARTER = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ano, trimestre) AS place,
           count(*) OVER (PARTITION BY cnpj) AS quarters
    FROM ({ALL_QUARTER_TOTALS}))
SELECT cnpj, f.ano AS first_ano, f.trimestre AS first_trimestre, f.total_despesas AS first_total,
       l.ano AS last_ano, l.trimestre AS last_trimestre, l.total_despesas AS last_total,
       CASE WHEN first_total > 0 AND {in_range("first_total")} AND {in_range("last_total")}
            THEN (last_total - first_total)::DOUBLE * 100 / first_total::DOUBLE END AS growth_pct
FROM placed f JOIN placed l USING (cnpj) WHERE f.place = 1 AND l.place = l.quarters
"""

ENRICH_PREFER_REGISTRY = f"""
SELECT e.id, registro_operadora AS registro_ans, coalesce(m.cnpj, e.cnpj) AS cnpj,
       coalesce(m.razao_social, e.razao_social) AS razao_social, modalidade, uf, ano, trimestre,
       valor_despesas, suspeito
FROM expense_history e LEFT JOIN operator_master m ON m.registro_operadora = {strip("e.cnpj")}
"""

OUTLIER_FILTER = IN_RANGE_EXPENSES

LABEL_LOOKUP_JOIN = OPERATOR_LABELS

GLOBAL_MEAN = f"""
SELECT count(*) AS row_count, {total("valor_despesas")} AS total_despesas,
       {rounded_divide("sum(valor_despesas)", "nullif(count(*), 0)")} AS media
FROM ({IN_RANGE_EXPENSES})
"""
