"""DuckDB reference SQL for the ``quarterbook.queries.history`` queries with engine-independent results."""

from quarterbook.queries.common_sql import (
    ALL_QUARTER_TOTALS,
    IN_RANGE_EXPENSES,
    IN_RANGE_QUARTER_TOTALS,
    OPERATOR_LABELS,
    cents,
    total,
)


def _twice_median(column: str) -> str:
    sorted_values = f"list({column} ORDER BY {column})"
    return f"{sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]"


def _growth_pct(baseline: str) -> str:
    return f"if({baseline} > 0, (t.total_despesas - {baseline})::DOUBLE * 100 / {baseline}::DOUBLE, NULL)"


QUARTERLY_CHANGES = f"""
WITH totals AS (
    SELECT *, if(trimestre BETWEEN 1 AND 4, 4 * ano::INTEGER + trimestre, NULL) AS place
    FROM ({IN_RANGE_QUARTER_TOTALS}))
SELECT t.cnpj, t.ano, t.trimestre, t.total_despesas, p.total_despesas AS previous_total,
       y.total_despesas AS year_ago_total, {_growth_pct("previous_total")} AS quarter_growth_pct,
       {_growth_pct("year_ago_total")} AS year_growth_pct,
       (SELECT sum(total_despesas) FROM totals s
        WHERE s.cnpj = t.cnpj AND s.ano = t.ano AND s.trimestre <= t.trimestre) AS year_to_date
FROM totals t
LEFT JOIN totals p ON p.cnpj = t.cnpj AND p.place = t.place - 1
LEFT JOIN totals y ON y.cnpj = t.cnpj AND y.place = t.place - 4
"""

EXPENSE_TRENDS = f"""
WITH totals AS (SELECT *, 4 * ano::INTEGER + trimestre AS place FROM ({IN_RANGE_QUARTER_TOTALS})),
points AS (
    SELECT cnpj, total_despesas::DOUBLE AS y, place - min(place) OVER (PARTITION BY cnpj) AS x
    FROM totals)
SELECT cnpj, count(*) AS quarters, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY cnpj HAVING quarters >= 3
"""

UNUSUAL_QUARTERS = f"""
WITH totals AS (SELECT *, {cents("total_despesas")} AS cents FROM ({ALL_QUARTER_TOTALS})),
medians AS (
    SELECT cnpj, {_twice_median("cents")} AS median2
    FROM totals GROUP BY cnpj HAVING count(*) >= 4),
distances AS (
    SELECT *, abs(2 * cents - median2) AS distance2 FROM totals JOIN medians USING (cnpj)),
deviations AS (SELECT cnpj, {_twice_median("distance2")} AS deviation4 FROM distances GROUP BY cnpj)
SELECT cnpj, ano, trimestre, total_despesas, median2 / 200 AS median_total,
       deviation4 / 400 AS median_deviation
FROM distances JOIN deviations USING (cnpj) WHERE 2 * distance2 > 5 * deviation4
"""

FILING_GAPS = """
WITH reported AS (
    SELECT DISTINCT cnpj, 4 * ano::INTEGER + trimestre - 1 AS place FROM expense_history),
expected AS (
    SELECT cnpj, unnest(generate_series(min(place), (SELECT max(place) FROM reported))) AS place
    FROM reported GROUP BY cnpj),
missed AS (
    SELECT cnpj, place::INTEGER AS place,
           place - row_number() OVER (PARTITION BY cnpj ORDER BY place) AS run
    FROM expected ANTI JOIN reported USING (cnpj, place))
SELECT cnpj, min(place) // 4 AS from_ano, min(place) % 4 + 1 AS from_trimestre,
       max(place) // 4 AS to_ano, max(place) % 4 + 1 AS to_trimestre,
       count(*)::INTEGER AS missing_quarters,
       max(place) < (SELECT max(place) FROM reported) AS resumed
FROM missed GROUP BY cnpj, run
"""

STATE_CATEGORY_ROLLUP = f"""
SELECT grouping(uf) = 0 AS by_uf, grouping(modalidade) = 0 AS by_modalidade,
       grouping(ano) = 0 AS by_ano, uf, modalidade, ano, sum(valor_despesas) AS total_despesas,
       {total("valor_despesas", "suspeito")} AS suspect_total, count(*) AS row_count,
       count(DISTINCT e.cnpj) AS qtd_operadoras
FROM ({IN_RANGE_EXPENSES}) e LEFT JOIN operator_master m ON m.registro_operadora = trim(e.cnpj, ' ')
GROUP BY CUBE (uf, modalidade, ano) HAVING row_count > 0
"""

TOP_OPERATORS_PER_STATE = f"""
SELECT uf, ano, trimestre,
       (row_number() OVER (market ORDER BY total_despesas DESC, cnpj))::INTEGER AS rank_no,
       cnpj, razao_social, total_despesas, sum(total_despesas) OVER market AS state_total,
       CASE WHEN state_total > 0 THEN total_despesas::DOUBLE / state_total::DOUBLE END AS share
FROM ({IN_RANGE_QUARTER_TOTALS}) JOIN ({OPERATOR_LABELS}) USING (cnpj)
WINDOW market AS (PARTITION BY uf, ano, trimestre)
QUALIFY rank_no <= 5
"""

OPERATOR_PROFILES = f"""
WITH known AS (
    SELECT registro_operadora AS operator_id FROM operator_master
    UNION SELECT trim(cnpj, ' ') FROM expense_history),
quarters AS (
    SELECT trim(cnpj, ' ') AS operator_id, ano, trimestre, sum(valor_despesas) AS total,
           count(*) AS row_count, count(*) FILTER (WHERE suspeito) AS suspect_rows
    FROM ({IN_RANGE_EXPENSES}) GROUP BY ALL),
histories AS (
    SELECT operator_id, sum(total) AS overall,
           list(struct_pack(ano, trimestre, total, row_count, suspect_rows) ORDER BY ano, trimestre)
               AS entries
    FROM quarters GROUP BY operator_id)
SELECT operator_id, m.id IS NOT NULL AS in_master, cnpj AS tax_id, razao_social, modalidade, uf,
       coalesce(overall, 0) AS total_despesas, coalesce(entries, []) AS history
FROM known LEFT JOIN histories USING (operator_id)
LEFT JOIN operator_master m ON m.registro_operadora = operator_id
"""
