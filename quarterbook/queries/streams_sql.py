"""Expected final results of the ``quarterbook.queries.streams`` jobs, in DuckDB SQL."""

from quarterbook.queries.common_sql import (
    ASSESSED_LEDGER,
    FILED_LEDGER,
    is_valid_id,
    summary_measures,
    total,
)
from quarterbook.queries.reports_sql import FIRST_AND_LAST_QUARTER, STATE_SUMMARY

STREAM_CONSOLIDATE = f"""
SELECT source_file, timezone('UTC', received_at) AS received_at, reg_ans AS cnpj,
       NULL::VARCHAR AS razao_social, trimestre, ano, valor_despesas, suspeito
FROM ({ASSESSED_LEDGER})
"""

STREAM_EXPENSE_SUMMARY = f"""
SELECT operator_id, count(*) AS quarters, {summary_measures("amount")}
FROM (SELECT operator_id, ano, trimestre, {total("valor_despesas")} AS amount
      FROM ({FILED_LEDGER}) GROUP BY ALL)
GROUP BY operator_id
"""

STREAM_ARRIVAL_MONITOR = f"""
SELECT timezone('UTC', received_at)::DATE AS arrival_day, ano, trimestre, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count, count(*) FILTER (WHERE suspeito) AS suspect_rows,
       count(*) FILTER (WHERE NOT {is_valid_id("reg_ans")}) AS invalid_id_rows
FROM ({ASSESSED_LEDGER}) GROUP BY ALL
"""

STREAM_LATEST_FILINGS = f"""
SELECT operator_id, ano, trimestre, timezone('UTC', max(l.received_at)) AS received_at,
       count(*) FILTER (WHERE latest) AS row_count,
       {total("valor_despesas", "latest")} AS total_despesas,
       count(*) FILTER (WHERE NOT latest) AS replaced_rows
FROM (SELECT *, received_at = max(received_at) OVER (PARTITION BY operator_id, ano, trimestre)
             AS latest
      FROM ({FILED_LEDGER})) l
GROUP BY operator_id, ano, trimestre
"""

STREAM_GROWTH_TRACKER = FIRST_AND_LAST_QUARTER

STREAM_STATE_TOTALS = STATE_SUMMARY
