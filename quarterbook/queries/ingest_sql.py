"""DuckDB SQL equivalents of the ``quarterbook.queries.ingest`` queries that read no raw files."""

from quarterbook.queries.common_sql import ASSESSED_LEDGER, CURRENT_LEDGER, total

FACT_PROJECTION = f"""
SELECT source_file, cd_conta_contabil, reg_ans AS cnpj, NULL::VARCHAR AS razao_social,
       trimestre, ano, valor_despesas, suspeito
FROM ({ASSESSED_LEDGER})
"""

CONSOLIDATE = (
    f"SELECT * EXCLUDE (source_file, cd_conta_contabil) FROM ({FACT_PROJECTION})"
)

CONSOLIDATE_LEDGER = CONSOLIDATE

RESUME_CONSOLIDATION = f"""
SELECT ano, trimestre, count(*) AS row_count, count(*) FILTER (WHERE suspeito) AS suspect_rows,
       {total("valor_despesas")} AS total_despesas
FROM ({CONSOLIDATE}) GROUP BY ALL
"""

MERGE_RESUBMISSIONS = f"""
SELECT operator_id, ano, trimestre, source_file, timezone('UTC', received_at) AS received_at,
       cd_conta_contabil, valor_despesas
FROM ({CURRENT_LEDGER})
"""

BALANCE_DELTA = f"""
SELECT source_file, vl_saldo_inicial, vl_saldo_final, opening, closing, valor_despesas
FROM ({ASSESSED_LEDGER})
"""

PERIOD_MISMATCH_FLAG = f"""
SELECT source_file, ano, trimestre, data, booked_on, bad_date FROM ({ASSESSED_LEDGER})
"""

SUSPECT_FLAG = f"""
SELECT source_file, reg_ans, cd_conta_contabil, valor_despesas, bad_date, suspeito
FROM ({ASSESSED_LEDGER})
"""
