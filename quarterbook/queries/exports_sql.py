"""DuckDB reference SQL for the expected round-trip results of ``quarterbook.queries.exports``."""

from quarterbook.queries.common_sql import ASSESSED_LEDGER

EXPORT_ROUND_TRIP = """
SELECT * REPLACE (nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social),
       valor_despesas::VARCHAR AS valor_text
FROM expense_history
"""

CSV_SINK = """
SELECT id, nullif(COLUMNS(* EXCLUDE (id, data_registro_ans)), ''), data_registro_ans
FROM operator_master
"""

COMPRESSED_SINK = "SELECT nullif(COLUMNS(*), '') FROM staged_summaries"

PERIOD_PARTITIONED_SINK = f"""
SELECT nullif(COLUMNS('^(source_file|data|reg_ans|cd_conta_contabil|descricao|vl_saldo_.*)$'), ''),
       if(l.trimestre IS NULL, NULL, l.ano) AS ano,
       if(l.ano IS NULL, NULL, l.trimestre) AS trimestre
FROM ({ASSESSED_LEDGER}) l
"""
