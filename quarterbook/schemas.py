"""Schemas of the input tables and of the files exchanged between pipeline stages.

Columns use the regulator's Portuguese names. In expense rows ``cnpj`` holds the six-digit
regulator ID; only in the registry does it hold the tax ID.
"""

from collections.abc import Iterable

PERIOD_COLUMNS = ("ano", "trimestre")
FILING_KEY = ("operator_id", "ano", "trimestre")

LEDGER_COLUMNS = (
    "data",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
)

EXPENSE_COLUMNS = (
    "cnpj",
    "razao_social",
    "trimestre",
    "ano",
    "valor_despesas",
    "suspeito",
)

SUMMARY_MEASURES = (
    "total_despesas",
    "media_despesas_trimestre",
    "desvio_padrao_despesas",
)
SUMMARY_COLUMNS = ("razao_social", "uf", *SUMMARY_MEASURES)

# Columns of a registry release, in file order.
REGISTRY_COLUMNS = (
    "registro_operadora",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "uf",
    "cep",
    "ddd",
    "telefone",
    "fax",
    "endereco_eletronico",
    "representante",
    "cargo_representante",
    "regiao_comercializacao",
    "data_registro_ans",
)

# Maps column names to their CSV header names.
FILE_HEADERS = {
    "registro_ans": "Registro_ANS",
    "cnpj": "CNPJ",
    "cnpj_real": "CNPJ_Real",
    "razao_social": "RazaoSocial",
    "modalidade": "Modalidade",
    "uf": "UF",
    "ano": "Ano",
    "trimestre": "Trimestre",
    "valor_despesas": "ValorDespesas",
    "suspeito": "Suspeito",
    "registro_ans_valido": "Registro_ANS_Valido",
    "valor_valido": "Valor_Valido",
    "razao_social_valida": "RazaoSocial_Valida",
    "validacao_ok": "Validacao_OK",
    "total_despesas": "Total_Despesas",
    "media_despesas_trimestre": "Media_Despesas_Trimestre",
    "desvio_padrao_despesas": "Desvio_Padrao_Despesas",
}


def string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares all ``columns`` as strings."""
    return ", ".join(f"{column} string" for column in columns)


INPUT_TABLES = {
    "listing_pages": "url string, html string",
    "file_manifest": "file_path string, folder_year int",
    "filing_archives": "url string, fetched_at timestamp, content binary",
    "filing_files": "file_path string, content binary",
    "filing_workbooks": "file_path string, content binary",
    "registry_files": "file_path string, content binary",
    "ledger_rows": f"source_file string, received_at timestamp, {string_schema(LEDGER_COLUMNS)}",
    "operator_registry": string_schema(REGISTRY_COLUMNS),
    "staged_expenses": string_schema(EXPENSE_COLUMNS),
    "staged_summaries": string_schema(SUMMARY_COLUMNS),
    "expense_history": (
        "id bigint, cnpj string, razao_social string, trimestre smallint, ano smallint, "
        "valor_despesas decimal(20,2), suspeito boolean"
    ),
    "operator_master": (
        "id bigint, registro_operadora string, cnpj string, razao_social string, "
        "nome_fantasia string, modalidade string, uf string, data_registro_ans date"
    ),
}
