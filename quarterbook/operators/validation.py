"""Validation flags for expense rows. Rows are flagged, never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.money import is_positive_number
from quarterbook.functions.text import ColumnOrName, is_operator_id, is_true, strip

VALIDATION_FLAGS = (
    "registro_ans_valido",
    "valor_valido",
    "razao_social_valida",
    "validacao_ok",
)


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character. The result is never null."""
    return is_true(strip(text) != "")


def add_validation_flags(expenses: DataFrame) -> DataFrame:
    """Add the ``VALIDATION_FLAGS`` columns.

    ``validacao_ok`` requires a well-formed ID and a positive amount. The name flag is only
    advisory, since ledgers contain no names and enrichment fills them in later.
    """
    checks = {
        "registro_ans_valido": is_operator_id(strip("cnpj")),
        "valor_valido": is_positive_number("valor_despesas"),
        "razao_social_valida": is_not_blank("razao_social"),
    }
    is_valid = F.col("registro_ans_valido") & F.col("valor_valido")
    return expenses.withColumns(checks).withColumn("validacao_ok", is_valid)
