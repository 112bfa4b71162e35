"""Transform raw ledger records into expense rows. Suspicious rows are flagged, not dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.money import AMOUNT_TYPE, parse_balance
from quarterbook.functions.periods import (
    is_outside_period,
    parse_date,
    parse_period_from_filename,
)
from quarterbook.functions.text import is_true
from quarterbook.partitioning import spread
from quarterbook.schemas import EXPENSE_COLUMNS

BALANCE_FIELDS = {"opening": "vl_saldo_inicial", "closing": "vl_saldo_final"}
# Columns that distribute ledger rows evenly across partitions.
LEDGER_REPARTITION_COLUMNS = ("reg_ans", "vl_saldo_final")


def with_period(ledger: DataFrame) -> DataFrame:
    """Add ``ano`` and ``trimestre``, parsed from ``source_file`` because row dates are unreliable."""
    return spread(ledger, *LEDGER_REPARTITION_COLUMNS).withColumns(
        parse_period_from_filename("source_file")
    )


def with_amount(ledger: DataFrame) -> DataFrame:
    """Add the ``opening`` and ``closing`` balances and their difference, ``valor_despesas``."""
    balances = {name: parse_balance(field) for name, field in BALANCE_FIELDS.items()}
    amount = (F.col("closing") - F.col("opening")).cast(AMOUNT_TYPE)
    return ledger.withColumns(balances).withColumn("valor_despesas", amount)


def with_bad_date_flag(records: DataFrame) -> DataFrame:
    """Add ``bad_date``, true when the date is missing, invalid or outside the row's period.

    Rows where ``has_dates`` is false come from a file with no date column and are never flagged.
    """
    is_bad_date = is_outside_period("booked_on")
    if "has_dates" in records.columns:
        is_bad_date &= F.col("has_dates")
    return records.withColumn("booked_on", parse_date(F.trim("data"))).withColumn(
        "bad_date", is_bad_date
    )


def with_amount_and_flags(records: DataFrame) -> DataFrame:
    """Add the amount and ``suspeito`` (bad date or amount <= 0) to records with period columns."""
    is_suspicious = F.col("bad_date") | is_true(F.col("valor_despesas") <= 0)
    return with_bad_date_flag(with_amount(records)).withColumn(
        "suspeito", is_suspicious
    )


def expense_rows(records: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Project records with period columns to the ``carried`` columns and the expense columns.

    The last column, ``unreadable``, holds the raw values when a balance could not be parsed.
    """
    raw_values = F.struct("cd_conta_contabil", *BALANCE_FIELDS.values())
    expense_columns = {
        "cnpj": F.col("reg_ans"),
        "razao_social": F.lit(None).cast("string"),
        "unreadable": F.when(F.col("valor_despesas").isNull(), raw_values),
    }
    expenses = with_amount_and_flags(records).withColumns(expense_columns)
    return expenses.select(*carried, *EXPENSE_COLUMNS, "unreadable")


def consolidate(ledger: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return one expense row per ledger row, in the schema of ``expense_rows``.

    Nothing is deduplicated: parent and child accounts legitimately repeat the same amount.
    """
    return expense_rows(with_period(ledger), carried)


def unreadable_balances(
    consolidated: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Return the rows with a null amount, with their ``source_columns`` and raw balances."""
    return consolidated.filter(F.col("valor_despesas").isNull()).select(
        *source_columns, F.col("cnpj").alias("reg_ans"), "unreadable.*"
    )
