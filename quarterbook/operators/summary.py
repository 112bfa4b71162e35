"""Quarterly totals and their summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.money import (
    TOTAL_TYPE,
    divide_to_cents,
    parse_dot_amount,
    sum_amounts,
    zero_if_null,
)
from quarterbook.functions.text import normalize_operator_key
from quarterbook.operators.enrichment import enrich, with_operator_columns
from quarterbook.schemas import PERIOD_COLUMNS, SUMMARY_MEASURES

NAME_AND_STATE = ("razao_social", "uf")
# Sufficient for the usual three-quarter delivery. Longer ones merge the same quarter across years.
QUARTER_ONLY = ("trimestre",)


def quarter_totals(
    expenses: DataFrame,
    entity_columns: Sequence[str] = ("cnpj",),
    period: Sequence[str] = PERIOD_COLUMNS,
    amount: str = "valor_despesas",
) -> DataFrame:
    """Compute ``total_despesas`` per entity and period, keeping null keys but not null amounts."""
    return expenses.groupBy(*entity_columns, *period).agg(
        sum_amounts(amount).alias("total_despesas")
    )


def compute_quarterly_statistics(
    totals: DataFrame, entity_columns: Sequence[str]
) -> DataFrame:
    """Compute the count, sum, mean and sample stddev of each entity's existing quarterly totals."""
    stats = totals.groupBy(*entity_columns).agg(
        F.count("*").alias("quarters"),
        sum_amounts("total_despesas").alias("total_despesas"),
        F.stddev_samp("total_despesas").alias("desvio_padrao_despesas"),
    )
    mean = divide_to_cents(F.col("total_despesas"), F.col("quarters"))
    return stats.withColumn("media_despesas_trimestre", mean).select(
        *entity_columns, "quarters", *SUMMARY_MEASURES
    )


def delivered_sums(
    expenses: DataFrame, period: Sequence[str] = QUARTER_ONLY
) -> DataFrame:
    """Aggregate untyped expenses to ``total_despesas`` and ``row_count`` by raw ID, name, period."""
    parsed = expenses.withColumn("valor_despesas", parse_dot_amount("valor_despesas"))
    return parsed.groupBy("cnpj", "razao_social", *period).agg(
        sum_amounts("valor_despesas").alias("total_despesas"),
        F.count("*").alias("row_count"),
    )


def compute_delivery_quarter_totals(
    expenses: DataFrame,
    registry: DataFrame,
    entity_columns: Sequence[str] = NAME_AND_STATE,
    period: Sequence[str] = QUARTER_ONLY,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Compute ``quarter_totals`` of raw expenses, grouped by columns of the enriched rows.

    Rows are pre-aggregated per operator before enrichment, which gives the same totals. Pass
    precomputed ``delivered_sums`` as ``sums`` to skip that step.
    """
    sums = delivered_sums(expenses, period) if sums is None else sums
    enriched = enrich(sums.drop("row_count"), registry)
    trimmed = enriched.withColumns({column: F.trim(column) for column in period})
    return quarter_totals(trimmed, entity_columns, period, amount="total_despesas")


def summarize_delivery(
    expenses: DataFrame,
    registry: DataFrame,
    entity_columns: Sequence[str] = NAME_AND_STATE,
    period: Sequence[str] = QUARTER_ONLY,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Compute a delivery's total, quarterly mean and stddev, including suspect and invalid rows."""
    totals = compute_delivery_quarter_totals(
        expenses, registry, entity_columns, period, sums
    )
    return compute_quarterly_statistics(totals, entity_columns).drop("quarters")


def summarize_operators(expenses: DataFrame) -> DataFrame:
    """Compute quarterly statistics of raw expenses per regulator ID, including unregistered IDs."""
    parsed = expenses.select(
        normalize_operator_key("cnpj").alias("registro_ans"),
        *(F.trim(column).alias(column) for column in PERIOD_COLUMNS),
        parse_dot_amount("valor_despesas").alias("valor_despesas"),
    )
    return compute_quarterly_statistics(
        quarter_totals(parsed, ["registro_ans"]), ["registro_ans"]
    )


def summarize_history(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Compute the total, quarterly mean and stddev of typed expenses per name and state."""
    by_operator = quarter_totals(expenses, ("cnpj", "razao_social"))
    enriched = with_operator_columns(
        by_operator, operators, *NAME_AND_STATE, summed=True
    )
    totals = quarter_totals(enriched, NAME_AND_STATE, amount="total_despesas")
    return compute_quarterly_statistics(totals, NAME_AND_STATE).drop("quarters")


def with_added_total(
    summary: DataFrame, added_expenses: DataFrame, operators: DataFrame
) -> DataFrame:
    """Add ``added_total`` to a stored summary: the part of each total from ``added_expenses``."""
    join_key = F.struct(*NAME_AND_STATE)
    added_totals = summarize_history(added_expenses, operators).select(
        join_key.alias("group"), F.col("total_despesas").alias("added_total")
    )
    joined = summary.withColumn("group", join_key).join(added_totals, "group", "left")
    return joined.select(
        *summary.columns, zero_if_null("added_total").alias("added_total")
    )


def summary_sort_order() -> list[Column]:
    """Return the sort order for summaries: total descending, then name and state."""
    return [
        F.desc("total_despesas"),
        *(F.asc_nulls_last(column) for column in NAME_AND_STATE),
    ]


def round_measures(summary: DataFrame) -> DataFrame:
    """Round every summary measure to exactly two decimal places for export."""
    return summary.withColumns(
        {name: F.col(name).cast(TOTAL_TYPE) for name in SUMMARY_MEASURES}
    )
