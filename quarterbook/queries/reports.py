"""Standard reports over the typed tables, and their intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.money import divide_to_cents, growth_pct
from quarterbook.operators import enrichment, history, reports, summary
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources.tables import read_table


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operators by growth from their first to their last expense row."""
    return reports.top_growth(
        _read_expenses(spark, data_dir), _operators(spark, data_dir)
    )


def top_growth_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operators by growth from their first to their last quarterly total."""
    return reports.top_growth(
        _read_expenses(spark, data_dir), _operators(spark, data_dir), "quarter"
    )


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by expenses, with their operator count and mean per operator."""
    return reports.state_distribution(
        _read_expenses(spark, data_dir), _operators(spark, data_dir)
    )


def above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 operators with the most expense rows above the overall mean."""
    return reports.above_average(
        _read_expenses(spark, data_dir), _operators(spark, data_dir)
    )


def above_average_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 operators with the most quarterly totals above the overall quarterly mean."""
    return reports.above_average(
        _read_expenses(spark, data_dir), _operators(spark, data_dir), "quarter"
    )


def label_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-range expense rows with operator name and state, flagged if above the overall mean."""
    return reports.label_expenses(
        _read_expenses(spark, data_dir), _operators(spark, data_dir)
    )


def operator_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's first and last expense rows and the growth between them, unfiltered."""
    return reports.get_operator_endpoints(_read_expenses(spark, data_dir))


def enrich_prefer_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every expense row, preferring the operator table's tax ID and name to its own."""
    return enrichment.enrich_from_table(
        _read_expenses(spark, data_dir), _operators(spark, data_dir)
    )


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense rows used in reports: those with an absolute amount below one billion."""
    return reports.exclude_outliers(_read_expenses(spark, data_dir))


def label_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name and state that reports display for each ID in the expense table."""
    ids = _read_expenses(spark, data_dir).select("cnpj").distinct()
    return enrichment.with_report_labels(ids, _operators(spark, data_dir), summed=True)


def state_entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's expense total with its name and state."""
    totals = reports.compute_operator_totals(_read_expenses(spark, data_dir))
    return enrichment.with_report_labels(
        totals, _operators(spark, data_dir), summed=True
    )


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, operator count and mean per operator by state, including unknown state."""
    totals = reports.compute_operator_totals(_read_expenses(spark, data_dir))
    return reports.compute_state_totals(totals, _operators(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and mean of all in-range expense rows."""
    mean = divide_to_cents(F.col("total_despesas"), F.nullif("row_count", F.lit(0)))
    return reports.compute_overall_total(outlier_filter(spark, data_dir)).withColumn(
        "media", mean
    )


def mark_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each in-range expense row exceeds the overall mean."""
    in_range_df = outlier_filter(spark, data_dir)
    return in_range_df.select(
        "id", "valor_despesas", reports.exceeds_mean(in_range_df).alias("acima_media")
    )


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all operators with at least two expense rows above the overall mean."""
    return reports.count_above_mean(outlier_filter(spark, data_dir))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense row with the lowest amount in each operator's earliest quarter."""
    return _first_and_last_rows(spark, data_dir).select("cnpj", "first.*")


def last_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense row with the highest amount in each operator's latest quarter."""
    return _first_and_last_rows(spark, data_dir).select("cnpj", "last.*")


def endpoint_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's first and last amounts and growth, as used by the growth report."""
    endpoints = reports.get_endpoint_amounts(_read_expenses(spark, data_dir))
    return endpoints.withColumn("growth_pct", growth_pct("first_amount", "last_amount"))


def first_and_last_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's first and latest quarterly totals and the growth between them."""
    return history.growth_between_quarters(
        summary.quarter_totals(_read_expenses(spark, data_dir))
    )


def _first_and_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    order_cols = [*PERIOD_COLUMNS, "valor_despesas", "id", "suspeito"]
    return reports.first_and_last_per_key(
        _read_expenses(spark, data_dir), "cnpj", *order_cols
    )


def _read_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expense_history")


def _operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operator_master")
