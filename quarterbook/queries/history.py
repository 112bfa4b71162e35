"""Queries on quarterly expense trends by operator and state."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import history
from quarterbook.plans import maintenance
from quarterbook.sources.tables import read_table
from quarterbook.sources.workspace import unique_shared_path


def quarterly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter growth, year-over-year growth and year-to-date totals."""
    return history.compute_quarterly_changes(
        read_table(spark, data_dir, "expense_history")
    )


def expense_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each operator's quarterly totals."""
    return history.fit_expense_trends(read_table(spark, data_dir, "expense_history"))


def unusual_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters in which an operator's total is an outlier relative to its own median."""
    return history.find_outlier_quarters(read_table(spark, data_dir, "expense_history"))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each operator's runs of consecutive missing quarters and whether filing resumed."""
    return history.find_filing_gaps(read_table(spark, data_dir, "expense_history"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 50 suspect and 50 non-suspect rows per quarter."""
    return history.draw_audit_sample(read_table(spark, data_dir, "expense_history"))


def state_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and suspect expenses by state, category and year, with all subtotals."""
    return history.rollup_by_state_and_category(*_read_typed_tables(spark, data_dir))


def top_operators_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operators by expenses per state and quarter, with their share of the total."""
    return history.top_operators_per_state(*_read_typed_tables(spark, data_dir))


def operator_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one lookup record per operator, with its details and history, and read them back."""
    path = unique_shared_path(spark, "profiles")
    return maintenance.publish_profiles(
        *_read_typed_tables(spark, data_dir), path
    ).read()


def _read_typed_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("expense_history", "operator_master")
    ]
