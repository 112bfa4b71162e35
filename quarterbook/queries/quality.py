"""Data quality checks on the submitted data and the registry, including the impact on totals."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import filings, quality, registry, similarity
from quarterbook.sources.tables import read_table


def filing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ledger file's suspect rows by reason, and its invalid or unregistered ID rows."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    return quality.compute_filing_quality(ledger, _read_registry(spark, data_dir))


def repeated_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates separately from resubmissions and account levels sharing an amount."""
    return quality.count_duplicate_rows(read_table(spark, data_dir, "ledger_rows"))


def restated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resubmitted filings with the days elapsed and the change in their total."""
    return filings.find_restatements(
        filings.aggregate_deliveries(read_table(spark, data_dir, "ledger_rows"))
    )


def unmatched_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with expenses but no registry entry, and registered operators without expenses."""
    expenses = read_table(spark, data_dir, "staged_expenses")
    return quality.find_unmatched_operators(expenses, _read_registry(spark, data_dir))


def reconcile_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged expenses' row count and total after each stage that can change them."""
    expenses = read_table(spark, data_dir, "staged_expenses")
    return quality.reconcile_stages(expenses, _read_registry(spark, data_dir))


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate regulator IDs, and tax IDs or names shared by multiple operators."""
    return registry.find_registry_conflicts(_read_registry(spark, data_dir))


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operators linked by a shared tax ID root or name, and add each group's expense total."""
    groups = registry.assign_company_groups(_read_registry(spark, data_dir))
    return registry.add_group_totals(
        groups, read_table(spark, data_dir, "expense_history")
    )


def similar_operator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate registry names that may split one company across summary rows."""
    return similarity.find_similar_names(
        _read_registry(spark, data_dir), "razao_social"
    )


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operator_registry")
