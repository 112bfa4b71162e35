"""Queries that train a model on the input tables, save it and apply it to the same tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models import anomalies, category, forecast, peers
from quarterbook.sources.tables import read_table
from quarterbook.sources.workspace import unique_shared_path


def forecast_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each operator's latest quarter from earlier ones and compare it with the actual."""
    expenses = read_table(spark, data_dir, "expense_history")
    return forecast.backtest(expenses, unique_shared_path(spark, "forecast"))


def classify_operator_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each operator's category from its accounts, even if the registry lists none."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    registry = read_table(spark, data_dir, "operator_registry")
    return category.classify_operators(
        ledger, registry, unique_shared_path(spark, "categories")
    )


def cluster_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operators into seven peer groups by account mix."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    return peers.cluster_operators(ledger, unique_shared_path(spark, "peers"))


def score_filing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all filings by anomaly score relative to their operator and its peers, with reasons."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    registry = read_table(spark, data_dir, "operator_registry")
    return anomalies.score_filings(
        ledger, registry, unique_shared_path(spark, "anomalies")
    )
