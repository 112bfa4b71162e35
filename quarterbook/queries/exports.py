"""Export queries. Each reads its output back to show that the round trip is lossless."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators import summary
from quarterbook.operators.consolidation import with_period
from quarterbook.operators.history import exclude_latest_period
from quarterbook.plans.ingest import export_by_period
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources import csv_files
from quarterbook.sources.tables import read_table
from quarterbook.sources.workspace import unique_shared_path


def export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the expense table as compressed CSV, overwriting the previous quarter's export."""
    expenses = read_table(spark, data_dir, "expense_history")
    path = unique_shared_path(spark, "export")
    csv_files.write_csv(exclude_latest_period(expenses), path, compress=True)
    csv_files.write_csv(expenses, path, compress=True)
    return csv_files.read_by_position(spark, path, expenses.columns).select(
        *(F.col(name).cast(data_type) for name, data_type in expenses.dtypes),
        F.col("valor_despesas").alias("valor_text"),
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed operator table as plain CSV."""
    operators = read_table(spark, data_dir, "operator_master")
    path = unique_shared_path(spark, "export")
    csv_files.write_csv(operators, path)
    return csv_files.read_export(spark, path, operators.schema)


def csv_sink_fixed2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the expense summary with two decimal places per measure and read it back as strings."""
    expenses = read_table(spark, data_dir, "expense_history")
    operators = read_table(spark, data_dir, "operator_master")
    path = unique_shared_path(spark, "export")
    csv_files.deliver_csv(
        summary.round_measures(summary.summarize_history(expenses, operators)), path
    )
    return csv_files.read_by_name(spark, path)


def compressed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged summaries as compressed CSV."""
    path = unique_shared_path(spark, "export")
    csv_files.deliver_csv(
        read_table(spark, data_dir, "staged_summaries"), path, compress=True
    )
    return csv_files.read_by_name(spark, path)


def period_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger partitioned by period, writing rows from undated files separately."""
    ledger = with_period(read_table(spark, data_dir, "ledger_rows").drop("received_at"))
    path = unique_shared_path(spark, "export")
    export_by_period(ledger, path)
    dated = csv_files.read_export(spark, path, ledger.schema, ",")
    undated = csv_files.read_export(
        spark, f"{path}_undated", ledger.drop(*PERIOD_COLUMNS).schema, ","
    )
    return dated.unionByName(undated, allowMissingColumns=True)
