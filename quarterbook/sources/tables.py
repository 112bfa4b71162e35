"""Read and export the input tables, each stored as ``NAME.parquet`` in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.concurrency import run_concurrently
from quarterbook.partitioning import repartition_scan
from quarterbook.schemas import INPUT_TABLES
from quarterbook.sources.csv_files import deliver_csv


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_workbook_tables(
    spark: SparkSession, data_dir: str
) -> tuple[list[DataFrame], DataFrame]:
    """Read the tables that may contain workbooks: two of standalone files and one of archives."""
    file_dfs = [
        read_table(spark, data_dir, name)
        for name in ("filing_files", "filing_workbooks")
    ]
    return file_dfs, read_table(spark, data_dir, "filing_archives")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def export_tables(
    spark: SparkSession, data_dir: str, output_dir: str, *names: str
) -> list[str]:
    """Export input tables as the CSV deliveries passed between stages and return their paths."""

    def export_table(name: str) -> str:
        path = f"{output_dir}/deliveries/{name}"
        deliver_csv(repartition_scan(read_table(spark, data_dir, name)), path)
        return path

    return run_concurrently(spark, *(partial(export_table, name) for name in names))
