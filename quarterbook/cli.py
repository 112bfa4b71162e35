"""Command-line interface with one subcommand per job, plus one to run any query."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.discovery import NUM_LATEST_QUARTERS
from quarterbook.operators.loading import EXPENSES, OPERATORS, SUMMARIES
from quarterbook.plans import end_to_end, ingest, transform
from quarterbook.plans.warehouse import REPORTS, Warehouse
from quarterbook.queries.catalog import all_queries
from quarterbook.schemas import INPUT_TABLES, PERIOD_COLUMNS
from quarterbook.session import build_session
from quarterbook.sources.folders import read_folder
from quarterbook.sources.workspace import cleanup_scratch_dir
from quarterbook.streaming import rollups
from quarterbook.streaming.inbox import read_file_stream
from quarterbook.streaming.ingest import archive_ingest, ledger_ingest

MAX_DISPLAY_ROWS = 20

# Streams that read only their inbox directory: name -> (builder, table defining the input schema).
STREAMS = {
    "archives": (archive_ingest, "filing_archives"),
    "ledger": (ledger_ingest, "ledger_rows"),
    "summary": (rollups.expense_summary, "ledger_rows"),
    "arrivals": (rollups.arrival_monitor, "ledger_rows"),
    "filings": (rollups.latest_filings, "ledger_rows"),
    "growth": (rollups.growth_tracker, "expense_history"),
}
ARGUMENT_CHOICES = {"name": list(all_queries()), "stream": list(STREAMS)}


def ingest_latest(
    spark: SparkSession,
    pages: str,
    archives: str,
    out: str,
    quarters: int = NUM_LATEST_QUARTERS,
) -> None:
    """Consolidate the latest quarters from Parquet tables of directory listings and archives."""
    input_dfs = spark.read.parquet(pages), spark.read.parquet(archives)
    _show_period_counts(ingest.ingest_latest_quarters(*input_dfs, out, quarters))


def ingest_archives(spark: SparkSession, folder: str, out: str) -> None:
    """Consolidate a directory of ZIP archives and export their claims-expense files."""
    archives = read_folder(spark, folder).withColumnRenamed("file_path", "url")
    _show_period_counts(ingest.ingest_archives(archives, out))


def select_workbooks(spark: SparkSession, folder: str, out: str) -> None:
    """Export a directory's claims-expense workbooks by period, including those in ZIP archives."""
    files = read_folder(spark, folder)
    archives = files.withColumnRenamed("file_path", "url")
    _show_period_counts(ingest.select_claims_workbooks([files], archives, out))


def ingest_files(spark: SparkSession, folder: str, out: str) -> None:
    """Consolidate a directory of ledger CSV files."""
    _show_period_counts(ingest.consolidate_files(read_folder(spark, folder), out))


def transform_delivery(
    spark: SparkSession,
    expenses: str,
    registry: str,
    out: str,
    one_line_records: bool = False,
) -> None:
    """Validate, enrich and summarize a consolidated file."""
    summary = transform.transform(
        spark, expenses, registry, out, one_line_records=one_line_records
    )
    _show(summary.orderBy("total_despesas", ascending=False))


def rebuild(
    spark: SparkSession,
    expenses: str,
    summary: str,
    registry: str,
    warehouse: str,
    strict: bool = False,
    one_line_records: bool = False,
) -> None:
    """Rebuild the typed tables and save the reports. With --strict, abort on any rejected row."""
    input_paths = {
        EXPENSES.name: expenses,
        SUMMARIES.name: summary,
        OPERATORS.name: registry,
    }
    _show(Warehouse(spark, warehouse, one_line_records).rebuild(input_paths, strict))


def append_quarters(spark: SparkSession, expenses: str, warehouse: str) -> None:
    """Append new quarters from a consolidated file to the expense table."""
    _show(
        Warehouse(spark, warehouse).append_quarters(expenses).orderBy(*PERIOD_COLUMNS)
    )


def merge_registry(spark: SparkSession, registry: str, warehouse: str) -> None:
    """Merge a registry release into the operator table."""
    _show(
        Warehouse(spark, warehouse)
        .merge_registry(registry)
        .groupBy("change_type")
        .count()
    )


def refresh(
    spark: SparkSession,
    expenses: str,
    registry: str,
    warehouse: str,
    one_line_records: bool = False,
) -> None:
    """Merge a registry release, append new quarters, and recompute the summary and reports."""
    dwh = Warehouse(spark, warehouse, one_line_records)
    _show(dwh.refresh(expenses, registry).orderBy(*PERIOD_COLUMNS))
    _show_reports(dwh)


def report(spark: SparkSession, warehouse: str) -> None:
    """Run, save and print the growth, state and above-average reports."""
    dwh = Warehouse(spark, warehouse)
    dwh.save_reports()
    _show_reports(dwh)


def run_all(spark: SparkSession, ledger: str, registry: str, out: str) -> None:
    """Run all stages on a Parquet table of ledger rows, or resume an interrupted run."""
    _show_reports(end_to_end.run_pipeline(spark.read.parquet(ledger), registry, out))


def watch(
    spark: SparkSession, stream: str, inbox: str, out: str, interval: str = ""
) -> None:
    """Stream new Parquet files from a directory until caught up, or trigger every --interval."""
    build_stream, table_name = STREAMS[stream]
    build_stream(read_file_stream(spark, inbox, INPUT_TABLES[table_name]), out).start(
        interval
    ).awaitTermination()


def query(spark: SparkSession, name: str, data_dir: str, out: str = "") -> None:
    """Print a query's first rows, or with --out write all rows to a new Parquet directory."""
    result = all_queries()[name](spark, data_dir)
    if out:
        result.write.parquet(out)
    else:
        _show(result)


COMMANDS = (
    ingest_latest,
    ingest_archives,
    select_workbooks,
    ingest_files,
    transform_delivery,
    rebuild,
    append_quarters,
    merge_registry,
    refresh,
    report,
    run_all,
    watch,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job failures propagate, so the process exits with a nonzero status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("quarterbook").setLevel(logging.INFO)
        spark = build_session(master)
        try:
            command(spark, **options)
        finally:
            cleanup_scratch_dir(spark)
    else:
        for name, query_fn in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn)}")


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures; parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="quarterbook")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    option = f"--{name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        help_text = "one of: %(choices)s" if name in ARGUMENT_CHOICES else None
        parser.add_argument(
            name,
            metavar=name.upper(),
            choices=ARGUMENT_CHOICES.get(name),
            help=help_text,
        )
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option, type=parameter.annotation, default=parameter.default
        )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_period_counts(expenses: DataFrame) -> None:
    _show(
        expenses.groupBy(*PERIOD_COLUMNS)
        .count()
        .orderBy(*PERIOD_COLUMNS, ascending=False)
    )


def _show_reports(warehouse: Warehouse) -> None:
    for name in REPORTS:
        print(name)
        _show(warehouse.report(name).orderBy("rank_no"))
