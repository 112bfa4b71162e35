"""Ingestion jobs and queries that expose individual consolidation steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.money import sum_amounts
from quarterbook.operators import consolidation
from quarterbook.plans import ingest, maintenance
from quarterbook.schemas import EXPENSE_COLUMNS, PERIOD_COLUMNS
from quarterbook.sources.folders import unpack_to_folder
from quarterbook.sources.tables import read_table, read_workbook_tables
from quarterbook.sources.workspace import unique_shared_path


def ingest_latest_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion: discover the three latest quarters and consolidate their archives."""
    pages = read_table(spark, data_dir, "listing_pages")
    archives = read_table(spark, data_dir, "filing_archives")
    return ingest.ingest_latest_quarters(
        pages, archives, unique_shared_path(spark, "ingest")
    )


def select_expense_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, by period, the archive members that are about claims expenses."""
    archives = read_table(spark, data_dir, "filing_archives")
    return ingest.select_claims_files(archives, unique_shared_path(spark, "ingest"))


def select_expense_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, by period, the workbooks that are about claims expenses, loose or in archives."""
    output_dir = unique_shared_path(spark, "ingest")
    return ingest.select_claims_workbooks(
        *read_workbook_tables(spark, data_dir), output_dir
    )


def consolidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ledger files to a directory and export their consolidated expense rows."""
    output_dir = unique_shared_path(spark, "ingest")
    folder = unpack_to_folder(
        read_table(spark, data_dir, "filing_files"), f"{output_dir}/files"
    )
    return ingest.consolidate_files(folder, output_dir)


def consolidate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full ledger's expense rows as plain and compressed CSV."""
    return ingest.consolidate_ledger(
        _read_ledger(spark, data_dir), unique_shared_path(spark, "ingest")
    )


def resume_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the first period, restart the job twice, and return totals per period."""
    ledger = _read_ledger(spark, data_dir)
    path = unique_shared_path(spark, "expenses-by-period")
    maintenance.consolidate_by_period(ledger, path, max_periods=1)
    maintenance.consolidate_by_period(ledger, path)
    table = maintenance.consolidate_by_period(ledger, path)
    return (
        table.read()
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("suspeito").alias("suspect_rows"),
            sum_amounts("valor_despesas").alias("total_despesas"),
        )
    )


def merge_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ledger files into a current filings table in two batches, ignoring arrival order."""
    ledger = _read_ledger(spark, data_dir)
    path = unique_shared_path(spark, "filings")
    in_first_batch = F.hash("source_file") < 0
    maintenance.merge_filings(ledger.filter(in_first_batch), path)
    return maintenance.merge_filings(ledger.filter(~in_first_batch), path).read()


def consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ledger's expense rows without writing output."""
    return consolidation.consolidate(_read_ledger(spark, data_dir)).select(
        *EXPENSE_COLUMNS
    )


def balance_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's raw and parsed balances and the closing-minus-opening amount."""
    return consolidation.with_amount(_read_ledger(spark, data_dir)).select(
        "source_file",
        "vl_saldo_inicial",
        "vl_saldo_final",
        "opening",
        "closing",
        "valor_despesas",
    )


def period_mismatch_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's raw and parsed date, flagging mismatches with its file's period."""
    flagged = consolidation.with_bad_date_flag(
        consolidation.with_period(_read_ledger(spark, data_dir))
    )
    return flagged.select(
        "source_file", *PERIOD_COLUMNS, "data", "booked_on", "bad_date"
    )


def suspect_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's suspect flag with the amount and date flag that determine it."""
    return consolidation.with_amount_and_flags(
        consolidation.with_period(_read_ledger(spark, data_dir))
    ).select(
        "source_file",
        "reg_ans",
        "cd_conta_contabil",
        "valor_despesas",
        "bad_date",
        "suspeito",
    )


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense rows with their source file and account for lineage tracing."""
    lineage_cols = ["source_file", "cd_conta_contabil"]
    return consolidation.consolidate(
        _read_ledger(spark, data_dir), carried=lineage_cols
    ).drop("unreadable")


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_rows")
