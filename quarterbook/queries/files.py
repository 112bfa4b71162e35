"""Queries that read and profile the stored archives, ledger files and registry files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators import files
from quarterbook.plans import ingest
from quarterbook.sources import scans
from quarterbook.sources.folders import unpack_to_folder
from quarterbook.sources.scans import ARCHIVED_FILE, LOOSE_FILE
from quarterbook.sources.tables import read_table, read_workbook_tables
from quarterbook.sources.workspace import unique_shared_path, save


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save all archive members, and list them with their size and checksum."""
    archives = read_table(spark, data_dir, "filing_archives")
    return ingest.extract_archives(
        archives, unique_shared_path(spark, "extraction")
    ).drop("content")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file layouts in each quarter's archives and whether consolidation accepts them."""
    archives = read_table(spark, data_dir, "filing_archives")
    scan = scans.scan_archives(archives, scans.ANY_DELIMITED, entries_only=True)
    return files.count_layouts_by_period(scan, "member")


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ledger file's delimiter, columns and record count, or flag it as unreadable."""
    return files.describe_files(
        _scan_delimited_files(spark, data_dir, entries_only=True), LOOSE_FILE
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ledger file's header fields with their normalized names and any name collisions."""
    return files.describe_headers(
        _scan_delimited_files(spark, data_dir, entries_only=True), LOOSE_FILE
    )


def keyword_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each readable ledger file, whether its content is about claims expenses."""
    has_match = F.isnotnull("column_no")
    kept_record_count = F.when(has_match, F.col("record_count")).otherwise(0)
    return files.find_keyword_columns(
        _scan_delimited_files(spark, data_dir), LOOSE_FILE
    ).select(
        "file_path",
        has_match.alias("kept"),
        "column_no",
        kept_record_count.alias("kept_records"),
    )


def union_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the ledger files into a directory and union them by column name."""
    output_dir = unique_shared_path(spark, "ledger-files")
    folder = unpack_to_folder(
        read_table(spark, data_dir, "filing_files"), f"{output_dir}/files"
    )
    return ingest.read_ledger_files(folder, output_dir).drop("has_dates")


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ledger records from spreadsheets, whether standalone or inside archives."""
    output_dir = unique_shared_path(spark, "workbooks")
    return ingest.read_workbooks(*read_workbook_tables(spark, data_dir), output_dir)


def scan_registry_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry records that have exactly the 20 expected fields."""
    registry_files = read_table(spark, data_dir, "registry_files")
    return ingest.read_registry_by_position(
        registry_files, unique_shared_path(spark, "registry-files")
    )


def detect_registry_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key, tax ID, name, category and state from registry files of any layout."""
    registry_files = read_table(spark, data_dir, "registry_files")
    return ingest.read_registry_by_role(
        registry_files, unique_shared_path(spark, "registry-files")
    )


def zip_members_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archive members by content, reporting the copies and periods of each."""
    archives = read_table(spark, data_dir, "filing_archives")
    return files.deduplicate_members(scans.expand_archives(archives))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the semicolon-delimited ledger files directly from storage."""
    scan = scans.scan_files(
        read_table(spark, data_dir, "filing_files"), scans.LEDGER_CSV
    )
    return files.get_data_records(files.bind_ledger_columns(scan, LOOSE_FILE)).drop(
        "has_dates"
    )


def csv_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the registry columns as strings: completeness, length and leading zeros per header."""
    scan = scans.scan_files(
        read_table(spark, data_dir, "registry_files"), scans.REGISTRY_BY_HEADER
    )
    return files.profile_columns(scan)


def csv_scan_autodelim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ledger records with normalized column names, auto-detecting each file's delimiter."""
    metadata_columns = [*LOOSE_FILE, "separator"]
    return files.get_data_records(
        files.bind_standard_columns(
            _scan_delimited_files(spark, data_dir), metadata_columns
        )
    )


def content_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive members, workbooks included, whose content is about claims expenses."""
    archives = read_table(spark, data_dir, "filing_archives")
    (scan,) = scans.scan_archives_multi_format(archives, scans.ANY_TABLE)
    save(
        files.unread_sheets(scan, ARCHIVED_FILE),
        unique_shared_path(spark, "unread-sheets"),
    )
    return (
        files.find_keyword_columns(scan, ARCHIVED_FILE)
        .dropna(subset="column_no")
        .drop("member_no")
    )


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ledger rows of all archives, regardless of period or column order."""
    return files.ledger_from_archives(read_table(spark, data_dir, "filing_archives"))


def _scan_delimited_files(
    spark: SparkSession, data_dir: str, entries_only: bool = False
) -> DataFrame:
    ledger_files = read_table(spark, data_dir, "filing_files")
    return scans.scan_files(ledger_files, scans.ANY_DELIMITED, entries_only)
