"""Ingest stage: build the consolidated file from listings, archives, files or ledger rows.

Outputs are written under ``output_dir`` and overwrite those of any earlier run:

* ``consolidated`` and ``consolidated_gzip``: the expense rows as CSV
* ``claims``: the claims-expense files as CSV, partitioned by period
* ``claims_undated``: claims-expense files with no period in the file name
* ``reports/*``: Parquet tables of missing, skipped or unreadable input

Parsed rows are materialized to scratch storage first, so multiple outputs share a single parse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.concurrency import run_concurrently
from quarterbook.functions.periods import has_period, parse_period_from_filename
from quarterbook.functions.text import CLAIMS_KEYWORDS
from quarterbook.operators import discovery, files
from quarterbook.operators.consolidation import consolidate, unreadable_balances
from quarterbook.schemas import EXPENSE_COLUMNS, PERIOD_COLUMNS
from quarterbook.sources import scans
from quarterbook.sources.csv_files import export_with_gzip_copy, write_csv
from quarterbook.sources.scans import ARCHIVED_FILE, LOOSE_FILE
from quarterbook.sources.workspace import materialize, save

CONSOLIDATED_FILE = "consolidated"
CLAIMS_FILES = "claims"
# A standalone workbook has a null url and uses the index of its input DataFrame as member_no.
WORKBOOK_FILE_KEY = ("url", "member_no", "file_path")


def ingest_latest_quarters(
    pages: DataFrame,
    archives: DataFrame,
    output_dir: str,
    quarters: int = discovery.NUM_LATEST_QUARTERS,
) -> DataFrame:
    """Find the latest published quarters, extract their archives and consolidate every member.

    The claims-expense export is a side output and does not filter the result.
    """
    latest_archives = materialize(
        discover_archives(pages, output_dir, quarters), "chosen-archives"
    )
    missing_archives = latest_archives.join(archives.select("url"), "url", "left_anti")
    expenses, _ = run_concurrently(
        pages.sparkSession,
        lambda: ingest_archives(
            archives.join(latest_archives, "url", "left_semi"), output_dir
        ),
        lambda: save(missing_archives, f"{output_dir}/reports/missing_archives"),
    )
    return expenses


def ingest_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Combine ``consolidate_archives`` and ``select_claims_files``, decoding each archive once."""
    ledger_scan, delimited_scan = scans.scan_archives_multi_format(
        archives, scans.LEDGER_CSV, scans.ANY_DELIMITED
    )
    expenses, _ = run_concurrently(
        archives.sparkSession,
        lambda: _consolidate_scan(ledger_scan, ARCHIVED_FILE, output_dir),
        lambda: _export_claims(
            delimited_scan, ARCHIVED_FILE, CLAIMS_KEYWORDS, output_dir
        ),
    )
    return expenses.drop("member_no")


def discover_archives(
    pages: DataFrame, output_dir: str, quarters: int = discovery.NUM_LATEST_QUARTERS
) -> DataFrame:
    """Return the archives of the latest published quarters and report unreadable folders."""
    tree = materialize(discovery.folder_tree(pages), "folder-tree")
    save(discovery.broken_folders(tree), f"{output_dir}/reports/broken_folders")
    latest = discovery.filter_latest_periods(
        discovery.find_published_archives(tree), quarters
    )
    return latest.select("url", *PERIOD_COLUMNS)


def extract_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Write each member's bytes to the ``members`` table, along with its archive and name."""
    return save(scans.expand_archives(archives), f"{output_dir}/members")


def select_claims_files(
    archives: DataFrame, output_dir: str, keywords: Sequence[str] = CLAIMS_KEYWORDS
) -> DataFrame:
    """Export all records of the members that mention claims expenses, with standard column names."""
    (scan,) = scans.scan_archives_multi_format(archives, scans.ANY_DELIMITED)
    return _export_claims(scan, ARCHIVED_FILE, keywords, output_dir)


def select_claims_workbooks(
    standalone_files: Sequence[DataFrame],
    archives: DataFrame,
    output_dir: str,
    keywords: Sequence[str] = CLAIMS_KEYWORDS,
) -> DataFrame:
    """Export all records of the archived and standalone workbooks that mention claims expenses."""
    return _export_claims(
        _scan_workbooks(standalone_files, archives, output_dir),
        WORKBOOK_FILE_KEY,
        keywords,
        output_dir,
    )


def export_by_period(df: DataFrame, path: str) -> None:
    """Write CSV partitioned by period. Rows without a period go to ``path`` + ``_undated``."""
    undated = df.filter(~has_period()).drop(*PERIOD_COLUMNS)
    run_concurrently(
        df.sparkSession,
        lambda: write_csv(
            df.filter(has_period()), path, separator=",", partition_by=PERIOD_COLUMNS
        ),
        lambda: write_csv(undated, f"{path}_undated", separator=","),
    )


def read_ledger_files(ledger_files: DataFrame, output_dir: str) -> DataFrame:
    """Read all ledger files, matching columns by header name, and report skipped files."""
    scan = scans.scan_files(ledger_files, scans.LEDGER_CSV)
    return _materialize_records(
        files.bind_ledger_columns(scan, LOOSE_FILE), LOOSE_FILE, output_dir
    )


def read_workbooks(
    standalone_files: Sequence[DataFrame], archives: DataFrame, output_dir: str
) -> DataFrame:
    """Read ledger records from all workbooks. ``url`` is the archive URL, or null if standalone."""
    bound_scan = files.bind_workbook_columns(
        _scan_workbooks(standalone_files, archives, output_dir), WORKBOOK_FILE_KEY
    )
    return _materialize_records(bound_scan, WORKBOOK_FILE_KEY, output_dir).drop(
        "member_no"
    )


def read_registry_by_position(registry_files: DataFrame, output_dir: str) -> DataFrame:
    """Read registry files as 20 string columns. Files with other layouts are skipped and reported."""
    scan = scans.scan_files(registry_files, scans.REGISTRY_BY_POSITION)
    return _materialize_records(
        files.bind_registry_by_position(scan, LOOSE_FILE), LOOSE_FILE, output_dir
    )


def read_registry_by_role(registry_files: DataFrame, output_dir: str) -> DataFrame:
    """Read registry files of any layout into one column per role and report the header mapping."""
    scan = scans.scan_files(registry_files, scans.REGISTRY_BY_HEADER)
    bound_scan = materialize(
        files.bind_registry_by_role(scan, LOOSE_FILE), "registry-records"
    )
    headers = files.get_accepted_files(bound_scan).select(*LOOSE_FILE, "role_headers.*")
    run_concurrently(
        registry_files.sparkSession,
        lambda: save(headers, f"{output_dir}/reports/role_headers"),
        lambda: _report_skipped(bound_scan, LOOSE_FILE, output_dir),
    )
    return files.get_data_records(bound_scan).drop("role_headers")


def consolidate_ledger(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Consolidate and export the expense rows from a DataFrame of ledger records."""
    file_key = ["source_file"]
    expenses = consolidate(ledger, file_key).withColumn(
        "has_amount", F.isnotnull("valor_despesas")
    )
    consolidated = materialize(expenses, "expenses", partition_by=["has_amount"])
    _write_consolidated_outputs(
        consolidated,
        unreadable_balances(consolidated.filter("NOT has_amount"), file_key),
        output_dir,
    )
    return consolidated.select(*EXPENSE_COLUMNS)


def consolidate_files(ledger_files: DataFrame, output_dir: str) -> DataFrame:
    """Consolidate and export expenses from the ``(file_path, content)`` rows of ``read_folder``."""
    return _consolidate_scan(
        scans.scan_files(ledger_files, scans.LEDGER_CSV), LOOSE_FILE, output_dir
    )


def consolidate_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Consolidate and export expenses from all members of the ``(url, content)`` archives."""
    scan = scans.scan_archives(archives, scans.LEDGER_CSV)
    return _consolidate_scan(scan, ARCHIVED_FILE, output_dir).drop("member_no")


def _scan_workbooks(
    standalone_files: Sequence[DataFrame], archives: DataFrame, output_dir: str
) -> DataFrame:
    """Decode the first sheet of every workbook once, and report the unread sheets."""
    scan = scans.scan_archives(archives, scans.WORKBOOK).withColumnRenamed(
        "member", "file_path"
    )
    for index, files_df in enumerate(standalone_files, start=1):
        file_scan = scans.scan_files(files_df, scans.WORKBOOK).withColumn(
            "member_no", F.lit(index)
        )
        scan = scan.unionByName(file_scan, allowMissingColumns=True)
    scan = materialize(scan, "scanned-workbooks")
    save(
        files.unread_sheets(scan, WORKBOOK_FILE_KEY),
        f"{output_dir}/reports/unread_sheets",
    )
    return scan


def _export_claims(
    scan: DataFrame, file_key: Sequence[str], keywords: Sequence[str], output_dir: str
) -> DataFrame:
    """Export the claims files in a materialized scan. ``file_key`` must end with the file name."""
    # Wrap the key in a struct so that keys with null fields still match.
    prefiltered = files.filter_single_block_files(
        scan.withColumn("file", F.struct(*file_key)), keywords
    )
    claims = files.filter_multi_block_files(prefiltered, ["file"], keywords)
    # Treat an incomplete period as missing, so those files are exported as undated.
    claims_with_period = claims.withColumns(
        parse_period_from_filename(file_key[-1])
    ).withColumns(
        {column: F.when(has_period(), F.col(column)) for column in PERIOD_COLUMNS}
    )
    bound_scan = materialize(
        files.bind_standard_columns(claims_with_period, [*file_key, *PERIOD_COLUMNS]),
        "claims",
    )
    records = files.get_data_records(bound_scan).drop("member_no")
    run_concurrently(
        scan.sparkSession,
        lambda: export_by_period(records, f"{output_dir}/{CLAIMS_FILES}"),
        lambda: save(
            files.skipped_files(bound_scan, file_key),
            f"{output_dir}/reports/unselected_files",
        ),
    )
    return records


def _materialize_records(
    bound_scan: DataFrame, file_key: Sequence[str], output_dir: str
) -> DataFrame:
    """Materialize a scan with bound columns, report its skipped files and return its records."""
    bound_scan = materialize(bound_scan, "records")
    _report_skipped(bound_scan, file_key, output_dir)
    return files.get_data_records(bound_scan)


def _consolidate_scan(
    scan: DataFrame, file_key: Sequence[str], output_dir: str
) -> DataFrame:
    bound_scan = materialize(files.consolidate_scan(scan, file_key), "expenses")
    consolidated = files.get_data_records(bound_scan)
    run_concurrently(
        scan.sparkSession,
        lambda: _write_consolidated_outputs(
            consolidated, unreadable_balances(consolidated, file_key), output_dir
        ),
        lambda: _report_skipped(bound_scan, file_key, output_dir),
    )
    return consolidated.select(*file_key, *EXPENSE_COLUMNS)


def _write_consolidated_outputs(
    consolidated: DataFrame, unparseable: DataFrame, output_dir: str
) -> None:
    expenses = consolidated.select(*EXPENSE_COLUMNS)
    run_concurrently(
        consolidated.sparkSession,
        lambda: export_with_gzip_copy(expenses, f"{output_dir}/{CONSOLIDATED_FILE}"),
        lambda: save(unparseable, f"{output_dir}/reports/unreadable_balances"),
    )


def _report_skipped(
    bound_scan: DataFrame, file_key: Sequence[str], output_dir: str
) -> None:
    save(
        files.skipped_files(bound_scan, file_key), f"{output_dir}/reports/skipped_files"
    )
