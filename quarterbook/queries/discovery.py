"""Queries that discover published files from the stored directory listings and the file manifest."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import discovery
from quarterbook.plans import ingest
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources.scans import check_archives
from quarterbook.sources.tables import read_table
from quarterbook.sources.workspace import unique_shared_path, materialize


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all listing links, flagged as year folder, archive, subfolder or first CSV."""
    return discovery.extract_links(read_table(spark, data_dir, "listing_pages"))


def crawl_listing_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every folder reachable from the roots, with its depth, status and archive counts."""
    tree = discovery.folder_tree(read_table(spark, data_dir, "listing_pages"))
    return discovery.count_archives(materialize(tree, "folder-tree"))


def discover_latest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive URLs for the three latest quarters in the listings."""
    pages = read_table(spark, data_dir, "listing_pages")
    return ingest.discover_archives(pages, unique_shared_path(spark, "discovery"))


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published archives, from any quarter, whose download is missing or corrupt."""
    tree = discovery.folder_tree(read_table(spark, data_dir, "listing_pages"))
    downloaded = check_archives(read_table(spark, data_dir, "filing_archives"))
    return discovery.find_pending_downloads(
        discovery.find_published_archives(tree), downloaded
    )


def discover_registry_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's registry file URL, or a status explaining why none was found."""
    return discovery.find_registry_releases(
        read_table(spark, data_dir, "listing_pages")
    )


def file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every manifest file with the year and quarter parsed from its name."""
    manifest = read_table(spark, data_dir, "file_manifest")
    return discovery.tag_periods(manifest).select("file_path", *PERIOD_COLUMNS)


def files_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group manifest files by quarter, excluding those with no period or in the wrong year folder."""
    manifest = read_table(spark, data_dir, "file_manifest")
    return discovery.list_files_by_period(
        discovery.filter_matching_folder_year(manifest)
    )


def latest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files for the three latest quarters present in the manifest."""
    manifest = read_table(spark, data_dir, "file_manifest")
    return discovery.filter_latest_periods(
        discovery.filter_matching_folder_year(manifest)
    )
