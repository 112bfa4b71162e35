"""Discover published files from stored folder listings and file manifests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions import links
from quarterbook.functions.headers import field_at, position_of
from quarterbook.functions.periods import parse_period_from_filename
from quarterbook.functions.text import has_extension
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ranking import top_k
from quarterbook.partitioning import with_pushdown_barrier
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources.workspace import materialize

# URL suffixes of a site's root ledger listing and its registry listing.
ROOT_SUFFIX = "/balancetes/"
REGISTRY_SUFFIX = "/cadastro/"

NUM_LATEST_QUARTERS = 3


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per link in each ``(url, html)`` page, with its position and type flags."""
    href = F.col("href")
    link_no = F.col("index") + 1
    return (
        _with_links(pages)
        .select("url", "first_csv", F.posexplode("hrefs").alias("index", "href"))
        .select(
            "url",
            link_no.alias("link_no"),
            href,
            links.is_year_folder(href).alias("is_year"),
            links.is_archive(href).alias("is_archive"),
            links.is_subfolder(href).alias("is_subfolder"),
            link_no.eqNullSafe(F.col("first_csv")).alias("is_first_csv"),
        )
    )


def find_registry_releases(
    pages: DataFrame, suffix: str = REGISTRY_SUFFIX
) -> DataFrame:
    """Return the release URL to download for each registry listing: its first CSV link, if any."""
    listings = _with_links(pages.filter(F.col("url").endswith(suffix)))
    status = (
        F.when(F.col("hrefs").isNull(), "failed")
        .when(F.col("first_csv").isNull(), "no_release")
        .otherwise("ok")
    )
    release_url = F.concat("url", field_at("hrefs", "first_csv"))
    return listings.select(
        "url", status.alias("status"), release_url.alias("release_url")
    )


def folder_tree(pages: DataFrame, root_suffix: str = ROOT_SUFFIX) -> DataFrame:
    """Find every folder reachable from a root through subfolder links, at any depth.

    Returns ``url``, ``depth``, ``status`` (ok, failed or missing), ``archives`` (distinct archive
    links), ``years`` (of the enclosing year folders) and ``ancestors`` (the lengths of the ``url``
    prefixes from which the folder is reachable, including the full URL).

    A link's target is the page URL plus the href, so every path to a folder passes through
    prefixes of its URL. A single join attaches the links between those prefixes to each folder,
    and the traversal runs within that row. The number of shuffles is independent of tree depth.
    """
    folders = materialize(_collect_linked_folders(pages, root_suffix), "listed-folders")
    prefix = F.expr("concat(substring_index(url, '/', level), '/')")
    prefixes = folders.select(
        "url",
        F.explode(F.sequence(F.lit(1), F.regexp_count("url", F.lit("/")))).alias(
            "level"
        ),
    ).select("url", prefix.alias("prefix"))
    inbound_links = folders.filter(F.size("sources") > 0).select(
        F.col("url").alias("prefix"),
        F.struct(F.length("url").alias("length"), "sources", "year").alias("step"),
    )
    steps_by_url = (
        lookup_join(prefixes, inbound_links, ["prefix"], "inner")
        .groupBy("url")
        .agg(F.sort_array(F.collect_list("step"), asc=False).alias("steps"))
    )
    traversed = with_pushdown_barrier(
        folders.join(steps_by_url, "url", "left")
        .withColumn("steps", F.coalesce("steps", F.array()))
        .withColumn("reached", _trace_ancestors(F.col("steps")))
    )

    def is_root(ancestor: Column) -> Column:
        page_exists = (ancestor["hops"] > 0) | (F.col("status") != "missing")
        return page_exists & F.left("url", ancestor["length"]).endswith(root_suffix)

    ancestors = F.array_distinct("reached.length")
    ancestor_steps = F.filter(
        "steps", lambda step: F.array_contains(ancestors, step["length"])
    )
    return traversed.select(
        "url",
        F.array_min(F.filter("reached", is_root)["hops"]).alias("depth"),
        "status",
        "archives",
        F.array_distinct(F.array_compact(ancestor_steps["year"])).alias("years"),
        ancestors.alias("ancestors"),
    ).filter(F.col("depth").isNotNull())


def count_archives(tree: DataFrame) -> DataFrame:
    """Count the distinct archives per ``folder_tree`` folder, on its page and in its subtree."""
    subtree_counts = (
        tree.select("url", "ancestors", F.explode("archives").alias("href"))
        .groupBy(F.concat("url", "href").alias("archive"))
        # Only an archive's ancestor folders can link to it, so the collected lists stay small.
        .agg(
            F.array_distinct(F.flatten(F.collect_list("ancestors"))).alias("ancestors")
        )
        .select("archive", F.explode("ancestors").alias("length"))
        .groupBy(F.left("archive", "length").alias("url"))
        .count()
    )
    return tree.join(subtree_counts, "url", "left").select(
        "url",
        "depth",
        "status",
        F.size("archives").cast("bigint").alias("own_archives"),
        F.coalesce("count", F.lit(0)).alias("all_archives"),
    )


def broken_folders(tree: DataFrame) -> DataFrame:
    """Return the roots and folders within year folders whose page is missing or failed to load."""
    is_in_scope = (F.col("depth") == 0) | (F.size("years") > 0)
    return tree.filter(is_in_scope & (F.col("status") != "ok")).select("url", "status")


def find_published_archives(tree: DataFrame) -> DataFrame:
    """Return the distinct archives whose file name specifies a quarter of their folder's year."""
    manifest = (
        tree.select("url", "archives", F.explode("years").alias("folder_year"))
        .withColumn("href", F.explode("archives"))
        .select(F.concat("url", "href").alias("file_path"), "folder_year")
    )
    return (
        filter_matching_folder_year(manifest)
        .withColumnRenamed("file_path", "url")
        .distinct()
    )


def find_pending_downloads(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the published archives to download or retry, given stored ``(url, readable)`` rows."""
    reason = F.when(F.isnull("readable"), "never_fetched").when(
        ~F.col("readable"), "unreadable"
    )
    backlog = published.join(stored, "url", "left").select(
        "url", *PERIOD_COLUMNS, reason.alias("reason")
    )
    return backlog.dropna(subset="reason")


def tag_periods(manifest: DataFrame) -> DataFrame:
    """Add the period parsed from the file name to ``(file_path, folder_year)`` rows."""
    return manifest.withColumns(
        parse_period_from_filename("file_path", fallback_year="folder_year")
    )


def filter_matching_folder_year(manifest: DataFrame) -> DataFrame:
    """Keep the files whose name has a quarter and does not conflict with the folder's year."""
    return (
        with_pushdown_barrier(tag_periods(manifest))
        .filter(F.col("trimestre").isNotNull() & (F.col("ano") == F.col("folder_year")))
        .select("file_path", *PERIOD_COLUMNS)
    )


def list_files_by_period(files: DataFrame) -> DataFrame:
    """Return one row per period with a sorted list of its files.

    The list is collected into a single value, so this is meant for human-readable reports. Jobs
    use ``filter_matching_folder_year``, which returns the same data as rows and scales to a
    manifest of any size.
    """
    return files.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("file_count"),
        F.sort_array(F.collect_list("file_path")).alias("files"),
    )


def filter_latest_periods(
    df: DataFrame, num_periods: int = NUM_LATEST_QUARTERS
) -> DataFrame:
    """Keep the latest ``num_periods`` periods in the data and add ``period_rank`` (1 is latest)."""
    latest_first = [F.desc(column) for column in PERIOD_COLUMNS]
    latest_periods = top_k(
        df.select(*PERIOD_COLUMNS).distinct(), num_periods, latest_first, "period_rank"
    )
    return df.join(F.broadcast(latest_periods), list(PERIOD_COLUMNS)).select(
        *df.columns, "period_rank"
    )


def _with_links(pages: DataFrame) -> DataFrame:
    is_csv = F.transform("hrefs", lambda href: has_extension(href, "csv"))
    parsed = with_pushdown_barrier(
        pages.select("url", links.hrefs("html").alias("hrefs"))
    )
    return parsed.withColumn("first_csv", position_of(is_csv, True))


def _collect_linked_folders(pages: DataFrame, root_suffix: str) -> DataFrame:
    """Return one row per stored or linked folder; ``sources`` holds the linking URLs' lengths."""
    href = F.col("href")
    # An empty href represents the page itself, so that its HTML is parsed only once.
    is_self_link = href == ""
    outbound_links = F.array_union(
        F.array(F.lit("")), F.filter("hrefs", links.is_subfolder)
    )
    is_year = F.col("url").endswith(root_suffix) & links.is_year_folder(href)
    page_status = F.when(F.col("hrefs").isNull(), "failed").otherwise("ok")
    archives = F.array_distinct(F.filter("hrefs", links.is_archive))
    folder_links = (
        _with_links(pages)
        .withColumn("href", F.explode(F.coalesce(outbound_links, F.array(F.lit("")))))
        .select(
            F.concat("url", href).alias("url"),
            F.when(is_self_link, page_status).alias("status"),
            F.when(is_self_link, archives).alias("archives"),
            F.when(~is_self_link, F.length("url")).alias("source"),
            F.when(is_year, F.substring_index(href, "/", 1).try_cast("int")).alias(
                "year"
            ),
        )
    )
    return folder_links.groupBy("url").agg(
        F.coalesce(F.max("status"), F.lit("missing")).alias("status"),
        F.coalesce(F.max("archives"), F.array()).alias("archives"),
        F.collect_set("source").alias("sources"),
        F.max("year").alias("year"),
    )


def _trace_ancestors(steps: Column) -> Column:
    """Traverse links backwards from ``url``, longest prefix first, into ``(length, hops)`` nodes."""

    def make_node(length: Column, hops: Column) -> Column:
        return F.struct(length.alias("length"), hops.alias("hops"))

    def add_parents(visited: Column, step: Column) -> Column:
        hops = F.array_min(
            F.filter(visited, lambda node: node["length"] == step["length"])["hops"]
        )
        parents = F.transform(
            step["sources"], lambda source: make_node(source, hops + 1)
        )
        return F.when(hops.isNull(), visited).otherwise(F.concat(visited, parents))

    return F.aggregate(
        steps, F.array(make_node(F.length("url"), F.lit(0))), add_parents
    )
