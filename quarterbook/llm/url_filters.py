"""Point-in-time filtering of web captures against URL lists, using only DataFrame functions.

Each list is a changelog with these columns:

- ``list_name``: the name of the list, such as ``gambling``
- ``pattern``: a domain, which also matches its subdomains, or a domain and path, which also
  matches its subpaths. Scheme, user info, port, query, fragment and host case are ignored.
- ``action``: ``block``, ``allow`` or ``remove``, effective from ``effective_at``
- ``expires_at``: when the entry expires, or null

Changes are converted to validity intervals, and each capture is joined to the intervals active at
its fetch time. The most specific entry takes precedence: longest host, then longest path, then
``block`` over ``allow``.

Edge cases: changes without a pattern, date or known action are ignored. When changes to an entry
share a timestamp, ``block`` overrides ``allow``, which overrides ``remove``. A capture without a
host or fetch time matches nothing and is not blocked. Each capture row is returned exactly once,
and duplicates are preserved. An empty list blocks nothing. Input columns named in
``VERDICT_COLUMNS`` are overwritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.operators.joins import lookup_join
from quarterbook.partitioning import with_pushdown_barrier
from quarterbook.sources.workspace import materialize

# In ascending order of precedence.
ACTIONS = ["remove", "allow", "block"]
VERDICT_COLUMNS = ("blocked", "list_name", "entry", "valid_from", "valid_to")

# Matches the scheme, user info, host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"
)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert the changelog to ``(list_name, entry, action, valid_from, valid_to)`` intervals.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for an open-ended interval.
    """
    host_labels, path_segments = _parse_url(F.col("pattern"))
    precedence = F.array_position(F.lit(ACTIONS), F.lower("action"))
    tiebreak_key = F.struct(
        "precedence", F.isnull("expires_at").alias("lasts"), "expires_at"
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("list_name", "entry").orderBy("valid_from")
    )
    return (
        changes.filter(F.size(host_labels) > 0)
        .select(
            "list_name",
            _format_entry(host_labels, path_segments).alias("entry"),
            F.col("effective_at").alias("valid_from"),
            precedence.cast("int").alias("precedence"),
            "expires_at",
        )
        .filter("valid_from IS NOT NULL AND precedence > 0")
        .groupBy("list_name", "entry", "valid_from")
        .agg(F.max(tiebreak_key).alias("change"))
        .select(
            "list_name",
            "entry",
            F.element_at(F.lit(ACTIONS), F.col("change.precedence")).alias("action"),
            "valid_from",
            F.least(next_valid_from, "change.expires_at").alias("valid_to"),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
    )


def flag_blocked_captures(
    captures: DataFrame, changes: DataFrame, period_days: int = 90
) -> DataFrame:
    """Add ``blocked`` and the deciding list entry to each capture (``url``, ``fetched_at``).

    The join key is the entry plus a time bucket of ``period_days``, so a capture is compared only
    with intervals near its fetch time, however long the entry's history is. Skewed hosts are
    split across tasks.
    """
    intervals = materialize(build_validity_intervals(changes), "url-intervals")
    fetches = captures.select("url", "fetched_at").dropna()
    period = _time_bucket(F.col("fetched_at"), period_days).alias("period")
    # Safe to collect: one value per time bucket with a capture, bounded by the date range.
    periods = [row.period for row in fetches.select(period).distinct().collect()]
    first_period, last_period = (
        _time_bucket(F.col(bound), period_days) for bound in ("valid_from", "valid_to")
    )
    overlapping_periods = F.filter(
        F.lit(periods).cast("array<bigint>"),
        lambda p: p.between(first_period, F.coalesce(last_period, p)),
    )
    bucketed_intervals = materialize(
        intervals.withColumn("period", F.explode(overlapping_periods)), "url-periods"
    )

    candidates = _explode_candidate_entries(fetches, intervals).withColumn(
        "period", period
    )
    active_matches = lookup_join(
        candidates, bucketed_intervals, ["entry", "period"], "inner"
    ).filter("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    verdicts = (
        active_matches.withColumn("blocked", F.col("action") == "block")
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct("labels", "depth", *VERDICT_COLUMNS)).alias("deciding"))
        .select("url", "fetched_at", *(f"deciding.{name}" for name in VERDICT_COLUMNS))
    )
    packed_captures = captures.drop(*VERDICT_COLUMNS).select(
        "url", "fetched_at", F.struct("*").alias("row")
    )
    flagged = lookup_join(
        packed_captures, materialize(verdicts, "url-verdicts"), ["url", "fetched_at"]
    )
    return flagged.fillna({"blocked": False}).select("row.*", *VERDICT_COLUMNS)


def drop_blocked(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop captures that were blocked at fetch time, preserving the input columns."""
    packed_captures = captures.select(
        "url", "fetched_at", F.struct("*").alias("capture")
    )
    return (
        flag_blocked_captures(packed_captures, changes)
        .filter("NOT blocked")
        .select("capture.*")
    )


def _explode_candidate_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into the entries that could match it, for the shapes the lists use.

    A shape is a count of host ``labels`` and a path ``depth``; there are a few dozen at most.
    """
    host_labels, path_segments = _parse_url(F.col("entry"))
    shapes = (
        intervals.select(F.size(host_labels), F.size(path_segments))
        .distinct()
        .collect()
    )
    num_labels = F.col("shape")[0]
    depth = F.col("shape")[1]
    parsed = fetches.withColumns(
        dict(zip(("hosts", "paths"), _parse_url(F.col("url"))))
    )
    shapes_array = F.array(*(F.lit(list(shape)) for shape in shapes)).cast(
        "array<array<int>>"
    )
    return (
        with_pushdown_barrier(parsed)
        .withColumn("shape", F.explode(shapes_array))
        .filter((num_labels <= F.size("hosts")) & (depth <= F.size("paths")))
        .select(
            "url",
            "fetched_at",
            num_labels.alias("labels"),
            depth.alias("depth"),
            _format_entry(
                F.slice("hosts", -num_labels, num_labels), F.slice("paths", 1, depth)
            ).alias("entry"),
        )
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""
    host = F.regexp_extract(url, _URL_PATTERN, 1)
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    host_labels = F.regexp_extract_all(F.lower(host), F.lit(r"[^.*]+"), 0)
    return host_labels, F.array_remove(F.split(path, "/"), "")


def _format_entry(host_labels: Column, path_segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(host_labels, "."), path_segments)


def _time_bucket(timestamp: Column, days: int) -> Column:
    return F.floor(F.unix_seconds(timestamp.cast("timestamp")) / (days * 86_400))
