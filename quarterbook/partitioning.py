"""Partitioning helpers based on Spark's size estimates."""

import math
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.text import verbatim

# Compressed input below this size is faster to parse than to shuffle.
BYTES_PER_PARSING_TASK = 256 * 1024
# Input below this size is written with a single file per partition.
SMALL_WRITE_BYTES = 4 * 1024 * 1024
# Compressed input of this size uses a few hundred MB in a task's hash tables and sort buffers.
BYTES_PER_PORTION = 4 * 1024 * 1024
# Beyond this count, partitions grow in size unless the session configures more shuffle partitions.
MAX_PORTIONS = 20_000
# The number of partitions a task writes concurrently, and the Parquet buffer size for each.
MAX_OPEN_FILES = 48
ROW_GROUP_BYTES = 16 * 1024 * 1024

_SETTINGS_LOCK = threading.Lock()
_WRITES_LOCK = threading.Lock()
_writes_by_session = Counter()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of the largest input in the logical plan of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size = _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan())
    return size <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``rows``."""
    return _get_sql_conf(rows).numShufflePartitions()


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if the input is too small for Spark to split across all cores.

    Larger inputs and streams are returned unchanged, so this never adds a shuffle at scale.
    """
    if rows.isStreaming:
        return rows
    num_splits = 1 + estimate_input_bytes(rows) // max(
        1, _get_sql_conf(rows).filesOpenCostInBytes()
    )
    return _repartition_if_needed(rows, num_splits, keys)


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a plain file scan like ``spread``, also handling a few large unsplittable files."""
    return _repartition_if_needed(scan, scan.rdd.getNumPartitions(), scan.columns)


def repartition_by_input_size(rows: DataFrame, *keys: str, steps: int = 1) -> DataFrame:
    """Repartition by ``keys``, scaling partition count rather than partition size with the input.

    Use this for groups of only a few rows, where map-side aggregation saves nothing and makes a
    task hold its whole split in memory. Downstream aggregations and windows that include ``keys``
    need no further shuffle. A task that runs several such ``steps`` holds all their hash tables
    at once, so the target partition size is divided by ``steps``.
    """
    input_bytes = estimate_input_bytes(rows)
    configured = get_shuffle_partitions(rows)
    is_size_known = input_bytes < _get_sql_conf(rows).defaultSizeInBytes()
    required = (
        math.ceil(steps * input_bytes / BYTES_PER_PORTION)
        if is_size_known
        else configured
    )
    num_partitions = max(
        _default_parallelism(rows), min(required, max(MAX_PORTIONS, configured))
    )
    return rows.repartition(num_partitions, *map(verbatim, keys))


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition small inputs before a partitioned write to avoid creating many small files.

    Large inputs are not shuffled, since each task already has enough rows for its own files.
    """
    if partition_by and estimate_input_bytes(rows) < SMALL_WRITE_BYTES:
        return rows.repartition(_default_parallelism(rows), *partition_by)
    return rows


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers, one per partition, for partitioned writes in this context.

    By default a task buffers and sorts all its rows first. Here it sorts only the rows remaining
    once it reaches ``MAX_OPEN_FILES``. The setting is restored when the session's last such context
    exits, and a value already configured on the session is not overridden.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session = spark._jsparkSession
    with _WRITES_LOCK:
        owns_conf = (
            session in _writes_by_session or spark.conf.get(conf_key, None) is None
        )
        if owns_conf:
            spark.conf.set(conf_key, MAX_OPEN_FILES)
            _writes_by_session[session] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _WRITES_LOCK:
                _writes_by_session[session] -= 1
                if not _writes_by_session[session]:
                    del _writes_by_session[session]
                    spark.conf.unset(conf_key)


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a new Parquet directory, with memory usage independent of the rows per task."""
    options = {"parquet.block.size": ROW_GROUP_BYTES} if partition_by else {}
    with unsorted_writes(rows.sparkSession):
        rows.write.options(**options).parquet(path, partitionBy=partition_by)


@contextmanager
def state_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Use ``count`` state store partitions for streams first started in this context.

    Spark reads that number from the session's shuffle partition setting and fixes it permanently
    for the stream. ``None`` leaves the setting unchanged.
    """
    if count is None:
        yield
        return
    conf_key = "spark.sql.shuffle.partitions"
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, original_value)


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows through a no-op step that blocks predicate pushdown.

    Spark evaluates a filter on a computed column by inlining the column's whole expression at
    every reference. For columns parsed by regular expressions, that multiplies the cost of a scan.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def _repartition_if_needed(
    rows: DataFrame, num_splits: int, keys: Sequence[str]
) -> DataFrame:
    num_tasks = min(
        _default_parallelism(rows), estimate_input_bytes(rows) // BYTES_PER_PARSING_TASK
    )
    return (
        rows.repartition(num_tasks, *map(verbatim, keys))
        if num_tasks > 2 * num_splits
        else rows
    )


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
