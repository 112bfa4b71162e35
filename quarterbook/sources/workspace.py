"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import logging
import re
import shutil
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.partitioning import fits_broadcast, write_parquet
from quarterbook.sources.filesystem import HadoopFolder

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Subdirectory of the shared directory that only this process creates and writes to.
_PROCESS_SCRATCH_DIR = f"scratch-{uuid.uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, fall back to a temporary directory that is removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="quarterbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared directory that is unique across runs."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any previous output, and read them back."""
    HadoopFolder(rows.sparkSession, path).require_replaceable()
    rows.write.parquet(path, mode="overwrite")
    log.info("Saved %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once by writing them to the shared directory and reading them back.

    The result has no lineage, survives executor loss and has accurate size statistics. The
    ``partition_by`` columns come last in its schema, and filters on them prune partitions.
    """
    path = unique_shared_path(rows.sparkSession, f"{_PROCESS_SCRATCH_DIR}/{prefix}")
    if partition_by:
        write_parquet(rows, path, partition_by)
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_reliable_size_stats(rows: DataFrame, prefix: str) -> DataFrame:
    """Return an aggregate with size statistics that are reliable for choosing a join strategy.

    Spark estimates an aggregate to be about as large as its input. Unless that estimate is already
    small enough to broadcast, the rows are materialized to get their actual size.
    """
    return rows if fits_broadcast(rows) else materialize(rows, prefix)


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Delete this process's ``materialize`` output. Call only once no DataFrame depends on it."""
    HadoopFolder(spark, get_shared_dir(spark)).remove(_PROCESS_SCRATCH_DIR)
