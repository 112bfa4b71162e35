"""Idempotent sinks that write micro-batches to stored tables exactly once.

After a failure, Spark replays the last batch. A table's manifest records the last committed batch
ID and is published atomically with the data, so a replayed batch is detected and skipped.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from quarterbook.operators.joins import filter_by_keys
from quarterbook.sources.store import StoredTable


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query from the checkpoint under ``path``.

    The query triggers every ``interval``, such as ``"5 minutes"``. Without an interval, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{path}/_progress")
        .trigger(**trigger)
        .start()
    )


def append_once(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Append a batch unless it is already committed, then compact recent loads if needed."""
    if not table.includes(batch_id):
        table.append(rows, batch_id)
    table.merge_latest_loads()


class KeyedTable:
    """A merge-on-read table with one row per key, where a batch writes only the changed rows.

    Upserts are appended to a changelog, and reads keep the latest row per key. After ``max_loads``
    batches, the table is compacted to drop superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_loads: int = 16,
    ):
        self.key = list(key)
        self._columns = schema.names
        self._max_loads = max_loads
        self._log = StoredTable(
            spark,
            path,
            StructType([StructField("batch_id", LongType()), *schema.fields]),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str, key: Sequence[str]) -> Self:
        """Open an existing table for reading outside its streaming job."""
        return cls(spark, path, StoredTable.open(spark, path).schema[1:], key)

    def includes(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self._log.includes(batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._log.read()).select(self._columns)

    def groups_changed_by(self, batch_id: int, group_cols: Sequence[str]) -> DataFrame:
        """Return the latest rows of every group that the batch changed.

        ``group_cols`` must be a subset of the key columns.
        """
        changelog_df = self._log.read()
        changed_groups_df = (
            changelog_df.filter(F.col("batch_id") == batch_id)
            .select(*group_cols)
            .distinct()
        )
        return self._latest(
            filter_by_keys(changelog_df, changed_groups_df, group_cols)
        ).select(self._columns)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows of a batch by key."""
        rows = rows.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), *self._columns
        )
        if len(self._log.manifest().folders) < self._max_loads:
            # Rebalance to avoid small files: even a tiny batch spans all state store partitions.
            self._log.append(rows.hint("rebalance"), batch_id)
        else:
            self._log.replace(
                self._latest(rows.unionByName(self._log.read())), batch_id
            )

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(column for column in changelog_df.columns if column not in self.key)
        )
        latest_df = changelog_df.groupBy(self.key).agg(
            F.max_by(value_struct, "batch_id").alias("latest")
        )
        return latest_df.select(*self.key, "latest.*")
