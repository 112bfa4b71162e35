"""Streaming file sources over the landing directories that receive deliveries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarterbook.partitioning import spread, state_partitions, write_parquet
from quarterbook.sources.filesystem import HadoopFolder


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files under ``path`` recursively, reading each once regardless of its age."""
    return (
        spark.readStream.schema(schema)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .parquet(path)
    )


class StreamReplay:
    """Replays a stored table through a streaming job, to backfill it and to test its recovery.

    Rows are hash-partitioned into ``num_deliveries`` deliveries, so every file, filing and period
    is spread across all of them. Build the job on ``stream``, then pass its ``start`` method to
    ``run``.
    """

    def __init__(self, rows: DataFrame, path: str, num_deliveries: int = 3):
        spark = rows.sparkSession
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        delivery_id = F.pmod(F.xxhash64(*rows.columns), F.lit(num_deliveries))
        partitioned_df = spread(rows, *rows.columns).withColumn("delivery", delivery_id)
        write_parquet(partitioned_df, f"{path}/held", ["delivery"])
        HadoopFolder(spark, f"{path}/inbox").create()
        files_per_delivery = math.ceil(
            self._folder.count("held/*/*.parquet") / num_deliveries
        )
        self.stream = read_file_stream(
            spark, f"{path}/inbox", rows.schema, max(1, files_per_delivery)
        )

    def run(
        self, start_query: Callable[[], StreamingQuery], partitions: int | None = None
    ) -> None:
        """Run the job to completion on all but the last delivery, then restart it for the last.

        ``partitions`` sets the number of state store partitions and defaults to the session's
        shuffle partitions.
        """
        staged_dirs = self._folder.glob("held/delivery=*")
        for delivery_dirs in (staged_dirs[:-1], staged_dirs[-1:]):
            for delivery_dir in delivery_dirs:
                self._folder.rename(
                    delivery_dir,
                    delivery_dir.replace("held/delivery=", "inbox/delivery-"),
                )
            with state_partitions(self._spark, partitions):
                query = start_query()
            query.awaitTermination()
