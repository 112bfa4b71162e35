"""Ranking helpers that avoid sorting all rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.text import ColumnOrName
from quarterbook.sources.workspace import materialize


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    # The limited rows are in a single partition, where the generated ID equals the row position.
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    k: int,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def rank_all(
    df: DataFrame, order_by: Sequence[ColumnOrName], rank_col: str = "rank_no"
) -> DataFrame:
    """Rank all rows from 1 by adding a per-partition offset to each row's sorted position.

    The sorted rows are materialized because Spark resamples range boundaries on every evaluation.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": F.spark_partition_id(), "_position": F.monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "sorted-rows")
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    offset = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_last")
    offsets = partition_stats.select("_range", offset.alias("_offset"))
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        (F.col("_position") + F.col("_offset")).alias(rank_col), *df.columns
    )
