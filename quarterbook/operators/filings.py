"""Filings and their resubmissions.

A filing is one operator's report for one quarter. It can be delivered several times, and the most
recently received delivery fully supersedes the earlier ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.money import sum_amounts
from quarterbook.functions.periods import (
    has_valid_period,
    parse_period_from_filename,
    utc_day,
)
from quarterbook.functions.text import normalize_operator_key
from quarterbook.operators.consolidation import (
    with_amount_and_flags,
    with_amount,
    with_period,
)
from quarterbook.operators.joins import MAX_HOT_KEYS, ROWS_PER_SALT_BUCKET, lookup_join
from quarterbook.partitioning import with_pushdown_barrier, repartition_by_input_size
from quarterbook.schemas import FILING_KEY
from quarterbook.sources.workspace import materialize, with_reliable_size_stats

FILING_ROW_COLUMNS = (
    *FILING_KEY,
    "source_file",
    "received_at",
    "cd_conta_contabil",
    "valor_despesas",
)


def has_filing_key() -> Column:
    """Check whether the row has an operator ID and a valid quarter. Never null."""
    return F.col("operator_id").isNotNull() & has_valid_period()


def select_filing_rows(ledger: DataFrame) -> DataFrame:
    """Project all ledger rows to ``FILING_ROW_COLUMNS``, even those without a valid filing key."""
    keyed_ledger = with_period(ledger).withColumn(
        "operator_id", normalize_operator_key("reg_ans")
    )
    return with_amount(keyed_ledger).select(*FILING_ROW_COLUMNS)


def find_skewed_operators(counts: DataFrame) -> list[str]:
    """Return the IDs of operators with filings too large to process in a single task.

    ``counts`` has the ``count`` of ledger rows per ``reg_ans`` and ``source_file``.
    """
    skewed_filings = (
        counts.withColumns(parse_period_from_filename("source_file"))
        .withColumn("operator_id", normalize_operator_key("reg_ans"))
        .groupBy(*FILING_KEY)
        .agg(F.sum(F.when(has_filing_key(), F.col("count"))).alias("count"))
        .filter(F.col("count") > ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc("count"), *FILING_KEY)
    )
    return sorted({filing.operator_id for filing in skewed_filings.take(MAX_HOT_KEYS)})


def aggregate_current_filings(
    ledger: DataFrame,
    keys: Sequence[Column],
    *agg_exprs: Column,
    fine_keys: bool = False,
    small_filings: bool = False,
) -> DataFrame:
    """Aggregate the latest delivery of each filing, grouped by filing and ``keys``.

    ``keys`` and ``agg_exprs`` may use the columns added by ``with_amount_and_flags``. Deliveries
    are aggregated first, so only the aggregates for an operator and year are colocated in one
    partition, where they can be grouped further without a shuffle. To exclude rows, give them a
    null key instead of filtering them out: they are still needed to detect superseded deliveries.

    Set ``fine_keys`` for high-cardinality keys (most rows have their own), where it is better to
    repartition before aggregating. Also set ``small_filings`` if no row belongs to an operator
    from ``find_skewed_operators``. Each filing is then sent to one partition in a single shuffle,
    and ``agg_exprs`` may use only ``valor_despesas``.
    """
    df = with_amount_and_flags(with_period(ledger)).withColumn(
        "operator_id", normalize_operator_key("reg_ans")
    )
    if fine_keys:
        key_columns = dict(zip(df.select(*keys).columns, keys))
        df = df.withColumns(key_columns)
        keys = list(key_columns)
    group_keys = [*FILING_KEY, "received_at", *keys]
    if fine_keys and small_filings:
        valid_rows = with_pushdown_barrier(
            df.select(*group_keys, "valor_despesas")
        ).filter(has_filing_key())
        aggregated = (
            repartition_by_input_size(valid_rows, *FILING_KEY, steps=2)
            .groupBy(group_keys)
            .agg(*agg_exprs)
        )
        # This sort is reused by the window below and by downstream windows ordered by the keys.
        aggregated = aggregated.sortWithinPartitions(*FILING_KEY, *keys)
    else:
        df = repartition_by_input_size(df, *FILING_KEY, *keys) if fine_keys else df
        aggregated = df.groupBy(group_keys).agg(*agg_exprs)
        aggregated = (
            with_pushdown_barrier(aggregated)
            if fine_keys
            else materialize(aggregated, "delivery-sums")
        )
        aggregated = repartition_by_input_size(
            aggregated.filter(has_filing_key()), "operator_id", "ano"
        )
    return (
        aggregated.withColumn("is_current", _is_latest())
        .filter("is_current")
        .drop("is_current")
    )


def merge_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming ``select_filing_rows`` output, keeping each filing's latest delivery.

    Incoming files must be complete. A file that is already stored is taken from the incoming side
    only, so the merge is idempotent while duplicate rows within a file are preserved.
    """
    combined = existing.withColumn("arriving", F.lit(False)).unionByName(
        incoming.withColumn("arriving", F.lit(True))
    )
    delivery_key = [*FILING_KEY, "source_file", "received_at"]
    deliveries = combined.select(*delivery_key, "arriving").distinct()
    is_preferred_side = F.col("arriving") == F.max("arriving").over(
        Window.partitionBy(delivery_key)
    )
    flagged = deliveries.withColumn("is_current", _is_latest() & is_preferred_side)
    # Superseded deliveries are usually few, so anti-joining on them avoids shuffling the rows.
    superseded = with_reliable_size_stats(
        flagged.filter(~F.col("is_current")).drop("is_current"), "replaced"
    )
    current_rows = lookup_join(
        combined.dropna(subset=delivery_key),
        superseded,
        superseded.columns,
        "left_anti",
    )
    return current_rows.select(existing.columns)


def aggregate_deliveries(ledger: DataFrame) -> DataFrame:
    """Compute the row count and total amount per filing and ``received_at``. Supports streaming."""
    return (
        with_pushdown_barrier(
            select_filing_rows(ledger).select(
                *FILING_KEY, "received_at", "valor_despesas"
            )
        )
        .filter(has_filing_key())
        .groupBy(*FILING_KEY, "received_at")
        .agg(
            F.count("*").alias("row_count"),
            sum_amounts("valor_despesas").alias("total_despesas"),
        )
    )


def latest_deliveries(totals: DataFrame) -> DataFrame:
    """Return each filing's latest delivery and replaced row count from ``aggregate_deliveries``."""
    latest = F.max(F.struct("received_at", "row_count", "total_despesas"))
    replaced_count = F.col("all_rows") - F.col("latest.row_count")
    return (
        totals.groupBy(*FILING_KEY)
        .agg(latest.alias("latest"), F.sum("row_count").alias("all_rows"))
        .select(*FILING_KEY, "latest.*", replaced_count.alias("replaced_rows"))
    )


def find_restatements(totals: DataFrame) -> DataFrame:
    """Compare the first and latest ``aggregate_deliveries`` totals of each resubmitted filing."""
    first_total, latest_total = (
        agg_func("total_despesas", "received_at") for agg_func in (F.min_by, F.max_by)
    )
    return (
        totals.groupBy(*FILING_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.datediff(
                utc_day(F.max("received_at")), utc_day(F.min("received_at"))
            ).alias("days"),
            first_total.alias("first_total"),
            latest_total.alias("latest_total"),
            (latest_total - first_total).alias("restated"),
        )
        .filter(F.col("deliveries") > 1)
    )


def _is_latest() -> Column:
    """Check whether an aggregate or delivery row has the latest ``received_at`` of its filing."""
    return F.col("received_at") == F.max("received_at").over(
        Window.partitionBy(*FILING_KEY)
    )
