"""Approximate ledger statistics using mergeable sketches, whose size is independent of the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.money import AMOUNT_TYPE
from quarterbook.functions.text import normalize_operator_key
from quarterbook.operators.accounts import account_code
from quarterbook.operators.consolidation import with_amount, with_period
from quarterbook.operators.joins import lookup_join
from quarterbook.partitioning import with_pushdown_barrier
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources.workspace import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Below this magnitude, a double is precise to the cent.
DOUBLE_EXACT_LIMIT = 10**13


def estimate_amount_quantiles(ledger: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate amount ``QUANTILES`` per period and account level, within 1/``accuracy`` in rank.

    Every estimate is an amount present in the data. The sketch stores doubles, so estimates too
    large to be precise to the cent are resolved in a second pass.
    """
    account_level = F.length(F.trim("cd_conta_contabil")).alias("account_level")
    amounts = with_amount(with_period(ledger)).select(
        F.struct(*PERIOD_COLUMNS, account_level).alias("group"),
        F.col("valor_despesas").alias("amount"),
    )
    probabilities = list(QUANTILES.values())
    approx_quantiles = amounts.groupBy("group").agg(
        F.count("amount").alias("row_count"),
        F.percentile_approx(
            F.col("amount").cast("double"), probabilities, accuracy
        ).alias("estimates"),
    )
    estimates = materialize(
        approx_quantiles.select(
            "group", "row_count", F.posexplode("estimates").alias("index", "estimate")
        ),
        "quantile-estimates",
    )
    is_exact = F.abs("estimate") < DOUBLE_EXACT_LIMIT
    resolved = estimates.filter(is_exact).withColumn(
        "estimate", F.col("estimate").cast(AMOUNT_TYPE)
    )
    if not (inexact := estimates.filter(~is_exact)).isEmpty():
        resolved = resolved.unionByName(
            _refine_quantiles(inexact, amounts, probabilities)
        )
    quantile_columns = (
        F.max(F.when(F.col("index") == index, F.col("estimate"))).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    pivoted = resolved.groupBy("group", "row_count").agg(*quantile_columns)
    return pivoted.select("group.*", "row_count", *QUANTILES)


def _refine_quantiles(
    estimates: DataFrame, amounts: DataFrame, probabilities: list[float]
) -> DataFrame:
    """Among the amounts that round to each estimate, pick the one closest to the target rank.

    At most a few thousand distinct amounts round to the same double, which bounds the window size.
    """
    amount = F.col("amount")
    quantile_key = ["group", "row_count", "index"]
    large_amount = (
        F.when(F.abs(amount) < DOUBLE_EXACT_LIMIT, 0).otherwise(amount).alias("amount")
    )
    counts = amounts.groupBy("group", large_amount).count()
    rounded = amount.cast("double")
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(quantile_key).orderBy(F.asc_nulls_first("amount"))
    )
    reaches_target_rank = F.col("reached") >= F.lit(probabilities)[
        F.col("index")
    ] * F.col("row_count")
    return (
        lookup_join(materialize(counts, "large-amounts"), estimates, ["group"], "inner")
        .filter(rounded <= F.col("estimate"))
        .groupBy(
            *quantile_key, F.when(rounded == F.col("estimate"), amount).alias("amount")
        )
        .agg(F.sum("count").alias("rows"))
        .withColumn("reached", cumulative_count)
        .groupBy(quantile_key)
        .agg(
            F.coalesce(F.min(F.when(reaches_target_rank, amount)), F.max(amount)).alias(
                "estimate"
            )
        )
    )


def estimate_operators_per_account(ledger: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct operators per account by quarter, year and overall (~1% standard error).

    Builds a HyperLogLog sketch of 2^``precision`` registers per quarter and merges the sketches
    for the yearly and overall rollups, so the ledger is read only once.
    """
    account_operators = with_period(ledger).select(
        account_code().alias("account"),
        *PERIOD_COLUMNS,
        normalize_operator_key("reg_ans").alias("operator_id"),
    )
    span = F.when(F.isnotnull("trimestre"), "quarter").when(F.isnotnull("ano"), "year")
    grouping_sets = [["account", *PERIOD_COLUMNS], ["account", "ano"], ["account"]]
    return (
        with_pushdown_barrier(account_operators)
        .dropna()
        .groupBy("account", *PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("operator_id", precision).alias("sketch"),
        )
        .groupingSets(grouping_sets, "account", *PERIOD_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("operators"),
        )
        .select(
            "account",
            span.otherwise("all").alias("span"),
            *PERIOD_COLUMNS,
            "row_count",
            "operators",
        )
    )
