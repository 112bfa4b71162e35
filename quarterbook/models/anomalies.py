"""Anomaly scoring of filings, used to prioritize audits.

Each filing is represented by ``FEATURES``. The model stores each feature's median and spread per
operator category, both estimated from percentiles so that they are robust to outliers. A filing's
score is the Euclidean norm of its robust z-scores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.periods import utc_day
from quarterbook.models.category import get_category_labels
from quarterbook.operators.accounts import account_code
from quarterbook.operators.filings import aggregate_current_filings
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ranking import rank_all
from quarterbook.schemas import FILING_KEY
from quarterbook.sources.workspace import materialize, save

# Minimum spread per feature. A floor is needed because most filings have shares of exactly zero.
FEATURES = {
    "volume_shift": 0.1,
    "row_count_shift": 0.1,
    "spending_ratio_shift": 0.1,
    "bad_date_share": 0.03,
    "non_positive_share": 0.03,
    "unreadable_share": 0.03,
    "delay_days": 15.0,
}
# Account code prefixes for income and spending.
INCOME_CLASS, SPENDING_CLASS = "3", "4"
UNKNOWN_CATEGORY = "unknown"

# Pseudo-count of valid rows per filing, so one bad row in a tiny filing is not a 100% share.
SMOOTHING_ROWS = 10
# Distance between a normal distribution's 10th and 90th percentiles, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563


def score_filings(ledger: DataFrame, registry: DataFrame, output_dir: str) -> DataFrame:
    """Rank current filings by descending anomaly score. Saves the model to ``output_dir/model``."""
    features_df = materialize(
        build_filing_features(ledger, registry), "filing-features"
    )
    model = save(fit(features_df), f"{output_dir}/model")
    return rank_all(score(features_df, model), [F.desc("score"), *FILING_KEY])


def build_filing_features(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per current filing with its ``peer_group`` and ``FEATURES``.

    Each ``*_shift`` feature is the log ratio of a metric to its median over the operator's filings.
    """
    amount = F.col("valor_despesas")

    def log_volume(condition: Column) -> Column:
        return F.log1p(F.coalesce(F.sum(F.when(condition, F.abs(amount))), F.lit(0)))

    def smoothed_share(condition: Column) -> Column:
        return F.count_if(condition) / (F.count("*") + SMOOTHING_ROWS)

    def subtract_median(metric: str) -> Column:
        return F.col(metric) - F.median(metric).over(Window.partitionBy("operator_id"))

    log_spending, log_income = (
        log_volume(account_code().startswith(c)) for c in (SPENDING_CLASS, INCOME_CLASS)
    )
    quarter_end = F.last_day(F.make_date("ano", F.col("trimestre") * 3, F.lit(1)))
    delay_days = F.datediff(utc_day("received_at"), quarter_end)
    return (
        aggregate_current_filings(
            ledger,
            [],
            log_volume(F.lit(True)).alias("volume"),
            F.log(F.count("*")).alias("row_count"),
            (log_spending - log_income).alias("spending_ratio"),
            smoothed_share(F.col("bad_date")).alias("bad_date_share"),
            smoothed_share(amount <= 0).alias("non_positive_share"),
            smoothed_share(amount.isNull()).alias("unreadable_share"),
        )
        .withColumn("delay_days", delay_days.cast("double"))
        .withColumns(
            {
                f"{m}_shift": subtract_median(m)
                for m in ("volume", "row_count", "spending_ratio")
            }
        )
        .join(get_category_labels(registry), "operator_id", "left")
        .withColumn("peer_group", F.coalesce("label", F.lit(UNKNOWN_CATEGORY)))
        .select(*FILING_KEY, "peer_group", *FEATURES)
    )


def fit(features_df: DataFrame) -> DataFrame:
    """Compute a ``usual_<feature>`` struct of ``median`` and ``spread`` for each peer group."""

    def robust_stats(feature: str, min_spread: float) -> Column:
        # Round to limit the distinct values that the exact percentile must hold in memory.
        percentiles = F.percentile(F.round(feature, 3), [0.1, 0.5, 0.9])
        p10, median, p90 = (percentiles[index] for index in range(3))
        spread = F.greatest((p90 - p10) / NORMAL_INTERDECILE_RANGE, F.lit(min_spread))
        return F.struct(median.alias("median"), spread.alias("spread")).alias(
            f"usual_{feature}"
        )

    return features_df.groupBy("peer_group").agg(
        *(robust_stats(*item) for item in FEATURES.items())
    )


def score(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the anomaly ``score`` and its top contributing feature as ``main_reason``."""
    z_scores = {
        name: F.abs(F.col(name) - F.col(f"usual_{name}.median"))
        / F.col(f"usual_{name}.spread")
        for name in FEATURES
    }
    contributions = (
        F.struct(z.alias("far"), F.lit(name).alias("name"))
        for name, z in z_scores.items()
    )
    return lookup_join(features_df, model, ["peer_group"]).select(
        *FILING_KEY,
        "peer_group",
        F.sqrt(sum(z * z for z in z_scores.values())).alias("score"),
        F.greatest(*contributions)["name"].alias("main_reason"),
        *FEATURES,
    )
