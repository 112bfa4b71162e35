"""Next-quarter forecasts of each operator's total expenses.

Totals are log-transformed, so that operators of all sizes share one model, and seasonally adjusted
per calendar quarter. The forecast is the median of the last four quarters, corrected by a linear
regression on recent quarters' deviations from that median. Deviations are clipped so that a rare
spike cannot dominate the fit or the forecast.
"""

import logging
from dataclasses import asdict, dataclass
from itertools import accumulate
from statistics import fmean

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarterbook.functions.money import array_median
from quarterbook.functions.periods import period_index, quarter_of_index
from quarterbook.operators.history import latest_period_index
from quarterbook.operators.reports import exclude_outliers
from quarterbook.operators.summary import quarter_totals
from quarterbook.sources.filesystem import HadoopFolder
from quarterbook.sources.workspace import materialize, save

log = logging.getLogger(__name__)

NUM_LAGS = 12
MAX_DEVIATION = 0.5
MAX_STEP = 1.0
# Parameters are rounded so that floating-point summation order cannot change a forecast.
ROUNDING_DIGITS = 6

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class ForecastModel:
    """Seasonal effects for Q1 to Q4 and regression weights for the lags, most recent first.

    ``examples`` is the number of training examples. If it is zero, no correction is applied.
    """

    seasons: list[float]
    weights: list[float]
    intercept: float
    examples: int

    @classmethod
    def fit(cls, totals: DataFrame) -> "ForecastModel":
        """Fit the model on ``(cnpj, index, total_despesas)`` rows."""
        seasonal_effects = _estimate_seasonal_effects(totals)
        train_df = (
            _with_features(totals, seasonal_effects)
            .dropna(subset="label")
            .select(array_to_vector(F.col("lags")).alias("features"), "label")
            .persist()
        )
        try:
            if not (num_examples := train_df.count()):
                log.warning(
                    "No operator has two quarters in a row; forecasts are plain medians"
                )
                return cls(seasonal_effects, [0.0] * NUM_LAGS, 0.0, examples=0)
            regression = LinearRegression(solver="normal", regParam=0.001).fit(train_df)
        finally:
            train_df.unpersist()
        weights = [
            round(float(weight), ROUNDING_DIGITS) for weight in regression.coefficients
        ]
        return cls(
            seasonal_effects,
            weights,
            round(regression.intercept, ROUNDING_DIGITS),
            num_examples,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForecastModel":
        """Load the model that ``backtest`` saved to ``path``."""
        return cls(**HadoopFolder(spark, path).read_json(MODEL_FILE))

    def predict(self, totals: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the forecast for the quarter after each row.

        Falls back to the latest total if the operator has no positive total in the last year.
        """
        terms = F.zip_with(
            "lags", F.lit(self.weights), lambda lag, weight: lag * weight
        )
        correction = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        forecast = F.exp(
            F.col("anchor")
            + correction
            + _lookup_seasonal_effect(self.seasons, F.col("index") + 1)
        )
        predicted = F.coalesce(forecast, F.col("total_despesas").cast("double"))
        features_df = _with_features(totals, self.seasons)
        return features_df.select(*totals.columns, predicted.alias("predicted"))


def backtest(expenses: DataFrame, output_dir: str) -> DataFrame:
    """Hold out the latest quarter and forecast it from the earlier quarters.

    Saves the model to the new directory ``output_dir``. ``output_dir/errors`` holds the median
    relative error of the model and of a naive ``baseline`` that repeats the previous quarter.
    """
    age = latest_period_index(expenses) - period_index()
    totals = quarter_totals(exclude_outliers(expenses)).select(
        "cnpj", period_index().alias("index"), "total_despesas", age.alias("age")
    )
    totals = materialize(totals, "quarter-totals")
    history = totals.filter("age > 0")
    model = ForecastModel.fit(history)
    HadoopFolder(expenses.sparkSession, output_dir).publish_json(
        MODEL_FILE, asdict(model)
    )

    actuals = totals.filter("age = 0").select(
        "cnpj", F.col("total_despesas").alias("actual")
    )
    forecasts = (
        model.predict(history)
        .filter("age = 1")
        .join(actuals, "cnpj", "left")
        .select(
            "cnpj", F.col("total_despesas").alias("baseline"), "actual", "predicted"
        )
    )
    forecasts = save(forecasts, f"{output_dir}/forecasts")
    save(compute_median_errors(forecasts), f"{output_dir}/errors")
    return forecasts


def compute_median_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the model and baseline median relative errors on positive actuals."""
    actual = F.col("actual").cast("double")
    return forecasts.filter(actual > 0).agg(
        F.count("*").alias("operators"),
        *(
            F.percentile_approx(F.abs(F.col(name) - actual) / actual, 0.5).alias(
                f"{name}_error"
            )
            for name in ("predicted", "baseline")
        ),
    )


def _estimate_seasonal_effects(totals: DataFrame) -> list[float]:
    """Return the cumulative sum of each calendar quarter's mean log difference, net of drift."""
    log_total = F.log("total_despesas")
    log_diffs = totals.select(
        quarter_of_index(F.col("index")).alias("quarter"),
        _clip(log_total - _shift_by_quarters(log_total, -1), MAX_STEP).alias("step"),
    )
    mean_by_quarter = dict(
        log_diffs.dropna().groupBy("quarter").agg(F.avg("step")).collect()
    )
    mean_diffs = [mean_by_quarter.get(quarter, 0.0) for quarter in (1, 2, 3, 4)]
    drift = fmean(mean_diffs)
    return [
        round(effect, ROUNDING_DIGITS)
        for effect in accumulate(diff - drift for diff in mean_diffs)
    ]


def _with_features(totals: DataFrame, seasonal_effects: list[float]) -> DataFrame:
    """Add the rolling median ``anchor``, ``lags`` up to each row and the next-quarter ``label``."""

    def clipped_deviation(level: Column) -> Column:
        return _clip(level - F.col("anchor"), MAX_DEVIATION)

    level = F.col("level")
    lagged_levels = F.array(
        *(_shift_by_quarters(level, -lag) for lag in range(NUM_LAGS))
    )
    return (
        totals.withColumn(
            "level",
            F.log("total_despesas")
            - _lookup_seasonal_effect(seasonal_effects, F.col("index")),
        )
        .withColumns({"lags": lagged_levels, "label": _shift_by_quarters(level, 1)})
        .withColumn("anchor", array_median(F.array_compact(F.slice("lags", 1, 4))))
        .withColumns(
            {
                "lags": F.transform(
                    "lags", lambda lag: F.coalesce(clipped_deviation(lag), F.lit(0.0))
                ),
                "label": clipped_deviation(F.col("label")),
            }
        )
    )


def _operator_window() -> WindowSpec:
    return Window.partitionBy("cnpj").orderBy("index")


def _shift_by_quarters(value: Column, quarters: int) -> Column:
    return F.max(value).over(_operator_window().rangeBetween(quarters, quarters))


def _lookup_seasonal_effect(seasonal_effects: list[float], index: Column) -> Column:
    return F.element_at(F.lit(seasonal_effects), quarter_of_index(index))


def _clip(value: Column, limit: float) -> Column:
    return F.when(F.abs(value) > limit, F.signum(value) * limit).otherwise(value)
