"""The three standard reports over the typed expense and operator tables.

Each report aggregates expenses to one row per operator before joining names or states, so the
large table is never joined and skewed operators are partially aggregated within each task.

An operator has many rows per quarter, one per account. With ``grain="row"`` a report compares
individual rows; with ``grain="quarter"`` it compares quarterly totals, which is more informative.

Several reports can share one scan of the expenses: materialize ``quarter_figures`` with the same
grain and bound as the reports, and pass the result to each as ``figures``.
"""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.money import (
    AMOUNT_TYPE,
    OUTLIER_THRESHOLD,
    divide_to_cents,
    growth_pct,
    in_range,
    sum_amounts,
)
from quarterbook.operators.enrichment import UNKNOWN_STATE, with_report_labels
from quarterbook.operators.ranking import top_k
from quarterbook.operators.summary import quarter_totals
from quarterbook.schemas import PERIOD_COLUMNS

Grain = Literal["row", "quarter"]


def exclude_outliers(expenses: DataFrame, bound: int = OUTLIER_THRESHOLD) -> DataFrame:
    """Return the rows whose amount is strictly between ``-bound`` and ``bound``."""
    return expenses.filter(in_range("valor_despesas", bound))


def first_and_last_per_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return each key's min and max ``order_by`` values as the structs ``first`` and ``last``."""
    sort_key = F.struct(*order_by)
    return df.groupBy(key).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )


def get_operator_endpoints(expenses: DataFrame) -> DataFrame:
    """Return each operator's lowest row in its first quarter, highest in its last, and growth."""
    fields = {
        "id": "id",
        "ano": "ano",
        "trimestre": "trimestre",
        "amount": "valor_despesas",
    }
    return first_and_last_per_key(
        expenses, "cnpj", *PERIOD_COLUMNS, "valor_despesas", "id"
    ).select(
        "cnpj",
        *(
            F.col(f"{endpoint}.{field}").alias(f"{endpoint}_{name}")
            for endpoint in ("first", "last")
            for name, field in fields.items()
        ),
        growth_pct("first.valor_despesas", "last.valor_despesas").alias("growth_pct"),
    )


def quarter_figures(
    expenses: DataFrame, grain: Grain = "row", bound: int = OUTLIER_THRESHOLD
) -> DataFrame:
    """Compute the aggregates that the reports need for each operator and quarter.

    ``low`` and ``high`` are the min and max amounts. ``total_despesas`` and ``row_count`` exclude
    outliers. With ``grain="quarter"``, the quarterly total is treated as the quarter's only row.
    """
    by_quarter = _is_quarter_grain(grain)
    low_agg, high_agg = (F.sum, F.sum) if by_quarter else (F.min, F.max)
    inlier = F.when(in_range("valor_despesas", bound), F.col("valor_despesas"))
    return expenses.groupBy("cnpj", *PERIOD_COLUMNS).agg(
        low_agg("valor_despesas").alias("low"),
        high_agg("valor_despesas").alias("high"),
        sum_amounts(inlier).alias("total_despesas"),
        (F.least(F.count(inlier), F.lit(1)) if by_quarter else F.count(inlier)).alias(
            "row_count"
        ),
    )


def get_endpoint_amounts(
    expenses: DataFrame, grain: Grain = "row", figures: DataFrame | None = None
) -> DataFrame:
    """Return each operator's ``first_amount`` and ``last_amount``, from its first and last quarter.

    At row grain these are the first quarter's minimum and the last quarter's maximum. Row IDs are
    not needed, so the rows are hash-aggregated by quarter and never sorted.
    """
    figures = quarter_figures(expenses, grain) if figures is None else figures
    return figures.groupBy("cnpj").agg(
        F.min_by("low", F.struct(*PERIOD_COLUMNS))
        .try_cast(AMOUNT_TYPE)
        .alias("first_amount"),
        F.max_by("high", F.struct(*PERIOD_COLUMNS))
        .try_cast(AMOUNT_TYPE)
        .alias("last_amount"),
    )


def top_growth(
    expenses: DataFrame,
    operators: DataFrame,
    grain: Grain = "row",
    k: int = 5,
    bound: int = OUTLIER_THRESHOLD,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` operators by percentage growth from their first to their last quarter.

    Row grain compares the first quarter's minimum with the last quarter's maximum. An operator is
    excluded if its first amount is not positive or if either amount is an outlier.
    """
    first = F.col("primeira_despesa")
    last = F.col("ultima_despesa")
    endpoints = (
        get_endpoint_amounts(expenses, grain, figures)
        .withColumnsRenamed(
            {"first_amount": "primeira_despesa", "last_amount": "ultima_despesa"}
        )
        .filter((first > 0) & in_range(first, bound) & in_range(last, bound))
    )
    growth = divide_to_cents((last - first) * 100, first).cast(AMOUNT_TYPE)
    top_operators = top_k(
        endpoints.withColumn("crescimento_percentual", growth),
        k,
        [F.desc("crescimento_percentual"), "cnpj"],
    )
    return (
        with_report_labels(top_operators, operators, summed=True)
        .select(
            "rank_no", "cnpj", "razao_social", first, last, "crescimento_percentual"
        )
        .orderBy("rank_no")
        .limit(k)
    )


def compute_operator_totals(
    expenses: DataFrame,
    bound: int = OUTLIER_THRESHOLD,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Compute each operator's ``total_despesas`` across all periods, excluding outliers."""
    amounts = (
        exclude_outliers(expenses, bound)
        if figures is None
        else _select_quarter_sums(figures)
    )
    return amounts.groupBy("cnpj").agg(
        sum_amounts("valor_despesas").alias("total_despesas")
    )


def compute_state_totals(operator_totals: DataFrame, operators: DataFrame) -> DataFrame:
    """Roll up ``compute_operator_totals`` by state: total, operator count and mean per operator."""
    state_totals = (
        with_report_labels(operator_totals, operators, summed=True)
        .groupBy("uf")
        .agg(
            sum_amounts("total_despesas").alias("total_despesas"),
            F.count("*").alias("qtd_operadoras"),
        )
    )
    mean = divide_to_cents(F.col("total_despesas"), F.col("qtd_operadoras"))
    return state_totals.withColumn("media_por_operadora_na_uf", mean)


def state_distribution(
    expenses: DataFrame,
    operators: DataFrame,
    k: int = 5,
    bound: int = OUTLIER_THRESHOLD,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` states by total expenses, excluding operators without a state."""
    states = compute_state_totals(
        compute_operator_totals(expenses, bound, figures), operators
    )
    return top_k(
        states.filter(F.col("uf") != UNKNOWN_STATE), k, [F.desc("total_despesas"), "uf"]
    )


def compute_overall_total(df: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """Return a single row with the count of non-null amounts and their exact sum.

    Pass ``figures`` only if ``df`` has been filtered with ``exclude_outliers``.
    """
    count = F.count("valor_despesas")
    if figures is not None:
        df = _select_quarter_sums(figures)
        count = F.coalesce(F.sum("row_count"), F.lit(0))
    return df.agg(
        count.alias("row_count"), sum_amounts("valor_despesas").alias("total_despesas")
    )


def exceeds_mean(df: DataFrame, figures: DataFrame | None = None) -> Column:
    """Return whether a row's amount is strictly above the exact mean of ``df``.

    An amount in whole cents exceeds the mean if and only if it exceeds the mean floored to cents.
    That threshold comes from a scalar subquery, so every task receives it as a constant.
    """
    total = F.col("total_despesas").cast("decimal(34,2)")
    count = F.nullif("row_count", F.lit(0))
    threshold = ((total - F.pmod(total, count * Decimal("0.01"))) / count).cast(
        "decimal(34,2)"
    )
    return (
        F.col("valor_despesas")
        > compute_overall_total(df, figures).select(threshold).scalar()
    )


def count_above_mean(
    df: DataFrame, at_least: int = 2, figures: DataFrame | None = None
) -> DataFrame:
    """Count above-mean and total rows for operators with ``at_least`` above the overall mean."""
    return (
        df.withColumn("above", exceeds_mean(df, figures))
        .groupBy("cnpj")
        .agg(
            F.count_if("above").alias("trimestres_acima_media"),
            F.count("*").alias("total_trimestres"),
        )
        .filter(F.col("trimestres_acima_media") >= at_least)
    )


def above_average(
    expenses: DataFrame,
    operators: DataFrame,
    grain: Grain = "row",
    k: int = 20,
    at_least: int = 2,
    bound: int = OUTLIER_THRESHOLD,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` operators most often above the overall mean (``at_least`` times or more)."""
    amounts = exclude_outliers(expenses, bound)
    if _is_quarter_grain(grain):
        amounts = quarter_totals(amounts).withColumnRenamed(
            "total_despesas", "valor_despesas"
        )
    counts = count_above_mean(amounts, at_least, figures)
    labeled_counts = with_report_labels(counts, operators, summed=True).select(
        "cnpj", "razao_social", "trimestres_acima_media", "total_trimestres"
    )
    return top_k(
        labeled_counts, k, [F.desc("trimestres_acima_media"), "razao_social", "cnpj"]
    )


def label_expenses(
    expenses: DataFrame, operators: DataFrame, bound: int = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return non-outlier rows with the operator's name and state and a 0/1 ``acima_media`` flag."""
    inliers = exclude_outliers(expenses, bound)
    above_mean_flag = exceeds_mean(inliers).cast("int").alias("acima_media")
    return with_report_labels(inliers, operators).select(
        "id", "cnpj", "razao_social", "uf", "valor_despesas", above_mean_flag
    )


def _select_quarter_sums(figures: DataFrame) -> DataFrame:
    """Keep ``quarter_figures`` with in-range amounts and rename the total to ``valor_despesas``."""
    return figures.filter("row_count > 0").withColumnRenamed(
        "total_despesas", "valor_despesas"
    )


def _is_quarter_grain(grain: Grain) -> bool:
    if grain not in ("row", "quarter"):
        raise ValueError(f"The grain must be 'row' or 'quarter', not {grain!r}")
    return grain == "quarter"
