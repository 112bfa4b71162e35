"""Time series analyses of the typed expense table.

Each analysis first aggregates by operator and period. Per-operator windows and arrays therefore
hold one row per calendar quarter, regardless of how many expense rows the operator has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.money import (
    TOTAL_TYPE,
    array_median,
    growth_pct,
    in_range,
    sum_amounts,
    zero_if_null,
)
from quarterbook.functions.periods import (
    has_valid_period,
    period_index,
    quarter_of_index,
    year_of_index,
)
from quarterbook.operators.enrichment import with_report_labels, with_operator_columns
from quarterbook.operators.ranking import top_k_per_group
from quarterbook.operators.reports import first_and_last_per_key, exclude_outliers
from quarterbook.operators.summary import quarter_totals
from quarterbook.schemas import PERIOD_COLUMNS


def latest_period_index(expenses: DataFrame) -> Column:
    """Return the ``period_index`` of the table's latest quarter as a scalar subquery."""
    return expenses.agg(F.max(period_index())).scalar()


def exclude_latest_period(expenses: DataFrame) -> DataFrame:
    """Return the rows that precede the table's latest quarter."""
    return expenses.filter(period_index() < latest_period_index(expenses))


def compute_quarterly_changes(expenses: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter growth, year-over-year growth and year-to-date totals.

    Gaps are not filled: a comparison with an unreported quarter is null. Quarters outside
    1 to 4 are excluded from both sides of a comparison.
    """
    is_valid_period = has_valid_period()
    period_window = Window.partitionBy("cnpj").orderBy(period_index())
    ytd_window = Window.partitionBy("cnpj", "ano").orderBy("trimestre")

    def lagged_total(quarters: int) -> Column:
        base = F.sum(F.when(is_valid_period, F.col("total_despesas")))
        return F.when(
            is_valid_period, base.over(period_window.rangeBetween(-quarters, -quarters))
        )

    def growth_over(base_col: str) -> Column:
        return F.when(F.col(base_col) > 0, growth_pct(base_col, "total_despesas"))

    return (
        quarter_totals(exclude_outliers(expenses))
        .withColumns(
            {"previous_total": lagged_total(1), "year_ago_total": lagged_total(4)}
        )
        .withColumns(
            {
                "quarter_growth_pct": growth_over("previous_total"),
                "year_growth_pct": growth_over("year_ago_total"),
                "year_to_date": F.sum("total_despesas").over(ytd_window),
            }
        )
    )


def growth_between_quarters(totals: DataFrame) -> DataFrame:
    """Compute each operator's growth from its first to its latest row in ``quarter_totals``."""
    fields = {"ano": "ano", "trimestre": "trimestre", "total": "total_despesas"}
    first = F.col("first.total_despesas")
    last = F.col("last.total_despesas")
    is_comparable = (first > 0) & in_range(first) & in_range(last)
    return first_and_last_per_key(totals, "cnpj", *fields.values()).select(
        "cnpj",
        *(
            F.col(f"{prefix}.{field}").alias(f"{prefix}_{name}")
            for prefix in ("first", "last")
            for name, field in fields.items()
        ),
        F.when(is_comparable, growth_pct(first, last)).alias("growth_pct"),
    )


def fit_expense_trends(expenses: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Fit a least-squares line to each operator's quarterly totals (slope: amount per quarter)."""
    total = F.col("total_despesas").cast("double")
    index = period_index()
    slope = F.regr_slope(total, index)
    r_squared = F.try_divide(slope * F.regr_sxy(total, index), F.regr_syy(total, index))
    has_variance = F.min("total_despesas") < F.max("total_despesas")
    mean_index_offset = (F.sum(index) - F.min(index) * F.count("*")) / F.count("*")
    return (
        quarter_totals(exclude_outliers(expenses))
        .groupBy("cnpj")
        .agg(
            F.count("*").alias("quarters"),
            slope.alias("slope"),
            (F.avg(total) - slope * mean_index_offset).alias("intercept"),
            F.when(has_variance, F.least(r_squared, F.lit(1.0))).alias("r_squared"),
        )
        .filter(F.col("quarters") >= min_quarters)
    )


def find_outlier_quarters(
    expenses: DataFrame, mad_threshold: int = 5, min_quarters: int = 4
) -> DataFrame:
    """Find outliers in each operator's quarterly totals by median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the operator's median.
    """
    # Lower the precision to leave room for the half and quarter cents the two medians can produce.
    total = F.col("total_despesas").cast("decimal(30,2)").alias("total_despesas")
    median = F.col("median_total")
    abs_deviations = F.transform(
        "quarters.total_despesas", lambda value: F.abs(value - median)
    )
    return (
        quarter_totals(expenses)
        .groupBy("cnpj")
        .agg(F.collect_list(F.struct(*PERIOD_COLUMNS, total)).alias("quarters"))
        .filter(F.size("quarters") >= min_quarters)
        .withColumn("median_total", array_median(F.col("quarters.total_despesas")))
        .withColumn("median_deviation", array_median(abs_deviations))
        .select("cnpj", F.inline("quarters"), "median_total", "median_deviation")
        .filter(
            F.abs(F.col("total_despesas") - median)
            > mad_threshold * F.col("median_deviation")
        )
        .withColumns(
            {
                "total_despesas": F.col("total_despesas").cast(TOTAL_TYPE),
                "median_total": median.cast("double"),
                "median_deviation": F.col("median_deviation").cast("double"),
            }
        )
    )


def find_filing_gaps(expenses: DataFrame) -> DataFrame:
    """Find runs of missing quarters between each operator's first quarter and the table's last."""
    reported = expenses.select("cnpj", period_index().alias("index")).distinct()
    start, end = F.col("index") + 1, F.col("end")
    next_index = F.lead("index").over(Window.partitionBy("cnpj").orderBy("index"))
    return (
        reported.withColumn("next", next_index)
        .withColumn("end", F.coalesce(F.col("next") - 1, latest_period_index(expenses)))
        .filter(start <= end)
        .select(
            "cnpj",
            year_of_index(start).alias("from_ano"),
            quarter_of_index(start).alias("from_trimestre"),
            year_of_index(end).alias("to_ano"),
            quarter_of_index(end).alias("to_trimestre"),
            (end - start + 1).alias("missing_quarters"),
            F.col("next").isNotNull().alias("resumed"),
        )
    )


def rollup_by_state_and_category(
    expenses: DataFrame, operators: DataFrame
) -> DataFrame:
    """Aggregate total and suspect expenses over a cube of state, category and year."""
    dimensions = ("uf", "modalidade", "ano")
    by_operator_year = (
        exclude_outliers(expenses)
        .groupBy("cnpj", "ano")
        .agg(
            sum_amounts("valor_despesas").alias("total_despesas"),
            sum_amounts(F.when(F.col("suspeito"), F.col("valor_despesas"))).alias(
                "suspect_total"
            ),
            F.count("*").alias("row_count"),
        )
    )
    flags = [f"by_{name}" for name in dimensions]
    measures = {
        "total_despesas": sum_amounts("total_despesas"),
        "suspect_total": sum_amounts("suspect_total"),
        "row_count": F.sum("row_count"),
        "qtd_operadoras": F.count_distinct("cnpj"),
    }
    return (
        with_operator_columns(
            by_operator_year, operators, "uf", "modalidade", summed=True
        )
        .cube(*dimensions)
        .agg(
            *(
                (F.grouping(name) == 0).alias(flag)
                for name, flag in zip(dimensions, flags)
            ),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*flags, *dimensions, *measures)
    )


def top_operators_per_state(
    expenses: DataFrame, operators: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` spenders per state and quarter, with their share of the state total."""
    group_cols = ["uf", *PERIOD_COLUMNS]
    totals = with_report_labels(
        quarter_totals(exclude_outliers(expenses)), operators, summed=True
    )
    top_operators = top_k_per_group(
        totals, k, group_cols, [F.desc("total_despesas"), "cnpj"]
    )
    state_totals = totals.groupBy(group_cols).agg(
        sum_amounts("total_despesas").alias("state_total")
    )
    share = F.col("total_despesas").cast("double") / F.col("state_total").cast("double")
    return top_operators.join(state_totals, group_cols).select(
        *group_cols,
        "rank_no",
        "cnpj",
        "razao_social",
        "total_despesas",
        "state_total",
        F.when(F.col("state_total") > 0, share).alias("share"),
    )


def build_operator_profiles(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Build one record per operator in either table, with its details and quarterly history."""
    is_in_range = in_range("valor_despesas")
    quarter = F.struct(*PERIOD_COLUMNS, "total", "row_count", "suspect_rows")
    histories = (
        expenses.groupBy(F.trim("cnpj").alias("operator_id"), *PERIOD_COLUMNS)
        .agg(
            sum_amounts(F.when(is_in_range, F.col("valor_despesas"))).alias("total"),
            F.count_if(is_in_range).alias("row_count"),
            F.count_if(is_in_range & F.col("suspeito")).alias("suspect_rows"),
        )
        .groupBy("operator_id")
        .agg(
            sum_amounts("total").alias("total_despesas"),
            F.sort_array(F.collect_list(F.when(F.col("row_count") > 0, quarter))).alias(
                "history"
            ),
        )
    )
    details = operators.select(
        F.col("registro_operadora").alias("operator_id"),
        F.lit(True).alias("in_master"),
        F.col("cnpj").alias("tax_id"),
        "razao_social",
        "modalidade",
        "uf",
    )
    return details.join(histories, "operator_id", "full").withColumns(
        {
            "in_master": F.col("in_master").isNotNull(),
            "total_despesas": zero_if_null("total_despesas"),
            "history": F.coalesce("history", F.array()),
        }
    )


def draw_audit_sample(expenses: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``size`` rows per quarter and suspect flag.

    Rows are ordered by a hash of ``seed`` and ``id``, so the sample is independent of the table's
    physical layout, and adding rows does not change the relative order of existing ones.
    """
    stratum_cols = [*PERIOD_COLUMNS, "suspeito"]
    hashed = expenses.withColumn("ticket", F.xxhash64(F.lit(seed), "id"))
    sampled = top_k_per_group(hashed, size, stratum_cols, ["ticket", "id"], "draw_no")
    stratum_sizes = expenses.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "draw_no", "stratum_rows", "id", "cnpj", "valor_despesas"
    )
