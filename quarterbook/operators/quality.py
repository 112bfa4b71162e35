"""Data quality reports on defects in the source data and their impact on totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.money import in_range, parse_dot_amount, sum_amounts
from quarterbook.functions.periods import utc_day
from quarterbook.functions.text import is_operator_id, normalize_operator_key, strip
from quarterbook.operators import loading
from quarterbook.operators.consolidation import (
    with_amount_and_flags,
    with_amount,
    with_period,
)
from quarterbook.operators.joins import has_hot_key, lookup_join
from quarterbook.operators.validation import add_validation_flags
from quarterbook.partitioning import repartition_by_input_size
from quarterbook.schemas import LEDGER_COLUMNS, PERIOD_COLUMNS

# This many rows are a small fraction of a partition, so one task can process them without salting.
MAX_UNSLICED_ROWS = 20_000


def count_registry_keys(registry: DataFrame) -> DataFrame:
    """Count the registry rows (``listings``) for each non-null normalized ``operator_id``."""
    keys = registry.select(
        normalize_operator_key("registro_operadora").alias("operator_id")
    ).dropna()
    return keys.groupBy("operator_id").agg(F.count("*").alias("listings"))


def compute_filing_quality(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the rows with each defect per ledger file. A row can have several defects."""
    amount = F.col("valor_despesas")
    defects = {
        "suspect_rows": F.col("suspeito"),
        "bad_date_rows": F.col("bad_date"),
        "zero_rows": amount == 0,
        "negative_rows": amount < 0,
        "null_amount_rows": amount.isNull(),
        "outlier_rows": ~in_range(amount),
    }
    by_operator = (
        with_amount_and_flags(with_period(ledger))
        .groupBy("source_file", *PERIOD_COLUMNS, "reg_ans")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(check).alias(name) for name, check in defects.items()),
        )
        .withColumn("operator_id", strip("reg_ans"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_valid_id = is_operator_id("operator_id")
    return (
        lookup_join(by_operator, count_registry_keys(registry), ["operator_id"])
        .groupBy("source_file", *PERIOD_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            *(F.sum(name).alias(name) for name in defects),
            count_rows_where(~is_valid_id).alias("invalid_id_rows"),
            count_rows_where(is_valid_id & F.isnull("listings")).alias(
                "unregistered_rows"
            ),
        )
    )


def count_arrivals_by_file(ledger: DataFrame) -> DataFrame:
    """Count rows, suspect rows and malformed IDs per UTC day and file. Supports streaming input."""
    return (
        with_amount_and_flags(with_period(ledger))
        .groupBy(
            utc_day("received_at").alias("arrival_day"), *PERIOD_COLUMNS, "source_file"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("suspeito").alias("suspect_rows"),
            F.count_if(~is_operator_id(strip("reg_ans"))).alias("invalid_id_rows"),
        )
    )


def arrivals_by_day(by_file: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_arrivals_by_file`` by day and period, adding a file count."""
    return by_file.groupBy("arrival_day", *PERIOD_COLUMNS).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("suspect_rows").alias("suspect_rows"),
        F.sum("invalid_id_rows").alias("invalid_id_rows"),
    )


def find_unmatched_operators(expenses: DataFrame, registry: DataFrame) -> DataFrame:
    """Find operator IDs present only in the expenses or only in the registry, with their totals."""
    expense_totals = expenses.groupBy(
        normalize_operator_key("cnpj").alias("operator_id")
    ).agg(
        F.count("*").alias("expense_rows"),
        sum_amounts(parse_dot_amount("valor_despesas")).alias("total_despesas"),
    )
    is_unregistered = F.max("listings").isNull()
    return (
        expense_totals.unionByName(
            count_registry_keys(registry), allowMissingColumns=True
        )
        .groupBy("operator_id")
        .agg(
            F.count("*").alias("sides"),
            F.when(is_unregistered, "expenses_only")
            .otherwise("registry_only")
            .alias("side"),
            is_operator_id("operator_id").alias("well_formed"),
            F.sum(F.coalesce("expense_rows", "listings")).alias("row_count"),
            sum_amounts("total_despesas").alias("total_despesas"),
        )
        .filter(F.col("sides") == 1)
        .drop("sides")
    )


def count_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Count the rows that deduplicating by amount would remove per ID and period, by cause.

    Only ``exact_repeats`` are true duplicates. ``same_account_repeats`` come from resubmissions,
    and ``same_amount_levels`` are different accounts that happen to have the same amount.

    Rows are shuffled once, by ID and period, which colocates similar rows and compresses well.
    Large operators are also salted by amount, which is safe because all three kinds of duplicate
    match on amount.
    """
    group_cols = ["reg_ans", *PERIOD_COLUMNS]
    salted_group_cols = [*group_cols, "slice"]
    # Shuffle data compresses better when the string column with the most variable length is last.
    short_cols = [
        name for name in LEDGER_COLUMNS if name not in ("reg_ans", "descricao")
    ]
    value_cols = ["received_at", "source_file", *short_cols, "descricao"]
    salt = F.when(
        has_hot_key(ledger, "reg_ans", MAX_UNSLICED_ROWS), F.col("valor_despesas")
    )
    partition_key = F.hash(*group_cols, salt).alias("slice")
    salted = with_amount(with_period(ledger)).select(
        *group_cols, partition_key, *value_cols
    )
    distinct_rows = (
        repartition_by_input_size(salted, "slice", steps=2)
        .groupBy(salted.columns)
        .count()
    )
    # Each aggregation counts the groups of the previous one, avoiding a distinct set per operator.
    account_counts = (
        with_amount(distinct_rows)
        # A string is a much cheaper grouping key than a high-precision decimal.
        .withColumn("valor_despesas", F.col("valor_despesas").cast("string"))
        .groupBy(*salted_group_cols, "valor_despesas", "cd_conta_contabil")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
    )
    return (
        account_counts.groupBy(*salted_group_cols, "valor_despesas")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count("*").alias("accounts"),
        )
        .groupBy(group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats"),
            (F.sum("distinct_rows") - F.sum("accounts")).alias("same_account_repeats"),
            (F.sum("accounts") - F.count("*")).alias("same_amount_levels"),
        )
    )


def reconcile_stages(expenses: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the row count and total amount of one batch after each transform and load stage.

    The effect of each join is derived from per-operator totals, avoiding the row-level joins.
    """
    validated = add_validation_flags(expenses).withColumn(
        "valor_despesas", parse_dot_amount("valor_despesas")
    )
    source_totals = validated.groupBy(
        normalize_operator_key("cnpj").alias("operator_id")
    ).agg(
        _count_and_sum_if(F.lit(True)).alias("all"),
        _count_and_sum_if(F.col("validacao_ok")).alias("valid"),
    )
    transform_stages = source_totals.join(
        count_registry_keys(registry), "operator_id", "left"
    ).agg(
        F.array(
            _stage("delivered", "all"),
            _stage("valid", "valid"),
            _stage("enriched", "all", copies=F.coalesce("listings", F.lit(1))),
        ).alias("stages")
    )

    accepted_totals = (
        loading.get_accepted_rows(expenses, loading.EXPENSES)
        .groupBy("cnpj")
        .agg(
            _count_and_sum_if(F.lit(True)).alias("all"),
            _count_and_sum_if(in_range("valor_despesas")).alias("in_range"),
        )
    )
    operators = loading.get_accepted_rows(registry, loading.OPERATORS)
    states = operators.select(F.col("registro_operadora").alias("cnpj"), "uf")
    load_stages = accepted_totals.join(states, "cnpj", "left").agg(
        F.array(
            _stage("loaded", "all"),
            _stage("in_range", "in_range"),
            _stage("with_state", "in_range", copies=F.isnotnull("uf").cast("int")),
        ).alias("stages")
    )
    return transform_stages.union(load_stages).select(F.inline("stages"))


def _count_and_sum_if(condition: Column) -> Column:
    """Aggregate the count and total amount of the rows matching ``condition`` into a struct."""
    total_amount = F.sum(F.when(condition, F.col("valor_despesas")))
    return F.struct(F.count_if(condition).alias("rows"), total_amount.alias("money"))


def _stage(name: str, totals_col: str, copies: Column | int = 1) -> Column:
    """Aggregate the totals of one stage, weighting each operator's ``totals_col`` by ``copies``."""
    return F.struct(
        F.lit(name).alias("stage"),
        F.coalesce(F.sum(F.col(f"{totals_col}.rows") * copies), F.lit(0)).alias(
            "row_count"
        ),
        sum_amounts(F.col(f"{totals_col}.money") * copies).alias("total_despesas"),
    )
