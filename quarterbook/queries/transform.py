"""Transform jobs and queries that expose individual validation, enrichment and summary steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions import money
from quarterbook.functions.text import is_true, normalize_operator_key
from quarterbook.operators import enrichment, ranking, summary
from quarterbook.operators.validation import add_validation_flags
from quarterbook.plans import transform
from quarterbook.sources.tables import export_tables, read_table, table_path
from quarterbook.sources.workspace import unique_shared_path


def validate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every staged expense row with validation flags for its ID, amount and name."""
    expenses_path = table_path(data_dir, "staged_expenses")
    return transform.validate_file(
        spark, expenses_path, unique_shared_path(spark, "transform")
    )


def enrich_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged expense rows with tax ID, name, category and state from the registry."""
    expenses_path = table_path(data_dir, "staged_expenses")
    registry_path = table_path(data_dir, "operator_registry")
    return transform.enrich_file(
        spark, expenses_path, registry_path, unique_shared_path(spark, "transform")
    )


def enrich_from_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged expense rows enriched from stored registry files of any layout."""
    registry_files = read_table(spark, data_dir, "registry_files")
    output_dir = unique_shared_path(spark, "transform")
    return transform.enrich_from_files(
        _read_expenses(spark, data_dir), registry_files, output_dir
    )


def transform_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full transform, from input CSV files to the summary per name and state."""
    output_dir = unique_shared_path(spark, "transform")
    paths = export_tables(
        spark, data_dir, output_dir, "staged_expenses", "operator_registry"
    )
    return transform.transform(spark, *paths, output_dir)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged amount in both dot-decimal and Brazilian notation and flag mismatches."""
    normalized_amount = money.from_local_notation("valor_despesas")
    parsed = _read_expenses(spark, data_dir).select(
        "cnpj",
        "valor_despesas",
        money.parse_dot_amount("valor_despesas").alias("dot_amount"),
        money.parse_plain_amount(normalized_amount, malformed="0").alias(
            "local_amount"
        ),
    )
    return parsed.withColumn(
        "differs", ~is_true(F.col("dot_amount") == F.col("local_amount"))
    )


def validation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged expense rows with all four validation flags, without writing output."""
    return add_validation_flags(_read_expenses(spark, data_dir))


def validate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each staged regulator ID consists of six digits."""
    return validation_flags(spark, data_dir).select("cnpj", "registro_ans_valido")


def validate_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each staged amount is a positive number."""
    return validation_flags(spark, data_dir).select(
        "cnpj", "valor_despesas", "valor_valido"
    )


def validate_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each staged name is non-blank."""
    return validation_flags(spark, data_dir).select(
        "cnpj", "razao_social", "razao_social_valida"
    )


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and select the five registry columns used for enrichment."""
    return enrichment.select_role_columns(_read_registry(spark, data_dir))


def left_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the staged expenses to the registry; duplicate registry keys multiply rows."""
    expenses, registry = _read_delivery(spark, data_dir)
    registry_keys = enrichment.registry_details(registry).select(
        "registro_ans", "cnpj_real"
    )
    return enrichment.left_join_dimension(
        expenses, normalize_operator_key("cnpj"), registry_keys, "registro_ans"
    )


def prefer_dimension_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored expense row's filed and resolved names, preferring the operator table's."""
    expenses = read_table(spark, data_dir, "expense_history").select(
        "id", "cnpj", F.col("razao_social").alias("filed_name"), "razao_social"
    )
    operators = read_table(spark, data_dir, "operator_master")
    return enrichment.with_operator_columns(expenses, operators, "razao_social")


def resolve_column_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched rows with a single ``cnpj``: the tax ID if known, else the regulator ID."""
    return enrichment.enrich(*_read_delivery(spark, data_dir), tax_id_column="cnpj")


def tidy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join validated rows to the registry, rename and reorder columns, and drop validation flags."""
    registry = _read_registry(spark, data_dir)
    uppercase_registry = registry.toDF(*map(str.upper, registry.columns))
    validated = validation_flags(spark, data_dir).withColumn(
        "passed", F.col("validacao_ok")
    )
    return enrichment.enrich(validated, uppercase_registry)


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged expense rows with their registry details, without writing output."""
    return enrichment.enrich(*_read_delivery(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged expense rows with the amount parsed as a number, or null if invalid."""
    amount = money.parse_dot_amount("valor_despesas")
    return _read_expenses(spark, data_dir).withColumn("valor_despesas", amount)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged expense totals per name, state and quarter that feed the summary."""
    return summary.compute_delivery_quarter_totals(*_read_delivery(spark, data_dir))


def entity_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staged expenses per operator ID, keeping same-name operators and years separate."""
    return summary.summarize_operators(_read_expenses(spark, data_dir))


def expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, quarterly mean and standard deviation per name and state, without writing output."""
    return summary.summarize_delivery(*_read_delivery(spark, data_dir))


def sort_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full expense summary by total, descending."""
    return ranking.rank_all(
        expense_summary(spark, data_dir), summary.summary_sort_order()
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows of the expense summary by total."""
    return ranking.top_k(
        expense_summary(spark, data_dir), 20, summary.summary_sort_order()
    )


def _read_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_expenses")


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operator_registry")


def _read_delivery(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_expenses(spark, data_dir), _read_registry(spark, data_dir)
