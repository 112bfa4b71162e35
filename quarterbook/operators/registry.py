"""Duplicate detection and entity resolution for the operator registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.money import sum_amounts
from quarterbook.functions.text import ColumnOrName, empty_to_null, tax_id_digits
from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.reports import compute_operator_totals

# Number of leading tax ID digits that identify the company rather than the branch.
TAX_ROOT_DIGITS = 8


def find_registry_conflicts(registry: DataFrame) -> DataFrame:
    """Find duplicate keys, and tax IDs or names shared by several operators.

    Duplicate keys double-count expenses, while shared tax IDs or names merge them.
    """
    columns_by_kind = {
        "repeated_key": "operator_id",
        "shared_tax_id": "tax_id",
        "shared_name": "name",
    }
    is_duplicate_key = F.col("kind") == "repeated_key"
    group_cols = ["kind", "shared_value"]
    exploded = _select_identifiers(registry).select(
        "operator_id", "name", _explode_by_kind(columns_by_kind)
    )
    duplicates = (
        exploded.groupBy(group_cols)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    # Filter out values that occur only once, and deduplicate IDs before collecting them into lists.
    return (
        lookup_join(exploded, duplicates, group_cols, "inner")
        .groupBy(*group_cols, "row_count")
        .agg(
            F.expr("sort_array(collect_list(DISTINCT operator_id))").alias(
                "operator_ids"
            ),
            F.count_distinct("name").alias("name_count"),
        )
        .filter(
            F.when(is_duplicate_key, F.col("row_count")).otherwise(
                F.size("operator_ids")
            )
            > 1
        )
    )


def assign_company_groups(registry: DataFrame) -> DataFrame:
    """Group operators that are transitively linked by a shared tax ID root or name.

    The ``group_id`` is the minimum operator ID in the connected component.
    """
    match_keys = {
        "tax_root": F.substring("tax_id", 1, TAX_ROOT_DIGITS),
        "name": F.upper("name"),
    }
    identifiers = _select_identifiers(registry)
    operator_keys = identifiers.select(
        "operator_id", _explode_by_kind(match_keys)
    ).dropna()
    # Linking operators to the minimum ID sharing their match key needs only one edge for each.
    hubs = operator_keys.groupBy("kind", "shared_value").agg(
        F.min("operator_id").alias("hub")
    )
    edges = lookup_join(operator_keys, hubs, ["kind", "shared_value"]).select(
        "operator_id", "hub"
    )
    groups = connected_components(edges).toDF("operator_id", "group_id")
    return (
        identifiers.select("operator_id")
        .distinct()
        .join(groups, "operator_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "operator_id"))
    )


def add_group_totals(groups: DataFrame, expenses: DataFrame) -> DataFrame:
    """Add each group's size and total expenses to the output of ``assign_company_groups``."""
    totals = compute_operator_totals(expenses.withColumn("cnpj", F.trim("cnpj")))
    group_totals = (
        groups.join(
            totals.withColumnRenamed("cnpj", "operator_id"), "operator_id", "left"
        )
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            sum_amounts("total_despesas").alias("group_total"),
        )
    )
    return lookup_join(groups, group_totals, ["group_id"], "inner").select(
        "operator_id", "group_id", "group_size", "group_total"
    )


def _select_identifiers(registry: DataFrame) -> DataFrame:
    return registry.select(
        F.trim("registro_operadora").alias("operator_id"),
        tax_id_digits("cnpj").alias("tax_id"),
        empty_to_null(F.trim("razao_social")).alias("name"),
    ).filter(F.col("operator_id") != "")


def _explode_by_kind(columns_by_kind: dict[str, ColumnOrName]) -> Column:
    """Explode ``columns_by_kind`` into one ``(kind, shared_value)`` row per entry."""
    kind_map = F.map_from_arrays(
        F.lit(list(columns_by_kind)), F.array(*columns_by_kind.values())
    )
    return F.explode(kind_map).alias("kind", "shared_value")
