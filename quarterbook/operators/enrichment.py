"""Enrich expense rows with registry details. Unmatched rows are always kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.headers import (
    KEY_ROLE,
    KEY_WORD,
    REGISTRY_ROLES,
    resolve_registry_roles,
)
from quarterbook.functions.text import (
    empty_to_null,
    normalize_operator_key,
    normalize_state_code,
    strip,
    verbatim,
)
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.validation import VALIDATION_FLAGS

# Placeholder used in reports for operators with no state.
UNKNOWN_STATE = "SEM_UF"

# Output order of the known columns in an enriched file; any other columns come after them.
ENRICHED_COLUMNS = (
    "id",
    "registro_ans",
    "cnpj",
    "cnpj_real",
    "razao_social",
    "modalidade",
    "uf",
    "ano",
    "trimestre",
    "valor_despesas",
    "suspeito",
)


def select_role_columns(registry: DataFrame) -> DataFrame:
    """Project a registry with any schema to one column per role; missing roles are null.

    Raises ``ValueError`` if no key column is found.
    """
    positions = resolve_registry_roles(registry.columns)
    if KEY_ROLE not in positions:
        raise ValueError(
            f"No registry column has {KEY_WORD} in its name: {registry.columns}"
        )
    fields = dict.fromkeys(REGISTRY_ROLES, F.lit(None))
    fields |= {
        role: verbatim(registry.columns[position - 1])
        for role, position in positions.items()
    }
    return registry.select(
        [field.cast("string").alias(role) for role, field in fields.items()]
    )


def registry_details(
    registry: DataFrame, tax_id_column: str = "cnpj_real"
) -> DataFrame:
    """Return the registry rows with a non-null key, using the enriched column names."""
    return _select_registry_details(select_role_columns(registry), tax_id_column)


def get_details_from_first_file(records: DataFrame) -> DataFrame:
    """Build ``registry_details``, plus ``registry_file``, from the role columns of multiple files.

    If a key appears in several files, only its rows from the first file by path are kept.
    """
    details = _select_registry_details(
        records, "cnpj_real", F.col("file_path").alias("registry_file")
    )
    first_files = details.groupBy("registro_ans").agg(
        F.min("registry_file").alias("registry_file")
    )
    return lookup_join(details, first_files, first_files.columns, "left_semi")


def left_join_dimension(
    facts: DataFrame,
    fact_key: Column,
    dimension: DataFrame,
    dimension_key: str,
    summed: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``dimension`` on its ``dimension_key`` column, which is null for unmatched rows.

    Columns present on both sides are coalesced, preferring the dimension's value. Set ``summed``
    to skip hot key detection for facts already aggregated per key, which have no skew. Otherwise
    detection can use ``counts``: the facts' ``row_count`` by the source columns of ``fact_key``.
    """
    lookup = dimension.select(
        F.col(dimension_key).alias("_key"), F.struct("*").alias("_match")
    )
    keyed_facts = facts.withColumn("_key", fact_key)
    if summed:
        joined = keyed_facts.join(lookup, "_key", "left")
    else:
        counts = None if counts is None else counts.withColumn("_key", fact_key)
        joined = lookup_join(keyed_facts, lookup, ["_key"], counts=counts)
    merged_columns = {
        name: (
            F.coalesce(f"_match.{name}", name)
            if name in facts.columns
            else F.col("_match")[name]
        )
        for name in dimension.columns
    }
    return joined.withColumns(merged_columns).drop("_key", "_match")


def select_output_columns(enriched: DataFrame) -> DataFrame:
    """Drop the validation flags and put the known columns first, in ``ENRICHED_COLUMNS`` order."""
    known_columns = [name for name in ENRICHED_COLUMNS if name in enriched.columns]
    extra_columns = [
        name
        for name in enriched.columns
        if name not in (*known_columns, *VALIDATION_FLAGS)
    ]
    return enriched.select([verbatim(name) for name in known_columns + extra_columns])


def enrich(
    expenses: DataFrame,
    registry: DataFrame,
    tax_id_column: str = "cnpj_real",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add tax ID, name, category and state from a registry release with any schema.

    A duplicate registry key duplicates its expense rows, so that the conflict stays visible. With
    ``tax_id_column="cnpj"`` the tax ID replaces the regulator ID wherever it is known.
    Passing ``counts``, the expenses' ``row_count`` by ``cnpj``, can save a pass over the data.
    """
    return with_registry_details(
        expenses, registry_details(registry, tax_id_column), counts
    )


def with_registry_details(
    expenses: DataFrame, details: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Left-join ``registry_details`` to expense rows after converting empty strings to null."""
    string_columns = [
        name for name, data_type in expenses.dtypes if data_type == "string"
    ]
    expenses = expenses.withColumns(
        {name: empty_to_null(verbatim(name)) for name in string_columns}
    )
    return select_output_columns(
        left_join_dimension(
            expenses,
            normalize_operator_key("cnpj"),
            details,
            "registro_ans",
            counts=counts,
        )
    )


def enrich_from_table(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Left-join the typed operator table to typed expenses; its tax ID and name take precedence."""
    join_key = F.col("registro_operadora").alias("registro_ans")
    details = operators.select(join_key, "cnpj", "razao_social", "modalidade", "uf")
    return select_output_columns(
        left_join_dimension(expenses, strip("cnpj"), details, "registro_ans")
    )


def with_operator_columns(
    df: DataFrame, operators: DataFrame, *columns: str, summed: bool = False
) -> DataFrame:
    """Left-join ``columns`` from the typed operator table on the trimmed ``cnpj``."""
    join_key = "registro_operadora"
    return left_join_dimension(
        df, F.trim("cnpj"), operators.select(join_key, *columns), join_key, summed
    ).drop(join_key)


def with_report_labels(
    df: DataFrame, operators: DataFrame, summed: bool = False
) -> DataFrame:
    """Add the operator name and state for reports, defaulting to the ID and ``UNKNOWN_STATE``."""
    labels = {
        "razao_social": F.coalesce("razao_social", "cnpj"),
        "uf": F.coalesce(normalize_state_code("uf"), F.lit(UNKNOWN_STATE)),
    }
    return with_operator_columns(
        df.drop(*labels), operators, *labels, summed=summed
    ).withColumns(labels)


def _select_registry_details(
    registry: DataFrame, tax_id_column: str, *carried: Column
) -> DataFrame:
    output_names = {
        "cnpj": tax_id_column,
        "razao": "razao_social",
        "modalidade": "modalidade",
        "uf": "uf",
    }
    details = registry.select(
        normalize_operator_key(KEY_ROLE).alias("registro_ans"),
        *(empty_to_null(role).alias(name) for role, name in output_names.items()),
        *carried,
    )
    return details.filter(F.col("registro_ans").isNotNull())
