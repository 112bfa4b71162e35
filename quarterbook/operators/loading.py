"""Convert raw string data into typed rows that satisfy a table's constraints.

Parquet does not enforce constraints, so they are declared here once per table and shared by the
load, which rejects invalid rows, and the audit, which counts them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.money import (
    AMOUNT_TYPE,
    from_either_notation,
    parse_plain_amount,
    sum_amounts,
)
from quarterbook.functions.periods import parse_date
from quarterbook.functions.text import (
    empty_to_null,
    is_true,
    parse_flag,
    parse_unsigned_int,
    normalize_state_code,
)
from quarterbook.operators.joins import lookup_join
from quarterbook.partitioning import with_pushdown_barrier, repartition_by_input_size
from quarterbook.schemas import (
    EXPENSE_COLUMNS,
    PERIOD_COLUMNS,
    REGISTRY_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_MEASURES,
)
from quarterbook.sources.store import next_id_column

NamedColumns = dict[str, Column]


@dataclass(frozen=True)
class TableSpec:
    """Schema, cleaning rules and constraints of a typed table."""

    name: str
    columns: tuple[str, ...]
    """Column names in source file order."""
    types: Mapping[str, str]
    """Data types of the non-string columns."""
    clean: Callable[[], NamedColumns]
    """Returns the expressions that parse the raw columns. Omitted columns stay null."""
    max_lengths: Mapping[str, int]
    value_checks: Callable[[], NamedColumns] = dict
    """Returns extra violation conditions on the cleaned columns and raw ``delivered`` struct."""
    key: str | None = None
    """Required key column. Rows where it is null are dropped."""
    key_is_unique: bool = False
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """DDL schema of the stored table, starting with the surrogate key ``id``."""
        fields = (
            f"{column} {self.types.get(column, 'string')}" for column in self.columns
        )
        return ", ".join(["id bigint", *fields])

    def violations(self) -> NamedColumns:
        """Return all row-level checks as conditions that are true for violating cleaned rows."""
        limits = self.max_lengths.items()
        length_checks = {
            f"{column}_length": F.length(column) > limit for column, limit in limits
        }
        return length_checks | self.value_checks()


def _clean_expenses() -> NamedColumns:
    return {
        "cnpj": F.trim("cnpj"),
        "razao_social": F.trim("razao_social"),
        "trimestre": parse_unsigned_int(F.trim("trimestre"), "smallint"),
        "ano": parse_unsigned_int(F.trim("ano"), "smallint"),
        "valor_despesas": parse_plain_amount(
            from_either_notation("valor_despesas"), malformed="0"
        ),
        "suspeito": parse_flag("suspeito"),
    }


def _check_expenses() -> NamedColumns:
    return {
        "trimestre_range": ~is_true(F.col("trimestre").between(1, 4)),
        "ano_range": F.col("ano").isNull(),
        "valor_despesas_overflow": F.col("valor_despesas").isNull(),
    }


def _clean_summaries() -> NamedColumns:
    measures = {
        name: parse_plain_amount(from_either_notation(F.trim(name)))
        for name in SUMMARY_MEASURES
    }
    return {
        "razao_social": F.trim("razao_social"),
        "uf": normalize_state_code("uf"),
    } | measures


def _check_summaries() -> NamedColumns:
    parse_failures = (
        F.isnotnull(f"delivered.{name}") & F.isnull(name) for name in SUMMARY_MEASURES
    )
    return {"measure_format": reduce(or_, parse_failures)}


def _clean_operators() -> NamedColumns:
    return {
        "registro_operadora": F.trim("registro_operadora"),
        "cnpj": F.trim("cnpj"),
        "razao_social": F.trim("razao_social"),
        "nome_fantasia": empty_to_null(F.trim("nome_fantasia")),
        "modalidade": empty_to_null(F.trim("modalidade")),
        "uf": normalize_state_code("uf"),
        "data_registro_ans": parse_date("data_registro_ans"),
    }


EXPENSES = TableSpec(
    name="despesas_consolidadas",
    columns=EXPENSE_COLUMNS,
    types={
        "trimestre": "smallint",
        "ano": "smallint",
        "valor_despesas": AMOUNT_TYPE,
        "suspeito": "boolean",
    },
    clean=_clean_expenses,
    max_lengths={"cnpj": 20, "razao_social": 255},
    value_checks=_check_expenses,
    key="cnpj",
    partition_by=PERIOD_COLUMNS,
)

SUMMARIES = TableSpec(
    name="despesas_agregadas",
    columns=SUMMARY_COLUMNS,
    types=dict.fromkeys(SUMMARY_MEASURES, AMOUNT_TYPE),
    clean=_clean_summaries,
    max_lengths={"razao_social": 255, "uf": 2},
    value_checks=_check_summaries,
)

OPERATORS = TableSpec(
    name="operadoras",
    columns=REGISTRY_COLUMNS,
    types={"regiao_comercializacao": "int", "data_registro_ans": "date"},
    clean=_clean_operators,
    max_lengths={
        "registro_operadora": 20,
        "cnpj": 20,
        "razao_social": 255,
        "nome_fantasia": 255,
        "modalidade": 100,
        "uf": 2,
    },
    key="registro_operadora",
    key_is_unique=True,
)


class ScreeningResult(NamedTuple):
    """Typed rows accepted for loading, and raw rejected rows with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def clean(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse raw rows, keeping the raw values in ``delivered``. Empty strings count as null."""
    normalized = raw_df.select(
        [empty_to_null(column).alias(column) for column in spec.columns]
    )
    cleaned_cols = (value.alias(column) for column, value in spec.clean().items())
    return normalized.select(*cleaned_cols, F.struct(*spec.columns).alias("delivered"))


def drop_null_keys(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop cleaned rows with a null key. A key of only spaces is kept as an empty string."""
    return cleaned.filter(F.col(spec.key).isNotNull()) if spec.key else cleaned


def apply_constraints(
    raw_df: DataFrame, spec: TableSpec, keep_raw: bool = False
) -> DataFrame:
    """Clean the rows and list the checks that each one fails in ``reason``.

    Valid rows have an empty ``reason`` and ``passed`` set to true. The raw ``delivered`` values are
    kept only for rows that may still be rejected, or for all rows if ``keep_raw`` is set.
    """
    reason = F.concat_ws(
        ",", *(F.when(check, name) for name, check in spec.violations().items())
    )
    if spec.key:
        reason = F.when(F.isnull(spec.key), f"{spec.key}_missing").otherwise(reason)
    raw_values = F.when(
        (F.col("reason") != "") | (keep_raw or spec.key_is_unique), F.col("delivered")
    )
    validated = (
        clean(raw_df, spec)
        .withColumn("reason", reason)
        .withColumn("delivered", raw_values)
    )
    return with_pushdown_barrier(validated).withColumn("passed", F.col("reason") == "")


def split_valid_and_rejected(validated: DataFrame, spec: TableSpec) -> ScreeningResult:
    """Split the output of ``apply_constraints`` into accepted and rejected rows.

    If the key is unique, rows that are identical after cleaning are deduplicated. Conflicting rows
    with the same key are all rejected, since there is no way to tell which is correct.
    """
    columns = validated.drop("delivered", "reason", "passed").columns
    passed = F.col("passed")
    accepted = validated.filter(passed).select(columns)
    rejected = validated.filter(~passed).select("delivered.*", "reason")
    if not spec.key_is_unique:
        return ScreeningResult(accepted, rejected)

    row = F.struct(*columns)
    versions = accepted.groupBy(spec.key).agg(
        F.min(row).alias("least"), F.max(row).alias("most")
    )
    is_consistent = F.col("least") == F.col("most")
    conflicting_keys = versions.filter(~is_consistent).select(spec.key)
    conflicts = lookup_join(
        validated.filter(passed), conflicting_keys, [spec.key], "left_semi"
    )
    return ScreeningResult(
        versions.filter(is_consistent).select("least.*"),
        rejected.union(conflicts.select("delivered.*", F.lit(f"{spec.key}_unique"))),
    )


def get_accepted_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed rows that a load of ``raw_df`` would accept."""
    return split_valid_and_rejected(apply_constraints(raw_df, spec), spec).accepted


def count_violations(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the violations of each constraint in a single pass, ignoring rows with a null key."""
    df = drop_null_keys(cleaned, spec)
    counts = {name: F.count_if(check) for name, check in spec.violations().items()}
    counts["checked_rows"] = F.count("*")
    if spec.key_is_unique:
        df = df.groupBy(spec.key).agg(
            *(count.alias(name) for name, count in counts.items())
        )
        duplicate_count = F.when(F.col("checked_rows") > 1, F.col("checked_rows"))
        key_counts = {name: F.col(name) for name in counts} | {
            f"{spec.key}_unique": duplicate_count
        }
        counts = {
            name: F.coalesce(F.sum(count), F.lit(0))
            for name, count in key_counts.items()
        }

    checks = [name for name in counts if name != "checked_rows"]
    return (
        df.agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns(
            {"tabela": F.lit(spec.name), "loadable": F.greatest(F.lit(0), *checks) == 0}
        )
        .unpivot(
            ["tabela", "checked_rows", "loadable"], checks, "check_name", "violations"
        )
        .select("tabela", "check_name", "violations", "checked_rows", "loadable")
    )


def upsert_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target`` and add ``change_type``. Both must be unique on ``key``.

    Matched rows keep their ``id`` and take all source values, including nulls. Rows missing from
    the source are retained unchanged, because older facts still reference them.
    """
    value_cols = [column for column in source.columns if column != key]
    joined = target.join(
        source.select(key, F.struct(*value_cols).alias("released")), key, "full"
    )
    is_absent = F.col("released").isNull()
    change_type = (
        F.when(F.col("id").isNull(), "inserted")
        .when(is_absent, "absent")
        .when(F.col("released") == F.struct(*value_cols), "unchanged")
        .otherwise("updated")
    )
    merged = {
        name: F.when(is_absent, joined[name]).otherwise(joined["released"][name])
        for name in value_cols
    }
    merged |= {
        "id": F.coalesce("id", next_id_column(target)),
        "change_type": change_type,
    }
    return joined.withColumns(merged).select(*target.columns, "change_type")


def summarize_append(expenses: DataFrame, append_result: DataFrame) -> DataFrame:
    """Summarize the expense table per period, including what an append added or skipped."""
    period_stats = (
        repartition_by_input_size(expenses, "id")
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            sum_amounts("valor_despesas").alias("total_despesas"),
        )
    )
    skipped_rows = F.when(~F.col("appended"), F.col("delivered_rows")).otherwise(0)
    return period_stats.join(append_result, list(PERIOD_COLUMNS), "left").select(
        *PERIOD_COLUMNS,
        is_true(F.col("appended")).alias("appended"),
        "row_count",
        "distinct_ids",
        "total_despesas",
        skipped_rows.alias("skipped_rows"),
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(tabela, total_linhas)`` row with the row count of each table."""
    counts = (
        df.agg(F.lit(name).alias("tabela"), F.count("*").alias("total_linhas"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)
