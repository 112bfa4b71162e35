"""Transform stage: validate, enrich and summarize the consolidated expense file.

Inputs are paths readable by ``quarterbook.sources.csv_files``; a missing input raises an error.
The outputs ``validated``, ``enriched`` and ``summary[_gzip]`` are CSV exports under ``output_dir``
that overwrite those of a previous run. Each input is parsed once and materialized to scratch space.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.concurrency import run_concurrently
from quarterbook.operators import summary
from quarterbook.operators.enrichment import (
    enrich,
    get_details_from_first_file,
    with_registry_details,
)
from quarterbook.operators.validation import add_validation_flags
from quarterbook.partitioning import repartition_scan
from quarterbook.plans.ingest import read_registry_by_role
from quarterbook.sources import csv_files
from quarterbook.sources.workspace import materialize

VALIDATED_FILE = "validated"
ENRICHED_FILE = "enriched"
SUMMARY_FILE = "summary"


def validate_file(
    spark: SparkSession,
    expenses_path: str,
    output_dir: str,
    one_line_records: bool = False,
) -> DataFrame:
    """Add validation flags to every expense row and write the result as CSV."""
    validated = add_validation_flags(
        _parse(csv_files.read_by_name, spark, expenses_path, one_line_records)
    )
    csv_files.deliver_csv(validated, f"{output_dir}/{VALIDATED_FILE}")
    return validated


def enrich_file(
    spark: SparkSession,
    expenses_path: str,
    registry_path: str,
    output_dir: str,
    one_line_records: bool = False,
) -> DataFrame:
    """Join expense rows, validated or not, with operator registry details and write them as CSV."""
    enriched = enrich(
        *_parse_expenses_and_registry(
            spark, expenses_path, registry_path, one_line_records
        )
    )
    csv_files.deliver_csv(enriched, f"{output_dir}/{ENRICHED_FILE}")
    return enriched


def enrich_from_files(
    expenses: DataFrame, registry_files: DataFrame, output_dir: str
) -> DataFrame:
    """Enrich expense rows from ``(file_path, content)`` registry files and write them as CSV.

    If a key appears in several files, the first in path order is used. Unusable files are reported.
    """
    details = get_details_from_first_file(
        read_registry_by_role(registry_files, output_dir)
    )
    enriched = with_registry_details(expenses, materialize(details, "registry-details"))
    csv_files.deliver_csv(enriched, f"{output_dir}/{ENRICHED_FILE}")
    return enriched


def transform(
    spark: SparkSession,
    expenses_path: str,
    registry_path: str,
    output_dir: str,
    period_columns: Sequence[str] = summary.QUARTER_ONLY,
    one_line_records: bool = False,
    compress_rows: bool = False,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Write the validated rows, the enriched rows and the summary, and return the summary.

    All three are computed from the inputs rather than from each other's files, so none can pick up
    stale output from a previous run. The summary is written only after the other two succeed.
    Those two contain every expense row and are gzip-compressed if ``compress_rows`` is set.

    Pass ``parsed`` to reuse raw expense rows that are already materialized in scratch space.
    """
    expenses, registry = _parse_expenses_and_registry(
        spark, expenses_path, registry_path, one_line_records, parsed
    )
    # A single aggregation yields both the amounts to summarize and the skewed keys of the registry join.
    sums = materialize(
        summary.delivered_sums(expenses, period_columns), "delivered-sums"
    )
    summarized = summary.summarize_delivery(
        expenses, registry, period=period_columns, sums=sums
    )
    write_rows = partial(csv_files.deliver_csv, compress=compress_rows)
    totals, _, _ = run_concurrently(
        spark,
        lambda: materialize(summarized, "summary"),
        lambda: write_rows(
            add_validation_flags(expenses), f"{output_dir}/{VALIDATED_FILE}"
        ),
        lambda: write_rows(
            enrich(expenses, registry, counts=sums), f"{output_dir}/{ENRICHED_FILE}"
        ),
    )
    sorted_summary = summary.round_measures(totals).orderBy(
        summary.summary_sort_order()
    )
    csv_files.export_with_gzip_copy(sorted_summary, f"{output_dir}/{SUMMARY_FILE}")
    return totals


def _parse_expenses_and_registry(
    spark: SparkSession,
    expenses_path: str,
    registry_path: str,
    one_line_records: bool,
    parsed: DataFrame | None = None,
) -> list[DataFrame]:
    def read_expenses() -> DataFrame:
        if parsed is not None:
            return repartition_scan(parsed)
        return _parse(csv_files.read_by_name, spark, expenses_path, one_line_records)

    return run_concurrently(
        spark,
        read_expenses,
        lambda: _parse(
            csv_files.read_by_header, spark, registry_path, one_line_records
        ),
    )


def _parse(
    reader: Callable, spark: SparkSession, path: str, one_line_records: bool
) -> DataFrame:
    df = reader(spark, path, one_line_records)
    return repartition_scan(
        df if csv_files.is_parquet(path) else materialize(df, "delivery")
    )
