"""Idempotent jobs that keep derived tables up to date from quarter to quarter."""

from itertools import batched

from pyspark.sql import DataFrame

from quarterbook.concurrency import run_concurrently
from quarterbook.functions.periods import in_periods, parse_period_from_filename
from quarterbook.operators import filings, history, summary
from quarterbook.operators.consolidation import expense_rows, with_period
from quarterbook.operators.joins import filter_by_keys
from quarterbook.operators.ranking import rank_all
from quarterbook.schemas import EXPENSE_COLUMNS, PERIOD_COLUMNS
from quarterbook.sources.store import StoredTable
from quarterbook.sources.workspace import materialize


def consolidate_by_period(
    ledger: DataFrame,
    path: str,
    periods_per_pass: int = 12,
    max_periods: int | None = None,
) -> StoredTable:
    """Incrementally consolidate the periods missing from the table at ``path``, oldest first.

    Each pass over the ledger writes up to ``periods_per_pass`` periods and commits them to the
    table's manifest, so an interruption loses at most one pass. ``max_periods`` limits the number
    of periods processed in this run.
    """
    dated_ledger = with_period(ledger)
    schema = expense_rows(dated_ledger).select(*EXPENSE_COLUMNS).schema
    table = StoredTable(ledger.sparkSession, path, schema, PERIOD_COLUMNS)
    files = (
        ledger.select("source_file")
        .distinct()
        .withColumns(parse_period_from_filename("source_file"))
    )
    pending = (
        files.select(*PERIOD_COLUMNS)
        .subtract(table.partitions())
        .orderBy(*PERIOD_COLUMNS)
    )
    for periods in batched(pending.collect()[:max_periods], periods_per_pass):
        table.append(expense_rows(dated_ledger.filter(in_periods(periods))))
    return table


def merge_filings(incoming: DataFrame, path: str) -> StoredTable:
    """Upsert complete ledger files into the current filings table under ``path``.

    Only the affected period partitions are read and rewritten. Rows without an operator or a
    valid quarter are quarantined in the sibling ``unfiled`` table.
    """
    spark = incoming.sparkSession
    incoming_rows = materialize(filings.select_filing_rows(incoming), "arriving-rows")
    table = StoredTable(spark, f"{path}/current", incoming_rows.schema, PERIOD_COLUMNS)
    unfiled_table = StoredTable(spark, f"{path}/unfiled", incoming_rows.schema)

    valid_rows = incoming_rows.filter(filings.has_filing_key())
    existing_rows = table.read().filter(
        in_periods(valid_rows.select(*PERIOD_COLUMNS).distinct().collect())
    )
    delivery_key = ["source_file", "received_at"]
    invalid_rows = incoming_rows.filter(~filings.has_filing_key())
    seen_deliveries = unfiled_table.read().select(delivery_key).distinct()
    run_concurrently(
        spark,
        lambda: table.replace_partitions(
            filings.merge_deliveries(existing_rows, valid_rows)
        ),
        lambda: unfiled_table.append(
            filter_by_keys(invalid_rows, seen_deliveries, delivery_key, "left_anti")
        ),
    )
    return table


def replace_summary(
    expenses: DataFrame, operators: DataFrame, path: str
) -> StoredTable:
    """Recompute the ranked summary. Readers see the old version until the new one is committed."""
    ranked = rank_all(
        summary.summarize_history(expenses, operators), summary.summary_sort_order()
    )
    table = StoredTable(expenses.sparkSession, path, ranked.schema)
    table.replace(ranked)
    return table


def publish_profiles(
    expenses: DataFrame, operators: DataFrame, path: str
) -> StoredTable:
    """Write the operator profiles sorted by key, so a point lookup reads a single row group."""
    profiles = history.build_operator_profiles(expenses, operators)
    table = StoredTable(expenses.sparkSession, path, profiles.schema)
    table.replace(profiles.orderBy("operator_id"))
    return table
