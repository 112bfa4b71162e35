"""Streaming jobs, backfilled from a stored table over several micro-batches with a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.tables import read_table
from quarterbook.sources.workspace import unique_shared_path
from quarterbook.streaming import ingest, rollups
from quarterbook.streaming.inbox import StreamReplay


def stream_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate ledger rows as they arrive and return the resulting expense table."""
    job = _make_backfill_job(ingest.ledger_ingest, _read_ledger(spark, data_dir))
    return job.tables["expenses"].read()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and consolidate archives as they arrive and return the ingestion log."""
    job = _make_backfill_job(
        ingest.archive_ingest, read_table(spark, data_dir, "filing_archives")
    )
    return job.tables["log"].read()


def stream_expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each operator's total, quarterly mean and standard deviation from ledger rows."""
    return _make_backfill_job(
        rollups.expense_summary, _read_ledger(spark, data_dir)
    ).result.read()


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, files, suspect rows and invalid-ID rows per arrival day and quarter."""
    return _make_backfill_job(
        rollups.arrival_monitor, _read_ledger(spark, data_dir)
    ).result.read()


def stream_latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each filing as resubmissions arrive out of order."""
    return _make_backfill_job(
        rollups.latest_filings, _read_ledger(spark, data_dir)
    ).result.read()


def stream_growth_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each operator's growth from its first to its latest quarter."""
    expenses = read_table(spark, data_dir, "expense_history")
    return _make_backfill_job(rollups.growth_tracker, expenses).result.read()


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each state's total, operator count and mean per operator."""
    expenses = read_table(spark, data_dir, "expense_history")
    operators = read_table(spark, data_dir, "operator_master")
    job = _make_backfill_job(
        lambda stream, path: rollups.StateTotals(stream, operators, path), expenses
    )
    return job.result.read()


def _make_backfill_job[Job](
    job_factory: Callable[[DataFrame, str], Job], rows: DataFrame
) -> Job:
    path = unique_shared_path(rows.sparkSession, "stream")
    replay = StreamReplay(rows, f"{path}/source")
    job = job_factory(replay.stream, path)
    replay.run(job.start, partitions=rows.sparkSession.sparkContext.defaultParallelism)
    return job


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger without ``descricao``, its widest column, which no streaming job uses."""
    return read_table(spark, data_dir, "ledger_rows").drop("descricao")
