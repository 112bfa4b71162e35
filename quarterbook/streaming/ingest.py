"""Stateless streaming jobs that consolidate ledger rows and archives as they arrive."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterbook.concurrency import run_concurrently
from quarterbook.functions.money import sum_amounts
from quarterbook.functions.text import has_extension
from quarterbook.operators import files
from quarterbook.operators.consolidation import consolidate, unreadable_balances
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources import scans
from quarterbook.sources.store import StoredTable
from quarterbook.streaming.sinks import append_once, start_foreach_batch


class IngestStream:
    """Parses each micro-batch once and appends the derived outputs to tables under ``path``.

    ``build_outputs`` takes the raw and the parsed batch and returns DataFrames keyed by table name.
    The ``expenses`` table is partitioned by period.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        parse: Callable[[DataFrame], DataFrame],
        build_outputs: Callable[[DataFrame, DataFrame], Mapping[str, DataFrame]],
    ):
        self._stream = stream
        self._path = path
        self._parse = parse
        self._outputs = build_outputs
        spark = stream.sparkSession
        partition_cols = {"expenses": PERIOD_COLUMNS}
        self.tables = {
            name: StoredTable(
                spark, f"{path}/{name}", df.schema, partition_cols.get(name, ())
            )
            for name, df in build_outputs(stream, parse(stream)).items()
        }

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` or running until caught up."""
        return start_foreach_batch(
            self._stream, self._write_batch, self._path, "append", interval
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = self._parse(batch_df).persist()
        try:
            append_tasks = (
                partial(append_once, self.tables[name], df, batch_id)
                for name, df in self._outputs(batch_df, parsed_df).items()
            )
            run_concurrently(batch_df.sparkSession, *append_tasks)
        finally:
            parsed_df.unpersist()


def ledger_ingest(ledger: DataFrame, path: str) -> IngestStream:
    """Ledger rows into the tables ``expenses`` and ``unreadable_balances``."""

    def build_outputs(_: DataFrame, consolidated_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "expenses": consolidated_df.drop("unreadable"),
            "unreadable_balances": unreadable_balances(consolidated_df, lineage_cols),
        }

    lineage_cols = ["source_file", "received_at"]
    return IngestStream(
        ledger, path, partial(consolidate, carried=lineage_cols), build_outputs
    )


def archive_ingest(archives: DataFrame, path: str) -> IngestStream:
    """Build a job that ingests archives into ``expenses``, ``skipped_files`` and ``log``.

    The ``log`` table has one row per archive.
    """

    def parse_archives(batch_df: DataFrame) -> DataFrame:
        scan_df = scans.scan_archives(batch_df, scans.LEDGER_CSV)
        return files.consolidate_scan(scan_df, scans.ARCHIVED_FILE)

    def build_outputs(
        batch_df: DataFrame, consolidated_df: DataFrame
    ) -> dict[str, DataFrame]:
        return {
            "expenses": files.get_data_records(consolidated_df).drop(
                "member_no", "unreadable"
            ),
            "skipped_files": files.skipped_files(consolidated_df, scans.ARCHIVED_FILE),
            "log": build_ingest_log(batch_df, consolidated_df),
        }

    return IngestStream(archives, path, parse_archives, build_outputs)


def build_ingest_log(archives: DataFrame, consolidated_df: DataFrame) -> DataFrame:
    """Return each archive's ingestion status, counts and total from the consolidated scan."""
    is_record = ~F.col("is_entry")
    is_member = F.col("is_entry") & F.isnotnull("member")
    status = (
        F.when(~has_extension("url", "zip"), "ignored")
        .when(F.bool_or(F.col("skip_reason") == scans.UNREADABLE_ARCHIVE), "unreadable")
        .otherwise("ingested")
    )
    return (
        consolidated_df.unionByName(archives.select("url"), allowMissingColumns=True)
        .groupBy("url")
        .agg(
            status.alias("status"),
            F.count_if(is_member).alias("member_count"),
            F.count_if(is_member & F.isnull("skip_reason")).alias("accepted_count"),
            F.count_if(is_record).alias("row_count"),
            F.count_if(is_record & F.col("suspeito")).alias("suspect_rows"),
            sum_amounts("valor_despesas").alias("total_despesas"),
        )
    )
