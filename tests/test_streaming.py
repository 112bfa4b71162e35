"""Tests for exactly-once stream processing under failures and late-arriving data."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from quarterbook.schemas import INPUT_TABLES
from quarterbook.sources.filesystem import HadoopFolder
from quarterbook.sources.workspace import save
from quarterbook.streaming import ingest, rollups
from quarterbook.streaming.inbox import StreamReplay, read_file_stream
from quarterbook.streaming.sinks import KeyedTable
from tests.building import make_expense_df, make_df, make_ledger_row
from tests.comparing import to_sorted_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def ledger(spark, inbox):
    return read_file_stream(spark, inbox, INPUT_TABLES["ledger_rows"])


@pytest.fixture
def deliver(spark, inbox):
    """Return a function that appends ledger rows or a DataFrame to the inbox and runs a job."""

    def append_and_run(job, rows):
        rows = make_df(spark, "ledger_rows", rows) if isinstance(rows, list) else rows
        rows.write.parquet(inbox, mode="append")
        job.start().awaitTermination()

    return append_and_run


def inject_commit_failure(monkeypatch, table_name: str, after_commit: bool):
    """Make the next commit to ``table_name`` raise just before or just after it takes effect."""
    original_publish = HadoopFolder.publish_json

    def publish_or_fail(folder, name, content):
        if after_commit or not folder.path.endswith(table_name):
            original_publish(folder, name, content)
        if folder.path.endswith(table_name):
            raise ConnectionError("made-up outage")

    monkeypatch.setattr(HadoopFolder, "publish_json", publish_or_fail)


@pytest.mark.parametrize("published", [False, True])
def test_rows_are_appended_exactly_once_after_failure(
    ledger, deliver, out, monkeypatch, published
):
    rows = [
        make_ledger_row(),
        make_ledger_row(),
        make_ledger_row("geral.csv", amount="n/d"),
    ]
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        inject_commit_failure(patched, "expenses", published)
        deliver(ingest.ledger_ingest(ledger, out), rows)

    job = ingest.ledger_ingest(ledger, out)
    deliver(job, [make_ledger_row()])
    assert {name: table.read().count() for name, table in job.tables.items()} == {
        "expenses": 4,
        "unreadable_balances": 1,
    }


@pytest.mark.parametrize("moment", [("sums", False), ("sums", True), ("result", True)])
def test_batch_is_aggregated_exactly_once_after_failure(
    ledger, deliver, out, monkeypatch, moment
):
    rows = [make_ledger_row(amount=10), make_ledger_row(operator="2")]
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        inject_commit_failure(patched, *moment)
        deliver(rollups.expense_summary(ledger, out), rows)

    job = rollups.expense_summary(ledger, out)
    deliver(job, [make_ledger_row(amount=5), make_ledger_row("2T2024.csv", amount=15)])
    assert to_sorted_rows(job.result.read()) == [
        ("111111", 2, 30, 15, 0.0),
        ("2", 1, 1, 1, None),
    ]


def test_stale_filing_does_not_overwrite_newer_version(ledger, deliver, out):
    job = rollups.latest_filings(ledger, out)
    steps = [
        (make_ledger_row(amount=20, day=5), (1, 20, 0)),
        (make_ledger_row(amount=99, day=1), (1, 20, 1)),
        (make_ledger_row(amount=22, day=5), (2, 42, 1)),
    ]
    for row, expected in steps:
        deliver(job, [row])
        assert [filing[-3:] for filing in to_sorted_rows(job.result.read())] == [
            expected
        ]


def test_very_late_rows_are_counted_by_event_date(ledger, deliver, out):
    job = rollups.arrival_monitor(ledger, out)
    deliver(job, [make_ledger_row(day=0), make_ledger_row(day=730)])
    deliver(
        job,
        [
            make_ledger_row(day=0.5, amount=0),
            make_ledger_row("b/1T2024.csv", operator=None),
        ],
    )
    assert to_sorted_rows(job.result.read()) == [
        (date(2025, 1, 1), 2024, 1, 3, 2, 1, 1),
        (date(2027, 1, 1), 2024, 1, 1, 1, 0, 0),
    ]


def test_late_arriving_earlier_quarter_becomes_growth_baseline(
    spark, inbox, deliver, out
):
    job = rollups.growth_tracker(
        read_file_stream(spark, inbox, INPUT_TABLES["expense_history"]), out
    )
    deliver(job, make_expense_df(spark, [("a", 2023, 2, 10), ("a", 2024, 1, 20)]))
    assert job.result.read().first().growth_pct == 100
    deliver(job, make_expense_df(spark, [("a", 2022, 4, 2), ("a", 2022, 4, 2)]))
    assert job.result.read().first().growth_pct == 400


def test_replay_runs_multiple_micro_batches_with_restart(spark, out):
    replay = StreamReplay(spark.range(300).coalesce(1), f"{out}/source")
    batch_sizes_by_run = []

    def record_batch_size(batch_df, _):
        batch_sizes_by_run[-1].append(batch_df.count())

    def start_query():
        batch_sizes_by_run.append([])
        writer = replay.stream.writeStream.foreachBatch(record_batch_size)
        return writer.trigger(availableNow=True).start(
            checkpointLocation=f"{out}/progress"
        )

    replay.run(start_query)
    assert [len(batch_sizes) for batch_sizes in batch_sizes_by_run] == [2, 1]
    assert sum(map(sum, batch_sizes_by_run)) == 300


def test_replay_sets_state_partitions_without_changing_session_conf(
    spark, out, configure
):
    configure("spark.sql.shuffle.partitions", "999")
    replay = StreamReplay(
        save(make_expense_df(spark, [("a", 2024, 1, 1)]), f"{out}/a"), f"{out}/source"
    )
    replay.run(rollups.growth_tracker(replay.stream, out).start, partitions=3)
    state_partitions = list(Path(out).glob("_progress/state/0/[0-9]*"))
    assert len(state_partitions) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "999"


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, out):
    schema = "key string, value int"
    table = KeyedTable(spark, out, StructType.fromDDL(schema), ["key"], max_loads=2)
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [(None, 3)], [("a", None)]]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_df(spark, schema, rows), batch_id)
    assert to_sorted_rows(table.read()) == to_sorted_rows(
        [("a", None), ("b", 1), (None, 3)]
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "load=3",
        "load=4",
    }
