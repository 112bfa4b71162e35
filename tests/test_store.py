"""Tests for atomic writes to stored tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarterbook.sources.filesystem import HadoopFolder
from quarterbook.sources.store import StoredTable
from tests.building import get_file_mtimes, make_df
from tests.comparing import assert_same_rows

SCHEMA = "ano int, name string"


@pytest.fixture
def table(spark, out):
    table = StoredTable(spark, out, SCHEMA, ["ano"])
    table.append(make_df(spark, SCHEMA, [(2023, "a"), (2024, "b"), (None, "c")]))
    return table


def test_new_table_is_empty(spark, out):
    table = StoredTable(spark, out, SCHEMA, ["ano"])
    assert table.read().columns == ["ano", "name"]
    assert table.read().count() == table.partitions().count() == 0


def test_published_table_can_be_opened_by_path(spark, table, out):
    opened = StoredTable.open(spark, out)
    assert (opened.schema, opened.partition_by) == (table.schema, ("ano",))
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, f"{out}/elsewhere")
    assert StoredTable.is_published(spark, out)
    assert not StoredTable.is_published(spark, f"{out}/elsewhere")


def test_rejects_stream_with_lost_checkpoint(table):
    table.append(table.read(), batch_id=7)
    assert table.includes(7) and not table.includes(8)
    with pytest.raises(RuntimeError, match="at batch 7"):
        table.includes(0)


def test_append_does_not_rewrite_existing_files(spark, table, out):
    mtimes_before = get_file_mtimes(out)
    table.append(make_df(spark, SCHEMA, [(2024, "b")]))
    assert mtimes_before.items() < get_file_mtimes(out).items()
    assert_same_rows(table.read(), [(2023, "a"), (2024, "b"), (2024, "b"), (None, "c")])
    assert_same_rows(table.partitions(), [(2023,), (2024,), (None,)])


def test_replace_from_same_table_preserves_reader_snapshot(table):
    snapshot = table.read()
    table.replace(snapshot.filter("ano = 2023").withColumn("name", F.upper("name")))
    assert_same_rows(table.read(), [(2023, "A")])
    assert snapshot.count() == 3


def test_replace_partitions_preserves_other_partitions(spark, table, out):
    table.replace_partitions(make_df(spark, SCHEMA, [(2024, "new"), (2025, "new")]))
    assert_same_rows(
        table.read(), [(2023, "a"), (2024, "new"), (2025, "new"), (None, "c")]
    )
    assert table.superseded_folders() == [f"{out}/load=1/ano=2024"]


def test_compaction_preserves_rows_and_ids(spark, out):
    table = StoredTable(spark, out, f"id bigint, {SCHEMA}", ["ano"])
    for _ in range(2):
        table.append(make_df(spark, SCHEMA, [(2023, "a"), (2024, "a")]))
    before = table.read()
    table.compact()
    assert_same_rows(table.read(), before)
    assert before.select("id").distinct().count() == 4
    assert table.manifest().folders == ["load=3/ano=2023", "load=3/ano=2024"]


def test_failed_write_preserves_existing_data(spark, table):
    failing_df = spark.range(4).selectExpr("2023 AS ano", "string(1 / id) AS name")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_uncommitted_rows_are_not_visible(spark, table, out, monkeypatch):
    def fail_rename(*_):
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(HadoopFolder, "rename", fail_rename)
        table.append(make_df(spark, SCHEMA, [(2025, "lost")]))
    assert Path(out, "load=2/ano=2025").is_dir()
    assert table.partitions().count() == 3

    table.append(make_df(spark, SCHEMA, [(2025, "again")]))
    assert_same_rows(table.read().filter("ano = 2025"), [(2025, "again")])


def test_appends_are_compacted_in_tiers(spark, out):
    table = StoredTable(spark, out, SCHEMA, ["ano"])
    load_counts = []
    rows = [(2020 + batch_id % 2, str(batch_id)) for batch_id in range(7)]
    for batch_id, row in enumerate(rows):
        table.append(make_df(spark, SCHEMA, [row]), batch_id)
        table.merge_latest_loads(fan_in=2)
        load_counts.append(
            len({folder.split("/")[0] for folder in table.manifest().folders})
        )
    assert load_counts == [1, 1, 2, 1, 2, 2, 3] and table.includes(6)
    assert_same_rows(table.read(), rows)
