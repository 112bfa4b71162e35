"""Tests for the CLI commands not covered by the worked example."""

from pathlib import Path

import pytest

from quarterbook.cli import main
from quarterbook.queries.catalog import all_queries
from quarterbook.sources.tables import table_path
from quarterbook.streaming.sinks import KeyedTable
from tests.building import (
    EXPENSE_HEADER,
    read_exported_lines,
    make_df,
    make_ledger_row,
    make_registry_csv,
    write_text,
)


def test_list_prints_one_line_per_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_unknown_query_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["query", "no_such_query", "anywhere"])


def test_query_saves_result_and_cleans_up_only_its_own_scratch_tables(
    spark, awkward_dir, out
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_process_file = write_text(
        checkpoint_dir / "scratch-of-another-process" / "table", "keep"
    )
    main(["query", "sort_by_total", awkward_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0
    assert list(checkpoint_dir.glob("scratch-*/*")) == [Path(other_process_file)]


def test_incremental_loads_bootstrap_empty_warehouse(spark, tmp_path, out, capsys):
    # The operator is synthetic.
    registry_csv = make_registry_csv(
        {"registro_operadora": "111111", "razao_social": "ALFA", "uf": "sp"}
    )
    expenses_path = write_text(
        tmp_path / "a.csv", EXPENSE_HEADER, "111111;;1;2024;12.50;false"
    )
    main(["append-quarters", expenses_path, out])
    main(["merge-registry", write_text(tmp_path / "b.csv", registry_csv), out])
    main(["report", out])
    assert "|1|SP|12.50|1|12.50|" in capsys.readouterr().out.replace(" ", "")


def test_ingest_latest_respects_quarters_limit(spark, awkward_dir, out):
    table_paths = [
        table_path(awkward_dir, name) for name in ("listing_pages", "filing_archives")
    ]
    main(["ingest-latest", *table_paths, out, "--quarters", "1"])
    _, records = read_exported_lines(f"{out}/consolidated")
    assert len(records) == 4


def test_watch_processes_each_file_exactly_once_across_runs(spark, tmp_path, out):
    input_dir = str(tmp_path / "inbox")
    for _ in range(2):
        make_df(spark, "ledger_rows", [make_ledger_row()]).write.parquet(
            input_dir, mode="append"
        )
        main(["watch", "arrivals", input_dir, out])
    arrivals_table = KeyedTable.open(
        spark, f"{out}/result", ["arrival_day", "ano", "trimestre"]
    )
    assert [row.row_count for row in arrivals_table.read().collect()] == [2]
