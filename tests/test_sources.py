"""Tests for raw file and folder readers, CSV import and export, and scratch storage."""

import io
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from zipfile import ZIP_STORED

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarterbook.operators import files
from quarterbook.sources import csv_files, scans, workspace
from quarterbook.sources.decoders import UnreadableFileError, parse_delimited_records
from quarterbook.sources.folders import read_folder, unpack_to_folder
from quarterbook.sources.scans import LOOSE_FILE
from tests import plain_python as plain
from tests.building import (
    LEDGER_HEADER,
    read_exported_lines,
    make_df,
    make_workbook,
    write_text,
    make_zip,
)
from tests.comparing import assert_same_rows, to_sorted_rows


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(st.text('a;,"\r\n é\0\N{BYTE ORDER MARK}', max_size=25))
def test_record_parser_matches_reference_implementation(text):
    try:
        records = list(parse_delimited_records(io.BytesIO(text.encode()), ";"))
    except UnreadableFileError:
        records = None
    assert records == plain.split_records(text.encode(), ";")


@pytest.mark.parametrize(
    "count", [3 * scans.BLOCK_RECORDS + 1, scans.MAX_HELD_RECORDS + 1]
)
def test_multi_block_file_is_fully_read_or_fully_skipped(spark, count):
    descriptions = {
        0: "despesa",
        count // 2: "evento " + "x" * 200_000,
        count - 1: "sinistro",
    }
    text = LEDGER_HEADER + "".join(
        f"\n;{n};;{descriptions.get(n, '')};0;1" for n in range(count)
    )
    archive = make_zip(("whole.csv", text), ("spoiled.csv", text + ";extra"))
    archives = make_df(spark, "url string, content binary", [("a.zip", archive)])
    scan = scans.scan_archives(archives, scans.ANY_DELIMITED)

    assert scan.selectExpr("max(size(records))").first()[0] == scans.BLOCK_RECORDS
    assert to_sorted_rows(files.find_keyword_columns(scan, ["member"])) == [
        ("whole.csv", count, 4)
    ]
    skipped = files.skipped_files(scan, ["member"])
    assert to_sorted_rows(skipped) == [("spoiled.csv", "record longer than header")]
    records = files.get_data_records(files.bind_ledger_columns(scan, []))
    assert_same_rows(records.select("reg_ans"), [(str(n),) for n in range(count)])


def test_scan_supports_custom_delimiters(spark):
    files_df = make_df(spark, "filing_files", [("a.txt", "x:y\n1:2")])
    scan = scans.scan_files(files_df, scans.FileFormat(("comma", ":"), min_columns=2))
    assert to_sorted_rows(files.describe_files(scan, LOOSE_FILE)) == [
        ("a.txt", "ok", ":", 2, 1)
    ]


def test_archive_truncated_at_any_offset_is_unreadable(spark):
    inner_zip = make_zip(("inner.csv", "a;b"))
    archive = make_zip(
        ("inner.zip", inner_zip), ("last.csv", "c;d"), compression=ZIP_STORED
    )
    prefixes = [(f"{size}.zip", archive[:size]) for size in range(len(archive) + 1)]
    checked = scans.check_archives(
        make_df(spark, "url string, content binary", prefixes)
    )
    assert to_sorted_rows(checked.filter("readable")) == [(f"{len(archive)}.zip", True)]


@pytest.mark.parametrize(
    ("style", "day", "date1904"), [(1, 45383, False), (2, 43921.5, True)]
)
def test_workbook_scan_decodes_native_cell_types(spark, style, day, date1904):
    record = [(f's="{style}"', day), "012345", ("", 41121), ('t="e"', "#N/A"), None]
    record += [('s="3"', "1234.5599999999999"), None, "a remark"]
    workbook = make_workbook(
        [], LEDGER_HEADER.split(";"), [('s="3"', "")], record, date1904=date1904
    )
    files_df = make_df(
        spark, "filing_files", [("a.XLSX", workbook), ("b.xlsx", workbook[:-40])]
    )
    bound = files.bind_workbook_columns(
        scans.scan_files(files_df, scans.WORKBOOK), LOOSE_FILE
    )

    expected = ("a.XLSX", True, "2024-04-01", "012345", "41121", None, None, "1234.56")
    assert to_sorted_rows(files.get_data_records(bound)) == [expected]
    skipped = files.skipped_files(bound, LOOSE_FILE)
    assert to_sorted_rows(skipped) == [("b.xlsx", "not a readable .xlsx workbook")]


def test_read_folder_includes_nested_empty_and_hidden_files(spark, tmp_path):
    contents = {
        "a.csv": "a",
        "ano=2024/revisão 1+1%.csv": "b",
        "sub dir/vazio é+%20.csv": "",
    }
    contents |= {"_2T2024.csv": "c", "_late/.3T2024.csv": "d"}
    for name, content in contents.items():
        write_text(tmp_path / "my files" / name, content)
    actual = read_folder(spark, f"{tmp_path}/my files/")
    assert_same_rows(
        actual, [(name, content.encode()) for name, content in contents.items()]
    )


def test_unpack_round_trips_files_without_path_traversal(spark, tmp_path):
    paths = [
        "../up.csv",
        "/root.csv",
        "_a",
        ".b",
        "a",
        "a/b",
        "a//b",
        "c:d",
        "é" * 400,
        "",
        "x.gz",
    ]
    rows = [(path, f"content of {path}".encode()) for path in paths] + [("empty", b"")]
    actual = unpack_to_folder(
        make_df(spark, "filing_files", rows), f"{tmp_path}/in here"
    )
    assert_same_rows(actual, rows)
    assert [entry.name for entry in tmp_path.iterdir()] == ["in here"]


@pytest.mark.parametrize("compress", [False, True])
def test_csv_export_round_trips_special_characters(spark, tmp_path, compress):
    path = str(tmp_path / "export")
    alphabet = '0;"\\#\r\n\t é\0'
    values = [
        "".join(chars) for size in range(4) for chars in product(alphabet, repeat=size)
    ]
    rows = list(zip(values, reversed(values)))
    df = make_df(spark, "a string, b string", rows)
    csv_files.write_csv(df, path, compress=compress)
    expected = [(a or None, b or None) for a, b in rows]
    assert_same_rows(csv_files.read_export(spark, path, df.schema), expected)
    # In external CSV files, a record's trailing CR is treated as part of the line ending.
    expected_external = [(a or None, b.removesuffix("\r") or None) for a, b in rows]
    assert_same_rows(csv_files.read_by_header(spark, path), expected_external)


def test_export_overwrites_previous_export(spark, out):
    csv_files.deliver_csv(make_df(spark, "cnpj string", [("old",)] * 20), out)
    df = make_df(spark, "cnpj string, uf string", [("01", None), ("a;b", "")])
    csv_files.deliver_csv(df, out, compress=True)
    assert read_exported_lines(out) == ({"CNPJ;UF"}, ["01;", '"a;b";'])


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    write_text(tmp_path / "notes.txt", "keep")
    for write in (csv_files.write_csv, workspace.save):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("split_bytes", ["1000", "1000000"])
@pytest.mark.parametrize("line_ends", [("\n", "\r\n"), ("\r\n", "\n")])
@pytest.mark.parametrize(
    ("name", "one_line"), [("A;B", True), ("A;B", False), ("A\r\n\nB", False)]
)
def test_mixed_line_endings_and_blank_lines_parse_at_any_split_size(
    spark, tmp_path, configure, split_bytes, line_ends, name, one_line
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = ["x;y;z", *(f'{number};"{name}";True' for number in range(200))]
    lines[50:50], lines[170:170] = ["", "  "], ["", " \t"]
    path = tmp_path / "a.csv"
    path.write_bytes(
        "".join(line + line_ends[i > 100] for i, line in enumerate(lines)).encode()
    )

    df = csv_files.read_by_header(spark, str(path), one_line)
    assert_same_rows(df, [(str(number), name, "True") for number in range(200)])
    assert_same_rows(csv_files.read_by_position(spark, str(path), "abc", one_line), df)
    partition_ids = df.select(F.spark_partition_id(), "x").toArrow()[0].unique()
    assert (len(partition_ids) > 1) == (one_line and split_bytes == "1000")
    assert df.count() == 200


def test_headers_are_recognized_in_any_case_and_order(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}valordespesas;Obs.;CNPJ\r"
    df = csv_files.read_by_name(
        spark, write_text(tmp_path / "a.csv", header, "1.50;x;007\r\n")
    )
    assert df.first().asDict() == {"valor_despesas": "1.50", "Obs.": "x", "cnpj": "007"}


def test_read_by_name_fails_on_mismatched_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv", "Ano;Trimestre", "2024;1")
    write_text(tmp_path / "b.csv", "Trimestre;Ano", "1;2024")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_by_name(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("one_line", [False, True])
@pytest.mark.parametrize("record", ["1;2;3", "1"])
def test_read_by_position_fails_on_wrong_column_count(
    spark, tmp_path, record, one_line
):
    path = write_text(tmp_path / "a.csv", "x;y", record)
    df = csv_files.read_by_position(spark, path, ["a", "b"], one_line)
    with pytest.raises(Exception, match="Malformed record"):
        df.select("a").collect()


def test_read_by_name_fails_on_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_files.read_by_name(spark, str(tmp_path / "absent.csv"))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file_uri,) = workspace.materialize(
        spark.range(1).coalesce(1), "probe"
    ).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
