"""Test the side outputs and failure handling of the ingest and transform jobs."""

from pathlib import Path

import pytest

from quarterbook.operators import discovery
from quarterbook.operators.enrichment import enrich
from quarterbook.plans import ingest, transform
from quarterbook.sources.scans import BLOCK_RECORDS
from quarterbook.sources.tables import read_table
from tests.awkward_tables import ROOT_URL
from tests.building import (
    CLAIMS_DESCRIPTION,
    EXPENSE_HEADER,
    LEDGER_HEADER,
    read_exported_lines,
    make_df,
    make_ledger_row,
    listing,
    day_timestamp,
    make_workbook,
    write_text,
    make_zip,
)
from tests.comparing import assert_same_rows, to_sorted_rows


def report(spark, out, name):
    return spark.read.parquet(f"{out}/reports/{name}")


def test_ingest_reports_invalid_inputs_and_overwrites_outputs_on_rerun(spark, out):
    claims_csv = f"{LEDGER_HEADER}\n2024-01-01;111111;4;{CLAIMS_DESCRIPTION};0;1,5"
    non_claims_csv = f"{LEDGER_HEADER}\n2024-01-01;222222;1;Caixa;0;n/d"
    pages = [
        (ROOT_URL, listing("2024/", "2023/", "2022/")),
        (ROOT_URL + "2024/", listing("1T2024.zip", "dead/")),
        (ROOT_URL + "2023/", listing("4T2023.zip", "3T2023.zip", "2T2023.zip")),
        (ROOT_URL + "2022/", None),
    ]
    members = {
        "1T2024.csv": claims_csv,
        "geral.csv": claims_csv,
        "b/1T2024.csv": non_claims_csv,
        "x.txt": "x",
    }
    archives = [
        (ROOT_URL + "2024/1T2024.zip", day_timestamp(0), make_zip(*members.items())),
        (ROOT_URL + "2023/4T2023.zip", day_timestamp(0), None),
        (
            ROOT_URL + "2023/2T2023.zip",
            day_timestamp(0),
            make_zip(("2T2023.csv", claims_csv)),
        ),
    ]
    inputs = make_df(spark, "listing_pages", pages), make_df(
        spark, "filing_archives", archives
    )
    assert ingest.ingest_latest_quarters(*inputs, out, quarters=4).count() == 4
    assert ingest.ingest_latest_quarters(*inputs, out).count() == 3

    expenses = [
        "111111;;1;2024;1.50;false",
        "111111;;;;1.50;true",
        "222222;;1;2024;;false",
    ]
    assert sorted(read_exported_lines(f"{out}/consolidated")[1]) == expenses
    header = (
        "url,member,data,registro_ans,codigo_conta,descricao,saldo_inicial,saldo_final"
    )
    row_template = f'{ROOT_URL}2024/1T2024.zip,{{}},2024-01-01,111111,4,{CLAIMS_DESCRIPTION},0,"1,5"'
    for folder in ("claims", "claims/ano=2024/trimestre=1"):
        assert read_exported_lines(f"{out}/{folder}") == (
            {header},
            [row_template.format("1T2024.csv")],
        )
    assert read_exported_lines(f"{out}/claims_undated")[1] == [
        row_template.format("geral.csv")
    ]

    broken_folders = [
        (ROOT_URL + "2022/", "failed"),
        (ROOT_URL + "2024/dead/", "missing"),
    ]
    assert_same_rows(report(spark, out, "broken_folders"), broken_folders)
    assert to_sorted_rows(report(spark, out, "missing_archives")) == [
        (ROOT_URL + "2023/3T2023.zip", 2023, 3)
    ]
    assert dict(
        report(spark, out, "skipped_files").select("member", "reason").collect()
    ) == {
        None: "unreadable archive",
        "x.txt": "name does not end in .csv",
    }
    assert dict(
        report(spark, out, "unselected_files").select("member", "reason").collect()
    ) == {
        None: "unreadable archive",
        "x.txt": "single column",
        "b/1T2024.csv": "not about claims expenses",
    }
    assert report(spark, out, "unreadable_balances").first().member == "b/1T2024.csv"


@pytest.mark.parametrize("count", [BLOCK_RECORDS, BLOCK_RECORDS + 1])
def test_selects_whole_files_at_block_size_boundary(spark, out, count):
    def make_csv(first_desc, last_desc):
        return "\n".join(
            ["CONTA;DESC", f"1;{first_desc}", *["2;x"] * (count - 2), f"3;{last_desc}"]
        )

    members = [
        ("a.csv", make_csv("despesa", "evento sinistro")),
        ("b.csv", make_csv("despesa", "evento")),
    ]
    archives_df = make_df(
        spark, "filing_archives", [("a.zip", None, make_zip(*members, ("c", "x;y")))]
    )
    selected_df = ingest.select_claims_files(archives_df, out)
    assert to_sorted_rows(selected_df.groupBy("member").count()) == [("a.csv", count)]
    assert to_sorted_rows(report(spark, out, "unselected_files").select("member")) == [
        ("b.csv",),
        ("c",),
    ]


def test_reports_reason_for_each_skipped_file(spark, awkward_dir, out):
    ingest.read_ledger_files(read_table(spark, awkward_dir, "filing_files"), out)
    assert dict(report(spark, out, "skipped_files").collect()).items() >= {
        ("empty.csv", "empty file"),
        ("latin_1T2024.csv", "invalid UTF-8"),
        ("cut_1T2024.csv", "ends inside quotes"),
        ("long_1T2024.csv", "record longer than header"),
        ("notice.csv", "lacks REG_ANS, VL_SALDO_INICIAL, VL_SALDO_FINAL"),
    }


def test_reports_unparseable_balances_with_raw_values(spark, out):
    ledger_df = make_df(
        spark, "ledger_rows", [make_ledger_row(), make_ledger_row(amount="1.234,56")]
    )
    assert ingest.consolidate_ledger(ledger_df, out).count() == 2
    report_df = report(spark, out, "unreadable_balances")
    assert to_sorted_rows(report_df) == [("1T2024.csv", "111111", "4", "0", "1.234,56")]


def test_extract_archives_keeps_members_with_duplicate_names(spark, out):
    archives = [
        ("a.zip", make_zip(("x", "1"), ("x", "2"))),
        ("b.zip", make_zip(("x", ""))),
    ]
    ingest.extract_archives(make_df(spark, "url string, content binary", archives), out)
    members_df = spark.read.parquet(f"{out}/members").select("url", "member", "content")
    assert_same_rows(
        members_df, [("a.zip", "x", b"1"), ("a.zip", "x", b"2"), ("b.zip", "x", b"")]
    )


def test_reports_header_mapped_to_each_registry_role(spark, awkward_dir, out):
    ingest.read_registry_by_role(read_table(spark, awkward_dir, "registry_files"), out)
    key_header = "REGISTRO_CNPJ_SOCIAL"
    assert set(to_sorted_rows(report(spark, out, "role_headers"))) >= {
        ("reordered.csv", "Data_Registro", None, "razao", None, "uf"),
        ("key_with_roles.csv", key_header, "cnpj_modalidade", key_header, None, None),
    }
    assert ("keyless.csv", "no key column") in to_sorted_rows(
        report(spark, out, "skipped_files")
    )


def test_traverses_deeply_nested_folders(spark):
    depth = 60
    pages = [(ROOT_URL, listing("2024/"))]
    pages += [
        (f"{ROOT_URL}2024/{'d/' * level}", listing("d/", "1t.zip"))
        for level in range(depth)
    ]
    tree = discovery.folder_tree(make_df(spark, "listing_pages", pages))
    counts_df = discovery.count_archives(tree).select("depth", "all_archives")
    subfolder_counts = [(1 + level, depth - level) for level in range(depth + 1)]
    assert_same_rows(counts_df, [(0, depth), *subfolder_counts])
    assert discovery.find_published_archives(tree).count() == depth


def test_transform_fails_before_writing_when_registry_lacks_join_key(
    spark, tmp_path, out
):
    expenses_path = write_text(
        tmp_path / "expenses.csv", EXPENSE_HEADER, "111111;;1;2024;1.00;false"
    )
    registry_path = write_text(tmp_path / "registry.csv", "CNPJ;UF", "1;SP")
    with pytest.raises(ValueError, match="REGISTRO"):
        transform.transform(spark, expenses_path, registry_path, out)
    assert not Path(out).exists()


def test_enrich_file_drops_validation_flags_and_keeps_extra_columns(
    spark, tmp_path, out
):
    expenses_path = write_text(
        tmp_path / "a.csv", f"Obs.;{EXPENSE_HEADER}", "x;\t012345;Own;1;2024;1;0"
    )
    registry_path = write_text(
        tmp_path / "b.csv", "uf;Reg. Registro", "SP;012345\xa0", "RJ;12345"
    )
    transform.validate_file(spark, expenses_path, out)
    enriched_df = transform.enrich_file(
        spark, f"{out}/{transform.VALIDATED_FILE}", registry_path, out
    )
    expected = (
        "012345",
        "\t012345",
        None,
        "Own",
        None,
        "SP",
        "2024",
        "1",
        "1",
        "0",
        "x",
    )
    assert to_sorted_rows(enriched_df) == [expected]


def test_enrich_fans_out_on_duplicate_keys_and_never_matches_blank_keys(spark):
    expenses_df = make_df(spark, "cnpj string", [("1",), (" ",), (None,)])
    registry_rows = [("1", "SP"), ("1", "SP"), (" ", "RJ"), (None, "BA")]
    registry_df = make_df(spark, "registro string, uf string", registry_rows)
    expected = [("1", "SP"), ("1", "SP"), (" ", None), (None, None)]
    assert_same_rows(enrich(expenses_df, registry_df).select("cnpj", "uf"), expected)


def test_exports_claims_workbooks_and_reports_unselected_files(spark, out):
    header = ["Conta", None, None, "Desc"]
    claim_row = [("", 41), "x", "y", CLAIMS_DESCRIPTION]
    large_workbook = make_workbook(header, *[["4"]] * BLOCK_RECORDS, claim_row)
    standalone_files = [
        ("1T2024.xlsx", large_workbook),
        ("notes_only_2T2024.xlsx", make_workbook(header, ["4"])),
        (
            "collide_3T2024.xlsx",
            make_workbook(["Conta", "conta"], [CLAIMS_DESCRIPTION]),
        ),
    ]
    same_name_files = [
        ("1T2024.xlsx", make_workbook(header, *[["5"]] * (BLOCK_RECORDS + 1)))
    ]
    archives = [
        ("a.zip", make_zip(("2024.xls", make_workbook(header, claim_row)))),
        ("b.zip", b""),
    ]
    tables = [
        make_df(spark, "filing_files", rows)
        for rows in (standalone_files, same_name_files)
    ]
    archives = make_df(spark, "url string, content binary", archives)
    selected_df = ingest.select_claims_workbooks(tables, archives, out)

    assert_same_rows(
        selected_df.groupBy(
            "url", "file_path", "ano", "trimestre", "codigo_conta"
        ).count(),
        [
            (None, "1T2024.xlsx", 2024, 1, "4", BLOCK_RECORDS),
            (None, "1T2024.xlsx", 2024, 1, "41", 1),
            ("a.zip", "2024.xls", None, None, "41", 1),
        ],
    )
    assert (
        len(read_exported_lines(f"{out}/claims/ano=2024/trimestre=1")[1])
        == BLOCK_RECORDS + 1
    )
    assert read_exported_lines(f"{out}/claims_undated")[1] == [
        f"a.zip,2024.xls,,,41,{CLAIMS_DESCRIPTION},,"
    ]
    reasons_df = (
        spark.read.parquet(f"{out}/reports/unselected_files").groupBy("reason").count()
    )
    expected = {
        "not about claims expenses": 2,
        "header collision": 1,
        "unreadable archive": 1,
    }
    assert dict(reasons_df.collect()) == expected
    unread_sheets_df = spark.read.parquet(f"{out}/reports/unread_sheets")
    assert to_sorted_rows(unread_sheets_df.select("sheet")) == [("Notas",)] * 5
