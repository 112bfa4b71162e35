"""Tests for loading typed warehouse tables and maintaining them and their derived tables."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarterbook.operators.loading import EXPENSES, OPERATORS, SUMMARIES
from quarterbook.plans import maintenance
from quarterbook.plans.warehouse import ConstraintViolation, Warehouse
from quarterbook.schemas import REGISTRY_COLUMNS
from quarterbook.sources.store import StoredTable
from tests.building import (
    make_expense_df,
    get_file_mtimes,
    make_df,
    make_ledger_row,
    make_registry_csv,
    write_text,
)
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def warehouse(spark, out):
    return Warehouse(spark, out)


def write_registry_release(path, **states_by_key) -> str:
    """Write a registry CSV with one row per key and space-separated state, and return its path."""
    rows = [
        {"registro_operadora": key, "uf": uf}
        for key in states_by_key
        for uf in states_by_key[key].split()
    ]
    return write_text(path, make_registry_csv(*rows))


def has_unique_ids(df) -> bool:
    return df.selectExpr("count(DISTINCT id) = count(*)").first()[0]


def test_rejected_expenses_keep_raw_values_and_all_reasons(warehouse, tmp_path):
    valid_records = [
        " 1 ;;1;2024;1.234,56;SIM",
        "1;;1;2024;1234.56;sim",
        "2;;01;2024;junk;",
    ]
    invalid_records = [";;1;2024;1;", "3;;5;2024.0;1;", f"4;;1;2024;{'9' * 19};"]
    loaded_df = warehouse.load(
        EXPENSES,
        write_text(tmp_path / "a.csv", "a;b;c;d;e;f", *valid_records, *invalid_records),
    )

    expected_row = ("1", None, 1, 2024, Decimal("1234.56"), True)
    assert_same_rows(
        loaded_df.drop("id"),
        [expected_row, expected_row, ("2", None, 1, 2024, Decimal("0.00"), False)],
    )
    assert has_unique_ids(loaded_df)
    assert_same_rows(
        warehouse.rejected(EXPENSES).select("ano", "reason"),
        [
            ("2024", "cnpj_missing"),
            ("2024.0", "trimestre_range,ano_range"),
            ("2024", "valor_despesas_overflow"),
        ],
    )


def test_registry_load_deduplicates_identical_rows_and_rejects_conflicts(
    warehouse, tmp_path
):
    registry_path = write_registry_release(
        tmp_path / "a.csv", a="SP sp", b="SP RJ RJ", c="BA BAH"
    )
    loaded_df = warehouse.load(OPERATORS, registry_path)
    assert loaded_df.columns == ["id", *REGISTRY_COLUMNS]
    assert to_sorted_rows(loaded_df.select("registro_operadora", "uf")) == [
        ("a", "SP"),
        ("c", "BA"),
    ]
    assert_same_rows(
        warehouse.rejected(OPERATORS).select("registro_operadora", "reason"),
        [("b", "registro_operadora_unique")] * 3 + [("c", "uf_length")],
    )


def test_strict_rebuild_writes_nothing_on_constraint_violation(
    warehouse, tmp_path, out
):
    input_paths = {
        EXPENSES.name: write_text(tmp_path / "a.csv", "a;b;c;d;e;f", "1;;1;2024;1;"),
        SUMMARIES.name: write_text(tmp_path / "b.csv", "a;b;c;d;e", "A;SP;1;1;"),
        OPERATORS.name: write_registry_release(tmp_path / "c.csv", a="SP SP"),
    }
    with pytest.raises(ConstraintViolation, match="registro_operadora_unique: 2"):
        warehouse.rebuild(input_paths, strict=True)
    assert not Path(out).exists()


def test_load_overwrites_table_only_on_success(warehouse, tmp_path):
    def load(name, *records, strict=False):
        return warehouse.load(
            SUMMARIES, write_text(tmp_path / name, "a;b;c;d;e", *records), strict
        )

    load("first.csv", "OLD;SP;1;1;")
    load("second.csv", "NEW;SP;1;1;")
    with pytest.raises(ConstraintViolation, match="measure_format: 1"):
        load("third.csv", "JUNK;SP;n/d;1;", strict=True)
    with pytest.raises(Exception, match="Malformed record"):
        load("fourth.csv", "SHORT;SP")
    assert to_sorted_rows(warehouse.table(SUMMARIES).read().select("razao_social")) == [
        ("NEW",)
    ]


def test_append_quarters_adds_only_new_periods_with_unique_ids(
    spark, warehouse, tmp_path, out
):
    table = warehouse.table(EXPENSES)
    table.replace(make_expense_df(spark, [("1", 2023, 4, 10), ("1", 2023, 4, 10)]))
    mtimes_before = get_file_mtimes(out)
    records = ["1;;4;2023;99;", "1;;1;2024;5;", "1;;1;2024;5;"]
    expenses_path = write_text(tmp_path / "a.csv", "a;b;c;d;e;f", *records)

    for is_new in (True, False):
        result_df = warehouse.append_quarters(expenses_path)
        assert to_sorted_rows(result_df) == [(2023, 4, False, 1), (2024, 1, is_new, 2)]
    assert mtimes_before.items() < get_file_mtimes(out).items()
    assert sorted(row.valor_despesas for row in table.read().collect()) == [
        5,
        5,
        10,
        10,
    ]
    assert has_unique_ids(table.read())


def test_merge_registry_preserves_ids_and_is_idempotent(warehouse, tmp_path):
    old_release_path = write_registry_release(
        tmp_path / "old.csv", a="SP", b="SP", c="SP", d="SP"
    )
    initial_df = warehouse.load(OPERATORS, old_release_path)
    new_release_path = write_registry_release(
        tmp_path / "new.csv", a="SP", b="RJ", d="RJ BA", e="AC", f="AC"
    )
    changes_df = warehouse.merge_registry(new_release_path).select(
        OPERATORS.key, "uf", "change_type"
    )
    assert [" ".join(row) for row in to_sorted_rows(changes_df)] == [
        "a SP unchanged",
        "b RJ updated",
        "c SP absent",
        "d SP absent",
        "e AC inserted",
        "f AC inserted",
    ]
    merged_df = warehouse.table(OPERATORS).read()
    assert has_unique_ids(merged_df)
    assert initial_df.join(merged_df, ["id", "registro_operadora"]).count() == 4

    warehouse.merge_registry(new_release_path)
    assert_same_rows(warehouse.table(OPERATORS).read(), merged_df)


def test_consolidation_resumes_without_rewriting_existing_partitions(spark, out):
    file_names = ["1T2024.csv", "1T2024.csv", "2T2024.csv", "geral.csv", "2024.csv"]
    ledger_df = make_df(
        spark, "ledger_rows", [make_ledger_row(name) for name in file_names]
    )
    table = maintenance.consolidate_by_period(ledger_df, out, max_periods=2)
    assert_same_rows(table.partitions(), [(None, None), (2024, None)])
    first_run_mtimes = get_file_mtimes(out)

    maintenance.consolidate_by_period(ledger_df, out, periods_per_pass=1)
    second_run_mtimes = get_file_mtimes(out)
    assert first_run_mtimes.items() < second_run_mtimes.items()

    maintenance.consolidate_by_period(ledger_df, out)
    assert get_file_mtimes(out) == second_run_mtimes
    assert (table.read().count(), table.manifest().version) == (5, 3)


@pytest.mark.parametrize("lots", ["old new twin", "twin,new old,new"])
def test_merge_filings_is_order_independent_and_idempotent(spark, out, lots):
    def make_filing_rows(folder, day, *accounts, **fields):
        return [
            make_ledger_row(f"{folder}/1T2024.csv", account=a, day=day, **fields)
            for a in accounts
        ]

    rows_by_folder = {
        "old": make_filing_rows("old", 1, "4", "49")
        + make_filing_rows("old", 1, "3", operator="222222"),
        "new": make_filing_rows("new", 2, "4", "4")
        + make_filing_rows("new", 2, "1", operator=" "),
        "twin": make_filing_rows("twin", 2, "41", operator="\xa0111111"),
    }
    for batch in lots.split():
        rows = [row for name in batch.split(",") for row in rows_by_folder[name]]
        table = maintenance.merge_filings(make_df(spark, "ledger_rows", rows), out)

    current_df = table.read().select(
        F.substring_index("source_file", "/", 1), "cd_conta_contabil"
    )
    assert to_sorted_rows(current_df) == [
        ("new", "4"),
        ("new", "4"),
        ("old", "3"),
        ("twin", "41"),
    ]
    assert StoredTable.open(spark, f"{out}/unfiled").read().count() == 1


def test_merge_filings_does_not_rewrite_other_partitions(spark, out):
    for name in ("1T2024.csv", "2T2024.csv"):
        table = maintenance.merge_filings(
            make_df(spark, "ledger_rows", [make_ledger_row(name)]), out
        )
    assert table.manifest().folders == [
        f"load={n}/ano=2024/trimestre={n}" for n in (1, 2)
    ]


def test_replace_summary_removes_stale_rows(spark, out):
    def replace(operator_name):
        operators_df = make_df(
            spark, "operator_master", [(1, "1", None, operator_name)]
        )
        expenses_df = make_expense_df(spark, [("1", 2024, 1, 5)])
        return maintenance.replace_summary(expenses_df, operators_df, out)

    replace("OLD")
    assert to_sorted_rows(replace("NEW").read()) == [(1, "NEW", None, 5, 5, None)]


def test_failed_refresh_completes_on_retry(spark, warehouse, tmp_path, monkeypatch):
    warehouse.table(EXPENSES).replace(make_expense_df(spark, [("a", 2024, 1, 10)]))
    warehouse.load(OPERATORS, write_registry_release(tmp_path / "old.csv", a="SP"))
    records = ["a;;1;2024;99;", "a;;2;2024;15;", "a;;2;2024;15;", "b;;9;2024;1;"]
    expenses_path = write_text(tmp_path / "a.csv", "a;b;c;d;e;f", *records)
    input_paths = expenses_path, write_registry_release(
        tmp_path / "new.csv", a="RJ", b="BA"
    )
    mtimes_before = get_file_mtimes(f"{warehouse.path}/{EXPENSES.name}")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "replace_summary", lambda self: 1 / 0)
        warehouse.refresh(*input_paths)
    rows_before_retry = [
        to_sorted_rows(warehouse.table(rules).read()) for rules in (EXPENSES, OPERATORS)
    ]
    assert warehouse.refresh(*input_paths).filter("appended").isEmpty()

    assert [
        to_sorted_rows(warehouse.table(rules).read()) for rules in (EXPENSES, OPERATORS)
    ] == rows_before_retry
    assert (
        mtimes_before.items()
        <= get_file_mtimes(f"{warehouse.path}/{EXPENSES.name}").items()
    )
    assert_same_rows(warehouse.ranked_summary(), [(1, None, "RJ", 40, 20, 200**0.5)])
    assert warehouse.report("top_growth").first().crescimento_percentual == 50
    assert to_sorted_rows(warehouse.rejected(EXPENSES).select("reason")) == [
        ("trimestre_range",)
    ]
