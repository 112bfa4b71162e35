"""Test queries on small synthetic inputs against hand-computed results."""

from decimal import Decimal

from quarterbook.queries import discovery, quality, transform, warehouse
from tests.building import write_input_tables, make_ledger_row, listing
from tests.comparing import assert_same_rows


def test_clean_locale_decimal_parses_only_brazilian_format(spark, tmp_path):
    expected = {
        "1.234.567,89": Decimal("1234567.89"),
        " -1234,5 ": Decimal("-1234.50"),
        "1.234": Decimal("1234.00"),
        **dict.fromkeys(
            ["1618118.63", "12.34", "0.123", "1.23,4", "1,2,3", "", "9" * 19]
        ),
    }
    rows = [{"total_despesas": text} for text in expected]
    cleaned_df = warehouse.clean_locale_decimal(
        spark, write_input_tables(tmp_path, staged_summaries=rows)
    )
    assert (
        dict(cleaned_df.select("total_despesas_delivered", "total_despesas").collect())
        == expected
    )


def test_stats_group_by_operator_despite_duplicate_or_missing_registry_rows(
    spark, tmp_path
):
    expenses = [
        ("111111", None, "1", "2024", "10"),
        (" 111111\t", None, "1", "2025", "30"),
        ("222222", None, "1", "2024", "5"),
        ("333333", None, "1", "2024", "7"),
    ]
    registry = [{"registro_operadora": "111111"}] * 2
    input_dir = write_input_tables(
        tmp_path, staged_expenses=expenses, operator_registry=registry
    )
    assert_same_rows(
        transform.entity_period_stats(spark, input_dir),
        [
            ("111111", 2, 40, 20, 200**0.5),
            ("222222", 1, 5, 5, None),
            ("333333", 1, 7, 7, None),
        ],
    )


def test_registry_columns_are_renamed_and_ordered_before_extra_columns(spark, tmp_path):
    operator = {
        "registro_operadora": "111111",
        "cnpj": "007",
        "razao_social": "ALFA",
        "uf": "SP",
    }
    expenses = [("111111", "old name", "1", "2024", "10", "0")]
    input_dir = write_input_tables(
        tmp_path, staged_expenses=expenses, operator_registry=[operator]
    )
    assert list(transform.tidy_columns(spark, input_dir).first().asDict().items()) == [
        ("registro_ans", "111111"),
        ("cnpj", "111111"),
        ("cnpj_real", "007"),
        ("razao_social", "ALFA"),
        ("modalidade", None),
        ("uf", "SP"),
        ("ano", "2024"),
        ("trimestre", "1"),
        ("valor_despesas", "10"),
        ("suspeito", "0"),
        ("passed", True),
    ]


def test_restated_filings_compares_first_and_latest_delivery(spark, tmp_path):
    rows = [
        make_ledger_row(amount=amount, day=day)
        for amount, day in [(4, 0), (6, 0), (99, 3), (7, 9)]
    ]
    input_dir = write_input_tables(
        tmp_path, ledger_rows=[*rows, make_ledger_row(operator="222222")]
    )
    restated_df = quality.restated_filings(spark, input_dir)
    assert_same_rows(restated_df, [("111111", 2024, 1, 3, 9, 10, 7, -3)])


def test_registry_discovery_selects_first_csv_in_listing(spark, tmp_path):
    ok_url, no_csv_url, failed_url = (
        f"https://{site}.example/cadastro/" for site in "abc"
    )
    pages = [
        (ok_url, listing("a.ods", "B.CSV", "a.csv")),
        (no_csv_url, listing("a.zip")),
        (failed_url, None),
    ]
    input_dir = write_input_tables(
        tmp_path, listing_pages=[*pages, ("https://d.example/", listing("a.csv"))]
    )
    assert_same_rows(
        discovery.discover_registry_releases(spark, input_dir),
        [
            (ok_url, "ok", f"{ok_url}B.CSV"),
            (no_csv_url, "no_release", None),
            (failed_url, "failed", None),
        ],
    )
