"""Test the column functions for text, money, periods, headers and links."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.functions import headers, links, money, periods, text
from tests import plain_python as plain
from tests.building import evaluate_expression, day_timestamp

# Each example runs a Spark job, so batch many values per example and disable shrinking.
property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)


def string_batches(*tokens: str):
    strings = st.lists(st.sampled_from(tokens), max_size=8).map("".join)
    return st.lists(strings, min_size=150, max_size=150)


def assert_evaluates_to(spark, expression, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def to_decimal_cases(cases: dict) -> dict:
    return {raw: expected and Decimal(expected) for raw, expected in cases.items()}


def period_of(path):
    return F.struct(*periods.parse_period_from_filename(path).values())


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    wide_space = "\N{IDEOGRAPHIC SPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}"
    cases = {
        f"\xa0\t a b{wide_space}\n": "a b",
        zero_width: zero_width,
        " ": "",
        None: None,
    }
    assert_evaluates_to(spark, text.strip, cases)


def test_operator_id_requires_six_ascii_digits(spark):
    cases = dict.fromkeys(
        ["12345", "1234567", "123456.0", "１２３４５６", "123456\n", "", None], False
    )
    assert_evaluates_to(spark, text.is_operator_id, cases | {"012345": True})


def test_parse_flag(spark):
    cases = dict.fromkeys(["não", " true", "0", "", None], False)
    assert_evaluates_to(
        spark, text.parse_flag, cases | dict.fromkeys(["True", "1", "SIM"], True)
    )


def test_tax_id_digits_strips_punctuation(spark):
    cases = {
        "01.234.567/0001-89 ": "01234567000189",
        "1.23457E+13": None,
        "1" * 15: None,
    }
    assert_evaluates_to(spark, text.tax_id_digits, cases)


def test_parse_balance(spark):
    valid = {
        "10,5": "10.50",
        " 10.5 ": "10.50",
        "-0,005": "-0.01",
        "9" * 17 + ",999": "1e17",
    }
    invalid = dict.fromkeys(
        ["1.234,56", "5,", ",5", "+5", "1e3", "\t5", "9" * 18, "", None]
    )
    assert_evaluates_to(spark, money.parse_balance, to_decimal_cases(valid | invalid))


@property_test_settings
@given(string_batches("0", "5", "49", "999999", ",", ".", "-", " "))
def test_parse_balance_matches_python_reference(spark, values):
    assert evaluate_expression(spark, money.parse_balance, values) == [
        plain.balance(v) for v in values
    ]


def test_parse_dot_amount(spark):
    valid = {"\xa01.005": "1.01", ".5": "0.5", "+5.": "5", "-1.2345E+2": "-123.45"}
    valid |= {"5e-3": "0.01", "4.99e-3": "0"}
    extremes = {
        "0e999": "0",
        "1e-999999999": "0",
        "1e999999999": None,
        "9" * 18 + ".995": None,
    }
    invalid = dict.fromkeys(["NaN", "inf", "1,5", "1e", ".", "1d", "５", None])
    assert_evaluates_to(
        spark, money.parse_dot_amount, to_decimal_cases(valid | extremes | invalid)
    )


def test_is_positive_number_does_not_round(spark):
    positive = dict.fromkeys(
        ["0.004", ".5", "5.", " 1.2e+05", "1e-999", "+00.10"], True
    )
    not_positive = dict.fromkeys(
        ["0", "0.0e5", "-1", "NaN", "inf", "1.234,56", "", None], False
    )
    assert_evaluates_to(spark, money.is_positive_number, positive | not_positive)


@pytest.mark.parametrize(
    ("notation", "dot_decimal"),
    [(money.from_local_notation, "123456"), (money.from_either_notation, "1234.56")],
)
def test_parses_brazilian_number_format(spark, notation, dot_decimal):
    cases = {
        "1.234.567,89": "1234567.89",
        "-5,5": "-5.5",
        "abc": "0",
        None: "0",
        "1" * 19: None,
    }
    expected = to_decimal_cases(cases | {"1234.56": dot_decimal})
    assert_evaluates_to(
        spark, lambda value: money.parse_plain_amount(notation(value), "0"), expected
    )


def test_divide_to_cents_avoids_double_rounding(spark):
    # The first two quotients are just under half a cent, which rounding to six places would hide.
    pairs = [
        ("50000.00", 10_000_001),
        ("-50000.00", 10_000_001),
        ("0.01", 2),
        ("-0.01", 2),
    ]
    pairs += [("9" * 28 + ".99", 7), ("0.00", 3), ("100.00", 3)]
    values = [{"total": Decimal(total), "count": count} for total, count in pairs]
    quotients = evaluate_expression(
        spark,
        lambda pair: money.divide_to_cents(pair["total"], pair["count"]),
        values,
        "struct<total: decimal(38,2), count: bigint>",
    )
    for (total, count), quotient in zip(pairs, quotients):
        exact_cents = Fraction(total) * 100 / count
        assert Fraction(quotient) * 100 == int(
            exact_cents + Fraction(1 if exact_cents > 0 else -1, 2)
        )


def test_parse_period_from_filename(spark):
    q1_paths = [
        "1T2024.zip",
        "2024-1t.CSV",
        "2024_01_Trimestre.zip",
        "2023/20250416_1T2024.zip",
    ]
    edge_cases = {
        "3T24.zip": (None, 3),
        "2024_T1.csv": (2024, None),
        "5T2024.csv": (2024, 5),
        "1T2023_2T2024.csv": (2024, 2),
        "1t_99999999999_trimestre": (None, None),
        "1T2024/geral.csv": (None, None),
        "balancete 1T2024.csv": (None, None),
    }
    assert_evaluates_to(
        spark, period_of, dict.fromkeys(q1_paths, (2024, 1)) | edge_cases
    )


@property_test_settings
@given(
    string_batches("1", "2024", "t", "T", "trimestre", "_", "-", ".", ".zip", "/", "\n")
)
def test_parse_period_matches_left_to_right_python_reference(spark, names):
    assert evaluate_expression(spark, period_of, names) == [
        plain.period(name) for name in names
    ]


def test_parse_date(spark):
    valid = dict.fromkeys(["2023-04-01", "01/04/2023"], date(2023, 4, 1))
    invalid = [
        "1/4/2023",
        "2023-13-45",
        "29/02/2023",
        "0000-01-01",
        " 2023-04-01",
        "2023-04-01 00",
    ]
    assert_evaluates_to(
        spark, periods.parse_date, valid | dict.fromkeys([*invalid, None])
    )


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    cases = {
        day_timestamp(0.01): date(2025, 1, 1),
        day_timestamp(-20089.00001): date(1969, 12, 31),
    }
    assert_evaluates_to(spark, periods.utc_day, cases, "timestamp")


def test_normalizes_header_names(spark):
    cases = {
        " DT_BASE": "data",
        "DESCRICAO_CONTA": "codigo_conta",
        "Descrição": "descricao",
        "ans\nreg": "registro_ans",
        "Saldo Inicial": "saldo_inicial",
        "FINAL_SALDO": "saldo_final",
        " Outro ": " Outro ",
    }
    assert_evaluates_to(spark, headers.standard_name, cases)


def test_resolve_registry_roles():
    header = "CNPJ;Data_Registro_CNPJ;Registro;Razão;razao;Nome Social; UF;uf".split(
        ";"
    )
    assert headers.resolve_registry_roles(header) == {
        "cnpj": 1,
        "registro": 2,
        "razao": 6,
        "uf": 8,
    }


@property_test_settings
@given(
    string_batches(
        "registro", "CNPJ", "razao", "Social", "modalidade", "uf", "\n", ";", ";", ";"
    )
)
def test_registry_roles_match_between_python_and_spark(spark, lines):
    def build_roles_struct(header):
        return F.struct(*headers.find_registry_role_positions(header).values())

    names = [line.split(";") for line in lines]
    expected = [
        tuple(map(headers.resolve_registry_roles(n).get, headers.REGISTRY_ROLES))
        for n in names
    ]
    assert (
        evaluate_expression(spark, build_roles_struct, names, "array<string>")
        == expected
    )


def test_extracts_hrefs(spark):
    cases = {
        """<A HREF='a'><a class=x href = "b c"><a href=d/ ><a\nhref=e>""": [
            "a",
            "b c",
            "d/",
            "e",
        ],
        '<a href=""><a href><a href="$1\\&amp;amp;&lt;">': ["", "", "$1\\&amp;&lt;"],
        '<a data-href="x" title=" href=y >" href="z" href="again">': ["z"],
        '<abbr href="x"><area href="x"><a hreflang="x"><a name="x">href="x"': [],
        '<!-- <a href="x"> --><a href="y"><!-- <a href="z">': ["y"],
        """<img alt="<a href='x'><!--"><script>"<a href=x>"</script><a href="y">""": [
            "y"
        ],
        "<a " + "x=1 " * 20_000 + 'href="late"><a href="cut': ["late"],
        None: None,
    }
    assert_evaluates_to(spark, links.hrefs, cases)
