"""Edge-case tests for the reports, the audit sample and the sketch-based estimates."""

import math
import re
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook.operators import estimates, history, reports
from quarterbook.queries import exports
from quarterbook.queries.warehouse_sql import REPLACE_SUMMARY
from quarterbook.sources.tables import read_table
from tests.building import make_expense_df, make_df, make_ledger_row
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture
def no_operators(spark):
    return make_df(spark, "operator_master", [])


def test_top_growth_applies_filters_after_selecting_endpoints(spark, no_operators):
    rows = [("gap", 2023, 1, 10), ("gap", 2023, 3, 15), ("lone", 2023, 1, 7)]
    rows += [("one period", 2023, 1, 10), ("one period", 2023, 1, 30)]
    rows += [
        ("from zero", 2023, 1, 0),
        ("from zero", 2023, 2, 1),
        ("from zero", 2023, 3, 9),
    ]
    rows += [
        ("outlier", 2023, 1, 1),
        ("outlier", 2023, 2, 9),
        ("outlier", 2023, 3, 10**9),
    ]

    def collect_growth(grain):
        report_df = reports.top_growth(
            make_expense_df(spark, rows), no_operators, grain
        )
        return [(row.cnpj, row.crescimento_percentual) for row in report_df.collect()]

    assert collect_growth("row") == [("one period", 200), ("gap", 50), ("lone", 0)]
    assert collect_growth("quarter") == [("gap", 50), ("lone", 0), ("one period", 0)]
    with pytest.raises(ValueError, match="grain"):
        collect_growth("year")


def test_above_average_is_empty_when_all_amounts_are_equal(spark, no_operators):
    expenses_df = make_expense_df(spark, [("a", 2023, 1, "0.10")] * 3)
    assert reports.above_average(expenses_df, no_operators).count() == 0


@pytest.mark.parametrize("usual", ["5.00", "-5.00"])
def test_exceeds_mean_detects_amounts_marginally_above_mean(spark, usual):
    amount = F.when(F.col("id") == 0, Decimal(usual) - Decimal("0.01")).otherwise(
        Decimal(usual)
    )
    df = spark.range(100_000).select(amount.alias("valor_despesas"))
    assert df.filter(reports.exceeds_mean(df)).count() == 99_999


def test_constant_history_has_zero_slope_and_any_change_is_an_outlier(spark):
    constant_rows = [("a", 2023, quarter, "0.10") for quarter in (1, 2, 4)]
    assert_same_rows(
        history.fit_expense_trends(make_expense_df(spark, constant_rows)),
        [("a", 3, 0.0, 0.1, None)],
    )
    outliers_df = history.find_outlier_quarters(
        make_expense_df(spark, [*constant_rows, ("a", 2024, 1, "0.11")])
    )
    assert to_sorted_rows(outliers_df) == [("a", 2024, 1, Decimal("0.11"), 0.1, 0.0)]


def test_exported_summary_has_two_decimal_places(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    exported_rows = exports.csv_sink_fixed2(spark, data_dir).collect()
    measures = [text for row in exported_rows for text in row[2:] if text]
    assert all(re.fullmatch(r"-?[0-9]+\.[0-9]{2}", text) for text in measures)

    # Total and mean are exact. The stddev is a double, which loses precision on the largest values.
    summary = to_sorted_rows(run_sql(REPLACE_SUMMARY, data_dir).to_pylist())
    expected = [
        (name or None, uf or None, str(total), str(mean), stddev and round(stddev, 2))
        for _, name, uf, total, mean, stddev in summary
    ]
    assert_same_rows(
        [(*row[:4], row[4] and float(row[4])) for row in exported_rows], expected
    )


def test_audit_sample_fills_each_stratum_and_is_uniform_and_deterministic(
    spark, data_dir
):
    expenses_df = read_table(spark, data_dir, "expense_history")
    strata = defaultdict(dict)
    samples_by_stratum = defaultdict(list)
    for row in expenses_df.collect():
        strata[row.ano, row.trimestre, row.suspeito][row.id] = (
            row.cnpj,
            row.valor_despesas,
        )
    sample = history.draw_audit_sample(expenses_df).collect()
    for row in sample:
        samples_by_stratum[row[:3]].append(row)

    above_median = []
    for key, stratum in strata.items():
        sample_size = min(50, len(stratum))
        assert sorted(row.draw_no for row in samples_by_stratum[key]) == list(
            range(1, sample_size + 1)
        )
        assert len({row.id for row in samples_by_stratum[key]}) == sample_size
        assert all(
            (row[4], row[6:]) == (len(stratum), stratum[row.id])
            for row in samples_by_stratum[key]
        )
        above_median += [
            row.id > statistics.median(stratum) for row in samples_by_stratum[key]
        ]
    assert abs(statistics.fmean(above_median) - 0.5) < 2 / math.sqrt(len(above_median))

    assert_same_rows(
        history.draw_audit_sample(expenses_df.repartition(5, "cnpj")), sample
    )
    assert to_sorted_rows(
        history.draw_audit_sample(expenses_df, seed=1)
    ) != to_sorted_rows(sample)


def test_operator_count_estimates_are_within_tolerance_at_high_cardinality(spark):
    ledger_df = spark.range(240_000).selectExpr(
        "concat(1 + id div 80000, 'T2024.csv') AS source_file",
        "string(id % 100000) AS reg_ans",
        "'4' AS cd_conta_contabil",
        "'0' AS vl_saldo_final",
    )
    actual = sorted(
        row.operators
        for row in estimates.estimate_operators_per_account(ledger_df).collect()
    )
    assert actual == pytest.approx([80_000] * 3 + [100_000] * 2, rel=0.03)


def test_quantiles_return_input_amounts_beyond_double_precision(spark):
    large_amount = Decimal("12345678901234567.89")
    rows = [
        make_ledger_row(amount=amount)
        for amount in (1, *[large_amount] * 998, 2 * large_amount)
    ]
    rows += [
        make_ledger_row(account="41", amount=-large_amount + Decimal(n) / 100)
        for n in range(1, 101)
    ]
    quantiles_df = estimates.estimate_amount_quantiles(
        make_df(spark, "ledger_rows", rows)
    )
    expected_quantiles = [
        -large_amount + Decimal(rank) / 100 for rank in (1, 25, 50, 75, 99)
    ]
    assert_same_rows(
        quantiles_df,
        [
            (2024, 1, 1, 1000, *[large_amount] * 5),
            (2024, 1, 2, 100, *expected_quantiles),
        ],
    )


def test_invalid_quarter_is_excluded_from_quarter_over_quarter_comparison(spark):
    rows = [
        ("a", 2020, 4, 10),
        ("a", 2020, 5, 20),
        ("a", 2021, 1, 40),
        ("a", 2021, 2, 80),
    ]
    changes_df = history.compute_quarterly_changes(make_expense_df(spark, rows))
    actual = changes_df.select("trimestre", "previous_total", "year_to_date").collect()
    assert sorted(actual) == [(1, 10, 40), (2, 40, 120), (4, None, 10), (5, None, 30)]
