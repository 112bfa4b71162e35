"""Tests for the models, evaluated on held-out data or synthetic data with known structure."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbook.models import anomalies, category, forecast, peers
from quarterbook.queries.common_sql import CURRENT_LEDGER, IN_RANGE_QUARTER_TOTALS
from quarterbook.sources.tables import read_table
from tests.building import make_expense_df, make_df, make_ledger_row
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


def test_forecast_beats_baseline_without_target_leakage(spark, data_root, out):
    data_dir = f"{data_root}/sf0.01"
    expenses = read_table(spark, data_dir, "expense_history")
    forecasts = forecast.backtest(expenses, f"{out}/a")
    expected_sql = f"""
        SELECT cnpj, any_value(total_despesas) FILTER (trimestre = 3) AS baseline,
               any_value(total_despesas) FILTER (trimestre = 4)
        FROM ({IN_RANGE_QUARTER_TOTALS}) WHERE ano = 2021 GROUP BY cnpj HAVING baseline IS NOT NULL"""
    assert_same_rows(
        forecasts.drop("predicted"), run_sql(expected_sql, data_dir).to_pylist()
    )
    errors = spark.read.parquet(f"{out}/a/errors").first()
    assert (
        errors.operators >= 50 and errors.predicted_error < 0.75 * errors.baseline_error
    )

    masked_amount = F.expr(
        "if(ano = 2021 AND trimestre = 4, 5000000000, valor_despesas)"
    )
    masked_df = expenses.withColumn("valor_despesas", masked_amount).repartition(
        3, "id"
    )
    masked_forecasts = forecast.backtest(masked_df, f"{out}/b")
    assert to_sorted_rows(masked_forecasts.drop("actual")) == to_sorted_rows(
        forecasts.drop("actual")
    )
    model, masked_model = (
        forecast.ForecastModel.load(spark, f"{out}/{run}") for run in "ab"
    )
    assert model == masked_model


def test_forecast_handles_missing_history_and_non_positive_totals(spark, out):
    rows = [("new", 2023, 4, 10), ("negative", 2023, 4, -3), ("zero", 2023, 4, 0)]
    rows += [("late", 2024, 1, 1)]
    forecasts = forecast.backtest(make_expense_df(spark, rows), out).select(
        "cnpj", "predicted"
    )
    assert_same_rows(forecasts, [("new", 10.0), ("negative", -3.0), ("zero", 0.0)])


def test_forecast_of_constant_series_is_constant(spark, out):
    rows = [
        ("a", year, quarter, 7)
        for year in range(2018, 2024)
        for quarter in (1, 2, 3, 4)
    ]
    assert forecast.backtest(
        make_expense_df(spark, rows), out
    ).first().predicted == pytest.approx(7)


def test_classifier_beats_majority_baseline_on_held_out_operators(
    spark, data_root, out
):
    data_dir = f"{data_root}/sf0.1"
    tables = (
        read_table(spark, data_dir, name)
        for name in ("ledger_rows", "operator_registry")
    )
    held_out = (
        category.classify_operators(*tables, out).where("data_split = 'test'").collect()
    )
    metrics = spark.read.parquet(f"{out}/accuracy").first()
    assert metrics.operators == len(held_out) >= 100
    assert metrics.accuracy == np.mean([row.predicted == row.label for row in held_out])
    assert 1 - metrics.accuracy < (1 - metrics.majority_share) / 3


@pytest.mark.parametrize("trained", [True, False])
def test_classifier_fits_only_unambiguous_training_labels(spark, out, trained):
    accounts = {
        "000001": "1",
        "000002": "2",
        "000005": "1",
        "\t000003": "2",
        "000004": None,
        "1": "1",
    }
    rows = [
        make_ledger_row(operator=operator, account=account)
        for operator, account in accounts.items()
    ]
    ledger = make_df(spark, "ledger_rows", rows)
    labels = [("000005", "held out"), ("000003", "A"), ("000003", "B"), (None, "C")]
    labels += (
        [("000001", " A "), ("000001", ""), ("000002\xa0", "B")] if trained else []
    )
    registry = make_df(spark, "registro_operadora string, modalidade string", labels)
    classified = category.classify_operators(ledger, registry, out)
    results = {row.operator_id: row[1:] for row in classified.collect()}

    assert sorted(results) == ["000001", "000002", "000003", "000004", "000005"]
    assert results["000005"] == ("held out", "test", "A" if trained else None)
    assert results["000003"] == (None, "unlabeled", "B" if trained else None)
    assert results["000004"][2] in ({"A", "B"} if trained else {None})


def test_clusters_are_compact_with_exact_centroid_distances(spark, data_dir, out):
    volume_sql = f"""
        SELECT operator_id, account, sum(abs(valor_despesas))::DOUBLE AS moved
        FROM ({CURRENT_LEDGER}) WHERE length(account) = 4 AND abs(valor_despesas) < 1000000000
        GROUP BY ALL HAVING moved > 0"""
    mix = (
        run_sql(volume_sql, data_dir)
        .to_pandas()
        .pivot(index="operator_id", columns="account")
    )
    mix = mix["moved"].fillna(0).div(mix.sum(axis=1), axis=0)
    ledger = read_table(spark, data_dir, "ledger_rows")
    result = (
        peers.cluster_operators(ledger, out)
        .toPandas()
        .set_index("operator_id")
        .sort_index()
    )
    assert list(result.index) == list(mix.index) and set(result.cluster_no) <= set(
        range(1, 8)
    )

    centroids = mix.groupby(result.cluster_no).mean()
    assigned_dist = np.linalg.norm(
        mix.values - centroids.loc[result.cluster_no].values, axis=1
    )
    nearest_dist = np.linalg.norm(mix.values[:, None] - centroids.values, axis=2).min(
        axis=1
    )
    assert result.distance.values == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert (assigned_dist**2).sum() <= 0.7 * ((mix - mix.mean()).values ** 2).sum()
    for row in spark.read.parquet(f"{out}/clusters").collect():
        assert row.mean == pytest.approx(centroids.at[row.cluster_no, row.account])
        assert row.size == (result.cluster_no == row.cluster_no).sum()


def test_clustering_is_independent_of_partitioning(spark, data_root, out):
    ledger = read_table(spark, f"{data_root}/sf0.001", "ledger_rows")
    repartitioned = ledger.repartition(5, "vl_saldo_inicial")
    expected = peers.cluster_operators(ledger, f"{out}/a")
    assert_same_rows(peers.cluster_operators(repartitioned, f"{out}/b"), expected)


def test_single_operator_forms_one_cluster(spark, out):
    ledger = make_df(spark, "ledger_rows", [make_ledger_row(account="4111")])
    assert to_sorted_rows(peers.cluster_operators(ledger, out)) == [("111111", 1, 0.0)]


def test_injected_anomalies_rank_first_with_expected_reason(spark, out):
    # Inject synthetic anomalies into the last quarter of three operators.
    injected = {
        "000003": {"amount": 10**7},
        "000011": {"data": "n/d"},
        "000017": {"day": 400},
    }
    rng, rows = np.random.default_rng(5), []
    for operator in (f"{number:06d}" for number in range(30)):
        for quarter in (1, 2, 3, 4):
            for account in ("1", "2", "3", "31", "4", "41"):
                defaults = {
                    "amount": rng.integers(90, 110) * (1 + int(operator)),
                    "data": f"2024-{3 * quarter:02d}-01",
                    "day": 91 * quarter - 320,
                }
                fields = defaults | (injected.get(operator, {}) if quarter == 4 else {})
                rows.append(
                    make_ledger_row(f"{quarter}T2024.csv", operator, account, **fields)
                )
    registry = make_df(spark, "operator_registry", [])
    ranked = anomalies.score_filings(make_df(spark, "ledger_rows", rows), registry, out)

    assert sorted(row.rank_no for row in ranked.collect()) == list(range(1, 121))
    top_anomalies = ranked.where("rank_no <= 3")
    assert to_sorted_rows(
        top_anomalies.select("operator_id", "trimestre", "main_reason")
    ) == [
        ("000003", 4, "volume_shift"),
        ("000011", 4, "bad_date_share"),
        ("000017", 4, "delay_days"),
    ]


def test_every_edge_case_filing_gets_a_finite_score(spark, awkward_dir, out):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("ledger_rows", "operator_registry")
    )
    ranked = anomalies.score_filings(*tables, out).collect()
    filings_sql = f"SELECT DISTINCT operator_id, ano, trimestre FROM ({CURRENT_LEDGER})"
    assert_same_rows(
        [row[1:4] for row in ranked], run_sql(filings_sql, awkward_dir).to_pylist()
    )
    assert np.isfinite([row.score for row in ranked]).all()


def test_clustering_separates_operators_by_rare_accounts_in_high_dimensions(spark, out):
    rows = [
        make_ledger_row(
            operator=f"{operator:06d}", account=f"{account:04d}", amount=amount
        )
        for operator in range(56)
        for account, amount in [
            *((n, "0,01") for n in range(1200)),
            (9000 + operator % 7, 500),
        ]
    ]
    ledger = make_df(spark, "ledger_rows", rows)
    assert (
        len(peers._build_feature_vectors(peers.account_mix(ledger)).first().features)
        == 1207
    )
    assignments = peers.cluster_operators(ledger, out).collect()
    assert len({(int(row.operator_id) % 7, row.cluster_no) for row in assignments}) == 7
    assert max(row.distance for row in assignments) < 1e-6


@pytest.mark.parametrize("quarters", [1, 2, 6])
def test_forecast_model_fits_small_training_sets(spark, quarters):
    rows = [("a", 8000 + i, 100.0 * 1.1**i + i % 3) for i in range(quarters)]
    totals = make_df(spark, "cnpj string, index int, total_despesas double", rows)
    model = forecast.ForecastModel.fit(totals)
    assert model.examples == quarters - 1 and any(model.weights) == (quarters == 6)
