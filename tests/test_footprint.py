"""Test shuffle volume, memory usage and output size on small inputs with predictable metrics."""

import tracemalloc
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook import partitioning
from quarterbook.operators import filings, loading, quality, reports
from quarterbook.operators.joins import salted_join
from quarterbook.plans import end_to_end, transform
from quarterbook.plans.warehouse import Warehouse
from quarterbook.queries import exports, streams
from quarterbook.sources import scans
from quarterbook.sources.store import StoredTable
from quarterbook.sources.workbooks import Workbook
from quarterbook.sources.workspace import save
from tests.building import (
    write_input_tables,
    make_expense_df,
    read_exported_lines,
    get_file_mtimes,
    make_df,
    make_ledger_row,
    make_registry_csv,
    workbook,
    write_text,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and collects stage metrics from the status store."""
    sc = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().jobsList(None).head().stageIds().head()

    def collect_stage_metrics(action) -> list:
        start_id = run_marker_stage()
        action()
        stage_ids = range(start_id + 1, run_marker_stage())
        tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
        return list(map(sc.statusStore().lastStageAttempt, tracked_ids))

    return collect_stage_metrics


@pytest.fixture
def deep_ledger(spark):
    """Return a ledger of 20 operators, each with a 10-level account hierarchy."""
    rows = [
        make_ledger_row(operator=str(operator), account="4" * depth, amount=depth)
        for operator in range(20)
        for depth in range(1, 11)
    ]
    return make_df(spark, "ledger_rows", rows)


@pytest.fixture
def ledger_dir(tmp_path):
    """Create a data directory with ledger rows for four quarters."""
    rows = [make_ledger_row(f"{1 + i % 4}T2024.csv", amount=i) for i in range(40)]
    return write_input_tables(tmp_path, ledger_rows=rows)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force every write to use the code path for large datasets."""
    monkeypatch.setattr(partitioning, "SMALL_WRITE_BYTES", 0)


def write_stage_memory(stages) -> int:
    """Sum peak execution memory (sort buffers, hash tables) of scan-to-write stages, in bytes."""
    write_stages = [
        stage
        for stage in stages
        if stage.outputRecords() and not stage.shuffleReadRecords()
    ]
    assert write_stages
    return sum(stage.peakExecutionMemory() for stage in write_stages)


def shuffle_stage_memory(stages) -> int:
    """Sum peak execution memory of scan-to-shuffle stages, whose tasks read whole input splits."""
    shuffle_stages = (stage for stage in stages if stage.shuffleWriteRecords())
    scan_stages = [stage for stage in shuffle_stages if not stage.shuffleReadRecords()]
    assert scan_stages
    return sum(stage.peakExecutionMemory() for stage in scan_stages)


def count_shuffled_rows(stages) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_partition_count_scales_with_input_size(spark, out, monkeypatch):
    monkeypatch.setattr(partitioning, "BYTES_PER_PORTION", 1000)
    small_df, large_df = (
        save(spark.range(size), f"{out}/{size}") for size in (100_000, 400_000)
    )
    small_rdd, large_rdd = (
        partitioning.repartition_by_input_size(df, "id").rdd
        for df in (small_df, large_df)
    )
    assert large_rdd.getNumPartitions() > 3 * small_rdd.getNumPartitions()


def test_unknown_input_size_falls_back_to_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "499")
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)], 1), "id int")
    assert (
        partitioning.repartition_by_input_size(df, "id").rdd.getNumPartitions() == 499
    )


def test_merge_avoids_full_shuffle_when_few_filings_are_replaced(
    spark, out, stages_of, configure
):
    rows = [
        make_ledger_row(f"{n}/1T2024.csv", str(n), day=n / 7) for n in range(2000)
    ] * 10
    existing_df = save(
        filings.select_filing_rows(make_df(spark, "ledger_rows", rows)).coalesce(1),
        f"{out}/old",
    )
    update_df = make_df(spark, "ledger_rows", [make_ledger_row(operator="7", day=999)])
    incoming_df = save(filings.select_filing_rows(update_df), f"{out}/new")
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    stages = stages_of(
        lambda: save(
            filings.merge_deliveries(existing_df, incoming_df), f"{out}/merged"
        )
    )
    assert spark.read.parquet(f"{out}/merged").count() == len(rows) - 10 + 1
    assert count_shuffled_rows(stages) < len(rows) / 2


def test_partitioned_append_does_not_sort(spark, out, stages_of, as_if_large):
    table = StoredTable(spark, out, "id bigint, ano bigint", ["ano"])
    df = spark.range(100).selectExpr("id", "id % 5 AS ano")
    assert write_stage_memory(stages_of(lambda: table.append(df))) == 0
    assert_same_rows(table.read(), df)


def test_append_keeps_all_rows_when_partitions_exceed_max_open_files(
    spark, out, as_if_large, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_OPEN_FILES", 2)
    table = StoredTable(spark, out, "id bigint, ano bigint", ["ano"])
    df = spark.range(0, 100, numPartitions=1).selectExpr(
        "id", "nullif(id % 5, 0) AS ano"
    )
    table.append(df)
    assert_same_rows(table.read(), df)


def test_nested_unsorted_writes_restore_session_config(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with partitioning.unsorted_writes(spark):
        with partitioning.unsorted_writes(spark):
            pass
        assert spark.conf.get(conf_key) == str(partitioning.MAX_OPEN_FILES)
    assert spark.conf.get(conf_key, None) is None


def test_workbook_scan_sends_only_workbook_content_to_python(spark, monkeypatch):
    content = workbook(["a"], ["1"])
    captured_rows = []
    expand_files = scans.expand_files

    def spy_expand_files(files, *args):
        captured_rows.extend(files.collect())
        return expand_files(files, *args)

    monkeypatch.setattr(scans, "expand_files", spy_expand_files)
    files_df = make_df(spark, "filing_files", [("a.XLSX", content), ("b.csv", b"a;b")])
    entries_df = scans.scan_files(files_df, scans.WORKBOOK).filter("is_entry")
    expected = [
        ("a.XLSX", 1, None),
        ("b.csv", None, "name does not end in .xls or .xlsx"),
    ]
    assert_same_rows(
        entries_df.select("file_path", "record_count", "skip_reason"), expected
    )
    assert_same_rows(captured_rows, [("a.XLSX", content), ("b.csv", None)])


def test_sheet_is_read_in_constant_memory():
    def measure_peak_memory(row_count: int) -> int:
        book = Workbook(workbook(*[["a"]] * row_count))
        tracemalloc.start()
        try:
            assert sum(1 for _ in book.records()) == row_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(40_000) < 1.5 * measure_peak_memory(4_000)


def test_arrival_replay_does_not_sort_ledger(spark, ledger_dir, stages_of):
    stages = stages_of(lambda: streams.stream_arrival_monitor(spark, ledger_dir))
    assert write_stage_memory(stages) == 0


def test_stream_consolidate_does_not_sort_or_shuffle(
    spark, ledger_dir, stages_of, as_if_large
):
    stages = stages_of(lambda: streams.stream_consolidate(spark, ledger_dir))
    assert sum(stage.outputRecords() for stage in stages) == 2 * 40
    assert write_stage_memory(stages) == count_shuffled_rows(stages) == 0


def test_summary_backfill_does_not_sort_ledger(spark, ledger_dir, stages_of):
    stages = stages_of(lambda: streams.stream_expense_summary(spark, ledger_dir))
    assert write_stage_memory(stages) == 0


def test_filings_backfill_does_not_sort_ledger(spark, ledger_dir, stages_of):
    stages = stages_of(lambda: streams.stream_latest_filings(spark, ledger_dir))
    assert write_stage_memory(stages) == 0


def test_duplicate_count_aggregates_only_after_repartition(deep_ledger, stages_of):
    stages = stages_of(lambda: quality.count_duplicate_rows(deep_ledger).collect())
    assert shuffle_stage_memory(stages) == 0
    assert count_shuffled_rows(stages) <= 3 * deep_ledger.count()


def test_duplicate_count_shuffles_rows_once(deep_ledger, stages_of):
    stages = stages_of(
        lambda: quality.count_duplicate_rows(deep_ledger.coalesce(2)).collect()
    )
    assert 0 < count_shuffled_rows(stages) < 1.5 * deep_ledger.count()


@pytest.mark.parametrize("operator", ["111111", None])
def test_duplicate_count_spreads_skewed_operator_across_tasks(
    spark, stages_of, monkeypatch, operator
):
    monkeypatch.setattr(quality, "MAX_UNSLICED_ROWS", 50)
    monkeypatch.setattr(partitioning, "BYTES_PER_PORTION", 4000)
    rows = [make_ledger_row(operator=operator, amount=i) for i in range(200)]
    ledger_df = make_df(spark, "ledger_rows", rows)
    *_, final_stage = stages_of(
        lambda: quality.count_duplicate_rows(ledger_df).collect()
    )
    # Each task that received rows emits one partial aggregate.
    assert final_stage.shuffleReadRecords() > 4


@pytest.mark.parametrize("limit", [0, 5, 100])
def test_duplicate_counts_match_with_and_without_salting(spark, monkeypatch, limit):
    monkeypatch.setattr(quality, "MAX_UNSLICED_ROWS", limit)
    variants = [
        *[{}] * 2,
        {"amount": "1.0"},
        {"amount": "3", "vl_saldo_inicial": "2"},
        {"descricao": ""},
        {"day": 1},
        {"account": None},
        *[{"amount": "junk"}] * 2,
        {"account": "5", "vl_saldo_final": None},
    ]
    groups = [("1T2024.csv", "a"), ("undated.csv", None)]
    rows = [
        make_ledger_row(*group, **variant) for group in groups for variant in variants
    ]
    ledger_df = make_df(spark, "ledger_rows", [*rows, make_ledger_row(operator=" a")])
    expected = [("a", 2024, 1, 10, 2, 4, 2), (None, None, None, 10, 2, 4, 2)]
    assert_same_rows(
        quality.count_duplicate_rows(ledger_df),
        [*expected, (" a", 2024, 1, 1, 0, 0, 0)],
    )
    assert quality.count_duplicate_rows(ledger_df.limit(0)).isEmpty()


def test_distinct_id_count_aggregates_only_after_repartition(spark, stages_of):
    expenses_df = make_expense_df(spark, [("a", 2024, 1, 2)] * 30)
    schema = "ano smallint, trimestre smallint, appended boolean, delivered_rows bigint"
    outcome_df = make_df(spark, schema, [(2024, 1, False, 4)])
    report_df = loading.summarize_append(expenses_df.union(expenses_df), outcome_df)
    assert shuffle_stage_memory(stages_of(report_df.collect)) == 0
    assert_same_rows(report_df, [(2024, 1, False, 60, 30, Decimal(120), 4)])


def test_partitioned_export_does_not_sort_or_shuffle(
    spark, ledger_dir, stages_of, as_if_large
):
    stages = stages_of(lambda: exports.period_partitioned_sink(spark, ledger_dir))
    assert sum(stage.outputRecords() for stage in stages) == 40
    assert write_stage_memory(stages) == count_shuffled_rows(stages) == 0


def test_pipeline_row_exports_are_complete_and_compressed(spark, tmp_path, out):
    ledger_df = make_df(
        spark, "ledger_rows", [make_ledger_row(amount=i) for i in range(2000)]
    )
    operator = {
        "registro_operadora": "111111",
        "razao_social": "Alfa Saude Ltda",
        "uf": "SP",
    }
    registry_path = write_text(tmp_path / "registry.csv", make_registry_csv(operator))
    end_to_end.run_pipeline(ledger_df.coalesce(1), registry_path, out)
    for name in ("validated", "enriched"):
        _, lines = read_exported_lines(f"{out}/transform/{name}")
        bytes_on_disk = sum(
            path.stat().st_size for path in get_file_mtimes(f"{out}/transform/{name}")
        )
        assert len(lines) == 2000 and bytes_on_disk < sum(map(len, lines)) / 3


def test_pipeline_avoids_redundant_scans(
    spark, tmp_path, out, stages_of, without_broadcast
):
    invalid_rows = [
        make_ledger_row(amount="junk"),
        make_ledger_row(operator=None),
        make_ledger_row("undated.csv"),
    ]
    rows = [make_ledger_row(amount=i) for i in range(2000)] + invalid_rows
    ledger_df = save(
        make_df(spark, "ledger_rows", rows).coalesce(1), f"{tmp_path}/ledger"
    )
    operator = {"registro_operadora": "111111", "uf": "SP"}
    registry_path = write_text(tmp_path / "registry.csv", make_registry_csv(operator))
    stages = stages_of(lambda: end_to_end.run_pipeline(ledger_df, registry_path, out))
    max_scans = {"ingest": 3, "transform": 4, "load": 1, "report": 2}
    assert sum(stage.inputRecords() for stage in stages) // len(rows) <= sum(
        max_scans.values()
    )

    warehouse = end_to_end.run_pipeline(ledger_df, registry_path, out)
    total = Decimal(sum(range(2000)))
    assert_same_rows(
        warehouse.report("state_distribution"), [(1, "SP", total, 1, total)]
    )
    reasons_df = warehouse.rejected(loading.EXPENSES).select("reason")
    assert_same_rows(reasons_df, [("cnpj_missing",), ("trimestre_range,ano_range",)])
    assert spark.read.parquet(f"{out}/ingest/reports/unreadable_balances").count() == 1


def test_resumed_pipeline_with_shared_parse_matches_standalone_stages(
    spark, tmp_path, out, monkeypatch
):
    # The malformed IDs are synthetic test data.
    keys = ["111111", "111111", " 111111 ", None, "", " ", 'a;"b', "a\r\nb", "9" * 21]
    rows = [make_ledger_row(operator=key) for key in keys]
    ledger_df = make_df(
        spark,
        "ledger_rows",
        [*rows, make_ledger_row(amount="x"), make_ledger_row("undated.csv")],
    )
    operator = {"registro_operadora": "111111", "uf": "SP"}
    registry_path = write_text(tmp_path / "registry.csv", make_registry_csv(operator))

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "load", raise_interrupted)
        end_to_end.run_pipeline(ledger_df, registry_path, out)
    resumed = end_to_end.run_pipeline(ledger_df, registry_path, out)

    consolidated_path = f"{out}/ingest/consolidated"
    baseline = Warehouse(spark, f"{tmp_path}/apart")
    transform.transform(spark, consolidated_path, registry_path, baseline.path)
    for name in ("validated", "enriched", "summary"):
        header, lines = read_exported_lines(f"{out}/transform/{name}")
        expected_header, expected_lines = read_exported_lines(f"{baseline.path}/{name}")
        assert (header, sorted(lines)) == (expected_header, sorted(expected_lines))
    loaded_df = baseline.load(loading.EXPENSES, consolidated_path)
    assert_same_rows(
        resumed.table(loading.EXPENSES).read().drop("id"), loaded_df.drop("id")
    )
    assert_same_rows(
        resumed.rejected(loading.EXPENSES), baseline.rejected(loading.EXPENSES)
    )


def test_pipeline_handles_empty_ledger(spark, tmp_path, out):
    registry_path = write_text(tmp_path / "registry.csv", make_registry_csv())
    warehouse = end_to_end.run_pipeline(
        make_df(spark, "ledger_rows", []), registry_path, out
    )
    assert warehouse.report("state_distribution").isEmpty()
    assert warehouse.rejected(loading.EXPENSES).isEmpty()


@pytest.mark.parametrize("grain", ["row", "quarter"])
def test_reports_match_with_and_without_precomputed_aggregates(spark, grain):
    duplicates = [("a", 2024, 1, 10), ("a", 2024, 1, -3), (" a", 2024, 2, 7)] * 2
    large_total_rows = [("b", 2023, 4, 5), *[("b", 2024, 1, 900_000_000)] * 3]
    outliers = [("c", 2024, 1, 10**9), ("d", 2024, 1, 2), ("d", 2024, 2, -(10**9))]
    null_key_rows = [(None, 2024, 1, 1), (None, 2024, 2, 800_000_000)]
    expenses_df = make_expense_df(
        spark, duplicates + large_total_rows + outliers + null_key_rows
    )
    operator_rows = [{"registro_operadora": key, "uf": key * 2} for key in "abcd"]
    tables = expenses_df, make_df(spark, "operator_master", operator_rows)
    aggregates = reports.quarter_figures(expenses_df, grain)
    for report, options in (
        (reports.top_growth, {"grain": grain}),
        (reports.state_distribution, {}),
        (reports.above_average, {"grain": grain, "at_least": 1}),
    ):
        expected = report(*tables, **options).collect()
        assert (
            expected
            and report(*tables, **options, figures=aggregates).collect() == expected
        )


def test_salted_join_matches_with_and_without_precomputed_counts(
    spark, configure, without_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fact_df = spark.range(1000).selectExpr("id", "if(id < 900, 'hot', null) AS key")
    counts_df = fact_df.groupBy("key", F.col("id") % 30).agg(
        F.count("*").alias("row_count")
    )
    dim_df = make_df(
        spark, "key string, name string", [("hot", "x"), ("hot", "y"), (None, "z")]
    )
    baseline_df, precomputed_df = (
        salted_join(
            fact_df, dim_df, ["key"], rows_per_slice=50, counts=key_counts
        ).withColumn("task", F.spark_partition_id())
        for key_counts in (None, counts_df)
    )
    assert_same_rows(precomputed_df, baseline_df)
    assert len({row.task for row in precomputed_df.collect() if row.key == "hot"}) > 4
