"""Physical plan checks for performance regressions that small test tables would not expose."""

import re

import pytest

from quarterbook.queries import history, ingest, quality, reports, transform, warehouse


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        query(spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark, data_root):
    """Return a function that runs a query and lists the recorded physical plan of each action."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recorded_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(60)
        executions = (latest.apply(i) for i in range(latest.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    def capture_plans(query) -> list[str]:
        plans_before = get_recorded_plans()
        query(spark, f"{data_root}/sf0.001").collect()
        return [
            plan
            for exec_id, plan in get_recorded_plans().items()
            if exec_id not in plans_before
        ]

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        ingest.consolidate,
        transform.expense_summary,
        reports.top_growth,
        reports.state_distribution,
        reports.above_average,
        reports.label_expenses,
        history.filing_gaps,
        quality.reconcile_stages,
    ],
)
def test_table_queries_avoid_python_udfs_and_nested_loop_joins(plan_of, query):
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(query))


def test_consolidation_avoids_shuffle_and_prunes_description_column(plan_of):
    plan = plan_of(ingest.consolidate)
    assert "Exchange" not in plan and "descricao" not in plan


@pytest.mark.parametrize(
    ("query", "step", "times"),
    [
        (transform.transform_expenses, "Scan csv", 2),
        (warehouse.rebuild_warehouse, "Scan csv", 3),
        (ingest.ingest_latest_quarters, "MapInArrow", 1),
    ],
)
def test_each_input_is_decoded_once(plans_run_by, query, step, times):
    assert sum(step in plan for plan in plans_run_by(query)) == times


def test_outlier_filter_and_projection_are_pushed_down(plan_of):
    plan = plan_of(reports.state_distribution)
    assert re.search(
        r"PushedFilters: .*GreaterThan\((valor_despesas).*LessThan\(\1", plan
    )
    assert "ReadSchema: struct<cnpj:string,valor_despesas:decimal(20,2)>" in plan


@pytest.mark.parametrize("query", [reports.endpoint_growth, reports.top_growth])
def test_growth_aggregates_by_quarter_before_sorting(plan_of, query):
    plan_nodes = re.findall(
        r"^\(\d+\) (HashAggregate|Sort)", plan_of(query), re.MULTILINE
    )
    assert plan_nodes[0] == "HashAggregate"


def test_small_registry_is_broadcast(plan_of):
    assert "hashpartitioning" not in plan_of(transform.enrich)


def test_large_registry_uses_salted_join(plan_of, without_broadcast):
    assert re.search(r"hashpartitioning\(_key#\d+, _slice#", plan_of(transform.enrich))


@pytest.mark.parametrize(
    "query", [history.audit_sample, history.top_operators_per_state]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))
