"""Warehouse load and maintenance queries, plus queries for individual cleaning steps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions import money
from quarterbook.functions.periods import in_periods
from quarterbook.operators import loading, summary
from quarterbook.operators.history import exclude_latest_period
from quarterbook.operators.loading import EXPENSES, OPERATORS, SUMMARIES, TableSpec
from quarterbook.plans import end_to_end, maintenance
from quarterbook.plans.warehouse import TABLES, Warehouse
from quarterbook.schemas import PERIOD_COLUMNS, SUMMARY_MEASURES
from quarterbook.sources.tables import export_tables, read_table, table_path
from quarterbook.sources.workspace import unique_shared_path

# Maps each warehouse table to its staging table.
DELIVERIES = {
    EXPENSES.name: "staged_expenses",
    SUMMARIES.name: "staged_summaries",
    OPERATORS.name: "operator_registry",
}


def ledger_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw ledger and return the saved report of the top states."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    registry_path = _staged_table_path(data_dir, OPERATORS)
    warehouse = end_to_end.run_pipeline(
        ledger, registry_path, unique_shared_path(spark, "all-stages")
    )
    return warehouse.report("state_distribution")


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three tables from CSV files, save the reports and return the row counts."""
    warehouse = _create_warehouse(spark)
    paths = export_tables(spark, data_dir, warehouse.path, *DELIVERIES.values())
    return warehouse.rebuild(dict(zip(DELIVERIES, paths)))


def load_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged expenses into the typed expense table and read it back."""
    return _load_table(spark, data_dir, EXPENSES)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the typed summary table with the staged summaries and read it back."""
    return _load_table(spark, data_dir, SUMMARIES)


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry release into the typed operator table and read it back."""
    return _load_table(spark, data_dir, OPERATORS)


def append_new_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged quarters twice to exercise idempotency and return per-period stats."""
    warehouse = _create_warehouse(spark)
    staged_path = _staged_table_path(data_dir, EXPENSES)
    table = warehouse.table(EXPENSES)
    table.replace(read_table(spark, data_dir, "expense_history"))
    append_result = warehouse.append_quarters(staged_path)
    warehouse.append_quarters(staged_path)
    return loading.summarize_append(table.read(), append_result)


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry release into the operator table and return each key's change type."""
    warehouse = _create_warehouse(spark)
    operators = read_table(spark, data_dir, "operator_master")
    warehouse.table(OPERATORS).replace(operators)
    merged = warehouse.merge_registry(_staged_table_path(data_dir, OPERATORS))
    existing_id = F.when(F.col("change_type") != "inserted", F.col("id")).alias(
        "kept_id"
    )
    value_columns = operators.drop("id", OPERATORS.key).columns
    return merged.select(OPERATORS.key, existing_id, *value_columns, "change_type")


def replace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary as of the previous quarter, then overwrite and return the current one."""
    expenses = read_table(spark, data_dir, "expense_history")
    operators = read_table(spark, data_dir, "operator_master")
    path = unique_shared_path(spark, "summary")
    maintenance.replace_summary(exclude_latest_period(expenses), operators, path)
    return maintenance.replace_summary(expenses, operators, path).read()


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarterly refresh and return the summary with the newly appended totals."""
    warehouse = _create_warehouse(spark)
    expenses = warehouse.table(EXPENSES)
    operators = warehouse.table(OPERATORS)
    expenses.replace(read_table(spark, data_dir, "expense_history"))
    operators.replace(read_table(spark, data_dir, "operator_master"))
    warehouse.replace_summary()
    refresh_result = warehouse.refresh(
        *(_staged_table_path(data_dir, spec) for spec in (EXPENSES, OPERATORS))
    )
    appended_df = expenses.read().filter(
        in_periods(refresh_result.filter("appended").select(*PERIOD_COLUMNS).collect())
    )
    return summary.with_added_total(
        warehouse.ranked_summary(), appended_df, operators.read()
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per constraint and flag the tables that would pass a strict load."""
    audits = (
        loading.count_violations(_read_cleaned_rows(spark, data_dir, rules), rules)
        for rules in TABLES
    )
    return reduce(DataFrame.union, audits)


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expense history into a new warehouse, partitioned by period, and read it back."""
    table = _create_warehouse(spark).table(EXPENSES)
    table.replace(read_table(spark, data_dir, "expense_history"))
    return table.read()


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count each table would have after a rebuild, without writing anything."""
    return loading.count_rows(
        {rules.name: _read_valid_rows(spark, data_dir, rules) for rules in TABLES}
    )


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed expense rows that a load would accept, without writing anything."""
    return _read_valid_rows(spark, data_dir, EXPENSES)


def required_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw staged expense rows with a non-null key; the load drops the others."""
    return loading.drop_null_keys(
        _read_cleaned_rows(spark, data_dir, EXPENSES), EXPENSES
    ).select("delivered.*")


def clean_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of each staged suspect flag."""
    raw_value = F.col("delivered.suspeito").alias("delivered")
    return _read_cleaned_rows(spark, data_dir, EXPENSES).select(
        "cnpj", raw_value, "suspeito"
    )


def clean_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of each registration date."""
    raw_value = F.col("delivered.data_registro_ans").alias("delivered")
    cleaned_df = _read_cleaned_rows(spark, data_dir, OPERATORS)
    return cleaned_df.select(OPERATORS.key, raw_value, "data_registro_ans")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's string columns after trimming and case normalization."""
    return _read_cleaned_rows(spark, data_dir, OPERATORS).drop(
        "data_registro_ans", "delivered"
    )


def clean_locale_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged summary measure raw and, where valid, parsed as a Brazilian decimal."""
    raw_measures = {f"{name}_delivered": F.col(name) for name in SUMMARY_MEASURES}
    parsed_measures = {
        name: money.parse_brazilian_amount(name) for name in SUMMARY_MEASURES
    }
    return (
        _read_staged_table(spark, data_dir, SUMMARIES)
        .withColumns(raw_measures)
        .withColumns(parsed_measures)
    )


def _load_table(spark: SparkSession, data_dir: str, rules: TableSpec) -> DataFrame:
    loaded_df = _create_warehouse(spark).load(
        rules, _staged_table_path(data_dir, rules)
    )
    return loaded_df.select(*rules.clean())


def _read_valid_rows(spark: SparkSession, data_dir: str, rules: TableSpec) -> DataFrame:
    return loading.get_accepted_rows(_read_staged_table(spark, data_dir, rules), rules)


def _read_cleaned_rows(
    spark: SparkSession, data_dir: str, rules: TableSpec
) -> DataFrame:
    return loading.clean(_read_staged_table(spark, data_dir, rules), rules)


def _read_staged_table(
    spark: SparkSession, data_dir: str, rules: TableSpec
) -> DataFrame:
    return read_table(spark, data_dir, DELIVERIES[rules.name])


def _staged_table_path(data_dir: str, rules: TableSpec) -> str:
    return table_path(data_dir, DELIVERIES[rules.name])


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, unique_shared_path(spark, "warehouse"))
