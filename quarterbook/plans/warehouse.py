"""Load stage: full and incremental loads of the three typed tables, and the saved reports.

The warehouse directory contains one subdirectory per table, ``rejected/`` with the rows rejected
by each table's latest load, ``reports/`` and, after a refresh, ``ranked_summary``. Each delivery
(input file) is parsed, cleaned and validated once.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.concurrency import run_concurrently
from quarterbook.operators import loading, reports
from quarterbook.operators.loading import EXPENSES, OPERATORS, SUMMARIES, TableSpec
from quarterbook.partitioning import repartition_scan
from quarterbook.plans.maintenance import replace_summary
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sources.csv_files import read_by_position
from quarterbook.sources.store import StoredTable
from quarterbook.sources.workspace import materialize, save

TABLES = (EXPENSES, SUMMARIES, OPERATORS)
RANKED_SUMMARY = "ranked_summary"
REPORTS = {
    "top_growth": reports.top_growth,
    "state_distribution": reports.state_distribution,
    "above_average": reports.above_average,
}


class ConstraintViolation(ValueError):
    """Raised when a strict load finds constraint violations; nothing is written."""


class Warehouse:
    """The typed expense, summary and operator tables stored under one directory.

    Set ``one_line_records`` only if no input field contains a line break.
    """

    def __init__(self, spark: SparkSession, path: str, one_line_records: bool = False):
        self.spark = spark
        self.path = path
        self._one_line_records = one_line_records

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the stored table for one of the specs in ``TABLES``."""
        path = f"{self.path}/{spec.name}"
        return StoredTable(self.spark, path, spec.schema, spec.partition_by)

    def rejected(self, spec: TableSpec) -> DataFrame:
        """Return the raw rows that the table's latest load dropped or rejected."""
        return self.spark.read.parquet(self._rejected_path(spec))

    def load(
        self,
        spec: TableSpec,
        delivery_path: str,
        strict: bool = False,
        staged: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite a table with the valid rows of a delivery and return its new contents.

        A ``strict`` load raises ``ConstraintViolation`` instead of quarantining invalid rows. Pass
        ``staged`` to reuse an existing result of ``stage_delivery``.
        """
        if staged is None:
            staged = self._stage(spec, delivery_path)
        if strict:
            enforce_constraints(staged, spec)
        self._replace(spec, staged)
        return self.table(spec).read()

    def rebuild(
        self, delivery_paths: Mapping[str, str], strict: bool = False
    ) -> DataFrame:
        """Reload all tables from paths keyed by table name, save the reports and return row counts."""
        staging_tasks = (
            partial(self._stage, spec, delivery_paths[spec.name], strict)
            for spec in TABLES
        )
        staged = run_concurrently(self.spark, *staging_tasks)
        run_concurrently(
            self.spark, *(partial(self._replace, *pair) for pair in zip(TABLES, staged))
        )
        self.save_reports()
        return self.row_counts()

    def append_quarters(self, delivery_path: str) -> DataFrame:
        """Append a delivery's new periods to the expense table, skipping existing periods entirely.

        Returns each input period with its ``delivered_rows`` count and an ``appended`` flag.
        """
        return self._append(self._accept(EXPENSES, delivery_path))

    def merge_registry(self, release_path: str) -> DataFrame:
        """Upsert a registry release into the operator table; return each row with its ``change_type``."""
        return self._merge(self._accept(OPERATORS, release_path))

    def refresh(self, delivery_path: str, release_path: str) -> DataFrame:
        """Upsert the registry release, append new quarters and recompute the summary and reports.

        This is the quarterly update. Both inputs are validated before any table changes. Every
        step is atomic and idempotent, so a failed refresh can safely be rerun. Returns the same
        result as ``append_quarters``.
        """
        expenses, release = run_concurrently(
            self.spark,
            partial(self._accept, EXPENSES, delivery_path),
            partial(self._accept, OPERATORS, release_path),
        )
        append_result, _ = run_concurrently(
            self.spark, partial(self._append, expenses), partial(self._merge, release)
        )
        run_concurrently(self.spark, self.replace_summary, self.save_reports)
        return append_result

    def replace_summary(self) -> None:
        """Recompute the ranked summary from the current expense and operator tables."""
        expenses = self.table(EXPENSES).read()
        operators = self.table(OPERATORS).read()
        replace_summary(expenses, operators, f"{self.path}/{RANKED_SUMMARY}")

    def ranked_summary(self) -> DataFrame:
        """Read the most recently computed ranked summary."""
        return StoredTable.open(self.spark, f"{self.path}/{RANKED_SUMMARY}").read()

    def save_reports(self) -> None:
        """Run every report in ``REPORTS`` on the current tables and save the results."""
        expenses = self.table(EXPENSES).read()
        operators = self.table(OPERATORS).read()
        quarterly_metrics = materialize(
            reports.quarter_figures(expenses), "quarter-figures"
        )

        def save_report(name: str) -> None:
            save(
                REPORTS[name](expenses, operators, figures=quarterly_metrics),
                f"{self.path}/reports/{name}",
            )

        run_concurrently(self.spark, *(partial(save_report, name) for name in REPORTS))

    def report(self, name: str) -> DataFrame:
        """Read the last saved result of one of the ``REPORTS``."""
        return self.spark.read.parquet(f"{self.path}/reports/{name}")

    def row_counts(self) -> DataFrame:
        """Return the row count of each table."""
        return loading.count_rows(
            {spec.name: self.table(spec).read() for spec in TABLES}
        )

    def _stage(
        self, spec: TableSpec, delivery_path: str, strict: bool = False
    ) -> DataFrame:
        """Read a delivery by column position, validate it and stage it partitioned by ``passed``."""
        raw = read_by_position(
            self.spark, delivery_path, spec.columns, self._one_line_records
        )
        staged = stage_delivery(raw, spec)
        if strict:
            enforce_constraints(staged, spec)
        return staged

    def _screen(self, staged: DataFrame, spec: TableSpec) -> DataFrame:
        """Save the rejected rows before any table is modified, and return the valid rows."""
        valid, rejected = loading.split_valid_and_rejected(staged, spec)
        save(rejected, self._rejected_path(spec))
        return valid

    def _accept(self, spec: TableSpec, delivery_path: str) -> DataFrame:
        return self._screen(self._stage(spec, delivery_path), spec)

    def _replace(self, spec: TableSpec, staged: DataFrame) -> None:
        self.table(spec).replace(self._screen(staged, spec))

    def _append(self, valid: DataFrame) -> DataFrame:
        table = self.table(EXPENSES)
        # Safe to broadcast: at most one row per calendar quarter.
        existing = F.broadcast(table.partitions().withColumn("held", F.lit(True)))
        flagged = valid.join(existing, list(PERIOD_COLUMNS), "left").withColumn(
            "appended", F.isnull("held")
        )
        table.append(flagged.filter("appended"))
        return flagged.groupBy(*PERIOD_COLUMNS, "appended").agg(
            F.count("*").alias("delivered_rows")
        )

    def _merge(self, release: DataFrame) -> DataFrame:
        table = self.table(OPERATORS)
        merged = loading.upsert_by_key(table.read(), release, OPERATORS.key)
        merged = materialize(merged, "merged-operators")
        table.replace(merged)
        return merged

    def _rejected_path(self, spec: TableSpec) -> str:
        return f"{self.path}/rejected/{spec.name}"


def stage_delivery(
    raw: DataFrame, spec: TableSpec, keep_text: bool = False
) -> DataFrame:
    """Validate raw rows and materialize them to scratch space, partitioned by ``passed``.

    With ``keep_text``, every row retains its raw text in ``delivered`` so other jobs can skip parsing.
    """
    return materialize(
        loading.apply_constraints(repartition_scan(raw), spec, keep_text),
        "delivery",
        ["passed"],
    )


def enforce_constraints(cleaned: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintViolation`` unless the cleaned rows satisfy the table's constraints."""
    failed_checks = (
        loading.count_violations(cleaned, spec).filter("violations > 0").collect()
    )
    if failed_checks:
        counts = ", ".join(
            f"{check.check_name}: {check.violations}" for check in failed_checks
        )
        raise ConstraintViolation(f"Rows for {spec.name} break constraints ({counts})")
