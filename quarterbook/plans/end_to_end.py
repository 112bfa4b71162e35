"""Resumable end-to-end pipeline, from ledger rows to saved reports."""

import logging
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame

from quarterbook.concurrency import run_concurrently
from quarterbook.operators.loading import EXPENSES, OPERATORS, SUMMARIES
from quarterbook.plans import ingest, transform
from quarterbook.plans.warehouse import Warehouse, stage_delivery
from quarterbook.sources.csv_files import read_by_name
from quarterbook.sources.filesystem import HadoopFolder

log = logging.getLogger(__name__)


def run_pipeline(ledger: DataFrame, registry_path: str, output_dir: str) -> Warehouse:
    """Run the ingest, transform, load and report stages, each reading the previous one's output.

    Completion markers are written to ``output_dir``. A rerun with the same directory resumes at
    the first incomplete stage, so new input requires a new directory. The validated and enriched
    files are gzip-compressed because they are by far the largest and no later stage reads them.
    """
    spark = ledger.sparkSession
    consolidated_path = f"{output_dir}/ingest/{ingest.CONSOLIDATED_FILE}"
    summary_path = f"{output_dir}/transform/{transform.SUMMARY_FILE}"
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")

    @cache
    def get_staged_expenses() -> DataFrame:
        """Parse the consolidated file on first use and reuse the result in later stages."""
        return stage_delivery(
            read_by_name(spark, consolidated_path), EXPENSES, keep_text=True
        )

    stages = {
        "ingest": lambda: ingest.consolidate_ledger(ledger, f"{output_dir}/ingest"),
        "transform": lambda: transform.transform(
            spark,
            consolidated_path,
            registry_path,
            f"{output_dir}/transform",
            compress_rows=True,
            parsed=get_staged_expenses().select("delivered.*"),
        ),
        "load": lambda: run_concurrently(
            spark,
            lambda: warehouse.load(
                EXPENSES, consolidated_path, staged=get_staged_expenses()
            ),
            lambda: warehouse.load(SUMMARIES, summary_path),
            lambda: warehouse.load(OPERATORS, registry_path),
        ),
        "report": warehouse.save_reports,
    }
    marker_dir = HadoopFolder(spark, f"{output_dir}/_finished")
    for name, run_stage in stages.items():
        if marker_dir.holds(f"{name}.json"):
            log.info("Skipping the %s stage, which an earlier run finished", name)
        else:
            run_stage()
            marker_dir.publish_json(
                f"{name}.json", {"finished_at": datetime.now(UTC).isoformat()}
            )
    return warehouse
