"""Summary tables that are updated incrementally as rows arrive, in any order.

Standard deviations, distinct counts and "latest version" are not additive across batches, so each
job aggregates in two levels. Spark's state store keeps plain sums at a finer grain. These are
partially aggregated within each task before the shuffle, so a dominant operator causes no skew.
The result is then recomputed from those sums, for the groups that a batch changed.

There is deliberately no watermark: filings arrive months late and must still be counted. State
grows with the number of operators, quarters and files, not with the number of rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterbook.operators import filings, history, quality, reports, summary
from quarterbook.partitioning import with_pushdown_barrier
from quarterbook.schemas import FILING_KEY, PERIOD_COLUMNS
from quarterbook.sources.store import StoredTable
from quarterbook.streaming.sinks import KeyedTable, start_foreach_batch


class RunningSums:
    """Upserts a streaming aggregation, grouped by ``key``, into table ``sums`` under ``path``."""

    def __init__(self, sums: DataFrame, key: Sequence[str], path: str):
        self._stream, self._path = sums, path
        self.sums = KeyedTable(sums.sparkSession, f"{path}/sums", sums.schema, key)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` or running until caught up."""
        return start_foreach_batch(
            self._stream, self._write_batch, self._path, "update", interval
        )

    def _write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        if self.sums.includes(batch_id):
            # Evaluate the replayed batch anyway, or the state store will not advance.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.sums.upsert(updates_df, batch_id)


class Rollup(RunningSums):
    """Maintains the ``result`` table by applying ``roll_up`` to the sums, one row per ``group``."""

    def __init__(
        self,
        sums: DataFrame,
        group: Sequence[str],
        detail_cols: Sequence[str],
        roll_up: Callable[[DataFrame], DataFrame],
        path: str,
    ):
        super().__init__(sums, [*group, *detail_cols], path)
        self._roll_up = roll_up
        self.result = KeyedTable(
            sums.sparkSession, f"{path}/result", roll_up(sums).schema, group
        )

    def _write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        super()._write_batch(updates_df, batch_id)
        if not self.result.includes(batch_id):
            affected_df = self.sums.groups_changed_by(batch_id, self.result.key)
            self.result.upsert(self._roll_up(affected_df), batch_id)


class StateTotals(RunningSums):
    """Maintains each state's total, operator count and mean per operator in the ``result`` table.

    States are joined after aggregation and the small result is fully overwritten, so if an operator
    changes state between two runs, its entire history is attributed to the new state.
    """

    def __init__(self, expenses: DataFrame, operators_df: DataFrame, path: str):
        super().__init__(reports.compute_operator_totals(expenses), ["cnpj"], path)
        self._operators = operators_df
        self.result = StoredTable(
            expenses.sparkSession, f"{path}/result", self._states().schema
        )

    def _write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        super()._write_batch(updates_df, batch_id)
        self.result.replace(self._states(), batch_id)

    def _states(self) -> DataFrame:
        return reports.compute_state_totals(self.sums.read(), self._operators)


def expense_summary(ledger: DataFrame, path: str) -> Rollup:
    """Build a rollup of each operator's total, quarterly mean and standard deviation to date."""
    filings_df = with_pushdown_barrier(
        filings.select_filing_rows(ledger).select(*FILING_KEY, "valor_despesas")
    )
    operator_key = ["operator_id"]
    totals_df = summary.quarter_totals(
        filings_df.filter(filings.has_filing_key()), operator_key
    )
    return Rollup(
        totals_df,
        operator_key,
        PERIOD_COLUMNS,
        lambda sums: summary.compute_quarterly_statistics(sums, operator_key),
        path,
    )


def arrival_monitor(ledger: DataFrame, path: str) -> Rollup:
    """Build a rollup of row, file and defect counts per arrival day and period."""
    file_counts_df = quality.count_arrivals_by_file(ledger)
    return Rollup(
        file_counts_df,
        ["arrival_day", *PERIOD_COLUMNS],
        ["source_file"],
        quality.arrivals_by_day,
        path,
    )


def growth_tracker(expenses: DataFrame, path: str) -> Rollup:
    """Build a rollup of each operator's growth from its earliest to its latest quarter to date."""
    totals_df = summary.quarter_totals(expenses)
    return Rollup(
        totals_df, ["cnpj"], PERIOD_COLUMNS, history.growth_between_quarters, path
    )


def latest_filings(ledger: DataFrame, path: str) -> Rollup:
    """Build a rollup of the size and total of the latest version of each filing."""
    totals_df = filings.aggregate_deliveries(ledger)
    return Rollup(
        totals_df, FILING_KEY, ["received_at"], filings.latest_deliveries, path
    )
