"""Job that incrementally updates frequent itemsets as each quarter's lines are loaded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import MIN_SUPPORT
from tillworks.functions.ratios import required_count_column, required_count
from tillworks.operators import baskets, cleaning
from tillworks.operators.columns import conform_schema, drop_nulls
from tillworks.operators.itemsets import itemsets_over_time
from tillworks.operators.tracking import TrackedItemsets
from tillworks.plans.job import JobReport, Source, load, report
from tillworks.session import checkpoint
from tillworks.sources.schemas import QUARTERLY_ITEMSETS_SCHEMA
from tillworks.sources.tables import (
    create_literal_df,
    read_rows_by_keys,
    read_table,
    upsert_table,
)

_QUARTER_COLUMN = "load_quarter"
_PROGRESS_SCHEMA = (
    f"{_QUARTER_COLUMN} date, lines_so_far bigint, total_baskets bigint, ceiling bigint"
)
# Itemsets are tracked once they reach this fraction of the minimum support.
_TRACKED_SHARE = 0.75


def update_itemsets(
    spark: SparkSession,
    raw: Source,
    store: str,
    min_support: float = MIN_SUPPORT,
    min_baskets: int = 10,
    quarters_per_pass: int = 12,
) -> JobReport:
    """Process raw lines by load quarter and write the frequent itemsets as of each quarter.

    Each quarter adds its partial baskets to ``store/baskets``, where all rows for an invoice form
    one basket, and counts only new or changed baskets. A full mining pass is needed only on the
    first run or when an untracked itemset may have become frequent. Each full pass covers up to
    ``quarters_per_pass`` quarters.

    Completed quarters are skipped unless they have gained lines, so the job resumes where it
    stopped. Threshold changes apply only to pending quarters; use a new store to recompute all
    quarters.
    """
    lines = conform_schema(load(spark, raw), ["loaded_at"], table="The raw table")
    lines = lines.withColumn(
        _QUARTER_COLUMN, F.trunc(F.col("loaded_at").cast("date"), "quarter")
    )
    line_counts = dict(
        sorted(
            drop_nulls(lines, _QUARTER_COLUMN)
            .groupBy(_QUARTER_COLUMN)
            .count()
            .collect()
        )
    )
    cumulative_counts = dict(zip(line_counts, accumulate(line_counts.values())))
    run = _QuarterlyRun(
        spark, lines, store, cumulative_counts, min_support, min_baskets
    )

    last_completed, pending = run.progress()
    batches, full_passes = len(pending), 0
    while pending:
        if not (last_completed and run.count_changes(last_completed, pending[0])):
            run.mine_all(pending[:quarters_per_pass])
            full_passes += 1
        last_completed, pending = run.progress()
    itemsets = load(spark, f"{store}/itemsets", QUARTERLY_ITEMSETS_SCHEMA)
    return report(
        f"{store}/itemsets", itemsets, batches=batches, full_passes=full_passes
    )


@dataclass(frozen=True)
class _QuarterlyRun:
    spark: SparkSession
    lines: DataFrame
    store: str
    lines_so_far: dict[date, int]
    min_support: float
    min_baskets: int

    @property
    def tracked_from(self) -> tuple[float, int]:
        return self.min_support * _TRACKED_SHARE, self.min_baskets

    def progress(self) -> tuple[Row | None, list[date]]:
        """Return the last up-to-date quarter's progress record and the quarters after it."""
        records = load(self.spark, f"{self.store}/progress", _PROGRESS_SCHEMA).collect()
        completed = {
            (record[_QUARTER_COLUMN], record.lines_so_far): record for record in records
        }
        last_completed = None
        pending = list(self.lines_so_far.items())
        while pending and pending[0] in completed:
            last_completed = completed[pending.pop(0)]
        return last_completed, [quarter for quarter, _ in pending]

    def count_changes(self, last_completed: Row, quarter: date) -> bool:
        """Process a quarter incrementally, returning False if a full mining pass is required."""
        invoices = self._add_baskets([quarter]).select("invoice")
        partial_baskets = checkpoint(
            read_rows_by_keys(f"{self.store}/baskets", invoices)
        )
        items_before = baskets.explode_baskets(
            partial_baskets.filter(F.col(_QUARTER_COLUMN) < quarter)
        )
        items_after = baskets.explode_baskets(
            partial_baskets.filter(F.col(_QUARTER_COLUMN) <= quarter)
        )
        counts = read_table(self.spark, f"{self.store}/tracked")
        counts = counts.filter(
            F.col(_QUARTER_COLUMN) == last_completed[_QUARTER_COLUMN]
        ).drop(_QUARTER_COLUMN)
        previous = TrackedItemsets(
            counts, last_completed.total_baskets, last_completed.ceiling
        )
        current = previous.updated(items_before, items_after, *self.tracked_from)
        if current.ceiling >= required_count(
            current.total_baskets, self.min_support, self.min_baskets
        ):
            return False
        tracked = current.counts.withColumn(_QUARTER_COLUMN, F.lit(quarter))
        self._finish(tracked, {quarter: (current.total_baskets, current.ceiling)})
        return True

    def mine_all(self, quarters: list[date]) -> None:
        """Process the given quarters with a full mining pass over all stored baskets."""
        self._add_baskets(quarters)
        partial_baskets = read_table(self.spark, f"{self.store}/baskets")
        first_quarters = partial_baskets.groupBy("invoice").agg(
            F.min(_QUARTER_COLUMN).alias(_QUARTER_COLUMN)
        )
        totals = first_quarters.agg(
            *(F.count_if(F.col(_QUARTER_COLUMN) <= end) for end in quarters)
        ).first()
        quarter_stats = [
            (total, required_count(total, *self.tracked_from) - 1) for total in totals
        ]
        basket_items = baskets.explode_baskets(partial_baskets, [_QUARTER_COLUMN])
        tracked = itemsets_over_time(
            basket_items, _QUARTER_COLUMN, quarters, *self.tracked_from
        )
        self._finish(tracked, dict(zip(quarters, quarter_stats)))

    def _add_baskets(self, quarters: list[date]) -> DataFrame:
        """Upsert the quarters' partial baskets, each limited to one input partition."""
        # A simple range predicate on loaded_at lets the scan skip files from other quarters.
        data_type = self.lines.schema["loaded_at"].dataType
        loaded_at = F.col("loaded_at")
        start = F.lit(quarters[0]).cast(data_type)
        end = F.add_months(F.lit(quarters[-1]), 3).cast(data_type)
        sales = cleaning.clean(
            self.lines.filter((loaded_at >= start) & (loaded_at < end))
        ).select(
            _QUARTER_COLUMN,
            "invoice",
            "description",
            F.spark_partition_id().alias("part"),
        )
        partial_baskets = baskets.build_baskets(sales, by=[_QUARTER_COLUMN, "part"])
        partial_baskets = checkpoint(
            partial_baskets.select(_QUARTER_COLUMN, "invoice", "items")
        )
        upsert_table(partial_baskets, f"{self.store}/baskets", [_QUARTER_COLUMN])
        return partial_baskets

    def _finish(
        self, tracked: DataFrame, quarter_stats: dict[date, tuple[int, int]]
    ) -> None:
        """Upsert the tracked counts and frequent itemsets before marking the quarters complete."""
        records = [
            (quarter, self.lines_so_far[quarter], *stats)
            for quarter, stats in quarter_stats.items()
        ]
        progress = create_literal_df(self.spark, records, _PROGRESS_SCHEMA)
        tracked = tracked.select(_QUARTER_COLUMN, "items", "baskets")
        min_count = required_count_column(
            "total_baskets", self.min_support, self.min_baskets
        )
        frequent = (
            tracked.join(progress, _QUARTER_COLUMN)
            .filter(F.col("baskets") >= min_count)
            .select(
                *tracked.columns,
                (F.col("baskets") / F.col("total_baskets")).alias("support"),
            )
        )
        for name, df in (
            ("tracked", tracked),
            ("itemsets", frequent),
            ("progress", progress),
        ):
            upsert_table(
                df, f"{self.store}/{name}", [_QUARTER_COLUMN], removed=progress
            )
