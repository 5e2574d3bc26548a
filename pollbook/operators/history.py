"""Skew-tolerant running aggregates over the ordered history of each key.

A window sends all rows of a key to one task. That is the best plan for small keys, so ``PartitionedHistory.of``
counts rows first and leaves those keys unsplit. Hot keys are range-partitioned instead. Windows then run per
range, and a key that spans several ranges combines each range's result with partial aggregates of the others.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lag,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from pollbook.operators.latest import first_row_per_key
from pollbook.session import materialize

ROWS_PER_TASK_SETTING = "spark.pollbook.history.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000
_MAX_RANGES = 50_000
_RANGE_COLUMN = "_range"


class WindowFrame(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    BEFORE = "the earlier rows"
    THROUGH = "the earlier rows and the row itself"
    AFTER = "the later rows"

    def frame(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. ``AFTER`` sorts in reverse, because an expanding frame is computed in one pass."""
        window = Window.partitionBy(*keys).orderBy(
            *map(desc if self is WindowFrame.AFTER else asc, order)
        )
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if self is WindowFrame.THROUGH else -1
        )


BEFORE, THROUGH, AFTER = WindowFrame


class RunningAggregate(NamedTuple):
    """A running aggregate that can be merged from partial results over ranges of a history.

    ``running`` is the window function. ``summary`` aggregates a whole range, given each row's sort key.
    ``combine`` merges the running value within a range with the value carried over from other ranges.
    """

    value: Column | str
    span: WindowFrame
    running: Callable[[Column | str], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str, span: WindowFrame) -> RunningAggregate:
    """Return an aggregate for the sum of the non-null values in the frame, or null if there are none."""
    return RunningAggregate(
        value, span, F.sum, lambda _: F.sum(value), lambda a, b: coalesce(a + b, a, b)
    )


def running_max(value: Column | str, span: WindowFrame) -> RunningAggregate:
    """Return an aggregate for the maximum value in the frame, or null if there is none."""
    return RunningAggregate(value, span, F.max, lambda _: F.max(value), greatest)


def nearest(value: Column | str, span: WindowFrame) -> RunningAggregate:
    """Return an aggregate for the nearest non-null value in the frame, or null if there is none."""

    def summarize(sort_key: Column) -> Column:
        return (min_by if span is AFTER else max_by)(
            value, when(isnotnull(value), sort_key)
        )

    return RunningAggregate(
        value, span, partial(last, ignorenulls=True), summarize, coalesce
    )


@dataclass(frozen=True)
class PartitionedHistory:
    """Rows ordered within each key. ``whole`` holds the unsplit keys, ``cut`` any range-partitioned hot keys."""

    whole: DataFrame
    cut: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        first_by: str | None = None,
        sized_by: DataFrame | None = None,
        at_most: int | None = None,
    ) -> Self:
        """Build a history from ``df``, range-partitioning any hot keys.

        ``order`` must be unique per key unless ``first_by`` is set; ties then keep the row with the lowest value.
        ``sized_by`` is an optional table that is cheaper to count and has about as many rows per key.
        ``at_most`` is a known upper bound on rows per key; the count is skipped if it is within the per-task limit.
        """
        spark = df.sparkSession
        limit = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
        hot_keys = (
            (df if sized_by is None else sized_by)
            .groupBy(*keys)
            .count()
            .where(col("count") > limit)
        )
        num_hot_rows = (
            0
            if at_most is not None and at_most <= limit
            else hot_keys.agg(F.sum("count")).first()[0]
        )
        regular_df, hot_df = df, None
        if num_hot_rows:
            hot_keys = materialize(
                hot_keys.select(struct(*keys).alias("_long")), "long-keys"
            )
            is_hot = struct(*keys) == col("_long")
            regular_df = df.join(hot_keys, is_hot, "left_anti")
            hot_df = df.join(hot_keys, is_hot, "left_semi")
            if first_by:
                hot_df = first_row_per_key(hot_df, [*keys, *order], [first_by])
            # Use several ranges per core to even out hash collisions in the downstream window shuffles.
            num_ranges = min(
                max(
                    ceil(num_hot_rows / limit),
                    4 * spark.sparkContext.defaultParallelism,
                ),
                _MAX_RANGES,
            )
            hot_df = hot_df.repartitionByRange(num_ranges, *keys, *order).withColumn(
                _RANGE_COLUMN, spark_partition_id()
            )
        if first_by:
            # These keys are not hot, so deduplicate them in the shuffle that the running aggregates need anyway.
            window = Window.partitionBy(*keys).orderBy(*order, first_by)
            is_first = ~lag(struct(*order)).over(window).eqNullSafe(struct(*order))
            regular_df = (
                regular_df.withColumn("_first", is_first).where("_first").drop("_first")
            )
        return cls(regular_df, hot_df, keys, order)

    def add(self, **aggregates: RunningAggregate) -> Self:
        """Add a column for each aggregate. Independent aggregates are cheapest when added in a single call."""
        columns = {
            name: agg.running(agg.value).over(agg.span.frame(self.keys, self.order))
            for name, agg in aggregates.items()
        }
        hot_df = None if self.cut is None else self._add_to_cut(aggregates)
        return replace(self, whole=self.whole.withColumns(columns), cut=hot_df)

    def where(self, condition: Column) -> Self:
        """Filter the rows. Aggregates added afterwards see only the remaining rows."""
        hot_df = None if self.cut is None else self.cut.where(condition)
        return replace(self, whole=self.whole.where(condition), cut=hot_df)

    def result(self) -> DataFrame:
        """Return the rows with all added columns."""
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut.drop(_RANGE_COLUMN))
        )

    def _add_to_cut(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        # Range bounds are sampled, so materialize to ensure that both reads below see the same ranges.
        df = materialize(self.cut, "history")
        range_keys = [*self.keys, _RANGE_COLUMN]

        def compute_carry(name: str, agg: RunningAggregate) -> Column:
            other_ranges = (AFTER if agg.span is AFTER else BEFORE).frame(
                self.keys, [_RANGE_COLUMN]
            )
            return agg.running(name).over(other_ranges).alias(name)

        def merge_with_carry(name: str, agg: RunningAggregate) -> Column:
            within_range = agg.running(agg.value).over(
                agg.span.frame(range_keys, self.order)
            )
            return agg.combine(within_range, col("_carried")[name])

        carry_df = (
            df.groupBy(range_keys)
            .agg(
                *(
                    agg.summary(struct(*self.order)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                struct(range_keys).alias("_stretch"),
                struct(
                    [compute_carry(name, agg) for name, agg in aggregates.items()]
                ).alias("_carried"),
                count("*").over(Window.partitionBy(*self.keys)).alias("_ranges"),
            )
            .where(col("_ranges") > 1)
        )
        # Only one key can cross each range boundary, so fewer than 2 * _MAX_RANGES rows are broadcast.
        return (
            df.join(broadcast(carry_df), struct(range_keys) == col("_stretch"), "left")
            .withColumns(
                {name: merge_with_carry(name, agg) for name, agg in aggregates.items()}
            )
            .drop(*carry_df.columns)
        )


def collapse_consecutive_runs(
    history: PartitionedHistory, value_columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal ``value_columns`` (null-safe) in a history ordered by one time column.

    Each run has a 1-based ``run_number``, ``first_seen``, ``last_seen``, a row count in ``readings``, and
    ``ended_at``: the start of the next run, or null for the last run.
    """
    (time_column,) = history.order
    state = struct(*value_columns)
    is_run_start = ~state.eqNullSafe(col("_previous"))
    numbered = (
        history.add(_previous=nearest(state, BEFORE))
        .add(
            run_number=total(is_run_start.cast("int"), THROUGH),
            _next=nearest(time_column, AFTER),
        )
        .result()
    )
    return numbered.groupBy(*history.keys, "run_number", *value_columns).agg(
        F.min(time_column).alias("first_seen"),
        F.max(time_column).alias("last_seen"),
        max_by("_next", time_column).alias("ended_at"),
        count("*").alias("readings"),
    )
