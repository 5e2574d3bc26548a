"""Restate a ledger that contains duplicate entries written by overlapping runs.

The run after a duplicate read inflated totals, so its delta was too low by the duplicated amount. When a
duplicate is removed, its minutes must therefore be reallocated to the game's next entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from pollbook import schemas
from pollbook.operators.counters import COUNTERS, GAME_KEY, MARKER_COLUMN
from pollbook.operators.history import BEFORE, PartitionedHistory, nearest, total


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate game entries, keeping the lowest ``ledger_id`` and counting the rest in ``removed_copies``."""
    first_entry = F.min(struct("ledger_id", "game_name", "update_time"))
    return (
        ledger.where(isnotnull("appid"))
        .groupBy(*GAME_KEY, "create_time", *COUNTERS, MARKER_COLUMN)
        .agg(first_entry.alias("_first"), (count("*") - 1).alias("removed_copies"))
        .select("*", "_first.*")
        .drop("_first")
    )


def _create_time_if_not_null(column: str) -> Column:
    return when(isnotnull(column), col("create_time"))


def reallocate_duplicate_minutes(entries: DataFrame) -> DataFrame:
    """For each counter, add the values of removed duplicates to the next entry where that counter is not null."""

    def when_eligible(name: str, value: Column) -> Column:
        return when(_create_time_if_not_null(name) > col(f"{name}_before"), value)

    def adjustment(name: str) -> Column:
        return zeroifnull(
            when_eligible(name, col(f"{name}_removed") - zeroifnull(f"{name}_settled"))
        )

    history = (
        PartitionedHistory.of(entries, GAME_KEY, ["create_time", "ledger_id"])
        .add(
            **{
                f"{name}_removed": total(col(name) * col("removed_copies"), BEFORE)
                for name in COUNTERS
            },
            **{
                f"{name}_before": nearest(_create_time_if_not_null(name), BEFORE)
                for name in COUNTERS
            },
        )
        .add(
            **{
                f"{name}_settled": nearest(
                    when_eligible(name, col(f"{name}_removed")), BEFORE
                )
                for name in COUNTERS
            }
        )
    )
    return (
        history.result()
        .withColumn("adjusted", greatest(*(adjustment(name) != 0 for name in COUNTERS)))
        .withColumns({name: col(name) + adjustment(name) for name in COUNTERS})
        .select(schemas.RESTATED_LEDGER.names)
    )


def find_unallocated_minutes(removed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the counter values of ``removed`` rows that have no later non-null entry to be reallocated to."""
    latest = entries.groupBy(GAME_KEY).agg(
        *(
            F.max(_create_time_if_not_null(name)).alias(f"{name}_last")
            for name in COUNTERS
        )
    )
    unallocated = (
        when(col("create_time") == col(f"{name}_last"), col(name)).alias(name)
        for name in COUNTERS
    )
    return removed.join(latest, GAME_KEY).select(*GAME_KEY, *unallocated)
