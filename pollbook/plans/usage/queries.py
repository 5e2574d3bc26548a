"""Maintain and validate the library snapshot and the playtime ledger."""

from contextlib import suppress
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pollbook import schemas
from pollbook.jobs import usage as jobs
from pollbook.jobs.workspace import read_current_table
from pollbook.operators import counters
from pollbook.operators.latest import get_latest_capture
from pollbook.plans.common import (
    DEFAULT_AS_OF,
    SimulatedFailure,
    daily_run_times,
    create_workspace,
)
from pollbook.sinks.commits import overwrite_table


def _read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_current_table(spark, folder, "usage_snapshots")


def _read_latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_capture(_read_snapshots(spark, folder), ["owner_id"])


def _read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_current_table(spark, folder, "usage_ledger")


def library_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the snapshot table with each owner's latest valid library, and return it."""
    return jobs.refresh_snapshot(create_workspace(spark, folder, "snapshot-job"))


def usage_job(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str = "first",
) -> DataFrame:
    """Refresh the snapshot, append new playtime to the ledger, and return the run's ledger entries."""
    return jobs.book_usage(create_workspace(spark, folder, "usage-job"), as_of, run_id)


def usage_catchup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger entries from one run per missed day. The last run fails before commit and is retried."""

    def fail_on_last_run(remaining_runs: int, _: DataFrame) -> None:
        if not remaining_runs:
            raise SimulatedFailure

    workspace = create_workspace(spark, folder, "catch-up")
    with suppress(SimulatedFailure):
        jobs.catch_up(workspace, before_commit=fail_on_last_run)
    entries = jobs.catch_up(workspace)
    return entries.select(
        "ledger_id",
        "run_date",
        *counters.GAME_KEY,
        "game_name",
        *schemas.INCREMENT_COLUMNS
    )


def incremental_usage_job(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, days: int = 3
) -> DataFrame:
    """Return the ledger entries from daily incremental runs, each processing only newly landed libraries."""
    workspace = create_workspace(spark, folder, "daily-usage")
    return reduce(
        DataFrame.union,
        [
            jobs.book_new_usage(workspace, run_time)
            for run_time in daily_run_times(as_of, days)
        ],
    )


def restate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the ledger without duplicates, adding their minutes back to the entries that they reduced."""
    return jobs.restate(create_workspace(spark, folder, "restatement"))


def ledger_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild lifetime counters per owner and game from the ledger."""
    return counters.ledger_totals(_read_ledger(spark, folder))


def counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each game's playtime delta since the last ledger write."""
    return counters.counter_deltas(
        _read_latest_snapshots(spark, folder), _read_ledger(spark, folder)
    )


def backfill_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the full ledger from the snapshot history and write it."""
    workspace = create_workspace(spark, folder, "backfill")
    return overwrite_table(
        counters.backfill_deltas(workspace.read("usage_snapshots")),
        workspace.path("rebuilt_ledger"),
    )


def ledger_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running totals of the lifetime counters after each ledger entry."""
    return counters.running_totals(_read_ledger(spark, folder))


def compact_ledger(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Rewrite the ledger with entries before ``cutoff`` compacted into one per owner and game."""
    return jobs.compact(create_workspace(spark, folder, "compaction"), cutoff).drop(
        "update_time"
    )


def reconcile_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ledger against the latest snapshots, with an explanation for each game."""
    return counters.reconcile_ledger(
        _read_latest_snapshots(spark, folder), _read_ledger(spark, folder)
    )


def counter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find counter readings that would produce incorrect or delayed ledger increments."""
    return counters.counter_anomalies(_read_snapshots(spark, folder))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ledger entries, e.g. from a retried run, and the excess minutes that they add."""
    return counters.find_duplicate_entries(_read_ledger(spark, folder))
