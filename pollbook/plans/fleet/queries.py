"""Find idle instances and plan wake-up actions. No requests are sent to the service."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pollbook.functions.clock import timestamp_lit
from pollbook.jobs.idle import plan_actions
from pollbook.jobs.workspace import read_current_table
from pollbook.operators import idle
from pollbook.operators.latest import get_latest_capture
from pollbook.plans.common import DEFAULT_AS_OF, create_workspace
from pollbook.sinks.commits import overwrite_table
from pollbook.sources.fleet import parse_instance_lists


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return read_current_table(spark, folder, "instance_states")


def idle_job(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Plan a wake-up for each fully stopped account's longest-idle instance, and a shutdown if it started."""
    return plan_actions(create_workspace(spark, folder, "idle-job"), as_of)


def idle_instances(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the instances that have been stopped for more than four days."""
    instances = idle.get_current_instances(_states(spark, folder))
    return idle.find_idle_instances(instances, timestamp_lit(as_of)).drop(
        "captured_at", "stopped_valid"
    )


def all_stopped_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether all instances in each account are stopped and, if not, what blocks the account."""
    return idle.check_accounts_stopped(
        idle.get_current_instances(_states(spark, folder))
    )


def oldest_idle(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the wake-up action for the longest-idle instance of each fully stopped account."""
    instances = get_latest_capture(_states(spark, folder), ["account_id"])
    return idle.plan_wake_actions(
        idle.select_oldest_idle(instances, timestamp_lit(as_of))
    )


def plan_shutdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Write a shutdown action scheduled 15 minutes after each instance's successful wake-up."""
    workspace = create_workspace(spark, folder, "shutdowns")
    shutdowns = idle.plan_shutdowns(
        idle.get_woken_instances(workspace.read("fleet_captures")), col("woken_at")
    )
    return overwrite_table(shutdowns, workspace.path("shutdown_actions"))


def audit_wakeups(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each woken instance is stopped again, with an updated stop time, in the next instance list."""
    workspace = create_workspace(spark, folder, "wake-up-audit")
    captures = workspace.read("fleet_captures")
    return idle.audit_wakeups(
        captures, workspace.accept(parse_instance_lists(captures), "instances")
    )


def instance_status_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each instance stayed in each status."""
    return idle.compute_status_intervals(_states(spark, folder))


def idle_threshold_comparison(
    spark: SparkSession, folder: str, threshold_days: tuple[int, ...] = (1, 2, 4, 7, 14)
) -> DataFrame:
    """Count the wake-ups each idle threshold would have triggered, and how many a running instance would block."""
    return idle.compare_thresholds(_states(spark, folder), threshold_days)
