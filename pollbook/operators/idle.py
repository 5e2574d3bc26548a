"""Find rented instances that have been idle for too long and plan a brief wake-up for them.

An instance is woken only when every instance in its account is stopped, and is scheduled to stop again soon after.
These operators only produce action rows; they do not send requests.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    call_function,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from pollbook.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    add_duration,
    to_utc_date,
    format_local_minute,
)
from pollbook.functions.labels import first_matching_label
from pollbook.operators.history import (
    AFTER,
    PartitionedHistory,
    nearest,
    collapse_consecutive_runs,
)
from pollbook.operators.latest import (
    first_row_per_key,
    last_row_per_key,
    get_latest_capture,
)
from pollbook.session import prepare_for_join, materialize
from pollbook.sources.fleet import check_envelopes, flatten_instances

# Defined by the service: the status of a stopped instance, the non-GPU start mode, and its UTC offset.
STOPPED_STATUS = "shutdown"
WAKE_PAYLOAD = "non_gpu"
SERVICE_UTC_OFFSET = timedelta(hours=8)

IDLE_THRESHOLD = timedelta(days=4)
AWAKE_DURATION = timedelta(minutes=15)

INSTANCE_KEY = ["account_id", "instance_uuid"]
_POLL_KEY = ["account_id", "captured_at"]


def _is_stopped() -> Column:
    return col("instance_status").eqNullSafe(STOPPED_STATUS)


def _is_idle(now: Column, idle_threshold: timedelta) -> Column:
    return col("stopped_valid") & (
        col("stopped_time") < add_duration(now, -idle_threshold)
    )


def get_current_instances(states: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each account's latest poll."""
    return get_latest_capture(states, ["account_id"]).drop("landed_at").distinct()


def find_idle_instances(
    instances: DataFrame, now: Column, idle_threshold: timedelta = IDLE_THRESHOLD
) -> DataFrame:
    """Return instances with a valid stop time older than ``idle_threshold``, adding ``idle_hours``."""
    idle_hours = call_function(
        "div", micros_between("stopped_time", now), lit(MICROS_PER_HOUR)
    )
    return instances.where(_is_idle(now, idle_threshold)).withColumn(
        "idle_hours", idle_hours
    )


def check_accounts_stopped(instances: DataFrame) -> DataFrame:
    """Report whether each account is fully stopped, and what blocks it if not. A null status counts as a blocker."""
    is_blocker = ~_is_stopped()
    return instances.groupBy(_POLL_KEY).agg(
        count("*").alias("instances"),
        count_if(is_blocker).alias("blockers"),
        bool_and(_is_stopped()).alias("all_stopped"),
        min_by("instance_uuid", when(is_blocker, col("pos"))).alias("first_blocker"),
    )


def select_oldest_idle(
    instances: DataFrame,
    now: Column,
    idle_threshold: timedelta = IDLE_THRESHOLD,
    per: Sequence[str] = ("account_id",),
) -> DataFrame:
    """Select the longest-idle instance in each fully stopped group, breaking ties by list position.

    The all-stopped check and the selection share one aggregation, so a large account is reduced before the shuffle.
    """
    candidate = when(
        _is_idle(now, idle_threshold), struct("stopped_time", "pos", "instance_uuid")
    )
    return (
        instances.groupBy(*per)
        .agg(
            bool_and(_is_stopped()).alias("_stopped"), F.min(candidate).alias("_target")
        )
        .where(col("_stopped") & isnotnull("_target"))
        .select(*per, "_target.pos", "_target.instance_uuid", "_target.stopped_time")
    )


def plan_wake_actions(targets: DataFrame) -> DataFrame:
    """Add the request ``payload`` that starts each target in the cheapest mode."""
    return targets.withColumn("payload", lit(WAKE_PAYLOAD))


def get_woken_instances(captures: DataFrame) -> DataFrame:
    """Return instances whose latest wake-up request succeeded, with the response time as ``woken_at``."""
    responses = check_envelopes(
        captures.where((col("endpoint") == "power_on") & isnotnull("instance_uuid"))
    )
    latest = last_row_per_key(
        responses.select(*INSTANCE_KEY, "captured_at", "capture_id", "passed"),
        INSTANCE_KEY,
    )
    return latest.where("passed").select(
        *INSTANCE_KEY, col("captured_at").alias("woken_at")
    )


def plan_shutdowns(
    woken: DataFrame, now: Column, awake_duration: timedelta = AWAKE_DURATION
) -> DataFrame:
    """Add ``shutdown_at``: the minute, in the service's time zone, at which each woken instance stops again."""
    return woken.withColumn(
        "shutdown_at",
        format_local_minute(add_duration(now, awake_duration), SERVICE_UTC_OFFSET),
    )


def audit_wakeups(
    captures: DataFrame, listings: DataFrame, awake_duration: timedelta = AWAKE_DURATION
) -> DataFrame:
    """Check each successful wake-up against the first accepted listing captured after its shutdown was due.

    The ``outcome`` is ``unchecked`` if there is no such listing, ``missing`` if the instance is not in it, and
    ``not_stopped`` if the instance was left running. Otherwise it is ``renewed`` or ``not_renewed``, depending on
    whether the stop time was updated.
    """
    responses = check_envelopes(
        captures.where((col("endpoint") == "power_on") & isnotnull("instance_uuid"))
    )
    wakeups = responses.where("passed").select(
        "capture_id", *INSTANCE_KEY, col("captured_at").alias("woken_at")
    )
    polls = listings.groupBy("account_id", col("captured_at").alias("at")).agg(
        F.max("capture_id").alias("list_id")
    )
    events = wakeups.withColumn(
        "at", add_duration("woken_at", awake_duration)
    ).unionByName(polls, allowMissingColumns=True)
    listing_ref = when(
        isnotnull("list_id"), struct("list_id", col("at").alias("checked_at"))
    )
    # Poll events have a null capture_id, which sorts first, so a listing taken exactly at the due time is too early.
    history = PartitionedHistory.of(
        materialize(events, "fleet-events"), ["account_id"], ["at", "capture_id"]
    )
    checked_wakeups = (
        history.add(check=nearest(listing_ref, AFTER))
        .result()
        .where(isnotnull("woken_at"))
    )

    join_keys = ["list_id", "instance_uuid"]
    instances = flatten_instances(listings).withColumnRenamed("capture_id", "list_id")
    instances = first_row_per_key(
        instances.select(*join_keys, "pos", "instance_status", "stopped_time"),
        join_keys,
        ["pos"],
    )
    outcome = first_matching_label(
        unchecked=isnull("list_id"),
        missing=isnull("pos"),
        not_stopped=~_is_stopped(),
        renewed=col("stopped_time") >= col("woken_at"),
        not_renewed=lit(True),
    )
    return (
        checked_wakeups.select(*wakeups.columns, "check.*")
        .join(prepare_for_join(instances, "listed-machines"), join_keys, "left")
        .select(
            *wakeups.columns,
            "checked_at",
            "instance_status",
            "stopped_time",
            outcome.alias("outcome")
        )
    )


def compute_status_intervals(states: DataFrame) -> DataFrame:
    """Compute the intervals each instance spent in each status. A poll that omits the instance does not end one."""
    statuses = states.select(
        *INSTANCE_KEY, "captured_at", "pos", "instance_status"
    ).where(isnotnull("instance_uuid"))
    history = PartitionedHistory.of(
        statuses, INSTANCE_KEY, ["captured_at"], first_by="pos"
    )
    intervals = collapse_consecutive_runs(history, ["instance_status"])
    return intervals.select(
        *INSTANCE_KEY,
        "first_seen",
        "last_seen",
        "ended_at",
        "instance_status",
        "readings"
    )


def compare_thresholds(states: DataFrame, threshold_days: Sequence[int]) -> DataFrame:
    """Count, per day and threshold, the polls that would trigger a wake-up and those blocked by a running instance."""
    polls = states.groupBy(_POLL_KEY).agg(
        bool_and(_is_stopped()).alias("stopped"),
        F.min(when(col("stopped_valid"), col("stopped_time"))).alias("oldest_stop"),
    )

    def count_outcomes(days: int) -> Column:
        is_idle = col("oldest_stop") < add_duration(
            "captured_at", -timedelta(days=days)
        )
        return struct(
            lit(days).alias("threshold_days"),
            count("*").alias("captures"),
            count_if(is_idle & col("stopped")).alias("with_target"),
            count_if(is_idle & ~col("stopped")).alias("blocked"),
        )

    outcomes = array(*map(count_outcomes, threshold_days)).alias("outcomes")
    daily = polls.groupBy(to_utc_date("captured_at").alias("poll_date")).agg(outcomes)
    return daily.select("poll_date", inline("outcomes"))
