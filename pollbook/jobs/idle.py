"""Plan wake-up and subsequent shutdown actions for idle instances across all accounts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from pollbook.functions.clock import timestamp_lit
from pollbook.jobs.workspace import Workspace
from pollbook.operators import idle
from pollbook.operators.latest import CAPTURE_ORDER, last_row_per_key
from pollbook.sinks.commits import overwrite_table
from pollbook.sources.fleet import flatten_instances, parse_instance_lists


def plan_actions(
    space: Workspace, as_of: datetime, idle_after: timedelta = idle.IDLE_THRESHOLD
) -> DataFrame:
    """Write the ``wake_actions`` and ``shutdown_actions`` tables, and return them joined on the instance key.

    Only each account's latest instance list is used, even if it is invalid, because an older list could miss a
    running instance. A shutdown is planned only if the wake-up succeeded after the list was captured. Each run
    overwrites both tables, so reruns do not create duplicate actions.
    """
    now = timestamp_lit(as_of)
    captures = space.read("fleet_captures")
    valid_lists = space.accept(parse_instance_lists(captures), "instances")
    polls = captures.where(col("endpoint") == "instances").select(
        "account_id", *CAPTURE_ORDER
    )
    current_instances = flatten_instances(
        valid_lists.join(
            last_row_per_key(polls, ["account_id"]), "capture_id", "left_semi"
        )
    )

    targets = idle.select_oldest_idle(
        current_instances, now, idle_after, per=["account_id", "captured_at"]
    )
    wake_actions = overwrite_table(
        idle.plan_wake_actions(targets), space.path("wake_actions")
    )
    woken_instances = wake_actions.join(
        idle.get_woken_instances(captures), idle.INSTANCE_KEY
    ).where(col("woken_at") >= col("captured_at"))
    shutdown_actions = overwrite_table(
        idle.plan_shutdowns(woken_instances.select(idle.INSTANCE_KEY), now),
        space.path("shutdown_actions"),
    )
    return wake_actions.join(shutdown_actions, idle.INSTANCE_KEY, "left").select(
        *idle.INSTANCE_KEY,
        "stopped_time",
        "payload",
        isnotnull("shutdown_at").alias("woken"),
        "shutdown_at"
    )
