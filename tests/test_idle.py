"""Tests for selecting which idle instance to power on and scheduling its shutdown."""

from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col

from pollbook.jobs.idle import plan_actions
from pollbook.operators import idle
from tests.building import (
    NOW,
    at,
    make_fleet_capture,
    make_instance,
    power_on,
    collect_sorted,
    table,
    make_workspace,
)


def test_plans_one_action_per_fully_stopped_account(spark, tmp_path):
    old = make_instance("old", at(9))
    older = make_instance("older", at(5))
    polled_at = at(14)
    responses = [
        make_fleet_capture(10, 1, polled_at, old, older),
        power_on(11, 1, "older", polled_at),
        make_fleet_capture(
            20,
            2,
            polled_at,
            older,
            make_instance("busy", at(1), status="running", valid=False),
        ),
        make_fleet_capture(
            30, 3, polled_at, older, make_instance("unknown", at(1), status=None)
        ),
        make_fleet_capture(
            40,
            4,
            polled_at,
            make_instance("exactly four days", NOW - timedelta(days=4)),
        ),
        make_fleet_capture(
            50, 5, polled_at, make_instance("invalid", at(1), valid=False), old
        ),
        power_on(51, 5, "old", at(13)),
        make_fleet_capture(
            60, 6, polled_at, make_instance("z", at(5)), make_instance("a", at(5))
        ),
        power_on(61, 6, "z", at(14, 1)),
        power_on(62, 6, "z", at(14, 1), code="NoCapacity"),
        make_fleet_capture(70, 7, at(13), older),
        make_fleet_capture(71, 7, polled_at, older) | {"http_status": 503},
        make_fleet_capture(80, 8, at(13), older),
        make_fleet_capture(81, 8, polled_at),
    ]
    workspace = make_workspace(spark, tmp_path, fleet_captures=responses * 2)
    for _ in range(2):
        assert collect_sorted(plan_actions(workspace, NOW).drop("stopped_time")) == [
            (1, "older", "non_gpu", True, "2024-03-15 07:15"),
            (5, "old", "non_gpu", False, None),
            (6, "z", "non_gpu", False, None),
        ]
    assert collect_sorted(
        plan_actions(workspace, NOW, timedelta(days=7)), "account_id"
    ) == [(1,), (6,)]


def test_shutdown_time_is_truncated_to_minute_in_service_time_zone(spark):
    # The second shutdown time falls in a DST gap of the session time zone.
    times = [
        datetime(2024, 1, 10, 15, 50, 59, tzinfo=UTC),
        datetime(2024, 3, 9, 18, 15, tzinfo=UTC),
    ]
    captures_df = table(
        spark,
        "fleet_captures",
        [power_on(i, i, "m", time) for i, time in enumerate(times)],
    )
    shutdowns_df = idle.plan_shutdowns(
        idle.get_woken_instances(captures_df), col("woken_at")
    )
    assert collect_sorted(shutdowns_df, "shutdown_at") == [
        ("2024-01-11 00:05",),
        ("2024-03-10 02:30",),
    ]
