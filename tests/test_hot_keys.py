"""Test query results under the plans used for large, skewed tables: no broadcast joins, range-partitioned histories."""

from datetime import timedelta

import pytest

from pollbook.cli import discover_queries
from pollbook.operators.history import ROWS_PER_TASK_SETTING
from pollbook.plans.common import load_duckdb_sql
from pollbook.session import default_settings
from tests.building import at, write_input_tables
from tests.comparing import assert_same_rows, connect_duckdb
from tests.odd_rows import generate_edge_case_rows

HOT_KEYS = {
    "usage_snapshots": {"owner_id": 1, "appid": "hot"},
    "usage_ledger": {"owner_id": 1, "appid": "9"},
    "instance_states": {"account_id": 1, "instance_uuid": "hot"},
    "repo_captures": {"repository_name": "odd/hot"},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write edge-case rows plus 50% more under a single hot key, so that key holds a third of its table."""
    tables = generate_edge_case_rows(2)
    for table_name, hot_key in HOT_KEYS.items():
        tables[table_name] += [
            row
            | hot_key
            | {
                "ledger_id": i,
                "capture_id": i,
                "captured_at": at(1) + timedelta(minutes=i),
            }
            for i, row in enumerate(tables[table_name][::2])
        ]
    return write_input_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "counter_anomalies",
        "counter_deltas",
        "detail_change_history",
        "game_leaderboards",
        "instance_status_spans",
        "ledger_running_totals",
        "reconcile_ledger",
    ],
)
def test_query_matches_duckdb_on_skewed_data(spark, folder, name):
    with default_settings(
        spark,
        {ROWS_PER_TASK_SETTING: "40", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_same_rows(
            discover_queries()[name](spark, folder),
            connect_duckdb(folder).sql(load_duckdb_sql(name)),
        )
