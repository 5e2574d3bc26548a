"""End-to-end tests for the snapshot, usage, catch-up and compaction jobs."""

import pyarrow as pa
import pytest

from pollbook.jobs import usage
from pollbook.operators.quality import ConstraintViolation
from pollbook.plans.common import load_duckdb_sql
from pollbook.plans.usage import queries
from tests.brute_force import compute_increments_sequentially
from tests.building import (
    NOW,
    at,
    game,
    write_input_tables,
    ledger,
    make_library_capture,
    make_reading,
    collect_sorted,
    make_workspace,
)
from tests.comparing import assert_same_rows, connect_duckdb


def test_snapshot_keeps_latest_valid_library_per_owner(spark, tmp_path):
    existing_readings = [
        make_reading(owner_id, "old", at(10), 1, 1) for owner_id in range(1, 7)
    ] + [make_reading(1, "older", at(9), 1, 1)]
    captures = [
        make_library_capture(1, 2, at(9), game(20)),
        make_library_capture(2, 3, at(10), game(30)),
        make_library_capture(3, 4, at(11)),
        make_library_capture(4, 5, at(11), game("not a number")),
        make_library_capture(6, 6, at(11), game(61), game(61), game(None)),
        make_library_capture(5, 6, at(11), game(60)),
        make_library_capture(7, 7, at(1), game(70)),
    ]
    workspace = make_workspace(
        spark,
        tmp_path,
        usage_snapshots=existing_readings * 2,
        library_captures=captures * 2,
    )
    expected = [
        (1, "old"),
        (2, "old"),
        (3, "30"),
        (5, "old"),
        (6, None),
        (6, "61"),
        (6, "61"),
        (7, "70"),
    ]
    for _ in range(2):
        assert (
            collect_sorted(usage.refresh_snapshot(workspace), "owner_id", "appid")
            == expected
        )


def test_retry_is_idempotent_and_next_run_is_incremental(spark, tmp_path):
    workspace = make_workspace(
        spark,
        tmp_path,
        library_captures=[
            make_library_capture(1, 1, at(12), game(7, 100, 10), game(8, 5, 1))
        ],
    )
    first_run_rows = collect_sorted(usage.book_usage(workspace, NOW, "monday"))
    assert (
        collect_sorted(usage.book_usage(workspace, NOW, "monday"))
        == first_run_rows
        == collect_sorted(workspace.ledger.read())
    )

    write_input_tables(
        tmp_path / "inputs",
        library_captures=[
            make_library_capture(2, 1, at(13), game(7, 130, 20), game(8, 5, 1))
        ],
    )
    assert collect_sorted(
        usage.book_usage(workspace, NOW, "tuesday"), "appid", "playtime"
    ) == [("7", 30)]
    assert collect_sorted(workspace.ledger.read())[:2] == first_run_rows
    with pytest.raises(ValueError, match="later runs"):
        usage.book_usage(workspace, NOW, "monday")


def test_catch_up_skips_committed_days_and_ignores_partial_writes(spark, tmp_path):
    captures = [
        make_library_capture(1, 1, at(12, 1), game(7, 105, 11)),
        make_library_capture(2, 1, at(12, 23.9), game(7, 110, 12)),
        make_library_capture(3, 1, at(13), game(7, 150, 13)),
    ]
    workspace = make_workspace(
        spark,
        tmp_path,
        library_captures=captures,
        usage_ledger=ledger((1, "7", at(1), 100, 10)),
    )

    def interrupt_last_run(remaining_runs, _):
        if remaining_runs == 0:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        usage.catch_up(workspace, interrupt_last_run)
    assert list(tmp_path.glob("output/usage_ledger/*day-2024-03-13/*.parquet"))
    assert collect_sorted(workspace.ledger.read(), "playtime") == [(10,), (100,)]

    write_input_tables(
        tmp_path / "inputs",
        library_captures=[make_library_capture(4, 1, at(11), game(7, 101, 9))],
    )
    assert collect_sorted(usage.catch_up(workspace), "run_date", "playtime") == [
        (at(12).date(), 10),
        (at(13).date(), 40),
    ]
    assert workspace.ledger.labels() == ["initial", "day-2024-03-12", "day-2024-03-13"]


def test_compaction_does_not_change_subsequent_increments(spark, tmp_path):
    ledger_rows = ledger(
        (1, "7", at(1), 60, 10),
        (1, "7", at(2), 30, 5),
        (1, None, at(1), 1),
        (1, "7", at(5), 10, 6),
    )
    workspace = make_workspace(
        spark,
        tmp_path,
        usage_ledger=ledger_rows,
        library_captures=[make_library_capture(1, 1, NOW, game(7, 130, 20))],
    )
    compacted_df = usage.compact(workspace, at(5))
    assert collect_sorted(compacted_df, "ledger_id", "playtime", "folded_rows") == [
        (2, 90, 2),
        (3, 1, 1),
        (4, 10, 1),
    ]
    assert collect_sorted(usage.book_usage(workspace, NOW, "run"), "playtime") == [
        (30,)
    ]
    assert workspace.ledger.read().count() == 4


def test_compaction_that_loses_playtime_is_not_committed(spark, tmp_path, monkeypatch):
    original_compact_ledger = usage.counters.compact_ledger
    monkeypatch.setattr(
        usage.counters,
        "compact_ledger",
        lambda *args: original_compact_ledger(*args).where("appid = 'a'"),
    )
    workspace = make_workspace(
        spark, tmp_path, usage_ledger=ledger((1, "a", at(1), 1), (1, "b", at(1), 1))
    )
    with pytest.raises(ConstraintViolation):
        usage.compact(workspace, NOW)
    assert not workspace.ledger.exists()


def assert_ledger_matches_reference(result_df, conn, readings_sql):
    readings, existing_rows = (
        conn.sql(sql).to_arrow_table().to_pylist()
        for sql in (readings_sql, "FROM usage_ledger")
    )
    actual = result_df.toArrow()
    ledger_ids = actual["ledger_id"].to_pylist() + [
        row["ledger_id"] for row in existing_rows
    ]
    assert len(set(ledger_ids)) == len(ledger_ids)
    actual = actual.drop_columns("ledger_id")
    assert_same_rows(
        actual,
        pa.Table.from_pylist(
            compute_increments_sequentially(readings, existing_rows), actual.schema
        ),
    )


def test_usage_job_matches_reference_on_sample(spark, sample):
    readings_sql = f"""
        SELECT *, TIMESTAMPTZ '{NOW}' AS create_time, create_time AS update_time
        FROM ({load_duckdb_sql("library_snapshot_job")})
        QUALIFY row_number() OVER (PARTITION BY owner_id, appid ORDER BY pos) = 1"""
    assert_ledger_matches_reference(
        queries.usage_job(spark, sample(0.01)),
        connect_duckdb(sample(0.01)),
        readings_sql,
    )


def test_catch_up_job_matches_reference_on_sample(spark, sample):
    readings_sql = f"""
        WITH daily AS (
            SELECT capture_id, captured_at::DATE AS run_date FROM ({load_duckdb_sql("accepted_libraries")})
            QUALIFY row_number() OVER (PARTITION BY owner_id, run_date ORDER BY captured_at DESC, capture_id DESC) = 1)
        FROM ({load_duckdb_sql("flatten_owned_games")}) JOIN daily USING (capture_id)
        QUALIFY row_number() OVER (PARTITION BY capture_id, appid ORDER BY pos) = 1
        ORDER BY run_date"""
    assert_ledger_matches_reference(
        queries.usage_catchup_job(spark, sample(0.01)),
        connect_duckdb(sample(0.01)),
        readings_sql,
    )
