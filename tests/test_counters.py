"""Tests for the counter delta logic and its consistency across batch, backfill and streaming."""

import random

import pytest
from pyspark.sql.functions import lit

from pollbook.operators import counters
from pollbook.operators.quality import ConstraintViolation
from pollbook.streaming.replay import replay
from pollbook.streaming.usage import DeltaStream
from tests.brute_force import compute_increments_sequentially
from tests.building import (
    NOW,
    at,
    write_input_tables,
    ledger,
    make_reading,
    collect_sorted,
    table,
)

# Each case is (ledger rows, snapshot reading, expected delta), given as (playtime, rtime_last_played) pairs.
CASES = {
    "first sighting": ([], (100, 10), (100, 10)),
    "never played": ([], (0, 0), (0, 0)),
    "unchanged": ([(100, 10)], (100, 10), None),
    "growth": ([(60, 5), (40, 10)], (130, 20), (30, 20)),
    "growth under the same marker": ([(100, 10)], (130, 10), None),
    "new marker without growth": ([(100, 10)], (100, 20), (0, 20)),
    "counter reset": ([(100, 10)], (5, 20), (-95, 20)),
    "marker still below the highest": ([(100, 10), (0, 5)], (100, 5), (0, 5)),
    "null marker": ([(100, 10)], (130, None), None),
    "null marker on both sides": ([(100, None)], (130, None), (30, None)),
    "null counter": ([(100, 10)], (None, 20), (None, 20)),
    "only null increments": ([(None, 10)], (70, 20), (70, 20)),
    "vanished": ([(100, 10)], None, None),
}


def test_counter_deltas_match_expected_cases(spark):
    ledger_rows = ledger(
        *(
            (1, name, at(1), *row)
            for name, (rows, _, _) in CASES.items()
            for row in rows
        )
    )
    snapshot = [
        make_reading(1, name, NOW, *reading)
        for name, (_, reading, _) in CASES.items()
        if reading
    ]
    snapshot += [
        make_reading(1, "growth", NOW, 999, 99, pos=1),
        make_reading(1, None, NOW, 5, 5),
        snapshot[0],
    ]
    deltas = counters.counter_deltas(
        table(spark, "usage_snapshots", snapshot),
        table(spark, "usage_ledger", ledger_rows),
    )
    expected = sorted((name, *delta) for name, (_, _, delta) in CASES.items() if delta)
    assert collect_sorted(deltas, "appid", "playtime", "rtime_last_played") == expected


def test_only_legacy_deltas_double_count_renamed_game(spark):
    rows = ledger(
        (1, "7", at(1), 90, 9, "Old"),
        (1, "7", at(2), 10, 10, "OLD"),
        (1, "7", at(3), 30, 20, "New"),
    )
    ledger_df = table(spark, "usage_ledger", rows)
    snapshot_df = table(
        spark, "usage_snapshots", [make_reading(1, "7", NOW, 150, 30, game_name="New")]
    )
    assert collect_sorted(
        counters.counter_deltas(snapshot_df, ledger_df), "playtime"
    ) == [(20,)]
    legacy_df = counters.legacy_counter_deltas(snapshot_df, ledger_df)
    assert collect_sorted(legacy_df, "ledger_name", "playtime") == [
        ("new", 120),
        ("old", 50),
    ]


def generate_noisy_readings():
    """Generate readings with nulls, counter resets, decreasing last-played times, late arrivals and repeated values."""
    choice = random.Random(3).choice
    rows = []
    for owner_id, appid, num_polls in [
        (1, "a", 45),
        (1, "b", 4),
        (2, "a", 6),
        (2, None, 2),
    ]:
        for hour in range(num_polls):
            last_played = choice([None, 1, hour // 3, hour // 3])
            delay = choice([0, 0, 0, 2, 20])
            overrides = {
                "landed_at": at(1, hour + delay),
                "playtime_mac_forever": choice([None, None, hour]),
            }
            rows.append(
                make_reading(
                    owner_id,
                    appid,
                    at(1, hour),
                    choice([None, 0, hour * 7]),
                    last_played,
                    **overrides
                )
            )
    return rows


def to_sorted_tuples(deltas):
    columns = (
        "owner_id",
        "appid",
        "captured_at",
        "playtime",
        "playtime_mac",
        "rtime_last_played",
    )
    return sorted(
        (tuple(row[column] for column in columns) for row in deltas),
        key=lambda row: row[:3],
    )


def test_backfill_matches_sequential_runs(spark, any_history_plan):
    rows = generate_noisy_readings()
    backfill_df = counters.backfill_deltas(
        table(spark, "usage_snapshots", rows + rows[::5])
    )
    assert to_sorted_tuples(backfill_df.toArrow().to_pylist()) == to_sorted_tuples(
        compute_increments_sequentially(rows)
    )


def test_stream_computes_deltas_for_in_order_readings_only(
    spark, tmp_path, any_history_plan
):
    rows = generate_noisy_readings()
    latest_by_key = {}
    in_order = []
    for row in sorted(rows, key=lambda row: (row["landed_at"], row["captured_at"])):
        if row["captured_at"] > latest_by_key.get(
            (row["owner_id"], row["appid"]), at(0)
        ):
            latest_by_key[row["owner_id"], row["appid"]] = row["captured_at"]
            in_order.append(row)
    stream = replay(
        spark,
        DeltaStream,
        write_input_tables(tmp_path, usage_snapshots=rows + rows[::5]),
        deliveries=2,
    )
    assert len(in_order) < len(rows)
    assert to_sorted_tuples(stream.result().toArrow().to_pylist()) == to_sorted_tuples(
        compute_increments_sequentially(in_order)
    )


def test_ledger_ids_are_new_unique_and_independent_of_partitioning(spark):
    ledger_df = table(
        spark, "usage_ledger", [{**ledger((1, "a", at(1), 1))[0], "ledger_id": 500}]
    )
    snapshot_df = table(
        spark,
        "usage_snapshots",
        [make_reading(owner_id, "b", NOW, 1, 1) for owner_id in range(3000)],
    )
    deltas = counters.counter_deltas(snapshot_df, ledger_df).withColumn(
        "create_time", lit(NOW)
    )
    first_id = counters.next_available_id(ledger_df)
    first, second = (
        collect_sorted(
            counters.assign_ledger_ids(deltas.repartition(num_partitions), first_id),
            "ledger_id",
            "owner_id",
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    assert len({ledger_id for ledger_id, _ in first}) == 3000 and first[0][0] > 500


@pytest.mark.parametrize(
    "changed", [[(1, "a", at(1), 0, 1)], [(1, "a", at(1), None, 2)], []]
)
def test_changed_totals_raise_constraint_violation(spark, changed):
    before_df = table(spark, "usage_ledger", ledger((1, "a", at(1), None, 1)))
    with pytest.raises(ConstraintViolation):
        counters.require_same_totals(
            before_df, table(spark, "usage_ledger", ledger(*changed))
        )
