"""Test that window aggregates match whether a key's history is processed in one task or range-partitioned."""

import random
from itertools import groupby

from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    spark_partition_id,
    when,
)

from pollbook.operators.grouping import with_global_row_number
from pollbook.operators.history import (
    AFTER,
    BEFORE,
    ROWS_PER_TASK_SETTING,
    THROUGH,
    PartitionedHistory,
    running_max,
    nearest,
    total,
    collapse_consecutive_runs,
)
from pollbook.session import default_settings
from tests.building import collect_sorted

RANDOM = random.Random(1)
VALUES = {
    "hot": [RANDOM.choice([None, None, None, -4, 1, 9]) for _ in range(40)],
    "sparse": [None] * 12 + [5] + [None] * 20,
    "single": [3],
    None: [1, 1, None, None, 2] * 3,
}
ROWS = [
    (key, time, value)
    for key, values in VALUES.items()
    for time, value in enumerate(values)
]
SCHEMA = "key string, time int, value long"


def known(values):
    return [value for value in values if value is not None]


def test_window_aggregates_match_python_reference(spark, any_history_plan):
    actual = (
        PartitionedHistory.of(spark.createDataFrame(ROWS, SCHEMA), ["key"], ["time"])
        .add(
            previous=nearest("value", BEFORE),
            so_far=total("value", THROUGH),
            rest=total("value", AFTER),
        )
        .add(following=nearest("value", AFTER), record=running_max("value", BEFORE))
        .result()
        .collect()
    )
    assert len(actual) == len(ROWS)
    for row in actual:
        values = VALUES[row.key]
        before = known(values[: row.time])
        through = known(values[: row.time + 1])
        after = known(values[row.time + 1 :])
        assert (row.previous, row.record) == (
            (before[-1], max(before)) if before else (None, None)
        )
        assert row.so_far == (sum(through) if through else None)
        assert (row.following, row.rest) == (
            (after[0], sum(after)) if after else (None, None)
        )


def test_consecutive_runs_count_only_first_of_tied_rows(spark, any_history_plan):
    tied = [(*row, 0) for row in ROWS * 2] + [
        (key, time, 77, 1) for key, time, _ in ROWS[::3]
    ]
    history = PartitionedHistory.of(
        spark.createDataFrame(tied, SCHEMA + ", pos int"),
        ["key"],
        ["time"],
        first_by="pos",
    )
    expected = set()
    for key, values in VALUES.items():
        for run_number, (value, run) in enumerate(
            groupby(range(len(values)), values.__getitem__), start=1
        ):
            times = list(run)
            end = times[-1] + 1 if times[-1] + 1 < len(values) else None
            expected.add((key, run_number, value, times[0], times[-1], end, len(times)))
    assert (
        set(collect_sorted(collapse_consecutive_runs(history, ["value"]))) == expected
    )


def test_hot_key_is_split_across_tasks(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") < 10_000, -1).otherwise(col("id"))
    )
    settings = {
        ROWS_PER_TASK_SETTING: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        counts_df = (
            PartitionedHistory.of(df, ["key"], ["id"])
            .add(seen=total(lit(1), THROUGH))
            .result()
        )
        hot_df = counts_df.withColumn("task", spark_partition_id()).where("key = -1")
        num_tasks, mismatches = hot_df.agg(
            count_distinct("task"), count_if(col("seen") != col("id") + 1)
        ).first()
    assert num_tasks > 1 and mismatches == 0


def test_rows_are_numbered_across_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(spark.range(100), desc("id"))
    assert collect_sorted(numbered_df) == [(value, 100 - value) for value in range(100)]
