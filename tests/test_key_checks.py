"""Tests for key constraint checks on tables whose key count exceeds the per-task limit."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from pollbook.operators.quality import find_key_violations


@pytest.mark.parametrize("repeats", [2, 1200], ids=["even", "hot"])
def test_key_violation_counts_are_exact_with_bounded_task_size(
    spark, monkeypatch, repeats
):
    for module in ("pollbook.session", "pollbook.operators.quality"):
        monkeypatch.setattr(f"{module}.ENTRIES_PER_TASK", 200)
    null_key_df = spark.range(1000).selectExpr("id", "string(NULL) AS name")
    valid_df = spark.range(500).selectExpr("id", "'once' AS name")
    duplicate_df = spark.range(repeats).selectExpr("7L AS id", "'again' AS name")
    violations_df = find_key_violations(
        null_key_df.union(valid_df).union(duplicate_df), ["id", "name"]
    )
    rows = violations_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        ("7|again", repeats, False),
        *((f"{i}|<null>", 1, True) for i in range(1000)),
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert max(Counter(row.task for row in rows).values()) <= 200
