"""Check that estimates stay within their error bounds, on inputs large enough that the sketches are not exact."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from pollbook.operators import sketches
from pollbook.plans.common import load_duckdb_sql
from pollbook.plans.players import queries
from pollbook.plans.rankings.queries import (
    approx_frequent_repositories,
    approx_list_overlap,
)
from tests.building import write_input_tables, date_at, make_ranking, collect_sorted
from tests.comparing import connect_duckdb


def test_active_owners_are_deduplicated_across_days_and_games(spark):
    # Owners 0 to 59,999 play game "a" on Sunday; 40,000 to 99,999 play both games on Monday and "a" on Tuesday.
    owner_ranges = [
        ("a", date_at(3), 0),
        ("a", date_at(4), 40_000),
        ("a", date_at(5), 40_000),
        ("b", date_at(4), 40_000),
    ]
    plays_df = spark.createDataFrame(
        owner_ranges, "appid string, play_date date, first long"
    )
    plays_df = plays_df.withColumn(
        "owner_id", explode(sequence("first", col("first") + 59_999))
    )
    estimates = collect_sorted(
        sketches.estimate_active_owners(sketches.build_daily_owner_sketches(plays_df))
    )
    assert [row[:4] for row in estimates] == [
        ("game", "a", None, 180_000),
        ("game", "b", None, 60_000),
        ("game_week", "a", date_at(-3), 60_000),
        ("game_week", "a", date_at(4), 120_000),
        ("game_week", "b", date_at(4), 60_000),
        ("week", None, date_at(-3), 60_000),
        ("week", None, date_at(4), 180_000),
    ]
    assert [row[4] for row in estimates] == pytest.approx(
        [100_000] + [60_000] * 6, rel=0.03
    )


def test_sample_active_owner_estimates_are_within_tolerance(spark, sample):
    exact_counts = connect_duckdb(sample(0.01)).sql(
        f"""
        SELECT appid, week_start, count(*), count(DISTINCT owner_id) FROM ({load_duckdb_sql("plays")})
        GROUP BY GROUPING SETS ((appid, week_start), appid, week_start) ORDER BY ALL NULLS FIRST"""
    )
    estimates = collect_sorted(
        queries.approx_active_owners(spark, sample(0.01)).drop("grain")
    )
    for estimated_row, exact_row in zip(
        estimates, exact_counts.fetchall(), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3] and estimated_row[3] == pytest.approx(
            exact_row[3], rel=0.05
        )


def test_hot_key_quantiles_are_within_rank_error(spark):
    minutes = (col("id") * 7919) % 200_001
    readings_df = spark.range(200_001).select(
        lit("hot").alias("appid"), minutes.alias("playtime_forever")
    )
    ((_, player_count, *quantiles),) = collect_sorted(
        sketches.estimate_playtime_quantiles(readings_df)
    )
    assert player_count == 200_000 and quantiles == pytest.approx(
        [100_000, 180_000, 198_000], abs=200
    )


def test_sample_quantiles_are_observed_values_near_target_rank(spark, sample):
    exact_playtimes = connect_duckdb(sample(0.01)).sql(f"""
        SELECT appid, list(playtime_forever ORDER BY playtime_forever) FROM ({load_duckdb_sql("current_readings")})
        WHERE playtime_forever > 0 GROUP BY appid ORDER BY appid""")
    estimates = collect_sorted(queries.approx_playtime_quantiles(spark, sample(0.01)))
    for (appid, player_count, *quantiles), (expected_appid, minutes) in zip(
        estimates, exact_playtimes.fetchall(), strict=True
    ):
        assert (appid, player_count) == (expected_appid, len(minutes))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                value
                in minutes[
                    max(int(probability * player_count) - 1, 0) : int(
                        probability * player_count
                    )
                    + 1
                ]
            )


def test_finds_frequent_repositories_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    names = [f"rare/{i}" for i in range(150_000)]
    names += [
        f"{prefix}/{rank}"
        for prefix in ("Often", "often")
        for rank in range(1, 400)
        for _ in range(4000 // rank)
    ]
    random.Random(4).shuffle(names)
    exact_counts = Counter(map(str.lower, names))
    row_count = len(names)
    for batch in (names[:500], names[500:], []):
        write_input_tables(
            tmp_path, rankings=[make_ranking(1, 1, name) for name in batch]
        )
    frequent_rows = collect_sorted(approx_frequent_repositories(spark, str(tmp_path)))
    assert {
        name for name, count in exact_counts.items() if count >= 0.0002 * row_count
    } <= {name for name, *_ in frequent_rows}
    for name, estimate, total in frequent_rows:
        assert (
            total == row_count
            and 0 <= estimate - exact_counts[name] <= 0.00005 * row_count
        )


def test_frequent_repositories_returns_no_rows_for_empty_table(spark, tmp_path):
    assert (
        collect_sorted(
            approx_frequent_repositories(
                spark, write_input_tables(tmp_path, rankings=[])
            )
        )
        == []
    )


def test_estimates_overlap_of_large_small_and_disjoint_lists(spark, tmp_path):
    ids_by_language = {
        "a": range(30_000),
        "b": range(15_000, 45_000),
        "c": range(3),
        "星": range(-5, 0),
    }
    rows = [
        make_ranking(1, 1, f"Name/{repo_id}", spoken=language)
        for language, repo_ids in ids_by_language.items()
        for repo_id in repo_ids
    ]
    estimates = collect_sorted(
        approx_list_overlap(spark, write_input_tables(tmp_path, rankings=rows))
    )
    assert [row[:2] for row in estimates] == [
        (a, b) for a in ids_by_language for b in ids_by_language if a < b
    ]
    for a, b, union_size, jaccard in estimates:
        ids_a = set(ids_by_language[a])
        ids_b = set(ids_by_language[b])
        assert union_size == pytest.approx(len(ids_a | ids_b), rel=0.05)
        assert jaccard == pytest.approx(
            len(ids_a & ids_b) / len(ids_a | ids_b), abs=0.03
        )
