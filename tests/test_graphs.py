"""Test set overlap, connected components and PageRank against brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, floor, greatest, least, lit

from pollbook.operators.graphs import connected_components, page_rank
from pollbook.operators.overlap import (
    TopKPruning,
    symmetrize_pairs,
    find_overlapping_pairs,
)
from pollbook.operators.play_reports import co_played_games
from pollbook.session import default_settings
from tests.building import collect_sorted


@pytest.mark.parametrize("small", [3, 12, 1000])
@pytest.mark.parametrize(
    ("min_shared", "min_similarity"), [(2, Fraction(0)), (3, Fraction(1, 3))]
)
def test_overlaps_are_exact_for_any_group_size_threshold(
    spark, small, min_shared, min_similarity
):
    rng = random.Random(5)
    sizes = [40, 40, 30, 20, 20, 13, 12, 9, 9, 6, 4, 3, 3, 2, 2, 1]
    memberships = [
        (f"item {item}", group)
        for group, size in enumerate(sizes)
        for item in rng.sample(range(45), size)
    ]
    groups = defaultdict(set)
    for item, group in memberships:
        groups[item].add(group)
    expected = [
        (a, b, shared, shared / len(groups[a] | groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if (shared := len(groups[a] & groups[b]))
        >= max(min_shared, min_similarity * len(groups[a] | groups[b]))
    ]
    df = spark.createDataFrame(memberships + memberships[::4], "game string, owner int")
    pairs = find_overlapping_pairs(df, "game", min_shared, min_similarity, small=small)
    ordered = pairs.withColumns(
        {"a": least("item", "other"), "b": greatest("item", "other")}
    )
    assert (
        expected
        and collect_sorted(ordered, "a", "b", "shared", "similarity") == expected
    )


@pytest.mark.parametrize("places", [1, 3])
def test_pruning_preserves_top_k_neighbors_of_each_item(spark, places):
    rng = random.Random(places)
    sizes = [60, 50, 45, *[4] * 8, *[2] * 8]
    memberships = [
        (item, group)
        for group, size in enumerate(sizes)
        for item in rng.sample(range(70), size)
    ]
    df = spark.createDataFrame(memberships, "game int, owner int")

    def collect_ranked_pairs(**kwargs):
        pairs = symmetrize_pairs(
            find_overlapping_pairs(df, "game", min_shared=2, **kwargs)
        ).collect()
        return sorted(
            pairs,
            key=lambda pair: (pair.item, -pair.similarity, -pair.shared, pair.other),
        )

    def get_top_k(pairs):
        return [
            list(item_pairs)[:places]
            for _, item_pairs in groupby(pairs, key=lambda pair: pair.item)
        ]

    unpruned = collect_ranked_pairs()
    pruned = collect_ranked_pairs(small=5, top=TopKPruning(places, ["degree", "name"]))
    assert set(pruned) <= set(unpruned) and len(pruned) < 0.6 * len(unpruned)
    assert get_top_k(pruned) == get_top_k(unpruned)


def test_top_k_avoids_self_join_of_large_libraries(spark):
    # A full self-join would produce over a billion rows.
    snapshot_df = spark.range(90_000).selectExpr(
        "id % 3 AS owner_id", "lpad(id DIV 3, 5, '0') AS appid", "1 AS playtime_forever"
    )
    neighbor_counts = (
        co_played_games(snapshot_df, places=2)
        .groupBy("other_appid", "shared_owners")
        .count()
    )
    assert collect_sorted(neighbor_counts) == [
        ("00000", 3, 29_999),
        ("00001", 3, 29_999),
        ("00002", 3, 2),
    ]


@pytest.mark.parametrize("owners", [33, 100])
def test_pair_count_for_identical_libraries_depends_only_on_game_count(spark, owners):
    ownership_df = spark.range(owners * 3000).selectExpr(
        f"id % {owners} AS owner", f"id DIV {owners} AS game"
    )
    pairs = find_overlapping_pairs(
        ownership_df, "game", min_shared=2, top=TopKPruning(2, ["degree", "name"])
    )
    assert collect_sorted(
        pairs.groupBy(least("item", "other"), "shared")
        .count()
        .toDF("game", "shared", "pairs")
    ) == [(game, owners, 2999 - game) for game in range(3)]


def test_single_large_group_is_not_self_joined(spark):
    # A full self-join would produce five billion pairs.
    large_group = spark.range(100_000).select(
        col("id").alias("game"), lit(-1).alias("owner")
    )
    small_groups = spark.range(100_000).select(
        col("id").alias("game"), floor(col("id") / 2).alias("owner")
    )
    pairs = find_overlapping_pairs(
        large_group.union(small_groups), "game", min_shared=2
    )
    assert collect_sorted(pairs.groupBy("shared", "similarity").count()) == [
        (2, 1.0, 50_000)
    ]


@pytest.mark.parametrize("links_in_memory", [8, 1000])
def test_each_long_chain_forms_one_component(spark, links_in_memory):
    nodes = [f"{i:03d}" for i in range(120)]
    random.Random(2).shuffle(nodes)
    chains = [nodes[:90], nodes[90:], ["\uffff", "🧭", "é"]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (nodes[90], node) for node in nodes[100:]
    ]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        components = connected_components(
            spark.createDataFrame(edges, "a string, b string"), links_in_memory
        )
    assert collect_sorted(components) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("b", "end", 2),
        ("c", "stop", 5),
        ("start", "a", 1),
    ]
    nodes = {node for edge in edges for node in edge[:2]}
    out_weight = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weight[node]) / len(nodes),
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    ranks_df = page_rank(
        spark.createDataFrame(edges, "source string, target string, weight long"),
        iterations=7,
    )
    assert dict(collect_sorted(ranks_df, "node", "score")) == pytest.approx(
        scores, rel=1e-12
    )
