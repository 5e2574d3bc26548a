"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from pollbook.functions.clock import week_start
from pollbook.functions.text import name_key
from pollbook.operators.grouping import aggregate_grouping_sets
from pollbook.session import materialize

# 2 ** 14 registers: a standard error of 0.8% in at most 16 KiB.
_HLL_BITS = 14
# 2 ** 12 hashes: a standard error of 1.6% in at most 64 KiB.
_THETA_BITS = 12
_QUANTILE_ACCURACY = 1000
# The error of a frequent-items sketch that tracks n items is at most this factor * total rows / n.
_FREQUENT_ITEMS_ERROR = 3.5
_FREQUENT_ITEMS_SHARDS = 64


def build_daily_owner_sketches(plays: DataFrame) -> DataFrame:
    """Compute the exact number of ``plays`` and a HyperLogLog sketch of ``owners`` per game and day."""
    return plays.groupBy("appid", "play_date").agg(
        count("*").alias("plays"), hll_sketch_agg("owner_id", _HLL_BITS).alias("owners")
    )


def estimate_active_owners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct owners per game and week, per game and per week by merging the daily sketches."""
    grains = {
        "game_week": ["appid", "week_start"],
        "game": ["appid"],
        "week": ["week_start"],
    }
    estimates = aggregate_grouping_sets(
        sketches.withColumn("week_start", week_start("play_date")),
        grains,
        F.sum("plays").alias("plays"),
        hll_sketch_estimate(hll_union_agg("owners")).alias("owners_estimate"),
    )
    return estimates.select("grain", "appid", "week_start", "plays", "owners_estimate")


def estimate_playtime_quantiles(readings: DataFrame) -> DataFrame:
    """Count players and estimate quantiles of their lifetime minutes per game, with at most 0.1% rank error."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "playtime_forever", list(levels.values()), _QUANTILE_ACCURACY
    )
    return (
        readings.where(col("playtime_forever") > 0)
        .groupBy("appid")
        .agg(
            count("*").alias("players"),
            *(quantiles[index].alias(name) for index, name in enumerate(levels))
        )
    )


def find_frequent_repositories(
    rankings: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find every repository that accounts for at least ``min_share`` of all ranking rows, in a single pass.

    Estimates never undercount, and overcount by at most ``max_error`` of all rows. Each input partition maps
    to one of a fixed number of shards, so the final merge stays small regardless of the partition count.
    """
    max_items_tracked = lit(ceil(_FREQUENT_ITEMS_ERROR / max_error))
    top_k = lit(ceil(1 / (min_share - max_error)))
    shards = (
        rankings.select(
            name_key(),
            pmod(spark_partition_id(), _FREQUENT_ITEMS_SHARDS).alias("shard"),
        )
        .groupBy("shard")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("name_key"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input skips the merge; Spark fails when there are no sketches to combine.
    merged = shards.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return merged.select(
        inline(estimates).alias("name_key", "appearances_estimate"), "total_rows"
    ).where(col("appearances_estimate") / col("total_rows") >= min_share)


def estimate_spoken_language_overlap(rankings: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the listed repositories for each spoken-language pair.

    The rankings are first aggregated to one theta sketch per language, so the self-join only involves sketches.
    """
    sketches = rankings.groupBy("spoken_language").agg(
        theta_sketch_agg(name_key(), _THETA_BITS).alias("names")
    )
    sketches = materialize(sketches, "language-sketches")
    # The join output is far larger than its input, so repartition rather than let the file count set parallelism.
    num_partitions = rankings.sparkSession.sparkContext.defaultParallelism
    left = sketches.toDF("spoken_a", "a").repartition(num_partitions)
    right = sketches.toDF("spoken_b", "b")
    union_size = theta_sketch_estimate(theta_union("a", "b", _THETA_BITS + 2))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return left.join(right, col("spoken_a") < col("spoken_b")).select(
        "spoken_a",
        "spoken_b",
        union_size.alias("union_estimate"),
        least(intersection_size / union_size, lit(1.0)).alias("overlap_estimate"),
    )
