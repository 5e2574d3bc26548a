"""Game recommendations using item-based collaborative filtering."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from pollbook.functions.clock import timestamp_lit
from pollbook.operators.counters import GAME_KEY
from pollbook.operators.grouping import with_global_row_number, top_n_per_group
from pollbook.operators.overlap import (
    TopKPruning,
    symmetrize_pairs,
    find_overlapping_pairs,
)
from pollbook.session import materialize, repartition_if_small

# Weight of a game's overall popularity, relative to the similarity score from one game in the owner's library.
_POPULARITY_WEIGHT = 0.5
_OWNERS_PER_SALT = 1_000_000


def recommend_games(
    ledger: DataFrame, cutoff: datetime, top_n: int = 10, num_neighbours: int = 20
) -> DataFrame:
    """Recommend the ``top_n`` games each owner did not have at ``cutoff``, using item-based nearest neighbours.

    Each owned game scores the ``num_neighbours`` games most often owned with it, by the fraction of its owners who
    have both (Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms", 2004). Popular games are the
    fallback for owners whose libraries provide little signal.
    """
    history_df = ledger.where(
        isnotnull("appid") & (col("create_time") < timestamp_lit(cutoff))
    )
    owned_games = materialize(history_df.select(GAME_KEY).distinct(), "held-games")

    pruning = TopKPruning(num_neighbours, preference=[desc("degree"), "name"])
    pairs = symmetrize_pairs(
        find_overlapping_pairs(owned_games, "appid", min_shared=2, top=pruning)
    )
    model = top_n_per_group(
        pairs, ["item"], [desc("shared"), desc("other_degree"), "other"], num_neighbours
    )
    model = materialize(
        model.select("item", "other", (col("shared") / col("degree")).alias("score")),
        "votes",
    )
    neighbour_scores = (
        repartition_if_small(owned_games)
        .join(model, col("appid") == col("item"))
        .select("owner_id", col("other").alias("appid"), "score")
    )

    # For an owner of n games, the n + `top_n` most popular games include at least `top_n` they do not own.
    library_sizes = owned_games.groupBy("owner_id").count()
    popular_games = with_global_row_number(
        owned_games.groupBy("appid").agg(count("*").alias("holders")),
        desc("holders"),
        "appid",
    )
    num_owners, max_library_size = library_sizes.agg(
        count("*"), zeroifnull(F.max("count"))
    ).first()
    # Every owner joins to the top ranks, so salt the join key to avoid skew.
    num_salts = num_owners // _OWNERS_PER_SALT + 1
    popular_games = popular_games.where(col("place") <= max_library_size + top_n)
    popularity_scores = (
        library_sizes.withColumn("salt", pmod(xxhash64("owner_id"), num_salts))
        .withColumn("place", explode(sequence(lit(1), col("count") + top_n)))
        .join(
            popular_games.withColumn(
                "salt", explode(sequence(lit(0), lit(num_salts - 1)))
            ),
            ["place", "salt"],
        )
        .select(
            *GAME_KEY, (_POPULARITY_WEIGHT * col("holders") / num_owners).alias("score")
        )
    )

    # Round so that floating-point summation order cannot break ties.
    scores = (
        neighbour_scores.unionByName(popularity_scores)
        .groupBy(GAME_KEY)
        .agg(F.round(F.sum("score"), 9).alias("score"))
    )
    return top_n_per_group(
        scores.join(owned_games, GAME_KEY, "left_anti"),
        ["owner_id"],
        [desc("score"), "appid"],
        top_n,
    )
