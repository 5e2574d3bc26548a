"""Exact set-similarity join for items that belong to groups, such as games in libraries or repositories on lists.

Self-joining a group is quadratic in its size, so two lossless rules prune candidate pairs in large groups:

* Prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). A pair that must
  share ``m`` groups is still found when each item's ``m - 1`` largest groups, its *suffix*, are left out of the join.
* Top-k pruning. Items with the same set of large groups are interchangeable in them, so only the best k + 1 can
  enter a top-k list through those groups alone. The rest are *prunable* and need not be joined with each other.

Shared groups that the join skipped are added back afterwards, so every count is exact.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pollbook.operators.grouping import top_n_per_group
from pollbook.operators.history import AFTER, PartitionedHistory, total
from pollbook.session import materialize

# In groups up to this size each member joins with a bounded number of others, so the cost stays linear.
MAX_SMALL_GROUP_SIZE = 256

_PAIR_COLUMNS = ["item", "other", "degree", "other_degree"]


class TopKPruning(NamedTuple):
    """Declares that the caller uses only each item's top ``places`` matches, so the rest may be pruned.

    Sharing more groups must never lower a match's rank. Matches that share the same number of groups must be
    ranked by ``preference``, a sort order over their ``degree`` and ``name``.
    """

    places: int
    preference: Sequence[Column | str]


def find_overlapping_pairs(
    memberships: DataFrame,
    item_column: str,
    min_shared: int,
    min_similarity: Fraction = Fraction(0),
    top: TopKPruning | None = None,
    small: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return each unordered (``item``, ``other``) pair that meets both ``min_shared`` and ``min_similarity``.

    All columns of ``memberships`` except ``item_column`` form the group key; duplicate rows are allowed. The two
    items are in ``degree`` and ``other_degree`` groups, with ``shared`` in common; ``similarity`` is the Jaccard index.
    With ``top``, pairs that cannot enter either item's top-k list may be omitted.
    """
    group_keys = [name for name in memberships.columns if name != item_column]
    deduplicated = memberships.withColumnRenamed(item_column, "name").distinct()
    items = (
        deduplicated.groupBy("name")
        .agg(count("*").alias("degree"))
        .where(col("degree") >= min_shared)
    )
    # Numeric surrogate keys are cheaper to hash and shuffle. Materialize them so that they stay stable.
    items = materialize(
        items.withColumn("item", monotonically_increasing_id()), "items"
    )
    members = materialize(deduplicated.join(items, "name").drop("name"), "members")
    large_groups = (
        members.groupBy(group_keys)
        .agg(count("*").alias("size"))
        .where(col("size") > small)
    )

    def meets_thresholds(shared: Column) -> Column:
        union_size = col("degree") + col("other_degree") - shared
        is_similar = (
            shared * min_similarity.denominator >= union_size * min_similarity.numerator
        )
        return (shared >= min_shared) & is_similar

    shared = col("shared")
    size_filter = meets_thresholds(least("degree", "other_degree"))
    if large_groups.isEmpty():
        pairs = _count_shared_keys(
            members, members, group_keys, (col("item") < col("other")) & size_filter
        )
    else:
        members = members.join(
            materialize(large_groups, "large-groups"), group_keys, "left"
        ).fillna({"size": 0})
        overlap_for_similarity = ceil(
            col("degree") * min_similarity.numerator / min_similarity.denominator
        )
        min_overlap = greatest(overlap_for_similarity, lit(min_shared))
        members = _with_suffix_flag(
            _with_prunable_flag(members, items, group_keys, top),
            group_keys,
            min_overlap,
        )
        candidates = _join_on_prefixes(members, group_keys, size_filter, small)
        max_skipped = when(col("is_spare"), least("large_groups", "other_large_groups"))
        max_skipped = max_skipped.otherwise(greatest("withheld", "other_withheld"))
        pairs = _add_suffix_overlap(
            candidates.where(meets_thresholds(shared + max_skipped)),
            members,
            group_keys,
        )

    similarity = shared / (col("degree") + col("other_degree") - shared)
    matches = pairs.where(meets_thresholds(shared)).withColumn("similarity", similarity)
    for side in ("item", "other"):
        name_lookup = items.select(col("item").alias(side), "name")
        matches = (
            matches.join(name_lookup, side).drop(side).withColumnRenamed("name", side)
        )
    return matches.select(*_PAIR_COLUMNS, "shared", "similarity")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair from ``find_overlapping_pairs`` in both directions."""
    columns = ["item", "degree", "other", "other_degree"]
    return pairs.select(
        stack(lit(2), *columns, *columns[2:], *columns[:2]).alias(*columns),
        "shared",
        "similarity",
    )


def _is_large_group() -> Column:
    return col("size") > 0


def _count_shared_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    condition: Column,
    *extra_columns: str,
) -> DataFrame:
    """Count the ``shared`` join keys of each item pair. Counts are partially aggregated before the shuffle."""
    renamed_right = right.toDF(
        *(name if name in keys else f"other_{name}" for name in right.columns)
    )
    # The join's output is far larger than its input, so Spark must not coalesce its partitions by input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(num_partitions, *keys)
        .join(
            renamed_right.withColumnRenamed("other_item", "other").hint("merge"), keys
        )
        .where(condition)
        .groupBy(
            *_PAIR_COLUMNS, *extra_columns, *(f"other_{name}" for name in extra_columns)
        )
        .agg(count("*").alias("shared"))
    )


def _with_prunable_flag(
    members: DataFrame, items: DataFrame, group_keys: list[str], top: TopKPruning | None
) -> DataFrame:
    """Add each item's ``large_groups`` count and ``is_spare``, which marks it as prunable by top-k pruning."""
    large_members = members.where(_is_large_group())
    # Fingerprint the set of groups by summing two independent hashes, which allows partial aggregation.
    digest = (
        F.sum(xxhash64(lit(seed), *group_keys).cast("decimal(20)")) for seed in (1, 2)
    )
    profiles = large_members.groupBy("item").agg(
        count("*").alias("large_groups"), struct(*digest).alias("signature")
    )
    if top:
        top_items = top_n_per_group(
            profiles.join(items, "item"), ["signature"], top.preference, top.places + 1
        )
        profiles = profiles.join(top_items.select("item", "place"), "item", "left")
    profiles = profiles.select(
        "item",
        "large_groups",
        (isnull("place") if top else lit(False)).alias("is_spare"),
    )
    enriched = members.join(materialize(profiles, "profiles"), "item", "left")
    return enriched.fillna({"large_groups": 0, "is_spare": False})


def _with_suffix_flag(
    members: DataFrame, group_keys: list[str], min_overlap: Column
) -> DataFrame:
    """Add each item's suffix length as ``withheld``, and flag the groups in its suffix with ``is_withheld``."""
    flagged = (
        PartitionedHistory.of(members, ["item"], ["size", *group_keys])
        .add(_larger=total(lit(1), AFTER))
        .result()
        .withColumn("withheld", least("large_groups", min_overlap - 1))
        .withColumn("is_withheld", zeroifnull("_larger") < col("withheld"))
    )
    return materialize(flagged.drop("_larger"), "prefixes")


def _join_on_prefixes(
    members: DataFrame, group_keys: list[str], size_filter: Column, small: int
) -> DataFrame:
    """Generate candidate pairs from the groups in both items' prefixes. ``item`` is prunable only if ``other`` is too.

    The remaining members of a large group are salted into blocks to spread its join across many tasks.
    """
    prefixes = members.where(~col("is_withheld"))
    left = prefixes.where(~(col("is_spare") & _is_large_group()))
    num_blocks = floor(col("size") / small) + 1
    same_prunable_flag = col("is_spare") == col("other_is_spare")
    is_canonical_order = when(same_prunable_flag, col("item") < col("other")).otherwise(
        col("other_is_spare")
    )
    return _count_shared_keys(
        left.withColumn("block", explode(sequence(lit(0), num_blocks - 1))),
        prefixes.withColumn("block", pmod(xxhash64("item"), num_blocks)),
        [*group_keys, "block"],
        is_canonical_order & size_filter,
        "is_spare",
        "withheld",
        "large_groups",
    )


def _add_suffix_overlap(
    pairs: DataFrame, members: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Complete each pair's ``shared`` count with the common large groups that the prefix join skipped."""
    candidates = materialize(
        pairs.withColumnRenamed("is_spare", "both_spare"), "candidates"
    )
    large_members = members.where(_is_large_group())
    skipped_members = large_members.where(col("is_withheld") | col("is_spare"))
    skipped_overlap = (
        candidates.select(
            "*",
            stack(lit(2), "item", "other", "other", "item").alias("holder", "partner"),
        )
        .join(
            skipped_members.select(
                col("item").alias("holder"), *group_keys, "is_withheld"
            ),
            "holder",
        )
        .where(col("is_withheld") | col("both_spare"))
        .join(
            large_members.select(col("item").alias("partner"), *group_keys),
            ["partner", *group_keys],
            "left_semi",
        )
        .select(*_PAIR_COLUMNS, *group_keys)
        .distinct()
        .select(*_PAIR_COLUMNS, lit(1).alias("shared"))
    )
    return (
        candidates.select(*_PAIR_COLUMNS, "shared")
        .union(skipped_overlap)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
