"""Reports on the stored ranking history.

The data is skewed: a few repositories appear on very many lists. Every window here therefore either runs after
aggregating to one row per key and calendar day, or is a top-k, which Spark also applies before the shuffle.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    stack,
    zeroifnull,
)

from pollbook.functions.clock import week_start
from pollbook.functions.labels import all_matching_labels, first_matching_label
from pollbook.functions.text import name_key
from pollbook.operators.graphs import connected_components
from pollbook.operators.grouping import aggregate_grouping_sets, top_n_per_group
from pollbook.operators.latest import get_latest_capture
from pollbook.operators.overlap import find_overlapping_pairs
from pollbook.operators.rankings import LIST_KEY, SLICE_KEY
from pollbook.session import prepare_for_join


def daily_digest(rankings: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the latest ranking of each list, enriched with repository attributes."""
    latest = get_latest_capture(rankings, LIST_KEY, ["list_date"]).select(
        "*", name_key()
    )
    attributes = entities.select("*", name_key()).drop("repository_name")
    return latest.join(attributes, "name_key", "left").select(
        *rankings.columns,
        "repo_language",
        "license",
        "about",
        "ai_summary",
        equal_null("first_in_trending", "list_date").alias("is_new"),
        isnotnull("delete_time").alias("is_deleted"),
    )


def rank_movements(rankings: DataFrame) -> DataFrame:
    """Classify each repository's rank change on each list since that list's previous stored date."""
    list_window = Window.partitionBy(LIST_KEY).orderBy("list_date")
    day = col("list_date")
    rank = col("sort_index")
    adjacent_dates = {
        "_previous": lag(day).over(list_window),
        "_next": lead(day).over(list_window),
    }
    slices = rankings.select(SLICE_KEY).distinct().withColumns(adjacent_dates)
    # Emit each row twice: as the current rank for its own date and as the previous rank for the list's next date.
    stacked = stack(
        lit(2), day, "_previous", rank, lit(None), "_next", day, lit(None), rank
    )
    current = col("current_rank")
    previous = col("previous_rank")
    movement = first_matching_label(
        entered=previous.isNull(),
        left=current.isNull(),
        up=current < previous,
        down=current > previous,
        same=lit(True),
    )
    return (
        rankings.join(prepare_for_join(slices, "slices"), SLICE_KEY)
        .select(
            *LIST_KEY,
            name_key(),
            stacked.alias(
                "list_date", "previous_date", "current_rank", "previous_rank"
            ),
        )
        .dropna(subset=["list_date", "previous_date"])
        .groupBy(*SLICE_KEY, "name_key", "previous_date")
        .agg(
            F.min(current).alias("current_rank"), F.min(previous).alias("previous_rank")
        )
        .withColumn("movement", movement)
    )


def listing_streaks(rankings: DataFrame) -> DataFrame:
    """Return each streak of consecutive calendar days on which a repository appeared on any list."""
    listings = rankings.select(name_key(), *SLICE_KEY, "sort_index")
    repo_window = Window.partitionBy("name_key").orderBy("list_date")
    is_consecutive = datediff(
        "list_date", lag("list_date").over(repo_window)
    ).eqNullSafe(1)
    streak_numbers = (
        listings.select("name_key", "list_date")
        .distinct()
        .withColumn("_starts", ~is_consecutive)
        .withColumn("streak_number", count_if("_starts").over(repo_window).cast("int"))
    )
    first_day = F.min("list_date")
    last_day = F.max("list_date")
    return (
        listings.join(streak_numbers, ["name_key", "list_date"])
        .groupBy("name_key", "streak_number")
        .agg(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            (datediff(last_day, first_day) + 1).alias("streak_days"),
            F.min("sort_index").alias("best_rank"),
            count_distinct(*LIST_KEY).alias("lists"),
        )
    )


def weekly_top_gainers(rankings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` repositories by stars gained per week and programming-language filter.

    Several spoken-language lists report the same gain, so the daily maximum is used to avoid double counting.
    """
    daily = rankings.groupBy("list_language", name_key(), "list_date").agg(
        F.max("repo_star_today").alias("gain"), F.min("sort_index").alias("rank")
    )
    weekly = daily.groupBy(
        week_start("list_date").alias("week_start"), "list_language", "name_key"
    ).agg(
        F.sum("gain").alias("stars_gained"),
        count("*").alias("days_listed"),
        F.min("rank").alias("best_rank"),
    )
    order_by = [desc("stars_gained"), "best_rank", "name_key"]
    return top_n_per_group(weekly, ["week_start", "list_language"], order_by, top_n)


def language_license_share(rankings: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the weekly share of listed repositories by language and license, with subtotals."""
    listed = rankings.select(
        week_start("list_date").alias("week_start"), name_key()
    ).distinct()
    attrs = entities.select(name_key(), "repo_language", "license")
    grains = {
        "both": ["week_start", "repo_language", "license"],
        "language": ["week_start", "repo_language"],
        "license": ["week_start", "license"],
        "total": ["week_start"],
    }
    counts = aggregate_grouping_sets(
        listed.join(attrs, "name_key", "left"), grains, count("*").alias("repositories")
    )
    share = col("repositories") / col("count")
    return counts.join(listed.groupBy("week_start").count(), "week_start").select(
        "week_start",
        "grain",
        "repo_language",
        "license",
        "repositories",
        share.alias("share"),
    )


def star_history(rankings: DataFrame) -> DataFrame:
    """Return daily star counts per repository, linearly interpolated between the days it was listed."""
    repo_window = Window.partitionBy("name_key").orderBy("list_date")
    stars, step = col("stars"), col("step")
    deltas_to_next = {
        "span": coalesce(
            datediff(lead("list_date").over(repo_window), "list_date"), lit(1)
        ),
        "rise": zeroifnull(lead(stars).over(repo_window) - stars),
    }
    return (
        rankings.groupBy(name_key(), "list_date")
        .agg(F.max("repo_star").cast("double").alias("stars"))
        .withColumns(deltas_to_next)
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "name_key",
            date_add("list_date", step).alias("star_date"),
            (stars + col("rise") * step / col("span")).alias("stars"),
            (step == 0).alias("observed"),
        )
    )


def missing_slices(rankings: DataFrame) -> DataFrame:
    """Find the date gaps in each list, between its first date and the latest date in the table."""
    next_date = lead("list_date").over(
        Window.partitionBy(LIST_KEY).orderBy("list_date")
    )
    max_date = rankings.agg(F.max("list_date")).scalar()
    return (
        rankings.select(SLICE_KEY)
        .distinct()
        .withColumn("_next", next_date)
        .withColumn("gap_end", coalesce(date_sub("_next", 1), max_date))
        .where(col("gap_end") > col("list_date"))
        .select(
            *LIST_KEY,
            date_add("list_date", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "list_date").alias("missing_days"),
            isnull("_next").alias("still_open"),
        )
    )


def audit_entities(rankings: DataFrame, entities: DataFrame) -> DataFrame:
    """Find repositories that are missing from ``entities`` or whose statistics lag behind the ranking history."""
    rank_counts = rankings.groupBy(name_key(), "list_date", "sort_index").count()
    stored_stats = entities.select(
        name_key(), "first_in_trending", "last_in_trending", "top_in_trending"
    )
    findings = all_matching_labels(
        no_entity=isnull("_stored"),
        before_first=col("list_date") < col("first_in_trending"),
        after_last=col("list_date") > col("last_in_trending"),
        better_rank=col("sort_index") < col("top_in_trending"),
    )
    return (
        rank_counts.join(
            stored_stats.withColumn("_stored", lit(True)), "name_key", "left"
        )
        .withColumn("finding", explode(findings))
        .groupBy("name_key", "finding")
        .agg(
            F.sum("count").alias("ranking_rows"),
            F.min("list_date").alias("first_date"),
            F.max("list_date").alias("last_date"),
        )
    )


def co_listing_clusters(
    rankings: DataFrame, min_shared: int = 3, min_similarity: Fraction = Fraction(1, 3)
) -> DataFrame:
    """Cluster repositories into connected components, linking pairs that appear in similar sets of slices."""
    edges = find_overlapping_pairs(
        rankings.select(name_key(), *SLICE_KEY), "name_key", min_shared, min_similarity
    )
    components = connected_components(edges.select("item", "other")).toDF(
        "name_key", "cluster_key"
    )
    cluster_sizes = prepare_for_join(
        components.groupBy("cluster_key").count(), "cluster-sizes"
    )
    repo_keys = rankings.select(name_key()).distinct()
    return repo_keys.join(
        components.join(cluster_sizes, "cluster_key"), "name_key", "left"
    ).select(
        "name_key",
        coalesce("cluster_key", "name_key").alias("cluster_key"),
        coalesce("count", lit(1)).alias("cluster_size"),
    )
