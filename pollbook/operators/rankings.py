"""Build daily rankings and lifetime repository statistics from ranking page observations.

A list is identified by a pair of filters, and a slice is one list on one UTC day. A rank is a position on the
page and is never recomputed from stars.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from pollbook import schemas
from pollbook.functions.clock import to_utc_date
from pollbook.functions.text import name_key
from pollbook.operators.latest import (
    CAPTURE_ORDER,
    last_row_per_key,
    get_latest_capture,
)

LIST_KEY = ["spoken_language", "list_language"]
SLICE_KEY = [*LIST_KEY, "list_date"]
# Entity columns that are derived from ranking pages.
STATS_COLUMNS = [
    "repository_name",
    "repo_language",
    "fork_num",
    "star_num",
    "first_in_trending",
    "top_in_trending",
    "last_in_trending",
    "in_trending_time",
]

_OBSERVATION_ORDER = [*CAPTURE_ORDER, "sort_index"]


def with_list_date(observations: DataFrame) -> DataFrame:
    """Add ``list_date``, the UTC date on which the page was captured."""
    return observations.withColumn("list_date", to_utc_date("captured_at"))


def ranking_facts(observations: DataFrame) -> DataFrame:
    """Return the deduplicated ranking rows from the latest page of each slice."""
    latest = get_latest_capture(with_list_date(observations), SLICE_KEY, CAPTURE_ORDER)
    return latest.select(schemas.RANKINGS.names).distinct()


def build_rankings_from_pages(pages: DataFrame) -> DataFrame:
    """Like ``ranking_facts``, but for pages with a nested ``entries`` array, which avoids a join."""
    latest = last_row_per_key(
        with_list_date(pages).select(*SLICE_KEY, *CAPTURE_ORDER, "entries"), SLICE_KEY
    )
    return latest.select(*SLICE_KEY, inline("entries")).select(schemas.RANKINGS.names)


def union_slices(**dfs_by_origin: DataFrame) -> DataFrame:
    """Union the inputs by column name, labelling each row with its ``origin``. Duplicates are kept."""
    labelled_dfs = (
        df.select(lit(origin).alias("origin"), "*")
        for origin, df in dfs_by_origin.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def summarize_observations(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per repository: its ``first`` and ``last`` observation, best rank and the ``days`` it was listed.

    These aggregates are unaffected by duplicates and arrival order, so they also serve as streaming state. All
    of them combine map-side before the shuffle, and the largest value is a set of calendar days.
    """
    return observations.groupBy(name_key()).agg(
        F.min(struct(*_OBSERVATION_ORDER, "repository_name", "repo_language")).alias(
            "first"
        ),
        F.max(struct(*_OBSERVATION_ORDER, "repo_star", "repo_fork")).alias("last"),
        F.min("sort_index").alias("best_rank"),
        collect_set(to_utc_date("captured_at")).alias("days"),
        *extra_aggs,
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial ``summarize_observations`` results into one row per repository."""
    exploded = summaries.withColumn("day", explode("days"))
    return exploded.groupBy("name_key").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("best_rank").alias("best_rank"),
        collect_set("day").alias("days"),
    )


def summaries_to_entities(summaries: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten ``summarize_observations`` rows into the columns of the entities table."""
    return summaries.select(
        "name_key",
        "first.repository_name",
        "first.repo_language",
        col("last.repo_star").alias("star_num"),
        col("last.repo_fork").alias("fork_num"),
        col("last.captured_at").alias("last_seen_at"),
        array_min("days").alias("first_in_trending"),
        array_max("days").alias("last_in_trending"),
        col("best_rank").alias("top_in_trending"),
        array_size("days").cast("long").alias("in_trending_time"),
        *extra_columns,
    )


def entity_stats(observations: DataFrame) -> DataFrame:
    """Compute lifetime statistics per repository, with its distinct observation count in ``sightings``."""
    value_columns = ["repository_name", "repo_language", "repo_star", "repo_fork"]
    deduplicated = observations.select(*_OBSERVATION_ORDER, *value_columns).distinct()
    summaries = summarize_observations(deduplicated, count("*").alias("sightings"))
    return summaries_to_entities(summaries, "sightings").drop("last_seen_at")


def upsert_entities(
    entities: DataFrame, observations: DataFrame, count_days: bool = True
) -> DataFrame:
    """Upsert ``observations`` into ``entities``. The operation is idempotent.

    An existing repository keeps its name spelling, language and first date, and only days after its stored last
    date add to its day count. If ``count_days`` is false, the legacy rule applies: the day count is set to 1 on
    insert and never updated.
    """
    return upsert_summaries(entities, summarize_observations(observations), count_days)


def upsert_summaries(
    entities: DataFrame, summaries: DataFrame, count_days: bool = True
) -> DataFrame:
    """Like ``upsert_entities``, but for observations already aggregated by ``summarize_observations``."""
    stats = summaries_to_entities(summaries, "days")
    incoming = col("seen")
    stored_last_date = col("last_in_trending")
    is_new = isnull("repository_name")
    is_current = is_new | (incoming["last_in_trending"] >= stored_last_date)
    new_day_count = array_size(
        F.filter(incoming["days"], lambda day: day > stored_last_date)
    )

    def update_if(condition: Column, name: str) -> Column:
        return when(condition, incoming[name]).otherwise(col(name))

    merged_columns = {
        "repository_name": update_if(is_new, "repository_name"),
        "repo_language": update_if(is_new, "repo_language"),
        "first_in_trending": update_if(is_new, "first_in_trending"),
        "star_num": update_if(is_current, "star_num"),
        "fork_num": update_if(is_current, "fork_num"),
        "top_in_trending": least("top_in_trending", incoming["top_in_trending"]),
        "last_in_trending": greatest(stored_last_date, incoming["last_in_trending"]),
        "in_trending_time": (
            update_if(is_new, "in_trending_time") + zeroifnull("_later_days")
            if count_days
            else when(is_new, 1).otherwise(col("in_trending_time"))
        ),
    }
    return (
        entities.select("*", name_key())
        .join(stats.select("name_key", struct("*").alias("seen")), "name_key", "full")
        # Needs its own projection, or the lambda would resolve last_in_trending to the new value, not the stored one.
        .withColumn("_later_days", new_day_count)
        .withColumns(merged_columns)
        .select(entities.columns)
    )


def days_listed(rankings: DataFrame) -> DataFrame:
    """Collect the set of calendar ``days`` on which each repository appeared on any list."""
    return rankings.groupBy(name_key()).agg(collect_set("list_date").alias("days"))


def repair_day_counts(entities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Increase each day count to at least the number of days known from the ranking history.

    Counts are never decreased, since older history may no longer be available.
    """
    boundary_dates = array("first_in_trending", "last_in_trending")
    known_day_count = array_size(
        array_union(coalesce("days", boundary_dates), boundary_dates)
    )
    return (
        entities.select("*", name_key())
        .join(days_listed(rankings), "name_key", "left")
        .withColumn("in_trending_time", greatest("in_trending_time", known_day_count))
        .drop("name_key", "days")
    )


def plan_listing_requests(filters: DataFrame, base_url: str) -> DataFrame:
    """Build the page URL and polling order for every combination of spoken and programming language.

    The result is a cross join of two small configuration lists. Each list is numbered first and ``slice_order``
    is computed from the two row numbers, so the joined result never needs sorting.
    """
    kind = col("filter_kind")
    code = col("filter_code")
    kind_window = Window.partitionBy("filter_kind")
    position = row_number().over(kind_window.orderBy("filter_order", code))
    spoken = filters.where(kind == "spoken").select(
        code.alias("spoken_language"), (position - 1).alias("earlier")
    )
    programming = filters.where(kind == "programming").select(
        code.alias("list_language"),
        position.alias("place"),
        count("*").over(kind_window).alias("width"),
    )

    def url_part(prefix: str, column: str) -> Column:
        return when(
            col(column) != schemas.NO_FILTER, concat(lit(prefix), column)
        ).otherwise("")

    url = concat(
        lit(base_url),
        url_part("/", "list_language"),
        url_part("?spoken_language_code=", "spoken_language"),
    )
    slice_order = (col("earlier") * col("width") + col("place")).cast("int")
    return spoken.crossJoin(programming).select(
        *LIST_KEY, url.alias("url"), slice_order.alias("slice_order")
    )
