"""Playtime reports built from the ledger.

The data can be heavily skewed towards one game. Reports therefore aggregate by owner and game first, which spreads
a hot game across all tasks, and use windows only over calendar days or through ``PartitionedHistory``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    length,
    lit,
    map_from_entries,
    min_by,
    sequence,
    split,
    struct,
    trunc,
    zeroifnull,
)

from pollbook.functions.clock import to_utc_date, week_start
from pollbook.operators.counters import COUNTERS, GAME_KEY
from pollbook.operators.graphs import page_rank
from pollbook.operators.grouping import aggregate_grouping_sets, top_n_per_group
from pollbook.operators.history import AFTER, THROUGH, PartitionedHistory, total
from pollbook.operators.overlap import (
    TopKPruning,
    symmetrize_pairs,
    find_overlapping_pairs,
)
from pollbook.session import prepare_for_join, materialize


def plays(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that represent time played, adding ``play_date``.

    Excludes corrections and opening balances, which hold minutes from before the ledger began.
    """
    opening_balances = ledger.groupBy(GAME_KEY).agg(
        F.min("create_time").alias("create_time")
    )
    return (
        ledger.where(isnotnull("appid") & (col("playtime") > 0))
        .join(
            prepare_for_join(opening_balances, "openings"),
            [*GAME_KEY, "create_time"],
            "left_anti",
        )
        .withColumn("play_date", to_utc_date("create_time"))
    )


def most_played_game(minutes_column: str) -> Column:
    """Return an aggregate that selects the ``appid`` with the most minutes, breaking ties by lowest ``appid``."""
    return min_by("appid", struct(-col(minutes_column), "appid"))


def playtime_rollup(plays_df: DataFrame) -> DataFrame:
    """Aggregate per-platform minutes and distinct owners by game and day, with subtotals."""
    grains = {
        "game_day": ["appid", "play_date"],
        "game": ["appid"],
        "day": ["play_date"],
        "total": [],
    }
    sums = [zeroifnull(F.sum(name)).alias(name) for name in COUNTERS]
    overall, *platforms = map(col, COUNTERS)
    return aggregate_grouping_sets(
        plays_df, grains, *sums, count_distinct("owner_id").alias("owners")
    ).select(
        "grain",
        "appid",
        "play_date",
        *COUNTERS,
        (overall - sum(platforms)).alias("playtime_other"),
        "owners",
    )


def game_leaderboards(ledger: DataFrame) -> DataFrame:
    """Rank the players of each game by lifetime minutes.

    Players with equal minutes share a rank, so ranks are computed once per distinct total and joined back.
    """
    minutes = col("total_minutes")
    tie_count = col("count")
    totals = (
        ledger.where(isnotnull("appid"))
        .groupBy(GAME_KEY)
        .agg(F.sum("playtime").alias("total_minutes"))
    )
    players = materialize(totals.where(minutes > 0), "players")
    histogram = players.groupBy("appid", minutes).count()
    tied_minutes = tie_count * minutes.cast("double")
    running_totals = (
        PartitionedHistory.of(histogram, ["appid"], ["total_minutes"])
        .add(
            up_to=total(tie_count, THROUGH),
            minutes_up_to=total(tied_minutes, THROUGH),
            above=total(tie_count, AFTER),
            minutes_above=total(tied_minutes, AFTER),
        )
        .result()
    )
    player_count = col("up_to") + zeroifnull("above")
    return players.join(running_totals, ["appid", "total_minutes"]).select(
        "appid",
        "owner_id",
        minutes,
        (zeroifnull("above") + 1).alias("place"),
        player_count.alias("players"),
        ((col("up_to") - tie_count) / player_count).alias("share_below"),
        (minutes / (col("minutes_up_to") + zeroifnull("minutes_above"))).alias(
            "share_of_minutes"
        ),
    )


def owner_monthly_recap(plays_df: DataFrame) -> DataFrame:
    """Summarize playtime, most-played game and longest daily streak per owner and month."""
    # Encode a month's active days as a bitmask, so a streak is a run of consecutive set bits.
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("play_date"))
    per_game = plays_df.groupBy(
        "owner_id", trunc("play_date", "month").alias("month_start"), "appid"
    ).agg(F.sum("playtime").alias("minutes"), bit_or(day_bit).alias("days"))
    day_mask = bit_or("days")
    return per_game.groupBy("owner_id", "month_start").agg(
        F.sum("minutes").alias("total_minutes"),
        count("*").alias("games"),
        bit_count(day_mask).cast("long").alias("active_days"),
        length(array_max(split(F.bin(day_mask), "0")))
        .cast("long")
        .alias("longest_streak"),
        most_played_game("minutes").alias("top_appid"),
        F.max("minutes").alias("top_minutes"),
    )


def game_retention(plays_df: DataFrame) -> DataFrame:
    """Compute weekly cohort retention for each game, grouping owners by the week they first played it.

    The intermediate sets and maps hold one entry per calendar week, regardless of the number of plays.
    """
    week_sets = plays_df.groupBy(GAME_KEY).agg(
        collect_set(week_start("play_date")).alias("weeks")
    )
    activity = week_sets.select(
        "appid", array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
    )
    counts = materialize(
        activity.groupBy("appid", "cohort_week", "week").count(), "retention"
    )
    weeks_observed = (
        datediff(counts.agg(F.max("week")).scalar(), "cohort_week") / 7
    ).cast("int")
    owners_by_week = col("by_week")
    cohort_size = owners_by_week[col("cohort_week")]
    retained = zeroifnull(
        owners_by_week[date_add("cohort_week", col("weeks_later") * 7)]
    )
    return (
        counts.groupBy("appid", "cohort_week")
        .agg(map_from_entries(collect_list(struct("week", "count"))).alias("by_week"))
        .withColumn("_followed", weeks_observed)
        .withColumn("weeks_later", explode(sequence(lit(0), "_followed")))
        .select(
            "appid",
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_size"),
            retained.alias("retained"),
            (retained / cohort_size).alias("retention"),
        )
    )


def rolling_active_owners(
    plays_df: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct owner counts per game and day over each trailing window in ``window_days``.

    Each play day opens an interval that ends when the window expires or at the owner's next play day. An owner's
    intervals never overlap, so a running sum of starts minus ends is a distinct count without storing owner sets.
    """
    day = col("play_date")
    count_columns = {days: f"owners_{days}d" for days in window_days}

    def make_event(date: Column, ended_span: int | None) -> Column:
        return struct(
            date.alias("play_date"), lit(ended_span).cast("int").alias("ended_span")
        )

    events = array(
        make_event(day, None),
        *(make_event(least("_next", date_add(day, n)), n) for n in window_days),
    )
    ended_span = col("ended_span")
    deltas = materialize(
        plays_df.select(*GAME_KEY, day)
        .distinct()
        .withColumn("_next", lead(day).over(Window.partitionBy(GAME_KEY).orderBy(day)))
        .select("appid", inline(events))
        .groupBy("appid", day)
        .agg(
            count_if(ended_span.isNull()).alias("_starts"),
            *(
                count_if(ended_span == days).alias(name)
                for days, name in count_columns.items()
            ),
        ),
        "active-owners",
    )
    window = Window.partitionBy("appid").orderBy(day)
    last_day = deltas.where(col("_starts") > 0).agg(F.max(day)).scalar()
    return (
        deltas.withColumns(
            {
                name: F.sum(col("_starts") - col(name)).over(window)
                for name in count_columns.values()
            }
        )
        .withColumn("_next", lead(day).over(window))
        .withColumn("_until", least(date_sub("_next", 1), last_day))
        .where(day <= col("_until"))
        .withColumn("_step", explode(sequence(lit(0), datediff("_until", day))))
        .select(
            "appid",
            date_add(day, col("_step")).alias("play_date"),
            *count_columns.values(),
        )
    )


def count_game_switches(plays_df: DataFrame) -> DataFrame:
    """Count changes in owners' daily most-played game from ``source`` to ``target``, as the edge ``weight``."""
    per_game = plays_df.groupBy(*GAME_KEY, "play_date").agg(
        F.sum("playtime").alias("minutes")
    )
    top_games = per_game.groupBy("owner_id", "play_date").agg(
        most_played_game("minutes").alias("target")
    )
    return (
        top_games.withColumn(
            "source",
            lag("target").over(Window.partitionBy("owner_id").orderBy("play_date")),
        )
        .where(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def game_switch_rank(plays_df: DataFrame) -> DataFrame:
    """Rank games by PageRank over the graph of switches between owners' daily most-played games."""
    return page_rank(count_game_switches(plays_df)).select(
        col("node").alias("appid"),
        "score",
        col("weight_in").alias("switches_in"),
        col("weight_out").alias("switches_out"),
    )


def co_played_games(
    snapshot: DataFrame, places: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each game's top ``places`` games by Jaccard similarity of their players, with no cap on library size."""
    played_games = snapshot.where(isnotnull("appid") & (col("playtime_forever") > 0))
    pruning = TopKPruning(places, preference=["degree", "name"])
    pairs = find_overlapping_pairs(
        played_games.select(GAME_KEY), "appid", min_shared, top=pruning
    )
    matches = symmetrize_pairs(pairs).select("item", "other", "shared", "similarity")
    matches = matches.toDF("appid", "other_appid", "shared_owners", "similarity")
    return top_n_per_group(
        matches,
        ["appid"],
        [desc("similarity"), desc("shared_owners"), "other_appid"],
        places,
    )
