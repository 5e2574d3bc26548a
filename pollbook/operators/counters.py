"""Convert cumulative playtime counters into a ledger of deltas.

The service reports only lifetime minutes and a change marker, the time a game was last played. When a reading's
marker differs from the highest one in the ledger, a delta is recorded as the counters minus the ledger totals.
As a result, a game's first entry is its opening balance, a counter reset produces a negative delta, and growth
with an unchanged marker is deferred to the next entry.
"""

from collections.abc import Callable
from datetime import datetime
from operator import sub

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    row_number,
    shiftright,
    struct,
    try_subtract,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from pollbook import schemas
from pollbook.functions.clock import MICROS_PER_MINUTE, timestamp_lit, micros_between
from pollbook.functions.labels import all_matching_labels, first_matching_label
from pollbook.operators.history import (
    AFTER,
    BEFORE,
    THROUGH,
    PartitionedHistory,
    running_max,
    nearest,
    total,
)
from pollbook.operators.latest import first_row_per_key
from pollbook.operators.quality import ConstraintViolation
from pollbook.session import prepare_for_join

GAME_KEY = ["owner_id", "appid"]
MARKER_COLUMN = "rtime_last_played"

# Maps each delta column in the ledger to its source cumulative counter.
COUNTERS = {
    "playtime": "playtime_forever",
    "playtime_windows": "playtime_windows_forever",
    "playtime_mac": "playtime_mac_forever",
    "playtime_linux": "playtime_linux_forever",
}

_BOOKED_MARKER_COLUMN = "booked_marker"
_ID_HASH_BUCKETS = 1 << 16
_ID_BLOCK_BITS = 52
_IDS_PER_RUN = 1 << 44


def current_readings(snapshot: DataFrame) -> DataFrame:
    """Deduplicate readings by owner and game, keeping the lowest ``pos``. Rows with a null ``appid`` are dropped."""
    readings = snapshot.select(
        *GAME_KEY, "pos", "game_name", *COUNTERS.values(), MARKER_COLUMN
    )
    return first_row_per_key(readings.where(isnotnull("appid")), GAME_KEY, ["pos"])


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions that rebuild a game's state from its ledger rows."""
    return [
        *(F.sum(name).alias(name) for name in COUNTERS),
        F.max(MARKER_COLUMN).alias(MARKER_COLUMN),
    ]


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Return the cumulative counters and highest marker per owner and game, regardless of game renames."""
    return ledger.groupBy(GAME_KEY).agg(
        *total_aggregates(), count("*").alias("ledger_rows")
    )


def carry_forward(ledger: DataFrame) -> DataFrame:
    """Aggregate to one row per owner and game. A run computes the same deltas from this as from the full ledger."""
    return ledger.groupBy(GAME_KEY).agg(
        *total_aggregates(), F.max("create_time").alias("create_time")
    )


def _is_new_or_changed() -> Column:
    # Deliberately not null-safe: a reading with a null marker is recorded only if the ledger has no marker either.
    return isnull(_BOOKED_MARKER_COLUMN) | (
        col(MARKER_COLUMN) != col(_BOOKED_MARKER_COLUMN)
    )


def _increment_columns(
    subtract: Callable[[Column, Column], Column] = sub,
) -> list[Column]:
    deltas = [
        subtract(col(counter), zeroifnull(name)).alias(name)
        for name, counter in COUNTERS.items()
    ]
    return [col("game_name"), *deltas, col(MARKER_COLUMN)]


def _validated_increment_columns() -> list[Column]:
    """Return the delta columns, plus the raw counters and a ``reject_reason`` where a delta overflows 64 bits."""
    operands = [(col(counter), zeroifnull(name)) for name, counter in COUNTERS.items()]
    has_overflow = greatest(
        *(
            current.isNotNull() & try_subtract(current, recorded).isNull()
            for current, recorded in operands
        )
    )
    rejected_counters = [
        when(has_overflow, col(counter)).alias(counter) for counter in COUNTERS.values()
    ]
    return [
        *_increment_columns(try_subtract),
        *rejected_counters,
        when(has_overflow, "overflow").alias("reject_reason"),
    ]


def changed_readings(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the new or changed readings in ``snapshot``, joined to the ledger totals and ``booked_marker``."""
    totals_df = ledger_totals(ledger).withColumnRenamed(
        MARKER_COLUMN, _BOOKED_MARKER_COLUMN
    )
    return (
        current_readings(snapshot)
        .join(totals_df, GAME_KEY, "left")
        .where(_is_new_or_changed())
    )


def counter_deltas(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the deltas from ``ledger`` to ``snapshot``. Games missing from the snapshot produce no rows."""
    return changed_readings(snapshot, ledger).select(*GAME_KEY, *_increment_columns())


def validated_counter_deltas(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Like ``counter_deltas``, but flag overflowing deltas with a ``reject_reason`` instead of failing the job."""
    return changed_readings(snapshot, ledger).select(
        *GAME_KEY, *_validated_increment_columns()
    )


def legacy_counter_deltas(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute deltas with the legacy logic, which records a renamed game once for each name it has had."""
    totals_by_name = ledger.groupBy(
        *GAME_KEY, lower("game_name").alias("ledger_name")
    ).agg(*total_aggregates())
    return (
        snapshot.join(
            totals_by_name.withColumnRenamed(MARKER_COLUMN, _BOOKED_MARKER_COLUMN),
            GAME_KEY,
            "left",
        )
        .where(_is_new_or_changed())
        .select("owner_id", "pos", "ledger_name", "appid", *_increment_columns())
    )


def compute_history_deltas(
    history: PartitionedHistory, *extra_columns: str, screened: bool = False
) -> DataFrame:
    """Compute the deltas for a full history in one pass, as if ``counter_deltas`` had run after each reading.

    The sum of the earlier deltas telescopes to the last recorded counter value, so no loop is needed.
    If ``screened`` is true, overflows are flagged as in ``validated_counter_deltas``.
    """
    return (
        history.add(**{_BOOKED_MARKER_COLUMN: running_max(MARKER_COLUMN, BEFORE)})
        .where(_is_new_or_changed())
        .add(**{name: nearest(counter, BEFORE) for name, counter in COUNTERS.items()})
        .result()
        .select(
            *GAME_KEY,
            "captured_at",
            *(_validated_increment_columns() if screened else _increment_columns()),
            *extra_columns,
        )
    )


def _build_reading_history(
    snapshots: DataFrame, *value_columns: str
) -> PartitionedHistory:
    readings = snapshots.where(isnotnull("appid")).select(
        *GAME_KEY, "captured_at", "pos", MARKER_COLUMN, *value_columns
    )
    return PartitionedHistory.of(readings, GAME_KEY, ["captured_at"], first_by="pos")


def backfill_deltas(snapshots: DataFrame) -> DataFrame:
    """Recompute all ledger deltas from a history of snapshots."""
    return compute_history_deltas(
        _build_reading_history(snapshots, "game_name", *COUNTERS.values())
    )


def next_available_id(ledger: DataFrame) -> int:
    """Return the maximum ledger ID plus one or, if too few IDs remain, the start of the highest gap that fits a run."""
    id_ranges = ledger.groupBy(shiftright("ledger_id", _ID_BLOCK_BITS)).agg(
        F.min("ledger_id"), F.max("ledger_id")
    )
    upper_bound = 1 << 63
    for _, min_id, max_id in sorted(id_ranges.collect(), reverse=True) or [(0, 0, 0)]:
        if upper_bound - max_id > _IDS_PER_RUN:
            return max_id + 1
        upper_bound = min_id
    return 1 if upper_bound > _IDS_PER_RUN else -(1 << 63)


def assign_ledger_ids(deltas: DataFrame, first_id: int) -> DataFrame:
    """Convert ``deltas``, which must have a ``create_time``, to ledger rows with IDs at or above ``first_id``.

    IDs are deterministic, so a retry reproduces them. Rows are numbered within hash buckets and the buckets are
    interleaved, which avoids both the collisions of hashed IDs and the global sort of a single sequence.
    """
    entry_key = [*GAME_KEY, "create_time"]
    bucket = pmod(xxhash64(*entry_key), _ID_HASH_BUCKETS)
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*entry_key)).cast("long")
        - 1
    )
    generated_columns = {
        "ledger_id": first_id + row_index * _ID_HASH_BUCKETS + bucket,
        "update_time": col("create_time"),
    }
    return deltas.withColumns(generated_columns).select(schemas.USAGE_LEDGER.names)


def running_totals(ledger: DataFrame) -> DataFrame:
    """Return the cumulative counters after each ledger entry, with their validity interval."""
    entries = ledger.where(isnotnull("appid")).drop("game_name", "update_time")
    running_sums = {counter: total(name, THROUGH) for name, counter in COUNTERS.items()}
    return (
        PartitionedHistory.of(entries, GAME_KEY, ["create_time", "ledger_id"])
        .add(
            **running_sums,
            _marker=running_max(MARKER_COLUMN, THROUGH),
            valid_to=nearest("create_time", AFTER),
        )
        .result()
        .select(
            "ledger_id",
            *GAME_KEY,
            col("create_time").alias("valid_from"),
            "valid_to",
            *COUNTERS.values(),
            col("_marker").alias(MARKER_COLUMN),
        )
    )


def compact_ledger(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Compact the rows before ``cutoff`` into one per owner and game, keeping the latest row's ID and metadata."""
    is_compactable = isnotnull("appid") & (col("create_time") < timestamp_lit(cutoff))
    latest_entry = F.max(struct("create_time", "ledger_id", "game_name", "update_time"))
    compacted_df = (
        ledger.where(is_compactable)
        .groupBy(GAME_KEY)
        .agg(
            *total_aggregates(),
            latest_entry.alias("_last"),
            count("*").alias("folded_rows"),
        )
        .select("*", "_last.*")
        .drop("_last")
    )
    return (
        ledger.where(~is_compactable)
        .withColumn("folded_rows", lit(1).cast("long"))
        .unionByName(compacted_df)
    )


def require_same_totals(before: DataFrame, after: DataFrame) -> None:
    """Raise ``ConstraintViolation`` unless both ledgers have the same totals and marker for every owner and game."""
    state_columns = [*COUNTERS, MARKER_COLUMN]

    def aggregate_state(ledger: DataFrame, alias: str) -> DataFrame:
        return ledger_totals(ledger).select(
            *GAME_KEY, struct(*state_columns).alias(alias)
        )

    combined_df = aggregate_state(before, "before").unionByName(
        aggregate_state(after, "after"), allowMissingColumns=True
    )
    comparison_df = combined_df.groupBy(GAME_KEY).agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    mismatch = comparison_df.where(~equal_null("before", "after")).first()
    if mismatch:
        raise ConstraintViolation(
            f"The totals of a game would change: {mismatch.asDict(recursive=True)}"
        )


def reconcile_ledger(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each game's total minutes in ``snapshot`` and ``ledger``, and classify the result in ``finding``."""
    polled_owners = prepare_for_join(
        snapshot.select("owner_id").distinct(), "polled-owners"
    )
    totals_df = ledger_totals(ledger.where(isnotnull("appid"))).withColumnRenamed(
        MARKER_COLUMN, _BOOKED_MARKER_COLUMN
    )
    difference = col("playtime_forever") - zeroifnull("playtime")
    finding = first_matching_label(
        not_polled=isnull("_polled"),
        vanished=isnull("pos"),
        new=isnull("ledger_rows"),
        unknown=difference.isNull(),
        balanced=difference == 0,
        due=_is_new_or_changed(),
        held_back=lit(True),
    )
    return (
        current_readings(snapshot)
        .join(totals_df, GAME_KEY, "full")
        .join(polled_owners.withColumn("_polled", lit(True)), "owner_id", "left")
        .select(
            *GAME_KEY,
            col("playtime_forever").alias("snapshot_minutes"),
            zeroifnull("playtime").alias("ledger_minutes"),
            difference.alias("difference"),
            finding.alias("finding"),
        )
    )


def find_duplicate_entries(ledger: DataFrame) -> DataFrame:
    """Find ledger entries duplicated under different IDs, with the extra rows and minutes they add."""
    dedup_key = [*GAME_KEY, "create_time", *COUNTERS, MARKER_COLUMN]
    return (
        ledger.where(isnotnull("appid"))
        .groupBy(dedup_key)
        .agg(
            F.min("ledger_id").alias("first_ledger_id"),
            (count("*") - 1).alias("extra_rows"),
        )
        .where(col("extra_rows") > 0)
        .withColumn("extra_minutes", col("extra_rows") * zeroifnull("playtime"))
        .select(
            *GAME_KEY, "create_time", "first_ledger_id", "extra_rows", "extra_minutes"
        )
    )


def counter_anomalies(snapshots: DataFrame) -> DataFrame:
    """Find readings that would cause an incorrect or delayed delta, returning one row per reading and anomaly."""
    previous = col("_previous")
    growth = col("growth")
    marker = col(MARKER_COLUMN)
    elapsed_micros = micros_between(previous["captured_at"], "captured_at")
    anomalies = all_matching_labels(
        counter_reset=growth < 0,
        too_fast=growth > floor(elapsed_micros / MICROS_PER_MINUTE),
        silent_growth=(growth > 0) & (marker == previous[MARKER_COLUMN]),
        marker_fell=marker < previous[MARKER_COLUMN],
        marker_in_future=marker > unix_seconds("captured_at"),
    )
    return (
        _build_reading_history(snapshots, "playtime_forever")
        .add(
            _previous=nearest(
                struct("captured_at", "playtime_forever", MARKER_COLUMN), BEFORE
            )
        )
        .result()
        .withColumn("growth", col("playtime_forever") - previous["playtime_forever"])
        .select(*GAME_KEY, "captured_at", explode(anomalies).alias("anomaly"), "growth")
    )
