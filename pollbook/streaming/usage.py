"""Streaming jobs for game libraries: the latest snapshot and the ledger of usage increments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod
from pyspark.sql.types import ArrayType, StructType

from pollbook.jobs.books import LedgerStore
from pollbook.operators import counters
from pollbook.operators.counters import GAME_KEY
from pollbook.operators.history import BEFORE, PartitionedHistory, running_max
from pollbook.operators.latest import last_row_per_key
from pollbook.schemas import (
    USAGE_INCREMENTS,
    GAME_COLUMNS,
    INCREMENT_COLUMNS,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    columns,
)
from pollbook.sinks.commits import AppendOnlyTable
from pollbook.sinks.upserts import UpsertTable
from pollbook.sources.libraries import flatten_owned_games, parse_owned_games
from pollbook.streaming.stream import StreamingJob, batch_name

_LIBRARIES_SCHEMA = columns(
    capture_id=LONG,
    owner_id=LONG,
    captured_at=TIMESTAMP,
    games=ArrayType(columns(**GAME_COLUMNS)),
)
_BALANCES_SCHEMA = columns(
    owner_id=LONG, appid=STRING, captured_at=TIMESTAMP, **INCREMENT_COLUMNS, bucket=INT
)
# Determines the partition layout of the balances table, so it must not change for an existing stream.
_NUM_OWNER_BUCKETS = 8


def _get_latest_libraries(libraries: DataFrame) -> DataFrame:
    return last_row_per_key(libraries.select(_LIBRARIES_SCHEMA.names), ["owner_id"])


class LibraryStream(StreamingJob):
    """Upsert each owner's latest library from raw responses.

    Each library is stored as a single row, so an empty library is retained and an older response cannot overwrite it.
    """

    name = "libraries"
    inputs = ("library_captures",)

    @property
    def _libraries(self) -> UpsertTable:
        return self._upsert_table("libraries", _LIBRARIES_SCHEMA, _get_latest_libraries)

    def transform(self, library_captures: DataFrame) -> DataFrame:
        return parse_owned_games(library_captures)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._libraries.upsert(
            _get_latest_libraries(self._accept(batch_df, batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return flatten_owned_games(self._libraries.read())


def _owner_bucket() -> Column:
    return pmod(F.hash("owner_id"), _NUM_OWNER_BUCKETS).alias("bucket")


def _sum_balances(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy(GAME_KEY).agg(
        F.max("captured_at").alias("captured_at"), *counters.total_aggregates()
    )
    return totals_df.select("*", _owner_bucket())


def _build_arrival_history(
    batch_df: DataFrame, balances_df: DataFrame, max_rows_per_key: int
) -> PartitionedHistory:
    """Build each game's history with its balance as the first reading, so the batch backfill logic applies unchanged."""
    # Balances have a null landed_at, so they sort first.
    readings_df = batch_df.unionByName(
        balances_df.withColumnsRenamed(counters.COUNTERS), allowMissingColumns=True
    )
    order_cols = ["landed_at", "captured_at"]
    history = PartitionedHistory.of(
        readings_df,
        GAME_KEY,
        order_cols,
        first_by="pos",
        sized_by=batch_df,
        at_most=max_rows_per_key,
    )
    return history.add(_newest=running_max("captured_at", BEFORE))


def _is_newer_reading() -> Column:
    return isnull("_newest") | (col("captured_at") > col("_newest"))


def _compute_increments(history: PartitionedHistory) -> DataFrame:
    deltas_df = counters.compute_history_deltas(
        history.where(_is_newer_reading()), "landed_at", screened=True
    )
    return deltas_df.where(isnotnull("landed_at"))


class DeltaStream(StreamingJob):
    """Convert incoming snapshot rows to increments, starting from empty state.

    A reading no newer than one already processed is dropped: counters are cumulative, so the newer one includes it.
    Balances are never evicted, as that would double-count a game's lifetime playtime. They are stored in a table
    rather than Python state, so rows stay in the JVM and each micro-batch reads only its owners' buckets.
    """

    name = "deltas"
    inputs = ("usage_snapshots",)

    @property
    def _balances(self) -> UpsertTable:
        return self._upsert_table("balances", _BALANCES_SCHEMA, _sum_balances, "bucket")

    def transform(self, usage_snapshots: DataFrame) -> DataFrame:
        return usage_snapshots.where(isnotnull("appid")).drop("img_icon_url")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id = f"stream-{batch_name(batch_id)}"
        batch_df = batch_df.persist()
        try:
            # On replay the balances may already include this batch, so committed increments must not be recomputed.
            if run_id not in self._runs():
                bucket_counts = dict(
                    batch_df.groupBy(_owner_bucket()).count().collect()
                )
                balances_df = self._balances.read(
                    batch_df.select(GAME_KEY).distinct(),
                    col("bucket").isin(*bucket_counts),
                )
                self._book(
                    batch_df,
                    _build_arrival_history(
                        batch_df, balances_df, max(bucket_counts.values(), default=0)
                    ),
                    run_id,
                )
            capture_times_df = batch_df.select(*GAME_KEY, "captured_at")
            updates_df = self._bookings([run_id]).unionByName(
                capture_times_df, allowMissingColumns=True
            )
            self._balances.upsert(_sum_balances(updates_df), batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self._bookings(self._runs())

    @property
    def _screened(self) -> AppendOnlyTable:
        schema = StructType([*USAGE_INCREMENTS, *columns(reject_reason=STRING)])
        return self._journal("bookings", schema)

    def _runs(self) -> list[str]:
        return self._screened.labels()

    def _book(
        self, batch_df: DataFrame, history: PartitionedHistory, run_id: str
    ) -> None:
        self._screened.append(_compute_increments(history), run_id)

    def _bookings(self, run_ids: list[str]) -> DataFrame:
        return (
            self._screened.read_runs(run_ids)
            .where(isnull("reject_reason"))
            .select(USAGE_INCREMENTS.names)
        )


class LedgerStream(DeltaStream):
    """Append increments from incoming snapshot rows to the ledger shared with batch jobs and reports.

    Readings no newer than one already processed, or than the game's latest ledger row, are quarantined.
    """

    name = "ledger"
    continues = ("usage_ledger",)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        store = LedgerStore(self.space)
        store.open()
        all_run_ids = store.ledger.labels()
        stream_run_ids = self._runs()
        if stream_run_ids and any(
            run_id not in stream_run_ids and run_id != "base.compacted"
            for run_id in all_run_ids[all_run_ids.index(stream_run_ids[0]) :]
        ):
            raise ValueError(
                "Another job has changed the ledger's totals since this stream began."
            )
        if not self._balances.exists():
            self._balances.open_with(
                _sum_balances(
                    store.balances().withColumnRenamed("create_time", "captured_at")
                )
            )
        super().write_batch(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.space.ledger.read_runs(self._runs())

    def _runs(self) -> list[str]:
        return [
            run_id
            for run_id in self.space.ledger.labels()
            if run_id.startswith("stream-")
        ]

    def _book(
        self, batch_df: DataFrame, history: PartitionedHistory, run_id: str
    ) -> None:
        reading_cols = [
            *GAME_KEY,
            "captured_at",
            "landed_at",
            "game_name",
            *counters.COUNTERS.values(),
            counters.MARKER_COLUMN,
        ]
        late_df = (
            history.where(~_is_newer_reading())
            .result()
            .select(*reading_cols, lit("too_late").alias("reject_reason"))
        )
        deltas_df = _compute_increments(history).unionByName(
            late_df, allowMissingColumns=True
        )
        polls_df = batch_df.groupBy("owner_id").agg(
            F.max("captured_at").alias("captured_at")
        )
        polls_df = polls_df.withColumn("capture_id", lit(None).cast(LONG))
        LedgerStore(self.space).append(
            deltas_df.withColumn("create_time", col("captured_at")), polls_df, run_id
        )

    def _bookings(self, run_ids: list[str]) -> DataFrame:
        return (
            self.space.ledger.read_runs(run_ids)
            .withColumnRenamed("create_time", "captured_at")
            .select(USAGE_INCREMENTS.names)
        )
