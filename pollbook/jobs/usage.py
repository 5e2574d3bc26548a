"""Keep the library snapshot and the playtime ledger up to date."""

from collections.abc import Callable
from datetime import UTC, datetime, time
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit

from pollbook import schemas
from pollbook.functions.clock import to_utc, timestamp_lit, to_utc_date
from pollbook.jobs.books import POLLS_SCHEMA, LedgerStore
from pollbook.jobs.intake import IngestionTracker, format_run_id
from pollbook.jobs.workspace import Workspace
from pollbook.operators import counters, restatement
from pollbook.operators.latest import last_row_per_key
from pollbook.operators.libraries import newest_polls, replace_libraries
from pollbook.session import materialize, run_concurrently
from pollbook.sinks.commits import check_label
from pollbook.sources.libraries import flatten_owned_games, parse_owned_games


def _replace_snapshot(
    space: Workspace, libraries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the next snapshot version and return it along with each owner's source poll."""
    snapshot = space.snapshot
    previous = (
        snapshot.read() if snapshot.exists() else space.initial("usage_snapshots")
    )
    # An empty library has no rows in the snapshot, so polls are tracked in a separate table.
    polls_table = space.versions("library_polls", POLLS_SCHEMA)
    polls = materialize(
        newest_polls(
            previous, libraries.select(POLLS_SCHEMA.names).union(polls_table.read())
        ),
        "polls",
    )
    return snapshot.overwrite(
        replace_libraries(previous, libraries, polls)
    ), polls_table.overwrite(polls)


def _compute_deltas(
    snapshot: DataFrame, balances: DataFrame, as_of: datetime
) -> DataFrame:
    return counters.validated_counter_deltas(snapshot, balances).withColumn(
        "create_time", timestamp_lit(as_of)
    )


def _quarantine_superseded(
    space: Workspace, libraries: DataFrame, run_label: str | None = None
) -> None:
    space.accept(
        libraries.withColumn("reject_reason", lit("overtaken")), "overtaken", run_label
    )


def refresh_snapshot(space: Workspace) -> DataFrame:
    """Overwrite the snapshot with each owner's latest valid library, and return it."""
    return _replace_snapshot(
        space, space.accept(parse_owned_games(space.read("library_captures")), "owned")
    )[0]


def book_usage(space: Workspace, as_of: datetime, run_id: str) -> DataFrame:
    """Refresh the snapshot, append the playtime deltas to the ledger as one run, and return that run's rows.

    Owners with a newer library already in the ledger are skipped. A retry excludes its own earlier rows from the
    totals, so it replaces them under the same IDs. Once a later run depends on those rows, a retry is rejected.
    """
    as_of = to_utc(as_of)
    run_label = f"run-{check_label(run_id)}"
    store = LedgerStore(space)
    committed_runs = store.ledger.labels()
    if run_label in committed_runs and run_label != committed_runs[-1]:
        raise ValueError(
            f"Run {run_id} is complete, and later runs depend on its rows."
        )
    space.require("library_captures")
    parsed = parse_owned_games(space.read("library_captures"))
    (snapshot, polls), _ = run_concurrently(
        space.spark,
        lambda: _replace_snapshot(space, space.accept(parsed, "owned", run_label)),
        store.open,
    )
    polls = store.with_standing(polls, before=run_label)
    current = snapshot.join(polls.where("is_overtaken"), "owner_id", "left_anti")
    return store.append(
        _compute_deltas(current, store.balances(before=run_label), as_of),
        polls.where("NOT is_overtaken"),
        run_label,
    )


def book_new_usage(space: Workspace, as_of: datetime) -> DataFrame:
    """Incrementally record usage from the libraries that arrived since the last run, and return this run's rows.

    Only new captures are parsed. Any that is not its owner's latest is quarantined as ``overtaken``, and an owner
    is processed only if their latest library is not yet in the ledger. Each row has that library's ``capture_id``.
    An interrupted run is finished first, and repeating a completed run is a no-op.
    """
    space.require("library_captures")
    tracker = IngestionTracker(space, "usage")
    store = LedgerStore(space)
    store.open()
    for run_time in tracker.begin(as_of):
        run_label = format_run_id(run_time)
        if run_label not in store.ledger.labels():
            new_captures = tracker.take(
                "library_captures",
                space.read("library_captures").where("endpoint = 'owned'"),
                run_time,
            )
            libraries = space.accept(
                parse_owned_games(new_captures), "owned", run_label
            )
            (snapshot, polls), balances = run_concurrently(
                space.spark,
                partial(_replace_snapshot, space, libraries),
                store.balances,
            )
            polls = materialize(
                store.with_standing(polls).where("NOT is_overtaken"), "standing"
            )
            _quarantine_superseded(
                space, libraries.join(polls, "capture_id", "left_anti"), run_label
            )
            pending_polls = polls.where("NOT is_booked")
            store.append(
                _compute_deltas(
                    snapshot.join(pending_polls, "owner_id", "left_semi"),
                    balances,
                    run_time,
                ),
                pending_polls,
                run_label,
            )
        tracker.finish(run_time)
    return store.with_captures(format_run_id(as_of))


def catch_up(
    space: Workspace, before_commit: Callable[[int, DataFrame], None] | None = None
) -> DataFrame:
    """Backfill the ledger from each owner's last library per UTC day, and return the rows of all backfill runs.

    Each day is committed as one run and each library is recorded once, so an interrupted job can safely be
    restarted. A late-arriving library gets an additional run for its day, unless a newer library of the same
    owner is already recorded, in which case it is quarantined as ``overtaken``.
    ``before_commit`` receives the number of remaining runs and each run's written rows; if it raises, that
    run is not committed.
    """
    space.require("library_captures")
    store = LedgerStore(space)
    parsed = parse_owned_games(space.read("library_captures"))
    libraries, _ = run_concurrently(
        space.spark, partial(space.accept, parsed, "owned"), store.open
    )
    daily_polls = last_row_per_key(
        libraries.select(*POLLS_SCHEMA.names, to_utc_date("captured_at").alias("day")),
        ["owner_id", "day"],
    )
    daily_polls = materialize(
        store.with_standing(daily_polls).where("NOT is_booked"), "daily-polls"
    )
    _quarantine_superseded(
        space,
        libraries.join(daily_polls.where("is_overtaken"), "capture_id", "left_semi"),
    )

    pending_polls = daily_polls.where("NOT is_overtaken")
    balances = store.balances()
    days = sorted(pending_polls.agg(collect_set("day")).first()[0])
    for day_number, day in enumerate(days, start=1):
        committed_runs = store.ledger.labels()
        run_label = next(
            name
            for suffix in count()
            if (name := f"day-{day}" + f".{suffix}" * bool(suffix))
            not in committed_runs
        )
        day_start, day_end = (
            timestamp_lit(datetime.combine(day, bound, UTC))
            for bound in (time.min, time.max)
        )
        day_polls, day_libraries = (
            df.where(col("captured_at").between(day_start, day_end))
            for df in (pending_polls, libraries)
        )
        games = flatten_owned_games(
            day_libraries.join(day_polls, "capture_id", "left_semi")
        )
        deltas = _compute_deltas(
            games, balances, datetime.combine(day, time(23, 59, 59), UTC)
        )
        check = (
            partial(before_commit, len(days) - day_number) if before_commit else None
        )
        balances = balances.union(
            store.append(deltas, day_polls, run_label, check).select(balances.columns)
        )
    backfill_runs = [
        run_label for run_label in store.ledger.labels() if run_label.startswith("day-")
    ]
    return store.ledger.read_runs(backfill_runs).withColumn(
        "run_date", to_utc_date("create_time")
    )


def _read_full_ledger(space: Workspace) -> DataFrame:
    return space.ledger.read() if space.ledger.exists() else space.read("usage_ledger")


def compact(space: Workspace, cutoff: datetime) -> DataFrame:
    """Rewrite the ledger with the rows before ``cutoff`` rolled up, and return it with ``folded_rows``.

    The new ledger is committed only after its written rows have been reconciled with the old totals.
    """
    original = _read_full_ledger(space)
    ledger = space.journal("usage_ledger", schemas.COMPACTED_LEDGER)
    check_totals = partial(counters.require_same_totals, original)
    return ledger.rebase(
        counters.compact_ledger(original, cutoff), "compacted", check_totals
    )


def restate(space: Workspace) -> DataFrame:
    """Rewrite the ledger without duplicate entries, and return it with ``removed_copies`` and ``adjusted``.

    Removed rows are appended to ``removed_bookings``. The new ledger is committed only after verifying that its
    written totals differ from the old ones by exactly the minutes that could not be reallocated to a later entry.
    """
    original = _read_full_ledger(space)
    ledger = space.journal("usage_ledger", schemas.RESTATED_LEDGER)
    deduplicated = materialize(restatement.deduplicate_ledger(original), "bookings")
    duplicates = original.where(isnotnull("appid")).join(
        deduplicated, "ledger_id", "left_anti"
    )
    removed = space.journal("removed_bookings", schemas.USAGE_LEDGER).append(
        duplicates, f"after-{len(ledger.labels())}"
    )
    unallocated = restatement.find_unallocated_minutes(removed, deduplicated)

    def check_totals(written: DataFrame) -> None:
        counters.require_same_totals(
            original, written.unionByName(unallocated, allowMissingColumns=True)
        )

    passthrough = original.where(isnull("appid")).withColumns(
        {"removed_copies": lit(0), "adjusted": lit(False)}
    )
    return ledger.rebase(
        restatement.reallocate_duplicate_minutes(deduplicated).unionByName(passthrough),
        "restated",
        check_totals,
    )
