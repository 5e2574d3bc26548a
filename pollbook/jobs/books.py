"""Storage for the playtime ledger and the state from earlier runs that jobs need to append to it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from pollbook.jobs.workspace import Workspace
from pollbook.operators import counters
from pollbook.operators.latest import CAPTURE_ORDER
from pollbook.schemas import INCREMENT_COLUMNS, TIMESTAMP, LONG, STRING, columns
from pollbook.session import run_concurrently
from pollbook.sinks.commits import Validator, VersionedTable

POLLS_SCHEMA = columns(owner_id=LONG, captured_at=TIMESTAMP, capture_id=LONG)

_BALANCES_SCHEMA = columns(
    owner_id=LONG, appid=STRING, **INCREMENT_COLUMNS, create_time=TIMESTAMP
)
_INITIAL_RUN_ID = "initial"


class LedgerStore:
    """Stores the ledger, its balances and each run's processed polls. A run is committed once its ledger rows are."""

    def __init__(self, space: Workspace):
        self._space = space
        self.ledger = space.ledger
        self._polls = space.journal("booked_polls", POLLS_SCHEMA)
        self._balances = VersionedTable(
            space.spark, space.path("ledger_balances"), _BALANCES_SCHEMA
        )

    def open(self) -> None:
        """Initialize the ledger from the ``usage_ledger`` input table if it does not exist yet."""
        if not self.ledger.exists():
            self.ledger.append(self._space.initial("usage_ledger"), _INITIAL_RUN_ID)

    def _runs(self, before: str | None) -> Sequence[str]:
        run_ids = self.ledger.labels()
        return run_ids[: run_ids.index(before)] if before in run_ids else run_ids

    def balances(self, before: str | None = None) -> DataFrame:
        """Return rows with the same totals as the ledger, excluding the last run if its ID is passed as ``before``.

        Totals are persisted and updated incrementally, so each run is aggregated only once, by the following run.
        """
        run_ids = self._runs(before)
        if len(run_ids) <= 1:
            return self.ledger.read_runs(run_ids).select(_BALANCES_SCHEMA.names)
        num_aggregated = int((self._balances.labels() or ["0"])[-1])
        if num_aggregated == len(run_ids):
            return self._balances.read()
        entries = self.ledger.read_runs(run_ids)
        if 0 < num_aggregated < len(run_ids) and self.ledger.only_appended_after(
            num_aggregated
        ):
            entries = self._balances.read().unionByName(
                self.ledger.read_runs(run_ids[num_aggregated:]).select(
                    _BALANCES_SCHEMA.names
                )
            )
        return self._balances.overwrite(
            counters.carry_forward(entries), str(len(run_ids))
        )

    def with_standing(self, polls: DataFrame, before: str | None = None) -> DataFrame:
        """Add ``is_booked`` (already processed) and ``is_overtaken`` (older than the owner's latest processed poll)."""
        processed_polls = self._polls.read_runs(self._runs(before))
        sort_key = struct(*CAPTURE_ORDER)
        latest_per_owner = processed_polls.groupBy("owner_id").agg(
            F.max(sort_key).alias("_newest")
        )
        processed_keys = processed_polls.select(
            struct(*POLLS_SCHEMA.names).alias("_known")
        ).distinct()
        status_columns = {
            "is_booked": isnotnull("_known"),
            "is_overtaken": coalesce(sort_key < col("_newest"), lit(False)),
        }
        joined = polls.join(latest_per_owner, "owner_id", "left").join(
            processed_keys, struct(*POLLS_SCHEMA.names) == col("_known"), "left"
        )
        return joined.withColumns(status_columns).drop("_newest", "_known")

    def append(
        self,
        deltas: DataFrame,
        polls: DataFrame,
        run_id: str,
        validator: Validator | None = None,
    ) -> DataFrame:
        """Record ``polls`` and append their ``deltas`` at ``create_time``, quarantining any with a ``reject_reason``."""
        valid_deltas, first_id, _ = run_concurrently(
            self._space.spark,
            lambda: self._space.accept(deltas, "readings", run_id),
            lambda: counters.next_available_id(
                self.ledger.read_runs(self._runs(before=run_id))
            ),
            lambda: self._polls.append(polls, run_id),
        )
        return self.ledger.append(
            counters.assign_ledger_ids(valid_deltas, first_id), run_id, validator
        )

    def with_captures(self, run_id: str) -> DataFrame:
        """Return a run's ledger rows with the source poll's ``capture_id``. Assumes one poll per owner in the run."""
        entries = self.ledger.read_runs([run_id])
        return entries.join(self._polls.read_runs([run_id]), "owner_id").select(
            *entries.columns, "capture_id"
        )
