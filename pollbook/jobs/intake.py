"""Track the captures ingested by each job run, so each is processed exactly once, including late arrivals."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from pollbook.folders import HadoopDirectory
from pollbook.functions.clock import to_utc, timestamp_lit
from pollbook.jobs.workspace import Workspace
from pollbook.schemas import TIMESTAMP, LONG, columns

CAPTURE_IDS_SCHEMA = columns(capture_id=LONG, landed_at=TIMESTAMP)

_STARTED, _COMPLETE = "_STARTED", "_COMPLETE"


def format_run_id(as_of: datetime) -> str:
    """Format ``as_of`` as a run ID. Run IDs sort chronologically."""
    return to_utc(as_of).strftime("%Y%m%dT%H%M%S.%fZ")


def filter_by_capture_ids(captures: DataFrame, capture_ids: DataFrame) -> DataFrame:
    """Return the captures listed in ``capture_ids``, which must match ``CAPTURE_IDS_SCHEMA``.

    Bodies that landed before the earliest listed capture are not read.
    """
    min_landed_micros = capture_ids.agg(F.min(unix_micros("landed_at"))).first()[0]
    recent_captures = captures.where(
        col("landed_at") >= timestamp_micros(lit(min_landed_micros).cast("long"))
    )
    return recent_captures.join(capture_ids, "capture_id", "left_semi")


class IngestionTracker:
    """Tracks the runs of one job. Captures are identified by ID, so late and duplicate deliveries are safe."""

    def __init__(self, space: Workspace, job: str):
        self._space, self._home = space, f"intake/{job}"
        self._runs = HadoopDirectory(space.spark, space.path(f"{self._home}/runs"))

    def complete_runs(self) -> list[str]:
        """Return the IDs of completed runs, oldest first."""
        return sorted(self._runs.children(holding=_COMPLETE))

    def begin(self, as_of: datetime) -> list[datetime]:
        """Mark the run as started and return the pending run times: interrupted runs, then this one unless complete."""
        run_id = format_run_id(as_of)
        completed_ids = self.complete_runs()
        started_ids = self._runs.children(holding=_STARTED)
        if run_id not in started_ids and run_id < max(started_ids, default=""):
            raise ValueError(f"A run later than {as_of.isoformat()} has already begun.")
        self._runs.mark(f"{run_id}/{_STARTED}")
        return [
            datetime.fromisoformat(pending_id)
            for pending_id in sorted({*started_ids, run_id} - {*completed_ids})
            if pending_id <= run_id
        ]

    def take(self, table: str, captures: DataFrame, as_of: datetime) -> DataFrame:
        """Record and return the captures landed by ``as_of`` that no earlier run ingested. Retries get the same batch."""
        journal = self._space.journal(f"{self._home}/{table}", CAPTURE_IDS_SCHEMA)
        run_id = format_run_id(as_of)
        if run_id not in journal.labels():
            landed_ids = captures.where(
                col("landed_at") <= timestamp_lit(as_of)
            ).select(CAPTURE_IDS_SCHEMA.names)
            journal.append(
                landed_ids.join(journal.read(), "capture_id", "left_anti").distinct(),
                run_id,
            )
        return filter_by_capture_ids(captures, journal.read_runs([run_id]))

    def finish(self, as_of: datetime) -> None:
        """Mark the run as complete. Call this after all its tables have been written."""
        self._runs.mark(f"{format_run_id(as_of)}/{_COMPLETE}")
