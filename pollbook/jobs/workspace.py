"""Input locations and managed output tables for jobs."""

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pollbook import schemas
from pollbook.functions.clock import timestamp_lit
from pollbook.functions.text import name_key
from pollbook.operators.quality import require_unique
from pollbook.operators.rankings import LIST_KEY
from pollbook.sinks.commits import AppendOnlyTable, VersionedTable
from pollbook.sinks.quarantine import read_rejects, split_rejects
from pollbook.sinks.slices import SlicedTable
from pollbook.sources.tables import empty_table, has_input, read_input


@dataclass(frozen=True)
class Workspace:
    """A read-only input directory and an output directory for everything that jobs write.

    A managed table is seeded from the input table of the same name, or starts empty if there is none. After its
    first write, it is read from ``output``.

    If ``since`` is set, batch jobs skip captures polled before that UTC day. The filter uses whole days of poll
    time rather than arrival time, so a late-arriving page is always compared with the other pages of its day.
    """

    spark: SparkSession
    inputs: str
    output: str
    since: date | None = None

    def __post_init__(self) -> None:
        for name in ("inputs", "output"):
            if not getattr(self, name):
                raise ValueError(f"The {name} location is not set.")

    def path(self, table: str) -> str:
        """Return the output path of a table."""
        return f"{self.output}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read an input table, applying the ``since`` filter to capture tables."""
        df = read_current_table(self.spark, self.inputs, table)
        if self.since and table in schemas.CAPTURE_TABLES:
            return df.where(
                col("captured_at")
                >= timestamp_lit(datetime.combine(self.since, time.min, UTC))
            )
        return df

    def _has(self, table: str) -> bool:
        return (
            has_input(self.spark, self.inputs, table)
            or _find_managed_table(self.spark, self.inputs, table) is not None
        )

    def require(self, *tables: str) -> None:
        """Fail fast, before anything is written, if any of these input tables is missing."""
        missing = [table for table in tables if not self._has(table)]
        if missing:
            raise FileNotFoundError(f"{self.inputs} lacks {', '.join(missing)}.")

    def initial(self, table: str) -> DataFrame:
        """Return the seed rows for a managed table."""
        return (
            self.read(table)
            if self._has(table)
            else empty_table(self.spark, schemas.INPUT_SCHEMAS[table])
        )

    def accept(
        self, parsed: DataFrame, source: str, run_id: str | None = None
    ) -> DataFrame:
        """Write a parser's rejected rows to the quarantine for ``source``, and return the accepted rows.

        Rejects from other runs are preserved. A retry with an explicit ``run_id`` overwrites only its own.
        """
        return split_rejects(
            parsed, self.path(f"screened/{source}"), run_id or uuid.uuid4().hex
        ).accepted

    def quarantine(self, source: str, schema: StructType) -> DataFrame:
        """Read the rows rejected from ``source`` across all runs, with the given columns and ``reject_reason``."""
        return read_rejects(self.spark, self.path(f"screened/{source}"), schema)

    def journal(self, table: str, schema: StructType) -> AppendOnlyTable:
        """Return an append-only table that is committed one run at a time."""
        return AppendOnlyTable(self.spark, self.path(table), schema)

    def versions(self, table: str, schema: StructType) -> VersionedTable:
        """Return a versioned table that is fully overwritten on each write."""
        return VersionedTable(self.spark, self.path(table), schema)

    @property
    def rankings(self) -> SlicedTable:
        """The daily rankings."""
        return SlicedTable(
            self.spark, self.path("rankings"), schemas.RANKINGS, "list_date", LIST_KEY
        )

    @property
    def entities(self) -> VersionedTable:
        """One row per repository ever listed."""
        return self.versions("entities", schemas.ENTITIES)

    @property
    def snapshot(self) -> VersionedTable:
        """The games currently in each owner's library."""
        return self.versions("library_snapshot", schemas.LIBRARY_SNAPSHOT)

    @property
    def ledger(self) -> AppendOnlyTable:
        """The playtime deltas appended by each run."""
        return self.journal("usage_ledger", schemas.USAGE_LEDGER)

    def current_entities(self) -> DataFrame:
        """Return the latest entities version, or the seed rows if none has been written."""
        entities = self.entities
        return entities.read() if entities.exists() else self.initial("entities")

    def write_entities(self, df: DataFrame, label: str) -> DataFrame:
        """Commit ``df`` as the next entities version, provided that names are unique ignoring case."""
        return self.entities.overwrite(
            df, label, check=lambda written: require_unique(written, [name_key()])
        )


def _find_managed_table(
    spark: SparkSession, data_dir: str, table: str
) -> SlicedTable | VersionedTable | AppendOnlyTable | None:
    attribute = {
        "rankings": "rankings",
        "entities": "entities",
        "usage_ledger": "ledger",
    }.get(table)
    managed_table = (
        getattr(Workspace(spark, data_dir, data_dir), attribute) if attribute else None
    )
    return managed_table if managed_table and managed_table.exists() else None


def read_current_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``, using the managed table if it exists and the raw input otherwise."""
    managed_table = _find_managed_table(spark, data_dir, table)
    return managed_table.read() if managed_table else read_input(spark, data_dir, table)
