"""Parquet tables with atomic writes.

Each write goes to a new numbered directory and becomes visible only once its commit marker exists, so an
interrupted job leaves readers with the previous state. Nothing is overwritten or deleted: ``superseded`` lists
the directories whose data files a retention policy may remove. Their markers must be kept, because they record
which runs have committed. Each table supports only one writer at a time.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollbook.folders import HadoopDirectory
from pollbook.sources.tables import read_table

Validator = Callable[[DataFrame], None]

_COMMIT_MARKER = "_COMMITTED"
_BASE_PREFIX = "base."
_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"


class Commit(NamedTuple):
    """A single write to a table."""

    number: int
    label: str

    @property
    def name(self) -> str:
        """The name of this commit's data directory."""
        return f"{self.number:08d}-{self.label}"


def check_label(label: str) -> str:
    """Validate that ``label`` is safe to use in a directory name, and return it."""
    if not re.fullmatch(_LABEL_PATTERN, label or ""):
        raise ValueError(
            f"{label!r} must consist of letters, digits, '_', '.' and '-'."
        )
    return label


class _CommittedTable(ABC):
    """Base class for tables stored as numbered commit directories. Subclasses define which commits are live."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._schema = schema
        self._partition_by = list(partition_by)

    def _attempts(self, holding: str = "") -> list[Commit]:
        matches = (
            re.fullmatch(rf"(\d+)-({_LABEL_PATTERN})", name)
            for name in self._folder.children(holding)
        )
        return sorted(Commit(int(match[1]), match[2]) for match in matches if match)

    def _commits(self) -> list[Commit]:
        return self._attempts(holding=_COMMIT_MARKER)

    @abstractmethod
    def _live(self) -> list[Commit]:
        """Return the commits that make up the current table state."""

    def _path(self, commit: Commit) -> str:
        return f"{self._folder.path}/{commit.name}"

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        if self._partition_by and len(commits) > 1:
            # Spark's partition discovery supports only one root path per read.
            return reduce(
                DataFrame.unionByName, (self._read([commit]) for commit in commits)
            )
        return read_table(
            self._spark, [self._path(commit) for commit in commits], self._schema
        )

    def _commit(
        self, df: DataFrame, label: str, check: Validator | None = None
    ) -> DataFrame:
        next_number = (
            max((attempt.number for attempt in self._attempts()), default=0) + 1
        )
        commit = Commit(next_number, check_label(label))
        df.select(self._schema.names).write.partitionBy(self._partition_by).parquet(
            self._path(commit)
        )
        written_df = self._read([commit])
        if check:
            check(written_df)
        self._folder.mark(f"{commit.name}/{_COMMIT_MARKER}")
        return written_df

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [commit.label for commit in self._commits()]

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._commits())

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first commit."""
        return self._read(self._live())

    def superseded(self) -> list[str]:
        """Return the paths of replaced and abandoned writes, which no new reader will open."""
        live_commits = self._live()
        return [
            self._path(attempt)
            for attempt in self._attempts()
            if live_commits
            and attempt < live_commits[-1]
            and attempt not in live_commits
        ]


class VersionedTable(_CommittedTable):
    """A table that is fully replaced on each write. The next version may be computed from the current one."""

    def _live(self) -> list[Commit]:
        return self._commits()[-1:]

    def current_version(self) -> str | None:
        """Return the current version's directory name, or ``None`` before the first commit."""
        return next((commit.name for commit in self._live()), None)

    def overwrite(
        self, df: DataFrame, label: str = "version", check: Validator | None = None
    ) -> DataFrame:
        """Write the next version and return it. If ``check`` raises, the previous version stays current."""
        return self._commit(df, label, check)


class AppendOnlyTable(_CommittedTable):
    """An append-only table of named runs. Appending with an existing run name replaces that run's rows."""

    def _live(self) -> list[Commit]:
        commits = self._commits()
        base_indices = [
            index
            for index, commit in enumerate(commits)
            if commit.label.startswith(_BASE_PREFIX)
        ]
        return sorted(
            {
                commit.label: commit
                for commit in commits[max(base_indices, default=0) :]
            }.values()
        )

    def append(
        self, df: DataFrame, run: str, check: Validator | None = None
    ) -> DataFrame:
        """Append one run and return its rows. If ``check`` raises, the run is not committed."""
        if run.startswith(_BASE_PREFIX):
            raise ValueError(f"Names that start with {_BASE_PREFIX!r} are reserved.")
        return self._commit(df, run, check)

    def rebase(
        self, df: DataFrame, run: str, check: Validator | None = None
    ) -> DataFrame:
        """Like ``append``, but ``df`` replaces all earlier runs."""
        return self._commit(df, _BASE_PREFIX + run, check)

    def only_appended_after(self, num_commits: int) -> bool:
        """Return whether no later commit has replaced rows from the first ``num_commits`` commits."""
        labels = self.labels()
        return not any(
            label.startswith(_BASE_PREFIX) or label in labels[:num_commits]
            for label in labels[num_commits:]
        )

    def read_runs(self, runs: Collection[str]) -> DataFrame:
        """Read the current rows of the given runs."""
        return self._read([commit for commit in self._live() if commit.label in runs])


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the versioned table at ``path`` with ``df`` and return the new version, read back from storage."""
    return VersionedTable(df.sparkSession, path, df.schema).overwrite(df)
