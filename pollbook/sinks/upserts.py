"""A keyed table that receives upserts from streaming micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollbook.sinks.commits import Commit, AppendOnlyTable

_INITIAL_LABEL = "opening"


def _get_batch_ids(commit: Commit) -> range:
    first_id, _, last_id = commit.label.removeprefix("batches-").partition("-")
    return (
        range(-1, 0)
        if commit.label == _INITIAL_LABEL
        else range(int(first_id), int(last_id) + 1)
    )


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table: each batch stores only its changes, and ``merge`` reduces them to one row per key.

    Changes are compacted into a single commit every ``compact_every`` batches, and again at each power of that
    number. Each row is therefore rewritten a logarithmic number of times. The initial load is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._merge = merge
        self._compact_every = compact_every

    def _live(self) -> list[Commit]:
        active_commits: list[Commit] = []
        for commit in self._commits():
            while (
                active_commits
                and _get_batch_ids(active_commits[-1]).start
                >= _get_batch_ids(commit).start
            ):
                active_commits.pop()
            active_commits.append(commit)
        return active_commits

    def _store(self, df: DataFrame, label: str) -> None:
        self.append(
            df.hint("rebalance", *self._partition_by) if self._partition_by else df,
            label,
        )

    def open_with(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load if the table does not already exist."""
        if not self.exists():
            self._store(df, _INITIAL_LABEL)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Batches arrive in ID order, so an already committed ID is skipped as a replay."""
        active_commits, num_batches = self._live(), 1
        if active_commits and batch_id < _get_batch_ids(active_commits[-1]).stop:
            # Consume the batch anyway: a stateful query only commits its state when the batch is evaluated.
            changes_df.write.format("noop").mode("append").save()
            return
        while (batch_id + 1) % (num_batches * self._compact_every) == 0:
            num_batches *= self._compact_every
        first_id = batch_id + 1 - num_batches
        if to_compact := [
            commit
            for commit in active_commits
            if _get_batch_ids(commit).start >= first_id
        ]:
            changes_df = self._merge(
                self._read(to_compact).unionByName(
                    changes_df.select(self._schema.names)
                )
            )
        self._store(changes_df, f"batches-{first_id}-{batch_id}")

    def read(
        self, keys: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return one merged row per key, optionally restricted to ``keys``. Use ``where`` for partition pruning."""
        df = super().read() if where is None else super().read().where(where)
        return self._merge(
            df if keys is None else df.join(keys, keys.columns, "left_semi")
        )
