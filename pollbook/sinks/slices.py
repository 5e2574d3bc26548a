"""A date-partitioned Parquet table that supports replacing individual slices within a partition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from pollbook.folders import HadoopDirectory
from pollbook.session import prepare_for_join
from pollbook.sinks.commits import VersionedTable
from pollbook.sources.tables import empty_table, read_table

_CREATED = "_CREATED"
_STAGING_DIR = "_staged"


class SlicedTable:
    """A table of slices, where a slice is the rows sharing a key and date, such as one day's ranked list.

    Partitioning by slice would create millions of small files, so the table is partitioned by date and replacing
    a slice rewrites its partition. Rewritten partitions are staged first: if a job fails while Spark swaps the
    partition directories, readers fall back to the staged copy and the next write republishes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str,
        keys: Sequence[str],
    ):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._schema = schema
        self._day = day
        self._slice = [*keys, day]
        self._staged = VersionedTable(spark, f"{path}/{_STAGING_DIR}", schema)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.has(_CREATED)

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.exists():
            self._overwrite_days(self._clustered(df))
            self._folder.mark(_CREATED)

    def read(
        self, where: Column | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table. Filtering on the date column enables partition pruning."""
        paths = [self._folder.path] if self._folder.has("") else []
        df = read_table(self._spark, paths, self._schema)
        if self._missing_receipt():
            staged_df = self._staged.read()
            df = df.where(~col(self._day).isin(self._days(staged_df))).unionByName(
                staged_df
            )
        return (df if where is None else df.where(where)).select(
            *(columns or self._schema.names)
        )

    def replace_slices(self, df: DataFrame) -> None:
        """Overwrite every slice that has rows in ``df``. This operation is idempotent."""
        self._publish_staged()
        days = self._days(df)
        if not days:
            return
        slice_keys_df = prepare_for_join(
            df.select(self._slice).distinct(), "touched-slices"
        )
        unchanged_df = self._read_days(days).join(
            slice_keys_df, self._slice, "left_anti"
        )
        self._staged.overwrite(
            self._clustered(unchanged_df.unionByName(df.select(self._schema.names)))
        )
        self._publish_staged()

    def superseded(self) -> list[str]:
        """Return the paths of old, already published staging data for a retention policy to delete."""
        return self._staged.superseded()

    def _days(self, df: DataFrame) -> list[date]:
        # Safe to collect: the result has one value per date, regardless of the row count.
        return df.agg(collect_set(self._day)).first()[0]

    def _read_days(self, days: Sequence[date]) -> DataFrame:
        # Pass explicit partition paths so Spark does not list the entire table.
        partition_dirs = (f"{self._day}={day}" for day in days)
        paths = [
            f"{self._folder.path}/{name}"
            for name in partition_dirs
            if self._folder.has(name)
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        # Rebalancing keeps the file count per date low while splitting partitions too large for one task.
        return df.hint("rebalance", self._day).sortWithinPartitions(
            self._day, *self._slice[:-1]
        )

    def _overwrite_days(self, df: DataFrame) -> None:
        writer = df.select(self._schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(self._day).parquet(self._folder.path)

    def _missing_receipt(self) -> str | None:
        version = self._staged.current_version()
        marker_path = f"{_STAGING_DIR}/{version}/_PUBLISHED"
        return marker_path if version and not self._folder.has(marker_path) else None

    def _publish_staged(self) -> None:
        if marker_path := self._missing_receipt():
            self._overwrite_days(self._staged.read())
            self._folder.mark(marker_path)
