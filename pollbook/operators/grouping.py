"""Grouping-set, top-N and row-numbering helpers shared by the reports."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from pollbook.functions.labels import first_matching_label
from pollbook.session import materialize

# monotonically_increasing_id stores the row position in these low bits and the partition ID above them.
_POSITION_BITS = 33


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at several grains in one pass. The ``grain`` column distinguishes subtotals from real null keys."""
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )

    label = first_matching_label(
        **{
            name: F.grouping_id() == grouping_id(grain)
            for name, grain in grains.items()
        }
    )
    return df.groupingSets(list(grains.values()), *keys).agg(
        label.alias("grain"), *aggregates
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their row number in ``place``.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    value_columns = [name for name in df.columns if name not in keys]
    return df.select(*keys, row_number.alias("place"), *value_columns).where(
        col("place") <= n
    )


def with_global_row_number(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based global row number as ``place``, using a distributed sort and per-partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    position = col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_df.withColumn(
        "place", lit(list(offsets))[partition_id] + position + 1
    ).drop("_id")
