"""Pick the newest or first rows of a key without gathering the key's rows in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

from pollbook.session import prepare_for_join

# Of two answers to one poll, the one that arrived later has the higher id and wins.
CAPTURE_ORDER = ("captured_at", "capture_id")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pick: Callable[[Column, Column], Column],
) -> DataFrame:
    rest = struct([name for name in rows.columns if name not in keys])
    picked = rows.groupBy(*keys).agg(pick(rest, struct(*order)).alias("_row"))
    return picked.select(*keys, "_row.*").select(rows.columns)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The one row of each key that is lowest in ``order``."""
    return _select_row_per_key(rows, keys, order, min_by)


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = CAPTURE_ORDER
) -> DataFrame:
    """The one row of each key that is highest in ``order``."""
    return _select_row_per_key(rows, keys, order, max_by)


def get_latest_capture(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("captured_at",)
) -> DataFrame:
    """All rows of each key's newest capture, repeats included, so a shorter list replaces a longer one.

    A window would sort the whole history of a key in one task. Here the maximum is combined before the
    shuffle from the key and order columns alone, and the semi join can be split if one capture is huge.
    """
    if len(order) == 1:
        newest = rows.groupBy(*keys).agg(F.max(order[0]).alias(order[0]))
    else:
        newest = (
            rows.groupBy(*keys)
            .agg(F.max(struct(*order)).alias("_newest"))
            .select(*keys, "_newest.*")
        )
    return rows.join(
        prepare_for_join(newest, "newest"), [*keys, *order], "left_semi"
    ).select(rows.columns)
