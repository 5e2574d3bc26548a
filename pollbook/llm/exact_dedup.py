"""Exact deduplication by sorting the normalised bytes. Uses Spark's built-in functions only.

The corpus is range-partitioned on sampled boundaries, Spark's external sort makes equal contents adjacent, and
each row is compared in full with the previous one. Equality is never decided by a hash.

A boundary is a content prefix, followed by a hash of the full content and a hash of the row's id. It stays short,
and it can fall between texts with a common prefix or inside a large duplicate group, so partitions stay balanced
even on skewed data. Groups that span a boundary are merged by comparing the first row of each part.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    lag,
    length,
    lit,
    replace,
    row_number,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from pollbook.llm.documents import (
    filter_documents_by_key,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
)
from pollbook.session import prepare_for_join, materialize

Normaliser = Callable[[Column], Column]

_WHITESPACE_CHARS = " \t\n\v\f\r"
_BOUNDARY_PREFIX_BYTES = 16
_SAMPLES_PER_RANGE = 32


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return reduce(lambda acc, char: replace(acc, lit(char)), _WHITESPACE_CHARS, text)


def _normalise_contents(documents: DataFrame, normalise: Normaliser) -> DataFrame:
    """Return each row's normalised ``content``, partitioning key (``position``) and retention priority (``claim``)."""
    priority = struct(
        (-length(text_or_empty())).alias("shortness"), row_key().alias("key")
    )
    contents = documents.select(
        priority.alias("claim"),
        normalise(text_or_empty()).cast("binary").alias("content"),
    )
    prefix = format_string(
        "%s.%016x.",
        F.hex(substring("content", 1, _BOUNDARY_PREFIX_BYTES)),
        xxhash64("content"),
    )
    return contents.withColumn("stem", prefix).withColumn(
        "position", concat("stem", F.hex(xxhash64("claim")))
    )


def _sample_range_boundaries(
    documents: DataFrame, normalise: Normaliser, ranges: int
) -> list[str]:
    fraction = min(1.0, ranges * _SAMPLES_PER_RANGE / max(documents.count(), 1))
    sample = _normalise_contents(documents.sample(fraction, seed=0), normalise).select(
        "position"
    )
    positions = sorted(row.position for row in sample.collect())
    return sorted(
        {positions[len(positions) * i // ranges] for i in range(1, ranges) if positions}
    )


def _partition_by_range(contents: DataFrame, boundaries: list[str]) -> DataFrame:
    """Partition rows by ``range``. ``is_cut`` flags rows that may have duplicates in another range."""
    bounds = split(lit(",".join(["", *boundaries, "~"])), ",")
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def bisect(low: Column, step: Column) -> Column:
        return when(get(bounds, low + step) <= col("position"), low + step).otherwise(
            low
        )

    spans_lower, spans_upper = (
        get(bounds, col("range") + offset).startswith(col("stem")) for offset in (0, 1)
    )
    return (
        contents.withColumn("range", aggregate(steps, lit(0), bisect))
        .select(
            "range", "claim", "content", (spans_lower | spans_upper).alias("is_cut")
        )
        .repartitionById(len(boundaries) + 1, "range")
    )


def _runs(partitioned: DataFrame) -> DataFrame:
    """Find runs of consecutive equal contents. Only the first row of an ``is_cut`` run retains its content."""
    content_window = Window.partitionBy("range").orderBy("content", "claim")
    flagged = partitioned.withColumns(
        {
            "opens_run": ~col("content").eqNullSafe(
                lag("content").over(content_window)
            ),
            "place": row_number().over(content_window),
        }
    ).withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("opens_run") & col("is_cut"), col("content")),
        }
    )
    run_window = Window.partitionBy("range", "run")
    with_run_id = flagged.withColumn(
        "run", count_if("opens_run").over(Window.partitionBy("range").orderBy("place"))
    )
    return with_run_id.withColumns(
        {
            "run_claim": F.min("claim").over(run_window),
            "run_size": count("*").over(run_window),
        }
    )


def _group_duplicates(
    documents: DataFrame, normalise: Normaliser, ranges: int | None
) -> DataFrame:
    boundaries = _sample_range_boundaries(
        documents, normalise, ranges or get_shuffle_partitions(documents.sparkSession)
    )
    runs = materialize(
        _runs(
            _partition_by_range(_normalise_contents(documents, normalise), boundaries)
        ),
        "runs",
    )
    # Each content has at most one run per range, which bounds the size of this window.
    group_window = Window.partitionBy("content")
    merged_runs = runs.where(col("content").isNotNull()).select(
        "range",
        "run",
        F.min(struct("claim", "range")).over(group_window).alias("best"),
        F.sum("run_size").over(group_window).alias("group_size"),
    )
    return runs.join(
        prepare_for_join(merged_runs, "cut-runs"), ["range", "run"], "left"
    ).select(
        "claim.key",
        coalesce("best.claim", "run_claim")["key"]["doc_id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("opens_run") & (coalesce("best.range", "range") == col("range"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = without_white_space,
    ranges: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content's ``text_sha256`` for each input row.

    Among texts that are equal after ``normalise``, the one with the most code points is kept. Ties go to the
    smallest id, with null ids last. Null texts are treated as empty. Identical rows are all counted, and exactly
    one row per group is ``kept``. Other columns are ignored, and empty input returns no rows.
    ``ranges`` defaults to the session's shuffle partitions; about 32 short keys are sampled per range.
    """
    return _group_duplicates(documents, normalise, ranges).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_copies(
    documents: DataFrame,
    normalise: Normaliser = without_white_space,
    ranges: int | None = None,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all columns unchanged."""
    return filter_documents_by_key(
        documents,
        _group_duplicates(documents, normalise, ranges).where("kept").select("key"),
    )
