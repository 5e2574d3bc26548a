"""Mix sources to target weights by Poisson resampling. Uses Spark's built-in functions only.

Each document's copy count is drawn from a Poisson distribution whose mean is the sampling rate of its source.
The draw evaluates the inverse CDF at a hash of the document, so it needs no coordination between rows:
a large source is never collected in one place, and task retries are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pollbook.llm.documents import row_key, get_shuffle_partitions, text_or_empty
from pollbook.session import materialize

# Counts more than this many standard deviations from the mean have a probability below the hash's resolution.
_POISSON_TAIL_STDDEVS = 10
_FRACTION_BITS = 53
_COPIES_PER_CHUNK = 128


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a signed 64-bit hash onto [0, 1), preserving order."""
    return (
        shiftright(hash_value, 64 - _FRACTION_BITS) / float(1 << _FRACTION_BITS) + 0.5
    )


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    if any(not 0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    map_args = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    source_weight = try_element_at(
        create_map(*map_args).cast("map<string,double>"), col("source")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        zeroifnull(source_weight)
    )


def compute_source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, its ``target_weight`` in the mix and its sampling ``rate``.

    ``weights`` are normalised over the sources present, and unlisted sources get weight 0. By default a source's
    weight is its size raised to ``exponent``. The expected size of the mix is ``epochs`` times the corpus size.
    A document's ``size`` defaults to its code point count plus one for end of text; a null size counts as 0.
    A null source is treated as a regular source.
    """
    if epochs < 0:
        raise ValueError("epochs must not be negative.")
    size = length(text_or_empty()) + 1 if size is None else size
    weight = F.pow("size", exponent) if weights is None else _configured_weight(weights)
    sources = documents.groupBy("source").agg(zeroifnull(F.sum(size)).alias("size"))
    sources = materialize(
        sources.withColumn("weight", when(col("size") > 0, weight).otherwise(0.0)),
        "sources",
    )
    corpus_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = zeroifnull(try_divide(target_weight * (epochs * (corpus_size or 0)), "size"))
    return sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF as the array ``cumulative``, starting at the count ``fewest``.

    Each probability is the previous one times ``rate / count``. The products are accumulated in log space and
    normalised at the end, so large rates do not overflow a double.
    """
    tail_width = _POISSON_TAIL_STDDEVS * (sqrt("rate") + 1)
    counts = (
        rates.where(col("rate") > 0)
        .withColumn("fewest", greatest(floor(col("rate") - tail_width), lit(0)))
        .withColumn(
            "count", explode(sequence("fewest", ceil(col("rate") + tail_width)))
        )
    )
    source_window = Window.partitionBy("source")
    log_ratio = when(
        col("count") > col("fewest"), log(col("rate") / col("count"))
    ).otherwise(0.0)
    return (
        counts.withColumn(
            "mass", exp(F.sum(log_ratio).over(source_window.orderBy("count")))
        )
        .withColumn(
            "below",
            F.sum("mass").over(source_window.orderBy("count"))
            / F.sum("mass").over(source_window),
        )
        .groupBy("source", "fewest")
        .agg(sort_array(collect_list("below")).alias("cumulative"))
    )


def _has_high_rate() -> Column:
    return col("fewest") > 0


def _explode_copies(with_counts: DataFrame, has_high_rates: bool) -> DataFrame:
    """Explode to one row per ``copy``. High-rate documents are repartitioned in chunks to avoid task skew."""
    last_copy = col("copies") - 1
    chunks = with_counts.withColumn(
        "first",
        explode(
            when(last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_CHUNK)))
        ),
    )
    if has_high_rates:
        num_partitions = get_shuffle_partitions(with_counts.sparkSession)
        chunks = chunks.where(~_has_high_rate()).union(
            chunks.where(_has_high_rate()).repartition(num_partitions, "draw", "first")
        )
    return chunks.withColumn(
        "copy",
        explode(
            sequence("first", least(col("first") + _COPIES_PER_CHUNK - 1, last_copy))
        ),
    )


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Repeat each document a Poisson number of times, using the ``rate`` of its ``source``, and shuffle all copies.

    Returns the columns of ``documents``. If ``numbered``, adds a zero-based ``copy`` index and the ``shuffle_key``
    that orders all partitions, replacing any existing columns with those names. The draw depends only on ``seed``,
    id and text, so duplicate rows each get the same number of copies. Null ids and texts are sampled normally.
    Sources without a positive rate are dropped, and empty input returns no rows.
    """
    # Materialize so Spark knows the size: it can broadcast a few sources, or split skewed ones when there are many.
    cdfs = materialize(_build_poisson_cdfs(rates), "distributions")
    hashed = documents.select(
        struct("*").alias("row"),
        col("source").alias("origin"),
        xxhash64(lit(seed), row_key()).alias("draw"),
    )
    num_copies = col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= _hash_to_unit_interval(col("draw")))
    )
    with_counts = hashed.join(cdfs, col("origin").eqNullSafe(col("source"))).withColumn(
        "copies", num_copies
    )
    exploded = _explode_copies(
        with_counts, has_high_rates=not cdfs.where(_has_high_rate()).isEmpty()
    )
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    added_cols = ["copy", "shuffle_key"] if numbered else []
    input_cols = [
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_cols
    ]
    # Keys are uniformly distributed, so equal-width range partitions give a global order without a sampling pass.
    return (
        exploded.select("row", "copy", xxhash64("draw", "copy").alias("shuffle_key"))
        .repartitionById(
            num_partitions,
            floor(_hash_to_unit_interval(col("shuffle_key")) * num_partitions).cast(
                "int"
            ),
        )
        .sortWithinPartitions("shuffle_key")
        .select(*input_cols, *added_cols)
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample each source to its target weight. See ``compute_source_rates`` and ``resample_documents``."""
    return resample_documents(
        documents,
        compute_source_rates(documents, weights, exponent, epochs, size),
        seed,
        numbered,
    )
