"""Group near-duplicate texts using MinHash locality-sensitive hashing (LSH) over word shingles.

This tolerates more edits than matching SimHash fingerprints within a small Hamming distance, which fails once
about 1% of the words change.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from xxhash import xxh64_intdigest

from pollbook.llm.blocks import RecordBatches, Ragged, split_batches, split_words
from pollbook.operators.graphs import connected_components
from pollbook.session import materialize

_SHINGLE_WORDS = 3
_BANDS, _HASHES_PER_BAND = 20, 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_shingles(texts: pa.Array) -> Ragged:
    """Hash the shingle starting at each word of each text. Shingles at the end of a text are truncated."""
    words, word_ids = split_words(texts)
    word_bytes = pc.utf8_lower(words).cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)[
        word_ids.values
    ]
    hashes = word_hashes.copy()
    text_indices = word_ids.owners
    for shift in range(1, _SHINGLE_WORDS):
        hashes *= _HASH_MULTIPLIER
        hashes[:-shift] += word_hashes[shift:] * (
            text_indices[shift:] == text_indices[:-shift]
        )
    return Ragged(hashes, word_ids.bounds)


def group_near_duplicates(texts: DataFrame, key: str, within: str) -> DataFrame:
    """Return each unique ``key`` whose ``text`` has a near duplicate, with its cluster's smallest key as ``group``.

    Texts match when they share a ``within`` value and at least one band hash, and matches are transitive. The match
    probability is 99.8% at a Jaccard similarity of 0.8, 27% at 0.5 and 0.1% at 0.2. Columns must not contain nulls,
    and texts without words never match. Each LSH bucket links its texts to one representative, so large groups do
    not cause a quadratic number of pairs.
    """
    odd_hashes = [
        xxh64_intdigest(i.to_bytes(4)) | 1 for i in range(_BANDS * _HASHES_PER_BAND)
    ]
    multipliers = np.array(odd_hashes, np.uint64).reshape(_BANDS, _HASHES_PER_BAND)

    def compute_band_hashes(batches: RecordBatches) -> RecordBatches:
        for block in split_batches(batches, "text"):
            shingles = _hash_shingles(block["text"])
            non_empty = np.flatnonzero(shingles.sizes)
            band_hashes = np.zeros((len(non_empty), _BANDS), np.uint64)
            for (band, _), multiplier in np.ndenumerate(multipliers):
                min_hashes = np.minimum.reduceat(
                    shingles.values * multiplier, shingles.bounds[non_empty]
                )
                band_hashes[:, band] = (
                    band_hashes[:, band] * _HASH_MULTIPLIER + min_hashes
                )
            keys = block.select([key, within]).take(np.repeat(non_empty, _BANDS))
            yield keys.append_column(
                "band", pa.array(band_hashes.ravel().view(np.int64))
            )

    schema = texts.select(key, within, lit(None).cast("long").alias("band")).schema
    bands = materialize(
        texts.select(key, within, "text").mapInArrow(compute_band_hashes, schema),
        "bands",
    )
    buckets = bands.groupBy(within, "band").agg(
        F.min(key).alias("first"), count("*").alias("texts")
    )
    buckets = materialize(buckets.where(col("texts") > 1), "shared-bands")
    components = connected_components(
        bands.join(buckets, [within, "band"]).select(key, "first")
    )
    return components.select(col("node").alias(key), col("component").alias("group"))
