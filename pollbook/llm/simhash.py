"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in even fewer within one of their segments (Norouzi et al., "Fast
Search in Hamming Space with Multi-Index Hashing", 2012). Each fingerprint therefore probes a small Hamming ball
around each of its segments, and the matches are verified on all 64 bits. The search is exact.
"""

from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    posexplode,
)
from xxhash import xxh64_digest

from pollbook.llm.documents import filter_documents_by_key, row_key, text_or_empty
from pollbook.operators.graphs import connected_components
from pollbook.session import prepare_for_join, materialize, repartition_if_small

_FINGERPRINT_BITS = 64
_HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    digests = np.fromiter(map(xxh64_digest, shingles, repeat(_HASH_SEED)), "S8")
    bit_counts = (
        np.unpackbits(digests.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(digests) // 2).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed long: the bitwise majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A null text or one without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ),
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def _mask(bits: Sequence[int]) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return all XOR masks that flip up to ``radius`` of the given ``bits``."""
    return [
        _mask(flipped)
        for count in range(radius + 1)
        for flipped in combinations(bits, count)
    ]


def _masks_for_segment(masks: list[list[int]]) -> Column:
    return from_json(lit(str(masks)), "array<array<long>>")[col("segment")]


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segments: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Return every (``fingerprint``, ``other``) pair within Hamming distance ``max_distance`` at least once.

    Input fingerprints must be distinct. To handle skew, buckets larger than ``bucket_limit`` are not scanned:
    their probes also flip the bits outside the segment and look up full fingerprints. This finds the same pairs
    at a cost per probe that is independent of bucket size.
    """
    if not (
        0 <= max_distance < _FINGERPRINT_BITS and 1 <= segments <= _FINGERPRINT_BITS
    ):
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}, and segments from 1 to {_FINGERPRINT_BITS}."
        )
    bit_ranges = [
        range(
            _FINGERPRINT_BITS * index // segments,
            _FINGERPRINT_BITS * (index + 1) // segments,
        )
        for index in range(segments)
    ]
    # Pigeonhole principle: exceeding the radius in every segment requires at least max_distance + 1 differing bits.
    segment_masks = [
        _hamming_ball_masks(bits, (max_distance - index) // segments)
        for index, bits in enumerate(bit_ranges)
    ]

    fingerprint_col = col("fingerprint")
    buckets = array(*(fingerprint_col.bitwiseAND(_mask(bits)) for bits in bit_ranges))
    entries = fingerprints.select(
        "fingerprint", posexplode(buckets).alias("segment", "bucket")
    )
    join_keys = ["segment", "bucket"]
    skewed_buckets = materialize(
        entries.groupBy(join_keys).count().where(col("count") > bucket_limit),
        "crowded-buckets",
    )
    # Probe only from the higher bucket to the lower one, so each pair of buckets is compared once.
    probes = (
        entries.withColumn("flips", explode(_masks_for_segment(segment_masks)))
        .where(col("bucket").bitwiseXOR(col("flips")) <= col("bucket"))
        .withColumn("bucket", col("bucket").bitwiseXOR(col("flips")))
    )
    unskewed_entries = entries.join(
        skewed_buckets, join_keys, "left_anti"
    ).withColumnRenamed("fingerprint", "other")
    matches = probes.join(unskewed_entries, join_keys).select(
        "fingerprint", "flips", "other"
    )
    if not skewed_buckets.isEmpty():
        outside_masks = [
            _hamming_ball_masks(
                [bit for bit in range(_FINGERPRINT_BITS) if bit not in bits],
                max_distance,
            )
            for bits in bit_ranges
        ]
        remaining_distance = max_distance - bit_count("flips")
        eligible_masks = F.filter(
            _masks_for_segment(outside_masks),
            lambda mask: bit_count(mask) <= remaining_distance,
        )
        skewed_matches = (
            probes.join(skewed_buckets, join_keys, "left_semi")
            .repartition("fingerprint")
            .withColumn("more", explode(eligible_masks))
            .select(
                "fingerprint",
                "flips",
                fingerprint_col.bitwiseXOR(col("flips"))
                .bitwiseXOR(col("more"))
                .alias("other"),
            )
            .join(
                fingerprints.select(fingerprint_col.alias("other")),
                "other",
                "left_semi",
            )
        )
        matches = matches.unionByName(skewed_matches)
    is_within_distance = (
        bit_count(fingerprint_col.bitwiseXOR(col("other"))) <= max_distance
    )
    return matches.where(
        is_within_distance & ((col("flips") != 0) | (col("other") < fingerprint_col))
    ).select("fingerprint", "other")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    texts = repartition_if_small(
        documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    )
    return materialize(
        texts.select(
            "key", fingerprint(col("text"), shingle_words).alias("fingerprint")
        ),
        "simhash",
    )


def _cluster_fingerprints(
    fingerprinted: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the smallest row key in its connected component, as ``leader``."""
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "fingerprints",
    )
    components = connected_components(
        find_hamming_pairs(distinct_fingerprints, max_distance, segments)
    )
    labelled = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "key", coalesce("component", "fingerprint").alias("component")
    )
    representatives = labelled.groupBy("component").agg(F.min("key").alias("leader"))
    return labelled.join(
        prepare_for_join(representatives, "leaders"), "component"
    ).select("fingerprint", "leader")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and components are
    transitive. Texts without words share fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, a shared id does not connect rows, and ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input returns no rows. Fingerprints are deduplicated before
    the search, so a large group of exact duplicates adds no pairs.
    """
    fingerprinted = _fingerprint_documents(documents, shingle_words)
    labelled = fingerprinted.join(
        _cluster_fingerprints(fingerprinted, max_distance, segments), "fingerprint"
    )
    return labelled.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_copies(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 2,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, with its columns unchanged."""
    clusters = _cluster_fingerprints(
        _fingerprint_documents(documents, shingle_words), max_distance, segments
    )
    return filter_documents_by_key(documents, clusters.select("leader").distinct())
