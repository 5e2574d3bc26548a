"""Check SimHash clusters against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from pollbook.llm.queries import near_copies
from pollbook.llm.simhash import (
    drop_near_copies,
    find_near_duplicates,
    find_hamming_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    read_stored_rows,
)


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_doc_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    return Counter(
        (row[0], fingerprint, min_doc_ids.get(label))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    )


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_limit"),
    [(2, 2, 256), (2, 2, 3), (2, 2, 0), (3, 2, 256), (2, 4, 5), (0, 2, 9)],
)
def test_hamming_pairs_are_exact_regardless_of_bucket_skew(
    spark, max_distance, segments, bucket_limit
):
    rng = random.Random(1)
    bit_positions = [0, 1, 15, 16, 30, 31, 32, 33, 47, 48, 62, 63]
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
        for _ in range(300)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_pairs(
        fingerprints_df, max_distance, segments, bucket_limit
    ).collect()
    assert {frozenset(endpoint % 2**64 for endpoint in edge) for edge in edges} == {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }


def test_edge_case_rows_and_edit_chains_match_reference_clusters(spark):
    words = generate_text(0, 700).split()
    rows = EDGE_CASE_ROWS + [
        (100 + start, " ".join(words[start:])) for start in range(60)
    ]
    expected = reference_clusters(rows)
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )

    deduplicated_df = drop_near_copies(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, rows).columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        {(component_id,) for _, _, component_id in expected}
    ) + Counter([(5,)])


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_reference(spark, sample):
    expected = reference_clusters(
        read_stored_rows(sample(0.001), "documents", "doc_id", "text")
    )
    actual = collect_multiset(near_copies(spark, sample(0.001)))
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
