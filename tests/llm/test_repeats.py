"""Check repeated-passage removal against brute-force window counts, and suffix sorting against Python's sort."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from pollbook.llm import repeats
from pollbook.llm.queries import repeated_passages
from pollbook.llm.repeats import remove_repeats
from pollbook.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    read_stored_rows,
)


def reference_remove_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + window]
        for _, data in texts
        for start in range(len(data) - window + 1)
    )
    for doc_id, data in texts:
        is_repeated = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                is_repeated[start : start + window] = True
        spans = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), tuple(map(tuple, spans)), np.frombuffer(
            data, np.uint8
        )[~is_repeated].tobytes()


def assert_matches_reference(spark, rows, window, **kwargs):
    actual = remove_repeats(documents(spark, rows), window, **kwargs).collect()
    assert Counter(
        (*row[:2], tuple(map(tuple, row.removed)), row.kept) for row in actual
    ) == Counter(reference_remove_repeats(rows, window))


@pytest.mark.parametrize("length", [1, 64, 150])
def test_sorts_suffixes_with_long_common_prefixes(length):
    rng = np.random.default_rng(length)
    suffixes = rng.choice(
        np.array([0, 1, 255], np.uint8), (2000, length), p=[0.01, 0.98, 0.01]
    )
    order, lcp_lengths = sort_suffixes(suffixes)
    sorted_suffixes = [suffixes[index].tobytes() for index in order]
    assert sorted(order) == list(range(2000)) and sorted_suffixes == sorted(
        sorted_suffixes
    )
    assert lcp_lengths.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]


def test_edge_case_rows_and_repeat_boundaries_match_reference(spark):
    passage = generate_text(1, 100)
    other_passage = generate_text(2, 100)
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"A{passage[:199]}B"),
        (21, f"C{passage[:199]}D{passage[300:500]}"),
        (22, passage[300:500]),
        (23, other_passage[:150]),
        (24, other_passage[150:300]),
        (25, other_passage[:300]),
        (26, "z" * 200),
        (27, "y" * 201),
        (28, f"é{generate_text(3, 50)}é|ũ{generate_text(3, 50)}è"),
        *[(None, generate_text(4, 40))] * 2,
        (29, "\x00" * 150 + generate_text(5, 20)),
    ]
    assert_matches_reference(spark, rows, 200)


@pytest.mark.parametrize(
    ("window", "bucket_limit"),
    [(8, 1000), (24, 1000), (24, 3), (200, 1000), (200, 1), (200, 9)],
)
def test_overlapping_excerpts_match_reference_regardless_of_bucket_splitting(
    spark, window, bucket_limit
):
    rng = random.Random(window)
    shared_text = "".join(rng.choices("ab\x00", k=10 * window))

    def random_excerpt():
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.randrange(2 * window)] + generate_text(
            rng.random(), rng.randrange(3)
        )

    rows = [
        (doc_id, "".join(random_excerpt() for _ in range(rng.randrange(5))))
        for doc_id in range(60)
    ]
    assert_matches_reference(spark, rows, window, bucket_limit=bucket_limit)


def test_rebatching_never_splits_a_bucket(monkeypatch):
    monkeypatch.setattr(repeats, "_SUFFIXES_AT_ONCE", 2)
    batches = (
        pa.record_batch({"bucket": buckets})
        for buckets in ([1, 1], [1, 2], [2, 3], [3])
    )
    assert [
        batch["bucket"].to_pylist() for batch in repeats._rebatch_by_bucket(batches)
    ] == [[1, 1, 1], [2, 2], [3, 3]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_reference(spark, sample):
    expected = reference_remove_repeats(
        read_stored_rows(sample(0.001), "documents", "doc_id", "text"), 200
    )
    assert collect_multiset(repeated_passages(spark, sample(0.001))) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )
