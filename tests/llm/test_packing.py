"""Tests for sequence packing: token IDs round-trip exactly and sequence counts stay near the lower bound."""

import random
import zlib
from collections import Counter, defaultdict
from os import environ

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pollbook.llm import subwords
from pollbook.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from pollbook.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_sequences,
)
from pollbook.llm.queries import packed_sequences
from pollbook.llm.subwords import SubwordEncoder, read_tokenizer_definition
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count(plan):
    return sum(layout.sequences for layout in plan)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_despite_cache_eviction(file, monkeypatch):
    monkeypatch.setattr(subwords, "_WORDS_REMEMBERED", 100)
    definition = read_tokenizer_definition(f"{environ['TOKENIZER_DIR']}/{file}")
    encoder = SubwordEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(0)
    fragments = [
        *"aBéÜß1.,' \t\n\v\x1c\x85  ́İΣ你\U0001f600",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)
        ]
        ids = encoder.encode(pa.array(texts), end_id=7)
        actual = [row.tolist() for row in np.split(ids.values, ids.bounds[1:-1])]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_has_exactly_one_slot_per_chunk(counts):
    slot_counts = Counter()
    for num_sequences, lengths in plan_sequences(np.array([0, *counts])):
        assert 0 < sum(lengths.elements()) <= len(counts)
        slot_counts.update(
            {
                length: num_sequences * per_sequence
                for length, per_sequence in lengths.items()
            }
        )
    assert slot_counts == +Counter(dict(enumerate(counts, 1)))


def test_pattern_fitting_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = np.bincount([51, 27, 26, 23], [6000, 6000, 6000, 12000], 101).astype(
        int
    )
    histogram[46] = 3000
    histogram[23] -= 6000
    patterns = enumerate_exact_patterns(histogram)
    assert dict(
        zip(
            map(tuple, patterns.T),
            fit_repeat_counts(patterns, histogram).round(),
            strict=True,
        )
    ) == {
        (51, 26, 23): 6000,
        (46, 27, 27): 3000,
    }
    assert (
        count(plan_sequences(histogram)) == 9000 < count(best_fit_decreasing(histogram))
    )


@pytest.mark.parametrize("capacity", [64, 5001])
def test_sequences_preserve_token_ids_of_edge_case_documents(spark, capacity):
    rows = (
        EDGE_CASE_ROWS
        + [(10 + size, "a " * size) for size in (62, 63, 64, 127)]
        + [(n, generate_text(n, n)) for n in range(40)]
    )
    packed_df = pack_pieces(chunk_documents(documents(spark, rows), capacity), capacity)
    assert collect_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(reference_chunks(rows, capacity))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, capacity)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_duplicate_chunks_get_distinct_slots_and_extra_columns_are_preserved(spark):
    chunks_df = (
        with_conflicting_columns(spark.range(1000))
        .drop("id")
        .withColumns({"length": lit(3), "offset": lit(-1)})
    )
    packed_df = pack_pieces(chunks_df, 10)
    assert validate_and_count_sequences(packed_df, 10) == 334
    assert collect_multiset(packed_df, "row") == {("extra",): 1000}
    with pytest.raises(ValueError, match="1000 pieces"):
        pack_pieces(chunks_df, 2)


def test_empty_input_returns_no_chunks(spark):
    assert pack_pieces(chunk_documents(documents(spark, []))).isEmpty()


def test_query_packs_within_two_percent_of_lower_bound(spark, sample):
    chunks = list(
        reference_chunks(
            read_stored_rows(sample(0.001), "documents", "doc_id", "text"), 2048
        )
    )
    packed_df = packed_sequences(spark, sample(0.001))
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.02 * sum(chunk[3] for chunk in chunks) / 2048 + 1
    )
