"""Tests for exact deduplication against Python and SQL reference implementations."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lower

from pollbook.llm import exact_dedup
from pollbook.llm.exact_dedup import (
    drop_copies,
    find_exact_duplicates,
    without_white_space,
)
from pollbook.llm.queries import exact_copies
from pollbook.llm.statements import EXACT_DUPLICATES_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    uses_python_workers,
    run_duckdb_query,
)

HOT_KEY_ROWS = [
    (doc_id, "hot " + " " * (doc_id % 3) + "text") for doc_id in range(100, 400)
]
SHARED_PREFIX_ROWS = [
    (doc_id, f"the same long beginning, then {doc_id // 2}")
    for doc_id in range(400, 700)
]


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


@pytest.mark.parametrize("ranges", [1, 2, 13])
def test_duplicate_groups_are_independent_of_range_boundaries(spark, ranges):
    rows = [
        *EDGE_CASE_ROWS,
        *HOT_KEY_ROWS,
        *SHARED_PREFIX_ROWS,
        (7, "Hot text"),
        (8, "hot\u00a0text"),
    ]
    assert collect_multiset(
        find_exact_duplicates(documents(spark, rows), ranges=ranges)
    ) == reference_dedup(rows)


def test_range_partitioning_avoids_skew_from_hot_keys_and_shared_prefixes(spark):
    corpus_df = documents(spark, HOT_KEY_ROWS + SHARED_PREFIX_ROWS)
    boundaries = exact_dedup._sample_range_boundaries(
        corpus_df, without_white_space, 10
    )
    partitioned_df = exact_dedup._partition_by_range(
        exact_dedup._normalise_contents(corpus_df, without_white_space), boundaries
    )
    assert max(collect_multiset(partitioned_df, "range").values()) < 120


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    corpus_df = documents(spark, EDGE_CASE_ROWS + HOT_KEY_ROWS)
    deduplicated_df = drop_copies(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [3, None, 4, 5, 5, -6, 2**62, 101]
    )


def test_supports_custom_normalization(spark):
    assert collect_multiset(
        drop_copies(documents(spark, [(2, "abc"), (1, "ABC")]), lower), "text"
    ) == {("ABC",): 1}


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    result_df = exact_copies(spark, sample(0.01))
    assert not uses_python_workers(result_df)
    assert_same_rows(
        result_df, run_duckdb_query(sample(0.01), "documents", EXACT_DUPLICATES_SQL)
    )
