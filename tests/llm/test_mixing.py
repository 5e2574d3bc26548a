"""Tests for Poisson resampling: exact inverse-CDF counts, source proportions and global ordering."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from pollbook.llm.documents import row_key
from pollbook.llm.mixing import mix_sources, resample_documents, compute_source_rates
from pollbook.llm.queries import mixed_sources
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    uses_python_workers,
)


def make_corpus(spark, **sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(doc_id, "nine long", name) for doc_id, name in enumerate(sources)],
        source=pa.string(),
    )


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_of_row_hashes_at_small_and_large_rates(
    spark,
):
    rates = {"rare": 0.05, "even": 1.0, "huge": 2000.0}
    corpus_df = make_corpus(spark, rare=300, even=300, huge=5, unrated=5)
    mixed_df = resample_documents(
        corpus_df,
        spark.createDataFrame(list(rates.items()), "source string, rate double"),
        seed=3,
    )
    hashed_rows = (
        corpus_df.where("source != 'unrated'")
        .select("doc_id", "source", xxhash64(lit(3), row_key()))
        .collect()
    )
    assert collect_multiset(mixed_df, "doc_id", "copy") == Counter(
        (doc_id, copy)
        for doc_id, source, row_hash in hashed_rows
        for copy in range(poisson_quantile(rates[source], row_hash / 2**64 + 0.5))
    )


def test_mix_matches_source_weights_and_is_globally_shuffled(spark):
    corpus_df = make_corpus(spark, hot=6000, small=500, unwanted=500)
    mixed_rows = (
        mix_sources(corpus_df, {"hot": 1, "small": 3, "absent": 9}, epochs=2)
        .select("source", "shuffle_key")
        .collect()
    )
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"hot": 3500, "small": 10500}, rel=0.05
    )
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row.shuffle_key)
    assert sum(row.source == "hot" for row in mixed_rows[:1000]) == pytest.approx(
        250, abs=50
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    rates = {
        row.source: tuple(row)[1:]
        for row in compute_source_rates(
            make_corpus(spark, large=90, small=10)
        ).collect()
    }
    assert rates == {
        "large": pytest.approx((900, 0.75, 5 / 6)),
        "small": pytest.approx((100, 0.25, 2.5)),
    }


def test_mix_depends_on_seed_but_not_partitioning(spark):
    corpus_df = make_corpus(spark, one=200, other=50)
    baseline = collect_multiset(mix_sources(corpus_df), "doc_id", "shuffle_key")
    assert baseline == collect_multiset(
        mix_sources(corpus_df.repartition(7)), "doc_id", "shuffle_key"
    )
    assert baseline != collect_multiset(
        mix_sources(corpus_df, seed=1), "doc_id", "shuffle_key"
    )


def test_mixes_edge_case_rows_with_null_source(spark):
    corpus_df = documents(
        spark, [(*row, None) for row in EDGE_CASE_ROWS], source=pa.string()
    )
    mixed_df = mix_sources(corpus_df, {None: 1}, epochs=20)
    assert mixed_df.columns == [
        name for name in corpus_df.columns if name != "copy"
    ] + ["copy", "shuffle_key"]
    assert collect_multiset(mixed_df.where("copy = 0"), "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    )


def test_empty_input_or_zero_weight_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(make_corpus(spark)).isEmpty()
    assert mix_sources(make_corpus(spark, one=3), {"one": 0}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_corpus(spark, one=3), {"one": -1})


def test_query_approximately_preserves_corpus_size(spark, sample):
    mixed_df = mixed_sources(spark, sample(0.01))
    assert not uses_python_workers(mixed_df)
    assert mixed_df.count() == pytest.approx(
        spark.read.parquet(f"{sample(0.01)}/documents.parquet").count(), rel=0.12
    )
