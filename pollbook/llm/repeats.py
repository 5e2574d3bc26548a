"""Remove every passage that occurs twice in a corpus, exactly, with a distributed sparse suffix array.

A *window* is a string of the minimum length. Each window picks an *anchor* inside itself by its content alone
(a minimizer), so equal windows pick the same one, and a run of neighbouring windows shares it. Only the suffixes
at anchors are sorted, one in about 75 for windows of 200 bytes.

1. Suffixes go to buckets by a hash of their first bytes, their *core*. One that is alone in its bucket needs no
   sorting: its windows are unique, and its text is never shuffled to a sorter.
2. The other suffixes travel with the bytes of their windows, and are sorted forwards and backwards from the anchor.
   Two windows are equal exactly if both common prefixes reach far enough. No hash decides that.
3. Every window that was not shown to be unique is cut out of its document.

A bucket that is too crowded for one task is split into single windows, which are bucketed by all their bytes.
"""

from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh64_intdigest

from pollbook.llm.blocks import RecordBatches, Ragged, split_batches, ragged_from_binary
from pollbook.llm.documents import row_key, text_or_empty
from pollbook.llm.suffix_sort import sort_suffixes
from pollbook.session import materialize, repartition_if_small

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_POSITIONS_IN_CACHE = 1 << 15
_BLOCK_BYTES = 1 << 20
_SUFFIXES_AT_ONCE = 1 << 15
_MAX_SKEWED_BUCKETS = 1 << 20


class _AnchorRuns(NamedTuple):
    """The windows from ``start`` to before ``end`` of a ``text`` share an ``anchor``. Places count within a block."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray


def _core_length(window: int) -> int:
    return max(_NGRAM_BYTES, window // 4)


def _core_positions_per_window(window: int) -> int:
    """The number of places in a window at which a whole core fits."""
    return window - _core_length(window) + 1


def _iter_minimizers(grams: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """The places at which the smallest hash among the next ``reach`` moves, above the places that it moves to."""
    previous = _POSITION_MASK
    for first in range(0, len(grams) - reach + 1, _POSITIONS_IN_CACHE):
        keys = grams[first : first + _POSITIONS_IN_CACHE + reach - 1] * _HASH_MULTIPLIER
        keys &= ~_POSITION_MASK
        keys |= np.arange(first, first + len(keys), dtype=np.uint64)
        covered = 1
        while step := min(covered, reach - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        moves = np.flatnonzero(keys != np.concatenate([[previous], keys[:-1]]))
        previous = keys[-1]
        yield np.stack([moves + first, (keys[moves] & _POSITION_MASK).astype(np.int64)])


def _runs(texts: Ragged, window: int) -> _AnchorRuns:
    padded = np.concatenate([texts.values, np.zeros(window + _NGRAM_BYTES, np.uint8)])
    grams = np.ndarray(len(padded) - _NGRAM_BYTES, "<u8", padded, strides=(1,))
    moves, anchors = np.concatenate(
        list(_iter_minimizers(grams, _core_positions_per_window(window))), axis=1
    )
    start = np.sort(
        np.concatenate([moves[moves < len(texts.values)], texts.bounds]), kind="stable"
    )
    text = np.searchsorted(texts.bounds[1:-1], start[:-1], "right")
    end = np.minimum(start[1:], texts.bounds[text + 1] - window + 1)
    wanted = np.flatnonzero(start[:-1] < end)
    anchor = anchors[np.searchsorted(moves, start[wanted], "right") - 1]
    bucket = np.zeros(len(anchor), np.uint64)
    for offset in [
        *range(0, _core_length(window) - _NGRAM_BYTES, _NGRAM_BYTES),
        _core_length(window) - _NGRAM_BYTES,
    ]:
        bucket = (
            bucket ^ (bucket >> np.uint64(29)) ^ grams[anchor + offset]
        ) * _HASH_MULTIPLIER
    return _AnchorRuns(
        text[wanted], start[wanted], end[wanted], anchor, bucket.view(np.int64)
    )


def _merge_adjacent_ranges(starts: Column, ends: Column) -> list[Column]:
    """Sort disjoint ranges and join those that touch."""
    edges = {"starts": array_except(starts, ends), "ends": array_except(ends, starts)}
    return [sort_array(places).alias(name) for name, places in edges.items()]


def _count_buckets(texts: DataFrame, window: int, bucket_limit: int) -> DataFrame:
    """Per text, the ranges of windows that are alone in their bucket. Each ``crowded`` bucket is noted at one text."""

    def anchors(batches: RecordBatches) -> RecordBatches:
        for block in split_batches(batches, "data", _BLOCK_BYTES):
            data = ragged_from_binary(block["data"], "u1")
            runs = _runs(data, window)
            start, end = (
                (edge - data.bounds[runs.text]).astype(np.int32)
                for edge in (runs.start, runs.end)
            )
            keys = block["key"].take(runs.text)
            yield pa.record_batch(
                {"bucket": runs.bucket, "key": keys, "start": start, "end": end}
            )

    key = texts.schema["key"].dataType
    # Aggregating the key field by field keeps this a hash aggregation in generated code.
    rows = texts.mapInArrow(
        anchors, f"bucket long, key {key.simpleString()}, start int, end int"
    )
    rows = rows.select("bucket", "key.*", "start", "end")
    any_member = (F.first(name).alias(name) for name in rows.columns[1:])
    buckets = rows.groupBy("bucket").agg(count("*").alias("size"), *any_member)
    is_alone = col("size") == 1
    is_crowded = col("size") > bucket_limit
    telling = buckets.where(is_alone | is_crowded).select(
        struct(*key.names).alias("key"),
        *(when(is_alone, col(edge)).alias(edge) for edge in ("start", "end")),
        when(is_crowded, col("bucket")).alias("crowded"),
    )
    ranges = _merge_adjacent_ranges(collect_list("start"), collect_list("end"))
    return materialize(
        telling.groupBy("key").agg(*ranges, collect_list("crowded").alias("crowded")),
        "lone-windows",
    )


def _iter_candidate_suffixes(block: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """The bytes of each run that shares its bucket, with bucket, anchor offset, text, start and one copy."""
    data = ragged_from_binary(block["data"], "u1")
    runs = _runs(data, window)
    opened, closed = (
        np.searchsorted(
            edges.flatten().to_numpy() + data.bounds[edges.value_parent_indices()],
            runs.start,
            "right",
        )
        for edges in (block["starts"], block["ends"])
    )
    raw = data.values.tobytes()
    origins = data.bounds.tolist()
    shared = np.stack(runs, axis=1)[opened == closed]
    for first in range(0, len(shared), _SUFFIXES_AT_ONCE):
        for text, start, end, anchor, bucket in shared[
            first : first + _SUFFIXES_AT_ONCE
        ].tolist():
            yield raw[
                start : end + window - 1
            ], bucket, anchor - start, text, start - origins[text], 1


def _pre_aggregate_suffixes(suffixes: Iterable[tuple]) -> Iterator[list[list]]:
    """Count equal bytes once before the shuffle, a bounded number at a time."""
    seen: dict[bytes, list] = {}
    for suffix in suffixes:
        if suffix[0] in seen:
            seen[suffix[0]][-1] += suffix[-1]
        else:
            seen[suffix[0]] = list(suffix)
        if len(seen) == _SUFFIXES_AT_ONCE:
            yield list(seen.values())
            seen = {}
    if seen:
        yield list(seen.values())


def _split_skewed_buckets(
    suffixes: Iterable[list], crowded: Collection[int], window: int
) -> Iterator[tuple]:
    for context, bucket, lead, text, start, copies in suffixes:
        if bucket not in crowded:
            yield context, bucket, lead, text, start, copies
            continue
        for shift in range(len(context) - window + 1):
            single = context[shift : shift + window]
            yield single, xxh64_intdigest(single) >> 1, 0, text, start + shift, copies


def _rebatch_by_bucket(batches: RecordBatches) -> RecordBatches:
    """Regroup rows that are sorted by bucket, so that no bucket is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _SUFFIXES_AT_ONCE:
            rows = pa.concat_batches(held)
            buckets = rows["bucket"].to_numpy()
            last = int(np.searchsorted(buckets, buckets[-1]))
            held = [rows.slice(last)]
            if last:
                yield rows.slice(0, last)
    if held:
        yield pa.concat_batches(held)


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return rows * (np.arange(width) < lengths[:, None])


def _find_unique_windows(suffixes: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sort some whole buckets, and return the ranges of their windows that equal no other."""
    contexts = ragged_from_binary(suffixes["context"], "u1")
    lead = suffixes["lead"].to_numpy()
    data = contexts.values
    anchors = contexts.bounds[:-1] + lead
    reach = _core_positions_per_window(window)
    forwards, common_ahead = sort_suffixes(
        _to_padded_matrix(data, anchors, contexts.sizes - lead, window)
    )
    backwards, common_behind = sort_suffixes(
        _to_padded_matrix(data[::-1], len(data) - anchors, lead, reach)
    )
    rank_ahead = np.argsort(forwards)
    rank_behind = np.argsort(backwards)

    # Row reach - behind stands for the windows that start so many bytes before their anchor.
    is_unique = np.zeros((reach + 2, len(lead)), bool)
    least_behind = lead - (contexts.sizes - window)
    for behind in range(reach):
        members = np.flatnonzero((least_behind <= behind) & (behind <= lead))
        interval_ahead = np.cumsum(common_ahead < window - behind)[rank_ahead[members]]
        interval_behind = np.cumsum(common_behind < behind)[rank_behind[members]]
        _, name, counts = np.unique(
            interval_ahead << 32 | interval_behind,
            return_inverse=True,
            return_counts=True,
        )
        is_unique[reach - behind, members] = counts[name] == 1
    is_unique &= suffixes["copies"].to_numpy() == 1
    member, edge = np.nonzero((is_unique[1:] != is_unique[:-1]).T)
    edges = (
        suffixes["start"].to_numpy()[member] + lead[member] + edge + 1 - reach
    ).astype(np.int32)
    return pa.record_batch(
        {
            "key": suffixes["key"].take(member[::2]),
            "start": edges[::2],
            "end": edges[1::2],
        }
    )


def _sort_buckets(texts: DataFrame, crowded: Collection[int], window: int) -> DataFrame:
    """Per text, the ``more_starts`` and ``more_ends`` of the ranges of windows that sorting shows to be unique."""
    shared = texts.sparkSession.sparkContext.broadcast(crowded)

    def extract(batches: RecordBatches) -> RecordBatches:
        for block in split_batches(batches, "data", _BLOCK_BYTES):
            for distinct in _pre_aggregate_suffixes(
                _iter_candidate_suffixes(block, window)
            ):
                for rows in _pre_aggregate_suffixes(
                    _split_skewed_buckets(distinct, shared.value, window)
                ):
                    context, bucket, lead, text, start, copies = map(
                        pa.array, zip(*rows, strict=True)
                    )
                    columns = [
                        context,
                        bucket,
                        lead,
                        block["key"].take(text),
                        start,
                        copies,
                    ]
                    yield pa.record_batch(
                        columns, ["context", "bucket", "lead", "key", "start", "copies"]
                    )

    def sort(batches: RecordBatches) -> RecordBatches:
        return (
            _find_unique_windows(suffixes, window)
            for suffixes in _rebatch_by_bucket(batches)
        )

    key = f"key {texts.schema['key'].dataType.simpleString()}"
    return (
        texts.mapInArrow(
            extract,
            f"context binary, bucket long, lead long, {key}, start long, copies long",
        )
        .repartition("bucket")
        .groupBy("bucket", "context", "lead")
        .agg(
            F.first("key").alias("key"),
            F.first("start").alias("start"),
            F.sum("copies").alias("copies"),
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(sort, f"{key}, start int, end int")
        .groupBy("key")
        .agg(
            collect_list("start").alias("more_starts"),
            collect_list("end").alias("more_ends"),
        )
    )


def _non_empty_spans(starts: Column, ends: Column) -> Column:
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return F.filter(spans, lambda span: span.start < span.end)


def _remove_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """A byte stays if all the windows that cover it lie in one range of unique windows."""
    size = length("data")
    starts = transform(
        "starts", lambda start: when(start > 0, start + window - 1).otherwise(0)
    )
    ends = transform(
        "ends", lambda end: when(end + window <= size, end).otherwise(size)
    )
    staying = when(size >= window, _non_empty_spans(starts, ends)).otherwise(
        _non_empty_spans(lit([0]), array(size))
    )
    parts = transform(
        "staying", lambda span: substring("data", span.start + 1, span.end - span.start)
    )
    return texts.withColumn("staying", staying).select(
        "key.doc_id",
        size.cast("long").alias("n_bytes"),
        _non_empty_spans(
            array_prepend("staying.end", 0), array_append("staying.start", size)
        ).alias("removed"),
        array_join(parts.cast("array<string>"), "").cast("binary").alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, bucket_limit: int = 20_000
) -> DataFrame:
    """Remove each byte that is covered by a string of ``min_bytes`` which also starts anywhere else.

    Returns ``doc_id``, the text's ``n_bytes`` in UTF-8, the maximal ``removed`` spans with exclusive ends, and the
    ``kept`` bytes, which may begin or end within a character. All occurrences go, those in one document and
    overlapping ones too, and matches never cross documents. Null, empty and short texts lose nothing. Repeated
    rows are copies of each other, a null id stays null, other columns are ignored and an empty table gives no rows.
    ``bucket_limit`` is the number of suffixes from which a bucket is split; it changes no result.
    """
    if min_bytes < _NGRAM_BYTES or bucket_limit < 1:
        raise ValueError(
            f"min_bytes must be at least {_NGRAM_BYTES}, and bucket_limit at least 1."
        )
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    lone = _count_buckets(repartition_if_small(texts), min_bytes, bucket_limit)
    # Crowded buckets beyond this bound on the broadcast are sorted whole, with the same result.
    crowded = (
        lone.select(explode("crowded"))
        .limit(_MAX_SKEWED_BUCKETS)
        .toArrow()[0]
        .to_pylist()
    )

    def listed(column: str) -> Column:
        return coalesce(column, array()).alias(column)

    texts = (
        repartition_if_small(texts)
        .join(lone, "key", "left")
        .select("key", "data", listed("starts"), listed("ends"))
    )
    is_settled = (col("starts") == lit([0])) & (
        col("ends") == array(length("data") - min_bytes + 1)
    )
    more = _sort_buckets(texts.where(~is_settled), frozenset(crowded), min_bytes)
    ranges = _merge_adjacent_ranges(
        concat("starts", listed("more_starts")), concat("ends", listed("more_ends"))
    )
    return _remove_repeated_spans(
        texts.join(more, "key", "left").select("key", "data", *ranges), min_bytes
    )
