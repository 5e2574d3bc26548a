"""Helpers for vectorized processing of whole texts in Python tasks, in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

RecordBatches = Iterator[pa.RecordBatch]

# Spark's default of 10,000 rows is a lot of text, and both the JVM and the worker hold several copies of a batch.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup`` at that index."""
        sizes = lookup.sizes[self.values]
        offsets = offsets_from_sizes(sizes)
        indices = np.repeat(lookup.bounds[self.values] - offsets[:-1], sizes)
        indices += np.arange(len(indices))
        return Ragged(lookup.values[indices], offsets[self.bounds])

    def to_binary(self, dtype: str) -> pa.Array:
        """Serialize to an Arrow binary array with one element per row."""
        values = self.values.astype(dtype, copy=False)
        buffers = [
            None,
            pa.py_buffer(self.bounds * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(sizes: np.ndarray) -> Ragged:
    """Return a ragged array whose row ``i`` is ``arange(sizes[i])``."""
    bounds = offsets_from_sizes(sizes)
    return Ragged(np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes), bounds)


def ragged_from_binary(rows: pa.Array, dtype: str) -> Ragged:
    """Deserialize the output of ``Ragged.to_binary`` without copying the values."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64)[rows.offset : rows.offset + len(rows) + 1]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return Ragged(values, (bounds - bounds[0]) // values.itemsize)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = 4 << 20
) -> RecordBatches:
    """Split batches at row boundaries into blocks of about ``block_bytes`` of ``column``, excluding the first row."""
    for batch in filter(len, batches):
        end_offsets = offsets_from_sizes(pc.binary_length(batch[column]).to_numpy())[1:]
        split_points = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts on ASCII whitespace, and return the vocabulary and each text as indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(),
        offsets_from_sizes(is_word)[tokens.offsets.to_numpy()],
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter for use in tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create
