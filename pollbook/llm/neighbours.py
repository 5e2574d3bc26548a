"""Approximate nearest neighbours from a few Gaussian projections.

After Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with a
Tiny Index" (2014). The squared distance of two projected vectors, divided by their true one, follows a chi-square
distribution. A search therefore takes the neighbours of the projected query from a kd-tree, nearest leaves first,
verifies them on the original vectors, and stops once a better one would most probably have turned up already.

The top of the tree divides the vectors into cells, and each cell grows the rest of it in a task. A query searches
its own cell first, and then only those that its stopping test does not rule out.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pollbook.llm.blocks import RecordBatches, Ragged, offsets_from_sizes
from pollbook.llm.documents import bounded_sample
from pollbook.llm.kd_tree import KdTree
from pollbook.operators.grouping import top_n_per_group
from pollbook.session import prepare_for_join, materialize

_LEAF_SIZE = 64
_QUERIES_PER_BLOCK = 4096
_QUERY_BATCH_SIZE = 128
_SAMPLES_PER_CELL = 32
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(degrees: int, probability: float) -> float:
    """The value below which a chi-square variable falls with that probability."""

    def below(value: float) -> float:
        powers = (degrees / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees + 100
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def _depth(rows: int, rows_per_leaf: int) -> int:
    return (max(rows - 1, 0) // rows_per_leaf).bit_length()


@dataclass(frozen=True)
class _SearchParams:
    """A search stops at a projected squared distance of ``stop_ratio`` times that of its ``k``-th neighbour."""

    projection: np.ndarray
    stop_ratio: float
    k: int

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The original and the projected vectors."""
        original = (
            pc.list_flatten(rows["vector"])
            .to_numpy()
            .astype(float)
            .reshape(len(rows), -1)
        )
        return original, original @ self.projection

    def limits(self, radii: np.ndarray) -> np.ndarray:
        """The margin keeps rounding in the projection from hiding a vector at distance 0."""
        return self.stop_ratio * np.square(radii) + 1e-12

    def in_cell(self, queries: pa.Table, members: pa.Table) -> pa.Table:
        """The best of a cell's members for each query, as far as they lie within its ``radius``."""
        found = [
            pa.table(
                {
                    "query_id": np.empty(0, int),
                    "vec_id": np.empty(0, int),
                    "score": np.empty(0),
                }
            )
        ]
        if len(queries) and len(members):
            cell = _CellIndex(self, members.sort_by("vec_id"))
            found += map(cell.nearest, queries.to_batches(_QUERY_BATCH_SIZE))
        return pa.concat_tables(found)


class _CellIndex:
    """The part of the tree that one task holds."""

    def __init__(self, search: _SearchParams, members: pa.Table):
        self._search = search
        self._ids = members["vec_id"].to_numpy()
        self._original, self._projected = search.vectors(members)
        self._tree = KdTree(self._projected, _depth(len(members), _LEAF_SIZE))
        leaves = self._tree.locate(self._projected)
        self._by_leaf = Ragged(
            np.argsort(leaves),
            offsets_from_sizes(np.bincount(leaves, minlength=self._tree.leaves)),
        )

    def nearest(self, queries: pa.RecordBatch) -> pa.Table:
        """Let all queries take their next leaf together, until each has passed its stopping test."""
        search = self._search
        query_ids = queries["query_id"].to_numpy()
        original, projected = search.vectors(queries)
        radii = queries["radius"].to_numpy().copy()
        visitors, leaves, gaps = self._tree.near(projected, search.limits(radii))
        visits = np.lexsort((gaps, visitors))
        bounds = offsets_from_sizes(np.bincount(visitors))
        best = np.empty(0, int), np.empty(0, int), np.empty(0)
        searching = np.arange(len(queries))
        for turn in range(self._tree.leaves):
            searching = searching[bounds[searching] + turn < bounds[searching + 1]]
            searching = searching[
                gaps[visits[bounds[searching] + turn]]
                <= search.limits(radii[searching])
            ]
            if not len(searching):
                break
            met = Ragged(
                leaves[visits[bounds[searching] + turn]], np.arange(len(searching) + 1)
            ).expand(self._by_leaf)
            query, member = searching[met.owners], met.values
            promising = (
                _squared_distances(projected, query, self._projected, member)
                <= search.limits(radii)[query]
            )
            query = query[promising]
            member = member[promising]
            scores = np.sqrt(
                _squared_distances(original, query, self._original, member)
            )
            better = (scores <= radii[query]) & (self._ids[member] != query_ids[query])
            best = self._merge(
                best, (query[better], self._ids[member[better]], scores[better]), radii
            )
        return pa.table(
            {"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]}
        )

    def _merge(self, best: tuple, new: tuple, radii: np.ndarray) -> tuple:
        """Keep each query's best k, and shrink its radius to the last of them."""
        query, vec_id, score = map(np.append, best, new)
        order = np.lexsort((vec_id, score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        last = order[place == self._search.k - 1]
        kept = order[place < self._search.k]
        radii[query[last]] = score[last]
        return query[kept], vec_id[kept], score[kept]


def _squared_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    differences = left.take(left_rows, axis=0)
    differences -= right.take(right_rows, axis=0)
    return np.square(differences, out=differences).sum(axis=1)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    usable = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    rows = vectors.where(usable).select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    return top_n_per_group(rows, ["vec_id"], ["vector"], 1).drop("place")


def _assign_cells(
    rows: DataFrame, search: _SearchParams, top: KdTree, home: bool
) -> DataFrame:
    """Add a ``cell`` to each row: its own, or else every other one within its ``radius``."""

    def route(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            for some in pa.table(batch).to_batches(None if home else _QUERY_BATCH_SIZE):
                points = search.vectors(some)[1]
                numbers = np.arange(len(some))
                cells = top.locate(points)
                if not home:
                    numbers, near, _ = top.near(
                        points, search.limits(some["radius"].to_numpy())
                    )
                    numbers, cells = (
                        numbers[near != cells[numbers]],
                        near[near != cells[numbers]],
                    )
                for first in range(0, len(cells), _QUERIES_PER_BLOCK):
                    part = slice(first, first + _QUERIES_PER_BLOCK)
                    yield some.take(numbers[part]).append_column(
                        "cell", pa.array(cells[part])
                    )

    return rows.mapInArrow(route, f"{rows.schema.toDDL()}, cell long")


def _search_cells(
    visits: DataFrame, members: DataFrame, search: _SearchParams, rows_per_cell: int
) -> DataFrame:
    """Search the visited cells. One with too many members or visitors is split into shards and blocks."""

    def parts(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(ceil(F.count("*") / size).alias(name))

    def dealt(rows: DataFrame, by: str, own: str, every: str) -> DataFrame:
        placed = rows.join(sizes, "cell").withColumn(own, pmod(xxhash64(by), col(own)))
        return placed.withColumn(every, explode(sequence(lit(0), col(every) - 1)))

    visits = materialize(visits, "visits")
    sizes = parts(members, 2 * rows_per_cell, "shard").join(
        parts(visits, _QUERIES_PER_BLOCK, "block"), "cell"
    )
    sizes = prepare_for_join(sizes, "cells")
    asking = dealt(visits, "query_id", "block", "shard").groupBy(
        "cell", "shard", "block"
    )
    answering = dealt(members, "vec_id", "shard", "block").groupBy(
        "cell", "shard", "block"
    )
    return asking.cogroup(answering).applyInArrow(
        lambda left, right: search.in_cell(left, right), _NEIGHBOURS_SCHEMA
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.97,
    projections: int = 12,
    rows_per_cell: int = 16_384,
    sample_size: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id`` and the exact Euclidean ``score``.

    Both tables have ``vec_id`` and ``embedding``. Each true neighbour is found with a probability of at least
    ``confidence``; a query never finds its own id, and ties go to the smaller id. Only the top of the tree is fitted
    on a sample, of at most ``sample_size`` rows. Of equal vectors, all but the ``k + 1`` smallest ids lose every tie,
    so these alone stand for them.

    Rows take no part if their id is null, or their vector is null, zero, not finite, holds a null or has another
    length than most. Of rows with one id, the smallest vector counts. Other columns are ignored, and there are no
    rows if either table is empty.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and confidence between 0 and 1."
        )
    vectors = materialize(
        top_n_per_group(
            _select_valid_vectors(vectors), ["vector"], ["vec_id"], k + 1
        ).drop("place"),
        "vectors",
    )
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    length, count = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    vectors, queries = (
        rows.where(F.size("vector") == length)
        for rows in (vectors, _select_valid_vectors(queries))
    )

    projection = np.random.default_rng(seed).standard_normal((length, projections))
    search = _SearchParams(projection, chi_square_quantile(projections, confidence), k)
    depth = min(_depth(count, rows_per_cell), _depth(sample_size, _SAMPLES_PER_CELL))
    sample = bounded_sample(
        vectors, "vec_id", min(sample_size, 8 * _SAMPLES_PER_CELL << depth)
    )
    top = KdTree(search.vectors(sample.toArrow())[1] if depth else projection, depth)
    members = materialize(
        _assign_cells(vectors, search, top, home=True), "cell-members"
    )

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(
            found, ["query_id"], ["score", "vec_id"], k
        ).withColumnRenamed("place", "rank")

    def visit(radii: DataFrame, home: bool) -> DataFrame:
        return _search_cells(
            _assign_cells(radii, search, top, home), members, search, rows_per_cell
        )

    queries = queries.withColumnRenamed("vec_id", "query_id")
    at_home = best(visit(queries.withColumn("radius", lit(float("inf"))), home=True))
    if not depth:
        return at_home
    at_home = materialize(at_home, "home-neighbours")
    radii = at_home.where(col("rank") == k).select(
        "query_id", col("score").alias("radius")
    )
    elsewhere = visit(
        queries.join(radii, "query_id", "left").fillna(float("inf"), "radius"),
        home=False,
    )
    return best(at_home.drop("rank").unionByName(elsewhere))
