"""Iterative graph operators. State is checkpointed to shared storage to limit recomputation after executor loss."""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bool_or,
    col,
    count,
    element_at,
    first,
    get,
    greatest,
    isnull,
    least,
    lit,
    stack,
    when,
    zeroifnull,
    zip_with,
)

from pollbook.session import materialize

_MAX_EDGES_IN_MEMORY = 1_000_000
_CHECKPOINT_INTERVAL = 5
_HUB_DEGREE_THRESHOLD = 100_000


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Replace a batch of edges with equivalent edges from each node to the smallest node in its local component."""
    nodes = pa.chunked_array(links["high"].chunks + links["low"].chunks).unique().sort()
    high, low = (
        pc.index_in(links[endpoint], nodes).to_numpy() for endpoint in ("high", "low")
    )
    root = np.arange(len(nodes))
    while (root[high] != root[low]).any():
        np.minimum.at(
            root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low])
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(root[leaves])], names=["high", "low"]
    )


def _contract_within_partitions(
    links: DataFrame, max_edges_in_memory: int
) -> DataFrame:
    """Contract edges within each partition, in bounded batches, to reduce the number of shuffles."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges_in_memory:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    return links.mapInArrow(contract_batches, links.schema)


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return links.join(nodes, col("low") == col("node")).select(
        "high", col("component").alias("low")
    )


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    new_high = when(col("low") == col("component"), col("high")).otherwise(col("low"))
    joined = links.join(nodes, col("high") == col("node"))
    return joined.select(new_high.alias("high"), col("component").alias("low"))


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, ignoring self-loops.

    ``edges`` has two columns. Alternating large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) shorten paths geometrically and run until every component is a single star.
    """
    links = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    is_lower = col("neighbour") < col("node")
    star_steps = cycle((_large_star, _small_star))
    while True:
        links = materialize(
            _contract_within_partitions(links, max_edges_in_memory), "links"
        )
        neighbours = links.select(
            stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
        )
        nodes = neighbours.groupBy("node").agg(
            least("node", F.min("neighbour")).alias("component"),
            (bool_or(is_lower) & (F.min("neighbour") != F.max("neighbour"))).alias(
                "unsettled"
            ),
        )
        nodes = materialize(nodes, "nodes")
        if nodes.where("unsettled").isEmpty():
            return nodes.drop("unsettled")
        links = next(star_steps)(links, nodes).distinct()


def _propagate_mass(nodes: DataFrame, edges: DataFrame, num_steps: int) -> DataFrame:
    """Propagate one unit of mass from every node along the edges. ``mass[k]`` is a node's mass after ``k`` steps."""
    share = col("weight") / col("weight_out")
    # A self-loop with a null share on each node carries its mass history into the next step.
    transitions = (
        edges.join(nodes, col("source") == col("node"))
        .select("node", "target", share.alias("share"))
        .unionByName(
            nodes.select("node", col("node").alias("target")), allowMissingColumns=True
        )
    )
    transitions = materialize(transitions, "moves")
    mass_history = first(when(isnull("share"), col("mass")), ignorenulls=True)
    incoming_mass = zeroifnull(F.sum(col("share") * element_at("mass", -1)))
    mass = array_append(mass_history, incoming_mass).alias("mass")
    # Spark can split a hub's skewed partition only when joining materialized tables, not directly after an aggregate.
    has_hub = (
        not transitions.groupBy("node")
        .count()
        .where(col("count") > _HUB_DEGREE_THRESHOLD)
        .isEmpty()
    )
    walks = nodes.select("node", lit([1.0]).alias("mass"))
    for step in range(1, num_steps + 1):
        walks = (
            walks.join(transitions, "node")
            .groupBy(col("target").alias("node"))
            .agg(mass)
        )
        if has_hub or step % _CHECKPOINT_INTERVAL == 0 or step == num_steps:
            walks = materialize(walks, "walks")
    return walks


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, with its ``weight_in`` and ``weight_out``.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. Each iteration adds the same
    teleport term to every node, which includes an equal share of the scores of dangling nodes. A score is
    therefore a weighted sum of walks from a uniform start. Propagating the walks first and solving for the
    teleport terms afterwards matches power iteration exactly, without a global aggregation in every iteration.
    """
    edges = materialize(edges, "edges")
    zero = lit(0).cast("long")
    endpoints = stack(lit(2), "target", "weight", zero, "source", zero, "weight")
    nodes = materialize(
        edges.select(endpoints.alias("node", "weight_in", "weight_out"))
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        ),
        "nodes",
    )
    node_mass = nodes.join(_propagate_mass(nodes, edges, iterations), "node")
    walk_lengths = range(iterations + 1)
    dangling_sums = (
        zeroifnull(F.sum(when(col("weight_out") == 0, get("mass", k))))
        for k in walk_lengths
    )
    num_nodes, *dangling_mass = node_mass.agg(
        greatest(count("*"), lit(1)), *dangling_sums
    ).first()

    # weights[k] is the teleport term from k iterations ago, after damping.
    weights = [1 / num_nodes]
    for _ in range(iterations):
        dangling_score = sum(
            weight * dangling_mass[k] for k, weight in enumerate(weights)
        )
        weights = [
            (1 - damping + damping * dangling_score) / num_nodes,
            *(damping * weight for weight in weights),
        ]
    score = aggregate(
        zip_with("mass", lit(weights), lambda m, w: m * w),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return node_mass.select("node", score.alias("score"), "weight_in", "weight_out")
