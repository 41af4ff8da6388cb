"""Iterative graph algorithms on an edge DataFrame with ``src``, ``dst`` and ``weight`` columns.

State is checkpointed periodically, so losing an executor requires recomputing only a few steps. Skew is
handled by partial aggregation for high in-degree nodes and by salting for high out-degree nodes.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct

from shoptrail.plans.joins import Salting, salted_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.skew import HeavyGroup, choose_partition_count, shuffle_partitions

_STEPS_PER_CHECKPOINT = 5


@contextmanager
def messenger(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a message-passing function that sends the columns of a ``node`` DataFrame along the edges.

    The function returns one row per edge whose ``src`` is in its input, with ``node`` set to the destination.
    Edges are partitioned, sorted and cached once per context, so each step shuffles only node rows.
    """
    edges = checkpoint(edges)
    salting = Salting.of(edges, ["src"])
    num_partitions = choose_partition_count(edges)
    salted_edges = salting.deal(edges).repartition(num_partitions, *salting.join_keys)
    salted_edges = salted_edges.sortWithinPartitions(*salting.join_keys).persist()

    def send_messages(nodes: DataFrame) -> DataFrame:
        src_nodes = nodes.withColumnRenamed("node", "src")
        if num_partitions < shuffle_partitions(edges.sparkSession):
            # Spark would otherwise shuffle the edges to match the side with more partitions.
            src_nodes = src_nodes.repartition(num_partitions, "src")
        return salting.join(salted_edges, src_nodes.hint("merge")).withColumnRenamed(
            "dst", "node"
        )

    try:
        yield send_messages
    finally:
        salted_edges.unpersist()


def iterate(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step_fn`` repeatedly. It must reference its input only once, since several steps share a query plan."""
    for iteration in range(1, iterations + 1):
        state = step_fn(state)
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = checkpoint(state)
    return state


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(
        inline(directions),
        *(name for name in edges.columns if name not in ("src", "dst")),
    )


def join_node_attribute(
    edges: DataFrame, nodes: DataFrame, column: str, hot_keys: Sequence[HeavyGroup]
) -> DataFrame:
    """Join a node attribute onto both endpoints of undirected edges as ``src_<column>`` and ``dst_<column>``."""
    for side in ("src", "dst"):
        edges = salted_join(
            edges,
            nodes.select("node", column).toDF(side, f"{side}_{column}"),
            [side],
            heavy=hot_keys,
        )
    return edges


def weighted_out_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``volume``, the total weight of its outgoing edges."""
    return edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").cast("double").alias("volume")
    )


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``depth`` and ``via`` (minimum predecessor id) for nodes reachable from ``start_nodes``."""
    null_node = lit(None).cast(start_nodes.schema["node"].dataType)
    visited = checkpoint(
        start_nodes.select("node", lit(0).alias("depth"), null_node.alias("via"))
    )
    frontier, depth = visited, 0
    with messenger(edges) as send_messages:
        while not frontier.isEmpty():
            depth += 1
            neighbours = (
                send_messages(frontier.select("node"))
                .groupBy("node")
                .agg(F.min("src").alias("via"))
            )
            unvisited = neighbours.join(visited, "node", "left_anti").withColumn(
                "depth", lit(depth)
            )
            visited = checkpoint(visited.unionByName(unvisited).repartition("node"))
            frontier = visited.filter(col("depth") == depth)
    return visited


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``node`` and ``score`` after a fixed number of PageRank iterations from a uniform distribution.

    Each iteration propagates scores along the edges and redistributes the remaining probability mass
    uniformly, which handles both teleportation and dangling nodes. The result is therefore a weighted sum
    of random walks of length 0, 1, 2, ... from a uniform distribution. The walks are computed first and
    weighted afterwards to avoid a global aggregation in every iteration.
    """
    transitions = salted_join(
        edges, weighted_out_degrees(edges).withColumnRenamed("node", "src"), ["src"]
    )
    transitions = transitions.select(
        "src", "dst", (damping * col("weight") / col("volume")).alias("weight")
    )
    walks = [checkpoint(nodes.select("node", lit(1.0).alias("mass")))]
    with messenger(transitions) as send_messages:
        for _ in range(iterations):
            next_walk = (
                send_messages(walks[-1])
                .groupBy("node")
                .agg(F.sum(col("mass") * col("weight")).alias("mass"))
            )
            walks.append(checkpoint(next_walk))
    walks = reduce(
        DataFrame.union,
        (walk.withColumn("steps", lit(steps)) for steps, walk in enumerate(walks)),
    )

    mass_by_steps = dict(walks.groupBy("steps").sum("mass").collect())
    weights = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_steps.get(steps, 0.0)
            for steps, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1.0 - propagated_mass) / mass_by_steps.get(0, 1.0))
    return walks.groupBy("node").agg(
        F.sum(col("mass") * get(lit(weights), "steps")).alias("score")
    )
