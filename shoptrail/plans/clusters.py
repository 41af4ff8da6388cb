"""Cluster undirected graphs by iterative contraction.

In each step, nodes select a neighbour to merge into, then edges are relabeled and their weights summed.
Each step shrinks the graph by a substantial fraction, so the total cost is a few passes over the edges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from shoptrail.plans.graphs import (
    to_undirected,
    weighted_out_degrees,
    join_node_attribute,
)
from shoptrail.plans.joins import salted_join
from shoptrail.plans.lineage import checkpoint, stage
from shoptrail.plans.skew import HeavyGroup, find_heavy_groups
from shoptrail.sources.folders import scratch_folder

# Takes the edges, their hot keys (high-degree nodes) and the step index; returns a new ``label`` per ``node``.
MergeRule = Callable[[DataFrame, Sequence[HeavyGroup], int], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``src`` or ``dst`` with the ``label`` of its connected component.

    Each node is relabeled with the minimum of itself and its neighbours under some ordering. A fresh random
    ordering contracts any graph, including long chains (Bögeholz, Brand and Todor, 2020), but only halves
    a star. The first three steps, and every third step after that, therefore order by node id. This
    immediately collapses the stars formed by linking each member of a group to its minimum id.
    """

    def select_min_neighbour(
        graph: DataFrame, hot_keys: Sequence[HeavyGroup], step: int
    ) -> DataFrame:
        sort_key = (
            col("choice")
            if step < 3 or step % 3 == 2
            else _random_priority("choice", step)
        )
        candidates = graph.select(
            col("src").alias("node"), explode(array("src", "dst")).alias("choice")
        )
        return candidates.groupBy("node").agg(min_by("choice", sort_key).alias("label"))

    return _contract_graph(
        to_undirected(edges.select("src", "dst", lit(1).alias("weight"))),
        select_min_neighbour,
    )


def modularity_communities(edges: DataFrame, resolution: float) -> DataFrame:
    """Return each ``node`` with its community ``label``. Edges must be present in both directions.

    Each community merges into the neighbour with the highest modularity gain (edge weight minus the
    weight expected from their volumes), provided that neighbour has the larger volume. Merging stops
    when no merge has a positive gain. A higher ``resolution`` increases the expected weight and
    produces smaller communities.
    """
    total_weight = None

    def select_max_gain_neighbour(
        graph: DataFrame, hot_keys: Sequence[HeavyGroup], step: int
    ) -> DataFrame:
        nonlocal total_weight
        nodes, total_weight = (
            weighted_out_degrees(graph),
            total_weight or graph.agg(F.sum("weight")).first()[0] or 1,
        )
        gain = (
            col("weight")
            - resolution * col("src_volume") * col("dst_volume") / total_weight
        )
        is_dst_larger = struct("dst_volume", _random_priority("dst", step)) > struct(
            "src_volume", _random_priority("src", step)
        )
        best_label = max_by(
            when(is_dst_larger, col("dst")), struct(gain, _random_priority("dst", step))
        ).alias("label")
        candidates = join_node_attribute(
            graph.filter(col("src") != col("dst")), nodes, "volume", hot_keys
        ).filter(gain > 0)
        moves = checkpoint(
            candidates.groupBy(col("src").alias("node")).agg(best_label).dropna()
        )
        merged = nodes.join(
            _resolve_move_conflicts(moves, hot_keys, step), "node", "left"
        )
        return merged.select("node", coalesce("label", "node").alias("label"))

    return _contract_graph(edges, select_max_gain_neighbour)


def _contract_graph(edges: DataFrame, merge_rule: MergeRule) -> DataFrame:
    """Contract the graph until convergence, then map each original node to its final label.

    The number of nodes that adopt a label is bounded by the degree of that label's node, so each step's
    hot keys can be reused to salt its joins on labels.
    """
    history = []
    with scratch_folder(edges.sparkSession, "graph") as scratch:
        while True:
            edges = stage(edges, f"{scratch}/{len(history)}")
            hot_keys = find_heavy_groups(edges, ["src"])
            labels = checkpoint(merge_rule(edges, hot_keys, len(history)))
            if labels.filter(col("node") != col("label")).isEmpty():
                break
            history.append((labels, hot_keys))
            grouped_edges = join_node_attribute(
                edges, labels, "label", hot_keys
            ).groupBy("src_label", "dst_label")
            edges = grouped_edges.agg(F.sum("weight")).toDF("src", "dst", "weight")

    for prev_labels, hot_keys in reversed(history):
        labels = _propagate_labels(prev_labels, labels, hot_keys)
    return labels


def _propagate_labels(
    labels: DataFrame, next_labels: DataFrame, hot_keys: Sequence[HeavyGroup]
) -> DataFrame:
    """Map each node's label through ``next_labels``, dropping nodes whose label has no match."""
    joined = salted_join(
        labels, next_labels.toDF("label", "onward"), ["label"], heavy=hot_keys
    )
    return joined.select("node", col("onward").alias("label"))


def _random_priority(node_col: str, step: int) -> Column:
    """Return a pseudorandom priority for each node, seeded by the step index."""
    return xxhash64(lit(step), node_col).alias("lot")


def _resolve_move_conflicts(
    moves: DataFrame, hot_keys: Sequence[HeavyGroup], step: int
) -> DataFrame:
    """Return the moves that resolve to a stationary node, deferring the rest to a later step.

    A move is accepted if it reaches a node with no move within two hops. Nodes deeper in a chain are
    randomly split into moving and stationary sets, so a chain of any length shrinks by a fraction.
    """
    moving_nodes = moves.select(col("node").alias("label"))
    direct_moves = salted_join(
        moves, moving_nodes, ["label"], "left_anti", hot_keys
    ).select("node", "label")
    resolved = checkpoint(
        direct_moves.union(_propagate_labels(moves, direct_moves, hot_keys))
    )
    unresolved = moves.join(resolved, "node", "left_anti")
    stationary_nodes = unresolved.filter(
        _random_priority("node", step) % 2 == 0
    ).select(col("node").alias("label"))
    sampled_moves = salted_join(
        unresolved.filter(_random_priority("node", step) % 2 != 0),
        stationary_nodes,
        ["label"],
        "left_semi",
        hot_keys,
    )
    return resolved.unionByName(sampled_moves)
