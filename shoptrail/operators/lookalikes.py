"""Detect session pairs with near-identical clicked product sets, a sign of bot traffic."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    xxhash64,
)

from shoptrail.operators.actions import product_clicks
from shoptrail.plans.joins import salted_join, tiled_join
from shoptrail.plans.lineage import stage
from shoptrail.plans.sequences import Sequences
from shoptrail.plans.similarity import (
    FREQUENCY_ORDER,
    meeting_sets,
    select_prefix_items,
    with_frequencies,
)

_PRODUCTS_PER_CHUNK = 256


def lookalike_sessions(
    actions: DataFrame, min_jaccard: float = 0.7, min_products: int = 5
) -> DataFrame:
    """Return all session pairs whose clicked product sets have a Jaccard index of at least ``min_jaccard``.

    Identical sets are deduplicated before comparison. Candidates come from prefix filtering on each set's
    rarest products, which has no false negatives and avoids a join explosion on popular products.
    """
    clicks = stage(
        product_clicks(actions)
        .select("session_id", col("product_id").alias("item"))
        .distinct()
    )
    sessions = clicks.groupBy("session_id").agg(
        count("*").alias("size"), _set_fingerprint()
    )
    sessions = stage(sessions.filter(col("size") >= min_products))
    sets = sessions.groupBy("fingerprint").agg(
        F.min("session_id").alias("set_id"), count("*").alias("copies")
    )
    sessions = stage(salted_join(sessions, sets, ["fingerprint"]).drop("fingerprint"))
    unique_sets = sessions.filter(col("session_id") == col("set_id")).drop("session_id")
    items = stage(
        salted_join(
            clicks.withColumnRenamed("session_id", "set_id"),
            unique_sets.drop("copies"),
            ["set_id"],
        )
    )

    candidates = _with_intersection_size(
        find_candidate_pairs(items, min_jaccard), items
    )
    self_pairs = unique_sets.filter(col("copies") > 1).select(
        "set_id", "set_id", "size", "size", "size"
    )
    union_size = col("size") + col("other_size") - col("shared_products")
    pairs = candidates.union(self_pairs).withColumn(
        "jaccard", col("shared_products") / union_size
    )
    pairs = pairs.filter(col("jaccard") >= min_jaccard).withColumn(
        "is_equal", col("set_id") == col("other_id")
    )

    for side, key in (("a", "set_id"), ("b", "other_id")):
        set_sessions = sessions.select(
            col("set_id").alias(key),
            "copies",
            col("session_id").alias(f"session_{side}"),
        )
        pairs_with_copies = pairs.join(
            unique_sets.select(col("set_id").alias(key), "copies"), key
        )
        pairs = tiled_join(pairs_with_copies, set_sessions, [key], "copies").drop(
            "copies"
        )
    return pairs.filter(
        ~col("is_equal") | (col("session_a") < col("session_b"))
    ).select(
        least("session_a", "session_b").alias("session_a"),
        greatest("session_a", "session_b").alias("session_b"),
        "shared_products",
        "jaccard",
    )


def find_candidate_pairs(items: DataFrame, min_jaccard: float) -> DataFrame:
    """Find candidate set pairs by prefix filtering (``set_id``, ``size``, ``item``) rows.

    Very large sets, such as a crawler's, are ranked in slices.
    """
    threshold_percent = math.floor(100 * min_jaccard)
    ranked = (
        Sequences.of(stage(with_frequencies(items)), ["set_id"], FREQUENCY_ORDER)
        .with_position("position")
        .rows
    )
    prefix_items = select_prefix_items(ranked, threshold_percent)
    return meeting_sets(prefix_items, prefix_items, ["item"], threshold_percent)


def _set_fingerprint() -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash of a set."""
    return array(*(bit_xor(xxhash64(lit(seed), "item")) for seed in range(2))).alias(
        "fingerprint"
    )


def _with_intersection_size(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each candidate pair's intersection size in chunks, so no set has to fit in a single row.

    Sets are hash-partitioned into a power-of-two number of chunks, so each chunk of the larger set
    maps to exactly one chunk of the smaller set.
    """

    def num_chunks(size_col: str) -> Column:
        return F.pow(2, ceil(log2(ceil(col(size_col) / _PRODUCTS_PER_CHUNK)))).cast(
            "int"
        )

    chunks = items.groupBy(
        "set_id", pmod(F.hash("item"), num_chunks("size")).alias("chunk")
    )
    chunks = chunks.agg(collect_list("item").alias("items"))
    chunk_pairs = candidates.withColumn(
        "chunk", explode(sequence(lit(0), num_chunks("size") - 1))
    )
    chunk_pairs = stage(
        chunk_pairs.withColumn("other_chunk", col("chunk") % num_chunks("other_size"))
    )
    chunk_pairs = stage(salted_join(chunk_pairs, chunks, ["set_id", "chunk"]))
    chunk_pairs = salted_join(
        chunk_pairs,
        chunks.toDF("other_id", "other_chunk", "others"),
        ["other_id", "other_chunk"],
    )
    intersection_size = F.sum(size(array_intersect("items", "others"))).alias(
        "shared_products"
    )
    return chunk_pairs.groupBy("set_id", "other_id", "size", "other_size").agg(
        intersection_size
    )
