"""Prefix filtering: candidate generation for set similarity joins, with no false negatives.

Given a global item order, two sets that share ``n`` items must share one among the first
``size - n + 1`` items of each. Rare items sort first, so frequent items seldom generate candidate pairs.
Sets are represented as rows of ``set_id``, ``size`` and ``item``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least

from shoptrail.plans.joins import salted_join, tiled_join
from shoptrail.plans.lineage import stage

FREQUENCY_ORDER = ["frequency", "item"]


def with_frequencies(items: DataFrame) -> DataFrame:
    """Add each item's ``frequency``, the number of sets that contain it."""
    return salted_join(
        items, items.groupBy("item").agg(count("*").alias("frequency")), ["item"]
    )


def select_prefix_items(ranked_items: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix items for a Jaccard similarity threshold of ``threshold_pct`` percent.

    Input items need their 1-based ``position`` in the set by ``FREQUENCY_ORDER``. The output's ``remain`` counts
    the items from that position onward. Items that occur in only one set are dropped, as they cannot match.
    """
    df = ranked_items.withColumn("remain", col("size") - col("position") + 1)
    df = df.filter(
        (100 * col("remain") >= threshold_pct * col("size").cast("long"))
        & (col("frequency") > 1)
    )
    return stage(df.drop("frequency", "position"))


def meeting_sets(
    probes: DataFrame, index: DataFrame, keys: list[str], threshold_pct: int
) -> DataFrame:
    """Return candidate pairs of a set (``set_id``, ``size``) and a smaller set (``other_id``, ``other_size``).

    The smaller set needs a shorter prefix, and a pair is pruned if too few items remain from the matching position.
    """
    size = col("size")
    other_size = col("other_size")

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (100 + threshold_pct) * overlap.cast(
            "long"
        ) >= threshold_pct * total_size.cast("long")

    index = index.filter(meets_threshold(col("remain"), 2 * size))
    index = index.withColumnsRenamed(
        {"set_id": "other_id", "size": "other_size", "remain": "other_remain"}
    )
    key_counts = stage(index.groupBy(*keys).agg(count("*").alias("listed")))
    joined = tiled_join(
        salted_join(probes, key_counts, keys),
        salted_join(index, key_counts, keys),
        keys,
        "listed",
    )
    is_smaller = (other_size < size) | (other_size == size) & (
        col("other_id") < col("set_id")
    )
    candidates = joined.filter(
        is_smaller & meets_threshold(least("remain", "other_remain"), size + other_size)
    )
    return candidates.select("set_id", "other_id", "size", "other_size").distinct()
