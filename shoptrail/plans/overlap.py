"""Item co-occurrence counts: the number of groups that contain each pair of items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, size, sort_array

from shoptrail.plans.joins import tiled_join
from shoptrail.plans.lineage import checkpoint

MAX_SMALL_SET_SIZE = 256


def distinct_sets(memberships: DataFrame) -> DataFrame:
    """Return each distinct sorted ``items`` set with its group ``count`` and its smallest ``group`` as ``set_id``."""
    item_sets = memberships.groupBy("group").agg(
        sort_array(collect_set("item")).alias("items")
    )
    return checkpoint(
        item_sets.groupBy("items").agg(
            count("*").alias("count"), F.min("group").alias("set_id")
        )
    )


def count_cooccurrences(
    sets: DataFrame, max_small_set_size: int = MAX_SMALL_SET_SIZE
) -> DataFrame:
    """Return the co-occurrence count ``shared`` for each ``item`` and ``other`` in a common set, in both directions.

    Identical sets are expanded into pairs once, and pairs are aggregated map-side. A set with more than
    ``max_small_set_size`` items, such as a crawler's, is spread across tasks with a tiled self-join.
    """
    is_small = size("items") <= max_small_set_size
    small_set_pairs = sets.filter(is_small).select(
        "items", "count", explode("items").alias("item")
    )
    small_set_pairs = small_set_pairs.select(
        "item", explode("items").alias("other"), "count"
    )

    exploded = sets.filter(~is_small).select(
        "set_id", "count", size("items").alias("size"), explode("items")
    )
    left = exploded.withColumnRenamed("col", "item")
    right = exploded.drop("count").withColumnRenamed("col", "other")
    large_set_pairs = tiled_join(left, right, ["set_id"], "size").select(
        *small_set_pairs.columns
    )
    pairs = small_set_pairs.union(large_set_pairs).filter(col("item") != col("other"))
    return pairs.groupBy("item", "other").agg(F.sum("count").alias("shared"))
