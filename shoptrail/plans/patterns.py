"""Frequent pattern mining by prefix growth, with one Spark aggregation per pattern length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_position,
    col,
    collect_list,
    explode,
    lit,
    size,
)

from shoptrail.plans.joins import lookup_join
from shoptrail.plans.lineage import stage
from shoptrail.plans.skew import shuffle_partitions
from shoptrail.sources.folders import scratch_folder


def frequent_subsequences(
    sequences: DataFrame, min_count: int, max_length: int | None = None
) -> DataFrame:
    """Return each ``pattern`` contained in at least ``min_count`` of the ``items`` arrays, with its support ``count``.

    An array contains a pattern if it has the pattern's items in order, with gaps allowed. For
    sorted arrays without duplicates, the patterns are the frequent itemsets.

    Only frequent patterns are extended, and only by items that follow their earliest match and that
    formed a frequent pattern at the previous level (PrefixSpan; Pei et al., 2001). Each level's matches are
    staged once. Duplicate matches are merged first, which also redistributes the prefixes of a long array.
    """
    spark, levels = sequences.sparkSession, []
    matches = sequences.select(
        F.slice("items", 1, 0).alias("prefix"), "items", lit(1).alias("count")
    )
    with scratch_folder(spark, "patterns") as scratch_dir:
        while True:
            is_last_level = len(levels) + 1 == max_length
            if not is_last_level:
                # The arrays are small but expensive to process, so partitions must not be sized by bytes.
                merged = matches.groupBy("prefix", "items").agg(
                    F.sum("count").alias("count")
                )
                repartitioned = merged.repartition(
                    shuffle_partitions(spark), "prefix", "items"
                )
                matches = stage(repartitioned, f"{scratch_dir}/{len(levels)}")
            candidates = matches.withColumn(
                "item", explode(array_distinct("items"))
            ).groupBy("prefix", "item")
            levels.append(
                stage(
                    candidates.agg(F.sum("count").alias("count")).filter(
                        col("count") >= min_count
                    )
                )
            )
            if is_last_level or levels[-1].isEmpty():
                pattern = array_append("prefix", col("item")).alias("pattern")
                return reduce(DataFrame.union, levels).select(pattern, "count")
            matches = _extend_matches(matches, levels[-1])


def _extend_matches(matches: DataFrame, frequent_patterns: DataFrame) -> DataFrame:
    """Extend each match by each of its frequent items, keeping the frequent items after its first occurrence."""
    extensions = frequent_patterns.groupBy("prefix").agg(
        collect_list("item").alias("frequent")
    )
    frequent_items = F.filter("items", lambda item: array_contains("frequent", item))
    suffix_start = array_position("items", col("item")).cast("int") + 1
    return (
        lookup_join(matches.filter(size("items") > 1), extensions, ["prefix"])
        .withColumn("items", frequent_items)
        .withColumn("item", explode(array_distinct("items")))
        .select(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("items", suffix_start, size("items")).alias("items"),
            "count",
        )
    )
