"""Tests that skew-aware joins and rankings match their standard Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

from shoptrail.plans.joins import (
    Salting,
    fits_broadcast,
    lookup_join,
    make_semi_join_filter,
    salted_join,
    tiled_join,
)
from shoptrail.plans.ranking import rank_all, top_overall, top_per_group
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def facts(spark):
    id_col = col("id")
    return spark.range(3000).select(
        when(id_col % 3 == 0, 7).when(id_col % 5 > 0, id_col % 400).alias("key"), "id"
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table whose join key has a narrower type than the fact table's, so it hashes differently."""
    return spark.range(300).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(facts, lookup, as_if_huge, how):
    assert_rows(
        salted_join(facts, lookup, ["key"], how),
        collect_sorted_rows(facts.join(lookup, "key", how)),
    )


def test_salting_splits_only_skewed_key(facts, as_if_huge):
    salting = Salting.of(facts, ["key"])
    salts_per_key = dict(
        salting.deal(facts)
        .select(*salting.join_keys)
        .distinct()
        .groupBy("key")
        .count()
        .collect()
    )
    assert salts_per_key[7] >= 16
    assert salts_per_key[8] == 1


def test_small_lookup_is_broadcast(facts, lookup):
    assert fits_broadcast(lookup)
    assert_rows(
        lookup_join(facts, lookup, ["key"]),
        collect_sorted_rows(facts.join(lookup, "key")),
    )
    assert (
        facts.transform(make_semi_join_filter(lookup.select("key"))).count()
        == facts.filter("key < 300").count()
    )


def test_lookup_above_threshold_is_not_broadcast(facts, lookup, as_if_huge):
    assert not fits_broadcast(lookup)
    assert_rows(
        lookup_join(facts, lookup, ["key"]),
        collect_sorted_rows(facts.join(lookup, "key")),
    )
    assert (
        facts.transform(make_semi_join_filter(lookup.select("key"))).count()
        == facts.filter("key < 300").count()
    )


def test_tiled_join_spreads_single_key_output_across_partitions(spark):
    left_df = spark.range(1500).select(
        lit("k").alias("key"), lit(1500).alias("size"), "id"
    )
    pairs_df = tiled_join(
        left_df, left_df.withColumnRenamed("id", "other"), ["key"], "size"
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1500**2
    assert max(partition_sizes) < 0.6 * 1500**2


@pytest.mark.parametrize("n", [3, 2000])
def test_top_per_group_matches_standard_window_for_small_and_large_n(
    facts, as_if_huge, n
):
    expected = facts.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert_rows(
        top_per_group(facts, ["key"], [-col("id")], n, "rank"),
        collect_sorted_rows(expected.filter(col("rank") <= n)),
    )


def test_global_ranking_is_correct_across_slices(facts, as_if_huge):
    ranked_df = rank_all(facts.select("id"), [], [-col("id")], "rank")
    assert_rows(ranked_df, [(row_id, 3000 - row_id) for row_id in range(3000)])
    assert_rows(
        top_overall(facts.select("id"), [-col("id")], 2, "rank"), [(1, 2999), (2, 2998)]
    )


def test_top_overall_rejects_zero_limit(facts):
    with pytest.raises(ValueError, match="at least one"):
        top_overall(facts, [col("id")], 0, "rank")
