"""Tests for tiled top-k inner product search against brute-force pairwise scoring."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.llm import queries
from shoptrail.llm.search import quantize, top_inner_products
from tests.compare import assert_matches_sql, assert_rows


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn(
        "shard", lit("mine")
    )


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        )


@pytest.mark.parametrize(("block_rows", "shard_rows"), [(1000, 5000), (100, 70)])
def test_breaks_ties_by_smallest_id_across_tiles_shards_and_merges(
    spark, block_rows, shard_rows
):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-3, 3) if vec_id % 3 else 2 for _ in range(4)])
        for vec_id in range(-50, 2450)
    ]
    result_df = top_inner_products(
        vectors(spark, rows[::9]), vectors(spark, rows), 5, block_rows, shard_rows
    )
    assert_rows(result_df, brute_force_top_k(rows[::9], rows, 5))


def test_handles_fewer_than_k_candidates_with_duplicate_ragged_and_large_valued_vectors(
    spark,
):
    rows = [
        (1, [2**31, 1]),
        (2, [2**30 + 1, 1, 7]),
        (2, [2**30 + 1, 1, 7]),
        (3, []),
        (4, [-1]),
    ]
    vectors_df = vectors(spark, [*rows, (5, None), (None, [1])])
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 9), brute_force_top_k(rows, rows, 9)
    )


@pytest.mark.parametrize(
    ("asking", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_self_match_returns_no_rows(spark, asking, candidates):
    assert top_inner_products(
        vectors(spark, asking), vectors(spark, candidates), 5
    ).isEmpty()


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        ([0.5, -0.001, 0.999],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    quantized_df = spark.createDataFrame(rows, "vector array<float>").select(
        quantize(col("vector"), 256)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]


def test_sample_nearest_neighbours_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_dir),
        queries.NEAREST_VECTORS_SQL,
        medium_dir,
    )
