"""Exact top-k inner product search for any number of queries and vectors.

Queries are partitioned into blocks and candidates into shards, both of bounded size. Each task multiplies
one block by one shard, tile by tile, and uses partial selection to keep each query's top k per tile.
A query's partial results are then combined in a tree merge, which bounds the fan-in of every step.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.arrays import changes
from shoptrail.llm.corpus import materialize
from shoptrail.llm.workers import prepare_workers

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_MERGE_FAN_IN = 16
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector is null or contains a null, NaN or infinity."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 16_384,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and an integer ``vector``; rows where either is null are dropped. Candidates
    with the query's own id are excluded, and ties go to the smaller id. Duplicate queries each get their
    own results, and duplicate candidates can occupy several ranks. Shorter vectors are zero-padded.
    Scores are exact, but are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    prepare_workers(queries.sparkSession)
    queries, num_blocks = _assign_partitions(queries, block_rows, "block")
    candidates, num_shards = _assign_partitions(candidates, shard_rows, "shard")
    grouped = _replicate_to_partitions(queries, num_shards, "shard").groupBy(
        "block", "shard"
    )
    grouped = grouped.cogroup(
        _replicate_to_partitions(candidates, num_blocks, "block").groupBy(
            "block", "shard"
        )
    )

    def search_shard(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        query_idx, vec_ids, scores = _search_shard(block, shard.sort_by("vec_id"), k)
        query_cols = {
            "query": block["row"].take(query_idx),
            "query_id": block["vec_id"].take(query_idx),
        }
        return pa.table(
            {
                **query_cols,
                "branch": np.full(len(query_idx), key[1].as_py()),
                "vec_id": vec_ids,
                "score": scores,
            }
        )

    hits = grouped.applyInArrow(
        search_shard, "query long, query_id long, branch long, vec_id long, score long"
    )
    hit = struct((-col("score")).alias("loss"), "vec_id", "score")
    top_k = hits.withColumn("best", array(hit))
    for _ in range(max(1, math.ceil(math.log(num_shards, _MERGE_FAN_IN)))):
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
        top_k = top_k.groupBy(
            "query", "query_id", floor(col("branch") / _MERGE_FAN_IN).alias("branch")
        ).agg(merged)
    ranked = top_k.select("query_id", posexplode("best"))
    return ranked.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Hash-partition on a materialized row id, which spreads duplicate rows and is stable across task retries."""
    valid_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    materialized = materialize(
        valid_vectors.withColumn("row", monotonically_increasing_id())
    )
    num_partitions = max(1, math.ceil(materialized.count() / rows_per_partition))
    return (
        materialized.withColumn(
            partition_col, pmod(xxhash64("row"), lit(num_partitions))
        ),
        num_partitions,
    )


def _replicate_to_partitions(
    df: DataFrame, num_partitions: int, partition_col: str
) -> DataFrame:
    return df.withColumn(
        partition_col, explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> np.ndarray:
    """Return each query's top ``k`` hits as three rows: query index within the block, candidate id and score."""
    queries, candidates = _to_matrices(block["vector"], shard["vector"])
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for rows in _tiles(len(queries), _TILE_QUERIES):
        hits = [results[0]]
        for columns in _tiles(len(candidates), _TILE_CANDIDATES):
            scores = (
                (queries[rows] @ candidates[columns].T)
                .clip(-_INT64_INFO.max, _INT64_INFO.max)
                .astype(np.int64)
            )
            scores[query_ids[rows, None] == vec_ids[columns]] = _INT64_INFO.min
            query_idx, candidate_idx = _select_top_k(scores, k)
            hits.append(
                np.stack(
                    [
                        query_idx + rows.start,
                        vec_ids[columns][candidate_idx],
                        scores[query_idx, candidate_idx],
                    ]
                )
            )
        results.append(_merge_top_k(np.hstack(hits), k))
    return np.hstack(results)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices, using doubles for speed unless an inner product could lose precision."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).fill_null(0).to_numpy() for column in columns]
    dim = max(int(sizes.max(initial=0)) for sizes in lengths)
    max_abs_score = dim * math.prod(
        float(np.abs(components.astype(float)).max(initial=0)) for components in values
    )
    matrices = [
        np.zeros((len(sizes), dim), float if max_abs_score < 2**52 else object)
        for sizes in lengths
    ]
    for matrix, sizes, components in zip(matrices, lengths, values):
        matrix[np.arange(dim) < sizes[:, None]] = components.astype(matrix.dtype)
    return matrices


def _tiles(count: int, tile_size: int) -> Iterator[slice]:
    return (slice(start, start + tile_size) for start in range(0, count, tile_size))


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest scores without sorting the row. Ties go to the leftmost."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    is_above = scores > threshold
    is_tied = (scores == threshold) & (threshold > _INT64_INFO.min)
    return np.nonzero(
        is_above
        | is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )


def _merge_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    positions = np.arange(hits.shape[1])
    return hits[:, positions - np.maximum.accumulate(positions * changes(hits[0])) < k]
