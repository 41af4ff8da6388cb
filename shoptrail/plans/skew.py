"""Skew detection: find the keys that have too many rows for one task.

Sampling identifies the skewed (heavy) groups and their slice boundaries. Spark evaluates the sample, and the
driver collects at most one row per slice, a number bounded by the partition count rather than the table size.
The sample only affects how rows are distributed across tasks: results are exact regardless of its contents.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

MIN_SLICE_ROWS_SETTING = "spark.shoptrail.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1_000

_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 8
_ROWS_PER_PARTITION = 100_000
_SAMPLE_SEED = 7

# A row-wise transformation (filter, added columns or explode), which can be applied to any subset of a table.
View = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HeavyGroup:
    """A skewed group that spans several ``slices``.

    For ordered groups, ``cuts`` holds the :func:`global_sort_key` at which each slice after the first starts.
    """

    key_hash: int
    slices: int
    cuts: pa.Array | None = None


def key_hash(keys: Sequence[str | Column]) -> Column:
    """Return the hash that identifies a :class:`HeavyGroup`. With no keys, all rows form one group."""
    return xxhash64(*keys) if keys else lit(0)


def global_sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return a sort key that orders all rows by group, then by ``order_by``."""
    return struct(key_hash(keys).alias("_key_hash"), *keys, *order_by)


def is_heavy(keys: Sequence[str], heavy_groups: Sequence[HeavyGroup]) -> Column:
    """Return a predicate that matches the rows of ``heavy_groups``."""
    return key_hash(keys).isin([group.key_hash for group in heavy_groups])


def whole(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity view)."""
    return rows


def find_heavy_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    view: View = whole,
) -> list[HeavyGroup]:
    """Return the skewed groups of ``view(rows)`` that should be split, sorted by key hash.

    This counts the view and then samples it, so checkpoint ``rows`` first if they are expensive to compute.
    """
    spark, rows = rows.sparkSession, view(rows)
    row_count = rows.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    slice_rows = max(
        1,
        min_slice_rows,
        math.ceil(row_count / (_SLICES_PER_PARTITION * shuffle_partitions(spark))),
    )
    if row_count < 2 * slice_rows:
        return []
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    return _find_heavy_groups_in_sample(
        rows.sample(stride / slice_rows, _SAMPLE_SEED), keys, order_by, stride
    )


def find_large_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_share: float
) -> list[HeavyGroup]:
    """Return the groups with roughly ``min_share`` of all rows or more, split into slices of half that share.

    Sampling is hash-based, so the result is independent of configuration and partitioning.
    """
    fraction = 2 * _SAMPLES_PER_SLICE / (min_share * max(1, rows.count()))
    is_sampled = pmod(xxhash64(*keys, *order_by), lit(2**53)) < fraction * 2**53
    return _find_heavy_groups_in_sample(
        rows.filter(is_sampled), keys, order_by, _SAMPLES_PER_SLICE
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(rows: DataFrame) -> int:
    """Return the partition count for a frequently read checkpoint: one per core, and more only if it is large."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows.count() / _ROWS_PER_PARTITION),
    )
    return min(shuffle_partitions(spark), num_partitions)


def _find_heavy_groups_in_sample(
    sample: DataFrame, keys: Sequence[str], order_by: Sequence[str], stride: int
) -> list[HeavyGroup]:
    """Return the skewed groups in ``sample``, counting one slice per ``stride`` sampled rows of a group."""
    group = key_hash(keys).alias("group")
    if not order_by:
        group_counts = sample.groupBy(group).count().filter(col("count") >= 2 * stride)
        return [
            HeavyGroup(group_hash, count // stride)
            for group_hash, count in sorted(group_counts.collect())
        ]

    window = Window.partitionBy("group").orderBy("place")
    row_index = row_number().over(window) - 1
    is_boundary = (
        (row_index > 0)
        & (row_index % stride == 0)
        & lead("place", stride - 1).over(window).isNotNull()
    )
    bounds = (
        sample.select(group, global_sort_key(keys, order_by).alias("place"))
        .withColumn("is_cut", is_boundary)
        .filter("is_cut")
    )
    table = (
        bounds.groupBy("group")
        .agg(sort_array(collect_list("place")))
        .toArrow()
        .sort_by("group")
    )
    return [
        HeavyGroup(group_hash.as_py(), len(bounds) + 1, bounds.values)
        for group_hash, bounds in zip(*table.columns)
    ]
