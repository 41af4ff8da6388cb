"""High-cardinality aggregations with a bounded task size.

Spark sizes tasks by compressed bytes, and each task holds state for every group it sees. With nearly
one group per row, that takes far more memory than the input size suggests. Here the rows are first
repartitioned into *chunks* with a target row count, so a larger table yields more tasks, not larger ones.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shoptrail.plans.skew import find_heavy_groups, is_heavy

CHUNK_ROWS_SETTING = "spark.shoptrail.portionRows"
DEFAULT_CHUNK_ROWS = 200_000


def get_chunk_count(df: DataFrame) -> int:
    """Return the number of chunks needed for ``df``, with a minimum of one per core."""
    spark = df.sparkSession
    rows_per_chunk = int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_chunk)
    )


def aggregate_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    unique_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``aggregate(df)`` in chunks. The aggregation's grouping columns must include ``keys``.

    A non-skewed group is fully aggregated within one chunk, without another shuffle. Skewed groups
    are distributed across all chunks by ``unique_cols``, and Spark merges their partial aggregates.
    ``df`` is evaluated more than once and must be deterministic.
    """
    heavy_groups = find_heavy_groups(df, keys)
    num_chunks = get_chunk_count(df)
    non_skewed = aggregate(
        df.filter(~is_heavy(keys, heavy_groups)).repartition(num_chunks, *keys)
    )
    if not heavy_groups:
        return non_skewed
    return non_skewed.union(
        aggregate(
            df.filter(is_heavy(keys, heavy_groups)).repartition(
                num_chunks, *unique_cols
            )
        )
    )
