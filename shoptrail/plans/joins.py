"""Joins that handle skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. The
lookup tables in this library are mostly aggregates on the join key, so it does not optimise them.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.skew import (
    HeavyGroup,
    View,
    find_heavy_groups,
    key_hash,
    shuffle_partitions,
)

MAX_BROADCAST_BYTES_SETTING = "spark.shoptrail.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
TILE_ROWS = 256

_SALT = "_salt"


@dataclass(frozen=True)
class Salting:
    """Distributes the rows of each skewed key across salt buckets and replicates its lookup rows to each bucket.

    The salt is a hash of the whole row, so it is deterministic across task retries.
    Duplicate rows therefore get the same salt: aggregate them first, or keep a unique column.
    """

    keys: Sequence[str]
    ways: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        heavy: Sequence[HeavyGroup] | None = None,
    ) -> "Salting":
        """Build the salting for ``df``, sampling it for skewed keys unless ``heavy`` is given."""
        heavy = find_heavy_groups(df, keys) if heavy is None else heavy
        hashed_key = key_hash([col(key).cast(df.schema[key].dataType) for key in keys])
        # Round bucket counts up to powers of two so a few set lookups cover any number of skewed keys.
        hashes_by_bucket_count = defaultdict(list)
        for group in heavy:
            hashes_by_bucket_count[2 ** (group.slices - 1).bit_length()].append(
                group.key_hash
            )
        cases = [
            when(hashed_key.isin(hashes), num_buckets)
            for num_buckets, hashes in hashes_by_bucket_count.items()
        ]
        return cls(keys, coalesce(*cases, lit(1)) if cases else None)

    @property
    def join_keys(self) -> list[str]:
        return list(self.keys) if self.ways is None else [*self.keys, _SALT]

    def deal(self, df: DataFrame) -> DataFrame:
        """Prepare the large side for :meth:`join` by adding a salt column if any key is skewed."""
        return (
            df
            if self.ways is None
            else df.withColumn(_SALT, pmod(F.hash(*df.columns), self.ways))
        )

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self.ways is not None:
            lookup_df = lookup_df.withColumn(
                _SALT, explode(sequence(lit(0), self.ways - 1))
            )
        return salted_df.join(lookup_df, self.join_keys, how).drop(_SALT)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: Sequence[HeavyGroup] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has few rows per key, salting skewed keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Select only the needed columns
    of ``df`` first, since the salt hashes all of them.
    """
    salting = Salting.of(df, keys, heavy)
    return salting.join(salting.deal(df), lookup_df, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that is expected to be small: broadcast it if it fits, otherwise salt the join."""
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def make_semi_join_filter(keys_df: DataFrame) -> View:
    """Return a filter that semi-joins to ``keys_df``, using a broadcast if it fits and salting otherwise."""
    keys, keys_df = keys_df.columns, checkpoint(keys_df.distinct())
    if fits_broadcast(keys_df):
        return lambda df: df.join(broadcast(keys_df), keys, "left_semi").select(
            *df.columns
        )
    return lambda df: salted_join(df, keys_df, keys, "left_semi").select(*df.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit."""
    return df.agg(estimate_size_bytes("*")).first()[0] <= broadcast_limit(
        df.sparkSession
    )


def estimate_size_bytes(*columns: str) -> Column:
    """Return an aggregate expression that estimates the size of ``columns`` from their JSON encoding."""
    return coalesce(F.sum(octet_length(to_json(struct(*columns)))), lit(0))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size, as measured by :func:`estimate_size_bytes`."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Perform a many-to-many inner join whose output can be much larger than its input.

    Both sides must have the column ``count_col``, the number of right rows with that key. Those rows
    are hashed into tiles of about ``TILE_ROWS`` rows, which are distributed across tasks.
    """
    num_tiles = ceil(col(count_col) / TILE_ROWS)
    tile_key = struct(*keys, _SALT)
    salted = right.withColumn(
        _SALT, pmod(F.hash(*right.columns), num_tiles)
    ).withColumn("_tile", tile_key)
    replicated = left.withColumn(
        _SALT, explode(sequence(lit(0), num_tiles - 1))
    ).withColumn("_tile", tile_key)
    # Repartition explicitly, since Spark would otherwise coalesce partitions or broadcast based on input size.
    salted = salted.drop(*keys, count_col, _SALT).repartition(
        shuffle_partitions(right.sparkSession), "_tile"
    )
    return replicated.join(salted.hint("merge"), "_tile").drop("_tile", _SALT)
