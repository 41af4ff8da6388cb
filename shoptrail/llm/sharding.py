"""Deterministic shuffling and sharding with an invertible mapping from rows to shard positions.

Each row gets a global row number, which is permuted by a keyed Feistel network. Position ``p`` maps to slot
``p // shards`` of shard ``p % shards``, so shard sizes differ by at most one row and slots are contiguous.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, struct

from shoptrail.llm.arrays import mix64
from shoptrail.llm.corpus import freeing_shuffles, materialize
from shoptrail.llm.workers import prepare_workers
from shoptrail.plans.sequences import Sequences
from shoptrail.sources.folders import mark_complete, scratch_folder

_NETWORK_ROUNDS = 8
_WRITE_PASSES = 3


@dataclass(frozen=True)
class ShardPermutation:
    """A pseudo-random bijection between ``rows`` row numbers and the slots of ``shards`` shards."""

    rows: int
    shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError(f"there must be at least one shard, not {self.shards}")

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, self._keys()), self.shards)
        return shards, slots

    def row_numbers(self, shard: int, slots: np.ndarray) -> np.ndarray:
        """Map a shard's slots back to row numbers, so a data loader can resume without a lookup table."""
        return self._walk(np.asarray(slots) * self.shards + shard, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(_NETWORK_ROUNDS, self.seed % 2**64, np.uint64))
        return mix64(seeds + np.arange(1, _NETWORK_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Permute by cycle walking: the Feistel domain is up to 4x the row count, so repeat until in range."""
        values = np.array(indices, np.int64).astype(np.uint64)
        if (values >= self.rows).any():
            raise IndexError(f"there are only {self.rows} rows")
        half_bits = max(1, ((self.rows - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.rows]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, order_by: Sequence[str], num_shards: int, seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows are numbered from 0 by the ``order_by`` columns, nulls first, so the result depends only on the
    data and the seed. Tied rows still get distinct positions, but in arbitrary order.
    The input is scanned more than once, so materialize it first if it is expensive to compute.
    """
    prepare_workers(df.sparkSession)
    permutation = ShardPermutation(df.count(), num_shards, seed)

    @arrow_udf("shard int, slot long")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shard, slot = permutation.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    keyed_df = df.select(struct(*order_by).alias("key"), struct("*").alias("row"))
    numbered_df = Sequences.of(keyed_df, [], ["key"]).with_position("position").rows
    row_number = col("position") - 1
    assigned_df = numbered_df.withColumn("place", locate(row_number))
    row = col("row").withField("row_number", row_number)
    row = row.withField("shard", col("place.shard")).withField(
        "slot", col("place.slot")
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order yields slot order.

    The input is materialized once, then shards are sorted in several passes that each release their shuffle
    files. This limits shuffle storage to a fraction of the corpus. The table is marked complete at the end.
    """
    spark = assigned_df.sparkSession
    with scratch_folder(spark, "assigned") as scratch_dir, freeing_shuffles(spark):
        materialized_df = materialize(assigned_df, scratch_dir)
        for pass_index in range(_WRITE_PASSES):
            pass_df = materialized_df.filter(
                coalesce(pmod("shard", lit(_WRITE_PASSES)), lit(0)) == pass_index
            )
            sorted_df = pass_df.repartitionByRange(
                "shard", "slot"
            ).sortWithinPartitions("shard", "slot")
            writer = sorted_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.partitionBy("shard").parquet(
                folder, mode="append" if pass_index else "error"
            )
    mark_complete(spark, folder)
