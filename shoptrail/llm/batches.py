"""Helpers for applying vectorized functions to Spark DataFrames in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import lengths_to_bounds, changes
from shoptrail.llm.workers import prepare_workers

BATCH_BYTES = 512 * 1024

_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

Columns = Mapping[str, np.ndarray | pa.Array | list]
BatchFunction = Callable[[pa.RecordBatch], Columns]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]]


def map_partitions(rows: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition with ``mapInArrow`` and cast the named columns it yields to ``schema``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, func: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``func`` to batches whose text size exceeds ``batch_bytes`` by at most one row."""
    return map_partitions(
        rows, lambda batches: map(func, split_batches(batches, batch_bytes)), schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: BatchFunction,
    schema: str,
    order: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Repartition by a non-null integer ``key`` and apply ``func`` to batches of complete groups.

    Small groups are combined until the batch reaches ``batch_bytes``. Groups are never split, so the
    caller must bound their size.
    """
    sorted_df = rows.repartition(key).sortWithinPartitions(key, *order)
    return map_partitions(
        sorted_df,
        lambda batches: map(func, _rebatch_by_group(batches, key, batch_bytes)),
        schema,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch at row boundaries after every ``batch_bytes`` of text."""
    for batch in batches:
        starts = np.flatnonzero(changes(_text_byte_bounds(batch)[:-1] // batch_bytes))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def select_columns(
    batch: pa.RecordBatch, *names: str, rows: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Select the named columns from a batch, optionally taking only the indices in ``rows``."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        bounds = _text_byte_bounds(batch)
        offset = 0
        is_group_start = changes(keys)
        is_group_start[0] = keys[0] != last_key
        for start in np.flatnonzero(is_group_start):
            if buffered_bytes + bounds[start] - bounds[offset] >= batch_bytes:
                yield pa.concat_batches([*buffer, batch.slice(offset, start - offset)])
                buffer, buffered_bytes, offset = [], 0, start
        buffer.append(batch.slice(offset))
        buffered_bytes = buffered_bytes + bounds[-1] - bounds[offset]
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _text_byte_bounds(batch: pa.RecordBatch) -> np.ndarray:
    row_sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in _TEXT_TYPES:
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return lengths_to_bounds(row_sizes)
