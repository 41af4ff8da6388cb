"""Window functions over ordered groups of any size.

A standard window sends a whole group to one task, and a crawler's session can be a third of the log.
:class:`Sequences` splits such skewed groups into slices of consecutive rows, evaluates the window per
slice and corrects for the slice boundaries, so the result matches the standard window:

* For lead and lag, each boundary row is replicated to the adjacent slice.
* For running aggregates, each slice is reduced to one row, and the aggregate of the preceding slices
  is broadcast back. There are at most about eight such rows per shuffle partition.

Boundaries are sampled from the rows themselves, so they also work when a whole group falls within one
second. Non-skewed groups are not split, and the table is shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shoptrail.plans.portions import get_chunk_count
from shoptrail.plans.skew import (
    HeavyGroup,
    View,
    find_heavy_groups,
    is_heavy,
    global_sort_key,
    whole,
)

SLICE = "_slice"
_HOME, _IS_CUT = "_home_slice", "_is_cut"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding rows, split into value, aggregate and merge steps for slicing."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over the preceding rows; 0 on the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` over the preceding rows; null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def running_last(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` among the preceding rows (an as-of lookup)."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        coalesce,
        depends_on_order=True,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    Build one with :meth:`of`, chain ``with_`` methods, and read the result from :attr:`rows`.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    heavy: Sequence[HeavyGroup]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        view: View = whole,
    ) -> "Sequences":
        """Sample ``view(df)`` and split its skewed groups into slices. The input must be deterministic."""
        df = view(df)
        return cls.cut(df, keys, order_by, find_heavy_groups(df, keys, order_by))

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        heavy_groups: Sequence[HeavyGroup],
    ) -> "Sequences":
        """Split known skewed groups into slices. Their boundary rows must be present in ``df``."""
        return cls(df, keys, order_by, heavy_groups)._resliced()

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self.sliced.drop(SLICE, _IS_CUT)

    @property
    def window(self) -> WindowSpec:
        """The window over one slice of :attr:`sliced`. Slice IDs increase in sort order within a group."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def with_next(self, **columns: str) -> "Sequences":
        """Add the lead of each source column under the given name; null on a group's last row."""
        return self._with_neighbour(lead, columns, keep_in=col(_HOME))

    def with_previous(self, **columns: str) -> "Sequences":
        """Add the lag of each source column under the given name; null on a group's first row."""
        return self._with_neighbour(
            lag, columns, keep_in=col(_HOME) - col(_IS_CUT).cast("int")
        )

    def with_position(self, name: str) -> "Sequences":
        """Add the 1-based row number within the group as a bigint."""
        counted = self.with_earlier(**{name: running_sum(lit(1))})
        return counted.with_columns(**{name: col(name) + 1})

    def with_columns(self, **columns: Column) -> "Sequences":
        """Add non-window columns between two window operations, so that both share one shuffle."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def with_earlier(self, **columns: RunningAggregate) -> "Sequences":
        """Add each running aggregate under the given name, computed over the group's preceding rows."""
        preceding_rows = self.window.rowsBetween(Window.unboundedPreceding, -1)
        df = self.sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_rows)
                for name, agg in columns.items()
            }
        )
        if self.heavy:
            df = self._join_carries(df, self._earlier_slices(columns))
        merged = {
            name: agg.merge(col(name), col("_carry")[name] if self.heavy else lit(None))
            for name, agg in columns.items()
        }
        return replace(self, sliced=df.withColumns(merged).drop("_carry"))

    def with_upcoming(self, name: str, column: str, count: int) -> "Sequences":
        """Add a null-padded array of the next ``count`` values of ``column``, which must not contain nulls."""
        lead_cols = [f"_ahead_{offset}" for offset in range(1, count + 1)]
        df = self.sliced.withColumns(
            {
                lead_col: lead(column, index + 1).over(self.window)
                for index, lead_col in enumerate(lead_cols)
            }
        )
        values = [col(lead_col) for lead_col in lead_cols]
        if self.heavy:
            df = self._join_carries(df, self._later_heads(column, count))
            local_count = sum(value.isNotNull().cast("int") for value in values)
            values = [
                coalesce(value, get("_carry", index - local_count))
                for index, value in enumerate(values)
            ]
        return replace(
            self, sliced=df.withColumn(name, array(*values)).drop("_carry", *lead_cols)
        )

    def in_portions(self, transform: Callable[["Sequences"], DataFrame]) -> DataFrame:
        """Compute ``transform(self)`` in chunks of bounded size. It must process each group independently.

        A non-skewed group falls within one chunk, so it can be aggregated without another shuffle.
        """
        num_chunks = get_chunk_count(self.rows)
        non_skewed = self.rows.filter(~is_heavy(self.keys, self.heavy)).repartition(
            num_chunks, *self.keys
        )
        non_skewed_result = transform(self.cut(non_skewed, self.keys, self.order, []))
        if not self.heavy:
            return non_skewed_result
        skewed_slices = self._heavy_rows().repartition(num_chunks, *self.keys, SLICE)
        return non_skewed_result.union(transform(replace(self, sliced=skewed_slices)))

    def _resliced(self) -> "Sequences":
        """Assign slice IDs in skewed groups by counting the boundaries at or before each row with a binary search."""
        if not self.heavy:
            return self.with_columns(**{SLICE: lit(0), _IS_CUT: lit(False)})
        sort_key = global_sort_key(self.keys, self.order)
        boundary_keys = pa.concat_arrays([group.cuts for group in self.heavy])
        schema = StructType().add(
            "cuts", ArrayType(self.sliced.select(sort_key).schema[0].dataType)
        )
        bounds_table = pa.table(
            {"cuts": pa.ListArray.from_arrays([0, len(boundary_keys)], boundary_keys)}
        )
        bounds = self.sliced.sparkSession.createDataFrame(bounds_table, schema).scalar()

        slice_id = col(SLICE)
        df = self.sliced.withColumn(SLICE, when(is_heavy(self.keys, self.heavy), 0))
        for bit in reversed(range(len(boundary_keys).bit_length())):
            step = 2**bit
            df = df.withColumn(
                SLICE,
                slice_id
                + when(get(bounds, slice_id + (step - 1)) <= sort_key, step).otherwise(
                    0
                ),
            )
        is_boundary = coalesce(get(bounds, slice_id - 1) == sort_key, lit(False))
        return replace(
            self,
            sliced=df.withColumns(
                {_IS_CUT: is_boundary, SLICE: coalesce(slice_id, lit(0))}
            ),
        )

    def _with_neighbour(
        self,
        offset_fn: Callable[[str], Column],
        columns: dict[str, str],
        keep_in: Column,
    ) -> "Sequences":
        """Apply lead or lag, copying boundary rows to both adjacent slices and keeping the copy in ``keep_in``."""
        offset_cols = {
            name: offset_fn(source).over(self.window)
            for name, source in columns.items()
        }
        if not self.heavy:
            return self.with_columns(**offset_cols)
        df = self.sliced if _IS_CUT in self.sliced.columns else self._resliced().sliced
        slice_id = col(_HOME)
        df = (
            df.withColumnRenamed(SLICE, _HOME)
            .withColumn(
                SLICE,
                explode(
                    when(col(_IS_CUT), array(slice_id - 1, slice_id)).otherwise(
                        array(slice_id)
                    )
                ),
            )
            .withColumns(offset_cols)
            .filter(col(SLICE) == keep_in)
        )
        return replace(self, sliced=df.drop(_HOME, _IS_CUT))

    def _earlier_slices(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Return the aggregates over all preceding slices for each slice of a skewed group."""
        totals = self._heavy_rows().groupBy(*self.keys, SLICE)
        totals = totals.agg(
            *(self._slice_total(agg).alias(name) for name, agg in columns.items())
        )
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_cols = [
            agg.aggregate(col(name)).over(preceding_slices).alias(name)
            for name, agg in columns.items()
        ]
        return totals.select(*self.keys, SLICE, struct(*carry_cols).alias("_carry"))

    def _slice_total(self, agg: RunningAggregate) -> Column:
        if agg.depends_on_order:
            return max_by(agg.value, when(agg.value.isNotNull(), struct(*self.order)))
        return agg.aggregate(agg.value)

    def _later_heads(self, column: str, count: int) -> DataFrame:
        """Return the first ``count`` values that follow each slice of a skewed group."""
        first_values = (
            self._heavy_rows()
            .withColumn("_index", row_number().over(self.window))
            .filter(col("_index") <= count)
            .groupBy(*self.keys, SLICE)
            .agg(collect_in_order(col(column), col("_index")).alias("_head"))
        )
        following = collect_list("_head").over(
            self._across_slices().rowsBetween(1, count)
        )
        return first_values.select(
            *self.keys, SLICE, F.slice(flatten(following), 1, count).alias("_carry")
        )

    def _heavy_rows(self) -> DataFrame:
        return self.sliced.filter(is_heavy(self.keys, self.heavy))

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _join_carries(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast-join one carry-over row per slice. The join key is a struct to make the join null-safe."""
        join_key = struct(*self.keys, SLICE)
        carry_df = broadcast(carry_df.select(join_key.alias("_address"), "_carry"))
        return df.join(carry_df, join_key == col("_address"), "left").drop("_address")


def collect_in_order(value: Column, sort_key: Column) -> Column:
    """Aggregate a group of bounded size into an array of ``value``, sorted by ``sort_key``."""
    return sort_array(
        collect_list(struct(sort_key.alias("index"), value.alias("value")))
    )["value"]
