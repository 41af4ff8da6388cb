"""Upserts on plain Parquet, for tables maintained by batch and streaming jobs."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from shoptrail.plans.joins import broadcast_limit, estimate_size_bytes
from shoptrail.plans.skew import View, whole
from shoptrail.sources.folders import (
    is_complete,
    list_names,
    mark_complete,
    read_text,
    table_writer,
    write_text,
)

_RANGE = "_range"


@dataclass
class _Layout:
    """Manifest of a table version: the folders of each partition and of the changes pending compaction."""

    range_by: str
    ranges: dict[str, list[str]] = field(default_factory=dict)
    pending: list[str] = field(default_factory=list)
    pending_key_bytes: int = 0


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as numbered version folders. Write cost scales with the changed data.

    A version becomes visible once its folder is marked complete, and is immutable from then on. A writer
    can therefore fail at any point without corrupting stored rows, and writing a version is idempotent.
    Concurrent writers are not supported.

    Rows are partitioned into *ranges* by ``range_by``, an integer SQL expression that never changes for a
    key, such as a day. Changes are first stored separately. When their keys exceed the broadcast limit,
    only the partitions with the most changes are compacted. Reads therefore never shuffle the base data.

    Without ``keys``, the table is append-only and no partition is ever rewritten.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str] = ()
    range_by: str = "0"
    compact_after: int = 16

    def latest_version(self, up_to: int | None = None) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        versions = sorted(
            (
                int(name)
                for name in list_names(self.spark, self.folder)
                if name.isdecimal()
            ),
            reverse=True,
        )
        return next(
            (
                version
                for version in versions
                if (up_to is None or version <= up_to) and self._has(version)
            ),
            None,
        )

    def read(
        self,
        version: int | None = None,
        row_filter: View = whole,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table as of a version (default: latest). Partitions outside ``ranges`` are pruned before listing."""
        layout = self._layout(version)
        changes = self._pending(layout, ranges)
        range_ids = layout.ranges if ranges is None else set(map(str, ranges))
        base_df = row_filter(
            self._scan(
                [
                    folder
                    for range_id in range_ids
                    for folder in layout.ranges.get(range_id, [])
                ]
            )
        )
        if self.keys:
            base_df = base_df.join(
                broadcast(changes.select(*self.keys)), list(self.keys), "left_anti"
            )
        upserts = self._newest(changes).filter(~col("_removed"))
        return self._conform(base_df).union(row_filter(self._conform(upserts)))

    def read_changes(self, after: int, up_to: int) -> DataFrame:
        """Read all rows upserted in versions ``(after, up_to]``. Each version must have its changes stored."""
        for version in range(after + 1, up_to + 1):
            if not self._has(version):
                raise FileNotFoundError(
                    f"version {version} of {self.folder} is missing or incomplete"
                )
        return self._scan(
            [f"{version:08d}/changes" for version in range(after + 1, up_to + 1)]
        )

    def ranges_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the given rows."""
        return {
            range_id
            for (range_id,) in df.select(self.range_number).distinct().collect()
        }

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        if not self._has(version):
            self._commit(
                version, _Layout(self.range_by, self._file(version, self._conform(df)))
            )

    def upsert(
        self, version: int, df: DataFrame, remove_when: Column | bool = False
    ) -> None:
        """Insert or update rows, deleting those that match ``remove_when``. Keys must be unique and non-null."""
        if self._has(version):
            return
        layout = self._layout(version - 1)
        layout.pending.append(
            self._write(
                f"{version:08d}/changes", self._as_changes(version, df, remove_when)
            )
        )
        if self.keys:
            layout.pending_key_bytes += (
                self._scan(layout.pending[-1:])
                .agg(estimate_size_bytes(*self.keys))
                .first()[0]
            )
        if len(
            layout.pending
        ) >= self.compact_after or layout.pending_key_bytes > broadcast_limit(
            self.spark
        ):
            self._compact(version, layout)
        self._commit(version, layout)

    def insert(self, version: int, df: DataFrame) -> None:
        """Append rows in a single write, rewriting nothing. Keys must be unique and never have been in the table.

        Each task writes one file per table partition it sees, so the input should be clustered by partition.
        """
        if self._has(version):
            return
        layout = self._layout(version - 1)
        for range_id, folders in self._write_ranges(
            f"{version:08d}/changes", self._as_changes(version, df)
        ).items():
            layout.ranges.setdefault(range_id, []).extend(folders)
        self._commit(version, layout)

    def stored_range_by(self) -> str:
        """Return the partition expression the table was created with, and must always be opened with."""
        return self._stored_layout(None).range_by

    def folders_in_use(self, version: int | None = None) -> list[str]:
        """List the data folders a version references. Other, older data can be expired once no reader needs it."""
        layout = self._layout(version)
        return [
            f"{self.folder}/{name}"
            for names in (*layout.ranges.values(), layout.pending)
            for name in names
        ]

    @property
    def range_number(self) -> Column:
        """The partition value of a row."""
        return coalesce(expr(self.range_by).cast("bigint"), lit(0))

    def _compact(self, version: int, layout: _Layout) -> None:
        """Merge pending changes into their partitions, deferring those with too few changes to justify a rewrite."""
        changes = self._newest(self._pending(layout))
        layout.pending, layout.pending_key_bytes = [], 0
        if not self.keys:
            for range_id, folders in self._file(
                version, self._conform(changes)
            ).items():
                layout.ranges.setdefault(range_id, []).extend(folders)
            return
        sizes = changes.groupBy(self.range_number.alias(_RANGE)).agg(
            estimate_size_bytes(*self.keys).alias("size")
        )
        sizes = sorted(sizes.select("size", _RANGE).collect())
        deferred = [
            total
            for total in accumulate(size for size, _ in sizes)
            if 2 * total <= broadcast_limit(self.spark)
        ]
        to_compact = [range_id for _, range_id in sizes[len(deferred) :]]
        should_compact = self.range_number.isin(to_compact)
        if deferred:
            layout.pending.append(
                self._write(f"{version:08d}/waiting", changes.filter(~should_compact))
            )
            layout.pending_key_bytes = deferred[-1]
        if to_compact:
            base_df = self._scan(
                [
                    folder
                    for range_id in to_compact
                    for folder in layout.ranges.pop(str(range_id), [])
                ]
            )
            unchanged = self._conform(
                base_df.join(
                    changes.filter(should_compact), list(self.keys), "left_anti"
                )
            )
            layout.ranges |= self._file(
                version,
                unchanged.union(
                    self._conform(changes.filter(should_compact & ~col("_removed")))
                ),
            )

    def _file(self, version: int, df: DataFrame) -> dict[str, list[str]]:
        """Write rows to a new folder per partition."""
        folder = f"{version:08d}/ranges"
        if self.range_by.isdecimal():
            return {self.range_by: [self._write(folder, df)]}
        return self._write_ranges(folder, df, gather=True)

    def _write_ranges(
        self, folder: str, df: DataFrame, gather: bool = False
    ) -> dict[str, list[str]]:
        df = df.withColumn(_RANGE, self.range_number)
        if gather:
            df = df.hint("rebalance", _RANGE)
        table_writer(df, self._path(folder)).partitionBy(_RANGE).save()
        names = [
            name
            for name in list_names(self.spark, self._path(folder))
            if name.startswith(f"{_RANGE}=")
        ]
        return {name.removeprefix(f"{_RANGE}="): [f"{folder}/{name}"] for name in names}

    def _as_changes(
        self, version: int, df: DataFrame, remove_when: Column | bool = False
    ) -> DataFrame:
        metadata_columns = lit(version).cast("bigint").alias("_version"), lit(
            remove_when
        ).alias("_removed")
        return self._conform(df, *metadata_columns)

    def _pending(
        self, layout: _Layout, ranges: Collection[int] | None = None
    ) -> DataFrame:
        changes = self._scan(layout.pending, ", _version bigint, _removed boolean")
        return (
            changes
            if ranges is None
            else changes.filter(self.range_number.isin(list(ranges)))
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        if not self.keys:
            return changes
        return (
            changes.groupBy(*self.keys)
            .agg(max_by(struct("*"), "_version").alias("row"))
            .select("row.*")
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _conform(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self._fields),
            *extra_columns,
        )

    def _scan(self, folders: Sequence[str], extra_ddl: str = "") -> DataFrame:
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], self.schema + extra_ddl).limit(0)
        reader = self.spark.read.schema(self.schema + extra_ddl)
        return reader.parquet(*map(self._path, folders), recursiveFileLookup=True)

    def _write(self, folder: str, df: DataFrame) -> str:
        table_writer(df, self._path(folder)).save()
        return folder

    def _layout(self, up_to: int | None) -> _Layout:
        layout = self._stored_layout(up_to)
        if layout.range_by != self.range_by:
            raise ValueError(
                f"{self.folder} is filed by {layout.range_by}, not by {self.range_by}"
            )
        return layout

    def _stored_layout(self, up_to: int | None) -> _Layout:
        version = self.latest_version(up_to)
        if version is None:
            return _Layout(self.range_by)
        return _Layout(
            **json.loads(
                read_text(self.spark, self._path(f"{version:08d}/layout.json"))
            )
        )

    def _commit(self, version: int, layout: _Layout) -> None:
        write_text(
            self.spark,
            self._path(f"{version:08d}/layout.json"),
            json.dumps(asdict(layout)),
        )
        mark_complete(self.spark, self._path(f"{version:08d}"))

    def _has(self, version: int) -> bool:
        return is_complete(self.spark, self._path(f"{version:08d}"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
