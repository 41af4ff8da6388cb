"""Merge late-arriving and corrected actions into the action store and restate the affected aggregates."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    raise_error,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from shoptrail.functions import labels
from shoptrail.operators.categories import (
    CATEGORY_COUNTS_SCHEMA,
    COUNT_COLUMNS,
    category_counts,
    sum_count_aggs,
)
from shoptrail.operators.conversion import (
    HOP_COLUMNS,
    HOP_COUNTS_SCHEMA,
    STEP_COLUMNS,
    count_path_hops,
    hop_count_changes,
    sum_hop_counts,
    surroundings,
    with_next_page,
)
from shoptrail.operators.paths import MAIN_PATH
from shoptrail.plans.joins import make_semi_join_filter
from shoptrail.plans.lineage import checkpoint, stage
from shoptrail.plans.skew import View, whole
from shoptrail.sources.folders import scratch_folder
from shoptrail.sources.schema import (
    ACTION_SCHEMA,
    DELIVERY_SCHEMA,
    FIELD_NAMES,
    LINE_LOCATION_FIELDS,
    LOG_FIELDS,
)
from shoptrail.sources.versioned import VersionedTable

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
ROWS_PER_RANGE = 10_000_000

_LINEAGE_COLUMNS = [field.name for field in LINE_LOCATION_FIELDS]
_SESSION_RANGES = 256


class ActionStore:
    """Versioned action table into which deliveries are merged by ``seq``.

    The table is range-partitioned by ``seq``, with ranges sized from the initial load to hold about ``range_rows``
    rows. A merge reads only the affected ranges and writes only the changed rows. Each changed row keeps its
    previous values in ``replaced``, so downstream aggregates can be updated from the changes alone.
    """

    def __init__(
        self, spark: SparkSession, folder: str, range_rows: int = ROWS_PER_RANGE
    ):
        schema = StructType([*DELIVERY_SCHEMA, *LINE_LOCATION_FIELDS]).add(
            "outcome", "string"
        )
        schema.add("replaced", StructType(LOG_FIELDS))
        self.spark, self._range_rows = spark, range_rows
        self._unranged = VersionedTable(spark, folder, schema.toDDL(), ["seq"])

    @property
    def version(self) -> int | None:
        """The latest committed version: 0 after the initial load, None for an empty store."""
        return self._unranged.latest_version()

    @property
    def range_number(self) -> Column:
        """The expression that maps an action to its range partition."""
        return self._table.range_number

    def create(self, actions: DataFrame) -> None:
        """Write the initial rows, each of which must have a ``seq``. No-op if the store is already initialized."""
        if self.version is None:
            null_columns = dict.fromkeys(
                ["delivered_at", "replaced", *_LINEAGE_COLUMNS], lit(None)
            )
            self._table_for(actions).replace(
                0,
                _require_non_null_seq(actions).withColumns(
                    {**null_columns, "outcome": lit(KEPT)}
                ),
            )

    def read(
        self,
        version: int | None = None,
        row_filter: View = whole,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the actions as of a version, each with the ``outcome`` of its last accepted delivery."""
        return self._table.read(version, row_filter, ranges).select(
            *ACTION_SCHEMA.names, "outcome"
        )

    def read_with_origin(self) -> DataFrame:
        """Read the actions with their ``file_name`` and ``line_no``, which are null unless loaded from a log."""
        return self._table.read().select(*ACTION_SCHEMA.names, *_LINEAGE_COLUMNS)

    def append(self, lines_df: DataFrame) -> None:
        """Atomically append log lines. Their ``seq`` values must not already be in use."""
        audit_columns = {
            "delivered_at": lit(None),
            "outcome": lit(INSERTED),
            "replaced": lit(None),
        }
        self._table_for(lines_df).insert(
            (self.version or 0) + 1,
            _require_non_null_seq(lines_df).withColumns(audit_columns),
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries, keeping the latest ``delivered_at`` per ``seq`` and breaking ties by greatest row value.

        The same rule applies against stored rows, so replaying or reordering merges yields the same actions.
        """
        table = self._table_for(deliveries)
        version = self.version or 0
        delivery_struct = struct("delivered_at", struct(*FIELD_NAMES).alias("fields"))
        latest_df = (
            _require_non_null_seq(deliveries)
            .groupBy("seq")
            .agg(F.max(delivery_struct).alias("new"))
        )
        stored_df = table.read(
            version,
            make_semi_join_filter(deliveries.select("seq")),
            table.ranges_of(deliveries),
        )
        stored_df = stored_df.select(
            "seq", delivery_struct.alias("old"), *_LINEAGE_COLUMNS
        )
        is_new = col("old").isNull()
        outcome = (
            when(is_new, INSERTED)
            .when(col("new.fields") == col("old.fields"), KEPT)
            .otherwise(UPDATED)
        )
        accepted_df = latest_df.join(stored_df, "seq", "left").filter(
            is_new | (col("new") > col("old"))
        )
        audit_columns = [
            col("new.delivered_at"),
            outcome.alias("outcome"),
            col("old.fields").alias("replaced"),
        ]
        table.upsert(
            version + 1,
            accepted_df.select(
                "seq", "new.fields.*", *audit_columns, *_LINEAGE_COLUMNS
            ),
        )

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the changes between two versions, with ``sign`` 1 for added rows and -1 for the rows they replaced."""
        changes_df = self._table.read_changes(from_version, to_version)
        added_df = changes_df.filter(col("outcome") != KEPT).select(
            *ACTION_SCHEMA.names, lit(1).alias("sign")
        )
        return added_df.union(
            changes_df.filter(col("outcome") == UPDATED).select(
                "seq", "replaced.*", lit(-1)
            )
        )

    @property
    def _table(self) -> VersionedTable:
        return replace(self._unranged, range_by=self._unranged.stored_range_by())

    def _table_for(self, df: DataFrame) -> VersionedTable:
        """Return the target table. The initial load sets the range width, since ``seq`` may have gaps of any size."""
        if self.version is not None:
            return self._table
        row_count, quartiles = (
            _require_non_null_seq(df)
            .agg(count("*"), percentile_approx("seq", [0.25, 0.75], 100))
            .first()
        )
        avg_seq_gap = (
            max(1, 2 * (quartiles[1] - quartiles[0]) // row_count) if row_count else 1
        )
        return replace(
            self._unranged,
            range_by=f"seq div {min(avg_seq_gap * self._range_rows, 2**62)}",
        )


class DailyCategoryCounts:
    """Category counts per ``action_date``, maintained incrementally from an :class:`ActionStore`."""

    def __init__(self, store: ActionStore, folder: str):
        self._store = store
        self._keys = ["action_date", "category_id"]
        schema = f"action_date string, {CATEGORY_COUNTS_SCHEMA}"
        partition_expr = "unix_date(try_cast(action_date AS date)) div 30"
        self._table = VersionedTable(
            store.spark, folder, schema, self._keys, partition_expr
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self) -> None:
        """Refresh to the latest store version. After the initial full aggregation, only changes are read."""
        last_version = self._table.latest_version()
        target_version = self._store.version
        if last_version == target_version:
            return
        if last_version is None:
            self._table.replace(
                target_version,
                category_counts(self._store.read(target_version), ["action_date"]),
            )
            return
        deltas_df = category_counts(
            self._store.changes(last_version, target_version),
            ["action_date"],
            col("sign"),
        )
        affected_df = self._table.read(last_version).join(
            deltas_df, self._keys, "left_semi"
        )
        counts_df = (
            affected_df.unionByName(deltas_df)
            .groupBy(*self._keys)
            .agg(*sum_count_aggs())
        )
        self._table.upsert(
            target_version, counts_df, remove_when=greatest(*COUNT_COLUMNS) == 0
        )


class PathConversion:
    """Hop counts for a path, maintained incrementally from an :class:`ActionStore`. Each path needs its own folder.

    An index table, hash-partitioned by session id, maps each session to the store ranges that contain its
    rows, so a refresh reads only the ranges of the sessions that changed.
    """

    def __init__(
        self, store: ActionStore, folder: str, path: Sequence[int] = MAIN_PATH
    ):
        self._store, self._path = store, path
        self._table = VersionedTable(store.spark, f"{folder}/hops", HOP_COUNTS_SCHEMA)
        schema = "session_id string, store_range bigint"
        partition_expr = f"pmod(hash(session_id), {_SESSION_RANGES})"
        self._places = VersionedTable(
            store.spark, f"{folder}/sessions", schema, range_by=partition_expr
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the transition and visit counts per hop as of a store version."""
        return self._table.read(version)

    def refresh(self) -> None:
        """Refresh to the latest store version. After the first full run, only hops near a change are recomputed."""
        last_version = self._table.latest_version()
        target_version = self._store.version
        if last_version == target_version:
            return
        if last_version is None:
            self._note_places(target_version, self._store.read(target_version))
            self._table.replace(
                target_version,
                count_path_hops(
                    with_next_page(self._store.read(target_version)), self._path
                ),
            )
            return
        # Corrections that do not change the session, time or page cancel out here.
        changes_df = (
            self._store.changes(last_version, target_version)
            .groupBy(*STEP_COLUMNS)
            .agg(F.sum("sign").alias("sign"))
        )
        changes_df = checkpoint(changes_df.filter(col("sign") != 0))
        added_df = changes_df.filter(col("sign") > 0).drop("sign")
        session_filter = make_semi_join_filter(changes_df.select("session_id"))
        self._note_places(target_version, added_df)
        ranges_df = self._places.read(
            last_version, session_filter, self._places.ranges_of(changes_df)
        ).select("store_range")
        affected_df = self._store.read(
            last_version,
            session_filter,
            {range_id for (range_id,) in ranges_df.distinct().collect()},
        )
        replaced_df = checkpoint(changes_df.select("seq").distinct()).withColumn(
            "is_replaced", lit(True)
        )
        with scratch_folder(self._store.spark, "refresh") as scratch:
            before_df = stage(
                surroundings(affected_df, changes_df).join(replaced_df, "seq", "left"),
                scratch,
            )
            deltas_df = hop_count_changes(
                before_df, added_df, self._path, keep_when=col("is_replaced").isNull()
            )
            self._table.replace(
                target_version,
                sum_hop_counts(self._table.read(last_version).unionByName(deltas_df)),
            )

    def restatement(self, since: int) -> DataFrame:
        """Compare the counts at version ``since`` with the current counts, for hops that occur in either."""
        before_df = self.read(since).toDF(
            *HOP_COLUMNS, "transitions_before", "visits_before"
        )
        after_df = self.read().toDF(*HOP_COLUMNS, "transitions_after", "visits_after")
        joined_df = before_df.join(after_df, HOP_COLUMNS, "full").fillna(0)
        return (
            joined_df.filter(greatest("transitions_before", "transitions_after") > 0)
            .select(
                labels.flow_label().alias("flow"), *joined_df.drop(*HOP_COLUMNS).columns
            )
            .withColumn("rate_after", try_divide("transitions_after", "visits_after"))
        )

    def _note_places(self, version: int, actions: DataFrame) -> None:
        session_ranges_df = actions.select(
            "session_id", self._store.range_number.alias("store_range")
        )
        self._places.upsert(version, session_ranges_df.distinct())


def _require_non_null_seq(df: DataFrame) -> DataFrame:
    """Enforce a non-null integer ``seq``, since a row without this key could never be looked up."""
    if not isinstance(df.schema["seq"].dataType, IntegralType):
        raise TypeError(
            "a stored action needs an integer seq; a LogAppender numbers the lines of a log"
        )
    return df.withColumn(
        "seq", coalesce("seq", raise_error(lit("an action has no seq")))
    )
