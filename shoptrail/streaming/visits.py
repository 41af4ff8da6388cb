"""Streaming sessionization of each user's actions into visits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import with_valid_time
from shoptrail.operators.sessions import IDLE_SECONDS
from shoptrail.plans.lineage import checkpoint
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.reach import Reach, day_range_from_seconds

# Visits are partitioned by start day, except that those longer than a day go to this dedicated partition.
_LONG_VISITS = 10**9


class UserVisitsStream(StreamJob):
    """Maintain a table of visits: sequences of a user's actions with no gap longer than ``idle_seconds``.

    Actions within one period of that length always belong to the same visit, so a batch is pre-aggregated
    to one segment per user and period. A user's segment and visit counts are thus bounded by elapsed time,
    regardless of activity. Segments are merged with nearby stored visits, which may extend or combine them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, idle_seconds: int = IDLE_SECONDS
    ):
        super().__init__(spark, folder)
        self._idle_seconds = idle_seconds
        schema = "user_id bigint, first_second bigint, last_second bigint, actions bigint, click_rows bigint"
        range_by = f"if(last_second - first_second > {clock.DAY}, {_LONG_VISITS}, {day_range_from_seconds('first_second')})"
        self._visits = self._table(
            "visits", schema, ["user_id", "first_second", "last_second"], range_by
        )

    def result(self) -> DataFrame:
        return self._visits.read().select(
            "user_id",
            clock.to_timestamp_string(col("first_second")).alias("visit_start"),
            clock.to_timestamp_string(col("last_second")).alias("visit_end"),
            "actions",
            "click_rows",
        )

    def _prepare(self, source: DataFrame) -> DataFrame:
        return with_valid_time(source).select(
            "user_id",
            col("second").alias("first_second"),
            col("second").alias("last_second"),
            lit(1).alias("actions"),
            fields.is_click().cast("int").alias("click_rows"),
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        start = col("first_second")
        end = col("last_second")
        periods = batch.groupBy(
            "user_id", clock.period_index(start, self._idle_seconds).alias("period")
        )
        segments = checkpoint(
            periods.agg(F.min(start).alias("first_second"), *_totals()).drop("period")
        )
        user_bounds = segments.groupBy("user_id").agg(
            (F.min(start) - self._idle_seconds).alias("since"),
            (F.max(end) + self._idle_seconds).alias("until"),
        )
        # Look ahead two idle timeouts: a segment lasts less than one, and can merge with a visit one more past its end.
        scope = Reach.of(
            segments,
            "user_id",
            "first_second",
            clock.DAY + self._idle_seconds,
            2 * self._idle_seconds,
        )
        nearby = self._visits.read(
            batch_id - 1, scope.owners, {*scope.days, _LONG_VISITS}
        )
        nearby = nearby.join(user_bounds, "user_id").filter(
            (end >= col("since")) & (start <= col("until"))
        )
        segments = segments.withColumn("is_stored", lit(False)).union(
            nearby.select(*segments.columns, lit(True))
        )
        self._visits.upsert(
            batch_id, self._merge(checkpoint(segments)), remove_when=col("is_absorbed")
        )

    def _merge(self, segments: DataFrame) -> DataFrame:
        """Merge segments into visits, and flag stored visits superseded by a longer one with ``is_absorbed``."""
        start = col("first_second")
        visit_start = col("visit_start")
        user_window = Window.partitionBy("user_id").orderBy(start)
        prev_max_end = F.max("last_second").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boundary = when(
            prev_max_end.isNull() | (start - prev_max_end > self._idle_seconds), start
        )
        sessionized = segments.withColumn("opening", boundary).withColumn(
            "visit_start", F.max("opening").over(user_window)
        )
        visits = (
            sessionized.groupBy("user_id", visit_start)
            .agg(*_totals())
            .withColumnRenamed("visit_start", "first_second")
        )
        stored = segments.filter("is_stored").drop("is_stored")
        superseded = stored.join(
            visits, list(self._visits.keys), "left_anti"
        ).withColumn("is_absorbed", lit(True))
        return visits.withColumn("is_absorbed", lit(False)).unionByName(superseded)


def _totals() -> list[Column]:
    return [
        F.max("last_second").alias("last_second"),
        F.sum("actions").alias("actions"),
        F.sum("click_rows").alias("click_rows"),
    ]
