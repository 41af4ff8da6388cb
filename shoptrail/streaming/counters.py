"""Streaming counts over tumbling event-time windows, persisted incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import with_valid_time
from shoptrail.operators.crawlers import MIN_BURST_ACTIONS, session_bursts
from shoptrail.streaming.job import AggregatingStreamJob, PerSessionStreamJob
from shoptrail.streaming.reach import day_range_from_text

# The watermark starts at the Unix epoch and treats earlier events as late, so shift event time by exactly 2,000 years.
_EVENT_TIME_SHIFT = 730_485 * clock.DAY


class HourlyClicksStream(AggregatingStreamJob):
    """Count clicks per category in hourly tumbling windows.

    A window is finalized and evicted from state once event time is ``watermark_delay`` past its end.
    Clicks that arrive after that may be dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watermark_delay: str = "2 hours"
    ):
        super().__init__(spark, folder)
        self._wait = watermark_delay
        schema = "hour_start string, category_id bigint, click_count bigint"
        by_day = day_range_from_text("hour_start")
        self._published = self._table(
            "hourly_clicks", schema, ["hour_start", "category_id"], by_day
        )

    def result(self) -> DataFrame:
        return self._published.read()

    def _prepare(self, source: DataFrame) -> DataFrame:
        # Keep non-click actions under a null category so that they also advance the watermark.
        category_id = when(fields.is_click(), col("click_category_id")).alias(
            "category_id"
        )
        hour_start = clock.to_timestamp_string(
            unix_seconds("window.start") - _EVENT_TIME_SHIFT
        ).alias("hour_start")
        return (
            with_valid_time(source)
            .select(
                category_id,
                timestamp_seconds(col("second") + _EVENT_TIME_SHIFT).alias(
                    "event_time"
                ),
            )
            .withWatermark("event_time", self._wait)
            .groupBy(window("event_time", "1 hour"), "category_id")
            .agg(count("*").alias("click_count"))
            .select(hour_start, "category_id", "click_count")
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._published.upsert(batch_id, batch.filter(col("category_id").isNotNull()))


class BurstAlertsStream(PerSessionStreamJob):
    """Maintain one alert per session and one-minute tumbling window with at least ``min_actions`` actions."""

    def __init__(
        self, spark: SparkSession, folder: str, min_actions: int = MIN_BURST_ACTIONS
    ):
        super().__init__(spark, folder)
        self._min_actions = min_actions
        schema = (
            "session_id string, minute_start string, actions bigint, click_rows bigint"
        )
        self._published = self._table(
            "alerts",
            schema,
            ["session_id", "minute_start"],
            day_range_from_text("minute_start"),
        )

    def result(self) -> DataFrame:
        return self._published.read()

    def _prepare(self, source: DataFrame) -> DataFrame:
        return session_bursts(source, self._min_actions)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._published.upsert(batch_id, batch)
