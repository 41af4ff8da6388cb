"""Top-N rankings that are updated incrementally as actions arrive.

Counts increase monotonically, so an unchanged entry outside the top N cannot enter it. Each ranking
is therefore recomputed from its previous version and the counts that the batch changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, when

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import (
    filter_clicks,
    explode_categories,
    with_valid_time,
)
from shoptrail.operators.categories import (
    CATEGORY_COUNTS_SCHEMA,
    DEFAULT_TOP_N,
    TOP_CATEGORIES_SCHEMA,
    category_counts,
    to_click_category_lookup,
    event_count_aggs,
    rank_categories,
    sum_count_aggs,
)
from shoptrail.operators.leaderboards import LEADERBOARD_SCHEMA, rank_sessions
from shoptrail.plans.ranking import top_per_group
from shoptrail.sources.folders import scratch_folder
from shoptrail.sources.logs import ParsedLog, stream_lines
from shoptrail.sources.schema import QUARANTINE_SCHEMA
from shoptrail.streaming.job import AggregatingStreamJob, PerSessionStreamJob, StreamJob
from shoptrail.streaming.reach import day_range_from_text


class TopCategoriesStream(StreamJob):
    """Maintain the top categories across all raw log files so far. Malformed lines are quarantined."""

    def __init__(self, spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N):
        super().__init__(spark, folder)
        self._n = n
        self._quarantine = self._table("quarantine", QUARANTINE_SCHEMA.toDDL())
        self._totals = self._table("totals", CATEGORY_COUNTS_SCHEMA)
        self._published = self._table("top_categories", TOP_CATEGORIES_SCHEMA)

    def result(self) -> DataFrame:
        return self._published.read()

    def quarantined(self) -> DataFrame:
        """Return the malformed lines so far, with their source location and rejection reason."""
        return self._quarantine.read()

    def _open(self, input_folder: str, max_files: int | None) -> DataFrame:
        return stream_lines(self.spark, input_folder, max_files)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "stream") as scratch:
            log = ParsedLog.of(batch, scratch, fields.CATEGORY_FIELDS)
            self._quarantine.upsert(batch_id, log.quarantined)
            counts = self._totals.read(batch_id - 1).unionByName(
                category_counts(log.loaded)
            )
            self._totals.replace(
                batch_id, counts.groupBy("category_id").agg(*sum_count_aggs())
            )
        self._published.replace(
            batch_id, rank_categories(self._totals.read(batch_id), self._n)
        )


class TopSessionsStream(PerSessionStreamJob):
    """Maintain the top sessions for each of the current top categories.

    A leaderboard is kept for every category, so earlier clicks still count when a category enters the top N.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        categories: int = DEFAULT_TOP_N,
        sessions: int = DEFAULT_TOP_N,
    ):
        super().__init__(spark, folder)
        self._categories = categories
        self._sessions = sessions
        self._leaders = self._table("top_categories", TOP_CATEGORIES_SCHEMA)
        self._boards = self._table("all_lists", LEADERBOARD_SCHEMA)
        self._published = self._table("top_sessions", LEADERBOARD_SCHEMA)

    def result(self) -> DataFrame:
        return self._published.read()

    def _prepare(self, source: DataFrame) -> DataFrame:
        # Compute both grouping levels in one aggregation: a null session_id marks the category total.
        null_session = lit(None).cast("string")
        levels = when(fields.is_click(), array(null_session, "session_id")).otherwise(
            array(null_session)
        )
        events = explode_categories(source).select(
            "category_id", "action_type", explode(levels).alias("session_id")
        )
        return events.groupBy("category_id", "session_id").agg(*event_count_aggs())

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        is_total = col("session_id").isNull()
        totals = batch.filter(is_total).drop("session_id")
        candidates = _updated(self._leaders.read(batch_id - 1), totals, ["category_id"])
        self._leaders.replace(batch_id, rank_categories(candidates, self._categories))

        counts = batch.filter(~is_total).select(
            col("category_id").try_cast("bigint"), "session_id", "click_count"
        )
        # Safe to prefilter: a session outside the batch's top N misses the overall top N with its new or old count.
        top_changed = rank_sessions(counts, self._sessions).select(*counts.columns)
        candidates = _updated(
            self._boards.read(batch_id - 1), top_changed, ["category_id", "session_id"]
        )
        self._boards.replace(batch_id, rank_sessions(candidates, self._sessions))

        top_categories = to_click_category_lookup(self._leaders.read(batch_id))
        self._published.replace(
            batch_id,
            self._boards.read(batch_id).join(
                top_categories, "category_id", "left_semi"
            ),
        )


class TrendingCategoriesStream(AggregatingStreamJob):
    """Maintain the most clicked categories per sliding event-time window. Late clicks are never dropped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = 3,
        slide_seconds: int = 15 * clock.MINUTE,
        slides_per_window: int = 4,
    ):
        super().__init__(spark, folder)
        self._n = n
        self._slide_seconds = slide_seconds
        self._slides = slides_per_window
        schema = "window_start string, category_rank int, category_id bigint, click_count bigint"
        # A window's ranking never shrinks, so upserting by rank overwrites all of its rows.
        keys = ["window_start", "category_rank"]
        self._published = self._table(
            "trending", schema, keys, day_range_from_text("window_start")
        )

    def result(self) -> DataFrame:
        return self._published.read()

    def _prepare(self, source: DataFrame) -> DataFrame:
        slide = clock.period_index(col("second"), self._slide_seconds)
        windows = explode(sequence(slide - (self._slides - 1), slide)).alias("slide")
        counts = (
            with_valid_time(filter_clicks(source))
            .select("category_id", windows)
            .groupBy("slide", "category_id")
            .count()
        )
        window_start = clock.to_timestamp_string(
            col("slide") * self._slide_seconds
        ).alias("window_start")
        return counts.select(
            window_start, "category_id", col("count").alias("click_count")
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        rankings = self._published.read(
            batch_id - 1, ranges=self._published.ranges_of(batch)
        )
        rankings = rankings.join(
            batch.select("window_start").distinct(), "window_start"
        )
        candidates = _updated(rankings, batch, ["window_start", "category_id"])
        order_by = [-col("click_count"), col("category_id")]
        self._published.upsert(
            batch_id,
            top_per_group(
                candidates, ["window_start"], order_by, self._n, "category_rank"
            ),
        )


def _updated(listed: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ranked and changed entries by key, keeping the latest counts (the maximum, as counts only increase)."""
    max_counts = [
        F.max(name).alias(name) for name in changed.columns if name not in keys
    ]
    return (
        changed.unionByName(listed.select(*changed.columns))
        .groupBy(*keys)
        .agg(*max_counts)
    )
