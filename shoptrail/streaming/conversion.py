"""Streaming conversion rates that remain exact with late and out-of-order actions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_set,
    explode,
    get,
    regexp_extract,
    sort_array,
)

from shoptrail.operators.conversion import (
    HOP_COUNTS_SCHEMA,
    STEP_COLUMNS,
    hop_count_changes,
    session_hours,
    sum_hop_counts,
    surroundings,
    with_rates,
)
from shoptrail.operators.paths import MAIN_PATH
from shoptrail.plans.joins import make_semi_join_filter
from shoptrail.plans.lineage import stage
from shoptrail.sources.folders import scratch_folder
from shoptrail.streaming.job import PerSessionStreamJob
from shoptrail.streaming.reach import day_range_from_text

# Matches a timestamp's date or, if malformed, its prefix through the first invalid character. Preserves sort order.
_DAY_PATTERN = r"(?s)^(?:\d{4}-\d\d-\d?|\d{4}-\d{0,2}|\d{0,4}).?"


class PageConversionStream(PerSessionStreamJob):
    """Maintain the conversion rates of a page path over all actions so far.

    Sessions never expire and are unbounded in size, so their steps are stored in a table partitioned by
    day. The state store only tracks each session's active days. A batch reads the days it affects and,
    for each of its sessions, the previous and next active days. New steps are paired only with adjacent
    steps. The resulting deltas are added to the counts, which retracts any transitions that late rows
    invalidate.
    """

    def __init__(
        self, spark: SparkSession, folder: str, path: Sequence[int] = MAIN_PATH
    ):
        super().__init__(spark, folder)
        self._path = path
        schema = "session_id string, action_time string, seq bigint, page_id bigint"
        self._steps = self._table(
            "steps", schema, range_by=day_range_from_text("action_time")
        )
        self._published = self._table("hops", HOP_COUNTS_SCHEMA)

    def result(self) -> DataFrame:
        return with_rates(self._published.read())

    def _prepare(self, source: DataFrame) -> DataFrame:
        """Return the new steps, plus one row per affected session with all its active ``days`` so far."""
        session_days = source.groupBy("session_id").agg(
            collect_set(_extract_day("action_time")).alias("days")
        )
        return source.select(*STEP_COLUMNS).unionByName(
            session_days, allowMissingColumns=True
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        is_step = col("days").isNull()
        self._steps.upsert(batch_id, batch.filter(is_step))
        new_steps = self._steps.read_changes(batch_id - 1, batch_id)
        with scratch_folder(self.spark, "stream") as scratch:
            nearby_steps = stage(
                self._steps_near(new_steps, batch.filter(~is_step), batch_id - 1),
                scratch,
            )
            deltas = hop_count_changes(
                nearby_steps, new_steps, self._path, keep_when=True
            )
            counts = sum_hop_counts(
                self._published.read(batch_id - 1).unionByName(deltas)
            )
            self._published.replace(batch_id, counts)

    def _steps_near(
        self, new_steps: DataFrame, session_days: DataFrame, version: int
    ) -> DataFrame:
        """Return the steps as of ``version`` that may be adjacent to a new step. Empty for the first batch."""
        if self._steps.latest_version(version) is None:
            return new_steps.limit(0)
        hours = session_hours(new_steps)
        session_days = session_days.select(
            "session_id", sort_array("days").alias("days")
        )
        affected_days = session_days.join(
            hours.select("session_id", _extract_day("hour").alias("day")).distinct(),
            "session_id",
        )
        index = array_position("days", col("day")).cast("int") - 1
        adjacent_days = array_compact(
            array(*(get("days", index + offset) for offset in (-1, 0, 1)))
        )
        days = self._steps.ranges_of(
            affected_days.select(explode(adjacent_days).alias("action_time"))
        )
        return surroundings(
            self._steps.read(
                version, make_semi_join_filter(hours.select("session_id")), days
            ),
            hours,
        )


def _extract_day(time_column: str) -> Column:
    return regexp_extract(time_column, _DAY_PATTERN, 0)
