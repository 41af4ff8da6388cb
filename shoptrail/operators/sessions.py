"""Session summaries, page paths and sessionization by inactivity timeout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    struct,
    when,
)

from shoptrail.functions import clock, fields, labels
from shoptrail.operators.actions import SESSION_ORDER, in_session_order, with_valid_time
from shoptrail.plans.portions import aggregate_in_chunks
from shoptrail.plans.sequences import collect_in_order, running_last, running_sum

IDLE_SECONDS = 30 * clock.MINUTE
SEGMENT_ROWS = 1000


def row_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the total row count and the counts by action type."""
    return [
        count("*").alias("actions"),
        count_if(fields.is_click()).alias("click_rows"),
        count_if(fields.is_order()).alias("order_rows"),
        count_if(fields.is_payment()).alias("pay_rows"),
    ]


def session_summary(actions: DataFrame) -> DataFrame:
    """Return one row per session with its user, action counts, entry and exit pages, and duration.

    Entry and exit pages are determined by ``SESSION_ORDER``. Duration uses valid timestamps only.
    """
    return aggregate_in_chunks(actions, ["session_id"], ["seq"], _aggregate_sessions)


def _aggregate_sessions(actions: DataFrame) -> DataFrame:
    step = struct(*SESSION_ORDER, "page_id", "user_id")
    timestamped = actions.withColumn(
        "valid_time", when(clock.is_valid_time(), col("action_time"))
    )
    sessions = timestamped.groupBy("session_id").agg(
        F.min(step)["user_id"].alias("first_user_id"),
        *row_count_aggregates(),
        count_if(fields.is_search()).alias("searches"),
        count_distinct("page_id").alias("distinct_pages"),
        F.min(step)["page_id"].alias("entry_page"),
        F.max(step)["page_id"].alias("exit_page"),
        F.min("valid_time").alias("start_time"),
        F.max("valid_time").alias("end_time"),
    )
    return sessions.withColumn(
        "duration_seconds",
        clock.to_seconds("end_time") - clock.to_seconds("start_time"),
    )


def page_segments(actions: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Collect each session's ordered ``pages`` into arrays of up to ``segment_rows``, with a 1-based ``segment_no``."""
    steps = in_session_order(actions).with_position("position").rows
    segment_no = ceil(col("position") / segment_rows).cast("int").alias("segment_no")
    return steps.groupBy("session_id", segment_no).agg(
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        collect_in_order(col("page_id"), col("position")).alias("pages"),
    )


def session_paths(actions: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Format each session's full page path as text, split into segments to bound row size for crawler sessions."""
    return page_segments(actions, segment_rows).select(
        "session_id",
        "segment_no",
        size("pages").alias("actions"),
        "first_time",
        "last_time",
        labels.path_label(col("pages")).alias("page_path"),
    )


def split_idle_sessions(
    actions: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Assign each action with a valid timestamp to a visit. A gap over ``idle_seconds`` starts a new visit."""
    is_new_visit = coalesce(
        col("second") - col("previous_second") > idle_seconds, lit(True)
    )
    start_marker = when(is_new_visit, struct("rows_before", "action_time"))
    steps = (
        in_session_order(actions, with_valid_time)
        .with_previous(previous_second="second")
        .with_earlier(
            rows_before=running_sum(lit(1)),
            visits_before=running_sum(is_new_visit.cast("int")),
        )
        .with_earlier(last_opening=running_last(start_marker))
    )
    visit_start = coalesce(start_marker, "last_opening")
    return steps.rows.select(
        "seq",
        "session_id",
        (col("visits_before") + is_new_visit.cast("int")).alias("visit_no"),
        (col("rows_before") - visit_start["rows_before"] + 1).alias("step_no"),
        visit_start["action_time"].alias("visit_start"),
    )
