"""Session funnels: along a page path, and from click to order to payment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from shoptrail.functions import fields
from shoptrail.operators.actions import (
    SESSION_ORDER,
    in_session_order,
    explode_categories,
)
from shoptrail.operators.conversion import HOP_COLUMNS, require_single_successors
from shoptrail.operators.paths import MAIN_PATH, next_pages_on_path, page_array
from shoptrail.operators.sessions import SEGMENT_ROWS
from shoptrail.plans.joins import salted_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.sequences import SLICE, Sequences, collect_in_order


def path_funnel(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH, block_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Count the sessions that reach each step of the path, both with gaps allowed and strictly consecutively."""
    sessions = in_session_order(actions)
    progress = _steps_reached(sessions, path, block_rows).unionByName(
        _consecutive_steps_reached(sessions, path), allowMissingColumns=True
    )

    def build_step_metrics(step_no: int) -> Column:
        reached = count_if(col("reached") >= step_no)
        reached_previous = (
            count_if(col("reached") >= step_no - 1) if step_no > 1 else lit(0)
        )
        return struct(
            lit(step_no).alias("step_no"),
            reached.alias("sessions_reached"),
            count_if(col("direct") >= step_no).alias("sessions_direct"),
            try_divide(reached, reached_previous).alias("step_rate"),
        )

    steps = array(*(build_step_metrics(step_no) for step_no in range(1, len(path) + 1)))
    return progress.agg(steps.alias("steps")).select(inline("steps"))


def path_dropoff_destinations(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Count drop-offs from the path by destination page, and how many later reach the expected next page.

    A null ``to_page`` marks the end of the session.
    """
    require_single_successors(path)
    sessions = in_session_order(actions)
    sort_key = struct(*SESSION_ORDER)
    target_pages = list(dict.fromkeys(path[1:]))
    dropoffs = (
        sessions.with_next(to_page="page_id")
        .rows.withColumn(
            "missed_page", explode(next_pages_on_path(col("page_id"), path))
        )
        .filter(~col("to_page").eqNullSafe(col("missed_page")))
        .select(
            "session_id",
            sort_key.alias("place"),
            col("page_id").alias("from_page"),
            "to_page",
            "missed_page",
        )
    )
    last_visits = (
        actions.filter(col("page_id").isin(target_pages))
        .groupBy("session_id", "page_id")
        .agg(F.max(sort_key).alias("place"))
        .groupBy("session_id")
        .agg(
            map_from_entries(collect_list(struct("page_id", "place"))).alias(
                "last_visit"
            )
        )
    )
    is_recovered = try_element_at("last_visit", "missed_page") > col("place")
    counts = (
        salted_join(dropoffs, last_visits, ["session_id"], "left", sessions.heavy)
        .groupBy(*HOP_COLUMNS)
        .agg(count("*").alias("dropoffs"), count_if(is_recovered).alias("recovered"))
    )
    share = col("dropoffs") / F.sum("dropoffs").over(Window.partitionBy("from_page"))
    return counts.select(
        *HOP_COLUMNS, "dropoffs", share.alias("dropoff_share"), "recovered"
    )


def category_funnel(actions: DataFrame) -> DataFrame:
    """For each clicked category, count the sessions that click it, then order it, then pay for it.

    Only a session's first click and last payment for a category matter, so both are aggregated
    into one row before the join with orders.
    """
    keys = ["session_id", "category_id"]
    sort_key = struct(*SESSION_ORDER)
    action_type = col("action_type")
    bounds = explode_categories(
        actions.filter(fields.is_click() | fields.is_payment())
    ).groupBy(*keys)
    bounds = bounds.agg(
        F.min(when(action_type == fields.CLICK, sort_key)).alias("first_click"),
        F.max(when(action_type == fields.PAY, sort_key)).alias("last_payment"),
    )
    bounds = checkpoint(bounds.filter(col("first_click").isNotNull()))
    orders = explode_categories(actions.filter(fields.is_order())).select(
        *keys, sort_key.alias("place")
    )
    conversion_counts = (
        salted_join(orders, bounds, keys)
        .filter(col("place") > col("first_click"))
        .groupBy(*keys)
        .agg(bool_or(col("place") < col("last_payment")).alias("paid"))
        .groupBy("category_id")
        .agg(count("*").alias("order_sessions"), count_if("paid").alias("pay_sessions"))
    )
    return (
        bounds.groupBy("category_id")
        .agg(count("*").alias("click_sessions"))
        .join(conversion_counts, "category_id", "left")
        .fillna(0)
        .withColumn("order_rate", try_divide("order_sessions", "click_sessions"))
        .withColumn("pay_rate", try_divide("pay_sessions", "order_sessions"))
    )


def _steps_reached(
    sessions: Sequences, path: Sequence[int], block_rows: int
) -> DataFrame:
    """Count the steps of the path that each session has ``reached`` in order.

    Each block of pages is summarized as a small state transition table, mapping the steps reached
    before the block to the steps reached after it. Tables of adjacent blocks compose, so a session
    is reduced by block and then by slice, and never has to fit in a single task.
    """
    path_pages = page_array(path)
    states = sequence(lit(0), lit(len(path)))

    def advance_state(state: Column, page: Column) -> Column:
        return state + get(path_pages, state).eqNullSafe(page).cast("int")

    def apply_transition(state: Column, table: Column) -> Column:
        return get(table, state)

    path_visits = sessions.sliced.filter(col("page_id").isin(list(path)))
    return (
        path_visits.withColumn("index", row_number().over(sessions.window))
        .groupBy("session_id", SLICE, ceil(col("index") / block_rows).alias("block"))
        .agg(collect_in_order(col("page_id"), col("index")).alias("pages"))
        .withColumn(
            "table",
            transform(states, lambda state: aggregate("pages", state, advance_state)),
        )
        .groupBy("session_id", SLICE)
        .agg(collect_in_order(col("table"), col("block")).alias("tables"))
        .withColumn(
            "table",
            transform(
                states, lambda state: aggregate("tables", state, apply_transition)
            ),
        )
        .groupBy("session_id")
        .agg(collect_in_order(col("table"), col(SLICE)).alias("tables"))
        .select(aggregate("tables", lit(0), apply_transition).alias("reached"))
    )


def _consecutive_steps_reached(sessions: Sequences, path: Sequence[int]) -> DataFrame:
    """Return ``direct``, the length of the longest path prefix that each session visits consecutively."""
    steps = sessions.with_upcoming("upcoming", "page_id", max(1, len(path) - 1)).rows
    mismatches = [
        when(~get("upcoming", index).eqNullSafe(page), index + 1)
        for index, page in enumerate(path[1:])
    ]
    return (
        steps.filter(col("page_id") == path[0])
        .groupBy("session_id")
        .agg(F.max(coalesce(*mismatches, lit(len(path)))).alias("direct"))
        .select("direct")
    )
