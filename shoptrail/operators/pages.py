"""Page-level metrics: traffic, dwell time, click depth and goal conversion probability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from shoptrail.operators.actions import SESSION_ORDER, in_session_order, with_valid_time
from shoptrail.operators.conversion import HOP_COLUMNS, hop_rates, page_transitions
from shoptrail.operators.paths import MAIN_PATH
from shoptrail.operators.sessions import IDLE_SECONDS
from shoptrail.plans.graphs import breadth_first_search, iterate, messenger
from shoptrail.plans.lineage import checkpoint


def page_traffic(actions: DataFrame) -> DataFrame:
    """Compute visits, distinct sessions and users, entries, exits and bounces per page."""
    visit_counts = (
        actions.groupBy("page_id", "session_id", "user_id")
        .count()
        .groupBy("page_id")
        .agg(
            F.sum("count").alias("visits"),
            count_distinct("session_id").alias("sessions"),
            count_distinct("user_id").alias("users"),
        )
    )
    step = struct(*SESSION_ORDER, "page_id")
    is_entry = col("end_no") == 0
    entry_exit_counts = (
        actions.groupBy("session_id")
        .agg(
            array(F.min(step)["page_id"], F.max(step)["page_id"]).alias("ends"),
            count("*").alias("actions"),
        )
        .select("actions", posexplode("ends").alias("end_no", "page_id"))
        .groupBy("page_id")
        .agg(
            count_if(is_entry).alias("entries"),
            count_if(~is_entry).alias("exits"),
            count_if(is_entry & (col("actions") == 1)).alias("bounces"),
        )
    )
    return (
        visit_counts.join(entry_exit_counts, "page_id", "left")
        .fillna(0, ["entries", "exits", "bounces"])
        .withColumn("exit_rate", col("exits") / col("visits"))
        .withColumn("bounce_rate", try_divide("bounces", "entries"))
    )


def page_dwell_times(actions: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Compute the exact mean, median and 90th percentile dwell time (seconds until the next action) per page.

    Gaps above ``idle_seconds`` are excluded as inactivity. This bounds the size of each page's histogram,
    so percentiles can be computed from it without sorting individual dwell times.
    """
    steps = (
        in_session_order(actions, with_valid_time).with_next(next_second="second").rows
    )
    dwell_time = (col("next_second") - col("second")).alias("stay")
    histogram = (
        steps.select("page_id", dwell_time)
        .filter(col("stay") <= idle_seconds)
        .groupBy("page_id", "stay")
        .count()
    )
    page_window = Window.partitionBy("page_id")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(page_window.orderBy("stay")),
            "total": F.sum("count").over(page_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, col("stay")))

    return cumulative.groupBy("page_id").agg(
        F.sum("count").alias("stays"),
        (F.sum(col("stay") * col("count")) / F.sum("count")).alias("mean_seconds"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )


def page_click_depth(
    actions: DataFrame, start_page: int = MAIN_PATH[0], min_sessions: int = 2
) -> DataFrame:
    """Compute the shortest path length from ``start_page`` to each page, or null if unreachable.

    Only transitions seen in at least ``min_sessions`` sessions become edges, which filters out
    those made by a single crawler.
    """
    edges = (
        page_transitions(actions)
        .groupBy(*HOP_COLUMNS)
        .agg(count_distinct("session_id").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
        .toDF("src", "dst", "weight")
    )
    pages = _get_page_nodes(actions)
    depths = breadth_first_search(edges, pages.filter(col("node") == start_page))
    return pages.join(depths, "node", "left").toDF("page_id", "depth", "via_page")


def page_goal_probability(
    actions: DataFrame, goal_page: int = MAIN_PATH[-1], hops: int = 20
) -> DataFrame:
    """Compute each page's probability of reaching ``goal_page`` within ``hops`` transitions at the observed rates."""
    pages = _get_page_nodes(actions)
    goal = pages.filter(col("node") == goal_page).withColumn("probability", lit(1.0))
    # Propagate probabilities along reversed edges. A self-loop makes the goal an absorbing state.
    reversed_edges = (
        hop_rates(actions)
        .filter(col("from_page") != goal_page)
        .select("to_page", "from_page", "rate")
    )
    edges = reversed_edges.union(goal.select("node", "node", "probability")).toDF(
        "src", "dst", "weight"
    )
    weighted_sum = F.sum(col("weight") * col("probability")).alias("probability")
    with messenger(edges) as send_messages:
        probabilities = iterate(
            goal,
            lambda state: send_messages(state).groupBy("node").agg(weighted_sum),
            hops,
        )
    return (
        pages.join(probabilities, "node", "left")
        .fillna({"probability": 0.0})
        .withColumnRenamed("node", "page_id")
    )


def _get_page_nodes(actions: DataFrame) -> DataFrame:
    return checkpoint(actions.select(col("page_id").alias("node")).distinct())
