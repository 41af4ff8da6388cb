"""Rate-based crawler detection, and the category ranking with crawler sessions excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import with_valid_time
from shoptrail.operators.categories import (
    DEFAULT_TOP_N,
    popularity_order,
    category_counts,
    rank_categories,
    sum_count_aggs,
)
from shoptrail.plans.joins import lookup_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.ranking import rank_all

MIN_BURST_ACTIONS = 20


def session_bursts(
    actions: DataFrame, min_actions: int = MIN_BURST_ACTIONS
) -> DataFrame:
    """Find one-minute tumbling windows where a session has at least ``min_actions`` actions. Supports streaming."""
    return (
        with_valid_time(actions)
        .groupBy("session_id", clock.minute_of().alias("minute_start"))
        .agg(
            count("*").alias("actions"), count_if(fields.is_click()).alias("click_rows")
        )
        .filter(col("actions") >= min_actions)
    )


def top_categories_without_crawlers(
    actions: DataFrame, n: int = DEFAULT_TOP_N, min_actions: int = MIN_BURST_ACTIONS
) -> DataFrame:
    """Return the top categories after excluding sessions with a burst, with their unfiltered ``raw_rank``."""
    crawlers = (
        session_bursts(actions, min_actions)
        .select("session_id", lit(True).alias("is_crawler"))
        .distinct()
    )
    projected = actions.select("seq", "session_id", *fields.CATEGORY_FIELDS)
    counts = checkpoint(
        category_counts(
            lookup_join(projected, crawlers, ["session_id"], "left"), ["is_crawler"]
        )
    )

    crawler_clicks = F.sum(
        when(col("is_crawler"), col("click_count")).otherwise(0)
    ).alias("crawler_clicks")
    raw = rank_all(
        counts.groupBy("category_id").agg(*sum_count_aggs(), crawler_clicks),
        [],
        popularity_order(),
        "raw_rank",
    )
    top_n = rank_categories(counts.filter(col("is_crawler").isNull()), n)
    joined = raw.select("category_id", "raw_rank", "crawler_clicks").join(
        broadcast(top_n), "category_id"
    )
    return joined.select(*top_n.columns, "raw_rank", "crawler_clicks")
