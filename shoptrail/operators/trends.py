"""Daily, rolling and week-over-week category rankings.

Actions are grouped by ``action_date``; rows without a valid date are excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    explode_outer,
    lit,
    sequence,
    unix_date,
)

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import with_valid_date
from shoptrail.operators.categories import (
    DEFAULT_TOP_N,
    popularity_order,
    category_counts,
    event_count_aggs,
    rank_categories,
    sum_count_aggs,
)
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.ranking import rank_all


def daily_top_categories(actions: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` categories per day."""
    daily = with_valid_date(category_counts(actions, ["action_date"]))
    return rank_categories(daily, n, ["report_date"])


def rolling_top_categories(
    actions: DataFrame, days: int = 7, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` categories over a rolling ``days``-day window ending on each date with activity."""
    # explode_outer keeps dates with no category events, which are still ranked using the preceding days.
    category = explode_outer(fields.category_items()).alias("category_id")
    events = actions.select(
        "action_date", fields.action_type().alias("action_type"), category
    )
    daily = with_valid_date(
        checkpoint(
            events.groupBy("action_date", "category_id").agg(*event_count_aggs())
        )
    )
    day_offset = explode(sequence(lit(0), lit(days - 1))).alias("days_later")
    rolling_counts = (
        daily.filter(col("category_id").isNotNull())
        .select("*", day_offset)
        .groupBy(
            date_add("report_date", "days_later").alias("report_date"), "category_id"
        )
        .agg(*sum_count_aggs())
    )
    report_dates = daily.select("report_date").distinct()
    return rank_categories(rolling_counts, n, ["report_date"]).join(
        report_dates, "report_date"
    )


def weekly_category_movers(actions: DataFrame) -> DataFrame:
    """Compute each category's weekly rank and its change from the previous calendar week."""
    daily = with_valid_date(category_counts(actions, ["action_date"]))
    weekly = daily.groupBy(
        clock.week_start(col("report_date")).alias("week_start"), "category_id"
    )
    ranked = rank_all(
        weekly.agg(*sum_count_aggs()),
        ["week_start"],
        popularity_order(),
        "category_rank",
    )

    prev_week_window = (
        Window.partitionBy("category_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank = col("category_rank")
    prev_rank = col("previous_rank")
    return ranked.withColumn(
        "previous_rank", F.max(rank).over(prev_week_window)
    ).withColumns(
        {
            "places_gained": prev_rank - rank,
            "entered_top_ten": (rank <= DEFAULT_TOP_N)
            & (prev_rank.isNull() | (prev_rank > DEFAULT_TOP_N)),
        }
    )
