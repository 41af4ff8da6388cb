"""User-level analytics: cohort retention, RFM-style scoring and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    size,
    struct,
    unix_date,
    when,
)

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import with_valid_date
from shoptrail.plans.clusters import connected_components
from shoptrail.plans.joins import salted_join
from shoptrail.plans.lineage import checkpoint, stage
from shoptrail.plans.sequences import Sequences, running_sum


def weekly_user_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by their first active week."""
    week = clock.week_start(col("report_date")).alias("week")
    active_weeks = with_valid_date(actions).select("user_id", week).distinct()
    # In both windows, each partition has at most one row per calendar week.
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def customer_value_scores(actions: DataFrame, levels: int = 5) -> DataFrame:
    """Compute each paying user's recency, frequency and volume, with quantile scores from 1 to ``levels`` (best).

    Recency is relative to the latest payment across all users. Tied values get the same score.
    """
    customers = (
        with_valid_date(actions.filter(fields.is_payment()))
        .groupBy("user_id")
        .agg(
            F.max(unix_date("report_date")).alias("last_day"),
            count("*").alias("payments"),
            F.sum(size(fields.list_items("pay_product_ids"))).alias("paid_items"),
        )
    )
    customers = checkpoint(customers)
    customer_count, latest_day = customers.agg(count("*"), F.max("last_day")).first()
    metric_cols = {
        "recency_score": "last_day",
        "frequency_score": "payments",
        "volume_score": "paid_items",
    }
    scores = _quantile_scores(customers, metric_cols, customer_count, levels)
    recency = (lit(latest_day).cast("int") - col("last_day")).alias("recency_days")
    return customers.select("user_id", recency, "payments", "paid_items", *scores)


def linked_user_groups(actions: DataFrame) -> DataFrame:
    """Assign each user to a connected component of accounts linked by shared sessions.

    ``group_id`` is the minimum user id in the group. Placeholder session ids do not create links.
    """
    session_users = stage(actions.select("session_id", "user_id").distinct())
    # Linking each user to the session's minimum user id connects them all with one edge per user.
    shared_sessions = (
        session_users.filter(~fields.is_placeholder_session())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("dst"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = salted_join(
        session_users, shared_sessions, ["session_id"]
    ).withColumnRenamed("user_id", "src")
    components = connected_components(edges).withColumnRenamed("node", "user_id")

    users = (
        session_users.select("user_id").distinct().join(components, "user_id", "left")
    )
    users = checkpoint(users.withColumn("label", coalesce("label", "user_id")))
    groups = users.groupBy("label").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(users, groups, ["label"]).drop("label")


def _quantile_scores(
    df: DataFrame, metric_cols: dict[str, str], row_count: int, levels: int
) -> list[Column]:
    """Build exact quantile score columns, deriving thresholds from histograms to avoid sorting the input rows."""
    pairs = [
        struct(lit(name).alias("name"), col(column).alias("value"))
        for name, column in metric_cols.items()
    ]
    histogram = checkpoint(
        df.select(inline(array(*pairs))).groupBy("name", "value").count()
    )
    ranked = (
        Sequences.of(histogram, ["name"], ["value"])
        .with_earlier(worse=running_sum(col("count")))
        .rows
    )
    score = 1 + call_function("div", levels * col("worse"), lit(max(row_count, 1)))
    thresholds = ranked.groupBy("name", score).min("value").collect()

    def build_score_column(name: str) -> Column:
        cases = [
            when(col(metric_cols[name]) >= cutoff, level)
            for key, level, cutoff in thresholds
            if key == name
        ]
        return array_max(array(lit(1), *cases)).alias(name)

    return list(map(build_score_column, metric_cols))
