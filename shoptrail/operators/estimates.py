"""Approximate metrics that trade a bounded error for lower cost, using sketches and session sampling."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    sqrt,
    unix_date,
    when,
    xxhash64,
)

from shoptrail.functions import clock, labels
from shoptrail.operators.actions import (
    SESSION_ORDER,
    product_clicks,
    explode_categories,
    with_valid_date,
    with_valid_time,
)
from shoptrail.operators.conversion import HOP_COLUMNS, count_path_hops
from shoptrail.operators.paths import MAIN_PATH
from shoptrail.plans.sequences import Sequences
from shoptrail.plans.skew import find_large_groups, is_heavy

# HyperLogLog with 2**14 registers: about 8 KB per sketch at most, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# Maximum rank error of an approximate percentile, as a fraction of the row count.
PERCENTILE_ERROR = 1 / 5000

_SKETCH_MERGE_TASKS = 256
_SAMPLE_BUCKETS = 1_000_000


def category_reach(actions: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct users and sessions per category and action type."""
    return (
        explode_categories(actions)
        .groupBy("category_id", "action_type")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(_distinct_sketch("user_id")).alias("users"),
            hll_sketch_estimate(_distinct_sketch("session_id")).alias("sessions"),
        )
    )


def daily_user_sketches(actions: DataFrame) -> DataFrame:
    """Build a compact ``users`` HLL sketch per date and city, which can be merged over any date range."""
    return (
        with_valid_date(actions)
        .groupBy("report_date", "city_id")
        .agg(_distinct_sketch("user_id").alias("users"))
    )


def active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate each city's distinct users over windows ending on each date, from :func:`daily_user_sketches`."""
    window = Window.partitionBy("city_id").orderBy(unix_date("report_date"))
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("users").over(window.rangeBetween(1 - days, 0))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    return sketches.select("report_date", "city_id", *estimates)


def session_quantiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of session length and duration per session start date."""
    sessions = (
        with_valid_time(actions)
        .groupBy("session_id")
        .agg(
            F.min(clock.day_of()).alias("start_date"),
            count("*").alias("actions"),
            (F.max("second") - F.min("second")).alias("duration_seconds"),
        )
    )
    measures = ["actions", "duration_seconds"]
    quantiles = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / PERCENTILE_ERROR)
    daily = sessions.groupBy("start_date").agg(
        count("*").alias("sessions"),
        *(
            percentile_approx(name, quantiles, accuracy).alias(name)
            for name in measures
        ),
    )
    exploded = inline(arrays_zip(lit(list(percentiles)).alias("percentile"), *measures))
    return daily.select("start_date", "sessions", exploded).select(
        "start_date", "percentile", "sessions", *measures
    )


def heavy_products(actions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find products with at least ``min_share`` of all product clicks, using a frequent-items sketch.

    No product with less than half that share is returned, and the count error is at most a quarter of
    it. Only fixed-size sketches are shuffled, regardless of product cardinality.
    """
    # A sketch that tracks k items has a count error of at most 3.5 / k of the total rows.
    capacity = math.ceil(3.5 / (min_share / 4))
    merge_task = pmod(spark_partition_id(), lit(_SKETCH_MERGE_TASKS))
    sketch = (
        product_clicks(actions)
        .withColumn("merge_task", merge_task)
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {capacity})").alias("sketch"),
            count("*").alias("clicks"),
        )
        # Group by a constant key so that empty partitions do not emit empty sketches, which cannot be merged.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("clicks").alias("total_clicks"),
        )
    )
    estimates = sketch.select(
        inline(expr(f"approx_top_k_estimate(sketch, {capacity})")), "total_clicks"
    )
    heavy_hitters = estimates.filter(
        col("count") >= 0.75 * min_share * col("total_clicks")
    )
    return heavy_hitters.toDF("product_id", "click_estimate", "total_clicks")


def sampled_page_conversion(
    actions: DataFrame,
    path: Sequence[int] = MAIN_PATH,
    fraction: float = 0.2,
    confidence: float = 0.95,
    seed: int = 0,
    large_session_share: float = 0.001,
) -> DataFrame:
    """Estimate the path's conversion rates, with confidence intervals, from a sample of whole sessions.

    Sessions are sampled by a hash of their id before any shuffle. A session with about ``large_session_share``
    of all rows could skew a rate on its own, so such sessions are always included, with weight 1 rather than
    ``1 / fraction``. The result is deterministic for the same rows and arguments.
    The interval treats sessions as the sampling units, which accounts for correlation within a session.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    session_key = ["session_id"]
    large_sessions = find_large_groups(
        actions, session_key, SESSION_ORDER, large_session_share
    )
    is_large = is_heavy(session_key, large_sessions)
    is_sampled = (
        pmod(xxhash64(lit(seed), "session_id"), lit(_SAMPLE_BUCKETS))
        < fraction * _SAMPLE_BUCKETS
    )
    sampled = Sequences.cut(
        actions.filter(is_large | is_sampled),
        session_key,
        SESSION_ORDER,
        large_sessions,
    )
    per_session = count_path_hops(
        sampled.with_next(next_page="page_id").rows, path, session_key
    )

    weight = when(is_large, 1.0).otherwise(1 / fraction)
    transitions = col("transitions")
    visits = col("visits")
    variance_weight = weight * (weight - 1)
    total_visits = F.sum(weight * visits)
    rate = F.sum(weight * transitions) / total_visits
    # The sum of variance_weight * (transitions - rate * visits)**2, expanded so that one aggregation suffices.
    variance = (
        F.sum(variance_weight * transitions * transitions)
        - 2 * rate * F.sum(variance_weight * transitions * visits)
        + rate * rate * F.sum(variance_weight * visits * visits)
    )
    margin = (
        NormalDist().inv_cdf((1 + confidence) / 2)
        * sqrt(greatest(variance, lit(0.0)))
        / total_visits
    )
    return per_session.groupBy(labels.flow_label().alias("flow"), *HOP_COLUMNS).agg(
        count("*").alias("sampled_sessions"),
        F.sum(transitions).alias("sampled_transitions"),
        F.sum(visits).alias("sampled_visits"),
        rate.alias("rate"),
        greatest(rate - margin, lit(0.0)).alias("rate_low"),
        least(rate + margin, lit(1.0)).alias("rate_high"),
    )


def _distinct_sketch(column_name: str) -> Column:
    # Hash the values first: the sketch ignores the empty string, which is a valid session id.
    return hll_sketch_agg(xxhash64(column_name), SKETCH_PRECISION)
