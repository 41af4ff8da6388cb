"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.daily import write_daily_user_sketches
from shoptrail.operators import estimates, lookalikes
from shoptrail.queries.sql_terms import COMMON_CTES
from shoptrail.sources.folders import new_work_folder
from shoptrail.sources.tables import read_actions


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per category and action type (click, order or pay)."""
    return estimates.category_reach(read_actions(spark, data_dir))


EXACT_CATEGORY_REACH_SQL = f"""{COMMON_CTES}
    SELECT category_id, action_type, count(*) AS event_count, count(DISTINCT user_id) AS users,
        count(DISTINCT session_id) AS sessions
    FROM events GROUP BY ALL"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active users per city using only stored daily sketches."""
    sketches = write_daily_user_sketches(
        read_actions(spark, data_dir), new_work_folder(spark, "user-sketches")
    )
    return estimates.active_users(sketches)


EXACT_ACTIVE_USERS_SQL = f"""{COMMON_CTES}
    SELECT dates.report_date, dates.city_id,
        count(DISTINCT user_id) FILTER (seen.report_date = dates.report_date) AS users_1d,
        count(DISTINCT user_id) FILTER (seen.report_date > dates.report_date - 7) AS users_7d,
        count(DISTINCT user_id) AS users_28d
    FROM (SELECT DISTINCT report_date, city_id FROM actions) AS dates
    JOIN actions AS seen ON seen.city_id IS NOT DISTINCT FROM dates.city_id
        AND seen.report_date BETWEEN dates.report_date - 27 AND dates.report_date
    GROUP BY dates.report_date, dates.city_id"""


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of session length and duration."""
    return estimates.session_quantiles(read_actions(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that receive at least 0.1% of product clicks."""
    return estimates.heavy_products(read_actions(spark, data_dir))


def approx_lookalike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sessions that clicked nearly the same products."""
    return lookalikes.lookalike_sessions(read_actions(spark, data_dir))


def sampled_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate main-path conversion rates with 95% confidence intervals from a 20% sample of sessions."""
    return estimates.sampled_page_conversion(read_actions(spark, data_dir))
