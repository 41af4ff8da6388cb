"""Queries on individual actions: their type, categories and data quality."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import actions, quality
from shoptrail.queries.sql_terms import FIELDS, COMMON_CTES
from shoptrail.sources.folders import new_work_folder
from shoptrail.sources.sinks import write_table
from shoptrail.sources.tables import read_actions


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each action as a click, order, payment or other."""
    return actions.classify_actions(read_actions(spark, data_dir))


CLASSIFY_ACTIONS_SQL = f"{COMMON_CTES} SELECT seq, action_type, len(categories)::INT AS category_count FROM actions"


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode clicks, orders and payments into one row per listed category."""
    return actions.category_events(read_actions(spark, data_dir))


CATEGORY_EVENTS_SQL = f"{COMMON_CTES} SELECT seq, item_no, session_id, action_type, category_id FROM events"


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category listed in an order."""
    return actions.order_categories(read_actions(spark, data_dir))


ORDER_CATEGORIES_SQL = f"{COMMON_CTES} SELECT seq, session_id, item_no, category_id FROM events WHERE action_type = 'order'"


def pay_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category listed in a payment."""
    return actions.pay_categories(read_actions(spark, data_dir))


PAY_CATEGORIES_SQL = f"{COMMON_CTES} SELECT seq, session_id, item_no, category_id FROM events WHERE action_type = 'pay'"


def dedup_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the actions, write them to a new table and return it."""
    return write_table(
        quality.dedup_actions(read_actions(spark, data_dir)),
        new_work_folder(spark, "actions"),
    )


DEDUP_ACTIONS_SQL = f"SELECT min(seq) AS seq, {FIELDS}, count(*) AS copies FROM visit_actions GROUP BY {FIELDS}"


def action_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions per day with data quality issues that would silently distort the reports."""
    return quality.action_quality_audit(read_actions(spark, data_dir))


ACTION_QUALITY_AUDIT_SQL = f"""{COMMON_CTES}
    SELECT action_date, count(*) AS actions,
        count(*) FILTER (moment IS NULL) AS bad_time,
        count(*) FILTER (moment IS NOT NULL AND left(action_time, 10) <> action_date) AS date_mismatch,
        count(*) FILTER (session_id IN ('', 'null')) AS no_session,
        count(*) FILTER (city_id IS NULL) AS no_city,
        count(*) FILTER (action_type = 'click' AND order_category_ids <> 'null'
            OR action_type IN ('click', 'order') AND pay_category_ids <> 'null') AS mixed_kinds,
        count(*) FILTER (action_type = 'click' AND len(products) = 0) AS no_product,
        count(*) FILTER (seq IN (
            SELECT seq FROM events WHERE action_type <> 'click' AND NOT regexp_full_match(category_id, '[1-9][0-9]*')
        )) AS odd_category,
        count(*) FILTER (action_type <> 'click' AND len(categories) <> len(products)) AS uneven_lists
    FROM actions GROUP BY action_date"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of action lateness, which shows how long reports must wait for late data."""
    return quality.late_arrival_profile(read_actions(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""{COMMON_CTES}
    SELECT CASE WHEN late = 0 THEN 'in_order' WHEN late <= 60 THEN 'minute' WHEN late <= 900 THEN 'quarter_hour'
            WHEN late <= 7200 THEN 'two_hours' WHEN late <= 86400 THEN 'day' ELSE 'longer' END AS band,
        count(*) AS actions, count(*) / (SELECT count(*) FROM timed) AS action_share, max(late) AS max_late_seconds
    FROM (SELECT max(moment) OVER (ORDER BY seq) - moment AS late FROM timed) GROUP BY band"""
