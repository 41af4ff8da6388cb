"""Queries for sessions, users and searches."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import search, sessions, users
from shoptrail.queries.sql_terms import (
    COUNTS,
    SESSION_WINDOW,
    KEYWORD,
    ROW_COUNTS,
    COMMON_CTES,
)
from shoptrail.sources.folders import new_work_folder
from shoptrail.sources.sinks import write_table
from shoptrail.sources.tables import read_actions


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each session's user, activity counts, entry and exit pages, and duration."""
    return write_table(
        sessions.session_summary(read_actions(spark, data_dir)),
        new_work_folder(spark, "sessions"),
    )


SESSION_SUMMARY_SQL = f"""{COMMON_CTES}
    SELECT session_id, arg_min(user_id, place) AS first_user_id, {ROW_COUNTS},
        count(*) FILTER (search_keyword <> 'null') AS searches, count(DISTINCT page_id) AS distinct_pages,
        arg_min(page_id, place) AS entry_page, arg_max(page_id, place) AS exit_page,
        arg_min(action_time, moment) AS start_time, arg_max(action_time, moment) AS end_time,
        max(moment) - min(moment) AS duration_seconds
    FROM steps GROUP BY session_id"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's ordered page path, split into segments of up to 1,000 pages."""
    return sessions.session_paths(read_actions(spark, data_dir))


SESSION_PATHS_SQL = f"""{COMMON_CTES}
    SELECT session_id, ((place + 999) // 1000)::INT AS segment_no, count(*)::INT AS actions,
        arg_min(action_time, place) AS first_time, arg_max(action_time, place) AS last_time,
        string_agg(page_id, '->' ORDER BY place) AS page_path
    FROM steps GROUP BY ALL"""


def split_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each action to a visit, starting a new visit after more than 30 minutes of inactivity."""
    return sessions.split_idle_sessions(read_actions(spark, data_dir))


SPLIT_IDLE_SESSIONS_SQL = f"""{COMMON_CTES},
    pauses AS (SELECT *, moment - lag(moment) OVER ({SESSION_WINDOW}) AS pause FROM timed),
    numbered AS (SELECT *, 1 + count(*) FILTER (pause > 1800) OVER ({SESSION_WINDOW}) AS visit_no FROM pauses)
    SELECT seq, session_id, visit_no, row_number() OVER visit AS step_no, first(action_time) OVER visit AS visit_start
    FROM numbered WINDOW visit AS (PARTITION BY session_id, visit_no ORDER BY action_time, seq)"""


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    return users.weekly_user_retention(read_actions(spark, data_dir))


WEEKLY_USER_RETENTION_SQL = f"""{COMMON_CTES},
    active AS (
        SELECT DISTINCT user_id, date_trunc('week', report_date)::DATE AS monday
        FROM actions WHERE report_date IS NOT NULL),
    cohorts AS (
        SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_users
        FROM active GROUP BY user_id)
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, count(*) AS active_users, cohort_users,
        count(*) / cohort_users AS retention
    FROM active JOIN cohorts USING (user_id) GROUP BY cohort_week, week_no, cohort_users"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a connected component of accounts linked by shared sessions."""
    return users.linked_user_groups(read_actions(spark, data_dir))


def search_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search count per keyword and the share of searches immediately followed by a click."""
    return search.search_keyword_report(read_actions(spark, data_dir))


SEARCH_KEYWORD_REPORT_SQL = f"""{COMMON_CTES}
    SELECT keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions,
        count(*) FILTER (next_type = 'click') AS followed_by_click, followed_by_click / searches AS click_rate
    FROM (SELECT session_id, {KEYWORD} AS keyword, lead(action_type) OVER ({SESSION_WINDOW}) AS next_type FROM actions)
    WHERE keyword IS NOT NULL GROUP BY keyword"""


def search_category_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute clicks, orders and payments to the most recent preceding search in the same session."""
    return search.search_category_attribution(read_actions(spark, data_dir))


SEARCH_CATEGORY_ATTRIBUTION_SQL = f"""{COMMON_CTES},
    credited AS (
        SELECT *, last_value({KEYWORD} IGNORE NULLS)
            OVER ({SESSION_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS keyword
        FROM actions)
    SELECT keyword, category_id, {COUNTS}
    FROM (SELECT *, unnest(categories) AS category_id FROM credited) GROUP BY ALL"""


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the autocomplete table of the top ten search keywords per prefix."""
    return write_table(
        search.search_suggestions(read_actions(spark, data_dir)),
        new_work_folder(spark, "suggestions"),
    )


SEARCH_SUGGESTIONS_SQL = f"""
    WITH terms AS (
        SELECT {KEYWORD} AS keyword, count(DISTINCT user_id) AS users FROM visit_actions GROUP BY 1 HAVING users > 1)
    SELECT left(keyword, typed) AS typed_text,
        row_number() OVER (PARTITION BY typed_text ORDER BY users DESC, keyword)::INT AS suggestion_rank, keyword, users
    FROM (SELECT *, unnest(range(1, least(length(keyword), 20) + 1)) AS typed FROM terms WHERE keyword IS NOT NULL)
    QUALIFY suggestion_rank <= 10"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying user from 1 to 5 on purchase recency, frequency and volume."""
    return users.customer_value_scores(read_actions(spark, data_dir))


CUSTOMER_VALUE_SCORES_SQL = f"""{COMMON_CTES},
    customers AS (
        SELECT user_id, (max(max(report_date)) OVER () - max(report_date))::INT AS recency_days,
            count(*) AS payments, sum(len(products))::BIGINT AS paid_items
        FROM actions WHERE action_type = 'pay' AND report_date IS NOT NULL GROUP BY user_id)
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
        (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS frequency_score,
        (1 + 5 * (rank() OVER (ORDER BY paid_items) - 1) // count(*) OVER ())::INT AS volume_score
    FROM customers"""
