"""Queries for page-level metrics and navigation paths."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import journeys, pages
from shoptrail.queries.sql_terms import SESSION_WINDOW, COMMON_CTES
from shoptrail.sources.tables import read_actions


def page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, sessions, users, entries, exits and bounces per page."""
    return pages.page_traffic(read_actions(spark, data_dir))


PAGE_TRAFFIC_SQL = f"""{COMMON_CTES}
    SELECT page_id, count(*) AS visits, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
        count(*) FILTER (place = 1) AS entries, count(*) FILTER (next_seq IS NULL) AS exits,
        count(*) FILTER (place = 1 AND next_seq IS NULL) AS bounces,
        exits / visits AS exit_rate, bounces / nullif(entries, 0) AS bounce_rate
    FROM steps GROUP BY page_id"""


def page_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of dwell time per page."""
    return pages.page_dwell_times(read_actions(spark, data_dir))


PAGE_DWELL_TIMES_SQL = f"""{COMMON_CTES}
    SELECT page_id, count(*) AS stays, avg(stay) AS mean_seconds,
        list(stay ORDER BY stay)[(count(*) + 1) // 2] AS median_seconds,
        list(stay ORDER BY stay)[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM (SELECT page_id, lead(moment) OVER ({SESSION_WINDOW}) - moment AS stay FROM timed)
    WHERE stay <= 1800 GROUP BY page_id"""


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from page 1 to each page over links used by at least two sessions."""
    return pages.page_click_depth(read_actions(spark, data_dir))


def page_goal_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching the main path's last page within 20 hops from each page."""
    return pages.page_goal_probability(read_actions(spark, data_dir))


def top_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent sequences of consecutive pages for each length from three to five."""
    return journeys.top_page_sequences(read_actions(spark, data_dir))


TOP_PAGE_SEQUENCES_SQL = f"""{COMMON_CTES},
    ahead AS (
        SELECT session_id, list(page_id) OVER ({SESSION_WINDOW} ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS pages
        FROM actions),
    runs AS (
        SELECT run_length, array_to_string(pages[:run_length], '->') AS page_path, count(*) AS occurrences,
            count(DISTINCT session_id) AS sessions
        FROM (SELECT *, unnest([3, 4, 5]) AS run_length FROM ahead) WHERE len(pages) >= run_length GROUP BY ALL)
    SELECT run_length,
        row_number() OVER (PARTITION BY run_length ORDER BY occurrences DESC, page_path)::INT AS path_rank,
        page_path, occurrences, sessions
    FROM runs QUALIFY path_rank <= 100"""


def frequent_page_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two to four pages, allowing gaps, that occur in at least 1% of sessions."""
    return journeys.frequent_page_journeys(read_actions(spark, data_dir))
