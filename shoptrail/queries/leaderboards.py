"""Queries that rank sessions by click count within each category."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.fields import MISSING_ID
from shoptrail.operators import leaderboards
from shoptrail.operators.categories import top_category_ids
from shoptrail.queries.sql_terms import ROW_COUNTS, COMMON_CTES, try_cast_integer
from shoptrail.sources.tables import read_actions, read_watched_categories


def top_sessions_in_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions by click count for each of the top ten categories."""
    return leaderboards.top_sessions_in_top_categories(read_actions(spark, data_dir))


TOP_SESSIONS_IN_TOP_CATEGORIES_SQL = f"{COMMON_CTES} SELECT * FROM top_sessions"


def top_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks on the top ten categories."""
    return leaderboards.top_category_clicks(read_actions(spark, data_dir))


TOP_CATEGORY_CLICKS_SQL = f"""{COMMON_CTES}
    SELECT seq, category_id, session_id FROM clicks WHERE category_id::VARCHAR IN (SELECT category_id FROM top_ten)"""


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category and session."""
    return leaderboards.category_session_clicks(read_actions(spark, data_dir))


CATEGORY_SESSION_CLICKS_SQL = (
    f"{COMMON_CTES} SELECT category_id, session_id, click_count FROM session_ranking"
)


def top_sessions_for_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions for the most popular category."""
    actions = read_actions(spark, data_dir)
    top_category = top_category_ids(actions, 1).dropna().first()
    return leaderboards.top_sessions_for_category(
        actions, top_category["category_id"] if top_category else MISSING_ID
    )


TOP_SESSIONS_FOR_CATEGORY_SQL = f"""{COMMON_CTES}
    SELECT * FROM top_sessions
    WHERE category_id::VARCHAR IN (SELECT category_id FROM ranking WHERE category_rank = 1)"""


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions per category with their share of the category's clicks."""
    return leaderboards.top_sessions_per_category(read_actions(spark, data_dir))


TOP_SESSIONS_PER_CATEGORY_SQL = f"""{COMMON_CTES}
    SELECT *, click_count / sum(click_count) OVER (PARTITION BY category_id) AS click_share
    FROM session_ranking QUALIFY session_rank <= 10"""


def top_sessions_for_watched_categories(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top ten sessions for each category on an analyst's watchlist."""
    watched_categories = read_watched_categories(spark, data_dir)
    return leaderboards.top_sessions_for_watched_categories(
        read_actions(spark, data_dir), watched_categories
    )


TOP_SESSIONS_FOR_WATCHED_CATEGORIES_SQL = f"""{COMMON_CTES}
    SELECT list_name, session_ranking.*
    FROM (SELECT DISTINCT list_name, {try_cast_integer("category_id")} AS category_id FROM watched_categories)
    JOIN session_ranking USING (category_id) WHERE session_rank <= 10"""


def category_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per top category with an array of its top ten sessions in rank order."""
    return leaderboards.category_leaderboards(read_actions(spark, data_dir))


CATEGORY_LEADERBOARDS_SQL = f"""{COMMON_CTES}
    SELECT listed.category_id, category_rank,
        list(struct_pack(session_id, listed.click_count) ORDER BY session_rank) AS top_sessions
    FROM top_sessions AS listed JOIN top_ten ON top_ten.category_id = listed.category_id::VARCHAR GROUP BY ALL"""


def top_session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overall activity of the top sessions in the top categories."""
    return leaderboards.top_session_profiles(read_actions(spark, data_dir))


TOP_SESSION_PROFILES_SQL = f"""{COMMON_CTES}
    SELECT session_id, lists, best_rank, {ROW_COUNTS},
        count(DISTINCT nullif(click_category_id, -1)) AS categories_clicked, count(DISTINCT user_id) AS users
    FROM (SELECT session_id, count(*)::INT AS lists, min(session_rank) AS best_rank FROM top_sessions GROUP BY ALL)
    JOIN actions USING (session_id) GROUP BY ALL"""
