"""Queries that count and rank categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.daily import write_daily_top_categories
from shoptrail.operators import categories, crawlers, funnels, trends
from shoptrail.queries.sql_terms import BY_COUNTS, COUNTS, COMMON_CTES
from shoptrail.sources.folders import new_work_folder
from shoptrail.sources.sinks import write_report
from shoptrail.sources.tables import read_actions


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by clicks, then orders, then payments."""
    return categories.top_categories(read_actions(spark, data_dir))


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories, ranked from the counts per category and action type."""
    return categories.rank_categories(
        categories.pivot_action_counts(category_action_counts(spark, data_dir))
    )


def report_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top ten categories to a CSV report and return its contents."""
    return write_report(
        top_categories(spark, data_dir),
        new_work_folder(spark, "report"),
        ["category_rank"],
        "csv",
    )


TOP_CATEGORIES_SQL = f"{COMMON_CTES} SELECT * FROM top_ten"


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per category and action type."""
    return categories.category_action_counts(read_actions(spark, data_dir))


CATEGORY_ACTION_COUNTS_SQL = f"""{COMMON_CTES}
    SELECT category_id, action_type, count(*) AS event_count FROM events GROUP BY ALL"""


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's click, order and payment counts with its overall rank."""
    return categories.category_metrics(read_actions(spark, data_dir))


CATEGORY_METRICS_SQL = (
    f"{COMMON_CTES} SELECT * EXCLUDE (category_rank), category_rank FROM ranking"
)


def city_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories per city with their overall rank."""
    return categories.city_top_categories(read_actions(spark, data_dir))


CITY_TOP_CATEGORIES_SQL = f"""{COMMON_CTES}
    SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY {BY_COUNTS}, category_id)::INT AS category_rank,
        category_id, click_count, order_count, pay_count, overall_rank
    FROM (SELECT city_id, category_id, {COUNTS} FROM events GROUP BY ALL)
    JOIN (SELECT category_id, category_rank AS overall_rank FROM ranking) USING (category_id)
    QUALIFY category_rank <= 10"""


def category_metrics_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and distinct session counts by date, city and category, with all subtotals."""
    return categories.category_drilldown(read_actions(spark, data_dir))


CATEGORY_METRICS_DRILLDOWN_SQL = f"""{COMMON_CTES}
    SELECT ['dck', 'dc-', 'd-k', 'd--', '-ck', '-c-', '--k', '---'][1 + grouping(action_date, city_id, category_id)]
            AS grain,
        action_date, city_id, category_id, {COUNTS}, count(DISTINCT session_id) AS sessions
    FROM events GROUP BY CUBE (action_date, city_id, category_id) HAVING count(*) > 0"""


def top_products_in_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each of the top ten categories."""
    return categories.top_products_in_top_categories(read_actions(spark, data_dir))


TOP_PRODUCTS_IN_TOP_CATEGORIES_SQL = f"""{COMMON_CTES}
    SELECT category_id,
        row_number() OVER (PARTITION BY category_id ORDER BY {BY_COUNTS}, product_id)::INT AS product_rank,
        product_id, click_count, order_count, pay_count
    FROM (
        SELECT category_id, products[item_no] AS product_id, {COUNTS} FROM events
        WHERE item_no <= len(products) AND category_id IN (SELECT category_id FROM top_ten) GROUP BY ALL)
    QUALIFY product_rank <= 10"""


def top_categories_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories, excluding sessions with at least 20 actions in one minute."""
    return crawlers.top_categories_without_crawlers(read_actions(spark, data_dir))


TOP_CATEGORIES_WITHOUT_CRAWLERS_SQL = f"""{COMMON_CTES},
    crawlers AS (SELECT session_id FROM timed GROUP BY session_id, left(action_time, 16) HAVING count(*) >= 20),
    people AS (
        SELECT row_number() OVER (ORDER BY {BY_COUNTS}, category_id)::INT AS category_rank, *
        FROM (SELECT category_id, {COUNTS} FROM events ANTI JOIN crawlers USING (session_id) GROUP BY ALL))
    SELECT people.*, ranking.category_rank AS raw_rank, ranking.click_count - people.click_count AS crawler_clicks
    FROM people JOIN ranking USING (category_id) WHERE people.category_rank <= 10"""


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions at each step of the click, order and payment funnel per category."""
    return funnels.category_funnel(read_actions(spark, data_dir))


CATEGORY_FUNNEL_SQL = f"""{COMMON_CTES},
    placed AS (SELECT session_id, action_type, place, unnest(categories) AS category_id FROM steps),
    clicked AS (
        SELECT category_id, session_id, min(place) AS since FROM placed WHERE action_type = 'click' GROUP BY ALL),
    ordered AS (
        SELECT category_id, session_id, min(place) AS since FROM placed JOIN clicked USING (category_id, session_id)
        WHERE action_type = 'order' AND place > clicked.since GROUP BY ALL),
    paid AS (
        SELECT category_id, session_id, min(place) AS since FROM placed JOIN ordered USING (category_id, session_id)
        WHERE action_type = 'pay' AND place > ordered.since GROUP BY ALL)
    SELECT category_id, count(*) AS click_sessions, count(ordered.since) AS order_sessions,
        count(paid.since) AS pay_sessions, order_sessions / click_sessions AS order_rate,
        pay_sessions / nullif(order_sessions, 0) AS pay_rate
    FROM clicked LEFT JOIN ordered USING (category_id, session_id) LEFT JOIN paid USING (category_id, session_id)
    GROUP BY category_id"""


def daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily top ten by date, recompute the latest day as a nightly run would, and return the table."""
    actions = read_actions(spark, data_dir)
    output_path = new_work_folder(spark, "daily")
    daily_df = write_daily_top_categories(actions, output_path)
    latest_date = daily_df.agg(F.max("report_date")).first()[0]
    return (
        daily_df
        if latest_date is None
        else write_daily_top_categories(actions, output_path, [latest_date])
    )


DAILY_TOP_CATEGORIES_SQL = f"""{COMMON_CTES}
    SELECT report_date,
        row_number() OVER (PARTITION BY report_date ORDER BY {BY_COUNTS}, category_id)::INT AS category_rank,
        * EXCLUDE (report_date)
    FROM (SELECT report_date, category_id, {COUNTS} FROM events WHERE report_date IS NOT NULL GROUP BY ALL)
    QUALIFY category_rank <= 10"""


def rolling_week_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories over the trailing seven days for each date."""
    return trends.rolling_top_categories(read_actions(spark, data_dir))


ROLLING_WEEK_TOP_CATEGORIES_SQL = f"""{COMMON_CTES}
    SELECT report_date,
        row_number() OVER (PARTITION BY report_date ORDER BY {BY_COUNTS}, category_id)::INT AS category_rank,
        * EXCLUDE (report_date)
    FROM (
        SELECT dates.report_date, category_id, {COUNTS}
        FROM (SELECT DISTINCT report_date FROM actions) AS dates
        JOIN events ON events.report_date BETWEEN dates.report_date - 6 AND dates.report_date GROUP BY ALL)
    QUALIFY category_rank <= 10"""


def weekly_category_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's week-over-week rank change."""
    return trends.weekly_category_movers(read_actions(spark, data_dir))


WEEKLY_CATEGORY_MOVERS_SQL = f"""{COMMON_CTES},
    weeks AS (
        SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY {BY_COUNTS}, category_id)::INT AS category_rank
        FROM (
            SELECT date_trunc('week', report_date)::DATE AS week_start, category_id, {COUNTS}
            FROM events WHERE report_date IS NOT NULL GROUP BY ALL))
    SELECT weeks.*, earlier.category_rank AS previous_rank, previous_rank - weeks.category_rank AS places_gained,
        weeks.category_rank <= 10 AND coalesce(previous_rank > 10, true) AS entered_top_ten
    FROM weeks LEFT JOIN weeks AS earlier
        ON earlier.category_id = weeks.category_id AND earlier.week_start = weeks.week_start - 7"""
