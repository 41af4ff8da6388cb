"""Queries for page transitions and conversion rates along page paths."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import conversion, funnels
from shoptrail.queries.sql_terms import ON_MAIN_PATH, PERCENT, COMMON_CTES
from shoptrail.sources.tables import read_actions, read_target_paths

_TRANSITIONS = """
    SELECT seq, session_id, next_seq, from_page, to_page, from_page || '->' || to_page AS flow
    FROM steps WHERE next_seq IS NOT NULL"""
_LISTED_HOPS = """
    listed AS (
        SELECT path_id, pages[place] AS from_text, pages[place + 1] AS to_text, min(place)::INT AS hop_no
        FROM (SELECT *, generate_subscripts(pages, 1) AS place
            FROM (SELECT path_id, string_split(page_list, ',') AS pages FROM target_paths))
        GROUP BY ALL)"""


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of visits that go directly to the next page for each hop of the main path."""
    return conversion.page_conversion(read_actions(spark, data_dir))


PAGE_CONVERSION_SQL = (
    f"{COMMON_CTES} SELECT *, {PERCENT} AS rate_pct FROM hops WHERE {ON_MAIN_PATH}"
)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each action with the next action in its session."""
    return conversion.page_transitions(read_actions(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"{COMMON_CTES} {_TRANSITIONS}"


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions along the main path."""
    return conversion.path_transitions(read_actions(spark, data_dir))


PATH_TRANSITIONS_SQL = f"{COMMON_CTES} {_TRANSITIONS} AND {ON_MAIN_PATH}"


def path_source_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions on every page of the main path except the last."""
    return conversion.path_source_actions(read_actions(spark, data_dir))


PATH_SOURCE_ACTIONS_SQL = "SELECT * FROM visit_actions WHERE page_id BETWEEN 1 AND 7"


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits (action rows) per page."""
    return conversion.page_visits(read_actions(spark, data_dir))


PAGE_VISITS_SQL = (
    "SELECT page_id, count(*) AS visits FROM visit_actions GROUP BY page_id"
)


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions by source and destination page."""
    return conversion.transition_counts(read_actions(spark, data_dir))


TRANSITION_COUNTS_SQL = (
    f"{COMMON_CTES} SELECT from_page, to_page, transitions FROM hops"
)


def hop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition count and conversion rate of every page-to-page hop on the site."""
    return conversion.hop_rates(read_actions(spark, data_dir))


HOP_RATES_SQL = f"{COMMON_CTES} SELECT *, {PERCENT} AS rate_pct FROM hops"


def path_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hops of all target paths with the visit count of each source page."""
    return conversion.path_hops(
        read_actions(spark, data_dir), read_target_paths(spark, data_dir)
    )


PATH_HOPS_SQL = f"""{COMMON_CTES}, {_LISTED_HOPS}
    SELECT path_id, hop_no, from_text || '->' || to_text AS flow, try_cast(from_text AS BIGINT) AS from_page,
        try_cast(to_text AS BIGINT) AS to_page, coalesce(visits, 0) AS visits
    FROM listed LEFT JOIN page_visits ON page_visits.from_page::VARCHAR = from_text
    WHERE try_cast(from_text AS BIGINT)::VARCHAR = from_text AND try_cast(to_text AS BIGINT)::VARCHAR = to_text"""


def page_conversion_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for all target paths."""
    return conversion.page_conversion_by_path(
        read_actions(spark, data_dir), read_target_paths(spark, data_dir)
    )


PAGE_CONVERSION_BY_PATH_SQL = f"""{COMMON_CTES}, {_LISTED_HOPS}
    SELECT path_id, hop_no, hops.*
    FROM listed JOIN hops ON from_page::VARCHAR = from_text AND to_page::VARCHAR = to_text"""


def daily_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily main-path conversion rates and flag significant drops from the prior seven-day baseline."""
    return conversion.daily_page_conversion(read_actions(spark, data_dir))


DAILY_PAGE_CONVERSION_SQL = f"""{COMMON_CTES},
    daily AS (
        SELECT report_date, from_page, count(*) FILTER (to_page = from_page + 1) AS transitions, count(*) AS visits
        FROM steps WHERE report_date IS NOT NULL AND from_page BETWEEN 1 AND 7 GROUP BY ALL),
    compared AS (
        SELECT *, transitions / visits AS rate, (
            SELECT sum(transitions) / sum(visits) FROM daily AS earlier
            WHERE earlier.from_page = daily.from_page AND daily.report_date - earlier.report_date BETWEEN 1 AND 7
        ) AS baseline_rate FROM daily)
    SELECT *, (rate - baseline_rate) / nullif(sqrt(baseline_rate * (1 - baseline_rate) / visits), 0) AS z_score,
        coalesce(z_score < -3, false) AS dropped
    FROM compared"""


def page_conversion_by_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute main-path conversion rates for the sessions that clicked each top category."""
    return conversion.page_conversion_by_top_category(read_actions(spark, data_dir))


PAGE_CONVERSION_BY_TOP_CATEGORY_SQL = f"""{COMMON_CTES}
    SELECT category_id, from_page || '->' || (from_page + 1) AS flow, from_page, from_page + 1 AS to_page,
        count(*) FILTER (steps.to_page = from_page + 1) AS transitions, count(*) AS visits, transitions / visits AS rate
    FROM (SELECT DISTINCT category_id, session_id FROM clicks) JOIN steps USING (session_id)
    WHERE from_page BETWEEN 1 AND 7 AND category_id::VARCHAR IN (SELECT category_id FROM top_ten)
    GROUP BY category_id, from_page HAVING transitions > 0"""


def path_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each step of the main path, with and without detours."""
    return funnels.path_funnel(read_actions(spark, data_dir))


PATH_FUNNEL_SQL = f"""{COMMON_CTES},
    walks AS (SELECT string_agg('<' || page_id || '>', '' ORDER BY place) AS walk FROM steps GROUP BY session_id),
    funnel AS (
        SELECT step_no::INT AS step_no,
            (SELECT count(*) FROM walks WHERE regexp_matches(walk, '<' || array_to_string(pages, '>.*<') || '>'))
                AS sessions_reached,
            (SELECT count(*) FROM walks WHERE contains(walk, '<' || array_to_string(pages, '><') || '>'))
                AS sessions_direct
        FROM (SELECT step_no, generate_series(1, step_no) AS pages FROM generate_series(1, 8) AS path(step_no)))
    SELECT *, sessions_reached / nullif(lag(sessions_reached) OVER (ORDER BY step_no), 0) AS step_rate FROM funnel"""


def path_dropoff_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs from the main path by destination, and how many later return to the path."""
    return funnels.path_dropoff_destinations(read_actions(spark, data_dir))


PATH_DROPOFF_DESTINATIONS_SQL = f"""{COMMON_CTES},
    last_visits AS (SELECT session_id, page_id - 1 AS from_page, max(place) AS last_place FROM steps GROUP BY 1, 2)
    SELECT from_page, to_page, count(*) AS dropoffs,
        count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS dropoff_share,
        count(*) FILTER (last_place > place) AS recovered
    FROM steps LEFT JOIN last_visits USING (session_id, from_page)
    WHERE from_page BETWEEN 1 AND 7 AND to_page IS DISTINCT FROM from_page::HUGEINT + 1
    GROUP BY from_page, to_page"""
