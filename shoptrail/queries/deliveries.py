"""Queries that merge pending deliveries into a stored copy of the action table."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.deliveries import ActionStore, DailyCategoryCounts, PathConversion
from shoptrail.queries.sql_terms import COUNTS, FIELDS, build_common_ctes
from shoptrail.sources.folders import new_work_folder
from shoptrail.sources.schema import FIELD_NAMES
from shoptrail.sources.tables import read_actions, read_deliveries

_GREATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["delivered_at", *FIELD_NAMES]
)
WINNING_DELIVERIES_SQL = f"""
    SELECT seq, {FIELDS} FROM action_deliveries
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY {_GREATEST_FIRST}) = 1"""
_MERGED = f"(({WINNING_DELIVERIES_SQL}) UNION ALL SELECT * FROM visit_actions ANTI JOIN action_deliveries USING (seq))"
_PATH_COUNTS = """
    SELECT from_page, count(*) FILTER (to_page = from_page + 1) AS transitions, count(*) AS visits
    FROM steps WHERE from_page BETWEEN 1 AND 7 GROUP BY from_page"""


def merge_action_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the stored action table and return it with each row's merge outcome."""
    store = _build_action_store(spark, data_dir)
    store.merge(read_deliveries(spark, data_dir))
    return store.read()


MERGE_ACTION_DELIVERIES_SQL = f"""
    SELECT *, CASE WHEN seq NOT IN (SELECT seq FROM visit_actions) THEN 'inserted'
        WHEN seq IN (SELECT seq FROM ({_MERGED} EXCEPT SELECT * FROM visit_actions)) THEN 'updated'
        ELSE 'kept' END AS outcome
    FROM {_MERGED}"""


def refresh_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries and return the refreshed daily category counts."""
    store = _build_action_store(spark, data_dir)
    counts = DailyCategoryCounts(store, new_work_folder(spark, "daily-counts"))
    counts.refresh()
    store.merge(read_deliveries(spark, data_dir))
    counts.refresh()
    return counts.read()


REFRESH_DAILY_CATEGORY_COUNTS_SQL = f"""{build_common_ctes(_MERGED)}
    SELECT action_date, category_id, {COUNTS} FROM events GROUP BY ALL"""


def refresh_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored main-path conversion report before and after merging deliveries."""
    store = _build_action_store(spark, data_dir)
    report = PathConversion(store, new_work_folder(spark, "conversion"))
    report.refresh()
    previous_version = store.version
    store.merge(read_deliveries(spark, data_dir))
    report.refresh()
    return report.restatement(since=previous_version)


REFRESH_PAGE_CONVERSION_SQL = f"""
    SELECT from_page || '->' || (from_page + 1) AS flow,
        coalesce(earlier.transitions, 0) AS transitions_before, coalesce(earlier.visits, 0) AS visits_before,
        coalesce(later.transitions, 0) AS transitions_after, coalesce(later.visits, 0) AS visits_after,
        later.transitions / later.visits AS rate_after
    FROM ({build_common_ctes()} {_PATH_COUNTS}) AS earlier FULL JOIN ({build_common_ctes(_MERGED)} {_PATH_COUNTS}) AS later USING (from_page)
    WHERE earlier.transitions > 0 OR later.transitions > 0"""


def _build_action_store(spark: SparkSession, data_dir: str) -> ActionStore:
    store = ActionStore(spark, new_work_folder(spark, "actions"))
    store.create(read_actions(spark, data_dir))
    return store
