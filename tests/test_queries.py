"""Check catalog queries against their reference SQL and on empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.queries import categories
from shoptrail.queries.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF, settings

STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", ""))
} | dict.fromkeys(["rank_categories", "report_output"], categories.TOP_CATEGORIES_SQL)


def run_concurrently(check, query_names):
    """Run checks concurrently, since a tiny query leaves most cores idle. Return a future per query for its test."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in query_names}


def compare_all(spark, data_dir):
    def check_query(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    return run_concurrently(check_query, STATEMENTS)


@pytest.fixture(scope="module")
def shop_comparisons(spark, small_dir):
    return compare_all(spark, small_dir)


@pytest.fixture(scope="module")
def odd_comparisons(spark, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        return compare_all(spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir):
    return run_concurrently(
        lambda name: QUERIES[name](spark, empty_dir).collect(), QUERIES
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_shop_data(shop_comparisons, name):
    shop_comparisons[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_rows_when_groups_are_sliced(
    odd_comparisons, name
):
    odd_comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(empty_results, name):
    assert len(empty_results[name].result()) == (8 if name == "path_funnel" else 0)
