"""Tests that physical plans keep the optimizations needed to scale to large tables."""

import re

import pytest

from shoptrail.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, small_dir, as_if_huge, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_top_categories_scans_three_columns_once_and_shuffles_once(plan_of):
    plan = plan_of("top_categories")
    assert (
        extract_plan_operators(plan).count("Scan"),
        extract_plan_operators(plan).count("Exchange"),
    ) == (1, 1)
    assert "TakeOrderedAndProject" in extract_plan_operators(plan)
    assert (
        "struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>"
        in plan
    )


def test_top_sessions_broadcasts_top_categories_and_limits_groups_before_shuffle(
    plan_of,
):
    plan = plan_of("top_sessions_in_top_categories")
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "row_number(), 10, Partial" in plan
    assert "Not(EqualTo(click_category_id,-1))" in plan


def test_conversion_scans_four_columns_once_and_shuffles_by_slice(plan_of):
    plan = plan_of("page_conversion")
    assert (
        extract_plan_operators(plan).count("Scan"),
        extract_plan_operators(plan).count("Exchange"),
    ) == (1, 2)
    assert re.search(r"hashpartitioning\(session_id#\d+, _slice#\d+", plan)
    assert (
        "struct<seq:bigint,session_id:string,page_id:bigint,action_time:string>" in plan
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_sessions_for_category", "EqualTo(click_category_id,"),
        ("path_source_actions", "In(page_id, [1,2,3"),
    ],
)
def test_selective_filters_are_pushed_down(plan_of, name, pushed):
    assert f" {pushed}" in plan_of(name).replace("[In", " In")


@pytest.mark.parametrize(
    "name",
    [
        "category_metrics",
        "late_arrival_profile",
        "session_paths",
        "split_idle_sessions",
        "path_funnel",
    ],
)
def test_plan_has_no_unsliced_windows_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all("_slice" in window for window in windows)
    assert not [
        operator
        for operator in extract_plan_operators(plan)
        if re.search("Python|Arrow|Cartesian|NestedLoop", operator)
    ]
