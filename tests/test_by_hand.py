"""Boundary tests for the queries, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from shoptrail.queries.catalog import QUERIES
from tests import samples
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import action, make_page_sessions

DAY, WEEK = 86_400, 604_800


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, actions, **tables):
        return QUERIES[name](
            spark,
            samples.write_tables(tmp_path / name, {"visit_actions": actions, **tables}),
        )

    return run_query


def click(seq, category, session_id="s", product=-1, **fields):
    return action(
        seq, session_id, click_category_id=category, click_product_id=product, **fields
    )


def order(seq, categories, session_id="s", products="null", **fields):
    return action(
        seq,
        session_id,
        order_category_ids=categories,
        order_product_ids=products,
        **fields,
    )


def payment(seq, categories, session_id="s", products="null", **fields):
    return action(
        seq, session_id, pay_category_ids=categories, pay_product_ids=products, **fields
    )


# When a row matches several action types, the precedence is click, then order, then payment.
ACTION_TYPE_ROWS = [
    click(1, 5, order_category_ids="7"),
    order(2, "5,05,5,", pay_category_ids="8"),
    payment(3, "6", click_category_id=None),
    action(4),
    click(5, 10, "t"),
    click(6, 5, "t"),
    click(7, 5, "t"),
]
EXPECTED_CATEGORY_RANKING = [
    (1, "5", 3, 2, 0),
    (2, "10", 1, 0, 0),
    (3, "05", 0, 1, 0),
    (4, "6", 0, 0, 1),
]
EXPECTED_ACTION_TYPE_RESULTS = {
    "classify_actions": [
        (2, "order", 3),
        (3, "pay", 1),
        (4, "other", 0),
        *((seq, "click", 1) for seq in (1, 5, 6, 7)),
    ],
    "category_events": [
        *[
            (1, 1, "s", "click", "5"),
            (5, 1, "t", "click", "10"),
            (6, 1, "t", "click", "5"),
            (7, 1, "t", "click", "5"),
        ],
        *[
            (2, 1, "s", "order", "5"),
            (2, 2, "s", "order", "05"),
            (2, 3, "s", "order", "5"),
            (3, 1, "s", "pay", "6"),
        ],
    ],
    "order_categories": [(2, "s", 1, "5"), (2, "s", 2, "05"), (2, "s", 3, "5")],
    "pay_categories": [(3, "s", 1, "6")],
    "category_action_counts": [
        *[("5", "click", 3), ("10", "click", 1)],
        *[("5", "order", 2), ("05", "order", 1), ("6", "pay", 1)],
    ],
    "rank_categories": EXPECTED_CATEGORY_RANKING,
    "report_output": EXPECTED_CATEGORY_RANKING,
    "category_metrics": [
        (*counts, rank) for rank, *counts in EXPECTED_CATEGORY_RANKING
    ],
    "category_session_clicks": [(5, "s", 1), (5, "t", 2), (10, "t", 1)],
    "top_sessions_per_category": [
        (5, 1, "t", 2, 2 / 3),
        (5, 2, "s", 1, 1 / 3),
        (10, 1, "t", 1, 1.0),
    ],
    "category_leaderboards": [
        (
            5,
            1,
            [
                {"session_id": "t", "click_count": 2},
                {"session_id": "s", "click_count": 1},
            ],
        ),
        (10, 2, [{"session_id": "t", "click_count": 1}]),
    ],
    "top_session_profiles": [
        ("s", 1, 2, 4, 1, 1, 1, 1, 1),
        ("t", 2, 1, 3, 3, 0, 0, 2, 1),
    ],
    "category_audience_overlap": [(5, 1, 10, 1, 0.5), (10, 1, 5, 1, 0.5)],
}

# Three sessions: an off-path page visit, a page reload and a bounce.
PAGE_SESSION_ROWS = make_page_sessions([1, 9, 2], [1, 1, 2, 3], [1])
EXPECTED_PAGE_SESSION_RESULTS = {
    "page_visits": [(1, 4), (2, 2), (3, 1), (9, 1)],
    "page_transitions": [
        *[(0, "s0", 1, 1, 9, "1->9"), (1, "s0", 2, 9, 2, "9->2")],
        *[
            (3, "s1", 4, 1, 1, "1->1"),
            (4, "s1", 5, 1, 2, "1->2"),
            (5, "s1", 6, 2, 3, "2->3"),
        ],
    ],
    "hop_rates": [
        *((f"1->{page}", 1, page, 1, 4, 0.25, "25.00%") for page in (1, 2, 9)),
        *[("2->3", 2, 3, 1, 2, 0.5, "50.00%"), ("9->2", 9, 2, 1, 1, 1.0, "100.00%")],
    ],
    "path_funnel": [
        *[(1, 3, 3, None), (2, 2, 1, 2 / 3), (3, 1, 1, 0.5), (4, 0, 0, 0.0)],
        *((step, 0, 0, None) for step in range(5, 9)),
    ],
    "path_dropoff_destinations": [
        *[(1, 9, 1, 1 / 3, 1), (1, 1, 1, 1 / 3, 1), (1, None, 1, 1 / 3, 0)],
        *[(2, None, 1, 1.0, 0), (3, None, 1, 1.0, 0)],
    ],
    "page_traffic": [
        *[(1, 4, 3, 1, 3, 1, 1, 0.25, 1 / 3), (2, 2, 2, 1, 0, 1, 0, 0.5, None)],
        *[(3, 1, 1, 1, 0, 1, 0, 1.0, None), (9, 1, 1, 1, 0, 0, 0, 0.0, None)],
    ],
    "top_page_sequences": [
        *[(3, 1, "1->1->2", 1, 1), (3, 2, "1->2->3", 1, 1), (3, 3, "1->9->2", 1, 1)],
        (4, 1, "1->1->2->3", 1, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ACTION_TYPE_RESULTS)
def test_each_row_counts_as_one_action_type(run, name):
    assert_rows(run(name, ACTION_TYPE_ROWS), EXPECTED_ACTION_TYPE_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_PAGE_SESSION_RESULTS)
def test_page_queries_handle_off_path_visits_reloads_and_bounces(run, name):
    assert_rows(run(name, PAGE_SESSION_ROWS), EXPECTED_PAGE_SESSION_RESULTS[name])


@pytest.mark.parametrize(
    ("name", "actions", "column", "values"),
    [
        ("top_category_clicks", ACTION_TYPE_ROWS, "seq", [1, 5, 6, 7]),
        ("path_source_actions", make_page_sessions([1, 7, 8, 9]), "seq", [0, 1]),
        ("path_transitions", PAGE_SESSION_ROWS, "seq", [4, 5]),
        ("transition_counts", make_page_sessions([1, 2, 1, 2]), "transitions", [1, 2]),
    ],
)
def test_intermediate_report_queries_return_expected_rows(
    run, name, actions, column, values
):
    assert [
        value for (value,) in collect_sorted_rows(run(name, actions), column)
    ] == values


def test_target_paths_match_page_ids_as_exact_strings(run):
    paths = [
        {"path_id": 1, "page_list": "01,9,2,3,9,2"},
        {"path_id": 2, "page_list": None},
    ]
    expected = [(1, 2, "9->2", 9, 2, 1, 1, 1.0), (1, 3, "2->3", 2, 3, 1, 2, 0.5)]
    assert_rows(
        run("page_conversion_by_path", PAGE_SESSION_ROWS, target_paths=paths), expected
    )
    hops = collect_sorted_rows(
        run("path_hops", PAGE_SESSION_ROWS, target_paths=paths),
        "hop_no",
        "flow",
        "visits",
    )
    assert hops == [(2, "9->2", 1), (3, "2->3", 2), (4, "3->9", 1)]


def test_session_counts_once_per_clicked_top_category(run):
    rows = [
        click(1, 5),
        click(2, 5, page_id=2),
        click(3, 5, "t"),
        action(4, "u"),
        action(5, "u", 2),
    ]
    assert_rows(
        run("page_conversion_by_top_category", rows), [(5, "1->2", 1, 2, 1, 2, 0.5)]
    )


def test_watched_category_ids_are_parsed_as_integers(run):
    watched = [
        {"list_name": "a", "category_id": raw_id}
        for raw_id in ("010", "+10", " 5", "-1", None)
    ]
    assert_rows(
        run(
            "top_sessions_for_watched_categories",
            ACTION_TYPE_ROWS,
            watched_categories=watched,
        ),
        [("a", 10, 1, "t", 1)],
    )


def test_funnel_stage_requires_previous_stage(run):
    complete = [order(1, "5"), click(2, 5), order(3, "5,6"), payment(4, "5")]
    out_of_order = [
        click(5, 5, "t"),
        payment(6, "5", "t"),
        order(7, "5", "t"),
        order(8, "6", "u"),
        click(9, 6, "u"),
    ]
    assert_rows(
        run("category_funnel", complete + out_of_order),
        [("5", 2, 2, 1, 1.0, 0.5), ("6", 1, 0, 0, 0.0, None)],
    )


def test_click_attribution_window_is_exactly_one_week(run):
    rows = [
        *[
            click(1, 1, product=7, second=1),
            click(2, 1, "t", 7, second=1),
            click(3, 1, product=8, second=0),
        ],
        *[
            click(9, 1, product=9, second=WEEK + 1),
            click(10, 1, product=8, second=5, user_id=2),
        ],
        order(5, "1", products="7,8,9,9,,07", second=WEEK + 1),
    ]
    expected = [
        (5, "7", 2, WEEK, False),
        (5, "9", 9, 0, True),
        (5, "8", None, None, None),
        (5, "07", None, None, None),
    ]
    assert_rows(run("order_click_attribution", rows), expected)


def test_order_payment_window_is_exactly_one_day(run):
    orders = [order(5, "1,1,2,3", second=10), order(6, "1", second=20)]
    payments = [
        payment(1, "3", second=10),
        payment(2, "2", second=9),
        payment(3, "2", second=11, user_id=2),
    ]
    payments += [
        payment(7, "1", "t", second=DAY + 10),
        payment(8, "1,2", second=DAY + 11),
    ]
    expected = [
        ("1", 2, 2, 0.0, DAY - 5.0),
        ("2", 1, 0, 1.0, None),
        ("3", 1, 1, 0.0, 0.0),
    ]
    assert_rows(run("order_payment_delays", orders + payments), expected)


def test_inactivity_timeout_is_exactly_thirty_minutes(run):
    rows = [
        action(seq, second=second) for seq, second in enumerate([0, 0, 30, 1830, 3631])
    ]
    rows.append(action(9, action_time="2024-03-10 01:30"))
    assert_rows(run("page_dwell_times", rows), [(1, 3, 610.0, 30, 1800)])
    first_visit = [(seq, "s", 1, seq + 1, "2024-03-10 01:30:00") for seq in range(4)]
    assert_rows(
        run("split_idle_sessions", rows),
        [*first_visit, (4, "s", 2, 1, "2024-03-10 02:30:31")],
    )


def test_daily_conversion_baseline_uses_previous_seven_days(run):
    sessions_by_day = {
        "2024-03-01": [[1, 2], [1]],
        "2024-03-08": [[1]] * 10,
        "2024-03-16": [[1]],
    }
    rows = [
        row
        | {
            "seq": 100 * day_index + row["seq"],
            "session_id": day + row["session_id"],
            "action_date": day,
        }
        for day_index, (day, sessions) in enumerate(sessions_by_day.items())
        for row in make_page_sessions(*sessions)
    ]
    expected = [
        (date(2024, 3, 1), 1, 1, 2, 0.5, None, None, False),
        (date(2024, 3, 8), 1, 0, 10, 0.0, 0.5, -math.sqrt(10), True),
        (date(2024, 3, 16), 1, 0, 1, 0.0, None, None, False),
    ]
    assert_rows(run("daily_page_conversion", rows).filter("from_page = 1"), expected)


# Week boundaries: a Sunday, the following Monday and Sunday, and the Monday after a week with no data.
DATED_ROWS = [
    *[
        click(1, 1, action_date="2024-03-03"),
        click(2, 2, action_date="2024-03-03", user_id=2),
    ],
    *[
        click(3, 2, action_date="2024-03-04"),
        click(4, 3, action_date="2024-03-10", user_id=3),
    ],
    *[click(5, 2, action_date="2024-03-18"), click(6, 1, action_date="2024-02-30")],
]


def test_weeks_start_on_monday_and_compare_with_previous_calendar_week(run):
    expected = [
        *[
            (date(2024, 2, 26), "1", 1, 0, 0, 1, None, None, True),
            (date(2024, 3, 4), "2", 1, 0, 0, 1, 2, 1, False),
        ],
        (date(2024, 2, 26), "2", 1, 0, 0, 2, None, None, True),
        (date(2024, 3, 4), "3", 1, 0, 0, 2, None, None, True),
        (date(2024, 3, 18), "2", 1, 0, 0, 1, None, None, True),
    ]
    assert_rows(run("weekly_category_movers", DATED_ROWS), expected)
    first_cohort = [
        (date(2024, 2, 26), week, users, 2, users / 2)
        for week, users in [(0, 2), (1, 1), (3, 1)]
    ]
    assert_rows(
        run("weekly_user_retention", DATED_ROWS),
        [*first_cohort, (date(2024, 3, 4), 0, 1, 1, 1.0)],
    )


def test_rolling_window_covers_seven_days(run):
    rankings = {
        3: [("1", 1), ("2", 1)],
        4: [("2", 2), ("1", 1)],
        10: [("2", 1), ("3", 1)],
        18: [("2", 1)],
    }
    expected = [
        (date(2024, 3, day), rank, *entry, 0, 0)
        for day in rankings
        for rank, entry in enumerate(rankings[day], 1)
    ]
    assert_rows(run("rolling_week_top_categories", DATED_ROWS), expected)


def test_null_city_id_forms_its_own_group(run):
    rows = [click(1, 2, city_id=None), click(2, 10, "t", city_id=None), click(3, 2)]
    expected = [
        (None, 1, "10", 1, 0, 0, 2),
        (None, 2, "2", 1, 0, 0, 1),
        (1, 1, "2", 1, 0, 0, 1),
    ]
    assert_rows(run("city_top_categories", rows), expected)
    totals_df = run("category_metrics_drilldown", rows).filter(
        "grain IN ('---', '-c-')"
    )
    expected = [("---", None, 3, 2), ("-c-", None, 2, 2), ("-c-", 1, 1, 1)]
    assert (
        collect_sorted_rows(totals_df, "grain", "city_id", "click_count", "sessions")
        == expected
    )


def test_products_pair_with_categories_by_position(run):
    rows = [
        click(1, 1, product=9),
        click(2, 1),
        order(3, "1,2,1", products="8,7"),
        payment(4, "1", products="8,6"),
    ]
    expected = [("1", 1, "9", 1, 0, 0), ("1", 2, "8", 0, 1, 1), ("2", 1, "7", 0, 1, 0)]
    assert_rows(run("top_products_in_top_categories", rows), expected)


def test_crawler_detection_requires_twenty_actions_in_one_clock_minute(run):
    crawler_clicks = [
        click(seq, 1, "crawler", second=seq % 20 if seq < 20 else 500)
        for seq in range(21)
    ]
    cross_minute_clicks = [click(seq, 2, "quick") for seq in range(41, 61)]
    result_df = run(
        "top_categories_without_crawlers",
        [*crawler_clicks, *cross_minute_clicks, click(99, 1)],
    )
    assert_rows(result_df, [(1, "2", 20, 0, 0, 2, 0), (2, "1", 1, 0, 0, 1, 21)])


def test_quality_audit_counts_each_violation_separately(run):
    rows = [
        *[
            action(1, action_time="2024-03-10 24:00:00"),
            action(2, action_time="2024-03-11 00:00:00"),
        ],
        *[
            action(3, ""),
            action(4, "null"),
            action(5, "NULL", city_id=None),
            click(6, 1, order_category_ids="x"),
        ],
        *[
            order(7, "01", products="1"),
            payment(8, "1,2,", products="1,2"),
            order(9, "1", pay_product_ids="1"),
        ],
    ]
    assert_rows(
        run("action_quality_audit", rows), [("2024-03-10", 9, 1, 1, 2, 1, 1, 1, 1, 1)]
    )


def test_deduplication_distinguishes_null_from_sentinel_values(run):
    rows = [
        action(seq, second=0, city_id=city)
        for seq, city in [(4, None), (2, None), (3, -1)]
    ]
    assert collect_sorted_rows(
        run("dedup_actions", rows), "seq", "city_id", "copies"
    ) == [(2, None, 2), (3, -1, 1)]


def test_lateness_buckets_include_upper_bound(run):
    delays = [0, 0, 1, 60, 61, 900, 901, 7200, 7201, DAY, DAY + 1, WEEK]
    buckets = zip(
        ["in_order", "minute", "quarter_hour", "two_hours", "day", "longer"],
        delays[1::2],
    )
    result_df = run(
        "late_arrival_profile",
        [action(seq, second=-delay) for seq, delay in enumerate(delays)],
    )
    assert_rows(
        result_df, [(bucket, 2, 1 / 6, max_delay) for bucket, max_delay in buckets]
    )


def test_actions_are_attributed_to_preceding_search(run):
    rows = [
        click(1, 1, search_keyword=" TV  set "),
        click(2, 2, search_keyword="  "),
        order(3, "2"),
    ]
    rows += [
        action(4, search_keyword="NULL"),
        payment(5, "2"),
        action(6, "t", search_keyword="tv set"),
    ]
    assert_rows(
        run("search_keyword_report", rows),
        [("tv set", 2, 2, 1, 0.5), ("null", 1, 1, 0, 0.0)],
    )
    expected = [(None, "1", 1, 0, 0), ("tv set", "2", 1, 1, 0), ("null", "2", 0, 0, 1)]
    assert_rows(run("search_category_attribution", rows), expected)


def test_search_suggestions_require_two_users_and_cap_prefixes_at_twenty_characters(
    run,
):
    long_term = "x" * 21
    searches = [
        ("a \U0001f600", 1),
        ("A \U0001f600", 2),
        ("ab", 1),
        ("ab", 2),
        ("ab", 3),
        ("ac", 1),
        ("ac", 1),
    ]
    searches += [(long_term, 1), (long_term, 2)]
    rows = [
        action(seq, search_keyword=term, user_id=user)
        for seq, (term, user) in enumerate(searches)
    ]
    expected = [
        ("a", 1, "ab", 3),
        ("ab", 1, "ab", 3),
        *((long_term[:n], 1, long_term, 2) for n in range(1, 21)),
    ]
    expected += [
        (prefix, rank, "a \U0001f600", 2)
        for prefix, rank in [("a", 2), ("a ", 1), ("a \U0001f600", 1)]
    ]
    assert_rows(run("search_suggestions", rows), expected)


def test_customers_with_tied_metrics_get_equal_scores(run):
    rows = [
        payment(1, "1", products="1,1,2"),
        payment(2, "1", second=2 * DAY),
        payment(3, "1", user_id=2),
    ]
    rows += [
        payment(4, "1", products="5", user_id=3),
        order(5, "1", user_id=4, pay_category_ids="1"),
    ]
    expected = [(1, 0, 2, 3, 4, 4, 4), (2, 2, 1, 0, 1, 1, 1), (3, 2, 1, 1, 1, 1, 2)]
    assert_rows(run("customer_value_scores", rows), expected)


def test_session_summary_sorts_by_time_string_and_uses_valid_timestamps_for_duration(
    run,
):
    rows = [
        action(1, page_id=4, action_time="", user_id=8),
        click(2, 1, search_keyword=""),
        order(62, "1", page_id=2),
    ]
    expected = [
        (
            "s",
            8,
            3,
            1,
            1,
            0,
            1,
            3,
            4,
            2,
            "2024-03-10 01:30:02",
            "2024-03-10 01:31:02",
            60,
        )
    ]
    expected += [("t", 1, 1, 0, 0, 0, 0, 1, 1, 1, None, None, None)]
    assert_rows(
        run("session_summary", [*rows, action(3, "t", action_time="null")]), expected
    )


def test_product_pairs_require_minimum_support_of_two_baskets(run):
    rows = [
        order(seq, "1", products=basket)
        for seq, basket in enumerate(["2,10,2", "10,2,3", "2", ","])
    ]
    assert_rows(run("products_ordered_together", rows), [("10", "2", 2, 2, 3, 1.0)])
