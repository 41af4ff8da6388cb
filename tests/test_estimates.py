"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, floor, length, lit, pmod

from shoptrail.operators import estimates
from shoptrail.operators.conversion import page_conversion
from shoptrail.operators.lookalikes import find_candidate_pairs, lookalike_sessions
from shoptrail.queries import estimates as queries
from shoptrail.sources.tables import read_actions
from tests import brute_force, samples
from tests.compare import connect, collect_sorted_rows
from tests.conftest import settings


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(df, exact_rows, key_length):
    exact = {row[:key_length]: row[key_length:] for row in exact_rows}
    estimated = {row[:key_length]: row[key_length:] for row in collect_sorted_rows(df)}
    assert estimated.keys() == exact.keys()
    for key, counts in estimated.items():
        assert counts == pytest.approx(exact[key], rel=0.03)


def test_approx_category_reach_is_within_tolerance(spark, data_dir):
    exact_rows = connect(data_dir).sql(queries.EXACT_CATEGORY_REACH_SQL).fetchall()
    assert_close_counts(queries.approx_category_reach(spark, data_dir), exact_rows, 3)


def test_approx_active_users_is_within_tolerance_for_all_windows(spark, data_dir):
    exact_rows = connect(data_dir).sql(queries.EXACT_ACTIVE_USERS_SQL).fetchall()
    assert_close_counts(queries.approx_active_users(spark, data_dir), exact_rows, 2)


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    date_col = concat(lit("2024-03-0"), (col("id") % 2 + 1).cast("string"))
    actions_df = (
        spark.range(600_000)
        .select(date_col, lit(1), "id")
        .toDF("action_date", "city_id", "user_id")
    )
    sketches_df = estimates.daily_user_sketches(actions_df)
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 17_000
    assert collect_sorted_rows(estimates.active_users(sketches_df))[-1][
        2:
    ] == pytest.approx((300_000, 600_000, 600_000), rel=0.03)


def test_approx_session_quantiles_are_within_rank_error(spark, data_dir):
    sessions = brute_force.sessions(
        brute_force.filter_valid_times(brute_force.load_actions(data_dir))
    ).values()
    sessions_by_day = brute_force.group_by(
        sessions, lambda actions: actions[0]["time"].date()
    )
    result = collect_sorted_rows(queries.approx_session_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (day, p, len(sessions_by_day[day]))
        for day in sorted(sessions_by_day)
        for p in (50, 90, 99)
    ]
    for day, percentile, count, *estimated in result:
        lengths = sorted(len(actions) for actions in sessions_by_day[day])
        durations = sorted(
            (actions[-1]["time"] - actions[0]["time"]).total_seconds()
            for actions in sessions_by_day[day]
        )
        allowed_indices = [
            i
            for i in range(count)
            if abs(i + 1 - percentile * count / 100) <= count / 200 + 1
        ]
        for estimate, values in zip(estimated, (lengths, durations)):
            assert estimate in [values[i] for i in allowed_indices]


def assert_heavy_products(actions_df, click_counts):
    total = sum(click_counts.values())
    heavy_hitters = collect_sorted_rows(estimates.heavy_products(actions_df))
    assert {
        product for product, count in click_counts.items() if count >= total / 1000
    } <= {row[0] for row in heavy_hitters}
    for product, estimate, total_clicks in heavy_hitters:
        assert total_clicks == total
        assert click_counts[product] >= total / 2000
        assert abs(estimate - click_counts[product]) <= total / 4000


def test_heavy_products_on_sample_data(spark, data_dir):
    rows = filter(brute_force.is_product_click, brute_force.load_actions(data_dir))
    assert_heavy_products(
        read_actions(spark, data_dir), Counter(row["click_product_id"] for row in rows)
    )


def test_heavy_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_col = floor(F.pow(lit(1e7), pmod(F.hash("id"), lit(10**6)) / 1e6)).alias(
        "click_product_id"
    )
    actions_df = spark.range(600_000).select(
        lit(1).alias("click_category_id"), product_col
    )
    assert_heavy_products(
        actions_df,
        dict(collect_sorted_rows(actions_df.groupBy("click_product_id").count())),
    )


def assert_lookalikes(actions_df, rows):
    clicks_by_session = brute_force.sessions(filter(brute_force.is_product_click, rows))
    product_sets = {
        session: {row["click_product_id"] for row in clicks}
        for session, clicks in clicks_by_session.items()
    }
    eligible_sessions = sorted(
        session for session, products in product_sets.items() if len(products) >= 5
    )
    candidates = (
        (a, b)
        for a, b in combinations(eligible_sessions, 2)
        if not product_sets[a].isdisjoint(product_sets[b])
    )
    pairs = (
        (
            a,
            b,
            len(product_sets[a] & product_sets[b]),
            len(product_sets[a] & product_sets[b])
            / len(product_sets[a] | product_sets[b]),
        )
        for a, b in candidates
    )
    expected = {pair for pair in pairs if pair[3] >= 0.7}
    actual = collect_sorted_rows(lookalike_sessions(actions_df))
    assert actual == sorted(expected) != []


def test_lookalike_sessions_on_sample_data(spark, data_dir):
    assert_lookalikes(read_actions(spark, data_dir), brute_force.load_actions(data_dir))


def make_product_clicks(product_sets):
    clicks = [
        (f"s{i}", product)
        for i, products in enumerate(product_sets)
        for product in products
    ]
    return [
        samples.action(seq, session_id, click_category_id=1, click_product_id=product)
        for seq, (session_id, product) in enumerate(clicks)
    ]


def test_lookalikes_with_many_duplicate_sets_and_large_sessions(spark, as_if_huge):
    rows = make_product_clicks(
        [range(8)] * 300
        + [range(9)] * 3
        + [range(100, 1100), range(150, 1150)]
        + [range(4)] * 2
    )
    assert_lookalikes(samples.create_df(spark, rows), rows)


def test_lookalikes_with_minimum_size_sets_just_above_jaccard_threshold(spark):
    rows = make_product_clicks(
        [0, *range(start, start + size)]
        for start in range(10, 4000, 10)
        for size in (4, 6)
    )
    assert_lookalikes(samples.create_df(spark, rows), rows)


def test_lookalikes_include_all_pairs_for_two_duplicated_sets(spark):
    rows = make_product_clicks([range(740, 745)] * 20 + [range(740, 747)] * 20)
    assert lookalike_sessions(samples.create_df(spark, rows)).count() == 780


@pytest.mark.parametrize("sessions", [2000, 8000])
def test_candidate_pairs_scale_linearly_with_shared_popular_products(spark, sessions):
    products_col = array(
        *map(lit, range(-4, 0)), col("id") * 2, floor(col("id") / 2) * 2 + 1
    )
    items_df = (
        spark.range(sessions)
        .select("id", lit(6), explode(products_col))
        .toDF("set_id", "size", "item")
    )
    assert find_candidate_pairs(items_df, 0.7).count() == sessions // 2


def test_session_sampling_does_not_depend_on_partitioning(spark, medium_dir):
    def collect_sample(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            sampled_df = estimates.sampled_page_conversion(
                read_actions(spark, medium_dir).repartition(num_partitions)
            )
            return collect_sorted_rows(
                sampled_df.select(
                    "flow", "sampled_sessions", "sampled_visits", F.round("rate", 9)
                )
            )

    assert collect_sample(2) == collect_sample(8) == collect_sample(200)


def test_confidence_intervals_cover_exact_rates(spark, medium_dir, as_if_huge):
    actions_df = read_actions(spark, medium_dir)
    exact_rates = dict(collect_sorted_rows(page_conversion(actions_df), "flow", "rate"))
    sampled_rows = [
        row
        for seed in range(6)
        for row in estimates.sampled_page_conversion(actions_df, seed=seed).collect()
    ]
    covered = [
        row.rate_low <= exact_rates[row.flow] <= row.rate_high for row in sampled_rows
    ]
    assert len(covered) == 42
    assert sum(covered) >= 36
    assert all(row.rate_high - row.rate_low < 0.2 for row in sampled_rows)


def test_full_sample_returns_exact_rates(odd_actions):
    sampled_df = estimates.sampled_page_conversion(odd_actions, fraction=1).filter(
        "sampled_transitions > 0"
    )
    exact_rates = collect_sorted_rows(page_conversion(odd_actions), "flow", "rate")
    assert (
        collect_sorted_rows(sampled_df, "flow", "rate_low")
        == collect_sorted_rows(sampled_df, "flow", "rate_high")
        == exact_rates
    )
