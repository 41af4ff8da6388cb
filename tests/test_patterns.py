"""Check funnels, journeys, frequent itemsets and co-occurrences against brute-force counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest

from shoptrail.operators import affinity, funnels, journeys, sessions
from shoptrail.plans.overlap import distinct_sets, count_cooccurrences
from shoptrail.queries.conversion import PATH_FUNNEL_SQL
from shoptrail.queries.orders import PRODUCTS_ORDERED_TOGETHER_SQL
from shoptrail.sources.tables import read_actions
from tests import brute_force, samples
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows


def expected_journeys(rows, min_sessions):
    page_paths = [
        [row["page_id"] for row in events]
        for events in brute_force.sessions(rows).values()
    ]
    counts = brute_force.subsequence_counts(
        page_paths, max(min_sessions, len(page_paths) / 100), 4
    )
    patterns = [
        ("->".join(map(str, pages)), len(pages), count, count / len(page_paths))
        for pages, count in counts.items()
    ]
    return [row for row in patterns if row[1] > 1]


def test_frequent_journeys_match_brute_force_on_shop_data(spark, small_dir):
    expected = expected_journeys(brute_force.load_actions(small_dir), 10)
    assert_rows(
        journeys.frequent_page_journeys(read_actions(spark, small_dir)), expected
    )


def test_compacting_long_sessions_preserves_all_journeys(spark, as_if_huge):
    rng = random.Random(4)
    weights = [60, 30, 4, 3, 2, 1]
    rows = samples.make_page_sessions(
        *(
            rng.choices(range(-1, 5), weights, k=length)
            for length in [1, 4, 5, 6, 30, 60, 90, 300]
        )
    )
    result = journeys.frequent_page_journeys(
        samples.create_df(spark, rows), min_sessions=1, segment_rows=5
    )
    assert_rows(result, expected_journeys(rows, 1))


@pytest.mark.parametrize(("folder", "least"), [("medium_dir", 5), ("odd_dir", 2)])
def test_frequent_category_sets_of_any_size_match_brute_force(
    spark, request, folder, least
):
    data_dir = request.getfixturevalue(folder)
    orders = [
        row
        for row in brute_force.load_actions(data_dir)
        if brute_force.kind(row) == "order"
    ]
    baskets = [
        items
        for row in orders
        if (items := sorted(set(row["order_category_ids"].split(",")) - {""}))
    ]
    counts = brute_force.subsequence_counts(
        baskets, max(least, Fraction(len(baskets), 500)), 20
    )
    expected = [
        (",".join(items), len(items), count, count / len(baskets))
        for items, count in counts.items()
    ]
    assert_rows(
        affinity.frequent_category_sets(
            read_actions(spark, data_dir), min_baskets=least
        ),
        expected,
    )


def test_finds_all_subsets_of_repeated_large_basket(spark):
    rows = [
        samples.action(seq, order_category_ids=",".join("abcdefghij"))
        for seq in range(5)
    ]
    assert (
        affinity.frequent_category_sets(samples.create_df(spark, rows)).count()
        == 2**10 - 1
    )


@pytest.mark.parametrize("short_basket", [0, 3, 100])
def test_product_pairs_match_sql_for_any_basket_size_threshold(
    spark, tmp_path, as_if_huge, short_basket
):
    rng = random.Random(5)
    baskets = [rng.sample(range(60), size) for size in [2, 3] * 150 + [20, 25, 12]] + [
        range(50, 70)
    ] * 2
    rows = [
        samples.action(
            seq, order_category_ids="1", order_product_ids=",".join(map(str, basket))
        )
        for seq, basket in enumerate(baskets)
    ]
    data_dir = samples.write_tables(tmp_path, {"visit_actions": rows})
    result = affinity.products_ordered_together(
        read_actions(spark, data_dir), short_basket
    )
    assert_matches_sql(result, PRODUCTS_ORDERED_TOGETHER_SQL, data_dir)


@pytest.mark.parametrize("narrow_set", [3, 512])
def test_cooccurrence_counts_sum_across_small_and_large_sets(spark, narrow_set):
    rng = random.Random(6)
    groups = [rng.sample(range(-3, 27), rng.randint(1, 5)) for _ in range(400)] + [
        range(-3, 27)
    ]
    rows = [
        samples.action(0, f"s{index}", item)
        for index, items in enumerate(groups)
        for item in [*items, items[0]]
    ]
    memberships_df = (
        samples.create_df(spark, rows)
        .select("session_id", "page_id")
        .toDF("group", "item")
    )
    expected = Counter(pair for items in groups for pair in permutations(items, 2))
    cooccurrences_df = count_cooccurrences(distinct_sets(memberships_df), narrow_set)
    assert_rows(cooccurrences_df, [(*pair, count) for pair, count in expected.items()])


def test_funnel_state_propagates_across_blocks_and_slices(spark, tmp_path, as_if_huge):
    rng = random.Random(7)
    noisy_path = [
        page for step in range(1, 9) for page in [step, *rng.choices([1, 9, 8], k=25)]
    ]
    random_paths = [
        [
            page
            for _ in range(rng.randint(1, 6))
            for page in range(rng.randint(1, 3), rng.randint(3, 9))
        ]
        for _ in range(30)
    ]
    rows = samples.make_page_sessions(
        noisy_path,
        noisy_path[::-1],
        [9] * 150 + list(range(1, 9)) + [9] * 150,
        [1, 1, 2, 2, 3],
        *random_paths,
    )
    data_dir = samples.write_tables(tmp_path, {"visit_actions": rows})
    assert_matches_sql(
        funnels.path_funnel(read_actions(spark, data_dir), block_rows=3),
        PATH_FUNNEL_SQL,
        data_dir,
    )


def test_segments_concatenate_to_full_session_path(odd_actions, odd_dir, as_if_huge):
    segments = brute_force.group_by(
        collect_sorted_rows(sessions.session_paths(odd_actions, segment_rows=7)),
        lambda row: row[0],
    )
    for session_id, events in brute_force.sessions(
        brute_force.load_actions(odd_dir)
    ).items():
        assert "->".join(row[-1] for row in segments[session_id]) == "->".join(
            str(row["page_id"]) for row in events
        )
        assert all(row[2] == 7 for row in segments[session_id][:-1])
