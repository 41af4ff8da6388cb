"""Evaluate models against simple baselines on held-out weeks and check for data leakage."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.models import (
    embeddings,
    forecast,
    next_page,
    propensity,
    recommendations,
    search_routing,
    segments,
)
from shoptrail.models.anomalies import session_anomaly_scores
from shoptrail.operators.crawlers import session_bursts
from shoptrail.queries import models
from shoptrail.sources.tables import read_actions
from tests import brute_force, samples
from tests.brute_force import group_by, is_present, kind, most_common
from tests.compare import assert_rows, collect_sorted_rows

CUTOFF = models.HELD_OUT_FROM.isoformat()


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def train_test_split_pairs(data_dir):
    pairs = brute_force.transitions(
        brute_force.filter_valid_times(brute_force.load_actions(data_dir))
    )
    train_pairs = [pair for pair in pairs if pair[1]["action_time"] < CUTOFF]
    return train_pairs, [pair for pair in pairs if pair[0]["action_time"] >= CUTOFF]


def test_next_page_is_most_frequent_successor_in_training(spark, data_dir):
    train_pairs, test_pairs = train_test_split_pairs(data_dir)
    pairs_by_page = group_by(train_pairs, lambda pair: pair[0]["page_id"])
    top_successors = {
        page: most_common(target["page_id"] for _, target in pairs)
        for page, pairs in pairs_by_page.items()
    }
    expected = [
        (
            a["seq"],
            a["page_id"],
            b["page_id"],
            top_successors.get(a["page_id"], a["page_id"]),
        )
        for a, b in test_pairs
    ]
    assert_rows(models.next_page_prediction(spark, data_dir), expected)


def test_search_routing_beats_exact_match_baseline(spark, medium_dir):
    train_set, test_set = (
        [
            (a["seq"], a["search_keyword"], b["click_category_id"])
            for a, b in pairs
            if kind(b) == "click"
        ]
        for pairs in train_test_split_pairs(medium_dir)
    )
    train_set, test_set = (
        [example for example in examples if is_present(example[1])]
        for examples in (train_set, test_set)
    )
    category_by_term = {
        term: most_common(row[2] for row in rows)
        for term, rows in group_by(train_set, lambda row: row[1]).items()
    }
    fallback = most_common(row[2] for row in train_set)
    baseline_hits = sum(
        category_by_term.get(term, fallback) == category
        for _, term, category in test_set
    )

    result = collect_sorted_rows(models.keyword_category_prediction(spark, medium_dir))
    assert [row[:2] for row in result] == sorted(
        (seq, category) for seq, _, category in test_set
    )
    assert {row[2] for row in result} <= {row[2] for row in train_set}
    assert (
        sum(actual == predicted for _, actual, predicted in result)
        > 1.2 * baseline_hits
    )


def test_search_routing_handles_blank_and_unseen_terms(spark, as_if_huge):
    def create_searches_df(*examples):
        rows = [
            samples.action(seq, search_keyword=term, city_id=label)
            for seq, (term, label) in enumerate(examples)
        ]
        return samples.create_df(spark, rows).select(
            "seq", "search_keyword", col("city_id").alias("actual_category")
        )

    model = search_routing.fit(
        create_searches_df(
            ("red tv", 1), ("red shoe", 2), ("  ", 2), ("Shoe", 2), ("TV", 1)
        )
    )
    predictions_df = search_routing.predict(
        model, create_searches_df(("", 0), ("sofa", 0), ("big  TV", 0))
    )
    assert collect_sorted_rows(predictions_df, "seq", "predicted_category") == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


def test_models_return_defaults_without_training_data(odd_actions):
    early_cutoff = date(1, 1, 1)
    assert all(
        row[1] == row[3]
        for row in collect_sorted_rows(
            next_page.next_page_prediction(odd_actions, early_cutoff)
        )
    )
    assert {
        row[2]
        for row in collect_sorted_rows(
            search_routing.keyword_category_prediction(odd_actions, early_cutoff)
        )
    } == {None}
    assert {
        row[2]
        for row in collect_sorted_rows(
            propensity.session_order_propensity(odd_actions, early_cutoff)
        )
    } == {0.0}


def test_order_propensity_separates_buyers_and_is_calibrated(spark, medium_dir):
    sessions = brute_force.sessions(
        brute_force.filter_valid_times(brute_force.load_actions(medium_dir))
    )
    order_flags = {
        session: [kind(row) == "order" for row in events]
        for session, events in sessions.items()
    }
    test_sessions = [
        session
        for session, events in sessions.items()
        if len(events) >= 3 and events[0]["action_time"] >= CUTOFF
    ]
    result = collect_sorted_rows(models.session_order_propensity(spark, medium_dir))
    expected_labels = [
        (session, any(order_flags[session]))
        for session in test_sessions
        if not any(order_flags[session][:3])
    ]
    assert [row[:2] for row in result] == sorted(expected_labels)

    buyer_scores, non_buyer_scores = (
        np.array([score for _, ordered, score in result if ordered == label])
        for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(buyer_scores, non_buyer_scores)).mean() + 1
    ) / 2 > 0.68
    assert np.mean([row[2] for row in result]) == pytest.approx(
        len(buyer_scores) / len(result), abs=0.05
    )

    future_seqs = [
        row["seq"] for session in test_sessions for row in sessions[session][3:]
    ]
    truncated_df = read_actions(spark, medium_dir).filter(
        f"seq NOT IN {tuple(future_seqs)}"
    )
    scores = collect_sorted_rows(
        propensity.session_order_propensity(truncated_df, models.HELD_OUT_FROM)
    )
    assert [row[2] for row in scores] == pytest.approx(
        [row[2] for row in result], abs=1e-6
    )


def products_by_user(rows):
    clicks_by_user = group_by(
        filter(brute_force.is_product_click, rows), lambda row: row["user_id"]
    )
    return {
        user: {row["click_product_id"] for row in clicks}
        for user, clicks in clicks_by_user.items()
    }


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, medium_dir
):
    splits = group_by(
        brute_force.filter_valid_times(brute_force.load_actions(medium_dir)),
        lambda row: row["action_time"] < CUTOFF,
    )
    train_products = products_by_user(splits[True])
    test_products = products_by_user(splits[False])
    popularity = Counter(
        product for products in train_products.values() for product in products
    )
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    recs_by_user = group_by(
        collect_sorted_rows(models.product_recommendations(spark, medium_dir)),
        lambda row: row[0],
    )
    assert recs_by_user.keys() == train_products.keys()

    hits = baseline_hits = 0
    for user, rows in recs_by_user.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(range(1, 11))
        assert list(scores) == sorted(scores, reverse=True)
        assert len(set(products) & popularity.keys() - train_products[user]) == 10
        clicked = test_products.get(user, set())
        hits += not clicked.isdisjoint(products)
        baseline_hits += not clicked.isdisjoint(
            [item for item in popular_products if item not in train_products[user]][:10]
        )
    assert hits > 1.3 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, as_if_huge):
    rows = [
        row | {"user_id": row["seq"] // 5 % 70}
        for row in samples.make_clustered_clicks()
    ]
    for product in samples.CLUSTERED_PRODUCTS[2:]:
        rows.append(
            samples.action(
                0,
                user_id=99,
                click_category_id=product // 100,
                click_product_id=product,
            )
        )
    seen = products_by_user(rows)
    popularity = Counter(product for products in seen.values() for product in products)
    category_counts = Counter(product // 100 for product in popularity.elements())

    def score(user, product):
        seen_in_category = sum(
            seen_product // 100 == product // 100 for seen_product in seen[user]
        )
        prior = recommendations.PRIOR_PRODUCTS
        affinity = (
            seen_in_category
            + prior * category_counts[product // 100] / popularity.total()
        ) / (len(seen[user]) + prior)
        return affinity * popularity[product] / category_counts[product // 100]

    scores_by_user = {
        user: sorted(
            (score(user, candidate) for candidate in popularity.keys() - seen[user]),
            reverse=True,
        )
        for user in seen
    }
    expected = [
        (user, rank, value)
        for user, scores in scores_by_user.items()
        for rank, value in enumerate(scores[:3], 1)
    ]
    assert_rows(
        recommendations.product_recommendations(samples.create_df(spark, rows), 3).drop(
            "product_id"
        ),
        expected,
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    start = models.FORECAST_FROM
    actions_df = read_actions(spark, medium_dir)
    clicks = Counter(
        (row["click_category_id"], row["action_date"])
        for row in brute_force.load_actions(medium_dir)
    )
    result = collect_sorted_rows(forecast.category_click_forecast(actions_df, start))
    assert {row[1] for row in result} == {start + timedelta(days) for days in range(7)}
    assert all(
        actual == clicks[category, str(day)] and predicted >= 0
        for category, day, actual, predicted in result
    )
    baseline_error = sum(
        abs(actual - clicks[category, str(day - timedelta(7))])
        for category, day, actual, _ in result
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in result)
        < 0.8 * baseline_error
    )

    train_only_forecast_df = forecast.category_click_forecast(
        actions_df.filter(col("action_date") < str(start)), start
    )
    assert_rows(
        train_only_forecast_df.drop("actual_clicks"),
        [(category, day, predicted) for category, day, _, predicted in result],
    )


def test_forecast_is_robust_to_single_day_crawler_spike(spark, small_dir):
    actions_df = read_actions(spark, small_dir)
    crawler_df = samples.create_df(
        spark,
        [samples.action(0, action_date="2024-03-20", click_category_id=9999)] * 2000,
    )
    baseline, with_crawler = (
        collect_sorted_rows(forecast.category_click_forecast(df, models.FORECAST_FROM))
        for df in (actions_df, actions_df.union(crawler_df))
    )
    assert sum(row[3] for row in with_crawler if row[0] != 9999) == pytest.approx(
        sum(row[3] for row in baseline), rel=0.2
    )


@pytest.mark.parametrize("start", [date(2024, 3, 25), date(2000, 1, 1)])
def test_forecast_is_finite_with_gaps_and_very_old_dates(odd_actions, start):
    predictions = [
        row[3]
        for row in collect_sorted_rows(
            forecast.category_click_forecast(odd_actions, start)
        )
    ]
    assert predictions
    assert all(0 <= predicted < math.inf for predicted in predictions)


def test_forecast_uses_history_of_any_age(spark):
    rows = [
        samples.action(seq, action_date="1970-01-05", click_category_id=1)
        for seq in range(9)
    ]
    result = forecast.category_click_forecast(
        samples.create_df(spark, rows), models.FORECAST_FROM
    )
    assert_rows(result.select("predicted_clicks"), [(9.0,)] * 7)


def assert_segments_converged(actions_df, rows, segment_count):
    def extract_features(events):
        action_counts = Counter(map(kind, events))
        search_count = sum(is_present(row["search_keyword"]) for row in events)
        return np.log1p(
            [
                len(events),
                action_counts["click"],
                action_counts["order"],
                action_counts["pay"],
                search_count,
            ]
        )

    sessions = brute_force.sessions(rows)
    session_ids, lengths, labels, distances = zip(
        *collect_sorted_rows(segments.session_segments(actions_df))
    )
    assert dict(zip(session_ids, lengths)) == {
        session_id: len(events) for session_id, events in sessions.items()
    }
    assert set(labels) == set(range(segment_count))
    features, labels = np.array(
        [extract_features(sessions[session_id]) for session_id in session_ids]
    ), np.array(labels)
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(segment_count)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(features)), labels], abs=1e-9
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)


def test_each_session_is_assigned_to_nearest_centroid(spark, data_dir):
    assert_segments_converged(
        read_actions(spark, data_dir), brute_force.load_actions(data_dir), 5
    )


@pytest.mark.parametrize("different_points", [2, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, different_points):
    rows = samples.make_page_sessions(
        *([1] * length for length in range(1, different_points + 1)), *[[1]] * 50
    )
    assert_segments_converged(
        samples.create_df(spark, rows), rows, min(different_points, 5)
    )


def test_most_similar_products_share_category(spark, as_if_huge):
    isolated_click = samples.action(
        -1, "lone", click_category_id=9, click_product_id=999
    )
    embeddings_df = embeddings.product_embeddings(
        samples.create_df(spark, [*samples.make_clustered_clicks(), isolated_click])
    )
    assert [
        np.linalg.norm(row[-1]) for row in collect_sorted_rows(embeddings_df)
    ] == pytest.approx([1] * 25)
    assert collect_sorted_rows(
        embeddings.similar_products(embeddings_df, 200, 7), "product_id"
    ) == [(p,) for p in range(201, 208)]


def test_embeddings_match_dense_reference_when_popular_product_spans_blocks(
    spark, as_if_huge
):
    pairs = [(0, product) for product in range(1, 30)] + [
        (product, product + 1) for product in range(1, 29, 3)
    ]
    clicks = [
        (f"s{index}", product) for index, pair in enumerate(pairs) for product in pair
    ]
    rows = [
        samples.action(
            seq, session, click_category_id=product % 3, click_product_id=product
        )
        for seq, (session, product) in enumerate(clicks)
    ]

    def compute_embeddings(**options):
        embeddings_df = embeddings.product_embeddings(
            samples.create_df(spark, rows), dimensions=4, **options
        )
        return np.array([row[-1] for row in collect_sorted_rows(embeddings_df)])

    adjacency = np.zeros((30, 30))
    expected = compute_embeddings(iterations=0)
    for a, b in pairs:
        adjacency[a, b] = adjacency[b, a] = 1
    propagation_matrix = adjacency / np.sqrt(
        np.outer(adjacency.sum(0), adjacency.sum(0))
    ) + 0.5 * np.eye(30)
    for _ in range(3):
        expected = propagation_matrix @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert compute_embeddings(iterations=3, block_links=9) == pytest.approx(
        expected, abs=1e-5
    )


def test_embeddings_rank_held_out_co_clicks_above_random_pairs(spark, medium_dir):
    train_df = read_actions(spark, medium_dir).filter(col("action_time") < CUTOFF)
    vectors = {
        row[0]: np.array(row[-1])
        for row in collect_sorted_rows(embeddings.product_embeddings(train_df))
    }
    test_pairs = [
        (a["click_product_id"], b["click_product_id"])
        for a, b in train_test_split_pairs(medium_dir)[1]
    ]
    test_pairs = [
        (a, b) for a, b in test_pairs if a != b and a in vectors and b in vectors
    ]
    negative_samples = np.random.default_rng(0).permutation([b for _, b in test_pairs])
    is_closer = [
        vectors[a] @ vectors[b] > vectors[a] @ vectors[negative]
        for (a, b), negative in zip(test_pairs, negative_samples)
    ]
    assert np.mean(is_closer) > 0.65


def test_slow_bot_is_outlier_among_non_burst_sessions(spark, medium_dir):
    bot_rows = [
        samples.action(
            -seq,
            "robot",
            900 + seq,
            90 * seq,
            click_category_id=seq,
            click_product_id=seq,
        )
        for seq in range(1, 120)
    ]
    actions_df = read_actions(spark, medium_dir).unionByName(
        samples.create_df(spark, bot_rows)
    )
    scores = dict(
        collect_sorted_rows(
            session_anomaly_scores(actions_df), "session_id", "anomaly_score"
        )
    )
    burst_sessions = {row[0] for row in collect_sorted_rows(session_bursts(actions_df))}
    assert "robot" not in burst_sessions
    assert scores["robot"] > 2 * max(
        scores[session] for session in scores.keys() - burst_sessions - {"robot"}
    )
    assert min(scores[session] for session in burst_sessions) > 4
    assert np.quantile(list(scores.values()), 0.9) < 2


def test_anomaly_scores_are_finite_on_edge_case_rows(odd_actions, odd_dir, as_if_huge):
    scores = dict(
        collect_sorted_rows(
            session_anomaly_scores(odd_actions), "session_id", "anomaly_score"
        )
    )
    assert scores.keys() == {
        row["session_id"] for row in brute_force.load_actions(odd_dir)
    }
    assert all(map(math.isfinite, scores.values()))
