"""Tests for SpotSigs fingerprinting and near-duplicate detection against a reference implementation."""

import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from shoptrail.llm.spotsigs import (
    STOP_WORDS,
    SpotSigs,
    jaccard_similarity,
    find_near_duplicates,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import samples


def signatures(text):
    words = re.findall(r"[^\W_]+", text.lower())
    chain_starts = [
        i
        for i in range(1, len(words))
        if words[i - 1] in STOP_WORDS and words[i] not in STOP_WORDS
    ]
    return frozenset(
        (words[i - 1], *[word for word in words[i:] if word not in STOP_WORDS][:5:2])
        for i in chain_starts
    )


def compute_similarity(spark, left_text, right_text, threshold_pct=0):
    fingerprints = (
        SpotSigs().fingerprint(lit(text).cast("string"))
        for text in (left_text, right_text)
    )
    return (
        spark.range(1)
        .select(jaccard_similarity(*fingerprints, threshold_pct))
        .first()[0]
    )


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    article = samples.generate_text(1, 200) + " one two three four five"
    assert (
        compute_similarity(
            spark,
            article,
            f"Home | News | Log-out\n{article.upper().replace(' ', ', ')}\nImprint | 2024",
        )
        == 1
    )


def test_similarity_equals_jaccard_index_unless_pruned(spark):
    text = samples.generate_text(2, 300)
    truncated = text[: len(text) * 2 // 3]
    expected = len(signatures(text) & signatures(truncated)) / len(
        signatures(text) | signatures(truncated)
    )
    assert [
        compute_similarity(spark, text, truncated, threshold_pct)
        for threshold_pct in (0, 50, 80)
    ] == [expected, expected, 0]


def test_fingerprints_distinguish_edge_cases_and_are_empty_only_for_null_or_empty_text(
    spark,
):
    rows = [
        *enumerate([*samples.EDGE_CASE_TEXTS, samples.generate_text(3, 50_000)]),
        (None, "one"),
        (4, "one"),
    ]
    result_df = SpotSigs().fingerprints(samples.create_documents_df(spark, rows))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    fingerprints = dict(collect_sorted_rows(result_df))
    assert [
        doc_id for doc_id, fingerprint in fingerprints.items() if not fingerprint
    ] == [0, 1]
    matching_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if fingerprints[pair[0]] == fingerprints[pair[1]]
    ]
    assert (result_df.count(), matching_pairs) == (
        len(rows),
        [(None, 4), (0, 1), (5, 6)],
    )
    assert (
        compute_similarity(spark, None, ""),
        compute_similarity(spark, "", "one"),
    ) == (1, 0)


@pytest.mark.parametrize("percent", [55, 80])
def test_near_duplicates_match_brute_force(spark, as_if_huge, percent):
    originals = [
        samples.generate_text(seed, num_words)
        for seed in range(3)
        for num_words in range(100, 200, 12)
    ]
    texts = dict(
        enumerate(
            samples.replace_random_words(text, seed, seed % 3)
            for seed, text in enumerate(originals * 2)
        )
    )
    sig_sets = {doc_id: signatures(text) for doc_id, text in texts.items()}
    canonical_ids = {sigs: doc_id for doc_id, sigs in reversed(sig_sets.items())}
    pairs = combinations(sorted(canonical_ids.values()), 2)
    expected = [
        (a, b, len(sig_sets[a] & sig_sets[b]) / len(sig_sets[a] | sig_sets[b]))
        for a, b in pairs
    ]
    expected += [
        (canonical_ids[sigs], doc_id, 1.0)
        for doc_id, sigs in sig_sets.items()
        if canonical_ids[sigs] != doc_id
    ]

    docs_df = samples.create_documents_df(
        spark, [*texts.items(), (0, texts[0]), (None, texts[0]), (100, ""), (101, None)]
    )
    result_df = find_near_duplicates(SpotSigs().fingerprints(docs_df), percent)
    assert_rows(result_df, [link for link in expected if link[2] >= percent / 100])


def test_empty_input_returns_no_pairs(spark):
    assert find_near_duplicates(
        SpotSigs().fingerprints(samples.create_documents_df(spark, {}))
    ).isEmpty()
