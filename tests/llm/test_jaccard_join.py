"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.arrays import Ragged, lengths_to_bounds
from shoptrail.llm.jaccard_join import JaccardJoin
from shoptrail.llm.partenum import COMMONEST, SLOT_BITS, PartEnum
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import brute_force, samples

FREQUENCY_TABLES = [
    np.zeros(1 << SLOT_BITS, np.uint8),
    np.random.default_rng(0).integers(0, COMMONEST, 1 << SLOT_BITS, np.uint8),
]


def expected_components(texts, shingle_size=5, threshold_pct=80):
    shingle_sets = {
        doc_id: brute_force.shingles(text, shingle_size)
        for doc_id, text in texts.items()
    }
    component_ids = brute_force.components(
        list(shingle_sets), brute_force.similar_pairs(shingle_sets, threshold_pct)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def cluster_and_chain_texts():
    """Return a large cluster with similarities on both sides of the threshold, and a chain with disjoint endpoints."""
    original = samples.generate_text(7, 120)
    chain_words = samples.generate_text(8, 400).split()
    texts = [*samples.EDGE_CASE_TEXTS, *samples.EDGE_CASE_TEXTS, *[original] * 20]
    texts += [
        samples.replace_random_words(original, seed, seed % 5) for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    return dict(zip(random.Random(1).sample(range(-99, 999), len(texts)), texts))


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([30, 80, 95, 100]),
    st.booleans(),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_minimum_signature_count(
    num_shared, split_ratio, threshold_pct, use_frequencies, seed
):
    num_different = num_shared * (100 - threshold_pct) // threshold_pct
    elements = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + num_different, np.uint64
    )
    split_index = int(split_ratio * num_different)
    scheme = PartEnum(threshold_pct)
    sets = [elements[: split_index + num_shared], elements[split_index:]]
    sizes = np.array(list(map(len, sets)))
    signatures = scheme.choose(
        Ragged(np.hstack(sets), lengths_to_bounds(sizes)),
        FREQUENCY_TABLES[use_frequencies],
    )
    assert (
        np.intersect1d(*np.split(signatures.values, signatures.bounds[1:2])).size
        >= max(scheme.least_shared(sizes))
        > 1
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(words=3, percent=88, tile_bytes=8000)]
)
def test_components_match_brute_force_regardless_of_tiling(spark, as_if_huge, join):
    texts = cluster_and_chain_texts()
    assert_rows(
        join.components(samples.create_documents_df(spark, texts)),
        expected_components(texts, join.words, join.percent),
    )


def test_links_all_similar_texts_and_links_exact_duplicates_only_to_canonical_id(spark):
    texts = {
        doc_id: text
        for doc_id, text in cluster_and_chain_texts().items()
        if brute_force.shingles(text)
    }
    canonical_ids = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    similar_pairs = brute_force.similar_pairs(
        {doc_id: brute_force.shingles(text) for text, doc_id in canonical_ids.items()}
    )
    duplicate_pairs = {
        (canonical_ids[text], doc_id)
        for doc_id, text in texts.items()
        if doc_id != canonical_ids[text]
    }
    assert_rows(
        JaccardJoin(tile_bytes=30_000).links(
            samples.create_documents_df(spark, cluster_and_chain_texts())
        ),
        similar_pairs | duplicate_pairs,
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    boundary_rows = [
        (1, "a b c d e f g h i"),
        (2, "A b  c d e f g h"),
        (3, "a b c d e f x"),
        (4, "É"),
        (5, "é"),
    ]
    rows = [
        *boundary_rows,
        (1, "a b c d e f g h i"),
        (None, "é"),
        (None, "é"),
        (6, ""),
        (7, None),
        (8, " "),
    ]
    docs_df = samples.create_documents_df(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "label") == [
        (doc_id, "mine") for doc_id in (None, None, 1, 3, 4, 5, 6, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(samples.create_documents_df(spark, {})).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark, medium_dir):
    assert_rows(
        queries.near_duplicate_groups(spark, medium_dir),
        expected_components(samples.load_texts(medium_dir)),
    )
