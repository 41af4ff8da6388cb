"""Tests for byte- and word-level substring deduplication and the underlying indexes against brute force."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm import queries, suffix_dedup
from shoptrail.llm.arrays import Ragged
from shoptrail.llm.fm_index import FMIndex, WaveletTree
from shoptrail.llm.prefix_free import PrefixFreeParse
from shoptrail.llm.substring_dedup import repeated_words
from shoptrail.llm.suffix_dedup import remove_repeated_bytes, repeated_bytes
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import brute_force, samples

BLOCKS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"abab", b"abcabcabd", b"a" * 9]
)
SEQUENCES = st.lists(
    st.lists(BLOCKS, max_size=12).map(b"".join), min_size=1, max_size=6
)


def collect_by_id(df):
    return {
        row[0]: (row[1], list(map(tuple, row.spans)), row.kept) for row in df.collect()
    }


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, st.integers(1, 3), st.integers(1, 5), st.integers(1, 12))
def test_prefix_free_parse_suffix_order_and_common_prefixes_match_brute_force(
    texts, trigger_length, phrase_length, prefix_length
):
    parse = PrefixFreeParse(Ragged.of(pa.array(texts)), trigger_length, phrase_length)
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    assert [suffixes[position] for position in parse.suffix_array()] == sorted(suffixes)

    starts = np.flatnonzero([len(suffix) >= prefix_length for suffix in suffixes])
    left = np.repeat(starts, len(starts))
    right = np.tile(starts, len(starts))
    expected = [
        suffixes[a][:prefix_length] == suffixes[b][:prefix_length]
        for a, b in zip(left, right)
    ]
    assert parse.agree(left, right, prefix_length).tolist() == expected


def test_prefix_free_parse_compresses_near_duplicates():
    text = samples.generate_text(1, 500)
    parse = PrefixFreeParse(
        Ragged.of(
            pa.array(
                [samples.replace_random_words(text, seed, 1) for seed in range(50)]
            )
        )
    )
    assert len(parse.dictionary.values) + len(parse.parse.values) < 0.1 * len(
        parse.text.values
    )


def test_shard_indexes_shared_passage_once_without_surrounding_text(monkeypatch):
    passage = samples.generate_text(0, 60).encode()
    indexed_texts = []

    def spy_parse(texts):
        indexed_texts.extend(texts.to_binary().to_pylist())
        return PrefixFreeParse(texts)

    monkeypatch.setattr(suffix_dedup, "PrefixFreeParse", spy_parse)
    texts = [
        bytes([byte]) * 50 + passage + bytes([byte]) * 50 for byte in range(200, 250)
    ]
    result = suffix_dedup._ByteSymbols(Ragged.of(pa.array(texts))).look_up(101)
    assert indexed_texts == [passage]
    assert result.removed.sum() == len(texts) * (len(passage) - 100)


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, st.integers(2, 12))
def test_shard_removes_repeats_and_picks_one_representative_per_distinct_window(
    texts, width
):
    result = suffix_dedup._ByteSymbols(Ragged.of(pa.array(texts))).look_up(width)
    windows = [
        text[start : start + width] for text in texts for start in range(len(text))
    ]
    assert result.removed.tolist() == [
        len(window) == width and windows.count(window) > 1 for window in windows
    ]
    representatives = [
        window
        for window, is_representative in zip(windows, result.leading)
        if is_representative
    ]
    assert sorted(representatives) == sorted(
        {window for window in windows if len(window) == width}
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=100))
def test_wavelet_tree_ranks_match_prefix_counts(values):
    tree = WaveletTree(np.array(values))
    positions = np.arange(len(values) + 1)
    for symbol in range(max(values) + 1):
        leaf_positions = tree.descend(np.full(len(positions), symbol), positions)
        assert (leaf_positions - leaf_positions[0]).tolist() == [
            values[:position].count(symbol) for position in positions
        ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 5000), min_size=1, max_size=60))
def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy(counts):
    size = sum(counts)
    entropy = sum(count * np.log2(size / count) for count in counts)
    assert WaveletTree(np.repeat(np.arange(len(counts)), counts)).bits < entropy + size


@settings(deadline=None, max_examples=150)
@given(SEQUENCES, st.integers(1, 12))
def test_matching_statistics_return_longest_previous_match_lengths(texts, depth):
    windows = [
        text[start : start + depth] for text in texts for start in range(len(text))
    ]
    expected, seen = [], {b""}
    for window in windows:
        expected.append(
            max(length for length in range(len(window) + 1) if window[:length] in seen)
        )
        seen.update(window[:length] for length in range(len(window) + 1))
    sequences = Ragged.of(pa.array(texts))
    assert FMIndex(sequences, depth).matching_statistics(sequences).tolist() == expected


@pytest.mark.parametrize(("width", "copies"), [(400, 256), (23, 8)])
def test_repeated_bytes_match_brute_force_regardless_of_sharding(spark, width, copies):
    texts = samples.repetitive_texts()
    assert collect_by_id(
        repeated_bytes(samples.create_documents_df(spark, texts), width, copies)
    ) == brute_force.repeated_bytes(texts, width)


@pytest.mark.parametrize(("width", "copies"), [(20, 8), (3, 512)])
def test_repeated_words_match_brute_force_regardless_of_sharding(
    spark, as_if_huge, width, copies
):
    texts = samples.repetitive_texts()
    assert collect_by_id(
        repeated_words(samples.create_documents_df(spark, texts), width, copies)
    ) == brute_force.repeated_words(texts, width)


def test_repeat_requires_full_window_within_one_document(spark):
    texts = {
        1: "xabcdy",
        2: "zabcdw",
        3: "efg.",
        4: "efg!",
        5: "ab",
        6: "cd",
        7: "qqqqq",
        8: "rrrr",
    }
    actual = collect_sorted_rows(
        repeated_bytes(samples.create_documents_df(spark, texts), 4), "doc_id", "kept"
    )
    assert dict(actual) == {
        doc_id: text.encode()
        for doc_id, text in (texts | {1: "xy", 2: "zw", 7: ""}).items()
    }


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "d e f g"),
        (-5, "d e f h"),
        (1, "i"),
        (None, None),
    ]
    docs_df = samples.create_documents_df(spark, rows)
    common_rows = [(None, ""), (1, "a b c"), (1, "a b c"), (1, "i")]
    assert_rows(
        repeated_words(docs_df, 3).select("doc_id", "kept"),
        [*common_rows, (None, "d e f g"), (-5, "h")],
    )
    assert_rows(
        repeated_bytes(docs_df, 5).selectExpr("doc_id", "string(kept)"),
        [*common_rows, (None, "g"), (-5, "h")],
    )


def test_remove_repeated_bytes_preserves_columns_and_utf8_boundaries(spark):
    # In UTF-8, é and © share their last byte, and ö and ü share their first.
    texts = {
        1: "xé12345öy",
        2: "z©12345üw",
        3: "a copy",
        4: "a copy",
        5: "",
        6: None,
        7: "cléan",
    }
    docs_df = samples.create_documents_df(spark, texts).withColumn(
        "n_chars", F.length("text")
    )
    cleaned_df = remove_repeated_bytes(docs_df, 5)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        (1, "xy", 2),
        (2, "zw", 2),
        (5, "", 0),
        (6, None, None),
        (7, "cléan", 5),
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars", "spans") == [
        (*row, "mine") for row in expected
    ]


@pytest.mark.parametrize("operator", [repeated_bytes, repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(samples.create_documents_df(spark, {})).isEmpty()


def test_reports_passage_over_50_words_even_if_under_400_bytes(spark, tmp_path):
    passage = samples.generate_text(7, 51)
    short_passage = samples.generate_text(8, 50)
    assert len(passage.encode()) < 400
    rows = [
        (1, f"!{passage}!"),
        (None, f"?{passage}?"),
        (3, f"!{short_passage}!"),
        (4, f"?{short_passage}?"),
        (5, None),
    ]
    samples.create_documents_df(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text in rows:
        original = (text or "").encode()
        cleaned = original.replace(passage.encode(), b"")
        passage_stats = (
            len(original) - len(cleaned),
            original.count(passage.encode()),
            sha256(cleaned).hexdigest(),
        )
        expected.append(
            (doc_id, len(original), 0, 0, sha256(original).hexdigest(), *passage_stats)
        )
    assert_rows(queries.repeated_byte_strings(spark, str(tmp_path)), expected)


def test_sample_corpus_digests_match_brute_force(spark, small_dir):
    def to_digest_rows(results):
        for doc_id, (size, spans, remaining) in results.items():
            digest = sha256(
                remaining if isinstance(remaining, bytes) else remaining.encode()
            ).hexdigest()
            yield doc_id, size, sum(end - start for start, end in spans), len(
                spans
            ), digest

    texts = samples.load_texts(small_dir)
    byte_results = brute_force.repeated_bytes(texts, 400)
    passage_results = brute_force.repeated_passages(texts, 51, 400)
    expected = [
        (*row, *passage_row[2:])
        for row, passage_row in zip(
            to_digest_rows(byte_results), to_digest_rows(passage_results)
        )
    ]
    assert_rows(queries.repeated_byte_strings(spark, small_dir), expected)
    expected = [
        (*row[:3], row[4])
        for row in to_digest_rows(brute_force.repeated_words(texts, 20))
    ]
    assert_rows(queries.repeated_word_windows(spark, small_dir), expected)
