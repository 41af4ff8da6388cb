"""Remove all occurrences of long duplicate byte strings from a corpus using suffix arrays.

Copies of a passage are grouped into shards (:mod:`shoptrail.llm.repeats`), so shards are highly
repetitive, and prefix-free parsing sorts their suffixes at little more than the cost of one copy.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    regexp_count,
    substring,
    when,
    zip_with,
)

from shoptrail.llm.arrays import Ragged, gather, ranges, rolling_hashes, find_true_runs
from shoptrail.llm.corpus import select_texts, text_or_empty
from shoptrail.llm.prefix_free import PrefixFreeParse
from shoptrail.llm.repeats import Findings, RepeatSearch, with_removed_spans
from shoptrail.llm.words import WORD_PATTERN

MIN_BYTES = 400
MIN_WORDS = 51
SHARD_COPIES = 256


def repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_copies: int = SHARD_COPIES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes for every row.

    A byte is removed if it is in a window of ``min_bytes`` UTF-8 bytes that also occurs elsewhere, including
    overlapping matches in the same document. All occurrences are removed, and matches never span documents.
    Rows with the same ID and text count as one document; all other rows are distinct, with or without IDs.
    """
    spans_df = _with_spans(select_texts(docs), min_bytes, shard_copies)
    return _with_remaining_bytes(spans_df, spans="kept")


def repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_bytes: int = MIN_BYTES,
    shard_copies: int = SHARD_COPIES,
) -> DataFrame:
    """Return the :func:`repeated_bytes` columns plus ``passages`` byte spans and the remaining ``trimmed`` bytes.

    Passages are defined as in :func:`remove_repeated_passages`. They cover all ``spans``, plus duplicates
    of ``min_words`` words that fall below the byte threshold. Finding them requires a second search.
    """
    passage_search = _build_repeat_search(
        _passage_width(min_words, min_bytes), shard_copies
    )
    spans_df = _with_spans(
        select_texts(docs), min_bytes, shard_copies, passages=passage_search
    )
    spans_df = spans_df.withColumn(
        "passages", _filter_long_spans("passages", min_words, min_bytes)
    )
    return _with_remaining_bytes(spans_df, spans="kept", passages="trimmed")


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_copies: int = SHARD_COPIES
) -> DataFrame:
    """Remove the spans found by :func:`repeated_bytes` from each document's text, preserving all columns.

    Partially covered characters are removed entirely, and documents that lose all their text are dropped.
    Unaffected rows pass through, including null and empty texts. ``n_chars`` is updated if present.
    """
    return _remove_spans(docs, _with_spans(docs, min_bytes, shard_copies))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_bytes: int = MIN_BYTES,
    shard_copies: int = SHARD_COPIES,
) -> DataFrame:
    """Like :func:`remove_repeated_bytes`, but also remove passages of ``min_words`` words regardless of byte length.

    The search uses the minimum byte length of that many words: one byte each, separated by whitespace.
    Matched spans below both the word and byte thresholds stay in the text. Adjacent or overlapping
    duplicates merge into one span, even if their other occurrences are in different locations.
    """
    spans_df = _with_spans(docs, _passage_width(min_words, min_bytes), shard_copies)
    return _remove_spans(
        docs,
        spans_df.withColumn("spans", _filter_long_spans("spans", min_words, min_bytes)),
    )


def _passage_width(min_words: int, min_bytes: int) -> int:
    return min(2 * min_words - 1, min_bytes)


def _filter_long_spans(spans: str, min_words: int, min_bytes: int) -> Column:
    def is_long(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return (end - start >= min_bytes) | (
            _count_words_between(start, end) >= min_words
        )

    return F.filter(spans, is_long)


def _with_remaining_bytes(spans_df: DataFrame, **output_names: str) -> DataFrame:
    """Select ``doc_id``, ``n_bytes`` and each span column, followed by its remaining bytes under the given name."""
    size, columns = octet_length("text"), []
    for spans, name in output_names.items():
        columns += [
            spans,
            _concat_bytes(_map_span_gaps(size, _slice_bytes, spans))
            .cast("binary")
            .alias(name),
        ]
    return spans_df.select("row.doc_id", size.cast("long").alias("n_bytes"), *columns)


def _remove_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    segments = _map_span_gaps(
        octet_length("text"),
        lambda start, end: _slice_bytes(
            _align_to_char_boundary(start, 1), _align_to_char_boundary(end, -1)
        ),
    )
    cleaned_df = spans_df.select(
        "row", when(F.size("spans") > 0, _concat_bytes(segments)).alias("kept")
    )
    updated_row = col("row").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("kept").isNull(), col("row")).when(col("kept") != "", updated_row)
    return cleaned_df.select(inline(array_compact(array(row))))


class _ByteSymbols:
    def __init__(self, texts: Ragged) -> None:
        self._texts, self.bounds = texts, texts.bounds

    def codes(self) -> np.ndarray:
        return self._texts.values

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        return gather(self._texts.values, starts, ends - starts)

    def look_up(self, width: int) -> Findings:
        """Find duplicate windows, indexing only the first occurrence of each distinct run of candidates."""
        is_leader = self._texts.remaining() >= width
        is_duplicate = np.zeros_like(is_leader)
        starts, ends = find_true_runs(
            _duplicate_candidate_mask(
                self._texts.values, np.flatnonzero(is_leader), width
            )
        )
        if len(starts):
            encoded = self.cut(starts, ends + width - 1).to_binary().dictionary_encode()
            distinct_runs = Ragged.of(encoded.dictionary)
            run_ids = encoded.indices.to_numpy()
            lengths = ends - starts
            _, first_indices, counts = np.unique(
                run_ids, return_index=True, return_counts=True
            )
            matches = _find_duplicate_windows(distinct_runs, width)
            window_starts = ranges(starts, lengths)
            index_positions = ranges(distinct_runs.bounds[run_ids], lengths)
            is_duplicate[window_starts] = matches.removed[index_positions] | np.repeat(
                counts[run_ids] > 1, lengths
            )
            is_leader[window_starts] = matches.leading[index_positions] & np.repeat(
                first_indices[run_ids] == np.arange(len(starts)), lengths
            )
        return Findings(is_duplicate, is_leader)


def _duplicate_candidate_mask(
    values: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Flag the start of each window that shares its hash with another. All other windows are unique."""
    offset_bits = len(values).bit_length()
    keys = np.sort(
        rolling_hashes(values, width)[window_starts] >> offset_bits << offset_bits
        | window_starts.view(np.uint64)
    )
    hashes = keys >> offset_bits
    offsets = (keys & np.uint64(2**offset_bits - 1)).view(np.int64)
    same_hash = hashes[1:] == hashes[:-1]
    is_candidate = np.zeros(len(values), bool)
    is_candidate[offsets[1:][same_hash]] = is_candidate[offsets[:-1][same_hash]] = True
    return is_candidate


def _find_duplicate_windows(texts: Ragged, width: int) -> Findings:
    """Compare each window with its predecessor in the suffix array, where equal windows are adjacent."""
    parse = PrefixFreeParse(texts)
    is_window = parse.text.remaining() > width
    suffix_array = parse.suffix_array()
    suffix_array = suffix_array[is_window[suffix_array]]
    predecessors = np.full(len(is_window), -1)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    window_starts = np.flatnonzero(predecessors >= 0)
    match_starts = window_starts[
        parse.agree(window_starts, predecessors[window_starts], width)
    ]

    is_duplicate = np.zeros_like(is_window)
    is_leader = is_window
    is_duplicate[match_starts] = is_duplicate[predecessors[match_starts]] = True
    is_leader[match_starts] = False
    terminators = parse.text.bounds[1:] - 1
    return Findings(
        np.delete(is_duplicate, terminators), np.delete(is_leader, terminators)
    )


def _build_repeat_search(width: int, copies: int) -> RepeatSearch:
    return RepeatSearch(
        _ByteSymbols,
        width,
        anchor=-(-width // 3),
        block=2048,
        copies=copies,
        index_bytes=256 * 1024,
    )


def _with_spans(
    docs: DataFrame, width: int, copies: int, **extra_searches: RepeatSearch
) -> DataFrame:
    return with_removed_spans(
        docs, _build_repeat_search(width, copies), **extra_searches
    ).withColumn("text", text_or_empty("row.text"))


def _map_span_gaps(
    length: Column, func: Callable[[Column, Column], Column], spans: str = "spans"
) -> Column:
    """Map ``func(start, end)`` over the ranges outside ``spans`` in ``length`` bytes of text. Ranges may be empty."""
    starts = array_prepend(col(f"{spans}.end").cast("array<int>"), 0)
    return zip_with(
        starts, array_append(col(f"{spans}.start").cast("array<int>"), length), func
    )


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring(col("text").cast("binary"), start + 1, end - start)


def _count_words_between(start: Column, end: Column) -> Column:
    """Count the words in a byte range, excluding any that continue past either end with an ASCII letter or digit."""

    def count_matches(range_start: Column, range_end: Column, pattern: str) -> Column:
        return regexp_count(
            _slice_bytes(range_start, range_end).cast("string"), lit(pattern)
        )

    partial_first = when(
        start > 0, count_matches(start - 1, start + 1, f"[0-9A-Za-z]{WORD_PATTERN}")
    ).otherwise(0)
    partial_last = count_matches(end - 1, end + 1, f"{WORD_PATTERN}[0-9A-Za-z]")
    return count_matches(start, end, WORD_PATTERN) - partial_first - partial_last


def _concat_bytes(segments: Column) -> Column:
    """Concatenate byte segments. Spark does not validate binary-to-string casts, so partial characters are kept."""
    return array_join(segments.cast("array<string>"), "")


def _align_to_char_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    offsets = [position + direction * step for step in range(4)]
    is_boundary = [
        ~_slice_bytes(offset, offset + 1).between(b"\x80", b"\xbf")
        for offset in offsets
    ]
    return coalesce(*map(when, is_boundary, offsets), position)
