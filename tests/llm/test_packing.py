"""Tests for histogram-based sequence packing against a reference that packs one piece at a time."""

import math
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from shoptrail.llm import queries
from shoptrail.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    plan_packing,
)
from shoptrail.llm.tokenizing import tokenize, vocabulary_path
from tests.brute_force import group_by
from tests.compare import collect_sorted_rows
from tests.llm import brute_force, samples
from tests.llm.test_tokens import WORDS, reference_token_ids, packed


def get_validated_loads(packed_df, capacity):
    """Return the sorted sequence loads, asserting that each sequence is contiguous from 0 and within capacity."""
    loads = []
    for pieces in group_by(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda piece: piece[0],
    ).values():
        *offsets, load = accumulate((length for *_, length in pieces), initial=0)
        assert [offset for _, offset, _ in pieces] == offsets and load <= capacity
        loads.append(load)
    return sorted(loads)


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_packing_plan_matches_brute_force(case):
    capacity, lengths = case
    loads, placed_counts = Counter(), Counter()
    for placement in plan_packing(Counter(lengths), capacity):
        assert placement.first_rank == placed_counts[placement.length]
        for index in range(placement.end_rank - placement.first_rank):
            sequence_id = placement.first_sequence + index // placement.each
            assert (
                loads[sequence_id]
                == placement.offset + index % placement.each * placement.length
            )
            loads[sequence_id] += placement.length
            placed_counts[placement.length] += 1
    assert placed_counts == Counter(lengths)
    assert sorted(loads.values()) == brute_force.packed_loads(lengths, capacity)


def test_pack_handles_skewed_lengths_and_rejects_oversized_pieces(spark, as_if_huge):
    length = when(col("id") % 3 == 0, 7).otherwise(pmod(F.hash("id"), lit(50)) + 1)
    pieces_df = (
        spark.range(1500)
        .select("id", lit(0), length, lit("old"))
        .toDF("doc_id", "piece", "length", "offset")
    )
    expected = brute_force.packed_loads(
        [length for (length,) in collect_sorted_rows(pieces_df, "length")], 50
    )
    assert get_validated_loads(pack(pieces_df, 50), 50) == expected
    with pytest.raises(ValueError, match="1 to 49"):
        pack(pieces_df, 49)


def test_sequences_contain_every_edge_case_piece_at_its_offset(spark):
    rows = [
        *enumerate(samples.EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    rows += [(51, "a " * 15), (52, "a " * 16)]
    packed_df = pack(
        split_into_pieces(
            tokenize(
                samples.create_documents_df(spark, rows), vocabulary_path(WORDS), 1
            ),
            16,
        ),
        16,
    )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(WORDS, text), 1]) for doc_id, text in rows
    ]
    expected_pieces = [
        (doc_id, start // 16, start, packed(ids[start : start + 16]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 16)
    ]
    assert Counter(
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "ids")
    ) == Counter(expected_pieces)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == get_validated_loads(
        packed_df, 16
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(samples.create_documents_df(spark, {})).isEmpty()


def test_sample_corpus_packing_is_near_optimal(spark, medium_dir):
    packed_df = queries.packed_pieces(spark, medium_dir)
    expected = [
        (doc_id, start, zlib.crc32(packed(ids[start : start + 4096])))
        for doc_id, text in sorted(samples.load_texts(medium_dir).items())
        for ids in [[*reference_token_ids(WORDS, text), 1]]
        for start in range(0, len(ids), 4096)
    ]
    assert collect_sorted_rows(packed_df, "doc_id", "start", "ids_crc32") == expected
    loads = get_validated_loads(packed_df, 4096)
    assert len(loads) <= math.ceil(sum(loads) / 4096) + 1
