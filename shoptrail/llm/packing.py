"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only those that exceed the capacity.

Pieces longer than a third of the capacity fit at most two per sequence, so they are paired first.
The remaining pieces are placed with best-fit decreasing.

Pieces of equal length are interchangeable, so the plan for the whole corpus is computed from a length
histogram of at most ``capacity`` rows. Each piece is then assigned by its rank among pieces of that length.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    col,
    concat,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from shoptrail.llm.corpus import materialize
from shoptrail.llm.tokenizing import ID_TYPE, token_count
from shoptrail.plans.sequences import Sequences, collect_in_order


class Placement(NamedTuple):
    """Assignment of equal-length pieces with ranks in ``[first_rank, end_rank)`` to consecutive sequences.

    Every sequence receives ``each`` pieces, starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split documents longer than ``capacity``, returning ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``."""
    piece_indices = sequence(
        lit(0), greatest(ceil(token_count() / capacity) - 1, lit(0)).cast("int")
    )
    pieces = tokenized.select(
        "doc_id", "ids", explode_outer(piece_indices).alias("piece")
    )
    piece_bytes = capacity * ID_TYPE.itemsize
    start = col("piece").cast("long") * capacity
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        least(token_count() - start, lit(capacity)).alias("length"),
        substring("ids", col("piece") * piece_bytes + 1, piece_bytes).alias("ids"),
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, replacing any existing columns with those names.

    Only ``doc_id``, ``piece`` and ``length`` are required, so other columns can be dropped first. Every row is
    placed, including duplicates and rows with a null id. Pieces of equal length are ordered by id. Sequences
    are numbered consecutively from 0 and filled contiguously from offset 0.
    """
    pieces = materialize(
        pieces.select("doc_id", "piece", "length", struct("*").alias("row"))
    )
    length_counts = pieces.groupBy(
        when(col("length").between(1, capacity), col("length"))
    ).count()
    histogram = dict(length_counts.collect())
    if None in histogram:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_packing(histogram, capacity)], schema
    )

    ranked = (
        Sequences.of(pieces, ["length"], ["doc_id", "piece"])
        .with_position("position")
        .rows
    )
    rank = col("position") - 1
    assigned = ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(plan)), "length"
    )
    assigned = assigned.filter((col("first_rank") <= rank) & (rank < col("end_rank")))
    relative_rank = rank - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("each")
    )
    offset = col("offset") + relative_rank % col("each") * col("length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and list its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = collect_in_order(struct("doc_id", "offset", "ids"), col("offset"))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths. The plan size is bounded by a function of the capacity alone."""
    plan = _PackingPlan(histogram, capacity)
    plan.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.fit_small(length)
    return plan.placements


class _PackingPlan:
    """Builds placements, tracking sequences with the same layout as a single range of sequence ids."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = Counter(histogram)
        self._opened = 0
        self._gaps: list[int] = []
        self._with_gap: dict[int, list[range]] = defaultdict(list)

    def match_large(self, lengths: list[int]) -> None:
        """Greedily pair the longest piece with the longest one that still fits, which maximizes the number of pairs."""
        while lengths:
            longest = lengths[-1]
            num_fitting = bisect_right(lengths, self._capacity - longest)
            if num_fitting == len(lengths) and self._left[longest] == 1:
                num_fitting -= 1
            pair = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            sequences = self._open(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            gap = self._capacity
            for length in pair:
                gap = self._put(length, 1, sequences, gap)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            self._offer(sequences, gap)

    def fit_small(self, length: int) -> None:
        """Place pieces using best fit. The chosen sequence remains the best fit, so it receives as many as it can hold."""
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._gaps, length)
            gap = (
                self._gaps[best_fit_index]
                if best_fit_index < len(self._gaps)
                else self._capacity
            )
            per_seq = min(gap // length, remaining)
            sequences = (
                self._open(remaining // per_seq)
                if gap == self._capacity
                else self._take(gap, remaining // per_seq)
            )
            self._offer(sequences, self._put(length, per_seq, sequences, gap))

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _take(self, gap: int, max_count: int) -> range:
        sequences = self._with_gap[gap].pop()
        if not self._with_gap[gap]:
            del self._gaps[bisect_left(self._gaps, gap)]
        self._offer(sequences[max_count:], gap)
        return sequences[:max_count]

    def _offer(self, sequences: range, gap: int) -> None:
        if sequences and gap:
            if not self._with_gap[gap]:
                insort(self._gaps, gap)
            self._with_gap[gap].append(sequences)

    def _put(self, length: int, per_seq: int, sequences: range, gap: int) -> int:
        rank = self._histogram[length] - self._left[length]
        count = per_seq * len(sequences)
        self.placements.append(
            Placement(
                length,
                rank,
                rank + count,
                sequences.start,
                per_seq,
                self._capacity - gap,
            )
        )
        self._left[length] -= count
        return gap - per_seq * length
