"""A compressed FM-index over a shard, with matching statistics computed by backward search.

Instead of the text, the index stores its Burrows-Wheeler transform in an entropy-shaped wavelet tree. When a
match cannot be extended to the left, it is truncated on the right to the next branching point, found from the
longest common prefix (LCP) array (Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np

from shoptrail.llm.arrays import Ragged, lengths_to_bounds
from shoptrail.llm.suffix_arrays import common_prefix_lengths, rank_suffixes


class WaveletTree:
    """An integer sequence stored as one bit vector per level, in the pointer-free wavelet matrix layout.

    The tree is shaped by a Shannon code, so it uses less than one bit per symbol above the entropy,
    and rank queries on frequent symbols take few steps (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, values: np.ndarray) -> None:
        counts = np.bincount(values, minlength=1)
        self._codes, self._depths = _shannon_codes(counts.clip(min=1))
        self._levels, codes = [], self._codes[values]
        for level in range(self._depths.max()):
            size = counts[self._depths > level].sum()
            is_one = codes[:size] & 1 << level > 0
            self._levels.append(_BitVector(is_one))
            codes = _partition_by_bit(codes[:size], is_one)

    @property
    def bits(self) -> int:
        """The total length of all bit vectors."""
        return sum(level.size for level in self._levels)

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its symbol's leaf: the leaf offset plus the symbol's count before that position."""
        depths = self._depths[symbols]
        depth_order = np.argsort(~depths, kind="stable")
        codes = self._codes[symbols[depth_order]]
        current_positions = positions.take(depth_order, axis=-1)
        for level, (bit_vector, size) in enumerate(
            zip(self._levels, _active_counts_per_level(depths))
        ):
            active = current_positions[..., :size]
            rank1 = bit_vector.ones_before(active)
            active[...] = np.where(
                codes[:size] & 1 << level, bit_vector.zeros + rank1, active - rank1
            )
        inverse_order = np.empty_like(depth_order)
        inverse_order[depth_order] = np.arange(len(inverse_order))
        return current_positions.take(inverse_order, axis=-1)


class OrderedWaveletTree:
    """A balanced wavelet tree that splits on the most significant bit first to support range comparisons."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            is_one = values & 1 << bit > 0
            self._levels.append((1 << bit, _BitVector(is_one)))
            values = _partition_by_bit(values, is_one)

    def any_below(self, intervals: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Check whether each interval contains a value below its limit. The limit must occur in the interval."""
        has_smaller = np.zeros(len(limits), bool)
        pending = np.arange(len(limits))
        for bit_mask, bit_vector in self._levels:
            rank1 = bit_vector.ones_before(intervals)
            goes_right = limits[pending] & bit_mask > 0
            left_intervals = intervals - rank1
            has_smaller[pending] = found = goes_right & (
                left_intervals[1] > left_intervals[0]
            )
            intervals = np.where(goes_right, bit_vector.zeros + rank1, left_intervals)
            # An interval narrowed to a single value contains only the limit itself.
            is_pending = ~found & (intervals[1] - intervals[0] > 1)
            intervals = intervals.compress(is_pending, axis=1)
            pending = pending[is_pending]
            if not len(pending):
                break
        return has_smaller


class FMIndex:
    """An FM-index over sequences of small integers, with match lengths capped at ``max_depth`` symbols.

    A pattern's occurrences form a suffix array interval. Intervals are passed as two-row arrays
    of starts and ends.
    """

    def __init__(self, sequences: Ragged, max_depth: int) -> None:
        text = _append_terminators(sequences)
        suffix_array = np.argsort(
            rank_suffixes(text) * len(text.values) + np.arange(len(text.values))
        )
        self._transform = WaveletTree(text.values[suffix_array - 1])
        self._positions = OrderedWaveletTree(suffix_array.astype(np.int32))
        first_rows = lengths_to_bounds(np.bincount(text.values))[:-1]
        self._row_offsets = first_rows - self._transform.descend(
            np.arange(len(first_rows)), 0 * first_rows
        )

        lcp = np.append(_build_lcp_array(text, suffix_array, max_depth), 0)
        self._depth = max_depth
        self._shared = lcp.astype(np.min_scalar_type(max_depth))
        self._enclosing = np.stack(
            [
                _previous_smaller_indices(lcp),
                len(suffix_array) - _previous_smaller_indices(lcp[::-1])[::-1],
            ]
        )

    def extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning each pattern's interval after prepending its symbol."""
        return self._row_offsets[symbols] + self._transform.descend(symbols, intervals)

    def shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each pattern's longest prefix that occurs more often than the pattern."""
        boundaries = np.where(
            self._shared[intervals[0]] >= self._shared[intervals[1]], *intervals
        )
        return self._enclosing[:, boundaries], self._shared[boundaries]

    def matching_statistics(self, sequences: Ragged) -> np.ndarray:
        """Return, for each position in the indexed sequences, the length of the longest match with an earlier start.

        Lengths are capped at ``max_depth``. All sequences are scanned in lockstep from right to left,
        in at most two steps per symbol, amortized.
        """
        text = _append_terminators(sequences)
        statistics = np.zeros(len(text.values), np.int64)
        starts = text.bounds[:-1]
        positions = text.bounds[1:] - 2
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.stack([lengths, lengths + len(text.values)])
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            lengths = lengths[active]
            intervals = intervals[:, active]
            extended = self.extend(
                np.ascontiguousarray(intervals), text.values[positions]
            )
            occurrences = extended[1] - extended[0]
            found = occurrences > 1
            # If the interval did not shrink, it still contains the earlier occurrence and needs no check.
            if (recheck := found & (occurrences < intervals[1] - intervals[0])).any():
                found[recheck] = self._positions.any_below(
                    extended.compress(recheck, axis=1), positions[recheck]
                )
            intervals = np.where(found, extended, intervals)
            lengths = lengths + found
            retry = ~found & (lengths > 0)
            intervals[:, retry], lengths[retry] = self.shorten(intervals[:, retry])
            statistics[positions] = lengths
            positions = positions - ~retry
        return np.delete(statistics, text.bounds[1:] - 1).clip(max=self._depth)


class _BitVector:
    """A bit vector that packs each 32-bit word with the count of preceding ones, so a rank query is one lookup."""

    def __init__(self, bits: np.ndarray) -> None:
        words = np.packbits(
            np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little"
        ).view("<u4")
        word_ranks = lengths_to_bounds(np.bitwise_count(words))
        self._words = word_ranks[:-1] << 32 | words
        self.size = len(bits)
        self.zeros = len(bits) - word_ranks[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word = self._words.take(positions >> 5)
        return (word >> 32) + np.bitwise_count(word & ((1 << (positions & 31)) - 1))


def _shannon_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's Shannon code, least significant bit first, and its length.

    Codes that end at a level are assigned its last nodes, so the next level can simply be truncated.
    """
    lengths = np.frexp((counts.sum() - 1) // counts)[1].astype(np.uint8)
    codes = np.zeros(len(counts), np.uint32)
    nodes = np.zeros(1, np.uint32)
    for level, num_leaves in enumerate(np.bincount(lengths)):
        internal_nodes, codes[lengths == level] = np.split(
            nodes, [len(nodes) - num_leaves]
        )
        internal_nodes = internal_nodes[: len(counts)]
        nodes = np.concatenate([internal_nodes, internal_nodes | 1 << level])
    return codes, lengths


def _active_counts_per_level(depths: np.ndarray) -> np.ndarray:
    """Count, for each level, the symbols whose leaf is at a deeper level."""
    return len(depths) - np.cumsum(np.bincount(depths))[:-1]


def _partition_by_bit(values: np.ndarray, is_one: np.ndarray) -> np.ndarray:
    return np.concatenate([values.compress(~is_one), values.compress(is_one)])


def _append_terminators(sequences: Ragged) -> Ragged:
    return Ragged(sequences.values.astype(np.int32) + 1, sequences.bounds).appended(0)


def _build_lcp_array(
    text: Ragged, suffix_array: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_depth``.

    Within a repeat, both suffixes advance together and the LCP drops by one per step, so only the end is compared.
    """
    previous = np.empty_like(suffix_array)
    remaining = text.remaining() - 1
    previous[suffix_array] = np.roll(suffix_array, 1)
    in_repeat = (
        (np.roll(previous, -1) == previous + 1)
        & (text.values[previous] == text.values)
        & (remaining > 0)
    )
    ends = np.flatnonzero(~in_repeat)
    lengths = common_prefix_lengths(
        text.values, ends, previous[ends], remaining[ends].clip(max=max_depth)
    )
    match_ends = np.repeat(ends + lengths, np.diff(ends, prepend=-1))
    return (match_ends[suffix_array] - suffix_array).clip(max=max_depth)


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find each previous smaller value's index by pointer jumping (0 for zeros). ``values[0]`` must be zero."""
    pointers = (np.arange(len(values), dtype=np.int32) - 1) * (values > 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[pointers[pending]] >= values[pending]]):
        pointers[pending] = pointers[pointers[pending]]
    return pointers
