"""Suffix ranking and longest common prefix (LCP) lengths for a shard's sequences."""

import numpy as np

from shoptrail.llm.arrays import Ragged, changes


def rank_suffixes(sequences: Ragged) -> np.ndarray:
    """Return the rank of the suffix at each position: the number of suffixes that sort before it.

    Suffixes stop at sequence boundaries, and equal suffixes share a rank. Uses prefix doubling, with
    each pass sorting only the suffixes that are still tied.
    """
    size = len(sequences.values)
    suffix_lengths = sequences.remaining()
    symbols = sequences.values.astype(np.int64) + 1
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = min(63 // symbol_bits, 8)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | np.roll(symbols, -offset) * (
            suffix_lengths > offset
        )

    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied, is_new_key, positions = (
            tied[order],
            changes(keys[order]),
            np.arange(len(tied)),
        )
        old_ranks = ranks[tied]
        group_starts = np.maximum.accumulate(positions * changes(old_ranks))
        ranks[tied] = (
            old_ranks + np.maximum.accumulate(positions * is_new_key) - group_starts
        )
        is_unique = is_new_key & np.append(is_new_key[1:], True)
        tied = tied[~is_unique & (suffix_lengths[tied] >= prefix_length)]
        next_ranks = (ranks.take(tied + prefix_length, mode="clip") + 1) * (
            suffix_lengths[tied] > prefix_length
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        prefix_length = 2 * prefix_length
    return ranks


def common_prefix_lengths(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, capped at that pair's limit."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(limits > 0)
    offset = 0
    while len(active_pairs):
        active_pairs = active_pairs[
            values[left[active_pairs] + offset] == values[right[active_pairs] + offset]
        ]
        offset += 1
        lengths[active_pairs] = offset
        active_pairs = active_pairs[limits[active_pairs] > offset]
    return lengths
