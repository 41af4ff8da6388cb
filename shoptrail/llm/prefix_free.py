"""Suffix array construction for repetitive text using prefix-free parsing (Boucher et al., 2019).

The text is split into phrases wherever the rolling hash of a short window hits a trigger value, and adjacent
phrases overlap on that window. Repeated text yields repeated phrases, so the *dictionary* of distinct phrases
and the *parse* (the text as phrase ids) are both small, and only their suffixes need sorting.

No phrase suffix longer than a trigger is a prefix of another. Two suffixes of the text can therefore
be ordered by their phrase suffixes, with ties broken by the remainder of the parse.
"""

import numpy as np

from shoptrail.llm.arrays import Ragged, changes, gather, ranges, rolling_hashes
from shoptrail.llm.suffix_arrays import common_prefix_lengths, rank_suffixes


class PrefixFreeParse:
    """Prefix-free parse of a batch of texts. Positions index :attr:`text`, where each sequence ends with a terminator."""

    def __init__(
        self, texts: Ragged, trigger_bytes: int = 6, phrase_bytes: int = 32
    ) -> None:
        self.text = Ragged(texts.values.astype(np.uint16) + 1, texts.bounds).appended(0)
        hashes = rolling_hashes(self.text.values, trigger_bytes)
        triggers = np.flatnonzero(hashes <= np.uint64((2**64 - 1) // phrase_bytes))
        text_ends = self.text.bounds[
            np.searchsorted(self.text.bounds, triggers, "right")
        ]
        self._starts = np.union1d(
            triggers[triggers + trigger_bytes < text_ends], self.text.bounds
        )

        strides = np.diff(self._starts)
        self._is_last = np.isin(self._starts[1:], self.text.bounds)
        phrases = gather(
            self.text.values,
            self._starts[:-1],
            strides + trigger_bytes * ~self._is_last,
        )
        encoded = phrases.to_binary().dictionary_encode()
        self.dictionary = Ragged.of(encoded.dictionary, np.uint16)
        self._dictionary_left = self.dictionary.remaining()
        dictionary_ranks = rank_suffixes(self.dictionary)

        dictionary_offsets = self.dictionary.bounds[encoded.indices.to_numpy()]
        self.parse = Ragged(
            dictionary_ranks[dictionary_offsets],
            np.searchsorted(self._starts, self.text.bounds),
        )
        # Map each text position to its phrase, and to the dictionary offset and rank of its phrase suffix.
        self._phrase = np.repeat(np.arange(len(strides)), strides)
        self._rest = ranges(dictionary_offsets, strides)
        self._rest_rank = dictionary_ranks[self._rest]

    def suffix_array(self) -> np.ndarray:
        """Return all text positions, sorted by the suffix starting at each."""
        next_ranks = np.roll(rank_suffixes(self.parse), -1) * ~self._is_last
        return np.argsort(self._rest_rank * len(next_ranks) + next_ranks[self._phrase])

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether ``length`` bytes match at each pair of positions. All must have that many bytes remaining."""
        lcp = np.zeros(len(left), np.int64)
        same_suffix = self._rest_rank[left] == self._rest_rank[right]
        in_long_phrase = ~same_suffix & (
            self._dictionary_left[self._rest[left]] >= length
        )
        lcp[in_long_phrase] = self._shared_in_phrases(
            left[in_long_phrase], right[in_long_phrase], length
        )

        left = left[same_suffix]
        right = right[same_suffix]
        left_phrases = self._phrase[left]
        right_phrases = self._phrase[right]
        is_new_pair = changes(left_phrases, right_phrases)
        lcp_after = self._shared_after(
            left_phrases[is_new_pair], right_phrases[is_new_pair], length
        )
        lcp[same_suffix] = (
            self._starts[left_phrases + 1]
            - left
            + lcp_after[np.cumsum(is_new_pair) - 1]
        )
        return lcp >= length

    def _shared_after(
        self, left: np.ndarray, right: np.ndarray, target_length: int
    ) -> np.ndarray:
        """Count matching bytes after each phrase pair: whole phrases, then the common prefix of the first mismatch."""
        remaining_phrases = self.parse.remaining() - 1
        num_available = np.minimum(remaining_phrases[left], remaining_phrases[right])
        left, right = left + 1, right + 1
        num_required = (
            np.searchsorted(self._starts, self._starts[left] + target_length) - left
        )
        limits = np.minimum(num_available, num_required)
        parse_lcp = common_prefix_lengths(self.parse.values, left, right, limits)
        left_pos = self._starts[left + parse_lcp]
        right_pos = self._starts[right + parse_lcp]
        has_mismatch = parse_lcp < limits
        lcp = left_pos - self._starts[left]
        lcp[has_mismatch] += self._shared_in_phrases(
            left_pos[has_mismatch], right_pos[has_mismatch], target_length
        )
        return lcp

    def _shared_in_phrases(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        left, right = self._rest[left], self._rest[right]
        limits = np.minimum(
            self._dictionary_left[left], self._dictionary_left[right]
        ).clip(max=max_length)
        return common_prefix_lengths(self.dictionary.values, left, right, limits)
