"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share at least one.

Sets are grouped into size bands, within which a Jaccard threshold bounds their Hamming distance.
Each band hash-partitions the element domain into *parts* of three *cells*. Every pair of cells in a part
yields a signature: the hash of the set's elements in those cells. One differing element is enough to
invalidate a part's first or second signature, but it takes two to invalidate all three.

A band has about twice as many parts as the pigeonhole principle requires, so each set needs only some of
its signatures. They are selected in a global order, rarest first, until the allowed differences cannot
invalidate them all. Empty and boilerplate signatures come last because they would match unrelated sets.
A few extra signatures are added so that similar sets share several, which helps filter out false positives.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shoptrail.llm.arrays import Ragged, lengths_to_bounds, gather, mix64, ranges

SLOT_BITS = 22
RAREST, COMMONEST = 0, 15

_CELLS = 3
_BAND_UPPER_BOUNDS = 32 << np.arange(32)


class _Parts(NamedTuple):
    """Signatures by part. A set has one *entry* per band in which it can match, and each entry has several parts."""

    sets: np.ndarray
    distances: np.ndarray
    counts: np.ndarray
    signatures: np.ndarray
    is_empty: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``. Sets are given as distinct 64-bit hashes."""

    percent: int

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100:
            raise ValueError(
                f"the similarity must be 1 to 100 percent, not {self.percent}"
            )

    def enumerate(self, sets: Ragged) -> np.ndarray:
        """Return the non-empty signatures of all sets, for estimating signature frequencies."""
        parts = self._parts(sets)
        return parts.signatures[~parts.is_empty]

    def choose(self, sets: Ragged, frequency_levels: np.ndarray) -> Ragged:
        """Select each set's signatures. ``frequency_levels`` has one level per slot; any fixed levels give exact results."""
        parts = self._parts(sets)
        levels = np.where(
            parts.is_empty,
            COMMONEST + 1,
            frequency_levels.take(signature_slots(parts.signatures)),
        )
        sort_keys = levels * _CELLS + np.arange(_CELLS, dtype=np.uint8)[:, None]
        costs = (sort_keys == sort_keys.min(axis=0)) | (
            sort_keys == sort_keys.max(axis=0)
        )

        entry_ids = np.repeat(np.arange(len(parts.counts)), parts.counts)
        order = (
            np.sort(
                (entry_ids << 6 | sort_keys).ravel() << 32 | np.arange(sort_keys.size)
            )
            & 0xFFFFFFFF
        )
        cumulative_costs = lengths_to_bounds(costs.ravel()[order])
        starts = _CELLS * lengths_to_bounds(parts.counts)[:-1]
        budgets = parts.distances + self._spare(sets.lengths[parts.sets])
        num_required = (
            np.searchsorted(
                cumulative_costs, cumulative_costs[starts] + budgets, "right"
            )
            - starts
        )
        selected = parts.signatures.ravel()[order[ranges(starts, num_required)]]
        return Ragged(
            selected,
            lengths_to_bounds(num_required)[
                np.searchsorted(parts.sets, np.arange(len(sets.bounds)))
            ],
        )

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of selected signatures that a set of each size shares with any similar set."""
        return 1 + self._spare(sizes * self.percent // 100)

    def _spare(self, sizes: np.ndarray) -> np.ndarray:
        return 1 + self._distance(sizes, sizes) // 5

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _parts(self, sets: Ragged) -> _Parts:
        """Compute each set's signatures per band. Two sets are compared in the band of the larger one."""
        sizes = sets.lengths
        max_match_sizes = sizes * 100 // self.percent
        first_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
        band_counts = (
            np.searchsorted(_BAND_UPPER_BOUNDS, max_match_sizes) - first_bands + 1
        ) * (sizes > 0)
        set_ids = np.repeat(np.arange(len(sizes)), band_counts)
        bands = ranges(first_bands, band_counts)
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        distances = self._distance(
            sizes[set_ids], np.minimum(max_match_sizes[set_ids], upper_bounds)
        )
        part_counts = self._distance(upper_bounds, upper_bounds) + 1

        elements = gather(sets.values, sets.bounds[set_ids], sizes[set_ids])
        entry_ids = elements.owners()
        cell_bounds = _CELLS * lengths_to_bounds(part_counts)
        cells = cell_bounds[entry_ids] + (
            (elements.values >> 34).view(np.int64) * (_CELLS * part_counts)[entry_ids]
            >> 30
        )
        cell_sums = np.zeros(cell_bounds[-1], np.uint64)
        np.add.at(cell_sums, cells, elements.values)
        cell_sums = np.ascontiguousarray(cell_sums.reshape(-1, _CELLS).T)
        subset_sums = cell_sums.sum(axis=0) - cell_sums
        subset_ids = (
            ranges(bands << 40, part_counts) * _CELLS + np.arange(_CELLS)[:, None]
        )
        return _Parts(
            set_ids,
            distances,
            part_counts,
            mix64(subset_sums + subset_ids.view(np.uint64)),
            subset_sums == 0,
        )


def signature_slots(signatures: np.ndarray) -> np.ndarray:
    """Return each signature's index in the frequency table."""
    return (signatures >> (64 - SLOT_BITS)).view(np.int64)
