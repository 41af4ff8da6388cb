"""Word shingle sets and their exact intersection sizes for a batch of texts."""

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    changes,
    gather,
    mix64,
    ranges,
    span_hashes,
    translate_bytes,
)
from shoptrail.llm.words import Words

_ASCII_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_MATRIX_CELLS = 1 << 22


class Shingles:
    """ASCII-lowercased shingles of ``width`` words. A shorter text yields one shingle of all its words."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        text_bytes = Ragged.of(texts)
        self._words = Words(
            Ragged(
                translate_bytes(text_bytes.values, _ASCII_LOWER_CASE), text_bytes.bounds
            )
        )
        word_counts = np.diff(self._words.bounds)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        self._starts = ranges(self._words.bounds[:-1], shingle_counts)
        self._lengths = np.repeat(word_counts.clip(max=width), shingle_counts)
        self._bounds = lengths_to_bounds(shingle_counts)

    def hashed_sets(self) -> Ragged:
        """Return each text's distinct shingles as 64-bit hashes that are stable across batches."""
        hashes = span_hashes(
            self._words.hashes().values, self._starts, self._starts + self._lengths
        )
        return _deduplicate_values(Ragged(mix64(hashes), self._bounds))

    def exact_sets(self) -> Ragged:
        """Return each text's distinct shingles as collision-free IDs that are valid only within this batch."""
        shingles = gather(
            self._words.ids().values, self._starts, self._lengths
        ).to_binary()
        return _deduplicate_values(
            Ragged(
                shingles.dictionary_encode().indices.to_numpy().astype(np.uint64),
                self._bounds,
            )
        )


def intersection_sizes(sets: Ragged, query_rows: np.ndarray) -> np.ndarray:
    """Compute intersection sizes of the sets at ``query_rows`` with all others by multiplying incidence matrices."""
    _, elements, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_ids = sets.owners()[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    num_sets = len(sets.lengths)
    num_columns = int(is_shared.sum())
    overlaps = np.zeros((len(query_rows), num_sets), np.int64)
    block_size = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, num_columns, block_size):
        in_block = (start <= columns) & (columns < start + block_size)
        incidence = np.zeros(
            (num_sets, min(block_size, num_columns - start)), np.float32
        )
        incidence[set_ids[in_block], columns[in_block] - start] = 1
        overlaps += (incidence[query_rows] @ incidence.T).astype(np.int32)
    return overlaps


def _deduplicate_values(sequences: Ragged) -> Ragged:
    keys = sequences.values + (sequences.owners().view(np.uint64) << 32)
    is_first = changes(
        np.maximum.accumulate(
            pa.array(mix64(keys)).dictionary_encode().indices.to_numpy()
        )
    )
    return Ragged(
        sequences.values[is_first], lengths_to_bounds(is_first)[sequences.bounds]
    )
