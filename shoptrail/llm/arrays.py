"""Ragged arrays: variable-length sequences stored in one flat NumPy array for vectorized batch processing."""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 20


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Read a string or binary column as sequences of ``dtype``. Nulls become empty sequences."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def remaining(self) -> np.ndarray:
        """Return each value's distance to the end of its sequence (1 for the last value)."""
        return np.repeat(self.bounds[1:], self.lengths) - np.arange(len(self.values))

    def appended(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to every sequence."""
        return Ragged(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column with one row per sequence."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Gather slices of ``values`` into a new ragged array."""
    return Ragged(values[ranges(starts, lengths)], lengths_to_bounds(lengths))


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map each byte through a 256-byte lookup table. Several times faster than NumPy indexing."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``symbols[start:end]``. The high bits are the best distributed."""
    size = max(len(symbols) + 1, _CACHED_POWERS)
    powers, inverse_powers = _hash_powers(size)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols + np.uint64(1)) * powers[: len(symbols)], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[
        : len(prefix_sums)
    ][ends]


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` symbols, indexed by start position."""
    return span_hashes(symbols, slice(None, -window_size), slice(window_size, None))


@lru_cache(maxsize=1)
def _hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in bases)
