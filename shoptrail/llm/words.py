"""Vectorised word tokenisation for a batch of texts, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    mix64,
    span_hashes,
    translate_bytes,
)

# Lookup table of word bytes: everything except space and the control characters from tab to carriage return.
NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words:
    """Maximal runs of word bytes. ``starts`` and ``ends`` are byte offsets; ``bounds`` are word offsets per text."""

    def __init__(self, texts: Ragged, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> None:
        self._bytes = texts.values
        self._inside = translate_bytes(texts.values, word_bytes).view(bool)
        continues_word = np.zeros(len(self._bytes) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def ids(self) -> Ragged:
        """Return the zero-based dictionary id of each word. Ids are only valid within this batch."""
        return Ragged(self._encoded.indices.to_numpy(), self.bounds)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary = Ragged.of(self._encoded.dictionary)
        hashes = mix64(
            span_hashes(
                vocabulary.values, vocabulary.bounds[:-1], vocabulary.bounds[1:]
            )
        )
        return Ragged(hashes[self.ids().values], self.bounds)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``mask`` with single spaces."""
        selected = pa.LargeListArray.from_arrays(
            lengths_to_bounds(mask)[self.bounds], self._column().filter(mask)
        )
        return pc.binary_join(selected, pa.scalar(b" ", pa.large_binary()))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self._column().dictionary_encode()

    def _column(self) -> pa.Array:
        return Ragged(
            self._bytes[self._inside], lengths_to_bounds(self.ends - self.starts)
        ).to_binary()
