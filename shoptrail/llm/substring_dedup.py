"""Deduplicate long word sequences using FM-index matching statistics, keeping the first occurrence.

Each shard (:mod:`shoptrail.llm.repeats`) builds an index over its words and streams its texts through
it. Words are flagged when their match with an earlier position reaches the length threshold.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import Ragged, gather, ranges
from shoptrail.llm.batches import select_columns, map_batches
from shoptrail.llm.corpus import select_texts
from shoptrail.llm.fm_index import FMIndex
from shoptrail.llm.repeats import Findings, RepeatSearch, with_removed_spans
from shoptrail.llm.words import Words

MIN_WORDS = 20
SHARD_COPIES = 512


def repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_copies: int = SHARD_COPIES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the removed word ``spans`` and the space-joined ``kept`` words for every row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a sequence
    of ``min_words`` words that also starts earlier, either in a document with a smaller ID or in the same
    document, so the first occurrence is kept. Null IDs sort first, different texts with the same ID are
    ordered by hash, and rows with the same ID and text count as one document.
    """
    anchor_width = -(-2 * min_words // 5)
    search = RepeatSearch(
        _WordSymbols,
        min_words,
        anchor_width,
        block=128,
        copies=shard_copies,
        index_bytes=3 * 1024 * 1024,
    )
    spans_df = with_removed_spans(select_texts(docs), search).select("row.*", "spans")
    schema = "doc_id long, n_words long, spans array<struct<start long, end long>>, kept binary"
    deduplicated_df = map_batches(spans_df, _remove_spans, schema)
    return deduplicated_df.withColumn("kept", deduplicated_df["kept"].cast("string"))


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = Words(Ragged.of(batch["text"]))
    spans = batch["spans"].flatten()
    starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[
        ranges(
            words.bounds[pc.list_parent_indices(batch["spans"])] + starts, ends - starts
        )
    ] = False
    return {
        **select_columns(batch, "doc_id", "spans"),
        "n_words": np.diff(words.bounds),
        "kept": words.joined(keep_mask),
    }


class _WordSymbols:
    def __init__(self, texts: Ragged) -> None:
        self._texts, self._words = texts, Words(texts)
        self.bounds = self._words.bounds

    def codes(self) -> np.ndarray:
        return self._words.hashes().values

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        byte_starts = self._words.starts[starts]
        return gather(
            self._texts.values, byte_starts, self._words.ends[ends - 1] - byte_starts
        )

    def look_up(self, width: int) -> Findings:
        word_ids = self._words.ids()
        is_duplicate = FMIndex(word_ids, width).matching_statistics(word_ids) >= width
        return Findings(
            is_duplicate, leading=~is_duplicate & (word_ids.remaining() >= width)
        )
