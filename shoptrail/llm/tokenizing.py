"""Convert texts to token IDs, with caching to avoid re-tokenizing repeated words.

An ``ids`` column is binary and holds little-endian unsigned 32-bit integers. Decode it with
``numpy.frombuffer(ids, "<u4")``.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers import Tokenizer

from shoptrail.llm.arrays import Ragged, lengths_to_bounds
from shoptrail.llm.batches import map_batches
from shoptrail.llm.corpus import select_texts

ID_TYPE = np.dtype("<u4")
TOKENIZER_BATCH_BYTES = 2 * 1024 * 1024

_CHUNK_CACHE_SIZE = 600_000
_MAX_CACHED_CHUNK_BYTES = 32
_CHUNKS_PER_CALL = 512

# Pre-tokenizer pattern for word-level BPE vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte class flags. Bytes that can start a non-ASCII whitespace character have no flags set.
_SPACE = 1
_BREAK = 2
_VISIBLE = 4
_LETTER = 8
_STOP = 16
_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[0x21:] = _VISIBLE
_BYTE_CLASS[[0xC2, 0xE1, 0xE2, 0xE3]] = 0
_BYTE_CLASS[list(b" \t\r\n")] |= _SPACE
_BYTE_CLASS[list(b"\t\r\n")] |= _BREAK
_BYTE_CLASS[[code for code in range(128) if chr(code).isalpha()]] |= _LETTER
_BYTE_CLASS[list(b".,;:!?")] |= _STOP


class ChunkEncoder:
    """Encodes texts by tokenizing their distinct chunks, with a bounded cache shared across batches.

    A chunk is roughly one word. Chunks end only where byte-level and word-level BPE patterns split
    regardless of context, so the token IDs are the same as when encoding the whole text.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of(texts)
        boundaries = _chunk_bounds(text_bytes)
        chunks = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        encoded_chunks = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = Ragged.of(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices), ID_TYPE
        )
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(boundaries, text_bytes.bounds)]
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._known) > _CHUNK_CACHE_SIZE:
            # Common words tend to be cached first, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _CHUNK_CACHE_SIZE * 3 // 4))
        encoded_chunks = list(map(self._known.get, chunks))
        cache_misses = [
            index for index, ids in enumerate(encoded_chunks) if ids is None
        ]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            for index, ids in zip(
                indices,
                self._encode_chunks([chunks[index].decode() for index in indices]),
            ):
                encoded_chunks[index] = ids
                if len(chunks[index]) <= _MAX_CACHED_CHUNK_BYTES:
                    self._known[chunks[index]] = ids
        return encoded_chunks


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 with the Unicode replacement character."""
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def token_count(ids_col: str = "ids") -> Column:
    """Return the number of tokens in a binary column of token IDs."""
    return (octet_length(ids_col) / ID_TYPE.itemsize).cast("long")


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize every row using a ``tokenizers`` file, returning ``doc_id`` and ``ids`` with ``end_id`` appended.

    No other special tokens are added, and special-token strings in the input are treated as plain text.
    The tokenizer definition is shipped with the job, so executors do not need a copy of the file.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": load_encoder(definition)(batch["text"]).appended(end_id).to_binary(),
        }

    return map_batches(
        sanitize_texts(docs),
        encode_batch,
        "doc_id long, ids binary",
        TOKENIZER_BATCH_BYTES,
    )


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    """Load an encoder from tokenizer JSON, cached per worker. It encodes whole texts if chunking is unsupported."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        ids = Ragged(np.array(encoding.ids, ID_TYPE), lengths_to_bounds(lengths))
        return ids.to_binary().to_numpy(zero_copy_only=False).tolist()

    def encode_full_texts(texts: pa.Array) -> Ragged:
        return Ragged.of(
            pa.array(encode_chunks(texts.to_pylist()), pa.large_binary()), ID_TYPE
        )

    return (
        ChunkEncoder(encode_chunks)
        if _supports_chunking(json.loads(definition))
        else encode_full_texts
    )


def _chunk_bounds(text_bytes: Ragged) -> np.ndarray:
    """Return the byte offsets of chunk boundaries.

    Splits before the last character of a whitespace run, also after it if it is a tab or line break,
    and between a letter and any of ``.,;:!?``.
    """
    classes = _BYTE_CLASS[text_bytes.values]
    before, after = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[text_bytes.bounds] = True
    next_is_visible = (after & _VISIBLE > 0) & ~is_boundary[1:-1]
    is_boundary[:-2] |= (before & _SPACE > 0) & next_is_visible
    is_boundary[1:-1] |= (before & _BREAK > 0) & next_is_visible | (
        before & _LETTER > 0
    ) & (after & _STOP > 0)
    return np.flatnonzero(is_boundary)


def _supports_chunking(definition: dict) -> bool:
    def get_steps(name: str) -> list[dict]:
        step = definition[name]
        return step.get(f"{name.replace('_', '')}s", [step]) if step else []

    def preserves_chunks(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "Lowercase") or collapses_whitespace

    pre_tokenizers = get_steps("pre_tokenizer")
    if not pre_tokenizers or not all(
        token["special"] for token in definition["added_tokens"]
    ):
        return False
    first, *rest = pre_tokenizers
    if any(step["type"] != "ByteLevel" for step in rest):
        return False
    if first["type"] == "ByteLevel":
        return (
            first.get("use_regex", True)
            and not first["add_prefix_space"]
            and not get_steps("normalizer")
        )
    word_split_config = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return first == word_split_config and all(
        map(preserves_chunks, get_steps("normalizer"))
    )
