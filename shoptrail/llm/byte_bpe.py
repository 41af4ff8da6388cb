"""Linear-time byte-level BPE that reads a rank file and produces the same token ids as ``tiktoken``.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. So instead of merging, the encoder takes the longest token matched by an
Aho-Corasick automaton and backtracks while it is incompatible with the previous token.
"""

import base64
from array import array
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shoptrail.llm.arrays import Ragged
from shoptrail.llm.batches import map_batches
from shoptrail.llm.tokenizing import (
    ID_TYPE,
    TOKENIZER_BATCH_BYTES,
    ChunkEncoder,
    sanitize_texts,
)

# Pre-tokenization pattern for byte-level BPE vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, without special tokens. Empty text produces no ids."""
    ranks = Path(ranks_path).read_bytes()

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": _build_text_encoder(ranks)(batch["text"]).to_binary(),
        }

    return map_batches(
        sanitize_texts(docs),
        encode_batch,
        "doc_id long, ids binary",
        TOKENIZER_BATCH_BYTES,
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes per row. Null ``ids`` give empty bytes; an unknown id fails the job."""
    ranks = Path(ranks_path).read_bytes()

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "decoded": _decode(Ragged.of(batch["ids"], ID_TYPE), ranks),
        }

    return map_batches(
        encoded.select("doc_id", "ids"), decode_batch, "doc_id long, decoded binary"
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one worker, returning ``doc_id``, ``ids`` and ``decoded``."""
    ranks = Path(ranks_path).read_bytes()

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        ids = _build_text_encoder(ranks)(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids.to_binary(),
            "decoded": _decode(ids, ranks),
        }

    return map_batches(
        sanitize_texts(docs),
        round_trip_batch,
        "doc_id long, ids binary, decoded binary",
        TOKENIZER_BATCH_BYTES,
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line holds a Base64-encoded token and its rank."""
    fields = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in fields}


class BacktrackingEncoder:
    """A backtracking BPE encoder. Bytes are stored as Latin-1 characters because the automaton requires strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for token in self._ranks:
            self._automaton.add_word(token, token)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[token] = next(
                (prefix for prefix in prefixes if prefix in self._ranks), ""
            )
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        # This engine uses the same Unicode tables as tiktoken; the regex package splits newer letters differently.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def encode(self, text: str) -> list[int]:
        return [
            rank
            for piece, _ in self._split(text)
            for rank in self.encode_piece(piece.encode())
        ]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one piece. Every prefix has a unique encoding, so dead-end positions are never retried."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        longest_matches = [""] * (len(text) + 1)
        for end_index, match in self._automaton.iter(text):
            longest_matches[end_index + 1 - len(match)] = match
        tokens, dead_ends, position, token = [""], set(), 0, longest_matches[0]
        while position < len(text):
            if not token:
                dead_ends.add(position)
                position -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
            elif position + len(token) in dead_ends or not self._compatible(
                tokens[-1], token
            ):
                token = self._shorter[token]
            else:
                tokens.append(token)
                position += len(token)
                token = longest_matches[position]
        return [self._ranks[token] for token in tokens[1:]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE-merging two tokens' bytes reproduces the pair. ``left`` is empty for the first token."""
        parts, ranks = list(left + right), self._ranks
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


@lru_cache(maxsize=1)
def _build_text_encoder(ranks: bytes) -> ChunkEncoder:
    encoder = BacktrackingEncoder(parse_ranks(ranks))
    return ChunkEncoder(
        lambda chunks: [array("I", encoder.encode(chunk)).tobytes() for chunk in chunks]
    )


def _decode(ids: Ragged, ranks: bytes) -> pa.Array:
    tokens = _tokens_by_id(ranks).take(ids.values)
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    token_bytes = Ragged.of(tokens)
    return Ragged(token_bytes.values, token_bytes.bounds[ids.bounds]).to_binary()


@lru_cache(maxsize=1)
def _tokens_by_id(ranks: bytes) -> pa.Array:
    id_to_token = {rank: token for token, rank in parse_ranks(ranks).items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )
