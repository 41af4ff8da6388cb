"""Tests for tokenization, byte-level BPE and token files against tokenizers, tiktoken and zstandard."""

import io
import random
import zlib
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm import byte_bpe, queries
from shoptrail.llm.seekable_zstd import CorruptFileError, SeekableReader, SeekableWriter
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.tokenizing import (
    ChunkEncoder,
    load_encoder,
    tokenize,
    vocabulary_path,
)
from tests.compare import assert_rows
from tests.llm import samples

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \t\n\r\v\x1c\x85\xa0 　.,!'aAs1é́Σ手", "'ll", "the", "  ", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.one_of(EDGE_CASE_FRAGMENTS, EDGE_CASE_FRAGMENTS, st.characters(codec="utf-8")),
    max_size=30,
).map("".join)


@cache
def library_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def own_encoder(name):
    return load_encoder(Path(vocabulary_path(name)).read_text(encoding="utf-8"))


@cache
def rank_encoders():
    ranks = byte_bpe.parse_ranks(Path(vocabulary_path(RANKS)).read_bytes())
    return byte_bpe.BacktrackingEncoder(ranks), make_encoding(ranks)


def make_encoding(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    assert isinstance(own_encoder(name), ChunkEncoder)
    encoded = own_encoder(name)(pa.array(texts)).to_binary().to_pylist()
    assert encoded == [packed(reference_token_ids(name, text)) for text in texts]


def test_unsupported_pre_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one, two.\nthree", ""]
    encoded = load_encoder(tokenizer.to_str())(pa.array(texts)).to_binary().to_pylist()
    assert encoded == [packed(tokenizer.encode(text).ids) for text in texts]


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text is synthetic and deliberately contains invalid UTF-8.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert_rows(
        tokenize(docs_df, vocabulary_path(BYTES), 7),
        [(0, packed([*reference_token_ids(BYTES, "a�b"), 7]))],
    )


@settings(deadline=None, max_examples=1000)
@given(TEXTS)
def test_backtracking_encoder_matches_tiktoken(text):
    encoder, reference = rank_encoders()
    assert encoder.encode(text) == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_encoder_matches_tiktoken_for_arbitrary_ranks(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    encoder = byte_bpe.BacktrackingEncoder(ranks)
    reference = make_encoding(ranks)
    for text in ("".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(100)):
        assert encoder.encode(text) == reference.encode_ordinary(text)


def test_unicode_character_classes_match_tiktoken():
    encoder, reference = rank_encoders()
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 16),
    ]
    mismatches = [
        hex(code)
        for code in code_points
        if encoder.encode(f"{code:c}'s") != reference.encode_ordinary(f"{code:c}'s")
    ]
    assert mismatches == []


def test_encode_decode_round_trips_edge_case_rows(spark):
    rows = [
        *enumerate(samples.EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (99, "xy" * 100_000),
    ]
    reference = rank_encoders()[1]
    ranks_path = vocabulary_path(RANKS)
    encoded_df = byte_bpe.encode(samples.create_documents_df(spark, rows), ranks_path)
    assert_rows(
        encoded_df,
        [
            (doc_id, packed(reference.encode_ordinary(text or "")))
            for doc_id, text in rows
        ],
    )
    assert_rows(
        byte_bpe.decode(encoded_df, ranks_path),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
    assert byte_bpe.round_trip(
        samples.create_documents_df(spark, {}), ranks_path
    ).isEmpty()


def to_seekable_bytes(data):
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=100, level=3)
    writer.write(data[:150])
    writer.write(data[150:])
    writer.finish()
    return sink.getvalue()


def test_range_read_fetches_only_overlapping_frames():
    data = random.Random(0).randbytes(1050)
    source = mock.Mock(wraps=pa.BufferReader(to_seekable_bytes(data)))
    reader = SeekableReader(source)
    for start, end, num_frames in [
        (0, 100, 1),
        (399, 401, 2),
        (1000, 1050, 1),
        (0, 1050, 11),
    ]:
        source.reset_mock()
        assert reader.read(start, end) == data[start:end]
        assert source.read_at.call_count == num_frames


def test_corruption_is_detected_only_in_affected_frame():
    # Random bytes are stored uncompressed, so the decompressor does not detect the injected bit flip.
    data = random.Random(0).randbytes(300)
    file_bytes = bytearray(to_seekable_bytes(data))
    file_bytes[50] ^= 1
    reader = SeekableReader(pa.BufferReader(file_bytes))
    assert reader.read(100, 300) == data[100:]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(0, 1)
    with pytest.raises(CorruptFileError, match="seek table"):
        SeekableReader(pa.BufferReader(file_bytes[:-1]))


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_store_ids_in_document_order(spark, tmp_path, end_id, id_type):
    rows = [
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        *enumerate(samples.EDGE_CASE_TEXTS),
        (99, samples.generate_text(1, 9000)),
    ]
    output_dir = tmp_path / "a corpus é"
    write_token_files(
        samples.create_documents_df(spark, rows[::-1]),
        str(output_dir),
        vocabulary_path(BYTES),
        end_id,
        frame_tokens=64,
    )

    ids = [[*reference_token_ids(BYTES, text), end_id] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, packed(token_ids))
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    assert_rows(read_token_files(spark, str(output_dir)), expected)
    requested_df = samples.create_documents_df(spark, {4: "", 99: "", 1234: ""})
    assert_rows(
        read_token_files(spark, str(output_dir), requested_df),
        [row for row in expected if row[0] in (4, 99)],
    )

    compressed = b"".join(
        file.read_bytes() for file in sorted((output_dir / "tokens").iterdir())
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, id_type).tolist() == sum(ids, [])
    with pytest.raises(FileExistsError):
        write_token_files(requested_df, str(output_dir), vocabulary_path(BYTES), end_id)


def test_empty_corpus_can_be_written_and_read(spark, tmp_path):
    write_token_files(
        samples.create_documents_df(spark, {}), str(tmp_path), vocabulary_path(BYTES), 0
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_digests_match_reference_tokenizers(spark, small_dir):
    texts = dict(sorted(samples.load_texts(small_dir).items()))
    ids = [[*reference_token_ids(BYTES, text), 0] for text in texts.values()]
    expected_stored_rows = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(packed, ids)),
    )
    assert_rows(queries.stored_token_ids(spark, small_dir), expected_stored_rows)

    ids = rank_encoders()[1].encode_ordinary_batch(list(texts.values()))
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(packed(token_ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), token_ids in zip(texts.items(), ids)
    ]
    assert_rows(queries.byte_bpe_digests(spark, small_dir), expected)
