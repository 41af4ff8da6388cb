"""Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is stored in a skippable frame, so any zstd tool can still decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from shoptrail.llm.arrays import lengths_to_bounds

# Binary layout and magic numbers defined by the format specification.
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)
_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


class CorruptFileError(ValueError):
    """Raised when a file is truncated or malformed, or a frame fails checksum validation."""


class SeekableWriter:
    """Compresses a byte stream in frames of ``frame_bytes``. :meth:`finish` appends the seek table."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = bytearray()
        self._entries: list[tuple[int, int, int]] = []

    def write(self, data: bytes) -> None:
        self._pending += data
        while len(self._pending) >= self._frame_bytes:
            self._write_frame()

    def finish(self) -> None:
        if self._pending:
            self._write_frame()
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._sink.write(
            _HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table) + len(footer))
            + seek_table
            + footer
        )

    def _write_frame(self) -> None:
        uncompressed = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        frame = self._compressor.compress(uncompressed)
        self._sink.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class SeekableReader:
    """Reads byte ranges of the uncompressed data, fetching and verifying only the frames they overlap."""

    def __init__(self, source: pa.NativeFile) -> None:
        table_end = source.size() - _FOOTER.size
        if table_end < _HEADER.size:
            raise CorruptFileError("the file is too short for a seek table")
        num_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, table_end)
        )
        table_bytes = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or table_bytes > table_end:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = np.frombuffer(
            source.read_at(table_bytes, table_end - table_bytes), _SEEK_ENTRY_DTYPE
        )
        self._file_bounds = lengths_to_bounds(self._entries["compressed"])
        self._plain_bounds = lengths_to_bounds(self._entries["plain"])
        self._last_frame = (-1, b"")

    def read(self, start: int, end: int) -> bytes:
        if end > self._plain_bounds[-1]:
            raise CorruptFileError(
                f"the file holds {self._plain_bounds[-1]} bytes, not {end}"
            )
        first_frame = self._plain_bounds.searchsorted(start, "right") - 1
        chunks = []
        for frame_index in range(first_frame, self._plain_bounds.searchsorted(end)):
            frame_start = self._plain_bounds[frame_index]
            chunks.append(
                self._frame(frame_index)[
                    max(start - frame_start, 0) : end - frame_start
                ]
            )
        return b"".join(chunks)

    def _frame(self, frame_index: int) -> bytes:
        if self._last_frame[0] != frame_index:
            size, _, checksum = self._entries[frame_index].tolist()
            try:
                uncompressed = self._decompressor.decompress(
                    self._source.read_at(size, self._file_bounds[frame_index])
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {frame_index} cannot be decompressed"
                ) from error
            if _checksum(uncompressed) != checksum:
                raise CorruptFileError(
                    f"frame {frame_index} does not match its checksum"
                )
            self._last_frame = (frame_index, uncompressed)
        return self._last_frame[1]


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
