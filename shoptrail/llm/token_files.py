"""Store a tokenized corpus as compressed binary files with random access to individual documents.

A folder contains ``tokens/NNNNNN.zst`` and the Parquet table ``index``. Read in name order, the files
form one stream of token IDs by ascending ``doc_id``, in Zstandard's seekable format. The index records
each document's ``part`` (file number), ``offset`` within that file, ``start`` in the global stream,
``n_tokens``, and ``id_bytes`` (bytes per token ID: 2 if the vocabulary fits, otherwise 4).
"""

import os
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from tokenizers import Tokenizer

from shoptrail.llm.arrays import Ragged, lengths_to_bounds, changes
from shoptrail.llm.batches import split_batches, select_columns, map_partitions
from shoptrail.llm.corpus import materialize
from shoptrail.llm.seekable_zstd import SeekableReader, SeekableWriter
from shoptrail.llm.tokenizing import (
    ID_TYPE,
    TOKENIZER_BATCH_BYTES,
    load_encoder,
    sanitize_texts,
)
from shoptrail.sources.folders import hadoop_path, list_names, scratch_folder

_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_tokens: int = 32_768,
    level: int = 3,
) -> None:
    """Tokenize all documents, append ``end_id`` to each and write them to a new folder on shared storage.

    Every row is written; an empty text produces only ``end_id``. Null document IDs sort first, and rows
    with the same ID are ordered by text hash. Long documents span multiple frames.

    Each task writes one range of document IDs to a temporary file and renames it on completion, so
    task retries are idempotent. The index is written last.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokens_uri = _resolve_folder_uri(spark, folder)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else 4
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        part = TaskContext.get().partitionId()
        tokens_written = 0
        file_system, path = _resolve_part_file(tokens_uri, part)
        temp_path = f"{os.path.dirname(path)}/.draft-{uuid.uuid4().hex}"
        file_system.create_dir(os.path.dirname(path))
        with file_system.open_output_stream(temp_path, compression=None) as sink:
            writer = SeekableWriter(sink, frame_tokens * id_bytes, level)
            for batch in split_batches(batches, TOKENIZER_BATCH_BYTES):
                ids = load_encoder(definition)(batch["text"]).appended(end_id)
                writer.write(ids.values.astype(f"<u{id_bytes}").tobytes())
                locations = {
                    "part": np.full(batch.num_rows, part),
                    "offset": tokens_written + ids.bounds[:-1],
                }
                yield {"doc_id": batch["doc_id"], "n_tokens": ids.lengths, **locations}
                tokens_written += len(ids.values)
            writer.finish()
        file_system.move(temp_path, path)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        sanitize_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_folder(spark, "token-index") as scratch_dir:
        index_df = map_partitions(
            sorted_df,
            write_partition,
            "doc_id long, part int, offset long, n_tokens long",
        )
        _with_global_offsets(materialize(index_df, scratch_dir)).withColumn(
            "id_bytes", lit(id_bytes)
        ).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all documents, or only those listed in ``doc_ids_df``.

    Only the frames containing these documents are fetched and decompressed. A frame checksum
    mismatch fails the job.
    """
    index_df = spark.read.parquet(f"{folder}/index")
    tokens_uri = _resolve_folder_uri(spark, folder)
    if doc_ids_df is not None:
        index_df = index_df.join(
            doc_ids_df.select("doc_id").distinct(), "doc_id", "left_semi"
        ).repartitionByRange("start")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part, part_batches in groupby(
            _split_batches_by_part(batches), lambda batch: batch["part"][0].as_py()
        ):
            file_system, path = _resolve_part_file(tokens_uri, part)
            with file_system.open_input_file(path) as source:
                reader = SeekableReader(source)
                for batch in part_batches:
                    yield {
                        **select_columns(batch, "doc_id", "start"),
                        "ids": _read_ids(reader, batch).to_binary(),
                    }

    return map_partitions(
        index_df.sortWithinPartitions("start"),
        read_partition,
        "doc_id long, start long, ids binary",
    )


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Add ``start``, the token offset across all files. The window and broadcast have only one row per file."""
    sizes_df = index_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets_df = sizes_df.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("base")
    )
    return (
        index_df.join(broadcast(offsets_df), "part")
        .withColumn("start", col("base") + col("offset"))
        .drop("base")
    )


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read_groups = (
            lengths_to_bounds(batch["n_tokens"].to_numpy())[:-1] // _TOKENS_PER_READ
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(changes(batch["part"].to_numpy(), read_groups)),
                batch.num_rows,
            ]
        ):
            yield batch.slice(start, end - start)


def _read_ids(reader: SeekableReader, batch: pa.RecordBatch) -> Ragged:
    id_bytes = batch["id_bytes"][0].as_py()
    offsets = batch["offset"].to_numpy()
    lengths = batch["n_tokens"].to_numpy()
    raw_bytes = b"".join(
        map(reader.read, offsets * id_bytes, (offsets + lengths) * id_bytes)
    )
    return Ragged(
        np.frombuffer(raw_bytes, f"<u{id_bytes}").astype(ID_TYPE),
        lengths_to_bounds(lengths),
    )


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified ``tokens`` URI, so tasks and Spark use the same path on any default file system."""
    file_system, path = hadoop_path(spark, f"{folder}/tokens")
    return file_system.makeQualified(path).toUri().toASCIIString()


def _resolve_part_file(tokens_uri: str, part: int) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{tokens_uri}/{part:06d}.zst")
