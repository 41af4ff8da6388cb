"""Tests that shard shuffling is an invertible permutation determined only by the rows and the seed."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.sharding import ShardPermutation, assign_shards, write_shards
from tests.compare import assert_rows
from tests.llm import samples


@pytest.mark.parametrize("rows", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_fills_every_slot_once_and_is_invertible(rows):
    permutation = ShardPermutation(rows, shards=7, seed=rows)
    shards, slots = permutation.locate(np.arange(rows))
    assert sorted(slots * 7 + shards) == list(range(rows))
    for shard in range(7):
        assert (
            permutation.row_numbers(shard, slots[shards == shard]).tolist()
            == np.flatnonzero(shards == shard).tolist()
        )
    with pytest.raises(IndexError):
        permutation.locate([rows])


def test_permutation_scales_to_trillion_rows_without_lookup_table():
    permutation = ShardPermutation(10**12, shards=1000, seed=-1)
    (shard,), slots = permutation.locate([10**12 - 1])
    assert permutation.row_numbers(shard, slots).tolist() == [10**12 - 1]


def test_slots_are_uncorrelated_with_input_order_other_seeds_and_adjacent_rows():
    row_numbers = np.arange(20_000)
    slots, reseeded_slots = (
        ShardPermutation(len(row_numbers), 1, seed).locate(row_numbers)[1]
        for seed in (0, 1)
    )
    for other in (row_numbers, reseeded_slots, np.roll(slots, 1)):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.03


def test_assignment_is_independent_of_partitioning_and_handles_nulls_and_duplicates(
    spark, as_if_huge
):
    rows = [
        (None, None),
        (None, ""),
        *[(0, "copy")] * 100,
        *((doc_id, "text") for doc_id in range(1, 200)),
    ]
    docs_df = samples.create_documents_df(spark, rows)
    expected = [
        (*row, *location)
        for row, *location in zip(
            rows, *ShardPermutation(len(rows), 4, seed=3).locate(range(len(rows)))
        )
    ]
    for input_df in (docs_df, docs_df.repartition(7)):
        assigned_df = assign_shards(input_df, ["doc_id", "text"], 4, seed=3)
        assert assigned_df.columns == [*docs_df.columns, "row_number"]
        assert_rows(assigned_df.select("doc_id", "text", "shard", "slot"), expected)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), ["id"], 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(250))


def test_write_shards_sorts_at_most_one_third_of_shards_per_batch(
    spark, tmp_path, monkeypatch
):
    assigned_df = assign_shards(spark.range(600), ["id"], 6)
    batch_row_counts = []
    original_repartition = type(assigned_df).repartitionByRange

    def spy_repartition(df, *columns):
        assert not (tmp_path / "shards" / "_SUCCESS").exists()
        batch_row_counts.append(df.count())
        return original_repartition(df, *columns)

    monkeypatch.setattr(type(assigned_df), "repartitionByRange", spy_repartition)
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert batch_row_counts == [200] * 3
    assert (tmp_path / "shards" / "_SUCCESS").exists()
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*assigned_df.columns),
        assigned_df.collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(
        samples.create_documents_df(spark, {}), ["doc_id"], 3
    ).isEmpty()


def test_sample_corpus_shards_match_permutation(spark, small_dir):
    texts = sorted(samples.load_texts(small_dir).items())
    locations = zip(*ShardPermutation(len(texts), 24).locate(range(len(texts))))
    expected = [
        (
            doc_id,
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "rows",
            *location,
            None,
            row_number,
        )
        for row_number, ((doc_id, text), location) in enumerate(zip(texts, locations))
    ]
    assert_rows(queries.shuffled_shards(spark, small_dir), expected)


def test_digests_are_computed_from_stored_shards_containing_all_documents(
    spark, as_if_huge, tmp_path, monkeypatch
):
    rows = [
        *enumerate(samples.EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
    ]
    samples.create_documents_df(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        queries, "new_work_folder", lambda spark, label: str(tmp_path / label)
    )
    digests_df = queries.shuffled_shards(spark, str(tmp_path))

    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        stored_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    expected = [
        (row.shard, row.slot, row.doc_id, zlib.crc32(row.text.encode()))
        for row in stored_df.collect()
    ]
    assert_rows(digests_df.select("shard", "slot", "doc_id", "text_crc32"), expected)
    assert set(digests_df.inputFiles()) == set(stored_df.inputFiles())


def test_empty_corpus_returns_no_digests(spark, tmp_path):
    samples.create_documents_df(spark, {}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert queries.shuffled_shards(spark, str(tmp_path)).isEmpty()
