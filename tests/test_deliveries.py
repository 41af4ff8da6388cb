"""Tests for upserts and the incremental refresh of materialized aggregates."""

from datetime import UTC, datetime
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.jobs.deliveries import ActionStore, DailyCategoryCounts, PathConversion
from shoptrail.operators.categories import category_counts
from shoptrail.operators.conversion import page_conversion, with_rates
from shoptrail.plans.joins import MAX_BROADCAST_BYTES_SETTING
from shoptrail.plans.lineage import stage
from shoptrail.sources.versioned import VersionedTable
from tests import samples
from tests.compare import assert_rows, collect_sorted_rows
from tests.conftest import settings
from tests.interruptions import Stopped, stop_while_writing


def deliveries(spark, *rows):
    timestamped_rows = [
        row | {"delivered_at": datetime(2024, 4, 1, hour, tzinfo=UTC)}
        for hour, row in rows
    ]
    return samples.create_df(spark, timestamped_rows, "action_deliveries")


@pytest.fixture
def store(spark, tmp_path):
    return ActionStore(spark, str(tmp_path / "actions"), range_rows=100)


def test_table_preserves_version_history_after_deletes_and_compaction(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "value int, id bigint", ["id"], compact_after=2
    )

    def create_range_df(start, end, value):
        return spark.range(start, end, numPartitions=1).withColumn("value", lit(value))

    assert table.latest_version() is None
    table.replace(0, create_range_df(0, 3, 0))
    table.upsert(1, create_range_df(1, 4, 1), remove_when=col("id") == 2)
    table.upsert(1, create_range_df(0, 9, -1))
    table.upsert(3, create_range_df(2, 4, 3), remove_when=col("id") == 3)
    table.upsert(4, create_range_df(0, 1, 4))

    assert not any("00000001" in path for path in table.folders_in_use())
    assert table.latest_version() == 4
    assert_rows(table.read(-1), [])
    assert_rows(table.read(2), [(0, 0), (1, 1), (1, 3)])
    assert_rows(table.read(), [(4, 0), (1, 1), (3, 2)])


def test_small_upserts_rewrite_only_hot_partitions_and_reads_do_not_shuffle_base_data(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], range_by="id div 100"
    )
    table.replace(0, spark.range(500).withColumn("value", lit(0)))
    expected = dict.fromkeys(range(500), 0)
    with settings(
        spark,
        {MAX_BROADCAST_BYTES_SETTING: 120, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        for version, key in enumerate([7, *range(400, 418)], 1):
            table.upsert(
                version,
                spark.range(key, key + 1, numPartitions=1).withColumn(
                    "value", lit(version)
                ),
            )
            expected[key] = version
        plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert_rows(table.read(), expected.items())
    assert [path.name for path in tmp_path.glob("*[1-9]*/ranges/_range=*")] == [
        "_range=4"
    ]
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert not any("_range=1" in file for file in table.read(ranges=[0]).inputFiles())
    assert table.read(ranges=[0]).count() == 100


def test_table_without_keys_compacts_each_row_once(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint", range_by="id % 2", compact_after=2
    )
    for version in range(5):
        table.upsert(
            version, spark.range(10 * version, 10 * version + 10, numPartitions=1)
        )
    assert_rows(table.read(ranges=[1]), [(row_id,) for row_id in range(1, 50, 2)])
    assert (
        spark.read.parquet(f"{tmp_path}/*/ranges", recursiveFileLookup=True).count()
        == 40
    )
    with pytest.raises(ValueError, match="is filed by"):
        VersionedTable(spark, str(tmp_path), "id bigint", range_by="id % 3").read()


def test_keeps_latest_delivery_across_merges_and_breaks_ties_by_greatest_row(
    spark, store
):
    store.create(
        samples.create_df(
            spark, [samples.action(1), samples.action(2), samples.action(3)]
        )
    )
    tied_rows = [
        (5, samples.action(1, city_id=None)),
        (5, samples.action(1, city_id=-3)),
    ]
    store.merge(
        deliveries(
            spark,
            *tied_rows,
            (5, samples.action(2)),
            (5, samples.action(4, city_id=None)),
        )
    )
    store.merge(
        deliveries(
            spark,
            (4, samples.action(1, city_id=8)),
            (4, samples.action(2, city_id=8)),
            *tied_rows,
        )
    )
    expected = [
        (1, -3, "updated"),
        (2, 1, "kept"),
        (3, 1, "kept"),
        (4, None, "inserted"),
    ]
    assert collect_sorted_rows(store.read(), "seq", "city_id", "outcome") == expected


def test_range_partitions_adapt_to_sparse_initial_keys_and_merge_prunes_partitions(
    spark, store, tmp_path
):
    store.create(
        samples.create_df(
            spark, [samples.action(i * 10**12, second=0) for i in range(400)]
        )
    )
    other_partitions = list((tmp_path / "actions").glob("*/ranges/_range=[1-9]"))
    assert 3 <= len(other_partitions) <= 4
    # Corrupt the other range partitions so that any attempt to read them fails.
    for file in (
        file
        for partition_dir in other_partitions
        for file in partition_dir.glob("*.parquet")
    ):
        file.write_text("damaged")
    reopened_store = ActionStore(spark, str(tmp_path / "actions"))
    reopened_store.merge(deliveries(spark, (1, samples.action(0, page_id=9))))
    assert collect_sorted_rows(reopened_store.read(ranges=[0]), "seq", "page_id")[
        :2
    ] == [(0, 9), (10**12, 1)]


def test_interrupted_merge_leaves_store_unchanged_and_succeeds_on_retry(spark, store):
    store.create(samples.create_df(spark, [samples.action(1), samples.action(2)]))
    corrections_df = deliveries(spark, (1, samples.action(1, page_id=9)))
    with stop_while_writing("actions"), pytest.raises(Stopped):
        store.merge(corrections_df)
    assert collect_sorted_rows(store.read(), "seq", "page_id") == [(1, 1), (2, 1)]
    store.merge(corrections_df)
    assert collect_sorted_rows(store.read(), "seq", "page_id") == [(1, 9), (2, 1)]


def test_refresh_removes_counts_that_drop_to_zero(spark, store, tmp_path):
    store.create(samples.create_df(spark, [samples.action(1, click_category_id=5)]))
    counts = DailyCategoryCounts(store, str(tmp_path / "counts"))
    counts.refresh()
    store.merge(deliveries(spark, (1, samples.action(1, order_category_ids="6,6"))))
    counts.refresh()
    assert_rows(counts.read(), [("2024-03-10", "6", 0, 2, 0)])


def test_refresh_stages_changed_and_adjacent_rows_once(spark, store, tmp_path):
    store.create(
        samples.create_df(spark, samples.make_page_sessions([1, 9, 3, 4], [1, 2]))
    )
    report = PathConversion(store, str(tmp_path / "hops"), [1, 2, 3])
    staged_counts = []

    def stage_and_count(df, staging_dir):
        staged_df = stage(df, staging_dir)
        staged_counts.append(staged_df.count())
        return staged_df

    report.refresh()
    store.merge(deliveries(spark, (1, samples.action(1, "s0", 2))))
    with mock.patch("shoptrail.jobs.deliveries.stage", stage_and_count):
        report.refresh()
    assert staged_counts == [4]
    assert_rows(report.read(), [(1, 2, 2, 2), (2, 3, 1, 2)])


def test_refresh_handles_duplicates_and_nulls(spark, store, tmp_path):
    action = samples.action
    report = PathConversion(store, str(tmp_path / "hops"), [1, 2, 3])
    null_rows = [
        action(4, None),
        action(5, None, 2),
        action(6, "t", action_time=None),
        action(7, "t", None),
    ]
    store.create(
        samples.create_df(
            spark,
            [
                action(1),
                action(1),
                action(2, page_id=9),
                action(3, page_id=3),
                *null_rows,
            ],
        )
    )
    report.refresh()
    corrections = [
        action(2, page_id=2),
        action(2, page_id=2),
        action(7, "t", 2),
        action(8, None, 9),
    ]
    for rows in (corrections, corrections, []):
        store.merge(deliveries(spark, *((1, row) for row in rows)))
        report.refresh()
        assert_rows(
            report.restatement(since=0),
            [("1->2", 1, 4, 3, 4, 3 / 4), ("2->3", 0, 1, 1, 3, 1 / 3)],
        )


def test_incremental_refresh_matches_full_recompute_after_merges_and_replay(
    spark, store, tmp_path, odd_actions, as_if_huge
):
    counts = DailyCategoryCounts(store, str(tmp_path / "counts"))
    report = PathConversion(store, str(tmp_path / "hops"))
    delivery_rows = samples.odd_tables()["action_deliveries"]
    store.create(odd_actions)
    for batches in ([], [delivery_rows[:100], delivery_rows[100:]], [delivery_rows]):
        for rows in batches:
            store.merge(samples.create_df(spark, rows, "action_deliveries"))
        counts.refresh()
        report.refresh()
    assert store.changes(2, 3).isEmpty()
    assert_rows(
        counts.read(),
        collect_sorted_rows(category_counts(store.read(), ["action_date"])),
    )
    assert_rows(
        with_rates(report.read()),
        collect_sorted_rows(page_conversion(store.read()).drop("rate_pct")),
    )
