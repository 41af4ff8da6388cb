"""Tests that streams scale to larger backlogs by increasing task count, not task size."""

from unittest import mock

import pytest

from shoptrail.plans.portions import CHUNK_ROWS_SETTING
from shoptrail.plans.skew import shuffle_partitions
from shoptrail.streaming import rankings
from shoptrail.streaming.conversion import PageConversionStream
from shoptrail.streaming.counters import BurstAlertsStream
from tests.compare import assert_rows, collect_sorted_rows
from tests.conftest import settings
from tests.samples import action
from tests.test_streaming import FileStreamHarness

CHUNK_ROWS = 2


@pytest.fixture
def portions(spark):
    """Yield a chunk count greater than both the shuffle partition count and the default parallelism."""
    with settings(spark, {CHUNK_ROWS_SETTING: CHUNK_ROWS}):
        yield max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism) + 3


def make_backlog(num_chunks):
    """Build one session per chunk, each going from page 1 to page 2 with a category click on both."""
    seqs = range(CHUNK_ROWS * num_chunks)
    return [
        action(seq, f"s{seq // 2}", second=0, page_id=1 + seq % 2, click_category_id=7)
        for seq in seqs
    ]


def count_state_partitions(base_dir):
    return sum(
        entry.name.isdecimal()
        for entry in (base_dir / "job" / "progress" / "state" / "0").iterdir()
    )


def test_burst_alerts_keep_one_state_partition_per_chunk_after_restart(
    spark, tmp_path, portions
):
    harness = FileStreamHarness(spark, tmp_path, BurstAlertsStream, min_actions=3)
    original_partitions = shuffle_partitions(spark)
    harness.send(make_backlog(portions))
    assert collect_sorted_rows(
        harness.send([action(-1, "s4", second=0)]), "session_id", "actions"
    ) == [("s4", 3)]
    assert count_state_partitions(tmp_path) == portions
    assert shuffle_partitions(spark) == original_partitions


def test_stream_starts_when_glob_matches_no_files(spark, tmp_path):
    job = BurstAlertsStream(spark, str(tmp_path / "job"))
    job.watch(str(tmp_path / "inbox-*")).awaitTermination()
    assert_rows(job.result(), [])


def test_only_top_changed_sessions_are_merged_into_rankings(spark, tmp_path, portions):
    harness = FileStreamHarness(spark, tmp_path, rankings.TopSessionsStream, sessions=2)
    original_updated = rankings._updated
    merged_row_counts = []

    def spy_updated(current_df, changed_df, keys):
        merged_row_counts.append(changed_df.count())
        return original_updated(current_df, changed_df, keys)

    next_batch = [
        action(-1 - seq, session_id, click_category_id=7)
        for seq, session_id in enumerate(["s0", "s5", "s5", "s6", "s6"])
    ]
    with mock.patch.object(rankings, "_updated", spy_updated):
        assert_rows(
            harness.send(make_backlog(portions)), [(7, 1, "s0", 2), (7, 2, "s1", 2)]
        )
        assert_rows(harness.send(next_batch), [(7, 1, "s5", 4), (7, 2, "s6", 4)])
    assert max(merged_row_counts) == 2
    assert count_state_partitions(tmp_path) == portions


def test_page_conversion_uses_one_state_partition_per_chunk(spark, tmp_path, portions):
    result = FileStreamHarness(spark, tmp_path, PageConversionStream).send(
        make_backlog(portions)
    )
    assert collect_sorted_rows(result, "flow", "transitions", "visits") == [
        ("1->2", portions, portions)
    ]
    assert count_state_partitions(tmp_path) == portions
