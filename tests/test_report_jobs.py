"""End-to-end tests for report jobs, from raw log to written report. The malformed lines are synthetic."""

import uuid
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from shoptrail.jobs.daily import read_daily_table, write_daily_top_categories
from shoptrail.sources.folders import scratch_folder, shared_folder, table_writer
from tests import samples
from tests.compare import collect_sorted_rows
from tests.interruptions import Stopped
from tests.test_core_reports import SHOP_CATEGORIES, SHOP_CONVERSION, SHOP_SESSIONS

EXPECTED = {
    "categories": SHOP_CATEGORIES,
    "sessions": SHOP_SESSIONS,
    "conversion": SHOP_CONVERSION,
}


@pytest.fixture
def log(tmp_path):
    files = {"a.txt": samples.SHOP_LOG[:3], "b.txt": ["", *samples.SHOP_LOG[3:], "x"]}
    return samples.write_log(tmp_path / "log", files)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_recompute_overwrites_only_requested_date_partitions(spark, output):
    def create_clicks_df(category_id):
        rows = [
            samples.action(
                day, action_date=f"2024-03-0{day}", click_category_id=category_id
            )
            for day in (1, 2, 3)
        ]
        return samples.create_df(spark, rows)

    write_daily_top_categories(create_clicks_df(5), output)
    report_df = write_daily_top_categories(
        create_clicks_df(6), output, [date(2024, 3, 2)]
    )
    assert [
        row[1] for row in collect_sorted_rows(report_df, "report_date", "category_id")
    ] == ["5", "6", "5"]
    report_df = write_daily_top_categories(
        create_clicks_df(-1), output, [date(2024, 3, 3)]
    )
    assert [
        row[1] for row in collect_sorted_rows(report_df, "report_date", "category_id")
    ] == ["5", "6"]


def test_interrupted_recompute_preserves_existing_rows_or_fails_on_read(spark, output):
    actions_df = samples.create_df(spark, [samples.action(1, click_category_id=5)])
    schema = write_daily_top_categories(actions_df, output).schema

    def make_failing_writer(df, path):
        return table_writer(df.filter("raise_error('stopped') IS NULL"), path)

    with mock.patch(
        "shoptrail.jobs.daily.table_writer", make_failing_writer
    ), pytest.raises(Exception, match="stopped"):
        write_daily_top_categories(actions_df, output, [date(2024, 3, 10)])
    assert collect_sorted_rows(
        read_daily_table(spark, output, schema), "category_id"
    ) == [("5",)]

    # Simulate a crash between deleting the old partition and committing the new one.
    Path(output, "report_date=2024-03-10").rename(Path(output, ".spark-staging-0"))
    with pytest.raises(FileNotFoundError, match="2024-03-10"):
        read_daily_table(spark, output, schema)
    assert (
        write_daily_top_categories(actions_df, output, [date(2024, 3, 10)]).count() == 1
    )


def test_scratch_folder_is_removed_after_failure(spark):
    with pytest.raises(Stopped), scratch_folder(spark, "test") as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert scratch_dir.startswith(shared_folder(spark))
        raise Stopped
    assert not Path(scratch_dir.removeprefix("file:")).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
