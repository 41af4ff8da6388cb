"""Tests for each CLI command, using the shared test SparkSession."""

import uuid

import pytest

from shoptrail.cli import main
from shoptrail.jobs.deliveries import ActionStore
from tests import samples
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def log(tmp_path):
    return samples.write_log(tmp_path / "log", {"shop.txt": samples.SHOP_LOG})


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_run_writes_selected_reports(log, output):
    main(
        [
            "run",
            log,
            str(output),
            "--reports",
            "categories",
            "--categories",
            "2",
            "--format",
            "csv",
        ]
    )
    (csv_file,) = (output / "categories").glob("*.csv")
    assert csv_file.read_text().splitlines()[1:] == ["1,2,3,2,1", "2,1,3,1,1"]
    assert not (output / "sessions").exists()


def test_report_print_flag_writes_to_stdout(log, output, capsys):
    main(
        [
            "report",
            "conversion",
            log,
            str(output),
            "--path",
            "2,1",
            "--strict",
            "--print",
        ]
    )
    assert (
        "|2->1|2        |1      |1          |5     |0.2 |20.00%  |"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("option", "text", "reason"),
    [("--path", "1, 2", "page id"), ("--sessions", "0", "from 1")],
)
def test_invalid_option_value_fails_fast_with_error_message(
    log, output, capsys, option, text, reason
):
    with pytest.raises(SystemExit):
        main(["run", log, str(output), option, text])
    assert reason in capsys.readouterr().err.splitlines()[-1]
    assert not output.exists()


def test_run_rejects_output_directory_with_unrelated_files(log):
    with pytest.raises(SystemExit, match="holds something other than a run"):
        main(["run", log, log])


def test_export_forwards_jdbc_options(spark, log):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    main(
        [
            "export",
            log,
            url,
            "leaders",
            "--option",
            "createTableColumnTypes",
            "category_id VARCHAR(20)",
        ]
    )
    assert spark.read.jdbc(url, "leaders").filter("category_id = '2'").count() == 1


@pytest.mark.parametrize("mode", ["strict", "clean-files", "new-files"])
def test_ingest_loads_valid_log_in_every_mode(spark, log, output, mode):
    main(["ingest", log, str(output), "--mode", mode])
    assert spark.read.parquet(str(output / "actions")).count() == len(samples.SHOP_LOG)


def test_daily_writes_selected_date_partitions(odd_dir, output):
    main(
        [
            "daily",
            f"{odd_dir}/visit_actions.parquet",
            str(output),
            "--date",
            "2024-03-11",
        ]
    )
    assert [path.name for path in output.glob("report_date=*")] == [
        "report_date=2024-03-11"
    ]


def test_daily_accepts_append_output_and_rejects_ingest_output(log, output):
    main(["append", log, str(output / "store")])
    main(["daily", str(output / "store" / "actions"), str(output / "daily")])
    assert len(list((output / "daily").glob("report_date=*"))) == 1
    main(["ingest", log, str(output / "lines")])
    with pytest.raises(SystemExit, match="lacks seq"):
        main(["daily", str(output / "lines" / "actions"), str(output / "daily")])


def test_merge_initializes_store_and_refreshes_aggregates(spark, odd_dir, output):
    deliveries_path = f"{odd_dir}/action_deliveries.parquet"
    actions_path = f"{odd_dir}/visit_actions.parquet"
    main(["merge", deliveries_path, str(output), "--initial", actions_path])
    outcomes_df = (
        ActionStore(spark, str(output / "actions")).read().select("outcome").distinct()
    )
    assert collect_sorted_rows(outcomes_df) == [("inserted",), ("kept",), ("updated",)]
    assert {path.name for path in output.iterdir()} == {
        "actions",
        "conversion",
        "daily_category_counts",
    }


def test_stream_processes_one_file_per_batch_with_rocksdb_state_store(
    spark, tmp_path, output, capsys
):
    for seq in range(2):
        samples.write_file(
            tmp_path / "in" / f"{seq}.parquet",
            [samples.action(seq, click_category_id=5)],
        )
    main(
        [
            "stream",
            "hourly-clicks",
            str(tmp_path / "in"),
            str(output),
            "--max-files",
            "1",
            "--print",
        ]
    )
    assert "|2024-03-10 01:00:00|5          |2 " in capsys.readouterr().out
    assert "RocksDB" in (output / "progress" / "offsets" / "1").read_text()


def test_query_writes_result(spark, small_dir, output):
    main(
        [
            "query",
            "top_categories",
            small_dir,
            "--output",
            str(output),
            "--format",
            "json",
        ]
    )
    assert spark.read.json(str(output / "top_categories")).count() == 10
