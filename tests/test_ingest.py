"""Tests for ingesting log files into stored tables. The malformed lines are synthetic."""

import gzip
import os
from datetime import UTC, datetime

import pytest

from shoptrail.jobs.appending import LogAppender
from shoptrail.jobs.deliveries import ActionStore
from shoptrail.jobs.ingest import (
    ACTIONS,
    IncrementalLogLoader,
    IngestedLog,
    ingest_clean_files,
    ingest_log,
)
from shoptrail.operators.conversion import page_transitions
from tests import samples
from tests.compare import assert_rows, collect_sorted_rows
from tests.interruptions import Stopped, get_file_mtimes, stop_while_writing

VALID_LINES = samples.SHOP_LOG[:8]
DIRTY_LINES = [samples.SHOP_LOG[8], "cut_short", samples.SHOP_LOG[8], ""]


def test_each_line_is_loaded_or_quarantined_exactly_once_after_rerun(spark, tmp_path):
    log_dir = samples.write_log(
        tmp_path / "log", {"a.txt": VALID_LINES, "b.txt": DIRTY_LINES}
    )
    output_dir = str(tmp_path / "out")
    ingest_log(spark, log_dir, output_dir)
    ingest_log(spark, log_dir, output_dir)

    ingested = IngestedLog.read(spark, output_dir)
    loaded = {
        (file_name, line_no): "_".join(map(str, fields))
        for file_name, line_no, *fields in collect_sorted_rows(ingested.loaded)
    }
    quarantined = {
        (file_name, line_no): line
        for file_name, line_no, *_, line in collect_sorted_rows(ingested.quarantined)
    }
    assert [
        line for _, line in sorted((loaded | quarantined).items())
    ] == VALID_LINES + DIRTY_LINES
    assert (ingested.loaded.count(), list(quarantined)) == (
        10,
        [("b.txt", 2), ("b.txt", 4)],
    )


def test_malformed_line_rejects_only_its_own_file(spark, tmp_path):
    log_dir = samples.write_log(
        tmp_path / "log", {"a.txt": VALID_LINES, "b.txt": DIRTY_LINES}
    )
    status_df = ingest_clean_files(spark, log_dir, str(tmp_path / "out"))
    assert_rows(
        status_df,
        [("a.txt", "loaded", 8, 0, None, 8), ("b.txt", "refused", 4, 2, 2, 0)],
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / ACTIONS)), "file_name"
        )
        == [("a.txt",)] * 8
    )


def test_rejected_file_does_not_block_same_name_in_another_directory(spark, tmp_path):
    for server, lines in {"web1": VALID_LINES, "web2": DIRTY_LINES}.items():
        samples.write_log(tmp_path / "log" / server, {"a.txt": lines})
    status_df = ingest_clean_files(spark, str(tmp_path / "log"), str(tmp_path / "out"))
    assert_rows(
        status_df,
        [
            ("web1/a.txt", "loaded", 8, 0, None, 8),
            ("web2/a.txt", "refused", 4, 2, 2, 0),
        ],
    )


def test_appended_log_supports_merges_and_queries(spark, tmp_path):
    store = ActionStore(spark, str(tmp_path / "actions"))
    appender = LogAppender(store, str(tmp_path / "quarantine"))
    appender.append(
        samples.write_log(
            tmp_path / "log", {"b.txt": samples.SHOP_LOG[8:], "a.txt": VALID_LINES}
        ),
        reserved=100,
    )
    assert collect_sorted_rows(store.read(), "seq") == [
        (seq,) for seq in range(101, 117)
    ]
    assert page_transitions(store.read()).count() == 10

    corrected_row = samples.action(
        102, "s1", 77, action_time="2020-07-01 10:00:02", delivered_at=datetime.now(UTC)
    )
    store.merge(samples.create_df(spark, [corrected_row], "action_deliveries"))
    assert collect_sorted_rows(page_transitions(store.read()), "seq", "flow")[:3] == [
        (101, "1->77"),
        (102, "77->3"),
        (103, "3->4"),
    ]
    assert collect_sorted_rows(store.read_with_origin(), "seq", "file_name", "line_no")[
        1
    ] == (102, "a.txt", 2)


def test_each_file_is_appended_exactly_once_after_interruption(spark, tmp_path):
    store = ActionStore(spark, str(tmp_path / "actions"))
    appender = LogAppender(store, str(tmp_path / "quarantine"))
    appender.append(samples.write_log(tmp_path / "log", {"z.txt": VALID_LINES[:1]}))
    log_dir = samples.write_log(
        tmp_path / "log", {"b.txt": DIRTY_LINES, "c.txt": ["junk"]}
    )
    with stop_while_writing("actions"), pytest.raises(Stopped):
        appender.append(log_dir)
    appender.append(log_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    appender.append(log_dir)
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected = [(1, "z.txt", 1), (2, "b.txt", 1), (3, "b.txt", 3)]
    assert (
        collect_sorted_rows(store.read_with_origin(), "seq", "file_name", "line_no")
        == expected
    )
    assert collect_sorted_rows(appender.quarantined(), "file_name", "line_no") == [
        ("b.txt", 2),
        ("b.txt", 4),
        ("c.txt", 1),
    ]


def test_append_does_not_read_already_ingested_files(spark, tmp_path):
    store = ActionStore(spark, str(tmp_path / "actions"))
    appender = LogAppender(store, str(tmp_path / "quarantine"))
    log_dir = samples.write_log(tmp_path / "log", {})
    ingested_files = [tmp_path / "log" / name for name in ("a.txt.gz", "z.txt.gz")]
    for file in ingested_files:
        file.write_bytes(gzip.compress(VALID_LINES[0].encode()))
    appender.append(log_dir)
    # Corrupt the ingested files so that any attempt to read them again fails.
    for file in ingested_files:
        file.write_text("damaged")
    appender.append(log_dir)
    appender.append(samples.write_log(tmp_path / "log", {"m.txt": VALID_LINES[:1]}))
    assert collect_sorted_rows(store.read_with_origin(), "seq", "file_name") == [
        (1, "a.txt.gz"),
        (2, "z.txt.gz"),
        (3, "m.txt"),
    ]


@pytest.mark.parametrize(
    ("reserved", "first_seq"), [(None, 8), (3, 8), (7, 8), (20, 21)]
)
def test_append_continues_seq_with_edge_case_files_and_stored_rows(
    spark, tmp_path, reserved, first_seq
):
    store = ActionStore(spark, str(tmp_path / "actions"))
    store.create(
        samples.create_df(spark, [samples.action(7, None, action_time=None)] * 2)
    )
    appender = LogAppender(store, str(tmp_path / "quarantine"))
    appender.append(samples.write_log(tmp_path / "log", {}), reserved)
    appender.append(
        samples.write_log(
            tmp_path / "log", {"m.txt": VALID_LINES[:1], "empty.txt": []}
        ),
        reserved,
    )
    new_files = {
        "a b+é%20.txt": DIRTY_LINES,
        "z #1.txt": VALID_LINES[:1],
        "_unfinished.txt": VALID_LINES,
    }
    appender.append(samples.write_log(tmp_path / "log", new_files), reserved)
    origins = [("m.txt", 1), ("a b+é%20.txt", 1), ("a b+é%20.txt", 3), ("z #1.txt", 1)]
    expected = [(7, None, None)] * 2 + [
        (seq, *origin) for seq, origin in enumerate(origins, first_seq)
    ]
    assert_rows(
        store.read_with_origin().select("seq", "file_name", "line_no"), expected
    )
    assert collect_sorted_rows(appender.quarantined(), "line_no") == [(2,), (4,)]


def test_large_append_writes_new_rows_once_without_rewriting_existing_rows(
    spark, tmp_path, as_if_huge
):
    store = ActionStore(spark, str(tmp_path / "actions"), range_rows=10)
    store.create(samples.create_df(spark, [samples.action(seq) for seq in range(1, 6)]))
    log_dir = samples.write_log(tmp_path / "log", {"a.txt": samples.SHOP_LOG})
    LogAppender(store, str(tmp_path / "quarantine")).append(log_dir)
    written_df = spark.read.parquet(
        *map(str, (tmp_path / "actions" / "00000001").rglob("*.parquet"))
    )
    appended_seqs = [(seq,) for seq in range(6, 22)]
    assert (
        collect_sorted_rows(written_df, "seq")
        == collect_sorted_rows(store.changes(0, 1), "seq")
        == appended_seqs
    )
    assert collect_sorted_rows(store.read(), "seq") == [(seq,) for seq in range(1, 22)]
    assert collect_sorted_rows(store.read(ranges=[1]), "seq") == [
        (seq,) for seq in range(10, 20)
    ]


def test_store_rejects_rows_without_integer_seq(spark, tmp_path):
    store = ActionStore(spark, str(tmp_path / "actions"))
    with pytest.raises(Exception, match="has no seq"):
        store.create(samples.create_df(spark, [samples.action(1) | {"seq": None}]))
    ingested = ingest_log(
        spark,
        samples.write_log(tmp_path / "log", {"a.txt": VALID_LINES}),
        str(tmp_path / "out"),
    )
    with pytest.raises(TypeError, match="integer seq"):
        store.create(ingested.actions)
    assert store.version is None
