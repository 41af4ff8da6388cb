"""Streaming jobs produce exact results despite out-of-order edge-case rows and mid-batch failures."""

from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.operators.conversion import page_conversion, surroundings
from shoptrail.queries.deliveries import WINNING_DELIVERIES_SQL
from shoptrail.queries.leaderboards import TOP_SESSIONS_IN_TOP_CATEGORIES_SQL
from shoptrail.streaming.conversion import PageConversionStream
from shoptrail.streaming.counters import BurstAlertsStream, HourlyClicksStream
from shoptrail.streaming.deliveries import DeliveryUpsertStream
from shoptrail.streaming.orders import UnpaidOrdersStream
from shoptrail.streaming.rankings import (
    TopCategoriesStream,
    TopSessionsStream,
    TrendingCategoriesStream,
)
from shoptrail.streaming.reach import Reach
from shoptrail.streaming.visits import UserVisitsStream
from tests import samples
from tests.brute_force import group_by, kind, filter_valid_times
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.interruptions import stop_while_writing
from tests.samples import action
from tests.test_core_reports import SHOP_CATEGORIES

EDGE_CASE_ROWS = samples.odd_tables()["visit_actions"]
HALF_HOUR = timedelta(minutes=30)


class FileStreamHarness:
    """Writes input files for a streaming job and restarts the job for each file."""

    def __init__(self, spark, base_dir, job_type, table="visit_actions", **options):
        self.job = job_type(spark, str(base_dir / "job"), **options)
        self.inbox = base_dir / "inbox"
        self.table = table
        self.files = 0

    def send(self, rows):
        self.files += 1
        samples.write_file(self.inbox / f"{self.files}.parquet", rows, self.table)
        return self.resume()

    def resume(self):
        self.job.watch(str(self.inbox)).awaitTermination()
        return self.job.result()

    def send_with_a_stop(self, rows, last_table):
        """Send rows in two batches, fail the second while it writes its last table, then resume."""
        self.send(rows[: len(rows) // 2])
        with stop_while_writing(last_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            self.send(rows[len(rows) // 2 :])
        return self.resume()


def count_click_rows(rows):
    return sum(kind(row) == "click" for row in rows)


def test_top_categories_are_published_after_each_batch_of_files(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, TopCategoriesStream, n=1)
    # The malformed line is synthetic test data.
    samples.write_log(harness.inbox, {"a.txt": [*samples.SHOP_LOG[:6], "junk"]})
    assert_rows(harness.resume(), [(1, "1", 2, 1, 1)])
    samples.write_log(harness.inbox, {"b.txt": ["", *samples.SHOP_LOG[6:]]})
    with stop_while_writing("top_categories"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        harness.resume()
    assert_rows(harness.resume(), SHOP_CATEGORIES[:1])
    quarantined = collect_sorted_rows(
        harness.job.quarantined(), "file_name", "line_no", "raw_line"
    )
    assert quarantined == [("a.txt", 7, "junk"), ("b.txt", 1, "")]


def test_top_sessions_match_batch_report(spark, tmp_path, odd_dir):
    result = FileStreamHarness(spark, tmp_path, TopSessionsStream).send_with_a_stop(
        EDGE_CASE_ROWS, "top_sessions"
    )
    assert_matches_sql(result, TOP_SESSIONS_IN_TOP_CATEGORIES_SQL, odd_dir)


def test_new_top_category_includes_clicks_from_earlier_batches(spark, tmp_path):
    def make_clicks(*pairs):
        return [
            action(seq, session, click_category_id=category)
            for seq, (session, category) in enumerate(pairs)
        ]

    harness = FileStreamHarness(
        spark, tmp_path, TopSessionsStream, categories=1, sessions=1
    )
    assert_rows(
        harness.send(make_clicks(("a", 1), ("a", 1), ("b", 2), ("c", 2))),
        [(1, 1, "a", 2)],
    )
    assert_rows(harness.send(make_clicks(("c", 2))), [(2, 1, "c", 2)])


def test_conversion_matches_batch_report(spark, tmp_path, odd_actions, as_if_huge):
    result = FileStreamHarness(spark, tmp_path, PageConversionStream).send_with_a_stop(
        EDGE_CASE_ROWS, "hops"
    )
    assert_rows(
        result, collect_sorted_rows(page_conversion(odd_actions).drop("rate_pct"))
    )


def test_late_row_between_two_pages_retracts_their_transition(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, PageConversionStream)
    early_rows = [
        action(seq, page_id=page, second=seq) for seq, page in enumerate([3, 9, 4, 1])
    ]
    assert collect_sorted_rows(
        harness.send([*early_rows, action(5, page_id=2, second=90_000)]), "flow"
    ) == [("1->2",)]
    assert (
        collect_sorted_rows(harness.send([action(6, page_id=9, second=50_000)]), "flow")
        == []
    )


def test_hourly_window_accepts_late_clicks_within_two_hour_watermark(spark, tmp_path):
    def make_click(seq, time):
        return action(seq, action_time=time, click_category_id=1)

    harness = FileStreamHarness(spark, tmp_path, HourlyClicksStream)
    harness.send(
        [
            make_click(1, "1969-12-31 22:10:00"),
            make_click(2, "2024-03-10 02:10:00"),
            make_click(3, "2024-03-10 04:59:59"),
        ]
    )
    with stop_while_writing("hourly_clicks"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        harness.send(
            [
                make_click(4, "2024-03-10 02:59:59"),
                action(5, action_time="2024-03-10 05:00:00"),
                make_click(6, "null"),
            ]
        )
    harness.resume()
    result = harness.send(
        [make_click(7, "2024-03-10 02:30:00"), make_click(8, "2024-03-10 03:00:00")]
    )
    clicks_by_hour = {
        "1969-12-31 22": 1,
        "2024-03-10 02": 2,
        "2024-03-10 03": 1,
        "2024-03-10 04": 1,
    }
    assert_rows(
        result, [(f"{hour}:00:00", 1, count) for hour, count in clicks_by_hour.items()]
    )


def test_trending_categories_include_late_clicks(spark, tmp_path):
    clicks = [
        (row["time"], row["click_category_id"])
        for row in filter_valid_times(EDGE_CASE_ROWS)
        if kind(row) == "click"
    ]
    counts = Counter(
        (
            str(
                time.replace(second=0)
                - timedelta(minutes=time.minute % 15 + offset_minutes)
            ),
            category,
        )
        for time, category in clicks
        for offset_minutes in (0, 15, 30, 45)
    )
    rankings = group_by(
        sorted(counts, key=lambda key: (-counts[key], key[1])), lambda key: key[0]
    ).values()
    expected = [
        (key[0], rank, key[1], counts[key])
        for keys in rankings
        for rank, key in enumerate(keys[:3], 1)
    ]
    assert_rows(
        FileStreamHarness(spark, tmp_path, TrendingCategoriesStream).send_with_a_stop(
            EDGE_CASE_ROWS, "trending"
        ),
        expected,
    )


def test_burst_counts_accumulate_across_batches(spark, tmp_path):
    rows_by_session_minute = group_by(
        filter_valid_times(EDGE_CASE_ROWS),
        lambda row: (row["session_id"], str(row["time"].replace(second=0))),
    )
    expected = [
        (*key, len(rows), count_click_rows(rows))
        for key, rows in rows_by_session_minute.items()
        if len(rows) >= 12
    ]
    assert len(expected) > 3
    assert_rows(
        FileStreamHarness(
            spark, tmp_path, BurstAlertsStream, min_actions=12
        ).send_with_a_stop(EDGE_CASE_ROWS, "alerts"),
        expected,
    )


def test_visits_match_brute_force_sessionization(spark, tmp_path, as_if_huge):
    visits = []
    for row in sorted(
        filter_valid_times(EDGE_CASE_ROWS),
        key=lambda row: (row["user_id"], row["time"]),
    ):
        prev_row = visits[-1][-1] if visits else None
        if (
            prev_row
            and prev_row["user_id"] == row["user_id"]
            and row["time"] - prev_row["time"] <= HALF_HOUR
        ):
            visits[-1].append(row)
        else:
            visits.append([row])
    expected = [
        (
            rows[0]["user_id"],
            rows[0]["action_time"],
            rows[-1]["action_time"],
            len(rows),
            count_click_rows(rows),
        )
        for rows in visits
    ]
    assert_rows(
        FileStreamHarness(spark, tmp_path, UserVisitsStream).send_with_a_stop(
            EDGE_CASE_ROWS, "visits"
        ),
        expected,
    )


def test_late_row_merges_two_visits(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, UserVisitsStream)
    assert (
        harness.send(
            [action(1, second=0), action(2, second=3600), action(3, second=5401)]
        ).count()
        == 3
    )
    expected = [("2024-03-10 01:30:00", 3), ("2024-03-10 03:00:01", 1)]
    assert (
        collect_sorted_rows(
            harness.send([action(4, second=1800)]), "visit_start", "actions"
        )
        == expected
    )


def test_unpaid_orders_match_brute_force_payment_search(spark, tmp_path, as_if_huge):
    rows = [row | {"user_id": row["seq"] % 60} for row in EDGE_CASE_ROWS]
    payments_by_user = group_by(
        (row for row in filter_valid_times(rows) if kind(row) == "pay"),
        lambda row: row["user_id"],
    )
    expected = [
        (row["seq"], row["user_id"], row["action_time"], row["order_category_ids"])
        for row in filter_valid_times(rows)
        if kind(row) == "order"
        and not any(
            timedelta() <= payment["time"] - row["time"] <= HALF_HOUR
            for payment in payments_by_user[row["user_id"]]
        )
    ]
    assert_rows(
        FileStreamHarness(spark, tmp_path, UnpaidOrdersStream).send_with_a_stop(
            rows, "unpaid_orders"
        ),
        expected,
    )


def test_late_arriving_payment_retracts_unpaid_order(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, UnpaidOrdersStream)
    assert (
        harness.send(
            [action(seq, order_category_ids="1") for seq in (99, 100, 1900, 1901)]
        ).count()
        == 4
    )
    assert collect_sorted_rows(
        harness.send([action(5000, second=1900, pay_category_ids="2")]), "seq"
    ) == [(99,), (1901,)]


def test_clock_reset_does_not_select_all_history_days(spark):
    seconds_per_day = 86_400
    history_df = spark.range(20_000).selectExpr(
        "1L AS user_id", f"id * {seconds_per_day} + 100 AS second"
    )
    batch_df = history_df.filter(
        f"second < {seconds_per_day} OR second > 19980 * {seconds_per_day}"
    )
    assert Reach.of(batch_df, "user_id", "second", 1800, 1800).days == {
        -1,
        0,
        *range(19_979, 20_000),
    }


@pytest.mark.parametrize("days", [3, 60])
def test_rows_paired_per_batch_do_not_grow_with_history(spark, tmp_path, days):
    harness = FileStreamHarness(spark, tmp_path, PageConversionStream)
    row_counts = []

    def record_row_counts(history_df, changed_df):
        neighbours_df = surroundings(history_df, changed_df)
        row_counts.append((history_df.count(), neighbours_df.count()))
        return neighbours_df

    session_hours = [
        (session, hour)
        for session in ("crawler", "other")
        for hour in range(0, 24 * days, 2)
    ]
    harness.send(
        [
            action(seq, session, second=3600 * hour)
            for seq, (session, hour) in enumerate(session_hours)
        ]
    )
    with mock.patch("shoptrail.streaming.conversion.surroundings", record_row_counts):
        result = harness.send([action(-1, "crawler", page_id=2, second=3600 * 31)])
    assert row_counts == [(3 * 12, 2)]
    assert collect_sorted_rows(result, "flow", "transitions", "visits") == [
        ("1->2", 1, 24 * days)
    ]


def test_conversion_neighbour_lookup_skips_first_batch_and_does_not_reread_files(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, PageConversionStream)
    files_read = []

    def record_input_files(history_df, changed_df):
        neighbours_df = surroundings(history_df, changed_df)
        files_read.append(changed_df.inputFiles() + neighbours_df.inputFiles())
        return neighbours_df

    with mock.patch("shoptrail.streaming.conversion.surroundings", record_input_files):
        harness.send([action(1), action(3, page_id=3)])
        result = harness.send([action(2, page_id=2)])
    assert files_read == [[]]
    assert collect_sorted_rows(result, "flow", "transitions", "visits") == [
        ("1->2", 1, 1),
        ("2->3", 1, 1),
    ]


def test_conversion_counts_duplicates_and_rows_with_nulls(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, PageConversionStream)
    null_session_rows = [action(4, None), action(5, None, page_id=2), action(6, None)]
    harness.send(
        [
            action(1),
            action(1),
            action(3, page_id=3),
            *null_session_rows,
            action(7, "t", action_time=None),
        ]
    )
    late_rows = [
        action(2, page_id=2),
        action(2, page_id=2),
        action(8, None, page_id=2),
        action(9, "t", page_id=2),
    ]
    result = harness.send(
        [*late_rows, action(10, "t", page_id=None), action(11, "t", page_id=3)]
    )
    assert collect_sorted_rows(result, "flow", "transitions", "visits") == [
        ("1->2", 2, 5),
        ("2->3", 1, 5),
    ]


def test_new_row_extends_multi_day_visit(spark, tmp_path, as_if_huge):
    harness = FileStreamHarness(spark, tmp_path, UserVisitsStream)
    harness.send([action(seq, second=1800 * seq) for seq in range(200)])
    assert collect_sorted_rows(
        harness.send([action(200, second=1800 * 200)]), "actions"
    ) == [(201,)]


def test_state_store_uses_rocksdb_without_changing_session_config(spark, tmp_path):
    FileStreamHarness(spark, tmp_path, BurstAlertsStream).send([action(1)])
    assert "RocksDB" in (tmp_path / "job" / "progress" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "job_type",
    [PageConversionStream, UserVisitsStream, UnpaidOrdersStream, TopSessionsStream],
)
def test_empty_batch_leaves_result_unchanged(spark, tmp_path, job_type):
    harness = FileStreamHarness(spark, tmp_path, job_type)
    before = collect_sorted_rows(
        harness.send(
            [
                action(1, click_category_id=1),
                action(2, page_id=2, order_category_ids="1"),
            ]
        )
    )
    assert collect_sorted_rows(harness.send([])) == before != []


def test_upsert_keeps_winning_delivery_per_action(spark, tmp_path, odd_dir):
    rows = samples.odd_tables()["action_deliveries"]
    harness = FileStreamHarness(
        spark, tmp_path, DeliveryUpsertStream, "action_deliveries"
    )
    harness.send_with_a_stop(rows, "actions")
    assert_matches_sql(harness.send(rows[:100]), WINNING_DELIVERIES_SQL, odd_dir)
