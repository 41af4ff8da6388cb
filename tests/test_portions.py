"""Tests that high-cardinality aggregations scale to larger tables by increasing task count, not task size."""

import re

import pytest

from shoptrail.operators import categories, conversion, journeys, quality, sessions
from shoptrail.plans.portions import CHUNK_ROWS_SETTING
from tests import samples
from tests.compare import assert_rows
from tests.conftest import settings

ROWS, PORTION_ROWS = 600, 5


@pytest.fixture
def actions(spark, as_if_huge):
    """Yield 100 sessions of three duplicate clicks each, plus one crawler session with 300 clicks."""
    session_ids = [
        f"s{seq // 3}" if seq < ROWS // 2 else "crawler" for seq in range(ROWS)
    ]
    rows = [
        samples.action(seq, session_id, second=0, click_category_id=7)
        for seq, session_id in enumerate(session_ids)
    ]
    with settings(spark, {CHUNK_ROWS_SETTING: PORTION_ROWS}):
        yield samples.create_df(spark, rows)


def get_chunk_shuffle_keys(df):
    """Return the last partition key of each shuffle that repartitions the rows into chunks."""
    num_chunks = max(
        ROWS // PORTION_ROWS, df.sparkSession.sparkContext.defaultParallelism
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(rf"(\w+)#\d+L?, {num_chunks}\), REPARTITION_BY_NUM", plan))


def test_page_sequences_are_counted_in_chunks(actions):
    result = journeys.top_page_sequences(actions)
    assert get_chunk_shuffle_keys(result) == {"session_id", "_slice"}
    assert_rows(
        result.select("run_length", "occurrences", "sessions"),
        [(3, 398, 101), (4, 297, 1), (5, 296, 1)],
    )


def test_distinct_sessions_per_subtotal_are_counted_in_chunks(actions):
    result = categories.category_drilldown(actions)
    assert get_chunk_shuffle_keys(result) == {"session_id", "seq"}
    grains = ["dck", "dc-", "d-k", "d--", "-ck", "-c-", "--k", "---"]
    assert_rows(
        result.select("grain", "click_count", "sessions"),
        [(grain, ROWS, 101) for grain in grains],
    )


def test_actions_are_deduplicated_in_chunks(actions):
    result = quality.dedup_actions(actions)
    assert get_chunk_shuffle_keys(result) == {"city_id", "seq"}
    assert_rows(
        result.select("seq", "copies"),
        [*((seq, 3) for seq in range(0, 300, 3)), (300, 300)],
    )


def test_sessions_are_aggregated_in_chunks(actions):
    result = sessions.session_summary(actions)
    assert get_chunk_shuffle_keys(result) == {"session_id", "seq"}
    expected = [("crawler", 300, 1), *((f"s{index}", 3, 1) for index in range(100))]
    assert_rows(result.select("session_id", "actions", "distinct_pages"), expected)


def test_transition_count_deltas_are_computed_in_chunks(actions):
    result = conversion.hop_count_changes(
        actions.filter("seq < 30"), actions.filter("seq >= 30"), [1, 1]
    )
    assert get_chunk_shuffle_keys(result) == {"sign", "_slice"}
    assert_rows(result, [(1, 1, 90 * 2 + 299 - 10 * 2, 570 - 30)])
