"""Tests for the three core reports, using small logs with hand-computed expected results."""

import pytest

from shoptrail.operators.categories import top_categories
from shoptrail.operators.conversion import daily_page_conversion, page_conversion
from tests.compare import assert_rows, collect_sorted_rows
from tests.conftest import settings

SHOP_CATEGORIES = [
    (1, "2", 3, 2, 1),
    (2, "1", 3, 1, 1),
    (3, "3", 1, 1, 0),
    (4, "6", 0, 0, 1),
]
SHOP_SESSIONS = [
    (1, 1, "s1", 2),
    (1, 2, "s2", 1),
    (2, 1, "s2", 2),
    (2, 2, "s4", 1),
    (3, 1, "s3", 1),
]
SHOP_CONVERSION = [
    ("1->2", 1, 2, 2, 6, 1 / 3, "33.33%"),
    ("2->3", 2, 3, 2, 5, 0.4, "40.00%"),
    ("3->4", 3, 4, 1, 2, 0.5, "50.00%"),
    ("4->5", 4, 5, 1, 1, 1.0, "100.00%"),
]


def test_results_do_not_depend_on_partitioning(spark, odd_actions, as_if_huge):
    expected = collect_sorted_rows(page_conversion(odd_actions))
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert_rows(page_conversion(odd_actions.repartition(5, "user_id")), expected)
