"""Base views of the action table, shared by the analyses.

An action table has the 13 log fields and ``seq``, any orderable column that is unique per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, size

from shoptrail.functions import clock, fields
from shoptrail.plans.sequences import Sequences
from shoptrail.plans.skew import View, whole

SESSION_ORDER = ("action_time", "seq")


def in_session_order(actions: DataFrame, view: View = whole) -> Sequences:
    """Order each session's actions, or those in a view, by raw ``action_time`` and then by arrival order."""
    return Sequences.of(actions, ["session_id"], SESSION_ORDER, view)


def with_valid_date(actions: DataFrame) -> DataFrame:
    """Keep actions with a valid ``action_date`` and add the parsed date as ``report_date``."""
    return actions.withColumn("report_date", clock.parse_date()).filter(
        col("report_date").isNotNull()
    )


def with_valid_time(actions: DataFrame) -> DataFrame:
    """Keep actions with a valid ``action_time`` and add it in epoch seconds as ``second``."""
    return actions.filter(clock.is_valid_time()).withColumn(
        "second", clock.to_seconds()
    )


def filter_clicks(actions: DataFrame) -> DataFrame:
    """Keep click actions and add a numeric ``category_id``."""
    return actions.filter(fields.is_click()).withColumn(
        "category_id", col("click_category_id")
    )


def product_clicks(actions: DataFrame) -> DataFrame:
    """Keep clicks that reference a product and add numeric ``category_id`` and ``product_id`` columns."""
    return (
        filter_clicks(actions)
        .filter(fields.is_product_click())
        .withColumn("product_id", col("click_product_id"))
    )


def explode_categories(actions: DataFrame) -> DataFrame:
    """Explode each action into one row per category, adding ``action_type``, ``item_no`` and ``category_id``.

    The category id stays an unparsed string because the lists can contain non-numeric items.
    """
    items = posexplode(fields.category_items()).alias("item_no", "category_id")
    events = actions.withColumn("action_type", fields.action_type()).select("*", items)
    return events.withColumn("item_no", col("item_no") + 1)


def classify_actions(actions: DataFrame) -> DataFrame:
    """Return each action's type and the number of categories it counts toward."""
    return actions.select(
        "seq",
        fields.action_type().alias("action_type"),
        size(fields.category_items()).alias("category_count"),
    )


def category_events(actions: DataFrame) -> DataFrame:
    """Return one row per click and per item of an order or payment."""
    return explode_categories(actions).select(
        "seq", "item_no", "session_id", "action_type", "category_id"
    )


def order_categories(actions: DataFrame) -> DataFrame:
    """Return one row per category listed in an order, including duplicates."""
    return _explode_category_list(
        actions.filter(fields.is_order()), "order_category_ids"
    )


def pay_categories(actions: DataFrame) -> DataFrame:
    """Return one row per category listed in a payment, including duplicates."""
    return _explode_category_list(
        actions.filter(fields.is_payment()), "pay_category_ids"
    )


def _explode_category_list(actions: DataFrame, list_column: str) -> DataFrame:
    items = posexplode(fields.list_items(list_column)).alias("item_no", "category_id")
    return actions.select("seq", "session_id", items).withColumn(
        "item_no", col("item_no") + 1
    )
