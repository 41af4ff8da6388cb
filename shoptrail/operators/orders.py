"""Match orders to preceding clicks and subsequent payments across a user's sessions.

Both are as-of joins. Orders and candidate actions are sorted into one sequence per user and item,
and the nearest match is forward-filled, so the work stays linear even for very active users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
)

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import with_valid_time
from shoptrail.plans.sequences import Sequences, running_last


def order_click_attribution(
    actions: DataFrame, max_lag_seconds: int = 7 * clock.DAY
) -> DataFrame:
    """Attribute each ordered product to the user's last click on it at or before the order time.

    The click columns are null if there is no such click within ``max_lag_seconds``.
    """
    clicks_and_orders = actions.filter(fields.is_product_click() | fields.is_order())
    products = array_distinct(array_remove(fields.product_items(), ""))
    orders = _join_nearest_action(
        clicks_and_orders,
        products,
        struct("seq", "second", "session_id"),
        col("second"),
    )
    click = when(
        col("second") - col("nearest.second") <= max_lag_seconds, col("nearest")
    )
    return orders.select(
        col("seq").alias("order_seq"),
        col("item").alias("product_id"),
        click["seq"].alias("click_seq"),
        (col("second") - click["second"]).alias("lag_seconds"),
        (click["session_id"] == col("session_id")).alias("same_session"),
    )


def order_payment_delays(
    actions: DataFrame, max_delay_seconds: int = clock.DAY
) -> DataFrame:
    """Compute order counts, abandonment rate and mean payment delay per category.

    An order counts as paid if the same user pays within ``max_delay_seconds``.
    """
    orders_and_payments = actions.filter(fields.is_order() | fields.is_payment())
    categories = array_distinct(fields.category_items())
    orders = _join_nearest_action(
        orders_and_payments, categories, col("second"), -col("second")
    )
    raw_delay = col("nearest") - col("second")
    delay = when(raw_delay <= max_delay_seconds, raw_delay)
    return orders.groupBy(col("item").alias("category_id")).agg(
        count("*").alias("orders_placed"),
        count(delay).alias("orders_paid"),
        (count_if(delay.isNull()) / count("*")).alias("abandon_rate"),
        avg(delay).alias("mean_delay_seconds"),
    )


def _join_nearest_action(
    actions: DataFrame, items: Column, match_value: Column, sort_key: Column
) -> DataFrame:
    """Return one row per order and ``item``, matched to the nearest non-order action for that user and item.

    ``nearest`` holds the ``match_value`` of the last action whose ``sort_key`` is at most the order's. Pass the
    time for a backward match or the negated time for a forward match. Actions without a valid time are excluded.
    """

    def prepare_events(df: DataFrame) -> DataFrame:
        flagged = with_valid_time(df).withColumns(
            {"is_order": fields.is_order(), "direction": sort_key}
        )
        return flagged.withColumn("item", explode(items))

    sequences = Sequences.of(
        actions, ["user_id", "item"], ["direction", "is_order", "seq"], prepare_events
    )
    return sequences.with_earlier(
        nearest=running_last(when(~col("is_order"), match_value))
    ).rows.filter("is_order")
