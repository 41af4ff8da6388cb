"""Streaming detection of orders that were not paid in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import with_valid_time
from shoptrail.plans.joins import lookup_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.reach import Reach, day_range_from_seconds


class UnpaidOrdersStream(StreamJob):
    """Maintain a table of orders not followed by a payment from the same user within ``timeout_seconds``.

    Time is bucketed into periods of that length. An order is paid if and only if the last payment in its
    period is at or after it, or the first payment in the next period is within the timeout. Only those
    two are needed per user and period, so an order joins to one row however often its user pays. An
    order is deleted from the table when its payment arrives, no matter how late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout_seconds: int = 30 * clock.MINUTE
    ):
        super().__init__(spark, folder)
        self._wait_seconds = timeout_seconds
        schema = "user_id bigint, period bigint, first_pay bigint, last_pay bigint"
        self._payments = self._table(
            "payments", schema, range_by=day_range_from_seconds("first_pay")
        )
        schema = "seq bigint, user_id bigint, action_time string, order_category_ids string, second bigint"
        self._unpaid = self._table(
            "unpaid_orders", schema, ["seq"], day_range_from_seconds("second")
        )

    def result(self) -> DataFrame:
        return self._unpaid.read().drop("second")

    def _prepare(self, source: DataFrame) -> DataFrame:
        orders_and_payments = with_valid_time(
            source.filter(fields.is_order() | fields.is_payment())
        )
        is_order = fields.is_order().alias("is_order")
        return orders_and_payments.select(
            "seq", "user_id", "action_time", "order_category_ids", "second", is_order
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch, second = checkpoint(batch), col("second")
        period = clock.period_index(second, self._wait_seconds).alias("period")
        payments = batch.filter(~col("is_order")).groupBy("user_id", period)
        self._payments.upsert(
            batch_id,
            payments.agg(
                F.min(second).alias("first_pay"), F.max(second).alias("last_pay")
            ),
        )

        scope = Reach.of(
            batch, "user_id", "second", self._wait_seconds, self._wait_seconds
        )
        stored_unpaid = self._unpaid.read(batch_id - 1, scope.owners, scope.days)
        orders = (
            batch.filter("is_order")
            .drop("is_order")
            .withColumn("is_listed", lit(False))
        )
        orders = orders.unionByName(stored_unpaid.withColumn("is_listed", lit(True)))
        payment_bounds = self._cover(
            self._payments.read(batch_id, scope.owners, scope.days)
        )
        is_paid = coalesce(
            (second <= col("paid_until")) | (second >= col("paid_from")), lit(False)
        )
        joined = lookup_join(
            orders.select("*", period), payment_bounds, ["user_id", "period"], "left"
        )
        self._unpaid.upsert(
            batch_id, joined.filter(is_paid == col("is_listed")), remove_when=is_paid
        )

    def _cover(self, payments: DataFrame) -> DataFrame:
        """Compute bounds per user and period: orders up to ``paid_until`` or from ``paid_from`` onward are paid."""
        is_same_period = col("periods_back") == 0
        return (
            payments.withColumn("periods_back", explode(lit([0, 1])))
            .groupBy("user_id", (col("period") - col("periods_back")).alias("period"))
            .agg(
                F.max(when(is_same_period, col("last_pay"))).alias("paid_until"),
                F.min(
                    when(~is_same_period, col("first_pay") - self._wait_seconds)
                ).alias("paid_from"),
            )
        )
