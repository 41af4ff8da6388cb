"""Data quality checks for duplicate, invalid and late-arriving actions that would silently distort reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    greatest,
    inline,
    lit,
    size,
    struct,
    substring,
    when,
)

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import with_valid_time
from shoptrail.plans.portions import aggregate_in_chunks
from shoptrail.plans.sequences import Sequences, running_max
from shoptrail.sources.schema import FIELD_NAMES

# Inclusive upper bound of each lateness band, in seconds. Larger values are labeled "longer".
LATENESS_BANDS = {
    "in_order": 0,
    "minute": clock.MINUTE,
    "quarter_hour": 15 * clock.MINUTE,
    "two_hours": 2 * clock.HOUR,
    "day": clock.DAY,
}


def dedup_actions(actions: DataFrame) -> DataFrame:
    """Deduplicate on all 13 source fields, keeping the earliest ``seq`` and counting occurrences in ``copies``."""
    agg_exprs = F.min("seq").alias("seq"), count("*").alias("copies")
    deduped = aggregate_in_chunks(
        actions,
        FIELD_NAMES,
        ["seq"],
        lambda df: df.groupBy(*FIELD_NAMES).agg(*agg_exprs),
    )
    return deduped.select("seq", *FIELD_NAMES, "copies")


def action_quality_audit(actions: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check per raw ``action_date``. A row can fail several checks."""
    type_flags = [
        fields.is_click(),
        fields.has_text("order_category_ids"),
        fields.has_text("pay_category_ids"),
    ]
    has_lists = fields.is_order() | fields.is_payment()
    categories = fields.category_items()
    violations = {
        "bad_time": ~clock.is_valid_time(),
        "date_mismatch": (substring("action_time", 1, 10) != col("action_date"))
        & clock.is_valid_time(),
        "no_session": fields.is_placeholder_session(),
        "no_city": col("city_id").isNull(),
        "mixed_kinds": sum(flag.cast("int") for flag in type_flags) > 1,
        "no_product": fields.is_click() & ~fields.is_product_click(),
        "odd_category": has_lists
        & exists(categories, lambda item: ~item.rlike(r"\A[1-9][0-9]*\z")),
        "uneven_lists": has_lists & (size(categories) != size(fields.product_items())),
    }
    violation_counts = [
        count_if(condition).alias(name) for name, condition in violations.items()
    ]
    return actions.groupBy("action_date").agg(
        count("*").alias("actions"), *violation_counts
    )


def late_arrival_profile(actions: DataFrame) -> DataFrame:
    """Summarize actions by lateness band, measured against the maximum event time of earlier arrivals."""
    arrivals = Sequences.of(actions, [], ["seq"], with_valid_time).with_earlier(
        latest=running_max(col("second"))
    )
    lateness = greatest(col("latest") - col("second"), lit(0))
    band = coalesce(
        *(when(lateness <= limit, name) for name, limit in LATENESS_BANDS.items()),
        lit("longer")
    )
    band_stats = arrivals.rows.groupBy(band.alias("band")).agg(
        count("*").alias("actions"), F.max(lateness).alias("max_late_seconds")
    )
    with_total = band_stats.agg(
        F.sum("actions").alias("total"), collect_list(struct("*")).alias("bands")
    )
    return with_total.select("total", inline("bands")).select(
        "band",
        "actions",
        (col("actions") / col("total")).alias("action_share"),
        "max_late_seconds",
    )
