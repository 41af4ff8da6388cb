"""Category popularity rankings, overall and by city, and the top products within the top categories."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    when,
)

from shoptrail.functions import fields
from shoptrail.operators.actions import explode_categories
from shoptrail.plans.joins import lookup_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.portions import aggregate_in_chunks
from shoptrail.plans.ranking import rank_all, top_overall, top_per_group

DEFAULT_TOP_N = 10
ACTION_TYPE_BY_COUNT_COLUMN = {
    "click_count": fields.CLICK,
    "order_count": fields.ORDER,
    "pay_count": fields.PAY,
}
COUNT_COLUMNS = list(ACTION_TYPE_BY_COUNT_COLUMN)
CATEGORY_COUNTS_SCHEMA = (
    "category_id string, click_count bigint, order_count bigint, pay_count bigint"
)
TOP_CATEGORIES_SCHEMA = f"category_rank int, {CATEGORY_COUNTS_SCHEMA}"


def event_count_aggs(weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions that count clicks, orders and payments from ``action_type``."""
    return [
        F.sum(when(col("action_type") == action_type, weight).otherwise(0)).alias(name)
        for name, action_type in ACTION_TYPE_BY_COUNT_COLUMN.items()
    ]


def sum_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated click, order and payment counts."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def popularity_order(id_column: str = "category_id") -> list[Column]:
    """Return the sort keys: clicks, orders and payments descending, with the string id as tiebreaker."""
    return [*(-col(name) for name in COUNT_COLUMNS), col(id_column)]


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Count events per category and action type."""
    return (
        explode_categories(actions)
        .groupBy("category_id", "action_type")
        .agg(count("*").alias("event_count"))
    )


def pivot_action_counts(action_counts: DataFrame) -> DataFrame:
    """Pivot :func:`category_action_counts` to one row per category; missing counts are 0."""
    return action_counts.groupBy("category_id").agg(
        *event_count_aggs(col("event_count"))
    )


def category_counts(
    actions: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Count clicks, orders and payments per category and ``by`` group, weighting each row by ``weight``."""
    return (
        explode_categories(actions)
        .groupBy(*by, "category_id")
        .agg(*event_count_aggs(weight))
    )


def rank_categories(
    counts: DataFrame, n: int = DEFAULT_TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Rank category counts by popularity and keep the top ``n`` rows per ``by`` group."""
    if by:
        top_n = top_per_group(counts, by, popularity_order(), n, "category_rank")
    else:
        top_n = top_overall(counts, popularity_order(), n, "category_rank")
    return top_n.select(*by, "category_rank", "category_id", *COUNT_COLUMNS)


def top_categories(actions: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` most popular categories with their rank and counts."""
    return rank_categories(category_counts(actions), n)


def top_category_ids(actions: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top categories' numeric ids for joining to clicks: at most ``n`` rows, with a broadcast hint."""
    return to_click_category_lookup(top_categories(actions, n))


def to_click_category_lookup(top_n: DataFrame) -> DataFrame:
    """Convert a top-N ranking to a broadcast lookup of numeric ``category_id`` and ``category_rank``.

    An id that occurs only in order lists, such as ``01``, becomes null and so matches no click in a join.
    """
    numeric_id = fields.parse_plain_id(col("category_id"))
    return broadcast(top_n.select(numeric_id.alias("category_id"), "category_rank"))


def category_metrics(actions: DataFrame) -> DataFrame:
    """Return every category with its counts and overall rank."""
    return rank_all(category_counts(actions), [], popularity_order(), "category_rank")


def city_top_categories(actions: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each city's top categories with their ``overall_rank``. A null city forms its own group."""
    counts = checkpoint(category_counts(actions, ["city_id"]))
    overall = rank_all(
        counts.groupBy("category_id").agg(*sum_count_aggs()),
        [],
        popularity_order(),
        "overall_rank",
    )
    city_top_n = rank_categories(counts, n, ["city_id"])
    joined = lookup_join(
        city_top_n, overall.select("category_id", "overall_rank"), ["category_id"]
    )
    return joined.select(*city_top_n.columns, "overall_rank")


def category_drilldown(actions: DataFrame) -> DataFrame:
    """Build a cube of counts and distinct sessions over date, city and category.

    ``grain`` encodes the grouping set with the letters ``dck`` and a dash for each rolled-up column,
    which distinguishes a subtotal from an actual null city.
    """
    dim_codes = {"action_date": "d", "city_id": "c", "category_id": "k"}
    grains = [
        "".join(grain)
        for grain in product(*(f"{code}-" for code in dim_codes.values()))
    ]
    cube_keys = [
        when(col("grain").contains(code), col(name)).alias(name)
        for name, code in dim_codes.items()
    ]

    def cube_by_session(events: DataFrame) -> DataFrame:
        base_counts = events.groupBy("session_id", *dim_codes).agg(*event_count_aggs())
        exploded = base_counts.withColumn("grain", explode(lit(grains)))
        return exploded.groupBy("session_id", "grain", *cube_keys).agg(
            *sum_count_aggs()
        )

    per_session = aggregate_in_chunks(
        explode_categories(actions), ["session_id"], ["seq"], cube_by_session
    )
    return per_session.groupBy("grain", *dim_codes).agg(
        *sum_count_aggs(), count("session_id").alias("sessions")
    )


def top_products_in_top_categories(
    actions: DataFrame,
    n_categories: int = DEFAULT_TOP_N,
    n_products: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each top category's most popular products. Category and product lists are zipped by position."""
    pairs = arrays_zip(
        fields.category_items().alias("category_id"),
        fields.product_items().alias("product_id"),
    )
    top_ids = broadcast(top_categories(actions, n_categories).select("category_id"))
    counts = (
        actions.select(fields.action_type().alias("action_type"), inline(pairs))
        .filter(col("product_id").isNotNull())
        .join(top_ids, "category_id", "left_semi")
        .groupBy("category_id", "product_id")
        .agg(*event_count_aggs())
    )
    ranked = top_per_group(
        counts,
        ["category_id"],
        popularity_order("product_id"),
        n_products,
        "product_rank",
    )
    return ranked.select("category_id", "product_rank", "product_id", *COUNT_COLUMNS)
