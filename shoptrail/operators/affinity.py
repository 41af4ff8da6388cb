"""Affinity analysis: audience overlap between categories, and items that co-occur in orders."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    when,
)

from shoptrail.functions import fields
from shoptrail.operators.actions import filter_clicks
from shoptrail.operators.categories import DEFAULT_TOP_N
from shoptrail.plans.joins import salted_join, tiled_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.overlap import distinct_sets, count_cooccurrences
from shoptrail.plans.patterns import frequent_subsequences
from shoptrail.plans.ranking import top_per_group
from shoptrail.plans.skew import find_heavy_groups

MAX_SHORT_BASKET_SIZE = 16

_PAIR_KEY = ["product_a", "product_b"]


def category_audience_overlap(actions: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each category's ``n`` most similar categories by the Jaccard index of their clicking sessions."""
    audiences = filter_clicks(actions).select(
        col("session_id").alias("group"), col("category_id").alias("item")
    )
    sets = distinct_sets(audiences)
    sizes = (
        sets.select(explode("items").alias("item"), "count")
        .groupBy("item")
        .agg(F.sum("count").alias("size"))
    )
    # A category pairs with each other category at most once, so neither join has a skewed key.
    pairs = (
        count_cooccurrences(sets)
        .join(sizes.toDF("other", "other_size"), "other")
        .join(sizes, "item")
    )
    pairs = pairs.withColumn(
        "jaccard", col("shared") / (col("size") + col("other_size") - col("shared"))
    )
    return top_per_group(
        pairs, ["item"], [-col("jaccard"), col("other")], n, "overlap_rank"
    ).select(
        col("item").alias("category_id"),
        "overlap_rank",
        col("other").alias("other_category_id"),
        col("shared").alias("shared_sessions"),
        "jaccard",
    )


def frequent_category_sets(
    actions: DataFrame, min_support: Fraction = Fraction(1, 500), min_baskets: int = 5
) -> DataFrame:
    """Mine frequent category itemsets of any size from orders."""
    baskets = _build_baskets(actions, "order_category_ids").select("items")
    basket_count = baskets.count()
    itemsets = frequent_subsequences(
        baskets, max(min_baskets, math.ceil(basket_count * min_support))
    )
    return itemsets.select(
        array_join("pattern", fields.LIST_SEPARATOR).alias("category_set"),
        size("pattern").alias("set_size"),
        col("count").alias("baskets"),
        (col("count") / basket_count).alias("support"),
    )


def products_ordered_together(
    actions: DataFrame, max_short_size: int = MAX_SHORT_BASKET_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their ``lift``.

    Identical baskets are processed once. Only baskets of up to ``max_short_size`` products are exploded
    into all their pairs. A pair in a longer basket matters only if it also occurs in a second order, so
    for long baskets we pair only the products that recur in them, and look up the pairs already found
    in short baskets. The counts are exact for any value of ``max_short_size``.
    """
    baskets = _build_baskets(actions, "order_product_ids").groupBy("items")
    baskets = checkpoint(
        baskets.agg(F.min("seq").alias("basket"), count("*").alias("orders"))
    )
    order_count = baskets.agg(F.sum("orders")).first()[0] or 0
    is_short = size("items") <= max_short_size

    short_pairs = checkpoint(
        _sum_orders(_short_basket_pairs(baskets.filter(is_short)), _PAIR_KEY)
    )
    long_pairs = _long_basket_pairs(
        _explode_baskets(baskets.filter(~is_short)), short_pairs
    )
    pairs = _sum_orders(short_pairs.union(long_pairs), _PAIR_KEY).filter(
        col("orders") >= 2
    )
    pairs = checkpoint(pairs.withColumnRenamed("orders", "orders_both"))

    product_orders = _sum_orders(_explode_baskets(baskets), ["product"])
    heavy_groups = find_heavy_groups(
        pairs.select(explode(array(*_PAIR_KEY)).alias("product")), ["product"]
    )
    for side in ("a", "b"):
        totals = product_orders.toDF(f"product_{side}", f"orders_{side}")
        pairs = salted_join(pairs, totals, [f"product_{side}"], heavy=heavy_groups)
    lift = (
        col("orders_both")
        * float(order_count)
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs.select(
        *_PAIR_KEY, "orders_both", "orders_a", "orders_b", lift.alias("lift")
    )


def _build_baskets(actions: DataFrame, list_column: str) -> DataFrame:
    orders = actions.filter(fields.is_order()).select(
        "seq", fields.basket_items(list_column).alias("items")
    )
    return orders.filter(size("items") > 0)


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        "basket",
        "orders",
        size("items").alias("size"),
        explode("items").alias("product"),
    )


def _sum_orders(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("orders").alias("orders"))


def _short_basket_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select(
        "items", "orders", posexplode("items").alias("index", "product_a")
    )
    later_items = F.slice("items", col("index") + 2, size("items"))
    return exploded.select(
        "product_a", explode(later_items).alias("product_b"), "orders"
    )


def _long_basket_pairs(basket_items: DataFrame, short_pairs: DataFrame) -> DataFrame:
    """Return the ``orders`` that long baskets contribute to each pair that can reach two orders."""
    stats = basket_items.groupBy("product").agg(
        F.sum("orders").alias("long_orders"), F.min("basket").alias("basket")
    )
    recurring = stats.filter(col("long_orders") > 1).select("product")
    recurring = salted_join(basket_items, recurring, ["product"], "left_semi")
    right_items = recurring.select("basket", "size", col("product").alias("product_b"))
    recurring_pairs = tiled_join(
        recurring.withColumnRenamed("product", "product_a"),
        right_items,
        ["basket"],
        "size",
    )
    recurring_pairs = recurring_pairs.filter(
        col("product_a") < col("product_b")
    ).select(*_PAIR_KEY, "orders")

    # A product in exactly one long basket adds one order to a known pair if that basket has the other product too.
    non_recurring = stats.filter(col("long_orders") == 1).select("product", "basket")
    pair_items = short_pairs.select(
        *_PAIR_KEY, explode(array(*_PAIR_KEY)).alias("product")
    )
    other_product = when(
        col("product") == col("product_a"), col("product_b")
    ).otherwise(col("product_a"))
    candidates = salted_join(pair_items, non_recurring, ["product"]).withColumn(
        "product", other_product
    )
    matched_pairs = (
        candidates.join(basket_items, ["basket", "product"], "left_semi")
        .select(*_PAIR_KEY)
        .distinct()
    )
    return recurring_pairs.union(matched_pairs.withColumn("orders", lit(1)))
