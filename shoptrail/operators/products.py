"""Build and analyze the graph of consecutive product clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    min_by,
    struct,
)

from shoptrail.operators.actions import in_session_order, product_clicks
from shoptrail.plans.clusters import modularity_communities
from shoptrail.plans.graphs import page_rank, to_undirected
from shoptrail.plans.joins import salted_join
from shoptrail.plans.lineage import checkpoint, stage


def product_transitions(actions: DataFrame) -> DataFrame:
    """Return one row per in-session transition from product ``src`` to a different product ``dst``."""
    steps = in_session_order(actions, product_clicks).with_next(dst="product_id").rows
    return steps.select("session_id", col("product_id").alias("src"), "dst").filter(
        col("src") != col("dst")
    )


def product_catalog(actions: DataFrame) -> DataFrame:
    """Return each clicked product with its total ``clicks`` and its most frequently clicked category."""
    counts = product_clicks(actions).groupBy("product_id", "category_id").count()
    return counts.groupBy("product_id").agg(
        min_by("category_id", struct(-col("count"), "category_id")).alias(
            "category_id"
        ),
        F.sum("count").alias("clicks"),
    )


def build_product_edges(actions: DataFrame) -> DataFrame:
    """Build bidirectional product edges. ``weight`` counts distinct sessions, so a crawler adds at most 1."""
    pairs = product_transitions(actions).groupBy(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return to_undirected(pairs.agg(count_distinct("session_id").alias("weight")))


def product_click_rank(
    actions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each clicked product's PageRank ``score`` on the transition graph. Scores sum to 1."""
    edges = stage(
        product_transitions(actions)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    products = (
        product_clicks(actions).select(col("product_id").alias("node")).distinct()
    )
    return page_rank(products, edges, iterations, damping).withColumnRenamed(
        "node", "product_id"
    )


def product_communities(actions: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each clicked product with its category and its community of products browsed together.

    Communities are merged greedily until modularity stops improving; a higher ``resolution`` gives smaller
    communities. ``community_id`` is the community's minimum product id, ``main_category_id`` its most common
    category, and ``purity`` the fraction of its products in that category.
    """
    labels = modularity_communities(build_product_edges(actions), resolution).toDF(
        "product_id", "label"
    )
    members = product_catalog(actions).join(labels, "product_id", "left")
    return _add_community_stats(
        checkpoint(members.withColumn("label", coalesce("label", "product_id")))
    )


def _add_community_stats(members: DataFrame) -> DataFrame:
    communities = (
        members.groupBy("label", "category_id")
        .agg(count("*").alias("products"), F.min("product_id").alias("least_product"))
        .groupBy("label")
        .agg(
            F.min("least_product").alias("community_id"),
            F.sum("products").alias("community_size"),
            min_by("category_id", struct(-col("products"), "category_id")).alias(
                "main_category_id"
            ),
            (F.max("products") / F.sum("products")).alias("purity"),
        )
    )
    return salted_join(
        members.select("product_id", "category_id", "label"), communities, ["label"]
    ).drop("label")
