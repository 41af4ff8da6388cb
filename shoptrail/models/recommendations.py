"""Product recommendations based on each user's category affinity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, lit, sequence, when

from shoptrail.functions.fields import MISSING_ID
from shoptrail.operators.actions import product_clicks
from shoptrail.plans.joins import salted_join
from shoptrail.plans.lineage import checkpoint, stage
from shoptrail.plans.ranking import rank_all, top_per_group
from shoptrail.plans.skew import find_heavy_groups, shuffle_partitions

# Prior strength, in products, for smoothing a user's category affinity towards shop-wide popularity.
PRIOR_PRODUCTS = 10

# Sentinel ``shelf`` value for the ranking of all products; other values are category ids. No click has this category.
_GLOBAL_CATEGORY_ID = MISSING_ID
_RANKS_PER_CHUNK = 1024


def product_recommendations(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` unclicked products for every user who has clicked a product.

    ``score`` is the user's smoothed share of products from a category times the product's share of
    that category's audience. Products within a category rank the same for all users, so if a user has
    seen m products in a ranking, their top ``n`` unseen ones are among its first m + ``n``. Scoring only
    those candidates gives the exact top ``n`` at a cost proportional to the number of clicks.
    """
    seen = (
        product_clicks(actions)
        .groupBy("user_id", "product_id")
        .agg(F.min("category_id").alias("category_id"))
    )
    seen = stage(seen)
    rankings = checkpoint(_build_product_rankings(seen))
    seen = seen.drop("category_id")

    affinities = salted_join(
        seen, rankings.select("product_id", "shelf"), ["product_id"]
    )
    affinities = stage(
        affinities.groupBy("user_id", "shelf").agg(count("*").alias("seen"))
    )
    is_global = col("shelf") == _GLOBAL_CATEGORY_ID
    affinity_weight = when(is_global, 0).otherwise(col("seen")) * col("shelf_share")
    candidates = (
        _generate_candidates(affinities, rankings, n)
        .groupBy("user_id", "product_id")
        .agg(
            F.max(affinity_weight + PRIOR_PRODUCTS * col("shop_share")).alias("weight")
        )
        .join(seen, ["user_id", "product_id"], "left_anti")
    )
    top_n = top_per_group(
        candidates, ["user_id"], [-col("weight"), col("product_id")], n, "product_rank"
    )
    score = (col("weight") / (col("seen") + PRIOR_PRODUCTS)).alias("score")
    return top_n.join(affinities.filter(is_global), "user_id").select(
        "user_id", "product_rank", "product_id", score
    )


def _build_product_rankings(seen: DataFrame) -> DataFrame:
    """Rank products by user count per category and globally, returning each rank (``place``) and audience shares."""
    popularity = (
        seen.groupBy("product_id")
        .agg(
            count("*").alias("users"),
            array(F.min("category_id"), lit(_GLOBAL_CATEGORY_ID)).alias("shelves"),
        )
        .select("product_id", "users", explode("shelves").alias("shelf"))
    )
    totals = popularity.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    ranked = rank_all(
        popularity, ["shelf"], [-col("users"), col("product_id")], "place"
    )
    return salted_join(checkpoint(ranked), totals, ["shelf"]).select(
        "product_id",
        "shelf",
        "place",
        (col("users") / col("shelf_users")).alias("shelf_share"),
        (col("users") / seen.count()).alias("shop_share"),
    )


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Return the top ``seen`` + ``n`` products for each user and ranking (``shelf``).

    A crawler has seen most of the catalog, so ranks are chunked and repartitioned before exploding to avoid skew.
    """
    chunk_start = col("first")
    max_rank = (col("seen") + n).cast("int")
    chunks = affinities.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK)))
    )

    def explode_ranks(df: DataFrame) -> DataFrame:
        ranks = explode(
            sequence(chunk_start, least(max_rank, chunk_start + (_RANKS_PER_CHUNK - 1)))
        )
        return df.select(*affinities.columns, ranks.alias("place"))

    join_keys = ["shelf", "place"]
    repartitioned = chunks.repartition(
        shuffle_partitions(chunks.sparkSession), "user_id", "shelf", "first"
    )
    return salted_join(
        explode_ranks(repartitioned),
        rankings,
        join_keys,
        heavy=find_heavy_groups(chunks, join_keys, view=explode_ranks),
    )
