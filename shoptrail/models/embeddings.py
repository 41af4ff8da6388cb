"""Product embeddings learnt from consecutive product clicks.

A vector is much larger than an edge, so shuffling vectors dominates the cost. Edges are therefore
partitioned into *blocks* by category, since much browsing stays within a category. Each block
pre-aggregates one partial sum per product and shuffles it directly to the block that needs it next.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from shoptrail.operators.products import product_catalog, build_product_edges
from shoptrail.plans.graphs import iterate, to_undirected, join_node_attribute
from shoptrail.plans.lineage import checkpoint, stage
from shoptrail.plans.ranking import top_overall
from shoptrail.plans.sequences import Sequences, running_sum
from shoptrail.plans.skew import find_heavy_groups

BLOCK_LINKS = 2_000_000

# Weight of a product's own vector in each iteration; a typical product's edge weights sum to about 1.
_SELF_LOOP_WEIGHT = 0.5
# A product's edges span ``ways`` consecutive blocks starting at ``home``: just one, unless they do not fit.
_ADDRESS_COLUMNS = ["node", "home", "ways"]


def product_embeddings(
    actions: DataFrame,
    dimensions: int = 32,
    iterations: int = 4,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Return each clicked product with its category, click count and unit-length ``embedding``.

    Vectors are initialised randomly from the product id and repeatedly updated to the normalised sum of
    neighbouring vectors (Cleora; Rychalska et al., 2021), so products browsed together end up close. The
    vectors stay distributed throughout, whereas word2vec needs a full copy on every machine.
    ``block_links`` is the approximate maximum number of edges per task and does not affect the result.
    """
    catalog = checkpoint(product_catalog(actions))
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    if iterations < 1:
        vectors = _with_random_vector(
            catalog.select(col("product_id").alias("node")), "node", dim_cols
        )
    else:
        edges = stage(build_product_edges(actions))
        num_edges = max(1, edges.count() + catalog.count())
        num_blocks = max(
            actions.sparkSession.sparkContext.defaultParallelism,
            math.ceil(num_edges / block_links),
        )
        placements = _places(catalog, edges, math.ceil(num_edges / num_blocks))
        vectors = _propagate_vectors(
            _normalise_link_weights(edges, placements), num_blocks, dim_cols, iterations
        )
    embeddings = vectors.select("node", array(*dim_cols).cast("array<float>")).toDF(
        "product_id", "embedding"
    )
    return catalog.join(embeddings, "product_id")


def similar_products(embeddings: DataFrame, product_id: int, n: int = 10) -> DataFrame:
    """Return the ``n`` nearest neighbours of a product by cosine ``similarity``."""
    target = embeddings.filter(col("product_id") == product_id).first()
    if target is None:
        raise KeyError(f"product {product_id} has no embedding")
    dot_terms = zip_with("embedding", lit(target["embedding"]), lambda x, y: x * y)
    similarity = aggregate(dot_terms, lit(0.0), lambda acc, x: acc + x).alias(
        "similarity"
    )
    candidates = embeddings.filter(col("product_id") != product_id).select(
        "product_id", similarity
    )
    return top_overall(
        candidates, [-col("similarity"), col("product_id")], n, "similarity_rank"
    )


def _places(catalog: DataFrame, edges: DataFrame, block_links: int) -> DataFrame:
    """Assign each ``node`` to blocks in category order. ``place`` holds its volume (weighted degree) and address."""
    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").cast("double").alias("volume"), count("*").alias("neighbours")
    )
    nodes = checkpoint(
        catalog.select(col("product_id").alias("node"), "category_id").join(
            degrees, "node", "left"
        )
    )
    edge_count = coalesce("neighbours", lit(0)) + 1
    node_offsets = (
        Sequences.of(nodes, [], ["category_id", "node"])
        .with_earlier(before=running_sum(edge_count))
        .rows
    )
    first_block = floor(col("before") / block_links).cast("int")
    block_span = ceil(edge_count / block_links).cast("int")
    address = struct("node", first_block.alias("home"), block_span.alias("ways")).alias(
        "address"
    )
    return stage(node_offsets.select("node", struct("volume", address).alias("place")))


def _normalise_link_weights(edges: DataFrame, placements: DataFrame) -> DataFrame:
    """Divide edge weights by the geometric mean of the endpoint volumes, so bestsellers are not close to everything.

    The returned edges have addresses as endpoints and include a self-loop for every product.
    """
    pairs = join_node_attribute(
        edges.filter(col("src") < col("dst")),
        placements,
        "place",
        find_heavy_groups(edges, ["src"]),
    )
    weight = col("weight") / sqrt(col("src_place.volume") * col("dst_place.volume"))
    normalised = pairs.select("src_place.address", "dst_place.address", weight).toDF(
        "src", "dst", "weight"
    )
    return to_undirected(normalised).union(
        placements.select("place.address", "place.address", lit(_SELF_LOOP_WEIGHT))
    )


def _propagate_vectors(
    edges: DataFrame, num_blocks: int, dim_cols: list[str], iterations: int
) -> DataFrame:
    """Return the vector of each ``node`` after at least one propagation step. Edge weights must be symmetric."""
    block = (col("src.home") + pmod(F.hash("dst.node"), col("src.ways"))).alias("block")
    endpoint_cols = [
        col(side)[field].alias(f"{side}_{field}")
        for side in ("src", "dst")
        for field in _ADDRESS_COLUMNS
    ]
    partitioned_edges = (
        edges.select(block, *endpoint_cols, "weight")
        .repartitionById(num_blocks, "block")
        .persist()
    )
    weighted_sums = [F.sum(col("weight") * col(name)).alias(name) for name in dim_cols]
    node_blocks = explode(sequence("home", col("home") + col("ways") - 1))

    def aggregate_messages(messages: DataFrame, side: str) -> DataFrame:
        partial_sums = messages.groupBy(
            "block",
            *(col(f"{side}_{field}").alias(field) for field in _ADDRESS_COLUMNS),
        ).agg(*weighted_sums)
        shuffled = partial_sums.withColumn("block", node_blocks).repartitionById(
            num_blocks, "block"
        )
        return _normalise_vectors(
            shuffled.groupBy("block", *_ADDRESS_COLUMNS).agg(
                *(F.sum(name).alias(name) for name in dim_cols)
            ),
            dim_cols,
        )

    def step(vectors: DataFrame) -> DataFrame:
        src_vectors = vectors.select("block", col("node").alias("src_node"), *dim_cols)
        return aggregate_messages(
            partitioned_edges.join(
                src_vectors.hint("shuffle_hash"), ["block", "src_node"]
            ),
            "dst",
        )

    try:
        # Initial vectors are derived from the ids, so each block computes its neighbours' locally to avoid a shuffle.
        vectors = aggregate_messages(
            _with_random_vector(partitioned_edges, "dst_node", dim_cols), "src"
        )
        return iterate(vectors, step, iterations - 1).filter(
            col("block") == col("home")
        )
    finally:
        partitioned_edges.unpersist()


def _with_random_vector(df: DataFrame, id_col: str, dim_cols: list[str]) -> DataFrame:
    return _normalise_vectors(
        df.withColumns(
            {name: xxhash64(lit(name), id_col) / 2.0**63 for name in dim_cols}
        ),
        dim_cols,
    )


def _normalise_vectors(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    norm = sqrt(expr(" + ".join(f"{name} * {name}" for name in dim_cols)))
    columns = [
        f"{name} / length AS {name}" if name in dim_cols else name
        for name in vectors.columns
    ]
    return vectors.withColumn("length", norm).selectExpr(*columns)
