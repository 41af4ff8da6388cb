"""Exact Jaccard similarity self-join on word shingle sets, and near-duplicate clustering.

Similar documents share a PartEnum signature. Documents with the same signature go to a bucket keyed by their
minimum id (the ``home`` column), so the many signatures of a duplicate cluster collapse into a few buckets.
Buckets are split into size-bounded tiles, within which exact intersections are computed from the text.

Clustering needs only a small subset of the similar pairs. Each document is first compared within a tile of
its first bucket, which connects nearly all duplicates. After that, only a bucket's outliers (members outside
its largest component, called "strays") are compared with the rest of it, and overlapping buckets are merged.
This avoids a quadratic number of comparisons for large clusters of near duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.arrays import Ragged, changes
from shoptrail.llm.batches import map_batches, map_groups
from shoptrail.llm.corpus import materialize, select_texts
from shoptrail.llm.partenum import (
    COMMONEST,
    RAREST,
    SLOT_BITS,
    PartEnum,
    signature_slots,
)
from shoptrail.llm.shingles import Shingles, intersection_sizes
from shoptrail.llm.words import WORD_PATTERN
from shoptrail.plans.clusters import connected_components
from shoptrail.plans.joins import lookup_join, make_semi_join_filter, salted_join
from shoptrail.plans.ranking import top_per_group
from shoptrail.sources.folders import scratch_folder

_DOCUMENTS_PER_TILE = 512

# Selects the row index pairs to emit, given a tile's labels and its symmetric adjacency matrix.
_LinkReporter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``words`` words is a
    single shingle, and a text with no words never matches. Rows with a null id never match either, and
    get a null component. Rows that share an id are compared individually but count as one document.
    ``tile_bytes`` limits how much text a task compares at once and does not affect the result.
    """

    words: int = 5
    percent: int = 80
    tile_bytes: int = 1024 * 1024

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) for every row."""
        with scratch_folder(docs.sparkSession, "jaccard") as scratch:
            sizes, members, texts = self._candidates(select_texts(docs), scratch)
            edges = materialize(
                self._verify(self._first_tiles(members), texts, _spanning_edges),
                f"{scratch}/first-links",
            )
            labels = _connected_components(edges, f"{scratch}/first-labels")

            tiles = self._stray_tiles(
                _with_component_labels(members, labels), f"{scratch}/strays"
            )
            edges = materialize(
                self._verify(tiles, texts, _spanning_edges), f"{scratch}/stray-links"
            )
            if not edges.isEmpty():
                labels = _connected_components(edges.union(labels), f"{scratch}/labels")
            return materialize(
                _with_component_labels(sizes, labels).withColumnRenamed(
                    "label", "component_id"
                )
            )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return similar document pairs, with ``doc_id`` less than ``other_id``.

        Each distinct text uses its minimum id as its canonical id. All matches between different texts are
        reported between canonical ids, and each exact duplicate is paired only with its canonical id.
        """
        texts = select_texts(docs).dropna().filter(col("text").rlike(WORD_PATTERN))
        texts = texts.withColumn("digest", sha2("text", 256))
        with scratch_folder(docs.sparkSession, "jaccard") as scratch:
            digests = materialize(
                texts.select(col("doc_id").alias("other_id"), "digest"),
                f"{scratch}/digests",
            )
            canonical = materialize(
                digests.groupBy("digest").agg(F.min("other_id").alias("doc_id")),
                f"{scratch}/leaders",
            )
            exact_pairs = salted_join(digests, canonical, ["digest"]).select(
                "doc_id", "other_id"
            )
            deduped = materialize(
                texts.join(canonical, canonical.columns, "left_semi").drop("digest"),
                f"{scratch}/distinct",
            )

            _, members, texts = self._candidates(deduped, scratch)
            tiles = self._stray_tiles(
                members.withColumn("label", col("doc_id")), f"{scratch}/strays"
            )
            pairs = exact_pairs.union(
                self._verify(
                    tiles, texts, lambda _, linked: np.nonzero(np.triu(linked))
                )
            )
            return materialize(pairs.filter(col("doc_id") < col("other_id")).distinct())

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the minimum id per component, preserving all columns. Rows with a null id are all kept."""
        duplicate_ids = (
            self.components(docs)
            .filter(col("doc_id") != col("component_id"))
            .select("doc_id")
        )
        keyed_rows = docs.select(
            col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
        )
        canonical = keyed_rows.dropna(subset="doc_id").join(
            duplicate_ids, "doc_id", "left_anti"
        )
        deduped = top_per_group(
            canonical, ["doc_id"], [xxhash64("row.text")], 1, "rank"
        )
        return deduped.select("row.*").union(docs.filter(col("doc_id").isNull()))

    def _candidates(
        self, texts: DataFrame, scratch: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the shingle set sizes of all rows, the bucket members with their weights, and the members' texts."""
        frequency_tiers = texts.sparkSession.sparkContext.broadcast(
            self._commonness(texts)
        )

        def compute_signatures(batch: pa.RecordBatch) -> dict:
            sets = Shingles(batch["text"], self.words).hashed_sets()
            selected = PartEnum(self.percent).choose(sets, frequency_tiers.value)
            signatures = pa.LargeListArray.from_arrays(
                selected.bounds, selected.values.view(np.int64)
            )
            counts = {
                "n_shingles": sets.lengths,
                "least_shared": PartEnum(self.percent).least_shared(sets.lengths),
            }
            return {"doc_id": batch["doc_id"], "signatures": signatures, **counts}

        doc_signatures = map_batches(
            texts,
            compute_signatures,
            "doc_id long, n_shingles long, least_shared long, signatures array<long>",
        )
        doc_signatures = materialize(doc_signatures, f"{scratch}/signed")
        postings = doc_signatures.dropna(subset="doc_id").select(
            explode("signatures").alias("signature"), "doc_id"
        )
        buckets = postings.groupBy("signature").agg(
            F.min("doc_id").alias("home"), count("*").alias("size")
        )
        shared_signatures = materialize(
            buckets.filter(col("size") > 1).drop("size"), f"{scratch}/shared"
        )
        bucket_hits = (
            salted_join(postings, shared_signatures, ["signature"])
            .groupBy("doc_id", "home")
            .count()
        )
        candidates = materialize(
            _filter_candidate_buckets(bucket_hits, doc_signatures), f"{scratch}/homes"
        )

        weight = greatest(
            octet_length("text"), lit(self.tile_bytes // _DOCUMENTS_PER_TILE)
        )
        texts = (
            texts.transform(make_semi_join_filter(candidates.select("doc_id")))
            .distinct()
            .withColumn("weight", weight)
        )
        texts = materialize(texts, f"{scratch}/texts")
        members = candidates.join(
            texts.groupBy("doc_id").agg(F.sum("weight").alias("weight")), "doc_id"
        )
        return (
            doc_signatures.select("doc_id", "n_shingles"),
            materialize(members, f"{scratch}/members"),
            texts,
        )

    def _commonness(self, texts: DataFrame) -> np.ndarray:
        """Assign each hash slot a frequency tier from its within-batch signature repeats, summed over all batches."""

        def count_repeats(batch: pa.RecordBatch) -> dict:
            signatures = np.sort(
                PartEnum(self.percent).enumerate(
                    Shingles(batch["text"], self.words).hashed_sets()
                )
            )
            slots, repeats = np.unique(
                signature_slots(signatures[~changes(signatures)]), return_counts=True
            )
            return {"slot": slots, "repeats": repeats}

        repeats = (
            map_batches(texts.select("text"), count_repeats, "slot int, repeats long")
            .groupBy("slot")
            .sum("repeats")
        )
        slots, totals = (column.to_numpy() for column in repeats.toArrow().columns)
        frequency_tiers = np.full(1 << SLOT_BITS, RAREST, np.uint8)
        frequency_tiers[slots] = np.minimum(1 + np.log2(totals) // 3, COMMONEST)
        return frequency_tiers

    def _first_tiles(self, members: DataFrame) -> DataFrame:
        """Hash each document to a tile of its first bucket. Large buckets are hashed twice so their tiles overlap."""
        first_members = members.filter(col("home") == col("first_home"))
        tile_counts = first_members.groupBy("home").agg(
            self._tiles_for(F.sum("weight")).alias("ways")
        )
        hash_round = explode(sequence(lit(1), least("ways", lit(2)))).alias("deal")
        replicated = salted_join(first_members, tile_counts, ["home"]).select(
            "*", hash_round
        )
        tile = xxhash64("home", "deal", pmod(xxhash64("doc_id", "deal"), "ways"))
        return replicated.select(
            "doc_id",
            tile.alias("tile"),
            col("doc_id").alias("label"),
            lit(True).alias("probes"),
        )

    def _stray_tiles(self, members: DataFrame, scratch: str) -> DataFrame:
        """Pair each tile of a bucket's outliers with every other tile in that bucket."""
        members = materialize(
            _unresolved_buckets(materialize(members, f"{scratch}/labelled")),
            f"{scratch}/open",
        )
        component_weights = members.groupBy("home", "label").agg(
            F.sum("weight").alias("weight")
        )
        bucket_stats = component_weights.groupBy("home").agg(
            max_by("label", struct("weight", "label")).alias("main"),
            self._tiles_for(F.max("weight")).alias("main_tiles"),
            self._tiles_for(F.sum("weight") - F.max("weight")).alias("stray_tiles"),
        )
        members = salted_join(
            members, bucket_stats.filter(col("stray_tiles") > 0), ["home"]
        )
        is_outlier = col("label") != col("main")
        outlier_tiles = col("stray_tiles")
        salt = xxhash64("doc_id")
        own_tile = when(is_outlier, pmod(salt, outlier_tiles)).otherwise(
            outlier_tiles + pmod(salt, "main_tiles")
        )
        other_tiles = sequence(
            lit(0),
            when(is_outlier, outlier_tiles + col("main_tiles")).otherwise(outlier_tiles)
            - 1,
        )
        replicated = members.withColumn(
            "other", explode(array_remove(other_tiles, own_tile))
        )
        tile = xxhash64("home", least(own_tile, "other"), greatest(own_tile, "other"))
        return replicated.select(
            "doc_id", tile.alias("tile"), "label", is_outlier.alias("probes")
        )

    def _tiles_for(self, weight: Column) -> Column:
        return ceil(weight / self.tile_bytes)

    def _verify(
        self, tiles: DataFrame, texts: DataFrame, select_edges: _LinkReporter
    ) -> DataFrame:
        """Compare each tile's probe rows with all of its rows and return matching ``src`` and ``dst`` labels."""
        tile_texts = lookup_join(texts.select("doc_id", "text"), tiles, ["doc_id"])
        return map_groups(
            tile_texts,
            "tile",
            partial(self._link_labels, select_edges),
            "src long, dst long",
            order=["label"],
        )

    def _link_labels(self, select_edges: _LinkReporter, batch: pa.RecordBatch) -> dict:
        src, dst = np.hstack(
            [
                labels[np.stack(select_edges(labels, linked))]
                for labels, linked in self._compare(batch)
            ]
        )
        return {"src": src[src != dst], "dst": dst[src != dst]}

    def _compare(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sets = Shingles(batch["text"], self.words).exact_sets()
        labels = batch["label"].to_numpy()
        is_probe = batch["probes"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(changes(batch["tile"].to_numpy())), batch.num_rows]
        ):
            bounds = sets.bounds[start : end + 1]
            probes = np.flatnonzero(is_probe[start:end])
            tile = Ragged(sets.values[bounds[0] : bounds[-1]], bounds - bounds[0])
            linked = np.zeros((end - start, end - start), bool)
            size_sums = tile.lengths[probes, None] + tile.lengths
            linked[probes] = (100 + self.percent) * intersection_sizes(
                tile, probes
            ) >= self.percent * size_sums.clip(min=1)
            yield labels[start:end], linked | linked.T


def _filter_candidate_buckets(
    bucket_hits: DataFrame, doc_signatures: DataFrame
) -> DataFrame:
    """Prune buckets that a document matches on only a few signatures, for example because of a common phrase.

    Similar documents share at least ``least_shared`` signatures, so they still share a bucket if each
    drops fewer than half that many.
    """
    thresholds = doc_signatures.groupBy("doc_id").agg(
        F.min("least_shared").alias("least_shared")
    )
    doc_window = Window.partitionBy("doc_id")
    total = F.sum("count").over(doc_window)
    running_total = F.sum("count").over(doc_window.orderBy("count", "home"))
    is_candidate = (total >= col("least_shared")) & (
        2 * running_total >= col("least_shared")
    )
    candidates = (
        bucket_hits.join(thresholds, "doc_id")
        .withColumn("keep", is_candidate)
        .filter("keep")
    )
    return candidates.select(
        "doc_id", "home", F.min("home").over(doc_window).alias("first_home")
    )


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple labels, re-keying each bucket to its minimum ``first_home``.

    The buckets of a near-duplicate cluster mostly have the same members, so merging them avoids repeat comparisons.
    """
    is_unresolved = (F.min("label") < F.max("label")).alias("is_open")
    bucket_mapping = (
        members.groupBy("home")
        .agg(is_unresolved, F.min("first_home").alias("target"))
        .filter("is_open")
    )
    remapped = salted_join(members, bucket_mapping, ["home"])
    return remapped.select(
        "doc_id", "label", "weight", col("target").alias("home")
    ).distinct()


def _spanning_edges(
    labels: np.ndarray, linked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair one row per label with the first row of its component. Rows sharing a label are already connected."""
    linked = linked | (labels[:, None] == labels)
    roots = np.full(len(labels), -1)
    for root in range(len(labels)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (roots < 0))
    label_starts = np.flatnonzero(changes(labels))
    return roots[label_starts], label_starts


def _connected_components(edges: DataFrame, path: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (the component's minimum id) for every document in ``edges``."""
    nodes = materialize(connected_components(edges), f"{path}/nodes")
    min_ids = nodes.groupBy("label").agg(F.min("node").alias("least"))
    labels = (
        salted_join(nodes, min_ids, ["label"])
        .select("node", "least")
        .toDF("doc_id", "label")
    )
    return materialize(labels, f"{path}/labels")


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )
