"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in DataFrame functions.

Stop words such as articles are frequent in prose but rare in menus, tables and adverts.
Each one anchors a *spot signature*: the anchor plus a chain of the content words that follow it. The set
of signatures fingerprints the main text while ignoring the surrounding boilerplate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.corpus import materialize, select_texts
from shoptrail.plans.joins import salted_join
from shoptrail.plans.similarity import (
    FREQUENCY_ORDER,
    meeting_sets,
    select_prefix_items,
    with_frequencies,
)

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
STOP_WORDS = (
    *"the a an is are was were be have has that this it and of to in for with as by from".split(),
    *"der die das den dem ein eine ist sind und zu von mit auf für sich nicht".split(),
    *"le la les un une des du de est sont et que dans pour par sur avec".split(),
    *"el los las lo una del al es son y en se su con por para".split(),
)

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from ``chain`` content words: the first after an anchor, then every ``distance``-th."""

    anchors: Sequence[str] = STOP_WORDS
    distance: int = 2
    chain: int = 3

    def fingerprint(self, text: Column) -> Column:
        """Return a text's distinct signatures as sorted, space-separated hexadecimal hashes.

        Case and punctuation are ignored. A text with no spot signatures, such as a table or text in another
        language, falls back to a chain starting at every word. A text with no words is hashed as a whole.
        Only null or empty text produces an empty fingerprint.
        """
        words = array_remove(split(lower(text), _SEPARATORS), "")
        signatures = _evaluate_once(
            words,
            lambda arr: _default_if_empty(self._spots(arr), self._all_chains(arr)),
        )
        hashes = array_distinct(_default_if_empty(signatures, array(xxhash64(text))))
        hex_hashes = transform(
            hashes, lambda value: F.hex(shiftrightunsigned(value, 16))
        )
        return when(text != "", array_join(sort_array(hex_hashes), " ")).otherwise("")

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``fingerprint`` for every row."""
        return select_texts(docs).select(
            "doc_id", self.fingerprint(col("text")).alias("fingerprint")
        )

    def _spots(self, words: Column) -> Column:
        """Compute spot signatures, using only the last anchor in each run of consecutive anchors."""
        positions = transform(
            words, lambda word, pos: when(~word.isin(*self.anchors), pos)
        )

        def build_signatures(content_positions: Column) -> Column:
            def hash_signature(pos: Column, index: Column) -> Column:
                chain = [
                    get(words, get(content_positions, index + step))
                    for step in self._steps()
                ]
                follows_anchor = (
                    pos - coalesce(get(content_positions, index - 1), lit(-1)) > 1
                )
                return when(follows_anchor, xxhash64(get(words, pos - 1), *chain))

            return array_compact(transform(content_positions, hash_signature))

        return _evaluate_once(array_compact(positions), build_signatures)

    def _all_chains(self, words: Column) -> Column:
        return transform(
            words,
            lambda _, pos: xxhash64(
                *(get(words, pos + step) for step in self._steps())
            ),
        )

    def _steps(self) -> range:
        return range(0, self.chain * self.distance, self.distance)


def jaccard_similarity(
    fingerprint: Column, other: Column, threshold_pct: int = 0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold_pct`` percent.

    Two empty fingerprints score 1. The intersection is skipped if the set sizes cannot reach the threshold.
    """

    def compute_jaccard(left: Column, right: Column) -> Column:
        sizes = size(left), size(right)

        def score_overlap(overlap: Column) -> Column:
            union = sizes[0] + sizes[1] - overlap
            return when(union == 0, 1.0).when(
                100.0 * overlap >= float(threshold_pct) * union, overlap / union
            )

        is_candidate = 100.0 * least(*sizes) >= float(threshold_pct) * greatest(*sizes)
        return coalesce(
            when(
                is_candidate,
                _evaluate_once(size(array_intersect(left, right)), score_overlap),
            ),
            lit(0.0),
        )

    return zip_with(
        array(_split_signatures(fingerprint)),
        array(_split_signatures(other)),
        compute_jaccard,
    )[0]


def find_near_duplicates(fingerprints: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Find document pairs whose fingerprints have a Jaccard similarity of at least ``threshold_pct`` percent.

    Returns ``doc_id``, a greater ``other_id`` and their similarity as ``likeness``. Each fingerprint is
    represented by its smallest document ID. Matches between distinct fingerprints link their representatives,
    and every other document is linked only to its own representative. Rows with a null ID or an empty
    fingerprint are ignored, and duplicate rows count once.

    Sets are partitioned by size, so similar sets fall into the same or adjacent partitions.
    Candidate pairs are then generated by joining only on the rarest signatures (prefix filtering).
    """
    if not 1 <= threshold_pct <= 100:
        raise ValueError(f"the likeness must be 1 to 100 percent, not {threshold_pct}")
    valid_df = (
        fingerprints.select("doc_id", "fingerprint")
        .dropna()
        .filter(col("fingerprint") != "")
    )
    valid_df = materialize(valid_df.withColumn("set_id", unhex(md5("fingerprint"))))
    sets_df = materialize(
        valid_df.groupBy("set_id", "fingerprint").agg(F.min("doc_id").alias("leader"))
    )
    exact_matches_df = salted_join(
        valid_df.select("set_id", "doc_id"),
        sets_df.select("set_id", "leader"),
        ["set_id"],
    )

    items_df = sets_df.select(
        "set_id", _split_signatures(col("fingerprint")).alias("items")
    )
    items_df = materialize(
        items_df.select(
            "set_id", size("items").alias("size"), explode("items").alias("item")
        )
    )
    position = row_number().over(Window.partitionBy("set_id").orderBy(*FREQUENCY_ORDER))
    prefix_df = select_prefix_items(
        with_frequencies(items_df).withColumn("position", position), threshold_pct
    )
    partition = floor(log(100.5 / threshold_pct, "size"))
    probes_df = prefix_df.withColumn(
        "partition", explode(array(partition - 1, partition))
    )
    pairs_df = meeting_sets(
        probes_df,
        prefix_df.withColumn("partition", partition),
        ["partition", "item"],
        threshold_pct,
    )

    other_sets_df = sets_df.toDF("other_id", "other_fingerprint", "doc_id")
    pairs_df = salted_join(
        materialize(salted_join(materialize(pairs_df), sets_df, ["set_id"])),
        other_sets_df,
        ["other_id"],
    )
    scored_df = pairs_df.select(
        "leader",
        "doc_id",
        jaccard_similarity(col("fingerprint"), col("other_fingerprint"), threshold_pct),
    )
    edges_df = exact_matches_df.select(
        "leader", "doc_id", lit(1.0).alias("likeness")
    ).union(scored_df)
    edge_keys = least("leader", "doc_id").alias("doc_id"), greatest(
        "leader", "doc_id"
    ).alias("other_id")
    edges_df = (
        edges_df.filter(col("leader") != col("doc_id"))
        .groupBy(*edge_keys)
        .agg(F.max("likeness").alias("likeness"))
    )
    return edges_df.filter(col("likeness") > 0)


def _split_signatures(fingerprint: Column) -> Column:
    return array_remove(split(coalesce(fingerprint, lit("")), " "), "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so Spark does not recompute it for each element that references it."""
    return transform(array(value), func)[0]


def _default_if_empty(values: Column, fallback: Column) -> Column:
    return _evaluate_once(
        values, lambda arr: when(size(arr) > 0, arr).otherwise(fallback)
    )
