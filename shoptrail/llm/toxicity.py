"""A toxicity classifier regularised to be insensitive to the identity terms in a sentence.

The model is a sparse logistic regression on words and their stems. Toxic texts often name the groups
they attack, so a naive fit learns those names and also flags neutral mentions. To reduce this bias,
identity terms in the labelled sentences are swapped and any resulting change in score is penalised
(counterfactual logit pairing; Garg et al., 2019).
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    when,
    xxhash64,
)

from shoptrail.llm.arrays import Ragged, span_hashes
from shoptrail.llm.batches import BATCH_BYTES, split_batches, map_batches
from shoptrail.llm.corpus import materialize, select_texts, text_or_empty
from shoptrail.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from shoptrail.llm.words import Words
from shoptrail.llm.workers import prepare_workers
from shoptrail.sources.folders import scratch_folder

THRESHOLD = 0.3

# Groups of identity terms. Terms within a group are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes"),
)

_STEM_BYTES = (4, 5, 6, 7, 8)
_WORD_BYTES = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\pL\pM\pN\x00-\x7F]"
_SENTENCE_END = re.compile(r"[.!?\n]+")
_MAX_FEATURE_COUNT = 7
# Words cluster by language and topic, so allow a clean text this multiple of a word's overall rate.
_TOLERANCE = 4
# Critical value of the G statistic at p = 0.0001, assuming independent occurrences.
_MIN_G_STATISTIC = 15.1
_PARAGRAPH_BYTES = 500


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    ``max_rows`` caps both the labelled documents (sampled by id hash) and the distinct counterfactual
    pairs. ``max_features`` limits the model to the words and stems most strongly associated with toxicity.
    ``fairness`` scales the penalty on a pair's squared logit difference, and ``sparsity`` the L1 penalty.
    """

    max_rows: int = 50_000
    max_features: int = 1_000
    fairness: float = 1.0
    sparsity: float = 0.25
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class Features:
    """The ``hashes`` of the selected words and stems, and their ``clean_rates`` (occurrences per byte of clean text)."""

    hashes: np.ndarray
    clean_rates: np.ndarray

    @property
    def width(self) -> int:
        """The dimension of a feature vector."""
        return len(self.hashes) + 1

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return one sparse vector per text of capped, log-scaled feature counts in excess of the expected.

        Counting only the excess stops long clean texts from accumulating evidence by chance. The last column
        is the combined density of all features, which lets words with few labelled examples share a weight.
        """
        (rows, hashes), sizes = (
            _extract_feature_hashes(texts),
            pc.binary_length(texts).to_numpy(),
        )
        columns = pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
        found = columns >= 0
        counts = SparseRows.summed(
            rows[found],
            columns[found],
            np.ones(found.sum()),
            (len(texts), len(self.hashes)),
        )
        expected = self.clean_rates[counts.columns] * sizes[counts.rows]
        excess = np.log2(
            ((1 + counts.values) / (1 + _TOLERANCE * expected)).clip(
                1, 1 + _MAX_FEATURE_COUNT
            )
        )
        density = np.bincount(counts.rows, excess, len(texts)) / np.sqrt(
            1 + sizes / _PARAGRAPH_BYTES
        )
        return counts.with_values(excess).with_column(np.log2(1 + density))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Weights are non-negative, so benign words cannot offset toxic ones."""

    features: Features
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full text."""
        prepare_workers(docs.sparkSession)
        return docs.select("doc_id", self._score().alias("score"))

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        prepare_workers(docs.sparkSession)
        return docs.filter(self._score() < threshold)

    def _score(self) -> Column:
        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})], BATCH_BYTES)
            logits = [
                self.features.vectors(batch["text"]).dot(self.weights)
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate([np.empty(0), *logits]) + self.bias))

        return score(make_valid_utf8(text_or_empty()))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Label rows with nulls are dropped. Duplicate ids and texts are deduplicated, and are toxic if any of
    their labels is. Without toxic examples, every text scores near 0, as an empty text normally does.
    """
    labels_df = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sampled_labels = broadcast(_sample_by_id_hash(labels_df, config.max_rows))
    examples = (
        select_texts(docs)
        .join(sampled_labels, "doc_id")
        .groupBy(make_valid_utf8("text").alias("text"))
    )
    with scratch_folder(docs.sparkSession, "toxicity") as scratch:
        examples = materialize(examples.agg(F.max("toxic").alias("toxic")), scratch)
        features = _select_features(examples, config.max_features)

        def vectorise(batch: pa.RecordBatch) -> dict:
            return {
                **features.vectors(batch["text"]).to_columns(),
                "toxic": batch["toxic"],
            }

        def vectorise_swaps(batch: pa.RecordBatch) -> dict:
            pairs = list(
                swap_identity_terms(batch["text"].to_pylist(), config.identity_terms)
            )
            original, swapped = (
                pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
            )
            return (
                features.vectors(original).minus(features.vectors(swapped)).to_columns()
            )

        labelled = _count_distinct_rows(
            map_batches(examples, vectorise, f"{SparseRows.SCHEMA}, toxic int"),
            config.max_rows,
        )
        swaps = _count_distinct_rows(
            map_batches(examples, vectorise_swaps, SparseRows.SCHEMA), config.max_rows
        )

    weights, bias = fit_paired_logistic(
        SparseRows.from_columns(labelled, features.width),
        labelled["toxic"].to_numpy(),
        labelled["count"].to_numpy(),
        SparseRows.from_columns(swaps, features.width),
        config.fairness * swaps["count"].to_numpy(),
        config.sparsity,
    )
    return ToxicityModel(features, weights, bias)


def swap_identity_terms(
    texts: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each lowercased sentence with identity terms, paired with a copy that swaps them within their groups."""
    alternatives = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    pattern = re.compile(
        r"\b(?:%s)\b" % ("|".join(map(re.escape, alternatives)) or "(?!)")
    )
    for text in filter(pattern.search, map(str.lower, texts)):
        for sentence in filter(pattern.search, _SENTENCE_END.split(text)):
            checksum = zlib.crc32(sentence.encode())
            yield sentence, pattern.sub(
                lambda m: alternatives[m[0]][checksum % len(alternatives[m[0]])],
                sentence,
            )


def _sample_by_id_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows with the smallest id hashes. Prefiltering to about twice ``max_rows`` keeps the sort small."""
    id_hash = xxhash64("doc_id")
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= 2 * max_rows / max(1, df.count()))
        .orderBy(id_hash)
        .limit(max_rows)
    )


def _extract_feature_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem. Stems are byte prefixes, shared by inflected forms."""
    text = Ragged.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")
    )
    words = Words(text, _WORD_BYTES)
    lengths = words.ends - words.starts
    stemmable = [np.flatnonzero(lengths > size) for size in _STEM_BYTES]
    word_indices = np.concatenate([np.arange(len(lengths)), *stemmable])
    ends = np.concatenate(
        [
            words.ends,
            *(words.starts[idx] + size for idx, size in zip(stemmable, _STEM_BYTES)),
        ]
    )
    rows = Ragged(lengths, words.bounds).owners()[word_indices]
    return rows, span_hashes(text.values, words.starts[word_indices], ends).view(
        np.int64
    )


def _select_features(examples: DataFrame, max_features: int) -> Features:
    """Select the features positively associated with toxicity by a G-test, most significant first.

    A text that repeats a feature gets a weight of up to 3. Weights are rounded to multiples of 1/16
    so that their floating-point sums are exact in any order.
    """

    def count_features(batch: pa.RecordBatch) -> dict:
        (rows, hashes), toxic = (
            _extract_feature_hashes(batch["text"]),
            batch["toxic"].to_numpy(),
        )
        encoded = pa.array(hashes).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        pair_keys, term_freqs = (
            field.to_numpy()
            for field in pc.value_counts(codes * batch.num_rows + rows).flatten()
        )
        pair_codes, pair_rows = np.divmod(pair_keys, batch.num_rows)
        weights = (
            np.round(16 * np.log2(1 + term_freqs.clip(max=_MAX_FEATURE_COUNT))) / 16
        )
        return {
            "feature": encoded.dictionary,
            "texts": np.bincount(pair_codes, weights),
            "toxic": np.bincount(pair_codes, weights * toxic[pair_rows]),
            "clean_uses": np.bincount(codes, 1 - toxic[rows]),
        }

    is_toxic = col("toxic") == 1
    totals = (count_if(is_toxic) + 1) / (count("*") + 2), F.sum(
        when(~is_toxic, octet_length("text"))
    )
    base_rate, clean_bytes = examples.agg(*totals).first()
    schema = "feature long, texts double, toxic double, clean_uses long"
    counts = map_batches(examples, count_features, schema).groupBy("feature")
    texts, toxic = F.sum("texts"), F.sum("toxic")
    cells = ((toxic, texts * base_rate), (texts - toxic, texts * (1 - base_rate)))
    g_stat = 2 * sum(
        observed * log(greatest(observed, lit(1)) / expected)
        for observed, expected in cells
    )
    scored = counts.agg(
        when(toxic > texts * base_rate, g_stat).alias("evidence"),
        F.sum("clean_uses").alias("uses"),
    )
    significant = (
        scored.filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    selected = significant.toArrow()
    return Features(
        selected["feature"].to_numpy(), selected["uses"].to_numpy() / (clean_bytes or 1)
    )


def _count_distinct_rows(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Collect distinct rows with their ``count``, in deterministic order so the fit is independent of partitioning."""
    counts = vectors.groupBy(*vectors.columns).count()
    return (
        counts.orderBy(desc("count"), xxhash64(*vectors.columns))
        .limit(max_rows)
        .toArrow()
    )
