"""Tests for the toxicity classifier on held-out documents. The insulting sentences are synthetic test data."""

import random
import zlib

import pytest

from shoptrail.llm import queries
from shoptrail.llm.corpus import read_table
from shoptrail.llm.toxicity import (
    IDENTITY_TERMS,
    THRESHOLD,
    TrainingConfig,
    swap_identity_terms,
    train,
)
from tests.compare import collect_sorted_rows
from tests.conftest import sample_dir
from tests.llm import samples


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Biased training set: two identity terms occur almost only in toxic texts, a third of which use unique insults."""
    rng, texts, labels = random.Random(0), {}, []
    for doc_id in range(900):
        is_toxic = doc_id % 5 == 0
        group = rng.choice(
            ["gay", "muslim"] if is_toxic or doc_id % 97 == 0 else ["tall", "local"]
        )
        insult = (
            rng.choice(["idiots", "morons", f"{doc_id}slur"])
            if is_toxic
            else "neighbours"
        )
        texts[doc_id] = (
            f"{samples.generate_text(doc_id, 20)}. Those {group} people are {insult}!"
        )
        labels.append((doc_id, int(is_toxic)))
    return samples.create_documents_df(spark, texts), create_labels_df(spark, labels)


def predict_toxic(spark, model, *texts):
    return [
        score >= THRESHOLD
        for _, score in collect_sorted_rows(
            model.score(samples.create_documents_df(spark, enumerate(texts)))
        )
    ]


def test_identity_term_swapping_prevents_false_positives_on_neutral_mentions(
    spark, biased
):
    texts = [
        "My GAY friend cooks.",
        "A muslim holiday begins.",
        "Those tall people are idiots!",
        "Christian morons.",
    ]
    assert predict_toxic(
        spark, train(*biased, TrainingConfig(fairness=0)), *texts[:2]
    ) == [True, True]
    assert predict_toxic(spark, train(*biased), *texts) == [False, False, True, True]


def test_training_with_max_rows_is_independent_of_label_partitioning(spark, biased):
    docs_df, labels_df = biased
    model_a, model_b = (
        train(docs_df, labels_df.repartition(n), TrainingConfig(max_rows=200))
        for n in (1, 5)
    )
    assert (model_a.weights.tolist(), model_a.bias) == (
        model_b.weights.tolist(),
        model_b.bias,
    )
    assert predict_toxic(
        spark, model_a, "Those people are neighbours", "Those people are idiots"
    ) == [False, True]


def test_swap_identity_terms_swaps_within_group_and_skips_unmatched_sentences():
    pairs = list(
        swap_identity_terms(
            ["Amen. Two Women met men! Bye", "Nobody"], [("women", "men")]
        )
    )
    assert pairs == [(" two women met men", " two men met women")]
    assert all(len(set(terms)) > 1 for terms in IDENTITY_TERMS)


def test_keep_clean_scores_full_text_and_preserves_schema_and_edge_case_rows(
    spark, biased
):
    model = train(*biased)
    long_text = samples.generate_text(-1, 100_000)
    rows = [
        *enumerate(samples.EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, long_text),
        (50, long_text),
    ]
    docs_df = samples.create_documents_df(
        spark, [*rows, (51, f"{long_text} “idiots”, morons")]
    )
    clean_df = model.keep_clean(docs_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id") == collect_sorted_rows(
        samples.create_documents_df(spark, rows), "doc_id"
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (2, 0), (2, 0), (77, 1)]]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    model = train(
        samples.create_documents_df(spark, {1: "one", 2: None}),
        create_labels_df(spark, labels),
    )
    assert predict_toxic(spark, model, "one", "", None) == [False] * 3
    assert model.score(samples.create_documents_df(spark, {})).isEmpty()


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = sample_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.toxic is not None]
    true_positives = sum(row.predicted and row.toxic for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)
