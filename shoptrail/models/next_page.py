"""Predicting the page that a visitor opens next."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct

from shoptrail.operators.actions import in_session_order, with_valid_time
from shoptrail.plans.joins import lookup_join


def page_pairs(actions: DataFrame) -> DataFrame:
    """Return in-session transitions (``from_page``, ``actual_page``) between actions with valid timestamps."""
    transitions = (
        in_session_order(actions, with_valid_time).with_next(actual_page="page_id").rows
    )
    return transitions.select(
        "seq", col("page_id").alias("from_page"), "actual_page"
    ).dropna(subset="actual_page")


def fit(pairs: DataFrame) -> DataFrame:
    """Fit a first-order Markov model: each page's most frequent successor, with ties broken by lowest id."""
    predicted_page = min_by("actual_page", struct(-col("count"), "actual_page")).alias(
        "predicted_page"
    )
    return (
        pairs.groupBy("from_page", "actual_page")
        .count()
        .groupBy("from_page")
        .agg(predicted_page)
    )


def predict(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``predicted_page``, falling back to the current page (a reload) for pages not seen in training."""
    scored = lookup_join(pairs, model, ["from_page"], "left")
    return scored.select(
        *pairs.columns, coalesce("predicted_page", "from_page").alias("predicted_page")
    )


def next_page_prediction(actions: DataFrame, cutoff: date) -> DataFrame:
    """Train on the pairs that end before the cutoff date, and predict those that start on or after it."""
    is_training = col("action_time") < cutoff.isoformat()
    return predict(
        fit(page_pairs(actions.filter(is_training))),
        page_pairs(actions.filter(~is_training)),
    )
