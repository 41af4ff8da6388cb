"""Predicting the category that a search term leads to."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    min_by,
    split,
    struct,
    transform,
    when,
)

from shoptrail.functions import fields, labels
from shoptrail.operators.actions import in_session_order, with_valid_time
from shoptrail.plans.joins import salted_join
from shoptrail.plans.lineage import checkpoint

# Fallback feature shared by all terms, so a term with no known words gets the most common category.
_ANY_TERM = "any"


def search_examples(actions: DataFrame) -> DataFrame:
    """Return searches immediately followed by a click, labelled with the clicked category as ``actual_category``."""
    transitions = (
        in_session_order(actions, with_valid_time)
        .with_next(actual_category="click_category_id")
        .rows
    )
    examples = transitions.filter(fields.is_search() & fields.has_id("actual_category"))
    return examples.select("seq", "search_keyword", "actual_category")


def fit(examples: DataFrame) -> DataFrame:
    """Compute the most frequent category and its ``vote`` weight for each term feature.

    The vote is the square of that category's smoothed share, so one discriminative word outweighs
    several generic ones.
    """
    counts = (
        examples.select("actual_category", _explode_term_features())
        .groupBy("feature", "actual_category")
        .count()
    )
    share = F.max("count") / (F.sum("count") + 1)
    return counts.groupBy("feature").agg(
        min_by("actual_category", struct(-col("count"), "actual_category")).alias(
            "category"
        ),
        when(col("feature") == _ANY_TERM, 0.0).otherwise(share * share).alias("vote"),
    )


def predict(model: DataFrame, searches: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to rows with a ``search_keyword``. Each distinct term is scored once."""
    features = checkpoint(
        searches.select("search_keyword")
        .distinct()
        .select("search_keyword", _explode_term_features())
    )
    predictions = (
        salted_join(features, model, ["feature"])
        .groupBy("search_keyword", "category")
        .agg(F.sum(col("vote").cast("decimal(18, 12)")).alias("votes"))
        .groupBy("search_keyword")
        .agg(
            min_by("category", struct(-col("votes"), "category")).alias(
                "predicted_category"
            )
        )
    )
    return salted_join(searches, predictions, ["search_keyword"], "left")


def keyword_category_prediction(actions: DataFrame, cutoff: date) -> DataFrame:
    """Train on the search-click pairs before the cutoff date, and predict those on or after it."""
    is_training = col("action_time") < cutoff.isoformat()
    model = fit(search_examples(actions.filter(is_training)))
    return predict(
        model, checkpoint(search_examples(actions.filter(~is_training)))
    ).drop("search_keyword")


def _explode_term_features() -> Column:
    """Emit one row per feature: the fallback, the full normalised term, its first word and each distinct word."""
    term = labels.normalize_keyword(col("search_keyword"))
    words = split(term, " ")
    features = concat(
        array(
            lit(_ANY_TERM), concat(lit("term "), term), concat(lit("first "), words[0])
        ),
        transform(array_distinct(words), lambda word: concat(lit("word "), word)),
    )
    return explode(coalesce(features, lit([_ANY_TERM]))).alias("feature")
