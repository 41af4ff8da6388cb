"""Queries that fit a model. Predictive models hold out the most recent weeks for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.models import (
    anomalies,
    embeddings,
    forecast,
    next_page,
    propensity,
    recommendations,
    search_routing,
    segments,
)
from shoptrail.operators.actions import with_valid_time
from shoptrail.sources.tables import read_actions

HELD_OUT_FROM = date(2024, 3, 18)
FORECAST_FROM = date(2024, 3, 25)


def next_page_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the predicted and actual next page for each held-out action."""
    return next_page.next_page_prediction(read_actions(spark, data_dir), cutoff)


def keyword_category_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the predicted and actual destination category for each held-out search."""
    return search_routing.keyword_category_prediction(
        read_actions(spark, data_dir), cutoff
    )


def session_order_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict each held-out session's order probability from its first three actions."""
    return propensity.session_order_propensity(read_actions(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Recommend ten unseen products per user based on clicks before the cutoff date."""
    train_actions = with_valid_time(
        read_actions(spark, data_dir).filter(col("action_time") < cutoff.isoformat())
    )
    return recommendations.product_recommendations(train_actions)


def category_click_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Return predicted and actual clicks per category for the seven days beginning on ``start``."""
    return forecast.category_click_forecast(read_actions(spark, data_dir), start)


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all sessions into five behavioural segments."""
    return segments.session_segments(read_actions(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each clicked product so that products browsed together have similar vectors."""
    return embeddings.product_embeddings(read_actions(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session from its pace, pages and clicks."""
    return anomalies.session_anomaly_scores(read_actions(spark, data_dir))
