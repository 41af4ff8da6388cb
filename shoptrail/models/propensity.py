"""Predicting order propensity from the first actions of a session."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    when,
)

from shoptrail.functions import fields
from shoptrail.operators.actions import SESSION_ORDER, with_valid_time
from shoptrail.operators.paths import MAIN_PATH, page_array
from shoptrail.plans.joins import salted_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.ranking import top_per_group

OPENING_ROWS = 3
# Prior strength, in sessions, for smoothing a user's order rate towards the shop-wide rate.
_PRIOR_SESSIONS = 4


def session_order_propensity(
    actions: DataFrame, cutoff: date, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Train on the sessions that end before the cutoff date, and score those that start on or after it.

    Only sessions that start with three non-order actions are eligible. The logistic regression uses
    the types of those actions, their progress along ``path``, and the user's order rate in their
    other training sessions.
    """
    sessions = checkpoint(_extract_opening_features(with_valid_time(actions), path))
    is_training = col("end_time") < cutoff.isoformat()
    label = col("ordered").cast("double")
    base_rate = sessions.filter(is_training).agg(avg(label)).first()[0]
    is_scored = col("start_time") >= cutoff.isoformat()
    if base_rate in (None, 0.0, 1.0):
        return sessions.filter(is_scored).select(
            "session_id", "ordered", lit(base_rate or 0.0).alias("score")
        )

    history = sessions.filter(is_training).groupBy("user_id")
    history = history.agg(
        count("*").alias("user_sessions"), F.sum(label).alias("user_orders")
    )
    enriched = salted_join(sessions, history, ["user_id"], "left").fillna(
        0, ["user_sessions", "user_orders"]
    )
    # Leave each training session out of its user's history to avoid target leakage.
    in_history = is_training.cast("int")
    smoothed_orders = (
        col("user_orders") - in_history * label + _PRIOR_SESSIONS * base_rate
    )
    user_rate = smoothed_orders / (col("user_sessions") - in_history + _PRIOR_SESSIONS)
    features = array_to_vector(
        array_append("opening", log(user_rate / (1 - user_rate)))
    )
    examples = checkpoint(enriched.withColumns({"features": features, "label": label}))

    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        examples.filter(is_training)
    )
    scored = model.transform(examples.filter(is_scored))
    return scored.select(
        "session_id", "ordered", vector_to_array(col("probability"))[1].alias("score")
    )


def _extract_opening_features(actions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Return eligible sessions with their start and end times, outcome and ``opening`` features."""
    outcomes = actions.groupBy("session_id").agg(
        F.max("action_time").alias("end_time"),
        bool_or(fields.is_order()).alias("ordered"),
    )
    first_rows = top_per_group(
        actions,
        ["session_id"],
        [col(name) for name in SESSION_ORDER],
        OPENING_ROWS,
        "row_no",
    )
    path_step = array_position(page_array(path), col("page_id"))

    def value_at(row_no: int, value: Column) -> Column:
        return F.max(when(col("row_no") == row_no, value))

    features = [
        fields.is_click(),
        fields.is_search(),
        path_step == 1,
        path_step > 1,
        log1p(path_step),
    ]
    opening = [
        value_at(row_no, value.cast("double"))
        for row_no in range(1, OPENING_ROWS + 1)
        for value in features
    ]
    session_features = first_rows.groupBy("session_id").agg(
        value_at(1, col("user_id")).alias("user_id"),
        F.min("action_time").alias("start_time"),
        array(*opening).alias("opening"),
        (count_if(~fields.is_order()) == OPENING_ROWS).alias("takes_part"),
    )
    return (
        session_features.filter("takes_part")
        .drop("takes_part")
        .join(outcomes, "session_id")
    )
