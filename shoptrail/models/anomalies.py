"""Session anomaly scoring, to detect bots that stay below fixed thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev,
    struct,
    when,
)

from shoptrail.functions import clock, fields
from shoptrail.operators.actions import in_session_order
from shoptrail.operators.conversion import page_visits
from shoptrail.operators.sessions import IDLE_SECONDS
from shoptrail.plans.joins import lookup_join
from shoptrail.plans.lineage import checkpoint

SIGNALS = [
    "pace",
    "rhythm",
    "endurance",
    "page_rarity",
    "click_share",
    "category_spread",
]
# A session with this many actions has its score halved, since short sessions provide little evidence.
_HALF_EVIDENCE_ACTIONS = 10
# Lower bound on a signal's spread, for shops where the signal is nearly constant across sessions.
_MIN_SPREAD = 0.1


def session_anomaly_scores(actions: DataFrame) -> DataFrame:
    """Return each session with six signals, an ``anomaly_score`` and the most anomalous signal as ``main_reason``.

    * ``pace``: log of the actions per active minute.
    * ``rhythm``: standard deviation of the log gaps between actions; 0 for a fixed interval.
    * ``endurance``: log of the number of active minutes.
    * ``page_rarity``: mean surprisal, in nats, of the visited pages given site-wide traffic.
    * ``click_share``: fraction of actions that are clicks.
    * ``category_spread``: log of one plus the number of distinct categories clicked.

    A signal's deviation is its distance from the median divided by half the interdecile range, which
    keeps bots from skewing the baseline. The score is the L2 norm of the deviations, damped for
    short sessions. Normal sessions score below about 2.
    """
    sessions = checkpoint(_compute_signals(actions))
    deciles = sessions.agg(
        *(percentile_approx(name, [0.1, 0.5, 0.9]) for name in SIGNALS)
    ).first()

    def scaled_deviation(name: str, quantiles: list[float] | None) -> Column:
        p10, median, p90 = quantiles or (0.0, 0.0, 0.0)
        return F.abs(coalesce(name, lit(median)) - median) / max(
            (p90 - p10) / 2, _MIN_SPREAD
        )

    deviations = dict(zip(SIGNALS, map(scaled_deviation, SIGNALS, deciles)))
    damping = col("actions") / (col("actions") + _HALF_EVIDENCE_ACTIONS)
    reasons = [
        struct(value.alias("deviation"), lit(name).alias("name"))
        for name, value in deviations.items()
    ]
    return sessions.withColumns(
        {
            "anomaly_score": damping
            * sqrt(sum(value * value for value in deviations.values())),
            "main_reason": greatest(*reasons)["name"],
        }
    )


def _compute_signals(actions: DataFrame) -> DataFrame:
    surprisal = page_visits(actions).select(
        "page_id", log(actions.count() / col("visits")).alias("surprise")
    )
    timed_actions = actions.withColumn(
        "second", when(clock.is_valid_time(), clock.to_seconds())
    )
    gap_seconds = col("next_second") - col("second")
    ordered = in_session_order(timed_actions).with_next(next_second="second")
    action_features = ordered.rows.select(
        "seq",
        "session_id",
        "page_id",
        clock.period_index(col("second"), clock.MINUTE).alias("minute"),
        when(gap_seconds <= IDLE_SECONDS, gap_seconds).alias("pause"),
        when(fields.is_click(), col("click_category_id")).alias("category_id"),
    )
    active_minutes = greatest(count_distinct("minute"), lit(1))
    return (
        lookup_join(action_features, surprisal, ["page_id"])
        .groupBy("session_id")
        .agg(
            count("*").alias("actions"),
            log(greatest(count("minute"), lit(1)) / active_minutes).alias("pace"),
            stddev(log1p("pause")).alias("rhythm"),
            log(active_minutes).alias("endurance"),
            avg("surprise").alias("page_rarity"),
            (count("category_id") / count("*")).alias("click_share"),
            log1p(count_distinct("category_id")).alias("category_spread"),
        )
    )
