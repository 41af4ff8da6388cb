"""Page-to-page conversion: the share of a page's visits that are followed directly by another page.

Actions are paired within their session before any page is filtered out, since filtering first
would turn the sequence 1, 9, 2 into a hop from 1 to 2. Every row on a page is a visit, including
reloads and the last row of a session.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    sqrt,
    struct,
    substring,
    try_divide,
    unix_date,
    when,
)

from shoptrail.functions import labels
from shoptrail.operators.actions import (
    SESSION_ORDER,
    filter_clicks,
    in_session_order,
    with_valid_date,
)
from shoptrail.operators.categories import DEFAULT_TOP_N, top_category_ids
from shoptrail.operators.paths import MAIN_PATH, explode_path_hops, next_pages_on_path
from shoptrail.plans.joins import lookup_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.sequences import Sequences

HOP_COLUMNS = ["from_page", "to_page"]
HOP_COUNTS_SCHEMA = (
    "from_page bigint, to_page bigint, transitions bigint, visits bigint"
)
CONVERSION_SCHEMA = f"flow string, {HOP_COUNTS_SCHEMA}, rate double, rate_pct string"
STEP_COLUMNS = ["session_id", *SESSION_ORDER, "page_id"]


def with_next_page(actions: DataFrame) -> DataFrame:
    """Add ``next_page``, the page of the session's next action, or null for its last action."""
    return in_session_order(actions).with_next(next_page="page_id").rows


def page_transitions(actions: DataFrame) -> DataFrame:
    """Pair each action with the next action in its session."""
    steps = in_session_order(actions).with_next(next_seq="seq", to_page="page_id").rows
    pairs = steps.filter(col("next_seq").isNotNull()).withColumnRenamed(
        "page_id", "from_page"
    )
    return pairs.select(
        "seq", "session_id", "next_seq", *HOP_COLUMNS, labels.flow_label().alias("flow")
    )


def path_transitions(actions: DataFrame, path: Sequence[int] = MAIN_PATH) -> DataFrame:
    """Return the transitions that match a hop of the path."""
    return page_transitions(actions).filter(
        array_contains(next_pages_on_path(col("from_page"), path), col("to_page"))
    )


def path_source_actions(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH
) -> DataFrame:
    """Return the actions on the source page of any hop of the path."""
    return actions.filter(col("page_id").isin(list(path[:-1])))


def page_visits(actions: DataFrame) -> DataFrame:
    """Count visits (rows) per page."""
    return actions.groupBy("page_id").agg(count("*").alias("visits"))


def transition_counts(actions: DataFrame) -> DataFrame:
    """Count transitions for every hop on the site."""
    return _destination_counts(actions).filter(col("to_page").isNotNull())


def hop_rates(actions: DataFrame) -> DataFrame:
    """Compute the site's transition matrix: the count and rate of every observed hop."""
    # Each window partition has one row per destination page, regardless of the page's traffic.
    visits = F.sum("transitions").over(Window.partitionBy("from_page"))
    counts = _destination_counts(actions).withColumn("visits", visits)
    return with_percent(with_rates(counts.filter(col("to_page").isNotNull())))


def count_path_hops(
    steps: DataFrame,
    path: Sequence[int],
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Count transitions and visits per path hop from :func:`with_next_page` rows, in a single aggregation.

    A hop gets a row whenever its source page is visited, even if it has no transitions.
    """
    candidate_hops = steps.select(
        "*", explode(next_pages_on_path(col("page_id"), path)).alias("to_page")
    )
    return candidate_hops.groupBy(
        *by, col("page_id").alias("from_page"), "to_page"
    ).agg(
        F.sum(when(col("next_page") == col("to_page"), weight).otherwise(0)).alias(
            "transitions"
        ),
        F.sum(lit(weight)).alias("visits"),
    )


def sum_hop_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts from :func:`count_path_hops`."""
    return counts.groupBy(*by, *HOP_COLUMNS).agg(
        F.sum("transitions").alias("transitions"), F.sum("visits").alias("visits")
    )


def session_hours(actions: DataFrame) -> DataFrame:
    """Return the distinct ``session_id`` and ``hour`` pairs, materialized eagerly for reuse."""
    return checkpoint(actions.select("session_id", _hour_prefix()).distinct())


def surroundings(actions: DataFrame, changed: DataFrame) -> DataFrame:
    """Prune the ``actions`` of changed sessions to those that can be a ``changed`` row or adjacent to one.

    Keeps all rows in each changed hour of a session, plus the nearest row on each side. A crawler session,
    which appears in every change, thus adds two extra rows instead of its full history. Transitions across
    the gaps are spurious, but they cancel out in :func:`hop_count_changes`.

    Callers that already have the :func:`session_hours` of the changed rows can pass those as ``changed``.
    """
    step = struct(*SESSION_ORDER, "page_id")
    is_changed = col("is_changed")
    changed_hours = (
        session_hours(changed) if "action_time" in changed.columns else changed
    )
    changed_hours = changed_hours.withColumn("is_changed", lit(True))
    flagged = lookup_join(
        actions.select(*STEP_COLUMNS, _hour_prefix()),
        changed_hours,
        ["session_id", "hour"],
        "left",
    )
    # Keep every row of a changed hour; reduce each unchanged hour to its first and last row.
    bounds = flagged.groupBy(
        "session_id", "hour", is_changed, when(is_changed, col("seq")).alias("row")
    )
    bounds = checkpoint(
        bounds.agg(F.min(step).alias("first"), F.max(step).alias("last"))
    )

    hours = bounds.filter(is_changed.isNull()).unionByName(
        changed_hours, allowMissingColumns=True
    )
    window = Window.partitionBy("session_id").orderBy("hour")
    adjacent = [
        when(fn(is_changed).over(window), col(name))
        for fn, name in ((lag, "first"), (lead, "last"))
    ]
    nearest = hours.withColumn("steps", array_distinct(array_compact(array(*adjacent))))
    return (
        bounds.filter(is_changed)
        .select("session_id", "first.*")
        .union(nearest.select("session_id", inline("steps")))
    )


def hop_count_changes(
    before: DataFrame,
    after: DataFrame,
    path: Sequence[int],
    keep_when: Column | bool = False,
) -> DataFrame:
    """Compute the deltas to the path's hop counts when the ``before`` actions are replaced by ``after``.

    Rows of ``before`` matching ``keep_when`` are retained. They count on both sides, so exclude them from ``after``.
    """
    sign = explode(when(lit(keep_when), lit([-1, 1])).otherwise(lit([-1]))).alias(
        "sign"
    )
    signed = before.select(*STEP_COLUMNS, sign).union(
        after.select(*STEP_COLUMNS, lit(1))
    )
    sessions = Sequences.of(signed, ["session_id", "sign"], SESSION_ORDER)
    steps = sessions.in_portions(
        lambda chunk: chunk.with_next(next_page="page_id").rows
    )
    return count_path_hops(steps, path, weight=col("sign"))


def with_rates(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep hops with at least one transition and add their ``flow`` label and ``rate``."""
    rate = try_divide("transitions", "visits").alias("rate")
    observed_hops = counts.filter(col("transitions") > 0)
    return observed_hops.select(
        *by,
        labels.flow_label().alias("flow"),
        *HOP_COLUMNS,
        "transitions",
        "visits",
        rate,
    )


def with_percent(rates: DataFrame) -> DataFrame:
    """Add ``rate_pct``, the rate formatted as a percentage for reports."""
    return rates.withColumn("rate_pct", labels.percent_label(col("rate")))


def page_conversion(actions: DataFrame, path: Sequence[int] = MAIN_PATH) -> DataFrame:
    """Compute the conversion rate of each observed hop of the path. Unlike funnel steps, hops are independent."""
    return with_percent(with_rates(count_path_hops(with_next_page(actions), path)))


def path_hops(actions: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the hops of all tracked paths with their source page's visit count, or 0 if it has no visits."""
    visits = page_visits(actions).withColumnRenamed("page_id", "from_page")
    hops = (
        explode_path_hops(paths).join(visits, "from_page", "left").fillna({"visits": 0})
    )
    return hops.select(
        "path_id", "hop_no", labels.flow_label().alias("flow"), *HOP_COLUMNS, "visits"
    )


def page_conversion_by_path(actions: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the conversion rates of all tracked paths, pairing the actions only once."""
    return with_rates(
        explode_path_hops(paths).join(hop_rates(actions), HOP_COLUMNS),
        ["path_id", "hop_no"],
    )


def daily_page_conversion(
    actions: DataFrame,
    path: Sequence[int] = MAIN_PATH,
    baseline_days: int = 7,
    alert_z_score: float = -3.0,
) -> DataFrame:
    """Compute each hop's daily rate, flagged as ``dropped`` when it is far below its trailing baseline.

    A transition is attributed to the date of its first row. ``z_score`` is the distance from the baseline
    in standard errors of the day's rate.
    """
    require_single_successors(path)
    daily = with_valid_date(
        count_path_hops(with_next_page(actions), path, ["action_date"])
    )
    lookback = (
        Window.partitionBy("from_page")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-baseline_days, -1)
    )
    rate = col("rate")
    baseline = col("baseline_rate")
    return (
        daily.select("report_date", "from_page", "transitions", "visits")
        .withColumn("rate", col("transitions") / col("visits"))
        .withColumn(
            "baseline_rate",
            F.sum("transitions").over(lookback) / F.sum("visits").over(lookback),
        )
        .withColumn(
            "z_score",
            try_divide(
                rate - baseline, sqrt(baseline * (1 - baseline) / col("visits"))
            ),
        )
        .withColumn("dropped", coalesce(col("z_score") < alert_z_score, lit(False)))
    )


def page_conversion_by_top_category(
    actions: DataFrame, path: Sequence[int] = MAIN_PATH, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute the path's conversion rates per top category, over the sessions that click it at least once."""
    # Pre-aggregate both sides of the join: one row per session and hop, and one per session and top category.
    per_session = count_path_hops(with_next_page(actions), path, ["session_id"])
    audiences = filter_clicks(actions).join(
        top_category_ids(actions, n), "category_id", "left_semi"
    )
    audiences = audiences.select("session_id", "category_id").distinct()
    return with_rates(
        sum_hop_counts(per_session.join(audiences, "session_id"), ["category_id"]),
        ["category_id"],
    )


def require_single_successors(path: Sequence[int]) -> None:
    """Raise ``ValueError`` if a page of the path has multiple successors, for reports with one row per page."""
    if len(set(pairwise(path))) != len(set(path[:-1])):
        raise ValueError(f"each page of the path must have one next page: {list(path)}")


def _hour_prefix() -> Column:
    """Return the hour prefix of ``action_time``. Its groups are contiguous in sort order, even for invalid times."""
    return substring("action_time", 1, len("yyyy-MM-dd HH")).alias("hour")


def _destination_counts(actions: DataFrame) -> DataFrame:
    """Count rows per page and next page. A null ``to_page`` counts the sessions that end on the page."""
    hops = with_next_page(actions).groupBy(
        col("page_id").alias("from_page"), col("next_page").alias("to_page")
    )
    return hops.agg(count("*").alias("transitions"))
