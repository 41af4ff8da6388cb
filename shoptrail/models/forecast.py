"""Daily click forecasts per category."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
)

from shoptrail.operators.actions import filter_clicks, with_valid_date
from shoptrail.plans.lineage import checkpoint

# Exponential decay half-lives for a category's click share and for the shop's weekly seasonality.
HALF_LIFE_DAYS = 14
SEASONALITY_HALF_LIFE_DAYS = 42


def category_click_forecast(
    actions: DataFrame, start: date, days: int = 7
) -> DataFrame:
    """Return predicted and actual clicks over the next ``days`` for each category clicked before ``start``.

    A day's expected clicks are the shop's baseline for that weekday times the category's recent
    share. Clicks are bursty, so a small category falls below that mean on most days. The
    prediction is therefore the median of a gamma distribution with the category's own dispersion
    (Wilson and Hilferty, 1931), since the median minimises absolute error.
    """
    counts = (
        filter_clicks(actions)
        .groupBy("category_id", "action_date")
        .agg(F.count("*").alias("clicks"))
    )
    daily = checkpoint(
        with_valid_date(counts).withColumn("age", datediff(lit(start), "report_date"))
    )
    history = daily.filter(col("age") > 0)
    daily_totals = checkpoint(
        history.groupBy("age").agg(F.sum("clicks").alias("shop_clicks"))
    )
    baseline = _baseline_clicks(dict(daily_totals.collect()), days)
    profiles = _category_profiles(
        history, daily_totals, busiest_usual_day=max(baseline)
    )

    mean = col("share") * col("usual_clicks")
    shrinkage = greatest(
        1 - try_divide(greatest("scatter", lit(0.0)), 9 * mean), lit(0.0)
    )
    forecast = profiles.select(
        "*", posexplode(lit(baseline)).alias("days_ahead", "usual_clicks")
    ).select(
        "category_id",
        date_add(lit(start), "days_ahead").alias("forecast_date"),
        coalesce(mean * F.pow(shrinkage, 3), lit(0.0)).alias("predicted_clicks"),
    )
    actual = daily.filter(
        col("report_date").between(start, start + timedelta(days - 1))
    )
    actual = actual.select(
        "category_id", col("report_date").alias("forecast_date"), "clicks"
    )
    return forecast.join(actual, ["category_id", "forecast_date"], "left").select(
        "category_id",
        "forecast_date",
        coalesce("clicks", lit(0)).alias("actual_clicks"),
        "predicted_clicks",
    )


def _category_profiles(
    history: DataFrame, daily_totals: DataFrame, busiest_usual_day: float
) -> DataFrame:
    """Compute each category's ``share`` of the shop's clicks and its ``scatter`` (variance-to-mean ratio).

    Older days are down-weighted, as are traffic spikes such as those from sales or crawlers.
    """
    observed = col("clicks")
    shop_clicks = col("shop_clicks")
    spike_damping = F.pow(least(lit(1.0), 1.5 * busiest_usual_day / shop_clicks), 2)
    min_age = daily_totals.agg(F.min("age")).first()[0] or 0
    weight = F.pow(lit(0.5), (col("age") - min_age) / HALF_LIFE_DAYS) * spike_damping
    total_weight, total_clicks = daily_totals.agg(
        F.sum(weight), F.sum(weight * shop_clicks)
    ).first()

    category_clicks = F.sum(weight * observed)
    share = try_divide(category_clicks, lit(total_clicks))
    # The mean of (observed - expected)**2 / expected, rearranged so that days without clicks need no rows.
    second_moment = try_divide(F.sum(weight * observed * observed / shop_clicks), share)
    dispersion = try_divide(second_moment - category_clicks, lit(total_weight))
    return (
        history.join(daily_totals, "age")
        .groupBy("category_id")
        .agg(share.alias("share"), dispersion.alias("scatter"))
    )


def _baseline_clicks(clicks_by_age: dict[int, int], days: int) -> list[float]:
    """Return the shop's median clicks for each forecast day's weekday, using all days if that weekday has no history."""
    baseline = []
    for days_ahead in range(days):
        same_weekday = {
            age: count
            for age, count in clicks_by_age.items()
            if (age + days_ahead) % 7 == 0
        }
        baseline.append(
            _recency_weighted_median(same_weekday or clicks_by_age or {0: 0})
        )
    return baseline


def _recency_weighted_median(clicks_by_age: dict[int, int]) -> float:
    """Return the weighted median of daily clicks, with weights that decay exponentially with age."""
    ages = sorted(clicks_by_age, key=clicks_by_age.get)
    min_age = min(clicks_by_age)
    cum_weights = list(
        accumulate(
            0.5 ** ((age - min_age) / SEASONALITY_HALF_LIFE_DAYS) for age in ages
        )
    )
    return next(
        float(clicks_by_age[age])
        for age, weight in zip(ages, cum_weights)
        if 2 * weight >= cum_weights[-1]
    )
