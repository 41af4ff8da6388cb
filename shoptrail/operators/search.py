"""Search analytics: keyword click-through, category attribution and autocomplete suggestions.

Keywords are lowercased and whitespace-normalized. Searches with an empty normalized keyword are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    left,
    lit,
    sequence,
    transform,
    when,
)

from shoptrail.functions import fields, labels
from shoptrail.operators.actions import in_session_order
from shoptrail.operators.categories import DEFAULT_TOP_N, category_counts
from shoptrail.plans.ranking import top_per_group
from shoptrail.plans.sequences import running_last


def search_keyword_report(actions: DataFrame) -> DataFrame:
    """Count searches per keyword and compute how often the session's next action is a click."""
    flagged = _with_keyword(actions).withColumn("is_click", fields.is_click())
    return (
        in_session_order(flagged)
        .with_next(click_follows="is_click")
        .rows.filter(col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(
            count("*").alias("searches"),
            count_distinct("session_id").alias("sessions"),
            count_if("click_follows").alias("followed_by_click"),
        )
        .withColumn("click_rate", col("followed_by_click") / col("searches"))
    )


def search_category_attribution(actions: DataFrame) -> DataFrame:
    """Attribute category counts to the last preceding search keyword in the session, or null if there is none."""
    sessions = in_session_order(_with_keyword(actions)).with_earlier(
        credited=running_last(col("keyword"))
    )
    return category_counts(sessions.rows, ["credited"]).withColumnRenamed(
        "credited", "keyword"
    )


def search_suggestions(
    actions: DataFrame,
    n: int = DEFAULT_TOP_N,
    max_prefix_len: int = 20,
    min_users: int = 2,
) -> DataFrame:
    """Return the top ``n`` completions by distinct users for each prefix of up to ``max_prefix_len`` characters.

    Keywords searched by fewer than ``min_users`` users are excluded because they may contain personal data.
    """
    searches = _with_keyword(actions).filter(col("keyword").isNotNull())
    user_counts = searches.groupBy("keyword").agg(
        count_distinct("user_id").alias("users")
    )
    prefix_lengths = sequence(lit(1), least(F.length("keyword"), lit(max_prefix_len)))
    prefix = explode(transform(prefix_lengths, lambda length: left("keyword", length)))
    completions = user_counts.filter(col("users") >= min_users).withColumn(
        "typed_text", prefix
    )
    ranked = top_per_group(
        completions,
        ["typed_text"],
        [-col("users"), col("keyword")],
        n,
        "suggestion_rank",
    )
    return ranked.select("typed_text", "suggestion_rank", "keyword", "users")


def _with_keyword(actions: DataFrame) -> DataFrame:
    return actions.withColumn(
        "keyword",
        when(fields.is_search(), labels.normalize_keyword(col("search_keyword"))),
    )
