"""Sequential pattern mining over the pages visited in each session."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    posexplode,
    size,
)

from shoptrail.functions import labels
from shoptrail.operators.actions import in_session_order
from shoptrail.operators.conversion import STEP_COLUMNS
from shoptrail.operators.sessions import SEGMENT_ROWS, page_segments
from shoptrail.plans.joins import lookup_join, salted_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.patterns import frequent_subsequences
from shoptrail.plans.ranking import top_per_group
from shoptrail.plans.sequences import Sequences, collect_in_order

# Compaction of long sessions preserves journeys of up to this many pages.
MAX_JOURNEY_LENGTH = 4


def top_page_sequences(
    actions: DataFrame, lengths: Sequence[int] = (3, 4, 5), n: int = 100
) -> DataFrame:
    """Return the ``n`` most frequent sequences of consecutive pages (n-grams) for each length."""
    pages = concat(array("page_id"), "upcoming")
    ngrams = explode(array(*(F.slice(pages, 1, length) for length in lengths))).alias(
        "run"
    )
    path_columns = size("run").alias("run_length"), labels.path_label(col("run")).alias(
        "page_path"
    )

    def count_session_ngrams(sessions: Sequences) -> DataFrame:
        steps = sessions.with_upcoming("upcoming", "page_id", max(lengths) - 1).rows
        complete_ngrams = steps.select("session_id", ngrams).filter(
            element_at("run", -1).isNotNull()
        )
        return complete_ngrams.groupBy("session_id", *path_columns).count()

    paths = (
        in_session_order(actions)
        .in_portions(count_session_ngrams)
        .groupBy("run_length", "page_path")
    )
    counts = paths.agg(
        F.sum("count").alias("occurrences"), count("session_id").alias("sessions")
    )
    ranked = top_per_group(
        counts, ["run_length"], [-col("occurrences"), col("page_path")], n, "path_rank"
    )
    return ranked.select(
        "run_length", "path_rank", "page_path", "occurrences", "sessions"
    )


def frequent_page_journeys(
    actions: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_sessions: int = 10,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Mine frequent subsequences of two to four pages from sessions, allowing gaps between the pages."""
    session_count = actions.select("session_id").distinct().count()
    min_count = max(min_sessions, math.ceil(session_count * min_support))
    page_support = actions.groupBy("page_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    frequent_pages = page_support.filter(col("sessions") >= min_count).select("page_id")
    steps = lookup_join(
        actions.select(*STEP_COLUMNS), frequent_pages, ["page_id"], "left_semi"
    )

    segments = checkpoint(
        page_segments(steps, segment_rows).select("session_id", "segment_no", "pages")
    )
    is_whole_session = (col("segment_no") == 1) & (size("pages") < segment_rows)
    sequences = segments.filter(is_whole_session).select("pages")
    sequences = sequences.union(
        _compact_segments(segments.filter(~is_whole_session), segment_rows)
    )

    journeys = frequent_subsequences(
        sequences.toDF("items"), min_count, MAX_JOURNEY_LENGTH
    )
    return journeys.filter(size("pattern") > 1).select(
        labels.path_label(col("pattern")).alias("page_path"),
        size("pattern").alias("journey_length"),
        col("count").alias("sessions"),
        (col("count") / session_count).alias("support"),
    )


def _compact_segments(segments: DataFrame, segment_rows: int) -> DataFrame:
    """Compact each session into one ``pages`` array with the same journeys and a size independent of its length.

    If a session contains a four-page journey, it still matches when the first two pages are matched as
    early as possible and the last two as late as possible. Define landmarks as the first and last visit
    of each page. Such a match uses only landmarks and, in the interval between two landmarks, the first
    or last visit of a page. All other rows can be dropped.
    """
    segments = segments.withColumn(
        "start", (col("segment_no").cast("bigint") - 1) * segment_rows
    )
    visits = posexplode("pages").alias("offset", "page")
    position = col("start") + col("offset")
    first_and_last = array_distinct(array(F.min(position), F.max(position))).alias(
        "positions"
    )
    landmarks = (
        segments.select("session_id", "start", visits)
        .groupBy("session_id", "page")
        .agg(first_and_last)
        .groupBy("session_id")
        .agg(flatten(collect_list("positions")).alias("landmarks"))
    )
    start = col("start")
    segments_with_landmarks = salted_join(
        segments, landmarks, ["session_id"]
    ).withColumns(
        {
            "passed": size(F.filter("landmarks", lambda landmark: landmark < start)),
            "inside": F.filter(
                "landmarks",
                lambda landmark: landmark.between(start, start + segment_rows - 1),
            ),
        }
    )
    interval_index = col("passed") + size(
        F.filter("inside", lambda landmark: landmark <= position)
    )
    return (
        segments_with_landmarks.select(
            "session_id", "start", "passed", "inside", visits
        )
        .withColumns(
            {
                "stretch": interval_index,
                "is_landmark": array_contains("inside", position),
            }
        )
        .groupBy("session_id", "stretch", "is_landmark", "page")
        .agg(first_and_last)
        .select("session_id", "page", explode("positions").alias("position"))
        .groupBy("session_id")
        .agg(collect_in_order(col("page"), col("position")).alias("pages"))
        .select("pages")
    )
