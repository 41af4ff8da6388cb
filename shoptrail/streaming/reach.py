"""Partition pruning and key filtering that limit reads to the history a batch can affect."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from shoptrail.functions import clock
from shoptrail.plans.joins import make_semi_join_filter
from shoptrail.plans.skew import View


def day_range_from_seconds(column: str) -> str:
    """Return a ``range_by`` expression that partitions by the day of an epoch-seconds column."""
    return f"floor({column} / {clock.DAY})"


def day_range_from_text(column: str) -> str:
    """Return a daily ``range_by`` expression for a timestamp string. Invalid dates go to the 1970-01-01 partition."""
    return f"unix_date(try_cast(regexp_substr({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS date))"


@dataclass(frozen=True)
class Reach:
    """The read scope of a batch: a filter on its users or sessions, and the epoch days around its event times."""

    owners: View
    days: set[int]

    @classmethod
    def of(
        cls,
        batch: DataFrame,
        key_column: str,
        time_column: str,
        lookback: int,
        lookahead: int,
    ) -> "Reach":
        """Build a scope from ``lookback`` seconds before each row to ``lookahead`` after. Collects one row per day."""
        first_day, last_day = (
            clock.period_index(col(time_column) + offset, clock.DAY)
            for offset in (-lookback, lookahead)
        )
        days = batch.select(explode(sequence(first_day, last_day))).distinct().collect()
        return cls(
            make_semi_join_filter(batch.select(key_column)), {day for (day,) in days}
        )
