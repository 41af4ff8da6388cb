"""Report label formatting for page flows, percentages and search keywords."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
)

# Display formats for page transitions and conversion rates.
FLOW_ARROW = "->"
PERCENT_PATTERN = ".00%"


def flow_label(from_page: str = "from_page", to_page: str = "to_page") -> Column:
    """Format a page transition as a string, such as ``1->2``."""
    return concat_ws(
        FLOW_ARROW, col(from_page).cast("string"), col(to_page).cast("string")
    )


def path_label(pages: Column) -> Column:
    """Format an array of page ids as a string, such as ``1->9->2``."""
    return array_join(pages.cast("array<string>"), FLOW_ARROW)


def percent_label(rate: Column) -> Column:
    """Format a rate as a percentage with two decimals, half-even rounding and no leading zero: ``.50%``."""
    return call_function("format_number", rate, lit(PERCENT_PATTERN))


def normalize_keyword(keyword: Column) -> Column:
    """Lowercase and trim a search keyword and collapse repeated spaces, returning null if it is blank."""
    return nullif(regexp_replace(trim(lower(keyword)), " {2,}", " "), lit(""))
