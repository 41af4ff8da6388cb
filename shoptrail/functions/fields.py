"""Column expressions for classifying actions and parsing their id lists.

The raw log uses sentinel values instead of nulls: -1 for a missing number and ``null`` for a missing
string. Stored tables may also contain SQL nulls, and both forms are treated as missing. The predicates
here never evaluate to null, so they are safe to negate, and they push down into Parquet scans.

Expressions are cached because rebuilding them takes thousands of JVM calls per query.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    lit,
    rtrim,
    sort_array,
    split,
    substring,
    when,
)

# The log's missing-value sentinels and id list separator.
MISSING_ID = -1
MISSING_TEXT = "null"
LIST_SEPARATOR = ","

CLICK = "click"
ORDER = "order"
PAY = "pay"
OTHER = "other"

# Columns that determine a row's action type and categories.
CATEGORY_FIELDS = ("click_category_id", "order_category_ids", "pay_category_ids")


@cache
def has_id(name: str) -> Column:
    """Return true where the numeric column is neither null nor the missing-id sentinel."""
    return col(name).isNotNull() & (col(name) != MISSING_ID)


@cache
def has_text(name: str) -> Column:
    """Return true where the string column has a value. Empty strings and uppercase ``NULL`` count as values."""
    return col(name).isNotNull() & (col(name) != MISSING_TEXT)


@cache
def is_click() -> Column:
    """Return true for a click, which takes precedence over any order or payment list on the same row."""
    return has_id("click_category_id")


@cache
def is_order() -> Column:
    """Return true for an order, which takes precedence over a payment list on the same row."""
    return ~is_click() & has_text("order_category_ids")


@cache
def is_payment() -> Column:
    """Return true for a row that lists paid categories and is neither a click nor an order."""
    return ~is_click() & ~has_text("order_category_ids") & has_text("pay_category_ids")


@cache
def is_search() -> Column:
    """Return true for a row with a search keyword, regardless of action type."""
    return has_text("search_keyword")


@cache
def is_product_click() -> Column:
    """Return true for a click with a product id."""
    return is_click() & has_id("click_product_id")


@cache
def is_placeholder_session() -> Column:
    """Return true where the site failed to assign a session id."""
    return col("session_id").isin("", MISSING_TEXT)


@cache
def action_type() -> Column:
    """Classify the row as ``click``, ``order``, ``pay`` or ``other``, in that order of precedence."""
    return (
        when(is_click(), CLICK)
        .when(has_text("order_category_ids"), ORDER)
        .when(has_text("pay_category_ids"), PAY)
        .otherwise(OTHER)
    )


@cache
def list_items(name: str) -> Column:
    """Split a comma-separated list into a string array, preserving whitespace and duplicates.

    Trailing empty items are dropped, so ``1,2,`` has two items and ``,`` has none. An empty string
    yields one empty item, and a missing value yields an empty array.
    """
    trimmed = rtrim(name, lit(LIST_SEPARATOR))
    has_items = has_text(name) & ((trimmed != "") | (col(name) == ""))
    return when(has_items, split(trimmed, LIST_SEPARATOR)).otherwise(
        _empty_string_array()
    )


@cache
def basket_items(name: str) -> Column:
    """Return the distinct, non-empty items of a comma-separated list, sorted lexicographically."""
    return sort_array(array_distinct(array_remove(list_items(name), "")))


@cache
def category_items() -> Column:
    """Return the category ids for the row's action type as a string array."""
    return _items_by_action_type(
        "click_category_id", "order_category_ids", "pay_category_ids"
    )


@cache
def product_items() -> Column:
    """Return the product ids for the row's action type as a string array, aligned with :func:`category_items`."""
    return _items_by_action_type(
        "click_product_id", "order_product_ids", "pay_product_ids"
    )


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint, returning null for anything else.

    The cast validates everything but padding, so only the first and last characters are checked (faster than a regex).
    """
    has_valid_start = F.ascii(text).between(ord("+"), ord("9"))
    has_valid_end = F.ascii(substring(text, -1, 1)).between(ord("0"), ord("9"))
    return when(has_valid_start & has_valid_end, text.try_cast("bigint"))


def parse_plain_id(text: Column) -> Column:
    """Parse an id in canonical decimal form, returning null for input such as ``01``, ``+1`` or ``a``."""
    number = text.try_cast("bigint")
    return when(number.cast("string") == text, number)


def _items_by_action_type(click_col: str, order_col: str, pay_col: str) -> Column:
    return (
        when(is_click() & has_id(click_col), array(col(click_col).cast("string")))
        .when(is_order(), list_items(order_col))
        .when(is_payment(), list_items(pay_col))
        .otherwise(_empty_string_array())
    )


@cache
def _empty_string_array() -> Column:
    return array().cast("array<string>")
