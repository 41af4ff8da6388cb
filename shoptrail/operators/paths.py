"""Page paths: the page sequences that define conversion funnels."""

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    map_from_arrays,
    posexplode,
    split,
    transform,
    try_element_at,
)

from shoptrail.functions import fields

MAIN_PATH = (1, 2, 3, 4, 5, 6, 7, 8)


def parse_path(text: str) -> tuple[int, ...]:
    """Parse a path such as ``1,2,3`` into page ids, raising ``ValueError`` if any id is invalid."""
    tokens = text.split(fields.LIST_SEPARATOR)
    for item in tokens:
        if (
            not re.fullmatch(r"0|-?[1-9][0-9]*", item)
            or not -(2**63) <= int(item) < 2**63
        ):
            raise ValueError(f"{item!r} in the path {text!r} is not a page id")
    return tuple(map(int, tokens))


def page_array(pages: Sequence[int]) -> Column:
    """Return the page ids as an array literal."""
    return lit(list(pages)).cast("array<bigint>")


def next_pages_on_path(page: Column, path: Sequence[int]) -> Column:
    """Return an array of the distinct successors of ``page`` on the path, or null if there are none."""
    successors = defaultdict(list)
    for source, target in dict.fromkeys(pairwise(path)):
        successors[source].append(target)
    targets = lit(list(successors.values())).cast("array<array<bigint>>")
    return try_element_at(map_from_arrays(page_array(list(successors)), targets), page)


def explode_path_hops(paths: DataFrame) -> DataFrame:
    """Explode each ``page_list`` into distinct hops, with ``hop_no`` as the position of the first occurrence.

    Only items in canonical decimal form are valid page ids. Hops containing an invalid item are
    dropped but still count toward the numbering.
    """
    pages = transform(split("page_list", fields.LIST_SEPARATOR), fields.parse_plain_id)
    sources = paths.withColumn("pages", pages).select(
        "*", posexplode("pages").alias("index", "from_page")
    )
    return (
        sources.withColumn("to_page", get("pages", col("index") + 1))
        .dropna(subset=["from_page", "to_page"])
        .groupBy("path_id", "from_page", "to_page")
        .agg((F.min("index") + 1).alias("hop_no"))
    )
