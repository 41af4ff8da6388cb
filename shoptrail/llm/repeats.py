"""Shard a corpus so that per-shard indexes find every duplicate window.

A *window* is a fixed number of consecutive symbols (bytes or words). Its *anchor* is its minimizer: the
shorter substring within it that has the smallest hash. Equal windows have equal anchors, and adjacent
windows usually share one, so a text has far fewer anchors than windows.

1. Count anchors across the corpus. Windows whose anchor occurs only once cannot be duplicates and are skipped.
2. Route the other windows to the shard of their anchor's *home*, a canonical occurrence of it. Copies of
   a passage have the same homes, so they are routed as long contiguous segments and shuffled roughly once.
3. Index each shard and compare the actual symbols to find duplicate windows.
4. Salt hot anchors across several shards. Each of those shards forwards one occurrence of every
   distinct window, and these go through the same steps again with longer anchors.

Hashes are only used for routing, so collisions affect performance but never the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    log2,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.arrays import Ragged, changes, ranges, rolling_hashes, find_true_runs
from shoptrail.llm.batches import select_columns, map_batches, map_groups
from shoptrail.llm.corpus import materialize, text_or_empty
from shoptrail.plans.joins import salted_join
from shoptrail.sources.folders import scratch_folder

# A passage is a slice of a document's ``content`` that begins at symbol offset ``start``.
_DOCUMENT_KEY = ["id", "version"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "start"]
_PASSAGE_SCHEMA = "id long, version long, start long"
_WINDOWS_PER_BATCH = 1 << 16
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Symbols(Protocol):
    """A batch of texts represented as symbols. ``bounds`` holds the symbol offsets of each text."""

    bounds: np.ndarray

    def codes(self) -> np.ndarray:
        """Return a numeric code for each symbol that is stable across batches."""

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Return the bytes of the given symbol ranges."""

    def look_up(self, width: int) -> "Findings":
        """Index the texts and look up all their windows."""


class Findings(NamedTuple):
    """Two flags per symbol for the window starting there. Both are false where no full window fits.

    ``leading`` marks one occurrence of each distinct window as its representative for cross-shard comparison.
    """

    removed: np.ndarray
    leading: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Window and shard size settings for a duplicate search. Only ``read`` and ``width`` affect the result.

    A shard holds the text that about ``copies`` locations share with one home of ``block`` windows. Small
    shards are indexed together, up to ``index_bytes`` of text.
    """

    read: Callable[[Ragged], Symbols]
    width: int
    anchor: int
    block: int
    copies: int
    index_bytes: int

    def __post_init__(self) -> None:
        if self.width < 2 or not 1 <= self.anchor <= self.width or self.copies < 4:
            raise ValueError(
                "windows need at least 2 symbols, anchors 1 to that many, and shards 4 copies"
            )


def with_removed_spans(
    docs: DataFrame, search: RepeatSearch, **extra_searches: RepeatSearch
) -> DataFrame:
    """Return each input ``row`` as a struct, with the maximal ``spans`` covered by removed windows.

    Rows with the same id and text are treated as one document and get the same result. Within a shard,
    documents are ordered by ascending id, nulls first, then by a hash of the text.
    Each of ``extra_searches`` runs on the same input and adds a spans column named after its keyword.
    """
    key_cols = coalesce(col("doc_id").cast("long"), lit(-(2**63))), xxhash64(
        text_or_empty()
    )
    documents = docs.select(*key_cols, struct("*")).toDF(*_DOCUMENT_KEY, "row")
    passages = docs.select(
        *key_cols, lit(0).cast("long"), text_or_empty().cast("binary")
    )
    searches = {"spans": search, **extra_searches}
    for name, config in searches.items():
        with scratch_folder(docs.sparkSession, "repeats") as scratch_dir:
            removed = reduce(
                DataFrame.union,
                _find_ranges_to_remove(
                    passages.toDF(*_PASSAGE_KEY, "content"), config, scratch_dir
                ),
            )
            spans = materialize(_merge_spans(removed))
        documents = documents.join(
            spans.withColumnRenamed("spans", name), _DOCUMENT_KEY, "left"
        )
    return documents.select(
        "row", *(coalesce(name, array()).alias(name) for name in searches)
    )


def total_span_length(spans_col: str = "spans") -> Column:
    """Return the total number of symbols covered by the spans."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _find_ranges_to_remove(
    passages: DataFrame, search: RepeatSearch, scratch_dir: str
) -> Iterator[DataFrame]:
    anchor = search.anchor
    for level in count():
        routes = _route_passages(passages, search, anchor, f"{scratch_dir}/{level}")
        routed = passages.join(routes, _PASSAGE_KEY).dropDuplicates(_PASSAGE_KEY)
        schema = f"{_PASSAGE_SCHEMA}, shard long, is_dealt boolean, content binary"
        segments = map_batches(
            routed, partial(_extract_routed_passages, search), schema
        )
        schema = f"{_PASSAGE_SCHEMA}, end long, content binary"
        results = map_groups(
            segments,
            "shard",
            partial(_search_shards, search),
            schema,
            batch_bytes=search.index_bytes,
        )
        results = materialize(results, f"{scratch_dir}/{level}/found")
        yield results.filter(col("content").isNull()).select(*_PASSAGE_KEY, "end")
        passages = results.filter(col("content").isNotNull()).drop("end")
        if passages.isEmpty():
            return
        anchor = search.width - (search.width - anchor) // 3


def _route_passages(
    passages: DataFrame, search: RepeatSearch, anchor: int, scratch_dir: str
) -> DataFrame:
    """Assign a shard to each run of windows whose anchor occurs more than once, and group the routes by passage."""
    schema = f"{_PASSAGE_SCHEMA}, first int, end int, anchor long, hits int"
    runs = materialize(
        map_batches(passages, partial(_anchor_runs, search, anchor), schema),
        f"{scratch_dir}/runs",
    )
    # The document determines the high bits, so all anchors of a shared passage pick the same home document.
    block_id = shiftleft(xxhash64(*_PASSAGE_KEY), 20).bitwiseXOR(
        floor(col("first") / search.block)
    )
    aggregates = (
        F.sum("hits").alias("hits"),
        F.count("*").alias("runs"),
        F.min(block_id).alias("home"),
    )
    counts = runs.groupBy("anchor").agg(*aggregates)
    num_salts = (
        F.pow(2, ceil(log2(ceil(col("runs") / search.copies))))
        .cast("long")
        .alias("ways")
    )
    repeated = materialize(
        counts.filter(col("hits") > 1).select("anchor", "home", num_salts),
        f"{scratch_dir}/repeated",
    )

    shard = xxhash64("home", "ways", pmod(xxhash64(block_id), "ways")).alias("shard")
    route = struct("first", "end", shard, (col("ways") > 1).alias("is_dealt"))
    # Few anchors repeat, so a shuffle hash join is cheaper than sorting all runs.
    routes = salted_join(
        runs.drop("hits"), repeated.hint("shuffle_hash"), ["anchor"]
    ).groupBy(*_PASSAGE_KEY)
    return materialize(
        routes.agg(sort_array(collect_set(route)).alias("routes")),
        f"{scratch_dir}/routes",
    )


def _anchor_runs(search: RepeatSearch, anchor: int, batch: pa.RecordBatch) -> dict:
    """Find runs of windows that share an anchor within a block. ``hits`` counts each run's new anchor occurrences."""
    symbols = search.read(Ragged.of(batch["content"]))
    starts = symbols.bounds[:-1]
    window_counts = (np.diff(symbols.bounds) - search.width + 1).clip(min=0)
    change_points, anchors = _minimizers(symbols.codes(), search.width, anchor)
    block_counts = -(-window_counts // search.block)
    split_points = np.union1d(
        change_points,
        np.repeat(starts, block_counts) + ranges(0, block_counts) * search.block,
    )
    row_indices = np.searchsorted(symbols.bounds, split_points, "right") - 1
    is_window = split_points < (starts + window_counts)[row_indices]
    split_points = split_points[is_window]
    row_indices = row_indices[is_window]

    last_change = np.searchsorted(change_points, split_points, "right") - 1
    offsets = split_points - starts[row_indices]
    run_starts = np.flatnonzero(
        changes(row_indices, offsets // search.block, anchors[last_change])
    )
    hits = np.add.reduceat(
        (change_points[last_change] == split_points) | (offsets == 0),
        run_starts,
        dtype=np.int64,
    )
    row_indices = row_indices[run_starts]
    offsets = offsets[run_starts]
    anchors = anchors[last_change[run_starts]]
    ends = np.where(
        np.roll(offsets, -1) > 0, np.roll(offsets, -1), window_counts[row_indices]
    )
    columns = {
        "first": offsets,
        "end": ends,
        "anchor": anchors.view(np.int64),
        "hits": hits,
    }
    return select_columns(batch, *_PASSAGE_KEY, rows=row_indices) | columns


def _minimizers(
    codes: np.ndarray, width: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows where the minimizer changes position, and its hash at each. Ties go to the leftmost."""
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    last_position = -1
    for start in range(0, len(codes) - width + 1, _WINDOWS_PER_BATCH):
        hashes = rolling_hashes(
            codes[start : start + _WINDOWS_PER_BATCH + width - 1], anchor
        )
        minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, width - anchor + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        positions = (minima & _LOW_32_BITS_MASK).view(np.int64)
        changed = changes(positions)
        changed[0], last_position = (
            start + positions[0] != last_position,
            start + positions[-1],
        )
        change_points.append(start + np.flatnonzero(changed))
        anchors.append(hashes[positions[changed]])
    return np.concatenate(change_points), np.concatenate(anchors)


def _extract_routed_passages(search: RepeatSearch, batch: pa.RecordBatch) -> dict:
    """Extract the text covered by each passage's routes, merging adjacent routes to the same shard."""
    row_indices = pc.list_parent_indices(batch["routes"]).to_numpy()
    routes = batch["routes"].flatten()
    starts, ends, shards = (
        routes.field(name).to_numpy() for name in ("first", "end", "shard")
    )
    is_segment_start = changes(row_indices, shards, starts // search.block) | (
        starts != np.roll(ends, 1)
    )
    row_indices = row_indices[is_segment_start]
    starts = starts[is_segment_start]
    ends = ends[np.roll(is_segment_start, -1)]
    symbols = search.read(Ragged.of(batch["content"]))
    base_offsets = symbols.bounds[row_indices]
    return {
        **select_columns(batch, *_DOCUMENT_KEY, rows=row_indices),
        "start": batch["start"].to_numpy()[row_indices] + starts,
        "shard": shards[is_segment_start],
        "is_dealt": routes.field("is_dealt").filter(is_segment_start),
        "content": symbols.cut(
            base_offsets + starts, base_offsets + ends + search.width - 1
        ).to_binary(),
    }


def _search_shards(search: RepeatSearch, batch: pa.RecordBatch) -> dict:
    """Return the ranges to remove (with null ``content``) and the passages to forward to the next level."""
    batch = batch.sort_by([(name, "ascending") for name in _PASSAGE_KEY])
    symbols = search.read(Ragged.of(batch["content"]))
    window_flags = symbols.look_up(search.width)
    is_salted = np.repeat(
        batch["is_dealt"].to_numpy(zero_copy_only=False), np.diff(symbols.bounds)
    )
    removed = find_true_runs(window_flags.removed)
    forwarded = find_true_runs(window_flags.leading & is_salted)
    starts, ends = np.hstack([removed, forwarded]) + [[0], [search.width - 1]]
    row_indices = np.searchsorted(symbols.bounds, starts, "right") - 1
    shifts = (batch["start"].to_numpy() - symbols.bounds[:-1])[row_indices]
    num_removed = len(removed[0])
    contents = [
        pa.nulls(num_removed, pa.large_binary()),
        symbols.cut(starts[num_removed:], ends[num_removed:]).to_binary(),
    ]
    columns = {
        "start": starts + shifts,
        "end": ends + shifts,
        "content": pa.concat_arrays(contents),
    }
    return select_columns(batch, *_DOCUMENT_KEY, rows=row_indices) | columns


def _merge_spans(removed: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    with_span_start = removed.withColumn("opening", span_start).withColumn(
        "start", F.max("opening").over(window_spec)
    )
    spans = with_span_start.groupBy(*_DOCUMENT_KEY, "start").agg(
        F.max("end").alias("end")
    )
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
