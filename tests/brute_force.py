"""Plain Python reference implementations of definitions and algorithms that are hard to express in SQL."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import cache
from itertools import pairwise

import pyarrow.parquet as pq


@cache
def load_actions(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/visit_actions.parquet").to_pylist()


def is_present(value: object) -> bool:
    return value not in (None, -1, "null")


def kind(row: dict) -> str:
    field_by_type = {
        "click": "click_category_id",
        "order": "order_category_ids",
        "pay": "pay_category_ids",
    }
    return next(
        (
            action_type
            for action_type, field in field_by_type.items()
            if is_present(row[field])
        ),
        "other",
    )


def is_product_click(row: dict) -> bool:
    return kind(row) == "click" and is_present(row["click_product_id"])


def valid_time(text: str) -> datetime | None:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", text)))
    except ValueError:
        return None


def filter_valid_times(rows: Iterable[dict]) -> list[dict]:
    return [
        row | {"time": time} for row in rows if (time := valid_time(row["action_time"]))
    ]


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sessions(rows: Iterable[dict]) -> dict[str, list[dict]]:
    return group_by(
        sorted(rows, key=lambda row: (row["action_time"], row["seq"])),
        lambda row: row["session_id"],
    )


def transitions(rows: Iterable[dict]) -> list[tuple[dict, dict]]:
    return [pair for steps in sessions(rows).values() for pair in pairwise(steps)]


def most_common(values: Iterable[int]) -> int:
    """Return the most frequent value, breaking ties by the smallest."""
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]


def subsequence_counts(
    sequences: Sequence[Sequence], min_count: float, max_length: int
) -> dict[tuple, int]:
    """Return the support count of each pattern found in at least ``min_count`` sequences, by brute force."""

    def contains(sequence: Sequence, pattern: tuple) -> bool:
        remaining = iter(sequence)
        return all(item in remaining for item in pattern)

    counts = Counter(item for sequence in sequences for item in set(sequence))
    frequent_items = [item for item, count in counts.items() if count >= min_count]
    pattern_counts, frontier = {}, {(): sequences}
    for _ in range(max_length):
        candidates = {
            (*prefix, item): [
                sequence for sequence in matches if contains(sequence, (*prefix, item))
            ]
            for prefix, matches in frontier.items()
            for item in frequent_items
        }
        frontier = {
            pattern: matches
            for pattern, matches in candidates.items()
            if len(matches) >= min_count
        }
        pattern_counts |= {
            pattern: len(matches) for pattern, matches in frontier.items()
        }
    return pattern_counts


def components(
    nodes: Iterable[int], edges: Iterable[Iterable[int]]
) -> dict[int, set[int]]:
    """Map each node to its connected component. An edge may connect any number of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for edge in edges:
        merged = set().union(*(component_by_node[node] for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
