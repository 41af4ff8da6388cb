"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    spans, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        spans += [(start, end)] * flag
        start = end
    return spans


def repeated_bytes(texts: dict[int, str | None], width: int) -> dict[int, tuple]:
    """Remove all repeated byte windows and return (byte count, removed spans, remaining bytes) by document ID."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + width]
        for data in encoded.values()
        for i in range(len(data) - width + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        removed = [False] * len(data)
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removed[i : i + width] = [True] * width
        result[doc_id] = (
            len(data),
            flags_to_spans(removed),
            bytes(byte for byte, is_removed in zip(data, removed) if not is_removed),
        )
    return result


def repeated_passages(
    texts: dict[int, str | None], min_words: int, min_bytes: int
) -> dict[int, tuple]:
    """Like `repeated_bytes`, but only remove spans of at least `min_words` whole words or `min_bytes` bytes."""
    result = {}
    for doc_id, (size, spans, _) in repeated_bytes(
        texts, min(2 * min_words - 1, min_bytes)
    ).items():
        data, removed = (texts[doc_id] or "").encode(), [False] * size
        for start, end in spans:
            before = data[:start][-1:]
            span = data[start:end]
            after = data[end:][:1]
            num_partial_words = (before.isalnum() and not span[:1].isspace()) + (
                after.isalnum() and not span[-1:].isspace()
            )
            if (
                len(span) >= min_bytes
                or len(span.split()) - num_partial_words >= min_words
            ):
                removed[start:end] = [True] * len(span)
        result[doc_id] = (
            size,
            flags_to_spans(removed),
            bytes(byte for byte, is_removed in zip(data, removed) if not is_removed),
        )
    return result


def repeated_words(texts: dict[int, str | None], width: int) -> dict[int, tuple]:
    """Remove previously seen word windows and return (word count, removed spans, remaining text) by document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        removed = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                removed[i : i + width] = [True] * width
            seen.add(window)
        result[doc_id] = (
            len(words),
            flags_to_spans(removed),
            " ".join(w for w, is_removed in zip(words, removed) if not is_removed),
        )
    return result


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = WORD.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def similar_pairs(
    sets: dict[int, frozenset], threshold_pct: int = 80
) -> set[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for element in sets[doc_id]:
            inverted_index[element].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return {
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def components(doc_ids: list[int], edges: set[tuple[int, int]]) -> dict[int, int]:
    parents = {doc_id: doc_id for doc_id in doc_ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in doc_ids}


def packed_loads(lengths: list[int], capacity: int) -> list[int]:
    """Pair up large pieces, pack small ones with best-fit decreasing, and return the sorted sequence loads."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)
