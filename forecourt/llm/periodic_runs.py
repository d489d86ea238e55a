"""Stretches of text that repeat the same words over and over, found in every document.

A run is a stretch whose words recur every ``period`` words and that no
neighbouring word continues. Such a stretch shares all but its first period
with itself, moved on by one period. So the suffixes of a document are sorted
by their words, and suffixes next to each other become the edges of a graph,
with the length of their common prefix as weight. The edges are taken in
descending order, as in Kruskal's algorithm, and each unites two classes of
suffixes. When two positions become neighbours within a class, and the prefix
they share is longer than the distance between them, a run starts at the first.

Prefixes too short for any wanted run are never looked at, so a text without
repeats costs no more than the sorting of its words.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import in_small_batches, unused_name

#: A run holds its period at least so many times, and so many words.
REPEATS, LEAST_WORDS = 3, 24

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def suffix_order(ids: np.ndarray, enough: int) -> np.ndarray | None:
    """Where the suffixes of a sequence start, in sorted order; None if no ``enough`` items in a row occur twice."""
    n, width = len(ids), 1
    rank = np.unique(ids, return_inverse=True)[1] + 1
    while rank.max() < n:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:]
        rank = np.unique(rank * (n + 1) + following, return_inverse=True)[1] + 1
        width *= 2
    if width <= enough:
        return None
    order = np.empty(n, np.int64)
    order[rank - 1] = np.arange(n)
    return order


def common_prefixes(ids: list[int], order: list[int]) -> list[int]:
    """The length of the prefix that each suffix, in sorted order, shares with the one before it."""
    n = len(ids)
    before = [-1] * n
    for previous, suffix in zip(order, order[1:]):
        before[suffix] = previous
    by_start, shared = [0] * n, 0
    for i, j in enumerate(before):
        if j < 0:
            shared = 0
            continue
        end = n - max(i, j)
        while shared < end and ids[i + shared] == ids[j + shared]:
            shared += 1
        by_start[i] = shared
        shared = max(shared - 1, 0)
    return [by_start[i] for i in order]


def new_neighbours(order: list[int], shared: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours in a class, and the length of their common prefix, longest first.

    A class is a sorted list; the smaller of two goes into the larger one.
    """
    classes: dict[int, list[int]] = {}
    edges = sorted((k for k in range(1, len(order)) if shared[k] >= least), key=shared.__getitem__, reverse=True)
    for k in edges:
        large, small = (classes.get(i) or [i] for i in (order[k - 1], order[k]))
        if len(large) < len(small):
            large, small = small, large
        classes[large[0]] = large
        for i in small:
            insort(large, i)
            classes[i] = large
        joined = set(small)
        for i in small:
            at = bisect_left(large, i)
            if at and large[at - 1] not in joined:
                yield large[at - 1], i, shared[k]
            if at + 1 < len(large) and large[at + 1] not in joined:
                yield i, large[at + 1], shared[k]


def periodic_runs(words: list[bytes], repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and then period."""
    if len(words) < least_words:
        return []
    number: dict[bytes, int] = {}
    ids = [number.setdefault(w, len(number)) for w in words]
    # A run of n words and period p shares n - p words with itself: the least, whatever its period.
    least = -(-least_words * (repeats - 1) // repeats)
    order = suffix_order(np.array(ids), least)
    if order is None:
        return []
    order = order.tolist()
    runs = []
    for i, j, shared in new_neighbours(order, common_prefixes(ids, order), least):
        period = j - i
        if shared >= (repeats - 1) * period and shared + period >= least_words and (i == 0 or ids[i - 1] != ids[j - 1]):
            runs.append((i, shared + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without what any run repeats: only the first period of each stays."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]


def _search(repeats: int, least_words: int):
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            runs = periodic_runs(words, repeats, least_words)
            rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(collapse(words, runs)).decode()))
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], _FOUND.field(0).type), pa.array([r[1] for r in rows], pa.string())], fields=list(_FOUND))

    return F.arrow_udf(search, "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def find_periodic_runs(docs: DataFrame, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find every run in the column ``text`` and collapse it to its first period.

    Words are what ASCII white space separates. A run is as long as its period
    lasts, holds the period at least ``repeats`` times (3 or more) and has at
    least ``least_words`` words; runs may overlap. Adds ``runs``, an array of
    (start, length, period) in words, counted from 0, and ``collapsed``, the
    words that no run repeats, joined by spaces. Columns of these names are
    replaced; all others, and every row, stay as they are. A null text has no
    words, no runs and an empty ``collapsed``.
    """
    if repeats < 3:
        raise ValueError("a run repeats its period at least three times")
    docs = in_small_batches(docs).drop("runs", "collapsed")
    found = unused_name(docs, "found")
    return docs.withColumn(found, _search(repeats, least_words)(F.col("text"))).select(
        "*", F.col(found)["runs"].alias("runs"), F.col(found)["collapsed"].alias("collapsed")).drop(found)
