"""Windows of a sequence, filed so that equal ones meet.

Each window is filed under its anchor, the run of symbols in it with the
smallest hash. Consecutive windows mostly share an anchor; together they are a
stretch. Equal windows have equal anchors, and equal stretches equal contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 18

#: Rows without an anchor are runs of windows that an equal stretch repeats.
STRETCH = "anchor long, content long, doc_id long, start long, windows long"


class Stretches:
    """Cuts sequences into stretches of windows that share an anchor.

    Windows have ``length`` symbols, anchors ``anchor`` of them, or as many as
    a window has. Symbols are unsigned integers.
    """

    def __init__(self, length: int, anchor: int):
        self.length, self.anchor = length, min(anchor, length)
        n = _BLOCK + length + 1
        self.power = np.cumprod(np.full(n, _BASE, np.uint64)) * np.uint64(pow(_BASE, -1, 1 << 64))
        self.inverse = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)) * np.uint64(_BASE)

    def of(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Anchor hash, content hash, first window and number of windows of each stretch."""
        blocks = [self._of_block(symbols[k:k + _BLOCK + self.length - 1], k)
                  for k in range(0, len(symbols) - self.length + 1, _BLOCK)]
        return tuple(np.concatenate(c) for c in zip(*blocks)) if blocks else (np.empty(0, np.uint64),) * 4

    def _of_block(self, x: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
        sums = np.zeros(len(x) + 1, np.uint64)
        np.cumsum((x + np.uint64(1)) * self.power[:len(x)], out=sums[1:])
        h = (sums[self.anchor:] - sums[:-self.anchor]) * self.inverse[:len(x) - self.anchor + 1]
        h ^= h >> np.uint64(32)
        h *= _MIX
        h ^= h >> np.uint64(32)
        # The smallest hash, and the first place of it, in each window: by doubling the span of the minimum.
        low = h & np.uint64(0xFFFFFFFFFFF00000) | np.arange(len(h), dtype=np.uint64)
        span, wanted = 1, self.length - self.anchor + 1
        while span < wanted:
            step = min(span, wanted - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        place = (low & np.uint64(0xFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        windows = np.diff(np.append(start, len(place)))
        end = start + windows + self.length - 1
        content = (sums[end] - sums[start]) * self.inverse[start] + windows.astype(np.uint64) * _MIX
        return h[place[start]], content, start + first, windows

    def single(self, x: np.ndarray) -> np.ndarray:
        """Content hash of each window of a stretch."""
        sums = np.zeros(len(x) + 1, np.uint64)
        np.cumsum((x + np.uint64(1)) * self.power[:len(x)], out=sums[1:])
        return (sums[self.length:] - sums[:-self.length]) * self.inverse[:len(x) - self.length + 1]


def reduced(anchor, content, doc_id, start, windows) -> Iterator[pa.RecordBatch]:
    """The earliest of equal stretches, and the others as runs to remove; a repeated row is no copy of itself."""
    order = np.lexsort((start, doc_id, content, anchor))
    a, c, d, s = anchor[order], content[order], doc_id[order], start[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(a) else order
    kept, copies = np.sort(order[new]), np.sort(order[(d != d[first]) | (s != s[first])])
    d, s, w = doc_id[copies], start[copies], windows[copies]
    run = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (s[1:] != s[:-1] + w[:-1]))[:len(d)])
    runs = (d[run], s[run], np.add.reduceat(w, run) if len(run) else w)
    none = np.zeros(len(run), np.int64)
    for k in range(0, len(kept), 50_000):
        at = kept[k:k + 50_000]
        yield _batch(False, anchor.view(np.int64)[at], content.view(np.int64)[at], doc_id[at], start[at], windows[at])
    for k in range(0, len(run), 50_000):
        yield _batch(True, *(c[k:k + 50_000] for c in (none, none, *runs)))


def _batch(removed: bool, *columns: np.ndarray) -> pa.RecordBatch:
    hashes = [pa.nulls(len(c), pa.int64()) if removed else pa.array(c) for c in columns[:2]]
    return pa.RecordBatch.from_arrays([*hashes, *map(pa.array, columns[2:])],
                                      ["anchor", "content", "doc_id", "start", "windows"])


def later_copies(stretches: DataFrame) -> DataFrame:
    """Add ``removed``: whether an equal stretch starts earlier. Equal places, of repeated rows, rank equal."""
    earlier = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    return stretches.repartition("anchor", "content").withColumn("removed", F.rank().over(earlier) > 1)
