"""Burrows-Wheeler transforms of text pieces, and their merge by iterative interleave refinement.

A shard is a circular string: its pieces, each followed by a separator. Its
transform lists, for all rotations in sorted order, the symbols in front of
them. Two transforms are merged without sorting rotations again: starting
from "all of A, then all of B", each round reads the symbols in the present
order and sorts them stably, which orders the rotations by more of their
symbols. Several symbols are read as one, as many as a 16-bit number can tell
apart in the text at hand.

Where two neighbours in the order start to differ, a border is set; borders
never go away. After enough rounds the borders enclose the intervals of
rotations whose common prefix has the wanted length.
"""

from __future__ import annotations

import numpy as np

#: Never occurs in UTF-8.
SEPARATOR = b"\xff"


class Shard:
    """Pieces of text as a circular string, with its rotations in sorted order."""

    def __init__(self, pieces: list[bytes], depth: int):
        self.text = text = np.frombuffer(SEPARATOR.join([*pieces, b""]), np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        self.piece = np.repeat(np.arange(len(pieces)), lengths)
        self.offset = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.rotation = _sorted_rotations(text, depth)


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Rotations in the order of at least their first ``depth`` symbols, by doubling the sorted prefix."""
    n = len(text)
    key, known = np.zeros(n, np.uint64), 8
    for k in range(known):
        key = key << np.uint64(8) | np.roll(text, -k)
    while True:
        order = np.argsort(key)
        new = np.empty(n, bool)
        new[:1] = False
        np.not_equal(key[order[1:]], key[order[:-1]], out=new[1:])
        if known >= depth or new[1:].all():
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        key = rank * np.uint64(n) + np.roll(rank, -known)
        known *= 2


def _transforms(a: Shard, b: Shard, depth: int) -> tuple[int, np.ndarray]:
    """The symbols in front of all rotations, those of ``a`` first, and how many text symbols each stands for."""
    sides = [(s.text, s.rotation) for s in (a, b)]
    codes, width, size = [text.astype(np.int64) for text, _ in sides], 1, 256
    while depth % (2 * width) == 0 and size * size <= 1 << 24:
        pairs = [np.roll(c, width) * size + c for c in codes]
        used = np.bincount(np.concatenate(pairs), minlength=1) > 0
        if np.count_nonzero(used) > 1 << 16:
            break
        number = np.cumsum(used) - 1
        codes, width, size = [number[p] for p in pairs], 2 * width, int(number[-1]) + 1
    return width, np.concatenate([np.roll(c, 1).astype(np.uint16)[rotation] for c, (_, rotation) in zip(codes, sides)])


def merge(a: Shard, b: Shard, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two shards: which rotations, in order, are of ``b``; and each one's interval.

    Rotations of one interval share their first ``depth`` symbols.
    """
    width, transforms = _transforms(a, b, depth)
    n = len(a.text)
    place = np.arange(len(transforms), dtype=np.int32)
    from_b = place >= n
    interval, border = np.zeros(len(place), np.int32), np.zeros(len(place), bool)
    for _ in range(0, depth, width):
        of_b = np.cumsum(from_b, dtype=np.int32)
        symbols = transforms[np.where(from_b, of_b + (n - 1), place - of_b)]
        order = np.argsort(symbols, kind="stable")
        from_b, symbols, interval = from_b[order], symbols[order], interval[order]
        border[1:] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(border, dtype=np.int32)
    return from_b, interval


def repeated_windows(pieces: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that also occur earlier among the pieces.

    Piece i holds ``windows[i]`` windows, at its first offsets; earlier means
    in a piece before it or at a smaller offset. Every other piece goes into
    one shard, the rest into the other, and the two are merged. Returns piece
    and offset of each such window, in order.
    """
    if len(pieces) < 2:
        pieces, windows = [*pieces, b""], np.append(windows, 0)
    a, b = Shard(pieces[::2], length), Shard(pieces[1::2], length)
    from_b, interval = merge(a, b, length)
    piece, offset = np.empty(len(from_b), np.int64), np.empty(len(from_b), np.int64)
    for side, shard, first in ((~from_b, a, 0), (from_b, b, 1)):
        piece[side] = 2 * shard.piece[shard.rotation] + first
        offset[side] = shard.offset[shard.rotation]
    full = offset < windows[piece]
    piece, offset, interval = piece[full], offset[full], interval[full]
    if not len(piece):
        return piece, offset
    place = piece << 32 | offset
    starts = np.flatnonzero(np.diff(interval, prepend=-1))
    first = np.minimum.reduceat(place, starts)
    later = np.sort(place[place > np.repeat(first, np.diff(np.append(starts, len(place))))])
    return later >> 32, later & 0xFFFFFFFF
