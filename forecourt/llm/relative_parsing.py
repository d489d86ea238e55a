"""Relative Lempel-Ziv parsing: sequences as factors copied from indexed reference text.

Pieces of text lie in blocks, each indexed by its sorted suffixes. A piece is
parsed greedily against a block: the longest match at its start becomes the
first factor, the longest match behind that the second, and so on. A factor
of at least a window's length repeats the windows in it. A window that no
factor covers can still match across the border of two, so the windows on
borders are looked up one by one.

Blocks double in size, and each piece is parsed against those that together
hold all pieces before it. All pieces are parsed side by side, a factor at a time.
"""

from __future__ import annotations

import numpy as np


class Suffixes:
    """All suffixes of some pieces in sorted order, with the longest common prefix of any two."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        """``symbols`` of all pieces one after the other. Each piece is closed by a symbol of its own, so no match leaves it."""
        ends = np.cumsum(lengths)
        known = np.unique(symbols, return_inverse=True)[1]
        text = np.insert(known, ends, len(known) + np.arange(len(ends)))
        self.start = ends - lengths + np.arange(len(ends))
        self.ranks = [np.unique(text, return_inverse=True)[1]]
        n = len(text)
        while self.ranks[-1].max(initial=0) < n - 1:
            rank, width = self.ranks[-1], 1 << len(self.ranks) - 1
            following = np.zeros(n, np.int64)
            following[:-width] = rank[width:] + 1
            self.ranks.append(np.unique(rank * (n + 1) + following, return_inverse=True)[1])
        self.rank = self.ranks[-1]
        self.at_rank = np.argsort(self.rank)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``i`` and ``j``, of different pieces, share."""
        total = np.zeros(len(i), np.int64)
        for level in range(len(self.ranks) - 2, -1, -1):
            same = self.ranks[level][i + total] == self.ranks[level][j + total]
            total += same.astype(np.int64) << level
        return total


class Blocks:
    """Every other ``size`` pieces as a reference block for the ``size`` pieces behind it."""

    def __init__(self, suffixes: Suffixes, piece: np.ndarray, size: int):
        self.suffixes, self.n = suffixes, len(piece)
        self.pair = piece // (2 * size)
        reference = suffixes.at_rank[(piece // size % 2 == 0)[suffixes.at_rank]]
        self.index = np.sort(self.pair[reference] * self.n + suffixes.rank[reference])

    def longest_match(self, at: np.ndarray) -> np.ndarray:
        """The longest prefix of each suffix that occurs in the block before its piece: it is that of a neighbour."""
        place = np.searchsorted(self.index, self.pair[at] * self.n + self.suffixes.rank[at])
        longest = np.zeros(len(at), np.int64)
        for neighbour in (place - 1, place):
            key = self.index[np.clip(neighbour, 0, len(self.index) - 1)]
            near = (neighbour >= 0) & (neighbour < len(self.index)) & (key // self.n == self.pair[at])
            found = self.suffixes.common(at[near], self.suffixes.at_rank[key[near] % self.n])
            longest[near] = np.maximum(longest[near], found)
        return longest


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to ``last``, both included."""
    n = np.maximum(last - first + 1, 0)
    return np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


def repeated_starts(symbols: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also occur in an earlier piece: their pieces and offsets, in order.

    ``symbols`` holds the pieces one after the other, ``lengths`` the length of each, ``window`` at least.
    """
    suffixes = Suffixes(symbols, lengths)
    piece = np.repeat(np.arange(len(lengths)), lengths + 1)
    repeated = np.zeros(len(piece), bool)
    size = 1
    while size < len(lengths):
        blocks = Blocks(suffixes, piece, size)
        parsed = np.flatnonzero(np.arange(len(lengths)) // size % 2)
        at, end = suffixes.start[parsed], suffixes.start[parsed] + lengths[parsed]
        before = at - 1
        while len(at):
            length = blocks.longest_match(at)
            repeated[_ranges(at, at + length - window)] = True
            # Windows that start in the factor before and end in this one.
            border = _ranges(np.maximum(before + 1, at - window + 1), np.minimum(at - 1, at + length - window))
            repeated[border[blocks.longest_match(border) >= window]] = True
            before, at = at, at + np.maximum(length, 1)
            going = before + window < end  # Else no window is left that starts behind the factor's first symbol.
            before, at, end = before[going], at[going], end[going]
        size *= 2
    found = np.flatnonzero(repeated)
    return piece[found], found - suffixes.start[piece[found]]
