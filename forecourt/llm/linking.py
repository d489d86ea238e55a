"""Disjoint sets over array positions, to reduce the links found in one task to a forest."""

from __future__ import annotations

import numpy as np


class Forest:
    """Positions 0 to n - 1; linked ones share a root, their smallest position."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while not np.array_equal(further := self.parent[up], up):
            up = further
        return up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link a[i] with b[i] for every i."""
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions that aren't roots, and their roots: all links there are, as a forest."""
        at = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return at, self.roots(at)
