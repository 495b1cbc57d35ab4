"""A tree as balanced parentheses: every node opens before its subtree and closes after it."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """Subtree bounds of a tree given by the depths of its nodes in preorder.

    The excess of a position is the number of parentheses open there.  A node
    closes where the excess first falls below its own; blocks that keep their
    lowest excess, and a tree of minima over these, skip what lies between.
    """

    def __init__(self, depths: np.ndarray):
        n = len(depths)
        closed_before = depths[:-1] - depths[1:] + 1  # nodes that close before the next one opens
        self.opens = np.arange(n) + np.concatenate([[0], np.cumsum(closed_before)])
        signs = np.full(2 * n, -1, np.int8)
        signs[self.opens] = 1
        self.excess = np.cumsum(signs, dtype=np.int64)
        padding = -len(signs) % BLOCK
        blocks = np.pad(self.excess, (0, padding), constant_values=n + 1).reshape(-1, BLOCK)
        self._minima = [blocks.min(1)]
        while len(self._minima[-1]) > 1:
            last = self._minima[-1]
            last = np.append(last, n + 1) if len(last) % 2 else last
            self._minima.append(last.reshape(-1, 2).min(1))
        self.closes = self.find_close(self.opens)
        #: Nodes in each subtree, its top included; the subtree follows its top in preorder.
        self.sizes = (self.closes - self.opens + 1) // 2

    def _first_below(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """First position from ``start`` on, within its block, with an excess under ``limit``; else -1."""
        found = np.full(len(start), -1)
        waiting = np.arange(len(start))
        at = start.copy()
        for _ in range(BLOCK):
            here = self.excess[np.minimum(at[waiting], len(self.excess) - 1)] < limit[waiting]
            found[waiting[here]] = at[waiting[here]]
            waiting = waiting[~here]
            at[waiting] += 1
            waiting = waiting[at[waiting] % BLOCK != 0]
            if not len(waiting):
                break
        return found

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses at ``opens`` close."""
        limit = self.excess[opens]
        closes = self._first_below(opens + 1, limit) if len(opens) else opens.copy()
        closes[(opens + 1) % BLOCK == 0] = -1  # the next position starts another block
        far = np.flatnonzero(closes < 0)
        block, level = opens[far] // BLOCK, np.zeros(len(far), np.int64)
        up = np.arange(len(far))
        for k, minima in enumerate(self._minima):  # up to the first right neighbour that holds the close
            right = block[up] + 1
            inside = (block[up] % 2 == 0) & (right < len(minima))
            inside[inside] = minima[right[inside]] < limit[far[up[inside]]]
            block[up[inside]] += 1
            level[up[inside]] = k
            up = up[~inside]
            block[up] //= 2
        for k in range(len(self._minima) - 1, 0, -1):  # and down to its leftmost block
            down = np.flatnonzero(level == k)
            left = block[down] * 2
            block[down] = left + (self._minima[k - 1][left] >= limit[far[down]])
            level[down] = k - 1
        closes[far] = self._first_below(block * BLOCK, limit[far])
        return closes

    def parents(self) -> np.ndarray:
        """The parent of each node in preorder; -1 for the first."""
        depth, span = self.excess[self.opens], len(self.excess)
        keys = depth * span + self.opens
        order = np.argsort(keys, kind="stable")
        at = np.searchsorted(keys[order], keys - span) - 1
        parents = order[np.maximum(at, 0)]
        parents[0] = -1
        return parents

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        before = np.concatenate([[0], np.cumsum(values)])
        first = np.arange(len(values))
        return before[first + self.sizes] - before[first]


def range_minima(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for each pair; no range may be empty."""
    result = np.zeros(len(start), values.dtype)
    width = np.frexp((end - start).astype(float))[1] - 1  # largest power of two that fits
    lowest = values
    for k in range(int(width.max(initial=-1)) + 1):
        here = width == k
        result[here] = np.minimum(lowest[start[here]], lowest[end[here] - (1 << k)])
        lowest = np.minimum(lowest[: -(1 << k)], lowest[1 << k :])
    return result
