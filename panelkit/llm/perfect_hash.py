"""A minimal perfect hash: distinct keys numbered from 0 without gaps or collisions."""

from __future__ import annotations

import numpy as np

from panelkit.llm.shingles import mixed


class PerfectHash:
    """Places in a dense array for a fixed set of 64-bit keys.

    Each level has two bits a key.  Keys that have a bit to themselves are placed
    there, the others go on to the next level.  A key's number is the count of
    set bits before its own.  The keys stand beside the bits, so that a key from
    outside the set is told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        left, placed = np.unique(keys), 0
        n = len(left)
        self.keys = np.zeros(n, np.uint64)
        while len(left):
            places = 2 * len(left)
            at = self._place(left, places)
            alone = np.bincount(at, minlength=places) == 1
            numbers = placed + np.cumsum(alone) - 1
            own = alone[at]
            self.keys[numbers[at[own]]] = left[own]
            self.levels.append((places, alone, numbers))
            placed += int(own.sum())
            left = left[~own]

    def _place(self, keys: np.ndarray, places: int) -> np.ndarray:
        return (mixed(keys + np.uint64(places)) % np.uint64(places)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 if it is not in the set."""
        found = np.full(len(keys), -1)
        waiting = np.arange(len(keys))
        for places, alone, numbers in self.levels:
            at = self._place(keys[waiting], places)
            here = alone[at]
            found[waiting[here]] = numbers[at[here]]
            waiting = waiting[~here]
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found
