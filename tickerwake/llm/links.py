"""Groups of linked items within one task, as the least member of each."""

from __future__ import annotations

import numpy as np


class LeastMembers:
    """Joins items 0 to n - 1 by links; ``least`` holds the least item that each is joined with."""

    def __init__(self, n: int) -> None:
        self.least = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.least[a], self.least[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.least, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(onward := self.least[self.least], self.least):
                self.least = onward
