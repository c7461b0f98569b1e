"""A sparse table for vectorized range minimum queries and threshold searches."""

from __future__ import annotations

import numpy as np

from ledgerloom.scaling.staging import register_module_by_value

register_module_by_value(__name__)


class SparseTable:
    """Level k stores the minimum of each window of 2 ** k values. Values must be non-negative."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values)
        # Ranges that extend past the end hold the sentinel -1, which stops every search.
        self._levels = np.full((max(size.bit_length(), 1), size + 1), -1, np.int32)
        self._levels[0, :size] = values
        for level in range(1, len(self._levels)):
            half = 2 ** (level - 1)
            previous = self._levels[level - 1]
            np.minimum(
                previous[:-half], previous[half:], out=self._levels[level, :-half]
            )

    def minimum(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the minimum of each range `[start, stop)`. Ranges must be non-empty."""
        level = np.frexp(stop - start)[1] - 1
        return np.minimum(
            self._levels[level, start], self._levels[level, stop - 2**level]
        )

    def reach_right(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the largest `stop` such that no value in `[start, stop)` is below `threshold`."""
        stop = start.copy()
        for level in reversed(range(len(self._levels))):
            stop += (self._levels[level, stop] >= threshold) * 2**level
        return stop

    def reach_left(self, stop: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the smallest `start` such that no value in `[start, stop)` is below `threshold`."""
        start = stop.copy()
        for level in reversed(range(len(self._levels))):
            candidate = start - 2**level
            can_extend = (candidate >= 0) & (
                self._levels[level, np.maximum(candidate, 0)] >= threshold
            )
            start -= can_extend * 2**level
        return start
