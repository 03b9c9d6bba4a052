"""Cells of space: rows that lie close together share one, and far cells can be ruled out for a query.

The cells are boxes along the directions in which a sample of the rows varies
most.  Together they fill the whole space, so every row has one, whether it was
in the sample or not.  A query is never nearer to a row than to the row's cell.
This module needs NumPy only, so that workers load it quickly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIRECTIONS = 8


@dataclass(frozen=True)
class Cells:
    """``splits`` has a row (direction, threshold, node below, node above) for each split; a node under zero is cell -node - 1."""

    centre: np.ndarray
    axes: np.ndarray
    splits: list[tuple[int, float, int, int]]
    low: np.ndarray
    high: np.ndarray

    def _along(self, points: np.ndarray) -> np.ndarray:
        return (points - self.centre) @ self.axes

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's cell."""
        along, cell = self._along(points), np.zeros(len(points), np.int32)
        waiting = [(0, np.arange(len(points)))] if self.splits else []
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                cell[rows] = -node - 1
                continue
            direction, threshold, below, above = self.splits[node]
            is_below = along[rows, direction] < threshold
            waiting += [(below, rows[is_below]), (above, rows[~is_below])]
        return cell

    def within(self, points: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether each cell (column) may hold rows no farther than ``limit`` (squared) from each point (row)."""
        along, least = self._along(points), np.zeros((len(points), len(self.low)))
        for i in range(along.shape[1]):
            at = along[:, i, None]
            # Rounding never moves a row or a point farther than this.
            slack = 1e-9 * (1 + np.abs(at))
            gap = np.maximum(np.maximum(self.low[:, i] - at, at - self.high[:, i]) - slack, 0)
            least += gap * gap
        return least * (1 - 1e-9) <= limit[:, None]


def fit_cells(sample: np.ndarray, count: int) -> Cells:
    """About ``count`` cells that hold equally many rows of the sample."""
    sample = sample.astype(float)
    centre = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.atleast_2d(np.cov(sample.T, bias=True)))
    axes = axes[:, ::-1][:, :DIRECTIONS]
    along = (sample - centre) @ axes
    splits, lows, highs = [], [], []

    def divide(rows: np.ndarray, parts: int, low: np.ndarray, high: np.ndarray) -> int:
        points = along[rows]
        spread = np.ptp(points, axis=0) if len(rows) else np.zeros(1)
        if parts > 1 and spread.max() > 0:
            direction = int(spread.argmax())
            threshold = float(np.quantile(points[:, direction], parts // 2 / parts))
            smallest = points[:, direction].min()
            if threshold <= smallest:
                # Many equal rows: part them from the others.
                threshold = float(points[points[:, direction] > smallest, direction].min())
            is_below = points[:, direction] < threshold
            node = len(splits)
            splits.append(())
            middle_high, middle_low = high.copy(), low.copy()
            middle_high[direction] = middle_low[direction] = threshold
            below = divide(rows[is_below], parts // 2, low, middle_high)
            splits[node] = (direction, threshold, below, divide(rows[~is_below], parts - parts // 2, middle_low, high))
            return node
        lows.append(low)
        highs.append(high)
        return -len(lows)

    edge = np.full(axes.shape[1], np.inf)
    divide(np.arange(len(sample)), count, -edge, edge)
    return Cells(centre, axes, splits, np.array(lows), np.array(highs))
