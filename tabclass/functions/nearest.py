"""The nearest rows of one matrix for each row of another, comparing only rows that can matter.

Rows are dealt into boxes: runs of rows that lie close together along the
directions in which the data varies most.  How far a query is from a box in
these directions is never more than its distance to any row inside, so a box
that lies farther away than the k-th nearest row found so far is skipped
whole.  Boxes are visited from near to far, which makes that limit tight
early.  The distances to all rows of a box come from one matrix product, and
only those within the limit are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

QUERY_BOX = 256
ROW_BOX = 1024
DIRECTIONS = 8


@dataclass
class Links:
    """For each link the query, the row and their squared distance."""

    query: np.ndarray
    row: np.ndarray
    distance: np.ndarray

    def sorted(self) -> Links:
        """By query, then distance, then row."""
        order = np.lexsort((self.row, self.distance, self.query))
        return Links(self.query[order], self.row[order], self.distance[order])

    def __add__(self, other: Links) -> Links:
        pairs = zip((self.query, self.row, self.distance), (other.query, other.row, other.distance), strict=True)
        return Links(*map(np.concatenate, pairs))


def boxes(points: np.ndarray, size: int) -> np.ndarray:
    """An order of the points in which each run of ``size`` lies close together."""
    order = np.arange(len(points))
    parts = [(0, len(points))]
    while parts:
        start, end = parts.pop()
        if end - start <= size:
            continue
        rows = order[start:end]
        along = points[rows]
        widest = (along.max(axis=0) - along.min(axis=0)).argmax()
        middle = -(-(end - start) // size) // 2 * size
        order[start:end] = rows[np.argpartition(along[:, widest], middle)]
        parts += [(start, start + middle), (start + middle, end)]
    return order


class Search:
    """Distances from blocks of queries to boxes of rows.

    With ``exact`` all entries are whole numbers whose products the matrices'
    type holds without rounding.  Otherwise a product only finds candidates,
    whose distances are then taken from the differences.  A query and a row
    with the same entry in the ``groups`` (of queries, of rows) never meet.
    """

    def __init__(self, queries: np.ndarray, rows: np.ndarray, exact: bool, groups: tuple[np.ndarray, np.ndarray] | None = None):
        self._exact, self._groups = exact, groups
        wide = rows.astype(float)
        centre = wide.mean(axis=0)
        _, axes = np.linalg.eigh(np.atleast_2d(np.cov(wide.T, bias=True)))
        axes = axes[:, ::-1][:, :DIRECTIONS]
        near_queries, near_rows = (queries - centre) @ axes, (wide - centre) @ axes
        self._order, self._row_order = boxes(near_queries, QUERY_BOX), boxes(near_rows, ROW_BOX)
        self._queries, self._rows = queries[self._order], rows[self._row_order]
        self._near = near_queries[self._order]
        self._starts = np.arange(0, len(rows), ROW_BOX)
        near_rows = near_rows[self._row_order]
        self._low, self._high = np.minimum.reduceat(near_rows, self._starts), np.maximum.reduceat(near_rows, self._starts)
        norms_q, norms_r = ((x * x).sum(axis=1, keepdims=True) for x in (self._queries, self._rows))
        # |q - r|^2 = -2 q.r + |q|^2 + |r|^2 as a single product.
        self._left = np.hstack([-2 * self._queries, norms_q, np.ones_like(norms_q)])
        self._right = np.hstack([self._rows, np.ones_like(norms_r), norms_r])
        self._slack = 0.0 if exact else 1e-9 * float(norms_q.max() + norms_r.max()) + 1e-12
        self.compared = 0

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Each block of queries with its least possible squared distance to every box."""
        for start in range(0, len(self._queries), QUERY_BOX):
            block = slice(start, start + QUERY_BOX)
            at = self._near[block][:, None]
            gap = np.maximum(np.maximum(self._low - at, at - self._high), 0)
            yield block, (gap * gap).sum(axis=2) * (1 - 1e-9) - 1e-6

    def within(self, block: slice, box: int, least: np.ndarray, limit: np.ndarray, k: int | None = None) -> Links:
        """Links from the block's queries (numbered within it) to rows of the box, no farther than ``limit``.

        With ``k``, a query without a limit gets the distance of its k-th nearest row here.
        """
        asked = np.flatnonzero(least[:, box] <= limit)
        rows = slice(self._starts[box], self._starts[box] + ROW_BOX)
        left = self._left[block]
        distance = (left if len(asked) == len(left) else left[asked]) @ self._right[rows].T
        self.compared += distance.size
        if self._groups:
            of_queries, of_rows = self._groups[0][self._order[block][asked]], self._groups[1][self._row_order[rows]]
            distance[of_queries[:, None] == of_rows] = np.inf
        limit = limit[asked]
        if k and k < distance.shape[1] and np.isinf(limit).all():
            limit = np.partition(distance, k - 1, axis=1)[:, k - 1]
        limit = limit + self._slack
        # Most queries have no row within their limit, which their smallest distance tells at once.
        some = np.flatnonzero(distance.min(axis=1) <= limit)
        distance, asked = distance[some], asked[some]
        query, row = np.nonzero(distance <= limit[some, None])
        found = distance[query, row]
        if self._groups:
            apart = np.isfinite(found)
            query, row, found = query[apart], row[apart], found[apart]
        if not self._exact:
            found = ((self._rows[rows][row] - self._queries[block][asked][query]) ** 2).sum(axis=1)
        return Links(asked[query], self._row_order[rows][row], found)

    def of_queries(self, block: slice, values: np.ndarray) -> np.ndarray:
        """The values that belong to the block's queries, from one for each query in the input."""
        return values[self._order[block]]

    def numbered(self, block: slice, links: Links) -> Links:
        """The links with the queries' numbers in the input."""
        return Links(self._order[block][links.query], links.row, links.distance)


def _nothing(kind: np.dtype) -> Links:
    return Links(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind))


def nearest_rows(search: Search, k: int, limits: np.ndarray | None = None) -> Links:
    """The ``k`` nearest rows of every query, ties to the row that comes first; all rows if there are fewer.

    With ``limits``, rows farther (squared) than a query's limit need not be found.
    """
    found = [_nothing(np.float64)]
    for block, least in search.blocks():
        n = len(least)
        given = np.full(n, np.inf) if limits is None else search.of_queries(block, limits)
        best, limit = _nothing(np.float64), given
        for box in np.argsort(least.mean(axis=0)).tolist():
            if not (least[:, box] <= limit).any():
                continue
            new = search.within(block, box, least, limit, k)
            if not len(new.query):
                continue
            best = (best + new).sorted()
            place = np.arange(len(best.query)) - np.searchsorted(best.query, np.arange(n))[best.query]
            best = Links(best.query[place < k], best.row[place < k], best.distance[place < k])
            counts = np.bincount(best.query, minlength=n)
            limit = np.where(counts == k, best.distance[np.cumsum(counts) - 1], given)
        found.append(search.numbered(block, best))
    return Links(*(np.concatenate(x) for x in zip(*((f.query, f.row, f.distance) for f in found), strict=True))).sorted()


def rows_within(search: Search, limit: float) -> Links:
    """Every row no farther than ``limit`` (squared) from each query."""
    found = [_nothing(np.float64)]
    for block, least in search.blocks():
        limits = np.full(len(least), float(limit))
        for box in np.flatnonzero((least <= limit).any(axis=0)).tolist():
            new = search.within(block, box, least, limits)
            near = new.distance <= limit
            found.append(search.numbered(block, Links(new.query[near], new.row[near], new.distance[near])))
    return Links(*(np.concatenate(x) for x in zip(*((f.query, f.row, f.distance) for f in found), strict=True))).sorted()
