"""What one task of the neighbour search does: one block of queries against one block of training rows.

This module needs NumPy and pandas only, so that workers load it quickly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tabclass.functions.nearest import Search, nearest_rows, rows_within

GROUP = "_group"
# The squared distance beyond which a query needs no neighbours, where one is known.
LIMIT = "_limit"


def query_names(d: int) -> list[str]:
    return [f"_q{i}" for i in range(d)]


def train_names(d: int) -> list[str]:
    return [f"_t{i}" for i in range(d)]


def payload_names(n: int) -> list[str]:
    return [f"_p{i}" for i in range(n)]


@dataclass(frozen=True)
class Packing:
    """Vectors of ``d`` whole numbers of at most ``largest`` in size, several entries to a 64-bit word.

    Rows are copied to every block they meet, and so take a fraction of the room.
    """

    d: int
    largest: int

    @property
    def bits(self) -> int:
        return max(1, (2 * self.largest).bit_length())

    @property
    def words(self) -> list[range]:
        """The entries in each word."""
        step = 63 // self.bits
        return [range(i, min(i + step, self.d)) for i in range(0, self.d, step)]

    def unpack(self, words: np.ndarray, kind: type) -> np.ndarray:
        out = np.empty((len(words), self.d), kind)
        for word, entries in zip(words.T, self.words, strict=True):
            for place, i in enumerate(entries):
                out[:, i] = (word >> (place * self.bits) & (1 << self.bits) - 1) - self.largest
        return out


def vector_columns(names: Callable[[int], list[str]], d: int, packing: Packing | None) -> list[str]:
    """The columns that hold vectors of ``d`` entries: a column for each entry, or for each word."""
    return names(len(packing.words) if packing else d)


def matrix(rows: pd.DataFrame, names: Callable[[int], list[str]], d: int, packing: Packing | None, kind: type = float) -> np.ndarray:
    """The vectors of ``rows``."""
    columns = rows[vector_columns(names, d, packing)]
    return packing.unpack(columns.to_numpy(dtype=np.int64), kind) if packing else columns.to_numpy(dtype=kind)


def _group_codes(queries: pd.DataFrame, train: pd.DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Numbers that agree where the groups of a query and a training row do."""
    if GROUP not in queries:
        return None
    codes, _ = pd.factorize(pd.concat([queries[GROUP], train[GROUP]], ignore_index=True))
    of_queries, of_train = codes[: len(queries)], codes[len(queries) :]
    return np.where(of_queries < 0, -2, of_queries), of_train


def _search(queries: pd.DataFrame, train: pd.DataFrame, d: int, mode: str, packing: Packing | None) -> Search:
    """A search of one block pair in the narrowest type that keeps whole numbers exact."""
    kind = np.float32 if mode == "int32" else np.float64
    vectors = (matrix(df, names, d, packing, kind) for df, names in ((queries, query_names), (train, train_names)))
    return Search(*vectors, exact=mode != "float", groups=_group_codes(queries, train))


def nearest_of_block(k: int, n_payload: int, d: int, mode: str, packing: Packing | None = None) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The task of one block pair: each query's k nearest training rows."""
    pcols = payload_names(n_payload)

    def run(queries: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or train.empty:
            empty = train[pcols].iloc[:0].copy()
            empty.insert(0, "_qid", np.zeros(0, np.int64))
            return empty.assign(_dist=np.zeros(0, np.float64 if mode == "float" else np.int64))
        # Among equal distances the earlier row is the nearer neighbour.
        train = train.sort_values(pcols, kind="mergesort", ignore_index=True)
        limits = queries[LIMIT].to_numpy(dtype=float) if LIMIT in queries else None
        links = nearest_rows(_search(queries, train, d, mode, packing), k, limits)
        # Each row stands for its copies; the k nearest lie among the k nearest different rows.
        copies = train["_copies"].to_numpy(dtype=np.int64)[links.row]
        before = np.cumsum(copies) - copies
        first = np.searchsorted(links.query, links.query)
        take = np.clip(k - (before - before[first]), 0, copies)
        out = train[pcols].iloc[np.repeat(links.row, take)].reset_index(drop=True)
        out.insert(0, "_qid", np.repeat(queries["_qid"].to_numpy()[links.query], take))
        distance = np.repeat(links.distance, take)
        return out.assign(_dist=distance if mode == "float" else np.rint(distance).astype(np.int64))

    return run


def pairs_of_block(limit: float, n_payload: int, d: int, mode: str, names: Sequence[str], packing: Packing | None = None) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The task of one block pair: all training rows within ``limit`` of each query, under the given column names."""

    def run(queries: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or train.empty:
            return pd.DataFrame(columns=names)
        links = rows_within(_search(queries, train, d, mode, packing), limit)
        out = train[payload_names(n_payload)].iloc[links.row].reset_index(drop=True)
        out.insert(0, "_qid", queries["_qid"].to_numpy()[links.query])
        return out.assign(_dist=np.rint(links.distance).astype(np.int64)).set_axis(names, axis=1)

    return run
