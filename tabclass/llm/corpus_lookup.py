"""Ask the whole corpus about the keys of each group of documents.

Statistics such as how often a word pair occurs must be counted over all
documents and then be known where a document is scored.  Joining them back
occurrence by occurrence would shuffle every word twice.  Instead, documents
are dealt into shards of bounded size.  Each shard asks about its different
keys, once each, in packed arrays split by key; every part of the key space
combines the values sent with a key and answers in the same order.  The
shard's documents then meet the answers.

A key that every document holds is asked about once per shard, so frequent
keys weigh no more than rare ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 2 << 20
REQUEST = "shard long, part long, keys binary, values array<binary>"
ANSWER = "shard long, part long, values array<binary>"
_REQUEST = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("values", pa.list_(pa.binary()))])
_ANSWER = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("values", pa.list_(pa.binary()))])
_SIGN = {"sum": 1, "min": -1, "max": 1}


def pack(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with their first bytes together, then their second bytes, and so on.

    Small numbers then leave long runs of zeros.
    """
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind=np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _packed_texts(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: zstandard.compress((t or "").encode(), 1))


def read_texts(column: pa.ChunkedArray) -> pa.Array:
    """The texts of a column of ``into_shards``; null texts are empty."""
    return pa.array([zstandard.decompress(t).decode() for t in column.to_pylist()], pa.large_string())


def into_shards(docs: DataFrame, id_col: str, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int, int]:
    """``docs`` with a ``shard`` column, the number of parts of the key space, and the bytes of text.

    ``text`` is compressed document by document, as every pass shuffles or
    stores all texts; ``read_texts`` gives it back.
    """
    total = int(docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0)
    shards = max(1, -(-total // shard_bytes))
    packed = docs.withColumn("text", F.pandas_udf(_packed_texts, "binary")("text"))
    return packed.withColumn("shard", F.pmod(F.xxhash64(id_col), F.lit(shards))), -(-shards // 2), total


def shorten(hashes: np.ndarray, total: int, spare_bits: int) -> np.ndarray:
    """Hashes with just enough bits for a corpus of ``total`` bytes, which makes requests smaller.

    A key then shares its hash with some other key of the corpus with a
    chance of at most one in ``2 ** spare_bits``, whatever the size.
    """
    return hashes >> np.uint64(max(0, 64 - total.bit_length() - spare_bits))


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``keys`` by part, the parts that occur, and where each begins in that order."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    return order, names, starts


def requests(shard: int, keys: np.ndarray, values: Sequence[np.ndarray], parts: int) -> pa.Table:
    """What one shard asks: different keys in ascending order, with a value of each kind."""
    order, names, starts = _by_part(keys, parts)
    rows = []
    for name, at in zip(names.tolist(), np.split(order, starts[1:]), strict=False):
        steps = np.diff(keys[at], prepend=np.uint64(0))
        rows.append({"shard": shard, "part": name, "keys": pack(steps), "values": [pack(v[at]) for v in values]})
    return pa.Table.from_pylist(rows, schema=_REQUEST)


def _combined(how: str, values: np.ndarray, order: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    if how == "first":
        first = np.zeros(len(order), np.int64)
        first[order[starts]] = 1
        return first
    combine = {"sum": np.add, "min": np.minimum, "max": np.maximum}[how]
    result = np.empty(len(order), np.int64)
    result[order] = combine.reduceat(values[order], starts)[group]
    return result


def answers(asked: DataFrame, how: Sequence[str]) -> DataFrame:
    """For each request its values combined over all shards, in the request's order.

    ``how`` names a combination for each value: ``sum``, ``min``, ``max``, or
    ``first``, which gives 1 to one request of each key and 0 to the others.
    Except for ``first``, answers hold the distance to the value asked with,
    which is small or zero for most keys.
    """
    kinds = tuple(how)

    def combine(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        new = np.diff(every[order], prepend=every[order[:1]] + np.uint64(1)) != 0
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        sent = list(zip(*table["values"].to_pylist(), strict=True))
        results = []
        for kind, column in zip(kinds, sent, strict=True):
            own = np.concatenate([unpack(v) for v in column])
            result = _combined(kind, own, order, starts, group)
            results.append(np.split(result if kind == "first" else (result - own) * _SIGN[kind], ends))
        packed = [[pack(np.ascontiguousarray(v)) for v in row] for row in zip(*results, strict=True)]
        return pa.Table.from_arrays([table["shard"], table["part"], pa.array(packed, pa.list_(pa.binary()))], schema=_ANSWER)

    return asked.groupBy("part").applyInArrow(combine, ANSWER)


def read_answers(table: pa.Table, keys: np.ndarray, values: Sequence[np.ndarray], how: Sequence[str], parts: int) -> list[np.ndarray]:
    """The answers to ``requests`` with the same keys and values, in the order of ``keys``."""
    order, _, _ = _by_part(keys, parts)
    rows = sorted(zip(table["part"].to_pylist(), table["values"].to_pylist(), strict=True))
    results = []
    for i, kind in enumerate(how):
        result = np.zeros(len(keys), np.int64)
        if rows:
            result[order] = np.concatenate([unpack(v[i]) for _, v in rows])
        results.append(result if kind == "first" else values[i] + result * _SIGN[kind])
    return results
