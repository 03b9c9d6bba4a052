"""Portable 32-bit row hash used for reproducible sampling and splitting.

``h(salt, key)`` is the first eight hex digits of the MD5 of the UTF-8 text
``salt:key``, read as an unsigned integer.  A key made of several columns is
their decimal texts joined by ``:``.  The value depends only on the row's key,
so splits and samples do not change with partitioning or row order, and any
engine with MD5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def key_text(*cols: str | Column) -> Column:
    """Decimal texts of the key columns joined by ':' (null if any part is null)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    return F.concat(*parts)


def stable_hash(salt: str, *key_cols: str | Column) -> Column:
    """h(salt, key) as a bigint in [0, 2**32)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key_text(*key_cols)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
