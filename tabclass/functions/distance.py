"""Distance expressions between two sets of numeric columns.

Distances are squared Euclidean: the neighbour order is the same as for the
true distance and integer inputs give exact integer results.  The sum is
unrolled over named columns so that it compiles into whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(left: Sequence[str], right: Sequence[str], dtype: str = "bigint") -> Column:
    """Sum of (left_i - right_i)^2, computed in ``dtype`` (bigint or double)."""
    if len(left) != len(right):
        raise ValueError("both sides need the same number of columns")
    terms = []
    for a, b in zip(left, right):
        d = F.col(a).cast(dtype) - F.col(b).cast(dtype)
        terms.append(d * d)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
