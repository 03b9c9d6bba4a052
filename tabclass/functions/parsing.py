"""Column expressions that clean raw text: numbers, list tokens and categories.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number after trimming spaces: optional sign, digits, an
# optional point and digits, with at least one digit.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Integer value of a rating text, truncated toward zero; null when unusable.

    ``'65.9'`` gives 65, ``' 7 '`` gives 7, ``'65.0'`` gives 65; ``'65+2'``,
    ``''``, ``'.'`` and null give null.  The integer part is taken textually,
    so long fractions never round up, and values outside the int range give
    null instead of an error.
    """
    if isinstance(c, str):
        return _parse_named(c, id(SparkContext._active_spark_context))
    return _parse(c)


def _parse(c: Column) -> Column:
    text = F.trim(c)
    whole = F.substring_index(text, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(text.rlike(NUMBER_PATTERN), value)


@lru_cache(maxsize=4096)
def _parse_named(name: str, context: int) -> Column:
    # Building the expression costs a dozen JVM calls; a named column's
    # expression is the same for every job of a Spark context, so it is kept.
    return _parse(F.col(name))


def first_token(c: str | Column, sep: str = ",") -> Column:
    """Text before the first separator (the whole text if none), untrimmed."""
    return F.substring_index(_col(c), sep, 1)


def map_categories(
    c: str | Column, mapping: Mapping[str, Sequence[str]], default: str | None
) -> Column:
    """Map codes to classes with exact, case-sensitive matching.

    ``mapping`` is class -> codes.  Codes not listed, and null, give ``default``.
    """
    col = _col(c)
    expr = None
    for label, codes in mapping.items():
        cond = col.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
