"""Small column helpers shared by the document operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_crc(column: str) -> Column:
    """Unsigned CRC-32 of a column's value written as text; null values count as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def keep_where(docs: DataFrame, verdict: Column) -> DataFrame:
    """Rows of ``docs`` whose verdict is true, with exactly the columns of ``docs``.

    The verdict is computed under a name that no input column has.
    """
    name = f"keep_{uuid.uuid4().hex}"
    return docs.withColumn(name, verdict).where(F.col(name)).select(*[F.col(f"`{c}`") for c in docs.columns])
