"""Group linked documents: every document gets the smallest id it is linked to, directly or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.sources.workspace import materialize


def smallest_linked(links: DataFrame) -> DataFrame:
    """(id, class) for every id in ``links`` (``a``, ``b``).

    In each pass an id takes the least class among its neighbours and then the
    class of that class, so that long chains shorten by half.
    """
    both = materialize(links.union(links.select("b", "a")).distinct())
    classes = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("class")))
    while True:
        near = both.join(classes.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("class").alias("near"))
        lower = classes.join(near, "id").select("id", F.least("class", "near").alias("step"), F.col("class").alias("before"))
        ahead = classes.select(F.col("id").alias("step"), F.col("class").alias("next"))
        moved = materialize(lower.join(ahead, "step", "left").select("id", F.least("step", "next").alias("class"), "before"))
        if moved.where("class < before").isEmpty():
            return classes
        classes = moved.drop("before")
