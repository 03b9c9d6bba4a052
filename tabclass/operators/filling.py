"""Fill missing values of a row from other observations of the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_known(df: DataFrame, key: str, period_cols: Sequence[str], time_col: str, value_cols: Sequence[str]) -> DataFrame:
    """``df`` with each value column holding the entity's latest known value up to that row, else its earliest later one.

    Time runs by ``period_cols``, then by ``time_col``; ``df`` has one row for
    each entity and time.  Windows span the rows of one period, or one summary
    row for each period, so a long history is never sorted as a whole.  A
    column that the entity never has stays null.
    """
    group = [key, *period_cols]
    so_far = (Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*group).orderBy(time_col).rowsBetween(*so_far)
    after = Window.partitionBy(*group).orderBy(F.col(time_col).desc()).rowsBetween(*so_far)
    inside = df.select(
        *group,
        time_col,
        *[F.last(c, ignorenulls=True).over(before).alias(f"_before_{c}") for c in value_cols],
        *[F.last(c, ignorenulls=True).over(after).alias(f"_after_{c}") for c in value_cols],
    )

    known_at = {c: F.when(F.col(c).isNotNull(), F.col(time_col)) for c in value_cols}
    ends = df.groupBy(*group).agg(
        *[F.max_by(c, known_at[c]).alias(f"_last_{c}") for c in value_cols],
        *[F.min_by(c, known_at[c]).alias(f"_first_{c}") for c in value_cols],
    )
    others = (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy(*period_cols).rowsBetween(*others)
    later = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in period_cols]).rowsBetween(*others)
    outside = ends.select(
        *group,
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_earlier_{c}") for c in value_cols],
        *[F.last(f"_first_{c}", ignorenulls=True).over(later).alias(f"_later_{c}") for c in value_cols],
    )
    order = ("_before_", "_earlier_", "_after_", "_later_")
    filled = [F.coalesce(*[F.col(f"{side}{c}") for side in order]).alias(c) for c in value_cols]
    return inside.join(outside, group).select(*group, time_col, *filled)
