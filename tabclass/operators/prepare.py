"""Turn raw rating rows into the prepared table of integer features and a class label.

Preparation is one narrow plan: a filter on the raw text, whose null tests
reach the Parquet scan with the column pruning, a projection of parsed columns
and a filter on them.  The same expressions drive the quarantine of removed
rows and the per-stage survivor counts, so the three always agree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass import presets
from tabclass.functions.parsing import first_token, map_categories, parse_int
from tabclass.sources.tables import require_columns


@dataclass(frozen=True)
class PrepareSpec:
    """What preparation needs to know about a raw table.

    ``mapping`` maps each class to the category codes that give it; the first
    token of ``list_col`` is the code.  Rows whose code is in ``excluded`` or
    is null are removed.  Unmapped codes give ``default_label`` and are removed
    unless ``keep_unmapped`` is set.  Rows with any unusable feature are
    removed; other columns never remove a row.
    """

    key_cols: Sequence[str] = presets.KEY_COLS
    list_col: str = presets.POSITION_LIST_COL
    feature_cols: Sequence[str] = presets.FEATURES
    mapping: Mapping[str, Sequence[str]] = field(default_factory=lambda: dict(presets.POSITION_CLASSES))
    label_col: str = presets.LABEL_COL
    excluded: Sequence[str] = (presets.GOALKEEPER_CODE,)
    default_label: str = presets.UNDEFINED_CLASS
    keep_unmapped: bool = False
    sep: str = ","

    def codes(self) -> list[str]:
        return [c for codes in self.mapping.values() for c in codes]


FOOTBALL = PrepareSpec()


def class_label(spec: PrepareSpec = FOOTBALL) -> Column:
    """Class of the first token; unmapped codes and null give the default label."""
    return map_categories(first_token(spec.list_col, spec.sep), spec.mapping, spec.default_label)


def cast_features(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = (), min_partitions: int | None = None
) -> DataFrame:
    """``keep`` columns plus each feature parsed to int (null when unusable); no row is removed."""
    require_columns(df, [*keep, *feature_cols])
    base = spread(df.select(*dict.fromkeys([*keep, *feature_cols])), min_partitions)
    return base.select(*[F.col(c) for c in keep], *[parse_int(c).alias(c) for c in feature_cols])


def _token(spec: PrepareSpec) -> Column:
    return first_token(spec.list_col, spec.sep)


def spread(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when its scan yields fewer.

    A table stored as one large file or row group is read by one task; the
    parsing that follows is CPU-bound, so such a scan is spread first.  A
    scan that already has enough splits (the normal case for large tables)
    is left alone and no shuffle is added.
    """
    if not min_partitions or df.isStreaming:
        return df
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def parsed_rows(
    df: DataFrame,
    spec: PrepareSpec = FOOTBALL,
    extra_cols: Sequence[str] = (),
    min_partitions: int | None = None,
) -> DataFrame:
    """Key, extra columns, the list, its first token (``_token``), its class
    (``_label``) and every feature parsed, each computed once per row.

    Later filters only test these columns.  The task-id column is
    nondeterministic; filters that also test it (see ``_pinned``) cannot be
    pushed below this projection, so the parsing stays after a ``spread``
    shuffle and runs once per row.
    """
    needed = [*spec.key_cols, *extra_cols, spec.list_col, *spec.feature_cols]
    require_columns(df, needed, "raw rating rows")
    base = spread(df.select(*dict.fromkeys(needed)), min_partitions)
    token = _token(spec)
    return base.select(
        *[F.col(c) for c in dict.fromkeys([*spec.key_cols, *extra_cols])],
        F.col(spec.list_col),
        token.alias("_token"),
        map_categories(token, spec.mapping, spec.default_label).alias("_label"),
        *[parse_int(c).alias(c) for c in spec.feature_cols],
        F.spark_partition_id().alias("_task"),
    )


def _pinned() -> Column:
    """Always true; referencing the task id keeps a filter above the parsing projection."""
    return F.col("_task") >= 0


def _positioned(spec: PrepareSpec) -> Column:
    return F.col("_token").isNotNull() & ~F.col("_token").isin(*spec.excluded)


def _mapped(spec: PrepareSpec) -> Column:
    return F.col("_token").isin(*spec.codes())


def _features_ok(spec: PrepareSpec) -> Column:
    cond = F.lit(True)
    for c in spec.feature_cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _worth_parsing(spec: PrepareSpec) -> Column:
    """False for raw rows that are removed whatever their ratings say; the null tests reach the scan."""
    cond = F.col(spec.list_col).isNotNull() & ~_token(spec).isin(*spec.excluded)
    if not spec.keep_unmapped:
        cond = cond & _token(spec).isin(*spec.codes())
    for c in spec.feature_cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def prepare(
    df: DataFrame,
    spec: PrepareSpec = FOOTBALL,
    extra_cols: Sequence[str] = (),
    min_partitions: int | None = None,
) -> DataFrame:
    """The prepared table: key, ``extra_cols``, integer features, label.

    Fails when the position list or a feature column is missing.  Repeated
    input rows stay repeated.  Only the needed columns are read; see
    ``spread`` for ``min_partitions``.
    """
    require_columns(df, [*spec.key_cols, *extra_cols, spec.list_col, *spec.feature_cols], "raw rating rows")
    rows = parsed_rows(df.where(_worth_parsing(spec)), spec, extra_cols, min_partitions)
    keep = _pinned() & _positioned(spec) & _features_ok(spec)
    if not spec.keep_unmapped:
        keep = keep & _mapped(spec)
    return rows.where(keep).select(
        *[F.col(c) for c in dict.fromkeys([*spec.key_cols, *extra_cols])],
        *[F.col(c) for c in spec.feature_cols],
        F.col("_label").alias(spec.label_col),
    )


def rejected_rows(
    df: DataFrame,
    spec: PrepareSpec = FOOTBALL,
    extra_cols: Sequence[str] = (),
    min_partitions: int | None = None,
) -> DataFrame:
    """Every row ``prepare`` removes, with the first reason it fails.

    Reasons in order: ``no_position``, ``goalkeeper`` (an excluded code),
    ``unmapped_position``, ``bad_rating``.  ``bad_columns`` names the failing
    features in feature order and is empty for other reasons.  Rejected plus
    prepared rows give all input rows.
    """
    rows = parsed_rows(df, spec, extra_cols, min_partitions)
    reason = (
        F.when(F.col(spec.list_col).isNull(), F.lit("no_position"))
        .when(F.col("_token").isin(*spec.excluded), F.lit("goalkeeper"))
    )
    if not spec.keep_unmapped:
        reason = reason.when(~_mapped(spec), F.lit("unmapped_position"))
    reason = reason.when(~_features_ok(spec), F.lit("bad_rating"))
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.feature_cols]),
        lambda x: x.isNotNull(),
    )
    return (
        rows.select(*[F.col(c) for c in dict.fromkeys([*spec.key_cols, *extra_cols])],
                    reason.alias("reason"), failing.alias("_failing"), "_task")
        .where(F.col("reason").isNotNull() & _pinned())
        .select(
            *dict.fromkeys([*spec.key_cols, *extra_cols]),
            "reason",
            F.when(F.col("reason") == "bad_rating", F.col("_failing"))
            .otherwise(F.array().cast("array<string>"))
            .alias("bad_columns"),
        )
    )


def stage_counts(df: DataFrame, spec: PrepareSpec = FOOTBALL, min_partitions: int | None = None) -> DataFrame:
    """Rows surviving each cleaning stage, in one pass over the input."""
    rows = parsed_rows(df, spec, (), min_partitions)
    positioned = _positioned(spec)
    mapped = positioned & _mapped(spec)
    prepared = mapped & _features_ok(spec)
    return rows.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(positioned).alias("positioned_rows"),
        F.count_if(mapped).alias("mapped_rows"),
        F.count_if(prepared).alias("prepared_rows"),
    )


def parse_feature_rows(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str], min_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split unlabelled rows into usable rows (features as int) and rejected rows.

    Rejected rows keep the ``keep`` columns and list their failing features
    in ``bad_columns``.
    """
    require_columns(df, [*keep, *feature_cols])
    base = spread(df.select(*dict.fromkeys([*keep, *feature_cols])), min_partitions)
    parsed = base.select(
        *[F.col(c) for c in keep],
        *[parse_int(c).alias(c) for c in feature_cols],
        F.spark_partition_id().alias("_task"),
    )
    complete = F.lit(True)
    for c in feature_cols:
        complete = complete & F.col(c).isNotNull()
    usable = parsed.where(complete & _pinned()).select(*keep, *feature_cols)
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in feature_cols]),
        lambda x: x.isNotNull(),
    )
    rejected = parsed.where(~complete & _pinned()).select(*keep, failing.alias("bad_columns"))
    return usable, rejected
