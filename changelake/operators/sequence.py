"""Ordered operators over keyed sequences that stay parallel on hot keys.

An ordered window partitioned by key alone sends every row of a key to one task;
a key holding a third of the rows would then be sorted by one task. These
operators split each key's sequence into ordered buckets of the ordering column
(``floor(order / bucket_width)``) and work in two levels:

1. the ordered window runs per ``(key, bucket)``, so a hot key spreads over many
   tasks;
2. a per-``(key, bucket)`` summary (one row per bucket) carries values across
   bucket borders with a second, small window.

Results are exact for any ``bucket_width``; the width only sets how the work is
divided. The default suits log positions (``lsn``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 40


def _bucket(order: str, width: int):
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def _join_back(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [df[k].eqNullSafe(summary[f"_s_{k}"]) for k in keys] + [df["_b"] == summary["_s_b"]]
    out = df.join(summary, cond, "left")
    return out.drop(*[f"_s_{k}" for k in keys], "_s_b")


def _summary_keys(keys: Sequence[str]):
    return [F.col(k).alias(f"_s_{k}") for k in keys] + [F.col("_b").alias("_s_b")]


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    present_flag: str | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key by ``order`` (``order`` unique per key).

    ``present_flag``, if given, names a boolean column telling whether a previous
    row exists (``out`` alone cannot, when values may be NULL).
    """
    df = df.withColumn("_b", _bucket(order, bucket_width))
    w = Window.partitionBy(*keys, "_b").orderBy(order)
    df = df.withColumn("_first", F.row_number().over(w) == 1).withColumn("_lag", F.lag(value).over(w))
    per_bucket = df.groupBy(*keys, "_b").agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = per_bucket.select(
        *_summary_keys(keys),
        F.lag("_last").over(wb).alias("_prev_last"),
        F.lag(F.lit(True)).over(wb).isNotNull().alias("_prev_exists"),
    )
    joined = _join_back(df, per_bucket, keys)
    joined = joined.withColumn(out, F.when(F.col("_first"), F.col("_prev_last")).otherwise(F.col("_lag")))
    if present_flag:
        joined = joined.withColumn(present_flag, F.when(F.col("_first"), F.col("_prev_exists")).otherwise(F.lit(True)))
    return joined.drop("_b", "_first", "_lag", "_prev_last", "_prev_exists")


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key by ``order`` (NULL for the last)."""
    df = df.withColumn("_b", _bucket(order, bucket_width))
    w = Window.partitionBy(*keys, "_b").orderBy(order)
    df = df.withColumn("_lastrow", F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(F.col(order).desc())) == 1)
    df = df.withColumn("_lead", F.lead(value).over(w))
    per_bucket = df.groupBy(*keys, "_b").agg(F.min_by(F.col(value), F.col(order)).alias("_firstval"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = per_bucket.select(*_summary_keys(keys), F.lead("_firstval").over(wb).alias("_next_first"))
    joined = _join_back(df, per_bucket, keys)
    joined = joined.withColumn(out, F.when(F.col("_lastrow"), F.col("_next_first")).otherwise(F.col("_lead")))
    return joined.drop("_b", "_lastrow", "_lead", "_next_first")


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """As-of join: each ``left`` row gets ``value`` of the ``right`` row with the same ``key`` and the
    greatest ``order`` not above its own (NULL when there is none). Left rows are kept whole.

    No pairs are formed: both sides are merged into one ordered sequence per key, in which
    a right row at the same position comes before a left row.
    """
    left_cols = left.columns
    lhs = left.select(
        F.col(key).alias("_k"),
        F.col(order).alias("_o"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<v:" + right.schema[value].dataType.simpleString() + ">").alias("_hit"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
    )
    rhs = right.select(
        F.col(key).alias("_k"),
        F.col(order).alias("_o"),
        F.lit(0).alias("_kind"),
        F.struct(F.col(value).alias("v")).alias("_hit"),
        F.lit(None).cast(lhs.schema["_left"].dataType).alias("_left"),
    ).where(F.col("_k").isNotNull())
    merged = lhs.unionByName(rhs).withColumn("_b", _bucket("_o", bucket_width))
    w = Window.partitionBy("_k", "_b").orderBy("_o", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = merged.withColumn("_in_bucket", F.last("_hit", ignorenulls=True).over(w))
    per_bucket = merged.groupBy("_k", "_b").agg(
        F.max_by(F.col("_hit"), F.when(F.col("_kind") == 0, F.col("_o"))).alias("_bucket_last")
    )
    wb = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        F.col("_k").alias("_s__k"), F.col("_b").alias("_s_b"), F.last("_bucket_last", ignorenulls=True).over(wb).alias("_before")
    )
    queries = merged.where(F.col("_kind") == 1)
    joined = _join_back(queries, per_bucket, ["_k"])
    hit = F.coalesce(F.col("_in_bucket"), F.col("_before"))
    return joined.select(*[F.col("_left")[c].alias(c) for c in left_cols], hit["v"].alias(out))


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same key with a smaller ``order``."""
    df = df.withColumn("_b", _bucket(order, bucket_width))
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in", F.max(value).over(w))
    per_bucket = df.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*_summary_keys(keys), F.max("_bmax").over(wb).alias("_before"))
    joined = _join_back(df, per_bucket, keys)
    return joined.withColumn(out, F.greatest("_in", "_before")).drop("_b", "_in", "_before")


def dense_positions(df: DataFrame, order: Sequence[str], bucket_col: str, out: str) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... over all rows in ``order`` (which must sort by ``bucket_col`` first),
    without gathering the rows into one task.

    Rows are numbered within each bucket in parallel; a table of per-bucket counts (one row
    per bucket) gives each bucket its starting offset.
    """
    w = Window.partitionBy(bucket_col).orderBy(*order)
    df = df.withColumn("_rn", F.row_number().over(w))
    counts = df.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(bucket_col).alias("_s_b"), F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_start"))
    out_df = df.join(starts, df[bucket_col] == starts["_s_b"], "left")
    return out_df.withColumn(out, F.col("_start") + F.col("_rn")).drop("_s_b", "_start", "_rn")
