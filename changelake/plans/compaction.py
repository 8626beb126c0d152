"""Compaction of append-only raw folders into fewer, larger files.

Streaming landing writes many small files. Compaction reads a folder as its
readers see it (a streaming sink's folder through its commit log, so only
committed files), rewrites the rows into files of a target size in a new
folder, and checks that the rows are unchanged (same count and same
order-independent checksum) before it reports success. The source folder is
left as it is, so a running stream's sink stays readable; readers switch to the
compacted folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def _files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    df = spark.read.parquet(path)
    files = df.inputFiles()
    jvm = spark._jvm
    total = 0
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).getLen()
    return len(files), total


def row_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum of all columns."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).alias("checksum"))


def compact(spark: SparkSession, source: str, target: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> dict:
    """Rewrite ``source`` into ``target`` with files of about ``target_bytes``; verify the rows."""
    files_before, size = _files_and_bytes(spark, source)
    n = max(1, math.ceil(size / target_bytes))
    df = spark.read.parquet(source)
    df.repartition(n).write.mode("overwrite").parquet(target)
    before = row_checksum(df).first()
    after = row_checksum(spark.read.parquet(target)).first()
    if tuple(before) != tuple(after):
        raise RuntimeError(f"compaction of {source} changed its rows: {tuple(before)} != {tuple(after)}")
    files_after, _ = _files_and_bytes(spark, target)
    return {"files_before": files_before, "files_after": files_after, "rows": before["rows"], "bytes": size}


def compaction_report(spark: SparkSession, folders: dict[str, tuple[str, str]], target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Compact several folders (``name -> (source, target)``) and report files and rows per folder."""
    rows = []
    for name, (src, dst) in folders.items():
        r = compact(spark, src, dst, target_bytes)
        rows.append((name, r["files_before"], r["files_after"], r["rows"], r["bytes"]))
    schema = "table_name string, files_before bigint, files_after bigint, rows bigint, bytes bigint"
    return spark.createDataFrame(rows, schema)
