"""Snapshots, marts and incremental state from any cut of the messages into deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from changelake.operators import marts as M
from changelake.plans import incremental
from changelake.sources import lake

RAW = ("condominios", "moradores", "imoveis", "transacoes")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def tables_with(spark, source, folder, feed, name="change_feed"):
    """A folder of tables with the given source's raw tables and a feed of its own."""
    os.makedirs(folder, exist_ok=True)
    for table in RAW:
        if not os.path.exists(f"{folder}/{table}.parquet"):
            os.symlink(f"{source}/{table}.parquet", f"{folder}/{table}.parquet")
    feed.write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def cut(feed, part, parts=3):
    return feed.where(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(parts)) == part)


def test_readers_see_marts_of_one_run(spark, workdir):
    a, b = (spark.createDataFrame([(v,)], "v string") for v in "ab")
    with pytest.raises(FileNotFoundError):
        lake.read_mart(spark, workdir, "one")
    lake.publish_marts({"one": a, "two": a}, workdir)
    broken = b.select(F.raise_error(F.lit("stopped while writing")).cast("string").alias("v"))
    with pytest.raises(Exception, match="stopped while writing"):
        lake.publish_marts({"one": b, "two": broken}, workdir)
    assert [lake.read_mart(spark, workdir, n).first().v for n in ("one", "two")] == ["a", "a"]
    lake.publish_marts({"one": b, "two": b}, workdir)
    assert [lake.read_mart(spark, workdir, n).first().v for n in ("one", "two")] == ["b", "b"]
    assert M.MART_VALUE_BY_RESIDENT
