"""Dated snapshots for days on which the daily job did not run.

All days are written from one pass over the landed messages: a key's row holds from the day
of its message until the day of a later one, and is copied into the snapshots in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.operators.changes import decode_columns, latest_per_key
from changelake.plans.merge import raw_as_changes
from changelake.plans.pipeline import land_feed
from changelake.sources import lake
from changelake.sources.deliveries import read_deliveries
from changelake.sources.readers import read_raw
from changelake.spec import PROPERTY_CATALOG

FIRST_DAY, LAST_DAY = dt.date(2024, 10, 1), dt.date(2024, 10, 31)
ONE_DAY = dt.timedelta(days=1)
DAYS_AT_ONCE = 31


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def landed_messages(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Raw rows of all tables and every landed delivery, as keyed upserts and tombstones."""
    landed = read_deliveries(spark, root)
    for spec in PROPERTY_CATALOG.tables:
        raw = raw_as_changes(read_raw(spark, tables_dir, spec), spec.name)
        landed = raw if landed is None else landed.select(*raw.columns).unionByName(raw)
    return landed


def daily_changes(messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(table_name, row_id, day, old, now, until)``: each key's decoded row before and after each day with a message.

    NULL stands for an absent or deleted row. What came before ``first`` counts as the day
    before it; ``until`` is the key's next day with a message. The highest offset wins, also
    where timestamps are out of order.
    """
    dated = messages.withColumn("day", F.greatest(utc_day("kafka_timestamp"), F.lit(first - ONE_DAY))).where(F.col("day") <= F.lit(last))
    each = decode_columns(latest_per_key(dated, ["table_name", "row_id", "day"], ["kafka_offset"]), PROPERTY_CATALOG)
    fields = F.struct(*[c.name for c in PROPERTY_CATALOG.landing_columns()]).alias("fields")
    key = Window.partitionBy("table_name", "row_id").orderBy("day")
    winner = F.max(F.struct("kafka_offset", "tombstone", fields)).over(key)
    each = each.select("table_name", "row_id", "day", winner.alias("winner"), F.lead("day").over(key).alias("until"))
    each = each.withColumn("now", F.when(~F.col("winner.tombstone"), F.col("winner")))
    return each.select("table_name", "row_id", "day", F.lag("now").over(key).alias("old"), "now", "until")


def rows_of_days(changes: DataFrame, table: str, days: Sequence[dt.date]) -> DataFrame:
    """A table's decoded rows as of the end of each day, with their ``snapshot_date``.

    Each task reads a part of the changes for one day, so the copies for all days are neither
    shuffled nor held together.
    """
    rows = changes.where((F.col("table_name") == table) & F.col("now").isNotNull())
    fields = [f"now.fields.{c}" for c in PROPERTY_CATALOG[table].column_names]
    return reduce(DataFrame.union, [
        rows.where((F.col("day") <= F.lit(day)) & (F.col("until").isNull() | (F.col("until") > F.lit(day))))
        .select(*fields, "now.kafka_offset", F.lit(day).alias("snapshot_date")) for day in days])


def write_days(changes: DataFrame, root: str, table: str, first: dt.date, last: dt.date) -> None:
    """Replace a table's snapshots of the days that have rows; other days stay as they are."""
    days = [first + k * ONE_DAY for k in range((last - first).days + 1)]
    for k in range(0, len(days), DAYS_AT_ONCE):
        (rows_of_days(changes, table, days[k:k + DAYS_AT_ONCE]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date").parquet(f"{root}/{table}"))


def day_report(changes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of each table at the end of each day, and how many keys the day added, changed and removed."""
    old, now = F.col("old").isNotNull(), F.col("now").isNotNull()
    counts = changes.groupBy("table_name", "day").agg(
        F.count_if(~old & now).alias("added"),
        F.count_if(old & now & ~F.col("old.fields").eqNullSafe(F.col("now.fields"))).alias("changed"),
        F.count_if(old & ~now).alias("removed"))
    names = F.explode(F.array(*[F.lit(t) for t in PROPERTY_CATALOG.names]))
    days = changes.sparkSession.range(1).select(names.alias("table_name"), F.sequence(F.lit(first - ONE_DAY), F.lit(last)).alias("day"))
    every = days.withColumn("day", F.explode("day")).join(counts, ["table_name", "day"], "left").fillna(0)
    total = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy("table_name").orderBy("day"))
    return (every.select(F.col("day").alias("snapshot_date"), "table_name", total.alias("rows"), "added", "changed", "removed")
            .where(F.col("snapshot_date") >= F.lit(first)))


def backfill_missed_days(spark: SparkSession, tables_dir: str, first_day: dt.date | str = FIRST_DAY, last_day: dt.date | str = LAST_DAY,
                         root: str | None = None) -> DataFrame:
    """Write all tables' snapshots from ``first_day`` to ``last_day``, each as of the end of its day in UTC.

    They go to ``<root>/transform``, where the daily job keeps its own. Returns one row per
    day and table: its rows, and the keys added, changed and removed since the day before.
    """
    root = root or lake.new_run_dir(spark, "backfill")
    first, last = (dt.date.fromisoformat(str(d)) for d in (first_day, last_day))
    if first > last:
        raise ValueError(f"no days from {first} to {last}")
    land_feed(spark, tables_dir, f"{root}/raw")
    changes = daily_changes(landed_messages(spark, tables_dir, f"{root}/raw"), first, last)
    path = f"{lake.new_run_dir(spark, 'daily-changes')}/changes"
    changes.write.partitionBy("table_name").parquet(path)
    changes = spark.read.schema(changes.schema).parquet(path)
    for table in PROPERTY_CATALOG.names:
        write_days(changes, f"{root}/transform", table, first, last)
    report = day_report(changes, first, last)
    for day, table in report.where("rows = 0").select("snapshot_date", "table_name").collect():
        spec = PROPERTY_CATALOG[table]
        empty = changes.limit(0).select(*[f"now.fields.{c}" for c in spec.column_names], "now.kafka_offset")
        lake.write_snapshot(empty, f"{root}/transform", table, day)
    return report
