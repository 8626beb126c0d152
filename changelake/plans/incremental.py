"""Incremental state: fold each period's new envelope changes into the previous state.

The parsed change log is landed once, partitioned by the UTC day of its message
time; each batch then reads only its own days (partition pruning) and writes its
winners as a new state version (``streaming.state``: deltas plus periodic bases). Deletes stay in the
state as markers, so an older change arriving later cannot revive a key; the
published state drops them. Whatever the batch boundaries, and even when a batch
is run twice, the result equals the fold of the whole log (``current_state``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.changes import decode_columns, distinct_messages, envelope_changes
from changelake.plans.changelog import CURRENT_STATE_SQL, STATE_COLUMNS, change_log
from changelake.sources import lake
from changelake.sources.deliveries import completed, read_deliveries, record, undelivered
from changelake.sources.readers import read_feed
from changelake.spec import PROPERTY_CATALOG
from changelake.streaming.state import completed_versions, fold_backlog, latest_state

RUN_STEP = 1_000_000
STATE_KEYS = ("table_name", "row_id")
STATE_ORDER = ("lsn", "kafka_offset")


def land_log(spark: SparkSession, tables_dir: str, path: str) -> int | None:
    """Parse the new messages of the envelope log and land them as one delivery, by the UTC day of the message time.

    Returns the delivery's number, or None when nothing is new.
    """
    new = undelivered(distinct_messages(read_feed(spark, tables_dir, "envelope_feed")), path)
    log = envelope_changes(new, PROPERTY_CATALOG).where(F.col("row_id").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("kafka_timestamp") / F.lit(86_400_000_000)).cast("int"))
    # Each day's rows are clustered into few files; adaptive execution splits days that are too large for one.
    return record(log.withColumn("day", F.date_format(day, "yyyy-MM-dd")).hint("rebalance", "day"), path, partition_by=("day",))


def run_batches(spark: SparkSession, log: DataFrame, state_root: str, period: str = "day") -> list[int]:
    """Fold the log into state, one batch per period, skipping batches already completed.

    A batch's number is its delivery's number times ``RUN_STEP`` plus its period's first
    day as a day count since 1970-01-01. So a resumed run lines up with the versions
    already written, and later messages of a finished day form a batch of their own.
    Returns the batch numbers written.
    """
    day = F.to_date(F.col("day").cast("string"))
    start = F.trunc(day, "month") if period == "month" else day
    keyed = log.withColumn("_batch", F.unix_date(start) + F.col("delivery") * RUN_STEP).drop("day", "delivery")
    return fold_backlog(spark, state_root, keyed, "_batch", STATE_KEYS, STATE_ORDER)


def published_state(state: DataFrame) -> DataFrame:
    live = decode_columns(state.where(F.col("op") != "d"), PROPERTY_CATALOG)
    return live.select("table_name", "row_id", "lsn", "kafka_offset", *STATE_COLUMNS)


def incremental_merge(spark: SparkSession, tables_dir: str, root: str | None = None, period: str = "day") -> DataFrame:
    """Current state built by folding one batch of envelope changes per ``period`` into the last state."""
    root = root or lake.new_run_dir(spark, "incremental")
    land_log(spark, tables_dir, f"{root}/log")
    # Deliveries whose folding was cut short are folded now; finished ones are not read.
    folded = {version // RUN_STEP for version in completed_versions(spark, f"{root}/state")}
    last = max(folded, default=-1)
    pending = read_deliveries(spark, f"{root}/log", [n for n in completed(spark, f"{root}/log") if n >= last])
    if pending is not None:
        run_batches(spark, pending, f"{root}/state", period)
    state = latest_state(spark, f"{root}/state", STATE_KEYS, STATE_ORDER)
    return published_state(state if state is not None else change_log(spark, tables_dir).limit(0))


# The fold of every batch equals the fold of the whole log, stated in DuckDB SQL.
INCREMENTAL_MERGE_SQL = CURRENT_STATE_SQL
