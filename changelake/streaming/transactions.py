"""State kept up to date by whole source transactions, as changes and transaction markers stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.changes import distinct_messages, envelope_changes
from changelake.plans.changelog import change_log
from changelake.plans.incremental import STATE_KEYS, STATE_ORDER, published_state
from changelake.plans.transactions import announced, changes_found, transaction_markers
from changelake.sources import lake
from changelake.sources.readers import path_exists, read_feed_stream
from changelake.spec import PROPERTY_CATALOG
from changelake.streaming.runner import await_all, batch_path, start_batches, write_batch
from changelake.streaming.state import fold_into_state, latest_state


def _earlier(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What micro-batches before this one noted under ``root``."""
    if batch_id == 0 or not path_exists(spark, root):
        return None
    return spark.read.parquet(root).where(F.col("batch") < batch_id).drop("batch")


def apply_whole_transactions(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold into ``root/state`` the changes whose transactions are whole by now, and hold back the others.

    Three tables carry what later micro-batches need: changes still held back, the ends
    announced so far, and the transactions released (a copy of a released change goes
    straight through). Each micro-batch writes folders of its own, so a repeated one gives the
    same result. The held-back table is written anew each time; only transactions that the
    source never ended stay in it.
    """
    spark = batch.sparkSession
    changes = envelope_changes(distinct_messages(batch), PROPERTY_CATALOG)
    write_batch(announced(transaction_markers(batch)), f"{root}/ends", batch_id)
    if batch_id:
        changes = changes.unionByName(spark.read.schema(changes.schema).parquet(batch_path(f"{root}/held", batch_id - 1)))
    changes = changes.persist()
    try:
        # Only transactions in play are looked up; ids rise with time, so old files of the two lists are skipped.
        low, high = changes.agg(F.min("tx_id"), F.max("tx_id")).first()
        in_play = F.col("tx_id").between(low, high)
        ends = spark.read.parquet(f"{root}/ends").where((F.col("batch") <= batch_id) & in_play).groupBy("tx_id").agg(F.max("event_count").alias("event_count"))
        whole = changes_found(changes).join(ends, "tx_id").where("found >= event_count").select("tx_id")
        released = _earlier(spark, f"{root}/released", batch_id)
        write_batch(whole, f"{root}/released", batch_id)
        whole = spark.read.parquet(batch_path(f"{root}/released", batch_id))
        if released is not None:
            whole = whole.union(released.where(in_play)).distinct()
        write_batch(changes.where("tx_id is not null").join(whole, "tx_id", "left_anti").select(*changes.columns), f"{root}/held", batch_id)
        free = changes.where("tx_id is null").unionByName(changes.join(whole, "tx_id", "left_semi").select(*changes.columns))
        fold_into_state(spark, f"{root}/state", batch_id, free.where("row_id is not null"), STATE_KEYS, STATE_ORDER)
    finally:
        changes.unpersist()


def stream_whole_transactions(spark: SparkSession, tables_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state in which every source transaction shows whole or not at all, maintained as a stream.

    Changes wait until the ``END`` marker of their transaction has arrived and all the
    changes it announces are there. A restart resumes after the last micro-batch.
    """
    root = root or lake.new_run_dir(spark, "whole-transactions")
    feeds = [read_feed_stream(spark, tables_dir, name, max_files_per_trigger) for name in ("envelope_feed", "transaction_feed")]
    query = start_batches(feeds[0].unionByName(feeds[1]), lambda batch, n: apply_whole_transactions(batch, n, root), f"{root}/checkpoint", name="whole-transactions")
    await_all(spark, [query])
    state = latest_state(spark, f"{root}/state", STATE_KEYS, STATE_ORDER)
    return published_state(change_log(spark, tables_dir).limit(0) if state is None else state)
