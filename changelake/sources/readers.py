"""Readers for change feeds and lake layers.

Every reader takes its location as an argument. A folder of tables holds one
Parquet dataset per table, named ``<table>.parquet`` (a file or a folder).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changelake.spec import LANDING_COLUMNS, TableSpec

# Columns of a Kafka record as Spark's Kafka source returns them (headers left out).
KAFKA_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)


#: Bytes of feed files that a micro-batch takes unless told otherwise; one larger file is taken whole.
BATCH_BYTES = 128 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """A raw-layer table: wire-encoded source columns plus landing coordinates."""
    cols = spec.column_names + list(LANDING_COLUMNS)
    return read_table(spark, tables_dir, spec.name).select(*cols)


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Kafka-shaped feed table, as a batch: every call reads what the feed holds by then."""
    return read_table(spark, tables_dir, name).select(*KAFKA_SCHEMA.fieldNames())


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path (a file or a folder), asked through Hadoop."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system so any store works."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _stream_path(spark: SparkSession, path: str) -> str:
    # A file stream source wants a folder or a glob; a single file becomes a glob
    # that matches only itself.
    if _is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """A Kafka-shaped feed table replayed as a stream from its first record.

    Offline stand-in for ``read_kafka``: the same columns, with files as the unit
    of progress. Each micro-batch takes up to ``BATCH_BYTES`` of files, so their number
    follows the size of the feed and not how many files it was cut into;
    ``max_files_per_trigger`` bounds it by files instead. ``topics`` subscribes to these
    only: messages of others are never moved.

    A replayed file is read by few tasks, so each micro-batch is spread over the
    session's cores before its bodies are parsed (``read_kafka`` gets the same from
    ``min_partitions``, without a shuffle). ``value`` is redefined after the spread
    through a nondeterministic expression, which keeps the optimizer from moving
    the parsing filters back below it.
    """
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    stream = reader.parquet(_stream_path(spark, table_path(tables_dir, name)))
    if topics is not None:
        stream = stream.where(F.col("topic").isin(list(topics)))
    spread_value = F.when(F.spark_partition_id() >= 0, F.col("value"))
    return stream.repartition(spark.sparkContext.defaultParallelism).withColumn("value", spread_value)


def kafka_options(
    servers: str,
    topics: list[str],
    starting: str | dt.datetime = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for a set of change topics.

    ``starting`` is ``earliest`` (replay the topic), ``latest`` (Spark's default) or a moment:
    each partition then begins at its first message of that time or later, and one without
    such a message at its end.
    ``max_offsets_per_trigger`` bounds each micro-batch; ``min_partitions`` splits the
    offset ranges of few topic partitions over more tasks, without a shuffle, so that
    body parsing uses every core.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "failOnDataLoss": "true",
    }
    if starting in ("earliest", "latest"):
        opts["startingOffsets"] = starting
    else:
        moment = dt.datetime.fromisoformat(str(starting).replace("Z", "+00:00"))
        moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.UTC)
        opts["startingTimestamp"] = str(math.ceil(moment.timestamp() * 1000))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka(spark: SparkSession, servers: str, topics: list[str], starting: str | dt.datetime = "earliest",
               max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Change topics from a Kafka cluster as a stream (needs Spark's Kafka connector)."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(servers, topics, starting, max_offsets_per_trigger, min_partitions).items():
        reader = reader.option(k, v)
    return reader.load().select(*KAFKA_SCHEMA.fieldNames())
