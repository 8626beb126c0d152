"""Small helpers shared by the operators: tables on shared storage and per-row results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.sources.lake import new_run_dir

FILTER_BITS = 1 << 26
#: Results go back to Spark in batches of so many rows, since each batch is in the executor's memory at once.
ROWS_RETURNED = 1000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh table in the shared checkpoint folder and read it back.

    Cuts lineage where later steps read a result more than once; a lost executor costs
    only the tasks it was running.
    """
    path = f"{new_run_dir(frame.sparkSession, 'llm')}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, base: str) -> str:
    """A column name that the frame does not use in any letter case."""
    taken = {c.lower() for c in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base


def possible_rows(frame: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose ``column`` may be among those of ``wanted``; none that is gets lost.

    Looks each value's hash up in a broadcast bitmap of ``FILTER_BITS`` bits (8 MB, whatever the
    number of rows), so that what a later join can't use is never shuffled.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    bucket, bits = free_name(frame, "bucket"), free_name(frame, "bits")
    marks = wanted.groupBy(F.bitmap_bucket_number(slot).alias(bucket)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias(bits))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return (frame.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col(bucket))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).drop(bucket, bits))


def with_python_column(frame: DataFrame, text: Column, name: str, kind: T.DataType,
                       compute: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]) -> DataFrame:
    """Add a column computed from one text column in Arrow batches, keeping every other column.

    ``compute`` turns an iterator of text arrays into an iterator of result arrays of
    the same lengths. An existing column of that name is replaced.
    """
    kept = [c for c in frame.columns if c.lower() != name.lower()]
    packed = frame.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), text.alias("text"))
    schema = T.StructType([packed.schema["row"], T.StructField("result", kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                held.append(batch.column(0))
                yield batch.column(1)

        for result in compute(texts()):
            done = pa.RecordBatch.from_arrays([held.pop(0), result], names=["row", "result"])
            for k in range(0, len(result), ROWS_RETURNED):
                yield done.slice(k, ROWS_RETURNED)

    out = packed.mapInArrow(run, schema)
    return out.select(*[F.col("row").getField(c).alias(c) for c in kept], F.col("result").alias(name))
