"""Training order and repetition of documents so that sources meet target weights over time.

Each source has a weight schedule: its share of the words read at each moment of
training, constant within each of three equal phases. The shares of all sources add up
to one at every moment, so a moment is also the part of all words read by then. The
integral of a share says how many of the source's words are due by any moment; turning
that around gives every document (and every repetition of it) the moment at which it is
due. Documents sorted by that moment form the curriculum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.common import free_name, stored

MAX_PASSES = 3
BUCKET_ROWS = 20_000
#: How much more than its mean share a source gets in the first phase, and less in the last, by its
#: weight's place in the cycle: the lightest sources early, the heaviest late.
LEANS = (0.5, 0.0, -0.5)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and ``\\t\\n\\v\\f\\r``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, passes: int = MAX_PASSES) -> DataFrame:
    """``(source, docs, source_size, target, lean)`` from ``(source, size)`` rows.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn. They share the
    size of the whole corpus by weight; none gets more than ``passes`` times its own size,
    and what it can't use goes to the others by weight. In order of size per weight, the
    sources that reach their limit come first, so one running sum settles all shares.
    ``lean`` is the source's place in ``LEANS`` less the mean by target, which keeps the sum of all shares at one.
    """
    table = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    table = table.withColumn("place", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3)
    table = table.withColumn("weight", F.col("place") + 1)
    ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, everything = ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow), Window.partitionBy()
    table = table.withColumn("cap", F.col("source_size") * passes)
    table = (table.withColumn("total", F.sum("source_size").over(everything))
             .withColumn("all_weight", F.sum("weight").over(everything))
             .withColumn("capped", F.sum("cap").over(upto) - F.col("cap"))
             .withColumn("settled", F.sum("weight").over(upto) - F.col("weight")))
    share = (F.col("total") - F.col("capped")) / (F.col("all_weight") - F.col("settled"))
    free = F.col("cap") >= share * F.col("weight")
    whole = ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = table.withColumn("level", F.first(F.when(free, share), ignorenulls=True).over(whole))
    target = F.least(F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap").cast("double")))
    own = F.get(F.array(*[F.lit(x) for x in LEANS]), F.col("place"))
    table = table.withColumn("target", target).withColumn("own", own)
    mean = F.try_divide(F.sum(F.col("own") * F.col("target")).over(whole), F.sum("target").over(whole))
    return table.select("source", "docs", "source_size", "target", (F.col("own") - F.coalesce(mean, F.lit(0.0))).alias("lean"))


def due_at(done: Column, lean: Column) -> Column:
    """When a source has been read up to the fraction ``done`` of its target: the inverse of its integrated share."""
    first, second = (1 + lean) / 3, (2 + lean) / 3
    return (F.when(done < first, done / (1 + lean))
            .when(done < second, F.lit(1 / 3) + done - first)
            .otherwise(F.lit(2 / 3) + (done - second) / (1 - lean)))


def mix_sources(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """All columns of ``docs`` plus ``mix``: sizes, targets, words taken and training positions.

    Documents of a source are laid end to end in an order given by a hash of their id,
    pass after pass, up to the source's target; a document is taken as often as its middle
    lies before that. So a source's words miss the target by at most half a document, and
    none is taken more than three times. ``positions`` holds the moment of each repetition:
    the part, from 0 to 1, of all words that the mix has read by then.

    A null or zero ``size`` is 0 and never taken; null sources form one source; null and
    repeated ids are placed one after the other; reruns agree; an empty table stays empty.
    A column already named ``mix`` is replaced.

    Running sums are made within buckets of bounded size by hash, then over the buckets,
    so a source that holds much of the corpus is spread over many tasks.
    """
    kept = [c for c in docs.columns if c.lower() != "mix"]
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{source}`").alias("source"),
                      F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                      F.xxhash64(F.col(f"`{doc_id}`"), F.lit(11)).alias("draw"))
    light = stored(own.select("source", "size", "draw"), "sizes")
    targets = stored(source_targets(light), "targets")

    def with_bucket(rows: DataFrame) -> DataFrame:
        known = targets.withColumnRenamed("source", "of")
        joined = rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        part = (F.shiftright("draw", 11) + F.lit(1 << 52)) / F.lit(float(1 << 53))
        return joined.withColumn("bucket", F.floor(part * F.ceil(F.col("docs") / BUCKET_ROWS)))

    totals = with_bucket(light).groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
    before = F.sum("in_bucket").over(Window.partitionBy("source").orderBy("bucket")) - F.col("in_bucket")
    offsets = stored(totals.select(F.col("source").alias("of"), F.col("bucket").alias("nth"), before.alias("before")), "offsets")
    rows = with_bucket(own).join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("nth")))
    running = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("before") + running - F.col("size") / 2
    done = F.transform(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), lambda k: F.try_divide(F.col("middle") + k * F.col("source_size"), F.col("target")))
    rows = rows.withColumn("middle", middle).withColumn("done", F.when(F.col("size") > 0, F.filter(done, lambda x: x < 1)).otherwise(F.array().cast("array<double>")))
    mix = F.struct("size", "source_size", "target", (F.size("done") * F.col("size")).alias("taken"),
                   F.transform("done", lambda x: due_at(x, F.col("lean"))).alias("positions"))
    return rows.select(*[F.col("row").getField(c).alias(c) for c in kept], mix.alias("mix"))


def training_order(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """One row per repetition of a taken document, range-sorted by its training ``position``."""
    position = free_name(docs, "position")
    placed = mix_sources(docs, size, doc_id, source)
    return placed.withColumn(position, F.explode(F.col("mix")["positions"])).drop("mix").orderBy(position, doc_id)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when in training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mix = F.col("mix")
    return mix_sources(docs, F.col("words")).select("doc_id", *[mix[c].alias(c) for c in ("size", "source_size", "target", "taken", "positions")])
