"""Long passages that occur more than once in a corpus, found in suffix order and removed.

A corpus has too many suffixes for one sort, so windows are first dealt out by content:
each ``length``-byte window goes by the least hash of the short strings inside it, which
equal windows share. Consecutive windows with one such key travel together as a piece
of text. Only keys that occur twice are looked at further; their pieces are sorted by
suffix in shards, where windows that agree over their whole length are neighbours. A
passage that many texts share in different surroundings gives one key more pieces than a
shard may hold; the windows of such keys are counted one by one instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.bytescan import mix, prefix_hashes, slices
from changelake.llm.common import stored
from changelake.llm.word_index import suffix_order

LENGTH = 200
GRAM = 32
SHARD_BYTES = 2_000_000


def window_runs(texts: pa.Array, length: int) -> Iterator[list[dict]]:
    """For each text, its runs of consecutive windows with one key: ``key``, first start, number, and
    ``places``: 2 if windows of the run may equal each other, as in periodic text, else 1."""
    span = length - GRAM + 1
    for part in slices(texts):
        n = len(part.data)
        if n < length:
            yield from ([] for _ in range(part.last - part.first))
            continue
        sums, down = prefix_hashes(part.data)
        grams = least = mix((sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1])
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[:-(span - width)], least[span - width:])
        new = np.concatenate(([True], least[1:] != least[:-1]))
        # Where the least string starts a window and the next window has it too, it recurs close by.
        recurs = np.concatenate(([0], np.cumsum((grams[:len(least)] == least)[:-1] & ~new[1:]), [0]))
        for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True):
            count = b - a - length + 1
            if count <= 0:
                yield []
                continue
            own = np.flatnonzero(new[a:a + count])
            own = own if len(own) and own[0] == 0 else np.append(0, own)
            size = np.diff(np.append(own, count))
            places = 1 + (recurs[a + own + size - 1] > recurs[a + own])
            yield [{"key": k, "at": s, "n": m, "places": p} for k, s, m, p in zip(
                least[a + own].view(np.int64).tolist(), own.tolist(), size.tolist(), places.tolist(), strict=True)]


def repeats_in_shard(bodies: list[bytes], counts: np.ndarray, firsts: np.ndarray, length: int) -> tuple[list, list]:
    """For each distinct piece: windows found elsewhere, and windows with an earlier copy, as ``[start, end)`` ranges.

    ``firsts`` orders the pieces by their first occurrence. In suffix order, the windows
    that share their first ``length`` bytes form a run; all but the earliest of a run have
    an earlier match of that length.
    """
    sizes = np.array([len(b) for b in bodies])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    text = np.zeros(int(sizes.sum()) + len(bodies), dtype=np.int64)
    for at, body in zip(begins, bodies, strict=True):
        text[at:at + len(body)] = np.frombuffer(body, dtype=np.uint8).astype(np.int64) + 1
    piece = np.repeat(np.arange(len(bodies)), sizes + 1)
    offset = np.arange(len(text)) - begins[piece]
    order = suffix_order(text)
    order = order[offset[order] + length <= sizes[piece[order]]]
    sums, down = prefix_hashes((text - (text > 0)).astype(np.uint8))
    whole = mix((sums[order + length] - sums[order]) * down[order])
    run = np.flatnonzero(np.concatenate(([True], whole[1:] != whole[:-1])))
    size = np.diff(np.append(run, len(order)))
    rank = firsts[piece[order]] * (int(sizes.max()) + 1) + offset[order]
    earliest = np.repeat(np.minimum.reduceat(rank, run), size)
    again, later = np.zeros(len(text) + 1, dtype=bool), np.zeros(len(text) + 1, dtype=bool)
    again[order] = (np.repeat(size, size) > 1) | (counts[piece[order]] > 1)
    later[order] = rank > earliest

    def ranges(flags: np.ndarray) -> list[list[dict]]:
        out = []
        for at, n in zip(begins, sizes, strict=True):
            edge = np.flatnonzero(np.diff(np.concatenate(([False], flags[at:at + n], [False])).astype(np.int8)))
            out.append([{"start": int(a), "end": int(b) + length - 1} for a, b in zip(edge[::2], edge[1::2], strict=True)])
        return out

    return ranges(again), ranges(later)


RANGES = "array<struct<start:long,end:long>>"
RANGE_LIST = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def split_by_size(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pieces to sort, with their ``shard``, and those of keys with over ``SHARD_BYTES`` of text."""
    size = F.sum(F.octet_length("body"))
    large = stored(distinct.groupBy("key").agg(size.alias("size")).where(F.col("size") > SHARD_BYTES).select("key"), "large_keys")
    small = distinct.join(F.broadcast(large), "key", "left_anti")
    shards = max(math.ceil((small.agg(size).first()[0] or 0) / SHARD_BYTES), 1)
    return small.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))), distinct.join(F.broadcast(large), "key", "left_semi")


def repeats_by_window(distinct: DataFrame, length: int) -> DataFrame:
    """``(key, body_key, again, later)`` as from ``repeats_in_shard``, for pieces with any repeated window.

    Copies of a window are counted under two hashes of its whole text, so no task needs all pieces of a key.
    """
    def window(i: Column) -> Column:
        text = F.substring(F.col("body"), i + 1, F.lit(length))
        return F.struct(i.alias("i"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))

    starts = F.sequence(F.lit(0), F.octet_length("body") - length)
    windows = distinct.select("key", "body_key", "places", "first", F.explode(F.transform(starts, window)).alias("w"))
    windows = windows.select("key", "body_key", "places", "w.*", F.struct("first.doc_id", (F.col("first.at") + F.col("w.i")).alias("at"), "first.text_key").alias("place"))
    copies = windows.groupBy("a", "b").agg(F.sum("places").alias("copies"), F.min("place").alias("earliest")).where("copies > 1")
    found = windows.join(stored(copies.drop("copies"), "repeated_windows"), ["a", "b"]).groupBy("key", "body_key").agg(
        F.array_sort(F.collect_list("i")).alias("again"),
        F.array_sort(F.collect_list(F.when(~F.col("place").eqNullSafe(F.col("earliest")), F.col("i")))).alias("later"))

    def ranges(starts: str) -> Column:
        begins = F.filter(starts, lambda i, k: ~F.get(F.col(starts), k - 1).eqNullSafe(i - 1))
        ends = F.filter(starts, lambda i, k: ~F.get(F.col(starts), k + 1).eqNullSafe(i + 1))
        return F.zip_with(begins, ends, lambda a, b: F.struct(a.cast("long").alias("start"), (b + length).cast("long").alias("end"))).alias(starts)

    return found.select("key", "body_key", ranges("again"), ranges("later"))


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc_id, text_key, again, later)`` for texts that share ``length`` bytes with any other place.

    Ranges are in UTF-8 bytes, ``end`` exclusive, and may overlap. ``again`` covers every
    copy; ``later`` all but the first, in order of id and place. Null text is empty and
    repeated rows are copies of each other.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(body).alias("text_key"), body.alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("places", pa.int32())]))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(window_runs(batch.column(2), length), shape)],
                                             names=["doc_id", "text_key", "runs"])

    found = source.mapInArrow(runs, f"doc_id {kind}, text_key long, runs array<struct<key:long,at:int,n:int,places:int>>")
    each = stored(found.select("doc_id", "text_key", F.explode("runs").alias("run")).select("doc_id", "text_key", "run.*"), "runs")
    shared = each.groupBy("key").agg(F.sum("places").alias("places")).where("places > 1").select("key")
    wanted = each.withColumnRenamed("places", "run_places").join(shared, "key").groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("key", "at", "n", F.col("run_places").alias("places"))).alias("runs"))
    data = F.encode("text", "utf-8")
    cut = source.join(wanted.withColumnsRenamed({"doc_id": "id", "text_key": "tk"}), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("tk")))
    cut = cut.withColumn("data", data).select("doc_id", "text_key", F.explode(F.transform("runs", lambda r: F.struct(
        r["key"].alias("key"), r["at"].alias("at"), r["places"].alias("inner"), F.substring(F.col("data"), r["at"] + 1, r["n"] + length - 1).alias("body")))).alias("p"))
    pieces = stored(cut.select("doc_id", "text_key", "p.*", F.xxhash64("p.body").alias("body_key")), "pieces")
    distinct = pieces.groupBy("key", "body_key").agg(F.first("body").alias("body"), F.count("*").alias("places"), F.max("inner").alias("inner"), F.min(F.struct("doc_id", "at", "text_key")).alias("first"))
    distinct = stored(distinct, "distinct_pieces")
    small, large = split_by_size(distinct)

    def sort_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("at", "ascending")])
        key, places, bodies = group["key"].to_numpy(), group["places"].to_numpy(), group["body"].to_pylist()
        again = [[{"start": 0, "end": len(b)}] if n > 1 else [] for b, n in zip(bodies, places, strict=True)]
        later: list[list[dict]] = [[] for _ in bodies]
        # A piece without another of its key can only match its own copies, unless it repeats inside.
        ordered = np.sort(key)
        several = np.searchsorted(ordered, key, side="right") - np.searchsorted(ordered, key) > 1
        open_ = np.flatnonzero(several | (group["inner"].to_numpy() > 1))
        if len(open_):
            found = repeats_in_shard([bodies[i] for i in open_], places[open_], open_, length)
            for i, a, b in zip(open_, *found, strict=True):
                again[i], later[i] = a, b
        return pa.table({"key": group["key"], "body_key": group["body_key"], "again": pa.array(again, RANGE_LIST), "later": pa.array(later, RANGE_LIST)})

    flat = small.select("key", "body_key", "body", "places", "inner", F.col("first.doc_id").alias("id"), F.col("first.at").alias("at"), "shard")
    judged = flat.groupBy("shard").applyInArrow(sort_shard, f"key long, body_key long, again {RANGES}, later {RANGES}")
    judged = judged.unionByName(repeats_by_window(large, length))
    first = distinct.select("key", "body_key", "first")
    placed = pieces.drop("body", "inner").join(judged, ["key", "body_key"]).join(first, ["key", "body_key"])
    is_first = F.struct("doc_id", "at", "text_key").eqNullSafe(F.col("first"))

    def moved(ranges: str) -> Column:
        return F.transform(ranges, lambda r: F.struct((r["start"] + F.col("at")).alias("start"), (r["end"] + F.col("at")).alias("end")))

    return placed.groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list(moved("again"))).alias("again"),
        F.flatten(F.collect_list(F.when(is_first, moved("later")).otherwise(moved("again")))).alias("later"))


def cut_ranges(data: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all ranges, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    for r in sorted(ranges, key=lambda r: r["start"]):
        if r["start"] > at or not runs:
            kept.append(data[at:r["start"]])
            runs += 1
        at = max(at, r["end"])
    return b"".join([*kept, data[at:]]), runs


def remove_repeats(docs: DataFrame, keep_first: bool = True, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row, ``kept`` being its remaining UTF-8 bytes.

    Removes every byte inside a string of ``length`` bytes that also starts elsewhere, or,
    with ``keep_first``, that has started before. Removal may cut characters apart.
    """
    spans = find_repeats(docs, doc_id, text, length).select(F.col("doc_id").alias("id"), F.col("text_key").alias("tk"), F.col("later" if keep_first else "again").alias("ranges"))
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), body.alias("text"))
    rows = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("tk")), "left").select("doc_id", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for data, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data = data.as_py().encode()
                rest, n = cut_ranges(data, ranges.as_py() or [])
                sizes.append(len(data))
                spans.append(n)
                kept.append(rest)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array([a - len(b) for a, b in zip(sizes, kept, strict=True)], pa.int64()),
                                              pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without any passage of 200 bytes that occurs twice."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
