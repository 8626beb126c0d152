"""Exact similarity join of documents on word n-grams, without comparing all pairs.

Two linked sets differ in at most H elements, a number that follows from their sizes.
Element hashes are dealt into S segments, more than H, so the sets have the same part in
at least S - H of them. Each set therefore leaves out its S - H - 1 smallest parts, in an
order that depends on a part's content alone, and is indexed by the H + 1 others: the
largest part that both have in common is never left out. Small parts are what unrelated
sets with a common passage would agree in. A part without elements is indexed only by very
small sets, once with each of their least elements, as linked sets share one of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.bytescan import WHITESPACE, WordScanner, mix, slices
from changelake.llm.common import free_name, possible_rows, stored
from changelake.llm.components import connected_components

GROUP_ELEMENTS = 1_000_000
STEPS = np.array([0xD6E8FEB86659FD93, 0xA5A3564E27F8862D, 0x8EBC6AF09C88C6E3, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9],
                 dtype=np.uint64)


def gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct word n-grams as sorted 64-bit hashes.

    A text of fewer words has one element, its whole word sequence; without words it
    has none.
    """
    scanner = WordScanner(WHITESPACE, lower=True)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64) * STEPS[0]) | np.uint64(1)
    for part in slices(texts):
        found = scanner.scan(part)
        n = max(len(found.code) - words + 1, 0)
        grams = np.zeros(n, dtype=np.uint64)
        for k in range(words):
            grams += found.code[k:k + n] * factors[k]
        grams = mix(grams)
        edges = np.searchsorted(found.row, np.arange(part.last - part.first + 1))
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if end - begin >= words:
                own = np.sort(grams[begin:end - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > begin:
                short = (found.code[begin:end] * factors[:end - begin]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(end - begin)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def fingerprint(grams: np.ndarray) -> int:
    """A signed 64-bit name for a whole set."""
    return int(mix(mix(grams ^ STEPS[1]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams)))[0].astype(np.int64))


def size_bands(largest: int, num: int, den: int) -> list[tuple[int, int]]:
    """Consecutive size ranges such that linked sets lie in the same or in adjacent ranges."""
    bands, low = [], 1
    while low <= largest:
        high = max(low, low * den // num)
        bands.append((low, high))
        low = high + 1
    return bands


def least_shared(n: int, num: int, den: int) -> int:
    """How many of its least elements a set of ``n`` needs so that linked sets share one of them."""
    return n - -(-num * n // den) + 1


def head_length(n: int, num: int, den: int) -> int:
    """How many of its least elements a set of ``n`` compares before it is indexed.

    Linked sets meet in the first ``least_shared``; each further one is another element in
    which they must meet.
    """
    return least_shared(n, num, den) + n * num * (den - num) // (2 * den ** 2)


def most_differences(a: int, b: int, num: int, den: int) -> int:
    """In how many elements linked sets of these sizes differ at most."""
    return (a + b) * (den - num) // (den + num)


def allocate(high: int, num: int, den: int) -> tuple[int, int]:
    """``(segments, parts to index)`` for sets of up to ``high`` elements."""
    indexed = most_differences(high, high, num, den) + 1
    return indexed + indexed // 2, indexed


def index_keys(grams: np.ndarray, band: int, segments: int, indexed: int, least: int) -> np.ndarray:
    """Keys of a set's ``indexed`` largest parts in one size band; ``least`` of its elements join parts without a content."""
    part = ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(segments + 1, dtype=np.uint64))
    size = np.diff(cuts)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ STEPS[2]), dtype=np.uint64)))
    names = np.arange(segments, dtype=np.uint64) * STEPS[3] + np.array([band + 1], dtype=np.uint64) * STEPS[4]
    whole = mix(sums[cuts[1:]] - sums[cuts[:-1]] + names)
    largest = np.lexsort((whole, size))[segments - indexed:]
    filled = size[largest] > 0
    empty = whole[largest[~filled]]
    return np.concatenate((whole[largest[filled]], mix(empty[:, None] + mix(grams[:least] ^ STEPS[0])).ravel()))


def linked_within(sets: list[np.ndarray], sides: np.ndarray, num: int, den: int) -> np.ndarray:
    """For each set, the position of the first set of its component (links between sides only, if there are two).

    Shared elements are counted through an inverted index, one set against all later
    ones at a time.
    """
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order], values[order]
    same = values[1:] == values[:-1]
    several = np.concatenate((same, [False])) | np.concatenate(([False], same))
    owner, values = owner[several], values[several]
    group = np.cumsum(np.concatenate(([True], values[1:] != values[:-1]))) - 1
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    length = np.diff(np.append(first, len(values)))
    by_set = np.argsort(owner, kind="stable")
    at = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(sets)))))
    label = np.arange(len(sets))
    two_sided = len(np.unique(sides)) > 1
    for i in range(len(sets)):
        places = by_set[at[i]:at[i + 1]]
        after = places + 1
        counts = first[group[places]] + length[group[places]] - after
        total = int(counts.sum())
        if not total:
            continue
        reach = np.repeat(after - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(total)
        shared = np.bincount(owner[reach], minlength=len(sets))
        linked = (shared > 0) & (den * shared >= num * (sizes + sizes[i] - shared))
        if two_sided:
            linked &= sides != sides[i]
        if linked.any():
            joined = np.append(np.unique(label[linked]), label[i])
            label[np.isin(label, joined)] = joined.min()
    return label


def entries(keys: list[np.ndarray], marks: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(marks))], names=["key", "mark"])


def sharing_keys(entry: DataFrame) -> DataFrame:
    """Rows of ``entry(key, mark)`` whose key has several marks, with the ``least`` of them.

    Entries are by far the largest data of the join, so they are shuffled once, and never joined with their own summary.
    """
    own = Window.partitionBy("key")
    ranged = entry.withColumn("least", F.min("mark").over(own)).withColumn("greatest", F.max("mark").over(own))
    return ranged.where("least < greatest").drop("greatest")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                          num: int = 80, den: int = 100) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: groups of documents linked by similar word n-grams.

    Documents link when ``den * |A and B| >= num * |A or B|`` over their sets of distinct
    n-grams of lower-cased words (A-Z only). ``component_id`` is the smallest id reachable
    over links. Documents without words or with null text stand alone; equal sets always
    share a group; each input row gives a row, repeated ids included. Rows with a null id
    are kept, link through equal sets only, and never name a group that has an id. Other
    columns are ignored.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), fingerprint(s) if len(s) else None) for s in gram_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in sets], pa.int64()), pa.array([f for _, f in sets], pa.int64())],
                names=["doc_id", "n_shingles", "mark"])

    kind = source.schema["doc_id"].dataType.simpleString()
    profiles = stored(source.mapInArrow(profile, f"doc_id {kind}, n_shingles long, mark long"), "profiles")
    sets = profiles.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marks, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], set()
            for grams in gram_sets(batch.column(0), words):
                if len(grams) and (mark := fingerprint(grams)) not in seen:
                    seen.add(mark)
                    keys.append(grams[:head_length(len(grams), num, den)])
                    marks.append(np.full(len(keys[-1]), mark, dtype=np.int64))
            yield entries(keys, marks)

    # A set whose head shares too few elements with other heads has no links and is not indexed.
    # Partners have at least num/den of its size, hence the cube.
    met = sharing_keys(source.select("text").mapInArrow(heads, "key long, mark long")).groupBy("mark").agg(F.count_distinct("key").alias("met"))
    sets = stored(sets.join(met, "mark").where(f"met * {2 * den ** 3} > n * {num ** 2 * (den - num)}").drop("met"), "sets")
    bands = size_bands(sets.agg(F.max("n")).first()[0] or 1, num, den)
    lows = np.array([low for low, _ in bands])
    plan = [allocate(high, num, den)[0] for _, high in bands]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, marks, held = [], [], 0
            for grams in gram_sets(batch.column(0), words):
                if not len(grams) or (mark := fingerprint(grams)) in seen:
                    continue
                seen.add(mark)
                band = int(np.searchsorted(lows, len(grams), side="right")) - 1
                for b in range(band, min(band + 2, len(bands))):
                    partner = min(len(grams) * den // num, bands[b][1])
                    if partner >= bands[b][0]:
                        indexed = most_differences(len(grams), partner, num, den) + 1
                        keys.append(index_keys(grams, b, plan[b], indexed, least_shared(len(grams), num, den)))
                        marks.append(np.full(len(keys[-1]), mark, dtype=np.int64))
                        held += len(keys[-1])
                if held > 500_000:
                    yield entries(keys, marks)
                    keys, marks, held = [], [], 0
            if keys:
                yield entries(keys, marks)

    # Indexing a few sets too many does no harm, so no exact join has to move the texts.
    entry = possible_rows(source, "doc_id", sets).select("text").mapInArrow(index, "key long, mark long")
    candidates = sharing_keys(entry).where("mark > least").select(F.col("least").alias("a"), F.col("mark").alias("b")).distinct()
    groups = connected_components(candidates)

    # A group is checked in blocks of bounded size: every two of its blocks meet in one task.
    sized = groups.join(sets.withColumnRenamed("mark", "node"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_ELEMENTS).cast("int").alias("blocks"))
    placed = (sized.join(blocks, "component")
              .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .select("doc_id", "component", "node", "side", "blocks"))
    placed = stored(placed, "placed")
    texts = (possible_rows(source, "doc_id", placed).join(placed, "doc_id").where("text is not null")
             .select("component", "node", "side", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("component", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "node", "side", "text"))

    def verify(group: pa.Table) -> pa.Table:
        node, side = group["node"].to_numpy(), group["side"].to_numpy()
        own = list(gram_sets(group["text"], words))
        right = np.array([fingerprint(s) == n for s, n in zip(own, node, strict=True)])  # an id may have several texts
        own, node, side = [s for s, keep in zip(own, right, strict=True) if keep], node[right], side[right]
        if len(own) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        label = linked_within(own, side, num, den)
        moved = label != np.arange(len(label))
        return pa.table({"a": node[label[moved]], "b": node[moved]})

    links = texts.groupBy("component", "i", "j").applyInArrow(verify, "a long, b long")
    classes = connected_components(links).withColumnRenamed("node", "mark")
    named = profiles.join(classes, "mark", "left").withColumn("class", F.coalesce("component", "mark"))
    names = named.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """``docs`` without near-duplicates: the document with the smallest id of each group stays, unchanged.

    An id that is given several times is dropped if any of its texts belongs to the group
    of a smaller id; else its equal texts count once. Rows with a null id stay.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **settings).where("doc_id is not null")
    key = free_name(docs, "own_id")
    ids = stored(groups.groupBy(F.col("doc_id").alias(key)).agg(
        F.max(F.col("component_id") < F.col("doc_id")).alias("copy"), (F.count("*") > 1).alias("repeated")).where("copy or repeated"), "copies")
    same = F.col(f"`{doc_id}`") == F.col(key)
    return (docs.join(ids.select(key), same, "left_anti")
            .unionByName(docs.join(ids.where("not copy").select(key), same, "left_semi").dropDuplicates([doc_id, text])))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, num=90)
