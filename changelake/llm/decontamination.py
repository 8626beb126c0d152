"""Removal of benchmark passages from training text, by phrase search in a full-text index per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.bytescan import Slice, Words, WordScanner, slices
from changelake.llm.common import free_name, with_python_column
from changelake.llm.word_index import WordIndex

PHRASE_WORDS = 13
SHARD_WORDS = 500_000
BLOCK_BYTES = 4_000_000
SCANNER = WordScanner(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)

SPAN = ("start", "end", "first_word", "after_word")
HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in SPAN]))),
])


class Phrases:
    """The distinct windows of some benchmark items, as rows of symbols."""

    def __init__(self, items: list[str], texts: list[str | None], width: int):
        self.items = np.array(items, dtype=object)
        found = [SCANNER.scan(part) for part in slices(pa.array(texts, pa.large_string()), limit=1 << 40)]
        code = np.concatenate([w.code for w in found]) if found else np.zeros(0, np.uint64)
        row = np.concatenate([w.row for w in found]) if found else np.zeros(0, np.int64)
        self.words = np.sort(code)
        self.words = self.words[np.concatenate(([True], self.words[1:] != self.words[:-1]))] if len(code) else code
        symbol = np.searchsorted(self.words, code) + 1
        edges = np.searchsorted(row, np.arange(len(items) + 1))
        windows: dict[bytes, int] = {}
        pairs = set()
        for item, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            for at in range(a, max(b - width, a) + 1 if b > a else a):
                pairs.add((windows.setdefault(symbol[at:min(at + width, b)].astype(np.int32).tobytes(), len(windows)), item))
        self.lengths = np.array([len(w) // 4 for w in windows], dtype=np.int64)
        self.rows = np.zeros((len(windows), width), dtype=np.int32)
        for i, w in enumerate(windows):
            self.rows[i, :len(w) // 4] = np.frombuffer(w, dtype=np.int32)
        owners = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
        self.owner, self.owner_at = owners[:, 1], np.searchsorted(owners[:, 0], np.arange(len(windows) + 1))

    def symbols(self, code: np.ndarray) -> np.ndarray:
        """Symbol of each word; 0 for words that no phrase has."""
        if not len(self.words):
            return np.zeros(len(code), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, code), len(self.words) - 1)
        return np.where(self.words[at] == code, at + 1, 0)


def shard_hits(phrases: Phrases, words: list[tuple[Slice, Words]], texts: int) -> list[dict]:
    """Results of the texts of one shard: hit words, items and merged spans, found in one index."""
    base = np.cumsum([0, *[part.last - part.first for part, _ in words]])
    row = np.concatenate([w.row + b for (_, w), b in zip(words, base, strict=False)])
    symbol = phrases.symbols(np.concatenate([w.code for _, w in words]))
    edges = np.searchsorted(row, np.arange(texts + 1))
    out = [{"n_words": int(n), "n_hit": 0, "items": [], "spans": []} for n in np.diff(edges)]
    # Other words and document borders only separate: each run of them becomes one symbol.
    new_text = np.concatenate(([True], row[1:] != row[:-1])) if len(row) else np.zeros(0, bool)
    known = symbol > 0
    gap = known & np.concatenate(([True], new_text[1:] | ~known[:-1])) if len(row) else known
    kept = np.flatnonzero(known)
    if not len(kept):
        return out
    at = np.arange(len(kept)) + np.cumsum(gap[kept])
    sequence = np.zeros(int(at[-1]) + 1, dtype=np.int64)
    sequence[at] = symbol[kept]
    word_at = np.zeros(len(sequence), dtype=np.int64)
    word_at[at] = kept
    which, place = WordIndex(sequence, len(phrases.words) + 1).search(phrases.rows, phrases.lengths)
    if not len(which):
        return out
    begin = word_at[place]
    change = np.bincount(begin, minlength=len(row) + 1) - np.bincount(begin + phrases.lengths[which], minlength=len(row) + 1)
    hit = np.cumsum(change)[:-1] > 0
    starts = np.concatenate([w.start for _, w in words])
    ends = np.concatenate([w.end for _, w in words])
    seen = np.unique(row[begin] * len(phrases.lengths) + which)
    at_phrase, at_row = seen % len(phrases.lengths), seen // len(phrases.lengths)
    part_of = np.searchsorted(base, np.arange(texts), side="right") - 1
    for r in np.unique(at_row):
        a, b = edges[r], edges[r + 1]
        own = hit[a:b]
        items = np.concatenate([phrases.owner[phrases.owner_at[p]:phrases.owner_at[p + 1]] for p in at_phrase[at_row == r]])
        part = words[part_of[r]][0]
        text = part.data[part.bounds[r - base[part_of[r]]]:part.bounds[r - base[part_of[r]] + 1]]
        points = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
        edge = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).astype(np.int8)))
        offset = part.bounds[r - base[part_of[r]]]
        spans = [{"start": int(points[starts[a + s] - offset]), "end": int(points[ends[a + e - 1] - offset]), "first_word": int(s), "after_word": int(e)}
                 for s, e in zip(edge[::2], edge[1::2], strict=True)]
        out[r] = {"n_words": int(b - a), "n_hit": int(own.sum()), "items": sorted(set(phrases.items[items])), "spans": spans}
    return out


def search_texts(phrases: Phrases, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in SPAN])))])
    for texts in arrays:
        out, shard, size, rows = [], [], 0, 0
        for part in slices(texts):
            shard.append((part, SCANNER.scan(part)))
            size, rows = size + len(shard[-1][1].code), rows + part.last - part.first
            if size >= SHARD_WORDS:
                out += shard_hits(phrases, shard, rows)
                shard, size, rows = [], 0, 0
        if shard:
            out += shard_hits(phrases, shard, rows)
        yield pa.array(out, kind)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", words: int = PHRASE_WORDS, result: str = "contamination") -> DataFrame:
    """All columns of ``docs`` plus ``contamination``: where benchmark phrases occur in each text.

    A phrase is ``words`` consecutive words of an item (a shorter item is one phrase);
    words are runs of ASCII letters and digits and of other characters beyond ASCII, with
    A-Z lower-cased. The new column holds ``n_words``, ``n_hit`` (words inside any phrase
    found), ``items`` (sorted ids as strings) and ``spans`` (merged, in code points). Null
    or empty text has no words; items without words match nothing; repeated rows are each
    answered; a column already named like the result is replaced.

    The benchmark is sent to tasks in blocks of at most about ``BLOCK_BYTES`` of text, one
    search pass per block, so neither the driver nor a task holds more than one block and
    the index of one shard.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text")).where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(math.ceil(total / BLOCK_BYTES), 1)
    kept = [c for c in docs.columns if c.lower() != result.lower()]
    found, names = docs.select(*[F.col(f"`{c}`") for c in kept]), []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        phrases = Phrases([r["item"] for r in rows], [r["text"] for r in rows], words)
        sent = docs.sparkSession.sparkContext.broadcast(phrases)
        names.append(free_name(found, f"found_{block}"))
        found = with_python_column(found, F.col(f"`{text}`"), names[-1], HITS, lambda texts, sent=sent: search_texts(sent.value, texts))
    return found.select(*[F.col(f"`{c}`") for c in kept], merged([F.col(n) for n in names]).alias(result))


def merged(found: list[Column]) -> Column:
    """One result from those of several blocks: ids united, overlapping spans joined and counted once."""
    spans = F.array_sort(F.flatten(F.array(*[f["spans"] for f in found])))

    def extend(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
                          last["first_word"].alias("first_word"), F.greatest(last["after_word"], span["after_word"]).alias("after_word"))
        apart = (F.size(done) == 0) | (F.get(done, F.size(done) - 1)["after_word"] < span["first_word"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    if len(found) > 1:
        spans = F.aggregate(spans, F.array().cast(HITS["spans"].dataType), extend)
    count = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["after_word"] - s["first_word"])
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found]))))
    return F.struct(found[0]["n_words"].alias("n_words"), count.alias("n_hit"), items.alias("items"), spans.alias("spans"))


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty lies inside a benchmark phrase."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    name = free_name(docs, "contamination")
    return find_benchmark_text(docs, benchmark, text=text, result=name).where(~is_contaminated(F.col(name))).drop(name)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = F.col("contamination")
    return found.select("doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
                        F.size(hit["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"),
                        is_contaminated(hit).alias("contaminated"))
