"""Ranked lexical search: the best documents for each of a set of queries, exactly.

Documents are searched a shard at a time. Within a shard, every term has a posting list,
cut into blocks of documents that resemble each other. A block keeps the largest weight
that any of its documents has for each term. Summed over a query's terms, these bound the
score of all documents in the block, which is skipped if the bound stays below the scores
already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.bytescan import WordScanner, slices
from changelake.llm.common import stored, with_python_column

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERMS = WordScanner(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
QUERY_BYTES = 1 << 18
SHARD_CELLS = 1 << 23
PIVOTS = 32
BLOCK = 32
FOUND = T.StructType([T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                      T.StructField("counts", T.ArrayType(T.IntegerType()))])


def query_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct term codes in order, and the pairs (query, term number) that occur."""
    found = [(part.first + w.row, w.code) for part in slices(pa.array(texts, pa.large_string())) for w in [TERMS.scan(part)]]
    row = np.concatenate([np.zeros(0, np.int64), *[r for r, _ in found]])
    codes, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *[c for _, c in found]]), return_inverse=True)
    pairs = np.unique(np.column_stack((row, term)), axis=0)
    return codes, pairs[:, 0], pairs[:, 1]


def count_terms(codes: np.ndarray, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Per text, its number of terms and how often each of the searched terms occurs."""
    for texts in arrays:
        sizes, number, terms, counts = [], [np.zeros(1, np.int64)], [], []
        for part in slices(texts):
            words, rows = TERMS.scan(part), part.last - part.first
            at = np.minimum(np.searchsorted(codes, words.code), max(len(codes) - 1, 0))
            known = codes[at] == words.code if len(codes) else np.zeros(len(at), dtype=bool)
            cell, times = np.unique(words.row[known] * max(len(codes), 1) + at[known], return_counts=True)
            sizes.append(np.bincount(words.row, minlength=rows))
            number.append(np.bincount(cell // max(len(codes), 1), minlength=rows))
            terms.append(cell % max(len(codes), 1))
            counts.append(times)
        ends = pa.array(np.cumsum(np.concatenate(number)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *v]), pa.int32())) for v in (terms, counts)]
        yield pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64()), *lists], names=["n", "terms", "counts"])


class Searcher:
    """Searches shards one after the other; scores found in one shard let later ones skip more."""

    def __init__(self, weights: np.ndarray, documents: np.ndarray, query: np.ndarray, term: np.ndarray, n_queries: int, best: int):
        self.weights, self.best = weights, best
        self.asked = np.zeros((len(weights), n_queries))
        self.asked[term, query] = 1
        self.order = np.argsort(documents, kind="stable")  # rare terms first
        self.top = np.zeros((n_queries, best))

    def search(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, score)`` of rows that may be among the best, from the weight of each term in each row.

        A row is scored or skipped in the list of its rarest term that a query has, so the
        bound of a block needs only this term and more frequent ones.
        """
        pivots = matrix[np.linspace(0, len(matrix) - 1, min(PIVOTS, len(matrix))).astype(np.int64)]
        norms = np.maximum(np.sqrt((pivots ** 2).sum(axis=1)), 1)
        by_likeness = np.argsort((matrix @ (pivots / norms[:, None]).T).argmax(axis=1), kind="stable")
        matrix = matrix[by_likeness]
        scores = np.zeros((self.asked.shape[1], len(matrix)))
        open_terms = self.asked.copy()  # terms not yet searched, per query
        for t in self.order.tolist():
            queries = np.flatnonzero(self.asked[t])
            postings = np.flatnonzero(matrix[:, t])
            if len(postings) and len(queries):
                ahead = open_terms[:, queries]
                used = np.flatnonzero(ahead.any(axis=1))
                starts = np.arange(0, len(postings), BLOCK)
                summary = np.maximum.reduceat(matrix[np.ix_(postings, used)], starts, axis=0)
                promising = summary @ ahead[used] >= np.maximum(self.top[queries, -1], 1)
                for k in np.flatnonzero(promising.any(axis=0)).tolist():
                    q = queries[k]
                    rows = postings[np.repeat(promising[:, k], BLOCK)[:len(postings)]]
                    rows = rows[scores[q, rows] == 0]
                    if len(rows):
                        scores[q, rows] = matrix[np.ix_(rows, np.flatnonzero(self.asked[:, q]))].sum(axis=1)
                        self.top[q] = -np.sort(-np.concatenate((self.top[q], scores[q, rows])))[:self.best]
            open_terms[t] = 0
        query, row = np.nonzero((scores > 0) & (scores >= self.top[:, -1:]))
        return query, by_likeness[row], scores[query, row].astype(np.int64)


def length_factor(n: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """How much longer than the average document each one is: half of it counts, in hundredths."""
    return 50 + (50 * n * documents) // max(terms, 1)


def best_documents(profiles: DataFrame, sent, best: int) -> DataFrame:
    """``(doc_id, query, score)``: for each query the best documents of every shard, searched in Spark tasks."""
    kind = profiles.schema["doc_id"].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, documents, query, term, n_queries, n_documents, n_terms = sent.value
        searcher = Searcher(weights, documents, query, term, n_queries, best)
        rows = max(SHARD_CELLS // max(len(weights), n_queries, 1), 1)
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                shard = batch[begin:begin + rows]
                terms, counts = shard["terms"], shard["counts"]
                tf = counts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                t = terms.flatten().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(shard)), pa.compute.list_value_length(terms).to_numpy(zero_copy_only=False))
                length = length_factor(shard["n"].to_numpy(zero_copy_only=False), n_documents, n_terms)[row]
                matrix = np.zeros((len(shard), len(weights)))
                matrix[row, t] = weights[t] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length))
                query_of, row_of, score = searcher.search(matrix)
                # Rows that tie with the last place stay only as far as places are left for them.
                place = pa.compute.sort_indices(shard["doc_id"]).to_numpy()
                place = np.argsort(place)[row_of]
                order = np.lexsort((place, -score, query_of))
                rank = np.arange(len(order)) - np.searchsorted(query_of[order], query_of[order])
                kept = order[rank < best]
                yield pa.RecordBatch.from_arrays([shard["doc_id"].take(pa.array(row_of[kept])), pa.array(query_of[kept], pa.int32()), pa.array(score[kept])],
                                                 names=["doc_id", "query", "score"])

    return profiles.where("size(terms) > 0").select("doc_id", "n", "terms", "counts").mapInArrow(
        search, T.StructType([T.StructField("doc_id", kind), T.StructField("query", T.IntegerType()), T.StructField("score", T.LongType())]))


def search_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                     item_text: str = "text", best: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` highest-scoring documents of each query, from rank 1.

    Terms are lower-cased (A-Z only). A term that ``df`` of ``N`` documents hold weighs
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``; where a document of ``n`` terms has it
    ``tf`` times, it adds ``w * ((10^9 * tf) div (1000 * tf + 20 * m))``, with
    ``m = 50 + (50 * n * N) div L`` for ``L`` terms in all documents. A query's repeated terms
    count once. Equal scores are ordered by id; documents without a common term, or whose
    terms all weigh nothing, are left out. Null texts have no terms, rows with one query id
    (or none) are one query, repeated documents are ranked each, with null ids last, and other
    columns are ignored.

    All documents are read once for each ``QUERY_BYTES`` of query text; only that much of it
    is collected at a time, and each block's results are written before the next one.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    asked = queries.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    blocks = max(math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES), 1)
    spark, found = docs.sparkSession, None
    for block in range(blocks):
        rows = (asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id")
                .agg(F.array_join(F.collect_list("text"), "\n").alias("text")).collect())
        codes, query, term = query_terms([r["text"] for r in rows])
        profiles = with_python_column(source, F.col("text"), "found", FOUND, lambda texts, codes=codes: count_terms(codes, texts))
        profiles = stored(profiles.select("doc_id", "found.*"), "profiles")
        totals = profiles.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        documents = np.zeros(len(codes), dtype=np.int64)
        for r in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # searched terms only
            documents[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1))) for df in documents.tolist()], dtype=np.int64)
        sent = spark.sparkContext.broadcast((weights, documents, query, term, len(rows), *totals))
        hits = best_documents(profiles, sent, best)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      T.StructType([T.StructField("query", T.IntegerType()), asked.schema["item_id"]]))
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(names, "query")
        top = stored(top.select("item_id", "rank", "doc_id", "score"), "best")
        found = top if found is None else found.unionByName(top)
    return found


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
