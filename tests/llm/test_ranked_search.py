"""Ranked search against scores of all documents computed in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from changelake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def rank_all(docs, items, best=50):
    """Every document scored for every item."""
    own = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    df = Counter(t for _, c in own for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        asked = {t for i, text in items if i == item for t in terms(text)}
        scored = []
        for i, c in own:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // max(n_terms, 1)
            score = sum(weight[t] * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scored)[:best])]
    return sorted(out, key=repr)


def made_up_rows(seed=1):
    """Skewed random words, with many equal documents, odd texts and repeated and missing ids."""
    draw = random.Random(seed)
    words = [f"w{int(draw.paretovariate(0.6)) % 500}" for _ in range(4000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([3, 30, 200])))) for i in range(500)]
    docs += [(i, docs[7][1].upper()) for i in range(1000, 1150)] + [(3, "again w3"), (None, "w4 w5"), (900, None), (901, ""), (902, "... !"), (903, "w1 " * 5000)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 8, 40])))) for i in range(25)]
    return docs, items + [(50, docs[7][1]), (51, None), (52, "unknown"), (None, "w2 w3"), (4, "W9 second row of an item"), (53, "w9 w9-w9")]


@pytest.mark.parametrize(("best", "query_bytes", "cells"), [(50, 1 << 18, 1 << 23), (3, 300, 20_000), (10, 1 << 18, 1)])
def test_best_documents_equal_all_scores(spark, monkeypatch, best, query_bytes, cells):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "SHARD_CELLS", cells)
    docs, items = made_up_rows()
    found = ranked_search.search_documents(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3),
                                           spark.createDataFrame(items, "item_id long, text string"), best=best)
    assert sorted(map(tuple, found.collect()), key=repr) == rank_all(docs, items, best)


def test_blocks_are_skipped_only_below_the_best_scores():
    import numpy as np

    draw = np.random.default_rng(3)
    matrix = draw.integers(1, 1000, (600, 40)) * (draw.random((600, 40)) < 0.2).astype(float)
    query, term = np.nonzero(draw.random((12, 40)) < 0.3)
    searcher = ranked_search.Searcher(np.ones(40), (matrix > 0).sum(axis=0), query, term, 12, 5)
    scores = matrix @ searcher.asked
    best = np.zeros((12, 0))
    for shard in np.split(matrix, 6):
        searcher.search(shard)
    best = -np.sort(-scores, axis=0)[:5].T
    assert (searcher.top == best).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
    more = docs.union(spark.createDataFrame([(2, "c"), (3, None)], docs.schema))
    assert [tuple(r)[:3] for r in ranked_search.search_documents(more, items).collect()] == [("x", 1, 1)]


def test_benchmark_search_equals_all_scores(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    found = ranked_search.documents_like_benchmark(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == rank_all(docs, items)
