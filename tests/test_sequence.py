"""Bucketed ordered operators against plain Python over random rows with a hot key."""

import random

import pytest

from changelake.operators import sequence


def make_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    used = set()
    for _ in range(n):
        key = 17 if rnd.random() < 0.4 else rnd.randint(1, 12)
        order = rnd.randint(0, 5000)
        while (key, order) in used:
            order = rnd.randint(0, 5000)
        used.add((key, order))
        value = None if rnd.random() < 0.15 else rnd.randint(-50, 50)
        rows.append((key, order, value))
    return rows


SCHEMA = "k bigint, o bigint, v bigint"


def brute_prev(rows):
    out = {}
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        prev = by_key.get(k)
        out[(k, o)] = (prev[1] if prev else None, prev is not None)
        by_key[k] = (o, v)
    return out


@pytest.mark.parametrize("width", [7, 100, 1 << 40])
def test_previous_value(spark, width):
    rows = make_rows(1)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        (r["k"], r["o"]): (r["p"], r["has"])
        for r in sequence.previous_value(df, ["k"], "o", "v", "p", present_flag="has", bucket_width=width).collect()
    }
    assert got == brute_prev(rows)


@pytest.mark.parametrize("width", [7, 100, 1 << 40])
def test_next_value(spark, width):
    rows = make_rows(2)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["k"], r["o"]): r["n"] for r in sequence.next_value(df, ["k"], "o", "v", "n", bucket_width=width).collect()}
    expected = {}
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    for i, (k, o, _) in enumerate(ordered):
        nxt = ordered[i + 1] if i + 1 < len(ordered) and ordered[i + 1][0] == k else None
        expected[(k, o)] = nxt[2] if nxt else None
    assert got == expected


@pytest.mark.parametrize("width", [7, 100, 1 << 40])
def test_asof_lookup(spark, width):
    right = make_rows(3)
    rnd = random.Random(4)
    left = [(i, 17 if rnd.random() < 0.5 else rnd.choice([1, 2, 99, None]), rnd.randint(-10, 5100)) for i in range(300)]
    ldf = spark.createDataFrame(left, "id bigint, k bigint, o bigint")
    rdf = spark.createDataFrame(right, SCHEMA)
    got = {r["id"]: r["hit"] for r in sequence.asof_lookup(ldf, rdf, "k", "o", "v", "hit", bucket_width=width).collect()}
    expected = {}
    for i, k, o in left:
        cands = [r for r in right if r[0] == k and k is not None and r[1] <= o]
        expected[i] = max(cands, key=lambda r: r[1])[2] if cands else None
    assert got == expected
    assert len(got) == len(left)


@pytest.mark.parametrize("width", [7, 1 << 40])
def test_prior_max(spark, width):
    rows = make_rows(5)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["k"], r["o"]): r["m"] for r in sequence.prior_max(df, ["k"], "o", "v", "m", bucket_width=width).collect()}
    expected = {}
    for k, o, _ in rows:
        vals = [v for kk, oo, v in rows if kk == k and oo < o and v is not None]
        expected[(k, o)] = max(vals) if vals else None
    assert got == expected


def test_dense_positions(spark):
    rows = [(o, o // 97) for o in random.Random(6).sample(range(10000), 500)]
    df = spark.createDataFrame(rows, "o bigint, b bigint")
    got = sorted((r["o"], r["pos"]) for r in sequence.dense_positions(df, ["o"], "b", "pos").collect())
    assert [p for _, p in got] == list(range(1, 501))
