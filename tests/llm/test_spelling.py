"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from changelake.llm import spelling


def one_edit(a, b):
    """Whether exactly one letter is inserted, deleted or replaced between two words."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) > len(a) + 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k:] == b[k + 1:] or (len(a) == len(b) and a[k + 1:] == b[k + 1:])


def groups_by_comparing_all(counts):
    out = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if one_edit(w, v)]
        best = min(near, default=(0, None))
        out[w] = [w, best[1] if -best[0] >= 2 * n else None, w, n, len(near), -best[0] if -best[0] >= 2 * n else None]
    for row in out.values():
        while out[row[2]][1]:
            row[2] = out[row[2]][1]
    return sorted(map(tuple, out.values()))


def made_up_words(seed, letters, longest=9):
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(250)]
    return [w for w in words for _ in range(draw.choice([1, 3, 4, 7, 40]))] + ["q" * 300] * 3 + ["q" * 301] * 9 + ["", None]


@pytest.mark.parametrize(("letters", "min_length", "block"), [("ab", 5, 4096), ("abé", 1, 4096), ("abc", 3, 7), ("a中\U0001f600", 2, 4096)])
def test_groups_equal_all_pairs(spark, monkeypatch, letters, min_length, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    words = made_up_words(len(letters) + min_length, letters)
    counts = {w: n for w, n in Counter(filter(None, words)).items() if len(w) >= min_length and n >= 3}
    got = spelling.group_spellings(spark.createDataFrame([(w, 1) for w in words], "word string, form int").repartition(5), min_length=min_length)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == groups_by_comparing_all(counts)


def test_blocks_go_on_across_batches(spark):
    words = [(f"{a}{b}common",) for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"] * 3
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = spelling.group_spellings(spark.createDataFrame(words, "word string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.n_near for r in got} == {30} and len(got) == 256


def test_words_of_texts(spark):
    # Made-up texts with letters of several alphabets.
    rows = [("Straße STRASSE Élan-ÉLAN x2y Ωmega",), (None,), ("",), ("KK İi",)]
    docs = spark.createDataFrame(rows, "text string")
    got = spelling.document_spellings(docs, min_length=1, min_count=1).collect()
    assert {r.word for r in got} == {"straße", "strasse", "Élan", "x", "y", "mega", "k", "i"}
    assert spelling.document_spellings(docs.limit(0)).count() == 0


def test_document_words_equal_plain_python(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text")
    counts = Counter()
    for r in docs.collect():
        counts.update(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    got = spelling.document_spellings(docs).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
