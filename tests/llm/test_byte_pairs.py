"""Byte-pair encoding against a public tokenizer, and round trips."""

import base64
import hashlib
import os
import random
import re

import pytest
import tiktoken

from changelake.llm import byte_pairs

RANK_PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)


@pytest.fixture(scope="module")
def encoding():
    with open(RANK_PATH, "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    return tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    draw = random.Random(5)
    parts = ["the", " the", "ing", "é", "ß", "日本", " ", "\n", "\t", "  ", "1", "42", "'s", "!", "?!", " ", "\U0001f600", "a", "aa", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 80))) for _ in range(200)]
    return [None, "", " ", *texts, texts[0], "ab" * 50_000, "x" * 30_001, " " * 20_000 + "end", "word " * 20_000]


def test_ids_equal_those_of_a_public_tokenizer(spark, encoding):
    rows = list(enumerate(made_up_texts())) + [(None, "no id"), (7, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokens = byte_pairs.encode_texts(docs, RANK_PATH)
    got = byte_pairs.decode_tokens(tokens, RANK_PATH).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.token_ids == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([("old", "row", "a b"), (None, None, None)], "token_ids string, decoded string, text string")
    got = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, RANK_PATH), RANK_PATH)
    assert {(bytes(r.decoded), len(r.token_ids)) for r in got.collect()} == {(b"a b", 2), (b"", 0)}
    assert byte_pairs.encode_texts(docs.limit(0), RANK_PATH).count() == 0


def test_vocabularies_in_any_order_of_ranks(encoding):
    """Made-up vocabularies in which a merge may allow one of lower rank."""
    draw = random.Random(4)
    for _ in range(150):
        ranks = {bytes([b]): b for b in range(256)}
        for token in draw.sample(sorted({bytes(draw.choices(b"abc", k=draw.randint(2, 5))) for _ in range(30)}), k=12):
            ranks[token] = len(ranks)
        public = tiktoken.Encoding("made up", pat_str="[abc]+", mergeable_ranks=ranks, special_tokens={})
        texts = ["".join(draw.choices("abc", k=draw.randint(1, 30))) for _ in range(20)]
        got = byte_pairs.merge_pieces([t.encode() for t in texts], byte_pairs.Merges(ranks))
        assert [ids.tolist() for ids in got] == [public.encode_ordinary(t) for t in texts]


def test_forgotten_pieces_are_merged_again(encoding, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    with open(RANK_PATH, "rb") as file:
        encoder = byte_pairs.Encoder(byte_pairs.Merges(byte_pairs.read_ranks(file.read())), byte_pairs.SPLIT)
    for text in ("one strange sentence", "another strange sentence of words", "one strange word"):
        assert encoder.encode(pa.array([text, None])).to_pylist() == [encoding.encode_ordinary(text), []]


def test_document_digests(spark, encoding, sf0001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = byte_pairs.encoded_documents(spark, sf0001).collect()
    assert len(got) == len(docs)
    for r in got:
        ids = encoding.encode_ordinary(docs[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()


def test_digests_send_texts_and_ids_through_python_once(spark, sf0001):
    plan = byte_pairs.encoded_documents(spark, sf0001)._jdf.queryExecution().analyzed().toString()
    carried = re.findall(r"struct\((.*?)\) AS row", plan)
    assert len(carried) == 2
    assert not any(re.search(r"\b(text|ids|token_ids)#", columns) for columns in carried)


def test_rank_lines():
    assert byte_pairs.read_ranks(base64.b64encode(b" a") + b" 7\n") == {b" a": 7}
