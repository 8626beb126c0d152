"""Masked pseudo-likelihood of texts under a small two-sided language model.

A window network predicts each word from the two words on either side. Words are hashed
to two codes of ``CODES`` values each, predicted by one softmax each, so a word's
log-probability is the sum of two. The model is trained in rounds: every task starts
from the same parameters and learns from all its texts, a share of the positions masked
in each round; Spark then averages what the tasks learned, by number of positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.bytescan import WHITESPACE, WordScanner, mix, slices
from changelake.llm.common import with_python_column

CODES = 64
HIDDEN = 32
OFFSETS = (-2, -1, 1, 2)
MASKED_SHARE = 8
ROUNDS = 2
BATCH = 4096
#: Steps for each slice of text at least, so that a small corpus is learned from too.
LEAST_STEPS = 8
RATE = 0.1
GROUPS = 16
BORDER = CODES * CODES
SHAPES = [(len(OFFSETS), BORDER + 1, HIDDEN), (HIDDEN, 2 * CODES), (2 * CODES,)]
SCANNER = WordScanner(WHITESPACE, lower=True)
SCORE = "struct<n_words:long,log_likelihood:double>"

Model = list[np.ndarray]


def new_model() -> Model:
    draw = np.random.default_rng(5)
    return [(draw.standard_normal(s) * (0.1 if len(s) > 1 else 0)).astype(np.float32) for s in SHAPES]


def unpack(values: bytes) -> Model:
    flat = np.frombuffer(values, dtype=np.float32)
    return [x.reshape(s).copy() for x, s in zip(np.split(flat, np.cumsum([np.prod(s) for s in SHAPES])[:-1]), SHAPES, strict=True)]


def contexts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Per slice: text number and code of each word, the codes around it, and the number of texts."""
    for part in slices(texts):
        words = SCANNER.scan(part)
        code = (words.code % np.uint64(BORDER)).astype(np.int64)
        around = np.full((len(OFFSETS), len(code)), BORDER)
        for k, step in enumerate(OFFSETS):
            here, there = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
            same = words.row[here] == words.row[there]
            around[k, here] = np.where(same, code[there], BORDER)
        yield words.row, code, around, part.last - part.first


def predict(model: Model, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and log-probabilities of both codes."""
    tables, out, bias = model
    hidden = np.tanh(sum(tables[k][around[k]] for k in range(len(OFFSETS))))
    logits = (hidden @ out + bias).reshape(-1, 2, CODES)
    logits -= logits.max(axis=2, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=2, keepdims=True))
    return hidden, logits


def train(model: Model, texts: Iterator[pa.Array], turn: int) -> int:
    """Learn in place from the positions masked in this turn (AdaGrad); returns their number."""
    tables, out, bias = model
    history = [np.full(s, 1e-3, dtype=np.float32) for s in SHAPES]
    seen = 0
    for batch in texts:
        for _, code, around, _ in contexts(batch):
            place = mix(np.arange(len(code), dtype=np.uint64) + np.uint64(len(code)))
            masked = np.flatnonzero(place % np.uint64(MASKED_SHARE) == turn)
            for at in np.array_split(masked, max(LEAST_STEPS, len(masked) // BATCH)):
                if not len(at):
                    continue
                near = around[:, at]
                hidden, logs = predict(model, near)
                wrong = np.exp(logs)
                rows = np.arange(len(at))
                wrong[rows, 0, code[at] // CODES] -= 1
                wrong[rows, 1, code[at] % CODES] -= 1
                wrong = wrong.reshape(len(at), -1) / len(at)
                back = (wrong @ out.T) * (1 - hidden * hidden)
                steps = [np.zeros_like(tables), hidden.T @ wrong, wrong.sum(axis=0)]
                for k in range(len(OFFSETS)):
                    np.add.at(steps[0][k], near[k], back)
                for value, step, past in zip(model, steps, history, strict=True):
                    past += step * step
                    value -= RATE * step / np.sqrt(past)
                seen += len(at)
    return seen


def fit_language_model(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> Model:
    """Parameters learned from every text of ``docs``; the starting ones if it has no words."""
    spark, model = docs.sparkSession, new_model()
    for turn in range(rounds):
        sent = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            own = [x.copy() for x in sent.value]
            seen = train(own, (b.column(0) for b in batches), turn)
            if seen:
                packed = np.concatenate([x.ravel() for x in own]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % GROUPS]), pa.array([seen]), pa.array([packed])],
                                                 names=["part", "seen", "model"])

        def average(models: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = None, 0
            for batch in models:
                for n, packed in zip(batch.column("seen").to_pylist(), batch.column("model"), strict=True):
                    value = np.frombuffer(packed.as_py(), dtype=np.float32) * float(n)
                    total, seen = value if total is None else total + value, seen + n
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([seen]), pa.array([(total / seen).astype(np.float32).tobytes()])],
                                                 names=["part", "seen", "model"])

        kind = "part long, seen long, model binary"
        learned = docs.select(F.col(f"`{text}`")).mapInArrow(learn, kind).repartition(GROUPS, "part").mapInArrow(average, kind)
        means = learned.collect()  # at most GROUPS models
        sent.unpersist()
        if not means:
            return model
        total = sum(r["seen"] for r in means)
        model = unpack(sum(np.frombuffer(r["model"], dtype=np.float32) * np.float32(r["seen"] / total) for r in means).tobytes())
    return model


def score_texts(docs: DataFrame, model: Model, text: str = "text", result: str = "score") -> DataFrame:
    """All columns of ``docs`` plus ``score``: ``n_words`` and ``log_likelihood``, summed over all words.

    Null and empty texts have 0 words and a sum of 0. A column already named like the
    result is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            words, sums = [], []
            for row, code, around, n in contexts(texts):
                logs = np.zeros(len(code))
                for a in range(0, len(code), BATCH):
                    own = code[a:a + BATCH]
                    _, found = predict(sent.value, around[:, a:a + BATCH])
                    rows = np.arange(len(own))
                    logs[a:a + BATCH] = found[rows, 0, own // CODES] + found[rows, 1, own % CODES]
                words.append(np.bincount(row, minlength=n))
                sums.append(np.bincount(row, weights=logs, minlength=n))
            none = np.zeros(0)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([none, *words]).astype(np.int64)), pa.array(np.concatenate([none, *sums]))],
                                             names=["n_words", "log_likelihood"])

    return with_python_column(docs, F.col(f"`{text}`"), result, docs.sparkSession.createDataFrame([], f"s {SCORE}").schema["s"].dataType, score)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model trained on all of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, fit_language_model(docs)).select("doc_id", "score.*")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))
