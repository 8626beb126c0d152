"""Token counts per section of a text, from one encoding of the whole text."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm import byte_pairs
from changelake.llm.common import with_python_column

if TYPE_CHECKING:
    import tiktoken

#: How GPT-2 style vocabularies cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: Runs of white space on which the tokenizer's own pattern matcher may run out of stack.
LONG_BLANK = re.compile(r"\s{50000}")


def load_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """An encoding from the lines of a rank file, and the length in bytes of each token."""
    import tiktoken

    pairs = [line.split() for line in ranks.splitlines() if line]
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(merges.values()) + 1, dtype=np.int64)
    lengths[list(merges.values())] = [len(token) for token in merges]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), lengths


def encoder(ranks: bytes, encoding: tiktoken.Encoding) -> Callable[[str], np.ndarray]:
    """Token ids of any text; the rare ones with very long blanks take the slower way."""
    spare: list[byte_pairs.Encoder] = []

    def encode(text: str) -> np.ndarray:
        if not LONG_BLANK.search(text):
            return np.asarray(encoding.encode_ordinary(text), dtype=np.int64)
        if not spare:
            spare.append(byte_pairs.Encoder(byte_pairs.Merges(byte_pairs.read_ranks(ranks)), PATTERN))
        return spare[0].encode(pa.array([text])).values.to_numpy()

    return encode


def section_counts(encode: Callable[[str], np.ndarray], lengths: np.ndarray, text: str) -> list[int]:
    """Tokens of each line of a text; a token belongs to the line that holds its first byte."""
    if not text:
        return []
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    ends = np.append(np.flatnonzero(data == 10) + 1, len(data))  # a line break belongs to the line it ends
    tokens = lengths[encode(text)]
    starts = np.cumsum(tokens) - tokens
    return np.diff(np.searchsorted(starts, ends), prepend=0).tolist()


def count_tokens(docs: DataFrame, rank_file: str, text: str = "text", result: str = "section_tokens") -> DataFrame:
    """All columns of ``docs`` plus ``section_tokens``, the tokens of each line, in order.

    Each text is encoded once, whole, so the counts add up to its own number of tokens. A
    token that crosses a line break counts for the line where it begins. Null and empty
    texts have no lines. A column already named like the result is replaced. ``rank_file``
    is read by the driver and sent to the tasks.
    """
    with open(rank_file, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, lengths = load_encoding(sent.value)
        encode = encoder(sent.value, encoding)
        for texts in arrays:
            yield pa.array([section_counts(encode, lengths, t.as_py() or "") for t in texts], pa.list_(pa.int64()))

    return with_python_column(docs, F.col(f"`{text}`"), result, T.ArrayType(T.LongType()), count)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document and of each of its lines; ``TOKENIZER_DIR`` names the folder of rank files by default."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    found = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), ranks)
    return found.select("doc_id", F.aggregate("section_tokens", F.lit(0).cast("long"), lambda n, x: n + x).alias("n_tokens"), "section_tokens")
