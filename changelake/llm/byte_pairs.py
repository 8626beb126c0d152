"""Byte-level byte-pair encoding of whole texts, and decoding, from the ranks of a public vocabulary.

A text is cut by a split pattern; in each piece the neighbouring parts whose joined
bytes have the lowest rank merge first, the leftmost of equals before the others. All
new pieces of a batch are merged together: waiting merges lie in one bucket per rank, as
places in a linked list of parts, and a two-level bitmap over the ranks names the lowest
bucket that is not empty. So the work follows the number of merges, in many short pieces
and in one of millions of bytes alike.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.common import with_python_column

#: How GPT-2 style vocabularies cut text into pieces before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_BITS = 256
REMEMBERED = 600_000
MERGED_AT_ONCE = 250_000
JOINED_AT_ONCE = 500
NONE = -1


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Rank of each token from the lines of a rank file (base64 of the bytes, blank, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Merges:
    """Which two tokens join to a third, for all tokens of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.base = max(ranks.values()) + 1
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * self.base + right] = rank
        self.pairs = np.array(sorted(found), dtype=np.int64)
        self.joined = np.array([found[p] for p in self.pairs.tolist()] + [NONE], dtype=np.int32)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.of_bytes = self.rank(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) * self.base + right
        at = np.searchsorted(self.pairs, pair)
        found = np.append(self.pairs, NONE)[at] == pair
        return np.where(found, self.joined[at], np.int32(NONE))


class RankQueue:
    """Places of waiting merges, in one bucket per rank; the lowest rank comes first."""

    def __init__(self) -> None:
        self.groups = 0  # one bit for each group of ranks that has a bit of its own below
        self.ranks: dict[int, int] = {}
        self.places: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, begin, end in zip(ranks[cuts[:-1]].tolist() if len(ranks) else [], cuts[:-1], cuts[1:], strict=False):
            bucket = self.places.setdefault(rank, [])
            if not bucket:
                group = rank // WORD_BITS
                self.ranks[group] = self.ranks.get(group, 0) | 1 << rank % WORD_BITS
                self.groups |= 1 << group
            bucket.append(places[begin:end])

    def pop(self) -> tuple[int, np.ndarray]:
        group = (self.groups & -self.groups).bit_length() - 1
        lowest = self.ranks[group] & -self.ranks[group]
        self.ranks[group] ^= lowest
        if not self.ranks[group]:
            self.groups ^= 1 << group
        rank = group * WORD_BITS + lowest.bit_length() - 1
        bucket = self.places.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.sort(np.concatenate(bucket))


def merge_pieces(pieces: list[bytes], merges: Merges, one_by_one: bool = False) -> list[np.ndarray]:
    """Token ids of each piece; no piece is empty."""
    tokens, sizes = merge_all(pieces, merges, one_by_one)
    return np.split(tokens, np.cumsum(sizes)[:-1])


def merge_all(pieces: list[bytes], merges: Merges, one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and how many each piece has; no piece is empty.

    All merges of one rank are made at once, unless one of them allows a merge of lower
    rank, which would have to come before the rest. Vocabularies that were learned by
    merging have no such case; pieces in which it occurs are done again ``one_by_one``.
    """
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    n, ends = len(data), np.cumsum([len(p) for p in pieces])
    place = np.int32 if n < 1 << 31 else np.int64
    owner = np.repeat(np.arange(len(pieces), dtype=np.int32), [len(p) for p in pieces])
    token = np.append(merges.bytes[data], np.int32(0))
    after, before = np.arange(1, n + 2, dtype=place), np.arange(-1, n, dtype=place)  # place n stands for no part
    after[ends - 1] = before[np.append(0, ends[:-1])] = after[n] = n
    waiting = np.full(n + 1, NONE, dtype=np.int32)  # rank of each part with the next one
    waiting[:n - 1] = merges.of_bytes[data[:-1].astype(np.int32) * 256 + data[1:]]
    waiting[ends - 1] = NONE
    is_part = np.ones(n, dtype=bool)
    again = np.zeros(len(pieces), dtype=bool)
    queue = RankQueue()
    first = np.flatnonzero(waiting != NONE).astype(place)
    queue.push(waiting[first], first)
    while queue.groups:
        rank, left = queue.pop()
        left = left[waiting[left] == rank]  # others are stale: a part of theirs has merged otherwise
        if not len(left):
            continue
        step = np.arange(len(left))
        if one_by_one:
            chosen = np.append(True, owner[left[1:]] != owner[left[:-1]])
            queue.push(np.full(len(left) - chosen.sum(), rank), left[~chosen])
        else:  # in a row of overlapping pairs, every other one
            begins = np.append(True, after[left[:-1]] != left[1:])
            chosen = (step - np.maximum.accumulate(np.where(begins, step, 0))) % 2 == 0
        left = left[chosen]
        right = after[left]
        end = after[right]
        met = np.flatnonzero(end[:-1] == left[1:])  # the second merges too, but the first might have taken its beginning
        lower = merges.rank(np.full(len(met), rank), token[end[met]])
        again[owner[left[met[(lower != NONE) & (lower < rank)]]]] = True
        token[left], after[left], before[end] = rank, end, left
        waiting[right], is_part[right] = NONE, False
        touched = np.unique(np.concatenate((left, before[left])))
        touched = touched[touched < n]
        following = after[touched]
        fresh = np.where(following < n, merges.rank(token[touched], token[following]), NONE)
        waiting[touched] = fresh
        again[owner[touched[(fresh != NONE) & (fresh < rank)]]] = True
        queue.push(fresh[fresh != NONE], touched[fresh != NONE])
    tokens, sizes = token[:n][is_part], np.add.reduceat(is_part, np.append(0, ends[:-1]), dtype=np.int64)
    whole = np.fromiter((merges.ranks.get(p, NONE) for p in pieces), np.int32, len(pieces))
    again &= (whole == NONE) & (not one_by_one)
    unmerged = (whole != NONE) & (sizes > 1)  # tokens that no merges lead to
    if again.any() or unmerged.any():
        ids, some = np.split(tokens, np.cumsum(sizes)[:-1]), np.flatnonzero(again).tolist()
        for i, right_ids in zip(some, merge_pieces([pieces[i] for i in some], merges, True) if some else [], strict=True):
            ids[i] = right_ids
        for i in np.flatnonzero(unmerged).tolist():
            ids[i] = whole[i:i + 1]
        tokens, sizes = np.concatenate(ids), np.array([len(x) for x in ids])
    return tokens, sizes


class Numbers(dict):
    """Numbers texts 0, 1, 2, ... in the order in which they are first asked for."""

    def __missing__(self, text: str) -> int:
        self[text] = len(self)
        return len(self) - 1


class Encoder:
    """Encodes texts batch by batch, merging each distinct piece once while it is remembered."""

    def __init__(self, merges: Merges, split: str):
        self.merges, self.cut = merges, regex.compile(split)
        self.forget()

    def forget(self) -> None:
        self.pieces, self.tokens, self.starts = Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        found, waiting = [], []
        for text in texts:
            if len(self.pieces) > REMEMBERED and not waiting:
                self.forget()
            found_pieces = map(itemgetter(0), self.cut.finditer(text.as_py() or ""))
            waiting.append(np.fromiter(map(self.pieces.__getitem__, found_pieces), np.int32))
            if len(self.pieces) - len(self.starts) >= MERGED_AT_ONCE:
                found, waiting = found + self.merge(waiting), []
        found += self.merge(waiting)
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate((self.tokens[:0], *found)))

    def merge(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Token ids of texts that are given as numbers of pieces."""
        new = [p.encode() for p in islice(self.pieces, len(self.starts) - 1, None)]
        if new:
            tokens, sizes = merge_all(new, self.merges)
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
            self.tokens = np.concatenate((self.tokens, tokens))
        return [self.ids(pieces) for pieces in texts]

    def ids(self, pieces: np.ndarray) -> np.ndarray:
        start = self.starts[pieces]
        size = self.starts[pieces + 1] - start
        done = np.cumsum(size)
        return self.tokens[np.repeat(start - done + size, size) + np.arange(done[-1] if len(done) else 0)]


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", result: str = "token_ids",
                 split: str = SPLIT) -> DataFrame:
    """All columns of ``docs`` plus ``token_ids``, the token ids of each whole text in order.

    Every match of ``split`` is encoded separately; no string is a special token. Null and
    empty texts have no tokens. Repeated rows are each answered, and a column already named
    like the result is replaced. ``rank_file`` is read by the driver and sent to the tasks;
    it must hold every single byte. A task holds one batch of texts with its tokens, and the
    distinct pieces of the last batches.
    """
    with open(rank_file, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(file.read())))

    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(sent.value, split).encode, arrays)

    return with_python_column(docs, F.col(f"`{text}`"), result, T.ArrayType(T.IntegerType()), encode)


def join_tokens(lists: pa.Array, names: pa.Array) -> pa.Array:
    """The joined ``names`` of each list of ids; every id must have one."""
    found = names.take(lists.flatten())
    if found.null_count:
        raise ValueError("A token id is null or not in the vocabulary")
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), dtype=np.int64)
    return pc.binary_join(pa.LargeListArray.from_arrays(np.append(0, ends), found), pa.scalar(b"", pa.large_binary())).cast(pa.binary())


def decode_tokens(tokens: DataFrame, rank_file: str, ids: str = "token_ids", result: str = "decoded") -> DataFrame:
    """All columns of ``tokens`` plus ``decoded``, the bytes that the token ids stand for.

    Bytes, since a run of tokens may end inside a character. Null and empty lists give no
    bytes; an id that the vocabulary doesn't have, or a null one, fails the job.
    """
    with open(rank_file, "rb") as file:
        sent = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = {rank: token for token, rank in read_ranks(sent.value).items()}
        names = pa.array(map(spelled.get, range(max(spelled) + 1)), pa.large_binary())
        for lists in arrays:
            parts = [join_tokens(lists[k:k + JOINED_AT_ONCE], names) for k in range(0, len(lists), JOINED_AT_ONCE)]
            yield pa.chunked_array(parts, pa.binary()).combine_chunks()

    return with_python_column(tokens, F.col(f"`{ids}`"), result, T.BinaryType(), decode)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    ``TOKENIZER_DIR`` names the folder of rank files by default.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    # Each step replaces the column that it reads, so that neither texts nor ids go through Python twice.
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, ranks, result="text").withColumnRenamed("text", "ids")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return decode_tokens(digests, ranks, ids="ids", result="ids").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("ids", 256).alias("decoded_sha256"))
