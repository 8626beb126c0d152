"""Groups of words that differ by a single letter, each led back to its most frequent form.

Two words of lengths up to L and L + 1 are one edit apart when their common beginning and
common end together reach the longer length minus one. Cut into three pieces, such words
still agree in two of them, so only words with two equal pieces are compared: in dense
blocks, as rows of padded code-point matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import stored

#: Runs of Latin letters.
LETTERS = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 4096


def words_in(text: Column) -> Column:
    """The runs of Latin letters of a text, in order."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(1))


def lower_ascii(word: Column) -> Column:
    """A-Z lower-cased, all other letters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def cuts(size: int) -> tuple[int, int]:
    """Where the three pieces of a word of ``size`` letters meet."""
    return size // 3, 2 * size // 3


def block_keys(word: Column) -> Column:
    """``(size, kept, key)`` of the blocks a word is compared in: one for each choice of two pieces
    (``kept`` names the first difference's piece, from the end), as a word of its own length and
    as the longer one of two."""
    def of(size: Column) -> Column:
        x, y = F.floor(size / 3).cast("int"), F.floor(2 * size / 3).cast("int")
        parts = [(F.lit(""), F.left(word, y)), (F.left(word, x), F.right(word, size - y)), (F.lit(""), F.right(word, size - x))]
        return F.array(*[F.struct(size.alias("size"), F.lit(kept).alias("kept"), F.concat_ws("\n", *pair).alias("key"))
                         for kept, pair in enumerate(parts)])

    return F.filter(F.concat(of(F.length(word)), of(F.length(word) - 1)), lambda k: k["size"] > 0)


def padded(words: list[str], lengths: np.ndarray, at_end: bool) -> np.ndarray:
    """One row of code points per word, with zeros after it or before it."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    if len(points) and points.max() < 256:
        points = points.astype(np.uint8)
    width = int(lengths.max())
    column = np.arange(width)
    filled = column >= width - lengths[:, None] if at_end else column < lengths[:, None]
    out = np.zeros((len(words), width), dtype=points.dtype)
    out[filled] = points
    return out


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal columns before the first difference, row by row."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def single_edits(size: int, words: list[str], run: np.ndarray, kept: np.ndarray, side: np.ndarray, crossed: np.ndarray) -> np.ndarray:
    """Pairs of rows of the same run whose words are one edit apart, the shorter of ``size`` letters.

    Each pair is accepted in one of its blocks only, which its first difference decides.
    Rows of a run that is ``crossed`` are compared across its two sides only.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    front, back = padded(words, lengths, False), padded(words, lengths, True)[:, ::-1]
    x, y = cuts(size)
    found = [np.zeros((0, 2), dtype=np.int64)]
    first = np.arange(len(words))
    for ahead in range(1, len(words)):
        first = first[first < len(words) - ahead]
        first = first[run[first] == run[first + ahead]]
        if not len(first):
            break
        a = first[(np.minimum(lengths[first], lengths[first + ahead]) == size) & (~crossed[first] | (side[first] != side[first + ahead]))]
        b = a + ahead
        begin = common(front[a], front[b])
        longer = np.maximum(lengths[a], lengths[b])
        near = np.where(begin >= y, 0, np.where(begin >= x, 1, 2)) == kept[a]
        a, b, begin, longer = a[near], b[near], begin[near], longer[near]
        near = begin + common(back[a], back[b]) >= longer - 1
        found.append(np.column_stack((a[near], b[near])))
    return np.concatenate(found)


def block_neighbours(rows: pa.Table) -> pa.RecordBatch:
    """For each word of some whole blocks: how many others are one edit away, and the first of them in its block."""
    columns = {name: rows[name].to_numpy() for name in ("size", "kept", "n", "i", "j", "side")}
    words = rows["word"].to_pylist()
    same = rows["key"].combine_chunks()
    new_key = np.append(True, pa.compute.not_equal(same[1:], same[:-1]).to_numpy(zero_copy_only=False))
    for name in ("size", "kept", "i", "j"):
        new_key[1:] |= columns[name][1:] != columns[name][:-1]
    run = np.cumsum(new_key)
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    edges = [0, *(np.flatnonzero(np.diff(columns["size"])) + 1).tolist(), len(words)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        crossed = columns["i"][a:b] != columns["j"][a:b]
        pairs.append(a + single_edits(int(columns["size"][a]), words[a:b], run[a:b], columns["kept"][a:b], columns["side"][a:b], crossed))
    both = np.concatenate(pairs)
    both = np.concatenate((both, both[:, ::-1]))
    both = both[np.lexsort((both[:, 1], both[:, 0]))]
    word, at, count = np.unique(both[:, 0], return_index=True, return_counts=True)
    best = both[at, 1]
    return pa.RecordBatch.from_arrays([rows["word"].take(word).combine_chunks(), pa.array(count, pa.int64()),
                                       pa.array(-columns["n"][best], pa.int64()), rows["word"].take(best).combine_chunks()],
                                      names=["word", "n_near", "rank", "form"])


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for the words of ``vocabulary(word, n)`` that have others one edit away.

    ``form`` is the most frequent of these, the first in code-point order among equals.
    Blocks of more than ``BLOCK_WORDS`` words are split, and their parts compared two by two
    in tasks of their own.
    """
    keyed = vocabulary.select("word", "n", F.explode(block_keys(F.col("word"))).alias("k")).select("word", "n", "k.*")
    block = ["size", "kept", "key"]
    sizes = keyed.groupBy(*block).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / BLOCK_WORDS).cast("int")
    placed = keyed.join(sizes, block).withColumn("side", F.pmod(F.xxhash64("word"), parts).cast("int"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    placed = placed.select(*block, F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "word", "n")
    tiles = [*block, "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows since the last block that is known to be whole
        for batch in batches:
            last = [batch[name][batch.num_rows - 1] for name in tiles] if batch.num_rows else []
            begins = 0
            if last:
                other = np.zeros(batch.num_rows, dtype=bool)
                for name, value in zip(tiles, last, strict=True):
                    other |= pa.compute.not_equal(batch[name], value).to_numpy(zero_copy_only=False)
                begins = int(other.nonzero()[0][-1]) + 1 if other.any() else 0
            if begins or (held and last and [held[-1][name][-1] for name in tiles] != last):
                yield block_neighbours(pa.Table.from_batches([*held, batch[:begins]]))
                held = []
            held.append(batch[begins:])
        if held:
            yield block_neighbours(pa.Table.from_batches(held))

    ordered = placed.repartition(*tiles).sortWithinPartitions(*tiles, F.desc("n"), "word")
    found = ordered.mapInArrow(compare, "word string, n_near long, rank long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """``(word, root)``: where the links ``(word, form)`` lead from each word. Links must not form a circle.

    Every round doubles the length of the way that each word has gone, so a few rounds do.
    """
    ways = stored(links.select("word", F.col("form").alias("root")), "ways")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        farther = stored(ways.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "ways")
        ways = farther.drop("moved")
        if farther.where("moved").isEmpty():
            return ways


def group_spellings(words: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``words``, one occurrence a row.

    Words have at least ``min_length`` letters and ``min_count`` occurrences. ``n_near`` counts
    the words that differ by exactly one inserted, deleted or replaced letter. ``form`` is the
    most frequent of them (the first in code-point order among equals), if it is at least
    ``factor`` times as frequent, which must be above 1; else it is null. ``root`` is where the
    forms lead in the end, the word itself if it has none. Null and empty words are left out,
    other columns are ignored, and an empty table gives no rows.
    """
    own = F.col(f"`{word}`")
    counts = words.where(F.length(own) >= max(min_length, 1)).groupBy(own.alias("word")).agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= min_count), "vocabulary")
    near = vocabulary.join(neighbours(vocabulary), "word", "left")
    leads = F.col("form_n") >= factor * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n")), "near")
    return (near.join(last_forms(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(docs: DataFrame, text: str = "text", **limits: int) -> DataFrame:
    """The spelling groups of all words in a text column."""
    return group_spellings(docs.select(F.explode(words_in(F.col(f"`{text}`"))).alias("word")).select(lower_ascii(F.col("word")).alias("word")), **limits)
