"""Quality rules: text statistics and likeness to trusted documents, in Spark's own functions only.

Likeness is the log-likelihood ratio of a text's hashed one- and two-word sequences
between two multinomials, one of trusted documents and one of the whole corpus, per
sequence. Toxicity is judged apart from it, by a text's worst passage: a few insults make
a long and otherwise good text toxic.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import free_name, stored

BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
BUCKETS = 10_000
LABELLED_ROWS = 50_000
#: Occurrences added to a bucket on both sides, so that rare sequences say little.
PRIOR = 20
#: Places for the weights of toxic words: so many for each word, within these bounds. Each word has two places and counts with
#: the lesser weight, so that others rarely share both.
SLOTS_PER_WORD = 512
LEAST_SLOTS, MOST_SLOTS = 1 << 12, 1 << 17
#: Steps of a stored weight for each unit. A slot has one byte.
STEPS = 8
#: Toxic words occur in so many labelled toxic documents, and so much more often there (as a logarithm) than in others.
LEAST_TOXIC = 5
LEAST_WEIGHT = 3.0
#: What each word of a passage takes off the weight of its toxic words.
WORD_COST = 0.1


def words_of(text: Column) -> Column:
    """Words: runs of characters other than space and ``\\t\\n\\v\\f\\r``. Null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def following(items: Column, steps: int) -> Column:
    """The array without its first ``steps`` elements."""
    return F.slice(items, steps + 1, F.greatest(F.size(items) - steps, F.lit(0)))


def hashes_of(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def pairs_of(hashes: Column) -> Column:
    """A hash of each word with the next one; for the last word, of it alone."""
    return F.zip_with(hashes, following(hashes, 1), lambda a, b: F.xxhash64(a, b))


def by_hash(grams: Column) -> Column:
    """``(gram, at)``: hashes with their positions, sorted; none if all hashes differ."""
    placed = F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at")))
    return F.when(F.size(F.array_distinct(grams)) < F.size(grams), F.sort_array(placed)).otherwise(F.array().cast("array<struct<gram:bigint,at:int>>"))


def repeated_starts(ordered: Column) -> Column:
    """Positions, in text order, of windows whose hash a neighbour in ``by_hash`` order shares."""
    def same(x: Column, k: Column) -> Column:
        return x["gram"].eqNullSafe(F.get(ordered, k)["gram"])

    again = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
    return F.sort_array(F.transform(again, lambda x: x["at"]))


def text_statistics(docs: DataFrame, text: str = "text", result: str = "statistics") -> DataFrame:
    """All columns of ``docs`` plus ``statistics``.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside three-word windows that the text has more than once;
    ``hashes`` and ``pairs``, hashes of each word and of each with the next. Null text counts as empty. Work per text grows as
    n log n in its words. An existing column of that name is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != result.lower()]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    names = [free_name(docs, n) for n in ("own_words", "own_hashes", "own_pairs", "own_grams", "own_order", "own_starts")]
    words, hashes, pairs, starts = (F.col(names[k]) for k in (0, 1, 2, 5))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    found = docs.withColumn(names[0], words_of(F.col(f"`{text}`")))
    found = found.withColumn(names[1], hashes_of(words))
    found = found.withColumn(names[2], pairs_of(hashes))
    grams = F.slice(F.zip_with(pairs, following(hashes, 2), lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    found = found.withColumn(names[3], grams)
    found = found.withColumn(names[4], by_hash(F.col(names[3])))
    found = found.withColumn(names[5], repeated_starts(F.col(names[4])))
    spread = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1), p + 3) - p))
    return found.select(*kept, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.aggregate(spread, F.lit(0).cast("long"), lambda n, x: n + x).alias("n_repeat_words"),
        hashes.alias("hashes"), pairs.alias("pairs")).alias(result))


def bucket(value: Column) -> Column:
    return F.pmod(value, F.lit(BUCKETS)).cast("int")


def one_row(spark: SparkSession, weights: pa.Array) -> DataFrame:
    """A table of weights as one array, for ``scalar``.

    As a literal it would be spelled out in the text of every plan that uses it, and the driver keeps many of these.
    """
    return spark.createDataFrame(pa.table({"weights": pa.ListArray.from_arrays([0, len(weights)], weights)}))


class LikenessModel(NamedTuple):
    weights: DataFrame
    threshold: float

    def likeness(self, table: Column, hashes: Column, pairs: Column) -> Column:
        """Mean weight of a text's words and two-word sequences, 0 without words; ``table`` is a column of ``weights``."""
        each = F.zip_with(hashes, pairs, lambda a, b: F.get(table, bucket(a)) + F.get(table, bucket(b)))
        total = F.aggregate(each, F.lit(0.0), lambda done, x: done + x)
        return F.coalesce(F.try_divide(total, 2 * F.size(hashes)), F.lit(0.0))


def fit_likeness(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 trusted: str = "quality = 1 and toxic = 0", untrusted: str = "quality = 0") -> LikenessModel:
    """Weights and threshold of the likeness rule.

    Corpus counts cover every word of every document. Trusted counts use one half of the
    labelled documents (by a hash of the id), and the threshold lies midway in the lowest gap that best
    tells trusted from untrusted documents in the other half. At most ``LABELLED_ROWS``
    labelled documents are used, drawn by hash. Without labels of both kinds in that half the threshold
    lets every document pass. Repeated and null ids in ``labels`` count once and never.
    """
    good = F.coalesce(F.expr(trusted), F.lit(False))
    known = labels.where(good | F.expr(untrusted)).groupBy(F.col(f"`{doc_id}`").alias("labelled")).agg(F.min(good).alias("good"))
    known = known.where("labelled is not null").withColumn("draw", F.xxhash64("labelled")).orderBy("draw", "labelled").limit(LABELLED_ROWS)
    known = stored(known.withColumn("fits", F.col("draw") % 2 == 0), "labelled")
    hashed = docs.select(F.col(f"`{doc_id}`").alias("id"), hashes_of(words_of(F.col(f"`{text}`"))).alias("hashes"))
    flagged = hashed.join(F.broadcast(known.where("fits and good").select("labelled")), F.col("id") == F.col("labelled"), "left")
    grams = F.explode(F.concat("hashes", pairs_of(F.col("hashes"))))
    counts = (flagged.select(F.col("labelled").isNotNull().cast("int").alias("good"), grams.alias("gram"))
              .select("good", bucket(F.col("gram")).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect())
    scale = sum(r["n"] for r in counts) / max(sum(r["good"] for r in counts), 1)
    weights = [0.0] * BUCKETS
    for r in counts:
        weights[r["bucket"]] = round(math.log((r["good"] * scale + PRIOR) / (r["n"] + PRIOR)), 4)
    model = LikenessModel(one_row(docs.sparkSession, pa.array(weights, pa.float64())), -math.inf)
    rest = hashed.join(F.broadcast(known.where("not fits")), F.col("id") == F.col("labelled")).withColumn("table", model.weights.scalar())
    score = F.round(model.likeness(F.col("table"), F.col("hashes"), pairs_of(F.col("hashes"))), 3)
    scored = rest.where(F.size("hashes") > 0).groupBy(score.alias("score")).agg(F.sum(F.col("good").cast("int")).alias("good"), F.count("*").alias("n")).orderBy("score").collect()
    threshold = best_gap(scored)
    return model if threshold is None else model._replace(threshold=threshold)


def best_gap(scored: list[Row]) -> float | None:
    """The middle of the lowest gap between scores that best tells good documents, above it, from the others.

    ``scored`` has the number of documents ``n`` and of good ones ``good`` for each ``score``, in order.
    None without documents of both kinds, or if no gap tells them apart.
    """
    goods, bads = sum(r["good"] for r in scored), sum(r["n"] - r["good"] for r in scored)
    if not goods or not bads:
        return None
    gain, best, threshold = 0.0, 0.0, None
    for r, following in zip(scored, scored[1:], strict=False):  # gain: other less good documents below the next score
        gain += (r["n"] - r["good"]) / bads - r["good"] / goods
        if gain > best:
            best, threshold = gain, (r["score"] + following["score"]) / 2
    return threshold


def slots_of(value: Column, slots: int) -> tuple[Column, Column]:
    return F.pmod(value, F.lit(slots)).cast("int"), F.pmod(F.shiftright(value, 32), F.lit(slots)).cast("int")


class ToxicityModel(NamedTuple):
    weights: DataFrame | None
    slots: int
    threshold: float

    def toxicity(self, table: Column, hashes: Column) -> Column:
        """The greatest weight of any passage: that of its toxic words, less ``WORD_COST`` for each word; ``table`` is a column of ``weights``."""
        def step(done: Column, h: Column) -> Column:
            weight = F.least(*[F.get(table, k) for k in slots_of(h, self.slots)]) / STEPS
            here = F.greatest(F.lit(0.0), done["here"] + weight - WORD_COST)
            return F.struct(here.alias("here"), F.greatest(done["most"], here).alias("most"))

        return F.aggregate(hashes, F.struct(F.lit(0.0).alias("here"), F.lit(0.0).alias("most")), step, lambda done: done["most"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic = 1") -> ToxicityModel:
    """Weights and threshold of the toxicity rule.

    One half of the labelled documents (by a hash of the id) gives the weights: how much more
    often a word is in toxic documents than in others. The threshold is where the other half
    is best told apart. At most ``LABELLED_ROWS`` labelled documents are used, drawn by hash. Without
    toxic and other documents in both halves no document is toxic. An id with any toxic label is toxic.
    """
    known = labels.where(F.col(f"`{doc_id}`").isNotNull()).groupBy(F.col(f"`{doc_id}`").alias("labelled")).agg(F.max(F.coalesce(F.expr(toxic), F.lit(False)).cast("int")).alias("toxic"))
    known = known.withColumn("draw", F.xxhash64("labelled")).orderBy("draw", "labelled").limit(LABELLED_ROWS)
    known = stored(known.withColumn("fits", F.col("draw") % 2 == 0), "toxic_labels")

    def labelled(half: str) -> DataFrame:
        own = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
        return own.join(F.broadcast(known.where(half)), F.col("id") == F.col("labelled")).select("toxic", hashes_of(words_of(F.col("text"))).alias("hashes"))

    n, n_toxic = known.where("fits").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return ToxicityModel(None, 0, math.inf)
    often = (F.col("toxic") + 0.5) / (n_toxic + 1)
    weight = F.log(often / ((F.col("n") - F.col("toxic") + 0.5) / (n - n_toxic + 1)))
    words = (labelled("fits").select("toxic", F.explode(F.array_distinct("hashes")).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where(F.col("toxic") >= LEAST_TOXIC)
             .select("word", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)).collect()
    weights = bytearray(min(max(LEAST_SLOTS, 1 << (SLOTS_PER_WORD * len(words)).bit_length()), MOST_SLOTS))
    for word, w in words:
        for k in (word % len(weights), (word >> 32) % len(weights)):
            weights[k] = max(weights[k], min(round(w * STEPS), 127))
    model = ToxicityModel(one_row(docs.sparkSession, pa.array(list(weights), pa.int8())), len(weights), math.inf)
    score = F.round(model.toxicity(F.col("table"), F.col("hashes")), 2)
    scored = labelled("not fits").withColumn("table", model.weights.scalar()).groupBy(score.alias("score")).agg(F.sum("toxic").alias("good"), F.count("*").alias("n")).orderBy("score").collect()
    threshold = best_gap(scored)
    return model if threshold is None else model._replace(threshold=threshold)


def judge_quality(docs: DataFrame, model: LikenessModel, text: str = "text", result: str = "verdict", toxicity: ToxicityModel | None = None) -> DataFrame:
    """All columns of ``docs`` plus ``verdict``: the text's statistics, ``base_failed``, ``likeness`` and ``kept``.

    Texts of fewer than 50 words, or with over half of their words in repeated three-word
    windows, fail; the others are kept if they are like trusted documents and, where
    ``toxicity`` is given, not toxic. Null and empty texts fail. An existing column of that name is replaced.
    """
    name, trusted, insults = (free_name(docs, n) for n in ("statistics", "likeness_weights", "toxicity_weights"))
    found = text_statistics(docs, text, name).withColumn(trusted, model.weights.scalar())
    s = F.col(name)
    toxic = F.lit(False)
    if toxicity and toxicity.threshold < math.inf:
        found = found.withColumn(insults, toxicity.weights.scalar())
        toxic = toxicity.toxicity(F.col(insults), s["hashes"]) > toxicity.threshold
    found = found.withColumn(result, F.struct(
        *[s[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ((s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])).alias("base_failed"),
        model.likeness(F.col(trusted), s["hashes"], s["pairs"]).alias("likeness")))
    r = F.col(result)
    verdict = r.withField("kept", ~r["base_failed"] & (r["likeness"] >= model.threshold) & ~toxic)
    # Generated columns are computed once: a filter on the verdict would else pull all its expressions into itself.
    return found.withColumn(result, F.explode(F.array(verdict))).drop(name, trusted, insults)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_quality(docs, fit_likeness(docs, labels), toxicity=fit_toxicity(docs, labels)).select("doc_id", "verdict.*")
