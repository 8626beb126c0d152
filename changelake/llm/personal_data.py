"""Personal data in texts: fixed patterns, and identifiers found by the company they keep.

Everything runs in Spark's own functions. Fixed patterns give the seeds. The words in
front of seeds are patterns in turn; patterns and the identifiers they precede form a
graph on which trust flows back and forth, and trusted patterns point out identifiers
of forms that no fixed pattern knows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import free_name, stored

#: Leftmost matches as of the plain patterns. A run of one class is entered at its start or
#: where the last match ended, and never re-read, so long runs cost no more than others.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

KINDS = ("email", "ip", "card", "phone", "contextual")
SPAN = "struct<start:int,kind:int,end:int>"
ROUNDS = 3
LEAST_TRUST = 0.8
LEAST_SEEDS = 5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def occurrences(text: Column, pattern: str, record: Callable[[Column, Column, Column, Column], Column], kind: str,
                keep: Callable[[Column], Column]) -> Column:
    """``record(before, value, start, end)`` of each non-overlapping match that ``keep`` accepts, in code points.

    ``before`` is the text between the last match and this one.
    """
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, value: F.struct(before.alias("before"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["before"])
        end = begin + F.coalesce(F.length(pair["value"]), F.lit(0))
        new = F.concat(done["found"], F.array(record(pair["before"], pair["value"], begin, end)))
        return F.struct(end.alias("at"), F.when(F.coalesce(keep(pair["value"]), F.lit(False)), new).otherwise(done["found"]).alias("found"))

    return F.aggregate(pairs, start, step, lambda done: done["found"])


def fixed_spans(text: Column) -> Column:
    """E-mail and IP addresses, card numbers (14 to 19 digits, right check digit) and phone numbers (10 to 15 digits)."""
    def spans(kind: int, pattern: str, present: Column, keep: Callable[[Column], Column]) -> Column:
        found = occurrences(text, pattern, lambda _, v, a, b: F.struct(a.alias("start"), F.lit(kind).alias("kind"), b.alias("end")), SPAN, keep)
        return F.when(present, found).otherwise(F.array().cast(f"array<{SPAN}>"))

    return F.array_sort(F.concat(
        spans(0, EMAIL, F.contains(text, F.lit("@")), lambda v: v.isNotNull()),
        spans(1, IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
        spans(2, CARD, text.rlike(r"(?:[0-9][ -]?){14}"), lambda v: F.length(digits(v)).between(14, 19) & F.call_function("luhn_check", digits(v))),
        spans(3, PHONE, F.contains(text, F.lit("+")), lambda v: F.length(digits(v)).between(10, 15))))


MENTION = "struct<pattern:string,instance:bigint,start:int,end:int>"


def mentions(text: Column) -> Column:
    """Words with a digit and at least six characters, each with the pattern in front of it.

    The pattern is the key up to ``=`` or ``:`` inside the word, if there is one, else the
    two words before it on any line, lower-cased.
    """
    def record(before: Column, value: Column, start: Column, end: Column) -> Column:
        key = F.regexp_extract(value, r"^[\"'(]*([A-Za-z_-]+[=:][\"']*)[^\s]", 1)
        words = F.regexp_extract(F.lower(F.right(before, F.lit(60))), r"(\S+\s+\S+)\s*$", 1)
        inner = F.when(key != "", F.instr(value, key) - 1 + F.length(key)).otherwise(0)
        body = F.regexp_replace(F.substring(value, inner + 1, F.length(value)), r"[.,;:!?\"')]+$", "")
        return F.struct(F.when(key != "", F.lower(key)).otherwise(F.regexp_replace(words, r"\s+", " ")).alias("pattern"),
                        F.xxhash64(body).alias("instance"), (start + inner).alias("start"), (start + inner + F.length(body)).alias("end"))

    found = occurrences(text, TOKEN, record, MENTION, lambda v: F.length(v) >= 6)
    return F.filter(F.when(text.rlike("[0-9]"), found).otherwise(F.array().cast(f"array<{MENTION}>")), lambda m: (m["pattern"] != "") & (m["end"] > m["start"]))


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """``(pattern)`` worth following, from ``(pattern, instance, seed)`` rows of the whole corpus.

    Starting from trust 1 in seeds and 0 in other identifiers, each round gives a pattern
    the mean trust of its distinct identifiers, and each identifier the trust of its best
    pattern. A pattern needs at least ``LEAST_SEEDS`` distinct seeds.
    """
    graph = stored(seen.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "graph")
    trust = graph.withColumn("trust", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = trust.groupBy("pattern").agg(F.avg("trust").alias("worth"), F.sum("seed").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
        best = graph.join(patterns, "pattern").groupBy("instance").agg(F.max("worth").alias("worth"))
        trust = graph.join(best, "instance", "left").select(
            "pattern", "instance", "seed", F.greatest(F.col("seed").cast("double"), F.coalesce("worth", F.lit(0.0))).alias("trust"))
    return patterns.where(F.col("worth") >= LEAST_TRUST).select("pattern")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_key, fixed, spans)`` for each row of ``docs``.

    ``spans`` are all personal data as ``(start, kind, end)``, sorted, ``end`` exclusive, in
    code points, with ``kind`` an index into ``KINDS``; ``fixed`` are those of the fixed
    patterns, which are always among them. Null text counts as empty. Repeated rows are
    each answered; ``text_key`` tells texts with one id apart.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(body).alias("text_key"), fixed_spans(body).alias("fixed"), mentions(body).alias("mentions"))
    own = stored(own, "personal")
    each = own.select("doc_id", "text_key", "fixed", F.explode("mentions").alias("m")).select("doc_id", "text_key", "fixed", "m.*")
    inside = F.exists("fixed", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"]))
    each = each.withColumn("seed", inside.cast("int")).drop("fixed")
    extra = (each.where("seed = 0").join(trusted_patterns(each.select("pattern", "instance", "seed")), "pattern")
             .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(F.col("start"), F.lit(4).alias("kind"), F.col("end"))).alias("extra"))
             .withColumnsRenamed({"doc_id": "id", "text_key": "key"}))
    joined = own.join(extra, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    return joined.select("doc_id", "text_key", "fixed", F.array_sort(F.concat("fixed", F.coalesce("extra", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by its first kind in angle brackets."""
    tags = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(done: Column, s: Column) -> Column:
        new = F.concat(done["pieces"], F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(tags, s["kind"])))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], new).otherwise(done["pieces"]).alias("pieces"))

    return F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def redact_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in its text; rows without any stay as they are."""
    found = find_personal_data(docs, doc_id, text).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    spans, id_, key = (free_name(docs, n) for n in ("own_spans", "own_id", "own_key"))
    found = found.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("spans").alias(spans))
    joined = docs.join(found, F.col(f"`{doc_id}`").eqNullSafe(F.col(id_)) & (F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))) == F.col(key)), "left")
    return joined.withColumn(text, F.when(F.col(spans).isNotNull(), redact(F.col(f"`{text}`"), F.col(spans))).otherwise(F.col(f"`{text}`"))).drop(spans, id_, key)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *[count(k) for k in range(4)], F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))
