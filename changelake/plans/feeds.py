"""Jobs over the transport feeds themselves: health, skew, lateness, drift and conversions.

Every job is ``f(spark, tables_dir) -> DataFrame`` over ``change_feed`` (flat
records) and/or ``envelope_feed`` (change envelopes), both in the Kafka shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.codecs import (
    body_text,
    encode_wire_decimal,
    epoch_date,
    is_json_object,
    millis_to_timestamp,
    table_from_topic,
    unix_days,
)
from changelake.operators import sequence
from changelake.operators.changes import (
    distinct_messages,
    envelope_changes,
    flat_rows,
    latest_per_key,
)
from changelake.plans.layers import current_decoded
from changelake.plans.sqlparts import CURRENT_TRANSACOES_SQL, ENVELOPE_LOG_SQL, FLAT_TOPICS_SQL, date_sql, is_object_sql
from changelake.sources import lake
from changelake.sources.readers import read_feed, read_raw
from changelake.spec import PROPERTY_CATALOG, TRANSACOES

FEEDS = ("change_feed", "envelope_feed")
MICROS_PER_DAY = 86_400_000_000


def _both_feeds(spark, tables_dir) -> DataFrame:
    return read_feed(spark, tables_dir, FEEDS[0]).unionByName(read_feed(spark, tables_dir, FEEDS[1]))


def _utc_date(ts_col):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(MICROS_PER_DAY)).cast("int"))


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic of both feeds: messages, distinct messages, tombstones, malformed bodies,
    offset and time ranges."""
    return message_metrics(_both_feeds(spark, tables_dir))


def message_metrics(feed: DataFrame) -> DataFrame:
    """Health counts of a Kafka-shaped frame per topic (works on a micro-batch too)."""
    value = F.col("value")
    return feed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition", "offset").alias("distinct_messages"),
        F.count_if(value.isNull()).alias("tombstones"),
        F.count_if(value.isNotNull() & ~is_json_object(body_text(value))).alias("malformed"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def known_topics() -> list[str]:
    return [t.flat_topic(PROPERTY_CATALOG.flat_prefix) for t in PROPERTY_CATALOG.tables] + [
        t.envelope_topic(PROPERTY_CATALOG.envelope_prefix) for t in PROPERTY_CATALOG.tables
    ]


def bad_messages(feed: DataFrame) -> DataFrame:
    """Messages that cannot become rows, with the first matching reason:
    ``unknown_topic``, ``tombstone`` or ``malformed``. Heartbeats are not messages of a table."""
    msgs = distinct_messages(feed).where(~F.col("topic").startswith(PROPERTY_CATALOG.heartbeat_prefix))
    text = body_text("value")
    reason = (
        F.when(~F.col("topic").isin(known_topics()), F.lit("unknown_topic"))
        .when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~is_json_object(text), F.lit("malformed"))
    )
    return msgs.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        reason.alias("reason"),
        text.alias("raw_value"),
    ).where(F.col("reason").isNotNull())


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the bad messages of both feeds to their own folder and return them."""
    out = out or f"{lake.new_run_dir(spark, 'quarantine')}/quarantine"
    bad_messages(_both_feeds(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def hot_key_profile(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest message keys of each topic, with their share of the topic's keyed messages."""
    msgs = distinct_messages(_both_feeds(spark, tables_dir)).where(F.col("key").isNotNull())
    per_key = msgs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = per_key.groupBy("topic").agg(F.sum("messages").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key").asc())
    top = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int"),
        "key",
        "messages",
        (F.col("messages") / F.col("_total")).cast("double").alias("share"),
    )


def late_message_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Flat messages whose timestamp lags more than ``threshold_seconds`` behind the newest
    timestamp already written before them in the same topic partition."""
    msgs = distinct_messages(read_feed(spark, tables_dir, "change_feed")).select(
        "topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("_us")
    )
    with_high = sequence.prior_max(msgs, ["topic", "partition"], "offset", "_us", "_high")
    lateness = F.floor((F.col("_high") - F.col("_us")) / F.lit(1_000_000)).cast("bigint")
    return with_high.where(F.col("_high") - F.col("_us") > F.lit(threshold_seconds * 1_000_000)).select(
        "topic", "partition", "offset", "timestamp", lateness.alias("lateness_seconds")
    )


def compacted_topic_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What log compaction keeps of the flat topics: the latest message per key, tombstoned keys removed."""
    feed = read_feed(spark, tables_dir, "change_feed").where(F.col("key").isNotNull())
    latest = latest_per_key(feed, ["topic", "key"], ["offset"])
    return latest.where(F.col("value").isNotNull()).select("topic", "key", "value", "partition", "offset", "timestamp")


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat bodies with missing, undeclared or wrongly typed fields, counted per topic and field."""
    topics = [t.flat_topic(PROPERTY_CATALOG.flat_prefix) for t in PROPERTY_CATALOG.tables]
    msgs = distinct_messages(read_feed(spark, tables_dir, "change_feed")).where(F.col("topic").isin(topics))
    msgs = msgs.select("topic", body_text("value").alias("_b")).where(is_json_object("_b"))
    msgs = msgs.select(
        "topic",
        table_from_topic("topic").alias("_t"),
        F.try_parse_json("_b").alias("_v"),
        F.map_keys(F.from_json("_b", "map<string,string>")).alias("_keys"),
    )
    issue_sets = None
    for t in PROPERTY_CATALOG.tables:
        declared = F.array(*[F.lit(c) for c in t.column_names])
        items = []
        for c in t.columns:
            present = F.array_contains("_keys", c.name)
            kind = F.schema_of_variant(F.try_variant_get("_v", f"$.{c.name}", "variant"))
            fits = kind.isin("VOID", *c.json_types)
            items.append(F.when(~present, F.struct(F.lit(c.name).alias("field"), F.lit("missing").alias("issue"))))
            items.append(F.when(present & ~fits, F.struct(F.lit(c.name).alias("field"), F.lit("wrong_type").alias("issue"))))
        extras = F.transform(
            F.array_except("_keys", declared), lambda k: F.struct(k.alias("field"), F.lit("extra").alias("issue"))
        )
        found = F.concat(F.filter(F.array(*items), lambda x: x.isNotNull()), extras)
        issue_sets = F.when(F.col("_t") == t.name, found) if issue_sets is None else issue_sets.when(F.col("_t") == t.name, found)
    exploded = msgs.select("topic", F.explode(issue_sets).alias("_i"))
    return exploded.groupBy("topic", F.col("_i.field").alias("field"), F.col("_i.issue").alias("issue")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def backdated_transactions(spark: SparkSession, tables_dir: str, min_days: int = 30) -> DataFrame:
    """Flat transaction messages whose business date is more than ``min_days`` before the message date."""
    feed = distinct_messages(read_feed(spark, tables_dir, "change_feed"), ["topic", "partition", "offset"])
    rows = flat_rows(feed.where(F.col("topic") == TRANSACOES.flat_topic()), PROPERTY_CATALOG)
    rows = rows.select(
        "kafka_partition",
        "kafka_offset",
        "transacao_id",
        epoch_date("data_transacao").alias("data_transacao"),
        _utc_date(F.col("kafka_timestamp")).alias("message_date"),
    )
    days_back = F.datediff("message_date", "data_transacao").cast("int")
    return rows.select("*", days_back.alias("days_back")).where(F.col("days_back") > min_days)


def append_with_serial_keys(spark: SparkSession, tables_dir: str, bucket_width: int = 1 << 40) -> DataFrame:
    """Consecutive new transaction keys above the current maximum, in message order, as a serial column would."""
    feed = distinct_messages(read_feed(spark, tables_dir, "change_feed"))
    rows = flat_rows(feed.where(F.col("topic") == TRANSACOES.flat_topic()), PROPERTY_CATALOG)
    rows = rows.select("kafka_partition", "kafka_offset", F.floor(F.col("kafka_offset") / F.lit(bucket_width)).alias("_b"))
    # One scalar: the table's current maximum key.
    top = read_raw(spark, tables_dir, TRANSACOES).agg(F.max("transacao_id")).first()[0] or 0
    numbered = sequence.dense_positions(rows, ["kafka_offset", "kafka_partition"], "_b", "_pos")
    return numbered.select("kafka_partition", "kafka_offset", (F.lit(top) + F.col("_pos")).cast("bigint").alias("new_id"))


def to_flat_messages(rows: DataFrame, key: str, columns: list[str], topic: str, kinds: dict[str, str]) -> DataFrame:
    """Decoded rows -> flat change messages (``key``, ``value`` as compact UTF-8 JSON).

    Dates become day counts, amounts the base64 of their two's-complement form and NULLs
    JSON nulls; fields keep the declared order.
    """
    fields = []
    for c in columns:
        kind = kinds[c]
        if kind == "date":
            fields.append(unix_days(c).alias(c))
        elif kind == "amount":
            fields.append(encode_wire_decimal(c).alias(c))
        else:
            fields.append(F.col(c))
    opts = {"ignoreNullFields": "false"}
    return rows.select(
        F.col(key),
        F.lit(topic).alias("topic"),
        F.encode(F.to_json(F.struct(F.col(key)), opts), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*fields), opts), "UTF-8").alias("value"),
    )


def backfill_as_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current decoded transactions as flat change messages, for an initial load or backfill."""
    spec = TRANSACOES
    kinds = {c.name: c.kind for c in spec.columns}
    return to_flat_messages(
        current_decoded(spark, tables_dir, spec), spec.key, spec.column_names, spec.flat_topic(), kinds
    )


def _envelopes(spark, tables_dir, ops=("r", "c", "u", "d")) -> DataFrame:
    return envelope_changes(read_feed(spark, tables_dir, "envelope_feed"), PROPERTY_CATALOG, ops)


def dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change envelopes delivered more than once at different offsets (same topic and body bytes)."""
    topics = [t.envelope_topic() for t in PROPERTY_CATALOG.tables]
    feed = read_feed(spark, tables_dir, "envelope_feed").where(F.col("topic").isin(topics))
    body = body_text("value")
    ok = is_json_object(body) & F.get_json_object(body, "$.op").isin("r", "c", "u", "d")
    env = feed.where(ok).select(
        "topic", "value", "partition", "offset", F.get_json_object(body, "$.source.lsn").cast("bigint").alias("lsn")
    )
    groups = env.groupBy("topic", "value").agg(
        F.count_distinct("partition", "offset").alias("copies"),
        F.min(F.struct("offset", "partition")).alias("_first"),
        F.max("lsn").alias("lsn"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "lsn",
        "copies",
    )


def capture_gaps(spark: SparkSession, tables_dir: str, min_gap_seconds: int = 3600) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` between consecutive distinct capture times."""
    times = _envelopes(spark, tables_dir, ("c", "u", "d")).where(F.col("capture_ms").isNotNull())
    times = times.select("capture_ms").distinct()
    # Hourly buckets: each task orders at most an hour of capture times.
    with_prev = sequence.previous_value(times, [], "capture_ms", "capture_ms", "_prev", bucket_width=3_600_000)
    gap = F.col("capture_ms") - F.col("_prev")
    return with_prev.where(gap > F.lit(min_gap_seconds * 1000)).select(
        millis_to_timestamp("_prev").alias("gap_start"),
        millis_to_timestamp("capture_ms").alias("gap_end"),
        F.floor(gap / 1000).cast("bigint").alias("gap_seconds"),
    )


def change_lag_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of capture delay (capture minus commit time) per source table."""
    changes = _envelopes(spark, tables_dir, ("c", "u", "d")).dropDuplicates(["table_name", "key", "lsn"])
    lag = (F.col("capture_ms") - F.col("commit_ms")).alias("lag_ms")
    per_table = changes.select("table_name", lag).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("changes"),
        F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        F.max("lag_ms").alias("max_ms"),
    )
    return per_table.select(
        "table_name",
        "changes",
        F.col("_p")[0].cast("bigint").alias("p50_ms"),
        F.col("_p")[1].cast("bigint").alias("p95_ms"),
        F.col("_p")[2].cast("bigint").alias("p99_ms"),
        F.col("max_ms").cast("bigint"),
    )


def unwrap_envelopes(feed: DataFrame) -> DataFrame:
    """Envelopes -> flat new-state messages: ``after`` re-serialized as compact JSON, fields in
    their order; deletes, tombstones, malformed bodies and heartbeats dropped."""
    topics = [t.envelope_topic(PROPERTY_CATALOG.envelope_prefix) for t in PROPERTY_CATALOG.tables]
    body = body_text("value")
    env = feed.where(F.col("topic").isin(topics)).select("*", body.alias("_b")).where(is_json_object("_b"))
    env = env.select("*", F.get_json_object("_b", "$.op").alias("op")).where(F.col("op").isin("r", "c", "u"))
    return env.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        "key",
        "op",
        F.encode(F.get_json_object("_b", "$.after"), "UTF-8").alias("flat_value"),
    )


def unwrap_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change envelopes turned into the flat messages the flat topics would carry."""
    return unwrap_envelopes(read_feed(spark, tables_dir, "envelope_feed"))


DEFAULT_INCLUDED = "public.imoveis, public.transacoes"


def include_tables(spark: SparkSession, tables_dir: str, tables: str = DEFAULT_INCLUDED) -> DataFrame:
    """Envelope rows, unchanged, whose ``source.schema.table`` is in a comma-separated list."""
    wanted = [t.strip() for t in tables.split(",") if t.strip()]
    feed = read_feed(spark, tables_dir, "envelope_feed")
    body = body_text("value")
    qualified = F.concat_ws(".", F.get_json_object(body, "$.source.schema"), F.get_json_object(body, "$.source.table"))
    has_source = F.get_json_object(body, "$.source.schema").isNotNull() & F.get_json_object(body, "$.source.table").isNotNull()
    return feed.where(is_json_object(body) & has_source & qualified.isin(wanted))


# What these jobs return, stated in DuckDB SQL over the feeds.
_OBJ = is_object_sql("try(decode(value))")
_BOTH = "(SELECT * FROM change_feed UNION ALL SELECT * FROM envelope_feed)"
_ENV_TOPICS = "('dbserver1.public.condominios', 'dbserver1.public.moradores', 'dbserver1.public.imoveis', 'dbserver1.public.transacoes')"

INGEST_METRICS_SQL = f"""
SELECT topic, count(*) AS messages, count(DISTINCT ("partition", "offset")) AS distinct_messages,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT {_OBJ}) AS malformed,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM {_BOTH} GROUP BY topic
"""

HOT_KEY_PROFILE_SQL = f"""
SELECT topic, CAST(rank AS INTEGER) AS rank, key, messages, CAST(messages AS DOUBLE) / total AS share FROM (
  SELECT topic, key, count(*) AS messages, sum(count(*)) OVER (PARTITION BY topic) AS total,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, key) AS rank
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {_BOTH}) WHERE key IS NOT NULL GROUP BY topic, key)
WHERE rank <= 10
"""

COMPACTED_TOPIC_VIEW_SQL = """
SELECT topic, key, value, "partition", "offset", "timestamp" FROM (
  SELECT * FROM change_feed WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) = 1)
WHERE value IS NOT NULL
"""

BACKDATED_TRANSACTIONS_SQL = f"""
SELECT kafka_partition, kafka_offset, transacao_id, data_transacao, message_date,
       CAST(message_date - data_transacao AS INTEGER) AS days_back FROM (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset,
         CASE WHEN json_type(b, '$.transacao_id') IN ('UBIGINT', 'BIGINT') THEN CAST(b ->> '$.transacao_id' AS BIGINT) END AS transacao_id,
         {date_sql("(b ->> '$.data_transacao')")} AS data_transacao,
         CAST(timezone('UTC', "timestamp") AS DATE) AS message_date
  FROM (SELECT *, try(decode(value)) AS b FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_feed)
        WHERE topic = 'source.public.transacoes') WHERE {is_object_sql('b')})
WHERE message_date - data_transacao > 30
"""

LATE_MESSAGE_REPORT_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor(epoch_us(high_ts) / 1e6 - epoch_us("timestamp") / 1e6) AS BIGINT) AS lateness_seconds FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_feed))
WHERE epoch_us(high_ts) - epoch_us("timestamp") > CAST(3600000000 AS BIGINT)
"""

DEDUPE_REDELIVERED_SQL = f"""
SELECT topic, arg_min("partition", ("offset", "partition")) AS first_partition, min("offset") AS first_offset,
       max(try_cast(b ->> '$.source.lsn' AS BIGINT)) AS lsn, count(DISTINCT ("partition", "offset")) AS copies
FROM (SELECT *, try(decode(value)) AS b FROM envelope_feed WHERE topic IN {_ENV_TOPICS})
WHERE {is_object_sql('b')} AND (b ->> '$.op') IN ('r', 'c', 'u', 'd')
GROUP BY topic, value HAVING count(DISTINCT ("partition", "offset")) >= 2
"""

INCLUDE_TABLES_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM (SELECT *, try(decode(value)) AS b FROM envelope_feed)
WHERE {is_object_sql('b')} AND (b ->> '$.source.schema') IS NOT NULL AND (b ->> '$.source.table') IS NOT NULL
  AND (b ->> '$.source.schema') || '.' || (b ->> '$.source.table') IN ('public.imoveis', 'public.transacoes')
"""

CAPTURE_GAPS_SQL = f"""
SELECT make_timestamp(prev * 1000) AS gap_start, make_timestamp(t * 1000) AS gap_end,
       CAST((t - prev) // 1000 AS BIGINT) AS gap_seconds FROM (
  SELECT t, lag(t) OVER (ORDER BY t) AS prev FROM (
    SELECT DISTINCT capture_ms AS t FROM {ENVELOPE_LOG_SQL} WHERE op IN ('c', 'u', 'd') AND capture_ms IS NOT NULL))
WHERE t - prev > 3600 * 1000
"""

APPEND_WITH_SERIAL_KEYS_SQL = f"""
SELECT "partition" AS kafka_partition, "offset" AS kafka_offset,
       (SELECT max(transacao_id) FROM transacoes) + row_number() OVER (ORDER BY "offset", "partition") AS new_id
FROM (SELECT *, try(decode(value)) AS b FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_feed)
      WHERE topic = 'source.public.transacoes')
WHERE {is_object_sql('b')}
"""

_DECLARED_SQL = ", ".join(
    f"('{t.name}', '{c.name}', '{'int' if c.kind in ('id', 'date') else 'str'}')"
    for t in PROPERTY_CATALOG.tables
    for c in t.columns
)

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH m AS (
  SELECT topic, split_part(topic, '.', 3) AS t, b
  FROM (SELECT *, try(decode(value)) AS b FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_feed)
        WHERE topic IN {FLAT_TOPICS_SQL})
  WHERE {is_object_sql('b')}
), d(t, field, kind) AS (VALUES {_DECLARED_SQL}),
issues AS (
  SELECT m.topic, d.field,
         CASE WHEN json_type(m.b, '$."' || d.field || '"') IS NULL THEN 'missing'
              WHEN json_type(m.b, '$."' || d.field || '"') = 'NULL' THEN NULL
              WHEN d.kind = 'int' AND json_type(m.b, '$."' || d.field || '"') IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN NULL
              WHEN d.kind = 'str' AND json_type(m.b, '$."' || d.field || '"') = 'VARCHAR' THEN NULL
              ELSE 'wrong_type' END AS issue
  FROM m JOIN d ON d.t = m.t
  UNION ALL
  SELECT m.topic, k AS field, 'extra' AS issue
  FROM m, unnest(json_keys(m.b)) AS u(k)
  WHERE k NOT IN (SELECT field FROM d WHERE d.t = m.t)
)
SELECT topic, field, issue, count(*) AS messages FROM issues WHERE issue IS NOT NULL GROUP BY topic, field, issue
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
       CASE WHEN topic NOT IN {FLAT_TOPICS_SQL} AND topic NOT IN {_ENV_TOPICS} THEN 'unknown_topic'
            WHEN value IS NULL THEN 'tombstone' ELSE 'malformed' END AS reason,
       try(decode(value)) AS raw_value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {_BOTH})
WHERE NOT starts_with(topic, '__debezium-heartbeat')
  AND ((topic NOT IN {FLAT_TOPICS_SQL} AND topic NOT IN {_ENV_TOPICS}) OR value IS NULL OR NOT {_OBJ})
"""

UNWRAP_CHANGES_SQL = f"""
SELECT topic, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp, key,
       b ->> '$.op' AS op, encode(CAST(json_extract(b, '$.after') AS VARCHAR)) AS flat_value
FROM (SELECT *, try(decode(value)) AS b FROM envelope_feed WHERE topic IN {_ENV_TOPICS})
WHERE {is_object_sql('b')} AND (b ->> '$.op') IN ('r', 'c', 'u')
"""


def _wire_amount_sql(x: str) -> str:
    """DECIMAL amount -> base64 of its shortest big-endian two's complement (DuckDB)."""
    v = f"CAST({x} * 100 AS BIGINT)"
    width = " ".join(
        f"WHEN {v} BETWEEN {-(1 << (8 * n - 1))} AND {(1 << (8 * n - 1)) - 1} THEN {n}" for n in range(1, 8)
    )
    n = f"(CASE {width} ELSE 8 END)"
    return f"to_base64(unhex(right(lpad(hex({v}), 16, '0'), 2 * {n})))"


def _json_number(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), 'null')"


BACKFILL_AS_CHANGES_SQL = f"""
SELECT transacao_id, 'source.public.transacoes' AS topic,
       encode('{{"transacao_id":' || transacao_id || '}}') AS key,
       encode('{{"transacao_id":' || transacao_id
              || ',"imovel_id":' || {_json_number('imovel_id')}
              || ',"morador_id":' || {_json_number('morador_id')}
              || ',"data_transacao":' || {_json_number("data_transacao - DATE '1970-01-01'")}
              || ',"valor_transacao":' || coalesce('"' || {_wire_amount_sql('valor_transacao')} || '"', 'null')
              || '}}') AS value
FROM {CURRENT_TRANSACOES_SQL}
"""
