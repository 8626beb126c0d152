"""Operators over change messages: parsing, keying, ordering and folding.

Messages arrive in the Kafka shape ``key, value, topic, partition, offset,
timestamp``. Two body forms are supported:

* flat records (``<flat prefix>.<table>``): the new row state, no operation;
* change envelopes (``<envelope prefix>.<table>``): ``before``, ``after``,
  ``source`` (with the log position ``lsn`` and commit time ``ts_ms``), ``op``,
  capture ``ts_ms`` and ``transaction``.

All operators are DataFrame -> DataFrame and the stateless ones work unchanged
on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.codecs import (
    body_text,
    epoch_date,
    is_json_object,
    table_from_topic,
    wire_decimal,
)
from changelake.spec import Catalog, TableSpec

CHANGE_OPS = ("r", "c", "u", "d")

TRANSPORT_COORDINATES = ("topic", "partition", "offset")


def distinct_messages(feed: DataFrame, coordinates: Sequence[str] = TRANSPORT_COORDINATES) -> DataFrame:
    """One row per transport coordinate: repeated deliveries of a message are identical rows."""
    return feed.dropDuplicates(list(coordinates))


def route(feed: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Keep the messages of the given topics."""
    return feed.where(F.col("topic").isin(list(topics)))


def _mask_to_tables(catalog: Catalog, table_col: Column, name: str, value: Column) -> Column:
    """A column value where the row's table declares the column, else NULL."""
    owners = [t.name for t in catalog.tables if name in t.column_names]
    return F.when(table_col.isin(owners), value)


def flat_rows(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse flat change messages into wire-encoded rows, one per message.

    Keeps messages on the catalog's flat topics whose body is a JSON object.
    Output: ``table_name, kafka_partition, kafka_offset, kafka_timestamp`` and every
    landing column of the catalog; a column the row's table does not declare is NULL.
    JSON numbers in text fields keep their literal text; a value that does not fit an
    id field becomes NULL on its own. Tombstones and malformed bodies are dropped (see
    ``plans.feeds.bad_messages`` for keeping them).
    """
    topics = [t.flat_topic(catalog.flat_prefix) for t in catalog.tables]
    body = body_text("value")
    parsed = (
        route(feed, topics)
        .select(
            table_from_topic("topic").alias("table_name"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_timestamp"),
            body.alias("_body"),
        )
        .where(is_json_object("_body"))
        .select("*", F.from_json("_body", catalog.union_wire_schema()).alias("_row"))
    )
    table = F.col("table_name")
    return parsed.select(
        "table_name",
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        *[
            _mask_to_tables(catalog, table, c.name, F.col("_row")[c.name]).alias(c.name)
            for c in catalog.landing_columns()
        ],
    )


def flat_rows_with_tombstones(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Like ``flat_rows`` but tombstones stay, flagged, keyed by the message key.

    Adds ``row_id`` (the table's key, from the body, or from the message key for a
    tombstone) and ``tombstone``. Malformed bodies are still dropped.
    """
    topics = [t.flat_topic(catalog.flat_prefix) for t in catalog.tables]
    key_schema = "struct<" + ",".join(f"{t.key}:bigint" for t in catalog.tables) + ">"
    body = body_text("value")
    base = route(feed, topics).select(
        table_from_topic("topic").alias("table_name"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        body.alias("_body"),
        F.from_json(body_text("key"), key_schema).alias("_key"),
    )
    base = base.where(F.col("_body").isNull() | is_json_object("_body")).select(
        "*", F.from_json("_body", catalog.union_wire_schema()).alias("_row")
    )
    table = F.col("table_name")
    row_id = _key_by_table(catalog, table, lambda k: F.coalesce(F.col("_row")[k], F.col("_key")[k]))
    return base.select(
        "table_name",
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        row_id.alias("row_id"),
        F.col("_body").isNull().alias("tombstone"),
        *[
            _mask_to_tables(catalog, table, c.name, F.col("_row")[c.name]).alias(c.name)
            for c in catalog.landing_columns()
        ],
    )


def _key_by_table(catalog: Catalog, table: Column, pick) -> Column:
    expr = None
    for t in catalog.tables:
        branch = pick(t.key)
        expr = F.when(table == t.name, branch) if expr is None else expr.when(table == t.name, branch)
    return expr


def envelope_changes(feed: DataFrame, catalog: Catalog, ops: Sequence[str] = CHANGE_OPS,
                     tables: Sequence[str] | None = None) -> DataFrame:
    """Parse change envelopes into one wire-encoded change row per message.

    Keeps messages on the catalog's envelope topics whose body is a JSON object with
    an op in ``ops``. Output: ``table_name, op, lsn, commit_ms, capture_ms, tx_id,
    snapshot, kafka_partition, kafka_offset, kafka_timestamp, key, row_id`` and every
    landing column. Row columns take the ``after`` image, or ``before`` for a delete
    (which may hold only the key); columns the table does not declare are NULL.
    ``tables`` limits the parse to those tables' topics.
    """
    wanted = catalog.tables if tables is None else [catalog[t] for t in tables]
    topics = [t.envelope_topic(catalog.envelope_prefix) for t in wanted]
    env = (
        route(feed, topics)
        .select(
            table_from_topic("topic").alias("table_name"),
            "key",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_timestamp"),
            body_text("value").alias("_body"),
        )
        # The op is read from the same parse as the object test, so the filter parses once.
        .where(is_json_object("_body") & F.try_variant_get(F.try_parse_json("_body"), "$.op", "string").isin(list(ops)))
        .select("*", F.from_json("_body", catalog.envelope_schema()).alias("_env"))
    )
    image = F.when(F.col("_env.op") == "d", F.col("_env.before")).otherwise(F.col("_env.after"))
    env = env.select("*", image.alias("_img"))
    table = F.col("table_name")
    return env.select(
        "table_name",
        F.col("_env.op").alias("op"),
        F.col("_env.source.lsn").alias("lsn"),
        F.col("_env.source.ts_ms").alias("commit_ms"),
        F.col("_env.ts_ms").alias("capture_ms"),
        F.col("_env.source.txId").alias("tx_id"),
        F.col("_env.source.snapshot").alias("snapshot"),
        F.col("_env.source.schema").alias("source_schema"),
        F.col("_env.source.table").alias("source_table"),
        F.col("_env.transaction.id").alias("transaction_id"),
        F.col("_env.transaction.total_order").alias("transaction_order"),
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        "key",
        _key_by_table(catalog, table, lambda k: F.col("_img")[k]).alias("row_id"),
        *[
            _mask_to_tables(catalog, table, c.name, F.col("_img")[c.name]).alias(c.name)
            for c in catalog.landing_columns()
        ],
    )


def row_image(envelopes: DataFrame, side: str = "after") -> DataFrame:
    """The ``before`` or ``after`` row image of parsed envelopes (``_env`` from
    ``from_json``) as top-level columns; a delete's ``after`` is all NULL."""
    return envelopes.select(f"_env.{side}.*")


def decode_columns(df: DataFrame, catalog: Catalog | TableSpec) -> DataFrame:
    """Decode wire-encoded columns in place by their declared kind; others pass through."""
    columns = catalog.all_columns() if isinstance(catalog, Catalog) else list(catalog.columns)
    kinds = {c.name: c for c in columns}
    out = []
    for name in df.columns:
        spec = kinds.get(name)
        if spec is not None and spec.kind == "date":
            out.append(epoch_date(name).alias(name))
        elif spec is not None and spec.kind == "amount":
            out.append(wire_decimal(name, spec.precision, spec.scale).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The last row per key by ``order`` (all descending, greatest wins).

    Expressed as ``row_number() == 1``, which Spark plans with a partial group limit
    before the shuffle, so a hot key sends at most one row per input partition across
    the network.
    """
    order_cols = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Current raw row per non-NULL key: the one with the highest ``kafka_offset``."""
    return latest_per_key(raw.where(F.col(spec.key).isNotNull()), [spec.key], ["kafka_offset"])


def current_state(changes: DataFrame, include_deletes: bool = False) -> DataFrame:
    """Fold a change log into the current row per ``(table_name, row_id)``.

    The change with the greatest ``(lsn, kafka_offset)`` wins; ``r``, ``c`` and ``u`` are
    upserts alike and a winning ``d`` removes the key (kept, as a marker, when
    ``include_deletes``). Re-sent copies of a change share its ``lsn`` and body, so
    they cannot alter the result.
    """
    keyed = changes.where(F.col("row_id").isNotNull())
    latest = latest_per_key(keyed, ["table_name", "row_id"], ["lsn", "kafka_offset"])
    return latest if include_deletes else latest.where(F.col("op") != "d")
