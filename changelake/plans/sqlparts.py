"""DuckDB SQL fragments used to state, independently of Spark, what some jobs return.

The fragments decode the wire formats and pick current rows the same way the
Spark jobs do, but with DuckDB's own functions. The tables are expected as views
named after the tables.
"""

from __future__ import annotations

# Standard padded base64 (same rule as the Spark decoder).
B64_SQL = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"


def amount_sql(x: str) -> str:
    """Base64 two's-complement amount text -> DECIMAL(15,2), NULL when invalid."""
    raw = f"try(from_base64({x}))"
    u = f"try_cast('0x' || hex({raw}) AS HUGEINT)"
    n = f"octet_length({raw})"
    signed = f"({u} - CASE WHEN {u} >= (CAST(1 AS HUGEINT) << (8 * {n} - 1)) THEN CAST(1 AS HUGEINT) << (8 * {n}) ELSE 0 END)"
    return (
        f"(CASE WHEN {x} <> '' AND regexp_full_match({x}, '{B64_SQL}') AND {n} BETWEEN 1 AND 8 "
        f"THEN try_cast(CAST({signed} AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(15,2)) END)"
    )


def date_sql(x: str) -> str:
    """Day-count text -> DATE, NULL unless a plain integer."""
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN DATE '1970-01-01' + try_cast({x} AS INTEGER) END)"


def current_sql(table: str, key: str, columns: str) -> str:
    """Current row per non-NULL key of a raw table, selecting ``columns``."""
    return (
        f"(SELECT {columns} FROM {table} WHERE {key} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY kafka_offset DESC) = 1)"
    )


CURRENT_TRANSACOES_SQL = current_sql(
    "transacoes",
    "transacao_id",
    "transacao_id, imovel_id, morador_id, "
    + date_sql("data_transacao") + " AS data_transacao, "
    + amount_sql("valor_transacao") + " AS valor_transacao",
)
CURRENT_IMOVEIS_SQL = current_sql(
    "imoveis", "imovel_id", "imovel_id, tipo, condominio_id, " + amount_sql("valor") + " AS valor"
)
CURRENT_MORADORES_SQL = current_sql(
    "moradores", "morador_id", "morador_id, nome, condominio_id, " + date_sql("data_registro") + " AS data_registro"
)
CURRENT_CONDOMINIOS_SQL = current_sql("condominios", "condominio_id", "condominio_id, nome, endereco")


def _json_id(doc: str, field: str) -> str:
    return f"(CASE WHEN json_type({doc}, '$.{field}') IN ('UBIGINT', 'BIGINT') THEN CAST({doc} ->> '$.{field}' AS BIGINT) END)"


def _json_text(doc: str, field: str) -> str:
    return f"({doc} ->> '$.{field}')"


# Columns of each source table, with whether they are ids, for the SQL statements.
TABLE_COLUMNS_SQL = {
    "condominios": (("condominio_id", True), ("nome", False), ("endereco", False)),
    "moradores": (("morador_id", True), ("nome", False), ("condominio_id", True), ("data_registro", False)),
    "imoveis": (("imovel_id", True), ("tipo", False), ("condominio_id", True), ("valor", False)),
    "transacoes": (
        ("transacao_id", True), ("imovel_id", True), ("morador_id", True),
        ("data_transacao", False), ("valor_transacao", False),
    ),
}
TABLE_KEYS_SQL = {"condominios": "condominio_id", "moradores": "morador_id", "imoveis": "imovel_id", "transacoes": "transacao_id"}
ALL_FIELDS_SQL = (
    ("condominio_id", True), ("morador_id", True), ("imovel_id", True), ("transacao_id", True),
    ("nome", False), ("endereco", False), ("tipo", False), ("valor", False),
    ("data_registro", False), ("data_transacao", False), ("valor_transacao", False),
)


def _masked(doc: str, field: str, is_id: bool) -> str:
    owners = [t for t, cols in TABLE_COLUMNS_SQL.items() if any(c == field for c, _ in cols)]
    owners_sql = ", ".join(f"'{o}'" for o in owners)
    value = _json_id(doc, field) if is_id else _json_text(doc, field)
    return f"(CASE WHEN table_name IN ({owners_sql}) THEN {value} END)"


def _row_id(doc: str) -> str:
    whens = " ".join(f"WHEN '{t}' THEN {_json_id(doc, k)}" for t, k in TABLE_KEYS_SQL.items())
    return f"(CASE table_name {whens} END)"


# Parsed envelope changes: one row per parsable message with op r, c, u or d.
ENVELOPE_LOG_SQL = (
    "(SELECT table_name, op, lsn, commit_ms, capture_ms, kafka_partition, kafka_offset, kafka_timestamp, key, "
    + _row_id("img") + " AS row_id, "
    + ", ".join(_masked("img", f, i) + f" AS {f}" for f, i in ALL_FIELDS_SQL)
    + " FROM (SELECT *, CASE WHEN op = 'd' THEN b -> '$.before' ELSE b -> '$.after' END AS img FROM ("
    + "SELECT split_part(topic, '.', 3) AS table_name, \"partition\" AS kafka_partition, \"offset\" AS kafka_offset, "
    + "\"timestamp\" AS kafka_timestamp, key, b, b ->> '$.op' AS op, "
    + "try_cast(b ->> '$.source.lsn' AS BIGINT) AS lsn, try_cast(b ->> '$.source.ts_ms' AS BIGINT) AS commit_ms, "
    + "try_cast(b ->> '$.ts_ms' AS BIGINT) AS capture_ms "
    + "FROM (SELECT *, try(decode(value)) AS b FROM envelope_feed "
    + "WHERE topic IN ('dbserver1.public.condominios', 'dbserver1.public.moradores', "
    + "'dbserver1.public.imoveis', 'dbserver1.public.transacoes')) "
    + "WHERE b IS NOT NULL AND json_valid(b) AND json_type(b) = 'OBJECT') "
    + "WHERE op IN ('r', 'c', 'u', 'd')))"
)

# Decoded state columns of a folded change log, in output order.
STATE_SELECT_SQL = (
    "table_name, row_id, lsn, kafka_offset, nome, endereco, condominio_id, "
    + date_sql("data_registro") + " AS data_registro, tipo, "
    + amount_sql("valor") + " AS valor, imovel_id, morador_id, "
    + date_sql("data_transacao") + " AS data_transacao, "
    + amount_sql("valor_transacao") + " AS valor_transacao"
)


def folded_sql(where: str = "TRUE") -> str:
    """Last change per (table, key) of the envelope log, deletes included."""
    return (
        f"(SELECT * FROM {ENVELOPE_LOG_SQL} WHERE row_id IS NOT NULL AND {where} "
        "QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY lsn DESC, kafka_offset DESC) = 1)"
    )


def is_object_sql(b: str) -> str:
    """Whether text ``b`` is one JSON object (DuckDB)."""
    return f"coalesce(CASE WHEN json_valid({b}) THEN json_type({b}) = 'OBJECT' END, false)"


FLAT_TOPICS_SQL = "('source.public.condominios', 'source.public.moradores', 'source.public.imoveis', 'source.public.transacoes')"


def _flat_masked(doc: str, field: str, is_id: bool) -> str:
    return _masked(doc, field, is_id)


# Flat feed messages of the four topics as keyed upserts and tombstones (distinct coordinates;
# malformed bodies left out); the key comes from the body, or from the message key.
FLAT_CHANGES_SQL = (
    "(SELECT table_name, kafka_partition, kafka_offset, "
    + "coalesce(" + _row_id("b") + ", " + _row_id("k") + ") AS row_id, b IS NULL AS tombstone, "
    + ", ".join(_masked("b", f, i) + f" AS {f}" for f, i in ALL_FIELDS_SQL)
    + " FROM (SELECT split_part(topic, '.', 3) AS table_name, \"partition\" AS kafka_partition, "
    + "\"offset\" AS kafka_offset, value, "
    + "CASE WHEN " + is_object_sql("try(decode(value))") + " THEN try(decode(value)) END AS b, "
    + "CASE WHEN " + is_object_sql("try(decode(key))") + " THEN try(decode(key)) END AS k "
    + f"FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM change_feed) WHERE topic IN {FLAT_TOPICS_SQL}) "
    + "WHERE value IS NULL OR b IS NOT NULL)"
)


def raw_changes_sql(table: str) -> str:
    """Raw rows of one table in the landing layout, as upserts."""
    cols = dict(TABLE_COLUMNS_SQL[table])
    fields = ", ".join(
        (f"{f}" if f in cols else f"CAST(NULL AS {'BIGINT' if i else 'VARCHAR'})") + f" AS {f}" for f, i in ALL_FIELDS_SQL
    )
    key = TABLE_KEYS_SQL[table]
    return (
        f"SELECT '{table}' AS table_name, kafka_partition, kafka_offset, {key} AS row_id, false AS tombstone, {fields} "
        f"FROM {table} WHERE {key} IS NOT NULL"
    )


# State after the flat feed is applied to the raw layer (highest offset wins, tombstones remove).
MERGED_STATE_SQL = (
    "(SELECT * FROM (" + " UNION ALL ".join(raw_changes_sql(t) for t in TABLE_COLUMNS_SQL)
    + f" UNION ALL SELECT * FROM {FLAT_CHANGES_SQL}) WHERE row_id IS NOT NULL "
    + "QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY kafka_offset DESC) = 1)"
)


LANDING_ORDER_SQL = (
    "condominio_id", "morador_id", "imovel_id", "transacao_id", "nome", "endereco", "tipo", "valor",
    "data_registro", "data_transacao", "valor_transacao",
)

# Flat messages landed as rows: distinct coordinates, JSON-object bodies on the four topics.
FLAT_ROWS_SQL = (
    "(SELECT table_name, kafka_partition, kafka_offset, kafka_timestamp, "
    + ", ".join(_masked("b", f, dict(ALL_FIELDS_SQL)[f]) + f" AS {f}" for f in LANDING_ORDER_SQL)
    + " FROM (SELECT split_part(topic, '.', 3) AS table_name, \"partition\" AS kafka_partition, "
    + "\"offset\" AS kafka_offset, \"timestamp\" AS kafka_timestamp, "
    + "CASE WHEN " + is_object_sql("try(decode(value))") + " THEN try(decode(value)) END AS b "
    + f"FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM change_feed) WHERE topic IN {FLAT_TOPICS_SQL}) "
    + "WHERE b IS NOT NULL)"
)


# The parsed change log with the id of each change's source transaction.
TX_CHANGES_SQL = (
    ENVELOPE_LOG_SQL.replace("capture_ms, kafka_partition", "capture_ms, tx_id, kafka_partition", 1)
    .replace("AS capture_ms ", "AS capture_ms, try_cast(b ->> '$.source.txId' AS BIGINT) AS tx_id ", 1)
)

# Parsable markers of source transactions.
TX_MARKERS_SQL = (
    "(SELECT try_cast(split_part(b ->> '$.id', ':', 1) AS BIGINT) AS tx_id, b ->> '$.status' AS status, "
    "try_cast(b ->> '$.event_count' AS BIGINT) AS event_count, b -> '$.data_collections' AS collections "
    "FROM (SELECT try(decode(value)) AS b FROM transaction_feed WHERE topic = 'dbserver1.transaction') "
    f"WHERE {is_object_sql('b')} AND b ->> '$.status' IN ('BEGIN', 'END') AND try_cast(split_part(b ->> '$.id', ':', 1) AS BIGINT) IS NOT NULL)"
)
