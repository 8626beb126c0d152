"""Jobs over the envelope change log: folding changes into state, histories and lineage.

Every job is ``f(spark, tables_dir) -> DataFrame`` over the ``envelope_feed``
table. A change is a parsable envelope on ``<envelope prefix>.<table>`` with op
``r``, ``c``, ``u`` or ``d``; its key is the table's key from ``after``, or from
``before`` for a delete. Changes of a key are ordered by the source log
position ``lsn``, then by ``kafka_offset``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.codecs import millis_to_timestamp
from changelake.operators import sequence
from changelake.operators.changes import (
    current_state as fold_changes,
)
from changelake.operators.changes import (
    decode_columns,
    envelope_changes,
    latest_per_key,
)
from changelake.plans.sqlparts import ENVELOPE_LOG_SQL, STATE_SELECT_SQL, amount_sql, folded_sql
from changelake.sources.readers import read_feed
from changelake.spec import PROPERTY_CATALOG

# Row columns of a multi-table state, in output order.
STATE_COLUMNS = (
    "nome",
    "endereco",
    "condominio_id",
    "data_registro",
    "tipo",
    "valor",
    "imovel_id",
    "morador_id",
    "data_transacao",
    "valor_transacao",
)

DEFAULT_AS_OF = "2024-09-30T23:59:59.999Z"


def change_log(spark: SparkSession, tables_dir: str, ops=("r", "c", "u", "d"), tables=None) -> DataFrame:
    """Parsed envelope changes of the source tables, or of ``tables`` only (wire-encoded row columns)."""
    return envelope_changes(read_feed(spark, tables_dir, "envelope_feed"), PROPERTY_CATALOG, ops, tables)


def decoded_state(changes: DataFrame, include_deletes: bool = False) -> DataFrame:
    state = fold_changes(changes, include_deletes=include_deletes)
    state = decode_columns(state, PROPERTY_CATALOG)
    extra = ["op"] if include_deletes else []
    return state.select("table_name", "row_id", "lsn", "kafka_offset", *STATE_COLUMNS, *extra)


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every key of every source table; a final delete removes the key."""
    return decoded_state(change_log(spark, tables_dir))


def _as_of_millis(as_of: str | dt.datetime) -> int:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp() * 1000)


def state_as_of(spark: SparkSession, tables_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every table's state as it stood at ``as_of``: changes committed at or before it, folded."""
    log = change_log(spark, tables_dir).where(F.col("commit_ms") <= F.lit(_as_of_millis(as_of)))
    return decoded_state(log)


def deleted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest change is a delete, with the delete's log position and commit time."""
    last = fold_changes(change_log(spark, tables_dir), include_deletes=True).where(F.col("op") == "d")
    return last.select(
        "table_name",
        "row_id",
        F.col("lsn").alias("deleted_lsn"),
        millis_to_timestamp("commit_ms").alias("deleted_at"),
    )


def changes_without_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose first change is an update or delete; ``later_insert`` when an insert follows."""
    log = change_log(spark, tables_dir).where(F.col("row_id").isNotNull())
    per_key = log.groupBy("table_name", "row_id").agg(
        F.min(F.struct("lsn", "kafka_offset", "op")).alias("_first"),
        F.count_if(F.col("op") == "c").alias("_inserts"),
    )
    first_op = F.col("_first.op")
    return per_key.where(first_op.isin("u", "d")).select(
        "table_name",
        "row_id",
        first_op.alias("first_op"),
        F.col("_first.lsn").alias("first_lsn"),
        (F.col("_inserts") > 0).alias("later_insert"),
    )


# The four relationships of the source schema: (child table, column, parent table).
RELATIONSHIPS = tuple(
    (t.name, col, parent) for t in PROPERTY_CATALOG.tables for col, parent in t.foreign_keys
)


def orphans_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current child rows whose parent is missing after the change log; ``parent_deleted`` when
    the parent's last change was a delete.

    The folded state is read once: every live row emits one edge per foreign key of its
    table, and all edges meet the parents' last changes in a single join.
    """
    full = decoded_state(change_log(spark, tables_dir), include_deletes=True)
    edge = F.explode(
        F.array(
            *[
                F.when(
                    F.col("table_name") == child,
                    F.struct(
                        F.lit(f"{child}.{column}").alias("relationship"),
                        F.lit(parent).alias("parent_table"),
                        F.col(column).alias("missing_id"),
                    ),
                )
                for child, column, parent in RELATIONSHIPS
            ]
        )
    )
    edges = (
        full.where(F.col("op") != "d")
        .select(F.col("row_id").alias("child_id"), edge.alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.relationship", "e.parent_table", "child_id", "e.missing_id")
    )
    parents = full.select(
        F.col("table_name").alias("_pt"), F.col("row_id").alias("_pid"), (F.col("op") == "d").alias("_deleted")
    )
    joined = edges.join(
        parents, (edges["parent_table"] == parents["_pt"]) & (edges["missing_id"] == parents["_pid"]), "left"
    )
    return joined.where(F.col("_pid").isNull() | F.col("_deleted")).select(
        "relationship",
        "child_id",
        "missing_id",
        F.coalesce(F.col("_deleted"), F.lit(False)).alias("parent_deleted"),
    )


def property_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One version per (property, lsn): decoded row, op and commit time; copies collapse."""
    log = change_log(spark, tables_dir, tables=["imoveis"]).where(F.col("row_id").isNotNull())
    one = latest_per_key(log, ["row_id", "lsn"], ["kafka_offset"])
    one = decode_columns(one, PROPERTY_CATALOG)
    deleted = F.col("op") == "d"
    return one.select(
        F.col("row_id").alias("imovel_id"),
        "lsn",
        "op",
        millis_to_timestamp("commit_ms").alias("valid_from"),
        F.when(~deleted, F.col("tipo")).alias("tipo"),
        F.when(~deleted, F.col("condominio_id")).alias("condominio_id"),
        F.when(~deleted, F.col("valor")).alias("valor"),
        deleted.alias("is_deleted"),
    )


def property_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each property with validity intervals (``valid_to`` is the next version's start)."""
    versions = property_versions(spark, tables_dir)
    with_next = sequence.next_value(versions, ["imovel_id"], "lsn", "valid_from", "valid_to")
    return with_next.select(
        "imovel_id", "lsn", "op", "valid_from", "valid_to", "tipo", "condominio_id", "valor", "is_deleted"
    )


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a property's value between consecutive non-delete versions, with the relative change."""
    versions = property_versions(spark, tables_dir).where(~F.col("is_deleted"))
    with_prev = sequence.previous_value(versions, ["imovel_id"], "lsn", "valor", "old_valor", present_flag="_has_prev")
    changed = with_prev.where(F.col("_has_prev") & ~F.col("old_valor").eqNullSafe(F.col("valor")))
    old, new = F.col("old_valor"), F.col("valor")
    pct = F.when(old.isNotNull() & new.isNotNull() & (old != 0), (new - old).cast("double") / old.cast("double") * 100)
    return changed.select(
        "imovel_id",
        "lsn",
        F.col("valid_from").alias("changed_at"),
        old.alias("old_valor"),
        new.alias("new_valor"),
        pct.alias("change_pct"),
    )


def property_value_at_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inserted transaction with its property's value at the transaction's log position (as-of join)."""
    inserts = change_log(spark, tables_dir, ops=("c",), tables=["transacoes"]).where(F.col("row_id").isNotNull())
    inserts = decode_columns(latest_per_key(inserts, ["row_id", "lsn"], ["kafka_offset"]), PROPERTY_CATALOG)
    inserts = inserts.select(F.col("row_id").alias("transacao_id"), "lsn", "imovel_id", "valor_transacao")
    versions = property_versions(spark, tables_dir).select(
        "imovel_id", "lsn", F.when(~F.col("is_deleted"), F.col("valor")).alias("valor")
    )
    matched = sequence.asof_lookup(inserts, versions, "imovel_id", "lsn", "valor", "property_valor")
    return matched.select("transacao_id", "lsn", "imovel_id", "valor_transacao", "property_valor")


# What these jobs return, stated in DuckDB SQL over the envelope feed.
CURRENT_STATE_SQL = f"SELECT {STATE_SELECT_SQL} FROM {folded_sql()} WHERE op <> 'd'"

STATE_AS_OF_SQL = (
    f"SELECT {STATE_SELECT_SQL} FROM {folded_sql(f'commit_ms <= {_as_of_millis(DEFAULT_AS_OF)}')} WHERE op <> 'd'"
)

DELETED_KEYS_SQL = f"""
SELECT table_name, row_id, lsn AS deleted_lsn, make_timestamp(commit_ms * 1000) AS deleted_at
FROM {folded_sql()} WHERE op = 'd'
"""

CHANGES_WITHOUT_INSERT_SQL = f"""
SELECT table_name, row_id, first_op, first_lsn, later_insert FROM (
  SELECT table_name, row_id,
         arg_min(op, (lsn, kafka_offset)) AS first_op, min(lsn) AS first_lsn,
         count(*) FILTER (WHERE op = 'c') > 0 AS later_insert
  FROM {ENVELOPE_LOG_SQL} WHERE row_id IS NOT NULL GROUP BY 1, 2)
WHERE first_op IN ('u', 'd')
"""

_VERSIONS_SQL = f"""(
  SELECT row_id AS imovel_id, lsn, op, make_timestamp(commit_ms * 1000) AS valid_from,
         CASE WHEN op <> 'd' THEN tipo END AS tipo, CASE WHEN op <> 'd' THEN condominio_id END AS condominio_id,
         CASE WHEN op <> 'd' THEN {amount_sql('valor')} END AS valor, op = 'd' AS is_deleted
  FROM {ENVELOPE_LOG_SQL} WHERE table_name = 'imoveis' AND row_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id, lsn ORDER BY kafka_offset DESC) = 1)"""

PROPERTY_VALUE_HISTORY_SQL = f"""
SELECT imovel_id, lsn, op, valid_from, lead(valid_from) OVER (PARTITION BY imovel_id ORDER BY lsn) AS valid_to,
       tipo, condominio_id, valor, is_deleted
FROM {_VERSIONS_SQL}
"""

PRICE_CHANGE_EVENTS_SQL = f"""
SELECT imovel_id, lsn, valid_from AS changed_at, old_valor, valor AS new_valor,
       CASE WHEN old_valor IS NOT NULL AND valor IS NOT NULL AND old_valor <> 0
            THEN CAST(valor - old_valor AS DOUBLE) / CAST(old_valor AS DOUBLE) * 100 END AS change_pct
FROM (SELECT *, lag(valor) OVER w AS old_valor, row_number() OVER w AS rn
      FROM {_VERSIONS_SQL} WHERE NOT is_deleted WINDOW w AS (PARTITION BY imovel_id ORDER BY lsn))
WHERE rn > 1 AND old_valor IS DISTINCT FROM valor
"""

PROPERTY_VALUE_AT_TRANSACTION_SQL = f"""
WITH ins AS (
  SELECT row_id AS transacao_id, lsn, imovel_id, {amount_sql('valor_transacao')} AS valor_transacao
  FROM {ENVELOPE_LOG_SQL} WHERE table_name = 'transacoes' AND op = 'c' AND row_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id, lsn ORDER BY kafka_offset DESC) = 1
), v AS {_VERSIONS_SQL}
SELECT ins.transacao_id, ins.lsn, ins.imovel_id, ins.valor_transacao,
       (SELECT v.valor FROM v WHERE v.imovel_id = ins.imovel_id AND v.lsn <= ins.lsn ORDER BY v.lsn DESC LIMIT 1) AS property_valor
FROM ins
"""

ORPHANS_AFTER_CHANGES_SQL = f"""
WITH f AS {folded_sql()}, live AS (SELECT * FROM f WHERE op <> 'd'),
rels AS (
  SELECT 'moradores.condominio_id' AS relationship, row_id AS child_id, condominio_id AS missing_id, 'condominios' AS parent FROM live WHERE table_name = 'moradores'
  UNION ALL SELECT 'imoveis.condominio_id', row_id, condominio_id, 'condominios' FROM live WHERE table_name = 'imoveis'
  UNION ALL SELECT 'transacoes.imovel_id', row_id, imovel_id, 'imoveis' FROM live WHERE table_name = 'transacoes'
  UNION ALL SELECT 'transacoes.morador_id', row_id, morador_id, 'moradores' FROM live WHERE table_name = 'transacoes')
SELECT relationship, child_id, missing_id, coalesce(f.op = 'd', false) AS parent_deleted
FROM rels LEFT JOIN f ON f.table_name = rels.parent AND f.row_id = rels.missing_id
WHERE f.row_id IS NULL OR f.op = 'd'
"""
