"""Folding change envelopes: hand-made messages with the awkward cases."""

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from changelake.operators.changes import current_state, decode_columns, envelope_changes, flat_rows
from changelake.plans.changelog import STATE_COLUMNS
from changelake.spec import PROPERTY_CATALOG
from changelake.streaming.state import fold_backlog, latest_state

KEYS = {"condominios": "condominio_id", "moradores": "morador_id", "imoveis": "imovel_id", "transacoes": "transacao_id"}
BASE_TS = dt.datetime(2024, 6, 1)


def envelope(table, op, key, lsn, offset, after=None, day=0):
    """A made-up change envelope in the connector's shape."""
    k = KEYS[table]
    before = {k: key} if op == "d" else None
    body = {
        "before": before,
        "after": None if op == "d" else {k: key, **(after or {})},
        "source": {"ts_ms": 1717200000000 + lsn, "schema": "public", "table": table, "lsn": lsn, "txId": None},
        "op": op,
        "ts_ms": 1717200000500 + lsn,
        "transaction": None,
    }
    return (
        json.dumps({k: key}).encode(),
        json.dumps(body).encode(),
        f"dbserver1.public.{table}",
        0,
        offset,
        BASE_TS + dt.timedelta(days=day),
    )


FEED_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def messages():
    im = "imoveis"
    return [
        envelope(im, "r", 1, 10, 1, {"tipo": "Casa", "condominio_id": 1, "valor": "AhMZnQ=="}, day=0),
        envelope(im, "u", 1, 20, 2, {"tipo": "Casa", "condominio_id": 1, "valor": "/w=="}, day=1),
        # redelivered copy of the same change at a new offset
        envelope(im, "u", 1, 20, 3, {"tipo": "Casa", "condominio_id": 1, "valor": "/w=="}, day=1),
        envelope(im, "c", 2, 30, 4, {"tipo": "Loja", "condominio_id": 2, "valor": "AA=="}, day=1),
        envelope(im, "d", 2, 40, 5, day=2),
        # an older update arriving after the delete must not revive the key
        envelope(im, "u", 2, 35, 6, {"tipo": "Loja", "condominio_id": 9, "valor": "AQ=="}, day=3),
        envelope(im, "c", 3, 50, 7, {"tipo": "Terreno", "condominio_id": 3, "valor": None}, day=3),
        envelope(im, "d", 3, 60, 8, day=4),
        envelope(im, "c", 3, 70, 9, {"tipo": "Terreno", "condominio_id": 4, "valor": "AQA="}, day=5),
        # update of a key never inserted
        envelope(im, "u", 4, 80, 10, {"tipo": "Sala", "condominio_id": 5, "valor": "fw=="}, day=5),
        envelope("transacoes", "c", 7, 90, 11, {"imovel_id": 1, "morador_id": 3, "data_transacao": 19939, "valor_transacao": "AQ=="}, day=6),
        # key-only delete of a transaction
        envelope("transacoes", "d", 8, 95, 12, day=6),
        # tombstone and malformed body
        (b'{"imovel_id":2}', None, "dbserver1.public.imoveis", 0, 13, BASE_TS),
        (b'{"imovel_id":5}', b'{"before":', "dbserver1.public.imoveis", 0, 14, BASE_TS),
    ]


@pytest.fixture()
def log(spark):
    return envelope_changes(spark.createDataFrame(messages(), FEED_SCHEMA), PROPERTY_CATALOG)


def test_current_state_semantics(spark, log):
    state = decode_columns(current_state(log), PROPERTY_CATALOG)
    got = {(r["table_name"], r["row_id"]): r for r in state.collect()}
    assert set(got) == {("imoveis", 1), ("imoveis", 3), ("imoveis", 4), ("transacoes", 7)}
    assert got[("imoveis", 1)]["valor"] == decimal.Decimal("-0.01")
    assert got[("imoveis", 1)]["kafka_offset"] == 3
    assert got[("imoveis", 3)]["condominio_id"] == 4
    assert got[("transacoes", 7)]["data_transacao"] == dt.date(2024, 8, 4)
    assert got[("transacoes", 7)]["nome"] is None


def test_delete_markers_keep_deleted_keys_out(spark, log):
    full = current_state(log, include_deletes=True)
    ops = {(r["table_name"], r["row_id"]): r["op"] for r in full.collect()}
    assert ops[("imoveis", 2)] == "d"
    assert ops[("transacoes", 8)] == "d"


@pytest.mark.parametrize("days_per_batch", [1, 2, 7])
@pytest.mark.parametrize("base_every", [1, 2, 32])
def test_incremental_fold_equals_full_fold(spark, log, workdir, days_per_batch, base_every):
    batched = log.withColumn("_v", (F.datediff(F.to_date("kafka_timestamp"), F.lit(BASE_TS.date())) / days_per_batch).cast("int") + 1)
    root = f"{workdir}/state"
    fold_backlog(spark, root, batched, "_v", ["table_name", "row_id"], ["lsn", "kafka_offset"], base_every=base_every)
    # processing the same batches again changes nothing
    fold_backlog(spark, root, batched, "_v", ["table_name", "row_id"], ["lsn", "kafka_offset"], base_every=base_every)
    inc = latest_state(spark, root, ["table_name", "row_id"], ["lsn", "kafka_offset"]).drop("_v")
    full = current_state(log, include_deletes=True)
    cols = ["table_name", "row_id", "lsn", "kafka_offset", "op", *STATE_COLUMNS]
    assert sorted(map(tuple, inc.select(cols).collect())) == sorted(map(tuple, full.select(cols).collect()))


def test_replayed_batch_leaves_state_unchanged(spark, log, workdir):
    from changelake.streaming.state import fold_into_state

    root = f"{workdir}/state"
    keys, order = ["table_name", "row_id"], ["lsn", "kafka_offset"]
    first = log.where(F.col("kafka_offset") <= 6)
    second = log.where(F.col("kafka_offset") > 6)
    fold_into_state(spark, root, 1, first, keys, order)
    fold_into_state(spark, root, 2, second, keys, order)
    before = sorted(map(tuple, latest_state(spark, root, keys, order).collect()))
    fold_into_state(spark, root, 2, second, keys, order)
    after = sorted(map(tuple, latest_state(spark, root, keys, order).collect()))
    assert before == after


def test_flat_rows_types_and_masking(spark):
    # Made-up flat messages: a number in a text field, a string in an id field,
    # an extra field, a field of another table, a missing field.
    msgs = [
        (b'{"transacao_id":1}', b'{"transacao_id":1,"imovel_id":"287","morador_id":5,"data_transacao":19939,"valor_transacao":"AQ==","observacao":"x","nome":"n"}', "source.public.transacoes", 0, 1, BASE_TS),
        (b'{"condominio_id":2}', b'{"condominio_id":2,"nome":12345}', "source.public.condominios", 0, 2, BASE_TS),
        (b'{"x":1}', b'{"x":1}', "source.public.auditoria", 0, 3, BASE_TS),
        (b'{"imovel_id":3}', None, "source.public.imoveis", 0, 4, BASE_TS),
        (b'{"imovel_id":4}', b"{}}", "source.public.imoveis", 0, 5, BASE_TS),
    ]
    got = {r["kafka_offset"]: r for r in flat_rows(spark.createDataFrame(msgs, FEED_SCHEMA), PROPERTY_CATALOG).collect()}
    assert set(got) == {1, 2}
    assert got[1]["imovel_id"] is None and got[1]["morador_id"] == 5
    assert got[1]["data_transacao"] == "19939"
    assert got[1]["nome"] is None
    assert got[2]["nome"] == "12345" and got[2]["endereco"] is None


def test_incremental_fold_resumes_after_a_stop(spark, log, workdir):
    batched = log.withColumn("_v", F.datediff(F.to_date("kafka_timestamp"), F.lit(BASE_TS.date())) + 1)
    root = f"{workdir}/state"
    keys, order = ["table_name", "row_id"], ["lsn", "kafka_offset"]
    # the first run stops after the first three days
    first = fold_backlog(spark, root, batched.where(F.col("_v") <= 3), "_v", keys, order, base_every=2)
    rest = fold_backlog(spark, root, batched, "_v", keys, order, base_every=2)
    assert set(first).isdisjoint(rest)
    inc = latest_state(spark, root, keys, order).drop("_v")
    full = current_state(log, include_deletes=True)
    cols = ["table_name", "row_id", "lsn", "kafka_offset", "op", *STATE_COLUMNS]
    assert sorted(map(tuple, inc.select(cols).collect())) == sorted(map(tuple, full.select(cols).collect()))
