"""Event-time jobs on hand-made envelopes that arrive over several micro-batches."""

import datetime as dt
import decimal
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from changelake.streaming import transactions as whole

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
EPOCH = dt.datetime(1970, 1, 1)


def envelope(table, op, key, lsn, commit, offset, after=None, tx=None):
    """A made-up change envelope; ``commit`` is the commit time (naive UTC)."""
    keys = {"imoveis": "imovel_id", "transacoes": "transacao_id"}
    ms = int((commit - EPOCH).total_seconds() * 1000)
    body = {
        "before": {keys[table]: key} if op == "d" else None,
        "after": None if op == "d" else {keys[table]: key, **(after or {})},
        "source": {"ts_ms": ms, "schema": "public", "table": table, "lsn": lsn, "txId": None if tx is None else int(tx["id"].split(":")[0])},
        "op": op,
        "ts_ms": ms + 100,
        "transaction": tx,
    }
    return (json.dumps({keys[table]: key}).encode(), json.dumps(body).encode(), f"dbserver1.public.{table}", 0, offset, commit)


ARROW_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
    ]
)


def end_marker(tx_id, count, offset):
    """A made-up marker that ends a source transaction of ``count`` changes."""
    body = {"status": "END", "id": f"{tx_id}:999", "ts_ms": 1, "event_count": count, "data_collections": []}
    return (b"{}", json.dumps(body).encode(), "dbserver1.transaction", 0, offset, dt.datetime(2024, 6, 1))


def write_files(feeds_dir, batches, name="envelope_feed", first=0):
    """One Parquet file per micro-batch, in the order given (increasing modification times)."""
    folder = f"{feeds_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, first):
        cols = list(zip(*rows))
        stamped = [t.replace(tzinfo=dt.timezone.utc) for t in cols[5]]
        table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip([*cols[:5], stamped], ARROW_SCHEMA)], schema=ARROW_SCHEMA)
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def tx_row(key, lsn, day, offset, amount="AQ=="):
    return envelope(
        "transacoes", "c", key, lsn, dt.datetime(2024, 6, day, 12), offset,
        {"imovel_id": 1, "morador_id": 1, "data_transacao": 19900, "valor_transacao": amount},
    )


def test_transactions_wait_for_their_end(spark, workdir):
    """Changes, their copies and the markers arrive in any order over several micro-batches."""
    t = dt.datetime(2024, 6, 1)
    tx = lambda n, lsn, k: {"id": f"{n}:{lsn}", "total_order": k, "data_collection_order": k}
    kind = lambda name: {"tipo": name, "condominio_id": 1, "valor": "AQ=="}
    first, second = envelope("imoveis", "c", 1, 5, t, 1, kind("Casa"), tx(7, 5, 1)), envelope("imoveis", "c", 2, 6, t, 2, kind("Casa"), tx(7, 6, 2))
    batches = [[first], [first], [second], [envelope("imoveis", "c", 1, 5, t, 9, kind("Casa"), tx(7, 5, 1))], [envelope("imoveis", "u", 2, 8, t, 10, kind("Loja"), tx(8, 8, 1))]]
    markers = [[end_marker(7, 2, 1)], [end_marker(5, 0, 2)], [end_marker(7, 2, 3)], [end_marker(8, 2, 4)]]
    seen = []
    for n, rows in enumerate(batches):
        feeds = f"{workdir}/feeds"
        write_files(feeds, [rows], first=n)
        write_files(feeds, [markers[n]] if n < len(markers) else [], "transaction_feed", first=n)
        state = whole.stream_whole_transactions(spark, feeds, root=f"{workdir}/state")
        seen.append({r["row_id"]: (r["tipo"], r["kafka_offset"]) for r in state.collect()})
    complete = {1: ("Casa", 1), 2: ("Casa", 2)}
    assert seen == [{}, {}, complete, {**complete, 1: ("Casa", 9)}, {**complete, 1: ("Casa", 9)}]
