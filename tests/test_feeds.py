"""Feed jobs against straightforward Python versions over the same rows."""

import base64
import collections
import datetime as dt
import decimal
import json

import pyarrow.parquet as pq
import pytest

from changelake.plans import feeds

TOPICS = {f"source.public.{t}" for t in ("condominios", "moradores", "imoveis", "transacoes")}
ENV_TOPICS = {f"dbserver1.public.{t}" for t in ("condominios", "moradores", "imoveis", "transacoes")}
UTC = dt.timezone.utc


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def as_object(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, json.JSONDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def distinct(rs, coords=("topic", "partition", "offset")):
    seen = {}
    for r in rs:
        seen.setdefault(tuple(r[c] for c in coords), r)
    return list(seen.values())


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


def test_ingest_metrics(spark, tables):
    got = {r["topic"]: r.asDict() for r in feeds.ingest_metrics(spark, tables).collect()}
    allrows = rows(tables, "change_feed") + rows(tables, "envelope_feed")
    by_topic = collections.defaultdict(list)
    for r in allrows:
        by_topic[r["topic"]].append(r)
    assert set(got) == set(by_topic)
    for topic, rs in by_topic.items():
        g = got[topic]
        assert g["messages"] == len(rs)
        assert g["distinct_messages"] == len({(r["partition"], r["offset"]) for r in rs})
        assert g["tombstones"] == sum(r["value"] is None for r in rs)
        assert g["malformed"] == sum(r["value"] is not None and as_object(r["value"]) is None for r in rs)
        assert g["min_offset"] == min(r["offset"] for r in rs)
        assert g["max_offset"] == max(r["offset"] for r in rs)


def test_hot_key_profile(spark, tables):
    got = [(r["topic"], r["rank"], bytes(r["key"]), r["messages"]) for r in feeds.hot_key_profile(spark, tables).collect()]
    expected = []
    msgs = [r for r in distinct(rows(tables, "change_feed") + rows(tables, "envelope_feed")) if r["key"] is not None]
    per_topic = collections.defaultdict(collections.Counter)
    for r in msgs:
        per_topic[r["topic"]][bytes(r["key"])] += 1
    for topic, counts in per_topic.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected += [(topic, i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    assert sorted(got) == sorted(expected)


def test_late_message_report(spark, tables):
    got = {(r["topic"], r["partition"], r["offset"]): r["lateness_seconds"] for r in feeds.late_message_report(spark, tables).collect()}
    msgs = sorted(distinct(rows(tables, "change_feed")), key=lambda r: (r["topic"], r["partition"], r["offset"]))
    expected = {}
    high = {}
    for r in msgs:
        k = (r["topic"], r["partition"])
        ts = naive(r["timestamp"])
        if k in high and (high[k] - ts).total_seconds() > 3600:
            expected[(r["topic"], r["partition"], r["offset"])] = int((high[k] - ts).total_seconds() // 1)
        high[k] = max(high.get(k, ts), ts)
    assert got == expected


def test_compacted_topic_view(spark, tables):
    got = {(r["topic"], bytes(r["key"])): r["offset"] for r in feeds.compacted_topic_view(spark, tables).collect()}
    latest = {}
    for r in rows(tables, "change_feed"):
        if r["key"] is None:
            continue
        k = (r["topic"], bytes(r["key"]))
        if k not in latest or r["offset"] > latest[k]["offset"]:
            latest[k] = r
    assert got == {k: r["offset"] for k, r in latest.items() if r["value"] is not None}


DECLARED = {
    "condominios": {"condominio_id": "int", "nome": "str", "endereco": "str"},
    "moradores": {"morador_id": "int", "nome": "str", "condominio_id": "int", "data_registro": "int"},
    "imoveis": {"imovel_id": "int", "tipo": "str", "condominio_id": "int", "valor": "str"},
    "transacoes": {"transacao_id": "int", "imovel_id": "int", "morador_id": "int", "data_transacao": "int", "valor_transacao": "str"},
}


def test_schema_drift_report(spark, tables):
    got = {(r["topic"], r["field"], r["issue"]): r["messages"] for r in feeds.schema_drift_report(spark, tables).collect()}
    expected = collections.Counter()
    for r in distinct(rows(tables, "change_feed")):
        obj = as_object(r["value"]) if r["topic"] in TOPICS else None
        if obj is None:
            continue
        declared = DECLARED[r["topic"].split(".")[-1]]
        for f, kind in declared.items():
            if f not in obj:
                expected[(r["topic"], f, "missing")] += 1
            elif obj[f] is not None:
                ok = isinstance(obj[f], int) and not isinstance(obj[f], bool) if kind == "int" else isinstance(obj[f], str)
                if not ok:
                    expected[(r["topic"], f, "wrong_type")] += 1
        for f in obj:
            if f not in declared:
                expected[(r["topic"], f, "extra")] += 1
    assert got == dict(expected)


def test_backdated_transactions(spark, tables):
    got = {(r["kafka_partition"], r["kafka_offset"]): r["days_back"] for r in feeds.backdated_transactions(spark, tables).collect()}
    expected = {}
    for r in distinct(rows(tables, "change_feed")):
        obj = as_object(r["value"]) if r["topic"] == "source.public.transacoes" else None
        if obj is None:
            continue
        d = obj.get("data_transacao")
        if isinstance(d, str) and d.lstrip("-").isdigit():
            d = int(d)
        if not isinstance(d, int) or isinstance(d, bool):
            continue
        days = (naive(r["timestamp"]).date() - (dt.date(1970, 1, 1) + dt.timedelta(days=d))).days
        if days > 30:
            expected[(r["partition"], r["offset"])] = days
    assert got == expected


def test_append_with_serial_keys(spark, tables):
    got = sorted((r["kafka_offset"], r["kafka_partition"], r["new_id"]) for r in feeds.append_with_serial_keys(spark, tables).collect())
    top = max(r["transacao_id"] for r in rows(tables, "transacoes") if r["transacao_id"] is not None)
    new = sorted(
        (r["offset"], r["partition"])
        for r in distinct(rows(tables, "change_feed"))
        if r["topic"] == "source.public.transacoes" and as_object(r["value"]) is not None
    )
    assert got == [(o, p, top + i + 1) for i, (o, p) in enumerate(new)]


def test_dedupe_redelivered(spark, tables):
    got = {(r["topic"], r["first_partition"], r["first_offset"]): r["copies"] for r in feeds.dedupe_redelivered(spark, tables).collect()}
    groups = collections.defaultdict(set)
    for r in rows(tables, "envelope_feed"):
        obj = as_object(r["value"]) if r["topic"] in ENV_TOPICS else None
        if obj is None or obj.get("op") not in ("r", "c", "u", "d"):
            continue
        groups[(r["topic"], bytes(r["value"]))].add((r["offset"], r["partition"]))
    expected = {}
    for (topic, _), coords in groups.items():
        if len(coords) >= 2:
            off, part = min(coords)
            expected[(topic, part, off)] = len(coords)
    assert got == expected


def test_capture_gaps(spark, tables):
    got = sorted((r["gap_seconds"],) for r in feeds.capture_gaps(spark, tables).collect())
    times = set()
    for r in rows(tables, "envelope_feed"):
        obj = as_object(r["value"]) if r["topic"] in ENV_TOPICS else None
        if obj is not None and obj.get("op") in ("c", "u", "d") and isinstance(obj.get("ts_ms"), int):
            times.add(obj["ts_ms"])
    times = sorted(times)
    expected = sorted(((b - a) // 1000,) for a, b in zip(times, times[1:]) if b - a > 3600 * 1000)
    assert got == expected


def test_unwrap_changes_keeps_after_objects(spark, tables):
    got = collections.Counter(
        (r["topic"], r["kafka_offset"], json.dumps(json.loads(bytes(r["flat_value"])), sort_keys=True))
        for r in feeds.unwrap_changes(spark, tables).collect()
    )
    expected = collections.Counter()
    for r in rows(tables, "envelope_feed"):
        obj = as_object(r["value"]) if r["topic"] in ENV_TOPICS else None
        if obj is not None and obj.get("op") in ("r", "c", "u"):
            expected[(r["topic"], r["offset"], json.dumps(obj["after"], sort_keys=True))] += 1
    assert got == expected


def test_unwrap_keeps_field_order(spark, tables):
    for r in feeds.unwrap_changes(spark, tables).limit(50).collect():
        value = bytes(r["flat_value"]).decode()
        assert value == json.dumps(json.loads(value), separators=(",", ":"), ensure_ascii=False)
        keys = list(json.loads(value))
        table = r["topic"].split(".")[-1]
        assert keys == list(DECLARED[table])


def test_include_tables(spark, tables):
    got = feeds.include_tables(spark, tables).count()
    expected = 0
    for r in rows(tables, "envelope_feed"):
        obj = as_object(r["value"])
        src = obj.get("source") if obj else None
        if isinstance(src, dict) and f"{src.get('schema')}.{src.get('table')}" in ("public.imoveis", "public.transacoes"):
            expected += 1
    assert got == expected


def test_backfill_round_trip(spark, tables):
    from changelake.plans.layers import current_decoded

    msgs = {r["transacao_id"]: r for r in feeds.backfill_as_changes(spark, tables).collect()}
    current = {r["transacao_id"]: r for r in current_decoded(spark, tables, "transacoes").collect()}
    assert set(msgs) == set(current)
    for k, m in msgs.items():
        body = json.loads(bytes(m["value"]))
        assert list(body) == ["transacao_id", "imovel_id", "morador_id", "data_transacao", "valor_transacao"]
        assert bytes(m["key"]) == f'{{"transacao_id":{k}}}'.encode()
        row = current[k]
        day = body["data_transacao"]
        assert (None if day is None else dt.date(1970, 1, 1) + dt.timedelta(days=day)) == row["data_transacao"]
        amount = body["valor_transacao"]
        decoded = None if amount is None else decimal.Decimal(
            int.from_bytes(base64.b64decode(amount), "big", signed=True)
        ).scaleb(-2)
        assert decoded == row["valor_transacao"]
        assert body["imovel_id"] == row["imovel_id"] and body["morador_id"] == row["morador_id"]


def test_quarantine_reasons(spark, tables):
    got = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["reason"] for r in feeds.quarantine_bad_messages(spark, tables).collect()}
    expected = {}
    known = TOPICS | ENV_TOPICS
    for r in distinct(rows(tables, "change_feed") + rows(tables, "envelope_feed")):
        if r["topic"].startswith("__debezium-heartbeat"):
            continue
        key = (r["topic"], r["partition"], r["offset"])
        if r["topic"] not in known:
            expected[key] = "unknown_topic"
        elif r["value"] is None:
            expected[key] = "tombstone"
        elif as_object(r["value"]) is None:
            expected[key] = "malformed"
    assert got == expected
