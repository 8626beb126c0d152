"""Constraint checks and reconciliation against plain Python over the raw tables."""

import base64
import collections
import json
import re

import pyarrow.parquet as pq

from changelake.plans import quality

B64 = re.compile(r"^[A-Za-z0-9+/]*={0,2}$")


def raw(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def current(tables_dir, name, key):
    best = {}
    for r in raw(tables_dir, name):
        k = r[key]
        if k is not None and (k not in best or r["kafka_offset"] > best[k]["kafka_offset"]):
            best[k] = r
    return best


def amount_ok(t):
    if t is None or t == "" or len(t) % 4 or not B64.match(t):
        return False
    try:
        b = base64.b64decode(t, validate=True)
    except ValueError:
        return False
    if not 1 <= len(b) <= 8:
        return False
    return abs(int.from_bytes(b, "big", signed=True)) < 10**15


def date_ok(t):
    return t is not None and re.fullmatch(r"-?[0-9]+", t) is not None and -(2**31) <= int(t) < 2**31


SPEC = {
    "condominios": ("condominio_id", {"condominio_id": None, "nome": 255, "endereco": None}, {}),
    "moradores": ("morador_id", {"morador_id": None, "nome": 255, "condominio_id": None, "data_registro": None}, {"data_registro": date_ok}),
    "imoveis": ("imovel_id", {"imovel_id": None, "tipo": 50, "condominio_id": None, "valor": None}, {"valor": amount_ok}),
    "transacoes": (
        "transacao_id",
        {"transacao_id": None, "imovel_id": None, "morador_id": None, "data_transacao": None, "valor_transacao": None},
        {"data_transacao": date_ok, "valor_transacao": amount_ok},
    ),
}


def test_check_columns(spark, sf001):
    got = {(r[0], r[1], r[2]): r[3] for r in quality.check_columns(spark, sf001).collect()}
    expected = {}
    for table, (key, cols, decoders) in SPEC.items():
        rows = current(sf001, table, key).values()
        for c, limit in cols.items():
            ok = decoders.get(c)
            expected[(table, c, "not_null")] = sum(1 for r in rows if r[c] is None or (ok and not ok(r[c])))
            if limit:
                expected[(table, c, "max_length")] = sum(1 for r in rows if r[c] is not None and len(r[c]) > limit)
            if ok:
                expected[(table, c, "decodable")] = sum(1 for r in rows if r[c] is not None and not ok(r[c]))
    assert len(got) == 23
    assert got == expected


def test_check_primary_key(spark, sf001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in quality.check_primary_key(spark, sf001).collect()}
    expected = {}
    for table, (key, cols, _) in SPEC.items():
        groups = collections.defaultdict(list)
        for r in raw(sf001, table):
            groups[r[key]].append(tuple(r[c] for c in cols))
        for k, versions in groups.items():
            if k is None or len(versions) >= 2:
                expected[(table, k)] = (len(versions), len(set(versions)))
    assert got == expected


def test_check_foreign_keys(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in quality.check_foreign_keys(spark, sf001).collect()}
    cur = {t: current(sf001, t, SPEC[t][0]) for t in SPEC}
    rels = [("moradores", "condominio_id", "condominios"), ("imoveis", "condominio_id", "condominios"),
            ("transacoes", "imovel_id", "imoveis"), ("transacoes", "morador_id", "moradores")]
    expected = {}
    for child, col, parent in rels:
        for k, r in cur[child].items():
            if r[col] is None or r[col] not in cur[parent]:
                expected[(f"{child}.{col}", k)] = r[col]
    assert got == expected


def test_reconcile_counts_law(spark, sf001):
    rows = quality.reconcile_counts(spark, sf001).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["rows_after"] == r["rows_before"] + r["inserted"] - r["deleted"]
    flat = {r["table_name"]: r for r in rows}
    before = {t: len(current(sf001, t, SPEC[t][0])) for t in SPEC}
    assert {t: flat[t]["rows_before"] for t in SPEC} == before


def test_snapshot_diff_agrees_with_reconcile(spark, sf001):
    diff = collections.Counter((r[0], r[2]) for r in quality.snapshot_diff(spark, sf001).collect())
    rec = {r["table_name"]: r for r in quality.reconcile_counts(spark, sf001).collect()}
    for t, r in rec.items():
        assert diff[(t, "inserted")] == r["inserted"]
        assert diff[(t, "deleted")] == r["deleted"]
