"""Approximate jobs against exact answers: rank error within 1%, distinct-count error within 5%."""

import bisect
import collections
import json

import pyarrow.parquet as pq

from changelake.plans import analytics, feeds
from changelake.plans.layers import current_decoded


def rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    slack = tolerance * n + 1
    return lo - slack <= target <= hi + slack


def test_amount_quartiles_by_type(spark, sf001):
    tx = {r["transacao_id"]: r for r in current_decoded(spark, sf001, "transacoes").collect()}
    props = {r["imovel_id"]: r for r in current_decoded(spark, sf001, "imoveis").collect()}
    groups = collections.defaultdict(list)
    for r in tx.values():
        p = props.get(r["imovel_id"])
        if p is not None and r["valor_transacao"] is not None:
            groups[p["tipo"]].append(r["valor_transacao"])
    got = {r["tipo"]: r for r in analytics.approx_amount_quantiles_by_type(spark, sf001).collect()}
    assert set(got) == set(groups)
    for tipo, values in groups.items():
        values.sort()
        assert got[tipo]["transactions"] == len(values)
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert rank_ok(values, got[tipo][name], q), (tipo, name)


def test_distinct_residents_by_condominium(spark, sf001):
    tx = current_decoded(spark, sf001, "transacoes").collect()
    props = {r["imovel_id"]: r["condominio_id"] for r in current_decoded(spark, sf001, "imoveis").collect()}
    residents = collections.defaultdict(set)
    counts = collections.Counter()
    for r in tx:
        if r["imovel_id"] in props:
            condo = props[r["imovel_id"]]
            counts[condo] += 1
            if r["morador_id"] is not None:
                residents[condo].add(r["morador_id"])
    got = {r["condominio_id"]: r for r in analytics.approx_distinct_residents_by_condominium(spark, sf001).collect()}
    assert set(got) == set(counts)
    for condo, n in counts.items():
        assert got[condo]["transactions"] == n
        exact = len(residents[condo])
        assert abs(got[condo]["residents"] - exact) <= 0.05 * exact


def test_change_lag_percentiles(spark, sf001):
    lags = collections.defaultdict(dict)
    for r in pq.read_table(f"{sf001}/envelope_feed.parquet").to_pylist():
        if not r["topic"].startswith("dbserver1.public.") or r["value"] is None:
            continue
        try:
            body = json.loads(r["value"])
        except ValueError:
            continue
        if not isinstance(body, dict) or body.get("op") not in ("c", "u", "d"):
            continue
        src = body.get("source") or {}
        key = (r["key"], src.get("lsn"))
        lags[src.get("table")][key] = body["ts_ms"] - src["ts_ms"]
    got = {r["table_name"]: r for r in feeds.change_lag_percentiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for table, by_change in lags.items():
        values = sorted(by_change.values())
        assert got[table]["changes"] == len(values)
        assert got[table]["max_ms"] == values[-1]
        for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert rank_ok(values, got[table][name], q), (table, name)
