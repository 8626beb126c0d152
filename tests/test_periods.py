"""Missed daily snapshots, month-end portfolios and the value index, against plain recomputation."""

import datetime as dt
import os

import numpy as np
import pytest
from changelake.plans import backfill, month_ends
from changelake.sources import lake
from changelake.spec import PROPERTY_CATALOG


def test_days_without_rows_have_empty_snapshots(spark, sf0001, workdir):
    report = backfill.backfill_missed_days(spark, sf0001, "1999-01-01", "1999-01-02", root=workdir).collect()
    assert [r.rows for r in report] == [0] * 8
    assert lake.read_snapshot(spark, f"{workdir}/transform", "imoveis", "1999-01-02").count() == 0


def test_days_are_written_without_a_shuffle(spark, workdir):
    """One row lives for 40 days, and changes on the 36th."""
    first, names = dt.date(2024, 3, 1), PROPERTY_CATALOG["condominios"].column_names
    days = [first + dt.timedelta(days=k) for k in range(40)]
    schema = f"table_name string, day date, until date, now struct<kafka_offset: bigint, fields: struct<{', '.join(f'{c}: bigint' for c in names)}>>"
    rows = [("condominios", days[0] - dt.timedelta(days=1), days[35], (5, (1,) * len(names))), ("condominios", days[35], None, (6, (2,) * len(names))),
            ("condominios", days[3], None, None), ("imoveis", days[0], None, (7, (3,) * len(names)))]
    changes = spark.createDataFrame(rows, schema)
    assert "Exchange" not in backfill.rows_of_days(changes, "condominios", days[:3])._jdf.queryExecution().executedPlan().toString()
    backfill.write_days(changes, workdir, "condominios", days[0], days[-1])
    written = spark.read.parquet(f"{workdir}/condominios").select("snapshot_date", "kafka_offset", names[0]).collect()
    assert sorted(map(tuple, written)) == [(day, 5 + (k >= 35), 1 + (k >= 35)) for k, day in enumerate(days)]


def test_value_index_compares_properties_with_themselves(spark):
    draw = np.random.default_rng(5)
    months = [f"2024-{m:02}" for m in range(1, 8)]
    rows = [(p, m, float(round(v, 2))) for p in range(40) for m, v in zip(months, draw.uniform(50, 900, 7), strict=True) if draw.random() < 0.5]
    rows += [(100, "2030-01", 5.0), (100, "2030-02", 6.0)]  # no property links these months to the others
    got = {r.month: r for r in month_ends.value_index(spark.createDataFrame(rows, "imovel_id long, month string, valor double")).collect()}
    equations, ratios = [], []
    for p in range(40):
        own = sorted((months.index(m), v) for q, m, v in rows if q == p)
        for (a, x), (b, y) in zip(own, own[1:]):
            equations.append([(m == b) - (m == a) for m in range(1, 7)])
            ratios.append(np.log(y / x))
    best = np.linalg.lstsq(np.array(equations, dtype=float), np.array(ratios), rcond=None)[0]
    assert np.allclose([got[m].value_index for m in months], 100 * np.exp([0, *best]))
    assert sum(got[m].pairs for m in months) == len(ratios)
    assert (got["2030-02"].value_index, got["2030-02"].properties, got["2030-02"].pairs) == (None, 1, 1)


def test_value_index_of_no_values(spark):
    assert month_ends.value_index(spark.createDataFrame([], "imovel_id long, month string, valor double")).count() == 0
