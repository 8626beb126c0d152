"""Dated snapshots, marts and the layer jobs."""

import datetime as dt
import os

import pytest

from changelake.plans import layers
from changelake.sources import lake


def test_snapshot_dates_reruns_and_empty_days(spark, workdir):
    root = f"{workdir}/t"
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, v string")
    b = spark.createDataFrame([(3, "z")], "id bigint, v string")
    lake.write_snapshot(a, root, "t", "2024-06-01")
    lake.write_snapshot(b, root, "t", "2024-06-02")
    assert lake.read_snapshot(spark, root, "t").count() == 1
    assert lake.read_snapshot(spark, root, "t", as_of="2024-06-01").count() == 2
    # a rerun of a date replaces only that date
    lake.write_snapshot(b, root, "t", "2024-06-01")
    assert sorted(r.id for r in lake.read_snapshot(spark, root, "t", as_of="2024-06-01").collect()) == [3]
    # an empty snapshot is read as empty, not as the day before
    lake.write_snapshot(a.limit(0), root, "t", "2024-06-03")
    assert lake.read_snapshot(spark, root, "t").count() == 0
    assert lake.snapshot_dates(spark, root, "t") == [dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 3)]
    with pytest.raises(FileNotFoundError):
        lake.read_snapshot(spark, root, "t", as_of="2024-05-31")


def test_transform_skips_missing_tables_and_drops_coordinates(spark, sf0001, workdir):
    written = layers.transform(spark, sf0001, f"{workdir}/tr", "2024-06-01", tables=["transacoes", "no_such_table"])
    assert list(written) == ["transacoes"]
    snap = lake.read_snapshot(spark, f"{workdir}/tr", "transacoes")
    assert snap.columns == ["transacao_id", "imovel_id", "morador_id", "data_transacao", "valor_transacao", "snapshot_date"]
    assert snap.select("transacao_id").distinct().count() == snap.count()


def test_refine_reads_exactly_one_snapshot(spark, sf0001, workdir):
    root = f"{workdir}/r"
    layers.transform(spark, sf0001, f"{root}/transform", "2024-06-01", tables=["transacoes", "imoveis"])
    layers.transform(spark, sf0001, f"{root}/transform", "2024-06-02", tables=["transacoes", "imoveis"])
    layers.refine(spark, f"{root}/transform", f"{root}/refined")
    marts = layers.read_marts(spark, f"{root}/refined")
    once = layers.daily_by_property_type(spark, sf0001)
    assert marts["transacoes_diarias_por_tipo"].count() == once.count()
    assert sorted(os.listdir(f"{root}/refined/marts/version=0")) == ["transacoes_diarias_por_tipo", "transacoes_por_condominio", "valor_total_por_morador"]


def test_refine_raises_without_snapshot(spark, workdir):
    with pytest.raises(FileNotFoundError):
        layers.refine(spark, f"{workdir}/nothing", f"{workdir}/refined")
