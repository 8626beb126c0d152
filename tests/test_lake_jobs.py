"""What the jobs over the whole lake promise: loads, erasure, restated figures, the star schema and replays."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from changelake.plans import changelog, constraints, restated, star
from changelake.sources.readers import kafka_options
from changelake.spec import PROPERTY_CATALOG, Catalog, TableSpec


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files_under(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_accepted_rows_break_no_rule(spark, sf0001, workdir):
    refused = constraints.constraint_safe_load(spark, sf0001, root=workdir)
    accepted = {t.name: spark.read.parquet(f"{workdir}/{t.name}/accepted=true") for t in PROPERTY_CATALOG.tables}
    for spec in PROPERTY_CATALOG.tables:
        again = constraints.judge_rows(accepted[spec.name], spec, accepted)
        assert again.where("problem is not null").isEmpty() and not again.isEmpty()
    assert refused.where("reason = 'foreign_key'").count() > 0


def test_tables_are_loaded_after_their_parents():
    child, parent = (TableSpec(n, "id", (), fk) for n, fk in (("child", (("p", "parent"),)), ("parent", (("boss", "parent"),))))
    assert [t.name for t in constraints.parents_first(Catalog((child, parent)))] == ["parent", "child"]
    with pytest.raises(ValueError, match="circle"):
        constraints.parents_first(Catalog((child, TableSpec("parent", "id", (), (("c", "child"),)))))


def test_no_figure_is_restated_without_later_changes(spark, sf0001):
    last = spark.read.parquet(f"{sf0001}/envelope_feed.parquet").agg(F.max("timestamp")).first()[0]
    assert restated.restated_daily_figures(spark, sf0001, last.replace(tzinfo=dt.UTC) + dt.timedelta(days=400)).isEmpty()


def test_star_schema_keeps_every_transaction(spark, sf0001, workdir):
    facts = star.publish_star_schema(spark, sf0001, root=workdir)
    current = changelog.current_state(spark, sf0001).where("table_name = 'transacoes'")
    assert rows_of(facts.select("transacao_id")) == rows_of(current.select("row_id"))
    dimensions = {t: spark.read.parquet(f"{workdir}/versions/{t}") for t in star.DIMENSIONS}
    with pytest.raises(RuntimeError, match="imoveis has 0 rows"):
        star.check_references(facts, dimensions | {"imoveis": dimensions["imoveis"].limit(0)})
    with pytest.raises(RuntimeError, match="moradores has 2 rows"):
        star.check_references(facts, dimensions | {"moradores": dimensions["moradores"].union(dimensions["moradores"])})


def test_kafka_start_options():
    assert kafka_options("a:1", ["t", "u"])["startingOffsets"] == "earliest"
    opts = kafka_options("a:1,b:2", ["t"], "2024-10-01T00:00:00.0001Z", max_offsets_per_trigger=5, min_partitions=7)
    assert opts == {"kafka.bootstrap.servers": "a:1,b:2", "subscribe": "t", "failOnDataLoss": "true", "startingTimestamp": "1727740800001",
                    "startingOffsetsByTimestampStrategy": "latest", "maxOffsetsPerTrigger": "5", "minPartitions": "7"}
