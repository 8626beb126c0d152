"""Layer jobs: raw -> transform (dated decoded snapshots) -> refined (marts).

Each public function of the form ``f(spark, tables_dir, ...)`` reads the raw
layer from a folder of tables and returns a DataFrame; the ones that publish
also write their layer, under an output root that defaults to a fresh folder on
the shared checkpoint storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import marts as M
from changelake.operators.changes import current_rows, decode_columns
from changelake.plans.sqlparts import (
    CURRENT_CONDOMINIOS_SQL,
    CURRENT_IMOVEIS_SQL,
    CURRENT_MORADORES_SQL,
    CURRENT_TRANSACOES_SQL,
)
from changelake.sources import lake
from changelake.sources.readers import path_exists, read_raw, table_path
from changelake.spec import PROPERTY_CATALOG, TableSpec

DEFAULT_RUN_DATE = dt.date(2024, 6, 1)


def current_decoded(spark: SparkSession, tables_dir: str, table: str | TableSpec) -> DataFrame:
    """Current decoded rows of a raw table: NULL keys dropped, highest ``kafka_offset``
    per key, dates and amounts decoded, landing coordinates dropped."""
    spec = PROPERTY_CATALOG[table] if isinstance(table, str) else table
    cur = current_rows(read_raw(spark, tables_dir, spec), spec)
    return decode_columns(cur.select(*spec.column_names), spec)


def current_wire(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Current raw rows (still wire-encoded), with landing coordinates."""
    spec = PROPERTY_CATALOG[table]
    return current_rows(read_raw(spark, tables_dir, spec), spec)


def transform(spark: SparkSession, tables_dir: str, out_root: str, run_date: dt.date | str,
              tables: list[str] | str | None = None) -> dict[str, str]:
    """Write the run date's decoded snapshot of each raw table present; returns paths by table.

    A table missing from the raw folder is skipped. Rerunning a date replaces only
    that date's snapshot.
    """
    names = [tables] if isinstance(tables, str) else (tables or PROPERTY_CATALOG.names)
    written = {}
    for name in names:
        if not path_exists(spark, table_path(tables_dir, name)):
            continue
        snap = current_decoded(spark, tables_dir, name)
        written[name] = lake.write_snapshot(snap, out_root, name, run_date)
    return written


def transform_snapshot(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                       out_root: str | None = None) -> DataFrame:
    """Decode the raw layer into the run date's snapshots; returns the transactions snapshot."""
    out_root = out_root or lake.new_run_dir(spark, "transform")
    transform(spark, tables_dir, out_root, run_date)
    return lake.read_snapshot(spark, out_root, "transacoes", as_of=run_date)


def _snapshot_of(spark, tables_dir, table, run_date, out_root):
    out_root = out_root or lake.new_run_dir(spark, f"snapshot-{table}")
    transform(spark, tables_dir, out_root, run_date, tables=[table])
    return lake.read_snapshot(spark, out_root, table, as_of=run_date)


def properties_snapshot(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, out_root=None) -> DataFrame:
    """Decoded current snapshot of properties, written under ``snapshot_date=run_date``."""
    return _snapshot_of(spark, tables_dir, "imoveis", run_date, out_root)


def residents_snapshot(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, out_root=None) -> DataFrame:
    """Decoded current snapshot of residents, written under ``snapshot_date=run_date``."""
    return _snapshot_of(spark, tables_dir, "moradores", run_date, out_root)


def condominiums_snapshot(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, out_root=None) -> DataFrame:
    """Current snapshot of building complexes, written under ``snapshot_date=run_date``."""
    return _snapshot_of(spark, tables_dir, "condominios", run_date, out_root)


def refine(spark: SparkSession, snapshot_root: str, refined_root: str, as_of=None) -> dict[str, str]:
    """Build the three marts from exactly one snapshot date and replace them in one step.

    Errors propagate: a failed read or write fails the job.
    """
    tx = lake.read_snapshot(spark, snapshot_root, "transacoes", as_of=as_of)
    props = lake.read_snapshot(spark, snapshot_root, "imoveis", as_of=as_of)
    return lake.publish_marts(M.refine(tx, props), refined_root)


def read_marts(spark: SparkSession, refined_root: str) -> dict[str, DataFrame]:
    names = (M.MART_TRANSACTIONS_BY_CONDOMINIUM, M.MART_VALUE_BY_RESIDENT, M.MART_DAILY_BY_PROPERTY_TYPE)
    return {n: lake.read_mart(spark, refined_root, n) for n in names}


def refine_marts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, root: str | None = None) -> DataFrame:
    """Snapshot transactions and properties, publish the three marts, return them stacked."""
    root = root or lake.new_run_dir(spark, "refine")
    transform(spark, tables_dir, f"{root}/transform", run_date, tables=["transacoes", "imoveis"])
    refine(spark, f"{root}/transform", f"{root}/refined", as_of=run_date)
    return M.stacked_marts(read_marts(spark, f"{root}/refined"))


def _publish_one(spark, tables_dir, mart_name, build, root):
    root = root or lake.new_run_dir(spark, mart_name)
    df = build(current_decoded(spark, tables_dir, "transacoes"), current_decoded(spark, tables_dir, "imoveis"))
    lake.publish_marts({mart_name: df}, root)
    return lake.read_mart(spark, root, mart_name)


def daily_by_property_type(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Amount and count of current transactions per day and exact property type; replaces its mart."""
    return _publish_one(spark, tables_dir, M.MART_DAILY_BY_PROPERTY_TYPE, M.daily_by_property_type, root)


def transactions_by_condominium(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current transactions counted per building complex of their property; replaces its mart."""
    return _publish_one(spark, tables_dir, M.MART_TRANSACTIONS_BY_CONDOMINIUM, M.transactions_by_condominium, root)


def value_by_resident(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Total current transaction amount per resident; replaces its mart."""
    df = _publish_one(spark, tables_dir, M.MART_VALUE_BY_RESIDENT, lambda tx, _p: M.value_by_resident(tx), root)
    return df.select("morador_id", "valor_total_transacoes")


# What the mart jobs return, stated in DuckDB SQL over the raw tables.
DAILY_BY_PROPERTY_TYPE_SQL = f"""
SELECT strftime(t.data_transacao, '%Y-%m-%d') AS data_transacao, p.tipo,
       CAST(sum(t.valor_transacao) AS DECIMAL(25,2)) AS valor_total_diario,
       count(*) AS total_transacoes_diarias
FROM {CURRENT_TRANSACOES_SQL} t JOIN {CURRENT_IMOVEIS_SQL} p ON t.imovel_id = p.imovel_id
GROUP BY 1, 2
"""

TRANSACTIONS_BY_CONDOMINIUM_SQL = f"""
SELECT p.condominio_id, count(t.transacao_id) AS total_transacoes_por_condominio
FROM {CURRENT_TRANSACOES_SQL} t JOIN {CURRENT_IMOVEIS_SQL} p ON t.imovel_id = p.imovel_id
GROUP BY 1
"""

VALUE_BY_RESIDENT_SQL = f"""
SELECT morador_id, CAST(sum(valor_transacao) AS DECIMAL(25,2)) AS valor_total_transacoes
FROM {CURRENT_TRANSACOES_SQL} GROUP BY 1
"""

TRANSFORM_SNAPSHOT_SQL = f"""
SELECT *, DATE '{DEFAULT_RUN_DATE.isoformat()}' AS snapshot_date FROM {CURRENT_TRANSACOES_SQL}
"""

PROPERTIES_SNAPSHOT_SQL = f"""
SELECT *, DATE '{DEFAULT_RUN_DATE.isoformat()}' AS snapshot_date FROM {CURRENT_IMOVEIS_SQL}
"""

RESIDENTS_SNAPSHOT_SQL = f"""
SELECT *, DATE '{DEFAULT_RUN_DATE.isoformat()}' AS snapshot_date FROM {CURRENT_MORADORES_SQL}
"""

CONDOMINIUMS_SNAPSHOT_SQL = f"""
SELECT *, DATE '{DEFAULT_RUN_DATE.isoformat()}' AS snapshot_date FROM {CURRENT_CONDOMINIOS_SQL}
"""

REFINE_MARTS_SQL = f"""
WITH t AS {CURRENT_TRANSACOES_SQL}, p AS {CURRENT_IMOVEIS_SQL}
SELECT 'transacoes_por_condominio' AS mart, p.condominio_id, CAST(NULL AS BIGINT) AS morador_id,
       CAST(NULL AS VARCHAR) AS data_transacao, CAST(NULL AS VARCHAR) AS tipo,
       CAST(NULL AS DECIMAL(25,2)) AS total_amount, count(*) AS total_count
FROM t JOIN p ON t.imovel_id = p.imovel_id GROUP BY p.condominio_id
UNION ALL
SELECT 'valor_total_por_morador', NULL, morador_id, NULL, NULL, CAST(sum(valor_transacao) AS DECIMAL(25,2)), count(*)
FROM t GROUP BY morador_id
UNION ALL
SELECT 'transacoes_diarias_por_tipo', NULL, NULL, strftime(t.data_transacao, '%Y-%m-%d'), p.tipo,
       CAST(sum(t.valor_transacao) AS DECIMAL(25,2)), count(*)
FROM t JOIN p ON t.imovel_id = p.imovel_id GROUP BY 4, 5
"""
