"""A star schema for reporting: transactions tied to the versions of their dimensions valid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.codecs import millis_to_timestamp
from changelake.operators import sequence
from changelake.operators.changes import decode_columns, latest_per_key
from changelake.plans.changelog import change_log, decoded_state
from changelake.plans.sqlparts import ENVELOPE_LOG_SQL, amount_sql, date_sql, folded_sql
from changelake.sources import lake
from changelake.spec import PROPERTY_CATALOG

#: Dimension tables and the fact's column that refers to a version of each.
DIMENSIONS = {"imoveis": "property_lsn", "moradores": "resident_lsn", "condominios": "condominium_lsn"}
FACTS = "transactions"


def versions_of(log: DataFrame, table: str) -> DataFrame:
    """One row per key and log position of a table, valid until the key's next version."""
    spec = PROPERTY_CATALOG[table]
    own = log.where((F.col("table_name") == table) & F.col("row_id").isNotNull())
    one = decode_columns(latest_per_key(own, ["row_id", "lsn"], ["kafka_offset"]), spec).withColumn("valid_from", millis_to_timestamp("commit_ms"))
    fields = [F.when(F.col("op") != "d", F.col(c)).alias(c) for c in spec.column_names if c != spec.key]
    one = one.select(F.col("row_id").alias(spec.key), "lsn", "valid_from", (F.col("op") == "d").alias("is_deleted"), *fields)
    return sequence.next_value(one, [spec.key], "lsn", "valid_from", "valid_to")


def version_at(facts: DataFrame, versions: DataFrame, key: str, lsn: str, take: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lsn`` and the columns ``take`` of the version of ``key`` valid at each fact's own log position.

    NULL where there is none or it is a delete; every fact stays, once.
    """
    offered = versions.select(key, "lsn", F.struct("lsn", "is_deleted", *take).alias("version"))
    found = sequence.asof_lookup(facts, offered, key, "lsn", "version", "version")
    valid = ~F.col("version.is_deleted")
    return found.select(*facts.columns, F.when(valid, F.col("version.lsn")).alias(lsn), *[F.when(valid, F.col(f"version.{c}")).alias(c) for c in take])


def check_references(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise unless every version that a fact names is in its dimension exactly once."""
    for table, lsn in DIMENSIONS.items():
        key = PROPERTY_CATALOG[table].key
        named = facts.where(F.col(lsn).isNotNull()).select(key, F.col(lsn).alias("lsn")).distinct()
        there = dimensions[table].groupBy(key, "lsn").agg(F.count(F.lit(1)).alias("n"))
        wrong = named.join(there, [key, "lsn"], "left").where("n is null or n <> 1").first()
        if wrong:
            raise RuntimeError(f"{table} has {wrong['n'] or 0} rows for {wrong.asDict()}")


def publish_star_schema(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the fact table of current transactions and three versioned dimension tables; returns the facts.

    A transaction's building complex is that of its property's version. All four tables are
    replaced in one step, after their references have been checked.
    """
    root = root or lake.new_run_dir(spark, "star")
    # Each table is parsed from its own topic alone.
    for table in DIMENSIONS:
        versions_of(change_log(spark, tables_dir, tables=[table]), table).write.mode("overwrite").parquet(f"{root}/versions/{table}")
    versions = {table: spark.read.parquet(f"{root}/versions/{table}") for table in DIMENSIONS}
    state = decoded_state(change_log(spark, tables_dir, tables=["transacoes"]))
    facts = state.select(F.col("row_id").alias("transacao_id"), "lsn", "data_transacao", "valor_transacao", "imovel_id", "morador_id")
    facts = version_at(facts, versions["imoveis"], "imovel_id", DIMENSIONS["imoveis"], ("tipo", "condominio_id"))
    facts = version_at(facts, versions["moradores"], "morador_id", DIMENSIONS["moradores"])
    facts = version_at(facts, versions["condominios"], "condominio_id", DIMENSIONS["condominios"])
    facts = facts.select("transacao_id", "data_transacao", "valor_transacao", "imovel_id", "property_lsn", "tipo", "morador_id", "resident_lsn",
                         "condominio_id", "condominium_lsn")
    facts.write.mode("overwrite").parquet(f"{root}/facts")
    facts = spark.read.parquet(f"{root}/facts")
    check_references(facts, versions)
    lake.publish_marts({FACTS: facts, **versions}, root)
    return lake.read_mart(spark, root, FACTS)


def _version_sql(key: str, table: str, column: str) -> str:
    return (f"(SELECT CASE WHEN op <> 'd' THEN {column} END FROM v WHERE v.table_name = '{table}' AND v.row_id = {key} AND v.lsn <= f.lsn "
            "ORDER BY v.lsn DESC LIMIT 1)")


# The facts, stated in DuckDB SQL over the envelope feed.
PUBLISH_STAR_SCHEMA_SQL = f"""
WITH v AS MATERIALIZED (SELECT * FROM {ENVELOPE_LOG_SQL} WHERE row_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, row_id, lsn ORDER BY kafka_offset DESC) = 1),
f AS (SELECT row_id AS transacao_id, lsn, {date_sql('data_transacao')} AS data_transacao, {amount_sql('valor_transacao')} AS valor_transacao,
             imovel_id, morador_id FROM {folded_sql()} WHERE op <> 'd' AND table_name = 'transacoes'),
g AS (SELECT *, {_version_sql('f.imovel_id', 'imoveis', 'v.lsn')} AS property_lsn, {_version_sql('f.imovel_id', 'imoveis', 'v.tipo')} AS tipo,
             {_version_sql('f.morador_id', 'moradores', 'v.lsn')} AS resident_lsn,
             {_version_sql('f.imovel_id', 'imoveis', 'v.condominio_id')} AS condominio_id FROM f)
SELECT transacao_id, data_transacao, valor_transacao, imovel_id, property_lsn, tipo, morador_id, resident_lsn, condominio_id,
       {_version_sql('f.condominio_id', 'condominios', 'v.lsn')} AS condominium_lsn
FROM g f
"""
