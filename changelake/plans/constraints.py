"""Loading only what the source database would accept: its own constraints, applied to the lake's rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.plans.layers import current_decoded
from changelake.plans.sqlparts import CURRENT_CONDOMINIOS_SQL, CURRENT_IMOVEIS_SQL, CURRENT_MORADORES_SQL, CURRENT_TRANSACOES_SQL
from changelake.sources import lake
from changelake.spec import PROPERTY_CATALOG, Catalog, TableSpec


def parents_first(catalog: Catalog) -> list[TableSpec]:
    """The tables in an order in which each one follows those it refers to."""
    done: list[TableSpec] = []
    while len(done) < len(catalog.tables):
        names = {t.name for t in done}
        ready = [t for t in catalog.tables if t not in done and all(parent in names or parent == t.name for _, parent in t.foreign_keys)]
        if not ready:
            raise ValueError("the foreign keys form a circle")
        done += ready
    return done


def _problem(reason: str, column: str) -> Column:
    return F.struct(F.lit(reason).alias("reason"), F.lit(column).alias("column_name"))


def judge_rows(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``problem``, the first reason to refuse each one (NULL: acceptable).

    Reasons are taken in this order: a NULL column, a text over its length, a reference to a
    row that was not accepted. References are looked up by distinct value, so a parent with
    very many children is looked up once.
    """
    own = [F.when(F.col(c.name).isNull(), _problem("not_null", c.name)) for c in spec.columns]
    own += [F.when(F.char_length(c.name) > c.max_length, _problem("max_length", c.name)) for c in spec.columns if c.max_length]
    judged, foreign = rows.withColumn("problem", F.coalesce(*own)), []
    for column, parent in spec.foreign_keys:
        keys = accepted[parent].select(F.col(PROPERTY_CATALOG[parent].key).alias(column))
        missing = judged.where("problem is null").select(column).distinct().join(keys, column, "left_anti")
        judged = judged.join(missing.withColumn(f"no_{column}", F.lit(True)), column, "left")
        foreign.append(F.when(F.col(f"no_{column}"), _problem("foreign_key", column)))
    return judged.select(*spec.column_names, F.coalesce("problem", *foreign).alias("problem"))


def constraint_safe_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Split the current rows into those the source database would accept and those it would refuse.

    Parents come first, so a refused building complex refuses its residents and properties, and
    these their transactions. Accepted rows are written to ``root/<table>/accepted=true``, the
    others to ``accepted=false``; the refused ones are returned, with the reason. The accepted
    rows together break no constraint.
    """
    root = root or lake.new_run_dir(spark, "constraint-safe")
    accepted, refused = {}, []
    for spec in parents_first(PROPERTY_CATALOG):
        judged = judge_rows(current_decoded(spark, tables_dir, spec), spec, accepted)
        judged = judged.withColumn("accepted", F.col("problem").isNull())
        judged.write.mode("overwrite").partitionBy("accepted").parquet(f"{root}/{spec.name}")
        written = spark.read.schema(judged.schema).parquet(f"{root}/{spec.name}")
        accepted[spec.name] = written.where("accepted").select(*spec.column_names)
        refused.append(written.where("not accepted").select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id"), "problem.*"))
    return reduce(DataFrame.unionByName, refused)


def _constraint_sql() -> str:
    """Each table judged against the accepted rows of its parents, in DuckDB SQL."""
    current = {"condominios": CURRENT_CONDOMINIOS_SQL, "moradores": CURRENT_MORADORES_SQL, "imoveis": CURRENT_IMOVEIS_SQL, "transacoes": CURRENT_TRANSACOES_SQL}
    steps = []
    for spec in parents_first(PROPERTY_CATALOG):
        cases = [(f"{c} IS NULL", "not_null", c) for c in spec.column_names]
        cases += [(f"length({c.name}) > {c.max_length}", "max_length", c.name) for c in spec.columns if c.max_length]
        cases += [(f"{c} NOT IN (SELECT {PROPERTY_CATALOG[p].key} FROM j_{p} WHERE problem IS NULL)", "foreign_key", c) for c, p in spec.foreign_keys]
        whens = " ".join(f"WHEN {test} THEN '{reason}:{column}'" for test, reason, column in cases)
        steps.append(f"j_{spec.name} AS MATERIALIZED (SELECT *, CASE {whens} END AS problem FROM {current[spec.name]})")
    union = " UNION ALL ".join(
        f"SELECT '{t.name}' AS table_name, {t.key} AS row_id, split_part(problem, ':', 1) AS reason, split_part(problem, ':', 2) AS column_name "
        f"FROM j_{t.name} WHERE problem IS NOT NULL" for t in PROPERTY_CATALOG.tables)
    return f"WITH {', '.join(steps)} {union}"


# What the load refuses, stated in DuckDB SQL over the raw tables.
CONSTRAINT_SAFE_LOAD_SQL = _constraint_sql()
