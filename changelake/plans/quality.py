"""Checks of the source database's constraints and of loads, over the raw layer.

The source database declares NOT NULL columns, VARCHAR limits, serial primary
keys and foreign keys; the raw layer keeps whatever arrived. These jobs count
and list what breaks those rules, and reconcile row counts around a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.changes import current_rows, decode_columns
from changelake.plans.merge import merged_state, raw_as_changes
from changelake.plans.sqlparts import (
    ALL_FIELDS_SQL,
    CURRENT_CONDOMINIOS_SQL,
    CURRENT_IMOVEIS_SQL,
    CURRENT_MORADORES_SQL,
    CURRENT_TRANSACOES_SQL,
    MERGED_STATE_SQL,
    TABLE_COLUMNS_SQL,
    TABLE_KEYS_SQL,
    amount_sql,
    current_sql,
    date_sql,
    raw_changes_sql,
)
from changelake.sources.readers import read_raw
from changelake.spec import PROPERTY_CATALOG


def column_violations(current_wire: DataFrame, spec) -> DataFrame:
    """One row per declared check of a table: ``table_name, column_name, rule, violations``.

    The checks are counted in a single pass: one aggregate of conditional counts.
    """
    checks = []
    for c in spec.columns:
        checks.append((c.name, "not_null", F.count_if(F.col(c.name).isNull())))
        if c.max_length is not None:
            checks.append((c.name, "max_length", F.count_if(F.char_length(F.col(c.name)) > c.max_length)))
        if c.kind in ("date", "amount"):
            checks.append((c.name, "decodable", F.count_if(F.col(f"w_{c.name}").isNotNull() & F.col(c.name).isNull())))
    combined = decode_columns(
        current_wire.select(*spec.column_names, *[F.col(c).alias(f"w_{c}") for c in spec.column_names]), spec
    )
    agg = combined.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(spec.name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.col(f"v{i}").cast("bigint").alias("violations"),
                )
                for i, (col, rule, _) in enumerate(checks)
            ]
        )
    )
    return agg.select(rows.alias("r")).select("r.*")


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL, length and decodability violations among the current rows of the four tables."""
    parts = [
        column_violations(current_rows(read_raw(spark, tables_dir, t), t), t) for t in PROPERTY_CATALOG.tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values landed in more than one row (with the number of distinct row versions), and NULL keys."""
    parts = []
    for t in PROPERTY_CATALOG.tables:
        raw = read_raw(spark, tables_dir, t)
        per_key = raw.groupBy(F.col(t.key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*t.column_names)).alias("versions"),
        )
        parts.append(
            per_key.where(F.col("key_value").isNull() | (F.col("rows") >= 2)).select(
                F.lit(t.name).alias("table_name"), "key_value", "rows", "versions"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current child rows whose foreign key is NULL or has no current parent, per relationship."""
    current = {t.name: current_rows(read_raw(spark, tables_dir, t), t) for t in PROPERTY_CATALOG.tables}
    parts = []
    for t in PROPERTY_CATALOG.tables:
        for column, parent in t.foreign_keys:
            parent_keys = current[parent].select(F.col(PROPERTY_CATALOG[parent].key).alias("_pk"))
            kids = current[t.name].select(F.col(t.key).alias("child_id"), F.col(column).alias("missing_id"))
            orphans = kids.join(parent_keys, kids["missing_id"] == parent_keys["_pk"], "left_anti")
            parts.append(orphans.select(F.lit(f"{t.name}.{column}").alias("relationship"), "child_id", "missing_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw_keys(spark, tables_dir) -> DataFrame:
    parts = [
        read_raw(spark, tables_dir, t).where(F.col(t.key).isNotNull()).select(
            F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_id")
        )
        for t in PROPERTY_CATALOG.tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: keys before and after applying the flat change feed, keys inserted and deleted."""
    before = _raw_keys(spark, tables_dir).withColumn("_b", F.lit(1))
    after = merged_state(spark, tables_dir).select("table_name", "row_id").withColumn("_a", F.lit(1))
    both = before.join(after, ["table_name", "row_id"], "full")
    counts = both.groupBy("table_name").agg(
        F.count("_b").alias("rows_before"),
        F.count("_a").alias("rows_after"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).alias("inserted"),
        F.count_if(F.col("_b").isNotNull() & F.col("_a").isNull()).alias("deleted"),
    )
    names = spark.createDataFrame([(n,) for n in PROPERTY_CATALOG.names], "table_name string")
    out = names.join(counts, "table_name", "left")
    return out.select(
        "table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after", "inserted", "deleted")]
    )


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted, updated or deleted between the raw layer's current rows and the state after the feed."""
    cols = [c.name for c in PROPERTY_CATALOG.landing_columns()]
    parts = []
    for t in PROPERTY_CATALOG.tables:
        cur = current_rows(read_raw(spark, tables_dir, t), t)
        parts.append(raw_as_changes(cur, t.name).select("table_name", "row_id", *cols))
    before = parts[0]
    for p in parts[1:]:
        before = before.unionByName(p)
    after = merged_state(spark, tables_dir).select("table_name", "row_id", *cols)
    b = before.select("table_name", "row_id", F.struct(*cols).alias("_before"))
    a = after.select("table_name", "row_id", F.struct(*cols).alias("_after"))
    j = b.join(a, ["table_name", "row_id"], "full")
    change = (
        F.when(F.col("_before").isNull(), F.lit("inserted"))
        .when(F.col("_after").isNull(), F.lit("deleted"))
        .when(~F.col("_before").eqNullSafe(F.col("_after")), F.lit("updated"))
    )
    return j.select("table_name", "row_id", change.alias("change")).where(F.col("change").isNotNull())


# What these jobs return, stated in DuckDB SQL over the raw tables and the flat feed.
_KEYS = TABLE_KEYS_SQL
_COLS = {t: [c for c, _ in cols] for t, cols in TABLE_COLUMNS_SQL.items()}

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_KEYS[t]} AS key_value, count(*) AS rows, "
    f"count(DISTINCT ({', '.join(_COLS[t])})) AS versions FROM {t} GROUP BY {_KEYS[t]} "
    f"HAVING {_KEYS[t]} IS NULL OR count(*) >= 2"
    for t in _COLS
)

_CURRENT = {
    "condominios": CURRENT_CONDOMINIOS_SQL,
    "moradores": CURRENT_MORADORES_SQL,
    "imoveis": CURRENT_IMOVEIS_SQL,
    "transacoes": CURRENT_TRANSACOES_SQL,
}

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{col}' AS relationship, c.{_KEYS[child]} AS child_id, c.{col} AS missing_id "
    f"FROM {_CURRENT[child]} c WHERE c.{col} IS NULL OR c.{col} NOT IN (SELECT {_KEYS[parent]} FROM {_CURRENT[parent]} p WHERE {_KEYS[parent]} IS NOT NULL)"
    for child, col, parent in (
        ("moradores", "condominio_id", "condominios"),
        ("imoveis", "condominio_id", "condominios"),
        ("transacoes", "imovel_id", "imoveis"),
        ("transacoes", "morador_id", "moradores"),
    )
)


def _check_columns_sql() -> str:
    parts = []
    for t in PROPERTY_CATALOG.tables:
        wire = current_sql(t.name, t.key, ", ".join(t.column_names))
        for c in t.columns:
            decoded = date_sql(c.name) if c.kind == "date" else amount_sql(c.name) if c.kind == "amount" else c.name
            parts.append(f"SELECT '{t.name}', '{c.name}', 'not_null', count(*) FILTER (WHERE {decoded} IS NULL) FROM {wire}")
            if c.max_length is not None:
                parts.append(
                    f"SELECT '{t.name}', '{c.name}', 'max_length', count(*) FILTER (WHERE length({c.name}) > {c.max_length}) FROM {wire}"
                )
            if c.kind in ("date", "amount"):
                parts.append(
                    f"SELECT '{t.name}', '{c.name}', 'decodable', count(*) FILTER (WHERE {c.name} IS NOT NULL AND {decoded} IS NULL) FROM {wire}"
                )
    return (
        "SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, col3 AS violations FROM ("
        + " UNION ALL ".join(parts)
        + ") AS t(col0, col1, col2, col3)"
    )


CHECK_COLUMNS_SQL = _check_columns_sql()

RECONCILE_COUNTS_SQL = f"""
WITH before AS (
  {" UNION ".join(f"SELECT DISTINCT '{t}' AS table_name, {_KEYS[t]} AS row_id FROM {t} WHERE {_KEYS[t]} IS NOT NULL" for t in _COLS)}
), after AS (SELECT table_name, row_id FROM {MERGED_STATE_SQL} WHERE NOT tombstone),
names AS (SELECT * FROM (VALUES ('condominios'), ('moradores'), ('imoveis'), ('transacoes')) AS v(table_name))
SELECT n.table_name,
       (SELECT count(*) FROM before b WHERE b.table_name = n.table_name) AS rows_before,
       (SELECT count(*) FROM after a WHERE a.table_name = n.table_name) AS rows_after,
       (SELECT count(*) FROM after a WHERE a.table_name = n.table_name
          AND NOT EXISTS (SELECT 1 FROM before b WHERE b.table_name = a.table_name AND b.row_id = a.row_id)) AS inserted,
       (SELECT count(*) FROM before b WHERE b.table_name = n.table_name
          AND NOT EXISTS (SELECT 1 FROM after a WHERE a.table_name = b.table_name AND a.row_id = b.row_id)) AS deleted
FROM names n
"""

SNAPSHOT_DIFF_SQL = f"""
WITH before AS (
  SELECT * FROM ({" UNION ALL ".join(raw_changes_sql(t) for t in _COLS)})
  QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY kafka_offset DESC) = 1
), after AS (SELECT * FROM {MERGED_STATE_SQL} WHERE NOT tombstone)
SELECT coalesce(b.table_name, a.table_name) AS table_name, coalesce(b.row_id, a.row_id) AS row_id,
       CASE WHEN b.row_id IS NULL THEN 'inserted' WHEN a.row_id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM before b FULL OUTER JOIN after a ON b.table_name = a.table_name AND b.row_id = a.row_id
WHERE b.row_id IS NULL OR a.row_id IS NULL
   OR ({", ".join("b." + f for f, _ in ALL_FIELDS_SQL)}) IS DISTINCT FROM ({", ".join("a." + f for f, _ in ALL_FIELDS_SQL)})
"""
