"""Month-by-month figures from the change log: portfolios of building complexes and an index of property values.

A key is reduced to its last change of each month first, so what follows grows with keys and
months, not with changes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.operators.changes import decode_columns, latest_per_key
from changelake.plans.changelog import change_log, property_versions
from changelake.plans.sqlparts import ENVELOPE_LOG_SQL, amount_sql
from changelake.sources import lake
from changelake.spec import PROPERTY_CATALOG

PORTFOLIO = "month_end_portfolio"


def month_of(millis: Column) -> Column:
    """``yyyy-MM`` in UTC of epoch milliseconds, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(millis / 86_400_000).cast("int")), "yyyy-MM")


def portfolio_steps(last: DataFrame) -> DataFrame:
    """``(condominio_id, month, properties, amount, amounts, residents)``: what each month adds to a complex, or takes from it.

    ``last`` holds each property's and resident's last change of a month. A change that was
    committed later but stands earlier in the log does not win.
    """
    key = Window.partitionBy("table_name", "row_id").orderBy("month")
    row = F.struct("lsn", "kafka_offset", "op", "condominio_id", "valor")
    sides = last.select("table_name", "row_id", "month", F.max(row).over(key).alias("now")).withColumn("old", F.lag("now").over(key))
    signed = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("row"))))
    sides = sides.select("table_name", "month", signed.alias("side")).select("table_name", "month", "side.sign", "side.row.*").where("op <> 'd'")
    property_, amount = F.col("table_name") == "imoveis", F.col("valor")
    return sides.groupBy("condominio_id", "month").agg(
        F.sum(F.when(property_, F.col("sign")).otherwise(0)).alias("properties"),
        F.sum(F.when(property_, F.when(F.col("sign") < 0, -amount).otherwise(amount))).alias("amount"),
        F.sum(F.when(property_ & amount.isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
        F.sum(F.when(~property_, F.col("sign")).otherwise(0)).alias("residents"))


def month_end_portfolio(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Properties, their value and residents of each building complex at the end of every month with a change.

    Published under ``root`` in one step; readers see the old mart or the new one.
    """
    root = root or lake.new_run_dir(spark, "month-ends")
    log = change_log(spark, tables_dir).where("row_id is not null and commit_ms is not null").withColumn("month", month_of(F.col("commit_ms")))
    last = latest_per_key(log, ["table_name", "row_id", "month"], ["lsn", "kafka_offset"])
    last = decode_columns(last, PROPERTY_CATALOG).select("table_name", "row_id", "month", "lsn", "kafka_offset", "op", "condominio_id", "valor")
    path = f"{lake.new_run_dir(spark, 'month-changes')}/last"
    last.write.parquet(path)
    last = spark.read.schema(last.schema).parquet(path)
    months = sorted(r[0] for r in last.select("month").distinct().collect())  # calendar months: few at any size
    known = F.array(*[F.lit(m) for m in months]).cast("array<string>")

    complex_ = Window.partitionBy("condominio_id").orderBy("month")
    steps = portfolio_steps(last.where("table_name in ('imoveis', 'moradores')"))
    totals = steps.select("condominio_id", "month", F.lead("month").over(complex_).alias("until"),
                          *[F.sum(c).over(complex_).alias(c) for c in ("properties", "amount", "amounts", "residents")])
    begin = F.array_position(known, F.col("month"))
    end = F.coalesce(F.array_position(known, F.col("until")), F.lit(len(months) + 1))
    mart = totals.where("properties + residents > 0").select(
        F.explode(F.slice(known, begin, end - begin)).alias("month"), "condominio_id", "properties",
        F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(25,2)").alias("property_value"), "residents")
    lake.publish_marts({PORTFOLIO: mart}, root)
    return lake.read_mart(spark, root, PORTFOLIO)


def index_levels(months: list[str], pairs: list[tuple[str, str, int, float]]) -> dict[str, float]:
    """The level of each month that pairs link to the first, by least squares; the first has 0.

    ``pairs`` gives ``(earlier, later, number, sum of log ratios)`` per two months.
    """
    linked = set(months[:1])
    while more := {m for a, b, *_ in pairs if (a in linked) != (b in linked) for m in (a, b)} - linked:
        linked |= more
    at = {m: i for i, m in enumerate(sorted(linked))}
    left, right = np.zeros((len(at), len(at))), np.zeros(len(at))
    for a, b, n, ratio in sorted(p for p in pairs if p[0] in linked):
        i, j = at[a], at[b]
        left[[i, j], [i, j]] += n
        left[[i, j], [j, i]] -= n
        right[[i, j]] += [-ratio, ratio]
    return dict(zip(at, [0.0, *np.linalg.solve(left[1:, 1:], right[1:]).tolist()], strict=True)) if at else {}


def value_index(values: DataFrame) -> DataFrame:
    """``(month, value_index, properties, pairs)`` from ``(imovel_id, month, valor)``, one positive value per property and month.

    Each property is compared with itself only. Spark reduces its pairs to one row per two months;
    the equations left have one unknown per month.
    """
    own = Window.partitionBy("imovel_id").orderBy("month")
    steps = values.select("month", F.lag("month").over(own).alias("earlier"), F.log(F.col("valor").cast("double")).alias("level"), F.lag("valor").over(own).alias("before"))
    ratio = F.col("level") - F.log(F.col("before").cast("double"))
    sums = steps.groupBy("earlier", "month").agg(F.count("*").alias("n"), F.sum(ratio).alias("ratio")).collect()
    months = sorted({r.month for r in sums})
    levels = index_levels(months, [tuple(r) for r in sums if r.earlier is not None])
    rows = [(m, float(100 * np.exp(levels[m])) if m in levels else None, sum(r.n for r in sums if r.month == m),
             sum(r.n for r in sums if r.month == m and r.earlier is not None)) for m in months]
    return values.sparkSession.createDataFrame(rows, "month string, value_index double, properties bigint, pairs bigint")


def property_value_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly index of property values, 100 in the first month, that other properties being valued does not move."""
    versions = property_versions(spark, tables_dir).where("valor > 0 and valid_from is not null and imovel_id is not null")
    versions = versions.withColumn("month", month_of(F.unix_millis("valid_from")))
    return value_index(latest_per_key(versions, ["imovel_id", "month"], ["lsn"]).select("imovel_id", "month", "valor"))


# Every month's state folded anew from the whole log, in DuckDB SQL over the envelope feed.
MONTH_END_PORTFOLIO_SQL = f"""
WITH log AS (SELECT *, strftime(epoch_ms(commit_ms), '%Y-%m') AS month FROM {ENVELOPE_LOG_SQL} WHERE row_id IS NOT NULL AND commit_ms IS NOT NULL),
state AS (SELECT m.month AS end_of, l.* FROM (SELECT DISTINCT month FROM log) m JOIN log l ON l.month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, table_name, row_id ORDER BY lsn DESC, kafka_offset DESC) = 1)
SELECT end_of AS month, condominio_id, count(*) FILTER (table_name = 'imoveis') AS properties,
       CAST(sum({amount_sql('valor')}) AS DECIMAL(25,2)) AS property_value, count(*) FILTER (table_name = 'moradores') AS residents
FROM state WHERE op <> 'd' AND table_name IN ('imoveis', 'moradores') GROUP BY 1, 2
"""
