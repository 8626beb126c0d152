"""Published daily figures that later changes have altered.

Figures per day and property type are sums, so a change takes back what the old row had
given and adds what the new one gives. Only the groups that such a difference touches are
compared; the published figures themselves are not computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.codecs import day_key
from changelake.operators.changes import decode_columns
from changelake.plans.changelog import change_log
from changelake.plans.sqlparts import ENVELOPE_LOG_SQL, amount_sql, date_sql
from changelake.sources import lake
from changelake.spec import PROPERTY_CATALOG

DEFAULT_PUBLISHED_AT = "2024-09-30T23:59:59.999999+00:00"
#: Sum of amounts, number of amounts in it (none: the sum is NULL) and number of transactions.
FIGURES = ("amount", "amounts", "transactions")
PUBLISHED = "daily_by_type"


def summed(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in FIGURES])


def weighed(rows: DataFrame, sign: Column) -> DataFrame:
    """Figures taken back (-1) or added (1)."""
    return rows.withColumns({c: F.col(c) * sign for c in FIGURES})


def before_and_after(log: DataFrame, published: Column) -> DataFrame:
    """``(table_name, row_id, old, new)``: the row of each key by the changes that are ``published``, and by all.

    NULL where the key is absent or deleted.
    """
    order, row = F.struct("lsn", "kafka_offset"), F.struct("op", "imovel_id", "tipo", "data_transacao", "valor_transacao")
    last = log.where("row_id is not null").groupBy("table_name", "row_id").agg(
        F.max(F.when(published, F.struct(order, row.alias("row")))).alias("old"), F.max(F.struct(order, row.alias("row"))).alias("new"))
    return last.select("table_name", "row_id", *[F.when(F.col(f"{side}.row.op") != "d", F.col(f"{side}.row")).alias(side) for side in ("old", "new")])


def restate(published: DataFrame, transactions: DataFrame, properties: DataFrame, per_property: DataFrame) -> DataFrame:
    """What later changes add to and take from each group of ``published`` (or of a new group).

    ``transactions`` holds signed figures per property and day of the transactions that changed,
    ``properties`` the old and new type of every property, and ``per_property`` the published
    figures per property and day, of which only those of properties that changed are read.
    """
    moved = transactions.join(properties.where("new is not null"), "imovel_id").select("day", "new.tipo", *FIGURES)
    changed = properties.where(~F.col("old").eqNullSafe(F.col("new")))
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("side")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("side"))))
    retyped = per_property.join(changed, "imovel_id").select("day", *FIGURES, sides.alias("s")).where("s.side is not null")
    retyped = weighed(retyped, F.col("s.sign")).select("day", "s.side.tipo", *FIGURES)
    delta = summed(moved.unionByName(retyped), "day", "tipo").where(" or ".join(f"{c} <> 0" for c in FIGURES))
    delta = delta.select("day", "tipo", *[F.col(c).alias(f"more_{c}") for c in FIGURES])
    same = delta["day"].eqNullSafe(published["day"]) & delta["tipo"].eqNullSafe(published["tipo"])
    return delta.join(published, same, "left").select(delta["day"], delta["tipo"], *[F.coalesce(c, F.lit(0)).alias(c) for c in FIGURES],
                                                      *[f"more_{c}" for c in FIGURES])


def restated_daily_figures(spark: SparkSession, tables_dir: str, published_at: str | dt.datetime = DEFAULT_PUBLISHED_AT,
                           root: str | None = None) -> DataFrame:
    """Daily amounts and counts per property type that changes received after ``published_at`` have altered.

    The figures of that moment are published under ``root`` first, as they stood.
    """
    root = root or lake.new_run_dir(spark, "restated")
    moment = dt.datetime.fromisoformat(str(published_at).replace("Z", "+00:00"))
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.UTC)
    log = decode_columns(change_log(spark, tables_dir, tables=["transacoes", "imoveis"]), PROPERTY_CATALOG)
    both = before_and_after(log, F.col("kafka_timestamp") <= F.lit(moment))
    both.write.mode("overwrite").partitionBy("table_name").parquet(f"{root}/rows")
    both = spark.read.schema(both.schema).parquet(f"{root}/rows")

    def figures(side: str) -> list[Column]:
        amount = F.col(f"{side}.valor_transacao")
        return [F.col(f"{side}.imovel_id").alias("imovel_id"), day_key(f"{side}.data_transacao").alias("day"),
                F.coalesce(amount, F.lit(0)).cast("decimal(25,2)").alias("amount"), amount.isNotNull().cast("int").alias("amounts"), F.lit(1).alias("transactions")]

    rows = both.where("table_name = 'transacoes'")
    properties = both.where("table_name = 'imoveis'").select(
        F.col("row_id").alias("imovel_id"), *[F.when(F.col(s).isNotNull(), F.struct(f"{s}.tipo")).alias(s) for s in ("old", "new")])
    per_property = summed(rows.where("old is not null").select(*figures("old")), "imovel_id", "day")
    published = summed(per_property.join(properties.where("old is not null"), "imovel_id").select("day", "old.tipo", *FIGURES), "day", "tipo")
    lake.publish_marts({PUBLISHED: published}, root)
    changed = rows.where(~F.col("old").eqNullSafe(F.col("new")))
    signed = (weighed(changed.where("old is not null").select(*figures("old")), F.lit(-1))
              .unionByName(weighed(changed.where("new is not null").select(*figures("new")), F.lit(1))))
    found = restate(lake.read_mart(spark, root, PUBLISHED), summed(signed, "imovel_id", "day"), properties, per_property)
    now = {c: F.col(c) + F.col(f"more_{c}") for c in FIGURES}
    shown = found.select(
        F.col("day").alias("data_transacao"), "tipo",
        F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(25,2)").alias("published_amount"),
        F.when(now["amounts"] > 0, now["amount"]).cast("decimal(25,2)").alias("present_amount"),
        F.col("transactions").alias("published_transactions"), now["transactions"].alias("present_transactions"))
    differs = ~F.col("published_amount").eqNullSafe(F.col("present_amount")) | (F.col("published_transactions") != F.col("present_transactions"))
    return shown.where(differs & (F.col("data_transacao") <= F.lit(moment.astimezone(dt.UTC).date().isoformat())))


def _state_sql(where: str) -> str:
    last = (f"(SELECT * FROM {ENVELOPE_LOG_SQL} WHERE row_id IS NOT NULL AND {where} "
            "QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY lsn DESC, kafka_offset DESC) = 1)")
    return f"""(SELECT strftime({date_sql('t.data_transacao')}, '%Y-%m-%d') AS d, p.tipo, CAST(sum({amount_sql('t.valor_transacao')}) AS DECIMAL(25,2)) AS amount,
  count(*) AS n FROM (SELECT * FROM {last} WHERE op <> 'd' AND table_name = 'transacoes') t
  JOIN (SELECT * FROM {last} WHERE op <> 'd' AND table_name = 'imoveis') p ON t.imovel_id = p.row_id GROUP BY 1, 2)"""


# Both states in full and compared, in DuckDB SQL over the envelope feed.
RESTATED_DAILY_FIGURES_SQL = f"""
SELECT coalesce(a.d, b.d) AS data_transacao, coalesce(a.tipo, b.tipo) AS tipo, a.amount AS published_amount, b.amount AS present_amount,
       coalesce(a.n, 0) AS published_transactions, coalesce(b.n, 0) AS present_transactions
FROM {_state_sql(f"kafka_timestamp <= TIMESTAMPTZ '{DEFAULT_PUBLISHED_AT}'")} a
FULL JOIN {_state_sql('true')} b ON a.d = b.d AND a.tipo IS NOT DISTINCT FROM b.tipo
WHERE coalesce(a.d, b.d) <= '{DEFAULT_PUBLISHED_AT[:10]}'
  AND (a.amount IS DISTINCT FROM b.amount OR coalesce(a.n, 0) <> coalesce(b.n, 0))
"""
