"""Analytics over the current decoded tables of the raw layer.

Every job is ``f(spark, tables_dir) -> DataFrame``. "Current" means, per table,
NULL keys dropped and the row with the highest ``kafka_offset`` per key, with
dates and amounts decoded (see ``layers.current_decoded``).

Skew: one property (and one building complex) can hold a large share of the
transactions. Jobs therefore reduce transactions per key before joining them
to dimensions, and rankings use ``row_number`` filters that Spark limits per
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.codecs import month_key
from changelake.functions.text import label_key
from changelake.operators import sequence
from changelake.plans.layers import current_decoded
from changelake.plans.sqlparts import (
    CURRENT_CONDOMINIOS_SQL,
    CURRENT_IMOVEIS_SQL,
    CURRENT_MORADORES_SQL,
    CURRENT_TRANSACOES_SQL,
)
from changelake.sources.readers import read_raw
from changelake.spec import MORADORES

AMOUNT = "decimal(25,2)"


def _tx(spark, tables_dir):
    return current_decoded(spark, tables_dir, "transacoes")


def _props(spark, tables_dir):
    return current_decoded(spark, tables_dir, "imoveis")


def _residents(spark, tables_dir):
    return current_decoded(spark, tables_dir, "moradores")


def _condos(spark, tables_dir):
    return current_decoded(spark, tables_dir, "condominios")


def top_properties_by_turnover(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` properties with the largest total transaction amount (ties by id)."""
    per_property = (
        _tx(spark, tables_dir)
        .where(F.col("imovel_id").isNotNull())
        .groupBy("imovel_id")
        .agg(F.sum("valor_transacao").alias("amount"), F.count(F.lit(1)).alias("transactions"))
        .where(F.col("amount").isNotNull())
    )
    # orderBy + limit is planned as a per-partition top-k followed by one small merge.
    top = per_property.orderBy(F.col("amount").desc(), F.col("imovel_id").asc()).limit(k)
    w = Window.orderBy(F.col("amount").desc(), F.col("imovel_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "imovel_id",
        F.col("amount").cast(AMOUNT).alias("amount"),
        "transactions",
    )


def resident_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each resident's amounts, by date (NULL dates first), then id.

    Computed in two windows so no single task sorts all rows of a busy resident:
    a running sum within each (resident, day), plus the cumulative total of the
    resident's earlier days taken from the per-day totals (at most one row per day).
    """
    tx = _tx(spark, tables_dir).where(F.col("morador_id").isNotNull()).select(
        "morador_id", "transacao_id", "data_transacao", "valor_transacao"
    )
    within_day = Window.partitionBy("morador_id", "data_transacao").orderBy("transacao_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tx = tx.withColumn("_day_running", F.sum("valor_transacao").over(within_day))
    days = tx.groupBy("morador_id", "data_transacao").agg(F.sum("valor_transacao").alias("_day_total"))
    before = Window.partitionBy("morador_id").orderBy(F.col("data_transacao").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = days.withColumn("_prior", F.sum("_day_total").over(before)).select(
        F.col("morador_id").alias("_m"), F.col("data_transacao").alias("_d"), "_prior"
    )
    joined = tx.join(
        days,
        (tx["morador_id"] == days["_m"]) & tx["data_transacao"].eqNullSafe(days["_d"]),
        "inner",
    )
    running = F.when(
        F.col("_prior").isNull() & F.col("_day_running").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(F.col("_day_running"), F.lit(0)))
    return joined.select(
        "morador_id",
        "transacao_id",
        "data_transacao",
        "valor_transacao",
        running.cast(AMOUNT).alias("running_total"),
    )


def monthly_value_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly amounts per building complex and property type with subtotals and a grand total.

    ``level`` 3 groups by complex, type and month; 2 by complex and type; 1 by complex;
    0 is the grand total. Amounts are first reduced per (property, month), then joined.
    """
    tx = _tx(spark, tables_dir)
    per_property_month = tx.groupBy("imovel_id", month_key("data_transacao").alias("month")).agg(
        F.sum("valor_transacao").alias("_amount"), F.count(F.lit(1)).alias("_rows")
    )
    joined = per_property_month.join(_props(spark, tables_dir).select("imovel_id", "condominio_id", "tipo"), "imovel_id")
    rolled = joined.rollup("condominio_id", "tipo", "month").agg(
        F.sum("_amount").alias("amount"), F.sum("_rows").alias("transactions"), F.grouping_id().alias("_gid")
    )
    level = (
        F.lit(3)
        - F.bit_count(F.col("_gid"))
    ).cast("int")
    return rolled.select(
        level.alias("level"),
        "condominio_id",
        "tipo",
        "month",
        F.col("amount").cast(AMOUNT).alias("amount"),
        F.col("transactions").cast("bigint").alias("transactions"),
    )


def refund_share_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded (negative) against gross (positive) amounts per exact property type."""
    tx = _tx(spark, tables_dir).where(F.col("valor_transacao").isNotNull())
    amt = F.col("valor_transacao")
    per_property = tx.groupBy("imovel_id").agg(
        F.count_if(amt < 0).alias("_refunds"),
        F.sum(F.when(amt < 0, -amt)).alias("_refund"),
        F.sum(F.when(amt > 0, amt)).alias("_gross"),
    )
    per_type = per_property.join(_props(spark, tables_dir).select("imovel_id", "tipo"), "imovel_id").groupBy("tipo").agg(
        F.sum("_refunds").alias("refunds"),
        F.coalesce(F.sum("_refund"), F.lit(0)).cast(AMOUNT).alias("refund_amount"),
        F.coalesce(F.sum("_gross"), F.lit(0)).cast(AMOUNT).alias("gross_amount"),
    )
    share = F.when(F.col("gross_amount") != 0, F.col("refund_amount").cast("double") / F.col("gross_amount").cast("double"))
    return per_type.select("tipo", F.col("refunds").cast("bigint"), "refund_amount", "gross_amount", share.alias("refund_share"))


def condominium_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per building complex: properties, residents, transactions, amount, last date."""
    props = _props(spark, tables_dir)
    per_property_tx = _tx(spark, tables_dir).groupBy("imovel_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("valor_transacao").alias("_amount"), F.max("data_transacao").alias("_last")
    )
    tx_by_condo = (
        per_property_tx.join(props.select("imovel_id", "condominio_id"), "imovel_id")
        .groupBy("condominio_id")
        .agg(F.sum("_n").alias("transactions"), F.sum("_amount").alias("amount"), F.max("_last").alias("last_transaction"))
    )
    props_by_condo = props.groupBy("condominio_id").agg(F.count(F.lit(1)).alias("properties"))
    residents_by_condo = _residents(spark, tables_dir).groupBy("condominio_id").agg(F.count(F.lit(1)).alias("residents"))
    condos = _condos(spark, tables_dir).select("condominio_id", "nome")
    out = (
        condos.join(props_by_condo, "condominio_id", "left")
        .join(residents_by_condo, "condominio_id", "left")
        .join(tx_by_condo, "condominio_id", "left")
    )
    return out.select(
        "condominio_id",
        "nome",
        F.coalesce("properties", F.lit(0)).cast("bigint").alias("properties"),
        F.coalesce("residents", F.lit(0)).cast("bigint").alias("residents"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.col("amount").cast(AMOUNT).alias("amount"),
        "last_transaction",
    )


def property_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of property types grouped by their normalized form, with property counts.

    Properties are counted per exact spelling first, so the normalization runs once
    per distinct spelling, not once per property.
    """
    variants = (
        _props(spark, tables_dir)
        .where(F.col("tipo").isNotNull())
        .groupBy(F.col("tipo").alias("variant"))
        .agg(F.count(F.lit(1)).alias("properties"))
    )
    return variants.select(label_key("variant").alias("tipo_normalized"), "variant", "properties")


# The property types of the source database, as normalized labels, in column order.
PROPERTY_TYPES = ("apartamento", "casa", "sala comercial", "cobertura", "terreno", "loja")


def property_type_mix_by_condominium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current properties of each building complex counted by normalized type, one column per type.

    Properties are counted per (complex, exact spelling) first, so the normalization runs
    once per distinct spelling; spellings outside the known types, and NULL, count as other.
    """
    spellings = _props(spark, tables_dir).groupBy("condominio_id", "tipo").agg(F.count(F.lit(1)).alias("_n"))
    labelled = spellings.select("condominio_id", label_key("tipo").alias("_label"), "_n")
    known = F.col("_label").isin(*PROPERTY_TYPES)
    counts = [
        F.coalesce(F.sum(F.when(F.col("_label") == t, F.col("_n"))), F.lit(0)).cast("bigint").alias(t.replace(" ", "_"))
        for t in PROPERTY_TYPES
    ]
    other = F.coalesce(F.sum(F.when(~known | F.col("_label").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
    return labelled.groupBy("condominio_id").agg(*counts, other.alias("other"), F.sum("_n").cast("bigint").alias("total"))


def duplicate_condominium_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building complexes whose names coincide once case, blanks and accent composition are ignored."""
    keyed = (
        _condos(spark, tables_dir)
        .where(F.col("nome").isNotNull())
        .select("condominio_id", label_key("nome").alias("name_key"))
    )
    sizes = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return keyed.join(sizes, "name_key").select("condominio_id", "name_key", "group_size")


def resident_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resident: first and last transaction dates, transactions, distinct properties, active days."""
    tx = _tx(spark, tables_dir).where(F.col("morador_id").isNotNull())
    span = tx.groupBy("morador_id").agg(
        F.min("data_transacao").alias("first_date"),
        F.max("data_transacao").alias("last_date"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("imovel_id").alias("properties"),
    )
    return span.select(
        "morador_id",
        "first_date",
        "last_date",
        "transactions",
        "properties",
        F.datediff("last_date", "first_date").cast("int").alias("active_days"),
    )


def top_residents_per_condominium(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` residents with the largest transaction totals within each building complex."""
    amounts = (
        _tx(spark, tables_dir)
        .groupBy("morador_id")
        .agg(F.sum("valor_transacao").alias("amount"))
        .where(F.col("amount").isNotNull())
    )
    residents = _residents(spark, tables_dir).select("morador_id", "condominio_id")
    ranked = amounts.join(residents, "morador_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("condominio_id").orderBy(F.col("amount").desc(), F.col("morador_id").asc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "condominio_id", F.col("rank").cast("int"), "morador_id", F.col("amount").cast(AMOUNT)
    )


def monthly_new_residents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents registered per month (``yyyy-MM``) in each building complex."""
    return (
        _residents(spark, tables_dir)
        .groupBy("condominio_id", month_key("data_registro").alias("month"))
        .agg(F.count(F.lit(1)).alias("residents"))
    )


def approx_amount_quantiles_by_type(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of amounts per exact property type (rank error about 1/accuracy)."""
    tx = _tx(spark, tables_dir).where(F.col("valor_transacao").isNotNull()).select("imovel_id", "valor_transacao")
    joined = tx.join(_props(spark, tables_dir).select("imovel_id", "tipo"), "imovel_id")
    q = joined.groupBy("tipo").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("valor_transacao", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "tipo",
        "transactions",
        *[F.col("_q")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
    )


def approx_distinct_residents_by_condominium(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct residents transacting on each building complex's properties.

    A HyperLogLog sketch is built per property before the join and the sketches are
    merged per complex, so the join carries one small sketch per property.
    """
    per_property = _tx(spark, tables_dir).groupBy("imovel_id").agg(
        F.hll_sketch_agg("morador_id", lg_config_k).alias("_sk"), F.count(F.lit(1)).alias("_n")
    )
    joined = per_property.join(_props(spark, tables_dir).select("imovel_id", "condominio_id"), "imovel_id")
    merged = joined.groupBy("condominio_id").agg(
        F.hll_union_agg("_sk", True).alias("_sk"), F.sum("_n").alias("transactions")
    )
    return merged.select(
        "condominio_id",
        F.hll_sketch_estimate("_sk").cast("bigint").alias("residents"),
        F.col("transactions").cast("bigint"),
    )


def cross_condominium_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose resident lives in another building complex than the property's."""
    tx = _tx(spark, tables_dir).select("transacao_id", "imovel_id", "morador_id")
    props = _props(spark, tables_dir).select("imovel_id", F.col("condominio_id").alias("property_condominio"))
    res = _residents(spark, tables_dir).select("morador_id", F.col("condominio_id").alias("resident_condominio"))
    j = tx.join(props, "imovel_id").join(res, "morador_id")
    return j.where(
        F.col("property_condominio").isNotNull()
        & F.col("resident_condominio").isNotNull()
        & (F.col("property_condominio") != F.col("resident_condominio"))
    ).select("transacao_id", "imovel_id", "morador_id", "property_condominio", "resident_condominio")


# What these jobs return, stated in DuckDB SQL over the raw tables.
_T = CURRENT_TRANSACOES_SQL
_P = CURRENT_IMOVEIS_SQL
_R = CURRENT_MORADORES_SQL
_C = CURRENT_CONDOMINIOS_SQL

TOP_PROPERTIES_BY_TURNOVER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, imovel_id) AS INTEGER) AS rank, imovel_id, amount, transactions
FROM (SELECT imovel_id, CAST(sum(valor_transacao) AS DECIMAL(25,2)) AS amount, count(*) AS transactions
      FROM {_T} WHERE imovel_id IS NOT NULL GROUP BY 1) WHERE amount IS NOT NULL
ORDER BY amount DESC, imovel_id LIMIT 20
"""

RESIDENT_RUNNING_BALANCE_SQL = f"""
SELECT morador_id, transacao_id, data_transacao, valor_transacao,
       CAST(sum(valor_transacao) OVER (PARTITION BY morador_id ORDER BY data_transacao ASC NULLS FIRST, transacao_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS running_total
FROM {_T} WHERE morador_id IS NOT NULL
"""

MONTHLY_VALUE_ROLLUP_SQL = f"""
SELECT CAST(3 - (grouping(p.condominio_id) + grouping(p.tipo) + grouping(strftime(t.data_transacao, '%Y-%m'))) AS INTEGER) AS level,
       p.condominio_id, p.tipo, strftime(t.data_transacao, '%Y-%m') AS month,
       CAST(sum(t.valor_transacao) AS DECIMAL(25,2)) AS amount, count(*) AS transactions
FROM {_T} t JOIN {_P} p ON t.imovel_id = p.imovel_id
GROUP BY ROLLUP (p.condominio_id, p.tipo, strftime(t.data_transacao, '%Y-%m'))
"""

REFUND_SHARE_BY_TYPE_SQL = f"""
SELECT tipo, refunds, refund_amount, gross_amount,
       CASE WHEN gross_amount <> 0 THEN CAST(refund_amount AS DOUBLE) / CAST(gross_amount AS DOUBLE) END AS refund_share
FROM (SELECT p.tipo, count(*) FILTER (WHERE t.valor_transacao < 0) AS refunds,
             CAST(coalesce(sum(-t.valor_transacao) FILTER (WHERE t.valor_transacao < 0), 0) AS DECIMAL(25,2)) AS refund_amount,
             CAST(coalesce(sum(t.valor_transacao) FILTER (WHERE t.valor_transacao > 0), 0) AS DECIMAL(25,2)) AS gross_amount
      FROM {_T} t JOIN {_P} p ON t.imovel_id = p.imovel_id WHERE t.valor_transacao IS NOT NULL GROUP BY 1)
"""

CONDOMINIUM_ACTIVITY_SUMMARY_SQL = f"""
WITH p AS {_P}, t AS {_T}
SELECT c.condominio_id, c.nome,
       (SELECT count(*) FROM p WHERE p.condominio_id = c.condominio_id) AS properties,
       (SELECT count(*) FROM {_R} r WHERE r.condominio_id = c.condominio_id) AS residents,
       (SELECT count(*) FROM t JOIN p ON t.imovel_id = p.imovel_id WHERE p.condominio_id = c.condominio_id) AS transactions,
       (SELECT CAST(sum(t.valor_transacao) AS DECIMAL(25,2)) FROM t JOIN p ON t.imovel_id = p.imovel_id WHERE p.condominio_id = c.condominio_id) AS amount,
       (SELECT max(t.data_transacao) FROM t JOIN p ON t.imovel_id = p.imovel_id WHERE p.condominio_id = c.condominio_id) AS last_transaction
FROM {_C} c
"""

PROPERTY_TYPE_VARIANTS_SQL = f"""
SELECT lower(regexp_replace(trim(nfc_normalize(tipo)), '\\s+', ' ', 'g')) AS tipo_normalized, tipo AS variant, count(*) AS properties
FROM {_P} WHERE tipo IS NOT NULL GROUP BY tipo
"""

DUPLICATE_CONDOMINIUM_NAMES_SQL = f"""
SELECT condominio_id, name_key, count(*) OVER (PARTITION BY name_key) AS group_size
FROM (SELECT condominio_id, lower(regexp_replace(trim(nfc_normalize(nome)), '\\s+', ' ', 'g')) AS name_key
      FROM {_C} WHERE nome IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
"""

RESIDENT_ACTIVITY_SPAN_SQL = f"""
SELECT morador_id, min(data_transacao) AS first_date, max(data_transacao) AS last_date, count(*) AS transactions,
       count(DISTINCT imovel_id) AS properties, CAST(max(data_transacao) - min(data_transacao) AS INTEGER) AS active_days
FROM {_T} WHERE morador_id IS NOT NULL GROUP BY morador_id
"""

TOP_RESIDENTS_PER_CONDOMINIUM_SQL = f"""
SELECT condominio_id, CAST(rank AS INTEGER) AS rank, morador_id, amount FROM (
  SELECT r.condominio_id, a.morador_id, a.amount,
         row_number() OVER (PARTITION BY r.condominio_id ORDER BY a.amount DESC, a.morador_id) AS rank
  FROM (SELECT morador_id, CAST(sum(valor_transacao) AS DECIMAL(25,2)) AS amount FROM {_T} GROUP BY 1) a
  JOIN {_R} r ON a.morador_id = r.morador_id WHERE a.amount IS NOT NULL)
WHERE rank <= 5
"""

MONTHLY_NEW_RESIDENTS_SQL = f"""
SELECT condominio_id, strftime(data_registro, '%Y-%m') AS month, count(*) AS residents FROM {_R} GROUP BY 1, 2
"""

CROSS_CONDOMINIUM_TRANSACTIONS_SQL = f"""
SELECT t.transacao_id, t.imovel_id, t.morador_id, p.condominio_id AS property_condominio, r.condominio_id AS resident_condominio
FROM {_T} t JOIN {_P} p ON t.imovel_id = p.imovel_id JOIN {_R} r ON t.morador_id = r.morador_id
WHERE p.condominio_id IS NOT NULL AND r.condominio_id IS NOT NULL AND p.condominio_id <> r.condominio_id
"""


def resident_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents whose building complex changed between consecutive landed versions of their row."""
    raw = read_raw(spark, tables_dir, MORADORES).where(F.col("morador_id").isNotNull())
    versions = raw.dropDuplicates(["kafka_partition", "kafka_offset"]).select(
        "morador_id", "kafka_offset", "kafka_timestamp", "condominio_id"
    )
    with_prev = sequence.previous_value(
        versions, ["morador_id"], "kafka_offset", "condominio_id", "from_condominio", present_flag="_has_prev"
    )
    moved = with_prev.where(F.col("_has_prev") & ~F.col("from_condominio").eqNullSafe(F.col("condominio_id")))
    return moved.select(
        "morador_id",
        F.col("kafka_timestamp").alias("moved_at"),
        "from_condominio",
        F.col("condominio_id").alias("to_condominio"),
    )


RESIDENT_MOVES_SQL = """
SELECT morador_id, kafka_timestamp AS moved_at, prev AS from_condominio, condominio_id AS to_condominio
FROM (SELECT *, lag(condominio_id) OVER w AS prev, row_number() OVER w AS rn
      FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM moradores WHERE morador_id IS NOT NULL)
      WINDOW w AS (PARTITION BY morador_id ORDER BY kafka_offset))
WHERE rn > 1 AND prev IS DISTINCT FROM condominio_id
"""


PROPERTY_TYPE_MIX_BY_CONDOMINIUM_SQL = f"""
SELECT condominio_id,
       count(*) FILTER (WHERE label = 'apartamento') AS apartamento,
       count(*) FILTER (WHERE label = 'casa') AS casa,
       count(*) FILTER (WHERE label = 'sala comercial') AS sala_comercial,
       count(*) FILTER (WHERE label = 'cobertura') AS cobertura,
       count(*) FILTER (WHERE label = 'terreno') AS terreno,
       count(*) FILTER (WHERE label = 'loja') AS loja,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN ('apartamento', 'casa', 'sala comercial', 'cobertura', 'terreno', 'loja')) AS other,
       count(*) AS total
FROM (SELECT condominio_id, lower(regexp_replace(trim(nfc_normalize(tipo)), '\\s+', ' ', 'g')) AS label FROM {_P})
GROUP BY condominio_id
"""
