"""The three aggregate marts of the refined layer, over decoded transactions and properties.

Semantics: a transaction belongs to its property's building complex, never its
resident's. Groups without transactions are absent, NULL grouping keys form a
group, sums skip NULL amounts (NULL when all are NULL) and counts include them.
Decimal sums of ``decimal(15,2)`` are ``decimal(25,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.codecs import day_key

MART_TRANSACTIONS_BY_CONDOMINIUM = "transacoes_por_condominio"
MART_VALUE_BY_RESIDENT = "valor_total_por_morador"
MART_DAILY_BY_PROPERTY_TYPE = "transacoes_diarias_por_tipo"


def count_by_property(transactions: DataFrame) -> DataFrame:
    """Transactions with a non-NULL id per property: ``imovel_id, total_transacoes``."""
    return transactions.groupBy("imovel_id").agg(F.count("transacao_id").alias("total_transacoes"))


def transactions_by_condominium(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """``condominio_id, total_transacoes_por_condominio``.

    Counts are reduced per property before the join, so the join sees one row per
    property instead of one per transaction; a hot property cannot skew it.
    """
    counts = count_by_property(transactions)
    props = properties.select("imovel_id", "condominio_id")
    return (
        counts.join(props, "imovel_id", "inner")
        .groupBy("condominio_id")
        .agg(F.sum("total_transacoes").alias("total_transacoes_por_condominio"))
    )


def value_by_resident(transactions: DataFrame) -> DataFrame:
    """``morador_id, valor_total_transacoes, total_transacoes`` over all transactions,
    whether or not the property or resident is known."""
    return transactions.groupBy("morador_id").agg(
        F.sum(F.col("valor_transacao").cast("decimal(15,2)")).alias("valor_total_transacoes"),
        F.count(F.lit(1)).alias("total_transacoes"),
    )


def daily_by_property_type(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """``data_transacao (yyyy-MM-dd), tipo, valor_total_diario, total_transacoes_diarias``.

    Transactions are first reduced per (day, property): the join then carries one row
    per property and day, so a property holding a large share of the rows is combined
    map-side instead of being shuffled row by row.
    """
    per_property_day = transactions.groupBy(day_key("data_transacao").alias("data_transacao"), "imovel_id").agg(
        F.sum(F.col("valor_transacao").cast("decimal(15,2)")).alias("_amount"),
        F.count(F.lit(1)).alias("_rows"),
    )
    props = properties.select("imovel_id", "tipo")
    return (
        per_property_day.join(props, "imovel_id", "inner")
        .groupBy("data_transacao", "tipo")
        .agg(
            F.sum("_amount").cast("decimal(25,2)").alias("valor_total_diario"),
            F.sum("_rows").alias("total_transacoes_diarias"),
        )
    )


def refine(transactions: DataFrame, properties: DataFrame) -> dict[str, DataFrame]:
    """The three marts by name."""
    return {
        MART_TRANSACTIONS_BY_CONDOMINIUM: transactions_by_condominium(transactions, properties),
        MART_VALUE_BY_RESIDENT: value_by_resident(transactions),
        MART_DAILY_BY_PROPERTY_TYPE: daily_by_property_type(transactions, properties),
    }


def stacked_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """The three marts as one frame told apart by ``mart``; columns a mart lacks are NULL."""
    a = marts[MART_TRANSACTIONS_BY_CONDOMINIUM].select(
        F.lit(MART_TRANSACTIONS_BY_CONDOMINIUM).alias("mart"),
        F.col("condominio_id").cast("bigint").alias("condominio_id"),
        F.lit(None).cast("bigint").alias("morador_id"),
        F.lit(None).cast("string").alias("data_transacao"),
        F.lit(None).cast("string").alias("tipo"),
        F.lit(None).cast("decimal(25,2)").alias("total_amount"),
        F.col("total_transacoes_por_condominio").cast("bigint").alias("total_count"),
    )
    b = marts[MART_VALUE_BY_RESIDENT]
    b = b.select(
        F.lit(MART_VALUE_BY_RESIDENT).alias("mart"),
        F.lit(None).cast("bigint").alias("condominio_id"),
        F.col("morador_id").cast("bigint").alias("morador_id"),
        F.lit(None).cast("string").alias("data_transacao"),
        F.lit(None).cast("string").alias("tipo"),
        F.col("valor_total_transacoes").cast("decimal(25,2)").alias("total_amount"),
        F.col("total_transacoes").cast("bigint").alias("total_count"),
    )
    c = marts[MART_DAILY_BY_PROPERTY_TYPE].select(
        F.lit(MART_DAILY_BY_PROPERTY_TYPE).alias("mart"),
        F.lit(None).cast("bigint").alias("condominio_id"),
        F.lit(None).cast("bigint").alias("morador_id"),
        F.col("data_transacao").cast("string").alias("data_transacao"),
        F.col("tipo").cast("string").alias("tipo"),
        F.col("valor_total_diario").cast("decimal(25,2)").alias("total_amount"),
        F.col("total_transacoes_diarias").cast("bigint").alias("total_count"),
    )
    return a.unionByName(b).unionByName(c)
