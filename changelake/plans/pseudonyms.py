"""Residents and their transactions for outside analysts, under pseudonyms.

Registration dates are coarsened until at least ``k`` residents of a building complex share
one. That is decided per complex and month from counts alone, so a large complex is never
gathered in one task.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.operators.changes import current_rows, decode_columns
from changelake.sources import lake
from changelake.sources.readers import read_raw
from changelake.spec import MORADORES, TRANSACOES

RESIDENTS, TRANSACTIONS = "residents", "transactions"


def pseudonym(value: Column, secret: str) -> Column:
    """A keyed SHA-256 of an id (inner and outer hash with separate keys); NULL stays NULL."""
    inner, outer = (hashlib.sha256(f"{part}:{secret}".encode()).hexdigest() for part in ("inner", "outer"))
    return F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), value.cast("string")), 256)), 256)


def coarsened(residents: DataFrame, k: int) -> DataFrame:
    """``(condominio_id, registered, code)`` of the residents that can be shown, from ``(condominio_id, month, code)``.

    ``registered`` is the month if ``k`` residents of the complex share it, else the year if ``k`` of
    those left do, else NULL; complexes with fewer than ``k`` left are merged under NULL, or left
    out if even these are fewer than ``k``.
    """
    cells = residents.groupBy("condominio_id", "month").agg(F.count("*").alias("n"))
    year, placed = F.substring("month", 1, 4), F.col("condominio_id").isNotNull()

    def enough(left: Column, *keys: str) -> Column:
        return F.coalesce(left & (F.sum(F.when(left, F.col("n"))).over(Window.partitionBy(*keys)) >= k), F.lit(False))

    cells = cells.withColumn("year", year).withColumn("by_month", F.coalesce(placed & F.col("month").isNotNull() & (F.col("n") >= k), F.lit(False)))
    cells = cells.withColumn("by_year", enough(placed & F.col("year").isNotNull() & ~F.col("by_month"), "condominio_id", "year"))
    cells = cells.withColumn("by_complex", enough(placed & ~F.col("by_month") & ~F.col("by_year"), "condominio_id"))
    rest = ~(F.col("by_month") | F.col("by_year") | F.col("by_complex"))
    show_rest = (cells.where(rest).agg(F.sum("n")).first()[0] or 0) >= k
    shown = cells.where(~rest | F.lit(show_rest)).select(
        F.col("condominio_id").alias("own_complex"), F.col("month").alias("own_month"), F.when(~rest, F.col("condominio_id")).alias("shown_complex"),
        F.when(F.col("by_month"), F.col("month")).when(F.col("by_year"), F.col("year")).alias("registered"))
    same = F.col("condominio_id").eqNullSafe(F.col("own_complex")) & F.col("month").eqNullSafe(F.col("own_month"))
    return residents.join(shown, same).select(F.col("shown_complex").alias("condominio_id"), "registered", "code")


def publish_pseudonymised_snapshot(spark: SparkSession, tables_dir: str, secret: str | None = None, k: int = 5,
                                   root: str | None = None) -> DataFrame:
    """Current residents as ``(resident_code, condominio_id, registered)``, at least ``k`` of each kind.

    Also writes the current transactions with ``resident_code`` for the resident, both under
    ``root`` in one step. Codes are the same in every run with one ``secret``; without one, a
    random secret makes them good for this run only. Rows are stored in the order of their
    codes, as the order of the source would tell ids.
    """
    root, secret = root or lake.new_run_dir(spark, "pseudonymised"), secret or secrets.token_hex(32)
    residents = decode_columns(current_rows(read_raw(spark, tables_dir, MORADORES), MORADORES), MORADORES)
    residents = residents.select("condominio_id", F.date_format("data_registro", "yyyy-MM").alias("month"), pseudonym(F.col("morador_id"), secret).alias("code"))
    shown = coarsened(residents, k).select(F.col("code").alias("resident_code"), "condominio_id", "registered")
    transactions = decode_columns(current_rows(read_raw(spark, tables_dir, TRANSACOES), TRANSACOES), TRANSACOES)
    columns = [pseudonym(F.col(c), secret).alias("resident_code") if c == "morador_id" else F.col(c) for c in TRANSACOES.column_names]
    lake.publish_marts({RESIDENTS: shown.repartition("resident_code").sortWithinPartitions("resident_code"), TRANSACTIONS: transactions.select(*columns)}, root)
    return lake.read_mart(spark, root, RESIDENTS)
