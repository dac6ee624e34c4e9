"""Purchase rows from a database table: totals, per-currency reports, incremental copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import read_table


def purchase_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of non-null amounts and the number of purchase rows."""
    rows = read_table(spark, data_dir, "purchase_rows")
    return rows.agg(F.sum(F.col("amount").cast("bigint")).alias("total_amount"), F.count(F.lit(1)).alias("purchase_count"))


PURCHASE_TOTAL_SQL = """
SELECT sum(amount)::BIGINT AS total_amount, count(*)::BIGINT AS purchase_count FROM purchase_rows
"""


def purchases_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count and amount per currency exactly as written."""
    rows = read_table(spark, data_dir, "purchase_rows")
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0).cast("bigint")).alias("total_amount"),
    )


PURCHASES_BY_CURRENCY_SQL = """
SELECT currency, count(*)::BIGINT AS purchase_count, coalesce(sum(amount), 0)::BIGINT AS total_amount FROM purchase_rows GROUP BY 1
"""
