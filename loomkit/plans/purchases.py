"""Spending per customer from ``purchases``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.tables import read_table


def load_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases").select("customer_id", "amount")


def customer_spend_exact(purchases: DataFrame) -> DataFrame:
    """Exact decimal total of the non-null amounts per customer (refunds,
    zeros and repeated rows included), smallest first.  Summing the decimal
    column keeps cents exact."""
    return (
        purchases.groupBy("customer_id")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_spent"))
        .orderBy(F.asc_nulls_first("total_spent"), "customer_id")
    )


def customer_spend(purchases: DataFrame) -> DataFrame:
    """:func:`customer_spend_exact` as a double."""
    exact = customer_spend_exact(purchases)
    return exact.select("customer_id", F.col("total_spent").cast("double").alias("total_spent"))


def customer_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``customer_id, total_spent`` as double, ascending."""
    return customer_spend(load_purchases(spark, tables_dir))


def customer_spend_rounded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``customer_id, total_spent`` as exact DECIMAL(20,2), ascending."""
    return customer_spend_exact(load_purchases(spark, tables_dir))


# DuckDB statements of the same results, over views named after the tables.

CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(amount) AS DOUBLE) AS total_spent FROM purchases GROUP BY customer_id
"""

CUSTOMER_SPEND_ROUNDED_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_spent FROM purchases GROUP BY customer_id
"""
