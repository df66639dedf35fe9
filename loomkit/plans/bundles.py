"""Items that many customers buy together, and what to offer who lacks one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.itemsets import COMMON_ITEMS_BROADCAST_ROWS, frequent_sets
from loomkit.operators.lookup import broadcast_if_small
from loomkit.sources.tables import read_table

MIN_SUPPORT = 50


def purchase_bundles(purchases: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """``(owned_items, offered_item, customers, confidence, lift)`` for each item of each set
    of two or more that more than ``min_support`` customers bought in full.

    The customers of a set, and of the same set without an item, are mostly counted
    together; only those without its rarest item are looked up among the other sets."""
    bought = purchases.where("customer_id IS NOT NULL AND item_id IS NOT NULL")
    baskets = bought.groupBy(F.col("customer_id").alias("basket")).agg(F.collect_set("item_id").alias("items")).persist()
    try:
        customers = baskets.count()
        sets = frequent_sets(baskets, max(1, int(min_support) + 1)).checkpoint()
    finally:
        baskets.unpersist()
    others = F.array_sort(F.slice("items", F.lit(2), F.size("items"))).alias("others")
    owned = sets.select(F.array_sort("items").alias("others"), F.col("baskets").alias("first"))
    bundles = sets.where(F.size("items") > 1).select("*", others).join(owned, "others")
    owners = F.concat(F.array("first"), "without").alias("owners")
    rows = bundles.select(F.array_sort("items").alias("items"), "baskets", F.explode(F.arrays_zip("items", owners)).alias("each"))
    buyers = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("offered_item"), F.col("baskets").alias("buyers"))
    confidence = F.col("customers") / F.col("owners")
    return (
        rows.select("items", F.col("baskets").alias("customers"), F.col("each.items").alias("offered_item"), "each.owners")
        .join(broadcast_if_small(buyers, COMMON_ITEMS_BROADCAST_ROWS), "offered_item")
        .select(
            F.array_remove("items", F.col("offered_item")).alias("owned_items"),
            "offered_item",
            "customers",
            confidence.alias("confidence"),
            (confidence / (F.col("buyers") / F.lit(max(1, customers)))).alias("lift"),
        )
    )


def purchase_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``owned_items, offered_item, customers, confidence, lift``: sets of items that more than 50 customers bought in full."""
    return purchase_bundles(read_table(spark, tables_dir, "purchases"))
