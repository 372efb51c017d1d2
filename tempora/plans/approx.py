"""One-pass approximate aggregates over sales lines: distinct buyers, order-value quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.versions import current_versions, line_revenue, not_cancelled
from tempora.schemas import TOTAL_MONEY
from tempora.sources.tables import ShopTables


def _purchases(t: ShopTables) -> DataFrame:
    orders = current_versions(t.order_versions).where(not_cancelled()).select(F.col("entity_id").alias("order_id"), "user_id", "shipping_city")
    return current_versions(t.item_versions).join(orders, "order_id")


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per product by one theta sketch each.

    A sketch holds 16384 buyers and counts exactly up to there; beyond, its error is under one percent.  Sketches merge
    before the shuffle, so a best-selling product costs one small sketch per task.
    """
    p = _purchases(ShopTables(spark, tables_dir)).select("product_id", "user_id")
    buyers = F.expr("theta_sketch_estimate(theta_sketch_agg(user_id, 14))")
    return p.groupBy("product_id").agg(F.coalesce(buyers, F.lit(0)).cast("double").alias("buyers"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact order count and approximate p50/p90/p99 order value per shipping city (rank error <= 0.01%)."""
    p = _purchases(ShopTables(spark, tables_dir))
    values = p.groupBy("order_id", "shipping_city").agg(F.sum(line_revenue()).cast(TOTAL_MONEY).alias("value")).where(
        F.col("value").isNotNull()
    )
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], 10000)
    return values.groupBy("shipping_city").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "shipping_city", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


HEAVY_SHARE = 0.01


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Products selling at least ``share`` of all units.

    Units per product are summed with map-side combining in a single pass over
    the lines (one partial sum per product and task), which is exact; the
    threshold then keeps every product at or above the share.
    """
    p = _purchases(ShopTables(spark, tables_dir)).where(F.col("quantity").isNotNull())
    units = p.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = units.agg(F.sum("units").alias("_u"))
    return units.crossJoin(F.broadcast(total)).where(F.col("units") >= F.col("_u") * share).select(
        "product_id", F.col("units").cast("double").alias("units")
    )
