"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger baskets are cut into blocks of about this many products, and each pair of blocks is
# joined on its own, so that no task has to make all pairs of a huge basket.
BLOCK_PRODUCTS = 500


def products_bought_together(lines: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that share a basket, with the baskets that hold both
    (``orders_together``) and each (``orders_a``, ``orders_b``), and ``lift``: how many times
    more often they meet than if products were drawn independently.

    A basket is the set of an order's products; lines without order or product do not count.
    ``product_a`` comes before ``product_b`` by code point.
    """
    items = lines.select("order_id", "product_id").dropna().distinct()
    blocks = F.ceil(F.count(F.lit(1)) / block_products).cast("int")
    baskets = items.groupBy("order_id").agg(blocks.alias("blocks"))
    placed = items.join(baskets, "order_id").withColumn("block", F.pmod(F.hash("product_id"), "blocks"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = placed.select("order_id", F.col("product_id").alias("product_a"), F.col("block").alias("block_a"),
                        others.alias("block_b"))
    other = placed.select("order_id", F.col("product_id").alias("product_b"), others.alias("block_a"),
                          F.col("block").alias("block_b"))
    pairs = one.join(other, ["order_id", "block_a", "block_b"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_baskets = baskets.agg(F.count(F.lit(1))).scalar()
    counted = together.join(orders.toDF("product_a", "orders_a"), "product_a").join(
        orders.toDF("product_b", "orders_b"), "product_b")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                          (F.col("orders_together").cast("double") * all_baskets / by_chance).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines
               WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     orders AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
               FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
               GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b
"""
