"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that a task pairs with others; larger orders are split.
BASKET_BLOCK = 1000


def products_bought_together(order_lines: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of different products with an order in common, and how often chance would bring them together.

    ``lift`` is the number of common orders over the number to expect if
    products were ordered independently.  A product counts once per order.
    An order of more than ``block`` products is dealt out in parts: each
    product falls in one, and meets the products of every part there.
    """
    items = order_lines.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    n_orders = items.select("order_id").distinct().agg(F.count("*")).scalar()
    # Only large orders are listed, so there are few.
    large = items.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("parts")).where("parts > 1")
    items = items.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = items.withColumn("part", F.pmod(F.xxhash64("product_id"), "parts").cast("int")).drop("parts")
    every = items.select("order_id", F.col("product_id").alias("other_product_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.join(every, ["order_id", "part"]).where("product_id < other_product_id")
    pairs = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("n_orders"))
    each = order_lines.select("order_id", "product_id").distinct().groupBy("product_id").agg(F.count("order_id").cast("double").alias("n"))
    pairs = pairs.join(each.withColumnRenamed("n", "a"), "product_id")
    pairs = pairs.join(each.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("b")), "other_product_id")
    lift = F.col("n_orders") * n_orders.cast("double") / (F.col("a") * F.col("b"))
    return pairs.select("product_id", "other_product_id", "n_orders", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_orders
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT p.product_id, p.other_product_id, p.n_orders,
       CAST(p.n_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_lines) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n a ON a.product_id = p.product_id JOIN n b ON b.product_id = p.other_product_id
"""
