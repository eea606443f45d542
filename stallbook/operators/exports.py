"""Data for others: product pages for the search site, and users' copies of their own data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions import mean_2dp
from stallbook.operators.common import as_date, distinct_rows, unique_orders
from stallbook.sources.tables import LISTING_KEY

AS_OF = "2018-08-15"
_OFFER = ["shop_name", "price", "item_shipping_cost", "stock_qty"]


def product_documents(products, listings, price_history, ratings, as_of=AS_OF) -> DataFrame:
    """One document per product: its details, every offer in force on a day, cheapest first, and its ratings.

    Of several versions in force the one that started last gives the price.
    Offers without a price come last; a product without offers has an empty list.
    """
    day = as_date(as_of)
    in_force = price_history.where((F.col("price_start") <= day) & F.coalesce(F.col("price_end") >= day, F.lit(True)))
    # A struct keeps a version whose price is NULL.
    prices = in_force.groupBy(*LISTING_KEY).agg(F.max(F.struct("price_start", "price")).alias("version"))
    offers = listings.dropDuplicates(LISTING_KEY).join(prices, LISTING_KEY).withColumn("price", F.col("version.price"))
    entry = F.struct(F.col("price").isNull().alias("unpriced"), "price", "shop_name", "item_shipping_cost", "stock_qty")
    offers = offers.groupBy("product_id").agg(F.array_sort(F.collect_list(entry)).alias("offers"))
    offers = offers.withColumn("offers", F.transform("offers", lambda o: F.struct(*[o[c].alias(c) for c in _OFFER])))
    rated = distinct_rows(ratings.where("rating is not null")).groupBy("product_id")
    rated = rated.agg(F.count("*").alias("n_ratings"), mean_2dp("rating").alias("avg_rating"))
    none = F.array().cast(offers.schema["offers"].dataType)
    found = products.join(offers, "product_id", "left").join(rated, "product_id", "left")
    return found.select(
        "product_id", "name", "maker", "category", F.coalesce("offers", none).alias("offers"),
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "avg_rating",
    )


def export_user_data(tables: dict[str, DataFrame]) -> DataFrame:
    """Every record held on a user, as ``user_id``, ``table_name`` and its values as text, without passwords.

    Order lines and comments belong to the user who placed the order.  Exact
    repeated rows are given once.
    """
    owners = unique_orders(tables["shop_orders"].select("order_id", "user_id"))
    records = []
    for name in ("users", "shop_orders", "order_lines", "ratings", "comments", "replies", "complaints"):
        table = distinct_rows(tables[name])
        record = F.array(*[F.col(c).cast("string") for c in table.columns if c != "password"]).alias("record")
        if "user_id" not in table.columns:
            table = table.join(owners, "order_id")
        records.append(table.where("user_id is not null").select("user_id", F.lit(name).alias("table_name"), record))
    return reduce(DataFrame.unionByName, records)


PRODUCT_DOCUMENTS_SQL = """
WITH v AS (
  SELECT shop_name, product_id, price FROM price_history
  WHERE price_start <= DATE '2018-08-15' AND (price_end IS NULL OR price_end >= DATE '2018-08-15')
  QUALIFY row_number() OVER (PARTITION BY shop_name, product_id ORDER BY price_start DESC) = 1),
o AS (
  SELECT product_id, list({'shop_name': shop_name, 'price': price, 'item_shipping_cost': item_shipping_cost, 'stock_qty': stock_qty}
                          ORDER BY price NULLS LAST, shop_name) AS offers
  FROM listings JOIN v USING (shop_name, product_id) GROUP BY 1),
r AS (SELECT product_id, count(*) AS n, CAST((200 * sum(rating) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) AS hundredths
      FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL) GROUP BY 1)
SELECT product_id, name, maker, category, coalesce(offers, []) AS offers, coalesce(n, 0) AS n_ratings,
       CAST(hundredths * 0.01 AS DECIMAL(10, 2)) AS avg_rating
FROM products LEFT JOIN o USING (product_id) LEFT JOIN r USING (product_id)
"""
