"""Price-version lookups and order totals.

An order line does not store a price: it names the version it was sold at by
``price_start``.  Pricing a line is therefore an equi-join on the version
key; "which version was in force on a day" is an equi-join on the listing
with a residual date range, whose fan-out is bounded by the versions of one
listing (a catalog-sized group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions import days_between, mean_2dp
from stallbook.operators.common import as_date, distinct_rows, split_by_keys, unique_orders
from stallbook.sources.tables import LINE_KEY, LISTING_KEY, VERSION_KEY

MONEY = "decimal(19,4)"


def in_force(day: Column, start="price_start", end="price_end") -> Column:
    return (F.col(start) <= day) & (F.col(end).isNull() | (F.col(end) >= day))


def price_as_of(price_history: DataFrame, as_of="2018-08-15") -> DataFrame:
    """Versions in force on ``as_of``; overlapping versions give several rows."""
    return price_history.filter(in_force(as_date(as_of))).select(*VERSION_KEY, "price")


def line_amounts(order_lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each distinct line with its version's price and price times quantity."""
    return (
        distinct_rows(order_lines)
        .select(*LINE_KEY, "qty")
        .join(price_history.select(*VERSION_KEY, "price"), VERSION_KEY, "left")
        .select(*LINE_KEY, "qty", "price", (F.col("price") * F.col("qty")).cast(MONEY).alias("amount"))
    )


def stale_price_lines(order_lines: DataFrame, shop_orders: DataFrame, price_history: DataFrame) -> DataFrame:
    """Lines charged at a version not in force on their order date, with the
    earliest version of the listing that was in force that day."""
    lines = (
        distinct_rows(order_lines.select(*LINE_KEY))
        .join(unique_orders(shop_orders.select("order_id", "ordered_date")), "order_id")
    )
    own = price_history.select(*VERSION_KEY, F.col("price_end").alias("own_end"), F.lit(True).alias("own"))
    charged_in_force = F.col("own").isNotNull() & in_force(F.col("ordered_date"), end="own_end")
    stale = (
        lines.join(own, VERSION_KEY, "left")
        .groupBy(*LINE_KEY, "ordered_date")
        .agg(F.bool_or(F.coalesce(charged_in_force, F.lit(False))).alias("ok"))
        .filter(~F.col("ok"))
        .select(*LINE_KEY, "ordered_date")
    )
    versions = price_history.select(
        *LISTING_KEY, F.col("price_start").alias("v_start"), F.col("price_end").alias("v_end")
    )
    matched = stale.join(
        versions,
        [stale[c] == versions[c] for c in LISTING_KEY]
        + [versions["v_start"] <= stale["ordered_date"]]
        + [versions["v_end"].isNull() | (versions["v_end"] >= stale["ordered_date"])],
        "left",
    ).select(*[stale[c] for c in LINE_KEY], stale["ordered_date"], "v_start")
    return matched.groupBy(*LINE_KEY, "ordered_date").agg(F.min("v_start").alias("in_force_start"))


def orders_without_lines(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    return unique_orders(shop_orders.select("order_id", "ordered_date", "user_id")).join(
        order_lines.select("order_id"), "order_id", "left_anti"
    )


def unlisted_products(products: DataFrame, listings: DataFrame) -> DataFrame:
    return products.select("product_id", "name", "maker").join(
        listings.select("product_id"), "product_id", "left_anti"
    )


def current_price_spread(price_history: DataFrame) -> DataFrame:
    """Per product: shops selling at an open version, lowest and highest price."""
    return (
        price_history.filter(F.col("price_end").isNull() & F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(
            F.countDistinct("shop_name").alias("n_shops"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def price_change_frequency(price_history: DataFrame) -> DataFrame:
    """Per listing: versions, open versions, price range, mean closed length."""
    closed = F.col("price_end").isNotNull() & (F.col("price_end") >= F.col("price_start"))
    return price_history.groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col("price_end").isNull()).alias("n_open"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean_2dp(F.when(closed, days_between("price_start", "price_end") + 1)).alias("mean_closed_days"),
    )


def price_history_as_scd(price_history: DataFrame) -> DataFrame:
    """Price versions as a clean type-2 history: of each listing, one version a day at most, and only the last open.

    A version ends the day before the next one starts, or earlier if it is
    stored so.  Versions that cover no day, because they end before they
    start, are left out and cut no other.
    """
    valid = price_history.where("price_start is not null and (price_end is null or price_end >= price_start)").dropDuplicates(VERSION_KEY)
    following = F.lead("price_start").over(Window.partitionBy(*LISTING_KEY).orderBy("price_start"))
    # The earlier of two days; a missing one sets no end.
    return valid.select(*VERSION_KEY, "price", F.least("price_end", F.date_sub(following, 1)).alias("price_end"))


def line_costs(order_lines: DataFrame, price_history: DataFrame, listings: DataFrame, by=("order_id",)) -> DataFrame:
    """Per order, or other columns of the lines: product cost (price x qty) and shipping (listing rate once per
    line) of the given lines, which the caller has already deduplicated."""
    rates = listings.dropDuplicates(LISTING_KEY).select(*LISTING_KEY, "item_shipping_cost")
    return (
        order_lines.select(*VERSION_KEY, "order_id", "qty")
        .join(price_history.select(*VERSION_KEY, "price"), VERSION_KEY, "left")
        .join(rates, LISTING_KEY, "left")
        .groupBy(*by)
        .agg(
            F.sum(F.col("price") * F.col("qty")).alias("product_cost"),
            F.sum("item_shipping_cost").alias("shipping_cost"),
        )
    )


def totals_for(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Orders (one row per id) with totals from ``costs``; 0 without lines."""
    return orders.join(costs, "order_id", "left").select(
        "order_id",
        F.coalesce("product_cost", F.lit(0)).cast(MONEY).alias("total_product_cost"),
        F.coalesce("shipping_cost", F.lit(0)).cast(MONEY).alias("total_shipping_cost"),
    )


def order_totals(shop_orders, order_lines, price_history, listings) -> DataFrame:
    """Every order's product and shipping cost recomputed from its lines."""
    costs = line_costs(distinct_rows(order_lines), price_history, listings)
    return totals_for(unique_orders(shop_orders.select("order_id")), costs)


def with_totals(shop_orders: DataFrame, totals: DataFrame) -> DataFrame:
    """shop_orders, repeated rows included, with the stored totals replaced."""
    new = totals.select(
        "order_id",
        F.col("total_product_cost").alias("_p"),
        F.col("total_shipping_cost").alias("_s"),
    )
    return (
        shop_orders.join(new, "order_id", "left")
        .withColumn("total_product_cost", F.when(F.col("_p").isNotNull(), F.col("_p")).otherwise(F.col("total_product_cost")))
        .withColumn("total_shipping_cost", F.when(F.col("_s").isNotNull(), F.col("_s")).otherwise(F.col("total_shipping_cost")))
        .select(*shop_orders.columns)
    )


def with_some_totals(shop_orders: DataFrame, totals: DataFrame) -> DataFrame:
    """As ``with_totals``, for totals of few orders: most rows go from their scan to the result."""
    maybe, others = split_by_keys(shop_orders, totals, ["order_id"])
    return others.unionByName(with_totals(maybe, totals))


def audit_order_totals(shop_orders, order_lines, price_history, listings) -> DataFrame:
    """Orders whose stored totals differ from the recomputed ones."""
    computed = order_totals(shop_orders, order_lines, price_history, listings)
    stored = unique_orders(shop_orders).select(
        "order_id",
        F.col("total_product_cost").alias("stored_product_cost"),
        F.col("total_shipping_cost").alias("stored_shipping_cost"),
    )
    return (
        stored.join(computed, "order_id")
        .filter(
            ~F.col("stored_product_cost").eqNullSafe(F.col("total_product_cost"))
            | ~F.col("stored_shipping_cost").eqNullSafe(F.col("total_shipping_cost"))
        )
        .select(
            "order_id",
            "stored_product_cost",
            F.col("total_product_cost").alias("computed_product_cost"),
            "stored_shipping_cost",
            F.col("total_shipping_cost").alias("computed_shipping_cost"),
        )
    )


# Reference SQL (DuckDB dialect), used by tests.
PRICE_AS_OF_SQL = """
SELECT shop_name, product_id, price_start, price FROM price_history
WHERE price_start <= DATE '2018-08-15' AND (price_end IS NULL OR price_end >= DATE '2018-08-15')
"""

LINE_AMOUNTS_SQL = """
SELECT l.shop_name, l.product_id, l.price_start, l.order_id, l.qty, ph.price,
       CAST(ph.price * l.qty AS DECIMAL(19,4)) AS amount
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN price_history ph
  ON ph.shop_name = l.shop_name AND ph.product_id = l.product_id AND ph.price_start = l.price_start
"""

STALE_PRICE_LINES_SQL = """
WITH l AS (SELECT DISTINCT l.shop_name, l.product_id, l.price_start, l.order_id, o.ordered_date
           FROM order_lines l JOIN (SELECT DISTINCT order_id, ordered_date FROM shop_orders) o
           ON l.order_id = o.order_id),
s AS (SELECT * FROM l WHERE NOT EXISTS (
        SELECT 1 FROM price_history ph WHERE ph.shop_name = l.shop_name AND ph.product_id = l.product_id
          AND ph.price_start = l.price_start AND ph.price_start <= l.ordered_date
          AND (ph.price_end IS NULL OR ph.price_end >= l.ordered_date)))
SELECT s.shop_name, s.product_id, s.price_start, s.order_id, s.ordered_date,
       (SELECT min(v.price_start) FROM price_history v WHERE v.shop_name = s.shop_name
          AND v.product_id = s.product_id AND v.price_start <= s.ordered_date
          AND (v.price_end IS NULL OR v.price_end >= s.ordered_date)) AS in_force_start
FROM s
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT order_id, ordered_date, user_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""

UNLISTED_PRODUCTS_SQL = """
SELECT product_id, name, maker FROM products p
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.product_id = p.product_id)
"""

CURRENT_PRICE_SPREAD_SQL = """
SELECT product_id, count(DISTINCT shop_name) AS n_shops, min(price) AS min_price, max(price) AS max_price
FROM price_history WHERE price_end IS NULL AND price IS NOT NULL GROUP BY product_id
"""

ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT DISTINCT shop_name, product_id, item_shipping_cost FROM listings),
c AS (SELECT l.order_id, sum(ph.price * l.qty) AS p, sum(r.item_shipping_cost) AS s
      FROM l LEFT JOIN price_history ph
        ON ph.shop_name = l.shop_name AND ph.product_id = l.product_id AND ph.price_start = l.price_start
      LEFT JOIN r ON r.shop_name = l.shop_name AND r.product_id = l.product_id
      GROUP BY l.order_id)
SELECT o.order_id, CAST(coalesce(c.p, 0) AS DECIMAL(19,4)) AS total_product_cost,
       CAST(coalesce(c.s, 0) AS DECIMAL(19,4)) AS total_shipping_cost
FROM (SELECT DISTINCT order_id FROM shop_orders) o LEFT JOIN c ON o.order_id = c.order_id
"""

AUDIT_ORDER_TOTALS_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL}),
o AS (SELECT DISTINCT order_id, total_product_cost, total_shipping_cost FROM shop_orders)
SELECT o.order_id, o.total_product_cost AS stored_product_cost, t.total_product_cost AS computed_product_cost,
       o.total_shipping_cost AS stored_shipping_cost, t.total_shipping_cost AS computed_shipping_cost
FROM o JOIN t ON o.order_id = t.order_id
WHERE o.total_product_cost <> t.total_product_cost OR o.total_shipping_cost <> t.total_shipping_cost
"""

PRICE_HISTORY_AS_SCD_SQL = """
SELECT shop_name, product_id, price_start, price,
       least(price_end, CAST(lead(price_start) OVER (PARTITION BY shop_name, product_id ORDER BY price_start) - INTERVAL 1 DAY AS DATE)) AS price_end
FROM price_history WHERE price_end IS NULL OR price_end >= price_start
"""
