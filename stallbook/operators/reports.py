"""The six marketplace reports: prices, ratings, delivery times, complaint
handling and distribution.

Each report is a pure function of DataFrames.  Reports whose stored logic is
known to be off (a NULL comparison that is never true, a period filter
missing on one side) exist in two forms: as written, and corrected.
Every mean is exact and rounded half away from zero to two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions import days_between, mean_2dp, rounded_mean
from stallbook.operators.common import (
    as_date,
    as_value,
    distinct_rows,
    sql_mean,
    unique_orders,
)

PRICE_PERIOD = ("2018-08-01", "2018-08-31")
RATING_PERIOD = ("2018-08-01", "2018-08-31")
DELIVERY_PERIOD = ("2018-06-01", "2018-06-30")


def _named_products(products: DataFrame, name) -> DataFrame:
    return products.filter(F.col("name") == as_value(name)).select("product_id", "name")


def _price_report(price_history: DataFrame, products: DataFrame, name, qualifies: Column) -> DataFrame:
    versions = price_history.filter(qualifies).select("product_id", "price")
    return (
        versions.join(_named_products(products, name), "product_id")
        .groupBy("product_id", "name")
        .agg(mean_2dp("price", scale=4).alias("average_price"))
    )


def avg_price_in_period(price_history, products, name, start=PRICE_PERIOD[0], end=PRICE_PERIOD[1]):
    """Mean price of versions of the named products that start or end in the
    period.  An open version qualifies only through its start, as written."""
    s, e = as_date(start), as_date(end)
    qualifies = F.col("price_start").between(s, e) | F.col("price_end").between(s, e)
    return _price_report(price_history, products, name, qualifies)


def avg_price_overlapping(price_history, products, name, start=PRICE_PERIOD[0], end=PRICE_PERIOD[1]):
    """Mean price of every version in force on at least one day of the period."""
    s, e = as_date(start), as_date(end)
    qualifies = (F.col("price_start") <= e) & (F.col("price_end").isNull() | (F.col("price_end") >= s))
    return _price_report(price_history, products, name, qualifies)


def top_rated_products(ratings, start=RATING_PERIOD[0], end=RATING_PERIOD[1], stars=5, min_count=100):
    """Products with at least ``min_count`` ratings of ``stars`` dated in the
    period, with the count and mean of all their ratings ever, best first.

    One grouped pass: the threshold is a conditional count next to the
    overall count and sum, so ratings are read and shuffled once.
    """
    s, e = as_date(start), as_date(end)
    hit = (F.col("rating") == stars) & F.col("rating_date").between(s, e)
    per_product = (
        distinct_rows(ratings)
        .groupBy("product_id")
        .agg(
            F.count_if(hit).alias("hits"),
            F.count("rating").alias("num_ratings"),
            F.sum(F.col("rating").cast("long")).alias("total"),
        )
        .filter(F.col("hits") >= min_count)
    )
    return per_product.orderBy(
        (F.col("total") / F.col("num_ratings")).desc(), F.col("product_id").asc()
    ).select(
        "product_id",
        "num_ratings",
        rounded_mean("total", "num_ratings").alias("average_rating"),
    )


def _lines_with_orders(order_lines: DataFrame, shop_orders: DataFrame, line_filter=None, order_filter=None):
    lines = order_lines if line_filter is None else order_lines.filter(line_filter)
    orders = shop_orders.select("order_id", "ordered_date")
    if order_filter is not None:
        orders = orders.filter(order_filter)
    lines = distinct_rows(lines, ["order_id"])
    return lines.join(unique_orders(orders), "order_id")


def _wait() -> Column:
    return days_between("ordered_date", "delivery_date")


def avg_delivery_days(shop_orders, order_lines, start=DELIVERY_PERIOD[0], end=DELIVERY_PERIOD[1]):
    """Mean days from order to delivery over delivered lines of orders placed
    in the period; always one row, NULL when nothing qualifies."""
    joined = _lines_with_orders(
        order_lines,
        shop_orders,
        line_filter=F.col("status") == "delivered",
        order_filter=F.col("ordered_date").between(as_date(start), as_date(end)),
    )
    return joined.agg(mean_2dp(_wait()).alias("average_wait_days"))


def avg_delivery_days_by_product(shop_orders, order_lines, start=DELIVERY_PERIOD[0], end=DELIVERY_PERIOD[1]):
    """For products with a line qualifying for :func:`avg_delivery_days`, the
    mean wait over all their lines with a delivery date, any month and status
    (the report as written).  One grouped pass with a qualifying flag."""
    s, e = as_date(start), as_date(end)
    qualifies = (F.col("status") == "delivered") & F.col("ordered_date").between(s, e)
    return (
        _lines_with_orders(order_lines, shop_orders)
        .groupBy("product_id")
        .agg(F.bool_or(qualifies).alias("q"), mean_2dp(_wait()).alias("average_wait_days"))
        .filter("q")
        .drop("q")
    )


def avg_delivery_days_by_product_in_period(
    shop_orders, order_lines, start=DELIVERY_PERIOD[0], end=DELIVERY_PERIOD[1]
):
    """Corrected per-product form: delivered lines of orders placed in the period."""
    joined = _lines_with_orders(
        order_lines,
        shop_orders,
        line_filter=F.col("status") == "delivered",
        order_filter=F.col("ordered_date").between(as_date(start), as_date(end)),
    )
    return joined.groupBy("product_id").agg(mean_2dp(_wait()).alias("average_wait_days"))


def fastest_employees(complaints, employees):
    """Employees whose rounded mean days from assignment to resolution is the
    lowest; ties kept.  The minimum is a scalar subquery over the per-employee
    means, which are few (one row per employee)."""
    handled = complaints.filter(
        F.col("employee_id").isNotNull()
        & F.col("date_assigned").isNotNull()
        & F.col("date_addressed").isNotNull()
    )
    latency = (
        handled.groupBy("employee_id")
        .agg(mean_2dp(days_between("date_assigned", "date_addressed")).alias("latency_days"))
        .join(employees.select("employee_id", "name"), "employee_id")
    )
    lowest = latency.agg(F.min("latency_days")).scalar()
    return latency.filter(F.col("latency_days") == lowest).select("employee_id", "name", "latency_days")


def shops_per_product(products, listings, maker="Veltrix"):
    """Number of distinct shops listing each product of ``maker``."""
    made = products.filter(F.col("maker") == as_value(maker)).select("product_id", "name")
    return (
        listings.select("product_id", "shop_name")
        .join(made, "product_id")
        .groupBy("product_id", "name")
        .agg(F.countDistinct("shop_name").alias("num_selling_shops"))
    )


# Reference SQL (DuckDB dialect) with the default parameters, used by tests.
PRODUCT_17_NAME_SQL = "(SELECT name FROM products WHERE product_id = 17)"

AVG_PRICE_IN_PERIOD_SQL = f"""
SELECT ph.product_id, p.name, {sql_mean('sum(ph.price)', 'count(ph.price)', 4)} AS average_price
FROM price_history ph JOIN products p ON ph.product_id = p.product_id
WHERE p.name = {PRODUCT_17_NAME_SQL}
  AND (ph.price_start BETWEEN DATE '2018-08-01' AND DATE '2018-08-31'
       OR ph.price_end BETWEEN DATE '2018-08-01' AND DATE '2018-08-31')
GROUP BY ph.product_id, p.name
"""

AVG_PRICE_OVERLAPPING_SQL = f"""
SELECT ph.product_id, p.name, {sql_mean('sum(ph.price)', 'count(ph.price)', 4)} AS average_price
FROM price_history ph JOIN products p ON ph.product_id = p.product_id
WHERE p.name = {PRODUCT_17_NAME_SQL}
  AND ph.price_start <= DATE '2018-08-31'
  AND (ph.price_end IS NULL OR ph.price_end >= DATE '2018-08-01')
GROUP BY ph.product_id, p.name
"""

TOP_RATED_PRODUCTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ratings),
g AS (
  SELECT product_id,
         count(*) FILTER (WHERE rating = 5 AND rating_date BETWEEN DATE '2018-08-01' AND DATE '2018-08-31') AS hits,
         count(rating) AS n, sum(rating) AS s
  FROM r GROUP BY product_id)
SELECT product_id, n AS num_ratings, {sql_mean('s', 'n')} AS average_rating
FROM g WHERE hits >= 100
ORDER BY s / n DESC, product_id
"""

_DELIVERED_IN_JUNE = """
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN (SELECT DISTINCT order_id, ordered_date FROM shop_orders) o ON l.order_id = o.order_id
"""

AVG_DELIVERY_DAYS_SQL = f"""
SELECT {sql_mean('sum(date_diff(\'day\', o.ordered_date, l.delivery_date))', 'count(l.delivery_date)')}
       AS average_wait_days
{_DELIVERED_IN_JUNE}
WHERE l.status = 'delivered' AND o.ordered_date BETWEEN DATE '2018-06-01' AND DATE '2018-06-30'
"""

AVG_DELIVERY_DAYS_BY_PRODUCT_SQL = f"""
SELECT l.product_id,
       {sql_mean('sum(date_diff(\'day\', o.ordered_date, l.delivery_date))', 'count(l.delivery_date)')}
       AS average_wait_days
{_DELIVERED_IN_JUNE}
GROUP BY l.product_id
HAVING bool_or(l.status = 'delivered' AND o.ordered_date BETWEEN DATE '2018-06-01' AND DATE '2018-06-30')
"""

AVG_DELIVERY_DAYS_BY_PRODUCT_IN_PERIOD_SQL = f"""
SELECT l.product_id,
       {sql_mean('sum(date_diff(\'day\', o.ordered_date, l.delivery_date))', 'count(l.delivery_date)')}
       AS average_wait_days
{_DELIVERED_IN_JUNE}
WHERE l.status = 'delivered' AND o.ordered_date BETWEEN DATE '2018-06-01' AND DATE '2018-06-30'
GROUP BY l.product_id
"""

FASTEST_EMPLOYEES_SQL = f"""
WITH lat AS (
  SELECT c.employee_id, e.name,
         {sql_mean('sum(date_diff(\'day\', c.date_assigned, c.date_addressed))', 'count(*)')} AS latency_days
  FROM complaints c JOIN employees e ON c.employee_id = e.employee_id
  WHERE c.date_assigned IS NOT NULL AND c.date_addressed IS NOT NULL
  GROUP BY c.employee_id, e.name)
SELECT employee_id, name, latency_days FROM lat
WHERE latency_days = (SELECT min(latency_days) FROM lat)
"""

SHOPS_PER_PRODUCT_SQL = """
SELECT p.product_id, p.name, count(DISTINCT l.shop_name) AS num_selling_shops
FROM products p JOIN listings l ON p.product_id = l.product_id
WHERE p.maker = 'Veltrix'
GROUP BY p.product_id, p.name
"""
