"""Marketplace analytics beyond the six fixed reports.

Every aggregation is a partial + final hash aggregate, so a hot product,
shop or user is combined map-side before the shuffle instead of landing
whole in one task.  Quantile summaries are used where the question is approximate by
nature and the sketch meets the allowed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions import days_between, mean_2dp, word_count
from stallbook.operators.common import distinct_rows, sql_mean, unique_orders
from stallbook.sources.tables import LISTING_KEY, VERSION_KEY


def _line_prices(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Lines with the price of their version (NULL when there is none)."""
    return lines.join(price_history.select(*VERSION_KEY, "price"), VERSION_KEY, "left")


def _amount():
    return F.col("price") * F.col("qty")


def revenue_by_shop_month(order_lines, shop_orders, price_history) -> DataFrame:
    """Lines, units and revenue per shop and month of ordering."""
    lines = distinct_rows(order_lines, ["order_id"]).join(
        unique_orders(shop_orders.select("order_id", "ordered_date")), "order_id"
    )
    return (
        _line_prices(lines, price_history)
        .groupBy("shop_name", F.trunc("ordered_date", "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.col("qty").cast("long")).alias("units"),
            F.sum(_amount()).alias("revenue"),
        )
        .select(
            "shop_name",
            "order_month",
            "n_lines",
            F.coalesce("units", F.lit(0)).alias("units"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        )
    )


def return_rate_by_product(order_lines) -> DataFrame:
    """Share of delivered-or-returned lines of each product that were returned."""
    done = distinct_rows(order_lines.filter(F.col("status").isin("delivered", "returned")))
    return (
        done.groupBy("product_id")
        .agg(
            F.count_if(F.col("status") == "delivered").alias("n_delivered"),
            F.count_if(F.col("status") == "returned").alias("n_returned"),
        )
        .withColumn(
            "return_rate",
            F.col("n_returned").cast("double") / (F.col("n_delivered") + F.col("n_returned")),
        )
    )


def rating_histogram(ratings) -> DataFrame:
    """Number of ratings of each product at each star value."""
    return (
        distinct_rows(ratings.filter(F.col("rating").isNotNull()))
        .groupBy("product_id", "rating")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )


def delivery_days_quantiles(order_lines, shop_orders, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per product.

    ``percentile_approx`` keeps a mergeable quantile summary per product, so
    memory per group is bounded by ``accuracy`` whatever the group size; the
    rank error is at most n / accuracy.
    """
    delivered = order_lines.filter((F.col("status") == "delivered") & F.col("delivery_date").isNotNull())
    waits = distinct_rows(delivered, ["order_id"]).join(
        unique_orders(shop_orders.select("order_id", "ordered_date")), "order_id"
    )
    wait = days_between("ordered_date", "delivery_date")
    q = F.percentile_approx(wait, [0.5, 0.9], accuracy)
    return (
        waits.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
        .select(
            "product_id",
            "n_lines",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
        )
    )


def distinct_buyers_per_product(order_lines, shop_orders) -> DataFrame:
    """Number of distinct users who ordered each product.

    HyperLogLog++ drifts by more than 5% at small cardinalities, so this is
    an exact two-phase distinct count instead: (product, user) pairs are
    deduplicated map-side and on a shuffle keyed by the pair, then counted
    per product.  A hot product is spread over the pair hash, not one task.
    """
    buys = order_lines.select("order_id", "product_id").join(
        shop_orders.select("order_id", "user_id"), "order_id"
    )
    return buys.groupBy("product_id").agg(
        F.countDistinct("user_id").cast("double").alias("buyers_estimate")
    )


def heavy_hitter_products(order_lines, share: float = 0.01) -> DataFrame:
    """Products appearing in at least ``share`` of all order lines.

    The per-product counts come from one partially aggregated pass and are
    exact, which is within any allowed error; the total is a scalar
    subquery over the same scan.
    """
    counts = order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = order_lines.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_lines") >= total * F.lit(share))


def top_products_by_units(order_lines, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units ordered (ties by product id)."""
    units = (
        distinct_rows(order_lines)
        .groupBy("product_id")
        .agg(F.coalesce(F.sum(F.col("qty").cast("long")), F.lit(0)).alias("units"))
    )
    order = [F.col("units").desc(), F.col("product_id").asc()]
    top = units.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "product_id",
        "units",
    )


def complaint_backlog_by_employee(complaints) -> DataFrame:
    """Open complaints per employee, with the oldest assignment date."""
    return (
        complaints.filter((F.col("status") == "being handled") & F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("n_open"), F.min("date_assigned").alias("oldest_assigned"))
    )


def complaint_resolution_by_month(complaints) -> DataFrame:
    """Complaints filed per month, how many are addressed, and mean days to address."""
    done = (F.col("status") == "addressed") & F.col("date_addressed").isNotNull()
    return complaints.groupBy(F.trunc("date_filed", "month").alias("filed_month")).agg(
        F.count(F.lit(1)).alias("n_filed"),
        F.count_if(done).alias("n_addressed"),
        mean_2dp(F.when(done, days_between("date_filed", "date_addressed"))).alias("avg_days_to_address"),
    )


def shop_scorecard(listings, order_lines, shop_orders, ratings, complaints) -> DataFrame:
    """Per shop in listings: lines sold, mean rating, complaints and mean delivery days.

    Each fact table is reduced to one row per shop before the joins, so the
    joins only see as many rows as there are shops.
    """
    shops = listings.select("shop_name").distinct()
    lines = distinct_rows(order_lines, ["order_id"]).join(
        unique_orders(shop_orders.select("order_id", "ordered_date")), "order_id", "left"
    )
    waited = (F.col("status") == "delivered") & F.col("ordered_date").isNotNull()
    line_stats = lines.groupBy("shop_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        mean_2dp(F.when(waited, days_between("ordered_date", "delivery_date"))).alias("avg_wait_days"),
    )
    rating_stats = distinct_rows(ratings).groupBy("shop_name").agg(mean_2dp("rating").alias("avg_rating"))
    complaint_stats = (
        complaints.filter(F.col("subject_kind").isin("shop", "order_line"))
        .groupBy(F.col("subject_shop_name").alias("shop_name"))
        .agg(F.count(F.lit(1)).alias("n_complaints"))
    )
    return (
        shops.join(line_stats, "shop_name", "left")
        .join(rating_stats, "shop_name", "left")
        .join(complaint_stats, "shop_name", "left")
        .select(
            "shop_name",
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            "avg_rating",
            F.coalesce("n_complaints", F.lit(0)).alias("n_complaints"),
            "avg_wait_days",
        )
    )


def user_purchase_summary(shop_orders, order_lines, price_history) -> DataFrame:
    """Per buying user: orders, lines, spend and first and last order dates.

    Lines are priced and reduced to one row per order before meeting the
    orders, then orders are reduced to one row per user.
    """
    per_order = (
        _line_prices(distinct_rows(order_lines), price_history)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(_amount()).alias("spend"))
    )
    orders = unique_orders(shop_orders.select("order_id", "user_id", "ordered_date"))
    return (
        orders.join(per_order, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,4)").alias("spend"),
            F.min("ordered_date").alias("first_order"),
            F.max("ordered_date").alias("last_order"),
        )
    )


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def buyer_cohorts(shop_orders) -> DataFrame:
    """Buyers by month of first order, counted in each month they order again.

    Orders are first reduced to distinct (user, month) pairs, which bounds
    every user's group by the number of months, so the per-user window
    below stays small even for the heaviest buyer.
    """
    pairs = shop_orders.select("user_id", F.trunc("ordered_date", "month").alias("month")).distinct()
    with_cohort = pairs.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    return (
        with_cohort.groupBy(
            "cohort_month",
            (_month_index("month") - _month_index("cohort_month")).cast("int").alias("month_offset"),
        )
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def comment_activity_by_product(comments, replies) -> DataFrame:
    """Per product: comments, replies to them and mean words per comment."""
    reply_counts = replies.groupBy("comment_id").agg(F.count(F.lit(1)).alias("n_replies"))
    return (
        comments.select("comment_id", "product_id", word_count("text").alias("words"))
        .join(reply_counts, "comment_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.coalesce(F.sum("n_replies"), F.lit(0)).alias("n_replies"),
            mean_2dp("words").alias("avg_words"),
        )
    )


def sales_by_category(order_lines, shop_orders, products, price_history) -> DataFrame:
    """Monthly sales per category and maker, per category, and of the whole marketplace.

    ``level`` ('maker', 'category' or 'all') tells subtotals from groups whose
    category or maker is NULL.
    """
    orders = unique_orders(shop_orders.select("order_id", "ordered_date", "user_id"))
    lines = _line_prices(distinct_rows(order_lines, ["order_id"]).join(orders, "order_id"), price_history)
    lines = lines.join(products.select("product_id", "category", "maker"), "product_id", "left")
    # One row per order and maker: an order has one buyer and one day.
    lines = lines.groupBy(F.trunc("ordered_date", "month").alias("order_month"), "category", "maker", "order_id", "user_id").agg(
        F.sum(F.col("qty").cast("long")).alias("units"), F.sum(_amount()).alias("revenue")
    )
    month, category, maker = F.col("order_month"), F.col("category"), F.col("maker")
    levels = F.when(F.grouping("category") == 1, "all").when(F.grouping("maker") == 1, "category").otherwise("maker")
    found = lines.groupingSets([[month, category, maker], [month, category], [month]], month, category, maker).agg(
        levels.alias("level"),
        F.countDistinct("order_id").alias("n_orders"),
        F.countDistinct("user_id").alias("n_buyers"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    )
    return found.select("order_month", "level", "category", "maker", "n_orders", "n_buyers", "units", "revenue")


def price_change_response(price_history, order_lines, shop_orders, days: int = 28) -> DataFrame:
    """For each price change of a listing, units ordered in the days before and from it on.

    A change is a version that is not its listing's first.  All lines of the
    listing count, whichever version they were sold at.
    """
    in_order = Window.partitionBy(*LISTING_KEY).orderBy("price_start")
    versions = price_history.dropDuplicates(VERSION_KEY).withColumns({"first": F.row_number().over(in_order) == 1, "old_price": F.lag("price").over(in_order)})
    changes = versions.where("not first").select(*VERSION_KEY, "old_price", F.col("price").alias("new_price"))
    orders = unique_orders(shop_orders.select("order_id", "ordered_date"))
    # One row per listing and day, so a popular listing is no larger than others.
    daily = distinct_rows(order_lines, ["order_id"]).join(orders, "order_id").groupBy(*LISTING_KEY, "ordered_date").agg(F.sum("qty").alias("units"))
    since = F.datediff("ordered_date", "price_start")
    near = changes.select(*VERSION_KEY).join(daily, LISTING_KEY).where(since.between(-days, days - 1))
    sums = near.groupBy(*VERSION_KEY).agg(F.sum(F.when(since < 0, F.col("units"))).alias("before"), F.sum(F.when(since >= 0, F.col("units"))).alias("after"))
    return changes.join(sums, VERSION_KEY, "left").select(
        *VERSION_KEY, "old_price", "new_price", F.coalesce("before", F.lit(0)).alias("units_before"), F.coalesce("after", F.lit(0)).alias("units_after")
    )


# Reference SQL (DuckDB dialect), used by tests.
_LINES_WITH_ORDERS = """
  (SELECT DISTINCT * FROM order_lines) l
  JOIN (SELECT DISTINCT order_id, ordered_date, user_id FROM shop_orders) o ON l.order_id = o.order_id
"""

REVENUE_BY_SHOP_MONTH_SQL = f"""
SELECT l.shop_name, CAST(date_trunc('month', o.ordered_date) AS DATE) AS order_month,
       count(*) AS n_lines, coalesce(sum(l.qty), 0) AS units,
       CAST(coalesce(sum(ph.price * l.qty), 0) AS DECIMAL(38,4)) AS revenue
FROM {_LINES_WITH_ORDERS}
LEFT JOIN price_history ph
  ON ph.shop_name = l.shop_name AND ph.product_id = l.product_id AND ph.price_start = l.price_start
GROUP BY 1, 2
"""

RETURN_RATE_BY_PRODUCT_SQL = """
SELECT product_id, count(*) FILTER (WHERE status = 'delivered') AS n_delivered,
       count(*) FILTER (WHERE status = 'returned') AS n_returned,
       CAST(count(*) FILTER (WHERE status = 'returned') AS DOUBLE) / count(*) AS return_rate
FROM (SELECT DISTINCT * FROM order_lines) WHERE status IN ('delivered', 'returned')
GROUP BY product_id
"""

RATING_HISTOGRAM_SQL = """
SELECT product_id, rating, count(*) AS n_ratings
FROM (SELECT DISTINCT * FROM ratings) WHERE rating IS NOT NULL
GROUP BY product_id, rating
"""

HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, count(*) AS est_lines FROM order_lines GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)
"""

TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank_no, product_id, units
FROM (SELECT product_id, coalesce(sum(qty), 0) AS units FROM (SELECT DISTINCT * FROM order_lines)
      GROUP BY product_id)
ORDER BY units DESC, product_id LIMIT 10
"""

COMPLAINT_BACKLOG_BY_EMPLOYEE_SQL = """
SELECT employee_id, count(*) AS n_open, min(date_assigned) AS oldest_assigned
FROM complaints WHERE status = 'being handled' AND employee_id IS NOT NULL
GROUP BY employee_id
"""

COMPLAINT_RESOLUTION_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', date_filed) AS DATE) AS filed_month, count(*) AS n_filed,
       count(*) FILTER (WHERE status = 'addressed' AND date_addressed IS NOT NULL) AS n_addressed,
       {sql_mean("sum(date_diff('day', date_filed, date_addressed)) FILTER (WHERE status = 'addressed')",
                 "count(date_addressed) FILTER (WHERE status = 'addressed')")} AS avg_days_to_address
FROM complaints GROUP BY 1
"""

SHOP_SCORECARD_SQL = f"""
WITH s AS (SELECT DISTINCT shop_name FROM listings),
l AS (SELECT l.shop_name, count(*) AS n_lines,
             sum(date_diff('day', o.ordered_date, l.delivery_date)) FILTER (WHERE l.status = 'delivered') AS w,
             count(l.delivery_date) FILTER (WHERE l.status = 'delivered' AND o.order_id IS NOT NULL) AS wn
      FROM (SELECT DISTINCT * FROM order_lines) l
      LEFT JOIN (SELECT DISTINCT order_id, ordered_date FROM shop_orders) o ON l.order_id = o.order_id
      GROUP BY l.shop_name),
r AS (SELECT shop_name, sum(rating) AS rs, count(rating) AS rn FROM (SELECT DISTINCT * FROM ratings) GROUP BY 1),
c AS (SELECT subject_shop_name AS shop_name, count(*) AS n FROM complaints
      WHERE subject_kind IN ('shop', 'order_line') GROUP BY 1)
SELECT s.shop_name, coalesce(l.n_lines, 0) AS n_lines, {sql_mean('r.rs', 'r.rn')} AS avg_rating,
       coalesce(c.n, 0) AS n_complaints, {sql_mean('l.w', 'l.wn')} AS avg_wait_days
FROM s LEFT JOIN l ON s.shop_name = l.shop_name LEFT JOIN r ON s.shop_name = r.shop_name
LEFT JOIN c ON s.shop_name = c.shop_name
"""

USER_PURCHASE_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, ordered_date FROM shop_orders),
p AS (SELECT l.order_id, count(*) AS n_lines, sum(ph.price * l.qty) AS spend
      FROM (SELECT DISTINCT * FROM order_lines) l
      LEFT JOIN price_history ph
        ON ph.shop_name = l.shop_name AND ph.product_id = l.product_id AND ph.price_start = l.price_start
      GROUP BY l.order_id)
SELECT o.user_id, count(*) AS n_orders, coalesce(sum(p.n_lines), 0) AS n_lines,
       CAST(coalesce(sum(p.spend), 0) AS DECIMAL(38,4)) AS spend,
       min(o.ordered_date) AS first_order, max(o.ordered_date) AS last_order
FROM o LEFT JOIN p ON o.order_id = p.order_id GROUP BY o.user_id
"""

BUYER_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', ordered_date) AS DATE) AS month FROM shop_orders),
c AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m)
SELECT cohort_month,
       CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER)
         AS month_offset,
       count(*) AS n_users
FROM c GROUP BY 1, 2
"""

SALES_BY_CATEGORY_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, ordered_date FROM shop_orders),
l AS (SELECT CAST(date_trunc('month', o.ordered_date) AS DATE) AS order_month, p.category, p.maker, l.order_id, o.user_id, l.qty, h.price * l.qty AS amount
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
      LEFT JOIN price_history h ON h.shop_name = l.shop_name AND h.product_id = l.product_id AND h.price_start = l.price_start)
SELECT order_month, CASE WHEN grouping(category) = 1 THEN 'all' WHEN grouping(maker) = 1 THEN 'category' ELSE 'maker' END AS level, category, maker,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_buyers, coalesce(sum(qty), 0) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS revenue
FROM l GROUP BY GROUPING SETS ((order_month, category, maker), (order_month, category), (order_month))
"""

PRICE_CHANGE_RESPONSE_SQL = """
WITH v AS (SELECT shop_name, product_id, price_start, price, lag(price) OVER w AS old_price, row_number() OVER w AS n
           FROM price_history WINDOW w AS (PARTITION BY shop_name, product_id ORDER BY price_start)),
l AS (SELECT l.shop_name, l.product_id, l.qty, o.ordered_date
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT order_id, ordered_date FROM shop_orders) o USING (order_id))
SELECT v.shop_name, v.product_id, v.price_start, v.old_price, v.price AS new_price,
       coalesce(sum(l.qty) FILTER (WHERE l.ordered_date < v.price_start), 0) AS units_before,
       coalesce(sum(l.qty) FILTER (WHERE l.ordered_date >= v.price_start), 0) AS units_after
FROM v LEFT JOIN l ON l.shop_name = v.shop_name AND l.product_id = v.product_id
     AND l.ordered_date >= v.price_start - 28 AND l.ordered_date < v.price_start + 28
WHERE v.n > 1 GROUP BY ALL
"""
