"""Report jobs: read the tables under ``base`` and run one report with its
default parameters.  Each function takes ``(spark, base)`` and returns the
result DataFrame without running it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators import analytics as A
from stallbook.operators import baskets, exports, recommend, subjects
from stallbook.operators import reports as R
from stallbook.session import new_run_dir, stored
from stallbook.sources.tables import read_table, read_tables


def _t(spark, base, name):
    return read_table(spark, base, name)


def product_name(products: DataFrame, product_id: int):
    """The name of one product as a scalar subquery column (no driver round trip)."""
    return products.filter(F.col("product_id") == product_id).select("name").scalar()


def avg_price_in_period(spark: SparkSession, base: str) -> DataFrame:
    products = _t(spark, base, "products")
    return R.avg_price_in_period(_t(spark, base, "price_history"), products, product_name(products, 17))


def avg_price_overlapping(spark: SparkSession, base: str) -> DataFrame:
    products = _t(spark, base, "products")
    return R.avg_price_overlapping(_t(spark, base, "price_history"), products, product_name(products, 17))


def top_rated_products(spark: SparkSession, base: str) -> DataFrame:
    return R.top_rated_products(_t(spark, base, "ratings"))


def avg_delivery_days(spark: SparkSession, base: str) -> DataFrame:
    return R.avg_delivery_days(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"))


def avg_delivery_days_by_product(spark: SparkSession, base: str) -> DataFrame:
    return R.avg_delivery_days_by_product(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"))


def avg_delivery_days_by_product_in_period(spark: SparkSession, base: str) -> DataFrame:
    return R.avg_delivery_days_by_product_in_period(_t(spark, base, "shop_orders"), _t(spark, base, "order_lines"))


def fastest_employees(spark: SparkSession, base: str) -> DataFrame:
    return R.fastest_employees(_t(spark, base, "complaints"), _t(spark, base, "employees"))


def shops_per_product(spark: SparkSession, base: str) -> DataFrame:
    return R.shops_per_product(_t(spark, base, "products"), _t(spark, base, "listings"))


def revenue_by_shop_month(spark: SparkSession, base: str) -> DataFrame:
    return A.revenue_by_shop_month(
        _t(spark, base, "order_lines"), _t(spark, base, "shop_orders"), _t(spark, base, "price_history")
    )


def return_rate_by_product(spark: SparkSession, base: str) -> DataFrame:
    return A.return_rate_by_product(_t(spark, base, "order_lines"))


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    return A.rating_histogram(_t(spark, base, "ratings"))


def delivery_days_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.delivery_days_quantiles(_t(spark, base, "order_lines"), _t(spark, base, "shop_orders"))


def distinct_buyers_per_product(spark: SparkSession, base: str) -> DataFrame:
    return A.distinct_buyers_per_product(_t(spark, base, "order_lines"), _t(spark, base, "shop_orders"))


def heavy_hitter_products(spark: SparkSession, base: str) -> DataFrame:
    return A.heavy_hitter_products(_t(spark, base, "order_lines"))


def top_products_by_units(spark: SparkSession, base: str) -> DataFrame:
    return A.top_products_by_units(_t(spark, base, "order_lines"))


def complaint_backlog_by_employee(spark: SparkSession, base: str) -> DataFrame:
    return A.complaint_backlog_by_employee(_t(spark, base, "complaints"))


def complaint_resolution_by_month(spark: SparkSession, base: str) -> DataFrame:
    return A.complaint_resolution_by_month(_t(spark, base, "complaints"))


def shop_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return A.shop_scorecard(
        _t(spark, base, "listings"),
        _t(spark, base, "order_lines"),
        _t(spark, base, "shop_orders"),
        _t(spark, base, "ratings"),
        _t(spark, base, "complaints"),
    )


def user_purchase_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.user_purchase_summary(
        _t(spark, base, "shop_orders"), _t(spark, base, "order_lines"), _t(spark, base, "price_history")
    )


def buyer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return A.buyer_cohorts(_t(spark, base, "shop_orders"))


def comment_activity_by_product(spark: SparkSession, base: str) -> DataFrame:
    return A.comment_activity_by_product(_t(spark, base, "comments"), _t(spark, base, "replies"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return baskets.products_bought_together(_t(spark, base, "order_lines"))


def recommend_products(spark: SparkSession, base: str) -> DataFrame:
    return recommend.recommend_products(*[_t(spark, base, name) for name in ("ratings", "order_lines", "shop_orders")])


def complaint_subject_activity(spark: SparkSession, base: str) -> DataFrame:
    names = ["complaints", "archived_complaints", "listings", "comments", "order_lines"]
    return subjects.complaint_subject_activity(*[_t(spark, base, name) for name in names])


def sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    return A.sales_by_category(*[_t(spark, base, name) for name in ("order_lines", "shop_orders", "products", "price_history")])


def price_change_response(spark: SparkSession, base: str) -> DataFrame:
    return A.price_change_response(*[_t(spark, base, name) for name in ("price_history", "order_lines", "shop_orders")])


def product_documents(spark: SparkSession, base: str) -> DataFrame:
    """Writes the documents as JSON lines for the search site, and returns them."""
    names = ("products", "listings", "price_history", "ratings")
    found = stored(exports.product_documents(*[_t(spark, base, name) for name in names]), "product_documents")
    found.write.json(new_run_dir(spark, "product_documents_json"), ignoreNullFields=False)
    return found


def export_user_data(spark: SparkSession, base: str) -> DataFrame:
    return exports.export_user_data(read_tables(spark, base))
