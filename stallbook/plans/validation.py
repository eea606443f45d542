"""Validation and lookup jobs over the tables under ``base``; each takes
``(spark, base)`` and returns the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallbook.operators import checks as C
from stallbook.operators import guards as G
from stallbook.operators import pricing as P
from stallbook.session import new_run_dir
from stallbook.sources import feed
from stallbook.sources.tables import SOURCE_TABLES, read_table, read_tables


def _sources(spark, base) -> dict[str, DataFrame]:
    return read_tables(spark, base, SOURCE_TABLES)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return C.check_not_null(_sources(spark, base))


def check_string_length(spark: SparkSession, base: str) -> DataFrame:
    return C.check_string_length(_sources(spark, base))


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    return C.check_primary_key(_sources(spark, base))


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    return C.check_foreign_key(_sources(spark, base))


def check_numeric_range(spark: SparkSession, base: str) -> DataFrame:
    return C.check_numeric_range(_sources(spark, base))


def check_status_domain(spark: SparkSession, base: str) -> DataFrame:
    return C.check_status_domain(_sources(spark, base))


def check_date_order(spark: SparkSession, base: str) -> DataFrame:
    return C.check_date_order(_sources(spark, base))


def audit_price_intervals(spark: SparkSession, base: str) -> DataFrame:
    return C.audit_price_intervals(read_table(spark, base, "price_history"))


def verify_purchaser(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base, ["ratings", "complaints", "shop_orders"])
    return C.verify_purchaser(t["ratings"], t["complaints"], t["shop_orders"])


def check_complaint_subject(spark: SparkSession, base: str) -> DataFrame:
    return C.check_complaint_subject(read_table(spark, base, "complaints"))


def check_clock(spark: SparkSession, base: str) -> DataFrame:
    return G.check_clock(read_table(spark, base, "table_changes"))


def guard_immutable(spark: SparkSession, base: str) -> DataFrame:
    return G.guard_immutable(read_table(spark, base, "table_changes"))


def guard_frozen_columns(spark: SparkSession, base: str) -> DataFrame:
    return G.guard_frozen_columns(read_table(spark, base, "table_changes"), read_table(spark, base, "price_history"))


def apply_defaults(spark: SparkSession, base: str) -> DataFrame:
    return G.apply_defaults(read_table(spark, base, "table_changes"))


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    return G.assign_complaint_ids(read_table(spark, base, "complaints"), read_table(spark, base, "table_changes"))


def read_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Route well-formed changes by target (in seq order) and quarantine the
    rest under a fresh folder; return each distinct change with its verdict."""
    changes = read_table(spark, base, "table_changes")
    paths = feed.route_changes(changes, new_run_dir(spark, "read_change_feed"))
    # With its schema stated, a folder without any change reads as empty.
    routed = spark.read.schema(changes.schema).parquet(paths["routed"]).select("seq", "target_table", "op", F.lit(None).cast("string").alias("reason"))
    with_reason = T.StructType([*changes.schema.fields, T.StructField("reason", T.StringType())])
    quarantined = spark.read.schema(with_reason).parquet(paths["quarantine"]).select("seq", "target_table", "op", "reason")
    return routed.unionByName(quarantined)


def price_as_of(spark: SparkSession, base: str) -> DataFrame:
    return P.price_as_of(read_table(spark, base, "price_history"))


def line_amounts(spark: SparkSession, base: str) -> DataFrame:
    return P.line_amounts(read_table(spark, base, "order_lines"), read_table(spark, base, "price_history"))


def stale_price_lines(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base, ["order_lines", "shop_orders", "price_history"])
    return P.stale_price_lines(t["order_lines"], t["shop_orders"], t["price_history"])


def orders_without_lines(spark: SparkSession, base: str) -> DataFrame:
    return P.orders_without_lines(read_table(spark, base, "shop_orders"), read_table(spark, base, "order_lines"))


def unlisted_products(spark: SparkSession, base: str) -> DataFrame:
    return P.unlisted_products(read_table(spark, base, "products"), read_table(spark, base, "listings"))


def current_price_spread(spark: SparkSession, base: str) -> DataFrame:
    return P.current_price_spread(read_table(spark, base, "price_history"))


def price_history_as_scd(spark: SparkSession, base: str) -> DataFrame:
    return P.price_history_as_scd(read_table(spark, base, "price_history"))


def price_change_frequency(spark: SparkSession, base: str) -> DataFrame:
    return P.price_change_frequency(read_table(spark, base, "price_history"))


def audit_order_totals(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base, ["shop_orders", "order_lines", "price_history", "listings"])
    return P.audit_order_totals(t["shop_orders"], t["order_lines"], t["price_history"], t["listings"])
