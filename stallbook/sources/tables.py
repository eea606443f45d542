"""Declared schemas, keys and references of the marketplace tables.

Every table is read with its declared schema, so a file whose types drift
fails at read time instead of producing silently different results.  The
registry below is the single place that names keys and references; the
validation, load and cascade jobs all derive their work from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)

LINE_KEY = ["shop_name", "product_id", "price_start", "order_id"]
RATING_KEY = LINE_KEY + ["user_id"]
LISTING_KEY = ["shop_name", "product_id"]
VERSION_KEY = ["shop_name", "product_id", "price_start"]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("maker", T.StringType()),
        ("category", T.StringType()),
    ),
    "listings": _schema(
        ("shop_name", T.StringType()),
        ("product_id", T.LongType()),
        ("stock_qty", T.IntegerType()),
        ("item_shipping_cost", MONEY),
    ),
    "price_history": _schema(
        ("shop_name", T.StringType()),
        ("product_id", T.LongType()),
        ("price_start", T.DateType()),
        ("price", MONEY),
        ("price_end", T.DateType()),
    ),
    "employees": _schema(
        ("employee_id", T.LongType()),
        ("name", T.StringType()),
        ("password", T.StringType()),
        ("salary", MONEY),
    ),
    "users": _schema(
        ("user_id", T.LongType()),
        ("name", T.StringType()),
        ("password", T.StringType()),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()),
        ("ordered_date", T.DateType()),
        ("shipping_addr", T.StringType()),
        ("total_shipping_cost", MONEY),
        ("total_product_cost", MONEY),
        ("user_id", T.LongType()),
    ),
    "order_lines": _schema(
        ("shop_name", T.StringType()),
        ("product_id", T.LongType()),
        ("price_start", T.DateType()),
        ("order_id", T.LongType()),
        ("qty", T.IntegerType()),
        ("status", T.StringType()),
        ("status_change_date", T.DateType()),
        ("delivery_date", T.DateType()),
    ),
    "ratings": _schema(
        ("shop_name", T.StringType()),
        ("product_id", T.LongType()),
        ("price_start", T.DateType()),
        ("order_id", T.LongType()),
        ("user_id", T.LongType()),
        ("rating", T.IntegerType()),
        ("rating_date", T.DateType()),
    ),
    "comments": _schema(
        ("comment_id", T.LongType()),
        ("text", T.StringType()),
        ("shop_name", T.StringType()),
        ("product_id", T.LongType()),
        ("price_start", T.DateType()),
        ("order_id", T.LongType()),
    ),
    "replies": _schema(
        ("reply_id", T.LongType()),
        ("text", T.StringType()),
        ("user_id", T.LongType()),
        ("comment_id", T.LongType()),
    ),
    "complaints": _schema(
        ("complaint_id", T.LongType()),
        ("description", T.StringType()),
        ("date_filed", T.DateType()),
        ("date_addressed", T.DateType()),
        ("date_assigned", T.DateType()),
        ("status", T.StringType()),
        ("user_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("subject_kind", T.StringType()),
        ("subject_shop_name", T.StringType()),
        ("subject_comment_id", T.LongType()),
        ("subject_product_id", T.LongType()),
        ("subject_price_start", T.DateType()),
        ("subject_order_id", T.LongType()),
    ),
    "table_changes": _schema(
        ("seq", T.LongType()),
        ("recorded_at", T.TimestampType()),
        ("change_date", T.DateType()),
        ("target_table", T.StringType()),
        ("op", T.StringType()),
        ("shop_name", T.StringType()),
        ("product_id", T.LongType()),
        ("price_start", T.DateType()),
        ("order_id", T.LongType()),
        ("user_id", T.LongType()),
        ("complaint_id", T.LongType()),
        ("set_columns", T.ArrayType(T.StringType(), True)),
        ("new_price", MONEY),
        ("new_price_end", T.DateType()),
        ("new_qty", T.IntegerType()),
        ("new_status", T.StringType()),
        ("new_rating", T.IntegerType()),
        ("new_employee_id", T.LongType()),
        ("new_description", T.StringType()),
        ("new_subject_kind", T.StringType()),
        ("new_comment_id", T.LongType()),
    ),
}

SCHEMAS["archived_complaints"] = T.StructType(
    [f for f in SCHEMAS["complaints"].fields if f.name in ("complaint_id", "date_filed") or f.name.startswith("subject_")]
)

# The eleven source tables, parents before children.
SOURCE_TABLES = [
    "products",
    "listings",
    "price_history",
    "employees",
    "users",
    "shop_orders",
    "order_lines",
    "ratings",
    "comments",
    "replies",
    "complaints",
]

# Primary keys; the key is also what a violation report prints as row_key.
KEYS: dict[str, list[str]] = {
    "products": ["product_id"],
    "listings": LISTING_KEY,
    "price_history": VERSION_KEY,
    "employees": ["employee_id"],
    "users": ["user_id"],
    "shop_orders": ["order_id"],
    "order_lines": LINE_KEY,
    "ratings": RATING_KEY,
    "comments": ["comment_id"],
    "replies": ["reply_id"],
    "complaints": ["complaint_id"],
}

# Columns that may hold NULL; every other column of a source table is required.
NULLABLE: dict[str, set[str]] = {
    "price_history": {"price_end"},
    "order_lines": {"delivery_date"},
    "complaints": {
        "date_assigned",
        "date_addressed",
        "employee_id",
        "subject_kind",
        "subject_shop_name",
        "subject_comment_id",
        "subject_product_id",
        "subject_price_start",
        "subject_order_id",
    },
}

LINE_STATUSES = ["being processed", "shipped", "delivered", "returned"]
COMPLAINT_STATUSES = ["pending", "being handled", "addressed"]


@dataclass(frozen=True)
class Reference:
    """A child table's columns that must name an existing parent row."""

    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]
    # Extra condition on the child row for the reference to apply.
    when_kind: str | None = None


REFERENCES: list[Reference] = [
    Reference("listings", ("product_id",), "products", ("product_id",)),
    Reference("price_history", tuple(LISTING_KEY), "listings", tuple(LISTING_KEY)),
    Reference("shop_orders", ("user_id",), "users", ("user_id",)),
    Reference("order_lines", tuple(VERSION_KEY), "price_history", tuple(VERSION_KEY)),
    Reference("order_lines", ("order_id",), "shop_orders", ("order_id",)),
    Reference("ratings", tuple(LINE_KEY), "order_lines", tuple(LINE_KEY)),
    Reference("ratings", ("user_id",), "users", ("user_id",)),
    Reference("comments", tuple(LINE_KEY), "order_lines", tuple(LINE_KEY)),
    Reference("replies", ("user_id",), "users", ("user_id",)),
    Reference("replies", ("comment_id",), "comments", ("comment_id",)),
    Reference("complaints", ("user_id",), "users", ("user_id",)),
    Reference("complaints", ("employee_id",), "employees", ("employee_id",)),
    Reference("complaints", ("subject_shop_name",), "listings", ("shop_name",)),
    Reference("complaints", ("subject_comment_id",), "comments", ("comment_id",)),
    Reference(
        "complaints",
        (
            "subject_shop_name",
            "subject_product_id",
            "subject_price_start",
            "subject_order_id",
        ),
        "order_lines",
        tuple(LINE_KEY),
    ),
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in (names or [*SOURCE_TABLES, "table_changes"])}
