"""The change feed: proposed inserts, updates and deletes to the tables.

A change names its row by the key columns of its target, lists the fields it
sets in ``set_columns`` (a listed field that is NULL means "set to NULL"),
and carries the proposed values as ``new_<field>``.  Replays repeat a whole
row under the same ``seq``; every job drops them first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.sources.tables import KEYS, SCHEMAS

TARGETS = ["order_lines", "price_history", "ratings", "complaints", "shop_orders"]
OPS = ["insert", "update", "delete"]

# Key columns a change must carry for its target (complaint inserts may omit the id).
CHANGE_KEYS = {t: KEYS[t] for t in TARGETS}


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per seq: replays of a seq are exact copies."""
    return changes.dropDuplicates(["seq"])


def changes_for(changes: DataFrame, target: str, *ops: str) -> DataFrame:
    """Deduplicated changes of one target table and the given operations."""
    cond = F.col("target_table") == target
    if ops:
        cond = cond & F.col("op").isin(*ops)
    return unique_changes(changes.filter(cond))


def lists(field: str) -> Column:
    """TRUE when the change's set_columns names ``field``."""
    return F.coalesce(F.array_contains("set_columns", field), F.lit(False))


def _shape_problem() -> Column:
    target, op = F.col("target_table"), F.col("op")
    missing = F.lit(False)
    unknown_col = F.lit(False)
    for t in TARGETS:
        key = [c for c in CHANGE_KEYS[t] if not (t == "complaints" and c == "complaint_id")]
        miss_t = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key], F.lit(False))
        if t == "complaints":
            miss_t = miss_t | ((op != "insert") & F.col("complaint_id").isNull())
        missing = F.when(target == t, miss_t).otherwise(missing)
        allowed = F.array(*[F.lit(c) for c in SCHEMAS[t].fieldNames()])
        extra = F.size(F.array_except(F.coalesce("set_columns", F.array().cast("array<string>")), allowed)) > 0
        unknown_col = F.when(target == t, extra).otherwise(unknown_col)
    return (
        F.when(~F.coalesce(target.isin(*TARGETS), F.lit(False)), "unknown_target")
        .when(~F.coalesce(op.isin(*OPS), F.lit(False)), "unknown_op")
        .when(missing, "missing_key")
        .when(unknown_col, "unknown_column")
    )


def check_changes(changes: DataFrame) -> DataFrame:
    """Every distinct change with the first shape problem it has (NULL if none)."""
    return unique_changes(changes).withColumn("reason", _shape_problem())


def read_change_feed(changes: DataFrame) -> DataFrame:
    """(seq, target_table, op, reason) per distinct seq."""
    return check_changes(changes).select("seq", "target_table", "op", "reason")


def route_changes(changes: DataFrame, out_dir: str) -> dict[str, str]:
    """Write well-formed changes per target table in seq order, and the
    malformed ones to a quarantine, under ``out_dir`` (which must not hold
    them yet); returns the written folders."""
    checked = check_changes(changes)
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    paths = {}
    (
        good.repartitionByRange("target_table", "seq")
        .sortWithinPartitions("target_table", "seq")
        .write.partitionBy("target_table")
        .parquet(f"{out_dir}/routed")
    )
    paths["routed"] = f"{out_dir}/routed"
    checked.filter(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    paths["quarantine"] = f"{out_dir}/quarantine"
    return paths


READ_CHANGE_FEED_SQL = """
SELECT seq, target_table, op,
  CASE
    WHEN target_table IS NULL OR target_table NOT IN ('order_lines', 'price_history', 'ratings', 'complaints', 'shop_orders')
      THEN 'unknown_target'
    WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'unknown_op'
    WHEN target_table = 'order_lines' AND (shop_name IS NULL OR product_id IS NULL OR price_start IS NULL OR order_id IS NULL)
      THEN 'missing_key'
    WHEN target_table = 'price_history' AND (shop_name IS NULL OR product_id IS NULL OR price_start IS NULL)
      THEN 'missing_key'
    WHEN target_table = 'ratings' AND (shop_name IS NULL OR product_id IS NULL OR price_start IS NULL
      OR order_id IS NULL OR user_id IS NULL) THEN 'missing_key'
    WHEN target_table = 'complaints' AND op <> 'insert' AND complaint_id IS NULL THEN 'missing_key'
    WHEN target_table = 'shop_orders' AND order_id IS NULL THEN 'missing_key'
    WHEN target_table = 'order_lines' AND len(list_filter(coalesce(set_columns, []), lambda x: x NOT IN
      ('shop_name', 'product_id', 'price_start', 'order_id', 'qty', 'status', 'status_change_date', 'delivery_date'))) > 0
      THEN 'unknown_column'
    WHEN target_table = 'price_history' AND len(list_filter(coalesce(set_columns, []), lambda x: x NOT IN
      ('shop_name', 'product_id', 'price_start', 'price', 'price_end'))) > 0 THEN 'unknown_column'
    WHEN target_table = 'ratings' AND len(list_filter(coalesce(set_columns, []), lambda x: x NOT IN
      ('shop_name', 'product_id', 'price_start', 'order_id', 'user_id', 'rating', 'rating_date'))) > 0
      THEN 'unknown_column'
    WHEN target_table = 'complaints' AND len(list_filter(coalesce(set_columns, []), lambda x: x NOT IN
      ('complaint_id', 'description', 'date_filed', 'date_addressed', 'date_assigned', 'status', 'user_id',
       'employee_id', 'subject_kind', 'subject_shop_name', 'subject_comment_id', 'subject_product_id',
       'subject_price_start', 'subject_order_id'))) > 0 THEN 'unknown_column'
    WHEN target_table = 'shop_orders' AND len(list_filter(coalesce(set_columns, []), lambda x: x NOT IN
      ('order_id', 'ordered_date', 'shipping_addr', 'total_shipping_cost', 'total_product_cost', 'user_id'))) > 0
      THEN 'unknown_column'
  END AS reason
FROM (SELECT DISTINCT * FROM table_changes)
"""
