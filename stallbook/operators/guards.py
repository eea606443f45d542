"""Per-change rules that need no ordered replay: immutability, frozen
columns, the clock, defaults for new lines, and surrogate ids.

All of them are projections, joins and windows; none leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.common import as_value
from stallbook.sources.feed import changes_for, lists, unique_changes
from stallbook.sources.tables import LINE_KEY, VERSION_KEY

# Operations the source never allows, per table.
FORBIDDEN_OPS = {
    "shop_orders": ["update", "delete"],
    "price_history": ["delete"],
    "users": ["delete"],
    "shops": ["update", "delete"],
}

# Columns that may not change once written, per table.
FROZEN_COLUMNS = {
    "order_lines": ["shop_name", "product_id", "price_start", "order_id", "qty"],
    "price_history": ["shop_name", "product_id", "price_start", "price"],
    "ratings": ["shop_name", "product_id", "price_start", "order_id", "user_id"],
    "complaints": ["complaint_id", "date_filed", "user_id"],
}


def forbidden(target: Column, op: Column) -> Column:
    cond = F.lit(False)
    for table, ops in FORBIDDEN_OPS.items():
        cond = cond | ((target == table) & op.isin(*ops))
    return cond


def guard_immutable(changes: DataFrame) -> DataFrame:
    """Changes that delete or update rows the source never lets change."""
    return (
        unique_changes(changes)
        .filter(forbidden(F.col("target_table"), F.col("op")))
        .select("seq", "target_table", "op", F.lit("operation_forbidden").alias("reason"))
    )


def frozen_for(target: Column) -> Column:
    arr = F.lit(None).cast("array<string>")
    for table, cols in FROZEN_COLUMNS.items():
        arr = F.when(target == table, F.array(*[F.lit(c) for c in cols])).otherwise(arr)
    return arr


def guard_frozen_columns(changes: DataFrame, price_history: DataFrame) -> DataFrame:
    """Updates that list a frozen column of their target.  Listing ``price``
    passes when the proposed price equals the version's current price."""
    updates = unique_changes(changes.filter(F.col("op") == "update"))
    current = price_history.select(*VERSION_KEY, F.col("price").alias("current_price"))
    # Other targets have no version to look up, and often NULL keys that would gather in one task.
    priced = F.coalesce(F.col("target_table") == "price_history", F.lit(False))
    with_price = updates.where(priced).join(current, VERSION_KEY, "left").unionByName(
        updates.where(~priced).withColumn("current_price", F.lit(None).cast(price_history.schema["price"].dataType))
    )
    same_price = (F.col("target_table") == "price_history") & F.col("new_price").eqNullSafe(F.col("current_price"))
    broken = F.array_intersect(F.coalesce("set_columns", F.array().cast("array<string>")), frozen_for(F.col("target_table")))
    broken = F.when(same_price, F.array_remove(broken, "price")).otherwise(broken)
    return (
        with_price.select("seq", "target_table", F.array_sort(broken).alias("columns"))
        .filter(F.col("columns").isNotNull() & (F.size("columns") > 0))
    )


def check_clock(changes: DataFrame) -> DataFrame:
    """Proposed price versions that would start before the day of the change."""
    return (
        changes_for(changes, "price_history", "insert")
        .filter(F.col("price_start") < F.col("change_date"))
        .select(
            "seq",
            "shop_name",
            "product_id",
            "price_start",
            "change_date",
            F.datediff("change_date", "price_start").alias("days_early"),
        )
    )


def apply_defaults(changes: DataFrame) -> DataFrame:
    """Order-line inserts as full rows: qty 1 unless listed (an explicit NULL
    stays NULL for validation), status 'being processed', stamped today."""
    return changes_for(changes, "order_lines", "insert").select(
        "seq",
        *LINE_KEY,
        F.when(lists("qty"), F.col("new_qty")).otherwise(F.lit(1)).cast("int").alias("qty"),
        F.lit("being processed").alias("status"),
        F.col("change_date").alias("status_change_date"),
        F.lit(None).cast("date").alias("delivery_date"),
    )


def assign_ids(
    inserts: DataFrame,
    high_water,
    id_col: str = "complaint_id",
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Increasing ids for inserts that bring none, above every id used before.

    Taking the inserts in ``seq`` order, one without an id receives one more
    than the largest of ``high_water`` (a scalar or Column), every id
    supplied earlier, and every id assigned earlier.  With ``j`` the rank of
    an id-less insert among id-less inserts and ``M_i`` the mark before the
    i-th of them, the id is ``j + 1 + max_{i<=j}(M_i - i)``: a prefix max.

    The prefix is computed in two levels so no task sees the whole feed:
    seq ranges of ``bucket_width`` are reduced to one summary row each
    (count, max supplied id, best local term), the bucket summaries are
    scanned in order (one small row per bucket), and each bucket then
    finishes its own rows with its inherited offsets.  The result does not
    depend on how the input is partitioned.
    """
    hw = F.coalesce(as_value(high_water).cast("long"), F.lit(0))
    rows = inserts.select("seq", F.col(id_col).alias("supplied")).withColumn(
        "bucket", F.floor(F.col("seq") / bucket_width)
    )
    in_bucket = Window.partitionBy("bucket").orderBy("seq")
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    missing = F.col("supplied").isNull()
    local = (
        rows.withColumn("li", F.sum(missing.cast("long")).over(upto))
        .withColumn("local_supplied", F.max("supplied").over(before))
        .withColumn("term", F.when(missing, F.col("local_supplied") - F.col("li")))
        .withColumn("local_best", F.max("term").over(upto))
    )
    summary = local.groupBy("bucket").agg(
        F.count_if(missing).alias("n_missing"),
        F.max("supplied").alias("max_supplied"),
        F.max("term").alias("best_term"),
    )
    order = Window.orderBy("bucket")
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    # Per bucket: ids-less inserts before it (J), largest supplied id before
    # it (S), and the best M_i - i over all earlier buckets (A).
    summary = (
        summary.withColumn("J", F.coalesce(F.sum("n_missing").over(prior), F.lit(0)))
        .withColumn("S", F.greatest(hw, F.coalesce(F.max("max_supplied").over(prior), hw)))
        .withColumn(
            "A_here",
            F.when(
                F.col("n_missing") > 0,
                F.greatest(F.col("S") - 1, F.coalesce("best_term", F.col("S") - 1)) - F.col("J"),
            ),
        )
        .withColumn("A", F.max("A_here").over(prior))
        .select("bucket", "J", "S", "A")
    )
    finished = local.join(summary, "bucket").withColumn(
        "best",
        F.greatest(
            F.coalesce("A", F.lit(None).cast("long")),
            F.greatest(F.col("S") - 1, F.coalesce("local_best", F.col("S") - 1)) - F.col("J"),
        ),
    )
    return finished.select(
        "seq",
        F.when(missing, F.col("J") + F.col("li") + 1 + F.col("best")).otherwise(F.col("supplied")).alias(id_col),
        missing.alias("assigned"),
    )


def assign_complaint_ids(complaints: DataFrame, changes: DataFrame) -> DataFrame:
    """Ids of new complaints, above every ``complaint_id`` in ``complaints``."""
    inserts = changes_for(changes, "complaints", "insert")
    mark = complaints.agg(F.max("complaint_id")).scalar()
    return assign_ids(inserts, mark)


# Reference SQL (DuckDB dialect), used by tests.
GUARD_IMMUTABLE_SQL = """
SELECT DISTINCT seq, target_table, op, 'operation_forbidden' AS reason FROM table_changes
WHERE (target_table = 'shop_orders' AND op IN ('update', 'delete'))
   OR (target_table IN ('price_history', 'users', 'shops') AND op = 'delete')
   OR (target_table = 'shops' AND op = 'update')
"""

CHECK_CLOCK_SQL = """
SELECT DISTINCT seq, shop_name, product_id, price_start, change_date,
       CAST(date_diff('day', price_start, change_date) AS INTEGER) AS days_early
FROM table_changes
WHERE target_table = 'price_history' AND op = 'insert' AND price_start < change_date
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT seq, shop_name, product_id, price_start, order_id,
       CASE WHEN list_contains(set_columns, 'qty') THEN new_qty ELSE 1 END AS qty,
       'being processed' AS status, change_date AS status_change_date, CAST(NULL AS DATE) AS delivery_date
FROM table_changes WHERE target_table = 'order_lines' AND op = 'insert'
"""

ASSIGN_IDS_SQL = """
WITH RECURSIVE c AS (
  SELECT seq, complaint_id, row_number() OVER (ORDER BY seq) AS rn
  FROM (SELECT DISTINCT seq, complaint_id FROM table_changes WHERE target_table = 'complaints' AND op = 'insert')),
walk AS (
  SELECT 0::BIGINT AS rn, NULL::BIGINT AS seq, NULL::BIGINT AS complaint_id, NULL::BOOLEAN AS assigned,
         (SELECT coalesce(max(complaint_id), 0) FROM complaints) AS mark
  UNION ALL
  SELECT c.rn, c.seq, coalesce(c.complaint_id, w.mark + 1), c.complaint_id IS NULL,
         greatest(w.mark, coalesce(c.complaint_id, w.mark + 1))
  FROM walk w JOIN c ON c.rn = w.rn + 1)
SELECT seq, complaint_id, assigned FROM walk WHERE rn > 0
"""
