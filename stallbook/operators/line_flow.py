"""Order-line changes decided over windows.

Whether a change of a line is accepted depends on earlier changes of the same
line, but only in ways that a window can tell:

* After a valid insert a line exists, whether it was there before or not, and
  after a delete it does not.  So the last such change before a row says
  whether the line exists at that row.
* Between two of these, a line only moves forward (being processed, shipped,
  delivered, returned).  So each status is reached once, at the first change
  that asks for it after the status before it was reached.

All windows share the line's key, so the changes are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.replay import touched, untouched
from stallbook.sources.feed import lists
from stallbook.sources.tables import LINE_KEY

RETURN_DAYS = 30
_FIELDS = ["qty", "status", "status_change_date", "delivery_date"]


def _with_stored(order_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change with its line's stored values and the number of different stored rows."""
    stored = touched(order_lines, changes, LINE_KEY).distinct().groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.first(F.struct(*_FIELDS)).alias("stored")
    )
    return changes.join(stored, LINE_KEY, "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))


def _with_existence(changes: DataFrame) -> DataFrame:
    """Decides inserts and deletes, and gives each change the line's values since the last of them."""
    op, key = F.col("op"), Window.partitionBy(*LINE_KEY).orderBy("seq")
    qty = F.when(lists("qty"), F.col("new_qty")).otherwise(F.lit(1)).cast("int")
    parents, some = F.col("version_exists") & F.col("order_exists"), F.coalesce(qty > 0, F.lit(False))
    leaves = F.when((op == "insert") & parents & some, True).when(op == "delete", False)
    before = key.rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.last(leaves, ignorenulls=True).over(before), F.col("n_rows") > 0)
    changes = changes.withColumn("exists", exists)
    reason = F.when(
        op == "insert",
        F.when(F.col("exists"), "duplicate_key").when(~parents, "missing_parent").when(~some, "out_of_range"),
    ).when((op == "delete") & ~F.col("exists"), "not_found")
    changes = changes.withColumn("reason", reason)
    turns = (op != "update") & F.col("reason").isNull()
    new = F.struct(
        qty.alias("qty"),
        F.lit("being processed").alias("status"),
        F.col("change_date").alias("status_change_date"),
        F.lit(None).cast("date").alias("delivery_date"),
    )
    changes = changes.withColumn("life", F.sum(turns.cast("int")).over(key.rowsBetween(Window.unboundedPreceding, 0)))
    life = Window.partitionBy(*LINE_KEY, "life")
    born = F.max(F.when(turns & (op == "insert"), new)).over(life)
    return changes.withColumn("base", F.when(F.col("life") == 0, F.col("stored")).otherwise(born)).withColumn(
        "n_rows", F.when(F.col("life") == 0, F.col("n_rows")).otherwise(F.col("base").isNotNull().cast("long"))
    )


def decide(order_lines: DataFrame, changes: DataFrame, return_days: int = RETURN_DAYS) -> DataFrame:
    """``changes`` with ``accepted``, ``reason`` and the line's values after each.

    ``changes`` holds each ``seq`` once.  If inserts are among them, it also has
    ``version_exists`` and ``order_exists``; without these columns all changes
    count as updates.  Without ``new_status`` none does.  A key with several different stored rows names no single
    line, so its updates are refused and show no values.
    """
    rows = _with_stored(order_lines, changes)
    if "version_exists" in changes.columns:
        rows = _with_existence(rows)
    else:
        rows = rows.withColumns({"base": F.col("stored"), "life": F.lit(0), "reason": F.lit(None).cast("string")})
    if "new_status" not in changes.columns:
        rows = rows.withColumn("accepted", F.col("reason").isNull())
        return rows.select(*changes.columns, "accepted", "reason", *[F.col("base")[c].alias(c) for c in _FIELDS])
    life = Window.partitionBy(*LINE_KEY, "life")
    seq, day, new, base = F.col("seq"), F.col("change_date"), F.col("new_status"), F.col("base")
    frozen = F.coalesce(F.exists("set_columns", lambda c: ~c.eqNullSafe(F.lit("status"))), F.lit(False))
    asks = (F.col("op") == "update") & (F.col("n_rows") == 1) & ~frozen

    def reached(rows: DataFrame, name: str, status: str, start: str, before: str | None, also=F.lit(True)) -> DataFrame:
        """When the line first moves to ``status``: from the base's ``start``, or after ``before`` was reached."""
        ready = base["status"] == start
        if before:
            ready = F.coalesce(ready, F.lit(False)) | F.coalesce(seq > F.col(before)["seq"], F.lit(False))
        return rows.withColumn(name, F.min(F.when(asks & (new == status) & ready & also, F.struct("seq", "change_date"))).over(life))

    rows = reached(rows, "shipped", "shipped", "being processed", None)
    rows = reached(rows, "delivered", "delivered", "shipped", "shipped")
    delivery = F.when(F.col("delivered").isNotNull(), F.col("delivered")["change_date"]).otherwise(base["delivery_date"])
    in_time = F.coalesce(F.datediff(day, delivery) <= return_days, F.lit(False))
    rows = reached(rows, "returned", "returned", "delivered", "delivered", in_time)

    def at(name: str):
        return seq >= F.col(name)["seq"]

    steps = ("returned", "delivered", "shipped")
    status, changed = base["status"], base["status_change_date"]
    for name in reversed(steps):
        status = F.when(at(name), F.lit(name)).otherwise(status)
        changed = F.when(at(name), F.col(name)["change_date"]).otherwise(changed)
    delivery = F.when(at("delivered"), F.col("delivered")["change_date"]).when(~at("shipped") | F.col("shipped").isNull(), base["delivery_date"])
    moved = F.coalesce(*[F.when(seq == F.col(name)["seq"], True) for name in steps], F.lit(False))
    rows = rows.withColumns({"qty": base["qty"], "status": status, "status_change_date": changed, "delivery_date": delivery})
    refused = (
        F.when(F.col("n_rows") == 0, "not_found")
        .when(F.col("n_rows") > 1, "duplicate_key")
        .when(frozen, "frozen_column")
        .when(~moved, F.when((F.col("status") == "delivered") & (new == "returned"), "return_window_expired").otherwise("invalid_transition"))
    )
    rows = rows.withColumn("reason", F.when(F.col("op") == "update", refused).otherwise(F.col("reason")))
    one = F.col("n_rows") == 1
    rows = rows.withColumns({c: F.when(one, F.col(c)) for c in _FIELDS})
    return rows.withColumn("accepted", F.col("reason").isNull()).select(*changes.columns, "accepted", "reason", *_FIELDS)


def lines_after(order_lines: DataFrame, decided: DataFrame) -> DataFrame:
    """``order_lines`` once the accepted changes took effect; other lines stay as they are."""
    last = decided.where("accepted").groupBy(*LINE_KEY).agg(F.max_by(F.struct("op", *_FIELDS), "seq").alias("line"))
    rest = untouched(order_lines, last, LINE_KEY)
    return rest.select(*LINE_KEY, *_FIELDS).unionByName(last.where("line.op <> 'delete'").select(*LINE_KEY, *[f"line.{c}" for c in _FIELDS]))
