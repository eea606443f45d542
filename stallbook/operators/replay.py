"""Ordered replay of changes per key.

Whether a change is accepted can depend on which earlier changes of the same
key were accepted (a version must be closed before the next one opens), so
these rules are a fold over each key's changes in ``seq`` order.  The changes
of a listing or complaint are gathered in one row, next to what is stored of
it, and folded there by a column expression.

Only keys that some change touches are shuffled; untouched rows never leave
their scan.  Facts a rule needs that the replay cannot change (does the
order exist, is the employee known) are attached to each change by joins
before the fold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.common import split_by_keys
from stallbook.sources.tables import SCHEMAS, VERSION_KEY


def _lists(change: Column, field: str) -> Column:
    return F.coalesce(F.array_contains(change["set_columns"], field), F.lit(False))


def _lists_any(change: Column, fields: list[str]) -> Column:
    return F.coalesce(F.arrays_overlap(change["set_columns"], F.array(*map(F.lit, fields))), F.lit(False))


def _folded(table: DataFrame, changes: DataFrame, key: list[str], step: Callable, single_row: bool) -> DataFrame:
    """``key``, ``state`` after all changes, and the ``outcomes`` of each.

    ``step`` maps a key's state and a change to its outcome and the new state.
    The state is the key's row, or with several rows per key all of them.
    """
    row = F.struct(*table.columns)
    stored = touched(table, changes, key).groupBy(*key).agg((F.first(row) if single_row else F.collect_list(row)).alias("state"))
    rest = [c for c in changes.columns if c != "seq"]
    queued = changes.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("seq", *rest))).alias("queue"))
    kind = stored.schema["state"].dataType.simpleString()
    state = F.col("state") if single_row else F.coalesce("state", F.array().cast(kind))
    none = F.lit(None).cast(kind)
    outcome = step(none, F.get("queue", F.lit(0)))[0]
    outcomes = f"array<{queued.select(outcome.alias('o')).schema['o'].dataType.simpleString()}>"

    def both(done: Column, change: Column) -> Column:
        outcome, state = step(done["state"], change)
        return F.struct(state.cast(kind).alias("state"), F.concat(done["outcomes"], F.array(outcome)).cast(outcomes).alias("outcomes"))

    start = F.struct(state.alias("state"), F.array().cast(outcomes).alias("outcomes"))
    return queued.join(stored, key, "left").select(*key, F.aggregate("queue", start, both).alias("done")).select(*key, "done.*")


# ------------------------------------------------------------- price versions


def _inside(day: Column, version: Column) -> Column:
    """Whether a day lies in a closed version; an unknown day or edge lies in none."""
    return F.coalesce(day.between(version["price_start"], version["price_end"]), F.lit(False))


def _price_step(versions: Column, change: Column) -> tuple[Column, Column]:
    """One insert or close of a price version of a listing, among its current ``versions``."""
    op, start, listed_end = change["op"], change["price_start"], _lists(change, "price_end")
    end = change["new_price_end"]
    new_end = F.when(listed_end, end)
    insert = (
        F.when(~change["listing_exists"], "missing_parent")
        .when(F.exists(versions, lambda v: v["price_end"].isNull()), "open_version")
        .when(F.exists(versions, lambda v: _inside(start, v) | _inside(new_end, v)), "interval_clash")
    )
    own = F.filter(versions, lambda v: v["price_start"].eqNullSafe(start))
    new_price = _lists(change, "price") & ~change["new_price"].eqNullSafe(F.get(own, F.lit(0))["price"])
    close = (
        F.when(F.size(own) == 0, "not_found")
        .when(~listed_end | end.isNull(), "null_end")
        .when(_lists_any(change, VERSION_KEY) | new_price, "frozen_column")
        .when(F.exists(versions, lambda v: ~v["price_start"].eqNullSafe(start) & _inside(end, v)), "interval_clash")
        .when(end < start, "bad_interval")
    )
    reason = F.when(op == "insert", insert).when(op == "update", close).otherwise("operation_forbidden")
    price = F.when(_lists(change, "price"), change["new_price"]).otherwise(0)
    columns = SCHEMAS["price_history"].fields
    values = {"price": price, "price_end": new_end}
    added = F.struct(*[values.get(f.name, change[f.name]).cast(f.dataType).alias(f.name) for f in columns])

    def closed(version: Column) -> Column:
        ended = F.struct(*[(end if f.name == "price_end" else version[f.name]).alias(f.name) for f in columns])
        return F.when(version["price_start"].eqNullSafe(start), ended).otherwise(version)

    after = F.when(reason.isNotNull(), versions).when(op == "insert", F.concat(versions, F.array(added))).otherwise(F.transform(versions, closed))
    return F.struct(change["seq"].alias("seq"), reason.alias("reason")), after


def price_versions(price_history: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Inserts and closes of price versions, listing by listing; ``changes`` has ``listing_exists``."""
    return _folded(price_history, changes, key, _price_step, single_row=False)


# ----------------------------------------------------------------- complaints


def _complaint_step(row: Column, change: Column) -> tuple[Column, Column]:
    """One complaint intake or workflow change; ``row`` is the current complaint."""
    op, kind, now, new = change["op"], change["new_subject_kind"], row["status"], change["new_status"]
    about_line = F.coalesce(kind == "order_line", F.lit(False))
    intake = (
        F.when(row.isNotNull(), "duplicate_key")
        .when(~change["user_exists"], "missing_parent")
        .when(about_line & ~change["is_purchaser"], "not_purchaser")
    )
    assigns = F.coalesce(now.isin("pending", "being handled") & (new == "being handled"), F.lit(False))
    resolves = F.coalesce((now == "being handled") & (new == "addressed"), F.lit(False))
    known = _lists(change, "employee_id") & change["new_employee_id"].isNotNull()
    advance = (
        F.when(row.isNull(), "not_found")
        .when(_lists_any(change, ["complaint_id", "date_filed", "user_id"]), "frozen_column")
        .when(assigns & ~known, "employee_required")
        .when(assigns & ~change["employee_exists"], "missing_parent")
        .when(~assigns & ~resolves, "invalid_transition")
    )
    reason = F.when(op == "insert", intake).otherwise(advance)
    filed = {
        "complaint_id": change["complaint_id"],
        "description": change["new_description"],
        "date_filed": change["change_date"],
        "status": F.lit("pending"),
        "user_id": change["user_id"],
        "subject_kind": kind,
        "subject_shop_name": F.when(about_line | (kind == "shop"), change["shop_name"]),
        "subject_comment_id": F.when(kind == "comment", change["new_comment_id"]),
        "subject_product_id": F.when(about_line, change["product_id"]),
        "subject_price_start": F.when(about_line, change["price_start"]),
        "subject_order_id": F.when(about_line, change["order_id"]),
    }
    moved = {
        "status": new,
        "employee_id": F.when(assigns, change["new_employee_id"]).otherwise(row["employee_id"]),
        "date_assigned": F.when(assigns, change["change_date"]).otherwise(row["date_assigned"]),
        "date_addressed": F.when(resolves, change["change_date"]).otherwise(row["date_addressed"]),
    }
    columns = SCHEMAS["complaints"].fields
    filed = F.struct(*[filed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in columns])
    moved = F.struct(*[moved.get(f.name, row[f.name]).cast(f.dataType).alias(f.name) for f in columns])
    after = F.when(reason.isNotNull(), row).when(op == "insert", filed).otherwise(moved)
    # A refused intake tells nothing of the complaint that has its id.
    shown = F.when((op != "insert") | reason.isNull(), after)
    return F.struct(change["seq"].alias("seq"), reason.alias("reason"), change["complaint_id"].alias("complaint_id"), shown.alias("row")), after


def complaints(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Complaint intake and workflow, complaint by complaint; ``changes`` come from ``with_complaint_facts``."""
    return _folded(table, changes, ["complaint_id"], _complaint_step, single_row=True)


def touched(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows whose key some change names; few others are shuffled."""
    return split_by_keys(table, changes, key)[0].join(changes.select(*key).distinct(), key, "left_semi")


def untouched(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows whose key no change names; most go from their scan to the result."""
    maybe, others = split_by_keys(table, changes, key)
    return others.unionByName(maybe.join(changes.select(*key).distinct(), key, "left_anti"))
