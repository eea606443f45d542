"""Cascading deletes and key updates across the reference graph.

Every reference cascades on delete and update, except complaint ->
employee, which is set to NULL.  Cascades are semi- and anti-joins applied
parents first; the graph is acyclic, so one pass in that order reaches the
fixed point.  Root sets (keys to delete or rename) are passed as DataFrames,
and adaptive execution picks the joins from their measured sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.sources.tables import LINE_KEY, REFERENCES

def _count_rows(name: str, df: DataFrame, col: str = "rows_removed") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(col)).select(F.lit(name).alias("table_name"), col)


def _subject_line_cols():
    return [
        F.col("subject_shop_name").alias("shop_name"),
        F.col("subject_product_id").alias("product_id"),
        F.col("subject_price_start").alias("price_start"),
        F.col("subject_order_id").alias("order_id"),
    ]


def cascade_delete_lines(tables: dict[str, DataFrame], roots: DataFrame):
    """Delete order lines with keys in ``roots`` and everything hanging on them.

    Returns ``(new_tables, removed)``: new snapshots of order_lines, ratings,
    comments, replies and complaints, and the removed rows per table.
    """
    roots = roots.select(*LINE_KEY).distinct()
    lines, ratings = tables["order_lines"], tables["ratings"]
    comments, replies, complaints = tables["comments"], tables["replies"], tables["complaints"]
    removed = {
        "order_lines": lines.join(roots, LINE_KEY, "left_semi"),
        "ratings": ratings.join(roots, LINE_KEY, "left_semi"),
        "comments": comments.join(roots, LINE_KEY, "left_semi"),
    }
    gone_comments = removed["comments"].select("comment_id").distinct()
    removed["replies"] = replies.join(gone_comments, "comment_id", "left_semi")
    line_subject = complaints.filter(F.col("subject_kind") == "order_line").join(
        roots.select(*[F.col(c).alias(f"r_{c}") for c in LINE_KEY]),
        [F.col(s) == F.col(f"r_{c}") for s, c in zip(
            ["subject_shop_name", "subject_product_id", "subject_price_start", "subject_order_id"], LINE_KEY
        )],
        "left_semi",
    )
    comment_subject = complaints.filter(F.col("subject_kind") == "comment").join(
        gone_comments.withColumnRenamed("comment_id", "subject_comment_id"), "subject_comment_id", "left_semi"
    )
    removed["complaints"] = line_subject.unionByName(comment_subject)
    gone_complaints = removed["complaints"].select("complaint_id").distinct()
    new = {
        "order_lines": lines.join(roots, LINE_KEY, "left_anti"),
        "ratings": ratings.join(roots, LINE_KEY, "left_anti"),
        "comments": comments.join(roots, LINE_KEY, "left_anti"),
        "replies": replies.join(gone_comments, "comment_id", "left_anti"),
        "complaints": complaints.join(gone_complaints, "complaint_id", "left_anti"),
    }
    return new, removed


def delete_roots_from_feed(order_lines: DataFrame, changes: DataFrame) -> DataFrame:
    from stallbook.sources.feed import changes_for

    keys = changes_for(changes, "order_lines", "delete").select(*LINE_KEY).distinct()
    return keys.join(order_lines.select(*LINE_KEY), LINE_KEY, "left_semi")


def removal_counts(removed: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [_count_rows(n, df) for n, df in removed.items()])


PRODUCT_COLUMNS = {
    "products": "product_id",
    "listings": "product_id",
    "price_history": "product_id",
    "order_lines": "product_id",
    "ratings": "product_id",
    "comments": "product_id",
    "complaints": "subject_product_id",
}


def cascade_key_update(tables: dict[str, DataFrame], key_map: DataFrame):
    """Rename product ids by ``key_map`` (old_id, new_id) in every table.

    A pair is refused when its new id already exists or its old id does not
    (or when another pair names the same old or new id).  Returns
    ``(new_tables, changed_counts, refused_pairs)``.
    """
    products = tables["products"].select("product_id")
    pairs = key_map.select("old_id", "new_id").distinct()
    dup_old = pairs.groupBy("old_id").count().filter("count > 1").select("old_id")
    dup_new = pairs.groupBy("new_id").count().filter("count > 1").select("new_id")
    exists_old = pairs.join(products.withColumnRenamed("product_id", "old_id"), "old_id", "left_semi")
    accepted = (
        exists_old.join(products.withColumnRenamed("product_id", "new_id"), "new_id", "left_anti")
        .join(dup_old, "old_id", "left_anti")
        .join(dup_new, "new_id", "left_anti")
    )
    refused = pairs.join(accepted, ["old_id", "new_id"], "left_anti")
    amap = accepted
    new, counts = {}, []
    for name, col in PRODUCT_COLUMNS.items():
        df = tables[name]
        m = amap.withColumnRenamed("old_id", col)
        joined = df.join(m, col, "left")
        new[name] = joined.withColumn(col, F.coalesce(F.col("new_id"), F.col(col))).select(*df.columns)
        counts.append(_count_rows(name, df.join(m.select(col), col, "left_semi"), "rows_changed"))
    return new, reduce(DataFrame.unionByName, counts), refused


def cascade_set_null(employees: DataFrame, complaints: DataFrame, employee_ids: DataFrame):
    """Delete employees; their complaints keep everything but the assignee.

    Ids that name no employee change nothing.  Returns ``(new_employees,
    new_complaints, cleared)`` where ``cleared`` lists the complaints whose
    employee was removed.
    """
    ids = employee_ids.select("employee_id").distinct().join(employees.select("employee_id"), "employee_id", "left_semi")
    new_employees = employees.join(ids, "employee_id", "left_anti")
    hit = F.col("_gone").isNotNull()
    marked = complaints.join(ids.withColumn("_gone", F.lit(True)), "employee_id", "left")
    new_complaints = marked.withColumn(
        "employee_id", F.when(hit, F.lit(None).cast("long")).otherwise(F.col("employee_id"))
    ).select(*complaints.columns)
    cleared = marked.filter(hit).select(
        "complaint_id", "status", "date_assigned", "date_addressed", F.lit(None).cast("long").alias("employee_id")
    )
    return new_employees, new_complaints, cleared


def delete_users(tables: dict[str, DataFrame], user_ids: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda gone: gone):
    """Delete users and their ratings, replies and complaints.

    A user with an order is refused ('operation_forbidden'): orders may not
    be deleted.  An id missing from users is refused 'not_found'.  Returns
    ``(new_tables, report)`` with one report row per requested id.
    ``keep`` may store the ids of deleted users and read them back: once their
    number is known, few of them are matched without sorting the tables.
    """
    req = user_ids.select("user_id").distinct()
    known = req.join(tables["users"].select("user_id"), "user_id", "left_semi").withColumn("_known", F.lit(True))
    buyers = tables["shop_orders"].select("user_id").distinct().withColumn("_buyer", F.lit(True))
    decided = (
        req.join(known, "user_id", "left")
        .join(buyers, "user_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_known").isNull(), "not_found").when(F.col("_buyer").isNotNull(), "operation_forbidden"),
        )
        .withColumn("accepted", F.col("reason").isNull())
    )
    gone = keep(decided.filter("accepted").select("user_id"))
    owned = ["users", "ratings", "replies", "complaints"]
    per_user = reduce(
        DataFrame.unionByName,
        [tables[t].select("user_id").join(gone, "user_id", "left_semi") for t in owned],
    ).groupBy("user_id").agg(F.count(F.lit(1)).alias("removed_rows"))
    report = decided.join(per_user, "user_id", "left").select(
        "user_id",
        "accepted",
        "reason",
        F.coalesce("removed_rows", F.lit(0)).alias("removed_rows"),
    )
    new = {t: tables[t].join(gone, "user_id", "left_anti") for t in owned}
    return new, report


# Tables that lose rows when a parent is missing, parents first.
PURGE_ORDER = ["listings", "price_history", "shop_orders", "order_lines", "ratings", "comments", "replies", "complaints"]


def _checkpointed(name: str, df: DataFrame) -> DataFrame:
    return df.checkpoint()


def purge_round(tables: dict[str, DataFrame], materialize=_checkpointed) -> dict[str, DataFrame]:
    """One pass in parent-first order; missing employees are set to NULL.

    Each purged table is materialized (``materialize(name, df)``, a reliable
    checkpoint by default) before its children are checked against it;
    otherwise every child would carry its parents' whole plans, duplicated
    at each place the reference graph joins up again.
    """
    cur = dict(tables)
    for name in PURGE_ORDER:
        df = cur[name]
        if name == "complaints":
            known = cur["employees"].select("employee_id").distinct().withColumn("_e", F.lit(True))
            df = df.join(known, "employee_id", "left").withColumn(
                "employee_id", F.when(F.col("_e").isNull(), F.lit(None).cast("long")).otherwise(F.col("employee_id"))
            ).select(*tables[name].columns)
        for ref in [r for r in REFERENCES if r.child == name and not (name == "complaints" and r.parent == "employees")]:
            cols = list(ref.child_cols)
            parent = cur[ref.parent].select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, cols)]).distinct()
            any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
            df = df.filter(any_null).unionByName(df.filter(~any_null).join(parent, cols, "left_semi"))
        cur[name] = materialize(name, df)
    return cur

