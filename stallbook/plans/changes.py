"""Change jobs: apply the feed's changes for one rule to the tables under
``base``, write the new snapshot and the refused changes to a fresh folder
under the work folder, and return the outcome rows read back from there.

Outputs are written once and re-read, so the returned DataFrame is cheap to
use and no later action repeats the replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators import changes as CH
from stallbook.operators.changes import totals_of_orders
from stallbook.operators import pricing as P
from stallbook.operators.replay import touched
from stallbook.session import new_run_dir, stored
from stallbook.sources.feed import unique_changes
from stallbook.sources.tables import LINE_KEY, read_tables


def with_status_text(refused: DataFrame, changes: DataFrame) -> DataFrame:
    """Adds ``new_status`` and ``message``, which names both statuses of each step the workflow does not allow."""
    proposed = unique_changes(changes).select("seq", "new_status")
    old, new = (F.coalesce(c, F.lit("(null)")) for c in ("status", "new_status"))
    text = F.format_string("Cannot update status from %s to %s", old, new)
    return refused.join(proposed, "seq", "left").withColumn(
        "message", F.when(F.col("reason") == "invalid_transition", text)
    )


def write_change_result(
    spark: SparkSession, job: str, result: CH.ChangeResult, table: str, status_changes: DataFrame | None = None
) -> tuple[str, DataFrame]:
    """Write the new ``table`` snapshot, all outcomes and the refused changes,
    these with a text if ``status_changes`` holds the changes they come from."""
    run = new_run_dir(spark, job)
    result.outcomes.write.mode("overwrite").parquet(f"{run}/outcomes")
    result.table.write.mode("overwrite").parquet(f"{run}/{table}")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    if "accepted" in outcomes.columns:
        refused = outcomes.filter(~F.col("accepted"))
        if status_changes is not None:
            refused = with_status_text(refused, status_changes)
        refused.write.mode("overwrite").parquet(f"{run}/rejected")
    result.release()
    return run, outcomes


def _tables(spark, base, *names):
    t = read_tables(spark, base, list(names))
    return [t[n] for n in names]


def insert_price_version(spark: SparkSession, base: str) -> DataFrame:
    ph, li, tc = _tables(spark, base, "price_history", "listings", "table_changes")
    return write_change_result(spark, "insert_price_version", CH.insert_price_version(ph, li, tc), "price_history")[1]


def close_price_version(spark: SparkSession, base: str) -> DataFrame:
    ph, li, tc = _tables(spark, base, "price_history", "listings", "table_changes")
    return write_change_result(spark, "close_price_version", CH.close_price_version(ph, li, tc), "price_history")[1]


def price_version_changes(spark: SparkSession, base: str) -> DataFrame:
    ph, li, tc = _tables(spark, base, "price_history", "listings", "table_changes")
    run, out = write_change_result(spark, "price_version_changes", CH.price_version_changes(ph, li, tc), "price_history")
    # Progress marker: a later run passes changes after this seq only.
    out.agg(F.max("seq").alias("last_seq")).write.mode("overwrite").parquet(f"{run}/progress")
    return out


def advance_line_status(spark: SparkSession, base: str) -> DataFrame:
    ol, tc = _tables(spark, base, "order_lines", "table_changes")
    return write_change_result(spark, "advance_line_status", CH.advance_line_status(ol, tc), "order_lines", tc)[1]


def order_line_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Every status each order line has held, and for how long."""
    tables = _tables(spark, base, "order_lines", "price_history", "listings", "shop_orders", "table_changes")
    return stored(CH.line_status_history(*tables), "order_line_status_history")


def refused_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """What to tell the sender of each status change that a workflow does not allow."""
    lines, complaints, users, employees, orders, changes = _tables(
        spark, base, "order_lines", "complaints", "users", "employees", "shop_orders", "table_changes"
    )
    results = {
        "order_lines": CH.advance_line_status(lines, changes),
        "complaints": CH.advance_complaint(complaints, users, employees, orders, changes),
    }
    refused = [
        r.outcomes.where("reason = 'invalid_transition'").select("seq", F.lit(table).alias("target_table"), "reason", "status")
        for table, r in results.items()
    ]
    told = with_status_text(refused[0].unionByName(refused[1]), changes)
    told = stored(told.select("seq", "target_table", F.col("status").alias("old_status"), "new_status", "message"), "refused_status_changes")
    for result in results.values():
        result.release()
    return told


def update_rating(spark: SparkSession, base: str) -> DataFrame:
    r, ol, so, tc = _tables(spark, base, "ratings", "order_lines", "shop_orders", "table_changes")
    return write_change_result(spark, "update_rating", CH.update_rating(r, ol, so, tc), "ratings")[1]


def record_ratings(spark: SparkSession, base: str) -> DataFrame:
    r, ol, so, tc = _tables(spark, base, "ratings", "order_lines", "shop_orders", "table_changes")
    return write_change_result(spark, "record_ratings", CH.record_ratings(r, ol, so, tc), "ratings")[1]


def file_complaint(spark: SparkSession, base: str) -> DataFrame:
    c, u, e, so, tc = _tables(spark, base, "complaints", "users", "employees", "shop_orders", "table_changes")
    return write_change_result(spark, "file_complaint", CH.file_complaint(c, u, e, so, tc), "complaints")[1]


def advance_complaint(spark: SparkSession, base: str) -> DataFrame:
    c, u, e, so, tc = _tables(spark, base, "complaints", "users", "employees", "shop_orders", "table_changes")
    return write_change_result(spark, "advance_complaint", CH.advance_complaint(c, u, e, so, tc), "complaints", tc)[1]


def refresh_order_totals(spark: SparkSession, base: str) -> DataFrame:
    so, ol, ph, li, tc = _tables(spark, base, "shop_orders", "order_lines", "price_history", "listings", "table_changes")
    r = CH.refresh_order_totals(so, ol, ph, li, tc)
    run = new_run_dir(spark, "refresh_order_totals")
    r.extra.write.mode("overwrite").parquet(f"{run}/outcomes")
    r.table.write.mode("overwrite").parquet(f"{run}/order_lines")
    r.outcomes.write.mode("overwrite").parquet(f"{run}/totals")
    r.release()
    totals = spark.read.parquet(f"{run}/totals")
    P.with_some_totals(so, totals).write.mode("overwrite").parquet(f"{run}/shop_orders")
    spark.read.parquet(f"{run}/outcomes").filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{run}/rejected")
    return totals


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    so, ol, ph, li = _tables(spark, base, "shop_orders", "order_lines", "price_history", "listings")
    run = new_run_dir(spark, "order_totals")
    P.order_totals(so, ol, ph, li).write.mode("overwrite").parquet(f"{run}/totals")
    totals = spark.read.parquet(f"{run}/totals")
    P.with_totals(so, totals).write.mode("overwrite").parquet(f"{run}/shop_orders")
    return totals


def apply_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Apply the whole feed: each change goes to its table's rule, tables are
    rewritten as new snapshots and every refusal lands in one reject log.

    Each change sees what earlier accepted ones left, also in other tables: a
    line may use a price version that the feed added before it, and a rating
    needs its line at that moment.  Touched orders get their totals
    recomputed.  Changes without a rule are refused as 'no_rule'.  Returns one row per distinct seq with its
    target, op, acceptance and reason.
    """
    from stallbook.operators.guards import guard_immutable
    from stallbook.sources.feed import check_changes

    t = read_tables(spark, base)
    tc = t["table_changes"]
    run = new_run_dir(spark, "apply_change_feed")

    shape = check_changes(tc).select("seq", "target_table", "op", "reason")
    malformed = shape.filter(F.col("reason").isNotNull())
    forbidden = guard_immutable(tc).select("seq", "target_table", "op", "reason")
    refused_early = malformed.unionByName(forbidden.join(malformed.select("seq"), "seq", "left_anti"))
    refused_early.write.mode("overwrite").parquet(f"{run}/refused_early")
    refused_early = spark.read.parquet(f"{run}/refused_early")
    good = tc.join(refused_early.select("seq"), "seq", "left_anti")

    prices = CH.price_version_changes(t["price_history"], t["listings"], good)
    price_run, price_out = write_change_result(spark, "apply_change_feed/prices", prices, "price_history")
    new_prices = spark.read.parquet(f"{price_run}/price_history")

    versions = CH.added_versions(price_out, good)
    lines = CH.line_changes(t["order_lines"], t["price_history"], t["shop_orders"], good, versions=versions)
    line_run, line_out = write_change_result(spark, "apply_change_feed/lines", lines, "order_lines")
    new_lines = spark.read.parquet(f"{line_run}/order_lines")
    applied = good.join(line_out.where("accepted"), "seq", "left_semi")
    orders = touched(t["shop_orders"].select("order_id"), applied, ["order_id"]).distinct()
    touched_orders = stored(orders, "apply_change_feed/touched_orders")
    totals = stored(totals_of_orders(touched_orders, new_lines, new_prices, t["listings"]), "apply_change_feed/totals")
    P.with_some_totals(t["shop_orders"], totals).write.mode("overwrite").parquet(f"{run}/shop_orders")

    turns = applied.where("op <> 'update'").select(*LINE_KEY, "seq", (F.col("op") == "insert").alias("there"))
    ratings = CH.rating_changes(t["ratings"], t["order_lines"], t["shop_orders"], good, line_turns=turns)
    _, rating_out = write_change_result(spark, "apply_change_feed/ratings", ratings, "ratings")
    complaints = CH.complaint_changes(t["complaints"], t["users"], t["employees"], t["shop_orders"], good)
    _, complaint_out = write_change_result(spark, "apply_change_feed/complaints", complaints, "complaints")

    decided = [o.select("seq", "accepted", "reason") for o in (line_out, price_out, rating_out, complaint_out)]
    outcome = decided[0]
    for o in decided[1:]:
        outcome = outcome.unionByName(o)
    early = refused_early.select("seq", F.lit(False).alias("accepted"), "reason")
    outcome = outcome.unionByName(early)
    # What no table's rule decided, such as a deleted rating.
    unruled = shape.select("seq").join(outcome.select("seq"), "seq", "left_anti")
    log = (
        outcome.unionByName(unruled.select("seq", F.lit(False).alias("accepted"), F.lit("no_rule").alias("reason")))
        .join(shape.select("seq", "target_table", "op"), "seq")
        .select("seq", "target_table", "op", "accepted", "reason")
    )
    log.write.mode("overwrite").parquet(f"{run}/log")
    spark.read.parquet(f"{run}/log").filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{run}/rejected")
    return spark.read.parquet(f"{run}/log")
