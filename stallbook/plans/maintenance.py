"""Jobs that rewrite tables: cascades, purges, loads, audits and the batch
of appendix reports.  Each takes ``(spark, base)``, writes its snapshots to
a fresh folder under the work folder and returns a small report DataFrame
read back from what it wrote.

Between dependent steps results are written and re-read, which cuts the
lineage: a lost executor only repeats the current step.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators import cascade as K
from stallbook.operators import checks as C
from stallbook.operators import load as L
from stallbook.operators import reports as R
from stallbook.operators.changes import totals_of_orders
from stallbook.operators.pricing import with_totals
from stallbook.operators.subjects import SubjectResult, claim_subjects, withdraw_subjects
from stallbook.session import new_run_dir, work_dir
from stallbook.sources.conform import read_text_table
from stallbook.sources.tables import SCHEMAS, SOURCE_TABLES, read_table, read_tables


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _report(spark, rows_df: DataFrame, run: str, name: str = "report") -> DataFrame:
    return _write(rows_df, f"{run}/{name}")


# ------------------------------------------------------------------ cascades


def cascade_delete(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    run = new_run_dir(spark, "cascade_delete")
    roots = _write(K.delete_roots_from_feed(t["order_lines"], t["table_changes"]), f"{run}/roots")
    new, removed = K.cascade_delete_lines(t, roots)
    for name, df in new.items():
        df.write.mode("overwrite").parquet(f"{run}/{name}")
    # Orders that lost lines get their totals recomputed from the new lines.
    lost = roots.select("order_id").distinct().join(t["shop_orders"].select("order_id"), "order_id", "left_semi")
    lines = spark.read.parquet(f"{run}/order_lines")
    totals = _write(totals_of_orders(lost, lines, t["price_history"], t["listings"]), f"{run}/totals")
    with_totals(t["shop_orders"], totals).write.mode("overwrite").parquet(f"{run}/shop_orders")
    return _report(spark, K.removal_counts(removed), run)


def cascade_key_update(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    run = new_run_dir(spark, "cascade_key_update")
    key_map = t["products"].agg((F.max("product_id") + 1).alias("new_id")).select(F.lit(17).cast("long").alias("old_id"), "new_id")
    key_map = _write(key_map, f"{run}/key_map")
    new, counts, refused = K.cascade_key_update(t, key_map)
    for name, df in new.items():
        df.write.mode("overwrite").parquet(f"{run}/{name}")
    refused.write.mode("overwrite").parquet(f"{run}/refused_pairs")
    return _report(spark, counts, run)


def cascade_set_null(spark: SparkSession, base: str) -> DataFrame:
    employees, complaints = read_table(spark, base, "employees"), read_table(spark, base, "complaints")
    run = new_run_dir(spark, "cascade_set_null")
    ids = spark.range(1, 2).select(F.col("id").alias("employee_id"))
    new_e, new_c, cleared = K.cascade_set_null(employees, complaints, ids)
    new_e.write.mode("overwrite").parquet(f"{run}/employees")
    new_c.write.mode("overwrite").parquet(f"{run}/complaints")
    return _report(spark, cleared, run)


def delete_users(spark: SparkSession, base: str) -> DataFrame:
    """Delete every user whose id ends in 7; ids that only orders name are reported too."""
    t = read_tables(spark, base, ["users", "shop_orders", "ratings", "replies", "complaints"])
    run = new_run_dir(spark, "delete_users")
    ids = t["users"].select("user_id").unionByName(t["shop_orders"].select("user_id"))
    ids = ids.filter(F.col("user_id") % 10 == 7).distinct()
    new, report = K.delete_users(t, ids, lambda gone: _write(gone, f"{run}/deleted"))
    report = _report(spark, report, run)
    for name, df in new.items():
        df.write.mode("overwrite").parquet(f"{run}/{name}")
    return report


def purge_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Remove rows with a missing parent, and rows that lose theirs by that.

    References never run in a circle, so one pass from parents to children
    leaves none broken.
    """
    start = read_tables(spark, base, SOURCE_TABLES)
    run = new_run_dir(spark, "purge_orphans")
    kept = K.purge_round(start, lambda n, df: _write(df, f"{run}/{n}"))
    rows = [(n, start[n].count() - kept[n].count()) for n in K.PURGE_ORDER]
    return _report(spark, spark.createDataFrame(rows, "table_name string, rows_removed long"), run)


# --------------------------------------------------------------------- loads


def reload_tables(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write every source table, as it is, as a new version of the store.

    Each run writes a complete fresh version folder (never the folder it
    reads, and never over an existing one) and records it in the store's
    version list last, so readers that take the newest listed version see
    either the previous copy or the whole new one.  Older versions are left
    for the owner of the store to expire.
    """
    target = (target or f"{work_dir(spark)}/store").rstrip("/")
    version = uuid.uuid4().hex
    for name in SOURCE_TABLES + ["table_changes"]:
        read_table(spark, base, name).write.parquet(f"{target}/{version}/{name}")
    spark.createDataFrame([(version,)], "version string").withColumn(
        "written_at", F.current_timestamp()
    ).write.mode("append").parquet(f"{target}/_versions")
    rows = [(name, reloaded_table(spark, target, name).count()) for name in SOURCE_TABLES + ["table_changes"]]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def reloaded_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the store at ``target`` as its last complete reload left it."""
    versions = spark.read.schema("version string, written_at timestamp").parquet(f"{target}/_versions")
    newest = versions.agg(F.max_by("version", "written_at")).first()[0]
    return spark.read.schema(SCHEMAS[name]).parquet(f"{target}/{newest}/{name}")


def historical_load(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the eleven tables into a clean store, parents first."""
    run = new_run_dir(spark, "historical_load")
    accepted: dict[str, DataFrame] = {}
    stats = []
    for name in SOURCE_TABLES:
        df = read_table(spark, base, name)
        checked = L.checked_rows(df, name, accepted, lambda part, rows, name=name: _write(rows, f"{run}/{name}/{part}"))
        checked = _write(checked, f"{run}/{name}/checked")
        accepted[name] = _write(checked.filter(F.col("step").isNull()).select(*df.columns), f"{run}/{name}/accepted")
        rejected = _write(checked.filter(F.col("step").isNotNull()), f"{run}/{name}/rejected")
        n_ok, n_bad = accepted[name].count(), rejected.count()
        stats.append((name, n_ok + n_bad, n_ok, n_bad))
    report = spark.createDataFrame(stats, "table_name string, rows_read long, rows_accepted long, rows_rejected long")
    return _report(spark, report, run)


def validate_and_quarantine(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Order lines with the rules they break, written as accepted and quarantined ones.

    With ``strict``, nothing is written if any line breaks a rule.
    """
    t = read_tables(spark, base, ["order_lines", "price_history", "shop_orders"])
    tagged = L.validate_order_lines(t["order_lines"], t["price_history"], t["shop_orders"])
    if strict and not tagged.filter(F.size("rules") > 0).isEmpty():
        return tagged
    run = new_run_dir(spark, "validate_and_quarantine")
    tagged = _write(tagged, f"{run}/tagged")
    _write(tagged.filter(F.size("rules") == 0).drop("rules"), f"{run}/accepted")
    _write(tagged.filter(F.size("rules") > 0), f"{run}/quarantine")
    return tagged


# -------------------------------------------------------------------- audits


def integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every table rule over all source tables; writes the violating rows per
    rule and returns the count per (table, rule)."""
    t = read_tables(spark, base, SOURCE_TABLES)
    run = new_run_dir(spark, "integrity_audit")
    # Row rules and key uniqueness of a table come from one aggregation on its key.
    per_table = reduce(DataFrame.unionByName, [C.keyed_table_violations(t[n], n) for n in SOURCE_TABLES])
    keyed = per_table.unionByName(C.check_foreign_key(t))
    keyed.write.mode("overwrite").partitionBy("table_name", "rule").parquet(f"{run}/violations")
    overlaps = _write(C.audit_price_intervals(t["price_history"]), f"{run}/overlaps")
    buyers = _write(C.verify_purchaser(t["ratings"], t["complaints"], t["shop_orders"]), f"{run}/not_purchaser")
    subjects = _write(C.check_complaint_subject(t["complaints"]), f"{run}/subject_conflict")
    # Clean tables leave a folder without files, which only a stated schema can read.
    v = spark.read.schema(keyed.schema).parquet(f"{run}/violations")
    counts = reduce(
        DataFrame.unionByName,
        [
            v.groupBy("table_name", "rule").agg(F.sum("n_rows").alias("n_violations")),
            overlaps.agg(F.count(F.lit(1)).alias("n_violations")).select(
                F.lit("price_history").alias("table_name"), F.lit("overlap").alias("rule"), "n_violations"
            ),
            buyers.groupBy("table_name").agg(F.sum("n_rows").alias("n_violations")).select(
                "table_name", F.lit("not_purchaser").alias("rule"), "n_violations"
            ),
            subjects.agg(F.count(F.lit(1)).alias("n_violations")).select(
                F.lit("complaints").alias("table_name"), F.lit("subject_conflict").alias("rule"), "n_violations"
            ),
        ],
    ).filter(F.col("n_violations") > 0)
    return _report(spark, counts, run)


# ----------------------------------------------------------- report batch


def appendix_report_batch(spark: SparkSession, base: str, start: str = "2018-08-01", end: str = "2018-08-31") -> DataFrame:
    """The six fixed reports for one month, each written to its own table."""
    t = read_tables(spark, base, ["price_history", "products", "ratings", "shop_orders", "order_lines",
                                  "complaints", "employees", "listings"])
    run = new_run_dir(spark, "appendix_report_batch")
    name17 = t["products"].filter(F.col("product_id") == 17).select("name").scalar()
    reports = {
        "avg_price_in_period": R.avg_price_in_period(t["price_history"], t["products"], name17, start, end),
        "top_rated_products": R.top_rated_products(t["ratings"], start, end),
        "avg_delivery_days": R.avg_delivery_days(t["shop_orders"], t["order_lines"], start, end),
        "avg_delivery_days_by_product": R.avg_delivery_days_by_product(t["shop_orders"], t["order_lines"], start, end),
        "fastest_employees": R.fastest_employees(t["complaints"], t["employees"]),
        "shops_per_product": R.shops_per_product(t["products"], t["listings"]),
    }
    rows = []
    for name, df in reports.items():
        rows.append((name, _write(df, f"{run}/{name}").count()))
    return spark.createDataFrame(rows, "report string, rows_written long")



def _written_subjects(spark: SparkSession, job: str, result: SubjectResult) -> DataFrame:
    """Writes the tables after the job, its outcomes and what it refused; returns the outcomes."""
    run = new_run_dir(spark, job)
    result.outcomes.write.parquet(f"{run}/outcomes")
    outcomes = spark.read.schema(result.outcomes.schema).parquet(f"{run}/outcomes")
    outcomes.where("not accepted").write.parquet(f"{run}/rejected")
    for kind, table in result.subjects.items():
        table.write.parquet(f"{run}/{kind}_complaints")
    if result.complaints is not None:
        result.complaints.write.parquet(f"{run}/complaints")
    return outcomes


def enforce_exclusive_subtype(spark: SparkSession, subjects: dict[str, DataFrame], proposals: DataFrame) -> DataFrame:
    """Gives complaints their subject, and refuses a second one."""
    return _written_subjects(spark, "enforce_exclusive_subtype", claim_subjects(subjects, proposals))


def delete_subtype_with_parent(spark: SparkSession, complaints: DataFrame, subjects: dict[str, DataFrame], requested: DataFrame) -> DataFrame:
    """Deletes subjects and the complaints they belong to."""
    return _written_subjects(spark, "delete_subtype_with_parent", withdraw_subjects(complaints, subjects, requested))


def conform_order_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Reads text-typed order lines in the declared schema, and keeps rows with values that don't convert in ``quarantine``."""
    run = new_run_dir(spark, "conform_order_lines")
    rows = _write(read_text_table(spark, paths, "order_lines"), f"{run}/rows")
    rows.where(F.size("bad_columns") > 0).write.parquet(f"{run}/quarantine")
    return rows
