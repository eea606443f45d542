"""Jobs on empty, clean and repeated rows.  All rows here are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stallbook.operators import cascade, guards, pricing
from stallbook.operators.changes import insert_price_version
from stallbook.plans import changes, maintenance, validation
from stallbook.session import work_dir
from stallbook.sources.tables import SCHEMAS, read_table, table_path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(base, name))
    return base


@pytest.mark.parametrize(
    "job", [maintenance.integrity_audit, validation.read_change_feed, changes.price_version_changes, changes.advance_line_status]
)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_empty_tables_load_and_purge(spark, empty):
    loaded = maintenance.historical_load(spark, empty).collect()
    assert loaded and all(r.rows_read == r.rows_accepted == r.rows_rejected == 0 for r in loaded)
    assert all(r.rows_removed == 0 for r in maintenance.purge_orphans(spark, empty).collect())


@pytest.mark.parametrize("job", [changes.insert_price_version, changes.price_version_changes, maintenance.historical_load])
def test_jobs_run_on_tables_with_nulls(spark, odd, job):
    assert job(spark, odd).count() > 0


def test_price_change_without_start_lies_in_no_version(spark):
    day = dt.date(2020, 1, 5)
    prices = spark.createDataFrame([("s", 1, dt.date(2020, 1, 1), None, day)], SCHEMAS["price_history"])
    listings = spark.createDataFrame([("s", 1, 1, None)], SCHEMAS["listings"])
    change = {"seq": 1, "op": "insert", "target_table": "price_history", "shop_name": "s", "product_id": 1, "set_columns": []}
    feed = spark.createDataFrame([tuple(change.get(c) for c in SCHEMAS["table_changes"].fieldNames())], SCHEMAS["table_changes"])
    result = insert_price_version(prices, listings, feed)
    assert result.outcomes.first().accepted and result.table.count() == 2
    result.release()


def test_unknown_employees_change_nothing(spark):
    employees = spark.createDataFrame([(1, "a")], "employee_id long, name string")
    schema = "complaint_id long, status string, date_assigned date, date_addressed date, employee_id long"
    complaints = spark.createDataFrame([(10, "assigned", None, None, 1), (11, "assigned", None, None, 28)], schema)
    ids = spark.createDataFrame([(1,), (28,)], "employee_id long")
    left, new, cleared = cascade.cascade_set_null(employees, complaints, ids)
    assert left.count() == 0
    assert {(r.complaint_id, r.employee_id) for r in new.collect()} == {(10, None), (11, 28)}
    assert [r.complaint_id for r in cleared.collect()] == [10]


def test_users_known_only_from_orders_are_reported(spark, tmp_path):
    ids = {"users": [7, 17, 8], "shop_orders": [17, 27, 27, 8], "ratings": [7, 7], "replies": [], "complaints": [7, 8]}
    for name, users in ids.items():
        rows = [tuple(u if c == "user_id" else None for c in SCHEMAS[name].fieldNames()) for u in users]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    report = {tuple(r) for r in maintenance.delete_users(spark, str(tmp_path)).collect()}
    assert report == {(7, True, None, 4), (17, False, "operation_forbidden", 0), (27, False, "not_found", 0)}


def test_changes_without_a_rule_are_logged_as_refused(spark, tmp_path):
    day = dt.date(2020, 1, 1)
    key = {"shop_name": "s", "product_id": 1, "price_start": day, "order_id": 1, "user_id": 1, "complaint_id": 1}
    kinds = [("ratings", "delete"), ("complaints", "delete"), ("shop_orders", "insert"), ("shop_orders", "delete"), ("ratings", "update")]
    feed = [{"seq": n, "change_date": day, "target_table": t, "op": op, **key} for n, (t, op) in enumerate(kinds)]
    for name, schema in SCHEMAS.items():
        rows = [tuple(r.get(c) for c in schema.fieldNames()) for r in feed] if name == "table_changes" else []
        spark.createDataFrame(rows, schema).write.parquet(table_path(str(tmp_path), name))
    log = sorted((r.seq, r.accepted, r.reason) for r in changes.apply_change_feed(spark, str(tmp_path)).collect())
    reasons = ["no_rule", "no_rule", "no_rule", "operation_forbidden", "not_found"]
    assert log == [(n, False, reason) for n, reason in enumerate(reasons)]


@pytest.mark.parametrize("job, table", [(changes.advance_line_status, "order_lines"), (changes.advance_complaint, "complaints")])
def test_refused_steps_name_both_statuses(spark, tmp_path, job, table):
    day = dt.date(2020, 1, 1)
    row = {"shop_name": "s", "product_id": 1, "price_start": day, "order_id": 1, "complaint_id": 1, "status": "returned"}
    change = {**row, "change_date": day, "target_table": table, "op": "update", "set_columns": ["status"]}
    feed = [{**change, "seq": 1, "new_status": "shipped"}, {**change, "seq": 2}, {**change, "seq": 3, "order_id": 2, "complaint_id": 2}]
    for name, schema in SCHEMAS.items():
        rows = {"table_changes": feed, table: [row]}.get(name, [])
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).write.parquet(table_path(str(tmp_path), name))
    run = os.path.dirname(job(spark, str(tmp_path)).inputFiles()[0].rpartition("/")[0])
    found = {r.seq: r.message for r in spark.read.parquet(f"{run}/rejected").collect()}
    text = "Cannot update status from returned to "
    assert found == {1: f"{text}shipped", 2: f"{text}(null)", 3: None}


def test_new_totals_keep_repeated_orders(spark):
    schema = "order_id long, total_product_cost decimal(19,4), total_shipping_cost decimal(19,4)"
    orders = spark.createDataFrame([(1, None, None), (1, None, None), (2, None, None)], schema)
    totals = spark.sql("select 1L order_id, cast(5 as decimal(19,4)) total_product_cost, cast(2 as decimal(19,4)) total_shipping_cost")
    rows = [(r.order_id, r.total_product_cost) for r in pricing.with_totals(orders, totals).collect()]
    assert sorted(rows, key=str) == [(1, 5), (1, 5), (2, None)]


def test_frozen_columns(spark):
    day = dt.date(2020, 1, 1)
    feed = spark.createDataFrame(
        [
            (1, "price_history", "update", "s", 1, day, ["price", "price_end"], 7),  # the price it already has
            (2, "price_history", "update", "s", 1, day, ["price"], 8),
            (3, "ratings", "update", None, None, None, ["order_id", "rating"], None),
            (4, "ratings", "insert", None, None, None, ["order_id"], None),
        ],
        "seq long, target_table string, op string, shop_name string, product_id long, price_start date, set_columns array<string>, new_price int",
    )
    prices = spark.createDataFrame([("s", 1, day, 7)], "shop_name string, product_id long, price_start date, price int")
    assert {(r.seq, *r["columns"]) for r in guards.guard_frozen_columns(feed, prices).collect()} == {(2, "price"), (3, "order_id")}


def test_strict_validation_writes_nothing(spark, sf001):
    folder = f"{work_dir(spark).removeprefix('file:')}/validate_and_quarantine"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    tagged = maintenance.validate_and_quarantine(spark, sf001, strict=True)
    assert tagged.where(F.size("rules") > 0).count() > 0
    assert (set(os.listdir(folder)) if os.path.isdir(folder) else set()) == before


def test_reload_replaces_what_readers_see(spark, sf001, empty, tmp_path):
    store = str(tmp_path / "store")
    maintenance.reload_tables(spark, sf001, store)
    assert maintenance.reloaded_table(spark, store, "products").count() == read_table(spark, sf001, "products").count()
    maintenance.reload_tables(spark, empty, store)
    assert maintenance.reloaded_table(spark, store, "products").count() == 0
