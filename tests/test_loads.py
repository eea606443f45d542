"""Loads: row conservation and reruns, quarantine tags, text round trip."""

import os

from pyspark.sql import functions as F

from compare import check_against_sql
from conftest import duck
from stallbook.operators.load import checked_rows, validate_order_lines
from stallbook.plans import maintenance
from stallbook.sources.conform import conform
from stallbook.sources.tables import SCHEMAS, read_table, read_tables

QUARANTINE_SQL = """
WITH k AS (SELECT shop_name, product_id, price_start, order_id, count(*) AS n FROM order_lines GROUP BY ALL)
SELECT l.*, list_sort(list_filter([
  CASE WHEN l.shop_name IS NULL THEN 'not_null:shop_name' END,
  CASE WHEN l.product_id IS NULL THEN 'not_null:product_id' END,
  CASE WHEN l.price_start IS NULL THEN 'not_null:price_start' END,
  CASE WHEN l.order_id IS NULL THEN 'not_null:order_id' END,
  CASE WHEN l.qty IS NULL THEN 'not_null:qty' END,
  CASE WHEN l.status IS NULL THEN 'not_null:status' END,
  CASE WHEN l.status_change_date IS NULL THEN 'not_null:status_change_date' END,
  CASE WHEN length(l.shop_name) > 64 THEN 'too_long:shop_name' END,
  CASE WHEN length(l.status) > 20 THEN 'too_long:status' END,
  CASE WHEN l.qty <= 0 THEN 'out_of_range:qty' END,
  CASE WHEN l.status NOT IN ('being processed', 'shipped', 'delivered', 'returned') THEN 'bad_status' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM price_history p WHERE p.shop_name = l.shop_name
        AND p.product_id = l.product_id AND p.price_start = l.price_start)
        AND l.shop_name IS NOT NULL AND l.product_id IS NOT NULL AND l.price_start IS NOT NULL
       THEN 'missing_parent:price_history' END,
  CASE WHEN l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
       THEN 'missing_parent:shop_orders' END,
  CASE WHEN (SELECT n FROM k WHERE k.shop_name = l.shop_name AND k.product_id = l.product_id
        AND k.price_start = l.price_start AND k.order_id = l.order_id) > 1 THEN 'duplicate_key' END
], lambda x: x IS NOT NULL)) AS rules
FROM order_lines l
"""


def test_historical_load_conserves_rows_and_reruns(spark, odd):
    first = {r.table_name: r for r in maintenance.historical_load(spark, odd).collect()}
    for name, r in first.items():
        assert r.rows_read == read_table(spark, odd, name).count()
        assert r.rows_read == r.rows_accepted + r.rows_rejected
    again = {r.table_name: tuple(r) for r in maintenance.historical_load(spark, odd).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}


def test_quarantine_tags_match_brute_force(spark, odd):
    t = read_tables(spark, odd, ["order_lines", "price_history", "shop_orders"])
    df = validate_order_lines(t["order_lines"], t["price_history"], t["shop_orders"])
    check_against_sql(df, duck(odd), QUARANTINE_SQL)


def test_conform_round_trip_and_flags(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    # Text copy with renamed, reordered columns, an extra one and one missing.
    text = lines.select(
        *[F.col(c).cast("string").alias(c.upper()) for c in reversed(lines.columns) if c != "delivery_date"],
        F.lit("x").alias("Extra"),
    )
    back = conform(text, "order_lines")
    assert back.filter(F.size("bad_columns") > 0).count() == 0
    want = lines.withColumn("delivery_date", F.lit(None).cast("date"))
    assert back.drop("bad_columns").exceptAll(want).count() == 0
    assert back.count() == lines.count()
    # Made-up unconvertible values: a fraction, an impossible date, a short date.
    bad = spark.createDataFrame(
        [("1.5", "2018-02-30", "2018-6-1", "+7")], "QTY string, price_start string, status_change_date string, order_id string"
    )
    row = conform(bad, "order_lines").first()
    assert row.qty is None and row.price_start is None and str(row.status_change_date) == "2018-06-01"
    assert row.order_id == 7 and row.bad_columns == ["price_start", "qty"]


def test_rows_that_do_not_convert_are_kept_apart(spark, tmp_path):
    # Made-up bad values.
    rows = [("s", "1", "2019-1-5", "7"), ("s", "x", "2019-02-30", "7"), (None, None, None, "1.5")]
    spark.createDataFrame(rows, "SHOP_NAME string, Product_Id string, price_start string, QTY string").write.parquet(str(tmp_path / "lines"))
    found = maintenance.conform_order_lines(spark, [str(tmp_path / "lines")])
    run = os.path.dirname(found.inputFiles()[0].rpartition("/")[0])
    bad = [["price_start", "product_id"], ["qty"]]
    assert sorted(r.bad_columns for r in found.collect()) == [[], *bad]
    assert sorted(r.bad_columns for r in spark.read.parquet(f"{run}/quarantine").collect()) == bad


def test_load_steps_and_whole_rows_moved_once(spark):
    # Product rows made up for the test: a good one, a repeated one, two with one key, one without a name.
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (3, "d"), (4, None)]
    products = spark.createDataFrame([(i, n, "m", "k") for i, n in rows], SCHEMAS["products"])
    listings = spark.createDataFrame([("s", 1, 1, 1), ("s", 9, 1, 1), ("s", 9, 1, 1)], "shop_name string, product_id long, stock_qty int, cost int")
    listings = listings.select("shop_name", "product_id", "stock_qty", F.col("cost").cast("decimal(19,4)").alias("item_shipping_cost"))
    checked = checked_rows(products, "products", {}, lambda name, df: df)
    assert checked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = sorted((r.product_id, r.step or 0, *r.rules) for r in checked.collect())
    assert found == [
        (1, 0), (2, 0), (2, 2, "duplicate_row"), (2, 2, "duplicate_row"),
        (3, 2, "duplicate_row"), (3, 3, "duplicate_key"), (3, 3, "duplicate_key"), (4, 1, "not_null:name"),
    ]
    kept = products.where("product_id = 1")
    found = checked_rows(listings, "listings", {"products": kept}, lambda name, df: df.localCheckpoint()).collect()
    assert sorted((r.product_id, r.step or 0, *r.rules) for r in found) == [
        (1, 0), (9, 2, "duplicate_row"), (9, 4, "missing_parent:products"),
    ]
