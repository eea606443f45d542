"""Which stored rows a feed names, on made-up keys."""

import pytest
from pyspark.sql import functions as F

from stallbook.operators import common
from stallbook.operators.pricing import with_some_totals, with_totals
from stallbook.operators.replay import touched, untouched


@pytest.fixture
def large_joins(spark):
    """Joins as large tables get them: no side is small enough for every task."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def test_rows_that_no_change_names_are_not_shuffled(spark, large_joins):
    table = spark.range(0, 40_000, 1, 4).withColumnRenamed("id", "order_id")
    changes = spark.range(0, 40_000, 1000).withColumnRenamed("id", "order_id")
    rest = untouched(table, changes, ["order_id"]).groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("order_id") - F.min("order_id")).collect()
    assert sum(r[1] for r in rest) == 39_960
    # A quarter of the ids was in each part of the table, and most stay there.
    assert sum(r[1] for r in rest if r[2] < 10_000) > 39_000


@pytest.mark.parametrize("digest_rows", [1, common.DIGEST_ROWS])
def test_named_rows_are_exact(spark, monkeypatch, digest_rows):
    monkeypatch.setattr(common, "DIGEST_ROWS", digest_rows)
    rows = [(n if n % 7 else None, f"shop {n % 5}") for n in range(600)] * 2
    table = spark.createDataFrame(rows, "order_id long, shop_name string")
    # The changes' ids have another type, and repeat.
    named = [(n, f"shop {n % 5}") for n in range(0, 900, 3)] * 2 + [(None, "shop 1"), (4, None)]
    changes = spark.createDataFrame(named, "order_id int, shop_name string")
    key = ["order_id", "shop_name"]
    hit = [r for r in rows if r[0] is not None and r in named]
    assert sorted(map(tuple, touched(table, changes, key).collect())) == sorted(hit)
    others = [r for r in rows if r[0] is None or r not in named]
    assert sorted(map(str, map(tuple, untouched(table, changes, key).collect()))) == sorted(map(str, others))


def test_totals_of_few_orders(spark):
    orders = spark.range(500).selectExpr("id % 400 order_id", "cast(1 as decimal(19,4)) total_product_cost", "cast(2 as decimal(19,4)) total_shipping_cost")
    totals = spark.range(0, 400, 50).selectExpr("id order_id", "cast(7 as decimal(19,4)) total_product_cost", "cast(8 as decimal(19,4)) total_shipping_cost")
    found = with_some_totals(orders, totals)
    assert found.schema.simpleString() == orders.schema.simpleString()
    assert sorted(found.collect()) == sorted(with_totals(orders, totals).collect())
    assert found.where("total_product_cost = 7").count() == 10
