import math

import pytest
from compare import check_against_sql
from conftest import duck

from stallbook.operators import analytics as A
from stallbook.operators import common
from stallbook.sources.tables import read_tables


@pytest.fixture(scope="module")
def t01(spark, sf01):
    return read_tables(spark, sf01)


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


def test_sql_backed(t01, con01):
    t = t01
    check_against_sql(
        A.revenue_by_shop_month(t["order_lines"], t["shop_orders"], t["price_history"]),
        con01,
        A.REVENUE_BY_SHOP_MONTH_SQL,
    )
    check_against_sql(A.return_rate_by_product(t["order_lines"]), con01, A.RETURN_RATE_BY_PRODUCT_SQL)
    check_against_sql(A.rating_histogram(t["ratings"]), con01, A.RATING_HISTOGRAM_SQL)
    check_against_sql(A.heavy_hitter_products(t["order_lines"]), con01, A.HEAVY_HITTER_PRODUCTS_SQL)
    check_against_sql(A.top_products_by_units(t["order_lines"]), con01, A.TOP_PRODUCTS_BY_UNITS_SQL, ordered=True)
    check_against_sql(A.complaint_backlog_by_employee(t["complaints"]), con01, A.COMPLAINT_BACKLOG_BY_EMPLOYEE_SQL)
    check_against_sql(A.complaint_resolution_by_month(t["complaints"]), con01, A.COMPLAINT_RESOLUTION_BY_MONTH_SQL)
    check_against_sql(
        A.shop_scorecard(t["listings"], t["order_lines"], t["shop_orders"], t["ratings"], t["complaints"]),
        con01,
        A.SHOP_SCORECARD_SQL,
    )
    check_against_sql(
        A.user_purchase_summary(t["shop_orders"], t["order_lines"], t["price_history"]),
        con01,
        A.USER_PURCHASE_SUMMARY_SQL,
    )
    check_against_sql(A.buyer_cohorts(t["shop_orders"]), con01, A.BUYER_COHORTS_SQL)


def test_quantiles_within_rank_error(t01, con01):
    got = {r.product_id: r for r in A.delivery_days_quantiles(t01["order_lines"], t01["shop_orders"]).collect()}
    waits = con01.execute(
        """SELECT l.product_id, list(date_diff('day', o.ordered_date, l.delivery_date))
           FROM (SELECT DISTINCT * FROM order_lines) l
           JOIN (SELECT DISTINCT order_id, ordered_date FROM shop_orders) o USING (order_id)
           WHERE l.status = 'delivered' AND l.delivery_date IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(waits)
    for pid, ws in waits:
        ws = sorted(ws)
        n = len(ws)
        r = got[pid]
        assert r.n_lines == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, w in enumerate(ws) if w == v]
            assert ranks and min(abs(x - target) for x in ranks) <= tol


def test_distinct_buyers_within_five_percent(t01, con01):
    got = {r.product_id: r.buyers_estimate for r in A.distinct_buyers_per_product(t01["order_lines"], t01["shop_orders"]).collect()}
    exact = dict(
        con01.execute(
            """SELECT l.product_id, count(DISTINCT o.user_id) FROM order_lines l
               JOIN shop_orders o USING (order_id) GROUP BY 1"""
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_word_count_matches_python_split(spark):
    from stallbook.functions import word_count

    # Made-up comment texts with tabs, double spaces, line breaks, a no-break
    # space, an ideographic space and emoji.
    texts = ["", "  ", "one", " two  words ", "a\tb\nc", "x y", "x　y", "🙂 ! ?", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(word_count("t").alias("n"))
    got = [r.n for r in df.collect()]
    want = [None if t is None else len(t.split()) for t in texts]
    assert got == want


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    rows = common.distinct_rows(spark.range(300).selectExpr("id % 100 as order_id"), ["order_id"])
    assert rows.count() == 100
    assert rows.rdd.getNumPartitions() == 31
