import datetime as dt
from decimal import Decimal

import pytest
from compare import check_against_sql
from conftest import duck

from stallbook.operators import reports as R
from stallbook.sources.tables import read_tables


@pytest.fixture(scope="module")
def t01(spark, sf01):
    return read_tables(spark, sf01)


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


def _name17(t):
    return t["products"].filter("product_id = 17").select("name").scalar()


def test_avg_delivery_days(t01, con01):
    df = R.avg_delivery_days(t01["shop_orders"], t01["order_lines"])
    check_against_sql(df, con01, R.AVG_DELIVERY_DAYS_SQL)
    assert df.count() == 1


def test_avg_delivery_days_by_product(t01, con01):
    df = R.avg_delivery_days_by_product(t01["shop_orders"], t01["order_lines"])
    check_against_sql(df, con01, R.AVG_DELIVERY_DAYS_BY_PRODUCT_SQL)


def test_avg_delivery_days_by_product_in_period(t01, con01):
    df = R.avg_delivery_days_by_product_in_period(t01["shop_orders"], t01["order_lines"])
    check_against_sql(df, con01, R.AVG_DELIVERY_DAYS_BY_PRODUCT_IN_PERIOD_SQL)


def test_avg_price_reports(t01, con01):
    name = _name17(t01)
    df = R.avg_price_in_period(t01["price_history"], t01["products"], name)
    check_against_sql(df, con01, R.AVG_PRICE_IN_PERIOD_SQL)
    df = R.avg_price_overlapping(t01["price_history"], t01["products"], name)
    check_against_sql(df, con01, R.AVG_PRICE_OVERLAPPING_SQL)


def test_top_rated_products(t01, con01):
    df = R.top_rated_products(t01["ratings"])
    check_against_sql(df, con01, R.TOP_RATED_PRODUCTS_SQL, ordered=True)


def test_fastest_and_shops(t01, con01):
    check_against_sql(R.fastest_employees(t01["complaints"], t01["employees"]), con01, R.FASTEST_EMPLOYEES_SQL)
    check_against_sql(R.shops_per_product(t01["products"], t01["listings"]), con01, R.SHOPS_PER_PRODUCT_SQL)


def test_rounding_half_away_from_zero(spark):
    from stallbook.functions import rounded_mean

    rows = [(201, 200), (-201, 200), (1, 3), (2, 3), (-5, 2), (0, 0)]
    df = spark.createDataFrame(rows, "t long, n long").select(rounded_mean("t", "n").alias("m"))
    got = [r.m for r in df.collect()]
    assert got == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("0.33"),
        Decimal("0.67"),
        Decimal("-2.50"),
        None,
    ]


def test_edge_cases_small(spark):
    """Hand-built rows: an open version, one ending on the first day of the
    period, one spanning it, and two products sharing a name."""
    products = spark.createDataFrame(
        [(1, "lamp", "A", "x"), (2, "lamp", "B", "x"), (3, "desk", "A", "x")],
        "product_id long, name string, maker string, category string",
    )
    d = dt.date
    ph = spark.createDataFrame(
        [
            ("s1", 1, d(2018, 7, 1), Decimal("10.0000"), d(2018, 8, 1)),  # ends on first day
            ("s1", 1, d(2018, 8, 2), Decimal("20.0000"), None),  # open, starts inside
            ("s2", 1, d(2018, 7, 1), Decimal("30.0000"), None),  # open from before: R2 only
            ("s2", 2, d(2018, 7, 1), Decimal("5.0050"), d(2018, 9, 30)),  # spans: R2 only
            ("s3", 3, d(2018, 8, 31), Decimal("7.0000"), d(2018, 9, 1)),
        ],
        "shop_name string, product_id long, price_start date, price decimal(19,4), price_end date",
    )
    r1 = {r.product_id: r.average_price for r in R.avg_price_in_period(ph, products, "lamp").collect()}
    assert r1 == {1: Decimal("15.00")}
    r2 = {r.product_id: r.average_price for r in R.avg_price_overlapping(ph, products, "lamp").collect()}
    assert r2 == {1: Decimal("20.00"), 2: Decimal("5.01")}
