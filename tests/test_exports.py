"""Sales reports against SQL, and exports of products and users."""

import datetime as dt
from decimal import Decimal

from compare import check_against_sql
from conftest import duck

from stallbook.operators import analytics, exports
from stallbook.sources.tables import SCHEMAS, SOURCE_TABLES, read_tables


def test_reports_equal_their_sql(spark, sf01):
    con, t = duck(sf01), read_tables(spark, sf01)
    sales = analytics.sales_by_category(t["order_lines"], t["shop_orders"], t["products"], t["price_history"])
    check_against_sql(sales, con, analytics.SALES_BY_CATEGORY_SQL)
    response = analytics.price_change_response(t["price_history"], t["order_lines"], t["shop_orders"])
    check_against_sql(response, con, analytics.PRICE_CHANGE_RESPONSE_SQL)
    documents = exports.product_documents(t["products"], t["listings"], t["price_history"], t["ratings"])
    found = sorted((r.product_id, r.name, r.maker, r.category, [o.asDict() for o in r.offers], r.n_ratings, r.avg_rating) for r in documents.collect())
    assert found == sorted(con.execute(exports.PRODUCT_DOCUMENTS_SQL).fetchall())


def test_users_get_their_records_once_and_no_password(spark):
    day = dt.date(2019, 1, 1)
    # All users and records are made up for the test.
    rows = {
        "users": [(5, None, "made-up password")],
        "shop_orders": [(10, day, " a ", Decimal("1.5"), None, 5)] * 2 + [(11, day, "b", None, None, 6)],
        "order_lines": [("s", 1, day, 10, 1, None, None, None)] * 2 + [("s", 1, day, 10, 2, None, None, None), ("s", 1, day, 99, 1, None, None, None)],
        "comments": [(1, "text", "s", 1, day, 11)],
    }
    tables = {t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in SOURCE_TABLES}
    found = sorted((r.user_id, r.table_name, r.record) for r in exports.export_user_data(tables).collect())
    line = lambda qty: ["s", "1", "2019-01-01", "10", qty, None, None, None]
    assert found == [
        (5, "order_lines", line("1")), (5, "order_lines", line("2")),
        (5, "shop_orders", ["10", "2019-01-01", " a ", "1.5000", None, "5"]),
        (5, "users", ["5", None]),
        (6, "comments", ["1", "text", "s", "1", "2019-01-01", "11"]),
        (6, "shop_orders", ["11", "2019-01-01", "b", None, None, "6"]),
    ]
