"""Change rules on small hand-built tables and feeds."""

import datetime as dt
from decimal import Decimal

import pytest

from stallbook.operators import changes as CH
from stallbook.sources.tables import SCHEMAS

D = dt.date


def feed(spark, *changes):
    fields = SCHEMAS["table_changes"].fieldNames()
    rows = []
    for c in changes:
        row = {f: None for f in fields}
        row.update(recorded_at=dt.datetime(2019, 1, 1), set_columns=[])
        row.update(c)
        rows.append(tuple(row[f] for f in fields))
    return spark.createDataFrame(rows, SCHEMAS["table_changes"])


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def by_seq(df):
    return {r.seq: r for r in df.collect()}


LINE = ("s", 1, D(2019, 1, 1), 10)


def line_update(seq, status, day, extra=()):
    return dict(
        seq=seq, change_date=day, target_table="order_lines", op="update",
        shop_name="s", product_id=1, price_start=D(2019, 1, 1), order_id=10,
        set_columns=["status", *extra], new_status=status,
    )


def test_line_status_workflow(spark):
    lines = table(spark, "order_lines", (*LINE, 1, "being processed", D(2019, 1, 2), None))
    ch = feed(
        spark,
        line_update(1, "delivered", D(2019, 1, 3)),  # skips shipped: refused
        line_update(2, "shipped", D(2019, 1, 4)),
        line_update(3, "delivered", D(2019, 1, 10)),
        line_update(4, "returned", D(2019, 2, 10)),  # 31 days: expired
        line_update(5, "returned", D(2019, 2, 9)),  # 30 days: accepted
        line_update(6, "shipped", D(2019, 2, 11), extra=("qty",)),  # frozen column
        dict(line_update(7, "shipped", D(2019, 2, 12)), order_id=99),  # unknown key
    )
    r = CH.advance_line_status(lines, ch)
    out = by_seq(r.outcomes)
    assert (out[1].accepted, out[1].reason) == (False, "invalid_transition")
    assert out[2].accepted and out[2].delivery_date is None
    assert out[3].accepted and out[3].delivery_date == D(2019, 1, 10)
    assert out[4].reason == "return_window_expired" and out[4].status == "delivered"
    assert out[5].accepted and out[5].status == "returned" and out[5].delivery_date == D(2019, 1, 10)
    assert out[6].reason == "frozen_column"
    assert out[7].reason == "not_found" and out[7].status is None
    final = r.table.collect()
    assert len(final) == 1 and final[0].status == "returned" and final[0].status_change_date == D(2019, 2, 9)
    r.release()


def price_insert(seq, start, price=None, end=None, shop="s"):
    cols = ["price"] + (["price_end"] if end is not None else [])
    return dict(seq=seq, change_date=start, target_table="price_history", op="insert", shop_name=shop,
                product_id=1, price_start=start, set_columns=cols, new_price=price, new_price_end=end)


def price_close(seq, start, end, cols=("price_end",), price=None):
    return dict(seq=seq, change_date=end, target_table="price_history", op="update", shop_name="s",
                product_id=1, price_start=start, set_columns=list(cols), new_price_end=end, new_price=price)


def test_price_versions_replay(spark):
    listings = table(spark, "listings", ("s", 1, 5, Decimal("1.0000")))
    ph = table(spark, "price_history",
               ("s", 1, D(2019, 1, 1), Decimal("10.0000"), D(2019, 1, 31)),
               ("s", 1, D(2019, 2, 1), Decimal("12.0000"), None))
    ch = feed(
        spark,
        price_insert(1, D(2019, 3, 1), Decimal("13")),  # open version exists
        price_close(2, D(2019, 2, 1), None),  # NULL end
        price_close(3, D(2019, 2, 1), D(2019, 1, 15)),  # end inside the January version
        price_close(4, D(2019, 2, 1), D(2019, 2, 28), cols=("price_end", "price"), price=Decimal("99")),  # frozen
        price_close(5, D(2019, 2, 1), D(2019, 2, 28), cols=("price_end", "price"), price=Decimal("12.0000")),
        price_insert(6, D(2019, 2, 28), Decimal("14")),  # start on an existing end: clash
        price_insert(7, D(2019, 3, 1), Decimal("14")),  # the day after: fine
        price_insert(8, D(2019, 4, 1), Decimal("15"), shop="nowhere"),  # not a listing
        price_close(9, D(2019, 3, 1), D(2019, 2, 20)),  # before its start, inside Feb: clash first
        dict(price_close(10, D(2019, 1, 1), D(2019, 1, 31)), op="delete"),
    )
    r = CH.price_version_changes(ph, listings, ch)
    out = {k: v.reason for k, v in by_seq(r.outcomes).items()}
    assert out == {1: "open_version", 2: "null_end", 3: "interval_clash", 4: "frozen_column", 5: None,
                   6: "interval_clash", 7: None, 8: "missing_parent", 9: "interval_clash",
                   10: "operation_forbidden"}
    versions = sorted((v.price_start, v.price_end) for v in r.table.collect())
    assert versions == [(D(2019, 1, 1), D(2019, 1, 31)), (D(2019, 2, 1), D(2019, 2, 28)), (D(2019, 3, 1), None)]
    r.release()


def test_enclosing_version_is_accepted_as_written(spark):
    listings = table(spark, "listings", ("s", 1, 5, Decimal("1.0000")))
    ph = table(spark, "price_history", ("s", 1, D(2019, 2, 10), Decimal("10.0000"), D(2019, 2, 20)))
    r = CH.insert_price_version(ph, listings, feed(spark, price_insert(1, D(2019, 2, 1), Decimal("9"), end=D(2019, 2, 28))))
    assert by_seq(r.outcomes)[1].accepted
    r.release()


def complaint(cid, status, emp=None, user=5):
    return (cid, "text", D(2019, 1, 1), None, D(2019, 1, 2) if emp else None, status, user, emp,
            None, None, None, None, None, None)


def test_complaint_intake_and_workflow(spark):
    complaints = table(spark, "complaints", complaint(1, "pending"), complaint(2, "being handled", emp=7))
    users = spark.createDataFrame([(5, "u", "password1")], SCHEMAS["users"])
    employees = spark.createDataFrame([(7, "e", "password1", Decimal("1")), (8, "f", "password1", Decimal("1"))],
                                      SCHEMAS["employees"])
    orders = spark.createDataFrame([(10, D(2019, 1, 1), "a", Decimal(0), Decimal(0), 5)], SCHEMAS["shop_orders"])

    def upd(seq, cid, status, emp=None, cols=("status", "employee_id")):
        return dict(seq=seq, change_date=D(2019, 2, seq), target_table="complaints", op="update",
                    complaint_id=cid, set_columns=list(cols), new_status=status, new_employee_id=emp)

    def ins(seq, cid=None, user=5, kind="shop", status="addressed", order=None):
        return dict(seq=seq, change_date=D(2019, 2, seq), target_table="complaints", op="insert", complaint_id=cid,
                    user_id=user, shop_name="s", order_id=order, product_id=1 if order else None,
                    price_start=D(2019, 1, 1) if order else None, set_columns=["description", "status", "subject_kind"],
                    new_description="made-up complaint text", new_subject_kind=kind, new_status=status)

    ch = feed(
        spark,
        upd(1, 1, "being handled", None),  # no employee
        upd(2, 1, "being handled", 99),  # unknown employee
        upd(3, 1, "being handled", 7),
        upd(4, 1, "being handled", 8),  # reassignment resets date_assigned
        upd(5, 1, "addressed", 7),
        upd(6, 1, "pending"),  # invalid
        upd(7, 2, "addressed", cols=("status", "user_id")),  # frozen
        ins(8),  # addressed is forced to pending, id assigned above 2
        ins(9, cid=1),  # id exists
        ins(10, user=6),  # unknown user
        ins(11, kind="order_line", order=10, user=5),
        ins(12, kind="order_line", order=11, user=5),  # not the buyer of order 11
    )
    r = CH.complaint_changes(complaints, users, employees, orders, ch)
    out = by_seq(r.outcomes)
    assert [out[i].reason for i in range(1, 8)] == [
        "employee_required", "missing_parent", None, None, None, "invalid_transition", "frozen_column"
    ]
    assert out[4].employee_id == 8 and out[4].date_assigned == D(2019, 2, 4)
    assert out[5].date_addressed == D(2019, 2, 5) and out[5].employee_id == 8
    assert out[8].accepted and out[8].status == "pending" and out[8].complaint_id == 3
    assert out[8].date_filed == D(2019, 2, 8)
    assert out[9].reason == "duplicate_key"
    assert out[10].reason == "missing_parent"
    assert out[11].accepted and out[11].complaint_id == 5
    assert out[12].reason == "not_purchaser"
    r.release()


def test_ratings_closed_form(spark):
    lines = table(spark, "order_lines", (*LINE, 1, "delivered", D(2019, 1, 2), D(2019, 1, 2)))
    orders = spark.createDataFrame([(10, D(2019, 1, 1), "a", Decimal(0), Decimal(0), 5)], SCHEMAS["shop_orders"])
    ratings = table(spark, "ratings")

    def rate(seq, op, user, value, cols=("rating",), order=10):
        return dict(seq=seq, change_date=D(2019, 3, seq), target_table="ratings", op=op, shop_name="s",
                    product_id=1, price_start=D(2019, 1, 1), order_id=order, user_id=user,
                    set_columns=list(cols), new_rating=value)

    ch = feed(
        spark,
        rate(1, "update", 5, 4),  # nothing to update yet
        rate(2, "insert", 6, 5),  # not the buyer
        rate(3, "insert", 5, 9),  # out of range
        rate(4, "insert", 5, 5),
        rate(5, "insert", 5, 4),  # already rated
        rate(6, "update", 5, 3),
        rate(7, "update", 5, 2, cols=("rating", "order_id")),  # frozen
        rate(8, "insert", 5, 5, order=11),  # no such line
    )
    r = CH.rating_changes(ratings, lines, orders, ch)
    out = by_seq(r.outcomes)
    assert [out[i].reason for i in range(1, 9)] == [
        "not_found", "not_purchaser", "out_of_range", None, "duplicate_key", None, "frozen_column", "missing_parent"
    ]
    assert (out[6].rating, out[6].rating_date) == (3, D(2019, 3, 6))
    assert (out[7].rating, out[7].rating_date) == (3, D(2019, 3, 6))
    final = r.table.collect()
    assert len(final) == 1 and final[0].rating == 3


@pytest.mark.parametrize("qty_listed", [True, False])
def test_refresh_totals(spark, qty_listed):
    listings = table(spark, "listings", ("s", 1, 5, Decimal("2.5000")))
    ph = table(spark, "price_history", ("s", 1, D(2019, 1, 1), Decimal("10.0000"), None))
    orders = spark.createDataFrame(
        [(10, D(2019, 1, 1), "a", Decimal(0), Decimal(0), 5), (11, D(2019, 1, 1), "a", Decimal(0), Decimal(0), 5)],
        SCHEMAS["shop_orders"],
    )
    lines = table(spark, "order_lines", ("s", 1, D(2019, 1, 1), 11, 2, "delivered", D(2019, 1, 2), None))
    ins = dict(seq=1, change_date=D(2019, 2, 1), target_table="order_lines", op="insert", shop_name="s", product_id=1,
               price_start=D(2019, 1, 1), order_id=10, set_columns=["qty"] if qty_listed else [], new_qty=3)
    dele = dict(seq=2, change_date=D(2019, 2, 1), target_table="order_lines", op="delete", shop_name="s",
                product_id=1, price_start=D(2019, 1, 1), order_id=11)
    r = CH.refresh_order_totals(orders, lines, ph, listings, feed(spark, ins, dele))
    got = {x.order_id: (x.total_product_cost, x.total_shipping_cost) for x in r.outcomes.collect()}
    qty = 3 if qty_listed else 1
    # Shipping is charged once per line, whatever the quantity.
    assert got == {10: (Decimal(10 * qty), Decimal("2.5")), 11: (Decimal(0), Decimal(0))}
    r.release()
