"""Complaint subjects, baskets and the clean price history."""

import datetime as dt
import itertools
from collections import Counter

from compare import check_against_sql
from conftest import duck

from stallbook.operators import baskets, checks, pricing, subjects
from stallbook.sources.tables import SCHEMAS, read_table

DAY = dt.date(2019, 1, 1)
KINDS = ["comment", "order_line", "shop"]


def test_queries_equal_their_sql(spark, sf01):
    con = duck(sf01)
    read = lambda *names: [read_table(spark, sf01, n) for n in names]
    check_against_sql(baskets.products_bought_together(*read("order_lines")), con, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)
    check_against_sql(pricing.price_history_as_scd(*read("price_history")), con, pricing.PRICE_HISTORY_AS_SCD_SQL)
    found = subjects.complaint_subject_activity(*read("complaints", "archived_complaints", "listings", "comments", "order_lines"))
    check_against_sql(found, con, subjects.COMPLAINT_SUBJECT_ACTIVITY_SQL)


def test_tables_are_not_sorted_to_look_up_subjects(spark, sf001, capsys):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "-1")
        names = ("complaints", "archived_complaints", "listings", "comments", "order_lines")
        subjects.complaint_subject_activity(*[read_table(spark, sf001, n) for n in names]).explain()
    finally:
        spark.conf.set(name, before)
    lookups = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert lookups and all("ShuffledHashJoin" in line for line in lookups)


def test_large_baskets_are_split_without_losing_pairs(spark):
    orders = {1: range(40), 2: range(30, 50), 3: [5], 4: [5, 6]}
    rows = [("s", p, DAY, o, 1, None, None, None) for o, products in orders.items() for p in products]
    lines = spark.createDataFrame(rows + rows[:30], SCHEMAS["order_lines"])
    common = Counter(pair for products in orders.values() for pair in itertools.combinations(products, 2))
    each = Counter(p for products in orders.values() for p in products)
    want = {(a, b): (n, n * 4 / (each[a] * each[b])) for (a, b), n in common.items()}
    for block in (3, 1000):
        found = baskets.products_bought_together(lines, block).collect()
        assert {(r.product_id, r.other_product_id): (r.n_orders, r.lift) for r in found} == want


def test_clean_history_by_hand(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    versions = [
        (0, 100), (10, 20), (15, None), (30, None),  # enclosed, cut, and a second open version
        (25, 24),  # covers no day
        (40, 50),
    ]
    rows = [("s", 1, day(a), None, None if b is None else day(b)) for a, b in versions] + [("S", 1, day(5), None, None)]
    found = pricing.price_history_as_scd(spark.createDataFrame(rows, SCHEMAS["price_history"]))
    got = sorted((r.shop_name, (r.price_start - DAY).days, r.price_end and (r.price_end - DAY).days) for r in found.collect())
    assert got == [("S", 5, None), ("s", 0, 9), ("s", 10, 14), ("s", 15, 29), ("s", 30, 39), ("s", 40, 50)]
    assert checks.audit_price_intervals(found).count() == 0
    assert sorted(pricing.price_history_as_scd(found).collect()) == sorted(found.collect())


def _tables(spark):
    """Complaints 1 to 3 with a subject of each kind, and complaint 4 without one."""
    names = {"shop": "subject_shop_name string", "comment": "subject_comment_id long", "order_line": "subject_shop_name string, subject_order_id long"}
    rows = {"comment": [(1, 5)], "order_line": [(2, "s", 9)], "shop": [(3, "s")]}
    tables = {k: spark.createDataFrame(rows[k], f"complaint_id long, {names[k]}") for k in KINDS}
    return spark.createDataFrame([(k, "text") for k in range(1, 5)], "complaint_id long, description string"), tables


def test_one_subject_per_complaint(spark):
    _, tables = _tables(spark)
    # Each kind is proposed for each held complaint, then several for complaints without a subject.
    asked = [(held, kind) for held in (1, 2, 3) for kind in KINDS] + [(4, "shop"), (4, "comment"), (4, "shop"), (99, "order_line"), (99, "comment")]
    rows = [(seq, i, kind, "s", 5, 9) for seq, (i, kind) in enumerate(asked)]
    proposals = spark.createDataFrame(rows + rows[:4], "seq long, complaint_id long, subject_kind string, subject_shop_name string, subject_comment_id long, subject_order_id long")
    held, want = {1: "comment", 2: "order_line", 3: "shop"}, []
    for seq, (i, kind) in enumerate(asked):
        now = held.get(i)
        held.setdefault(i, kind)
        want.append((seq, i, kind, now, now is None, now and ("duplicate_key" if now == kind else "subtype_conflict")))
    result = subjects.claim_subjects(tables, proposals)
    assert sorted(tuple(r) for r in result.outcomes.collect()) == want
    after = [(r.complaint_id, kind) for kind, t in result.subjects.items() for r in t.collect()]
    assert sorted(after) == [(1, "comment"), (2, "order_line"), (3, "shop"), (4, "shop"), (99, "order_line")]


def test_complaints_go_with_their_subject(spark):
    complaints, tables = _tables(spark)
    requested = spark.createDataFrame([(1,), (3,), (3,), (4,), (50,)], "complaint_id long")
    result = subjects.withdraw_subjects(complaints, tables, requested)
    assert sorted(tuple(r) for r in result.outcomes.collect()) == [
        (1, "comment", True, None), (3, "shop", True, None), (4, None, False, "not_found"), (50, None, False, "not_found"),
    ]
    assert sorted(r.complaint_id for r in result.complaints.collect()) == [2, 4]
    assert {k: t.count() for k, t in result.subjects.items()} == {"comment": 0, "order_line": 1, "shop": 0}
