"""Validation checks against brute-force SQL built from the table registry."""

from decimal import Decimal

import pytest
from compare import assert_same_rows, check_against_sql
from conftest import duck

from stallbook.operators import checks as C
from stallbook.operators import guards as G
from stallbook.operators import pricing as P
from stallbook.sources import feed
from stallbook.sources.tables import KEYS, NULLABLE, REFERENCES, SCHEMAS, SOURCE_TABLES, read_tables


def _key_sql(table, alias=""):
    p = f"{alias}." if alias else ""
    return "[" + ", ".join(f"CAST({p}{c} AS VARCHAR)" for c in KEYS[table]) + "]"


def not_null_sql():
    parts = []
    for t in SOURCE_TABLES:
        for f in SCHEMAS[t].fields:
            if f.name in NULLABLE.get(t, set()):
                continue
            parts.append(
                f"SELECT '{t}' AS table_name, 'not_null:{f.name}' AS rule, {_key_sql(t)} AS row_key, count(*) AS n_rows "
                f"FROM {t} WHERE {f.name} IS NULL GROUP BY 3"
            )
    return " UNION ALL ".join(parts)


def primary_key_sql():
    return " UNION ALL ".join(
        f"SELECT '{t}', 'duplicate_key', {_key_sql(t)}, count(*) FROM {t} GROUP BY {', '.join(KEYS[t])} HAVING count(*) > 1"
        for t in SOURCE_TABLES
    )


def foreign_key_sql():
    parts = []
    for r in REFERENCES:
        set_ = " AND ".join(f"c.{x} IS NOT NULL" for x in r.child_cols)
        match = " AND ".join(f"p.{pc} = c.{cc}" for pc, cc in zip(r.parent_cols, r.child_cols))
        parts.append(
            f"SELECT '{r.child}', 'missing_parent:{r.parent}', {_key_sql(r.child, 'c')}, count(*) FROM {r.child} c "
            f"WHERE {set_} AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE {match}) GROUP BY 3"
        )
    return " UNION ALL ".join(parts)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_and_con(request, spark, sf001, odd):
    base = sf001 if request.param == "sf0.001" else odd
    return read_tables(spark, base), duck(base)


def test_row_and_key_checks(tables_and_con):
    t, con = tables_and_con
    check_against_sql(C.check_not_null(t), con, not_null_sql())
    check_against_sql(C.check_primary_key(t), con, primary_key_sql())
    check_against_sql(C.check_foreign_key(t), con, foreign_key_sql())
    check_against_sql(C.check_status_domain(t), con, C.CHECK_STATUS_DOMAIN_SQL)
    check_against_sql(C.check_date_order(t), con, C.CHECK_DATE_ORDER_SQL)


def test_pairs_purchasers_subjects(tables_and_con):
    t, con = tables_and_con
    check_against_sql(C.audit_price_intervals(t["price_history"]), con, C.AUDIT_PRICE_INTERVALS_SQL)
    check_against_sql(C.verify_purchaser(t["ratings"], t["complaints"], t["shop_orders"]), con, C.VERIFY_PURCHASER_SQL)
    check_against_sql(C.check_complaint_subject(t["complaints"]), con, C.CHECK_COMPLAINT_SUBJECT_SQL)


def test_feed_rules(tables_and_con):
    t, con = tables_and_con
    tc = t["table_changes"]
    check_against_sql(G.guard_immutable(tc), con, G.GUARD_IMMUTABLE_SQL)
    check_against_sql(G.check_clock(tc), con, G.CHECK_CLOCK_SQL)
    check_against_sql(G.apply_defaults(tc), con, G.APPLY_DEFAULTS_SQL)
    check_against_sql(feed.read_change_feed(tc), con, feed.READ_CHANGE_FEED_SQL)
    check_against_sql(G.assign_complaint_ids(t["complaints"], tc), con, G.ASSIGN_IDS_SQL)


def test_pricing(tables_and_con):
    t, con = tables_and_con
    check_against_sql(P.stale_price_lines(t["order_lines"], t["shop_orders"], t["price_history"]), con, P.STALE_PRICE_LINES_SQL)
    check_against_sql(
        P.audit_order_totals(t["shop_orders"], t["order_lines"], t["price_history"], t["listings"]),
        con,
        P.AUDIT_ORDER_TOTALS_SQL,
    )
    check_against_sql(P.line_amounts(t["order_lines"], t["price_history"]), con, P.LINE_AMOUNTS_SQL)


def test_interval_sweep_small(spark):
    """Open versions overlap each other; touching versions do not; an
    inverted version overlaps nothing; an enclosing version overlaps all."""
    import datetime as dt

    d = dt.date
    rows = [
        ("s", 1, d(2018, 1, 1), d(2018, 1, 31)),
        ("s", 1, d(2018, 2, 1), d(2018, 2, 10)),  # touches, no overlap
        ("s", 1, d(2018, 2, 5), None),  # overlaps the one above
        ("s", 1, d(2018, 3, 1), None),  # two open versions overlap
        ("s", 1, d(2018, 4, 1), d(2018, 3, 1)),  # inverted: covers no day
        ("t", 2, d(2018, 1, 1), d(2018, 12, 31)),  # encloses the next two
        ("t", 2, d(2018, 2, 1), d(2018, 2, 2)),
        ("t", 2, d(2018, 5, 1), d(2018, 5, 2)),
    ]
    ph = spark.createDataFrame(
        [(a, b, c, None, e) for a, b, c, e in rows],
        "shop_name string, product_id long, price_start date, price decimal(19,4), price_end date",
    )
    got = sorted((r.shop_name, r.price_start, r.other_price_start) for r in C.audit_price_intervals(ph).collect())
    assert got == [
        ("s", d(2018, 2, 1), d(2018, 2, 5)),
        ("s", d(2018, 2, 5), d(2018, 3, 1)),
        ("t", d(2018, 1, 1), d(2018, 2, 1)),
        ("t", d(2018, 1, 1), d(2018, 5, 1)),
    ]


def test_assign_ids_is_split_independent(spark):
    """Brute-force running high-water mark vs the two-level prefix form,
    with tiny buckets so the cross-bucket carry is exercised."""
    import random

    rnd = random.Random(7)
    rows, seq = [], 0
    for _ in range(300):
        seq += rnd.randint(1, 5)
        rows.append((seq, rnd.choice([None, None, None, rnd.randint(1, 400)])))
    df = spark.createDataFrame(rows, "seq long, complaint_id long")
    mark, want = 50, {}
    for s, cid in rows:
        if cid is None:
            mark += 1
            want[s] = mark
        else:
            want[s] = cid
            mark = max(mark, cid)
    for width in (7, 64, 1 << 20):
        got = {r.seq: r.complaint_id for r in G.assign_ids(df, 50, bucket_width=width).collect()}
        assert got == want


def test_not_null_counts_repeats(spark):
    df = spark.createDataFrame([(1, None, "x", "c"), (1, None, "x", "c"), (2, "a", None, None)],
                               "product_id long, name string, maker string, category string")
    got = C.check_not_null({"products": df}).collect()
    assert_same_rows(
        got,
        [("products", "not_null:name", ["1"], 2), ("products", "not_null:maker", ["2"], 1),
         ("products", "not_null:category", ["2"], 1)],
    )


def test_fused_table_violations_equal_separate_checks(tables_and_con):
    from functools import reduce

    from pyspark.sql import DataFrame

    t, _ = tables_and_con
    src = {n: t[n] for n in SOURCE_TABLES}
    separate = reduce(
        DataFrame.unionByName,
        [C.row_rule_violations(src[n], n, C.row_rules(n)) for n in SOURCE_TABLES if C.row_rules(n)]
        + [C.check_primary_key(src)],
    )
    fused = reduce(DataFrame.unionByName, [C.keyed_table_violations(src[n], n) for n in SOURCE_TABLES])
    assert separate.count() == fused.count()
    assert separate.exceptAll(fused).count() == 0


def _one_row(spark, name, values):
    return spark.createDataFrame([tuple(values.get(f.name) for f in SCHEMAS[name].fields)], SCHEMAS[name])


@pytest.mark.parametrize(
    "name, column, fits, breaks",
    [
        *[(t, c, "é" * 64, "é" * 65) for t, c in [
            ("users", "name"), ("employees", "name"), ("products", "name"), ("products", "maker"), ("products", "category"),
            ("listings", "shop_name"), ("price_history", "shop_name"), ("order_lines", "shop_name"), ("ratings", "shop_name"),
            ("comments", "shop_name"), ("complaints", "subject_shop_name"),
        ]],
        ("shop_orders", "shipping_addr", "a" * 256, "a" * 257),
        ("order_lines", "status", "s" * 20, "s" * 21), ("complaints", "status", "s" * 20, "s" * 21),
        # Passwords are measured in bytes; these are made up for the test.
        *[(t, "password", fits, breaks) for t in ("users", "employees") for fits, breaks in [("é" * 4, "é" * 3 + "a"), ("é" * 128, "é" * 128 + "a")]],
        ("employees", "salary", Decimal(0), Decimal("-0.0001")),
        ("shop_orders", "total_shipping_cost", Decimal(0), Decimal("-0.0001")), ("shop_orders", "total_product_cost", Decimal(0), Decimal("-0.0001")),
        ("listings", "stock_qty", 0, -1), ("listings", "item_shipping_cost", Decimal(0), Decimal("-0.0001")),
        ("price_history", "price", Decimal(0), Decimal("-0.0001")), ("order_lines", "qty", 1, 0),
        ("ratings", "rating", 1, 0), ("ratings", "rating", 5, 6),
    ],
)
def test_both_sides_of_each_limit(spark, name, column, fits, breaks):
    check = C.check_string_length if isinstance(fits, str) else C.check_numeric_range
    assert check({name: _one_row(spark, name, {column: fits})}).count() == 0
    found = check({name: _one_row(spark, name, {column: breaks})}).collect()
    assert len(found) == 1 and column in found[0].rule


def test_tasks_grow_with_the_keys(spark, monkeypatch):
    monkeypatch.setattr(C, "KEYS_PER_TASK", 10)
    users = spark.range(300).selectExpr("id % 299 as user_id", "'n' as name", "'password' as password")
    found = C.duplicate_keys(users, "users")
    assert [(r.row_key, r.n_rows) for r in found.collect()] == [(["0"], 2)]
    assert found.rdd.getNumPartitions() == 31
