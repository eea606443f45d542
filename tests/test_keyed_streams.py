"""Streams with keyed state end like one batch, wherever they stop.  All changes are made up for the tests."""

import datetime as dt
import random
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark import cloudpickle
from pyspark.sql import types as T
from test_line_flow import made_up_feed

from stallbook.operators import changes as CH
from stallbook.plans import streams
from stallbook.sources.tables import SCHEMAS, read_table, table_path
from stallbook.streaming import steps
from stallbook.streaming.keyed_state import ChangeRule

START = dt.date(2019, 1, 1)


def _feed(spark, changes):
    fields = SCHEMAS["table_changes"].fieldNames()
    return spark.createDataFrame([tuple(c.get(f) for f in fields) for c in changes], SCHEMAS["table_changes"])


def _land(spark, folder, *files):
    for changes in files:
        _feed(spark, changes).coalesce(1).write.mode("append").parquet(folder)


def _store(spark, base, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(base, name))


@pytest.mark.parametrize("stop", [1, 130, 260])
def test_lines_wherever_the_run_stops(spark, tmp_path, stop):
    lines, changes = made_up_feed(7)
    changes = [c for c in changes if c["op"] == "update"]
    base, landing, state = (str(tmp_path / x) for x in ("tables", "landing", "state"))
    _store(spark, base, order_lines=[("s", 1, START, order, *r) for order, several in lines.items() for r in several])
    # Copies of changes from both sides of the stop come last.
    _land(spark, landing, changes[:stop], changes[stop:], changes[max(stop - 5, 0) : stop + 5])
    first = streams.stream_line_status(spark, base, landing, state, one_batch=True)
    assert sorted(r.seq for r in first.collect()) == [c["seq"] for c in changes[:stop]]
    found = streams.stream_line_status(spark, base, landing, state)
    batch = CH.advance_line_status(spark.read.parquet(table_path(base, "order_lines")), _feed(spark, changes))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, batch.outcomes.collect()))
    batch.release()


def test_a_late_change_is_stale_and_a_copy_is_nothing(spark, tmp_path):
    base, landing = str(tmp_path / "tables"), str(tmp_path / "landing")
    _store(spark, base, order_lines=[("s", 1, START, 1, 1, "being processed", START, None)])
    key = dict(shop_name="s", product_id=1, price_start=START, order_id=1, op="update", target_table="order_lines", change_date=START, set_columns=["status"])
    a, b, late = (dict(key, seq=seq, new_status=status) for seq, status in ((5, "shipped"), (6, "delivered"), (4, "returned")))
    _land(spark, landing, [a], [b], [late, a])
    found = streams.stream_line_status(spark, base, landing)
    assert {r.seq: (r.reason, r.status) for r in found.collect()} == {5: (None, "shipped"), 6: (None, "delivered"), 4: ("stale_change", None)}


def test_complaints_in_one_or_many_batches(spark, tmp_path):
    rng = random.Random(3)
    base = str(tmp_path / "tables")
    day = lambda n: START + dt.timedelta(days=n)
    complaint = lambda i: tuple({"complaint_id": i, "status": "pending", "user_id": 5, "date_filed": START}.get(c) for c in SCHEMAS["complaints"].fieldNames())
    _store(
        spark, base, complaints=[complaint(1), complaint(2)], users=[(5, "u", "x")], employees=[(7, "e", "x", None)],
        shop_orders=[(10, START, "a", None, None, 5)],
    )
    changes = []
    for seq in range(1, 120):
        change = dict(seq=seq, target_table="complaints", change_date=day(seq), set_columns=["status", "employee_id"])
        if rng.random() < 0.3:
            # Half of the new complaints come from an unknown user and are refused.
            change |= dict(op="insert", complaint_id=rng.choice([None, None, None, seq // 4]), user_id=rng.choice([5, 6]), new_subject_kind="shop")
        else:
            change |= dict(op="update", complaint_id=rng.randint(1, 30), new_status=rng.choice(["being handled", "addressed"]), new_employee_id=rng.choice([7, 7, 7, None]))
        changes.append(change)
    edge = next(k for k, c in enumerate(changes) if c["op"] == "insert" and c["complaint_id"] is None and c["user_id"] == 6) + 1
    tables = [spark.read.parquet(table_path(base, t)) for t in ("complaints", "users", "employees", "shop_orders")]
    batch = CH.complaint_changes(*tables, _feed(spark, changes))
    want = sorted((r.seq, r.accepted, r.reason, r.complaint_id, r.status) for r in batch.outcomes.collect())
    assert sum(r[1] for r in want) > 20
    for name, cuts in {"many": [0, edge, 50, 51, 200], "one": [0, 200]}.items():
        _land(spark, str(tmp_path / name), *[changes[a:b] for a, b in zip(cuts, cuts[1:])])
        found = streams.stream_complaints(spark, base, str(tmp_path / name))
        assert sorted((r.seq, r.accepted, r.reason, r.complaint_id, r.status) for r in found.collect()) == want
    batch.release()


def test_order_totals_in_one_or_many_batches(spark, sf001, tmp_path):
    tables = [read_table(spark, sf001, t) for t in ("shop_orders", "order_lines", "price_history", "listings", "table_changes")]
    feed = tables[-1].where("target_table = 'order_lines'")
    batch = CH.refresh_order_totals(*tables)
    want = sorted(map(tuple, batch.outcomes.collect()))
    assert len(want) > 5
    middle = feed.agg({"seq": "max"}).first()[0] // 2
    for name, parts in {"one": ["true"], "many": [f"seq < {middle}", f"seq between {middle} and {middle + 20}", f"seq > {middle + 20}"]}.items():
        for part in parts:
            feed.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        assert sorted(map(tuple, streams.stream_order_totals(spark, sf001, str(tmp_path / name)).collect())) == want
    batch.release()


def test_ratings_and_prices_copy_no_unchanged_rows(spark, tmp_path):
    base, landing = str(tmp_path / "tables"), str(tmp_path / "landing")
    _store(
        spark, base, ratings=[("s", 1, START, order, 5, 3, START) for order in range(50)], order_lines=[("s", 1, START, order, 1, "delivered", START, START) for order in range(60)],
        shop_orders=[(order, START, "a", None, None, 5) for order in range(60)], listings=[("s", p, 3, Decimal(1)) for p in range(50)],
        price_history=[("s", p, START, Decimal(2), None) for p in range(50)],
    )
    rating = dict(shop_name="s", product_id=1, price_start=START, user_id=5, target_table="ratings", change_date=START, set_columns=["rating"])
    price = dict(shop_name="s", product_id=7, target_table="price_history", change_date=START)
    later = START + dt.timedelta(days=9)
    _land(
        spark, landing,
        [dict(rating, seq=2, op="insert", order_id=55, new_rating=4), dict(price, seq=3, op="update", price_start=START, set_columns=["price_end"], new_price_end=START)],
        [dict(rating, seq=4, op="insert", order_id=55, new_rating=5), dict(rating, seq=5, op="update", order_id=7, new_rating=1), dict(rating, seq=1, op="update", order_id=55, new_rating=2)],
        [dict(rating, seq=6, op="update", order_id=55, new_rating=1), dict(price, seq=7, op="insert", price_start=later, set_columns=["price"], new_price=Decimal(3)), dict(price, seq=8, op="insert", price_start=later, set_columns=["price"], new_price=Decimal(3))],
    )
    wanted = {
        "ratings": (streams.stream_ratings, {2: None, 4: "duplicate_key", 5: None, 1: "stale_change", 6: None}, [(7, 1), (55, 1)]),
        "price_history": (streams.stream_price_versions, {3: None, 7: None, 8: "open_version"}, [(7, 2), (7, 3)]),
    }
    for table, (job, reasons, rows) in wanted.items():
        out = str(tmp_path / table)
        assert {r.seq: r.reason for r in job(spark, base, landing, out).collect()} == reasons
        columns = ("order_id", "rating") if table == "ratings" else ("product_id", "price")
        assert sorted(map(tuple, spark.read.parquet(f"{out}/rows/batch=2").select(*columns).collect())) == rows


@pytest.fixture
def plain_store(spark):
    """The session names Spark's default state store, which holds one value per key."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(name, default)
    yield
    assert spark.conf.get(name) == default
    spark.conf.set(name, before)


@pytest.mark.parametrize("job", ["line_status", "line_status_in_two_runs", "complaints", "order_totals"])
def test_sessions_with_the_default_state_store(spark, plain_store, tmp_path, job):
    base, landing, state = (str(tmp_path / x) for x in ("tables", "landing", "state"))
    complaint = {"complaint_id": 1, "status": "pending", "user_id": 5, "date_filed": START}
    _store(
        spark, base, order_lines=[("s", 1, START, 10, 1, "being processed", START, None)], users=[(5, "u", "x")],
        complaints=[tuple(complaint.get(c) for c in SCHEMAS["complaints"].fieldNames())], employees=[(7, "e", "x", None)],
        shop_orders=[(10, START, "a", None, None, 5)], price_history=[("s", 1, START, Decimal(2), None)], listings=[("s", 1, 3, Decimal(1))],
    )
    line = dict(shop_name="s", product_id=1, price_start=START, order_id=10, target_table="order_lines", change_date=START)
    status = dict(line, op="update", set_columns=["status"])
    handled = dict(op="update", target_table="complaints", change_date=START, complaint_id=1, set_columns=["status", "employee_id"])
    _land(
        spark, landing, [dict(status, seq=1, new_status="shipped"), dict(handled, seq=2, new_status="being handled", new_employee_id=7)],
        [dict(status, seq=3, new_status="delivered"), dict(line, seq=4, op="delete")],
    )
    if job == "complaints":
        assert [(r.seq, r.accepted, r.status) for r in streams.stream_complaints(spark, base, landing).collect()] == [(2, True, "being handled")]
    elif job == "order_totals":
        assert [tuple(r) for r in streams.stream_order_totals(spark, base, landing).collect()] == [(10, 0, 0)]
    else:
        if job == "line_status_in_two_runs":
            assert [r.seq for r in streams.stream_line_status(spark, base, landing, state, one_batch=True).collect()] == [1]
        found = streams.stream_line_status(spark, base, landing, state).collect()
        assert sorted((r.seq, r.status) for r in found) == [(1, "shipped"), (3, "delivered")]


@pytest.mark.parametrize("step", [steps.line_status_step, steps.line_cost_step, steps.complaint_step])
def test_rules_load_where_the_library_is_not_installed(step):
    rule = cloudpickle.dumps(ChangeRule(step, T.StructType(), ["seq"]))
    load = "import sys; from pyspark import cloudpickle; cloudpickle.load(sys.stdin.buffer); assert 'stallbook' not in sys.modules"
    subprocess.run([sys.executable, "-I", "-c", load], input=rule, check=True)
