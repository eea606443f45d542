"""Order-line changes decided over windows equal a plain walk through them."""

import datetime as dt
import random

from stallbook.operators import changes as CH
from stallbook.sources.tables import SCHEMAS

START = dt.date(2019, 1, 1)
NEXT = {"being processed": "shipped", "shipped": "delivered", "delivered": "returned"}


def walk(lines, changes, orders):
    """The accepted flag and reason of each change, and the lines after all of them."""
    lines, out = {k: list(v) for k, v in lines.items()}, {}
    for c in sorted(changes, key=lambda c: c["seq"]):
        rows, day, reason = lines.setdefault(c["order_id"], []), c["change_date"], None
        if c["op"] == "insert":
            qty = c["new_qty"] if "qty" in c["set_columns"] else 1
            if rows:
                reason = "duplicate_key"
            elif c["order_id"] not in orders:
                reason = "missing_parent"
            elif qty is None or qty <= 0:
                reason = "out_of_range"
            else:
                lines[c["order_id"]] = [(qty, "being processed", day, None)]
        elif c["op"] == "delete":
            reason = None if rows else "not_found"
            lines[c["order_id"]] = []
        elif not rows:
            reason = "not_found"
        elif len(set(rows)) > 1:
            reason = "duplicate_key"
        elif c["set_columns"] != ["status"]:
            reason = "frozen_column"
        else:
            qty, status, _, delivery = rows[0]
            new = c["new_status"]
            if new is None or NEXT.get(status) != new:
                reason = "invalid_transition"
            elif new == "returned" and (delivery is None or (day - delivery).days > 30):
                reason = "return_window_expired"
            else:
                delivery = {"shipped": None, "delivered": day, "returned": delivery}[new]
                lines[c["order_id"]] = [(qty, new, day, delivery)]
        out[c["seq"]] = reason
    return out, sorted(((k, *r) for k, v in lines.items() for r in v), key=str)


def made_up_feed(seed):
    """Random lines and changes of one product's orders 1 to 12; orders 11 and 12 do not exist."""
    rng = random.Random(seed)
    steps = [*NEXT, "returned", None, "lost"]
    lines = {}
    for order in range(1, 9):
        row = (2, rng.choice([*NEXT]), START, rng.choice([None, START]))
        lines[order] = [row, row] if order == 7 else [row, (3, *row[1:])] if order == 8 else [row]
    changes = []
    for seq in range(1, 400):
        op = rng.choices(["update", "insert", "delete"], [8, 1, 1])[0]
        columns = rng.choice([["status"]] * 6 + [["status", "qty"]]) if op == "update" else rng.choice([[], ["qty"]])
        changes.append(dict(
            seq=seq, op=op, target_table="order_lines", change_date=START + dt.timedelta(days=seq // 2), order_id=rng.randint(1, 12),
            set_columns=columns, new_qty=rng.choice([None, 0, 1, 5]), new_status=rng.choice(steps),
            shop_name="s", product_id=1, price_start=START,
        ))
    return lines, changes


def test_line_changes_equal_a_walk(spark):
    orders = range(1, 11)
    for seed, ops in ((1, ("insert", "delete", "update")), (2, ("insert", "delete")), (3, ("update",))):
        lines, changes = made_up_feed(seed)
        changes = [c for c in changes if c["op"] in ops]
        fields = SCHEMAS["table_changes"].fieldNames()
        feed = spark.createDataFrame([tuple(c.get(f) for f in fields) for c in changes + changes[:20]], SCHEMAS["table_changes"])
        rows = [("s", 1, START, order, *r) for order, several in lines.items() for r in several]
        table = spark.createDataFrame(rows, SCHEMAS["order_lines"])
        prices = spark.createDataFrame([("s", 1, START, None, None)], SCHEMAS["price_history"])
        known = spark.createDataFrame([(o, START, "a", None, None, 5) for o in orders], SCHEMAS["shop_orders"])
        if ops == ("update",):
            result = CH.advance_line_status(table, feed)
        else:
            result = CH.line_changes(table, prices, known, feed, ops)
        reasons, after = walk(lines, changes, orders)
        assert {r.seq: r.reason for r in result.outcomes.collect()} == reasons
        got = [(r.order_id, r.qty, r.status, r.status_change_date, r.delivery_date) for r in result.table.collect()]
        assert sorted(got, key=str) == after
        result.release()


def test_history_follows_prices_and_lines_together(spark):
    """Lines of versions that the feed adds, against a plain walk over both tables."""
    rng = random.Random(5)
    day = lambda n: START + dt.timedelta(days=n)
    starts = [day(100 * k) for k in range(4)]
    versions, changes = {("s", starts[0]): None}, []
    rows = [("s", 1, starts[0], 1, 1, "shipped", START, None)] * 2 + [("s", 1, starts[0], 2, q, "shipped", START, None) for q in (1, 2)]
    for seq in range(1, 500):
        base = dict(seq=seq, change_date=day(seq), shop_name="s", product_id=1, price_start=rng.choice(starts), set_columns=[])
        if rng.random() < 0.05:
            op = rng.choice(["insert", "update"])
            end = base["price_start"] + dt.timedelta(days=99)
            base |= dict(target_table="price_history", op=op, set_columns=["price_end"] if op == "update" else [], new_price_end=end if op == "update" else None)
        else:
            op = rng.choices(["update", "insert", "delete"], [6, 2, 1])[0]
            base |= dict(target_table="order_lines", op=op, order_id=rng.randint(1, 4), set_columns=["status"] if op == "update" else [], new_status=rng.choice([*NEXT, "returned"]))
        changes.append(base)

    held = [[*r[:4], r[5], None, r[6], None, r[7]] for r in dict.fromkeys(rows)]
    for c in changes:
        start = c["price_start"]
        if c["target_table"] == "price_history":
            inside = any(e is not None and s <= start <= e for (_, s), e in versions.items())
            if c["op"] == "insert" and None not in versions.values() and not inside:
                versions["s", start] = None
            elif c["op"] == "update" and ("s", start) in versions:
                versions["s", start] = c["new_price_end"]
            continue
        key = ["s", 1, start, c["order_id"]]
        now = [h for h in held if h[:4] == key and h[7] is None]
        if c["op"] == "insert" and not now and ("s", start) in versions:
            held.append([*key, "being processed", c["seq"], c["change_date"], None, None])
        elif c["op"] == "delete":
            for h in now:
                h[7] = c["change_date"]
        elif c["op"] == "update" and len(now) == 1 and NEXT.get(now[0][4]) == c["new_status"]:
            delivery = {"shipped": None, "delivered": c["change_date"], "returned": now[0][8]}[c["new_status"]]
            if c["new_status"] != "returned" or (delivery and (c["change_date"] - delivery).days <= 30):
                now[0][7] = c["change_date"]
                held.append([*key, c["new_status"], c["seq"], c["change_date"], None, delivery])

    fields = SCHEMAS["table_changes"].fieldNames()
    feed = spark.createDataFrame([tuple(c.get(f) for f in fields) for c in changes + changes[:30]], SCHEMAS["table_changes"])
    found = CH.line_status_history(
        spark.createDataFrame(rows, SCHEMAS["order_lines"]),
        spark.createDataFrame([("s", 1, starts[0], None, None)], SCHEMAS["price_history"]),
        spark.createDataFrame([("s", 1, 1, None)], SCHEMAS["listings"]),
        spark.createDataFrame([(o, START, "a", None, None, 5) for o in (1, 2, 3)], SCHEMAS["shop_orders"]),
        feed,
    )
    # Order 4 does not exist.
    want = [tuple(h[:8]) for h in held if h[3] != 4]
    assert len({h[2] for h in want}) > 1
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
