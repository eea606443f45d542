"""One change of an order line or a complaint, for streams that keep each as state.

A step takes the current row (or None) and a change, and gives the outcome and
the new row.  The batch jobs apply the same rules to whole feeds in
``operators.line_flow`` and ``operators.replay``.
"""

from __future__ import annotations

from decimal import Decimal

from stallbook.operators.line_flow import RETURN_DAYS

NEXT_STATUS = {"being processed": "shipped", "shipped": "delivered", "delivered": "returned"}


def _listed(ch, field):
    return field in (ch.get("set_columns") or [])


def _outcome(ch, accepted=False, reason=None, **after):
    return {"seq": ch["seq"], "accepted": accepted, "reason": reason, **after}


def line_status_step(row: dict | None, ch: dict):
    """One step of the order-line workflow, as ``line_flow`` decides it for a whole batch.

    ``row`` holds the line's values and ``n_rows``, the number of different
    rows stored under its key.
    """
    if row is None or row["n_rows"] > 1:
        return _outcome(ch, reason="duplicate_key" if row else "not_found"), row

    def after(r):
        return {c: r[c] for c in ("status", "status_change_date", "delivery_date")}

    if any(c != "status" for c in ch.get("set_columns") or []):
        return _outcome(ch, reason="frozen_column", **after(row)), row
    new, day, delivery = ch.get("new_status"), ch["change_date"], row["delivery_date"]
    if new is None or NEXT_STATUS.get(row["status"]) != new:
        return _outcome(ch, reason="invalid_transition", **after(row)), row
    if new == "returned" and (delivery is None or (day - delivery).days > RETURN_DAYS):
        return _outcome(ch, reason="return_window_expired", **after(row)), row
    row = dict(row, status=new, status_change_date=day, delivery_date={"shipped": None, "delivered": day}.get(new, delivery))
    return _outcome(ch, accepted=True, **after(row)), row


def line_cost_step(row: dict | None, ch: dict):
    """An order line added or removed, with what that adds to its order's totals.

    ``row`` holds the ``product_cost`` and ``shipping_cost`` of the lines
    stored under the key.
    """

    def counted(reason, row, cost=None):
        costs = {} if reason else {c: cost[c] or Decimal(0) for c in ("product_cost", "shipping_cost")}
        return _outcome(ch, accepted=reason is None, reason=reason, order_id=ch["order_id"], **costs), row

    if ch["op"] == "delete":
        if row is None:
            return counted("not_found", row)
        return counted(None, None, {c: -(row[c] or 0) for c in ("product_cost", "shipping_cost")})
    if row is not None:
        return counted("duplicate_key", row)
    if not (ch.get("version_exists") and ch.get("order_exists")):
        return counted("missing_parent", row)
    qty = ch.get("new_qty") if _listed(ch, "qty") else 1
    if qty is None or qty <= 0:
        return counted("out_of_range", row)
    cost = {"product_cost": (ch.get("price") or 0) * qty, "shipping_cost": ch.get("item_shipping_cost")}
    new = {c: ch[c] for c in ("shop_name", "product_id", "price_start", "order_id")}
    return counted(None, new | cost, cost)


def complaint_step(row: dict | None, ch: dict):
    """One complaint intake or workflow change; ``row`` is the current complaint."""
    if ch["op"] == "insert":
        cid = ch["complaint_id"]
        refused = {"complaint_id": cid, "status": None, "date_filed": None}
        if row is not None:
            return _outcome(ch, reason="duplicate_key", **refused), row
        if not ch.get("user_exists"):
            return _outcome(ch, reason="missing_parent", **refused), row
        kind = ch.get("new_subject_kind")
        if kind == "order_line" and not ch.get("is_purchaser"):
            return _outcome(ch, reason="not_purchaser", **refused), row
        new = {
            "complaint_id": cid,
            "description": ch.get("new_description"),
            "date_filed": ch["change_date"],
            "date_addressed": None,
            "date_assigned": None,
            "status": "pending",
            "user_id": ch.get("user_id"),
            "employee_id": None,
            "subject_kind": kind,
            "subject_shop_name": ch.get("shop_name") if kind in ("shop", "order_line") else None,
            "subject_comment_id": ch.get("new_comment_id") if kind == "comment" else None,
            "subject_product_id": ch.get("product_id") if kind == "order_line" else None,
            "subject_price_start": ch.get("price_start") if kind == "order_line" else None,
            "subject_order_id": ch.get("order_id") if kind == "order_line" else None,
        }
        return _outcome(ch, accepted=True, complaint_id=cid, status="pending", date_filed=ch["change_date"]), new

    none = {"status": None, "employee_id": None, "date_assigned": None, "date_addressed": None}
    if row is None:
        return _outcome(ch, reason="not_found", complaint_id=ch.get("complaint_id"), **none), row

    def after(r):
        return {"complaint_id": r["complaint_id"], **{k: r[k] for k in none}, "date_filed": r["date_filed"]}

    sc = ch.get("set_columns") or []
    if any(c in sc for c in ("complaint_id", "date_filed", "user_id")):
        return _outcome(ch, reason="frozen_column", **after(row)), row
    cur, new_status, day = row["status"], ch.get("new_status"), ch["change_date"]
    if cur in ("pending", "being handled") and new_status == "being handled":
        emp = ch.get("new_employee_id")
        if not _listed(ch, "employee_id") or emp is None:
            return _outcome(ch, reason="employee_required", **after(row)), row
        if not ch.get("employee_exists"):
            return _outcome(ch, reason="missing_parent", **after(row)), row
        new = dict(row, status=new_status, employee_id=emp, date_assigned=day)
    elif cur == "being handled" and new_status == "addressed":
        new = dict(row, status=new_status, date_addressed=day)
    else:
        return _outcome(ch, reason="invalid_transition", **after(row)), row
    return _outcome(ch, accepted=True, **after(new)), new
