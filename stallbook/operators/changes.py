"""Change rules: apply a batch of proposed changes to a table.

Each rule returns a :class:`ChangeResult` with one outcome row per change
(``seq``, ``accepted``, ``reason`` and the row's values after it) and the
new snapshot of the target table.  Rules whose outcome depends on earlier
accepted changes of the same key go through :mod:`replay`; the rating and
order-line rules have closed forms over windows and stay JVM-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators import line_flow
from stallbook.operators import replay as RP
from stallbook.operators.common import distinct_rows, unique_orders
from stallbook.operators.guards import assign_complaint_ids
from stallbook.operators.pricing import line_costs, totals_for
from stallbook.sources.feed import changes_for, lists
from stallbook.sources.tables import LINE_KEY, LISTING_KEY, RATING_KEY, SCHEMAS, VERSION_KEY


@dataclass
class ChangeResult:
    outcomes: DataFrame
    table: DataFrame
    extra: DataFrame | None = None
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


LINE_STATUS_OUTCOME = ["seq", "accepted", "reason", "status", "status_change_date", "delivery_date"]
_CHANGE_FIELDS = ["seq", "op", "change_date", "set_columns"]


def _flag(df: DataFrame, other: DataFrame, on, name: str) -> DataFrame:
    """Adds boolean ``name``: does ``other`` hold a row matching ``on``."""
    cols = on if isinstance(on, list) else [on]
    # Only rows that a change names need to be made distinct.
    marks = RP.touched(other, df, cols).distinct().withColumn(name, F.lit(True))
    # Most changes lack some key; those match nothing, and are spread over all tasks.
    lacking = reduce(or_, [F.col(c).isNull() for c in cols])
    df = df.withColumn("_spread", F.when(lacking, F.xxhash64("seq")).otherwise(0))
    found = df.join(marks.withColumn("_spread", F.lit(0).cast("bigint")), [*cols, "_spread"], "left")
    return found.withColumn(name, F.coalesce(F.col(name), F.lit(False))).drop("_spread")


def _flag_at(df: DataFrame, other: DataFrame, turns: DataFrame, on: list[str], name: str) -> DataFrame:
    """As ``_flag``, at the moment of each change.

    ``turns`` holds the accepted changes that add or remove a row of
    ``other``: ``on``, ``seq`` and ``there``, whether the row is there from
    then on.  The last one before a change decides, and else what is stored.
    """
    df = _flag(df, other, on, name)
    turns = turns.groupBy(*on).agg(F.collect_list(F.struct("seq", "there")).alias("_turns"))
    last = F.array_max(F.filter("_turns", lambda t: t["seq"] < F.col("seq")))
    return df.join(turns, on, "left").withColumn(name, F.coalesce(last["there"], F.col(name))).drop("_turns")


def _result(folded: DataFrame, rows: Column, outcome: list, base: DataFrame, changes: DataFrame, key) -> ChangeResult:
    # Outcomes and the new rows come from one fold; keep it so that writing
    # both does not run the fold twice.  A lost block is recomputed from
    # lineage, so this survives executor loss.
    folded = folded.persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = folded.select(F.explode("outcomes").alias("o")).select("o.seq", F.col("o.reason").isNull().alias("accepted"), "o.reason", *outcome)
    rows = folded.select(F.explode(rows).alias("row")).where("row is not null").select("row.*")
    new_table = RP.untouched(base, changes, key).unionByName(rows)
    return ChangeResult(outcomes, new_table, cached=folded)


# ----------------------------------------------------------------- line status


def _decided_lines(order_lines: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The decided changes, kept for the two writes that need them, and the new lines."""
    decided = line_flow.decide(order_lines, changes).persist(StorageLevel.MEMORY_AND_DISK)
    return decided, line_flow.lines_after(order_lines, decided)


def advance_line_status(order_lines: DataFrame, changes: DataFrame) -> ChangeResult:
    """Order-line status workflow: processing -> shipped -> delivered -> returned
    (within 30 days of delivery); every other move is refused."""
    ch = changes_for(changes, "order_lines", "update").select(*_CHANGE_FIELDS, *LINE_KEY, "new_status")
    decided, lines = _decided_lines(order_lines, ch)
    return ChangeResult(decided.select(*LINE_STATUS_OUTCOME), lines, cached=decided)


# -------------------------------------------------------------- price versions


def price_version_changes(
    price_history: DataFrame, listings: DataFrame, changes: DataFrame, ops=("insert", "update", "delete")
) -> ChangeResult:
    """Inserts and closes of price versions, replayed per listing in seq order."""
    ch = changes_for(changes, "price_history", *ops).select(
        *_CHANGE_FIELDS, *VERSION_KEY, "new_price", "new_price_end"
    )
    ch = _flag(ch, listings.select(*LISTING_KEY), LISTING_KEY, "listing_exists")
    return _result(RP.price_versions(price_history, ch, LISTING_KEY), F.col("state"), [], price_history, ch, LISTING_KEY)


def insert_price_version(price_history, listings, changes) -> ChangeResult:
    return price_version_changes(price_history, listings, changes, ops=("insert",))


def close_price_version(price_history, listings, changes) -> ChangeResult:
    return price_version_changes(price_history, listings, changes, ops=("update",))


# ------------------------------------------------------------------ complaints


def with_complaint_facts(
    used_ids: DataFrame, users: DataFrame, employees: DataFrame, shop_orders: DataFrame, changes: DataFrame, ops=("insert", "update")
) -> DataFrame:
    """Changes of complaints with an id each, and what their rule must know about other tables.

    New ids lie above every ``complaint_id`` in ``used_ids``.
    """
    ch = changes_for(changes, "complaints", *ops)
    if "insert" in ops:
        ids = assign_complaint_ids(used_ids, changes).select("seq", F.col("complaint_id").alias("_id"))
        ch = ch.join(ids, "seq", "left").withColumn(
            "complaint_id", F.when(F.col("op") == "insert", F.col("_id")).otherwise(F.col("complaint_id"))
        ).drop("_id")
    ch = ch.select(
        *_CHANGE_FIELDS,
        "complaint_id",
        "user_id",
        *LINE_KEY,
        "new_status",
        "new_employee_id",
        "new_description",
        "new_subject_kind",
        "new_comment_id",
    )
    ch = _flag(ch, users.select("user_id"), "user_id", "user_exists")
    ch = _flag(
        ch,
        employees.select(F.col("employee_id").alias("new_employee_id")),
        "new_employee_id",
        "employee_exists",
    )
    return _flag(ch, shop_orders.select("order_id", "user_id"), ["order_id", "user_id"], "is_purchaser")


def complaint_changes(
    complaints: DataFrame,
    users: DataFrame,
    employees: DataFrame,
    shop_orders: DataFrame,
    changes: DataFrame,
    ops=("insert", "update"),
) -> ChangeResult:
    """Complaint intake (forced pending, filed today) and the workflow
    pending -> being handled (needs a known employee) -> addressed."""
    ch = with_complaint_facts(complaints, users, employees, shop_orders, changes, ops)
    shown = ["o.complaint_id", *[f"o.row.{c}" for c in ("status", "employee_id", "date_assigned", "date_addressed", "date_filed")]]
    return _result(RP.complaints(complaints, ch), F.array("state"), shown, complaints, ch, ["complaint_id"])


def file_complaint(complaints, users, employees, shop_orders, changes) -> ChangeResult:
    r = complaint_changes(complaints, users, employees, shop_orders, changes, ops=("insert",))
    r.outcomes = r.outcomes.select("seq", "accepted", "reason", "complaint_id", "status", "date_filed")
    return r


def advance_complaint(complaints, users, employees, shop_orders, changes) -> ChangeResult:
    r = complaint_changes(complaints, users, employees, shop_orders, changes, ops=("update",))
    r.outcomes = r.outcomes.select(
        "seq", "accepted", "reason", "status", "employee_id", "date_assigned", "date_addressed"
    )
    return r


# ------------------------------------------------------ line inserts, deletes


def added_versions(price_outcomes: DataFrame, changes: DataFrame) -> DataFrame:
    """The price versions that accepted changes add, with the ``seq`` they are ``there`` from."""
    inserts = changes_for(changes, "price_history", "insert")
    return inserts.join(price_outcomes.where("accepted"), "seq", "left_semi").select(*VERSION_KEY, "seq", F.lit(True).alias("there"))


def line_changes(
    order_lines, price_history, shop_orders, changes, ops=("insert", "delete", "update"), versions: DataFrame | None = None
) -> ChangeResult:
    """Order-line inserts (with defaults), deletes and status updates, each
    seeing the earlier accepted ones of its line.

    With ``versions`` (see ``added_versions``) a line may also use a price
    version that the feed added before it.
    """
    status = ["new_status"] if "update" in ops else []
    ch = changes_for(changes, "order_lines", *ops).select(*_CHANGE_FIELDS, *LINE_KEY, "new_qty", *status)
    stored_versions = price_history.select(*VERSION_KEY)
    if versions is None:
        ch = _flag(ch, stored_versions, VERSION_KEY, "version_exists")
    else:
        ch = _flag_at(ch, stored_versions, versions, VERSION_KEY, "version_exists")
    ch = _flag(ch, shop_orders.select("order_id"), "order_id", "order_exists")
    decided, lines = _decided_lines(order_lines, ch)
    extra = decided.select("seq", "op", *LINE_KEY, "change_date", "order_exists")
    return ChangeResult(decided.select(*LINE_STATUS_OUTCOME), lines, extra, cached=decided)


def line_status_history(order_lines, price_history, listings, shop_orders, changes) -> DataFrame:
    """Every status each order line has held, with the days it began and ended.

    Price-version and order-line changes apply together in seq order, so a
    line may be added at a version that the feed added before it.  One row per
    line and status: ``from_seq`` is the change that gave it (NULL if stored)
    and ``to_date`` the day of the accepted change that ended it, a delete
    included (NULL while it lasts).  Exact repeated rows count once; different
    rows with one key give a row each.
    """
    prices = price_version_changes(price_history, listings, changes)
    result = line_changes(order_lines, price_history, shop_orders, changes, versions=added_versions(prices.outcomes, changes))
    events = result.outcomes.where("accepted").join(result.extra, "seq")
    ends = events.groupBy(*LINE_KEY).agg(F.min_by("change_date", "seq").alias("to_date"))
    stored = distinct_rows(order_lines).join(ends, LINE_KEY, "left")
    stored = stored.select(*LINE_KEY, "status", F.lit(None).cast("bigint").alias("from_seq"), F.col("status_change_date").alias("from_date"), "to_date")
    following = F.lead("change_date").over(Window.partitionBy(*LINE_KEY).orderBy("seq"))
    given = events.withColumn("to_date", following).where("op <> 'delete'")
    return stored.unionByName(
        given.select(*LINE_KEY, "status", F.col("seq").alias("from_seq"), F.col("status_change_date").alias("from_date"), "to_date")
    )


def line_membership_changes(order_lines, price_history, shop_orders, changes) -> ChangeResult:
    """Order-line inserts and deletes only."""
    result = line_changes(order_lines, price_history, shop_orders, changes, ops=("insert", "delete"))
    result.outcomes = result.outcomes.select("seq", "accepted", "reason")
    return result


def with_line_facts(price_history, listings, shop_orders, changes) -> DataFrame:
    """Order-line inserts and deletes, with what their rule must know and what the line would cost."""
    ch = changes_for(changes, "order_lines", "insert", "delete").select(*_CHANGE_FIELDS, *LINE_KEY, "new_qty")
    ch = _flag(ch, shop_orders.select("order_id"), "order_id", "order_exists")
    versions = price_history.dropDuplicates(VERSION_KEY).select(*VERSION_KEY, "price", F.lit(True).alias("version_exists"))
    rates = listings.dropDuplicates(LISTING_KEY).select(*LISTING_KEY, "item_shipping_cost")
    return ch.join(versions, VERSION_KEY, "left").join(rates, LISTING_KEY, "left")


def totals_of_orders(order_ids: DataFrame, lines, price_history, listings) -> DataFrame:
    """Totals (as order_totals defines them) for the given distinct order ids."""
    their_lines = distinct_rows(RP.touched(lines, order_ids, ["order_id"]))
    return totals_for(order_ids, line_costs(their_lines, price_history, listings))


def refresh_order_totals(shop_orders, order_lines, price_history, listings, changes) -> ChangeResult:
    """Apply line inserts and deletes, then recompute only the touched orders."""
    r = line_membership_changes(order_lines, price_history, shop_orders, changes)
    accepted_orders = (
        r.outcomes.filter("accepted")
        .join(r.extra.filter("order_exists"), "seq")
        .select("order_id")
        .distinct()
    )
    totals = totals_of_orders(accepted_orders, r.table, price_history, listings)
    return ChangeResult(totals, r.table, r.outcomes, cached=r.cached)


# --------------------------------------------------------------------- ratings


def _valid_rating() -> Column:
    return F.coalesce(F.col("new_rating").between(1, 5), F.lit(False))


def rating_changes(
    ratings, order_lines, shop_orders, changes, ops=("insert", "update"), line_turns: DataFrame | None = None
) -> ChangeResult:
    """Rating inserts (purchaser only, one per key) and updates (rating and
    date only; the date becomes the change date), in closed form.

    Inserts never depend on updates, and an update depends only on whether
    its key existed (stored, or added by an earlier accepted insert) and on
    the last accepted value before it, so the whole replay is windows over
    each key's changes.  ``line_turns`` (``LINE_KEY``, ``seq``, ``there``)
    tells which lines the feed adds and removes between its ratings.
    """
    ch = changes_for(changes, "ratings", *ops).select(
        *_CHANGE_FIELDS, *RATING_KEY, "new_rating"
    )
    # Only ratings that a change names are looked at.
    stored = (
        distinct_rows(RP.touched(ratings, ch, RATING_KEY))
        .groupBy(*RATING_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_stored"),
            F.first("rating").alias("stored_rating"),
            F.first("rating_date").alias("stored_date"),
        )
    )
    ch = ch.join(stored, RATING_KEY, "left").withColumn("n_stored", F.coalesce("n_stored", F.lit(0)))
    if line_turns is None:
        ch = _flag(ch, order_lines.select(*LINE_KEY), LINE_KEY, "line_exists")
    else:
        ch = _flag_at(ch, order_lines.select(*LINE_KEY), line_turns, LINE_KEY, "line_exists")
    orders = RP.touched(shop_orders, ch, ["order_id"])
    owners = unique_orders(orders.select("order_id", F.col("user_id").alias("owner_id")))
    ch = ch.join(owners, "order_id", "left")

    is_insert = F.col("op") == "insert"
    parent_ok = F.col("line_exists") & F.col("owner_id").isNotNull()
    buyer_ok = F.col("user_id").eqNullSafe(F.col("owner_id"))
    rating_ok = lists("rating") & _valid_rating()
    per_key = Window.partitionBy(*RATING_KEY)
    ch = ch.withColumn(
        "first_good_insert",
        F.min(F.when(is_insert & parent_ok & buyer_ok & rating_ok, F.col("seq"))).over(per_key),
    )
    inserted_before = F.coalesce(F.col("first_good_insert") < F.col("seq"), F.lit(False))
    insert_reason = (
        F.when(~parent_ok, "missing_parent")
        .when(~buyer_ok, "not_purchaser")
        .when((F.col("n_stored") > 0) | inserted_before, "duplicate_key")
        .when(~rating_ok, "out_of_range")
    )
    frozen = F.size(
        F.array_except(F.coalesce("set_columns", F.array().cast("array<string>")), F.array(F.lit("rating"), F.lit("rating_date")))
    ) > 0
    exists = (F.col("n_stored") > 0) | inserted_before
    update_reason = (
        F.when(~exists, "not_found")
        .when(F.col("n_stored") > 1, "duplicate_key")
        .when(frozen, "frozen_column")
        .when(~_valid_rating(), "out_of_range")
    )
    ch = ch.withColumn("reason", F.when(is_insert, insert_reason).otherwise(update_reason))
    ch = ch.withColumn("accepted", F.col("reason").isNull())
    upto = per_key.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    last_rating = F.last(F.when(F.col("accepted"), F.col("new_rating")), ignorenulls=True).over(upto)
    last_date = F.last(F.when(F.col("accepted"), F.col("change_date")), ignorenulls=True).over(upto)
    single = (F.col("n_stored") == 1) | ((F.col("n_stored") == 0) & F.col("first_good_insert").isNotNull())
    visible = (F.col("n_stored") == 1) | (F.col("first_good_insert") <= F.col("seq"))
    show = F.when(is_insert, F.lit(True)).otherwise(exists & single)
    ch = ch.withColumn(
        "rating", F.when(show & visible, F.coalesce(last_rating, F.col("stored_rating")))
    ).withColumn("rating_date", F.when(show & visible, F.coalesce(last_date, F.col("stored_date"))))
    ch = ch.persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = ch.select("seq", "op", "accepted", "reason", "rating", "rating_date")

    final = (
        ch.filter("accepted")
        .groupBy(*RATING_KEY)
        .agg(
            F.max_by("new_rating", "seq").alias("rating"),
            F.max_by("change_date", "seq").alias("rating_date"),
        )
    )
    schema_cols = SCHEMAS["ratings"].fieldNames()
    new_table = RP.untouched(ratings, final, RATING_KEY).unionByName(final.select(*schema_cols))
    return ChangeResult(outcomes, new_table, cached=ch)


def update_rating(ratings, order_lines, shop_orders, changes) -> ChangeResult:
    r = rating_changes(ratings, order_lines, shop_orders, changes, ops=("update",))
    r.outcomes = r.outcomes.select("seq", "accepted", "reason", "rating", "rating_date")
    return r


def record_ratings(ratings, order_lines, shop_orders, changes) -> ChangeResult:
    r = rating_changes(ratings, order_lines, shop_orders, changes, ops=("insert",))
    r.outcomes = r.outcomes.select("seq", "accepted", "reason")
    return r
