"""Set-based validation of whole tables.

Every check returns violating rows, never raises.  Row rules of one table
are evaluated together in a single projection (one scan, one aggregation);
key rules are grouped counts; references are anti-joins against the parent
key.  A rule fails only when its condition is TRUE: a NULL comparison
passes, as a declared CHECK constraint would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallbook.functions import key_text
from stallbook.operators.common import unique_orders
from stallbook.sources.tables import (
    COMPLAINT_STATUSES,
    KEYS,
    LINE_STATUSES,
    NULLABLE,
    RATING_KEY,
    REFERENCES,
    SCHEMAS,
    SOURCE_TABLES,
)

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "n_rows"]

# Declared maximum lengths in characters.
NAME_LIMIT = 64
ADDRESS_LIMIT = 256
STATUS_LIMIT = 20
PASSWORD_MIN_BYTES = 8
PASSWORD_MAX_BYTES = 256

# Rows whose keys one task compares, about.
KEYS_PER_TASK = 1_000_000


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    optional = NULLABLE.get(table, set())
    return [
        (f"not_null:{f.name}", F.col(f.name).isNull())
        for f in SCHEMAS[table].fields
        if f.name not in optional
    ]


def length_rules(table: str) -> list[tuple[str, Column]]:
    limits = {
        "users": {"name": NAME_LIMIT},
        "employees": {"name": NAME_LIMIT},
        "products": {"name": NAME_LIMIT, "maker": NAME_LIMIT, "category": NAME_LIMIT},
        "listings": {"shop_name": NAME_LIMIT},
        "price_history": {"shop_name": NAME_LIMIT},
        "order_lines": {"shop_name": NAME_LIMIT, "status": STATUS_LIMIT},
        "ratings": {"shop_name": NAME_LIMIT},
        "comments": {"shop_name": NAME_LIMIT},
        "complaints": {"subject_shop_name": NAME_LIMIT, "status": STATUS_LIMIT},
        "shop_orders": {"shipping_addr": ADDRESS_LIMIT},
    }.get(table, {})
    rules = [(f"too_long:{c}", F.length(c) > n) for c, n in limits.items()]
    if table in ("users", "employees"):
        rules += [
            ("too_long:password", F.octet_length("password") > PASSWORD_MAX_BYTES),
            ("short_password", F.octet_length("password") < PASSWORD_MIN_BYTES),
        ]
    return rules


def range_rules(table: str) -> list[tuple[str, Column]]:
    c = F.col
    return {
        "employees": [("out_of_range:salary", c("salary") < 0)],
        "shop_orders": [
            ("out_of_range:total_shipping_cost", c("total_shipping_cost") < 0),
            ("out_of_range:total_product_cost", c("total_product_cost") < 0),
        ],
        "listings": [
            ("out_of_range:stock_qty", c("stock_qty") < 0),
            ("out_of_range:item_shipping_cost", c("item_shipping_cost") < 0),
        ],
        "price_history": [("out_of_range:price", c("price") < 0)],
        "order_lines": [("out_of_range:qty", c("qty") <= 0)],
        "ratings": [("out_of_range:rating", ~c("rating").between(1, 5))],
    }.get(table, [])


def status_rules(table: str) -> list[tuple[str, Column]]:
    allowed = {"order_lines": LINE_STATUSES, "complaints": COMPLAINT_STATUSES}.get(table)
    return [("bad_status", ~F.col("status").isin(*allowed))] if allowed else []


def date_order_rules(table: str) -> list[tuple[str, Column]]:
    c = F.col
    return {
        "price_history": [("bad_interval", c("price_end") < c("price_start"))],
        "complaints": [
            ("assigned_before_filed", c("date_assigned") < c("date_filed")),
            ("addressed_before_assigned", c("date_addressed") < c("date_assigned")),
        ],
    }.get(table, [])


RULE_FAMILIES = {
    "not_null": not_null_rules,
    "string_length": length_rules,
    "numeric_range": range_rules,
    "status_domain": status_rules,
    "date_order": date_order_rules,
}


def row_rules(table: str, families=tuple(RULE_FAMILIES)) -> list[tuple[str, Column]]:
    return [r for fam in families for r in RULE_FAMILIES[fam](table)]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks (empty if none)."""
    if not rules:
        return F.array().cast(T.ArrayType(T.StringType()))
    return F.array_compact(F.array(*[F.when(_true(cond), F.lit(name)) for name, cond in rules]))


def row_rule_violations(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """(table_name, rule, row_key, n_rows) for one table's row rules, one scan."""
    if not rules:
        return _empty(df)
    return (
        df.select(key_text(*KEYS[table]).alias("row_key"), broken_rules(rules).alias("rules"))
        .filter(F.size("rules") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("rules").alias("rule"), "row_key")
        .groupBy("table_name", "rule", "row_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _empty(df: DataFrame) -> DataFrame:
    schema = "table_name string, rule string, row_key array<string>, n_rows bigint"
    return df.sparkSession.createDataFrame([], schema)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_rows(tables: dict[str, DataFrame], family: str) -> DataFrame:
    """One row-rule family over every source table present in ``tables``."""
    frames = [
        row_rule_violations(tables[t], t, RULE_FAMILIES[family](t))
        for t in SOURCE_TABLES
        if t in tables and RULE_FAMILIES[family](t)
    ]
    return _union(frames)


def check_not_null(tables):
    return check_rows(tables, "not_null")


def check_string_length(tables):
    return check_rows(tables, "string_length")


def check_numeric_range(tables):
    return check_rows(tables, "numeric_range")


def check_status_domain(tables):
    return check_rows(tables, "status_domain")


def check_date_order(tables):
    return check_rows(tables, "date_order")


def duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    """Keys held by several rows.

    Most keys differ, so a task holds nearly all that it is given: the number
    of tasks grows with the table.
    """
    key = KEYS[table]
    parts = df.count() // KEYS_PER_TASK + 1
    return (
        df.select(*key)
        .repartition(parts, *key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit("duplicate_key").alias("rule"),
            key_text(*key).alias("row_key"),
            "n_rows",
        )
    )


def keyed_table_violations(df: DataFrame, table: str) -> DataFrame:
    """Row rules and key uniqueness of one table in a single aggregation.

    Grouping by the key gives, in one scan and one partially aggregated
    shuffle, the number of rows per key (duplicate_key) and, per row rule,
    the number of that key's rows breaking it; the groups are then unpivoted
    into violation rows.  Same result as the separate checks.
    """
    key = KEYS[table]
    rules = row_rules(table)
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_true(cond)).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)],
    )
    entries = [F.struct(F.lit("duplicate_key").alias("rule"), F.when(F.col("_n") > 1, F.col("_n")).alias("n_rows"))]
    entries += [
        F.struct(F.lit(name).alias("rule"), F.when(F.col(f"_r{i}") > 0, F.col(f"_r{i}")).alias("n_rows"))
        for i, (name, _) in enumerate(rules)
    ]
    # Most keys break no rule, so they are dropped before anything is unpivoted.
    broken = F.filter(F.array(*entries), lambda e: e["n_rows"].isNotNull())
    return (
        per_key.select(key_text(*key).alias("row_key"), F.explode(broken).alias("e"))
        .select(F.lit(table).alias("table_name"), F.col("e.rule").alias("rule"), "row_key", F.col("e.n_rows").alias("n_rows"))
    )


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(tables[t], t) for t in SOURCE_TABLES if t in tables])


def missing_parents(child: DataFrame, parent: DataFrame, ref) -> DataFrame:
    """Child rows whose reference (no NULL part) matches no parent row."""
    cols = list(ref.child_cols)
    pkeys = parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, cols)])
    set_refs = child.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return (
        set_refs.join(pkeys, cols, "left_anti")
        .groupBy(key_text(*KEYS[ref.child]).alias("row_key"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(ref.child).alias("table_name"),
            F.lit(f"missing_parent:{ref.parent}").alias("rule"),
            "row_key",
            "n_rows",
        )
    )


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            missing_parents(tables[r.child], tables[r.parent], r)
            for r in REFERENCES
            if r.child in tables and r.parent in tables
        ]
    )


def audit_price_intervals(price_history: DataFrame) -> DataFrame:
    """Pairs of versions of one listing whose day ranges overlap.

    A sweep per listing instead of a pairwise self-join: versions (those
    covering at least one day) are numbered by start; for each version the
    number of versions starting on or before its end is a running count over
    a merged stream of starts and ends.  The later versions it overlaps are
    exactly the numbers in between, so only real pairs are generated and
    joined back on (listing, number).  Every window is one listing's
    versions, a catalog-bounded group.
    """
    listing = ["shop_name", "product_id"]
    valid = price_history.filter(
        F.col("price_end").isNull() | (F.col("price_end") >= F.col("price_start"))
    ).select(*listing, "price_start", "price_end")
    numbered = valid.withColumn(
        "idx", F.row_number().over(Window.partitionBy(*listing).orderBy("price_start"))
    )
    far = F.lit("9999-12-31").cast("date")
    events = numbered.select(
        *listing, F.col("price_start").alias("at"), F.lit(0).alias("kind"), "idx"
    ).unionByName(
        numbered.select(*listing, F.coalesce("price_end", far).alias("at"), F.lit(1).alias("kind"), "idx")
    )
    running = F.sum(1 - F.col("kind")).over(
        Window.partitionBy(*listing).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    )
    reach = events.withColumn("last", running).filter(F.col("kind") == 1).filter(F.col("last") > F.col("idx"))
    pairs = reach.select(
        *listing,
        F.col("idx").alias("a_idx"),
        F.explode(F.sequence(F.col("idx") + 1, F.col("last"))).alias("idx"),
    )
    starts_a = numbered.select(*listing, F.col("idx").alias("a_idx"), "price_start")
    starts_b = numbered.select(*listing, "idx", F.col("price_start").alias("other_price_start"))
    return (
        pairs.join(starts_a, listing + ["a_idx"])
        .join(starts_b, listing + ["idx"])
        .select(*listing, "price_start", "other_price_start")
    )


def verify_purchaser(ratings: DataFrame, complaints: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Ratings and order-line complaints by someone other than the order's owner."""
    owners = unique_orders(shop_orders.select("order_id", F.col("user_id").alias("owner_user_id")))
    rated = ratings.select(
        F.lit("ratings").alias("table_name"),
        key_text(*RATING_KEY).alias("row_key"),
        "order_id",
        "user_id",
    )
    filed = complaints.filter(F.col("subject_kind") == "order_line").select(
        F.lit("complaints").alias("table_name"),
        key_text("complaint_id").alias("row_key"),
        F.col("subject_order_id").alias("order_id"),
        "user_id",
    )
    return (
        rated.unionByName(filed)
        .join(owners, "order_id")
        .filter(~F.col("user_id").eqNullSafe(F.col("owner_user_id")))
        .groupBy("table_name", "row_key", "owner_user_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


SUBJECT_COLUMNS = {
    "shop": ["subject_shop_name"],
    "comment": ["subject_comment_id"],
    "order_line": ["subject_shop_name", "subject_product_id", "subject_price_start", "subject_order_id"],
}
_ALL_SUBJECT = [
    "subject_shop_name",
    "subject_comment_id",
    "subject_product_id",
    "subject_price_start",
    "subject_order_id",
]


def subject_problem() -> Column:
    """First problem of a complaint's subject columns, NULL when consistent."""
    kind = F.col("subject_kind")

    def any_set(cols):
        return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols]) if cols else F.lit(False)

    def any_missing(cols):
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])

    missing = F.lit(False)
    extra = any_set(_ALL_SUBJECT)
    for k, need in SUBJECT_COLUMNS.items():
        others = [c for c in _ALL_SUBJECT if c not in need]
        missing = F.when(kind == k, any_missing(need)).otherwise(missing)
        extra = F.when(kind == k, any_set(others)).otherwise(extra)
    return (
        F.when(kind.isNotNull() & ~kind.isin(*SUBJECT_COLUMNS), "unknown_kind")
        .when(missing, "missing_field")
        .when(extra, "extra_field")
    )


def check_complaint_subject(complaints: DataFrame) -> DataFrame:
    return (
        complaints.select("complaint_id", "subject_kind", subject_problem().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# Reference SQL (DuckDB dialect), used by tests.
CHECK_STATUS_DOMAIN_SQL = """
SELECT 'order_lines' AS table_name, 'bad_status' AS rule,
       [shop_name, CAST(product_id AS VARCHAR), CAST(price_start AS VARCHAR), CAST(order_id AS VARCHAR)] AS row_key,
       count(*) AS n_rows
FROM order_lines
WHERE status NOT IN ('being processed', 'shipped', 'delivered', 'returned')
GROUP BY 3
UNION ALL
SELECT 'complaints', 'bad_status', [CAST(complaint_id AS VARCHAR)], count(*)
FROM complaints WHERE status NOT IN ('pending', 'being handled', 'addressed') GROUP BY 3
"""

CHECK_DATE_ORDER_SQL = """
SELECT 'price_history' AS table_name, 'bad_interval' AS rule,
       [shop_name, CAST(product_id AS VARCHAR), CAST(price_start AS VARCHAR)] AS row_key, count(*) AS n_rows
FROM price_history WHERE price_end < price_start GROUP BY 3
UNION ALL
SELECT 'complaints', 'assigned_before_filed', [CAST(complaint_id AS VARCHAR)], count(*)
FROM complaints WHERE date_assigned < date_filed GROUP BY 3
UNION ALL
SELECT 'complaints', 'addressed_before_assigned', [CAST(complaint_id AS VARCHAR)], count(*)
FROM complaints WHERE date_addressed < date_assigned GROUP BY 3
"""

AUDIT_PRICE_INTERVALS_SQL = """
WITH v AS (SELECT * FROM price_history WHERE price_end IS NULL OR price_end >= price_start)
SELECT a.shop_name, a.product_id, a.price_start, b.price_start AS other_price_start
FROM v a JOIN v b ON a.shop_name = b.shop_name AND a.product_id = b.product_id
 AND a.price_start < b.price_start AND (a.price_end IS NULL OR a.price_end >= b.price_start)
"""

CHECK_COMPLAINT_SUBJECT_SQL = """
SELECT complaint_id, subject_kind, reason FROM (
  SELECT complaint_id, subject_kind,
    CASE
      WHEN subject_kind IS NOT NULL AND subject_kind NOT IN ('shop', 'comment', 'order_line') THEN 'unknown_kind'
      WHEN subject_kind = 'shop' AND subject_shop_name IS NULL THEN 'missing_field'
      WHEN subject_kind = 'comment' AND subject_comment_id IS NULL THEN 'missing_field'
      WHEN subject_kind = 'order_line' AND (subject_shop_name IS NULL OR subject_product_id IS NULL
           OR subject_price_start IS NULL OR subject_order_id IS NULL) THEN 'missing_field'
      WHEN subject_kind = 'shop' AND (subject_comment_id IS NOT NULL OR subject_product_id IS NOT NULL
           OR subject_price_start IS NOT NULL OR subject_order_id IS NOT NULL) THEN 'extra_field'
      WHEN subject_kind = 'comment' AND (subject_shop_name IS NOT NULL OR subject_product_id IS NOT NULL
           OR subject_price_start IS NOT NULL OR subject_order_id IS NOT NULL) THEN 'extra_field'
      WHEN subject_kind = 'order_line' AND subject_comment_id IS NOT NULL THEN 'extra_field'
      WHEN subject_kind IS NULL AND (subject_shop_name IS NOT NULL OR subject_comment_id IS NOT NULL
           OR subject_product_id IS NOT NULL OR subject_price_start IS NOT NULL
           OR subject_order_id IS NOT NULL) THEN 'extra_field'
    END AS reason
  FROM complaints) WHERE reason IS NOT NULL
"""

VERIFY_PURCHASER_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id AS owner_user_id FROM shop_orders)
SELECT 'ratings' AS table_name,
       [r.shop_name, CAST(r.product_id AS VARCHAR), CAST(r.price_start AS VARCHAR),
        CAST(r.order_id AS VARCHAR), CAST(r.user_id AS VARCHAR)] AS row_key,
       o.owner_user_id, count(*) AS n_rows
FROM ratings r JOIN o ON r.order_id = o.order_id
WHERE r.user_id IS DISTINCT FROM o.owner_user_id GROUP BY 2, 3
UNION ALL
SELECT 'complaints', [CAST(c.complaint_id AS VARCHAR)], o.owner_user_id, count(*)
FROM complaints c JOIN o ON c.subject_order_id = o.order_id
WHERE c.subject_kind = 'order_line' AND c.user_id IS DISTINCT FROM o.owner_user_id GROUP BY 2, 3
"""
