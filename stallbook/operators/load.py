"""Loading whole tables: backfill with row, key and reference rules, and
order-line validation with a quarantine.

Rows are never dropped silently: every input row ends either accepted or in
a rejected set that says which step and rules refused it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.checks import broken_rules, row_rules
from stallbook.sources.tables import KEYS, LINE_KEY, REFERENCES, VERSION_KEY


def checked_rows(df: DataFrame, table: str, accepted_parents: dict[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Backfill rules for one table: every row with the first ``step`` that refuses it and the ``rules`` it breaks there.

    1 row rules; 2 exact repeats keep one copy; 3 keys held by several
    remaining rows reject all of them; 4 references against accepted
    parents.  Accepted rows have no step.  ``keep(name, rows)`` stores the
    references without a parent and reads them back: they are few, so whole
    rows are only moved once, to their key.
    """
    cols, key = df.columns, KEYS[table]
    tagged = df.withColumn("rules", broken_rules(row_rules(table)))
    bad = tagged.filter(F.size("rules") > 0).withColumn("step", F.lit(1))
    good = tagged.filter(F.size("rules") == 0).drop("rules")

    unique = good.repartition(*key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    unique = unique.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    missing = []
    for i, ref in enumerate(r for r in REFERENCES if r.child == table and r.parent in accepted_parents):
        c = list(ref.child_cols)
        parent = accepted_parents[ref.parent].select(*[F.col(p).alias(x) for p, x in zip(ref.parent_cols, c)])
        orphaned = keep(f"missing_{i}", good.select(*c).dropna().distinct().join(parent, c, "left_anti"))
        unique = unique.join(orphaned.withColumn(f"_m{i}", F.lit(f"missing_parent:{ref.parent}")), c, "left")
        missing.append(F.col(f"_m{i}"))
    missing = F.array_compact(F.array(*missing)) if missing else F.array().cast("array<string>")

    clash, repeat = F.col("_k") > 1, F.col("_copy") > 1
    decided = unique.withColumn("_missing", missing).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(
        *cols,
        F.when(repeat, 2).when(clash, 3).when(F.size("_missing") > 0, 4).alias("step"),
        F.when(repeat, F.array(F.lit("duplicate_row"))).when(clash, F.array(F.lit("duplicate_key"))).otherwise(F.col("_missing")).alias("rules"),
    )
    return decided.unionByName(bad)


def validate_order_lines(order_lines: DataFrame, price_history: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Every order line (repeats kept) tagged with the sorted rules it breaks."""
    from stallbook.operators.checks import length_rules, not_null_rules, range_rules, status_rules

    rules = (
        [r for r in not_null_rules("order_lines")]
        + length_rules("order_lines")
        + range_rules("order_lines")
        + status_rules("order_lines")
    )
    cols = order_lines.columns
    versions = price_history.select(*VERSION_KEY).distinct().withColumn("_v", F.lit(True))
    orders = shop_orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    key_counts = order_lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_k"))
    row = order_lines.join(versions, VERSION_KEY, "left").join(orders, "order_id", "left").join(
        key_counts, LINE_KEY, "left"
    )
    version_set = F.col("shop_name").isNotNull() & F.col("product_id").isNotNull() & F.col("price_start").isNotNull()
    extra = [
        ("missing_parent:price_history", version_set & F.col("_v").isNull()),
        ("missing_parent:shop_orders", F.col("order_id").isNotNull() & F.col("_o").isNull()),
        ("duplicate_key", F.col("_k") > 1),
    ]
    return row.select(*cols, F.array_sort(F.array_distinct(broken_rules(rules + extra))).alias("rules"))
