"""What complaints are about: a shop, a comment or an order line.

Subjects are kept in one table per kind, under the complaint's id.  A
complaint has one subject at most, and none is kept without its complaint.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns of ``complaints`` that name a subject of each kind.
SUBJECT_COLUMNS = {
    "shop": ["subject_shop_name"],
    "comment": ["subject_comment_id"],
    "order_line": ["subject_shop_name", "subject_product_id", "subject_price_start", "subject_order_id"],
}


@dataclass
class SubjectResult:
    """Outcomes of proposals or requests, and the tables after them."""

    outcomes: DataFrame
    subjects: dict[str, DataFrame]
    complaints: DataFrame | None = None


def _held(subjects: dict[str, DataFrame]) -> DataFrame:
    """``complaint_id`` and ``kind`` of every row of the subject tables."""
    return reduce(DataFrame.unionByName, [t.select("complaint_id", F.lit(kind).alias("kind")) for kind, t in subjects.items()])


def claim_subjects(subjects: dict[str, DataFrame], proposals: DataFrame) -> SubjectResult:
    """Adds proposed subjects in ``seq`` order, one per complaint.

    ``proposals`` has ``seq``, ``complaint_id``, ``subject_kind`` and the
    subject's columns.  Of the proposals for a complaint without a subject the
    first is accepted, and holds the complaint from then on.  A complaint held
    by another kind refuses with 'subtype_conflict', one held by the same kind
    with 'duplicate_key'.
    """
    proposals = proposals.dropDuplicates(["seq"])
    held = _held(subjects).join(proposals.select("complaint_id"), "complaint_id", "left_semi")
    held = held.groupBy("complaint_id").agg(F.array_sort(F.collect_set("kind")).alias("stored"))
    first = proposals.groupBy("complaint_id").agg(F.min(F.struct("seq", "subject_kind")).alias("first"))
    found = proposals.join(first, "complaint_id").join(held, "complaint_id", "left")
    stored = F.coalesce("stored", F.array().cast("array<string>"))
    earlier = F.when(F.col("first.seq") < F.col("seq"), F.array("first.subject_kind")).otherwise(F.array().cast("array<string>"))
    kinds = F.when(F.size(stored) > 0, stored).otherwise(earlier)
    other = F.get(F.filter(kinds, lambda k: k != F.col("subject_kind")), F.lit(0))
    found = found.withColumns({"held_kind": F.coalesce(other, F.get(kinds, F.lit(0)))})
    reason = F.when(F.col("held_kind") != F.col("subject_kind"), "subtype_conflict").when(F.col("held_kind").isNotNull(), "duplicate_key")
    found = found.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    added = found.where("accepted")
    after = {
        kind: table.unionByName(added.where(F.col("subject_kind") == kind).select(*table.columns)) for kind, table in subjects.items()
    }
    return SubjectResult(found.select("seq", "complaint_id", "subject_kind", "held_kind", "accepted", "reason"), after)


def withdraw_subjects(complaints: DataFrame, subjects: dict[str, DataFrame], requested: DataFrame) -> SubjectResult:
    """Deletes the subjects of the requested ``complaint_id``s, and their complaints with them.

    An id that no subject table has is refused as 'not_found', and its
    complaint stays.
    """
    requested = requested.select("complaint_id").distinct()
    held = _held(subjects).join(requested, "complaint_id", "left_semi").groupBy("complaint_id").agg(F.min("kind").alias("subject_kind"))
    outcomes = requested.join(held, "complaint_id", "left").select(
        "complaint_id", "subject_kind", F.col("subject_kind").isNotNull().alias("accepted"),
        F.when(F.col("subject_kind").isNull(), "not_found").alias("reason"),
    )
    after = {kind: table.join(held, "complaint_id", "left_anti") for kind, table in subjects.items()}
    return SubjectResult(outcomes, after, complaints.join(held, "complaint_id", "left_anti"))


def complaint_subject_activity(complaints, archived_complaints, listings, comments, order_lines) -> DataFrame:
    """Complaints per subject kind and month of filing, and how many name something that no longer exists.

    Which table must hold the subject depends on the complaint's kind.  A
    complaint that lacks a column its kind needs names nothing.
    """
    parents = {"shop": (listings, ["shop_name"]), "comment": (comments, ["comment_id"]), "order_line": (order_lines, ["shop_name", "product_id", "price_start", "order_id"])}
    used = SUBJECT_COLUMNS["order_line"] + SUBJECT_COLUMNS["comment"]
    columns = ["subject_kind", "date_filed", *used]
    rows = complaints.select(*columns).unionByName(archived_complaints.select(*columns))

    def subject(kind: str, names: dict[str, str]):
        """One value for a subject of any kind, null if a part of it is."""
        types = {c: rows.schema[c].dataType for c in used}
        parts = [F.col(names[c]).alias(c) if c in names else F.lit(None).cast(types[c]).alias(c) for c in used]
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names.values()])
        return F.when(known, F.struct(F.lit(kind).alias("kind"), *parts))

    named = F.lit(None)
    for kind, own in SUBJECT_COLUMNS.items():
        named = F.when(F.col("subject_kind") == kind, subject(kind, {c: c for c in own})).otherwise(named)
    # Complaints about one subject are counted before it is looked up.
    counts = rows.groupBy("subject_kind", F.trunc("date_filed", "month").alias("filed_month"), named.alias("subject")).agg(F.count("*").alias("n"))
    asked = counts.where("subject is not null").select("subject").distinct()
    there = reduce(
        DataFrame.unionByName,
        [table.select(subject(kind, dict(zip(SUBJECT_COLUMNS[kind], key, strict=True))).alias("subject")) for kind, (table, key) in parents.items()],
    )
    # Only the subjects asked for are held in memory; the tables stream past them unsorted.
    there = there.join(asked.hint("shuffle_hash"), "subject", "left_semi").distinct()
    gone = asked.join(there, "subject", "left_anti").withColumn("gone", F.lit(True))
    return counts.join(gone, "subject", "left").groupBy("subject_kind", "filed_month").agg(
        F.sum("n").alias("n_complaints"), F.sum(F.when(F.col("gone"), F.col("n")).otherwise(0)).alias("n_gone")
    )


COMPLAINT_SUBJECT_ACTIVITY_SQL = """
WITH c AS (
  SELECT subject_kind, date_filed, subject_shop_name s, subject_comment_id c, subject_product_id p, subject_price_start d, subject_order_id o
  FROM complaints
  UNION ALL
  SELECT subject_kind, date_filed, subject_shop_name, subject_comment_id, subject_product_id, subject_price_start, subject_order_id
  FROM archived_complaints)
SELECT subject_kind, CAST(date_trunc('month', date_filed) AS DATE) AS filed_month, count(*) AS n_complaints,
  count(*) FILTER (WHERE
    (subject_kind = 'shop' AND s IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.shop_name = c.s))
    OR (subject_kind = 'comment' AND c IS NOT NULL AND NOT EXISTS (SELECT 1 FROM comments m WHERE m.comment_id = c.c))
    OR (subject_kind = 'order_line' AND s IS NOT NULL AND p IS NOT NULL AND d IS NOT NULL AND o IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM order_lines l WHERE l.shop_name = c.s AND l.product_id = c.p AND l.price_start = c.d AND l.order_id = c.o))) AS n_gone
FROM c GROUP BY 1, 2
"""
