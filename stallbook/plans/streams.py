"""Streaming jobs over a folder of feed files.

Each takes ``(spark, base, feed_dir)``: the starting tables are read from
``base``, the feed is streamed from ``feed_dir`` until it is drained
(``availableNow``), and the final result is returned.  State, checkpoints
and per-batch outputs live in a fresh folder under the work folder; running
the same stream again with that folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators import changes as CH
from stallbook.operators.common import distinct_rows
from stallbook.operators.pricing import line_costs, totals_for
from stallbook.session import new_run_dir
from stallbook.sources.tables import LINE_KEY, LISTING_KEY, RATING_KEY, read_tables
from stallbook.streaming import feed_stream as FS
from stallbook.streaming import keyed_state as KS
from stallbook.streaming import steps


def _only(target: str, *ops: str):
    def select(batch: DataFrame) -> DataFrame:
        return batch.filter((F.col("target_table") == target) & F.col("op").isin(*ops))

    return select


def stream_change_dedup(spark: SparkSession, base: str, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    return FS.dedup_stream(spark, feed_dir, out_dir or new_run_dir(spark, "stream_change_dedup"))


def stream_status_counts_daily(spark: SparkSession, base: str, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "stream_status_counts_daily")
    return FS.run_counter(spark, feed_dir, out, FS.status_counts_daily)


def stream_feed_lag(spark: SparkSession, base: str, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "stream_feed_lag")
    return FS.run_counter(spark, feed_dir, out, FS.feed_lag)


def stream_line_status(
    spark: SparkSession, base: str, feed_dir: str, out_dir: str | None = None, one_batch: bool = False
) -> DataFrame:
    """The order-line workflow, with each line's row kept as state.

    With ``one_batch`` the run stops after one micro-batch; a later run with
    the same ``out_dir`` goes on from there.
    """
    lines = read_tables(spark, base, ["order_lines"])["order_lines"].distinct()
    values = ["status", "status_change_date", "delivery_date"]
    lines = lines.groupBy(*LINE_KEY).agg(F.count("*").alias("n_rows"), F.first(F.struct(*values)).alias("row")).select(*LINE_KEY, "n_rows", "row.*")
    changes = _only("order_lines", "update")(FS.read_feed_stream(spark, feed_dir))
    changes = changes.select("seq", "op", "change_date", "set_columns", "new_status", *LINE_KEY)
    outcome = "seq long, accepted boolean, reason string, status string, status_change_date date, delivery_date date"
    out = out_dir or new_run_dir(spark, "stream_line_status")
    return KS.decide(changes, lines, LINE_KEY, steps.line_status_step, outcome, out, one_batch)


def stream_price_versions(spark: SparkSession, base: str, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    t = read_tables(spark, base, ["price_history", "listings"])
    listings = t["listings"]
    replay = FS.SnapshotReplay(
        spark,
        out_dir or new_run_dir(spark, "stream_price_versions"),
        t["price_history"],
        LISTING_KEY,
        lambda table, ch: CH.price_version_changes(table, listings, ch),
        _only("price_history", "insert", "update", "delete"),
        ["seq", "accepted", "reason"],
        "price_history",
    )
    return replay.run(feed_dir)


def stream_ratings(spark: SparkSession, base: str, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    t = read_tables(spark, base, ["ratings", "order_lines", "shop_orders"])
    lines, orders = t["order_lines"], t["shop_orders"]
    replay = FS.SnapshotReplay(
        spark,
        out_dir or new_run_dir(spark, "stream_ratings"),
        t["ratings"],
        RATING_KEY,
        lambda table, ch: CH.rating_changes(table, lines, orders, ch),
        _only("ratings", "insert", "update"),
        ["seq", "op", "accepted", "reason"],
        "ratings",
    )
    return replay.run(feed_dir)


def _prepared(spark: SparkSession, changes: DataFrame, out: str, prepare) -> DataFrame:
    """A stream of what ``prepare`` makes of each micro-batch of ``changes``, given also the prepared rows before it (or None)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.parquet(f"{out}/changes").where(F.col("batch") < batch_id) if batch_id else None
        prepare(batch, earlier).write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")

    writer = FS.unique_feed(changes).writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_prepared")
    with FS.state_settings(spark):
        query = writer.trigger(availableNow=True).start()
    FS.run_to_end(query)
    schema = spark.read.parquet(f"{out}/changes").drop("batch").schema
    return spark.readStream.schema(schema).parquet(f"{out}/changes").drop("batch")


def stream_complaints(spark: SparkSession, base: str, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complaint intake and workflow, in two streams.

    The first gives new complaints their ids, which must rise over the whole
    feed, and adds what the rule must know of other tables.  The second keeps
    each complaint as state and decides its changes.
    """
    t = read_tables(spark, base, ["complaints", "users", "employees", "shop_orders"])
    out = out_dir or new_run_dir(spark, "stream_complaints")

    def identify(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
        # Ids count as used once given, also if the complaint was refused.
        used = t["complaints"].select("complaint_id")
        if earlier is not None:
            used = used.unionByName(earlier.where("op = 'insert'").select("complaint_id"))
        return CH.with_complaint_facts(used, t["users"], t["employees"], t["shop_orders"], batch)

    changes = _only("complaints", "insert", "update")(FS.read_feed_stream(spark, feed_dir))
    outcome = "seq long, op string, accepted boolean, reason string, complaint_id long, status string"
    identified = _prepared(spark, changes, out, identify)
    return KS.decide(identified, t["complaints"], ["complaint_id"], steps.complaint_step, outcome, f"{out}/decided")


def stream_order_totals(spark: SparkSession, base: str, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals of every order that the feed adds lines to or removes lines from.

    Each line's cost is kept as state, and each accepted change gives the
    amount by which its order's totals move.  So no order is computed again:
    its totals are those of the stored lines and the sum of these amounts.
    """
    t = read_tables(spark, base, ["shop_orders", "order_lines", "price_history", "listings"])
    out = out_dir or new_run_dir(spark, "stream_order_totals")
    orders, prices, listings = t["shop_orders"], t["price_history"], t["listings"]
    lines = distinct_rows(t["order_lines"])
    changes = _only("order_lines", "insert", "delete")(FS.read_feed_stream(spark, feed_dir))
    known = _prepared(spark, changes, out, lambda batch, _: CH.with_line_facts(prices, listings, orders, batch))
    costs = line_costs(lines, prices, listings, by=LINE_KEY)
    outcome = "seq long, accepted boolean, reason string, order_id long, product_cost decimal(38,4), shipping_cost decimal(38,4)"
    decided = KS.decide(known, costs, LINE_KEY, steps.line_cost_step, outcome, f"{out}/decided")
    moved = decided.where("accepted").groupBy("order_id").agg(*[F.sum(c).alias(c) for c in ("product_cost", "shipping_cost")])
    moved = moved.join(orders.select("order_id"), "order_id", "left_semi")
    stored = line_costs(lines.join(moved, "order_id", "left_semi"), prices, listings)
    both = moved.unionByName(stored).groupBy("order_id").agg(*[F.sum(c).alias(c) for c in ("product_cost", "shipping_cost")])
    return totals_for(moved.select("order_id"), both)
