"""Cascades leave no orphans; streams equal batch, also across a restart."""

import os

import pytest

from stallbook.operators import cascade as K
from stallbook.operators import changes as CH
from stallbook.operators import checks as C
from stallbook.plans import streams
from stallbook.sources.tables import SOURCE_TABLES, read_table, read_tables


@pytest.fixture(scope="module")
def t001(spark, sf001):
    return read_tables(spark, sf001)


def test_cascade_delete_leaves_no_new_orphans(t001):
    roots = K.delete_roots_from_feed(t001["order_lines"], t001["table_changes"])
    new, removed = K.cascade_delete_lines(t001, roots)
    after = dict(t001, **new)
    before_fk = C.check_foreign_key({n: t001[n] for n in SOURCE_TABLES})
    after_fk = C.check_foreign_key({n: after[n] for n in SOURCE_TABLES})
    # Every broken reference afterwards was already broken before.
    assert after_fk.select("table_name", "rule", "row_key").subtract(
        before_fk.select("table_name", "rule", "row_key")
    ).count() == 0
    counts = {r.table_name: r.rows_removed for r in K.removal_counts(removed).collect()}
    assert counts["order_lines"] >= roots.count()


def test_purge_round_reaches_fixed_point(t001):
    once = K.purge_round({n: t001[n] for n in SOURCE_TABLES})
    assert C.check_foreign_key(once).count() == 0
    twice = K.purge_round(once)
    for n in K.PURGE_ORDER:
        assert twice[n].count() == once[n].count()


def test_key_update_moves_every_reference(spark, t001):
    from pyspark.sql import functions as F

    key_map = t001["products"].agg((F.max("product_id") + 1).alias("new_id")).select(
        F.lit(17).cast("long").alias("old_id"), "new_id"
    )
    new, counts, refused = K.cascade_key_update(t001, key_map)
    assert refused.count() == 0
    for name, col in K.PRODUCT_COLUMNS.items():
        assert new[name].filter(F.col(col) == 17).count() == 0
        assert new[name].count() == t001[name].count()
    before = C.check_foreign_key({n: t001[n] for n in SOURCE_TABLES}).count()
    after = C.check_foreign_key({n: dict(t001, **new)[n] for n in SOURCE_TABLES}).count()
    assert before == after


def _stage(spark, sf001, folder, lo, hi):
    """Copies feed rows with lo <= seq < hi into the landing folder as one file."""
    from pyspark.sql import functions as F

    feed = read_table(spark, sf001, "table_changes")
    feed.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(folder)


def test_line_status_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "state")
    n = read_table(spark, sf001, "table_changes").agg({"seq": "max"}).first()[0]
    _stage(spark, sf001, landing, 0, n // 3)
    streams.stream_line_status(spark, sf001, landing, out)
    # The stream stops; more files land; the same state folder resumes.
    _stage(spark, sf001, landing, n // 3, 2 * n // 3)
    _stage(spark, sf001, landing, 2 * n // 3, n + 1)
    streamed = streams.stream_line_status(spark, sf001, landing, out)
    r = CH.advance_line_status(read_table(spark, sf001, "order_lines"), read_table(spark, sf001, "table_changes"))
    batch = r.outcomes
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    r.release()


def test_dedup_and_counters(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    n = read_table(spark, sf001, "table_changes").agg({"seq": "max"}).first()[0]
    _stage(spark, sf001, landing, 0, n // 2)
    _stage(spark, sf001, landing, n // 2, n + 1)
    # A replay arriving in a later file than its original.
    _stage(spark, sf001, landing, 0, 5)
    feed = read_table(spark, sf001, "table_changes")
    deduped = streams.stream_change_dedup(spark, sf001, landing, str(tmp_path / "dedup"))
    assert deduped.count() == feed.select("seq").distinct().count()
    assert deduped.exceptAll(feed.distinct()).count() == 0
    counts = streams.stream_status_counts_daily(spark, sf001, landing, str(tmp_path / "counts"))
    want = (
        feed.filter("target_table = 'order_lines' AND op = 'update'")
        .dropDuplicates(["seq"])
        .groupBy("change_date", "new_status")
        .count()
    )
    assert counts.select("change_date", "new_status", "n_changes").exceptAll(want).count() == 0
    assert counts.count() == want.count()


def test_deleted_users_are_decided_once(spark):
    tables = {
        "users": spark.createDataFrame([(7,), (17,), (8,)], "user_id long"),
        "shop_orders": spark.createDataFrame([(17,)], "user_id long"),
        "ratings": spark.createDataFrame([(7,), (7,), (8,)], "user_id long"),
        "replies": spark.createDataFrame([(8,)], "user_id long"),
        "complaints": spark.createDataFrame([(7,)], "user_id long"),
    }
    kept = []

    def keep(gone):
        kept.append(gone.localCheckpoint())
        return kept[-1]

    ids = spark.createDataFrame([(7,), (17,), (27,)], "user_id long")
    new, report = K.delete_users(tables, ids, keep)
    assert [r.user_id for r in kept[0].collect()] == [7] and len(kept) == 1
    assert sorted(map(tuple, report.collect())) == [(7, True, None, 4), (17, False, "operation_forbidden", 0), (27, False, "not_found", 0)]
    assert {name: sorted(r.user_id for r in df.collect()) for name, df in new.items()} == {
        "users": [8, 17], "ratings": [8], "replies": [8], "complaints": [],
    }
