"""The change feed as a stream.

Feed files land in a folder; ``readStream`` picks them up with the declared
schema.  Replays are dropped with a streaming ``dropDuplicates("seq")``
whose state (the seqs seen) lives in the checkpoint, so a replay is caught
however late it comes and a restart never passes a seq twice.

Counters are stateful streaming aggregations.  Change rules run once per
micro-batch in ``foreachBatch`` against the rows that earlier batches
left (see :class:`SnapshotReplay`); outputs are written under the
batch id, so a batch that is run again after a failure replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.tables import SCHEMAS


def read_feed_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["table_changes"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
    )


def unique_feed(stream: DataFrame) -> DataFrame:
    """Each seq once, in whichever micro-batch it first arrives."""
    return stream.dropDuplicates(["seq"])


@contextmanager
def state_settings(spark: SparkSession):
    """Settings for queries started here.

    Only RocksDB holds several values per key.  Each micro-batch opens the
    state of every partition, so there are no more of these than two per core.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_stream(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Pass each seq on once; the output folder is a file sink with exactly-once commits."""
    q = (
        unique_feed(read_feed_stream(spark, feed_dir))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/changes")
    )
    run_to_end(q)
    return spark.read.schema(SCHEMAS["table_changes"]).parquet(f"{out_dir}/changes")


def _complete_to_folder(agg: DataFrame, out_dir: str):
    """Write a complete-mode aggregate: each batch overwrites the current result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/current")

    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def status_counts_daily(stream: DataFrame) -> DataFrame:
    """Proposed order-line status changes per change day and proposed status."""
    updates = stream.filter((F.col("target_table") == "order_lines") & (F.col("op") == "update"))
    return unique_feed(updates).groupBy("change_date", "new_status").agg(F.count(F.lit(1)).alias("n_changes"))


def feed_lag(stream: DataFrame) -> DataFrame:
    """Per capture day (UTC date of recorded_at): changes, late ones, worst lag."""
    day = F.to_date(F.to_utc_timestamp("recorded_at", F.current_timezone()))
    lag = F.datediff(day, F.col("change_date"))
    return (
        unique_feed(stream)
        .select(day.alias("capture_day"), lag.alias("lag"))
        .groupBy("capture_day")
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.count_if(F.col("lag") > 1).alias("n_late"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def run_counter(spark: SparkSession, feed_dir: str, out_dir: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    run_to_end(_complete_to_folder(build(read_feed_stream(spark, feed_dir)), out_dir))
    return spark.read.parquet(f"{out_dir}/current")


class SnapshotReplay:
    """Apply a batch change rule to each micro-batch of the feed.

    State is the rows of every key changed so far, plus the last applied seq
    per key, both written under ``out_dir`` by batch id.  Other rows stay in
    the ``initial`` table, which no batch copies.  A change whose key already
    saw a higher seq is refused 'stale_change'.
    ``rule(table, changes)`` returns a ChangeResult for one batch of changes;
    its table holds only the keys that these name.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        initial: DataFrame,
        key: list[str],
        rule,
        select_changes: Callable[[DataFrame], DataFrame],
        outcome_columns: list[str],
        table_name: str,
    ):
        self.spark = spark
        self.out = out_dir
        self.initial = initial
        self.key = key
        self.rule = rule
        self.select_changes = select_changes
        self.columns = outcome_columns
        self.table_name = table_name

    def _committed_before(self, batch_id: int) -> int | None:
        path = f"{self.out}/commits"
        try:
            done = self.spark.read.parquet(path).filter(F.col("batch") < batch_id)
        except AnalysisException as error:
            # Only a missing folder means that no batch was committed yet.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        last = done.agg(F.max("batch")).first()[0]
        return last

    def _state(self, batch_id: int | None):
        schema = SCHEMAS[self.table_name]
        if batch_id is None:
            return self.spark.createDataFrame([], schema), self.spark.createDataFrame([], self._last_seq_schema())
        rows = self.spark.read.schema(schema).parquet(f"{self.out}/rows/batch={batch_id}")
        return rows, self.spark.read.parquet(f"{self.out}/last_seq/batch={batch_id}")

    def _last_seq_schema(self):
        from pyspark.sql import types as T

        fields = [f for f in SCHEMAS["table_changes"].fields if f.name in self.key]
        by_name = {f.name: f for f in fields}
        return T.StructType([by_name[k] for k in self.key] + [T.StructField("last_seq", T.LongType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is computed once; all that follows reads its changes from here.
        stored = f"{self.out}/changes/batch={batch_id}"
        self.select_changes(batch).write.mode("overwrite").parquet(stored)
        changes = self.spark.read.schema(SCHEMAS["table_changes"]).parquet(stored)
        rows, last = self._state(self._committed_before(batch_id))
        marked = changes.join(last, self.key, "left")
        stale = marked.filter(F.col("seq") < F.col("last_seq")).drop("last_seq")
        fresh = marked.filter(F.col("last_seq").isNull() | (F.col("seq") >= F.col("last_seq"))).drop("last_seq")
        named = fresh.select(*self.key).distinct()
        unchanged = self.initial.join(named, self.key, "left_semi").join(last, self.key, "left_anti")
        result = self.rule(unchanged.unionByName(rows.join(named, self.key, "left_semi")), fresh)
        base = f"{self.out}"
        others = rows.join(named, self.key, "left_anti")
        result.table.unionByName(others).write.mode("overwrite").parquet(f"{base}/rows/batch={batch_id}")
        if "op" in self.columns and "op" not in result.outcomes.columns:
            result.outcomes = result.outcomes.join(fresh.select("seq", "op"), "seq")
        stale_out = stale.select("seq", "op").withColumn("accepted", F.lit(False)).withColumn(
            "reason", F.lit("stale_change")
        )
        outcomes = result.outcomes
        for c in self.columns:
            if c not in stale_out.columns:
                stale_out = stale_out.withColumn(c, F.lit(None).cast(outcomes.schema[c].dataType))
        outcomes.select(*self.columns).unionByName(stale_out.select(*self.columns)).write.mode("overwrite").parquet(
            f"{base}/outcomes/batch={batch_id}"
        )
        result.release()
        new_last = (
            last.unionByName(fresh.groupBy(*self.key).agg(F.max("seq").alias("last_seq")))
            .groupBy(*self.key)
            .agg(F.max("last_seq").alias("last_seq"))
        )
        new_last.write.mode("overwrite").parquet(f"{base}/last_seq/batch={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch long").write.mode("append").parquet(f"{base}/commits")

    def run(self, feed_dir: str) -> DataFrame:
        writer = unique_feed(read_feed_stream(self.spark, feed_dir)).writeStream.foreachBatch(self)
        with state_settings(self.spark):
            q = writer.option("checkpointLocation", f"{self.out}/_checkpoint").trigger(availableNow=True).start()
        run_to_end(q)
        return self.outcomes()

    def outcomes(self) -> DataFrame:
        """Final outcome per seq: the latest batch that decided it."""
        from pyspark.sql import Window

        all_out = self.spark.read.parquet(f"{self.out}/outcomes")
        w = Window.partitionBy("seq").orderBy(F.col("batch").desc())
        return (
            all_out.withColumn("_r", F.row_number().over(w))
            .filter("_r = 1")
            .select(*self.columns)
        )

    def latest_table(self) -> DataFrame:
        rows, last = self._state(self.spark.read.parquet(f"{self.out}/commits").agg(F.max("batch")).first()[0])
        return self.initial.join(last, self.key, "left_anti").unionByName(rows)
