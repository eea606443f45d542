"""Change rules over a stream, with the state of each key kept by Spark.

Every line or complaint that was changed has its current row in the state
store; the others stay in their table until a change names them.  State, progress
and the files of outcomes share one checkpoint: a run that stops anywhere is
resumed without losing or repeating a change.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from stallbook.streaming.feed_stream import run_to_end, state_settings


class ChangeRule(StatefulProcessor):
    """Applies one key's changes in ``seq`` order to its row.

    ``step`` maps the row (a dict, or None) and a change to an outcome and the
    new row.  Changes bring the row as it was before the first of them in
    ``stored``.  A copy of a change that was seen before gives nothing; any other
    change that comes after a later one of its key is refused as
    'stale_change'.
    """

    def __init__(self, step: Callable, row: T.StructType, outcome: list[str]):
        self.step, self.schema, self.outcome = step, row, outcome
        self.fields = row.fieldNames()
        # Spark also loads the rule in a process that lacks the session's added files, so it is sent whole.
        for module in {__name__, step.__module__}:
            cloudpickle.register_pickle_by_value(sys.modules[module])

    def init(self, handle) -> None:
        there = T.StructField("there", T.BooleanType())
        last = T.StructField("last_seq", T.LongType())
        self.row = handle.getValueState("row", T.StructType([there, last, *self.schema.fields]))
        self.seen = handle.getMapState("seen", T.StructType([T.StructField("seq", T.LongType())]), T.StructType([there]))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        changes = sorted((r.asDict() for r in rows), key=lambda r: r["seq"])
        last, row = None, changes[0]["stored"]
        if self.row.exists():
            there, last, *values = self.row.get()
            row = dict(zip(self.fields, values, strict=True)) if there else None
        changed = False
        for change in changes:
            seq = change["seq"]
            if self.seen.containsKey((seq,)):
                continue
            self.seen.updateValue((seq,), (True,))
            if last is not None and seq < last:
                found = {"seq": seq, "accepted": False, "reason": "stale_change", "complaint_id": change.get("complaint_id")}
            else:
                found, row = self.step(row, change)
                last, changed = seq, True
            found["op"] = change["op"]
            yield Row(**{c: found.get(c) for c in self.outcome})
        if changed:
            self.row.update((row is not None, last, *[(row or {}).get(f) for f in self.fields]))

    def close(self) -> None:
        pass


def decide(changes: DataFrame, initial: DataFrame, key: list[str], step: Callable, outcome: str, out_dir: str, one_batch: bool = False) -> DataFrame:
    """Streams ``changes`` through ``step``, and returns all outcomes written so far.

    ``initial`` has one row per key that exists before the first change, and
    must be the same in every run with this folder;
    ``outcome`` names the columns to write.  Runs until no changes are left,
    or for one micro-batch only.  The next run with this folder goes on there.
    """
    fields = T.StructType.fromDDL(outcome)
    stored = initial.select(*key, F.struct(*initial.columns).alias("stored"))
    found = changes.join(stored, key, "left").groupBy(*key).transformWithState(
        ChangeRule(step, initial.schema, fields.fieldNames()), fields, "Append", "None"
    )
    writer = found.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoint")
    if one_batch:
        # The second micro-batch would start a day later.
        with state_settings(changes.sparkSession):
            query = writer.trigger(processingTime="1 day").start(f"{out_dir}/outcomes")
        while query.isActive and query.lastProgress is None:
            time.sleep(0.1)
        query.stop()
    else:
        with state_settings(changes.sparkSession):
            query = writer.trigger(availableNow=True).start(f"{out_dir}/outcomes")
    run_to_end(query)
    return changes.sparkSession.read.schema(fields).parquet(f"{out_dir}/outcomes")
