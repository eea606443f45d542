"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task compares with each other, about.
ROWS_PER_TASK = 500_000

#: Most rows of a digest of keys, of 64 marks each, so that it fits in every task.
DIGEST_ROWS = 1 << 19


def as_date(v) -> Column:
    """A date parameter as a literal column; Columns pass through."""
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        v = dt.date.fromisoformat(v)
    return F.lit(v)


def as_value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def distinct_rows(df: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Drop exact repeated rows.

    With ``cluster_by`` the rows are first hash-partitioned on those columns
    and deduplicated inside that partitioning, so a following join or
    aggregation on the same columns needs no second shuffle.  Only pass keys
    that are not hot; a hot key would put its rows in one task.  The number
    of partitions grows with the rows, as a task holds all of its own.
    """
    if cluster_by:
        parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_TASK + 1)
        return df.repartition(parts, *cluster_by).distinct()
    return df.distinct()


def split_by_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` whose ``on`` ``keys`` may hold, and those whose ``on`` it surely lacks.

    Every task gets a bounded digest of the keys, so no row is shuffled to
    tell.  The first part has all rows with such a key and some others: join
    it with the keys for an exact answer.
    """

    def place(columns: list[Column]) -> tuple[Column, Column]:
        code = F.xxhash64(*columns)
        return F.pmod(F.shiftright(code, 6), F.lit(DIGEST_ROWS)), F.pmod(code, F.lit(64)).cast("int")

    row, mark = place([F.col(c).try_cast(table.schema[c].dataType) for c in on])
    marks = keys.select(row.alias("_row"), F.call_function("shiftleft", F.lit(1).cast("bigint"), mark).alias("_mark"))
    digest = marks.groupBy("_row").agg(F.bit_or("_mark").alias("_marks"))
    row, mark = place([F.col(c) for c in on])
    looked_up = table.withColumn("_row", row).join(F.broadcast(digest), "_row", "left")
    may = F.coalesce(F.call_function("getbit", "_marks", mark) == 1, F.lit(False))
    return looked_up.where(may).select(*table.columns), looked_up.where(~may).select(*table.columns)


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per order: repeated order rows are exact copies of one another."""
    return orders.dropDuplicates(["order_id"])


def sql_mean(total: str, count: str, scale: int = 0) -> str:
    """DuckDB text for an exact mean rounded half away from zero to 2 places."""
    unit = 10**scale
    t = f"CAST({total} AS HUGEINT)" if scale == 0 else f"CAST(({total}) * {unit} AS HUGEINT)"
    n = f"CAST({count} AS HUGEINT)"
    q = f"((200 * abs({t}) + {n} * {unit}) // (2 * {unit} * {n}))"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({t}) * {q} AS DECIMAL(18,0)) * 0.01"
        f" AS DECIMAL(10,2)) END"
    )
