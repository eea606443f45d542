"""Conform text-typed extracts to a declared schema.

Columns are matched by name ignoring case, extra columns are dropped and
missing ones become NULL.  Conversions are exact: dates from
year-month-day text (one-digit month or day allowed), integers from digits
with an optional sign.  A value that is present but does not convert
becomes NULL and its column is named in ``bad_columns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallbook.sources.tables import SCHEMAS

_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_INT_TEXT = r"^[+-]?[0-9]+$"


def convert(text: Column, dtype: T.DataType) -> Column:
    """Exact conversion of ``text`` to ``dtype``; NULL when it does not convert."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE_TEXT), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-M-d"))))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(_INT_TEXT), text.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.try_cast(dtype))
    return text.try_cast(dtype)


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` (any column order and case, values as text) in the declared
    schema of ``table`` plus ``bad_columns``."""
    by_lower = {c.lower(): c for c in df.columns}
    out, bad = [], []
    for f in SCHEMAS[table].fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f"`{src}`").cast("string")
        value = convert(text, f.dataType)
        out.append(value.alias(f.name))
        bad.append(F.when(text.isNotNull() & value.isNull(), F.lit(f.name)))
    flags = F.array_sort(F.array_compact(F.array(*bad))) if bad else F.array().cast("array<string>")
    return df.select(*out, flags.alias("bad_columns"))


def read_text_table(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read text-typed parquet files (each with its own columns) and conform them.

    Every file is read with an explicit all-string schema built from its own
    header, so nothing is inferred; files are conformed one by one and then
    unioned by the declared columns.
    """
    frames = []
    for p in paths:
        cols = spark.read.parquet(p).columns
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
        frames.append(conform(spark.read.schema(schema).parquet(p), table))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
