"""Cleans a corpus for training, stage by stage.

Each stage works on all documents that the one before it kept, and is written
before the next one starts.  ``run`` applies them to ``documents`` in a folder
of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm import bpe, leaks, minhash, repeats, toxicity
from stallbook.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out texts whose toxicity score is one half or more."""
    model = toxicity.fit(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return toxicity.with_score(docs, model, "__score").where("__score < 0.5").drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one row of each group of similar texts, the one with the smallest id.

    Rows are told apart by id and text, as ids may be missing or repeat; a
    missing id comes last.  Texts without words all stay.
    """
    found = minhash.near_duplicates(docs).where("group is not null")
    texts = found.groupBy("group", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "version").alias("__key")).agg(F.count("*").alias("n"))
    texts = stored(texts, "corpus")
    first = texts.groupBy("group").agg(F.min("__key").alias("__key"))
    marked = texts.join(first.withColumn("first", F.lit(True)), ["group", "__key"], "left")
    keyed = docs.withColumn("__key", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.xxhash64("text").alias("version")))
    rest = keyed.join(marked.where("first is null or n > 1").select("__key"), "__key", "anti").select(*docs.columns)
    # Of several rows with the id and text that stay, one is taken.
    repeated = keyed.join(marked.where("first and n > 1").select("__key"), "__key", "semi")
    one = repeated.groupBy("__key").agg(F.min(F.struct(*docs.columns)).alias("__row"))
    return rest.unionByName(one.select("__row.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cuts strings of 200 bytes that occur again out of the texts; ``n_chars`` follows."""
    rest = repeats.without_repeats(docs)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents that hold a window of ten words of a benchmark item."""
    found = leaks.contamination(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    bad = found.where("contaminated").select(F.struct("doc_id").alias("__id"), F.col("version").alias("__version")).distinct()
    docs = docs.withColumns({"__id": F.struct("doc_id"), "__version": F.xxhash64("text")})
    return docs.join(bad, ["__id", "__version"], "anti").drop("__id", "__version")


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Adds the token ids of each text, and whether they decode to it."""
    found = bpe.with_checked_tokens(docs, bpe.default_vocabulary())
    return found.withColumn("n_tokens", F.size("tokens").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "corpus")
    return docs
