"""Benchmark passages in training documents, by a positional inverted index.

The index lists, for a term, every document and position where it stands.
Only terms that can decide a search are listed: of each benchmark window, the
two that are rarest in the documents.  Their lists, shifted by the terms'
places in the window, are intersected, and what is left is compared with the
texts' own words.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.session import stored

#: Words of ASCII letters and digits and of anything beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str = "text") -> Column:
    """The words of a text with ASCII capitals made small; none for a null text."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(small, F.lit("")), _BETWEEN_WORDS), "")


def windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``phrase`` for each run of ``size`` words; a shorter item is one phrase."""
    found = items.select("item_id", words().alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (size - 1), F.lit(1)))
    return found.select("item_id", F.explode(F.transform(starts, lambda k: F.slice("w", k, size))).alias("phrase")).distinct()


def _tokens(docs: DataFrame) -> DataFrame:
    """Every word with its document and position.

    The outer form keeps Spark from cutting each text once more just to leave
    out documents without words.
    """
    found = docs.select(*_key(), words().alias("w"))
    return found.select("doc_id", "version", F.posexplode_outer("w").alias("position", "term"))


def _key() -> list[Column]:
    """What tells documents apart, even where ids repeat."""
    return [F.col("doc_id"), F.xxhash64("text").alias("version")]


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: ``term``, ``doc_id``, ``version`` and ``position`` (from 0) of each of ``terms``.

    ``version`` tells texts with the same id apart.
    """
    found = _tokens(docs).join(terms.select("term").distinct(), "term")
    return found.select("term", "doc_id", "version", "position")


def close_matches(index: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    """Places where both terms of ``pairs`` (``left``, ``right``) stand at most ``distance`` words apart."""
    side = {x: index.select("doc_id", "version", F.col("term").alias(x), F.col("position").alias(f"{x}_position")) for x in ("left", "right")}
    # Terms that are close fall into the same or the next stretch of that length.
    stretch = F.floor(F.col("left_position") / distance)
    left = side["left"].join(pairs.distinct(), "left").withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    right = side["right"].withColumn("stretch", F.floor(F.col("right_position") / distance))
    both = left.join(right, ["doc_id", "version", "right", "stretch"])
    near = F.abs(F.col("left_position") - F.col("right_position"))
    return both.where((near <= distance) & (near > 0)).select("doc_id", "version", "left", "right", "left_position", "right_position")


def phrase_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``start`` and ``phrase`` of each place where one of ``phrases`` stands whole."""
    phrases = phrases.select("phrase").distinct()
    terms = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    terms = terms.groupBy("phrase", "term").agg(F.min("offset").alias("offset"))
    terms = stored(terms, "leaks")
    # Counted first, so that a frequent word is one row per task and not one per place.
    count = _tokens(docs).groupBy("term").count().join(terms.select("term").distinct(), "term", "semi")
    # A phrase with a term that no document has can't occur; its other terms needn't be listed.
    ranked = terms.join(stored(count, "leaks"), "term", "left")
    ranked = ranked.groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset"))).alias("ranked")
    )
    ranked = ranked.where(F.col("ranked")[0]["count"] > 0)
    rarest = stored(
        ranked.select(
            "phrase",
            F.col("ranked")[0]["term"].alias("term"),
            F.col("ranked")[0]["offset"].alias("offset"),
            F.get("ranked", F.lit(1))["term"].alias("next_term"),
            F.get("ranked", F.lit(1))["offset"].alias("next_offset"),
        ),
        "leaks",
    )
    listed = rarest.select("term").union(rarest.select("next_term").where("next_term is not null")).distinct()
    index = stored(postings(docs, stored(listed, "leaks")), "leaks")

    found = index.join(rarest, "term").withColumn("start", F.col("position") - F.col("offset")).where("start >= 0")
    # A struct makes null ids equal to each other.
    beside = index.select(
        F.struct("doc_id").alias("id"), "version", F.col("term").alias("next_term"), F.col("position").alias("next_position")
    )
    found = found.withColumns({"id": F.struct("doc_id"), "next_position": F.col("start") + F.col("next_offset")})
    pairs = found.where("next_term is not null").join(beside, ["id", "version", "next_term", "next_position"], "semi")
    found = pairs.unionByName(found.where("next_term is null"))
    # The words are fetched only now, once for all places of a text.
    places = found.groupBy("id", "version").agg(F.collect_set(F.struct("start", "phrase")).alias("places"))
    texts = docs.select(*_key(), F.struct("doc_id").alias("id"), "text").join(stored(places, "leaks"), ["id", "version"])
    texts = texts.select("doc_id", "version", "places", F.explode(F.array(words())).alias("w"))
    there = F.filter("places", lambda p: F.slice("w", p["start"] + 1, F.size(p["phrase"])) == p["phrase"])
    return texts.select("doc_id", "version", F.explode(there).alias("place")).select("doc_id", "version", "place.*").distinct()


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """For each row of ``docs``, how many of its words lie in benchmark windows, and of which items.

    Returns ``doc_id``, ``version``, ``n_words``, ``n_hit``, ``n_items``,
    ``item_ids`` (as sorted strings) and ``contaminated``.  Null texts and
    items have no words; items with the same id count as one, and a null item
    id counts as an empty one.
    """
    passages = stored(windows(items, size), "leaks")
    matches = stored(phrase_matches(docs, passages), "leaks")
    covered = matches.select("doc_id", "version", F.explode(F.sequence("start", F.col("start") + F.size("phrase") - 1)).alias("position"))
    hits = covered.distinct().groupBy("doc_id", "version").agg(F.count("*").alias("n_hit"))
    named = matches.join(passages, "phrase").select("doc_id", "version", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"))
    named = named.distinct().groupBy("doc_id", "version").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    hits, named = (x.withColumn("id", F.struct("doc_id")).drop("doc_id") for x in (hits, named))
    found = stored(hits.join(named, ["id", "version"]), "leaks")
    out = docs.select(*_key(), F.size(words()).cast("bigint").alias("n_words")).withColumn("id", F.struct("doc_id"))
    out = out.join(found, ["id", "version"], "left")
    return out.select(
        "doc_id", "version", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Checks every document for windows of ten words of the benchmark's items."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("item_ids", ","), 256)).drop("version", "item_ids")
