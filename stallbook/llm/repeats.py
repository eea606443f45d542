"""Exact repeats of long byte strings across documents, by a run-length index.

Strings of ``length`` bytes are first brought together: each goes to the key of
its smallest inner fingerprint, and neighbours with the same key travel as one
stretch.  Equal strings have equal keys, so only keys that occur again can hide
a repeat.  Of these, each different stretch enters an index once, with its
count.  The index sorts the suffixes of its stretches, keeps their
Burrows-Wheeler transform as runs with samples at the runs' edges, and streams
the length of every position's longest match from those samples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.batches import Piece, mixed, pieces, power, prefix_sums, span_hashes
from stallbook.session import stored

_INNER = 32  # bytes of an inner fingerprint, at first
_LONGEST = 256  # strings in a stretch
_INDEX_BYTES = 1 << 20
#: Keys with more different stretches are split by longer fingerprints.
_CROWDED = 4096


def stretches(piece: Piece, length: int, inner: int = _INNER) -> tuple[np.ndarray, ...]:
    """Key, content hash, first byte, number of strings and looseness of each stretch of a piece.

    A stretch is loose if its key's fingerprint stands in it more than once,
    as in periodic text; only then can it repeat a string by itself.
    """
    n = len(piece.data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    inner = min(inner, length)
    sums = prefix_sums(piece.data)
    prints = mixed((sums[inner:] - sums[:-inner]) * power("down", len(sums) - inner))
    wanted = length - inner + 1
    least = _sliding(np.minimum, prints, wanted)
    inside = np.ones(n, bool)
    ends = piece.ends[1:]
    for end in ends[(ends < len(piece.data))]:
        inside[max(end - length + 1, 0) : end] = False
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:n] != least[: n - 1])
    new[piece.ends[:-1][piece.ends[:-1] < n]] &= True
    at = np.arange(n)
    begun = np.maximum.accumulate(np.where(new, at, 0))
    new |= inside & ((at - begun) % _LONGEST == 0)
    starts = np.flatnonzero(new)
    stop = np.append(starts[1:], n)
    size = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else stop[:0]
    # Fingerprints that are some string's smallest, in order of value and place.
    widest = _sliding(np.maximum, np.pad(least, wanted - 1), wanted)
    place = np.flatnonzero(widest == prints)
    values, kind = np.unique(prints[place], return_inverse=True)
    known = np.sort(kind * len(prints) + place)
    second = np.searchsorted(known, np.searchsorted(values, least[starts]) * len(prints) + starts) + 1
    last = np.searchsorted(values, least[starts]) * len(prints) + starts + size + wanted - 1
    loose = np.append(known, np.iinfo(np.int64).max)[np.minimum(second, len(known))] < last
    return least[starts], span_hashes(sums, starts, starts + size - 1 + length), starts, size, loose


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours, by doubling the covered span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def repeated(contents: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Which strings of ``length`` bytes occur again in ``contents``: item, first and end of each run of starts."""
    text = np.frombuffer(b"".join(c + b"\0" for c in contents), np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(c) + 1 for c in contents])
    text[ends - 1] = 0
    n = len(text)

    # Suffixes in order: ranks by seven bytes, then by twice as many each time.
    padded = np.append(text, np.zeros(7, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(7):
        key = (key << 9) | padded[k : n + k]
    levels, span = [], 7
    while True:
        values, rank = np.unique(key, return_inverse=True)
        rank = np.append(rank + 1, 0)
        levels.append((span, rank))
        if len(values) == n:
            break
        key = rank[:n] * (n + 1) + rank[np.minimum(np.arange(n) + span, n)]
        span *= 2
    order = np.empty(n, np.int64)
    order[rank[:n] - 1] = np.arange(n)

    # The transform as runs; matches are measured only where a run begins.
    before = text[order - 1]
    begins = np.diff(before, prepend=-1) != 0
    # The text's first suffix has none before it, so nothing follows for it or from it.
    begins[np.minimum(rank[0] - 1 + np.arange(2), n - 1)] = True
    heads = np.flatnonzero(begins[1:]) + 1
    a, b = order[heads].copy(), order[heads - 1].copy()
    match = np.zeros(len(heads), np.int64)
    for span, rank in reversed(levels):
        while True:
            same = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]) & (a < n) & (b < n)
            if not same.any():
                break
            a[same] += span
            b[same] += span
            match[same] += span
    for _ in range(6):
        same = (a < n) & (b < n)
        same[same] = text[a[same]] == text[b[same]]
        a[same] += 1
        b[same] += 1
        match[same] += 1
        a[~same] = n
    # Inside a run, a match is one shorter than that of the byte before.
    reach = np.zeros(n, np.int64)
    reach[order[heads]] = match + order[heads]
    longest = (np.maximum.accumulate(reach) - np.arange(n))[order]
    longest[0] = 0
    again = np.zeros(n, bool)
    again[order] = (longest >= length) | (np.append(longest[1:], 0) >= length)

    item = np.searchsorted(ends, np.arange(n), "right")
    again &= np.arange(n) + length < ends[item]
    edge = np.diff(again.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    start = ends[item[first]] - np.array([len(c) + 1 for c in contents])[item[first]] if len(first) else first
    return zip(item[first].tolist(), (first - start).tolist(), (last - start).tolist(), strict=True)


_MARKS = "key bigint, content bigint, first int, last int"


def _find_stretches(length: int, inner: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                key, content, start, size, loose = stretches(piece, length, inner)
                row = np.searchsorted(piece.ends, start, "right") - 1
                at = pa.array(row + piece.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(at), batch["version"].take(at),
                        pa.array(key.view(np.int64)), pa.array(content.view(np.int64)),
                        pa.array((start - piece.ends[row]).astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(loose),
                    ],
                    ["doc_id", "version", "key", "content", "start", "size", "loose"],
                )

    return found


def _cut_out(length: int):
    """The bytes of the stretches that each text was chosen to supply."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"].cast(pa.binary()), batch["wanted"], strict=True):
                text, rows = text.as_py(), wanted.as_py()
                parts = [text[r["start"] : r["start"] + r["size"] - 1 + length] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["key"] for r in rows], pa.int64()), pa.array([r["content"] for r in rows], pa.int64()), pa.array(parts, pa.binary())],
                    ["key", "content", "bytes"],
                )

    return cut


def _search(length: int):
    """Indexes whole keys together, about a megabyte at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matches(rows):
            found = [(*rows[item][:2], first, last) for item, first, last in repeated([r[2] for r in rows], length)]
            columns = list(zip(*found, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "content", "first", "last"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("key", "content", "bytes")), strict=True):
                if size >= _INDEX_BYTES and row[0] != rows[-1][0]:
                    yield matches(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield matches(rows)

    return search


def repeats(docs: DataFrame, length: int = 200, crowded: int = _CROWDED) -> DataFrame:
    """``doc_id``, ``version`` and ``spans``: the bytes of each text covered by a string that occurs again.

    ``spans`` is a list of ``first`` and ``last`` (exclusive) bytes, not yet
    joined.  ``version`` is a hash of the text, so texts with the same id stay
    apart, while repeated rows are repeats of each other.  Null texts and
    texts shorter than ``length`` have none and are left out.
    """
    spans = _repeated_strings(docs, length, _INNER, crowded)
    return spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", (F.col("last") + (length - 1)).alias("last"))).alias("spans"))


def _repeated_strings(docs: DataFrame, length: int, inner: int, crowded: int) -> DataFrame:
    """``doc_id``, ``version``, ``first`` and ``last`` (exclusive) of runs of places where repeated strings start.

    A key that too many different stretches share is split: their bytes are
    searched like texts, by fingerprints of twice the length.  Once those are
    as long as the strings, a key stands for one string and has no more to split.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").where(F.octet_length("text") >= length)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_find_stretches(length, inner), f"doc_id {id_type}, version bigint, key bigint, content bigint, start int, size int, loose boolean")
    found = stored(found, "repeats")
    keys = found.groupBy("key").agg(
        F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("loose").alias("loose")
    )
    keys = stored(keys.where("n > 1 or loose").select("key", F.expr("n > 1 and low = high").alias("alike")), "repeats")
    shared = stored(found.drop("loose").join(keys, "key"), "repeats")

    # Stretches that occur again as a whole are repeats; the others may share a part.
    kinds = shared.where("not alike").groupBy("key", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "start", "size")).alias("at")
    )
    kinds = stored(kinds, "repeats")
    wanted = kinds.groupBy("at.doc_id", "at.version").agg(F.collect_list(F.struct("key", "content", "at.start", "at.size")).alias("wanted"))
    wanted = wanted.select(F.struct("doc_id").alias("id"), "version", "wanted")
    supply = texts.withColumn("id", F.struct("doc_id")).join(wanted, ["id", "version"]).dropDuplicates(["id", "version"])
    contents = stored(supply.select("text", "wanted").mapInArrow(_cut_out(length), "key bigint, content bigint, bytes binary"), "repeats")

    full = stored(kinds.groupBy("key").count().where(F.col("count") > crowded).select("key"), "repeats")
    if inner >= length or full.isEmpty():
        few, split = contents, None
    else:
        few, split = contents.join(full, "key", "anti"), contents.join(full, "key", "semi")
    marks = few.repartition("key").sortWithinPartitions("key").mapInArrow(_search(length), _MARKS)
    if split is not None:
        split = split.select(F.struct("key", "content").alias("doc_id"), F.col("bytes").alias("text"))
        marks = marks.unionByName(_repeated_strings(split, length, 2 * inner, crowded).select("doc_id.*", "first", "last"))
    marks = stored(marks, "repeats")

    whole = kinds.where("n > 1").select("key", "content", F.lit(0).alias("first"), F.col("at.size").alias("last"))
    parts = marks.join(kinds.where("n = 1").select("key", "content"), ["key", "content"], "semi").unionByName(whole)
    spans = shared.where("not alike").join(parts, ["key", "content"]).select("doc_id", "version", F.col("start") + F.col("first"), F.col("start") + F.col("last"))
    return spans.union(shared.where("alike").select("doc_id", "version", "start", F.col("start") + F.col("size"))).toDF("doc_id", "version", "first", "last")


def _kept(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[int, int, int, bytes]]:
    """Bytes, removed bytes, removed runs and what is left of each text."""
    for text, found in zip(texts.cast(pa.binary()), spans, strict=True):
        text = text.as_py() or b""
        if not found.is_valid:
            yield len(text), 0, 0, text
            continue
        first, last = (np.asarray(found.values.field(c)) for c in ("first", "last"))
        edge = np.zeros(len(text) + 1, np.int32)
        np.add.at(edge, first, 1)
        np.add.at(edge, last, -1)
        gone = np.cumsum(edge[:-1]) > 0
        runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        yield len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()


def with_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with the spans of ``repeats``, null where a text has none."""
    spans = stored(repeats(docs, length), "repeats").select(F.struct("doc_id").alias("__id"), F.col("version").alias("__version"), F.col("spans").alias("__spans"))
    docs = docs.withColumns({"__id": F.struct("doc_id"), "__version": F.xxhash64("text")})
    return docs.join(spans, ["__id", "__version"], "left").drop("__id", "__version")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with every repeated string cut from ``text``; characters cut in two are dropped."""

    @F.arrow_udf("string")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([kept.decode("utf-8", "ignore") for *_, kept in _kept(texts, spans)], pa.string())

    cut = with_spans(docs, length)
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(rest("text", "__spans"))
    return cut.withColumn("text", text).select(*docs.columns)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def summary(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [(*counts, hashlib.sha256(kept).hexdigest()) for *counts, kept in _kept(texts, spans)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )

    return with_spans(docs).select("doc_id", summary("text", "__spans").alias("s")).select("doc_id", "s.*")
