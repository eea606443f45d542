"""Near-duplicate documents by HyperMinHash registers.

A document is its set of word shingles.  Hashes of shingles are dealt to 128
buckets, and each bucket keeps its smallest hash in 16 bits: the number of
leading zeros and ten bits after the first one.  Bands of four registers give
candidates, the share of equal registers, corrected for chance, drops poor
ones, and the full sets of the rest are compared.  Documents with equal sets
count as one from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stallbook.llm.batches import LOWER, mixed, pieces, word_hashes, words
from stallbook.llm.components import components
from stallbook.session import stored

BUCKETS, BAND, MANTISSA = 128, 4, 10
_REST = 57  # bits of a hash below those that choose its bucket
_BLOCK_BYTES, _BLOCK_SETS, _COLUMNS = 4 << 20, 600, 4096

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
#: The buckets that an empty one borrows from, in order.
_LENDERS = np.stack([np.random.default_rng(k).permutation(BUCKETS) for k in range(BUCKETS)])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's different shingles, and where each text's begin.

    Words are runs without ASCII white space, with ASCII capitals made small.
    A text of fewer than ``width`` words is one shingle, one without words none.
    """
    found, sizes = [np.zeros(0, np.uint64)], []
    for piece in pieces(texts):
        starts, ends, cuts = words(piece, _BLANK)
        word = word_hashes(LOWER[piece.data], starts, ends)
        last = np.repeat(cuts[1:], np.diff(cuts))
        at = np.arange(len(word))
        whole = np.flatnonzero((at + width <= last) | (at == np.repeat(cuts[:-1], np.diff(cuts))))
        shingle = np.zeros(len(whole), np.uint64)
        for k in range(width):
            there = whole + k < last[whole]
            shingle = shingle * np.uint64(0x2545F4914F6CDD1D) + np.where(there, word[np.minimum(whole + k, len(word) - 1)], np.uint64(k + 1))
        shingle, cuts = mixed(shingle), np.searchsorted(whole, cuts)
        each = [np.unique(shingle[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        found += each
        sizes += [len(x) for x in each]
    return np.concatenate(found), np.append(0, np.cumsum(sizes)).astype(np.int64)


def registers(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers per set; an empty set has zeros."""
    out, full = np.zeros((len(ends) - 1, BUCKETS), np.uint16), np.zeros((len(ends) - 1, BUCKETS), bool)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    bucket = (shingles >> np.uint64(_REST)).astype(np.int64)
    # Hashes are in order, so the first of each bucket is its smallest.
    first = np.flatnonzero(np.diff(row * BUCKETS + bucket, prepend=-1))
    part, size = np.frexp((shingles[first] & np.uint64((1 << _REST) - 1)).astype(np.float64))
    digits = np.maximum((part * 2 - 1) * (1 << MANTISSA), 0).astype(np.int64)
    out[row[first], bucket[first]] = np.minimum(_REST - np.minimum(size, _REST), 63) << MANTISSA | digits
    full[row[first], bucket[first]] = True
    own = out.copy()
    lacking, bucket = np.nonzero(~full & full.any(1, keepdims=True))
    for turn in range(BUCKETS):
        lender = _LENDERS[bucket, turn]
        ready = full[lacking, lender]
        out[lacking[ready], bucket[ready]] = own[lacking[ready], lender[ready]]
        lacking, bucket = lacking[~ready], bucket[~ready]
        if not len(lacking):
            break
    return out


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())


def _same(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each set, alike for equal sets."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D))))
    return mixed(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)


def _sketch(width: int):
    @F.arrow_udf("struct<n_shingles:bigint,same:bigint,registers:binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingles, ends = shingle_sets(texts, width)
        same = _same(shingles, ends)
        rows = _binary(registers(shingles, ends), np.arange(len(texts) + 1) * 2 * BUCKETS)
        size = np.diff(ends)
        return pa.StructArray.from_arrays([pa.array(size), pa.array(same, mask=size == 0), rows], ["n_shingles", "same", "registers"])

    return sketch


def _set(width: int):
    @F.arrow_udf("struct<same:bigint,set:binary>")
    def hashes(texts: pa.Array) -> pa.Array:
        shingles, ends = shingle_sets(texts, width)
        return pa.StructArray.from_arrays([pa.array(_same(shingles, ends)), _binary(shingles, ends * 8)], ["same", "set"])

    return hashes


def estimate(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the equal ones that chance alone gives sets of such sizes."""
    scale = 0.5 ** np.arange(_REST)
    load = [np.exp(-n[:, None] / BUCKETS * scale / 2) - np.exp(-n[:, None] / BUCKETS * scale) for n in sizes]
    chance = (load[0] * load[1]).sum(1) / (1 << MANTISSA)
    return ((left == right).mean(1) - chance) / (1 - chance)


def _promising(threshold: float):
    @F.arrow_udf("boolean")
    def promising(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, BUCKETS) for x in (a, b))
        sizes = np.stack([size_a.to_numpy(), size_b.to_numpy()]).astype(float)
        # Five standard errors below the threshold; a small set fills few buckets of its own.
        used = BUCKETS * (1 - np.exp(-sizes.min(0) / BUCKETS))
        slack = 5 * np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1))
        return pa.array(estimate(left, right, sizes) >= threshold - slack)

    return promising


@F.arrow_udf(LongType())
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """The number of hashes that two sorted sets have in common."""
    pairs = zip(a, b, strict=True)
    sets = ((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in pairs)
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets], pa.int64())


def _drawn_links(members: DataFrame, kinds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of a band and the one drawn for it."""
    pairs = members.where("same <> drawn").select(F.least("same", "drawn").alias("a"), F.greatest("same", "drawn").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(kinds.select(F.col("same").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("registers").alias(f"r_{side}")), side)
    pairs = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    pairs = stored(pairs.where(_promising(percent / 100)("r_a", "r_b", "n_a", "n_b")).drop("r_a", "r_b"), "near-duplicates")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("same").alias(side), F.col("set").alias(f"set_{side}")), side)
    pairs = pairs.withColumn("common", _shared("set_a", "set_b"))
    return pairs.where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).select("a", "b")


def _compare(percent: int):
    """Similar sets within a block or between two, as links to the smallest of each group."""

    def compare(table: pa.Table) -> pa.Table:
        node, part = table["same"].to_numpy(), table["part"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["set"]]
        size = np.array([len(x) for x in sets])
        row = np.repeat(np.arange(len(sets)), size)
        _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # A shingle of one set only is common to none.
        several = times > 1
        row, shingle = row[several[shingle]], (np.cumsum(several) - 1)[shingle[several[shingle]]]
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        common = np.zeros((len(left), len(right)), np.float32)
        order = np.argsort(shingle, kind="stable")
        row, shingle = row[order], shingle[order]
        for first in range(0, int(several.sum()), _COLUMNS):
            a, b = np.searchsorted(shingle, [first, first + _COLUMNS])
            has = np.zeros((len(sets), _COLUMNS), np.float32)
            has[row[a:b], shingle[a:b] - first] = 1
            common += has[left] @ has[right].T
        close = common * 100 >= (size[left][:, None] + size[right][None, :] - common) * percent
        root = node.copy()
        while True:
            before = root.copy()
            for x, y, near in ((left, right, close), (right, left, close.T)):
                if len(x) and len(y):
                    root[x] = np.minimum(root[x], np.where(near, root[y][None, :], np.iinfo(np.int64).max).min(1))
            if (before == root).all():
                break
        return pa.table({"a": node[root != node], "b": root[root != node]})

    return compare


def _links_apart(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within bands whose members are not all in one group yet.

    A band's sets are dealt to blocks, and every two blocks meet in one task,
    so no task holds more than two blocks and no pair becomes a row.
    """
    named = members.join(groups.toDF("same", "group"), "same", "left").withColumn("group", F.coalesce("group", "same"))
    apart = named.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.bit_xor(F.xxhash64("same")).alias("members"))
    # Bands with the same members would give the same links.
    apart = apart.where("low <> high").groupBy("members").agg(F.min("band").alias("band")).select("band")
    places = stored(named.join(apart, "band").select("band", "same").join(sets, "same"), "near-duplicates")
    size = F.greatest(F.sum(F.octet_length("set")) / _BLOCK_BYTES, F.count("*") / _BLOCK_SETS)
    blocks = places.groupBy("band").agg(F.ceil(size).cast("int").alias("blocks"))
    places = places.join(blocks, "band").withColumn("part", F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int"))
    places = places.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    places = places.select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "same", "set")
    return places.groupBy("band", "low", "high").applyInArrow(_compare(percent), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups the rows of ``docs`` (``doc_id``, ``text``) by similar texts.

    Returns ``doc_id``, ``version`` (which tells texts with the same id apart),
    ``n_shingles``, ``group`` (equal for all rows of a group),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (the
    row has that id).  Two sets are linked if they share at least ``percent``
    of their union.  Null texts and texts without words have no shingle and no
    group, and stand alone; repeated rows each get the result of their text.

    Candidates that share a band are first compared with one row that the band
    draws by lot, which joins large groups with few comparisons.  In bands whose
    rows are still apart, all are then compared with each other in blocks, so
    no candidate pair is left out.
    """
    version = F.xxhash64("text").alias("version")
    found = docs.select("doc_id", version, _sketch(width)("text").alias("sketch")).select("doc_id", "version", "sketch.*")
    found = stored(found, "near-duplicates")
    kinds = found.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.struct("doc_id", "version")).alias("id"),
        F.max("n_shingles").alias("n_shingles"),
        F.max("registers").alias("registers"),
    )
    kinds = stored(kinds, "near-duplicates")
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1)),
        lambda k: F.xxhash64(k, F.col("registers").substr(k * (2 * BAND) + 1, F.lit(2 * BAND))),
    )
    bands = kinds.select(F.explode(bands).alias("band"), "same")
    drawn = bands.groupBy("band").agg(F.count("*").alias("n"), F.min_by("same", F.xxhash64("band", "same")).alias("drawn"))
    members = stored(bands.join(drawn.where("n > 1"), "band").select("band", "same", "drawn"), "near-duplicates")
    wanted = members.select("same").distinct().join(kinds.select("same", "id"), "same")
    texts = docs.select(F.struct("doc_id", version).alias("id"), "text").join(wanted, "id").select("same", _set(width)("text").alias("found"))
    sets = stored(texts.where("found.same = same").select("same", "found.set").dropDuplicates(["same"]), "near-duplicates")
    links = stored(_drawn_links(members, kinds, sets, percent), "near-duplicates")
    more = stored(_links_apart(members, components(links), sets, percent), "near-duplicates")
    groups = components(links.union(more))

    named = kinds.select("same", "doc_id").join(groups.toDF("same", "group"), "same", "left")
    named = named.withColumn("group", F.coalesce("group", "same"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "group").select("same", "group", "component_id")
    out = found.select("doc_id", "version", "n_shingles", "same").join(named, "same", "left")
    out = out.withColumn("component_id", F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "version", "n_shingles", "group", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups over all documents, by shingles of four words."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, width=4).drop("version", "group")
