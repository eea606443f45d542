"""Near-duplicate vectors by a forest of random projections.

Each tree splits the vectors again and again at the median of a random
direction.  Vectors near a border go to both sides, so close ones rarely part.
All pairs within a leaf are compared; over several trees nearly every close
pair meets at least once.  Trees are split until their leaves are small, so
the number of vectors in a leaf doesn't grow with the table.  A few levels are
fitted at a time, each leaf on a bounded sample of its own vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.components import components
from stallbook.session import stored

#: Vectors in a leaf; what can't be split further is compared in blocks of this many.
LEAF = 1500

_LEVELS = 6  # fitted at a time
_NODES = 2**_LEVELS - 1
_OPEN, _SETTLED = -1, -2  # ends of a tree that may be split further, and that may not


def _directions(size: int) -> np.ndarray:
    """The random directions that all trees choose from."""
    drawn = np.random.default_rng(5).normal(size=(256, size))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def _margin(cosine: float, size: int) -> float:
    """How far beyond a border vectors are still taken along: a third of how much close ones differ there."""
    return 0.3 * float(np.sqrt((2 - 2 * cosine) / max(size, 1)))


def _fit(cosine: float, leaf: int):
    """The next levels of one leaf's tree: per node a direction, or how the tree ends there, and a border."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        code, count = (table[c][0].as_py() for c in ("code", "count"))
        units = _units(table["vector"].combine_chunks())
        directions, margin = _directions(units.shape[1]), _margin(cosine, units.shape[1])
        rng = np.random.default_rng(code % 2**63)
        picks, borders = np.full(_NODES, _OPEN, np.int32), np.zeros(_NODES)
        members = {0: np.arange(len(units))}
        for node in range(_NODES):
            here = members.pop(node, None)
            if here is None or len(here) * count <= leaf * len(units):
                continue
            tried = rng.choice(len(directions), 16, replace=False)
            side = units[here] @ directions[tried].T
            middle = np.median(side, axis=0)
            side -= middle
            both = (np.abs(side) <= margin).mean(0)
            best = both.argmin()
            # With more vectors on both sides, the halves would take as many comparisons as the whole.
            if both[best] > 0.4:
                picks[node] = _SETTLED
                continue
            picks[node], borders[node] = tried[best], middle[best]
            members[2 * node + 1] = here[side[:, best] <= margin]
            members[2 * node + 2] = here[side[:, best] > -margin]
        return pa.table({"code": [code], "picks": [picks], "borders": [borders]})

    return fit


def _walk(cosine: float):
    """The ends that each vector reaches in its tree; those of settled nodes are negative."""

    @F.arrow_udf("array<int>")
    def walk(vectors: pa.Array, picks: pa.Array, borders: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        units = _units(vectors)
        directions, margin = _directions(units.shape[1]), _margin(cosine, units.shape[1])
        picks, borders = (x.flatten().to_numpy().reshape(len(units), _NODES) for x in (picks, borders))
        row, node = np.arange(len(units)), np.zeros(len(units), np.int64)
        rows, ends = [], []
        for level in range(_LEVELS + 1):
            pick = picks[row, node] if level < _LEVELS else np.full(len(row), _OPEN)
            end = pick < 0
            rows.append(row[end])
            ends.append(np.where(pick == _SETTLED, -1 - node, node)[end])
            row, node, pick = row[~end], node[~end], pick[~end]
            if not len(row):
                break
            side = np.einsum("ij,ij->i", units[row], directions[pick]) - borders[row, node]
            left, right = side <= margin, side > -margin
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        rows, ends = np.concatenate(rows), np.concatenate(ends).astype(np.int32)
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(units) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ends[order]))

    return walk


def leaves(kinds: DataFrame, cosine: float, trees: int, leaf: int = LEAF, max_sample: int = 20_000) -> DataFrame:
    """``node`` and ``code`` of every leaf that each of ``kinds`` (``node``, ``vector``) has a place in.

    Each step fits up to six levels of every tree that still has more than
    ``leaf`` vectors in a leaf, on about ``max_sample`` vectors of that leaf.
    """
    vectors = kinds.select("node", "vector")
    roots = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(trees).cast("bigint")))
    places = kinds.select("node", roots.alias("code"), F.lit(True).alias("open"))
    while True:
        large = stored(places.where("open").groupBy("code").count().where(F.col("count") > leaf), "leaves")
        if large.isEmpty():
            return places.select("node", "code")
        split = places.where("open").join(large, "code")
        drawn = F.pmod(F.xxhash64("code", "node"), F.lit(1 << 30)).cast("double") * F.col("count") < float(max_sample << 30)
        sample = split.where(drawn).join(vectors, "node").select("code", "count", "vector")
        fits = stored(sample.groupBy("code").applyInArrow(_fit(cosine, leaf), "code bigint, picks array<int>, borders array<double>"), "leaves")
        ends = split.join(vectors, "node").join(fits, "code").select("node", "code", F.explode(_walk(cosine)("vector", "picks", "borders")).alias("end"))
        ends = ends.select("node", F.xxhash64("code", "end").alias("code"), (F.col("end") >= 0).alias("open"))
        rest = places.join(large, "code", "anti").select("node", "code", F.lit(False).alias("open"))
        places = stored(rest.unionByName(ends), "leaves")


def _units(column: pa.Array) -> np.ndarray:
    """A batch's vectors, all of one length, scaled to length one."""
    values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compare(cosine: float):
    """Links within a block or between two blocks of a leaf.

    A pair that shares several leaves is counted in the first of them.  Groups
    are returned as links to their smallest member, not as pairs.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
        code, low, high = (table[c][0].as_py() for c in ("code", "low", "high"))
        units = _units(table["vector"].combine_chunks())
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        close = units[left] @ units[right].T >= cosine
        close &= node[left][:, None] != node[right][None, :]
        lists = table["codes"].combine_chunks()
        row = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
        codes = lists.flatten().to_numpy()
        earlier = codes < code
        _, column = np.unique(codes[earlier], return_inverse=True)
        met = np.zeros((len(table), int(column.max()) + 1 if len(column) else 1), np.float32)
        met[row[earlier], column] = 1
        fresh = close & (met[left] @ met[right].T == 0)
        links = np.zeros(len(table), np.int64)
        links[left] += fresh @ copies[right]
        if low != high:
            links[right] += copies[left] @ fresh
        # Smallest member of each group, handed on along the links until nothing changes.
        root = node.copy()
        while True:
            before = root.copy()
            for a, b, near in ((left, right, close), (right, left, close.T)):
                if len(b):
                    root[a] = np.minimum(root[a], np.where(near, root[b][None, :], np.iinfo(np.int64).max).min(1))
            if (before == root).all():
                break
        some = (links > 0) | (root != node)
        return pa.table({"node": node[some], "links": links[some], "root": root[some]})

    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.95, trees: int = 6, leaf: int = LEAF) -> DataFrame:
    """Links the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    reachable) and ``kept`` (the row has that id).  Null and zero vectors and
    those with null or non-finite components link with nothing; vectors of
    different lengths are never linked.  Equal vectors are one row until the
    end, so copies cost no comparisons, and repeated rows link with each other.
    """
    real = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(real, F.transform("embedding", lambda x: x.cast("double") + 0.0)).alias("vector"))
    kinds = rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    kinds = stored(kinds.withColumn("node", F.xxhash64("vector")), "vectors")
    linked = None
    for size in sorted(r[0] for r in kinds.select(F.size("vector")).distinct().collect()):
        found = _links(kinds.where(F.size("vector") == size), cosine, trees, leaf)
        linked = found if linked is None else linked.union(found)
    if linked is None:
        alone = F.col("vec_id")
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    linked = stored(linked, "vectors")

    groups = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    sums = linked.groupBy("node").agg(F.sum("links").alias("links"))
    named = kinds.join(sums, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec_id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("node")).join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(kinds: DataFrame, cosine: float, trees: int, leaf: int) -> DataFrame:
    codes = leaves(kinds, cosine, trees, leaf).groupBy("node").agg(F.collect_list("code").alias("codes"))
    placed = stored(kinds.select("node", "copies", "vector").join(codes, "node"), "vectors")
    places = placed.withColumn("code", F.explode("codes"))
    # A leaf of several blocks is compared block by block, so no task holds more than two of them.
    blocks = places.groupBy("code").agg(F.ceil(F.count("*") / leaf).cast("int").alias("blocks"))
    places = places.join(blocks, "code").withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    places = places.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    places = places.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    groups = places.select("code", "low", "high", "part", "node", "copies", "vector", "codes").groupBy("code", "low", "high")
    return groups.applyInArrow(_compare(cosine), "node bigint, links bigint, root bigint")


def vector_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
