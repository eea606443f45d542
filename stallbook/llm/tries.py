"""The prefix trie of conversations, with totals of every subtree.

A node stands for the turns with which some conversations begin.  Totals are
found by contracting the tree: leaves are raked into their parents, and nodes
with a single child are taken out of their chains, until only the root is
left.  The nodes taken out are then put back, last ones first, and get their
totals from the child they were joined with.  The number of rounds grows with
the logarithm of the number of nodes, however deep the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stallbook.session import stored

_PREFIXES = "conv_id bigint, node binary, parent binary, depth int, chars int, size int, end binary"
#: Ids that are joined before a node's ids come together; bounds what a batch of rows holds.
_IDS_IN_PART = 1000
_BATCH_ROWS = 20_000


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each number of first turns of each conversation, from none to all."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        names = [part.split(" ")[0] for part in _PREFIXES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    rows = []
    for batch in batches:
        for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
            nodes, chars = [b""], [0]
            for turn in turns.as_py() or ():
                role, text = turn["role"] or "", turn["text"] or ""
                name = hashlib.blake2b(nodes[-1], digest_size=16)
                name.update(f"{len(role)} {role}{text}".encode())
                nodes.append(name.digest())
                chars.append(len(text))
            conv_id = conv_id.as_py()
            for depth, node in enumerate(nodes):
                rows.append((conv_id, node, nodes[depth - 1] if depth else None, depth, chars[depth], len(nodes), nodes[-1]))
                if len(rows) == _BATCH_ROWS:
                    yield table(rows)
                    rows = []
    if rows:
        yield table(rows)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the ids of neighbouring rows with the same node, up to a thousand at a time."""
    node, ids, out = None, [], []
    for batch in batches:
        for key, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if ids and (key != node or len(ids) == _IDS_IN_PART):
                out.append((node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = key
            ids.append(conv_id)
        yield _parts(out)
        out = []
    if ids:
        yield _parts([(node, ids[0], ",".join(map(str, ids)))])


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()), strict=True)], ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the parts of each node's ids one after another, so no list is ever whole in memory."""
    node, digest, out = None, None, []
    for batch in batches:
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if digest is not None and key == node:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                out.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        if out:
            yield _named(out)
            out = []
    if digest is not None:
        yield _named([(node, digest.hexdigest())])


def _named(rows: list[tuple]) -> pa.RecordBatch:
    nodes, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For nodes where conversations end, a digest of their ids in order.

    Ids are joined in ranges first, so of a node where a large share of all
    conversations end, one task reads a thousandth of the rows.
    """
    ends = prefixes.where("node = end and conv_id is not null").select("node", "conv_id")
    parts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node binary, first bigint, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def _chains(nodes: DataFrame) -> DataFrame:
    """Adds each node's ``bottom`` and the amount ``passed`` on the way from there up to it.

    The bottom of a node with a single child is the first node below that has
    none or several; other nodes are their own.  All nodes of such a chain have
    the same longest conversation, so a window along it finds the chain.
    """
    single = (F.col("n_children") == 1) & (F.col("depth") > 0)
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    chain = Window.partitionBy("path", "chain").orderBy(F.desc("depth"))
    found = nodes.withColumn("chain", F.count_if(~single).over(upwards))
    return found.withColumns({
        "bottom": F.first("node").over(chain),
        "passed": F.sum(F.when(single, F.col("saved")).otherwise(0)).over(chain),
    })


def _drawn(node: str, turn: int) -> Column:
    """A coin that every row holding the node's name sees alike."""
    return F.xxhash64(node, F.lit(turn)) % 2 == 0


def contracted_sums(tree: DataFrame) -> DataFrame:
    """``node``, ``leaves`` and ``saved`` summed over each node's subtree, itself included.

    ``tree`` has one row per node: ``node``, ``up`` (its parent, null for the
    root), ``kids`` (the number of its children), its own ``leaves`` and
    ``saved``, and ``more``: what ``saved`` grows by on the way to the parent.
    """
    state = tree.select("node", "up", "kids", "leaves", "saved", F.lit(0).cast("bigint").alias("more_leaves"), F.col("more").alias("more_saved"))
    state = stored(state, "trie")
    totals, taken_out, turn = [], [], 0
    while True:
        leaf = F.col("kids") == 0
        totals.append(state.where(leaf).select("node", "leaves", "saved"))
        # Rake: parents take what their leaves hold, and learn which children are left.
        sums = [F.sum(F.when(leaf, F.col(c) + F.col(f"more_{c}")).otherwise(0)).alias(f"raked_{c}") for c in ("leaves", "saved")]
        child = F.max(F.when(~leaf, F.struct("node", "more_leaves", "more_saved"))).alias("child")
        raked = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count_if(~leaf).alias("kids"), child, *sums)
        rest = state.where(~leaf).drop("kids").join(raked, "node")
        rest = rest.withColumns({c: F.col(c) + F.col(f"raked_{c}") for c in ("leaves", "saved")})
        # Compress: of two neighbours in a chain at most one goes.
        goes = (F.col("kids") == 1) & F.col("up").isNotNull() & _drawn("node", turn) & ~_drawn("up", turn)
        rest = stored(rest.withColumn("goes", F.coalesce(goes, F.lit(False))).drop("raked_leaves", "raked_saved"), "trie")
        n, gone = rest.agg(F.count("*"), F.count_if("goes")).first()
        if n == 0:
            break
        state = rest.where("not goes").drop("goes", "child")
        if gone:
            out = rest.where("goes")
            joined = {c: F.col(c) + F.col(f"child.more_{c}") for c in ("leaves", "saved")}
            taken_out.append(out.select("node", F.col("child.node").alias("child"), *[v.alias(c) for c, v in joined.items()]))
            # The child reports to the next node up, and brings what the node between them held.
            moved = out.select(
                F.col("child.node").alias("node"), F.col("up").alias("new_up"), *[(v + F.col(f"more_{c}")).alias(f"new_{c}") for c, v in joined.items()]
            )
            state = state.join(moved, "node", "left").select(
                "node", F.coalesce("new_up", "up").alias("up"), "kids", "leaves", "saved",
                *[F.coalesce(f"new_{c}", f"more_{c}").alias(f"more_{c}") for c in ("leaves", "saved")],
            )
            state = stored(state, "trie")
        turn += 1
    found = totals[0]
    for part in totals[1:]:
        found = found.unionByName(part)
    # Expand: a node's child went later or never, so its total is known by now.
    for out in reversed(taken_out):
        below = found.select(F.col("node").alias("child"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        back = out.join(below, "child").select("node", (F.col("leaves") + F.col("l")).alias("leaves"), (F.col("saved") + F.col("s")).alias("saved"))
        found = found.unionByName(stored(back, "trie"))
    return found


def prefix_trie(talks: DataFrame) -> DataFrame:
    """One row per node of the trie of ``talks`` (``conv_id`` and ``turns``, an array of role and text).

    ``conv_id`` is the smallest id of the node's members, the conversations
    that begin with its turns, and ``parent_conv_id`` that of its parent.
    ``n_convs`` counts members, ``n_children`` nodes one turn longer,
    ``n_leaves`` the nodes without children in the subtree.  ``saved_tokens``
    adds up, over the subtree, the characters of each node's last text times
    its members but one: what need not be read again if shared turns are kept.
    ``ends_sha256`` is a digest of the ids, in order and parted by commas, of
    members without further turns.

    A null role or text counts as empty, and null turns as none.  A row with a
    null id is a conversation that no id names; rows with the same id count
    each.  Without conversations there is no node.
    """
    prefixes = stored(talks.select(F.col("conv_id").cast("bigint"), "turns").mapInArrow(_prefixes, _PREFIXES), "trie")
    nodes = prefixes.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.min("chars").alias("chars"), F.max(F.struct("size", "end")).alias("longest"),
    )
    nodes = nodes.withColumns({"path": F.col("longest.end"), "saved": (F.col("n_convs") - 1) * F.col("chars")}).drop("longest", "chars")
    nodes = stored(nodes, "trie")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(_chains(nodes), "trie")

    # One node is left of each chain, below the node above the chain's top.
    tree = nodes.groupBy(F.col("bottom").alias("node")).agg(
        F.min_by("parent", "depth").alias("up"), F.max_by("n_children", "depth").alias("kids"), F.max_by("saved", "depth").alias("saved"), F.max("passed").alias("more")
    )
    sums = contracted_sums(tree.withColumn("leaves", (F.col("kids") == 0).cast("bigint")))
    found = nodes.join(sums.select(F.col("node").alias("bottom"), "leaves", F.col("saved").alias("below")), "bottom")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = found.join(_end_digests(prefixes), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        (F.col("below") + F.col("passed")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
