"""The prefix trie against a plain walk over all prefixes.  All dialogues are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from stallbook.llm import tries


def walked(talks):
    """The rows of ``prefix_trie`` for a list of ids and their turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in talks:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    least = lambda node: min((i for i in members[node] if i is not None), default=None)
    text = lambda node: ",".join(map(str, sorted(i for i in ends[node] if i is not None)))
    return sorted(
        (
            (least(n), len(n), least(n[:-1]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], hashlib.sha256(text(n).encode()).hexdigest())
            for n in members
        ),
        key=str,
    )


def _found(spark, talks):
    rows = [(i, turns, "clash") for i, turns in talks]
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, node string").repartition(3)
    return sorted((tuple(r) for r in tries.prefix_trie(frame).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_a_walk(spark, seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", None, "a", "é日"]))
    # Chains that begin alike, each a turn longer than the one before, and bushy ones.
    chain = [("user", f"turn {k}") for k in range(60)]
    talks = [(1000 - k, chain[:k]) for k in range(0, 60, 3)] + [(2000 + k, chain[:k] + [("user", "off")] * (k % 7)) for k in range(50)]
    talks += [(k, [turn() for _ in range(rng.randint(0, 6))]) for k in range(150)]
    talks += [(None, [("user", "nameless"), ("user", "b")]), (5, None), (5, [("user", "again")])]
    assert _found(spark, talks) == walked(talks)


def test_many_ends_in_one_node_and_none(spark):
    talks = [(k * 7 % 5003, [("user", "same")]) for k in range(5003)] + [(9999, [("user", "x" * 3_000_000)])]
    assert _found(spark, talks) == walked(talks)
    assert _found(spark, []) == []
