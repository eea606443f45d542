"""Near duplicates, repeats and leaks against brute force.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stallbook.llm import leaks, minhash, repeats, vectors
from stallbook.llm.components import components

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdeé") for _ in range(4)) for _ in range(400)]


#: Two different words of 1,024 letters that hashes by powers modulo 2^64 can't tell apart.
LONG_WORDS = ["".join("ab"[(k.bit_count() + turned) % 2] for k in range(1024)) for turned in (0, 1)]


def _texts():
    base = [[RNG.choice(WORDS) for _ in range(120)] for _ in range(4)]
    texts = [None, "", "  \n", "Word", "word", "two words", "x " * 3000, *LONG_WORDS]
    for words in base:
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[RNG.randrange(len(copy))] = RNG.choice(WORDS)
            texts.append(" ".join(copy))
    return texts + [" ".join(RNG.choice(WORDS) for _ in range(60)) for _ in range(10)]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like the operators' own must do no harm.
    rows = [(i, t, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, same string, version int").repartition(3)


def _roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 120)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == _roots({n for e in edges for n in e}, edges)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = _roots(sets, linked)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_one_row_of_each_group_stays_when_ids_are_missing_or_repeat(spark):
    a, b, c, d, e, f = (" ".join(RNG.choice(WORDS) for _ in range(60)) for _ in range(6))
    near = a + " more"
    rows = [(1, a, "x"), (1, near, "x"), (None, a, "x"), (None, b, "x"), (None, c, "x"), (None, c, "y")]
    rows += [(2, d, "x"), (3, d, "x"), (3, e, "x"), (3, f, "x"), (4, f, "x"), (5, "", "x"), (5, "", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    first = [r for r in kept if r[0] == 1]
    assert len(first) == 1 and first[0] in rows[:2]
    want = [(None, b, "x"), (None, c, "x"), (2, d, "x"), (3, e, "x"), (3, f, "x"), (5, "", "x"), (5, "", "x"), (None, None, "x")]
    assert Counter(r for r in kept if r[0] != 1) == Counter(want)


@pytest.mark.parametrize(("length", "crowded"), [(60, 4096), (60, 0), (80, 1)])
def test_repeats_equal_brute_force(docs, texts, length, crowded):
    raw = {i: (t or "").encode() for i, t in texts}
    times = Counter(b[k : k + length] for b in raw.values() for k in range(len(b) - length + 1))
    want = {}
    for i, b in raw.items():
        want[i] = {p for k in range(len(b) - length + 1) if times[b[k : k + length]] > 1 for p in range(k, k + length)}
    found = {r.doc_id: {p for s in r.spans for p in range(s.first, s.last)} for r in repeats.repeats(docs, length, crowded).collect()}
    assert {i: found.get(i, set()) for i in raw} == want


def test_cut_text_keeps_columns_and_whole_characters(docs):
    cut = repeats.without_repeats(docs, 60)
    assert cut.columns == docs.columns
    assert cut.count() == docs.count()
    assert all("\ufffd" not in (r.text or "") for r in cut.collect())


def test_leaks_equal_brute_force(spark, docs, texts):
    full = texts[10][1].split(" ")
    items = [(1, " ".join(full[20:45]).upper()), (2, None), (3, "  "), (4, "two WORDS"), (1, texts[20][1][:90]), (5, "not there at all")]
    found = leaks.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), 10)
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    want = {}
    for i, text in texts:
        words, hit, names = cut(text), set(), set()
        for name, item in items:
            item = cut(item)
            for k in range(max(1, len(item) - 9)) if item else []:
                window = item[k : k + 10]
                for p in range(len(words) - len(window) + 1):
                    if words[p : p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        names.add(str(name))
        want[i] = (len(words), len(hit), sorted(names), bool(hit))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()} == want


def test_close_terms(spark):
    docs = spark.createDataFrame([(1, "a x b x x x a"), (2, "b b"), (None, "b a")], "doc_id long, text string")
    terms = spark.createDataFrame([("a",), ("b",)], "term string")
    pairs = spark.createDataFrame([("a", "b")], "left string, right string")
    near = leaks.close_matches(leaks.postings(docs, terms), pairs, 2)
    assert [(r.doc_id, r.left_position, r.right_position) for r in near.collect()] == [(1, 0, 2)]


def test_vectors_equal_brute_force(spark):
    rng = random.Random(9)
    base = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(40)]
    rows = [(i, v) for i, v in enumerate(base)]
    rows += [(100 + i, [x + rng.gauss(0, 0.15) for x in v]) for i, v in enumerate(base)] + [(200, [2 * x for x in base[0]]), (201, base[0])]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [None] + [1.0] * 15), (304, [float("nan")] * 16), (305, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    norm = lambda v: sum(x * x for x in v) ** 0.5
    linked = [(a, b) for a, v in rows for b, w in rows if a < b and sum(map(lambda x, y: x * y, v, w)) / norm(v) / norm(w) >= 0.95]
    root, links = _roots([i for i, _ in rows + odd], linked), Counter(n for e in linked for n in e)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame).collect()}
    assert found == {i: (links[i], root[i]) for i in root}


def test_split_trees_find_nearly_all_links(spark):
    rng = np.random.default_rng(4)
    units = rng.normal(size=(2400, 32))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    # Copies of 600 vectors just inside the limit, and a third of all rows so close that no border parts them.
    aside = rng.normal(size=(600, 32))
    aside -= (aside * units[:600]).sum(1, keepdims=True) * units[:600]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = 0.951 * units[:600] + np.sqrt(1 - 0.951**2) * aside
    crowd = units[700] + rng.normal(size=(1500, 32)) * 0.002
    every = np.concatenate([units, near, crowd])
    every /= np.linalg.norm(every, axis=1, keepdims=True)
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(every)), "embedding": every.tolist()}))
    links = (every @ every.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r.n_links for r in vectors.near_vectors(frame, leaf=150).collect()}
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found[i] for i in range(600)) >= 0.95 * links[:600].sum()
    assert all(found[i] == links[i] for i in range(3000, 4500))

    kinds = frame.where("vec_id < 3000").select(F.col("vec_id").alias("node"), F.col("embedding").alias("vector"))
    sizes = vectors.leaves(kinds, 0.95, 6, 150).groupBy("code").count()
    assert sizes.agg(F.max("count")).first()[0] <= 150


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert minhash.near_duplicates(none).count() == 0
    assert repeats.repeats(none).count() == 0
    assert leaks.contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
