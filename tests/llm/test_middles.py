"""Fill-in-the-middle texts against plain slicing.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from stallbook.llm import middles


def test_blocks_change_places_and_return():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("abé日😀<PSM>\\") for _ in range(rng.randint(1, 12)))
        if any(s in text for s in ("<P>", "<S>", "<M>")):
            continue
        a, b = sorted(rng.randint(0, len(text)) for _ in range(2))
        raw = text.encode()
        first, last = middles.place_of(np.frombuffer(raw, np.uint8), [a, b])
        for form, wanted in (
            ("psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"),
            ("spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"),
        ):
            found = middles.arrange(raw, first, last, form)
            assert found.decode() == wanted
            assert middles.restore(found, form) == raw


def test_whole_table(spark):
    texts = [None, "", "x", "a <P> b", "é" * 2_100_000, *["Word é日😀 %d" % k for k in range(400)]]
    rows = [(i if i != 7 else None, t, "clash", 1) for i, t in enumerate(texts)] + [(9, "same id", "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = middles.with_middles(docs).withColumn("again", middles.restored("arranged", "form"))
    assert found.where(F.coalesce("text", F.lit("")) != F.col("again")).count() == 0
    forms = set()
    for row in found.drop("again").collect():
        text = row.text or ""
        drawn = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        a, b, c, d = (int(drawn[8 * k : 8 * k + 8], 16) for k in range(4))
        a, b = sorted((a % (len(text) + 1), b % (len(text) + 1)))
        form = "plain" if not text or "<P>" in text or c % 100 >= 90 else "spm" if d % 100 < 20 else "psm"
        forms.add(form)
        parts = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
        assert (row.n, row.form, row.arranged == parts[form]) == (len(text), form, True)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if form == "plain" else (a, b - a))
    assert forms == {"plain", "psm", "spm"}
    assert middles.with_middles(docs.where("false")).count() == 0
