"""Classifiers, tokens, archives and URL rules.  All texts and pages are made up for the tests."""

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo
from tokenizers import Tokenizer

import corpus_pipeline
from stallbook.llm import bpe, language, quality, toxicity, url_rules, warc

ODD = [None, "", " ", "\n\n a", "it's we'll 's !'s I'd've", "<|endoftext|> x <|endoftext|>", "aaaa aaaaaaa", "日本語 é\u3000x \xa0", "12a३ ...", "x" * 50000]
#: Different words of 1,024 letters that hashes by powers modulo 2^64 can't tell apart.
LONG_WORDS = " ".join("".join("ab"[(k.bit_count() + turned) % 2] for k in range(1024)) for turned in (0, 1))


def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(2)
    texts = ODD + [LONG_WORDS] + ["".join(rng.choice("ab's rvelmtd  \n\té中😀12!.") for _ in range(60)) for _ in range(300)]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = bpe.default_vocabulary()
    for row in bpe.with_decoded(bpe.with_tokens(docs, vocabulary), vocabulary).collect():
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False) == (row.text or "")


def _scored(spark, module, label, sf):
    """Held-out accuracy on the labelled texts of a table folder."""
    docs, labels = (spark.read.parquet(os.path.join(sf, f"{t}.parquet")) for t in ("documents", "labels"))
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    found = module.with_score(docs.where(out), module.fit(docs.where(~out), labels)).join(labels, "doc_id")
    return found.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_quality_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    texts, lengths = pa.array(["a b b c", "", "Dd 12\n é a"]), np.array([7.0, 0.0, 9.0])
    counts, stats = quality.features(texts, lengths)
    shapes = (1 << quality.BITS, 1), (1 << quality.BITS, quality.SIZE), (stats.shape[1], 1), (stats.shape[1], quality.SIZE)
    weight, vectors, stat_weight, stat_vectors = (rng.normal(size=x) * 0.3 for x in shapes)
    centre, spread = stats.mean(0), stats.std(0) + 1
    model = quality.Quality(weight, vectors, stat_weight, stat_vectors, centre, spread, 0.2)
    inputs = np.column_stack([counts.forward(np.eye(len(counts.names)), 0, 3), (stats - centre) / spread])
    w, v = np.concatenate([weight[counts.names], stat_weight])[:, 0], np.concatenate([vectors[counts.names], stat_vectors])
    for x, score in zip(inputs, quality.scores(texts, lengths, model), strict=True):
        pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(len(x)) for j in range(i))
        assert score == pytest.approx(1 / (1 + np.exp(-(0.2 + w @ x + pairs))), rel=1e-4)


def test_held_out_accuracy(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert _scored(spark, quality, "quality", sf) > 0.95
    assert _scored(spark, toxicity, "toxic", sf) > 0.9


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = language.fit(docs.where(~out))
    assert language.with_language(docs.where(out), model).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(t,) for t in [None, "", "12 ..", "é"]], "text string")
    found = [(r.text, r.lang_pred == "und", r.score) for r in language.with_language(odd, model).collect()]
    assert all((und and score == 0) if text != "é" else (not und and score > 0) for text, und, score in found)


def test_price_lists_are_distributions():
    model = language.train({"a": pa.array(["abab abba " * 40]), "b": pa.array(["baca caba" * 40])})
    size = int(model.symbol.max()) + 1
    odds = (2.0 ** -model.bits.astype(float)).reshape(-1, size, 2)
    assert abs(odds[:, 1:].sum(1) + (257 - size) * odds[:, 0] - 1).max() < 1e-4


@pytest.mark.parametrize("module", [quality, toxicity])
def test_scores_without_labels_or_texts(spark, module):
    docs = spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(ODD)], "doc_id long, text string, n_chars long, score int")
    model = module.fit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert all(0 <= r.score <= 1 for r in module.with_score(docs, model).collect())
    assert module.with_score(docs.where("false"), model).count() == 0


def test_repeated_words_do_not_change_a_toxicity_score():
    share = np.random.default_rng(1).normal(size=1 << toxicity.BITS).astype(np.float32)
    once, often = toxicity.scores(pa.array(["loser plain", "plain " * 5000 + "loser"]), toxicity.Toxicity(share / 1000, 0.1))
    assert once == pytest.approx(often)


def test_archives_return_what_was_written(spark, tmp_path):
    warc.register(spark)
    html = ["<p>same</p>", "<p>same</p>", None, "", "é" * 40000, "\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://x.org/{i}\r\nz", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.archive(pages.repartition(2), path)
    records = spark.read.format("warc").load(path)
    found = {r.record_id.rpartition(":")[2]: r for r in records.collect()}
    assert {k: r.record_type for k, r in found.items() if r.record_type == "revisit"} == {"1": "revisit", "3": "revisit"}
    assert found["1"].refers_to == "urn:page:0" and found["1"].payload_bytes == 11 and found["1"].payload is None
    assert all(bytes(r.payload) == (html[int(k)] or "").encode() for k, r in found.items() if r.record_type == "response")
    assert records.where("record_type = 'revisit' and record_id like 'urn:page:1%'").count() == 1
    skipped = spark.read.format("warc").option("payload", "false").load(path)
    assert skipped.where("payload is not null").count() == 0 and skipped.count() == 6


def test_unwanted_records_stay_packed(spark, tmp_path, monkeypatch):
    noise = random.Random(1).randbytes(60_000).hex()
    row = {"record_id": "a", "record_type": "response", "target_uri": "http://x.org", "payload_digest": hashlib.sha1(noise.encode()).hexdigest()}
    record = warc._record(row | {"refers_to": None, "payload": noise.encode(), "payload_bytes": len(noise)})
    # One record as this library writes it, between two without their length, as other tools do.
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record) + warc._member(record) + gzip.compress(record))
    (tmp_path / "b.warc.gz").write_bytes(warc._member(record) * 20)
    unpacked, unpacker = [], zlib.decompressobj

    class Counting:
        def __init__(self, bits):
            self.inner = unpacker(bits)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def decompress(self, *given):
            unpacked.append(self.inner.decompress(*given))
            return unpacked[-1]

    monkeypatch.setattr(warc.zlib, "decompressobj", Counting)

    def read(*tests):
        reader = warc.WarcReader(str(tmp_path), True)
        assert list(reader.pushFilters(tests)) == []
        unpacked.clear()
        return [[x for batch in reader.read(part) for x in batch["payload"].to_pylist()] for part in reader.partitions()]

    assert read() == [[noise.encode()] * 3, [noise.encode()] * 20]
    (tmp_path / "a.warc.gz").unlink()
    assert read(EqualTo(("record_type",), "revisit")) == [[]]
    assert sum(map(len, unpacked)) <= 20 * 1024


def test_archived_pages_state_their_digests(spark, tmp_path):
    pages = [(1, "http://a.org", "abc"), (2, "http://b.org", "abc"), (3, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {tuple(r)[:5] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    abc, empty = "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5", "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert found == {(1, 3, abc, "response", None), (2, 3, abc, "revisit", 1), (3, 0, empty, "response", None)}


def test_rules_and_cascade(spark):
    urls = [None, "no scheme", "HTTP://A.Example.ORG/es/x?y", "http://example.org", "http://badexample.org/es/1", "x://example.org/en/12#f", "x://a.com/de/", "x://com/fr/", "x://b.net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "/es/x", "example.org/es/", "block"),
        ("example.org", "", None, "allow"), ("badexample.org", "/es/1", "org/", "allow"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.com", "/de/", "com/de/", "block"), ("com", "/fr/", "com/fr/", "allow"), ("b.net", "/", None, "allow"),
    ]
    universe = spark.range(30000).select(F.col("id").cast("string").alias("key"))
    cascade = url_rules.build_cascade(universe.where("key % 7 = 0"), universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.holds(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_pipeline_keeps_columns(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, out = docs.columns, corpus_pipeline.run(spark, odd)
    assert out.columns[: len(columns)] == columns
    assert 0.5 * docs.count() < out.count() < docs.count()
    assert out.where("not round_trip").count() == 0
