"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every run of three to five bytes inside a word, its edges included, is hashed to
a bucket that owns a small vector.  A text is the mean of its different
subwords' vectors, so repeated words do not drown the others, and a two-class
softmax reads the mean.  Vectors and softmax are
trained together, so a misspelt word still scores through the runs it shares
with known ones.  Because the last layer is linear, each bucket's share of the
score is one number, and scoring a text is one pass over its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.batches import LOWER, Piece, pieces, power, prefix_sums
from stallbook.llm.samples import Adam, Counts, held_out, labelled_sample

LENGTHS = (3, 4, 5)
BITS = 18
#: The mean of a long text hides a few strong words; this widens its range.
SCALE = 100.0

_PARTS = np.ones(256, bool)
_PARTS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FOLD = np.where(_PARTS, 32, LOWER).astype(np.uint8)


@dataclass
class Toxicity:
    """``share`` holds each bucket's part of the toxic logit."""

    share: np.ndarray
    bias: float


def subwords(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of each different subword of a piece's texts, in order of texts."""
    rows = np.repeat(np.arange(1, piece.rows + 1), np.diff(piece.ends))
    data = np.full(len(piece.data) + piece.rows + 1, 32, np.uint8)
    data[np.arange(len(piece.data)) + rows] = _FOLD[piece.data]
    blanks = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data == 32, out=blanks[1:])
    sums = prefix_sums(data)
    down = power("down", len(data))
    text = np.repeat(np.arange(piece.rows), np.diff(piece.ends) + 1)
    found = [np.zeros(0, np.int64)]
    for n in LENGTHS:
        if len(data) < n:
            continue
        last = len(data) - n + 1
        # Only the first and the last byte may lie outside the word.
        at = np.flatnonzero(blanks[n - 1 : n - 1 + last] == blanks[1 : 1 + last])
        h = (sums[at + n] - sums[at]) * down[at]
        bucket = (h * np.uint64(0xD6E8FEB86659FD93 + 2 * n)) >> np.uint64(64 - BITS)
        found.append(text[at] << BITS | bucket.astype(np.int64))
    keys = np.sort(np.concatenate(found))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> BITS, keys & ((1 << BITS) - 1)


def scores(texts: pa.Array, model: Toxicity) -> np.ndarray:
    """The toxic class's probability for each text; the bias alone decides for one without words."""
    out = np.empty(len(texts))
    for piece in pieces(texts):
        text, bucket = subwords(piece)
        total = np.bincount(text, weights=model.share[bucket], minlength=piece.rows)
        count = np.bincount(text, minlength=piece.rows)
        out[piece.first : piece.first + piece.rows] = model.bias + SCALE * total / np.maximum(count, 1)
    return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def train(texts: pa.Array, toxic: np.ndarray, size: int = 4, passes: int = 8, rate: float = 0.03) -> Toxicity:
    """Fits vectors and softmax together, in small batches of texts."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    texts, target = texts.take(pa.array(order)), np.eye(2)[toxic[order].astype(int)]

    def found():
        for piece in pieces(texts):
            text, bucket = subwords(piece)
            yield text + piece.first, bucket

    counts = Counts.of(found(), len(texts), 1 << BITS, least_rows=3)
    table = rng.normal(0, 0.1, (len(counts.names), size)).astype(np.float32)
    head, bias = rng.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    adam = Adam([table, head, bias], rate)
    for a in [*range(0, len(texts), 64)] * passes:
        b = min(a + 64, len(texts))
        mean = SCALE * counts.forward(table, a, b)
        z = mean @ head + bias
        p = np.exp(z - z.max(1, keepdims=True))
        slope = (p / p.sum(1, keepdims=True) - target[a:b]) / (b - a)
        adam.apply([SCALE * counts.backward(slope @ head.T, a, b), mean.T @ slope, slope.sum(0)])
    share = np.zeros(1 << BITS, np.float32)
    share[counts.names] = table @ (head[:, 1] - head[:, 0])
    return Toxicity(share, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 2400) -> Toxicity:
    """Learns ``labels.toxic`` from at most ``max_rows`` labelled texts of ``docs``, half of them toxic.

    Without any label every text scores one half and none is rejected.
    """
    texts, toxic = labelled_sample(docs, labels, "toxic", {1: max_rows // 2, 0: max_rows // 2})
    if not len(texts):
        return Toxicity(np.zeros(1 << BITS, np.float32), -1e-9)
    return train(texts, toxic)


def with_score(docs: DataFrame, model: Toxicity, column: str = "score") -> DataFrame:
    """``docs`` with the probability that ``text`` is toxic.

    A null text scores as an empty one.  A column that already has the name
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, shared.value))

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document; four of five id folds may serve as labelled examples."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out("doc_id", 5, 0))
    model = fit(docs.where(~F.col("held_out")), spark.read.parquet(f"{base}/labels.parquet"))
    scored = with_score(docs, model).select("doc_id", "held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
