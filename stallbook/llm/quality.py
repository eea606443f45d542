"""Quality scores from a factorisation machine.

A text's features are its hashed words, statistics of its structure (shares
of letters, capitals, digits, marks and blanks, word length, repetition) and
its stored length.  The machine weighs each feature and, through a short
vector per feature, each pair of features.  The sum over all pairs is half of
"square of the sum minus sum of the squares", so scoring takes time in
proportion to the number of words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.batches import LOWER, pieces, word_hashes, words
from stallbook.llm.samples import Adam, Counts, held_out, labelled_sample

BITS = 17
SIZE = 6

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
#: Kinds of bytes: lower case, capitals, digits, line ends, blanks, marks, beyond ASCII.
_KIND = np.full(256, 5, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[10, 13]], _KIND[[9, 11, 12, 32]], _KIND[128:] = 0, 1, 2, 3, 4, 6


@dataclass
class Quality:
    """Weights and vectors: of hashed words, and of the statistics after scaling."""

    weight: np.ndarray
    vectors: np.ndarray
    stat_weight: np.ndarray
    stat_vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    bias: float


def features(texts: pa.Array, lengths: np.ndarray) -> tuple[Counts, np.ndarray]:
    """Hashed words with their share of each text, and the statistics of each text."""
    found, stats = [], []
    for piece in pieces(texts):
        starts, ends, cuts = words(piece, _BLANK)
        name = word_hashes(LOWER[piece.data], starts, ends) >> np.uint64(64 - BITS)
        row = np.repeat(np.arange(piece.rows), np.diff(cuts))
        found.append((row + piece.first, name.astype(np.int64)))
        size = np.diff(piece.ends)
        kinds = np.bincount(np.repeat(np.arange(piece.rows) * 7, size) + _KIND[piece.data], minlength=7 * piece.rows)
        n = np.diff(cuts)
        different = np.bincount(np.unique((row << BITS) + name.astype(np.int64)) >> BITS, minlength=piece.rows)
        shares = kinds.reshape(-1, 7) / np.maximum(size, 1)[:, None]
        more = np.log1p(size), size / np.maximum(n, 1), different / np.maximum(n, 1)
        stats.append(np.column_stack([shares, np.minimum(more[1], 50), more[0], more[2]]))
    stats = np.concatenate(stats) if stats else np.zeros((0, 10))
    return Counts.of(found, len(texts), 1 << BITS), np.column_stack([stats, np.log1p(np.maximum(np.nan_to_num(lengths), 0))])


def _parts(counts: Counts, stats: np.ndarray, params, a: int, b: int):
    weight, vectors, stat_weight, stat_vectors, bias = params
    sums = counts.forward(vectors, a, b) + stats[a:b] @ stat_vectors
    squares = counts.forward(vectors**2, a, b, 2) + stats[a:b] ** 2 @ stat_vectors**2
    linear = counts.forward(weight, a, b)[:, 0] + stats[a:b] @ stat_weight[:, 0]
    return sums, bias[0] + linear + 0.5 * (sums**2 - squares).sum(1)


def scores(texts: pa.Array, lengths: np.ndarray, model: Quality) -> np.ndarray:
    """The probability of good quality for each text; an empty text has statistics of zero."""
    counts, stats = features(texts, lengths)
    stats = (stats - model.centre) / model.spread
    params = model.weight[counts.names], model.vectors[counts.names], model.stat_weight, model.stat_vectors, [model.bias]
    out = [_parts(counts, stats, params, a, min(a + 256, len(texts)))[1] for a in range(0, len(texts), 256)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *out]), -50, 50)))


def train(texts: pa.Array, lengths: np.ndarray, good: np.ndarray, passes: int = 8, rate: float = 0.03) -> Quality:
    """Fits the machine by Adam steps over small batches of texts."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(texts))
    counts, stats = features(texts.take(pa.array(order)), lengths[order])
    good = good[order].astype(float)
    centre, spread = stats.mean(0), stats.std(0) + 1e-3
    stats = (stats - centre) / spread
    n, k = len(counts.names), stats.shape[1]
    params = [np.zeros((n, 1)), rng.normal(0, 0.05, (n, SIZE)), np.zeros((k, 1)), rng.normal(0, 0.05, (k, SIZE)), np.zeros(1)]
    adam = Adam(params, rate)
    for a in [*range(0, len(texts), 64)] * passes:
        b = min(a + 64, len(texts))
        sums, z = _parts(counts, stats, params, a, b)
        slope = ((1 / (1 + np.exp(-np.clip(z, -50, 50))) - good[a:b]) / (b - a))[:, None]
        _, vectors, _, stat_vectors, _ = params
        adam.apply([
            counts.backward(slope, a, b) + 1e-5 * params[0],
            counts.backward(slope * sums, a, b) - vectors * counts.backward(slope, a, b, 2) + 1e-5 * vectors,
            stats[a:b].T @ slope + 1e-4 * params[2],
            stats[a:b].T @ (slope * sums) - stat_vectors * (stats[a:b].T ** 2 @ slope) + 1e-4 * stat_vectors,
            slope.sum(0),
        ])
    weight, vectors = np.zeros((1 << BITS, 1), np.float32), np.zeros((1 << BITS, SIZE), np.float32)
    weight[counts.names], vectors[counts.names] = params[0], params[1]
    return Quality(weight, vectors, params[2], params[3], centre, spread, float(params[4][0]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 1600) -> Quality:
    """Learns ``labels.quality`` from at most ``max_rows`` labelled texts; without any, all score one half."""
    texts, good = labelled_sample(docs, labels, "quality", {0: max_rows // 2, 1: max_rows // 2})
    if not len(texts):
        return Quality(
            np.zeros((1 << BITS, 1)), np.zeros((1 << BITS, SIZE)), np.zeros((11, 1)), np.zeros((11, SIZE)), np.zeros(11), np.ones(11), 0.0
        )
    return train(texts, np.array([len(t.as_py()) for t in texts], float), good)


def with_score(docs: DataFrame, model: Quality, column: str = "score", length: str = "n_chars") -> DataFrame:
    """``docs`` with the probability that ``text`` is of good quality.

    ``length`` names the stored number of characters; where it is null the
    text is measured, and a null text scores as an empty one.  A column that
    already has the result's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(scores(texts, lengths.to_numpy(zero_copy_only=False), shared.value))

    known = F.coalesce(F.col(length).cast("double"), F.length("text").cast("double"), F.lit(0.0))
    return docs.withColumn(column, score("text", known))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document; two of three id folds may serve as labelled examples."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "n_chars")
    docs = docs.withColumn("held_out", held_out("doc_id", 3, 1))
    model = fit(docs.where(~F.col("held_out")), spark.read.parquet(f"{base}/labels.parquet"))
    scored = with_score(docs, model).select("doc_id", "held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
