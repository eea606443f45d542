"""Labelled samples for classifiers, and the sparse counts they are trained on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id, folds: int, fold: int) -> Column:
    """Whether the row belongs to the fold no model may learn from; a null id counts as empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> tuple[pa.Array, np.ndarray]:
    """Texts with their 0/1 label, of each class at most as many as ``most`` says.

    Rows are picked by a hash of their id, so the same tables give the same
    sample.  Of an id with several labels the largest counts; ids, labels or
    texts that are null are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    known = known.join(docs.select("doc_id"), "doc_id", "semi")
    no, yes = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most[k]) for k in (0, 1)]
    # ``most`` bounds the picked ids, so they may be sent to every task.
    picked = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(no.union(yes)), "doc_id")
    found = picked.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")).toArrow()
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    return found["text"].combine_chunks().take(pa.array(order)), found["label"].to_numpy()[order]


@dataclass
class Counts:
    """A sparse matrix of texts and features; a text's entries add up to one at most."""

    names: np.ndarray
    ends: np.ndarray
    name: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, found, rows: int, width: int, least_rows: int = 1) -> Counts:
        """``found``: pairs of arrays with the text and the feature of each occurrence, in the order of texts.

        Features in fewer than ``least_rows`` texts are dropped, but still
        count towards the length of their texts.
        """
        keys, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for row, name in found:
            key, times = np.unique(row.astype(np.int64) * width + name, return_counts=True)
            keys.append(key)
            values.append(times.astype(np.int32))
        keys, values = np.concatenate(keys), np.concatenate(values)
        row, name = (keys // width).astype(np.int32), (keys % width).astype(np.int32)
        del keys
        totals = np.bincount(row, weights=values, minlength=rows)
        keep = np.bincount(name, minlength=width)[name] >= least_rows
        row, name, values = row[keep], name[keep], (values / totals[row])[keep].astype(np.float32)
        there = np.bincount(name, minlength=width) > 0
        names, name = np.flatnonzero(there), (np.cumsum(there) - 1).astype(np.int32)[name]
        return cls(names, np.searchsorted(row, np.arange(rows + 1)), name, values)

    def forward(self, table: np.ndarray, a: int, b: int, power: int = 1) -> np.ndarray:
        """For texts ``a`` to ``b``, the sums of their features' vectors times the entries' ``power``."""
        part = slice(self.ends[a], self.ends[b])
        out = np.zeros((b - a, table.shape[1]), table.dtype)
        some = np.diff(self.ends[a : b + 1]) > 0
        if some.any():
            found = table[self.name[part]] * self.values[part, None] ** power
            out[some] = np.add.reduceat(found, (self.ends[a:b] - self.ends[a])[some])
        return out

    def backward(self, slopes: np.ndarray, a: int, b: int, power: int = 1) -> np.ndarray:
        """For each feature, the sum of the slopes of texts ``a`` to ``b`` times the entries' ``power``."""
        part = slice(self.ends[a], self.ends[b])
        row = np.repeat(np.arange(b - a), np.diff(self.ends[a : b + 1]))
        name, values = self.name[part], self.values[part] ** power
        sums = [np.bincount(name, weights=s[row] * values, minlength=len(self.names)) for s in slopes.T]
        return np.stack(sums, axis=1)


class Adam:
    """Adam steps over a list of arrays that are changed in place."""

    def __init__(self, params: list[np.ndarray], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.state = [(np.zeros_like(p), np.zeros_like(p)) for p in params]

    def apply(self, grads) -> None:
        self.step += 1
        for param, grad, (m, v) in zip(self.params, grads, self.state, strict=True):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)
