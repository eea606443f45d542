"""Language identification by prediction with partial matching.

For each language, a tree of byte contexts of up to four bytes says how likely
each next byte is.  A byte not seen in a context costs an escape and is then
priced by the next shorter context, down to equal odds for all 256 bytes.  The
trees are fixed after training, so every context's full price list is worked
out once, and the exact code length of a text is a sum of looked-up prices.
The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.batches import LOWER, Piece, pieces
from stallbook.llm.samples import held_out

ORDER = 4
#: Contexts seen less often are priced by their shorter form; as counts never
#: grow with a context's length, what is left is a whole tree.
LEAST_SEEN = 24
UNKNOWN = "und"


@dataclass
class Contexts:
    """The trees of all languages over one set of contexts.

    ``symbol`` maps bytes to the trained alphabet (0: any other byte);
    ``longer[n]`` leads from a context of ``n`` bytes and a next symbol to one
    of ``n + 1``; ``offsets`` places each length in ``bits``, which holds the
    price of each symbol in each context for every language.
    """

    languages: list[str]
    symbol: np.ndarray
    longer: list[np.ndarray]
    offsets: list[int]
    bits: np.ndarray


def _folded(piece: Piece) -> np.ndarray:
    """Bytes with ASCII and Latin-1 capitals made small."""
    data = LOWER[piece.data]
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[capital] += 32
    return data


def _states(symbols: np.ndarray, starts: np.ndarray, model: Contexts) -> np.ndarray:
    """For each byte, the longest known context before it within its text."""
    size = int(model.symbol.max()) + 1
    state = np.zeros(len(symbols), np.int32)
    here = np.ones(len(symbols), np.int32)
    for longer, offset in zip(model.longer, model.offsets[1:], strict=True):
        found = np.zeros(len(symbols), np.int32)
        found[1:] = longer[here[:-1] * size + symbols[:-1]]
        found[starts] = 0
        state = np.where(found > 0, found + np.int32(offset - 1), state)
        here = found
    return state


def code_lengths(texts: pa.Array, model: Contexts) -> np.ndarray:
    """Bits that each language's tree needs for each text."""
    size = int(model.symbol.max()) + 1
    out = np.zeros((len(texts), len(model.languages)))
    for piece in pieces(texts, 1 << 18):
        full = np.diff(piece.ends) > 0
        starts = piece.ends[:-1][full]
        if len(starts):
            symbols = model.symbol[_folded(piece)]
            price = model.bits[_states(symbols, starts, model) * size + symbols]
            out[piece.first : piece.first + piece.rows][full] = np.add.reduceat(price, starts, dtype=np.float64)
    return out


def train(samples: dict[str, pa.Array]) -> Contexts:
    """Counts the contexts of each language's texts and prices them."""
    languages = sorted(samples)
    data = {x: [(_folded(p), p.ends) for p in pieces(samples[x])] for x in languages}
    seen = np.zeros(256, np.int64)
    for parts in data.values():
        for folded, _ in parts:
            seen += np.bincount(folded, minlength=256)
    symbol = np.where(seen > 0, np.cumsum(seen > 0), 0).astype(np.int32)
    size = int(symbol.max()) + 1

    def runs(parts, n):
        """Codes of all runs of ``n`` symbols inside texts."""
        for folded, ends in parts:
            codes, age = np.zeros(len(folded), np.int64), np.arange(len(folded)) - np.repeat(ends[:-1], np.diff(ends))
            symbols = symbol[folded].astype(np.int64)
            for back in range(n):
                codes[back:] += symbols[: len(symbols) - back] * size**back
            yield codes[age >= n - 1]

    # Counts of contexts with their next symbol, for each length and language.
    counts = [
        [np.unique(np.concatenate([np.zeros(0, np.int64), *runs(data[x], n + 1)]), return_counts=True) for x in languages]
        for n in range(ORDER + 1)
    ]
    known, longer, offsets, bits = [np.zeros(1, np.int64)], [], [0], []
    for n in range(ORDER + 1):
        if n:
            codes, times = (np.concatenate(x) for x in zip(*counts[n - 1], strict=True))
            codes, where = np.unique(codes, return_inverse=True)
            known.append(codes[np.bincount(where, weights=times) >= LEAST_SEEN] if len(codes) else codes)
            # A context of n symbols is one of n - 1 with a further symbol.
            step = np.zeros((len(known[n - 1]) + 1) * size, np.int32)
            before = np.searchsorted(known[n - 1], known[n] // size)
            step[(before + 1) * size + known[n] % size] = np.arange(1, len(known[n]) + 1)
            longer.append(step)
            offsets.append(offsets[-1] + len(known[n - 1]))
        prices = np.empty((len(known[n]), size, len(languages)))
        for k, (codes, times) in enumerate(counts[n]):
            at = np.searchsorted(known[n], codes // size)
            there = (at < len(known[n])) & (known[n][np.minimum(at, len(known[n]) - 1)] == codes // size) if len(known[n]) else at < 0
            table = np.zeros((len(known[n]), size))
            table[at[there], codes[there] % size] = times[there]
            if n:
                shorter = bits[-1][np.searchsorted(known[n - 1], known[n] % size ** (n - 1)), :, k]
            else:
                shorter = np.full((1, size), 1 / 256)
            kinds = (table > 0).sum(1, keepdims=True)
            whole = table.sum(1, keepdims=True) + kinds
            rest = 1 - (shorter * (table > 0)).sum(1, keepdims=True)
            escape = np.where(whole > 0, kinds / np.maximum(whole, 1), 1.0)
            prices[:, :, k] = np.where(table > 0, table / np.maximum(whole, 1), escape * shorter / np.maximum(rest, 1e-9))
        bits.append(prices)
    prices = np.concatenate(bits).reshape(-1, len(languages))
    return Contexts(languages, symbol, longer, offsets, -np.log2(np.maximum(prices, 1e-12)).astype(np.float32))


def fit(docs: DataFrame, texts_per_language: int = 300) -> Contexts | None:
    """Learns from about ``texts_per_language`` texts of each value of ``lang``; without any, gives None.

    Texts are picked by a hash of their id and used whole.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = dict(known.groupBy("lang").count().toArrow().to_pandas().itertuples(index=False, name=None))
    if not sizes:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(texts_per_language / n)) for x, n in sorted(sizes.items())])
    found = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text").toArrow()
    langs = np.array(found["lang"].to_pylist(), object)
    texts = found["text"].combine_chunks()
    samples = {x: texts.take(pa.array(np.flatnonzero(langs == x))) for x in sizes}
    return train(samples)


def with_language(docs: DataFrame, model: Contexts | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability if all languages are equally likely.

    A text that is null or has no letter is ``und`` with score 0.  Columns
    that already have these names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        bits = code_lengths(texts, shared.value)
        odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
        names = pa.array(shared.value.languages).take(pa.array(bits.argmin(1)))
        return pa.StructArray.from_arrays([names, pa.array(odds.max(1) / odds.sum(1))], ["lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("__found", predict("text"))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("__found.lang")).otherwise(UNKNOWN),
            "score": F.when(lettered, F.col("__found.score")).otherwise(0.0),
        }
    ).drop("__found")


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; four of five id folds may serve as examples."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out("doc_id", 5, 0))
    model = fit(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
