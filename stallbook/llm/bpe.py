"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are cut into words, and each block of texts keeps every different word
once.  An index maps each mergeable pair of neighbouring tokens to all its
positions in these words.  Ranks are applied in ascending order, each to its
whole list at once, and only the lists of pairs next to a merge change.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.batches import Piece, pieces, word_hashes

BLOCK_BYTES = 8 << 20
_LETTER, _NUMBER, _MARK, _BLANK, _SPECIAL = range(5)
_kinds: list[np.ndarray] = []


@dataclass
class Vocabulary:
    """A tokenizer file's tokens and merges.

    ``pairs`` holds the mergeable pairs as sorted keys with ``ranks`` beside
    them; ``merges`` gives left, right and merged token of each rank.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merges: list[tuple[int, int, int]]
    token_ends: np.ndarray
    token_bytes: np.ndarray
    special: dict[bytes, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads a byte-level BPE file in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        # Visible Latin-1 characters stand for their own byte, characters from 256 on for the others.
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in own]
        byte_of = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {x["content"].encode(): x["id"] for x in content["added_tokens"]}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        spelled |= {i: token for token, i in special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        char_of = {b: c for c, b in byte_of.items()}
        parts = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in merges]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in parts]
        keys = np.array([(a << 32) | b for a, b, _ in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        return cls(
            np.array([ids[char_of[b]] for b in range(256)], np.int32),
            keys[order],
            order.astype(np.int32),
            merges,
            np.concatenate([[0], np.cumsum([len(t) for t in tokens])]),
            np.frombuffer(b"".join(tokens), np.uint8),
            special,
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it has none."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], -1)


def _character_kinds() -> np.ndarray:
    """For every code point: letter, number, white space or other mark."""
    if not _kinds:
        kinds = np.full(0x110000, _MARK, np.uint8)
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
            kinds[[ord(c) for c in regex.findall(pattern, every)]] = kind
        kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _BLANK
        _kinds.append(kinds)
    return _kinds[0]


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, the kind of its character."""
    kinds = _character_kinds()
    out = kinds[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for k in (1, 2, 3):
            more = size > k
            code[more] = (code[more] << 6) | (data[lead[more] + k] & 0x3F)
        kind = kinds[code]
        for k in range(4):
            more = size > k
            out[lead[more] + k] = kind[more]
    return out


def word_starts(piece: Piece, special: dict[bytes, int]) -> tuple[np.ndarray, dict[int, int]]:
    """Where words begin, and which of them are special tokens.

    A word is a run of letters, of numbers or of other marks with at most one
    space before it, an English contraction's end, or white space.
    """
    data, n = piece.data, len(piece.data)
    kinds = _byte_kinds(data)
    edge = np.zeros(n + 1, bool)
    edge[piece.ends] = True
    named = {}
    raw = data.tobytes() if special else b""
    for token, token_id in special.items():
        at = raw.find(token)
        while at >= 0:
            if not edge[at + 1 : at + len(token)].any():
                named[at] = token_id
                kinds[at : at + len(token)] = _SPECIAL
                edge[[at, at + len(token)]] = True
                at += len(token) - 1
            at = raw.find(token, at + 1)
    change = edge[:n].copy()
    change[1:] |= kinds[1:] != kinds[:-1]
    start = np.flatnonzero(change)
    end = np.append(start[1:], n)
    begins = np.zeros(n + 3, bool)
    begins[start] = True
    # The last character of white space before a word stands alone, or joins the word if it is a space.
    blank = np.flatnonzero((kinds[start] == _BLANK) & ~edge[end])
    last = end[blank] - 1
    for _ in range(3):
        last = np.where((data[last] & 0xC0) == 0x80, last - 1, last)
    begins[last] = True
    joined = data[last] == 32
    begins[end[blank][joined]] = False
    # 's 't 'm 'd 're 've 'll after a word's end are words of their own.
    quote = np.flatnonzero((data[start] == 39) & (end - start == 1) & begins[start] & ~edge[end])
    quote = quote[kinds[end[quote]] == _LETTER]
    a, room = end[quote], end[np.minimum(quote + 1, len(end) - 1)] - end[quote]
    b = data[np.minimum(a + 1, n - 1)]
    one = np.isin(data[a], np.frombuffer(b"stmd", np.uint8))
    two = (room > 1) & (((data[a] == 114) | (data[a] == 118)) & (b == 101) | (data[a] == 108) & (b == 108))
    begins[a[one | two]] = False
    begins[a[one] + 1] = True
    begins[a[two] + 2] = True
    return np.flatnonzero(begins[:n]), named


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def merge_words(data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the words ``data[ends[i]:ends[i + 1]]``, and where each word's ids begin."""
    token = np.append(vocabulary.byte_ids[data], -1)
    after, before = np.arange(1, len(data) + 2, dtype=np.int32), np.arange(-1, len(data), dtype=np.int32)
    after[ends[1:] - 1] = before[ends[:-1]] = len(data)
    after[-1] = before[-1] = len(data)
    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def note(at: np.ndarray) -> None:
        """Adds the pairs that start at these positions to the lists of their ranks."""
        ranks = vocabulary.rank(token[at], token[after[at]])
        if len(at) > 1:
            # NumPy sorts 16-bit numbers by counting, which takes far less time.
            order = np.argsort(ranks.astype(np.uint16) if len(vocabulary.merges) < 1 << 16 else ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            groups = zip(ranks[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True)
        else:
            groups = [(int(ranks[0]), 0, 1)] if len(at) else []
        for rank, a, b in groups:
            if rank >= 0:
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(at[a:b])

    note(np.flatnonzero(after[:-1] < len(data)))
    while waiting:
        rank = heapq.heappop(waiting)
        found = index.pop(rank)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        left, right, merged = vocabulary.merges[rank]
        at = at[(token[at] == left) & (token[after[at]] == right)]
        if left == right and len(at) > 1:
            # Of overlapping pairs, the first, third and so on are merged.
            at = np.sort(at)
            chained = np.append(False, after[at[:-1]] == at[1:])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        further = after[gone]
        token[at], token[gone] = merged, -1
        after[at] = further
        before[further] = at
        before[-1] = len(data)
        previous = before[at]
        note(np.concatenate([at[further < len(data)], previous[(previous < len(data)) & (token[previous] != merged)]]))
    alive = token[:-1] >= 0
    return token[:-1][alive], np.concatenate([[0], np.cumsum(alive)])[ends]


def encode(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids begin; a null text has none."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for block in pieces(texts, BLOCK_BYTES):
        hashes, spans, counts, named = [], [], [], {}
        for part in pieces(pa.LargeBinaryArray.from_buffers(pa.large_binary(), block.rows, [None, pa.py_buffer(block.ends), pa.py_buffer(block.data)])):
            offset = block.ends[part.first]
            starts, special = word_starts(part, vocabulary.special)
            ends = np.append(starts[1:], len(part.data))
            named |= {offset + a: token for a, token in special.items()}
            hashes.append(word_hashes(part.data, starts, ends))
            spans.append(np.column_stack([starts, ends]) + offset)
            counts.append(np.diff(np.searchsorted(starts, part.ends)))
        spans = np.concatenate(spans)
        _, first, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        starts, lengths = spans[first, 0], np.diff(spans[first])[:, 0]
        tokens, begins = merge_words(block.data[_spread(starts, lengths)], np.append(0, np.cumsum(lengths)), vocabulary)
        if named:
            special = np.searchsorted(spans[:, 0], list(named))
            word[special] = len(begins) - 1 + np.arange(len(named))
            tokens = np.append(tokens, np.array(list(named.values()), np.int32))
            begins = np.append(begins, begins[-1] + 1 + np.arange(len(named)))
        each = np.diff(begins)[word]
        ids.append(tokens[_spread(begins[word], each)])
        text_ends = np.append(0, np.cumsum(np.concatenate(counts)))
        sizes.append(np.diff(np.append(0, np.cumsum(each))[text_ends]))
    return np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(sizes)))


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The bytes that a row of token ids stands for."""
    starts = vocabulary.token_ends[ids]
    return vocabulary.token_bytes[_spread(starts, vocabulary.token_ends[ids + 1] - starts)].tobytes()


def with_tokens(docs: DataFrame, vocabulary: Vocabulary, column: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of ``text``; a null text has an empty list."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        ids, ends = encode(texts, shared.value)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    return docs.withColumn(column, tokens("text"))


def with_checked_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``tokens`` and ``round_trip``: whether they decode to the text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<tokens:array<int>,round_trip:boolean>")
    def checked(texts: pa.Array) -> pa.Array:
        ids, ends = encode(texts, shared.value)
        bounds = zip(ends[:-1], ends[1:], strict=True)
        same = [decode(ids[a:b], shared.value) == (text.as_py() or "").encode() for text, (a, b) in zip(texts, bounds, strict=True)]
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
        return pa.StructArray.from_arrays([tokens, pa.array(same, pa.bool_())], ["tokens", "round_trip"])

    found = docs.withColumn("__checked", checked("text"))
    return found.withColumns({"tokens": F.col("__checked.tokens"), "round_trip": F.col("__checked.round_trip")}).drop("__checked")


def with_decoded(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", column: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``tokens`` stand for; broken UTF-8 becomes U+FFFD."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        rows = (np.asarray(x.values) if x.is_valid else np.zeros(0, np.int32) for x in lists)
        return pa.array([decode(ids, shared.value).decode("utf-8", "replace") for ids in rows], pa.string())

    return docs.withColumn(column, text(tokens))


def with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``n_tokens`` and SHA-256 digests of the ids and of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers.  The lists and
    texts themselves stay in the task that makes them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        ids, ends = encode(texts, shared.value)
        rows = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        texts = (decode(row, shared.value).decode("utf-8", "replace").encode() for row in rows)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(ends)),
                pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows], pa.string()),
                pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
            ],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return docs.withColumn("__digests", digests("text")).select("*", "__digests.*").drop("__digests")


def default_vocabulary() -> Vocabulary:
    """The 50,000-merge byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Encodes and decodes every document, and returns the digests of both."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_digests(docs, default_vocabulary()).drop("text")
