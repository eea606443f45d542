"""Fill-in-the-middle training texts by rotating blocks in place.

A text is cut in two places into prefix, middle and suffix.  Sentinels are put
before the parts in one buffer, and the parts change places there: two
neighbouring blocks are exchanged by reversing each of them and then both
together.  The same rotations, backwards, give the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
_SCAN_BYTES = 1 << 20


def place_of(data: np.ndarray, wanted: list[int]) -> list[int]:
    """The byte where each of the wanted characters of a UTF-8 text begins; ``wanted`` is in order.

    The text is scanned a megabyte at a time, as far as the last of them.
    """
    found, before = [], 0
    for at in range(0, len(data), _SCAN_BYTES):
        starts = (data[at : at + _SCAN_BYTES] & 0xC0) != 0x80
        here = before + int(np.count_nonzero(starts))
        if len(found) < len(wanted) and wanted[len(found)] < here:
            places = np.flatnonzero(starts)
            while len(found) < len(wanted) and wanted[len(found)] < here:
                found.append(at + int(places[wanted[len(found)] - before]))
        if len(found) == len(wanted):
            break
        before = here
    return found + [len(data)] * (len(wanted) - len(found))


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchanges the neighbouring blocks ``start:cut`` and ``cut:end`` in place."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        half = (b - a) // 2
        left = view[a : a + half].copy()
        view[a : a + half] = view[b - half : b][::-1]
        view[b - half : b] = left[::-1]


def arrange(text: bytes, first: int, last: int, form: str) -> bytes:
    """``text`` with its middle, the bytes ``first:last``, moved behind the other parts."""
    buffer = bytearray(text)
    buffer[last:last] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = first + len(PREFIX), last + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle, suffix, len(buffer))
    if form == "spm":
        # The suffix, now second, goes before the prefix.
        rotate(buffer, 0, middle, middle + len(buffer) - suffix)
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``arrange`` was given."""
    buffer = bytearray(output)
    middle = buffer.find(MIDDLE)
    if form == "spm":
        prefix = buffer.find(PREFIX)
        rotate(buffer, 0, prefix, middle)
        suffix = middle - prefix
    else:
        suffix = buffer.find(SUFFIX)
    size = len(buffer) - middle
    rotate(buffer, suffix, middle, len(buffer))
    del buffer[suffix + size : suffix + size + len(SUFFIX)]
    del buffer[suffix : suffix + len(MIDDLE)]
    del buffer[: len(PREFIX)]
    return bytes(buffer)


def _drawn(key: str, seed: int, which: int) -> Column:
    """The ``which``-th 32-bit number drawn for a row; rows with the same key draw alike."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(name, 256), 8 * which + 1, 8), 16, 10).cast("bigint")


def with_middles(
    docs: DataFrame,
    key: str = "doc_id",
    seed: int = 1,
    plain_share: int = PLAIN_SHARE,
    suffix_first_share: int = SUFFIX_FIRST_SHARE,
) -> DataFrame:
    """``docs`` with each ``text`` arranged for filling in its middle, in the column ``arranged``.

    Cuts fall between characters, anywhere in the text.  They and the form are
    drawn from ``key`` and ``seed``, so a rerun gives the same rows.  ``form``
    is 'plain' (the text as it is) for ``plain_share`` percent of the texts,
    for empty ones and for those that hold a sentinel; of the rest,
    ``suffix_first_share`` percent are 'spm' (suffix, prefix, middle) and the
    others 'psm'.  ``n`` counts characters; ``prefix_chars`` and
    ``middle_chars`` are null in plain texts.  A null text counts as empty and
    a null key as an empty one.  Columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    n = F.length(text).cast("bigint")
    cuts = [_drawn(key, seed, k) % (n + 1) for k in (0, 1)]
    first, last = F.least(*cuts), F.greatest(*cuts)
    held = F.lit(False)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        held |= F.contains(text, F.lit(sentinel.decode()))
    plain = (n == 0) | held | (_drawn(key, seed, 2) % 100 >= 100 - plain_share)
    form = F.when(plain, "plain").when(_drawn(key, seed, 3) % 100 < suffix_first_share, "spm").otherwise("psm")

    @F.arrow_udf("string")
    def arranged(texts: pa.Array, forms: pa.Array, prefixes: pa.Array, middles: pa.Array) -> pa.Array:
        def rows() -> Iterator[bytes]:
            for text, form, a, b in zip(texts.cast(pa.binary()), forms, prefixes, middles, strict=True):
                text, form = text.as_py(), form.as_py()
                if form == "plain":
                    yield text
                else:
                    a = a.as_py()
                    yield arrange(text, *place_of(np.frombuffer(text, np.uint8), [a, a + b.as_py()]), form)

        return pa.array(rows(), pa.binary()).cast(pa.string())

    found = docs.withColumns({
        "n": n, "form": form,
        "prefix_chars": F.when(~plain, first), "middle_chars": F.when(~plain, last - first),
    })
    return found.withColumn("arranged", arranged(text, "form", "prefix_chars", "middle_chars"))


def restored(output: str, form: str) -> Column:
    """The whole text again, from the columns with its arrangement and form."""

    @F.arrow_udf("string")
    def text(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(outputs.cast(pa.binary()), forms, strict=True)
        rows = (row.as_py() if form.as_py() == "plain" else restore(row.as_py(), form.as_py()) for row, form in rows)
        return pa.array(rows, pa.binary()).cast(pa.string())

    return text(output, form)


def document_middles(spark: SparkSession, base: str) -> DataFrame:
    """Arranges every document, rebuilds it, and returns the digests of both."""
    found = with_middles(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("arranged", 256).alias("output_sha256"),
        F.sha2(restored("arranged", "form"), 256).alias("restored_sha256"),
    )
