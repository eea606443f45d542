"""Web archives as a Spark data source.

``register(spark)`` adds the format ``warc``, which reads and writes folders
of ``.warc.gz`` files.  Each record is a gzip member of its own whose header
states its length, so a reader unpacks a record's header, tests the filters on
it and skips the rest if the record or its payload is not wanted.  Members without that length (from other writers) are unpacked to
their end.

Folders are opened through ``pyarrow.fs``: local and shared mounts, S3, GCS
and HDFS.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from stallbook.session import new_run_dir, stored

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "refers_to string, payload_bytes bigint, payload binary"
)
_ARROW = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "payload_digest", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_FIRST_READ = 1 << 14
_HEADER_STEP = 512  # bytes unpacked at a time while headers are read
_BATCH_BYTES = 8 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(content: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its packed and unpacked length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(content) + packer.flush()
    size = 12 + 12 + len(packed) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(content) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _base32(sha1: str) -> str:
    """The form archives use, from that or from hexadecimal digits."""
    return base64.b32encode(bytes.fromhex(sha1)).decode() if len(sha1) == 40 else sha1


def _record(row: dict) -> bytes:
    """A response with its HTTP message, or a revisit with the message's header only."""
    response = row["record_type"] == "response"
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + payload if response else http
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{_base32(row['payload_digest'])}",
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": None if response else _SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in fields.items() if v is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


class _Written(WriterCommitMessage):
    def __init__(self, name: str | None):
        self.name = name


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one hidden file; the commit gives the files their names.

    A lost or repeated task so leaves nothing that a reader would see.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.path)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    if out is None:
                        store.create_dir(folder, recursive=True)
                        out = store.open_output_stream(f"{folder}/.{name}", compression=None)
                    out.write(_member(_record(row)))
        if out is None:
            return _Written(None)
        out.close()
        return _Written(name)

    def commit(self, messages) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        for message in messages:
            if message is not None and message.name:
                store.move(f"{folder}/.{message.name}", f"{folder}/{message.name}")


class _Member:
    """The gzip member at a file's position, unpacked no further than asked."""

    def __init__(self, file):
        self.file, self.start, self.content = file, file.tell(), b""
        self.packed = file.read(_FIRST_READ)
        self.unpacker = zlib.decompressobj(31)
        stated = len(self.packed) >= 20 and self.packed[3] & 4 and self.packed[12:14] == b"sl"
        self.length = struct.unpack("<I", self.packed[16:20])[0] if stated else None

    def after_blank_line(self, start: int) -> int:
        """Where the header that begins at ``start`` ends."""
        while (end := self.content.find(b"\r\n\r\n", start)) < 0:
            self.packed = self.packed or self.file.read(_FIRST_READ)
            if self.unpacker.eof or not self.packed:
                return len(self.content)
            self.content += self.unpacker.decompress(self.packed, _HEADER_STEP)
            self.packed = self.unpacker.unconsumed_tail
        return end + 4

    def unpack(self) -> None:
        """Unpacks what is left, which also tells the length if the member doesn't state it."""
        parts = [self.content]
        while not self.unpacker.eof and (more := self.packed or self.file.read(1 << 20)):
            parts.append(self.unpacker.decompress(more))
            self.packed = b""
        self.content = b"".join(parts)
        self.length = self.length or self.file.tell() - len(self.unpacker.unused_data) - self.start


class WarcReader(DataSourceReader):
    """One task per file; equality, ``in`` and prefix filters on header columns are tested before unpacking."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters):
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith)) and test.attribute[0] in _HEADERS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self):
        store, folder = fs.FileSystem.from_uri(self.path)
        files = store.get_file_info(fs.FileSelector(folder, recursive=True))
        names = sorted(f.path for f in files if f.base_name.endswith(".warc.gz") and not f.base_name.startswith("."))
        return [InputPartition(name) for name in names] or [InputPartition(None)]

    def _wanted(self, row: dict) -> bool:
        for test in self.tests:
            value = row[test.attribute[0]]
            if value is None:
                return False
            if isinstance(test, EqualTo) and value != test.value:
                return False
            if isinstance(test, In) and value not in test.value:
                return False
            if isinstance(test, StringStartsWith) and not value.startswith(test.value):
                return False
        return True

    def read(self, partition):
        if partition.value is None:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.value) as file:
            for row in self._records(file):
                rows.append(row)
                size += 200 + len(row["payload"] or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _records(self, file) -> Iterator[dict]:
        at, end = 0, file.size()
        while at < end:
            file.seek(at)
            member = _Member(file)
            block = member.after_blank_line(0)
            head = member.content[:block].decode("utf-8", "replace")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.split("\r\n")[1:])}
            row = {c: fields.get(h) for c, h in _HEADERS.items()}
            row |= {c: row[c] and row[c].strip("<>") for c in ("record_id", "refers_to")}
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
            wanted = self._wanted(row)
            load = wanted and self.payload and row["record_type"] == "response"
            if member.length is None or load:
                member.unpack()
            at += member.length
            if not wanted:
                continue
            size = int(fields.get("content-length", 0))
            http_end = member.after_blank_line(block) if "http" in fields.get("content-type", "") else block
            http = member.content[block:http_end].decode("latin-1").lower()
            stated = http.partition("content-length:")[2].partition("\r\n")[0].strip()
            row["payload_bytes"] = int(stated) if stated else block + size - http_end
            row["payload"] = member.content[http_end : block + size] if load else None
            if load and row["payload_digest"] and digest(row["payload"]) != row["payload_digest"]:
                raise ValueError(f"{row['record_id']}: the payload does not match its digest")
            yield row


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class WarcSource(DataSource):
    """Options: ``path``, and ``payload`` (``false`` leaves payloads packed and null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Adds the format to the session and lets Spark hand its filters over."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    Of pages with the same payload of at least ``least_bytes``, the one with
    the smallest id is stored and the others become revisits of it; rows that
    repeat that id are stored again.  A null ``html`` is an empty payload.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload"), F.octet_length(html).cast("bigint").alias("payload_bytes"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    copies = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1")
    # Only payloads that occur again are needed, and their table's true size decides how it is joined.
    first = stored(copies.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "archive")
    pages = pages.join(first, "sha1", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.col("page_id").isNull() & F.col("first").isNotNull())
    records = pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.col("sha1").alias("payload_digest"),
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archives all pages and lists the records read back, payloads checked against their digests."""
    register(spark)
    path = new_run_dir(spark, "archive")
    pages = spark.read.parquet(f"{base}/pages.parquet")
    archive(pages, path)
    records = spark.read.format("warc").load(path)
    page = {c: F.expr(f"try_cast(substring({c}, {len('urn:page:') + 1}) as {dict(pages.dtypes)['page_id']})") for c in ("record_id", "refers_to")}
    return records.select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to"), "target_uri"
    )
