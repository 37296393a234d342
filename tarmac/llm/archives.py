"""Legacy ARC archives converted to WARC, and WARC archives read back.

An ARC file is a row of records without any framing but their declared
lengths.  The first describes the file and names its version; version 1 has
five fields on a record's header line, version 2 ten.  WARC wants more: a
record id, a type, a digest of the payload and an ISO timestamp, all of which
follow from what ARC has.

Payload bytes pass through Spark's text reader and writer unchanged, so
archives can lie in any store that Spark can write to.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_1 = ("url", "ip", "date", "type", "length")
VERSION_2 = ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length")
LAYOUTS = {b"1": VERSION_1, b"2": VERSION_2}
REVISIT_BYTES = 100
ROWS_OUT_BYTES = 4 << 20
CRLF = b"\r\n"
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    """One ARC record: its header fields by name, and its payload."""

    fields: dict[str, str]
    payload: memoryview


def read_arc(content: memoryview) -> Iterator[ArcRecord]:
    """The records of an ARC file after its description.

    Fields are cut from the right, since old URLs may hold spaces.  Raises
    ``ValueError`` for an unknown version or a record that is cut short."""
    at, layout, data = 0, VERSION_1, content.obj if isinstance(content.obj, bytes) else bytes(content)
    while at < len(data):
        if data[at : at + 1] == b"\n":  # the line feed that ends the record before
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end] if end >= 0 else b""
        description = line.startswith(b"filedesc://")
        parts = line.rsplit(b" ", len(VERSION_1 if description else layout) - 1)
        if len(parts) != len(VERSION_1 if description else layout) or not parts[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        start, size = end + 1, int(parts[-1])
        if start + size > len(data):
            raise ValueError(f"ARC record cut short: {line[:200]!r}")
        if description:
            version = data[start : start + size].split(b" ", 1)[0]
            if version not in LAYOUTS:
                raise ValueError(f"unknown ARC version {version!r}")
            layout = LAYOUTS[version]
        else:
            yield ArcRecord({k: v.decode("utf-8", "replace") for k, v in zip(layout, parts)}, content[start : start + size])
        at = start + size


def iso_time(stamp: str) -> str:
    """ARC's ``YYYYMMDDhhmmss`` as WARC's ISO 8601; missing parts are lowest."""
    digits = (stamp if stamp.isdigit() else "")[:14]
    full = digits + "00000101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def parse_arcs(files: DataFrame) -> DataFrame:
    """One row per record of ARC files (``content`` binary): ``record_id``,
    a UUID made from URL, date and digest, ``url``, ``date``,
    ``content_type``, ``payload``, ``payload_bytes`` and ``payload_digest``
    (SHA-256, hexadecimal)."""
    names = ["record_id", "url", "date", "content_type", "payload", "payload_bytes", "payload_digest"]
    types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for content in (x.as_py() for batch in batches for x in batch.column(0)):
            for fields, payload in read_arc(memoryview(content or b"")):
                digest, date = hashlib.sha256(payload).hexdigest(), iso_time(fields["date"])
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields['url']} {date} {digest}")
                rows.append((f"urn:uuid:{name}", fields["url"], date, fields["type"], bytes(payload), len(payload), digest))
                size += len(payload)
                if size >= ROWS_OUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return files.select("content").mapInArrow(parse, "record_id string, url string, date string, content_type string, payload binary, payload_bytes long, payload_digest string")


def find_revisits(records: DataFrame, order: str = "url") -> DataFrame:
    """The records with ``refers_to``: of records with equal payloads of at
    least ``REVISIT_BYTES`` bytes, the ``order`` of the first, for all others
    but that one; null for the rest."""
    large = records.where(F.col("payload_bytes") >= REVISIT_BYTES)
    first = large.groupBy("payload_digest").agg(F.min(order).alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")
    other = F.col(order) != F.col("_first")
    joined = records.join(first.drop("_copies"), "payload_digest", "left")
    return joined.withColumn("refers_to", F.when((F.col("payload_bytes") >= REVISIT_BYTES) & other, F.col("_first"))).drop("_first")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (as from :func:`parse_arcs`, with ``refers_to``, the URL
    of the record that a revisit refers to) as WARC/1.1 archives.  A revisit
    has no payload of its own; its digest and length are declared.  An empty
    table writes no record."""
    revisit = F.col("refers_to").isNotNull()

    def field(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(PROFILE)), field("WARC-Refers-To-Target-URI", F.col("refers_to")))).otherwise(""),
        field("Content-Type", F.col("content_type")),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit("\r\n"),
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat(head, body)).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC archives in a folder: ``headers`` (a
    map, names as written) and ``payload``.  Lengths are taken from
    ``Content-Length``, so payloads may hold anything."""
    import zlib

    types = [pa.map_(pa.string(), pa.string()), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x.as_py() for batch in batches for x in batch.column(0)):
            inflate, have, rows, size = zlib.decompressobj(31), b"", [], 0
            for k in range(0, len(content), 1 << 20):
                have += inflate.decompress(content[k : k + (1 << 20)])
                while inflate.eof and inflate.unused_data:  # the next gzip member
                    rest, inflate = inflate.unused_data, zlib.decompressobj(31)
                    have += inflate.decompress(rest)
                at = 0
                while (end := have.find(b"\r\n\r\n", at)) >= 0:
                    version, *lines = have[at:end].split(CRLF)
                    if not version.startswith(b"WARC/"):
                        raise ValueError(f"not a WARC record: {version[:200]!r}")
                    headers = [tuple(x.decode("utf-8", "replace").split(": ", 1)) for x in lines]
                    start, length = end + 4, int(dict(headers)["Content-Length"])
                    if start + length + 4 > len(have):
                        break
                    rows.append((headers, have[start : start + length]))
                    size, at = size + length, start + length + 4
                    if size >= ROWS_OUT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["headers", "payload"])
                        rows, size = [], 0
                have = have[at:]
            if have:
                raise ValueError("WARC archive cut short")
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["headers", "payload"])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(parse, "headers map<string,string>, payload binary")
