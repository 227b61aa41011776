"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its record lines; each record is such a line,
the declared number of bytes and a line feed. The converter reads both versions of the format and writes
a WARC record for each capture, with an identifier derived from its place in the archive, an ISO timestamp, a type and a
payload digest. Of captures with equal payloads one is written in full and the others as revisits of it.

Archives are written by Spark's text writer, whose row separator is the end of a WARC record, so files appear
only when their task commits, on any file system Spark can write to.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
ADDRESS = re.compile(rb"[0-9A-Fa-f]*[.:][0-9A-Fa-f.:]+")
RECORD_END = "\r\n\r\n"
CAPTURE_SCHEMA = ("record_id string, url string, ip string, date string, content_type string, http_header binary, payload binary, "
                  "payload_bytes long, payload_digest string")
WARC_SCHEMA = ("record_id string, record_type string, url string, date string, refers_to string, http_header string, "
               "payload binary, payload_bytes long, payload_digest string")


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing blank line, and the body; all is body if there is no header."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (b"", block)


def iso_date(digits: str) -> str:
    """``20010203040506`` as ``2001-02-03T04:05:06Z``; missing parts of a shorter date count as their first value."""
    full = digits[:14] + "19700101000000"[len(digits):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def parse_arc(data: bytes, name: str) -> Iterator[tuple]:
    """Captures of one ARC file, in the columns of `CAPTURE_SCHEMA`.

    A URL may contain spaces and lack a scheme. A line of prose can end like a record line ("in May 2001 about 500"), so a
    URL without colon needs an IP address or a full date beside it. Bytes that are no record are passed over up to the next record line, and
    a record cut off by the end of the file is left out.
    """
    fields, at = ARC_FIELDS[b"1"], 0
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].rstrip(b"\r")
        parts = line.rsplit(b" ", 4 if line.startswith(b"filedesc:") else len(fields) - 1)
        if end < 0 or not parts[-1].isdigit() or len(parts) < 5 or not re.fullmatch(rb"\d{4,14}", parts[2]) or not (
                b":" in parts[0] or ADDRESS.fullmatch(parts[1]) or len(parts[2]) == 14):
            at = end + 1 if end >= 0 else len(data)
            continue
        block = data[end + 1:end + 1 + int(parts[-1])]
        if len(block) == int(parts[-1]):
            if line.startswith(b"filedesc:"):
                fields = ARC_FIELDS.get(block[:1], fields)
            else:
                url, ip, date, kind = (p.decode(errors="replace") for p in parts[:4])
                header, payload = _split_http(block)
                identity = uuid.UUID(bytes=hashlib.sha256(f"{name} {at} {url} {date}".encode()).digest()[:16], version=5)
                yield (f"<urn:uuid:{identity}>", url, ip, iso_date(date), kind, header, payload, len(payload), hashlib.sha256(payload).hexdigest())
        at = end + 2 + int(parts[-1])


def parse_warc(data: bytes, name: str) -> Iterator[tuple]:
    """Records of one WARC file, in the columns of `WARC_SCHEMA`; a revisit has no payload and no payload size."""
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:end - 4].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        header, payload = _split_http(data[end:end + size])
        whole = head["WARC-Type"] != "revisit"
        yield (head["WARC-Record-ID"], head["WARC-Type"], head.get("WARC-Target-URI"), head["WARC-Date"], head.get("WARC-Refers-To"),
               header.decode(errors="replace"), payload if whole else None, len(payload) if whole else None,
               head.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None)
        at = end + size + len(RECORD_END)


def _read(spark: SparkSession, path: str, parse: Callable, schema: str) -> DataFrame:
    """Rows that ``parse`` finds in each file under ``path``, gzipped or not."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows, size = [], 0
                for row in parse(data, name.as_py().rsplit("/", 1)[-1]):
                    rows.append(row)
                    size += len(row[6] or b"")
                    if size > 8_000_000:
                        yield _batch(rows, shape)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, shape)

    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    shape = [(n, kinds[t]) for n, t in (column.split() for column in schema.split(", "))]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def _batch(rows: list[tuple], shape: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), shape)], names=[n for n, _ in shape])


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the ARC files under ``path``."""
    return _read(spark, path, parse_arc, CAPTURE_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records in the WARC files under ``path``."""
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def write_archive(records: DataFrame, path: str, end: str = RECORD_END) -> None:
    """Write a table of one binary column as gzipped archive files, each row followed by ``end``."""
    (column,) = records.columns
    records.select(F.col(column).cast("string").alias("value")).write.option("lineSep", end).option(
        "compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _warc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            first, header = row["first"], row["http_header"]
            block = header if first else header + row["payload"]
            kind = "revisit" if first else "response" if header else "resource"
            head = [("WARC-Type", kind), ("WARC-Record-ID", row["record_id"]), ("WARC-Date", row["date"]), ("WARC-Target-URI", row["url"]),
                    ("WARC-IP-Address", row["ip"]), ("WARC-Payload-Digest", "sha256:" + row["payload_digest"])]
            if first:
                head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                         ("WARC-Refers-To", first["record_id"]), ("WARC-Refers-To-Target-URI", first["url"]), ("WARC-Refers-To-Date", first["date"])]
            head += [("Content-Type", "application/http;msgtype=response" if header else row["content_type"]), ("Content-Length", str(len(block)))]
            records.append("\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head)]).encode() + b"\r\n\r\n" + block)
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, least_bytes: int = 100) -> None:
    """Write the captures in the ARC files under ``arc_path`` as WARC files in the new folder ``warc_path``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the first by ``order`` (by default date and URL) is
    written in full and the others revisit it; smaller payloads are always written. Captures of
    protocols without an HTTP header become resource records. An archive without captures gives no record.
    """
    captures = read_arc(spark, arc_path)
    order = F.struct(F.col("date"), F.col("url")) if order is None else order
    firsts = (
        captures.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min_by(F.struct("record_id", "url", "date"), F.struct(order, F.col("record_id"))).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    joined = captures.join(firsts, F.col("payload_digest") == F.col("digest"), "left").withColumn(
        "first", F.when(F.col("first.record_id") != F.col("record_id"), F.col("first")))
    write_archive(joined.drop("digest").mapInArrow(_warc_records, "record binary"), warc_path)
