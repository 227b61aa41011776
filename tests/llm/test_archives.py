"""ARC parsing and exact round trips through WARC files. The captures are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from reelspark.llm.archives import convert_archives, iso_date, parse_arc, read_arc, read_warc, write_archive

OK = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
BODY = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\n"


def version_block(version):
    body = b"%d 0 made up\nfield names\n" % version
    return b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(body), body)


def record(url, date, block, version=1):
    more = b"200 - - 0 x.arc " if version == 2 else b""
    return b"%s 192.0.2.7 %s text/html %s%d\n%s\n" % (url, date, more, len(block), block)


def test_both_versions_and_damage():
    one = version_block(1) + record(b"http://a/x y", b"20010203040506", OK + BODY) + b"noise\n\nmore noise 12\n" + record(
        b"dns:a", b"2001", b"10.0.0.1") + b"http://b/ 192.0.2.7 2001 text/html 500\ncut"
    two = version_block(2) + record(b"http://c/", b"20020203", OK, 2)
    found = list(parse_arc(one, "one")) + list(parse_arc(two, "two")) + list(parse_arc(b"", "none"))
    assert [(r[1], r[3], r[5], r[6]) for r in found] == [
        ("http://a/x y", "2001-02-03T04:05:06Z", OK, BODY), ("dns:a", "2001-01-01T00:00:00Z", b"", b"10.0.0.1"),
        ("http://c/", "2002-02-03T00:00:00Z", OK, b"")]
    assert iso_date("200102030405061") == "2001-02-03T04:05:06Z"


def test_urls_without_a_scheme():
    data = version_block(1) + record(b"www.example.com/a", b"2001", OK) + b"seen in May 2001 about 500\n" + record(b"b", b"20010203", OK)
    assert [r[1] for r in parse_arc(data, "one")] == ["www.example.com/a", "b"]


def test_round_trip_with_revisits(spark, scratch):
    long = b"same page " * 20
    files = [
        version_block(1) + record(b"http://a/", b"20020101", OK + long) + record(b"http://b/", b"20010101", OK + long) + record(b"http://n/", b"20010101", OK + BODY),
        version_block(2) + record(b"http://c/", b"20030101", OK + long, 2) + record(b"http://d/", b"20030101", OK + b"short", 2) + record(
            b"http://e/", b"20030101", OK + b"short", 2) + record(b"dns:f", b"20030101", b"f 1.2.3.4", 2),
    ]
    write_archive(spark.createDataFrame([(f,) for f in files], "file binary").repartition(2), f"{scratch}/arc", end="\n")
    assert read_arc(spark, f"{scratch}/arc").count() == 7
    convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    found = {r.url: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    assert {u: r.record_type for u, r in found.items()} == {
        "http://a/": "revisit", "http://b/": "response", "http://c/": "revisit", "http://d/": "response", "http://e/": "response",
        "http://n/": "response", "dns:f": "resource"}
    assert {found[u].refers_to for u in ("http://a/", "http://c/")} == {found["http://b/"].record_id}
    assert bytes(found["http://n/"].payload) == BODY and bytes(found["http://b/"].payload) == long
    assert all(found[u].payload_digest == hashlib.sha256(long).hexdigest() for u in ("http://a/", "http://b/", "http://c/"))
    assert len({r.record_id for r in found.values()}) == 7


def test_archive_without_captures(spark, scratch):
    write_archive(spark.createDataFrame([(version_block(1),)], "file binary"), f"{scratch}/arc", end="\n")
    convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc", order=F.col("url"))
    assert read_warc(spark, f"{scratch}/warc").collect() == []
