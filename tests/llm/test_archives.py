"""Conversion of old web archives, on files that the tests write byte by byte."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from tickflow.llm.archives import capture_report, digest, http_field, read_arc, read_warc, with_revisits, write_warc

FIELDS = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version: int, captures: list[tuple[str, bytes]], day: str = "20010203040506") -> bytes:
    more = " 200 - - 0 a.arc" if version == 2 else ""
    about = b"%d 0 test\n%s\n" % (version, FIELDS[version])
    parts = [("filedesc://a.arc", about), *captures]
    return b"\n".join(f"{url} 192.0.2.1 {day} text/html{more} {len(block)}\n".encode() + block for url, block in parts) + b"\n"


def page(number: int, payload: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Id: %d\r\n\r\n" % number + payload


def store(tmp_path, name: str, data: bytes) -> None:
    (tmp_path / "arc").mkdir(exist_ok=True)
    (tmp_path / "arc" / f"{name}.arc.gz").write_bytes(gzip.compress(data))


def test_both_versions_become_warc_records(spark, tmp_path):
    # Payloads with bytes that are no UTF-8, with blank lines and with text like a header.
    odd = b"\xff\xfe\r\n\r\nhttp://x 192.0.2.1 20010203040506 text/html 3\nabc\n\n"
    store(tmp_path, "one", arc(1, [("http://a/x y", page(1, odd)), ("dns:a", b"a 192.0.2.1"), ("http://b/", page(2, b""))]))
    store(tmp_path, "two", arc(2, [("http://c/", page(3, b"three\n"))], "200102030405"))
    write_warc(read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    rows = {r.uri: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert rows["http://a/x y"].payload == odd and rows["http://a/x y"].payload_digest == digest(odd)
    assert rows["http://a/x y"].date == "2001-02-03T04:05:06Z" and rows["http://c/"].date == "2001-02-03T04:05:00Z"
    assert (rows["dns:a"].record_type, rows["dns:a"].payload) == ("resource", b"a 192.0.2.1")
    assert rows["http://b/"].payload == b"" and rows["http://c/"].payload == b"three\n"
    assert sorted(r.record_type for r in rows.values()) == ["resource", "response", "response", "response", "warcinfo"]
    assert len({r.record_id for r in rows.values()}) == 5


def test_files_say_what_they_hold(spark, tmp_path):
    store(tmp_path, "one", arc(1, [("http://a/", page(1, b"text"))]))
    write_warc(read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in sorted((tmp_path / "warc").glob("*.gz")))
    record = text[text.index(b"WARC-Type: response") :]
    assert b"WARC-Payload-Digest: sha1:" + digest(b"text").encode() in record
    assert b"Content-Length: %d\r\n\r\n" % len(page(1, b"text")) + page(1, b"text") + b"\r\n\r\n" in record


def test_equal_payloads_are_stored_once(spark, tmp_path):
    payloads = {1: b"same", 2: b"other", 3: b"same", 4: b"", 5: b"same", 6: b"", 7: b"ab", 8: b"ab"}
    store(tmp_path, "one", arc(1, [(f"http://{n}", page(n, p)) for n, p in payloads.items()]))
    records = read_arc(spark, str(tmp_path / "arc"))
    for at_least in (0, 3):
        warcs = str(tmp_path / f"warc{at_least}")
        write_warc(with_revisits(records, http_field("X-Id").cast("long"), at_least), warcs)
        rows = capture_report(spark, warcs, "X-Id").collect()
        assert len(rows) == len(payloads)
        for r in rows:
            last = max(n for n, p in payloads.items() if p == payloads[r.id])
            first = last == r.id or len(payloads[r.id]) < at_least
            assert (r.payload_bytes, r.payload_digest) == (len(payloads[r.id]), digest(payloads[r.id]))
            assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last))
    stored = read_warc(spark, str(tmp_path / "warc0")).filter("record_type = 'revisit'").agg(F.max(F.length("payload"))).first()[0]
    assert stored == 0


def test_cut_and_damaged_archives(spark, tmp_path):
    whole = arc(1, [("http://a/", page(1, b"a" * 100)), ("http://b/", page(2, b"b" * 100))])
    store(tmp_path, "cut", whole[:-50])
    store(tmp_path, "next", arc(1, [("http://c/", page(3, b"c"))]))
    rows = {r.uri: r for r in read_arc(spark, str(tmp_path / "arc")).collect()}
    assert rows["http://b/"].truncated and not rows["http://a/"].truncated
    assert rows["http://c/"].payload == b"c"
    store(tmp_path, "bad", whole.replace(b"http://b/ ", b"http://b/"))
    try:
        read_arc(spark, str(tmp_path / "arc")).collect()
        raise AssertionError("a damaged header was accepted")
    except Exception as error:
        assert "no ARC header of version 1" in str(error)


def test_archive_without_captures(spark, tmp_path):
    store(tmp_path, "none", arc(2, []))
    write_warc(with_revisits(read_arc(spark, str(tmp_path / "arc")), F.lit(1)), str(tmp_path / "warc"))
    assert capture_report(spark, str(tmp_path / "warc"), "X-Id").collect() == []
