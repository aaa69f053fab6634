"""Legacy web archives (ARC) turned into WARC files.

An ARC file starts with a version block; each record after it has one header line, whose
fields depend on the version and end with the record's length. The converter gives every
record what WARC wants and ARC lacks: an identifier, an ISO timestamp, a type and digests.
Captures with equal payloads are stored once, the others become revisits.

Archives are read line by line as compressed text, which Spark hands to a task in order, so
a task holds one record at a time however long the archive is.
"""

from __future__ import annotations

import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.storage import Workspace
from tickflow.operators.lookups import join_counted

# Header lines by version: URL, IP address, date and type, then in version 2 result code,
# checksum, location, offset and file name, and last the length. URLs may hold spaces.
ARC_HEADERS = {
    1: re.compile(rb"(\S.*) (\S+) (\d{12,14}) (.*) (\d+)\r?"),
    2: re.compile(rb"(\S.*) (\S+) (\d{12,14}) (.*) (?:\d{3}|-) \S+ \S+ (?:\d+|-) \S+ (\d+)\r?"),
}
RECORD = "record_id string, record_type string, date string, uri string, ip_address string, content_type string, http_header binary, payload binary, payload_bytes long, payload_digest string, truncated boolean, refers_to string"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

Header = tuple[int, int, tuple]  # where the block starts, its length, and what the header says


def archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(archive, line)`` of all files at ``path``, each file whole and in order.

    Spark cuts long plain files between tasks, and a piece's first record can't be told
    from text that looks like one. Such files fail here; gzip files are never cut.
    """
    whole = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path"))
    archive = F.coalesce(whole, F.raise_error(F.lit("archives longer than spark.sql.files.maxPartitionBytes must be gzip files")).cast("long"))
    return spark.read.option("lineSep", "\n").text(path).select(archive.alias("archive"), F.col("value").cast("binary").alias("line"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """The bytes of one archive after another, in pieces."""
    for batch in batches:
        archives, start = batch["archive"].to_numpy(), 0
        while start < len(archives):
            same = archives[start:] == archives[start]
            end = len(archives) if same.all() else start + int(same.argmin())
            yield int(archives[start]), b"\n".join(batch["line"][start:end].to_pylist()) + b"\n"
            start = end


def cut_records(batches: Iterator[pa.RecordBatch], read_header: Callable[[int, bytes, int, bool], Header | None]) -> Iterator[tuple[int, int, tuple, bytes, bool]]:
    """``(archive, position, header, block, truncated)`` of each record, by its declared length."""
    archive, position, held, size, needed = None, 0, [], 0, 0

    def cut(last: bool) -> Iterator[tuple[int, int, tuple, bytes, bool]]:
        nonlocal position, held, size, needed
        data, at = b"".join(held), 0
        while True:
            while data[at : at + 1] in (b"\r", b"\n"):
                at += 1
            header = read_header(archive, data, at, last) if at < len(data) else None
            if header is None:
                needed = len(data) - at + 1
                break
            start, length, fields = header
            if start + length > len(data) and not last:
                needed = start + length - at
                break
            yield archive, position + at, fields, data[start : start + length], start + length > len(data)
            at = min(start + length, len(data))
        held, size, position = [data[at:]], len(data) - at, position + at

    for name, piece in _pieces(batches):
        if name != archive:
            yield from cut(True)
            archive, position, held, size, needed = name, 0, [], 0, 0
        held.append(piece)
        size += len(piece)
        if size >= needed:
            yield from cut(False)
    yield from cut(True)


def arc_headers() -> Callable[[int, bytes, int, bool], Header | None]:
    """Reads ARC header lines. A line that should be one and isn't fails, naming its place."""
    versions: dict[int, int] = {}

    def read(archive: int, data: bytes, at: int, last: bool) -> Header | None:
        end = data.find(b"\n", at)
        if end < 0:
            return None
        line = data[at:end]
        if line.startswith(b"filedesc://"):
            version = data[end + 1 : end + 2]
            if not version:
                return None
            versions[archive] = int(version) if version in (b"1", b"2") else 1
        match = ARC_HEADERS[versions.get(archive, 1)].fullmatch(line)
        if not match:
            raise ValueError(f"no ARC header of version {versions.get(archive, 1)}: {line[:200]!r}")
        return end + 1, int(match[5]), match.groups()[:4]

    return read


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC files write it."""
    return b32encode(sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP header with its blank line, and what follows. A block without one is all payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def _rows(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    binary = {"http_header": pa.binary(), "payload": pa.binary(), "payload_bytes": pa.int64(), "truncated": pa.bool_()}
    schema = pa.schema([(name, binary.get(name, pa.string())) for name in names])
    held, size = [], 0
    for record in records:
        held.append(dict(zip(names, record)))
        size += len(record[7]) + 500
        if size > 4_000_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _from_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[tuple]:
        for archive, position, (uri, ip, day, kind), block, truncated in cut_records(batches, arc_headers()):
            http, payload = split_http(block)
            about = uri.startswith(b"filedesc://")
            record_type = "warcinfo" if about else "resource" if http is None else "response"
            day = day.decode().ljust(14, "0")
            date = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:]}Z"
            content_type = kind.decode("utf-8", "replace") if http is None else "application/http;msgtype=response"
            record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}/{position}')}>"
            yield record_id, record_type, date, uri.decode("utf-8", "replace"), ip.decode("utf-8", "replace"), content_type, http, payload, len(payload), digest(payload), truncated, None

    return _rows(records())


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files at ``path`` as WARC records (columns of ``RECORD``).

    The version block becomes a ``warcinfo`` record, a block with an HTTP header a
    ``response``, any other a ``resource``. Identifiers depend on the file and the record's
    place in it, so reading again gives the same. A record that the file's end cuts short
    is kept and marked ``truncated``.
    """
    return archive_lines(spark, path).mapInArrow(_from_arc, RECORD)


def with_revisits(records: DataFrame, preferred: Column, at_least: int = 0) -> DataFrame:
    """``records`` in which only one response of each payload keeps it.

    That is the one with the highest ``preferred`` value (nulls last, ties by record id).
    The others become revisits that refer to it. Payloads under ``at_least`` bytes and
    truncated ones are left alone.
    """
    work = Workspace(records.sparkSession, "revisits")
    same = records.filter((F.col("record_type") == "response") & ~F.col("truncated") & (F.col("payload_bytes") >= at_least))
    same = work.keep(same.select("record_id", "payload_digest", preferred.alias("preferred")))
    first = same.groupBy("payload_digest").agg(F.max(F.struct("preferred", "record_id"))["record_id"].alias("original"), F.count("*").alias("uses"))
    first = work.keep(first.filter("uses > 1"))
    revisits = join_counted(same.select("record_id", "payload_digest"), first, "payload_digest", "uses").filter("record_id <> original")
    revisits = work.keep(revisits.select("record_id", "original"))
    again = F.col("original").isNotNull()
    return records.join(revisits, "record_id", "left").select(
        "record_id",
        F.when(again, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        *["date", "uri", "ip_address", "content_type", "http_header"],
        F.when(~again, F.col("payload")).alias("payload"),
        *["payload_bytes", "payload_digest", "truncated"],
        F.coalesce("original", "refers_to").alias("refers_to"),
    )


def _to_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for r in batch.to_pylist():
            block = (r["http_header"] or b"") + (r["payload"] or b"")
            fields = {
                "WARC-Type": r["record_type"],
                "WARC-Record-ID": r["record_id"],
                "WARC-Date": r["date"],
                "WARC-Target-URI": None if r["record_type"] == "warcinfo" else r["uri"],
                "WARC-IP-Address": r["ip_address"],
                "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
                "WARC-Block-Digest": f"sha1:{digest(block)}",
                "WARC-Refers-To": r["refers_to"],
                "WARC-Profile": SAME_PAYLOAD if r["record_type"] == "revisit" else None,
                "WARC-Truncated": "unspecified" if r["truncated"] else None,
                "Content-Type": r["content_type"],
                "Content-Length": len(block),
            }
            head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
            texts.append(f"WARC/1.1\r\n{head}\r\n".encode() + block)
        yield pa.record_batch({"value": pa.array(texts, pa.binary())})


def write_warc(records: DataFrame, folder: str) -> None:
    """Write ``records`` to ``folder`` as gzip WARC files, one for each task."""
    text = records.mapInArrow(_to_warc, "value binary").select(F.col("value").cast("string"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def _warc_header(archive: int, data: bytes, at: int, last: bool) -> Header | None:
    end = data.find(b"\r\n\r\n", at)
    if end < 0 and not last:
        return None
    first, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if end < 0 or not first.startswith("WARC/") or "content-length" not in fields:
        raise ValueError(f"no WARC header: {first[:200]!r}")
    return end + 4, int(fields["content-length"]), (fields,)


def _from_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[tuple]:
        for _, _, (fields,), block, _ in cut_records(batches, _warc_header):
            get, (http, payload) = fields.get, split_http(block)
            revisit = get("warc-type") == "revisit"
            yield get("warc-record-id"), get("warc-type"), get("warc-date"), get("warc-target-uri"), get("warc-ip-address"), get("content-type"), http, b"" if revisit else payload, None if revisit else len(payload), (get("warc-payload-digest") or "").removeprefix("sha1:"), "warc-truncated" in fields, get("warc-refers-to")

    return _rows(records())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files at ``path``. A revisit has no payload and no ``payload_bytes``."""
    return archive_lines(spark, path).mapInArrow(_from_warc, RECORD)


def http_field(name: str) -> Column:
    """Value of a field of the ``http_header``; null where it is missing."""
    value = F.regexp_extract(F.col("http_header").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.nullif(value, F.lit(""))


def capture_report(spark: SparkSession, warcs: str, id_field: str) -> DataFrame:
    """``(id, payload_bytes, payload_digest, record_type, refers_to)`` of each capture in WARC files.

    Captures are told by a number in the HTTP field ``id_field``. A revisit has the payload
    size of the response that it refers to.
    """
    work = Workspace(spark, "captures")
    records = read_warc(spark, warcs).filter(F.col("record_type").isin("response", "revisit"))
    records = work.keep(records.select("record_id", http_field(id_field).cast("long").alias("id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))
    revisits, responses = records.filter("record_type = 'revisit'"), records.filter("record_type = 'response'")
    uses = revisits.groupBy("refers_to").agg(F.count("*").alias("uses"))
    originals = responses.select(F.col("record_id").alias("refers_to"), F.col("id").alias("original"), F.col("payload_bytes").alias("size"))
    originals = work.keep(originals.join(uses, "refers_to"))
    revisits = join_counted(revisits, originals, "refers_to", "uses")
    columns = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns[:4], F.lit(None).cast("long").alias("refers_to")).union(revisits.select("id", F.col("size"), "payload_digest", "record_type", "original")).toDF(*columns)
