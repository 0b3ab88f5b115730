"""Writing web pages as WARC archives and reading them back.

Each record is a gzip member of its own. Pages whose payload was stored already
become revisit records that name it by digest. Tasks write their archives to the
shared work folder and return where; that list is committed as a table, so the
archives of a lost or repeated task are never read. Readers go through an archive
in order, hold one record at a time, and check lengths and digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from techpulse.llm.tables import Scratch
from techpulse.session import shared_file

_READ_BYTES = 1 << 20
_BREAKS = re.compile(r"[\x00-\x20\x7f]")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """A record: its named fields (lower-case names) and its block."""

    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
    coder = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join([coder.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n"), coder.compress(block),
                     coder.compress(b"\r\n\r\n"), coder.flush()])


def parse_record(raw: bytes) -> Record:
    """Split an uncompressed record by its content length; anything else is an error."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} does not end after {length} bytes")
    return Record(fields, rest[:length])


def read_records(stream) -> Iterator[Record]:
    """The records of an archive in order. A truncated last record is an error."""
    coder, parts, data = zlib.decompressobj(31), [], stream.read(_READ_BYTES)
    while data:
        parts.append(coder.decompress(data))
        data = coder.unused_data if coder.eof else b""
        if coder.eof:
            yield parse_record(b"".join(parts))
            coder, parts = zlib.decompressobj(31), []
        data = data or stream.read(_READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends within a record")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    """The page that a record id names; null for the ids of other writers."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _http_payload(record: Record, location: str) -> tuple[int, str | None, bytes | None]:
    """Length, digest and payload of an HTTP record; revisits have no payload."""
    http, _, payload = record.block.partition(b"\r\n\r\n")
    declared = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    named, given = record.fields.get("warc-payload-digest", ""), None
    if named.lower().startswith("sha1:"):
        given = named[5:]
    if record.fields["warc-type"] == "revisit":
        return int(declared[1]) if declared else 0, given, None
    digest = payload_digest(payload)
    if given not in (None, digest):
        raise ValueError(f"{location}: the payload of {record.fields.get('warc-record-id')} does not match its digest")
    return len(payload), digest, payload


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with the payload, or a revisit with its HTTP header alone."""
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if url:
        fields["WARC-Target-URI"] = _BREAKS.sub(lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to:
        fields |= {"WARC-Refers-To": refers_to, "WARC-Profile": PROFILE}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return member(fields, http if refers_to else http + payload)


def write_archives(pages: DataFrame, scratch: Scratch, archive_bytes: int = 256 << 20, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives of about
    ``archive_bytes`` and return their ``path`` and number of ``records``.

    Of the pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is stored and the others refer to it. Rows that repeat it
    whole are stored again. A null payload is empty; a null ``page_id`` counts as
    the smallest.
    """
    page = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = page.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored", F.lit(True).alias("again"))
    marked = page.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "stored", (F.col("again") & ~F.equal_null("stored", "page_id")).alias("revisit"))
    folder = f"{scratch.folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records, paths, counts = None, "", 0, [], []
        for batch in batches:
            for page_id, url, html, stored, revisit in zip(*(c for c in batch.columns)):
                if out is None:
                    system, path = shared_file(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    system.create_dir(path.rsplit("/", 1)[0])
                    out, records = system.open_output_stream(path, compression=None), 0
                    paths.append(f"{folder}/{path.rsplit('/', 1)[1]}")
                out.write(page_record(page_id.as_py(), url.as_py(), html.as_py().encode(),
                                      _name(stored.as_py()) if revisit.as_py() else None, date))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    counts.append(records)
        if out is not None:
            out.close()
            counts.append(records)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], names=["path", "records"])

    return scratch.save(marked.mapInArrow(write, "path string, records bigint"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read all records of the archives named by ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (null for revisits). A payload that does not
    match its digest is an error. Archives of other writers can be read as well:
    records other than responses and revisits are skipped, and ``page_id`` is null
    where the record's id names no page.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for location in batch.column(0).to_pylist():
                system, path = shared_file(location)
                rows, held = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        f = record.fields
                        if f.get("warc-type") not in ("response", "revisit"):
                            continue
                        rows.append((_page(f.get("warc-record-id")), f.get("warc-target-uri"), f["warc-type"],
                                     _page(f.get("warc-refers-to")), *_http_payload(record, location)))
                        held += len(record.block)
                        if held > _READ_BYTES * 4:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary")
