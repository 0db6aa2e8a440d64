"""WARC archives of web pages: write them, and read them record by record.

Each record is a gzip member of its own, so archives are ordinary ``.warc.gz``
files, and a reader can begin at any record. Spark's text writer puts them into
any store that Spark can write to, an archive being one line; the zero byte
with which it ends lines is padding to gzip.

Of pages with equal content only one is stored; the others become revisit
records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Archives grow to about this many bytes of page content (before compression).
ARCHIVE_BYTES = 64_000_000

# Compressed bytes handed to the decompressor at a time.
CHUNK_BYTES = 65_536

_VERSION = b"WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "application/http; msgtype=response"
_DATE = "1970-01-01T00:00:00Z"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    """The page's number in an id made by ``_record_id``; other writers' ids have none."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record as a gzip member: a response, or a revisit of the page ``refers_to``."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": _DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "X-Payload-Length": str(len(payload)),
    }
    if refers_to is None:
        headers["Content-Type"] = _HTTP
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    else:
        headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _REVISIT_PROFILE}
        block = b""
    headers["Content-Length"] = str(len(block))
    head = "\r\n".join(f"{k}: {v}" for k, v in headers.items()).encode("utf-8", "surrogatepass")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_VERSION + b"\r\n" + head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(archive: bytes) -> Iterator[bytes]:
    """Decompressed gzip members one after another, fed to zlib in chunks."""
    at = 0
    while at < len(archive):
        if archive[at] == 0:  # padding between members
            at += 1
            continue
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            chunk = archive[at:at + CHUNK_BYTES]
            if not chunk:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(chunk))
            at += len(chunk) - len(unpacker.unused_data)
        yield b"".join(parts)


def parse_record(member: bytes) -> dict:
    """Headers, content and its digest; the record is framed by its length and checked by a SHA-1 digest.

    The content of an HTTP response is what follows the HTTP headers.
    """
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(headers["content-length"])
    content = rest[:length]
    if len(content) < length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('warc-record-id')} is not {length} bytes long")
    if headers.get("content-type", "").startswith("application/http"):
        content = content.partition(b"\r\n\r\n")[2]
    method, _, digest = headers.get("warc-payload-digest", "").rpartition(":")
    if headers.get("warc-type") == "revisit":
        return {"headers": headers, "content": None, "digest": digest or None}
    if method == "sha1" and digest != digest_of(content):
        raise ValueError(f"record {headers.get('warc-record-id')} does not match its digest")
    return {"headers": headers, "content": content, "digest": digest_of(content)}


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Archives, one per row."""
    held, size = [], 0
    for batch in batches:
        for page_id, url, html, refers_to in zip(*batch.columns):
            payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
            held.append(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py()))
            size += len(held[-1])
            if size >= ARCHIVE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["archive"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["archive"])


def write_archives(pages: DataFrame, path: str, *, min_payload_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``path``.

    Of pages with equal content of at least ``min_payload_bytes`` bytes, the
    one with the largest page_id is stored and the others refer to it. Null
    html is empty content, a null url an empty target. Repeated rows of the
    stored page are stored again, and pages with a null id always are. Other
    columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                         F.sha2(html, 256).alias("content"))
    # Copies are found on short rows; pages themselves are moved once, to where they are written.
    marks = pages.where((F.octet_length("html") >= min_payload_bytes) & F.col("page_id").isNotNull()).select(
        "page_id", "content")
    stored = marks.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where(
        "pages > 1").drop("pages")
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    key, archives = ["page_id", "content"], int(size // ARCHIVE_BYTES) + 1
    copies = marks.join(stored, "content").where("page_id != refers_to").distinct().select(*key, "refers_to")
    records = pages.repartition(archives, *key).join(copies.repartition(archives, *key), key, "left")
    packed = records.select("page_id", "url", "html", "refers_to").mapInArrow(_pack, "archive binary")
    packed.select(F.col("archive").cast("string").alias("value")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", 1).text(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            for member in members(archive.as_buffer().to_pybytes()):
                found = parse_record(member)
                headers = found["headers"]
                content, length = found["content"], headers.get("x-payload-length")
                rows.append({
                    "page_id": _page_id(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
                    "record_type": headers["warc-type"], "payload_digest": found["digest"],
                    "payload_bytes": len(content) if content is not None else length and int(length),
                    "refers_to": _page_id(headers.get("warc-refers-to")), "payload": content,
                    "record_id": headers["warc-record-id"]})
                size += len(member)
                if size > ARCHIVE_BYTES // 4:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD)


_RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ("record_id", pa.string())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, one row each.

    Columns: page_id, url, record_type, payload_digest, payload_bytes,
    refers_to, payload (null for revisits) and record_id. Archives of other
    writers can be read too; page_id and refers_to are null where their record
    ids are no page numbers, and payload_bytes is null for their revisits. A record that is cut short or
    does not match its digest is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        _read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
               "refers_to long, payload binary, record_id string")
