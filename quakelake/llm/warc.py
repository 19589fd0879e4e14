"""Web archives: writing pages as WARC records and reading them back.

A record is one gzip member: WARC headers, a block, and two line ends.  A
response's block is an HTTP header and the payload; a revisit of an equal
payload has the HTTP header alone and names the response it refers to.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.llm.shared_files import located, written

ARCHIVE_BYTES = 1 << 30
_CHUNK = 1 << 16
_PAGE = "<urn:page:"

#: Over how many tasks the pages with one payload are spread.
_SPREAD = 32


class Record(NamedTuple):
    headers: dict[str, str]  # names in lower case
    block: bytes


def digest_text(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_lines(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items()), "", ""]).encode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member; a revisit if ``refers_to`` names another page."""
    http = _header_lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"{_PAGE}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest_text(payload)}",
        "WARC-Block-Digest": f"sha1:{digest_text(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"{_PAGE}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(_header_lines("WARC/1.1", fields) + block + b"\r\n\r\n") + member.flush()


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, decompressed as they are read, with
    their block digests verified.  Raises ValueError for a damaged record."""
    waiting = b""
    while waiting or (waiting := file.read(_CHUNK)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not waiting and not (waiting := file.read(_CHUNK)):
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(waiting))
            waiting = member.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = _fields(head)
        length = int(headers["content-length"])
        block, end = rest[:length], rest[length:]
        if end != b"\r\n\r\n" or not _intact(block, headers.get("warc-block-digest")):
            raise ValueError(f"record {headers.get('warc-record-id')} is damaged")
        yield Record(headers, block)


def _fields(head: bytes) -> dict[str, str]:
    """The fields below the first line of a header, by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _intact(data: bytes, digest: str | None) -> bool:
    """Whether data fits its digest.  Digests are optional, and only SHA-1 is checked."""
    sort, _, value = (digest or "").partition(":")
    return sort.lower() != "sha1" or value.upper() in (digest_text(data), hashlib.sha1(data).hexdigest().upper())


def _page_of(record_id: str | None) -> int | None:
    """The page an id written by ``page_record`` stands for, else null."""
    number = (record_id or "").removeprefix(_PAGE).removesuffix(">")
    return int(number) if record_id != number and number.removeprefix("-").isdecimal() else None


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` (page_id long, url, html) as archives under ``folder``, a
    shared location, and returns one row per archive: path and records.

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest page_id is the response and the others revisit it.  A null html is
    an empty payload.  The result writes the files when it is computed; store it
    before use.  A repeated task writes the same files again.
    """
    paged = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keyed = paged.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least_bytes
    first = keyed.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    refers = F.when(large & (F.col("page_id") != F.col("first")), F.col("first"))
    # Equal payloads, such as empty pages, may be a large part of all: they don't meet in one task.
    first = first.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(_SPREAD)).cast("int"))
    records = keyed.join(first, ["digest", "part"], "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row, part = next(rows, None), 0
        while row:
            path, size, n = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{part:04d}.warc.gz", 0, 0
            with written(path) as file:
                while row and size < ARCHIVE_BYTES:
                    size += file.write(page_record(*row, date))
                    row, n = next(rows, None), n + 1
            yield pa.record_batch([pa.array([path]), pa.array([n], pa.int64())], names=["path", "records"])
            part += 1

    return records.mapInArrow(write, "path string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages in ``archives`` (path), from this library or others: page_id, url,
    record_type, refers_to, payload_digest, payload_bytes (of the full payload),
    payload, which is null for a revisit, and record_id.

    Only responses and revisits are pages; other records are passed over.  page_id
    and refers_to are null for records that ``write_archives`` didn't write, and so is what a
    record doesn't state.  A payload that doesn't match its digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", "record_id"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string()]
        schema = pa.schema(zip(names, types, strict=True))
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = located(path)
            with store.open_input_stream(name, compression=None) as file:
                rows, size = [], 0
                for headers, block in read_records(file):
                    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest")
                    if kind not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if kind == "response" and not _intact(payload, digest):
                        raise ValueError(f"payload of {headers.get('warc-record-id')} is damaged")
                    stated = _fields(http).get("content-length")
                    values = [
                        _page_of(headers.get("warc-record-id")),
                        headers.get("warc-target-uri"),
                        kind,
                        _page_of(headers.get("warc-refers-to")),
                        digest and digest.rpartition(":")[2],
                        len(payload) if kind == "response" else stated and int(stated),
                        payload if kind == "response" else None,
                        headers.get("warc-record-id"),
                    ]
                    rows.append(dict(zip(names, values, strict=True)))
                    size += len(payload)
                    if size > 1 << 24 or len(rows) > 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = (
        "page_id long, url string, record_type string, refers_to long, "
        "payload_digest string, payload_bytes long, payload binary, record_id string"
    )
    return archives.select("path").mapInArrow(read, schema)
