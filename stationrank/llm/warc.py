"""Web archives: a writer that stores each payload once, and a reader that survives damage.

Every record is a gzip member of its own.  The reader checks a member's sum, the
record's version line and header, its length and its block digest.  When a check
fails it looks for the next place where a whole record starts, a gzip member or
a bare version line, and goes on from there.  The bytes in between come out as a
row of kind ``gap`` with the reason, so nothing is lost unseen.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.llm.storage import new_folder, one_task_each, open_folder, stored

# Smaller payloads are always stored in full.
SMALLEST_REVISIT = 100
CHUNK = 1 << 20
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_LONGEST_START = 10
# Bytes of a header that are read at a time.
_HEADER_STEP = 1 << 16
_BLOCK_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema(
    [(n, pa.string()) for n in ("archive", "kind", "record_id", "refers_to", "target_uri", "payload_digest")]
    + [(n, pa.int64()) for n in ("payload_bytes", "offset", "length")]
    + [("payload", pa.binary()), ("reason", pa.string())]
)
RECORDS = "archive string, kind string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, offset long, length long, payload binary, reason string"


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which has the payload's digest and size alone."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if refers_to else payload
    header = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value)
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLOCK_END) + packer.flush()


def parse_record(data: bytes, place: int = 0) -> tuple[dict, int]:
    """Fields of the record at ``place``, and where it ends; raises ``ValueError`` with the reason."""
    start = data.find(b"\r\n\r\n", place) + 4
    version, *lines = data[place : start - 4].decode("utf-8", "replace").split("\r\n") if start > 3 else [""]
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no version line or header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not size.isascii() or not size.isdigit():
        raise ValueError("no length")
    end = start + int(size)
    block = data[start:end]
    if data[end : end + 4] != _BLOCK_END:
        raise ValueError("length does not match")
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:] != hashlib.sha256(block).hexdigest():
        raise ValueError("block digest does not match")
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    return {
        "kind": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
        "payload": None if revisit else payload,
    }, end + 4


def _member(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Content and length of the gzip member at ``offset``; raises ``zlib.error`` if it is damaged or cut off."""
    unpacker, parts, taken = zlib.decompressobj(wbits=31), [], 0
    file.seek(offset)
    while not unpacker.eof:
        if not (chunk := file.read(CHUNK if parts else CHUNK >> 4)):
            raise zlib.error("cut off")
        parts.append(unpacker.decompress(chunk))
        if len(parts) == 1 and len(parts[0]) > 7 and not parts[0].startswith(b"WARC/1."):
            raise zlib.error("no record in this member")
        taken += len(chunk) - len(unpacker.unused_data)
    return b"".join(parts), taken


def _member_records(data: bytes) -> Iterator[dict]:
    """The records of a member's content, and a gap for each damaged stretch; raises ``ValueError`` if none is whole."""
    place, gap, reason, sound = 0, None, "", False
    while place < len(data):
        try:
            record, end = parse_record(data, place)
        except ValueError as error:
            gap, reason = (place, str(error)) if gap is None else (gap, reason)
            following = _VERSION.search(data, place + 1)
            place = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"kind": "gap", "reason": f"bytes {gap} to {place} of the member: {reason}"}
            gap = None
        yield record
        place, sound = end, True
    if not sound:
        raise ValueError(reason or "an empty member")
    if gap is not None:
        yield {"kind": "gap", "reason": f"bytes {gap} to {place} of the member: {reason}"}


def _bare(file: BinaryIO, offset: int) -> bytes:
    """A record that is not compressed, with the end of its block."""
    file.seek(offset)
    head, end = b"", -1
    while end < 0 and (more := file.read(_HEADER_STEP)):
        checked = max(0, len(head) - 3)
        head += more
        end = head.find(b"\r\n\r\n", checked)
        if any(b":" not in line for line in head[:end].split(b"\r\n")[1:-1]):
            break
    size = re.search(rb"(?i)\r\ncontent-length:\s*(\d{1,15})\r\n", head[: end + 2]) if end >= 0 else None
    needed = end + 8 + int(size[1]) if size else 0
    return head[: needed or None] + (file.read(needed - len(head)) if needed > len(head) else b"")


def _next_start(file: BinaryIO, offset: int) -> int | None:
    """First place from ``offset`` on that looks like the start of a member or record."""
    while True:
        file.seek(offset)
        data = file.read(CHUNK)
        if found := _START.search(data):
            return offset + found.start()
        if len(data) < CHUNK:
            return None
        offset += CHUNK - _LONGEST_START


def salvage(file: BinaryIO) -> Iterator[dict]:
    """All whole records of an archive in file order, and a ``gap`` for each stretch of bytes between them.

    ``offset`` and ``length`` are those of the gzip member, which may hold several records.
    """
    offset, gap, reason = 0, None, None
    while True:
        file.seek(offset)
        start = file.read(_LONGEST_START)
        if not start:
            break
        try:
            if start.startswith(b"\x1f\x8b\x08"):
                data, length = _member(file, offset)
                records = list(_member_records(data))
            else:
                record, length = parse_record(_bare(file, offset))
                records = [record]
        except (ValueError, zlib.error) as error:
            gap, reason = (offset, str(error)) if gap is None else (gap, reason)
            following = _next_start(file, offset + 1)
            if following is None:
                break
            offset = following
            continue
        if gap is not None:
            yield {"kind": "gap", "offset": gap, "length": offset - gap, "reason": reason}
            gap = None
        for record in records:
            yield record | {"offset": offset, "length": length}
        offset += length
    if gap is not None:
        file.seek(0, 2)
        yield {"kind": "gap", "offset": gap, "length": file.tell() - gap, "reason": reason}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page to archives in ``folder`` and returns their names (``archive``).

    Of pages with one payload of at least ``SMALLEST_REVISIT`` bytes, the one with
    the smallest ``page_id`` has it; the others are revisits of that record.  A
    null ``html`` is an empty payload.  Each task writes an archive; one that
    runs again writes a new one, and only archives of finished tasks are returned.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    keys = stored(rows.select("page_id", F.octet_length("html").alias("size"), F.sha2("html", 256).alias("digest")), "payloads")
    shared = keys.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    revisits = keys.join(shared.where("n > 1"), "digest").where("page_id > first").select("page_id", "digest", "first").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if stream is None and batch.num_rows:
                system, path = open_folder(folder)
                system.create_dir(path, recursive=True)
                stream = system.open_output_stream(f"{path}/{name}", compression=None)
            for page, url, text, first in zip(*(batch.column(i) for i in range(4))):
                refers_to = f"urn:page:{first}" if first.is_valid else None
                stream.write(record_bytes(f"urn:page:{page}", url.as_py(), text.as_py().encode(), refers_to, date))
        if stream:
            stream.close()
            yield pa.record_batch([pa.array([name])], names=["archive"])

    keyed = rows.withColumn("digest", F.sha2("html", 256)).join(revisits, ["page_id", "digest"], "left")
    return stored(keyed.select("page_id", "url", "html", "first").mapInArrow(write, "archive string"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives, with its payload, and every gap; see ``salvage``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_file(f"{path}/{name}") as file:
                    for record in salvage(file):
                        rows.append(record | {"archive": name})
                        size += len(record.get("payload") or b"")
                        if size > 8 * CHUNK or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return one_task_each(archives).mapInArrow(read, RECORDS)


def round_trip(pages: DataFrame) -> DataFrame:
    """Archives ``pages`` and returns every record that the archives hold."""
    folder = new_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)
