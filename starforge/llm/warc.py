"""Web archives: pages written as WARC records, and a reader that goes on after damage.

Each record is a gzip member of its own (several for one above 16 MB). A page whose payload
another page has too is written once as a response; the others become revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.stages import write_raw

#: A member's last byte is the top byte of its size, so up to here it is zero.
_MEMBER_BYTES = (1 << 24) - 1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = b"\x1f\x8b\x08"
_RECORD = "file string, position long, size long, problem string, record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _members(record: bytes) -> bytes:
    out = []
    for i in range(0, len(record), _MEMBER_BYTES):
        pack = zlib.compressobj(5, zlib.DEFLATED, 31)
        out.append(pack.compress(record[i : i + _MEMBER_BYTES]) + pack.flush())
    return b"".join(out)


def warc_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record; a revisit keeps the page's HTTP head, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if uri:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, least_shared: int = 100, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for every page, one archive file per partition.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with the smallest key is
    the response and the others revisit it. A null payload counts as empty, a null url is left out,
    and other columns are ignored. Keys become record ids of the form ``urn:page:KEY``.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.length("payload") >= least_shared).groupBy("digest").agg(F.min("key").alias("original"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").drop("n"), "digest", "left")
    revisit = F.when(F.col("original") != F.col("key"), F.concat(F.lit("urn:page:"), "original"))
    rows = rows.select(F.concat(F.lit("urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).alias("id"), "url", "payload", "digest", revisit.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                columns = [c.to_pylist() for c in batch.slice(i, 256).columns]
                yield pa.record_batch([pa.array([_members(warc_record(*row)) for row in zip(*columns, strict=True)], pa.binary())], ["value"])

    write_raw(rows.mapInArrow(run, "value binary"), path, "\0")


def _unpack(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """(content, next position) of a sound gzip member at ``at``."""
    if data[at : at + 3] != _GZIP:
        return None
    out, step = zlib.decompressobj(31), 1 << 16
    parts, position = [], at
    try:
        while not out.eof and position < len(data):
            parts.append(out.decompress(data[position : position + step]))
            position += step
    except zlib.error:
        return None
    return (b"".join(parts), min(position, len(data)) - len(out.unused_data)) if out.eof else None


def _parse(raw: bytes | memoryview) -> tuple[dict[str, str], int, int] | None:
    """(headers, where the block starts, where the record ends) if a record starts here."""
    blank = re.compile(rb"\r\n\r\n").search(raw) if re.match(rb"WARC/\d\.\d\r\n", raw) else None
    if not blank:
        return None
    end = blank.start()
    lines = bytes(raw[:end]).decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not re.fullmatch(r"\d+", headers.get("content-length", "")):
        return None
    return headers, end + 4, end + 8 + int(headers["content-length"])


def _has_digest(content: bytes, digest: str | None) -> bool:
    """Whether ``content`` has the labelled digest, in hex or base 32; none, or one of another kind, passes."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() not in ("md5", "sha1", "sha256"):
        return True
    found = hashlib.new(kind.lower(), content)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def _record(data: memoryview, at: int) -> tuple[dict, int] | None:
    """(record, next position) if a whole record that passes its checks starts at ``at``."""
    if data[at : at + 3] == _GZIP:
        if not (got := _unpack(data, at)):
            return None
        raw, after = got
        while not (parsed := _parse(raw)):
            # Headers with a very long address can fill whole members.
            if not raw.startswith(b"WARC/") or len(raw) % _MEMBER_BYTES or not (got := _unpack(data, after)):
                return None
            raw, after = raw + got[0], got[1]
        parts, size = [raw], len(raw)
        while size < parsed[2]:
            if not (got := _unpack(data, after)):
                return None
            parts.append(got[0])
            size, after = size + len(got[0]), got[1]
        raw = b"".join(parts) if len(parts) > 1 else raw
    else:
        if not (parsed := _parse(data[at:])):
            return None
        raw, after = bytes(data[at : at + parsed[2]]), at + parsed[2]
    headers, start, end = parsed
    if len(raw) < end or raw[end - 4 : end] != b"\r\n\r\n":
        return None
    block = raw[start : end - 4]
    if not _has_digest(block, headers.get("warc-block-digest")):
        return None
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest")
    length: int | None = len(payload)
    if kind == "revisit":
        told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        payload, length = None, int(told[1]) if told else None
    elif not re.search(rb"(?i)\r\ntransfer-encoding:", http) and not _has_digest(payload, digest):
        # Of a body sent in chunks, writers digest either the chunks or what they hold.
        return None
    digest = digest.removeprefix("sha256:") if digest else None
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    row = {"record_id": bare("warc-record-id"), "record_type": kind, "target_uri": headers.get("warc-target-uri"), "refers_to": bare("warc-refers-to"), "payload_bytes": length, "payload_digest": digest, "payload": payload}
    return row, after


def salvage(data: bytes | memoryview) -> Iterator[dict]:
    """Records of an archive in order, and a row with ``problem`` for every stretch of bytes skipped.

    Where no sound record starts, the search goes on at the next gzip member or version line. Both
    compressed and plain archives are read, also mixed.
    """
    data, at, lost = memoryview(data).cast("B"), 0, None
    start = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
    while at < len(data):
        if found := _record(data, at):
            if lost is not None:
                yield {"position": lost, "size": at - lost, "problem": "no sound record"}
                lost = None
            yield {"position": at, "size": found[1] - at, **found[0]}
            at = found[1]
        else:
            lost = at if lost is None else lost
            ahead = start.search(data, at + 1)
            at = ahead.start() if ahead else len(data)
    if lost is not None:
        yield {"position": lost, "size": len(data) - lost, "problem": "no sound record"}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Everything ``salvage`` finds in the archives at ``path``, with the file's name.

    Rows whose ``problem`` is null are records; the others log quarantined bytes by file, position and
    size. Empty files give no rows.
    """
    schema = pa.schema([("file", pa.string()), ("position", pa.int64()), ("size", pa.int64()), ("problem", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, held = [], 0
                for row in salvage(content.as_buffer()):
                    rows.append({"file": name, **row})
                    held += len(row.get("payload") or b"")
                    if held > 1 << 23 or len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, _RECORD)
