"""Writing web pages to WARC archives and reading archives back in parallel.

Archives hold one gzip member per record. A reading task gets a range of bytes
of a file, looks for the bytes that start a gzip member, and accepts a place
only if a WARC header can be decoded there. A record belongs to the range in
which it starts, so one large archive is read by many tasks without an index.

Tasks reach archives through pyarrow's file systems (a mounted folder, HDFS,
S3 and others), so the folder must be one that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable

MAGIC = b"\x1f\x8b\x08"
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
MOST_RANGES = 50_000
#: Bytes read from a store at once, and bytes unpacked at once, which may reach into the next record.
CHUNK, STEP = 1 << 18, 1 << 13
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE}{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every page into new archives below ``folder``; returns path and size of each archive.

    pages: page_id, url, html; other columns are ignored. A null html is an
    empty payload. Of pages with equal payloads of at least
    ``min_revisit_bytes``, that with the largest page_id keeps it; the others
    become revisit records that refer to it. Repeated rows are written again.
    The result is stored, so archives are written once. Files of failed task
    attempts may stay in the folder; they are not listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    same = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(same, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("response") != F.coalesce("page_id", F.col("response") - 1), F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, size = None, "", 0
        for batch in batches:
            for page in zip(*batch.columns):
                if out is None:
                    path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                packer = zlib.compressobj(6, wbits=31)
                member = packer.compress(_record(*(v.as_py() for v in page), date)) + packer.flush()
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], names=["path", "size"])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], names=["path", "size"])

    return reliable(rows.mapInArrow(write, "path string, size long"))


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


class _Forward:
    """Reads a file in large pieces, each once as long as places are asked for in order."""

    def __init__(self, file):
        self._file, self._at, self._data = file, 0, b""

    def read(self, at: int, most: int) -> bytes:
        """Some bytes from ``at`` on, as many as in MAGIC or more; fewer only at the end of the file."""
        if not self._at <= at <= self._at + len(self._data) - len(MAGIC):
            self._file.seek(at)
            self._at, self._data = at, self._file.read(CHUNK)
        return self._data[at - self._at:at - self._at + most]


def _member(file: _Forward, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record whose member starts at ``at``; None if none starts there."""
    unpack, parts, head, where = zlib.decompressobj(wbits=31), [], None, at
    while not unpack.eof:
        chunk = file.read(where, STEP)
        if not chunk:
            return None
        where += len(chunk)
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error:
            return None
        if head is None:
            start = b"".join(parts)
            if not start.startswith(b"WARC/1."[:len(start)]):
                return None
            if (end := start.find(b"\r\n\r\n")) >= 0:
                head, parts = _headers(start[:end]), [start[end + 4:]]
            else:
                parts = [start]
    if head is None:
        return None
    return head, b"".join(parts)[:int(head.get("content-length", 0))], where - len(unpack.unused_data)


def records_in_range(file, size: int, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record whose first byte lies in [start, end)."""
    at, file = start, _Forward(file)
    while at < end:
        record = _member(file, at)
        if record:
            yield record[:2]
            at = record[2]
            continue
        # Search for the next place that may start a member; windows overlap by the length of the magic.
        found, look = -1, at + 1
        while found < 0 and look < min(end, size):
            window = file.read(look, CHUNK)
            place = window.find(MAGIC)
            found = look + place if place >= 0 else -1
            look += max(1, len(window) - len(MAGIC) + 1)
        if found < 0:
            return
        at = found


def _page(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(PAGE)
    return int(digits) if digits.lstrip("-").isdigit() else None


def read_archives(archives: DataFrame, root: str, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """The response and revisit records of archives, each read by the task whose byte range it starts in.

    archives: path, size; root: the URI of their folder, which names the file
    system. Returns page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload (null for revisits, and everywhere unless
    ``with_payload``). Sizes and digests of responses are taken from the
    payload itself, those of revisits from their headers.
    """
    # Ranges grow with the archives, so that the number of tasks stays in bounds.
    range_bytes = max(range_bytes, -(-(archives.agg(F.sum("size")).first()[0] or 0) // MOST_RANGES))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(root)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for head, block in records_in_range(file, size, start, min(size, start + range_bytes)):
                        if head.get("warc-type") not in ("response", "revisit"):
                            continue
                        cut = block.find(b"\r\n\r\n")
                        http, payload = _headers(block[:cut]), block[cut + 4:]
                        response = head["warc-type"] == "response"
                        rows.append((
                            _page(head.get("warc-record-id")), head.get("warc-target-uri"), head["warc-type"], _page(head.get("warc-refers-to")),
                            len(payload) if response else int(http.get("content-length", 0)),
                            payload_digest(payload) if response else head.get("warc-payload-digest", "").removeprefix("sha1:"),
                            payload if response and with_payload else None))
                        held += len(payload)
                        if len(rows) >= 5000 or held >= CHUNK * 32:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    ranges = archives.select("path", "size", F.explode(F.expr(f"sequence(0L, size - 1, {range_bytes}L)")).alias("start"))
    # A stated number of tasks, as ranges look too small to be worth one each.
    count = archives.agg(F.sum(F.ceil(F.col("size") / F.lit(range_bytes)))).first()[0] or 1
    return ranges.repartition(int(count), "path", "start").mapInArrow(read, RECORDS)


def archive_folder(spark: SparkSession, root: str) -> str:
    """A new folder name below ``root``, as a URI."""
    return f"{root.rstrip('/') if '://' in root or root.startswith('file:') else 'file://' + root.rstrip('/')}/archives-{uuid.uuid4().hex}"
