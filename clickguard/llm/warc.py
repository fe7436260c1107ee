"""WARC archives: a writer that stores each payload once, and a reader that salvages damaged files.

Archives hold one gzip member for each record. The reader checks every member and record.
When a check fails, it searches for the next member or version line, goes on from there, and
reports the bytes between as a gap, so one damaged record costs no other.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.session import fresh_dir, materialize

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
RECORD = "archive string, offset long, length long, gap string, type string, page_id long, uri string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _block(headers: dict[str, str], body: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def record(page_id: int | None, url: str | None, date: str, size: int, own_digest: str, payload: bytes | None, refers_to: int | None = None) -> bytes:
    """A response with its payload, or without one a revisit of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = lambda page: f"<urn:page:{'' if page is None else page}:{uuid.uuid4()}>"
    headers = {"WARC-Type": "response" if payload is not None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    headers |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{own_digest}"}
    if payload is None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return _block(headers, http + (payload or b""))


def _member(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def _encode(date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, members = [], []
            for page, url, html, sha in zip(*batch.columns, strict=True):
                payload = html.as_py().encode()
                own = base64.b32encode(bytes.fromhex(sha.as_py())).decode()
                sizes.append(len(payload))
                members.append(_member(record(page.as_py(), url.as_py(), date, len(payload), own, payload)))
            columns = [batch.column(0), batch.column(1), batch.column(3), pa.array(sizes, pa.int64()), pa.array(members, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "sha", "size", "member"])

    return run


def _write(folder: str, date: str, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        out, names, written = None, [], 0
        for batch in batches:
            for page, url, sha, size, member, first in zip(*batch.columns, strict=True):
                if out is None or written >= limit:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, written = files.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                data = member.as_py()
                if first.as_py() is not None:
                    own = base64.b32encode(bytes.fromhex(sha.as_py())).decode()
                    data = _member(record(page.as_py(), url.as_py(), date, size.as_py(), own, None, first.as_py()))
                written += out.write(data)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{x}" for x in names], pa.string())], ["archive"])

    return run


def write_archives(pages: DataFrame, folder: str | None = None, limit: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each row of ``page_id, url, html`` and return the table of ``archive`` names.

    Of pages with equal payloads, that with the largest id is a response and the others
    revisit it; rows that repeat that id are responses too, and so are pages if all their ids
    are null. A null html is an empty payload. Files are closed at about ``limit`` bytes.
    Only files in the returned table count: a task that is run again writes new ones.
    """
    spark, date = pages.sparkSession, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder or fresh_dir(spark, "archives")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha"))
    groups = rows.groupBy("sha").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    members = rows.mapInArrow(_encode(date), "page_id long, url string, sha string, size long, member binary")
    joined = members.join(groups.drop("n"), "sha", "left").withColumn("first", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    joined = joined.select("page_id", "url", "sha", "size", F.when(F.col("first").isNull(), F.col("member")).alias("member"), "first")
    return materialize(joined.mapInArrow(_write(folder, date, limit), "archive string"), "archive-names")


@dataclass
class Window:
    """The part of a stream from ``start`` on that has been read and not been dropped."""

    read: Callable[[int], bytes]
    data: bytearray = field(default_factory=bytearray)
    start: int = 0

    def more(self) -> bool:
        chunk = self.read(READ_BYTES)
        self.data += chunk
        return bool(chunk)

    def has(self, size: int) -> bool:
        while len(self.data) < size and self.more():
            pass
        return len(self.data) >= size

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.start += size


@dataclass
class Found:
    """A record (``headers`` and ``body``), or a gap and why its bytes were set aside."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    body: bytes = b""
    gap: str | None = None


def _plain(window: Window) -> tuple[int, dict[str, str], bytes]:
    """The record at the start of the window and its length."""
    while (end := window.data.find(b"\r\n\r\n")) < 0:
        if len(window.data) > READ_BYTES or not window.more():
            raise ValueError("headers without an end")
    head = bytes(window.data[:end])
    if not VERSION.match(head):
        raise ValueError("no version line")
    if VERSION.search(head, 1):
        raise ValueError("another record begins within the headers")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {k.strip().lower(): v.strip() for k, _, v in pairs}
    size = headers.get("content-length", "")
    if not size.isascii() or not size.isdigit():
        raise ValueError("no content length")
    stop = end + 4 + int(size)
    if not window.has(stop + 4) or window.data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("content length is wrong")
    body = bytes(window.data[end + 4 : stop])
    payload = body.partition(b"\r\n\r\n")[2]
    claimed = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and claimed.startswith("sha1:") and claimed[5:] != digest(payload):
        raise ValueError("payload digest is wrong")
    return stop + 4, headers, body


def _unpacked(window: Window) -> tuple[int, bytes]:
    """The gzip member at the start of the window: its length and content."""
    unpack, out, at = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        if at >= len(window.data) and not window.more():
            raise ValueError("gzip member without an end")
        chunk = bytes(window.data[at : at + READ_BYTES])
        at += len(chunk)
        try:
            out.append(unpack.decompress(chunk))
        except zlib.error as error:
            raise ValueError("gzip member is damaged") from error
    return at - len(unpack.unused_data), b"".join(out)


def salvage(read: Callable[[int], bytes]) -> Iterator[Found]:
    """Records and gaps of a plain or gzipped archive, in order. Together they cover all bytes."""
    window, gap = Window(read), None
    while window.has(1):
        try:
            if window.has(3) and window.data[:3] == b"\x1f\x8b\x08":
                length, content = _unpacked(window)
                inner = [*salvage(_reader(content))]
                if not any(x.gap is None for x in inner):
                    raise ValueError(inner[0].gap if inner else "gzip member is empty")
                found = [Found(window.start, length, x.headers, x.body, x.gap) for x in inner]
            else:
                length, headers, body = _plain(window)
                found = [Found(window.start, length, headers, body)]
        except ValueError as error:
            gap = gap or Found(window.start, 0, gap=str(error))
            skip = 1
            while not (ahead := START.search(window.data, skip)):
                skip = max(1, len(window.data) - 9)
                if not window.more():
                    break
            window.drop(ahead.start() if ahead else len(window.data))
            gap.length = window.start - gap.offset
            continue
        if gap:
            yield gap
            gap = None
        window.drop(length)
        yield from found
    if gap:
        yield gap


def _reader(data: bytes) -> Callable[[int], bytes]:
    left = [data]
    return lambda _: left.pop() if left else b""


def _page(name: str | None) -> int | None:
    m = re.match(r"<urn:page:(-?\d+)[:>]", name or "")
    return int(m[1]) if m else None


def _read(with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in RECORD.split(", ")])

    def row(archive: str, x: Found) -> dict:
        out = dict.fromkeys(names) | {"archive": archive, "offset": x.offset, "length": x.length, "gap": x.gap}
        if x.gap is None:
            head, _, payload = x.body.partition(b"\r\n\r\n")
            whole = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
            kind, own = x.headers.get("warc-type"), x.headers.get("warc-payload-digest", "")
            out |= {"type": kind, "page_id": _page(x.headers.get("warc-record-id")), "uri": x.headers.get("warc-target-uri"), "refers_to": _page(x.headers.get("warc-refers-to"))}
            out |= {"payload_bytes": int(whole[1]) if kind == "revisit" and whole else len(payload), "payload_digest": own.removeprefix("sha1:") or digest(payload)}
            if with_payload and kind != "revisit":
                out["payload"] = payload
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = FileSystem.from_uri(archive)
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for found in salvage(stream.read):
                        rows.append(row(archive, found))
                        held += len(found.body)
                        if held > 8 * READ_BYTES or len(rows) >= 5_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records and gaps of the files named in ``archive``.

    A gap has its reason in ``gap``, with the ``offset`` and ``length`` of the bytes that were
    set aside; records have null there. Payload size and digest are those of the full payload,
    for revisits too. A record must fit in a task's memory. Null names are left out.
    """
    names = archives.select("archive").where("archive is not null")
    tasks = max(1, names.count())
    return names.repartition(tasks, "archive").mapInArrow(_read(with_payload), RECORD)
