"""Web archives in ZIP packages: written from pages, read back by ranges.

A package holds a WARC file of separately compressed records and an index
with the place of each.  Both are stored members, not compressed again, so a
record's bytes lie in the package as they are.  The reader finds the members
by the package's central directory, with or without ZIP64, and then reads
single records by their ranges; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.shared import in_small_batches
from chorus.session import stored

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
RESPONSE, REVISIT = "response", "revisit"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
# Bytes read for one group of neighbouring records, and the gap that may lie between them.
READ_AHEAD, GAP = 8 << 20, 64 << 10
# Bytes of records that a task reads at most, on average.
TASK_BYTES = 128 << 20


class Member(NamedTuple):
    """A file in a ZIP package: its name, compression method, first byte and length."""

    name: str
    method: int
    start: int
    size: int


def members(source: pa.NativeFile) -> list[Member]:
    """The members that a package's central directory lists."""
    size = source.size()
    tail_start = max(0, size - 65_557)  # the end record with the longest comment
    tail = source.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        signature, _, wide_end = struct.unpack("<4sLQ", source.read_at(16, tail_start + end - 20))
        if signature == b"PK\6\7":
            count, length, start = struct.unpack("<QQQ", source.read_at(24, wide_end + 32))
    directory, position, found = source.read_at(length, start), 0, []
    for _ in range(count):
        (method, packed, full, name_size, extra_size, comment_size, offset) = struct.unpack_from(
            "<10xH8xLLHHH8xL", directory, position)
        name = directory[position + 46:position + 46 + name_size].decode("utf-8", "replace")
        extra = directory[position + 46 + name_size:position + 46 + name_size + extra_size]
        position += 46 + name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # the values that don't fit into 32 bits, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4:4 + width // 8 * 8]))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + width:]
        name_size, extra_size = struct.unpack("<HH", source.read_at(4, offset + 26))
        found.append(Member(name, method, offset + 30 + name_size + extra_size, packed))
    return found


def _header(fields: dict[str, str | int | None]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A WARC response, or a revisit without the payload if it ``refers_to`` an earlier record."""
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http if refers_to else http + payload
    return b"WARC/1.1\r\n" + _header({
        "WARC-Type": REVISIT if refers_to else RESPONSE, "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": quote(url or "", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": IDENTICAL if refers_to else None, "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body)}) + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """A record's values in the order of ``RECORD``; its digest is recomputed if it has its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    http_head, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    full = warc["warc-type"] != REVISIT
    stated = warc["warc-payload-digest"].removeprefix("sha1:")
    if full and digest(payload) != stated:
        raise ValueError(f"record {warc['warc-record-id']} doesn't match its digest")
    size = len(payload) if full else int(_fields(http_head)["content-length"])
    return (warc["warc-record-id"].strip("<>"), warc["warc-type"], warc.get("warc-target-uri"),
            warc.get("warc-refers-to", "").strip("<>") or None, stated, size, payload if full else None)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) as packages under ``folder``, one per task; return their paths.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is written in full and the others as revisits of it.  Rows
    that repeat the smallest id are written in full too.  A null payload is
    empty.  A task that is repeated writes a new package, and only the paths of
    finished tasks are returned.
    """
    pages = in_small_batches(pages).select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("sha", F.sha1("payload"))
    shared = (pages.where(F.octet_length("payload") >= min_bytes).groupBy(F.col("sha").alias("of"))
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    roles = (pages.join(shared, (pages.sha == shared.of) & (F.octet_length("payload") >= min_bytes), "left")
             .select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
                     .alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        index, position = io.BytesIO(), 0
        with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                for batch in batches:
                    for row in zip(*(column.to_pylist() for column in batch.columns)):
                        page_id, url, payload, earlier = row
                        name = lambda x: f"urn:page:{'' if x is None else x}"
                        data = gzip.compress(record(name(page_id), url, payload, earlier if earlier is None else name(earlier)), 1, mtime=0)
                        warc.write(data)
                        index.write(json.dumps({"filename": WARC_MEMBER, "offset": position, "length": len(data)}).encode() + b"\n")
                        position += len(data)
            with package.open(INDEX_MEMBER, "w", force_zip64=True) as member:
                member.write(index.getbuffer())
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(roles.mapInArrow(write, "path string"))


def locate_records(paths: DataFrame) -> DataFrame:
    """(path, start, length) of every record that the packages' indexes list.

    A line of an index ends with a JSON object; a sort key and a time may
    stand before it.  File names are those of members, with or without their
    folder ``archive/``.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch["path"].to_pylist()):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_file(place) as source:
                found = {m.name: m for m in members(source)}
                for index in (m for m in found.values() if m.name.startswith("indexes/")):
                    if index.method != zipfile.ZIP_STORED:
                        raise ValueError(f"{path}: {index.name} isn't stored")
                    lines = [json.loads(x[x.index(b"{"):]) for x in source.read_at(index.size, index.start).splitlines() if b"{" in x]
                    files = [found.get(x["filename"]) or found[f"archive/{x['filename']}"] for x in lines]
                    yield pa.RecordBatch.from_pydict({
                        "path": pa.array([path] * len(lines), pa.string()),
                        "start": pa.array([f.start + int(x["offset"]) for f, x in zip(files, lines)], pa.int64()),
                        "length": pa.array([int(x["length"]) for x in lines], pa.int64())})

    return paths.mapInArrow(locate, "path string, start long, length long")


def read_records(paths: DataFrame, payload: bool = True) -> DataFrame:
    """Every record of the packages, with columns as in ``RECORD``.

    Records are spread over tasks by their bytes, whatever packages they lie
    in.  Neighbouring ones are read in one range.  Without ``payload`` that
    column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        for path, ranges in _ranges(batches):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_file(place) as source:
                first, end = ranges[0][0], sum(ranges[-1])
                data = memoryview(source.read_at(end - first, first))
            found = [parse_record(gzip.decompress(data[a - first:a - first + n])) for a, n in ranges]
            columns = [list(x) for x in zip(*found)]
            if not payload:
                columns[-1] = [None] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.string())) for n, c in zip(names, columns)], names)

    places = stored(locate_records(paths))
    size = places.agg(F.sum("length")).first()[0] or 0
    # Index rows are tiny, so adaptive execution would put them all into one task if the number were left to it.
    tasks = max(paths.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    return (places.repartitionByRange(tasks, "path", "start").sortWithinPartitions("path", "start")
            .mapInArrow(read, RECORD))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Neighbouring records of one package, up to ``READ_AHEAD`` bytes together."""
    path, held = None, []
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("path", "start", "length"))):
            if held and (row[0] != path or row[1] > sum(held[-1]) + GAP or row[1] + row[2] - held[0][0] > READ_AHEAD):
                yield path, held
                held = []
            path = row[0]
            held.append(row[1:])
    if held:
        yield path, held
