"""Web archives: WARC files with revisit records, and a reader that salvages damaged ones.

Archives are written as one gzip member per record. The reader checks every
member and record; where a check fails it searches for the next gzip member
or version line from which a whole record can be read, goes on from there,
and reports the bytes in between as a quarantined gap. What a damaged member
gives before it fails is searched in the same way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
GZIP_START = b"\x1f\x8b\x08"
NEXT_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"

SCAN_SCHEMA = (
    "file string, start long, length long, problem string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def with_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``digest``, ``size``, ``record_type`` and ``refers_to`` to pages to be archived.

    Of rows with equal payloads of at least ``min_bytes`` bytes, those with
    the largest ``key`` are responses and the others revisit it; smaller
    payloads are all responses. A null payload counts as empty. Rows that
    repeat the largest key are all responses; a null key never is the largest
    unless all are null. The added columns replace input columns of the same
    names.

    Only digests of payloads that occur more than once take part in the join,
    so it carries no more than one short row for each.
    """
    body = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    hashed = pages.withColumn("digest", F.sha1(body)).withColumn("size", F.octet_length(body).cast("long"))
    newest = (
        hashed.filter(F.col("size") >= min_bytes)
        .groupBy("digest", "size")
        .agg(F.max(f"`{key}`").alias("refers_to"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", "size", "refers_to")
    )
    revisit = F.col("refers_to").isNotNull() & ~F.col(f"`{key}`").eqNullSafe(F.col("refers_to"))
    return (
        hashed.drop("refers_to").join(newest, ["digest", "size"], "left")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("refers_to")))
        .select(*[F.col(f"`{c}`") for c in pages.columns if c not in ADDED], *ADDED)
    )


ADDED = ["digest", "size", "record_type", "refers_to"]


def write_archive(records: DataFrame, path: str, key: str, url: str, payload: str, date: str,
                  records_per_file: int = 2000) -> None:
    """Write rows of :func:`with_revisits` as gzipped WARC files below ``path``.

    ``date`` is the capture time for the headers. Each task writes its own
    files through Spark's text writer, which passes bytes through and ends
    each row with a separator. A gzip member ends with the high byte of its
    length, 0 for records under 16 MB; that byte is left to the separator,
    and an empty member follows a longer record.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                member = gzip_member(record_bytes(row, date))
                out.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    rows = records.select(
        F.col(f"`{key}`").cast("string").alias("key"),
        F.col(f"`{url}`").alias("url"),
        F.when(F.col("record_type") == "response", F.col(f"`{payload}`").cast("binary")).alias("payload"),
        "digest", "size", "record_type", F.col("refers_to").cast("string"),
    )
    lines = rows.mapInArrow(members, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_bytes(row: dict, date: str) -> bytes:
    """One response or revisit record; a revisit keeps the HTTP head and leaves out the payload."""
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    block = HTTP_HEAD % row["size"] + (row["payload"] or b"")
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{RECORD_ID}{row['key'] or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{RECORD_ID}{row['refers_to']}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Record:
    """A record that passed all checks, or a gap: bytes that belong to none, with the first problem met."""

    start: int
    end: int
    problem: str | None = None
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2] if self.block.startswith(b"HTTP/") else self.block

    def http_length(self) -> int | None:
        found = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", self.block.partition(b"\r\n\r\n")[0])
        return int(found[1]) if found else None


class Damaged(ValueError):
    """Bytes that are no whole, valid record."""


def inflate(data: bytes, start: int, step: int = 1 << 16) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``start`` holds, where reading it ended, and the problem if that was too early."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        piece = data[at : at + step]
        if not piece:
            return b"".join(parts), at, "gzip member cut short"
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(piece))
            at += len(piece)
        except zlib.error:
            if len(piece) == 1:
                return b"".join(parts), at, "gzip member invalid"
            # A failed call gives nothing of its piece: come closer to the damage in smaller ones.
            unpacker, step = before, len(piece) // 2
    return b"".join(parts), at - len(unpacker.unused_data), None


def parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields (names in lower case), block and end of the record at ``start``."""
    line = VERSION_LINE.match(data, start)
    head_end = data.find(b"\r\n\r\n", start)
    if not line or head_end < 0:
        raise Damaged("no record header")
    fields = {}
    for raw in data[line.end() : head_end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = raw.partition(":")
        if not colon:
            raise Damaged("malformed header field")
        fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", length):
        raise Damaged("no content length")
    begin = head_end + 4
    end = begin + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("block does not end where its length says")
    block = data[begin:end]
    kind, _, stated = fields.get("warc-block-digest", "").partition(":")
    if kind == "sha1" and stated != base64.b32encode(hashlib.sha1(block).digest()).decode():
        raise Damaged("block digest differs")
    return fields, block, end + 4


def salvage_member(inner: bytes, start: int, end: int, problem: str | None) -> list[Record]:
    """The records in an inflated member and the gaps between them, all with the member's place in the file."""
    found, pos, gap = [], 0, None
    while pos < len(inner):
        try:
            fields, block, pos = parse_record(inner, pos)
        except Damaged as error:
            gap = gap or str(error)
            following = VERSION_LINE.search(inner, pos + 1)
            pos = following.start() if following else len(inner)
            continue
        if gap:
            found.append(Record(start, end, gap))
            gap = None
        found.append(Record(start, end, None, fields, block))
    if problem or gap:
        found.append(Record(start, end, problem or gap))
    return found


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive file in order, and the gaps between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(GZIP_START, at):
                inner, end, trouble = inflate(data, at)
                if trouble:
                    # The next member may begin in what was read, but version lines there are in ``inner`` already.
                    starts = (m.start() for m in NEXT_START.finditer(data, at + 1))
                    end = next((i for i in starts if i >= end or data.startswith(GZIP_START, i)), len(data))
                found = salvage_member(inner, at, end, trouble)
                if found and all(r.problem for r in found):
                    raise Damaged(trouble or found[0].problem)
            else:
                fields, block, end = parse_record(data, at)
                found = [Record(at, end, None, fields, block)]
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            following = NEXT_START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Record(gap, at, problem)
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield Record(gap, len(data), problem)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records and gaps of the WARC files below ``path``, gzipped or plain.

    A record has a null ``problem``; a gap has one, and only ``file``,
    ``start`` and ``length`` (in bytes of the file) besides. Records and gaps
    inside a gzip member have the place of the member. Digest (SHA-1,
    lower-case hex) and size are those of the whole payload, for revisits as
    their headers state them. ``payloads=False`` leaves ``payload`` null.
    Empty files have no rows. Files are read whole, one task each: keep them
    well under 2 GB, as archive writers do.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for record in salvage(content.as_py()):
                    rows.append(described(record, name.as_py(), payloads))
                    held += len(record.block)
                    if held > 32 << 20:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(scan, SCAN_SCHEMA)


ARROW_SCHEMA = pa.schema(
    [(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
     for name, kind in (column.split() for column in SCAN_SCHEMA.split(", "))]
)


def described(record: Record, file: str, payloads: bool) -> dict:
    row = {"file": file, "start": record.start, "length": record.end - record.start, "problem": record.problem}
    if record.problem:
        return row
    fields, payload = record.fields, record.payload
    revisit = fields.get("warc-type") == "revisit"
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if re.fullmatch("[A-Z2-7]{32}", stated):
        stated = base64.b32decode(stated).hex()
    return row | {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": stated if revisit and stated else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": record.http_length() if revisit else len(payload),
        "payload": payload if payloads and not revisit else None,
    }
