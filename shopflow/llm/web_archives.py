"""Web archives (WARC): a writer that stores equal payloads once, and a reader that salvages damaged files.

An archive is a series of gzip members, one to a record.  The reader checks every
record: the member's own checksum, the lengths in the headers and the payload's
digest.  After a failed check it searches for the next member, or in an
uncompressed archive for the next version line, from which a whole record can
be read.  What lies between is reported as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.words import arrow_batch_bytes
from shopflow.operators.joins import dimension_join

#: Records to a file; a task holds one file at a time.
ARCHIVE_RECORDS = 2_000
BATCH_BYTES = 16_000_000
CHUNK = 1 << 16
GZIP, VERSION = b"\x1f\x8b\x08", re.compile(rb"WARC/1\.\d\r\n")
START = re.compile(re.escape(GZIP) + rb"|WARC/1\.\d\r\n")
NO_RECORD = zlib.compress(b"", 1, 31)
RECORD_SCHEMA = ("archive string, offset long, length long, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit of the one that ``refers_to`` names: it has the headers of the full payload only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(uri, safe='%:/?#[]@!$&()*+,;=~' + chr(39))}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, written_at: datetime | None = None) -> None:
    """Archive every row of ``pages`` (``page_id`` long, ``url``, ``html``) under ``folder``, which must not exist yet.

    Of pages with equal ``html`` the one with the largest ``page_id`` is stored
    as a response, the others as revisits of it.  A NULL ``html`` counts as
    empty; a page without ``page_id`` refers to others but none refers to it,
    unless all its copies lack one too.  Rows that share the largest id are all
    responses.  Other columns are ignored.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html).alias("digest"))
    copies = (rows.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 AND first IS NOT NULL")
              .select(F.col("digest").alias("copied"), "first"))
    spark = pages.sparkSession

    def members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            packed = []
            for page_id, url, text, first in zip(frame["page_id"], frame["url"], frame["html"], frame["first"], strict=True):
                other = None if pd.isna(first) or page_id == first else f"urn:page:{int(first)}"
                own = "urn:page:" if pd.isna(page_id) else f"urn:page:{int(page_id)}"
                member = zlib.compress(record_bytes(own, url or own, text.encode("utf-8"), other, date), 1, 31)
                # Spark's text files put one byte after each row, which is that of the member itself: a zero,
                # since the length in its last bytes is below 16 MB or an empty member follows.
                member = member if member.endswith(b"\0") else member + NO_RECORD
                packed.append(member[:-1])
            yield pd.DataFrame({"member": packed})

    # Ids as text: a column of whole numbers with a NULL would reach pandas as floating-point numbers.
    joined = dimension_join(rows, copies, "digest", "copied", "left").select(
        F.col("page_id").cast("string"), "url", "html", F.col("first").cast("string"))
    with arrow_batch_bytes(spark, BATCH_BYTES):
        (joined.mapInPandas(members, "member binary").select(F.col("member").cast("string"))
         .write.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


class Record(NamedTuple):
    """Header fields by lower-case name, and the block; ``end`` is where the next record starts."""

    fields: dict[str, str]
    block: bytes
    end: int


def header_fields(data: bytes) -> dict[str, str]:
    """Fields of header lines after the first."""
    lines = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes, at: int) -> Record | None:
    """The record at ``at``, or None if its version line, headers or lengths are damaged."""
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0 or not VERSION.match(data, at):
        return None
    fields = header_fields(data[at:stop])
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    end = stop + 4 + int(length)
    return Record(fields, data[stop + 4:end], end + 4) if data[end:end + 4] == b"\r\n\r\n" else None


def inflate(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Content of the gzip member at ``at`` and where it ends, or None if it is damaged or holds no record."""
    stream, parts, place = zlib.decompressobj(31), [], at
    try:
        while not stream.eof and place < len(data):
            parts.append(stream.decompress(data[place:place + CHUNK]))
            place += CHUNK
            if len(parts) == 1 and not b"WARC/".startswith(parts[0][:5]):
                return None
    except zlib.error:
        return None
    return (b"".join(parts), min(place, len(data)) - len(stream.unused_data)) if stream.eof else None


def records_at(data: bytes, at: int) -> tuple[list[Record], int] | None:
    """The records of the member at ``at``, or the one uncompressed record there, and where they end; None if damaged."""
    if not data.startswith(GZIP, at):
        record = parse_record(data, at)
        return ([record], record.end) if record else None
    member = inflate(data, at)
    if member is None:
        return None
    content, records, place = member[0], [], 0
    while place < len(content):
        record = parse_record(content, place)
        if record is None:
            return None
        records.append(record)
        place = record.end
    return records, member[1]


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """Offset, length and content of every readable record; None stands for a gap between them."""
    at = lost = 0
    while at < len(data):
        found = records_at(data, at)
        if found is None:
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost < at:
            yield lost, at - lost, None
        for record in found[0]:
            yield at, found[1] - at, record
        at = lost = found[1]
    if lost < len(data):
        yield lost, len(data) - lost, None


def described(record: Record) -> dict:
    """The columns of a record, with a ``problem`` if its payload doesn't match its digest."""
    fields, payload, http = record.fields, record.block, {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = record.block.partition(b"\r\n\r\n")
        http = header_fields(head)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    out = {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    if out["record_type"] == "revisit":
        length = http.get("content-length", "")
        return out | {"payload_bytes": int(length) if length.isdigit() else None, "payload_digest": digest}
    own = payload_digest(payload)
    as_sent = "transfer-encoding" in http or ":" in (digest or "")
    return out | {"payload_bytes": len(payload), "payload_digest": own, "payload": payload,
                  "problem": None if as_sent or digest in (None, own) else "payload differs from its digest"}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, and every gap, which has only its place and a ``problem``.

    ``offset`` and ``length`` are those of the record's gzip member, if it has
    one.  A record whose payload differs from its digest keeps its columns and says so in
    ``problem``.  Revisits have the length and digest of the full payload,
    but no payload.  Empty files give no rows.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, data in zip(frame["path"], frame["content"], strict=True):
                rows, held = [], 0
                for offset, length, record in salvage(data):
                    row = {"problem": "unreadable"} if record is None else described(record)
                    rows.append(row | {"archive": path, "offset": offset, "length": length})
                    held += len(row.get("payload") or b"") + 500
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(read, RECORD_SCHEMA)
