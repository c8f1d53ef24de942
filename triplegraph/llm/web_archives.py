"""WARC archives: written in tasks, read one record after another.

Every record is a gzip member of its own, so a reader can start at any record
and a damaged one doesn't spoil the file: reading goes on at the next record.  The
reader inflates a file piece by piece, cuts the record by its Content-Length and
compares the payload with the record's digest; it never holds more than one record.

Pages with equal payloads of at least ``LEAST_SHARED`` bytes are stored once: the
one with the smallest id is a response, the others are revisits that refer to it
and repeat its HTTP headers and digest, but not its payload.

Defined cases: a null page has an empty payload; a page without an id comes last
and is named by an empty id; rows that repeat the smallest id are responses too; a
record whose framing or digest is wrong is returned with its ``problem``.  Digests may
use any algorithm that the record names, in hexadecimal or base 32, as other crawlers
write them; a record without a digest is returned as it is.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
import pyarrow.fs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table, stored
from triplegraph.session import work_path

LEAST_SHARED = 100

# An archive is closed at this size, so that no task reads a very long one.
ARCHIVE_BYTES = 64 * 1024 * 1024
_PIECE = 256 * 1024
_COMPRESSION = 3

# How a gzip member begins, and how much of it shows whether it is a record.
_MEMBER = b"\x1f\x8b\x08"
_START = 4096

_END = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id) -> str:
    return "<urn:page:%s>" % ("" if pd.isna(page_id) else int(page_id))


def _page_id(name: str | None) -> int | None:
    return _number((name or "").removeprefix("<urn:page:").removesuffix(">"))


def _number(digits: str | None) -> int | None:
    """A 64-bit number; None if it is missing or damaged."""
    try:
        number = int(digits or "")
    except ValueError:
        return None
    return number if -(2**63) <= number < 2**63 else None


def format_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record as a gzip member; ``refers_to`` makes it a revisit."""
    revisit = not pd.isna(refers_to)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%s" % (len(payload), _END)
    if not revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": _name(refers_to) if revisit else None,
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    member = zlib.compressobj(_COMPRESSION, zlib.DEFLATED, 31)
    return member.compress(head.encode("utf-8", "surrogatepass") + b"\r\n" + block + _END) + member.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _digest_problem(payload: bytes, stated: str) -> str | None:
    """What is wrong with a payload of which ``algorithm:digest`` is stated."""
    algorithm, _, value = stated.partition(":")
    try:
        digest = hashlib.new(algorithm.lower().replace("sha-", "sha"), payload).digest()
    except (ValueError, TypeError):
        return "unknown digest"
    same = value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")
    return None if same else "digest"


def parse_record(record: bytes) -> dict:
    """Fields and payload of one inflated record, with what is wrong with it."""
    head, _, rest = record.partition(_END)
    fields = _fields(head)
    length = _number(fields.get("content-length"))
    length = -1 if length is None else length
    http, _, payload = rest[: max(length, 0)].partition(_END)
    digest = fields.get("warc-payload-digest")
    kind = fields.get("warc-type")
    problem = None
    if length < 0 or len(rest) != length + len(_END) or not rest.endswith(_END):
        problem = "length"
    elif kind == "response" and digest:
        problem = _digest_problem(payload, digest)
    payload_bytes = _number(_fields(http).get("content-length"))
    return {
        "page_id": _page_id(fields.get("warc-record-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "payload_bytes": len(payload) if payload_bytes is None else payload_bytes,
        "payload_digest": digest and digest.partition(":")[2],
        "payload": payload if kind == "response" else None,
        "problem": problem,
    }


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive, in order; after a broken one, from the next on."""
    piece = stream.read(_PIECE)
    while piece:
        member, record, packed, problem = zlib.decompressobj(31), [], [], "cut off"
        while piece and not member.eof:
            packed.append(piece)
            try:
                record.append(member.decompress(piece))
            except zlib.error:
                problem = "compression"
                break
            piece = member.unused_data or stream.read(_PIECE)
        if member.eof:
            yield parse_record(b"".join(record))
        else:
            yield parse_record(b"".join(record)) | {"problem": problem}
            # Damage can hide where the member ends, so the search begins inside it.
            piece = _next_record(b"".join(packed)[1:], stream)


def _next_record(data: bytes, stream: BinaryIO) -> bytes:
    """What was read of an archive from its next record on; empty at its end."""
    while True:
        place = data.find(_MEMBER)
        data = data[place:] if place >= 0 else data[-2:]
        if place < 0 or len(data) < _START:
            more = stream.read(_PIECE)
            if more:
                data += more
                continue
        if place < 0:
            return b""
        try:
            if zlib.decompressobj(31).decompress(data[:_START], 5) == b"WARC/":
                return data
        except zlib.error:
            pass
        data = data[1:]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; their paths and records.

    Only archives in the returned table count: a task that ran again may leave
    a second file behind.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    shared = stored(
        digests.where(F.col("size") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1 AND first IS NOT NULL")
        .select("digest", "first"),
        "shared-payloads",
    )

    def write(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        archive, written = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if archive is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    archive = files.open_output_stream(f"{root}/{name}", compression=None)
                    written.append([f"{folder}/{name}", 0])
                archive.write(format_record(row.page_id, row.url, row.payload, row.digest, row.refers_to, date))
                written[-1][1] += 1
                if archive.tell() >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
        if archive is not None:
            archive.close()
        yield pd.DataFrame(written, columns=["path", "records"])

    rows = (
        pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
        .join(shared, "digest", "left")
        .withColumn("refers_to", F.when(F.coalesce(F.col("page_id") > F.col("first"), F.col("first").isNotNull()), F.col("first")))
        .drop("first")
    )
    return stored(rows.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in the column path."""

    def read(batches):
        for batch in batches:
            for path in batch["path"]:
                files, place = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_stream(place, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream):
                        size += len(record["payload"] or b"") if payloads else 0
                        rows.append(record if payloads else record | {"payload": None})
                        if size > ARCHIVE_BYTES or len(rows) == 10_000:
                            yield pd.DataFrame(rows).astype(whole)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows).astype(whole)

    whole = {"page_id": "Int64", "refers_to": "Int64"}
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary, problem string"
    )
    return archives.select("path").repartition(max(archives.count(), 1)).mapInPandas(read, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records as the archives hold them."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), work_path(spark, "web-archive"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem"
    )
