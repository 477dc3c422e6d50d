"""Web archives: write pages as WARC files and normalise monolithic gzip archives.

Many archives are one gzip stream over the whole file, so no record can be read without inflating all
that lies before it. ``normalise`` inflates each file once, front to back, and writes every record as
a gzip member of its own, next to an index table with each member's file, offset and length. Readers
then fetch single records.

``write_archives`` produces such monolithic archives with Spark's own text writer: a record is one
line whose line end is the blank line that closes a WARC record. Of pages with equal payloads of at
least ``REVISIT_BYTES``, the one with the smallest id becomes a response record and the others revisit
records that name it and carry no payload.

Files are written under a name of their own and then moved into place, so a repeated task leaves one
complete file. Nulls and odd rows: a null html is an empty payload; a null url is left out of the
record; a null page id reads back as null; rows that repeat an id are records of their own; an empty
table gives an empty archive and result.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.llm.storage import file_store, stored
from rarepoint.plans.tables import load
from rarepoint.workdir import fresh_folder

REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
READ_STEP = 1 << 16
PAGE_URN = re.compile(rb"<urn:page:(-?\d+)>")
INDEX = "archive string, offset long, length long, record_type string"
RECORDS = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "payload binary"
)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as monolithic gzip WARC files, one per partition."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest")
    )
    first = (
        pages.select("page_id", html.alias("html"))
        .where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy(F.unhex(F.sha2(F.col("html").cast("binary"), 256)).alias("key"))
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.lower(F.hex("key")).alias("digest"), "first_id")
    )
    urn = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit(HTTP), F.octet_length("html"), F.lit(RECORD_END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    url = F.regexp_replace("url", r"[\x00-\x20]", "")
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), urn),
        F.when(revisit, F.format_string("WARC-Refers-To: <urn:page:%d>", "first_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    (
        rows.join(first, "digest", "left")
        .withColumn("block", block)
        .select(F.concat(lines, F.lit(RECORD_END), F.col("block")).alias("value"))
        .write.option("compression", "gzip")
        .option("lineSep", RECORD_END)
        .text(folder)
    )


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """The records of a gzip archive, read and inflated piece by piece; each without its closing blank line.

    The archive may be one gzip stream or a series of members.
    """
    buffer = bytearray()
    for piece in _inflate(archive):
        buffer += piece
        at = 0
        while (end := _record_end(buffer, at)) and end + 4 <= len(buffer):
            yield bytes(buffer[at:end])
            at = end + 4
        del buffer[:at]
    if buffer.strip():
        raise ValueError("the archive ends inside a record")


def _inflate(archive: BinaryIO) -> Iterator[bytes]:
    inflater = None
    while piece := archive.read(READ_STEP):
        while piece:
            inflater = inflater or zlib.decompressobj(31)
            yield inflater.decompress(piece)
            piece = inflater.unused_data
            if inflater.eof:
                inflater = None
    if inflater:
        raise ValueError("the archive ends inside a gzip stream")


def _record_end(buffer: bytearray, at: int) -> int:
    """Where the record that begins at ``at`` ends, or 0 while its head is not complete."""
    if (head := buffer.find(b"\r\n\r\n", at)) < 0:
        return 0
    length = re.search(rb"(?im)^content-length:\s*(\d+)", buffer[at:head])
    if not length:
        raise ValueError("a record has no Content-Length")
    return head + 4 + int(length[1])


def member(record: bytes) -> bytes:
    """The record as a gzip member of its own."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record + b"\r\n\r\n") + packer.flush()


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive in ``source`` with one gzip member per record below ``target``.

    Returns the index, also stored as a table in ``target``/index: ``archive, offset, length,
    record_type``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = file_store(target)
        for batch in batches:
            for path in batch["path"]:
                name = path.rsplit("/", 1)[-1].split(".")[0] + ".warc.gz"
                part = f"{folder}/.{name}-{uuid.uuid4().hex}"
                index, offset = [], 0
                whole, inner = file_store(path)
                with (
                    whole.open_input_stream(inner, compression=None) as archive,
                    store.open_output_stream(part, compression=None) as out,
                ):
                    for record in split_records(archive):
                        packed = member(record)
                        out.write(packed)
                        kind = re.search(rb"(?im)^warc-type:\s*(\S+)", record)
                        index.append((f"{target}/{name}", offset, len(packed), kind and kind[1].decode()))
                        offset += len(packed)
                store.move(part, f"{folder}/{name}")
                yield pd.DataFrame(index, columns=["archive", "offset", "length", "record_type"])

    store, folder = file_store(target)
    store.create_dir(folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    return stored(files.select("path").mapInPandas(run, INDEX), f"{target}/index")


def parse_record(record: bytes) -> tuple:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, payload`` of a record.

    A revisit record's size and digest are those of the payload it stands for.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {
        key.strip().lower(): value.strip()
        for key, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])
    }
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields[b"warc-type"].decode()
    own, other = (PAGE_URN.match(fields.get(k, b"")) for k in (b"warc-record-id", b"warc-refers-to"))
    if kind == "revisit":
        size = int(re.search(rb"(?im)^content-length:\s*(\d+)", http)[1])
        digest = fields[b"warc-payload-digest"].decode().removeprefix("sha256:")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return own and int(own[1]), size, digest, kind, other and int(other[1]), payload


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and parse the records that ``index`` lists, each by its offset."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, file = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(batch["archive"], batch["offset"], batch["length"], strict=True):
                if path != archive:
                    store, inner = file_store(path)
                    archive, file = path, store.open_input_file(inner)
                file.seek(offset)
                record = zlib.decompress(file.read(length), 31)
                rows.append(parse_record(record[:-4]))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.select("archive", "offset", "length").mapInPandas(run, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole page table, normalise the archives and read all records back."""
    folder = fresh_folder(spark, "archives")
    write_archives(load(spark, tables_dir, "pages"), f"{folder}/monolithic")
    index = normalise(spark, f"{folder}/monolithic", f"{folder}/records")
    return read_records(index).drop("payload")


# Per page, its payload and the page that holds the first copy of it.
ARCHIVED_PAGES_SQL = """
WITH p AS (
  SELECT page_id, strlen(coalesce(html, ''))::BIGINT AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest FROM pages),
f AS (
  SELECT *, CASE WHEN payload_bytes >= 100
                 THEN min(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END AS first_id
  FROM p)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN first_id < page_id THEN first_id END AS refers_to
FROM f
"""
