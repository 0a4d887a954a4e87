"""Web archives (WARC 1.1) written with an index, and read back through it.

The index has the file, byte offset, length, URL and digest of every record. Readers sort
the records they want by position and fetch neighbours with one ranged read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.text import as_bytes, text_chunks
from engagekit.operators.ordering import materialize
from engagekit.session import new_run_dir

# Payloads from this size on are stored once; later copies point to the stored one.
REVISIT_BYTES = 1000
# One ranged read spans at most READ_BYTES and skips gaps of at most GAP_BYTES.
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
# The records of one such block of a file are read by one task.
BLOCK_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(page: int | None, url: str | None, payload: bytes, digest: str, source: int | None, date: str) -> bytes:
    """One record as a gzip member: a revisit of page ``source``, or a response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if source is None else b"")
    digest32 = base64.b32encode(bytes.fromhex(digest)).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if source is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest32}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}")
    if source is not None:
        head += [f"WARC-Refers-To: {_record_id(source)}", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def decode_record(member: bytes) -> tuple:
    """The fields of ``RECORDS``; a revisit's size and digest are those of the full payload."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, page = fields["WARC-Type"], _page_id(fields["WARC-Record-ID"])
    if kind == "revisit":
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        return page, fields.get("WARC-Target-URI"), kind, _page_id(fields["WARC-Refers-To"]), size, digest, None
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} does not match its digest")
    return page, fields.get("WARC-Target-URI"), kind, None, len(payload), digest, payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``; return the index.

    Of equal payloads of at least ``REVISIT_BYTES``, the one with the largest page_id is a
    response and the others revisit it. A null html is an empty payload; a null url is left
    out. Each task attempt writes a file of its own, and the index names only those of
    attempts that succeeded.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.encode("html", "UTF-8")))
    stored = (rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("source"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in text_chunks(batches, "html"):
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                index = []
                columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "source"))
                for payload, page, url, digest, source in zip(as_bytes(batch, "html"), *columns):
                    member = encode_record(page, url, payload, digest, None if source == page else source, date)
                    out.write(member)
                    index.append((page, url, digest, f"{folder}/{name}", at, len(member)))
                    at += len(member)
                yield pa.RecordBatch.from_pandas(pd.DataFrame(
                    index, columns=["page_id", "url", "digest", "file", "offset", "length"]).astype(
                        {"page_id": "Int64"}), preserve_index=False)
        finally:
            if out:
                out.close()

    return materialize(rows.join(stored, "digest", "left").mapInArrow(write, INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` rows point to, with neighbouring ones read at once."""

    def fetch(rows: list[tuple[str, int, int]]) -> Iterator[bytes]:
        i = 0
        while i < len(rows):
            file, start, _ = rows[i]
            j, end = i, start
            while j < len(rows) and rows[j][0] == file and rows[j][1] - end <= GAP_BYTES and (
                    j == i or rows[j][1] + rows[j][2] - start <= READ_BYTES):
                end = max(end, rows[j][1] + rows[j][2])
                j += 1
            system, path = fs.FileSystem.from_uri(file)
            with system.open_input_file(path) as source:
                data = source.read_at(end - start, start)
            for _, offset, length in rows[i:j]:
                yield data[offset - start:offset - start + length]
            i = j

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        for batch in batches:
            found, size = [], 0
            for member in fetch(list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))):
                found.append(decode_record(member))
                size += len(found[-1][-1] or b"")
                if size > READ_BYTES:
                    yield table(found)
                    found, size = [], 0
            if found:
                yield table(found)

    block = F.floor(F.col("offset") / BLOCK_BYTES)
    return (index.select("file", "offset", "length").repartition("file", block)
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to archives and read back: per page its payload's size and SHA-1,
    the record type, and for revisits the page that holds the payload."""
    index = write_archives(spark.read.parquet(f"{base}/pages.parquet"), new_run_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
