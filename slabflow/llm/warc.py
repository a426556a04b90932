"""WARC archives of web pages, written in deterministic shards and read back.

Pages are sorted by id and cut into shards by size. Every record is its own gzip member with
regenerated headers and a SHA-1 digest of its payload. Of pages with equal payloads, the one
with the smallest id is stored; the others are revisit records that refer to it. Files roll
at a compressed size, appear under their names only when complete, and are listed in a
manifest written last.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabflow.llm.files import gather_shards, read_whole, shard_of, shard_starts, write_whole
from slabflow.operators.marks import with_likely_match
from slabflow.session import checkpoint, ship_package, work_dir

SHARD_BYTES = 256 << 20
FILE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 0
READ_BYTES = 1 << 14
COMPRESSION = 3  # 3% larger than at 6, in two thirds of the time
DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(text: str | None) -> str:
    """Text fit for a header: without line ends."""
    return " ".join((text or "").split())


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzipped WARC record. Equal pages always give equal bytes."""
    digest = payload_digest(payload)
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {_line(url)} {digest}")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:uuid:{name}>"),
               ("WARC-Date", date), ("WARC-Target-URI", _line(url)), ("X-Page-ID", "" if page_id is None else str(page_id)),
               ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", str(len(payload)))]
    if refers_to is None:
        block += payload
    else:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("X-Refers-To-Page-ID", str(refers_to))]
    headers += [("WARC-Block-Digest", f"sha1:{payload_digest(block)}"), ("Content-Type", "application/http; msgtype=response"),
                ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def read_records(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an archive; a wrong block digest is an error."""
    at = 0
    while at < len(raw):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(raw):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(raw[at:at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(raw)) - len(member.unused_data)
        head, block = b"".join(parts).split(b"\r\n\r\n", 1)
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
        block = block[:int(headers["Content-Length"])]
        if headers["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}":
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block


def _records(batches: Iterator[pa.RecordBatch], starts: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [record(i, u, (h or "").encode(), r) for i, u, h, r in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_arrays([shard_of(batch.column(0), starts), batch.column(0), pa.array(made, pa.binary())], ["shard", "id", "record"])


def _files(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    parts: list[bytes] = []
    held = number = shard = 0

    def flush() -> pa.RecordBatch:
        name = f"pages-{shard:06d}-{number:05d}.warc.gz"
        write_whole(folder, name, b"".join(parts))
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(parts)], pa.int64()), pa.array([held], pa.int64())],
                                          ["file", "records", "bytes"])

    for batch in batches:
        for shard, made in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if parts and held + len(made) > file_bytes:
                yield flush()
                parts, held, number = [], 0, number + 1
            parts.append(made)
            held += len(made)
    if parts:
        yield flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every page; returns the manifest (file, records, bytes).

    A null page text is an empty payload. Payloads shorter than ``min_revisit_bytes`` are
    always stored in full. Pages without an id are stored in full in the first shard; a
    repeated id is written as often as it occurs.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    payload = F.coalesce("html", F.lit(""))
    keys = rows.where("id IS NOT NULL").select("id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    keys = checkpoint(keys)
    repeated = (keys.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("original"), F.max("id").alias("last"))
                .where("original < last").drop("last"))
    revisits = keys.join(repeated, "digest").where("id > original").select("id", "original").distinct()
    starts = shard_starts(keys.select("id", (F.col("size") + 500).alias("size")), shard_bytes)
    # Pages are only sent to be joined if they may be revisits.
    revisits = checkpoint(revisits)
    flagged = with_likely_match(rows, revisits, "id", "may_revisit")
    joined = flagged.where("may_revisit").join(revisits, "id", "left").select("id", "url", "html", "original")
    alone = flagged.where("NOT may_revisit").select("id", "url", "html", F.lit(None).cast("bigint").alias("original"))
    made = (alone.unionByName(joined)
            .mapInArrow(lambda it: _records(it, starts), "shard INT, id BIGINT, record BINARY"))
    files = checkpoint(gather_shards(made, len(starts), "id", "record").mapInArrow(
        lambda it: _files(it, folder, file_bytes), "file STRING, records BIGINT, bytes BIGINT"))
    files.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch.column(0).to_pylist():
            rows = [(int(h["X-Page-ID"]) if h["X-Page-ID"] else None, int(h["X-Payload-Length"]), h["WARC-Payload-Digest"].removeprefix("sha1:"),
                     h["WARC-Type"], int(h["X-Refers-To-Page-ID"]) if "X-Refers-To-Page-ID" in h else None, h["WARC-Target-URI"])
                    for h, _ in read_records(read_whole(folder, name))]
            yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, r)) for r in rows], schema=_SCHEMA)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """A row for every record in the archives of a manifest."""
    files = manifest.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(
        lambda it: _read(it, folder),
        "page_id BIGINT, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT, url STRING")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as archives and return what the archives hold."""
    folder = folder or work_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)
