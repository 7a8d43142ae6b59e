"""WARC archives of web pages, written and read as a table of chunks.

A payload travels as rows of a record identifier, a chunk number and at most a megabyte
of data, so no task holds a whole oversized record.  Writing feeds the chunks to the
archive as they come.  Reading gives them back with the payload's size and digest so
far; the last chunk of a record carries the full ones.

A page whose payload of at least 1000 bytes occurs more than once is stored once; the
others become revisit records that refer to it.  Archives lie in a folder that all
machines share.  File names are new for every task attempt, and only files that a
successful task has listed are read, so lost executors leave nothing half done.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators.sizing import broadcast_if_small
from hitlens.session import checkpoint, fresh_dir

CHUNK_BYTES = 1 << 20
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30  # a task starts a new file beyond it
BROADCAST_ROWS = 200_000

RECORD = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = "record_type string, page_id {id}, refers_to {id}, url string, chunk int, last boolean, bytes_so_far long, digest_so_far string, data binary"


def records(pages: DataFrame) -> DataFrame:
    """Chunk rows (page_id, url, refers_to, size, digest, chunk, data) from pages (page_id, url, html); null html is empty.

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more, the one with the largest page_id is stored.
    Rows that repeat that page_id are stored too.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns({"size": F.octet_length("payload").cast("bigint"), "digest": F.sha1("payload")})
    shared = sized.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    shared = checkpoint(shared.select(F.col("digest").alias("shared_digest"), "stored"))
    told = sized.join(broadcast_if_small(shared, BROADCAST_ROWS), F.col("digest") == F.col("shared_digest"), "left")
    told = told.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")))
    pieces = F.when(F.col("refers_to").isNotNull() | (F.col("size") == 0), F.array(F.lit(b""))).otherwise(
        F.transform(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / CHUNK_BYTES).cast("int")), lambda i: F.substring("payload", i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))))
    return told.select("page_id", "url", "refers_to", "size", "digest", F.posexplode(pieces).alias("chunk", "data"))


def record_head(page: object, url: str | None, refers_to: object, size: int, digest: str, date: str) -> bytes:
    """The WARC and HTTP headers of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD}{'' if page is None else page}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Writes ``records`` to gzip-compressed archives, one member for each record; returns their paths.

    ``folder`` is a path or address that pyarrow's file systems reach from every machine.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, name, member = None, "", None
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if member:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                        if out.tell() > ARCHIVE_BYTES:
                            out.close()
                            out = None
                            yield pa.RecordBatch.from_pylist([{"path": name}])
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    member = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(member.compress(record_head(row["page_id"], row["url"], row["refers_to"], row["size"], row["digest"], date)))
                out.write(member.compress(row["data"]))
        if out:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": name}])

    return checkpoint(chunks.mapInArrow(write, "path string").select(F.concat(F.lit(folder.rstrip("/") + "/"), "path").alias("path")))


def headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_chunks(stream: io.BufferedIOBase, with_data: bool) -> Iterator[dict]:
    """The chunk rows of one uncompressed archive.  A revisit has one, with the size and digest of what it refers to."""
    page = lambda value: value.strip("<>").removeprefix(RECORD) or None
    while line := stream.readline():
        if not line.strip():
            continue
        head = headers(stream)
        left = int(head["content-length"])
        http = io.BytesIO()
        while (line := stream.readline()).strip():
            left -= len(line)
            http.write(line)
        left -= len(line)
        http.seek(0)
        row = {"record_type": head["warc-type"], "page_id": page(head["warc-record-id"]), "refers_to": page(head.get("warc-refers-to", "")), "url": head.get("warc-target-uri")}
        if row["record_type"] == "revisit":
            digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield row | {"chunk": 0, "last": True, "bytes_so_far": int(headers(http)["content-length"]), "digest_so_far": digest, "data": None}
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            if len(data) < min(left, CHUNK_BYTES):
                raise ValueError(f"the record of page {row['page_id']} is cut short")
            left -= len(data)
            done += len(data)
            digest.update(data)
            yield row | {"chunk": chunk, "last": not left, "bytes_so_far": done, "digest_so_far": digest.hexdigest(), "data": data if with_data else None}
            chunk += 1
            if not left:
                break


def read_archives(paths: DataFrame, id_type: str = "bigint", with_data: bool = True) -> DataFrame:
    """The chunk table of the archives at ``path``: see CHUNKS.  Without ``data`` only sizes and digests leave the readers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in CHUNKS.split(", ")]
        schema = pa.schema([(n, {"chunk": pa.int32(), "last": pa.bool_(), "bytes_so_far": pa.int64(), "data": pa.binary()}.get(n, pa.string())) for n in names])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_stream(name, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK_BYTES) as stream:
                    rows = []
                    for row in read_chunks(stream, with_data):
                        rows.append(row)
                        if len(rows) == (8 if with_data else 4096):
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    chunks = paths.repartition(max(1, paths.count())).mapInArrow(read, CHUNKS.format(id="string"))
    return chunks.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page in a new shared folder and reads back each record's type, size and digest."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    paths = write_archives(records(pages), fresh_dir(spark, "archives"))
    return read_archives(paths, with_data=False).where("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to")
