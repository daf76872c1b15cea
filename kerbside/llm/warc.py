"""WARC archives written from and read into tables.

Writing: every page becomes one record. Of pages with equal payloads, that with the
smallest id is a response and the others are revisits that name it. Each task writes
its own files and reports them; an index of reported files makes the archive, so files
of a lost task are never read.

Reading: payloads arrive as a table of chunks, each with the length and SHA-1 digest of
the payload up to its end. No task holds a whole payload, however large.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.shared import kept

FILE_BYTES = 256 << 20
CHUNK_BYTES = 1 << 20
RECORD = "urn:page:"
INDEX = "archive string, records bigint"
CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk int, last boolean, "
          "data binary, payload_bytes bigint, payload_digest string")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or an address such as ``hdfs://`` or ``s3://``."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _record(key: int, url: str | None, payload: bytes | None, digest: str, refers_to: int | None) -> tuple[bytes, bytes]:
    """Header and payload of a record; a revisit has no payload of its own."""
    body = payload if refers_to is None else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD}{key}>",
             "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{RECORD}{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    return "\r\n".join([*lines, "", ""]).encode() + http, body


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        out, name, records = None, "", 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], ["archive", "records"])

        for batch in batches:
            for at in range(batch.num_rows):
                key, url, payload, digest, refers_to = (c[at].as_py() for c in batch.columns)
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                head, body = _record(key, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), refers_to)
                # One gzip member a record, as readers expect.
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(packer.compress(head))
                for start in range(0, len(body), CHUNK_BYTES):
                    out.write(packer.compress(memoryview(body)[start:start + CHUNK_BYTES]))
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                records += 1
                if out.tell() >= FILE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()
    return run


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as WARC files below ``folder``, a new shared one.

    Payloads under ``least_bytes`` bytes are never revisits. A null page is empty, a null
    address is left out, and an empty table gives an archive without records. Only the
    named columns are read, so others may have any name. Rows that repeat a ``page_id``
    and its payload are all responses.
    """
    spark = pages.sparkSession
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Written first, so that Spark knows its size: payloads are shuffled only if many recur.
    (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
     .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
     .write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    other = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    marked = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", other.alias("refers_to"))
    lean = marked.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    lean.mapInArrow(_writer(folder), INDEX).write.parquet(f"{folder}/index")


def read_chunks(stream, chunk_bytes: int) -> Iterator[tuple]:
    """The rows of one archive's records, read a chunk at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            head[name.strip().lower()] = value.strip()
        left = int(head["content-length"])
        if head.get("content-type", "").startswith("application/http"):
            while left and (line := stream.readline()):
                left -= len(line)
                if not line.strip():
                    break
        own_id, refers_to = (head.get(f"warc-{name}", "").strip("<>").removeprefix(RECORD) or None for name in ("record-id", "refers-to"))
        own = (own_id, head["warc-type"], head.get("warc-target-uri"), refers_to)
        digest, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"record {own[0]} ends early")
            left -= len(data)
            size += len(data)
            digest.update(data)
            so_far = base64.b32encode(digest.digest()).decode()
            if own[1] == "revisit" and "warc-payload-digest" in head:
                so_far = head["warc-payload-digest"].removeprefix("sha1:")
            yield *own, chunk, left == 0, data, size, so_far
            chunk += 1
            if not left:
                break


def read_archive(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the archives in ``folder`` as rows of at most ``chunk_bytes``.

    The archives are those that :func:`write_archive` listed, or else all ``.warc`` and ``.warc.gz`` files.
    A record's id is the number that it was written for, or the whole id of other people's records.

    Columns: ``record_id, record_type, target_uri, refers_to, chunk`` (from 0), ``last, data,
    payload_bytes, payload_digest``; the last two cover the payload up to the chunk's end. An
    empty payload is one empty chunk. A revisit has its response's digest and no bytes.
    """
    names = [column.split()[0] for column in CHUNKS.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with (store.open_input_stream(f"{path}/{name}", compression=None) as raw,
                      gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else io.BufferedReader(raw) as stream):
                    for row in read_chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[6]) + 200
                        if size >= 4 * CHUNK_BYTES:
                            yield packed(rows)
                            rows, size = [], 0
                if rows:
                    yield packed(rows)

    store, path = open_folder(folder)
    if store.get_file_info(f"{path}/index").type == fs.FileType.NotFound:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
        archives = files.select(F.regexp_extract("path", "[^/]*$", 0).alias("archive"))
    else:
        archives = spark.read.schema(INDEX).parquet(f"{folder}/index").select("archive")
    tasks = max(1, min(archives.count(), 10_000))
    return archives.repartition(tasks).mapInArrow(run, CHUNKS)


def payloads(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each record.

    ``records`` are the chunks of an archive of :func:`write_archive`; a revisit has its response's length.
    """
    whole = kept(records.where("last").select("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"))
    full = whole.where(F.col("record_type") == "response").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full"))
    revisits = whole.where(F.col("record_type") == "revisit").join(full.distinct(), "refers_to", "left").withColumn("payload_bytes", F.col("full"))
    return (whole.where(F.col("record_type") != "revisit").unionByName(revisits.drop("full"))
            .select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to").cast("bigint").alias("refers_to")))
