"""Web archives written and read in parallel, with payloads as chunked records.

Each task writes one gzip-compressed WARC file, a compressed member per record.
A payload of some size that other pages have too is stored once; the others
refer to it as revisits. Reading gives a chunked record table: payloads come as
rows of record id and chunk number, each with the SHA-1 of the payload up to
its end, so no record is ever held whole and a payload may exceed any row limit.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from gzip import GzipFile
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from probeflow.llm.hashing import utf8_buffer
from probeflow.session import shared_work_dir
from probeflow.sources.shared import stage_table

CHUNK_BYTES = 1 << 20
LEAST_SHARED_BYTES = 1000
CAPTURED = "2026-06-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNKS = "page_id long, record_type string, refers_to long, chunk int, bytes long, digest string, content binary"


def with_record_types(pages: DataFrame, least: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add ``refers_to`` to ``pages``: the page whose equal payload is stored, null if its own is.

    Of pages with the same payload of at least ``least`` bytes the one with the
    largest ``page_id`` stores it. Payloads stay where they are until one join
    by page; what meets by payload is its digest only.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes")).where(F.col("bytes") >= least)
    stored = keys.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")).where("first < refers_to")
    revisits = keys.join(stored, ["digest", "bytes"]).where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.join(revisits, "page_id", "left")


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _header(page_id: int, url: str | None, refers_to: int | None, digest: bytes, length: int) -> bytes:
    """The WARC and HTTP headers of one record."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + (b"" if revisit else b"Content-Length: %d\r\n" % length) + b"\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="/:?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else length)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n").encode() + http


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # each attempt has a file of its own; only the successful one is listed
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        system, name = pyarrow.fs.FileSystem.from_uri(path)
        written = 0
        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                data, bounds = utf8_buffer(batch.column(2))
                ids, urls, _, refers = batch.columns
                for row, (page_id, url, refers_to) in enumerate(zip(ids.to_pylist(), urls.to_pylist(), refers.to_pylist(), strict=True)):
                    payload = memoryview(data[bounds[row] : bounds[row + 1]])
                    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(pack.compress(_header(page_id, url, refers_to, hashlib.sha1(payload).digest(), len(payload))))
                    for at in range(0, len(payload) if refers_to is None else 0, CHUNK_BYTES):
                        out.write(pack.compress(payload[at : at + CHUNK_BYTES]))
                    out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                    written += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([written], pa.int64())], names=["path", "records"])

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` and return the list of files.

    ``pages`` has ``page_id``, ``url`` and ``html``. A null html is an empty
    payload. Rows with a null ``page_id`` have no record id and are left out;
    repeated rows are records of their own. ``folder`` is a new folder that all
    executors reach. The list (``path``, ``records``) names complete files only.
    """
    pyarrow.fs.FileSystem.from_uri(folder)[0].create_dir(pyarrow.fs.FileSystem.from_uri(folder)[1])
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).where("page_id is not null")
    typed = with_record_types(rows).select("page_id", "url", "html", "refers_to")
    return stage_table(typed.mapInArrow(_writer(folder), "path string, records long"), "warc-files")


def _headers(stream: GzipFile) -> dict[str, str]:
    """Header fields up to the next empty line."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name.lower()] = value
    return fields


def _page(identifier: str | None) -> int | None:
    return int(identifier.strip("<>").rpartition(":")[2]) if identifier else None


def _reader(contents: bool):
    def records(path: str) -> Iterator[tuple]:
        system, name = pyarrow.fs.FileSystem.from_uri(path)
        with system.open_input_stream(name, compression=None) as source, GzipFile(fileobj=source) as stream:
            while stream.readline():  # the version line
                record = _headers(stream)
                begin = stream.tell()
                _headers(stream)  # status line and fields of the stored response
                left = int(record["content-length"]) - (stream.tell() - begin)
                page_id, kind, refers_to = _page(record["warc-record-id"]), record["warc-type"], _page(record.get("warc-refers-to"))
                if kind == "revisit":
                    known = base64.b32decode(record["warc-payload-digest"].partition(":")[2]).hex()
                    yield page_id, kind, refers_to, 0, 0, known, b""
                else:
                    digest, chunk = hashlib.sha1(), 0
                    while left or not chunk:
                        content = stream.read(min(left, CHUNK_BYTES))
                        if left and not content:
                            raise EOFError(f"{path} ends within record {page_id}")
                        digest.update(content)
                        left -= len(content)
                        yield page_id, kind, None, chunk, len(content), digest.hexdigest(), content if contents else None
                        chunk += 1
                stream.read(4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.binary()]
        names = [part.split()[0] for part in _CHUNKS.split(", ")]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in records(path):
                    held.append(row)
                    size += 200 + len(row[-1] or b"")
                    if size > 8 * CHUNK_BYTES:
                        yield pack(held)
                        held, size = [], 0
                if held:
                    yield pack(held)

    return run


def read_archives(files: DataFrame, contents: bool = True) -> DataFrame:
    """The chunked record table of archives listed in ``files.path``.

    One row per chunk: ``page_id``, ``record_type``, ``refers_to``, ``chunk``
    (from 0), ``bytes``, ``digest`` (SHA-1 of the payload up to the chunk's end;
    for revisits, of the payload they refer to) and ``content`` (null unless
    asked for). An empty payload and a revisit have one empty chunk.
    """
    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(_reader(contents), _CHUNKS)


def archived_records(files: DataFrame) -> DataFrame:
    """One row per record: its type, and size and digest of its full payload.

    A revisit has the size of the payload it refers to.
    """
    last = F.max(F.struct("chunk", "digest"))
    whole = read_archives(files, contents=False).groupBy("page_id", "record_type", "refers_to").agg(F.sum("bytes").alias("own_bytes"), last.alias("last"))
    sizes = whole.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("shared_bytes"))
    return whole.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("shared_bytes", "own_bytes").alias("payload_bytes"), F.col("last.digest").alias("payload_digest"), "record_type", "refers_to"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` in the shared work folder and list the records read back."""
    target = f"{shared_work_dir(spark)}/archives/{uuid.uuid4().hex}"
    return archived_records(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target))
