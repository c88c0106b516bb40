"""Web archives in which every payload is stored once.

Only headers are shuffled to find equal payloads: for each payload digest the
largest ``page_id`` becomes the *response*, and the other pages *revisit* it.
Tasks then write gzipped WARC 1.1 files with fresh headers.  A revisit has no
payload; its HTTP header still states the full length.

Odd input: a null page text is an empty payload, and empty payloads are
equal to each other; a null ``page_id`` is written as a response of its own;
rows that repeat a ``page_id`` with the same payload are written alike.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.llm.files import create, open_file
from dayroll.llm.storage import map_batches, table
from dayroll.llm.words import sliced
from dayroll.session import run_root

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest`` (SHA-1 of the UTF-8 payload ``html``) and ``original`` to each page.

    ``original`` is the page that holds the payload, null for a page that
    holds its own.  Payloads of fewer than ``min_bytes`` bytes are never shared.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("digest", F.unhex(F.sha1(F.encode(payload, "UTF-8"))))
    originals = (
        pages.where(F.octet_length(payload) >= min_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    return pages.join(originals, "digest", "left").withColumn(
        "original", F.when(F.col("page_id") != F.col("original"), F.col("original"))
    )


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, original: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.insert(3, "WARC-Target-URI: " + " ".join(url.split()))
    if original is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write the pages (``page_id``, ``url``, ``html``) to WARC files in ``folder``, each payload once."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, records = None, None, 0
        for batch in sliced(batches, "html"):
            if file is None:
                name, file = create(folder, "pages", ".warc.gz")
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "original"))
            for page_id, url, html, digest, original in zip(*columns):
                record = _record(page_id, url, (html or "").encode(), digest, original, date)
                file.write(gzip.compress(record, 3))
                records += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    resolved = resolve_revisits(pages.select("page_id", "url", "html"), min_bytes)
    map_batches(resolved, write, "file string, records bigint").write.parquet(f"{folder}/files")


def _read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        header = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
        yield header, stream.read(int(header["content-length"]))


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives of ``folder``: page_id, url, record_type, refers_to, payload_digest,
    payload_bytes (of the full payload) and payload (null for a revisit).

    A response whose payload does not match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with open_file(folder, name) as file, gzip.GzipFile(fileobj=io.BufferedReader(file)) as stream:
                    for head, block in _read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = head["warc-payload-digest"].removeprefix("sha1:")
                        revisit = head["warc-type"] == "revisit"
                        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{name}: damaged payload of {head['warc-record-id']}")
                        rows.append({
                            "page_id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                            "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")),
                            "payload_digest": digest, "payload_bytes": int(http.rpartition(b":")[2]),
                            "payload": None if revisit else payload,
                        })
                        size += len(payload)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])
    files = spark.read.parquet(f"{folder}/files").select("file")
    apart = files.repartition(max(files.count(), 1), "file")  # with a number given, Spark keeps the files apart
    return map_batches(
        apart, read, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
        "payload_bytes bigint, payload binary",
    )


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in a new shared folder, and list the records that the archives hold."""
    folder = run_root(spark, "archives")
    write_archives(table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
