"""Pages as WARC archives: a deterministic sharded writer and a streaming reader.

Records are sorted by page id over all shards, each is one gzip member, and a shard rolls to its next
file when the compressed size reaches a limit. Headers, record ids and digests are made anew from the
rows, so the same table always gives the same files. A repeated large payload is stored once; its other
records are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepulse.llm.key_ranges import shards_by_key
from casepulse.llm.shared_files import commit_file, open_folder, stored, temporary_name
from casepulse.llm.textblocks import prepare_tasks

REVISIT_BYTES = 1000
BROADCAST_ROWS = 500_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, records long, bytes long, sha256 string"
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"


def _uri(url: str | None) -> str:
    """The URL with white space and control characters escaped; ``about:blank`` for none."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "") or "about:blank"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, date: str,
                 refers_to: int | None = None, refers_url: str | None = None, revisit: bool = False) -> bytes:
    """One uncompressed WARC record. A revisit keeps the HTTP header, with the payload's length, only."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {_record_id(page_id, url, digest)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {_uri(url)}", f"WARC-Payload-Digest: {digest}", f"WARC-Block-Digest: {_digest(block)}"]
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if revisit:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to, refers_url, digest)}"]
        if refers_to is not None:
            lines.append(f"Refers-To-Page-ID: {refers_to}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive, one at a time."""
    with gzip.GzipFile(fileobj=file) as stream:
        while line := stream.readline():
            if line.strip() != b"WARC/1.1":
                raise ValueError(f"not the start of a record: {line[:40]!r}")
            headers = {}
            while (line := stream.readline().strip()):
                name, _, value = line.decode().partition(": ")
                headers[name.lower()] = value
            block = stream.read(int(headers["content-length"]))
            stream.read(4)
            yield headers, block


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add ``original``: for a payload of at least ``REVISIT_BYTES`` that several rows share, the greatest
    ``(page_id, url)`` among them. Only digests are grouped; payloads stay where they are unless the
    table of shared digests is too large to send to every executor."""
    shared = stored(pages.where(F.octet_length("html") >= REVISIT_BYTES)
                    .groupBy(F.sha1("html").alias("_digest"))
                    .agg(F.max(F.struct(F.col("page_id").isNotNull().alias("known"), "page_id", "url")).alias("original"),
                         F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "shared-payloads")
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    return (pages.withColumn("_digest", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1("html")))
            .join(shared, "_digest", "left").drop("_digest"))


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", roll_bytes: int = 1 << 30,
                   shard_bytes: int = 64 << 20) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``; a NULL page is empty) to
    ``folder`` and return the manifest, one row per file, also stored there as manifest.json once every file
    is complete.

    Records of equal payloads of at least ``REVISIT_BYTES`` refer to the one with the greatest page id (then
    greatest URL; of fully equal rows, one). NULL ids sort first. An empty table gives no file. ``date`` is
    written as the date of every record. Files get their names when complete, so tasks may fail or repeat."""
    spark = pages.sparkSession
    prepare_tasks(spark, 200)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    shards = shards_by_key(rows, "page_id", F.octet_length("html") + 1, shard_bytes)
    placed = (_with_originals(rows).withColumn("shard", shards.of(F.col("page_id")))
              .repartitionById(shards.count, "shard").sortWithinPartitions("page_id", "url", "html"))
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        out, previous, sequence, done = None, None, 0, []

        def close() -> None:
            nonlocal out, sequence
            out.close()
            name = f"pages-{shard:06d}-{sequence:04d}.warc.gz"
            commit_file(files, temporary, f"{path}/{name}")
            done.append({"file": name, "records": records, "bytes": size, "sha256": checksum.hexdigest()})
            out, sequence = None, sequence + 1

        for batch in batches:
            for row in batch.to_pylist():
                shard = row["shard"]
                if out is None:
                    temporary = temporary_name(path)
                    out, size, records, checksum = files.open_output_stream(temporary, compression=None), 0, 0, hashlib.sha256()
                key, original = (row["page_id"], row["url"], row["html"]), row["original"]
                revisit = original is not None and (key[:2] != (original["page_id"], original["url"]) or key == previous)
                previous = key
                data = record_bytes(row["page_id"], row["url"], row["html"].encode(), date,
                                    original["page_id"] if revisit else None, original["url"] if revisit else None, revisit)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(data) + packer.flush()
                out.write(member)
                checksum.update(member)
                size, records = size + len(member), records + 1
                if size >= roll_bytes:
                    close()
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("file", pa.string()), ("records", pa.int64()),
                                                                     ("bytes", pa.int64()), ("sha256", pa.string())]))

    manifest = sorted(placed.mapInArrow(write, _MANIFEST).collect())
    temporary = temporary_name(path)
    with store.open_output_stream(temporary, compression=None) as out:
        out.write(json.dumps([r.asDict() for r in manifest]).encode())
    commit_file(store, temporary, f"{path}/manifest.json")
    return spark.createDataFrame(manifest, _MANIFEST)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files in ``manifest``: ``page_id``, ``url``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hexadecimal) of the full payload, ``record_type`` and, for revisits,
    ``refers_to`` (the page id that holds the payload). Digests of stored payloads are checked."""
    names = [(k, r["file"]) for k, r in enumerate(sorted(manifest.collect()))]
    listed = (manifest.sparkSession.createDataFrame(names, "number int, file string")
              .repartitionById(max(1, len(names)), "number"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        number = lambda text: None if text is None else int(text)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                out = []
                with files.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for headers, block in read_records(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        digest = headers["warc-payload-digest"]
                        revisit = headers["warc-type"] == "revisit"
                        if not revisit and (len(payload) != length or _digest(payload) != digest):
                            raise ValueError(f"damaged record {headers['warc-record-id']} in {name}")
                        out.append({"page_id": number(headers.get("page-id")), "url": headers["warc-target-uri"],
                                    "payload_bytes": length, "payload_digest": base64.b32decode(digest[5:]).hex(),
                                    "record_type": headers["warc-type"],
                                    "refers_to": number(headers.get("refers-to-page-id"))})
                        if len(out) == 10_000:
                            yield pa.RecordBatch.from_pylist(out, schema=schema)
                            out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)

    return listed.mapInArrow(read, _RECORDS)
