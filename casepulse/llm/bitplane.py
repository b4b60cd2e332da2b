"""Token ids in files of compressed byte planes.

A shard file holds the ids of consecutive documents. They are cut into chunks of a fixed number of
ids; a chunk is transposed into planes (all lowest bytes, all second bytes, and so on) and each
plane is compressed with zstandard by itself: the high planes are almost constant and vanish. The
file ends with an index of its chunks and of its documents, so a reader can go straight to any
document.

    chunks | index | length of index (8 bytes, little-endian) | "IDPLANE1"

The index is a zstandard-compressed ``npz`` with ``chunk_at`` (byte offset of every chunk), ``chunk_ids``
(ids in it), ``plane_bytes`` (compressed bytes of each of its planes), ``doc_id``, ``doc_known`` (false
where the document's id is NULL) and ``doc_tokens``.
"""

from __future__ import annotations

import io
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepulse.llm.key_ranges import shards_by_key
from casepulse.llm.shared_files import commit_file, open_folder, temporary_name
from casepulse.llm.textblocks import prepare_tasks
from casepulse.llm.tokens import shared_encoder

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 18
PLANES = 4

_MANIFEST = "shard int, file string, n_ids long, n_docs long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class PlaneWriter:
    """Writes one shard file; memory is bounded by a chunk and the index."""

    def __init__(self, out):
        self.out, self.at, self.waiting, self.n_waiting = out, 0, [], 0
        self.packer = zstandard.ZstdCompressor(level=3)
        self.chunk_at, self.chunk_ids, self.plane_bytes = [], [], []
        self.docs, self.tokens = [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.tokens.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= CHUNK_IDS:
            ready = np.concatenate(self.waiting)
            whole = len(ready) - len(ready) % CHUNK_IDS
            for begin in range(0, whole, CHUNK_IDS):
                self._chunk(ready[begin:begin + CHUNK_IDS])
            self.waiting, self.n_waiting = [ready[whole:]], len(ready) - whole

    def _chunk(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
        packed = [self.packer.compress(p.tobytes()) for p in planes]
        self.chunk_at.append(self.at)
        self.chunk_ids.append(len(ids))
        self.plane_bytes.append([len(p) for p in packed])
        for p in packed:
            self.out.write(p)
            self.at += len(p)

    def close(self) -> tuple[int, int]:
        if self.n_waiting:
            self._chunk(np.concatenate(self.waiting))
        index = io.BytesIO()
        np.savez(index, chunk_at=np.array(self.chunk_at, np.int64), chunk_ids=np.array(self.chunk_ids, np.int64),
                 plane_bytes=np.array(self.plane_bytes, np.int64).reshape(-1, PLANES),
                 doc_id=np.array([d or 0 for d in self.docs], np.int64),
                 doc_known=np.array([d is not None for d in self.docs], bool),
                 doc_tokens=np.array(self.tokens, np.int64))
        packed = self.packer.compress(index.getvalue())
        self.out.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
        return sum(self.tokens), len(self.tokens)


class PlaneReader:
    """Reads a shard file given as a seekable binary file."""

    def __init__(self, file):
        self.file = file
        file.seek(0, 2)
        end = file.tell()
        file.seek(end - 16)
        tail = file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a file of id planes")
        size = int.from_bytes(tail[:8], "little")
        file.seek(end - 16 - size)
        self.unpacker = zstandard.ZstdDecompressor()
        index = np.load(io.BytesIO(self.unpacker.decompress(file.read(size))))
        self.chunk_at, self.chunk_ids, self.plane_bytes = index["chunk_at"], index["chunk_ids"], index["plane_bytes"]
        self.doc_tokens = index["doc_tokens"]
        self.doc_id = [int(d) if known else None for d, known in zip(index["doc_id"], index["doc_known"])]

    def chunk(self, number: int) -> np.ndarray:
        self.file.seek(int(self.chunk_at[number]))
        planes = [np.frombuffer(self.unpacker.decompress(self.file.read(int(n))), np.uint8)
                  for n in self.plane_bytes[number]]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def documents(self) -> Iterator[tuple[int | None, int, Iterator[np.ndarray]]]:
        """Each document's id, number of tokens and ids in pieces, in file order. The pieces must be
        used before the next document is asked for."""
        state = {"next": 0, "left": np.zeros(0, "<u4")}

        def pieces(count: int) -> Iterator[np.ndarray]:
            while count:
                if not len(state["left"]):
                    state["left"] = self.chunk(state["next"])
                    state["next"] += 1
                part = state["left"][:count]
                state["left"] = state["left"][count:]
                count -= len(part)
                yield part

        for doc_id, count in zip(self.doc_id, self.doc_tokens.tolist()):
            yield doc_id, count, pieces(count)


def write_ids(documents: DataFrame, folder: str, vocabulary: str, end_id: int = 0,
              shard_bytes: int = 64 << 20) -> DataFrame:
    """Encode every text of ``documents`` (NULL: empty), end each with ``end_id`` and store the ids in
    ``folder``, shard after shard in ascending ``doc_id`` (NULL first; repeated ids in order of their
    text). Shards take about ``shard_bytes`` of text each. Returns the manifest, one row per file, which
    is also written to ``folder``/manifest.json when all files are complete; readers trust only it.

    An empty table gives no file. Files are written under temporary names and renamed, so a task may
    fail or run twice."""
    spark = documents.sparkSession
    prepare_tasks(spark)
    rows = documents.select("doc_id", "text")
    shards = shards_by_key(rows, "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)) + 1, shard_bytes)
    placed = (rows.withColumn("shard", shards.of(F.col("doc_id"))).repartitionById(shards.count, "shard")
              .sortWithinPartitions("shard", "doc_id", "text"))
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        encoder, end = shared_encoder(vocabulary), np.array([end_id], "<u4")
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                shard = batch.column("shard")[0].as_py()
                temporary = temporary_name(path)
                out = files.open_output_stream(temporary)
                writer = PlaneWriter(out)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                writer.add(doc_id, np.concatenate((np.frombuffer(ids, "<u4"), end)))
        if writer is not None:
            n_ids, n_docs = writer.close()
            out.close()
            name = f"ids-{shard:06d}.planes"
            commit_file(files, temporary, f"{path}/{name}")
            yield pa.RecordBatch.from_pylist([{"shard": shard, "file": name, "n_ids": n_ids, "n_docs": n_docs}],
                                             schema=pa.schema([("shard", pa.int32()), ("file", pa.string()),
                                                               ("n_ids", pa.int64()), ("n_docs", pa.int64())]))

    manifest = sorted(placed.mapInArrow(write, _MANIFEST).collect())
    files, path = open_folder(folder)
    temporary = temporary_name(path)
    with files.open_output_stream(temporary) as out:
        out.write(json.dumps([r.asDict() for r in manifest]).encode())
    commit_file(files, temporary, f"{path}/manifest.json")
    return spark.createDataFrame(manifest, _MANIFEST)


def read_id_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per stored document, read back from the files of a manifest: ``doc_id``, ``start`` (ids
    before it in the whole store), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers)."""
    files = sorted(manifest.collect())
    starts, total = [], 0
    for number, row in enumerate(files):
        starts.append((number, row["file"], total))
        total += row["n_ids"]
    spark = manifest.sparkSession
    listed = (spark.createDataFrame(starts, "number int, file string, start long")
              .repartitionById(max(1, len(starts)), "number"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                            ("ids_crc32", pa.int64())])
        for batch in batches:
            for row in batch.to_pylist():
                at, out = row["start"], []
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    for doc_id, count, pieces in PlaneReader(file).documents():
                        crc = 0
                        for part in pieces:
                            crc = zlib.crc32(part.tobytes(), crc)
                        out.append((doc_id, at, count, crc))
                        at += count
                        if len(out) == 50_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                            out = []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return listed.mapInArrow(read, _DOCUMENTS)
