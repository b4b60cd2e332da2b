"""Vectorised work on whole Arrow columns of text.

Documents are handled as one run of UTF-8 bytes with offsets, in blocks of about a megabyte, so
word and line statistics cost a few numpy passes instead of a Python call per word, and memory
stays bounded by a block (or by one document, if that is larger).
"""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

import casepulse

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.cumprod(np.full(4096, _BASE, dtype=np.uint64))

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def prepare_tasks(spark: SparkSession, rows: int = 1000) -> None:
    """Get a session ready for Python tasks over texts: executors can import this package even where it
    is not installed, and Arrow batches hold at most ``rows`` rows (a lower setting stays)."""
    _ship_package(spark.sparkContext)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key))
    if current <= 0 or current > rows:
        spark.conf.set(key, str(rows))


@lru_cache(maxsize=8)
def _ship_package(context: SparkContext) -> None:
    """Send the package to the executors, once for each Spark application."""
    package = Path(casepulse.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="casepulse-")) / "casepulse.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))


@dataclass
class Block:
    """Consecutive documents of a column: their bytes and where each begins (one offset more than
    there are documents)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block in text order: a 64-bit hash of each, its document's number, its length in bytes and
    where it starts."""

    hashes: np.ndarray
    doc: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(at, at[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, raw[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def words(block: Block) -> Words:
    """Every word of a block: a longest run of bytes that are not white space (ASCII)."""
    data = block.data
    if not len(data):
        return Words(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    index = np.arange(len(data))
    index -= np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else np.repeat(
        np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    value = (data.astype(np.uint64) + np.uint64(1)) * _POWERS[index & 4095]
    value[~inside] = 0
    lengths = np.add.reduceat(inside.astype(np.int64), starts)
    hashes = mix(np.add.reduceat(value, starts) + lengths.astype(np.uint64))
    doc = np.searchsorted(block.offsets, starts, side="right") - 1
    return Words(hashes, doc, lengths, starts)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words within a document, their documents'
    numbers and the position of each run's first word."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + found.hashes[k:k + n]
    whole = np.flatnonzero(found.doc[:n] == found.doc[size - 1:])
    return mix(total[whole]), found.doc[whole], whole
