"""Order MinHash fingerprints of texts, sensitive to edit distance.

A text's k-mers are numbered by occurrence, so repeats count. Each of many hash functions selects the
``TUPLE`` k-mers with the least values; they are put back into text order and hashed together. Two
texts agree in an entry only if they share the selected k-mers in the same order, which moving text
around breaks, unlike plain MinHash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepulse.llm.key_ranges import shards_by_key
from casepulse.llm.textblocks import prepare_tasks, mix

KMER = 12
ENTRIES = 64
TUPLE = 2

_MULTIPLIERS = (mix(np.arange(1, ENTRIES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP_ELEMENTS = 1 << 18

_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _kmers(text: str) -> np.ndarray:
    """A hash of every k-mer and its occurrence number, in text order. The text is padded at its start,
    so it has as many k-mers as code points, however short it is."""
    codes = np.zeros(len(text) + KMER - 1, dtype=np.uint64)
    codes[KMER - 1:] = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    codes[KMER - 1:] += np.uint64(1)
    n = len(text)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(KMER):
        total *= _BASE
        total += codes[k:k + n]
    total = mix(total)
    # Sort hash and position as one number; the k-th of equal hashes is occurrence k.
    bits = np.uint64(max(1, int(n - 1).bit_length()))
    order = np.sort((total >> bits << bits) | np.arange(n, dtype=np.uint64))
    groups = order >> bits
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    if len(first) < n:
        occurrence = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
        total[(order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] += occurrence.astype(np.uint64) * _BASE
    return mix(total)


def fingerprint(text: str | None) -> np.ndarray:
    """``ENTRIES`` numbers of 16 bits; equal texts have equal ones. NULL counts as empty, whose entries
    are all zero."""
    if not text:
        return np.zeros(ENTRIES, dtype=np.uint16)
    kmers = _kmers(text)
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    entries = np.zeros(ENTRIES, dtype=np.uint64)
    step = max(1, _STEP_ELEMENTS // len(short))
    for begin in range(0, ENTRIES, step):
        values = np.multiply.outer(_MULTIPLIERS[begin:begin + step], short)
        rows = np.arange(len(values))
        picked = []
        for _ in range(min(TUPLE, len(short))):
            least = values.argmin(axis=1)
            picked.append(least)
            values[rows, least] = np.uint32(0xFFFFFFFF)
        for positions in np.sort(np.stack(picked), axis=0):
            entries[begin:begin + step] = mix(entries[begin:begin + step] + kmers[positions])
    return (entries >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of text that two fingerprints' texts have in common, from 0 to 1.

    An entry agrees with probability J ** TUPLE for texts whose k-mers have Jaccard similarity J, and
    2J / (1 + J) is the part of their k-mers that is common."""
    jaccard = float(np.mean(a == b)) ** (1 / TUPLE)
    return 2 * jaccard / (1 + jaccard)


def _text(entries: np.ndarray) -> str:
    return entries.astype(">u2").tobytes().hex()


def fingerprint_edits(documents: DataFrame, shard_bytes: int = 16 << 20) -> DataFrame:
    """Fingerprint every text and an edited form of it: its last quarter of code points (rounded down)
    replaced by as many from the start of the next document in ``doc_id`` order; the last document is
    followed by the first.

    Texts move once, into shards of consecutive ids; the first document of a shard is also sent to the
    shard before it, which needs it as the next one. NULL texts are empty, NULL ids come first, rows that
    repeat an id are ordered by text, and a single document is followed by itself. An empty table gives
    no rows. A task holds one Arrow batch of texts at a time."""
    prepare_tasks(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    shards = shards_by_key(rows, "doc_id", F.octet_length("text") + 1, shard_bytes)
    placed = rows.withColumn("shard", shards.of(F.col("doc_id")))
    firsts = (placed.groupBy("shard").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"))
              .orderBy("shard").collect())
    edges = documents.sparkSession.createDataFrame(
        [(f["shard"], f["first"]["doc_id"], firsts[k - 1]["shard"]) for k, f in enumerate(firsts)], "shard int, first long, before int")
    # Every text goes to its shard, and the first id of a shard also to the one before it, marked by a complement. The few
    # edges are sent to all tasks, so that texts are not shuffled to meet them.
    targets = F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.array("shard", -F.col("before") - 1)).otherwise(F.array("shard"))
    sent = (placed.join(F.broadcast(edges), "shard").select("doc_id", "text", F.explode(targets).alias("to"))
            .select("doc_id", "text", (F.col("to") < 0).alias("follows"),
                    F.when(F.col("to") < 0, -F.col("to") - 1).otherwise(F.col("to")).alias("shard"))
            .repartitionById(shards.count, "shard").sortWithinPartitions("follows", "doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _COMPARED.split(", ")]
        held, out = None, []
        for batch in batches:
            for doc_id, text, follows in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "follows"))):
                entries = fingerprint(text)
                if held is not None:
                    own_id, own, own_entries = held
                    tail = len(own) // 4
                    edited = own[:len(own) - tail] + text[:tail]
                    changed = fingerprint(edited) if edited != own else own_entries
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), _text(own_entries),
                                _text(changed), likeness(own_entries, changed), likeness(own_entries, entries)))
                held = None if follows else (doc_id, text, entries)
                if follows:
                    break
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))), schema=_SCHEMA)
                out = []

    return sent.mapInArrow(compare, _COMPARED)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])
