"""Best-two-fit packing of documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casepulse.llm.shared_files import stored
from casepulse.llm.textblocks import prepare_tasks
from casepulse.llm.tokens import shared_encoder

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode every text (NULL: empty), end it with ``end_id`` and cut only what is longer than
    ``capacity`` into pieces of that length (the last may be shorter). One row per piece: ``doc_id``,
    ``piece`` (from 0), ``start``, ``length`` and the CRC-32 of its little-endian 32-bit ids."""
    prepare_tasks(documents.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES)


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` (each from 1 to ``capacity``) into bins; returns the positions in each bin.

    A bin is filled greedily with the longest piece that still fits. If a gap stays, its smallest
    piece goes back in exchange for two waiting pieces that together fill the widened gap better.
    The set of waiting lengths is one integer with a bit per length, so the best fit for a gap is its
    highest bit below the gap, and pairs of an exact sum are found by one shift of the mirrored set."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for position, length in enumerate(lengths):
        waiting[length].append(position)
    present = sum(1 << n for n in range(1, capacity + 1) if waiting[n])
    mirrored = sum(1 << (capacity - n) for n in range(1, capacity + 1) if waiting[n])

    def take(length: int) -> int:
        nonlocal present, mirrored
        position = waiting[length].pop()
        if not waiting[length]:
            present ^= 1 << length
            mirrored ^= 1 << (capacity - length)
        return position

    def give_back(position: int) -> None:
        nonlocal present, mirrored
        length = lengths[position]
        if not waiting[length]:
            present |= 1 << length
            mirrored |= 1 << (capacity - length)
        waiting[length].append(position)

    def pair(most: int, more_than: int) -> tuple[int, int] | None:
        for total in range(most, more_than, -1):
            both = present & (mirrored >> (capacity - total))
            while both:
                first = both.bit_length() - 1
                if 2 * first < total:
                    break
                if 2 * first > total or len(waiting[first]) > 1:
                    return first, total - first
                both ^= 1 << first
        return None

    bins = []
    while present:
        content, gap = [], capacity
        while gap and (fits := present & ((1 << (gap + 1)) - 1)):
            length = fits.bit_length() - 1
            content.append(take(length))
            gap -= length
        if gap and len(content) > 1:
            smallest = lengths[content[-1]]
            if better := pair(gap + smallest, smallest):
                replaced = content.pop()
                content += [take(better[0]), take(better[1])]
                give_back(replaced)
        bins.append(content)
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_pieces: int = 50_000) -> DataFrame:
    """Give every piece its sequence: adds ``sequence_id`` and ``offset`` (gapless from 0).

    Pieces are spread by hash over groups of about ``group_pieces``, which are packed independently; a
    group wastes at most a few sequences at its end. ``pieces`` should be a stored table, as it is
    counted first. Other columns are kept; a piece longer than ``capacity`` is an error."""
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    keys = [F.col(c) for c in pieces.columns]
    spread = (pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
              .repartitionById(groups, "_group").sortWithinPartitions("_group", *pieces.columns))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        lengths = table.column("length").to_pylist()
        first = table.column("_group")[0].as_py() << 32
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for number, content in enumerate(best_two_fit(lengths, capacity)):
            at = 0
            for position in content:
                sequence[position], offset[position] = first + number, at
                at += lengths[position]
        table = table.drop_columns(["_group"])
        table = table.append_column("sequence_id", pa.array(sequence, pa.int64()))
        yield from table.append_column("offset", pa.array(offset, pa.int64())).to_batches(50_000)

    return spread.mapInArrow(pack, schema)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as the method finds.

    One row per piece (see ``document_pieces`` and ``pack_pieces``). NULL and empty texts hold only the
    end id; repeated rows are packed as often as they occur; an empty table gives no rows."""
    return pack_pieces(stored(document_pieces(documents, vocabulary, capacity, end_id), "document-pieces"), capacity)
