"""Byte-pair encoding and decoding from a vocabulary file, without a tokenizer library."""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casepulse.llm.textblocks import prepare_tasks

_DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _class_of(*categories: str) -> str:
    """The characters of some Unicode categories, as the inside of a character class."""
    ranges, begin = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] in categories
        if inside and begin is None:
            begin = code
        elif not inside and begin is not None:
            ranges.append(f"\\U{begin:08x}-\\U{code - 1:08x}")
            begin = None
    return "".join(ranges)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where it
    is visible, else the next free one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(free)) for b in range(256)]


class ByteLevelBpe:
    """Encodes and decodes with the merges of a byte-level BPE vocabulary file.

    A text is cut at special tokens, then into pieces (contractions, words, numbers, other signs, white
    space), and each piece is merged by itself. Pieces repeat, so their ids are kept; ``cache_pieces``
    bounds that memory."""

    def __init__(self, path: str, cache_pieces: int = 600_000):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.vocabulary: dict[str, int] = content["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in content["model"]["merges"]]
        ids = self.vocabulary
        #: A pair of symbol ids: the merge's rank and the id it makes.
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        symbols = byte_symbols()
        self.byte_ids = [ids[s] for s in symbols]
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        space = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
        letter, number = _class_of("L"), _class_of("N")
        self.pieces_of = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                                    f"|[{space}]+(?![^{space}])|[{space}]+").findall
        #: White space before a space: only then may a cut at single spaces split a piece.
        self.joined_space = re.compile(f"[{space}] ").search
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        self.cache_pieces, self.known = cache_pieces, {}

    def merge(self, data: bytes) -> list[int]:
        """Merge the bytes of one piece: the queue holds adjacent pairs by rank and position; the
        symbols are a doubly linked list. An entry is stale if its symbols have changed since."""
        symbols = [self.byte_ids[b] for b in data]
        merges, n = self.merges, len(symbols)
        if n < 2:
            return symbols
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for at in range(n - 1):
            if found := merges.get((symbols[at], symbols[at + 1])):
                queue.append((found[0], at, symbols[at], symbols[at + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, at, left, right, made = heapq.heappop(queue)
            other = following[at]
            if symbols[at] != left or other >= n or symbols[other] != right:
                continue
            symbols[at], symbols[other] = made, -1
            after = following[at] = following[other]
            if after < n:
                before[after] = at
                if found := merges.get((made, symbols[after])):
                    heapq.heappush(queue, (found[0], at, made, symbols[after], found[1]))
            if (prior := before[at]) >= 0 and (found := merges.get((symbols[prior], made))):
                heapq.heappush(queue, (found[0], prior, symbols[prior], made, found[1]))
        return [s for s in symbols if s >= 0]

    def _pack(self, part: str) -> bytes:
        ids = [i for piece in self.pieces_of(part) for i in self.merge(piece.encode())]
        return np.array(ids, dtype="<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        if self.joined_space(text) or "\0" in text:
            return self._pack(text)
        # A space after a visible character always opens a new piece, so the text may be cut there.
        parts = text.replace(" ", "\0 ").split("\0")
        known = self.known
        for part in set(parts):
            if part not in known:
                known[part] = self._pack(part)
        ids = b"".join(map(known.__getitem__, parts))
        if len(known) > self.cache_pieces:
            self.known = dict(list(known.items())[len(known) // 2:])
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; NULL counts as empty. Special tokens written out in the text get their ids."""
        parts = self.cut(text or "") if self.cut else [text or ""]
        packed = b"".join(np.array([self.special[p]], "<u4").tobytes() if k % 2 else self._plain(p) if p else b""
                          for k, p in enumerate(parts))
        return np.frombuffer(packed, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Concatenate the vocabulary's strings; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def shared_bpe(path: str) -> ByteLevelBpe:
    """One coder for each vocabulary file and process."""
    return ByteLevelBpe(path)


def round_trip_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text (NULL: empty). Returns per row of ``documents``: ``doc_id``,
    ``n_tokens``, the SHA-256 of its ids as little-endian 32-bit integers, and that of the decoded text.
    Repeated rows and NULL ids stay; nothing is shuffled."""
    prepare_tasks(documents.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_bpe(vocabulary)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                ids = coder.encode(text)
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(digests, _DIGESTS)
