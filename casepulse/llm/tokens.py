"""Fast exact encoding with vocabulary files of the ``tokenizers`` library.

Both supported kinds of pre-tokenizer (byte-level, and word ends with white space dropped) end a piece where a
letter meets another ASCII character, and where a space follows a visible character. So a text can be cut there
and encoded part by part. Natural text repeats its parts: a block of texts is cut and its different parts are found in
whole columns, and each process keeps the ids of those it has seen and asks the library only for new ones. Texts that
may spell out a special token are not cut.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casepulse.llm.bpe import byte_symbols
from casepulse.llm.textblocks import Block, text_blocks

#: What a special token begins with.
_SPECIAL = "<|"
#: One word of Latin-1 letters: pre-tokenizers leave it in one piece.
_is_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
_BYTE_SYMBOLS = dict(enumerate(byte_symbols()))
#: Longer parts are hardly ever repeated.
_KEPT_LENGTH = 100

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_OTHER_ASCII = ~_LETTER & (np.arange(256) < 128)
_VISIBLE_ASCII = (np.arange(256) > 32) & (np.arange(256) < 127)
#: Last two bytes of characters outside ASCII that are white space (and of some that are not).
_WHITE_ENDS = np.array([0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _part_starts(block: Block, whole: np.ndarray) -> np.ndarray:
    """Where the parts of a block's texts begin, in bytes. The texts numbered in ``whole`` are one part each."""
    data = block.data
    before, at = data[:-1], data[1:]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (_LETTER[before] & _OTHER_ASCII[at]) | (_VISIBLE_ASCII[before] & (at == 32))
    wide = np.flatnonzero((before >= 128) & (at < 128) & ~_LETTER[at])
    if len(wide):
        lead, last, follows = data[wide - 1].astype(np.int64), data[wide], data[wide + 1]
        letter = (lead == 0xC3) & (last != 0x97) & (last != 0xB7)
        cut[wide + 1] = letter | ((follows == 32) & ~np.isin(lead << 8 | last, _WHITE_ENDS))
    for text in whole.tolist():
        cut[block.offsets[text]:block.offsets[text + 1]] = False
    cut[block.offsets] = True
    return np.flatnonzero(cut[:-1])


class CachedEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``cache_pieces`` bounds the memory of one process: beyond it the older half is forgotten."""

    def __init__(self, path: str, cache_pieces: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.keeps_spaces = self.tokenizer.normalizer is None
        self.cache_pieces = cache_pieces
        self.pieces: dict[str, bytes] = {}

    def _symbols(self, word: str) -> str:
        """A word as the model gets it: one printable character for each byte."""
        if not self.keeps_spaces:
            word = word.lstrip(" ").lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return word.replace(" ", "Ġ")

    def _new_part(self, part: str) -> bytes:
        if _is_word(part):
            ids = [token.id for token in self.model.tokenize(self._symbols(part))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts
        special = pc.match_substring(column, _SPECIAL).fill_null(False).to_numpy(zero_copy_only=False)
        return [ids for block in text_blocks(column, 4 << 20)
                for ids in self._encode_block(block, np.flatnonzero(special[block.first:block.first + len(block)]))]

    def _encode_block(self, block: Block, whole: np.ndarray) -> list[bytes]:
        if not len(block.data):
            return [b""] * len(block)
        starts = _part_starts(block, whole)
        offsets = np.append(starts, len(block.data))
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(block.data)])
        parts = parts.dictionary_encode()
        different, known = parts.dictionary.to_pylist(), self.pieces
        ids = list(map(known.get, different))
        for number, found in enumerate(ids):
            if found is None:
                part = different[number]
                ids[number] = found = self._new_part(part)
                if len(part) <= _KEPT_LENGTH:
                    known[part] = found
        if len(known) > self.cache_pieces:
            self.pieces = dict(list(known.items())[len(known) // 2:])

        # Every part's ids are copied from where they stand among those of the different parts.
        number = parts.indices.to_numpy()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins, counts = (np.cumsum(lengths) - lengths)[number], lengths[number]
        ends = np.concatenate(([0], np.cumsum(counts)))
        source = np.arange(ends[-1]) + np.repeat(begins - ends[:-1], counts)
        raw = np.frombuffer(b"".join(ids), "<u4")[source].tobytes()
        edges = (4 * ends[np.searchsorted(starts, block.offsets)]).tolist()
        return [raw[a:b] for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> CachedEncoder:
    """One encoder for each vocabulary file and process."""
    return CachedEncoder(path)
