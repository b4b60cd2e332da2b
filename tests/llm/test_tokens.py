"""Ids against the tokenizer library, exact round trips through the stores, and packing."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from casepulse.llm import bitplane, bpe, packing, tokens
from casepulse.session import new_job_dir

BYTE_LEVEL = tokens.tokenizer_file("byte_bpe_50k.json")
WORD_LEVEL = tokens.tokenizer_file("word_bpe_49k.json")


def odd_texts():
    letters = random.Random(5)
    signs = " \n\tab'sé<|1_.́ ²Ⅷ日本\x1c\x85llre"
    return ["", " ", "a  <|endoftext|> b", "aaaa" * 500] + [
        "".join(letters.choice(signs) for _ in range(letters.randint(1, 12))) for _ in range(3000)]


def test_cached_encoder_equals_the_library():
    for path in (BYTE_LEVEL, WORD_LEVEL):
        library, cached = Tokenizer.from_file(path), tokens.CachedEncoder(path, cache_pieces=100)
        texts = odd_texts()
        for text, ids in zip(texts, cached.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_cached_encoder_cuts_only_where_the_library_does():
    letters = random.Random(8)
    signs = "  \n\taaBs'É×÷ßªµΣςİ\xa0\u1680\u2009\u2028\u3000\u0301\u0338<=|,-…。”я中7\x1f\x7f"
    texts = ["".join(letters.choice(signs) for _ in range(letters.randint(1, 14))) for _ in range(6000)]
    for path in (BYTE_LEVEL, WORD_LEVEL):
        library, cached = Tokenizer.from_file(path), tokens.CachedEncoder(path)
        for text, ids in zip(texts, cached.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_is_encoded_once_whatever_sign_follows():
    for path in (BYTE_LEVEL, WORD_LEVEL):
        cached = tokens.CachedEncoder(path)
        cached.encode(["one two.", "one two,  two", "one\n"])
        assert set(cached.pieces) == {"one", " two", ".", ",", "  two", "\n"}


def test_own_bpe_equals_the_library_and_decodes():
    library, own = Tokenizer.from_file(BYTE_LEVEL), bpe.ByteLevelBpe(BYTE_LEVEL, cache_pieces=100)
    for text in odd_texts():
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert own.decode(ids) == text


def test_round_trip_digests_give_every_row(documents):
    assert bpe.round_trip_digests(documents, BYTE_LEVEL).count() == documents.count()


def test_stored_planes_hold_every_document_in_order(spark, documents):
    folder = new_job_dir(spark, "planes")
    manifest = bitplane.write_ids(documents, folder, BYTE_LEVEL, shard_bytes=20_000)
    rows = sorted(bitplane.read_id_digests(manifest, folder).collect(), key=lambda r: r["start"])
    library, at = Tokenizer.from_file(BYTE_LEVEL), 0
    given = sorted(documents.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    assert manifest.count() > 1 and len(rows) == len(given)
    for row, document in zip(rows, given):
        ids = np.array(library.encode(document["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(row) == (document["doc_id"], at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_best_two_fit_replaces_the_smallest_by_a_better_pair():
    assert sorted(map(sorted, packing.best_two_fit([6, 3, 2, 2], 10))) == [[0, 2, 3], [1]]
    lengths = [random.Random(1).randint(1, 100) for _ in range(2000)]
    bins = packing.best_two_fit(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(2000)) and max(sum(lengths[i] for i in b) for b in bins) <= 100


def test_packed_sequences_are_gapless(documents):
    rows = packing.pack_documents(documents, WORD_LEVEL, capacity=64).collect()
    by = {}
    for row in rows:
        by.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r["piece"] == 0 for r in rows) == documents.count()


def test_empty_tables_give_no_rows(spark, documents):
    none = documents.limit(0)
    folder = new_job_dir(spark, "planes")
    assert packing.pack_documents(none, WORD_LEVEL).count() == 0
    assert bitplane.read_id_digests(bitplane.write_ids(none, folder, BYTE_LEVEL), folder).count() == 0
