"""Jobs that follow the order of ids keep every row where some ids are NULL and others exceed a double. Texts are made up."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from casepulse.llm import bitplane, order_minhash, weighted_minhash
from casepulse.llm.textblocks import text_blocks
from casepulse.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def large_ids(spark):
    rows = [(2 ** 53 + 2 * i + 1, f"text number {i} " * (1 + i % 7)) for i in range(200)]
    rows += [(None, "no id"), (None, "neither"), (2 ** 53 + 41, "an id twice"), (-2 ** 63, "least")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5), rows


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_every_text_meets_the_next_one(large_ids):
    frame, rows = large_ids
    got = order_minhash.fingerprint_edits(frame, shard_bytes=1000).collect()
    ordered = in_order(rows)
    expected = []
    for (doc, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        tail = len(text) // 4
        expected.append((doc, len(text), sha256((text[:len(text) - tail] + after[:tail]).encode()).hexdigest()))
    assert sorted(((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got), key=str) == sorted(expected, key=str)


def test_texts_are_not_shuffled_to_meet_the_first_ids(large_ids):
    plan = order_minhash.fingerprint_edits(large_ids[0], shard_bytes=1000)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_ids_are_stored_in_order(large_ids, tmp_path):
    frame, rows = large_ids
    folder = f"file:{tmp_path}/planes"
    manifest = bitplane.write_ids(frame, folder, tokenizer_file("byte_bpe_50k.json"), shard_bytes=1000)
    got = sorted(bitplane.read_id_digests(manifest, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [doc for doc, _ in in_order(rows)]


def test_most_pairs_of_a_large_family_are_found(spark):
    """Edited copies of one text that is not in the table: at least 0.9 of the pairs that a comparison of all finds."""
    chance = random.Random(5)
    base, texts = [f"w{i}" for i in range(150)], []
    for _ in range(250):
        text = list(base)
        for _ in range(chance.randrange(1, 7)):
            text[chance.randrange(150)] = f"new{chance.randrange(2000)}"
        texts.append(text)
    documents = Counter(w for t in texts for w in set(t))
    weight = {w: math.log1p((len(texts) + 1) / (n + 1)) for w, n in documents.items()}
    sets = [{tuple(t[k:k + 5]): sum(weight[w] for w in t[k:k + 5]) for k in range(146)} for t in texts]

    def alike(a, b):
        common = sum(a[s] for s in a.keys() & b.keys())
        return common >= 0.8 * (sum(a.values()) + sum(b.values()) - common)

    pairs = [(i, j) for i in range(250) for j in range(i) if alike(sets[i], sets[j])]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in weighted_minhash.duplicate_classes(frame).collect()}
    share = sum(found[i] == found[j] for i, j in pairs) / len(pairs)
    assert len(pairs) > 500 and share >= 0.9


def test_every_link_within_a_large_family_is_found(spark):
    """Made-up copies of one text with so many edits that most link with few others and not with the one in their middle."""
    chance = random.Random(11)
    base, texts = [f"w{i}" for i in range(150)], []
    for _ in range(150):
        first = list(base)
        for _ in range(chance.randrange(3, 8)):
            first[chance.randrange(150)] = f"new{chance.randrange(2000)}"
        second = list(first)
        second[chance.randrange(150)] = f"new{chance.randrange(2000)}"
        texts += [first, second]
    rows = [" ".join(t) for t in texts]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    idf = weighted_minhash.word_weights(frame)
    (block,) = text_blocks(pa.array(rows))
    doc, hashes, weight = weighted_minhash.weighted_shingles(block, idf)
    sets = [(hashes[doc == i], weight[doc == i]) for i in range(len(rows))]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if weighted_minhash.similarity(sets[i], sets[j]) >= 0.8]
    found = {r["doc_id"]: r["class_id"] for r in weighted_minhash.duplicate_classes(frame).collect()}
    assert len(pairs) >= 150 and len(set(found.values())) > 20
    assert [(i, j) for i, j in pairs if found[i] != found[j]] == []


def test_linked_texts_share_a_telling_edit():
    """Against any hub, two texts that link share one, unless both link with the hub. Weights are made up."""
    chance = np.random.default_rng(3)
    names = np.sort(chance.integers(0, 2 ** 63, 400).astype(np.uint64))
    counts = chance.integers(0, 40, 1 << weighted_minhash.SHINGLE_BITS)
    seen = 0
    for _ in range(3000):
        base = chance.random(400) < 0.4
        weights = chance.random(400).astype(np.float32) + np.float32(0.2)
        # Two texts near each other, and a hub anywhere from near to far.
        texts = [base ^ (chance.random(400) < share) for share in (0.03, 0.03, chance.choice([0.03, 0.06, 0.1, 0.3]))]
        x, y, hub = [(names[t], weights[t]) for t in texts]
        if weighted_minhash.similarity(x, y) < 0.8 or min(weighted_minhash.similarity(x, hub), weighted_minhash.similarity(y, hub)) >= 0.8:
            continue
        seen += 1
        (a, role_a, _), (b, role_b, _) = [weighted_minhash.telling_edits(t, hub, 0.8, counts, 40) for t in (x, y)]
        roles = [(p, q) for edit, p in zip(a, role_a) for q in role_b[b == edit]]
        assert any(p + q in (1, 2) for p, q in roles)
    assert seen > 300


def test_edits_left_bound_what_linked_texts_share():
    """At their first common edit, linked texts have enough left in common parts. Weights are made up."""
    chance = np.random.default_rng(4)
    names = np.sort(chance.integers(0, 2 ** 63, 400).astype(np.uint64))
    counts = chance.integers(0, 40, 1 << weighted_minhash.SHINGLE_BITS)
    linked = strangers = passed = 0
    for _ in range(1500):
        base, weights = chance.random(400) < 0.4, chance.random(400).astype(np.float32) + np.float32(0.2)
        middle = base ^ (chance.random(400) < 0.1)
        texts = [middle ^ (chance.random(400) < 0.03), (middle if chance.random() < 0.5 else base) ^ (chance.random(400) < 0.05), base]
        x, y, hub = [(names[t], weights[t]) for t in texts]
        (a, _, rest_a), (b, _, rest_b) = [weighted_minhash.telling_edits(t, hub, 0.8, counts, 40) for t in (x, y)]
        _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
        if not len(at_a) or min(weighted_minhash.similarity(x, hub), weighted_minhash.similarity(y, hub)) >= 0.8:
            continue
        needed = rest_a[0].sum() + rest_b[0].sum() - (0.2 / 1.8 + 1e-4) * (x[1].sum() + y[1].sum())
        enough = (2 * np.minimum(rest_a[at_a], rest_b[at_b]).sum(axis=1) >= needed).any()
        if weighted_minhash.similarity(x, y) >= 0.8:
            linked += 1
            assert enough
        else:
            strangers += 1
            passed += enough
    assert linked > 100 and strangers > 100 and passed < strangers / 2


def test_texts_at_the_least_similarity_share_a_band():
    """One band of samples agrees with a probability of 0.8 to the power of its samples."""
    assert (1 - 0.8 ** weighted_minhash.BAND_SAMPLES) ** weighted_minhash.BANDS < 1e-6


def test_texts_are_shuffled_once_for_both_sides_of_a_pair(spark):
    texts = spark.createDataFrame([(b"a", "one"), (b"b", "two"), (b"c", "")], "text_key binary, text string")
    pairs = spark.createDataFrame([(b"a", b"b", 1), (b"b", b"a", 2), (b"c", b"a", 3), (b"x", b"a", 4)], "text_key binary, hub binary, n int")
    names = ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, ["false", "-1"]):
            spark.conf.set(name, value)
        found = weighted_minhash._with_texts(pairs, texts)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = sorted((r["n"], r["text"], r["hub_text"]) for r in found.collect())
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert got == [(1, "one", "two"), (2, "two", "one"), (3, "", "one")]
    assert "ReusedExchange" in plan
