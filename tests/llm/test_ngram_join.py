"""Components of nearly equal texts against a comparison of all pairs. All texts are made up."""

import random

import re

import pytest

from casepulse.llm import ngram_join
from casepulse.llm.ngram_join import jaccard_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i:i + 3]) for i in range(max(1, len(found) - 2))} if found else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((doc, len(s), least.get(find(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=str)


def test_components_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)]

    def text(n):
        return [chance.choice(vocabulary) for _ in range(n)]

    def edited(base, edits):
        base = list(base)
        for _ in range(edits):
            base[chance.randrange(len(base))] = chance.choice(vocabulary)
        return base

    texts, common = [], text(40)
    for size in (15, 60, 100, 300):
        base = text(size)
        # Copies of copies, in chains that link texts which are not alike themselves; and copies of the base only.
        copy = base
        for _ in range(25):
            copy = edited(copy, chance.randrange(1 + size // 50))
            texts += [copy, edited(base, chance.randrange(2 + size // 30)), base[:-chance.randrange(1, 2 + size // 12)]]
        texts += [text(size) + common for _ in range(10)]
    rows = list(enumerate(" ".join(t) for t in texts))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, "one two"), (1006, "One\ttwo "),
             (1007, "one two three"), (None, "one two"), (1004, "ÄB c"), (1004, "äb c"), (2000, "x" * 100_000), (None, "alone"), (1001, "")]
    chance.shuffle(rows)
    frame = spark.createDataFrame([(i, t, 1, b"k") for i, t in rows], "doc_id long, text string, n long, set_key binary")
    got = sorted((tuple(r) for r in jaccard_components(frame.repartition(3)).collect()), key=str)
    assert got == expected(rows)
    assert len({r[2] for r in got}) < len(rows) - 100


@pytest.fixture
def steps(monkeypatch):
    """The intermediate tables of a run, by name."""
    found, store = {}, ngram_join.stored

    def kept(df, name):
        found[name] = store(df, name)
        return found[name]

    monkeypatch.setattr(ngram_join, "stored", kept)
    return found


def test_copies_just_too_different_to_link_are_not_paired(spark, steps):
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*base[:3 * i + 2], f"edit{i}", *base[3 * i + 3:]])) for i in range(20)]
    got = sorted(tuple(r) for r in jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted(expected(rows)) == [(i, 78, i) for i in range(20)]
    assert steps["candidate-groups"].count() == 0 and steps["pairs-by-edits"].count() == 0


def test_a_family_of_copies_does_not_meet_every_text_just_outside_it(spark, steps):
    base = [f"w{i}" for i in range(200)]
    texts = [base] + [[*base[:5 * i + 2], f"edit{i}", *base[5 * i + 3:]] for i in range(30)]
    texts += [[w for i, w in enumerate(base) if i not in range(20 * k + 1, 20 * k + 20, 4)] for k in range(10)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = sorted(tuple(r) for r in jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted(expected(rows)) and [r[2] for r in got] == [0] * 31 + list(range(31, 41))
    met = sum(table.count() for name, table in steps.items() if name in ("candidate-groups", "pairs-by-edits"))
    assert met < len(rows)


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    result = jaccard_components(frame)
    assert result.columns == ["doc_id", "n_shingles", "component_id"] and result.collect() == []
