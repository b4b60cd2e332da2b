"""Source divergences against a plain computation. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from casepulse.llm import divergence
from casepulse.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, top):
    langs = defaultdict(lambda: defaultdict(Counter))
    documents = defaultdict(Counter)
    for _, text, lang, source in rows:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        langs[lang or ""][source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang, sources in langs.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        each = {s: shares(c) for s, c in sources.items()}
        for s, p in each.items():
            pairs = [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, q in each.items() if o != s]
            terms = [(t, p[t] - whole[t]) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *item, k + 1) for k, item in enumerate(items) if part == "pair" or k < top]
    return sorted(out)


@pytest.mark.parametrize("groups, terms", [(32, 4096), (3, 7)])
def test_audit_equals_a_plain_computation(spark, monkeypatch, groups, terms):
    monkeypatch.setattr(divergence, "GROUPS_PER_BLOCK", groups)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    chance = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Wort", "ÄB", "été", "x", "漢字") for b in "abcdefgh"]
    rows = [(i, " ".join(chance.choices(vocabulary, k=chance.randrange(60))) + "'s 3.14_end", chance.choice(["de", "fr", None]),
             f"s{chance.randrange(8)}") for i in range(300)]
    rows += [(500, None, "de", "silent"), (501, "", "de", None), (502, "rare words only", "xx", "a"), (503, None, "xx", "b"),
             (None, "wort " * 20_000, "fr", "long"), (1, "Worta worta", "de", "s1"), (1, "Worta worta", "de", "s1")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n int")
    got = sorted(tuple(r) for r in audit_sources(frame.repartition(4), least_documents=20, top=6).collect())
    assert got == expected(rows, 20, 6)


def test_no_documents(spark):
    result = audit_sources(spark.createDataFrame([], "text string, lang string, source string"))
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"] and result.collect() == []
