"""Operators over documents and pages against small made-up inputs with known answers."""

import hashlib
import textwrap
import time

import pytest

import corpus_pipeline
from casepulse.llm import html_wrapper, license_scan, line_dedup, order_minhash, quality, warc, weighted_minhash
from casepulse.session import new_job_dir
from odd_texts import PROSE

PAGES = "page_id long, url string, html string"


def test_articles_without_template_or_semantic_tags(spark):
    def page(i):
        comments = "<div class='comments'><p>First!</p></div>" if i % 2 else ""
        return (i, f"https://www.site.example/{i}", f"<body><div><a href=/>Home</a> <a href=/n>News</a></div><div>Our slogan</div>"
                f"<div class=c{i}><p>Story &amp; {i}<p>Second\n <b>part</b> {i}</div>{comments}<script>x('<p>')</script>")

    rows = [page(i) for i in range(20)] + [(90, None, None), (91, "x", ""), (3, *page(3)[1:])]
    got = html_wrapper.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = f"Story & {row['page_id']}\n\nSecond part {row['page_id']}" if row["page_id"] < 90 else ""
        assert (row["text"], row["n_chars"]) == (text, len(text))


def test_main_elements_count_for_their_own_page_only(spark):
    plain = [(i, None, f"<body><div>Plain story {i}</div>") for i in range(12)]
    marked = [(20 + i, None, f"<body><div>Teaser {i}</div><article><p>Marked story {i}</p></article>") for i in range(3)]
    got = {r["page_id"]: r["text"] for r in html_wrapper.extract_main_text(spark.createDataFrame(plain + marked, PAGES)).collect()}
    assert got == {i: f"Plain story {i}" for i in range(12)} | {20 + i: f"Marked story {i}" for i in range(3)}


def test_places_beyond_a_long_wrapper_are_compared(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    long = "".join(f"<div class='{a}{b}x{c}'>Part {a}{b}{c}</div>" for a in letters for b in letters[:14] for c in "pq")
    rows = [(i, "https://a.example/", f"<body>{long}") for i in range(20)]
    rows += [(100 + i, "https://a.example/", f"<body><section><h2>Our notice</h2><h3>Story {i}</h3></section>") for i in range(15)]
    got = {r["page_id"]: r["text"] for r in html_wrapper.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [got[100 + i] for i in range(15)] == [f"Story {i}" for i in range(15)]


def test_only_whole_texts_that_repeat_are_template(spark):
    lead = "All our stories begin with the same long words. " * 6
    rows = [(i, "https://a.example/", f"<body><div class=s>{lead}{i}</div>") for i in range(20)]
    rows += [(100 + i, "https://b.example/", f"<body><div class={'abcdefghijklmnopqrst'[i]}>Story {i}</div><div>Our notice</div>") for i in range(20)]
    rows += [(200 + i, "https://c.example/", f"<title>{i}</title><body><div>{'Nothing here' if i else 'A story'}</div>") for i in range(20)]
    got = {r["page_id"]: r["text"] for r in html_wrapper.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [got[i] for i in range(20)] == [f"{lead}{i}" for i in range(20)]
    assert [got[100 + i] for i in range(20)] == [f"Story {i}" for i in range(20)]
    assert [got[200 + i] for i in range(20)] == ["A story"] + [""] * 19


def test_names_do_not_hide_the_page_or_most_of_its_text():
    def text(page):
        return [s.text() for s in html_wrapper.read_page(page)[1] if not s.outside]

    story = "A story that is longer than all that stands around it."
    for page in (f"<body class='has-sidebar header-fixed'><div>{story}</div>", f"<article class='post comments-open'><p>{story}</p></article>",
                 f"<div class='with-sidebar'><div>{story}</div><div class='sidebar'>Other</div></div>",
                 f"<div><span class='share'>Share</span>{story}</div>"):
        assert text(page) == [story]


def test_the_whole_article_stays(spark):
    def page(i):
        return (f"<body><nav><a href=/>Home</a></nav><article><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p>"
                f"<h2 id='legal-background-3'>The law on dish {i}</h2><p>Cooks of <span class='notice'>dish {i}</span> beware.</p>"
                f"<figure><img src=x><figcaption>Dish {i} on a plate</figcaption></figure><h2>Newsletter</h2><p>Write to us.</p></article>")

    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(12)]
    for row in html_wrapper.extract_main_text(spark.createDataFrame(rows, PAGES)).collect():
        i = row["page_id"]
        assert row["text"].split("\n\n") == [f"Dish {i}", "Ingredients", f"{i} eggs", f"The law on dish {i}", f"Cooks of dish {i} beware.",
                                             f"Dish {i} on a plate"]


@pytest.mark.parametrize("piece", ["<a ", "<a \"x>\" ", "<div>", "<div></x>", "<b><p>", "<!-- ", "<script ", "<p title='"])
def test_long_pages_of_broken_tags_take_seconds(piece):
    start = time.monotonic()
    stream, slots = html_wrapper.read_page("<p>A story</p>" + piece * (1_000_000 // len(piece)))
    html_wrapper.fold(stream)
    assert slots[0].text() == "A story" and time.monotonic() - start < 20


def test_boilerplate_lines_go_by_their_share_of_the_site(spark):
    rows = [(i, f"own line {i}\n Subscribe now \n\nshared by two {i // 2}", "a") for i in range(40)] + [(50, None, "a"), (51, "Subscribe now", None)]
    rows += [(100 + i, "a copied page", "a") for i in range(30)]
    got = {r["doc_id"]: r for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert got[0]["text"] == "own line 0\n\nshared by two 0" and got[0]["n_dropped_lines"] == 1
    assert got[50]["text"] is None and got[51]["text"] == "Subscribe now" and got[100]["text"] == "a copied page"


def test_archives_keep_each_large_payload_once(spark):
    big = "é" * 600
    rows = [(1, "u1", big), (2, "u 2", big), (5, None, big), (5, None, big), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (None, "u", big)]
    for shard in (500, 1 << 20):
        folder = new_job_dir(spark, "warc")
        manifest = warc.write_archives(spark.createDataFrame(rows, PAGES), folder, roll_bytes=300, shard_bytes=shard)
        got = [(str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
               for r in warc.read_archives(manifest, folder).collect()]
        digest = lambda t: hashlib.sha1(t.encode()).hexdigest()
        large = lambda i, kind: (i, 1200, digest(big), kind, 5 if kind == "revisit" else None)
        small = [("3", 5, digest("small"), "response", None), ("4", 5, digest("small"), "response", None), ("6", 0, digest(""), "response", None)]
        expected = small + [large(i, "revisit") for i in ("1", "2", "5", "None")] + [large("5", "response")]
        assert sorted(map(str, got)) == sorted(map(str, expected))


def test_licences_are_told_apart_by_exact_wording(documents):
    known = {"Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
             "Licensed under the Apache License, Version 1.1.": None, "A licensed plumber came.": None}
    for text, name in known.items():
        assert (license_scan.identify(text) or [None])[0] == name
    assert license_scan.scan_licenses(documents).where("size(licenses) > 0").count() == 0
    assert [b for _, b in license_scan.candidate_blocks("Some prose. Released under the MIT License. More prose")] == ["Released under the MIT License."]


def test_full_texts_tags_and_slightly_changed_wordings_are_found():
    def found(text):
        return [n[0] for _, block in license_scan.candidate_blocks(text) for n in license_scan.find_notices(block)]

    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        for template in license_scan.TEMPLATES[name]:
            assert found(f"Some code.\n\n{template}\n\nMore code.") == [name]
    bsd = license_scan.TEMPLATES["BSD-2-Clause"][1]
    assert found(bsd.replace("1. ", "\n * ").replace("2. ", "\n * ")) == ["BSD-2-Clause"]
    assert found(license_scan.TEMPLATES["MIT"][2].replace("merge", "combine")) == ["MIT"]
    assert found("This code is GPLv3.") == found("// SPDX-License-Identifier: GPL-3.0-or-later") == ["GPL-3.0"]
    assert found("Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0.") == ["CC-BY-SA-4.0", "CC-BY-4.0"]


def test_every_notice_of_a_block_is_reported():
    both = "Licensed under the MIT License. Licensed under the Apache License, Version 2.0."
    assert [n[0] for n in license_scan.find_notices(both)] == ["MIT", "Apache-2.0"]
    assert [n[0] for n in license_scan.find_notices(both + " All rights reserved.")] == ["MIT", "Apache-2.0", "LicenseRef-all-rights-reserved"]


def test_notices_are_found_across_line_breaks_and_at_the_start(spark):
    wrapped = {name: "\n".join(textwrap.wrap(text, 40, initial_indent=sign, subsequent_indent=sign))
               for name, text, sign in [("MIT", license_scan.TEMPLATES["MIT"][2], ""), ("GPL-3.0", license_scan.TEMPLATES["GPL-3.0"][1], " * "),
                                        ("MPL-2.0", license_scan.TEMPLATES["MPL-2.0"][0], "# ")]}
    rows = [(name, f"Some code.\n\n{text}\n\nMore text") for name, text in wrapped.items()] + [("LicenseRef-all-rights-reserved", "All rights reserved.\nText")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert all(r["licenses"] == [r["doc_id"]] for r in got) and len(got) == 4
    assert [(n["position"], n["text"]) for n in got[3]["notices"]] == [(0, "All rights reserved.")]


def test_fingerprints_follow_order_and_edits(documents):
    mark = order_minhash.fingerprint
    assert (mark(PROSE) == mark(PROSE)).all() and (mark(None) == mark("")).all()
    half = len(PROSE) // 2
    moved = order_minhash.likeness(mark(PROSE), mark(PROSE[half:] + PROSE[:half]))
    edited = order_minhash.likeness(mark(PROSE), mark(PROSE.replace("number30", "x")))
    assert moved < edited < 1
    rows = sorted((r for r in order_minhash.fingerprint_edits(documents, shard_bytes=5000).collect() if r["doc_id"]), key=lambda r: r["doc_id"])
    assert len(rows) == documents.count() - 1
    last, first = "tail of it all", "a b"
    assert rows[-1]["edited_sha256"] == hashlib.sha256((last[:-3] + first[:3]).encode()).hexdigest()


def test_quality_counts_and_verdicts(spark):
    good = [(i, " ".join(f"plain{i}x{k}" for k in range(80)) + ".\nNew line.") for i in range(200)]
    bad = [(1000 + i, " ".join(f"junk{i}x{k}###" for k in range(80))) for i in range(30)]
    odd = [(2000, None), (2001, "a b c a b c\nq\nq\n \n"), (2002, "one two three " * 40)]
    got = {r["doc_id"]: r for r in quality.score_quality(spark.createDataFrame(good + bad + odd, "doc_id int, text string")).collect()}
    assert all(got[i]["kept"] for i, _ in good) and not any(got[i]["kept"] for i, _ in bad)
    assert [got[2001][c] for c in quality.COUNTS] == [8, 8, 0, 1, 6] and got[2002]["base_failed"] and got[2000]["n_words"] == 0


def test_rows_without_an_id_of_their_own_are_kept_by_their_text(spark):
    """Made-up texts: ids are missing or repeated, and some rows with such ids are junk or copies."""
    good = [" ".join(f"plain{i}x{k}" for k in range(80)) for i in range(60)]
    junk = [" ".join(f"junk{i}x{k}###" for k in range(80)) for i in range(10)]
    rows = [(None if i % 3 else 7, text) for i, text in enumerate(good)] + [(None if i % 2 else 7, text) for i, text in enumerate(junk)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["text"] for r in quality.keep_good(table).collect()) == sorted(good)
    copies = spark.createDataFrame(rows + rows[:5] + [(3, good[1])], table.schema)
    kept = weighted_minhash.keep_one_of_each(copies).collect()
    assert sorted(r["text"] for r in kept) == sorted(good + junk)
    assert [r["doc_id"] for r in kept if r["text"] == good[1]] == [3]


def test_near_duplicates_share_a_class(spark, documents):
    got = {(r["doc_id"], r["class_id"]) for r in weighted_minhash.duplicate_classes(documents).collect()}
    assert {(1, 1), (4, 1), (8, 1), (2, 2), (3, 2), (7, 7), (9, 9)} <= got
    kept = weighted_minhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "6", "7", "9", "None"]


def test_no_link_within_a_shared_bucket_is_lost(spark):
    """Chains of small edits: the ends are too different to link, and only neighbours connect them."""
    words = [f"w{i}" for i in range(200)]
    rows, texts = [], []
    for chain in range(3):
        text = [f"{chain}{w}" for w in words]
        for step in range(25):
            text = text[:step * 8] + [f"new{chain}x{step}"] + text[step * 8 + 1:]
            texts.append(" ".join(text))
            rows.append((100 * chain + step, texts[-1]))
    got = {r["doc_id"]: r["class_id"] for r in weighted_minhash.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i // 100 * 100 for i, _ in rows}


def test_pipeline_keeps_one_text_of_a_chain_of_edits(spark):
    """Made-up texts, each a small edit of the one before; the ends are too different to link."""
    text, rows = [f"w{i}" for i in range(200)], []
    for step in range(25):
        text = text[:step * 8] + [f"new{step}"] + text[step * 8 + 1:]
        rows.append((step, " ".join(text)))
    rows.append((100, " ".join(f"other{i}" for i in range(200))))
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 100]
