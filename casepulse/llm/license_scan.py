"""Licence notices in texts, found by conditional compression.

Every block of text that mentions licensing is compressed alone and again with each licence template as a raw
zstandard dictionary. The templates are ranked by what they save; the best whose wording differs in nothing that
tells licences apart, and in little else, names the notice. The rest of the block is searched in the same way.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from casepulse.llm.textblocks import prepare_tasks

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
    "merge, publish, distribute, sublicense, and/or sell copies of the Software")
_MIT_TERMS = (
    ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
    "and this permission notice shall be included in all copies or substantial portions of the Software.")
_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
          "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
          "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
          "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD_TERMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
              "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
              "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
              "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
_BSD_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
              "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
              "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
              "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
              "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
              "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
              "POSSIBILITY OF SUCH DAMAGE.")

#: Notices by SPDX identifier: what authors write to place a work under a licence.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT_GRANT,
        f"{_MIT_GRANT}{_MIT_TERMS} {_AS_IS}",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under Apache 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "Licensed under GPLv3.",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "Licensed under GPLv2.",
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["Licensed under LGPLv3.", "This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["Licensed under AGPLv3.", "This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", f"{_BSD_TERMS} {_BSD_AS_IS}", _BSD_TERMS],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_AS_IS}", f"{_BSD_TERMS} {_BSD_NAMES}"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC0-1.0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "LicenseRef-all-rights-reserved": ["All rights reserved."],
}

#: Words that may come and go without changing a licence.
FILLER = frozenset("a an the this that is are work works software program file page text document content and or under of to "
                   "in released licensed available distributed published version v terms".split())
#: Words in which licences differ. These must be the same in a notice and its template, and so must numbers, though
#: the numbers of a long text's conditions may be left out.
NAMES = frozenset("mit isc apache mozilla mpl bsd clause gnu general lesser affero library gpl lgpl agpl cc by sa nc nd attribution "
                  "sharealike noncommercial noderivatives noderivs neither endorse".split())
#: One other word in this many may differ.
WORDS_PER_CHANGE = 12

_MENTIONS = re.compile(r"licen|rights\W+reserved|hereby\W+granted|permission\W+(?:is|to|notice)\b|redistribut|copyright\W+(?:notice|holder)|\bas\W+is\b|warrant"
                       r"|\bliable\b|\b[al]?gpl(?:\b|v?\d)|cc\W+by|cc0|public\W+domain")
_HINTS = ("licen", "reserved", "hereby", "redistribut", "gpl", "cc", "domain")
# Ends of sentences and paragraphs. A line break within a sentence, also one with a comment sign after it, is a space,
# and a stop before a small letter or digit ("v. 2.0") ends nothing.
_END = re.compile(r"[.!?](?=\s)(?!\s+(?:[*#/;>|%-]+\s+)?[a-z0-9])|\n[^\S\n]*(?=\n)")
# Letters or a number; "GPLv3" and "CC0" are two words each.
_WORD = re.compile(r"(?:(?!v\d)[^\W\d_])+|\d+(?:\.\d+)*", re.I)
_MARKS = re.compile(r"[^\w\s]*")
_LETTER = re.compile(r"[^\W\d_]")


def candidate_blocks(text: str) -> Iterator[tuple[int, str]]:
    """Position and text of every run of sentences that each mention licensing, warranty or copyright notices.
    Numbers and signs between sentences, as in a list of conditions, do not end a run."""
    lower = text.lower()
    if not any(hint in lower for hint in _HINTS):
        return
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    ends, begin, end = None, -1, -1
    for mention in _MENTIONS.finditer(lower):
        hit = mention.start()
        if hit < end:
            continue
        ends = ends or [0, *(m.end() for m in _END.finditer(text)), len(text)]
        after = bisect_right(ends, hit)
        start, stop = ends[after - 1], ends[after]
        if begin >= 0 and not _LETTER.search(text, end, start):
            end = stop
            continue
        if begin >= 0:
            yield _block(text, begin, end)
        begin, end = start, stop
    if begin >= 0:
        yield _block(text, begin, end)


def _block(text: str, begin: int, end: int) -> tuple[int, str]:
    block = text[begin:end]
    return begin + len(block) - len(block.lstrip()), block.strip()


def _telling(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """The words of a text that are not fillers, spelled alike, and where they stand."""
    words, spans = [], []
    for found in _WORD.finditer(text):
        word = found[0].lower()
        if word in FILLER:
            continue
        if word[0].isdigit():
            word = re.sub(r"(?:\.0)+$", "", word)
        words.append("license" if word in ("licence", "licences", "licenses") else word)
        spans.append(found.span())
    return words, spans


@lru_cache(maxsize=1)
def _templates() -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    """Licence, telling words and compressor of each template, among them an SPDX tag for every licence."""
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in TEMPLATES if not name.startswith("LicenseRef")]
    result = []
    for name, template in [(name, text) for name, texts in TEMPLATES.items() for text in texts] + tags:
        known = zstandard.ZstdCompressionDict(template.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        result.append((name, _telling(template)[0], zstandard.ZstdCompressor(level=19, write_content_size=False, dict_data=known)))
    return result


@lru_cache(maxsize=1)
def _alone() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=19, write_content_size=False)


def wording_difference(template: list[str], words: list[str]) -> tuple[int, int, int] | None:
    """Where ``words`` have the wording of ``template`` (first and last word) and how many words differ there. None
    if a name or a number differs, or more than one word in ``WORDS_PER_CHANGE``."""
    allowed = len(template) // WORDS_PER_CHANGE
    same = SequenceMatcher(None, template, words, autojunk=False)
    a, b, size = same.find_longest_match()
    if size * (allowed + 1) < len(template) - allowed:
        return None
    begin, end = max(0, b - a - allowed), min(len(words), b - a + len(template) + allowed)
    same.set_seq2(words[begin:end])
    codes = same.get_opcodes()
    # Words of the text before and after the notice are no difference.
    if codes[0][0] == "insert":
        begin += codes.pop(0)[4]
    if codes[-1][0] == "insert":
        end -= codes[-1][4] - codes[-1][3]
        codes.pop()
    changed, found = 0, same.b
    for kind, i, j, k, m in codes:
        if kind != "equal":
            words = template[i:j] + found[k:m]
            if not NAMES.isdisjoint(words) or (kind == "replace" or not allowed) and any(word[0].isdigit() for word in words):
                return None
            changed += max(j - i, m - k)
    return (begin, end - 1, changed) if changed <= allowed else None


@lru_cache(maxsize=100_000)
def find_notices(block: str) -> list[tuple[str, float, int, int, int]]:
    """Every licence notice of a block in text order: the licence, the share of the compressed size that its template
    saves, the number of words that differ, and where the notice begins and ends.

    All templates are ranked by how much smaller they make the block, and the first whose wording is confirmed is a
    notice. What stands before and after it is ranked anew, so every notice of a block is found."""
    found, open_parts = [], [(0, len(block))]
    while open_parts:
        start, stop = open_parts.pop()
        words, spans = _telling(block[start:stop])
        if not words:
            continue
        data = " ".join(block[start:stop].split()).encode("utf-8", "surrogatepass")
        alone = len(_alone().compress(data))
        ranked = sorted(((len(packer.compress(data)), number) for number, (_, _, packer) in enumerate(_templates())))
        for size, number in ranked:
            name, own, _ = _templates()[number]
            wording = wording_difference(own, words)
            if wording:
                begin, end = start + spans[wording[0]][0], start + spans[wording[1]][1]
                end = _MARKS.match(block, end, stop).end()
                found.append((name, 1 - size / alone, wording[2], begin, end))
                open_parts += [(start, begin), (end, stop)]
                break
    return sorted(found, key=lambda notice: notice[3])


def identify(block: str) -> tuple[str, float, int, int, int] | None:
    """The notice of a block that is closest to its template; None if there is none."""
    return min(find_notices(block), key=lambda found: (found[2], -found[1]), default=None)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence notices of every row of ``documents``: ``doc_id``, ``licenses`` (sorted SPDX identifiers),
    ``n_candidates`` and ``notices`` (license, position in code points, text, share saved, differing words). The text of a
    notice runs from its first to its last telling word
    and the marks after it.

    A NULL or empty text has none, and a very long one is read whole; repeated rows each get their result; an empty
    table gives no rows. Other columns are ignored, whatever their names. Nothing is shuffled."""
    prepare_tasks(documents.sparkSession)
    key_type = documents.schema["doc_id"].dataType.simpleString()
    notice = pa.struct([("license", pa.string()), ("position", pa.int64()), ("text", pa.string()), ("saved", pa.float64()),
                        ("differing_words", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            licenses, counts, notices = [], [], []
            for text in batch.column("text").to_pylist():
                blocks = list(candidate_blocks(text or ""))
                found = [{"license": name, "position": at + begin, "text": block[begin:end], "saved": saved, "differing_words": changed}
                         for at, block in blocks for name, saved, changed, begin, end in find_notices(block)]
                licenses.append(sorted({f["license"] for f in found}))
                counts.append(len(blocks))
                notices.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(licenses, pa.list_(pa.string())), pa.array(counts, pa.int32()),
                                              pa.array(notices, pa.list_(notice))], names=["doc_id", "licenses", "n_candidates", "notices"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key_type}, licenses array<string>, n_candidates int, "
              "notices array<struct<license: string, position: bigint, text: string, saved: double, differing_words: int>>")
