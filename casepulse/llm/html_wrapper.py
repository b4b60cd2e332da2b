"""Main text of web pages by union-free wrapper inference.

Pages of one host come from few templates. Each page is read as a stream of block tags and text slots, in
which adjacent repeats fold into one repeated group. The streams of a host are then aligned one after the
other: what only some have becomes an optional group. The outcome is the host's wrapper, a regular
expression without unions whose text slots can be compared over all its pages: slots that say the same
everywhere or that are mostly links are template, the others are the article. On a page whose main element
has article text, only that counts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepulse.llm.shared_files import stored
from casepulse.llm.textblocks import prepare_tasks

# Elements that do not end a block of text, and elements without content.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
OUTSIDE = frozenset("head nav footer aside form menu dialog button select datalist noscript template "
                    "iframe object svg canvas audio video".split())
MAIN = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements that hold running text: marked inline elements in them are part of it.
PROSE = HEADINGS | {"p", "li", "td", "th", "dd", "dt", "blockquote", "figcaption", "pre"}
# Elements whose class and id describe the page or its article, not a part beside it.
WHOLE = MAIN | {"html", "body"}
# Words in class, id or role that mark parts beside the article.
OUTSIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar side aside rail footer header masthead topbar cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe subscription signup login search share sharing social related "
    "recommended trending comment comments commentlist reply replies respond disqus discussion pagination pager widget "
    "tags meta byline copyright legal disclaimer toolbar contentinfo complementary".split())

_HIDDEN = r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
_PLAIN_TAG = r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>"
_TOKEN = re.compile(_HIDDEN + r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>" + _PLAIN_TAG, re.S | re.I)
# The same groups, of which those for a tag with quotation marks never match.
_TOKEN_WITHOUT_QUOTES = re.compile(_HIDDEN + r"|(?!)()()()" + _PLAIN_TAG, re.S | re.I)
_ID = re.compile(r"\bid\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

#: Longest repeated group that is folded, in tokens, and the separator of stored streams.
LONGEST_GROUP = 24
#: So many equal tags in a row count as one; more only come from tags that are never closed.
MOST_NESTED = 8
_SEPARATOR, _GROUP = "\x1f", "\x1e"


class Slot:
    """One block of text of a page: its raw parts, how much of it is links and where it stands."""

    __slots__ = ("parts", "linked", "outside", "main", "marked", "heading", "position")

    def __init__(self, outside: bool, main: bool, marked: int, heading: bool, position: int):
        self.parts, self.linked, self.outside, self.main, self.marked = [], 0, outside, main, marked
        self.heading, self.position = heading, position

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _tokens(page: str) -> Iterator[re.Match]:
    """Tags, comments and scripts of a page. A tag needs a ``>``, so nothing is looked for after the last one; and once a
    quotation mark has no partner up to the end, quotation marks no longer count. So no end is searched for twice."""
    at, last, pattern = 0, page.rfind(">") + 1, _TOKEN
    while True:
        for token in pattern.finditer(page, at, last):
            yield token
            if pattern is _TOKEN and token[6]:
                at, pattern = token.end(), _TOKEN_WITHOUT_QUOTES
                break
        else:
            return


def read_page(page: str) -> tuple[list[str], list[Slot]]:
    """The stream of block tags and text slots (``#``) of a page, and the slots. Tags that are never or not
    always closed (paragraphs, list items, table cells) are left out when they close.

    Marked inline elements count as such only where no text stands before them. A container whose names have one
    of ``OUTSIDE_WORDS`` is outside, unless it holds most of the page's text."""
    stream: list[str] = []
    slots: list[Slot] = []
    stack: list[tuple[str, bool, bool, int]] = []
    still_open: Counter[str] = Counter()
    around = [0]  # For each container marked by a word, the next one around it; 0 is the page.
    slot, links, at = None, 0, 0

    def add(text: str) -> None:
        nonlocal slot
        if slot is None:
            if not text or text.isspace():
                return
            name, *place = stack[-1] if stack else ("", False, False, 0)
            slot = Slot(*place, name in HEADINGS, len(stream))
            stream.append("#")
            slots.append(slot)
        slot.parts.append(text)
        if links:
            slot.linked += len(text)

    for token in _tokens(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        name = (token[3] or token[6] or "").lower()
        if not name:
            continue
        closes, attributes = token[2] or token[5], token[4] or token[7] or ""
        if name in INLINE and not (stack and stack[-1][0] == name if closes else
                                   slot is None and name != "br" and not (stack and stack[-1][0] in PROSE) and _outside(attributes)):
            if name == "a":
                links = max(0, links + (-1 if closes else 1))
            elif name == "br" and slot is not None:
                slot.parts.append(" ")
            continue
        slot, links = None, 0
        if closes:
            while still_open[name]:
                last = stack.pop()[0]
                still_open[last] -= 1
                if last == name:
                    break
            if name not in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
                stream.append("/" + name)
            continue
        if name in ("p", "li") and stack and stack[-1][0] == name:
            stack.pop()
            still_open[name] -= 1
        outside, main, marked = stack[-1][1:] if stack else (False, False, 0)
        if name in MAIN:
            main = True
        outside = outside or name in OUTSIDE or (name == "header" and not main)
        if name not in VOID:
            if name not in WHOLE and _outside(_ID.sub("", attributes) if name in HEADINGS else attributes):
                around.append(marked)
                marked = len(around) - 1
            stack.append((name, outside, main, marked))
            still_open[name] += 1
            stream.append(name + _signature(attributes))
    if at < len(page):
        add(page[at:].partition("<!--")[0])
    if len(around) > 1:
        held = [0] * len(around)
        for slot in slots:
            if not slot.outside:
                held[slot.marked] += sum(map(len, slot.parts))
        for marked in range(len(around) - 1, 0, -1):
            held[around[marked]] += held[marked]
        for slot in slots:
            slot.outside = slot.outside or (slot.marked > 0 and 2 * held[slot.marked] <= held[0])
    return stream, slots


@lru_cache(maxsize=20_000)
def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))


def _outside(attributes: str) -> bool:
    return "=" in attributes and not OUTSIDE_WORDS.isdisjoint(_WORDS.findall(_CAMEL.sub(" ", _names(attributes)).lower()))


def _signature(attributes: str) -> str:
    """Class names and the like without their numbers, so that numbered elements stay alike."""
    return "." + re.sub(r"\d+", "", _names(attributes)) if "=" in attributes and _names(attributes) else ""


def fold(stream: list[str]) -> tuple[list[str], list[int]]:
    """Fold adjacent repeats into groups. Returns the folded stream, where a group is one token, and for every
    token of ``stream`` its place in the folded one (tokens of a group: the group's place)."""
    out: list[str] = []
    spans: list[list[int]] = []
    text_at = [-1]  # For each length of ``out``, where its last token with text is.
    for index, token in enumerate(stream):
        if token != "#" and out[-1:] == [token] and out[-MOST_NESTED:] == [token] * MOST_NESTED:
            spans[-1].append(index)
            continue
        out.append(token)
        text_at.append(len(out) - 1 if token == "#" else text_at[-1])
        spans.append([index])
        changed = True
        while changed:
            changed = False
            last = out[-1]
            # Only groups with text are folded.
            for size in range(len(out) - text_at[-1], min(LONGEST_GROUP, len(out) - 1) + 1):
                earlier = out[-size - 1]
                if earlier != last and earlier[0] != _GROUP:
                    continue
                unit = out[-size:]
                group = unit[0] if size == 1 and unit[0][0] == _GROUP else _GROUP + _GROUP.join(unit)
                before = len(out) - size - 1
                if before >= 0 and out[before] == group:
                    cut = before + 1
                elif len(out) >= 2 * size and out[-2 * size:-size] == unit:
                    cut = len(out) - 2 * size + 1
                    out[cut - 1] = group
                else:
                    continue
                for span in spans[cut:]:
                    spans[cut - 1] += span
                del out[cut:], spans[cut:], text_at[cut + 1:]
                text_at[cut] = cut - 1
                changed = True
                break
    places = [0] * len(stream)
    for place, span in enumerate(spans):
        for index in span:
            places[index] = place
    return out, places


def align(wrapper: list[str], numbers: list[int], stream: list[str]) -> tuple[list[str], list[int], list[int]]:
    """Resolve the mismatches of a stream against a wrapper: what either lacks stays as an optional group in
    its place. (Whether a token is optional follows from how many pages have it, so it is not marked.)

    Every token of a wrapper has a number that it keeps as the wrapper grows. Returns the merged wrapper, its
    numbers and those of the stream's own tokens."""
    merged, order, own, free = [], [], [], len(numbers)
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, stream, autojunk=False).get_opcodes():
        merged += wrapper[a:b]
        order += numbers[a:b]
        if kind == "equal":
            own += numbers[a:b]
        else:
            new = range(free, free + d - c)
            free += d - c
            merged += stream[c:d]
            order += new
            own += new
    return merged, order, own


def host_of(url: Column) -> Column:
    """Host of a URL in lower case without ``www.``; empty if there is none."""
    return F.regexp_replace(F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))), r"^www\.", "")


def _merged_wrappers(streams: DataFrame, longest: int) -> DataFrame:
    """Align all streams (``host``, ``salt``, ``name``, ``stream``, ``numbers`` of its tokens, ``n``) of each host and
    salt, the most frequent first, holding one wrapper at a time. A stream that would make the wrapper longer than
    ``longest`` tokens, and than four such streams, begins the next wrapper, so every stream belongs to one.

    Returns a row for each stream, with the ``wrapper`` it belongs to and the wrapper's number for each of its own
    (``places``), and a row for each wrapper, with its ``stream``. A wrapper has the name of its first stream."""
    schema = pa.schema([("host", pa.string()), ("name", pa.int64()), ("wrapper", pa.int64()), ("places", pa.list_(pa.int32())),
                        ("stream", pa.string()), ("numbers", pa.list_(pa.int32())), ("n", pa.int64())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, name, wrapper, numbers, weight = None, None, [], [], 0
        whole = lambda: {"host": current[0], "wrapper": name, "stream": _SEPARATOR.join(wrapper), "numbers": numbers, "n": weight}
        for batch in batches:
            rows = []
            for found in batch.to_pylist():
                stream, key, merged = found["stream"].split(_SEPARATOR), (found["host"], found["salt"]), None
                if key == current:
                    merged = align(wrapper, numbers, stream)
                    if len(wrapper) < len(merged[0]) > max(longest, 4 * len(stream)):
                        merged = None
                if merged is None:
                    if current is not None:
                        rows.append(whole())
                    current, name, weight = key, found["name"], 0
                    merged = stream, list(range(len(stream))), list(range(len(stream)))
                wrapper, numbers, own = merged
                weight += found["n"]
                places = [0] * len(own)
                for number, place in zip(found["numbers"] or range(len(own)), own):
                    places[number] = place
                rows.append({"host": found["host"], "name": found["name"], "wrapper": name, "places": places})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([whole()], schema=schema)

    return (streams.select("host", "salt", "name", "stream", "numbers", "n").repartition("host", "salt")
            .sortWithinPartitions("host", "salt", F.desc("n"), "name")
            .mapInArrow(merge, "host string, name long, wrapper long, places array<int>, stream string, numbers array<int>, n long"))


def infer_wrappers(streams: DataFrame, salts: int = 64, longest: int = 2000) -> DataFrame:
    """Wrappers of all hosts from all their different streams (``host``, ``name``, ``stream``, ``n``): for each stream its
    ``name``, the ``wrapper`` it belongs to and, for each of its tokens, the place there (``places``).

    A host's streams are spread over ``salts`` tasks that each align their share; the resulting wrappers are
    aligned in turn."""
    spread = streams.withColumn("salt", F.pmod("name", F.lit(salts)).cast("int")).withColumn("numbers", F.lit(None).cast("array<int>"))
    partial = stored(_merged_wrappers(spread, longest), "partial-wrappers")
    shares = partial.where("name is null").withColumn("name", F.col("wrapper")).withColumn("salt", F.lit(0))
    final = _merged_wrappers(shares, longest).where("name is not null").select(
        F.col("host").alias("_host"), F.col("name").alias("_share"), F.col("wrapper").alias("_wrapper"), F.col("places").alias("_places"))
    own = F.transform("places", lambda p: F.get("_places", p))
    return (partial.where("name is not null").join(final, (F.col("host") == F.col("_host")) & (F.col("wrapper") == F.col("_share")))
            .select("name", F.col("_wrapper").alias("wrapper"), own.alias("places")))


def _name(host: str, stream: str) -> int:
    return _digest(f"{host}\n{stream}")


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def measure_slots(pages: DataFrame) -> DataFrame:
    """The texts of every slot of the streams of ``pages`` (``host``, ``html``): ``(name, place, text, n, pages, chars,
    linked)``, where ``name`` stands for a host's folded stream, ``text`` is a digest of the whole text and ``pages``
    counts different ones. One row of each stream has ``place`` -1, its ``host`` and the ``stream`` itself."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, copy in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "page"))):
                stream, slots = read_page(page or "")
                folded, places = fold(stream)
                whole = _SEPARATOR.join(folded)
                name = _name(host, whole)
                for slot in slots:
                    if not slot.outside:
                        text = slot.text()
                        rows.append((name, places[slot.position], _digest(text), None, None, copy, len(text), min(slot.linked, len(text))))
                rows.append((name, -1, 0, host, whole, copy, 0, 0))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                names=["name", "place", "text", "host", "stream", "page", "chars", "linked"])

    found = pages.withColumn("page", F.xxhash64("html")).mapInArrow(
        measure, "name long, place int, text long, host string, stream string, page long, chars long, linked long")
    return found.groupBy("name", "place", "text", "host", "stream").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("page").alias("pages"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))


def template_slots(wrappers: DataFrame, slots: DataFrame, least_pages: int = 10, constant: float = 0.3,
                   most_linked: float = 0.6) -> DataFrame:
    """What is template rather than article in each stream: ``(name, template)``, a list that has the places that are
    mostly links, and for each single text its digest combined with its place (exclusive or).

    Measures are summed over the wrapper's places. Where ``least_pages`` different pages or more have a place, a text
    that repeats there is template if the place has few different texts for all it holds (a share under
    ``constant``), or if most of the pages have that text. Texts of the place that do not repeat stay."""
    own = F.get("places", F.col("place")).alias("own")
    placed = stored(slots.where("place >= 0").join(wrappers, "name").select("name", "place", "text", "pages", "chars", "linked", "wrapper", own),
                    "placed-slots")
    texts = stored(placed.groupBy("wrapper", "own", "text").agg(*(F.sum(c).alias(c) for c in ("pages", "chars", "linked"))), "placed-texts")
    streams = stored(placed.select("name", "place", "wrapper", "own").distinct(), "stream-places")
    seen = (streams.join(slots.where("place < 0").select("name", F.col("pages").alias("seen")), "name")
            .groupBy("wrapper", "own").agg(F.sum("seen").alias("seen")))
    whole = stored(texts.groupBy("wrapper", "own").agg(F.count(F.lit(1)).alias("texts"), F.sum("pages").alias("held"), F.sum("chars").alias("chars"),
                                                       F.sum("linked").alias("linked")).join(seen, ["wrapper", "own"]), "wrapper-places")
    links = whole.where(F.col("linked") > most_linked * F.col("chars")).select("wrapper", "own")
    few = F.col("texts") < constant * F.col("held")
    repeated = (texts.where(F.col("pages") * constant > 1).select("wrapper", "own", "text", "pages")
                .join(whole.select("wrapper", "own", "texts", "held", "seen"), ["wrapper", "own"])
                .where((F.col("seen") >= least_pages) & (few | (2 * F.col("pages") > F.col("seen")))).select("wrapper", "own", "text"))
    entries = (streams.join(links, ["wrapper", "own"])
               .select("name", F.col("place").cast("long").alias("entry"))
               .unionByName(placed.join(repeated, ["wrapper", "own", "text"]).select("name", F.col("text").bitwiseXOR(F.col("place").cast("long")).alias("entry"))))
    return entries.groupBy("name").agg(F.collect_set("entry").alias("template"))


def _blocks(slots: list[Slot], places: list[int]) -> list[dict]:
    """The texts of a page that may belong to its article. A heading in a main element has a ``section``: the number
    of the next text that is no heading, unless that is outside the article."""
    texts = [(slot, text) for slot in slots if (text := slot.text())]
    blocks, section = [], None
    number = sum(not slot.outside for slot, _ in texts)
    for slot, text in reversed(texts):
        number -= not slot.outside
        if not slot.heading:
            section = None if slot.outside else number
        if not slot.outside:
            place = places[slot.position]
            blocks.append({"place": place, "entry": _digest(text) ^ place, "text": text, "main": slot.main,
                           "section": section if slot.heading and slot.main else None})
    return blocks[::-1]


def extract_main_text(pages: DataFrame, broadcast_rows: int = 200_000) -> DataFrame:
    """The article text of every row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text`` and
    ``n_chars``.

    Blocks have single spaces and are joined by an empty line. In a main element, a heading that all pages have stays if
    the text after it does. A NULL or empty page, or one without article
    text, gives an empty text; a page without a host is compared with others like it. Repeated rows each get
    their result; an empty table gives no rows."""
    prepare_tasks(pages.sparkSession, 200)
    rows = pages.select("page_id", "url", "html").withColumn("host", host_of(F.col("url")))
    slots = stored(measure_slots(rows.select("host", "html")), "page-slots")
    wrappers = stored(infer_wrappers(slots.where("place < 0")), "wrappers")
    template = stored(template_slots(wrappers, slots), "template-slots")
    if template.count() <= broadcast_rows:
        template = F.broadcast(template)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_type = pa.list_(pa.struct([("place", pa.int64()), ("entry", pa.int64()), ("text", pa.string()), ("main", pa.bool_()), ("section", pa.int64())]))
        for batch in batches:
            names, blocks = [], []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                stream, found = read_page(page or "")
                folded, places = fold(stream)
                names.append(_name(host, _SEPARATOR.join(folded)))
                blocks.append(_blocks(found, places))
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(names, pa.int64()), pa.array(blocks, blocks_type)],
                                             names=["page_id", "url", "name", "blocks"])

    key_type = pages.schema["page_id"].dataType.simpleString()
    parsed = rows.mapInArrow(parse, f"page_id {key_type}, url string, name long, "
                                    "blocks array<struct<place: long, entry: long, text: string, main: boolean, section: long>>")
    own = F.transform("blocks", lambda b: ~F.coalesce(F.array_contains("template", b["place"]) | F.array_contains("template", b["entry"]), F.lit(False)))
    article = F.filter("blocks", lambda b, i: F.get("own", i) | F.coalesce(F.get("own", b["section"]), F.lit(False)))
    in_main = F.filter("article", lambda b: b["main"])
    text = F.array_join(F.transform(F.when(F.size(in_main) > 0, in_main).otherwise(F.col("article")), lambda b: b["text"]), "\n\n")
    return (parsed.join(template, "name", "left")
            .select("page_id", "url", "blocks", own.alias("own")).select("page_id", "url", article.alias("article")).select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))
