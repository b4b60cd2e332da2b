"""Text quality by weak supervision.

Simple rules each look at one property of a text and vote that it is good or bad, or abstain. Nobody
says how far each rule can be trusted: expectation-maximisation estimates every rule's accuracy and the
share of good texts from how the votes agree over the whole table, and a text is kept by its posterior
probability of being good, not by passing every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepulse.llm.shared_files import stored
from casepulse.llm.textblocks import Block, prepare_tasks, text_blocks, windows, words

ABSTAIN, BAD, GOOD = 0, 1, 2

#: Rule: the measure it reads, then the limits of its votes. Up to the first it votes good, from the second
#: on it votes bad, between them it abstains.
RULES = {
    "symbols": ("symbols_per_word", 0.02, 0.1),
    "exclamations": ("exclamations_per_word", 0.05, 0.3),
    "capitals": ("capital_share", 0.15, 0.4),
    "repeated_words": ("repeated_word_share", 0.15, 0.35),
    "repeated_lines": ("repeated_line_share", 0.1, 0.3),
    "other_signs": ("other_sign_share", 0.06, 0.15),
    "word_length": ("word_length_error", 0.0, 1.0),
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _mask(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOLS, _EXCLAMATION = _mask(b"#*$%&|<>"), _mask(b"!")
_CAPITALS, _SMALL, _DIGITS = _mask(bytes(range(65, 91))), _mask(bytes(range(97, 123))), _mask(bytes(range(48, 58)))
_SPACES = _mask(b" \t\n\v\f\r")
_CONTINUES = _mask(bytes(range(0x80, 0xC0)))
_HIGH = _mask(bytes(range(0x80, 0x100)))


def measure(block: Block) -> dict[str, np.ndarray]:
    """Exact counts and derived measures of every document of a block.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the words inside
    windows of three words that the text has at least twice; ``n_dup_lines`` the lines with a word that
    equal an earlier one."""
    data, offsets, n = block.data, block.offsets, len(block)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask[data], dtype=np.int64)))
        return total[offsets[1:]] - total[offsets[:-1]]

    found = words(block)
    n_words = np.bincount(found.doc, minlength=n)
    hashes, doc, at = windows(found, 3)
    repeated = np.zeros(len(found.hashes) + 3, dtype=bool)
    if len(hashes):
        _, inverse, times = np.unique(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                                      return_inverse=True, return_counts=True)
        twice = at[times[inverse] > 1]
        for k in range(3):
            repeated[twice + k] = True
    n_repeat = np.bincount(found.doc, weights=repeated[:len(found.hashes)], minlength=n).astype(np.int64)
    raw, ends = data.tobytes(), offsets.tolist()
    n_lines, n_dup = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k in range(n):
        lines = [x for x in raw[ends[k]:ends[k + 1]].split(b"\n") if x.strip()]
        n_lines[k], n_dup[k] = len(lines), len(lines) - len(set(lines))
    chars = np.diff(offsets) - count(_SPACES) - count(_CONTINUES)
    capitals, small, symbols = count(_CAPITALS), count(_SMALL), count(_SYMBOLS)
    per = lambda part, whole: part / np.maximum(whole, 1)
    visible = np.diff(offsets) - count(_SPACES)
    length = per(chars, n_words)
    return {
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": n_dup,
        "n_repeat_words": n_repeat, "symbols_per_word": per(symbols, n_words),
        "exclamations_per_word": per(count(_EXCLAMATION), n_words), "capital_share": per(capitals, capitals + small),
        "repeated_word_share": per(n_repeat, n_words), "repeated_line_share": per(n_dup, n_lines),
        "other_sign_share": per(visible - capitals - small - count(_DIGITS) - count(_HIGH), visible),
        "word_length_error": np.where((length < 2.5) | (length > 15), 1.0, np.where((length > 3.5) & (length < 11), 0.0, 0.5)),
    }


def votes(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Every document's votes as one number in base three, the first rule in the lowest place."""
    total = np.zeros(len(measures["n_words"]), dtype=np.int64)
    for place, (name, good, bad) in enumerate(RULES.values()):
        value = measures[name]
        total += 3 ** place * np.where(value >= bad, BAD, np.where(value <= good, GOOD, ABSTAIN))
    return total


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation over vote patterns (rows: one vote per rule) and how many texts have each.

    Returns the posterior probability of being good for each pattern, the rules' estimated vote rates (by
    class, bad then good; rule; and vote) and the share of good texts. Each rule has rates of its own in each
    class, as most bad texts break one rule only and pass the others. The start, where bad texts draw more bad
    votes, settles which class is which."""
    n_rules = patterns.shape[1]
    rates = np.stack([np.tile([0.1, 0.3, 0.6], (n_rules, 1)), np.tile([0.05, 0.01, 0.94], (n_rules, 1))])
    shown = np.stack([patterns == vote for vote in (ABSTAIN, BAD, GOOD)], axis=2).astype(float)
    good, posterior = 0.8, np.zeros(len(patterns))
    for _ in range(rounds):
        of_bad, of_good = (np.einsum("prv,rv->p", shown, np.log(r)) for r in rates)
        odds = np.log(good) - np.log1p(-good) + of_good - of_bad
        updated = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        for k, weight in enumerate((counts * (1 - updated), counts * updated)):
            votes_of_rule = np.einsum("p,prv->rv", weight, shown) + [0.5, 0.05, 0.5]
            rates[k] = votes_of_rule / votes_of_rule.sum(1, keepdims=True)
        good = float((counts @ updated + 1) / (counts.sum() + 2))
        if np.abs(updated - posterior).max() < 1e-9:
            break
        posterior = updated
    return updated, rates, good


def score_quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``documents`` (a NULL text has no words) and return ``doc_id``, the exact counts
    (``COUNTS``), ``base_failed``, ``quality`` and ``kept``.

    ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` percent of them in repeated
    windows. ``quality``: posterior probability of being good. ``kept``: not failed, and ``quality`` of at
    least ``threshold``. Texts are read once; only the counts of vote patterns (at most 3 to the power of the
    number of rules) reach the driver. An empty table gives no rows; repeated rows get one result each."""
    return _judged(documents.select("doc_id", "text"), threshold)


def _judged(documents: DataFrame, threshold: float) -> DataFrame:
    """``score_quality``, with the column ``text_key`` of ``documents`` if there is one."""
    prepare_tasks(documents.sparkSession)
    keys = [c for c in ("text_key",) if c in documents.columns]
    schema = ", ".join(["doc_id long", *(f"{c} string" for c in keys), *(f"{c} long" for c in COUNTS), "votes long"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for block in text_blocks(batch.column("text")):
                found = measure(block)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(block.first, len(block)), *(batch.column(c).slice(block.first, len(block)) for c in keys), *(pa.array(found[c], pa.int64()) for c in COUNTS),
                     pa.array(votes(found), pa.int64())], names=["doc_id", *keys, *COUNTS, "votes"])

    judged = stored(documents.mapInArrow(judge, schema), "quality-votes")
    seen = judged.groupBy("votes").count().orderBy("votes").collect()
    posterior = [(0, 0.0)]
    if seen:
        codes = np.array([r["votes"] for r in seen])
        patterns = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
        posterior = list(zip(codes.tolist(), fit_votes(patterns, np.array([r["count"] for r in seen], float))[0].tolist()))
    table = documents.sparkSession.createDataFrame(posterior, "votes long, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (judged.join(F.broadcast(table), "votes").withColumn("base_failed", failed)
            .select("doc_id", *keys, *COUNTS, "base_failed", "quality", (~failed & (F.col("quality") >= threshold)).alias("kept")))


def keep_good(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that ``score_quality`` keeps, with all their columns. Each row goes by its own
    text, also where its ``doc_id`` is NULL or repeated."""
    key = F.md5(F.coalesce("text", F.lit("")))
    judged = _judged(documents.select("doc_id", "text", key.alias("text_key")), threshold)
    dropped = judged.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"), F.col("text_key").alias("_key")).distinct()
    return documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("_dropped")) & (key == F.col("_key")), "left_anti")
