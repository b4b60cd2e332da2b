"""How the sources of a language differ from each other, and which words make a source stand out.

Every source gets a smoothed word distribution over the words common in its language. Comparing all sources is a
cube: source by source by word. It is cut into cells that own a block of sources, another block of sources and a
block of words. Each cell receives the two slices of the distributions that it needs, sums the differences over its
words, and the partial sums are added along the word axis. A cell's size is fixed, so more sources or more words make
more cells, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepulse.llm.shared_files import stored
from casepulse.llm.textblocks import Block, prepare_tasks, text_blocks, words

#: Words count if at least this many documents of the language have them.
LEAST_DOCUMENTS = 30
#: Added to every count, so a word that a source lacks has a small share too.
SMOOTHING = 5
#: Shares are whole numbers in units of one billionth.
SCALE = 1_000_000_000
TOP_TERMS = 50
GROUPS_PER_BLOCK = 32
TERMS_PER_BLOCK = 4096
#: Rows of counts that a task keeps before it passes them on.
COUNTS_KEPT = 2_000_000

# Bytes of words: ASCII letters, the upper-case ones as lower case, and all bytes of other characters.
_TERM_BYTES = np.full(256, 32, dtype=np.uint8)
_TERM_BYTES[65:91] = np.arange(97, 123)
_TERM_BYTES[97:123] = np.arange(97, 123)
_TERM_BYTES[128:] = np.arange(128, 256)

COUNTS = "lang string, source string, term string, n long, docs long"


def _sums(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different keys, and the sum of each array of values per key."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return key[first], *(np.add.reduceat(v[order], first) for v in values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every word, by language and source, combined over the task's texts."""
    group_no: dict[tuple[str, str], int] = {}
    term_no: dict[int, int] = {}
    terms: list[str] = []
    waiting, size = [], 0

    def combined() -> tuple[np.ndarray, ...]:
        return _sums(*(np.concatenate(part) for part in zip(*waiting)))

    def rows(key: np.ndarray, n: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        groups = list(group_no)
        langs, sources = (pa.array([g[i] for g in groups], pa.string()) for i in (0, 1))
        texts = pa.array(terms, pa.large_string())
        for at in range(0, len(key), 50_000):
            some = slice(at, at + 50_000)
            group, term = pa.array(key[some] >> 32), pa.array(key[some] & 0xFFFFFFFF)
            yield pa.RecordBatch.from_arrays(
                [langs.take(group), sources.take(group), texts.take(term).cast(pa.string()), pa.array(n[some]), pa.array(docs[some])],
                names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        group = np.array([group_no.setdefault(g, len(group_no)) for g in names], dtype=np.int64)
        for block in text_blocks(batch.column("text")):
            found = words(Block(block.first, _TERM_BYTES[block.data], block.offsets))
            if not len(found.hashes):
                continue
            hashes, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
            for h, k in zip(hashes.tolist(), first.tolist()):
                if h not in term_no:
                    term_no[h] = len(terms)
                    start = found.starts[k]
                    terms.append(_TERM_BYTES[block.data[start:start + found.lengths[k]]].tobytes().decode())
            number = np.array([term_no[h] for h in hashes.tolist()], dtype=np.int64)
            pair, n = _sums(found.doc * len(hashes) + which, np.ones(len(which), dtype=np.int64))
            doc, which = np.divmod(pair, len(hashes))
            waiting.append(_sums(group[block.first + doc] << 32 | number[which], n, np.ones(len(n), dtype=np.int64)))
            size += len(waiting[-1][0])
            if size > COUNTS_KEPT:
                waiting = [combined()]
                size = len(waiting[0][0])
                if size > COUNTS_KEPT // 2:
                    yield from rows(*waiting[0])
                    waiting, size = [], 0
                    group_no, term_no, terms = dict(group_no), {}, []
    if waiting:
        yield from rows(*combined())


def _share(n: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(SCALE * (n + 5) / (total + 5 * kept))`` in whole numbers of up to 38 digits."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + kept * SMOOTHING).cast("decimal(20,0)")
    return F.lit(1) + F.floor(F.call_function("div", above, F.when(kept > 0, below))).cast("long")


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences between the sources of two slices. A row gives a source's share of a word, or with word
    -1 its share of words that it lacks and how many words the sum goes over."""
    slices = []
    columns, at = np.unique(rows["term_no"].to_numpy(), return_inverse=True)
    for side in (0, 1):
        mine = (rows["side"] == side).to_numpy()
        groups, line = np.unique(rows["group_no"].to_numpy()[mine], return_inverse=True)
        share, column = rows["share"].to_numpy()[mine], at[mine]
        table = np.zeros((len(groups), len(columns)), dtype=np.int64)
        is_rest = columns[column] == -1
        table[line[is_rest]] = share[is_rest, None]
        table[line[~is_rest], column[~is_rest]] = share[~is_rest]
        slices.append((groups, table))
    (left, a), (right, b) = slices
    # The column of word -1 stands for all other words of this cell's part of the sum.
    times = np.ones(len(columns), dtype=np.int64)
    times[columns == -1] = rows["terms"].max() - (len(columns) - 1)
    sums = np.stack([(np.abs(line - b) * times).sum(axis=1) for line in a])
    i, j = np.nonzero(left[:, None] != right[None, :])
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "left": left[i], "right": right[j], "value": sums[i, j]})


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of every source from the others of its language, and the words that set it apart:
    ``(lang, source, part, item, value, rank)``.

    Rows of part 'pair' name another source as item, with the sum over all kept words of the difference between the
    two sources' shares. Rows of part 'term' name the ``top`` words that the source uses more than its language does,
    with the difference. Ranks start at 1 for the greatest value; ties go by item.

    Words are runs of letters and of all characters outside ASCII; A to Z count as lower case. NULL texts, languages
    and sources count as empty, so every language and source of the table is in the result, also without words. A
    language without kept words gives divergences of 0. Repeated rows count each; other columns are ignored."""
    prepare_tasks(documents.sparkSession)
    docs = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(docs.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term")
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    common = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
              .where(F.col("docs") >= least_documents).drop("docs"))
    sizes = common.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    blocks = F.greatest(F.ceil(F.col("kept") / TERMS_PER_BLOCK), F.lit(1)).cast("int")
    common = common.join(sizes, "lang").withColumn("term_block", F.pmod(F.xxhash64("term"), blocks).cast("int"))
    number = F.row_number().over(Window.partitionBy("lang", "term_block").orderBy("term"))
    common = stored(common.withColumn("term_no", number), "common-terms")

    used = counts.select("lang", "source", "term", "n").join(common.select("lang", "term", "term_block", "term_no", "lang_n"), ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .select("lang", "source", order.alias("group_no"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "kept", "lang_total")]),
                    "source-groups")
    shares = stored(used.join(groups, ["lang", "source"])
                    .select("lang", "source", "group_no", "term", "term_block", "term_no",
                            _share(F.col("n"), F.col("total"), F.col("kept")).alias("share"),
                            _share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("lang_share")), "shares")

    # Every source is in every block of words, with its share of the words that it lacks.
    in_block = common.groupBy("lang", "term_block").agg(F.count(F.lit(1)).alias("terms"))
    lacking = (groups.join(in_block, "lang", "left")
               .select("lang", "group_no", F.coalesce("term_block", F.lit(0)).alias("term_block"), F.lit(-1).alias("term_no"),
                       F.coalesce(_share(F.lit(0), F.col("total"), F.col("kept")), F.lit(0)).alias("share"), F.coalesce("terms", F.lit(0)).alias("terms")))
    entries = shares.select("lang", "group_no", "term_block", "term_no", "share", F.lit(0).cast("long").alias("terms")).unionByName(lacking)
    last = groups.groupBy("lang").agg(F.floor(F.max("group_no") / GROUPS_PER_BLOCK).cast("int").alias("last_block"))
    block = F.floor(F.col("group_no") / GROUPS_PER_BLOCK).cast("int")
    slices = entries.join(last, "lang").withColumn("block", block).withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("last_block"))))
    cells = (slices.withColumn("side", F.lit(0)).withColumnsRenamed({"block": "left_block", "other_block": "right_block"})
             .unionByName(slices.withColumn("side", F.lit(1)).withColumnsRenamed({"block": "right_block", "other_block": "left_block"})))
    partial = (cells.groupBy("lang", "left_block", "right_block", "term_block")
               .applyInPandas(_cell, "lang string, left int, right int, value long"))
    names = groups.select("lang", "source", "group_no")
    pairs = (partial.groupBy("lang", "left", "right").agg(F.sum("value").alias("value"))
             .join(names.withColumnRenamed("group_no", "left"), ["lang", "left"])
             .join(names.select("lang", F.col("group_no").alias("right"), F.col("source").alias("item")), ["lang", "right"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    terms = (shares.where(F.col("share") > F.col("lang_share"))
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
