"""Texts whose sets of word n-grams are nearly equal, linked exactly, by a token-group matrix.

Similar sets are put into groups, and a matrix of (n-gram, group) says which groups hold an n-gram. How many of
a set's n-grams a group holds bounds its similarity to every member, so only groups above the bound are opened
and compared member by member.

What keeps the work in proportion to the rows, without losing a link:

- Equal sets are one set, however many documents have it.
- Linked sets share nearly all their n-grams, so a set with too many n-grams that no other set has is linked to
  nothing. A fixed quarter of the n-grams is enough to rule out most sets, all n-grams of the rest the others.
- A group is a set of sets already connected by links. Members need no comparison with each other, as only the
  connected component is asked for; a large family of copies is one group.
- The matrix holds only the rarest n-grams, of which linked sets share one, so common passages pair nothing.
- Copies of one text differ from it in few n-grams, their edits. Two copies that are not in one group must share
  about half of their edits to be linked, so they are looked up by their rarest edits instead of by the text that
  all copies have in common. The matrix serves only sets that are far from the texts they share rare n-grams with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepulse.llm.shared_files import stored
from casepulse.llm.textblocks import Block, mix, prepare_tasks, text_blocks, windows, words
from casepulse.operators.components import connected_components

SHINGLE_WORDS = 3
#: Links need this similarity in percent: 100 * intersection >= LEAST * union.
LEAST = 90
#: Sizes within a class differ by 2 %, so a set meets members of suitable size by equality.
SIZE_STEP = 0.02


def shingle_sets(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every different n-gram, in order of both. A to Z count as lower case; a text
    with fewer words than an n-gram has is one n-gram, and one without words none."""
    lower = block.data + ((block.data >= 65) & (block.data <= 90)).astype(np.uint8) * np.uint8(32)
    found = words(Block(block.first, lower, block.offsets))
    hashes, doc, _ = windows(found, size)
    counts = np.bincount(found.doc, minlength=len(block))
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            begin, whole = np.searchsorted(found.doc, short), np.full(len(short), n, dtype=np.uint64)
            for k in range(n):
                whole = mix(whole * np.uint64(31) + found.hashes[begin + k])
            hashes, doc = np.concatenate((hashes, whole)), np.concatenate((doc, short))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], hashes[new]


def _set_rows(share: int):
    """Task that turns texts into rows ``(doc_id, set_key, n, grams)``: a digest of the whole set, its size, and
    its n-grams, or only those whose hash lies in the lowest ``1 / share`` of all values."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                doc, hashes = shingle_sets(block)
                ends = np.searchsorted(doc, np.arange(len(block) + 1))
                key = np.zeros((len(block), 2), dtype=np.uint64)
                filled = np.flatnonzero(np.diff(ends))
                if len(filled):
                    key[filled, 0] = np.add.reduceat(mix(hashes), ends[filled])
                    key[filled, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), ends[filled])
                kept = hashes <= np.uint64((1 << 64) // share - 1)
                lists = np.concatenate(([0], np.cumsum(kept)))[ends].astype(np.int32)
                digests = pa.Array.from_buffers(pa.binary(16), len(block), [None, pa.py_buffer(key.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), digests, pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(lists), pa.array(hashes[kept].view(np.int64)))],
                    names=["doc_id", "set_key", "n", "grams"])
    return rows


def _few_own_grams(sets: DataFrame, least: int) -> DataFrame:
    """The sets that can be linked at all, by how many of their ``grams`` no other set has. A linked set misses
    at most ``100 - least`` percent of its n-grams in the other one. An n-gram of one set names its owner itself, so
    nothing is joined back and a common n-gram is one row per task."""
    lone = (sets.select("set_key", F.explode("grams").alias("gram"))
            .groupBy("gram").agg(F.min("set_key").alias("set_key"), F.count(F.lit(1)).alias("sets")).where("sets = 1"))
    own = lone.groupBy("set_key").agg(F.count(F.lit(1)).alias("own"))
    return (sets.join(own, "set_key", "left")
            .where(F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - least)).drop("own"))


def _alike(common: Column, least: int) -> Column:
    """Whether sets of ``n`` and ``other_n`` n-grams with ``common`` ones are similar by ``least`` percent or more."""
    return common * (100 + least) >= (F.col("n") + F.col("other_n")) * least


def _with_grams(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(set_key, other)`` with both sets and ``common``, the number of n-grams in both."""
    others = sets.select(F.col("set_key").alias("other"), F.col("n").alias("other_n"), F.col("grams").alias("other_grams"))
    return (pairs.join(sets, "set_key").join(others, "other")
            .withColumn("common", F.size(F.array_intersect("grams", "other_grams"))))


def _confirmed(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs ``(set_key, other)`` that are similar enough, from their whole sets."""
    return _with_grams(pairs, sets).where(_alike(F.col("common"), least)).select("set_key", "other")


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / SIZE_STEP)


def _rarest_grams(sets: DataFrame, least: int) -> DataFrame:
    """The first n-grams ``(set_key, n, gram, place)`` of every set, rarest first. Linked sets share one of them:
    two sets that have none of these in common differ in too many. Those that only one set has take the first
    places but are left out, as they lead nowhere."""
    grams = sets.select("set_key", "n", F.explode("grams").alias("gram"))
    spread = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    in_set = Window.partitionBy("set_key")
    own = F.col("n") - F.count(F.lit(1)).over(in_set)
    return (grams.join(spread, "gram").withColumn("place", own + F.row_number().over(in_set.orderBy("sets", "gram")))
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least / 100) + 1).drop("sets"))


def _pairs_by_edits(led: DataFrame, groups: DataFrame, least: int) -> DataFrame:
    """Pairs ``(set_key, other)`` of different groups that have a leader in common and enough edits to be linked.

    ``led`` holds ``(set_key, leader, n, linked, edits)``, the edits being the n-grams that only one of set and leader has.
    Two sets differ in the edits that they do not share. Of two sets in different groups one is not linked to the
    leader, and so differs from it in more than links allow. The other one then shares more than ``least`` of
    ``100 + least`` parts of its edits with it, among them one of its rarest."""
    apart = led.where(~F.col("linked")).select("leader").distinct()
    edits = (led.join(apart, "leader", "left_semi").join(groups, "set_key")
             .select("leader", "set_key", "group", "n", "linked", F.size("edits").alias("size"), F.explode("edits").alias("gram")))
    shared = (edits.groupBy("leader", "gram").agg(F.count(F.lit(1)).alias("sets"), F.min("group").alias("a"), F.max("group").alias("b"))
              .where("a != b").select("leader", "gram", "sets"))
    in_set = Window.partitionBy("leader", "set_key")
    alone = F.col("size") - F.count(F.lit(1)).over(in_set)
    placed = (edits.join(shared, ["leader", "gram"]).withColumn("place", alone + F.row_number().over(in_set.orderBy("sets", "gram")))
              .withColumn("rest", F.col("size") - F.col("place") + 1)
              .withColumn("rare", F.col("place") <= F.col("size") - F.floor(F.col("size") * least / (100 + least))).drop("place", "sets"))
    placed = stored(placed.where("rare or not linked"), "placed-edits")
    # A set that is linked to the leader is sought among all edits of the others, two others by the rarest of both.
    sought = (placed.where(~F.col("linked")).withColumn("linked", F.explode(F.when(F.col("rare"), F.array(F.lit(True), F.lit(False)))
                                                                           .otherwise(F.array(F.lit(True)))))
              .select("leader", "gram", "linked", F.col("set_key").alias("other"), F.col("group").alias("other_group"),
                      F.col("n").alias("other_n"), F.col("size").alias("other_size"), F.col("rest").alias("other_rest")))
    differing = F.col("size") + F.col("other_size") - 2 * F.least("rest", "other_rest")
    return (placed.where("rare").join(sought, ["leader", "gram", "linked"])
            .where((F.col("group") != F.col("other_group")) & (F.col("linked") | (F.col("set_key") < F.col("other")))
                   & (differing * (100 + least) <= (F.col("n") + F.col("other_n")) * (100 - least)))
            .select("set_key", "other").distinct())


def linked_sets(sets: DataFrame, least: int = LEAST) -> DataFrame:
    """Links ``(set_key, other)`` that connect exactly the sets which similarities of ``least`` percent or more
    connect. ``sets`` holds ``(set_key, n, grams)``.

    Sets with a rare n-gram in common choose a leader: the one with the smallest part of still rarer ones, which in a
    family of edited copies is the least edited. The sets that leaders connect are the groups. Sets near a leader
    then find each other by their edits. Sets far from it ask the matrix for other groups with a member, not larger
    than themselves, that can be similar enough."""
    rarest = stored(_rarest_grams(sets, least), "rarest-ngrams")
    leaders = (rarest.groupBy("gram").agg(F.min(F.struct(F.col("place") / F.col("n"), "set_key")).alias("first"))
               .select("gram", F.col("first.set_key").alias("other")))
    rarest = rarest.join(leaders, "gram").where("set_key != other")
    # Unlikeness adds up at most: of two linked sets, both are near their leader or both are not very near.
    near, very_near = (_alike(F.col("common"), 100 - k * (100 - least)) for k in (3, 2))
    edits = F.when(near, F.concat(F.array_except("grams", "other_grams"), F.array_except("other_grams", "grams")))
    led = stored(_with_grams(rarest.select("set_key", "other").distinct(), sets)
                 .select("set_key", F.col("other").alias("leader"), "n", _alike(F.col("common"), least).alias("linked"),
                         very_near.alias("very_near"), edits.alias("edits")), "led-sets")
    links = led.where("linked").select("set_key", F.col("leader").alias("other"))
    groups = led.select("set_key").distinct()
    if not links.isEmpty():
        found = connected_components(links).withColumnRenamed("node", "set_key")
        groups = groups.join(found, "set_key", "left").select("set_key", F.coalesce("component", "set_key").alias("group"))
    else:
        groups = groups.withColumn("group", F.col("set_key"))
    groups = stored(groups, "set-groups")
    by_edits = stored(_pairs_by_edits(led.where("edits IS NOT NULL"), groups, least), "pairs-by-edits")
    links = links.unionByName(_confirmed(by_edits, sets, least))

    far = led.where(~F.col("very_near")).select("set_key", F.col("leader").alias("other"))
    rarest = stored(rarest.join(far, ["set_key", "other"]).drop("other").join(groups, "set_key"), "grouped-ngrams")

    # Where the first common n-gram stands limits what two sets can share after it, and so the smaller one's size.
    rest, both = F.col("n") - F.col("place") + 1, F.lit(100 + least)
    members = (rarest.where(rest * both >= F.col("n") * 2 * least)
               .select("gram", _size_class(F.col("n")).alias("class"), F.col("group").alias("other_group"), F.col("set_key").alias("other"),
                       F.col("n").alias("other_n"), rest.alias("other_rest")))
    matrix = stored(members.groupBy("gram", "class", "other_group").agg(F.min("other_n").alias("least_n")), "token-group-matrix")
    smallest = F.ceil(F.col("n") * least / 100)
    # Different sets of one size both have an n-gram that the other lacks, which is too much for small ones.
    no_larger = F.when((F.col("n") - 1) * both >= F.col("n") * 2 * least, F.col("n")).otherwise(F.col("n") - 1)
    largest = F.least(no_larger, F.floor(rest * both / least) - F.col("n"))
    asking = (rarest.where(largest >= smallest)
              .withColumn("class", F.explode(F.sequence(_size_class(smallest), _size_class(largest)))))
    candidates = stored(asking.join(matrix, ["gram", "class"]).where(F.col("group") != F.col("other_group"))
                        .groupBy("set_key", "other_group").agg(F.min("least_n").alias("least_n")), "candidate-groups")
    if candidates.isEmpty():
        return links

    # A group's n-grams and its smallest member in question bound the similarity to all its members (a group of one has
    # exactly this similarity); only groups that hold enough are opened.
    union = (groups.withColumnRenamed("group", "other_group").join(candidates.select("other_group").distinct(), "other_group", "left_semi")
             .join(sets, "set_key").select("other_group", F.explode("grams").alias("gram")).distinct())
    held = (candidates.join(sets, "set_key").select("set_key", "other_group", "n", "least_n", F.explode("grams").alias("gram"))
            .join(union, ["other_group", "gram"]).groupBy("set_key", "other_group", "n", "least_n").agg(F.count(F.lit(1)).alias("held")))
    opened = stored(held.where(F.col("held") * both >= (F.col("n") + F.greatest("least_n", smallest)) * least)
                    .select("set_key", "other_group"), "opened-groups")
    fits = (F.col("other_n") <= F.col("n")) & (F.least(rest, F.col("other_rest")) * both >= (F.col("n") + F.col("other_n")) * least)
    pairs = (asking.join(opened, "set_key").join(members, ["gram", "class", "other_group"]).where(fits)
             .select("set_key", "other").distinct())
    return links.unionByName(_confirmed(pairs, sets, least))


def jaccard_components(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """One row per row of ``documents``: ``(doc_id, n_shingles, component_id)``.

    Two texts are linked when their sets of different three-word n-grams have a Jaccard similarity of ``least``
    percent or more; ``component_id`` is the least ``doc_id`` that links reach. A NULL text or one without words is
    linked to nothing and keeps its own ``doc_id``. Whole texts are used, however long; repeated rows and rows with
    NULL or repeated ids are kept, and a component of NULL ids only is NULL. Other columns are ignored."""
    prepare_tasks(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, set_key binary, n long, grams array<bigint>"
    signed = stored(rows.mapInArrow(_set_rows(4), schema), "ngram-sets")
    sets = signed.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("least_id"), F.first("n").alias("n"), F.first("grams").alias("grams"))
    hopeful = stored(_few_own_grams(sets, least).select("set_key", "least_id"), "hopeful-sets")

    texts = rows.join(hopeful.select(F.col("least_id").alias("_id")).distinct(), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    whole = (texts.mapInArrow(_set_rows(1), schema).join(hopeful.select("set_key"), "set_key", "left_semi")
             .dropDuplicates(["set_key"]).select("set_key", "n", "grams"))
    close = stored(_few_own_grams(stored(whole, "whole-sets"), least), "close-sets")

    links = stored(linked_sets(close, least), "set-links")
    named = signed.groupBy("set_key").agg(F.min("doc_id").alias("least_id"))
    if links.isEmpty():
        named = named.withColumnRenamed("least_id", "component_id")
    else:
        followers = connected_components(links).withColumnRenamed("node", "set_key")
        roots = followers.select(F.col("component").alias("set_key"), "component").distinct()
        linked = stored(followers.unionByName(roots).join(named, "set_key"), "linked-sets")
        least_ids = linked.groupBy("component").agg(F.min("least_id").alias("reached"))
        linked = linked.join(least_ids, "component").select("set_key", "reached")
        named = named.join(linked, "set_key", "left").select("set_key", F.coalesce("reached", "least_id").alias("component_id"))
    empty = F.col("n") == 0
    return (signed.select("doc_id", "n", "set_key").where(~empty).join(named, "set_key")
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(signed.where(empty).select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))))
