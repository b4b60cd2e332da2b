"""Near duplicates by improved consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its five-word shingles: a shingle weighs its occurrences times the mean
inverse document frequency of its words. (The frequency of a shingle itself would be the size of its group
of copies, so the text that copies share would count least exactly where there are many.) Consistent
samples of these sets agree with a probability equal to the weighted Jaccard similarity; bands of samples
give candidates, and every link is confirmed by the exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepulse.llm.shared_files import stored
from casepulse.llm.textblocks import Block, mix, prepare_tasks, text_blocks, windows, words
from casepulse.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 21
BAND_SAMPLES = 3
#: Document frequencies are counted by the top bits of a word's hash; rare words share counters.
WORD_BITS = 16
#: Groups of up to this many texts are compared pair by pair, larger ones by the edits that texts share.
SMALL_GROUP = 16
#: How many texts hold a shingle is counted by the top bits of its hash; it only decides which edits are looked at first.
SHINGLE_BITS = 18
#: The weight of a text's edits is known by this many parts, dealt by hash, to bound what two texts share.
EDIT_PARTS = 32
#: Memory in which a task keeps the shingles of texts that it compares again and again.
REMEMBERED_BYTES = 64 << 20

_TABLE = 1 << 16
_random = np.random.Generator(np.random.PCG64(20240229))
# Draws of the sampling scheme, looked up by bits of a shingle's hash: r and c from Gamma(2, 1), beta uniform.
_R = _random.gamma(2.0, size=_TABLE).astype(np.float32)
_LOG_C = np.log(_random.gamma(2.0, size=_TABLE)).astype(np.float32)
_SEEDS = mix(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency by word counter, from every text of ``documents``. Each task sends one row
    per counter, so the result and what moves do not depend on the size of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(1 << WORD_BITS, dtype=np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for block in text_blocks(batch.column("text")):
                found = words(block)
                counter = (found.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
                pairs = np.unique(found.doc << WORD_BITS | counter)
                seen += np.bincount(pairs & ((1 << WORD_BITS) - 1), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1), pa.int64()), pa.array(np.append(seen[used], n), pa.int64())],
                                         names=["counter", "n"])

    rows = (documents.select("text").mapInArrow(count, "counter long, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(1 << WORD_BITS)
    total = int(rows.loc[rows["counter"] < 0, "n"].sum())
    rows = rows[rows["counter"] >= 0]
    frequency[rows["counter"]] = rows["n"]
    return np.log1p((total + 1) / (frequency + 1)).astype(np.float32)


def weighted_shingles(block: Block, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and weight of every different shingle, in order of document and hash. A text of
    fewer than five words is one shingle."""
    found = words(block)
    weight = idf[(found.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
    hashes, doc, at = windows(found, SHINGLE_WORDS)
    total = np.concatenate(([0.0], np.cumsum(weight, dtype=np.float64)))
    mean = (total[at + SHINGLE_WORDS] - total[at]) / SHINGLE_WORDS
    counts = np.bincount(found.doc, minlength=len(block))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        begin = np.searchsorted(found.doc, short)
        whole = [mix(np.bitwise_xor.reduce(mix(found.hashes[b:b + counts[d]] + np.arange(counts[d], dtype=np.uint64)))[None])[0]
                 for b, d in zip(begin, short)]
        hashes = np.concatenate((hashes, np.array(whole, dtype=np.uint64)))
        doc = np.concatenate((doc, short))
        mean = np.concatenate((mean, [(total[b + counts[d]] - total[b]) / counts[d] for b, d in zip(begin, short)]))
    order = np.lexsort((hashes, doc))
    hashes, doc, mean = hashes[order], doc[order], mean[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])))[:len(hashes)]
    times = np.diff(np.append(first, len(hashes)))
    return doc[first], hashes[first], (mean[first] * times).astype(np.float32)


def bands(block: Block, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the documents that have words, their ``BANDS`` band hashes and total weights."""
    doc, hashes, weight = weighted_shingles(block, idf)
    if not len(doc):
        return np.zeros(0, np.int64), np.zeros((0, BANDS), np.uint64), np.zeros(0)
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    lengths = np.diff(np.append(first, len(doc)))
    log_weight = np.log(weight)
    result = np.zeros((len(first), BANDS), dtype=np.uint64)
    for k, seed in enumerate(_SEEDS):
        bits = hashes * seed
        bits ^= bits >> np.uint64(32)
        r = _R[(bits & np.uint64(0xFFFF)).astype(np.int64)]
        beta = ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(_TABLE)
        level = np.floor(log_weight / r + beta)
        value = _LOG_C[(bits >> np.uint64(48)).astype(np.int64)] - r * (level - beta) - r
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, first), lengths))
        least = least[np.append(True, doc[least[1:]] != doc[least[:-1]])]
        sample = mix(hashes[least] + level[least].astype(np.int64).astype(np.uint64))
        band = k // BAND_SAMPLES
        result[:, band] = mix(result[:, band] + sample + np.uint64(k))
    return doc[first], result, np.add.reduceat(weight.astype(np.float64), first)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts, each as sorted shingle hashes and their weights."""
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    at = np.searchsorted(b[0], a[0])
    at[at == len(b[0])] = 0
    common = float((np.minimum(a[1], b[1][at]) * (b[0][at] == a[0])).sum())
    either = float(a[1].sum() + b[1].sum()) - common
    return common / either


def _shingle_sets(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in text_blocks(texts):
        doc, hashes, weight = weighted_shingles(block, idf)
        ends = np.searchsorted(doc, np.arange(len(block) + 1))
        for k in range(len(block)):
            yield hashes[ends[k]:ends[k + 1]].copy(), weight[ends[k]:ends[k + 1]].copy()


class _Remembered:
    """Weighted shingles by ``text_key``. A text has many partners, so a task remembers the latest ones."""

    def __init__(self, idf: np.ndarray):
        self.idf, self.known, self.size = idf, {}, 0

    def sets(self, keys: pa.Array, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        keys = keys.to_pylist()
        new = {key: row for row, key in enumerate(keys) if key not in self.known}
        found = dict(zip(new, _shingle_sets(texts.take(pa.array(new.values(), pa.int64())), self.idf)))
        result = [found[key] if key in found else self.known[key] for key in keys]
        self.size += sum(h.nbytes + w.nbytes for h, w in found.values())
        self.known = self.known | found if self.size < REMEMBERED_BYTES else {}
        self.size = self.size if self.known else 0
        return result


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(text_key, hub)`` with both texts. They arrive side by side; no group is gathered. Both joins take the
    same columns of ``texts`` by the same key, so Spark shuffles the texts once for the two."""
    return (pairs.alias("pair").join(texts.alias("own"), F.col("pair.text_key") == F.col("own.text_key"))
            .join(texts.alias("other"), F.col("pair.hub") == F.col("other.text_key"))
            .select("pair.*", "own.text", F.col("other.text").alias("hub_text")))


def _confirmed(pairs: DataFrame, texts: DataFrame, idf, least: float) -> DataFrame:
    """The pairs ``(text_key, hub)`` whose texts are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Remembered(idf.value)
        for batch in batches:
            alike = [similarity(a, b) >= least for a, b in zip(memory.sets(batch.column("text_key"), batch.column("text")),
                                                               memory.sets(batch.column("hub"), batch.column("hub_text")))]
            yield batch.select(["text_key", "hub"]).filter(pa.array(alike, pa.bool_()))

    return _with_texts(pairs.select("text_key", "hub"), texts).mapInArrow(check, "text_key binary, hub binary")


def _shingle_counts(texts: DataFrame, idf) -> np.ndarray:
    """In how many texts the shingles of each counter occur. Each task sends one row per counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SHINGLE_BITS, dtype=np.int64)
        for batch in batches:
            for hashes, _ in _shingle_sets(batch.column("text"), idf.value):
                np.add.at(seen, (hashes >> np.uint64(64 - SHINGLE_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["counter", "n"])

    rows = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SHINGLE_BITS, dtype=np.int64)
    counts[rows["counter"]] = rows["n"]
    return counts


def telling_edits(text: tuple[np.ndarray, np.ndarray], hub: tuple[np.ndarray, np.ndarray], least: float,
                  counts: np.ndarray, members: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The edits against a hub of which a text shares one with every text that it links with, unless both link
    with the hub: their hashes, the role of each, and the weight of the edits from it on, in ``EDIT_PARTS`` parts.

    Let ``|x|`` be a text's weight and ``d(x)`` that of its edits, shingles added to or missing from the hub. Two
    texts link if they differ by at most ``c (|x| + |y|)``, where ``c = (1 - least) / (1 + least)``, and they differ by
    ``d(x) + d(y)`` less twice the edits they share. So they share a least weight of edits, and the first shared one
    comes before that weight is all that is left. Edits that few of the hub's ``members`` should have come first:
    additions of shingles with low ``counts``, and shingles missing here that most have.
    Roles: 0 a text linked with the hub, 1 one that is not, 2 the same for partners of role 0 only."""
    hashes, at = np.unique(np.concatenate((text[0], hub[0])), return_inverse=True)
    edit = np.bincount(at, np.concatenate((text[1], -hub[1])), len(hashes))
    own, other, distance = float(text[1].sum(dtype=np.float64)), float(hub[1].sum(dtype=np.float64)), float(np.abs(edit).sum())
    c, slack = (1 - least) / (1 + least), 1e-4 * float(text[1].sum() + hub[1].sum())
    beyond = distance - c * (own + other)
    if beyond <= 0:
        near = far = (distance + c * (own - other)) / 2
    else:
        near, far = distance - c * other - beyond / 2, distance - beyond / 2
        if distance > c * (own * (1 + 2 / least) + other) + slack:
            far = near
    # Links share most of a text. Where more of it is new than may differ, they share the rest of what is new.
    new = float(edit[edit > 0].sum()) - (1 - least) * own
    if new > slack:
        near, far = min(near, distance - new), min(far, distance - new)
    often = counts[(hashes >> np.uint64(64 - SHINGLE_BITS)).astype(np.int64)]
    order = np.lexsort((edit > 0, hashes, np.where(edit > 0, often, members - often)))
    order = order[edit[order] != 0]
    before = np.cumsum(np.abs(edit[order])) - np.abs(edit[order])
    parts = np.zeros((len(order), EDIT_PARTS))
    parts[np.arange(len(order)), (hashes[order] % np.uint64(EDIT_PARTS // 2)).astype(np.int64) * 2 + (edit[order] > 0)] = np.abs(edit[order])
    rest = parts[::-1].cumsum(axis=0)[::-1]
    taken = before <= max(near, far) + slack
    order, before, rest = order[taken], before[taken], rest[taken]
    role = np.where(before <= near + slack, 1, 2) if beyond > 0 else np.zeros(len(order), np.int64)
    return mix(hashes[order] + (edit[order] > 0).astype(np.uint64)), role, rest.astype(np.float32)


def _sharing_edits(members: DataFrame, texts: DataFrame, idf, least: float) -> DataFrame:
    """Pairs of texts in different groups (``own``) that share a telling edit against the same hub."""
    counts = members.sparkSession.sparkContext.broadcast(_shingle_counts(texts, idf))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Remembered(idf.value)
        for batch in batches:
            found = [telling_edits(a, b, least, counts.value, n) for a, b, n in zip(
                memory.sets(batch.column("text_key"), batch.column("text")), memory.sets(batch.column("hub"), batch.column("hub_text")),
                batch.column("n").to_pylist())]
            if not found:
                continue
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["text_key", "hub", "own", "weight"]).take(pa.array(row)).columns,
                 pa.array(np.concatenate([f[0] for f in found]).view(np.int64)), pa.array(np.concatenate([f[1] for f in found]).astype(np.int32)),
                 pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate([f[2] for f in found]).ravel()), EDIT_PARTS).cast(pa.list_(pa.float32())),
                 pa.array(np.array([f[2][:1].sum(dtype=np.float64) for f in found])[row])],
                names=["text_key", "hub", "own", "weight", "edit", "role", "rest", "distance"])

    rows = stored(_with_texts(members, texts).mapInArrow(
        edits, "text_key binary, hub binary, own binary, weight double, edit long, role int, rest array<float>, distance double")
        .withColumn("cell", F.xxhash64("hub", "edit")).drop("hub", "edit"), "edits")
    # An edit that only texts of one group have tells nothing.
    split = rows.groupBy("cell").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low != high").select("cell")
    rows = stored(rows.join(split, "cell"), "shared-edits")
    others = rows.where("role != 2").select("cell", *(F.col(c).alias(f"other_{c}") for c in ["text_key", "own", "weight", "role", "rest", "distance"]))
    # Two texts must share half of ``shared``, all of it from their first common edit on, and in each part no more than
    # either has left there. (One term for each part would make a method too long for the JVM to compile.)
    c = (1 - least) / (1 + least) + 1e-4
    common = F.aggregate(F.zip_with("rest", "other_rest", lambda a, b: F.least(a, b)), F.lit(0.0), lambda total, part: total + part)
    shared = F.col("distance") + F.col("other_distance") - c * (F.col("weight") + F.col("other_weight"))
    return (rows.where("role != 0").join(others, "cell")
            .where((F.col("own") != F.col("other_own")) & ((F.col("other_role") == 0) | ((F.col("role") == 1) & (F.col("text_key") < F.col("other_text_key"))))
                   & (2 * common >= shared))
            .select("text_key", "weight", F.col("other_text_key").alias("hub"), F.col("other_weight").alias("hub_weight")))


def duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``text_key`` (a digest of its text), ``component`` (the
    ``text_key`` that names its class) and ``class_id``, the least ``doc_id`` among all texts linked to it directly
    or through others. Where ids are NULL or repeated, different classes can have the same ``class_id``, but never
    the same ``component``.

    Equal texts (NULL counts as empty) are one node. Texts that share a band meet in its bucket. There each text
    is compared with the bucket's hub: the member that shares most buckets with others, which in a group of edited
    copies is the text they derive from. Texts that met the same hub and are in different components after that are
    compared with each other: all of them in small groups, and in large ones those that share an edit against the hub
    which two linked texts must share (see ``telling_edits``). So no link within a bucket is left out; two texts at
    the least similarity miss each other in all buckets with a probability of 3 in 10,000,000."""
    spark = documents.sparkSession
    prepare_tasks(spark)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    idf = spark.sparkContext.broadcast(word_weights(rows))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                doc, found, total = bands(block, idf.value)
                own = batch.slice(block.first, len(block)).select(["doc_id", "text_key"])
                lists = np.zeros(len(block) + 1, dtype=np.int32)
                lists[doc + 1] = BANDS
                values = pa.ListArray.from_arrays(pa.array(np.cumsum(lists, dtype=np.int32)), pa.array(found.view(np.int64).ravel()))
                weight = np.zeros(len(block))
                weight[doc] = total
                yield pa.RecordBatch.from_arrays([*own.columns, values, pa.array(weight)], names=["doc_id", "text_key", "bands", "weight"])

    key_type = documents.schema["doc_id"].dataType.simpleString()
    rows = rows.withColumn("text_key", F.unhex(F.md5("text")))  # half as long as its digits in every shuffle
    signed = stored(rows
                    .mapInArrow(sign, f"doc_id {key_type}, text_key binary, bands array<bigint>, weight double"), "signatures")
    nodes = signed.groupBy("text_key").agg(F.min("doc_id").alias("least_id"), F.first("bands").alias("bands"), F.first("weight").alias("weight"))
    members = nodes.select("text_key", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "bucket-members")
    rank = members.groupBy("text_key").agg(F.sum("n").alias("rank"))
    weights = rank.join(nodes.select("text_key", "weight"), "text_key")
    members = stored(members.select("text_key", "bucket").join(weights, "text_key"), "ranked-members")

    # Joined by one key for text and id, the rows are already dealt out as their repeats need it. Here NULL ids are equal.
    least_rows = (nodes.join(rank.select("text_key"), "text_key", "left_semi")
                  .select(F.struct("text_key", F.col("least_id").alias("doc_id")).alias("row")))
    texts = stored(rows.select(F.struct("text_key", "doc_id").alias("row"), "text").join(least_rows, "row", "left_semi")
                   .dropDuplicates(["row"]).select("row.text_key", "text"), "candidate-texts")

    hubs = (members.groupBy("bucket").agg(F.max(F.struct("rank", "text_key", "weight")).alias("hub"))
            .select("bucket", F.col("hub.text_key").alias("hub"), F.col("hub.weight").alias("hub_weight")))
    met = stored(members.join(hubs, "bucket").where("text_key != hub").select("text_key", "weight", "hub", "hub_weight").distinct(), "met-hubs")

    def alike(pairs: DataFrame) -> DataFrame:
        # The lesser total weight over the greater bounds the similarity, so this leaves out no link.
        comparable = F.least("weight", "hub_weight") >= F.greatest("weight", "hub_weight") * (least - 1e-6)
        return stored(_confirmed(pairs.where(comparable).select("text_key", "hub").distinct(), texts, idf, least), "links")

    def component_groups(links: DataFrame) -> DataFrame | None:
        return None if links.isEmpty() else stored(connected_components(links), "text-groups")

    links = alike(met)
    groups = component_groups(links)
    waiting = met.withColumn("own", F.col("text_key"))
    if groups is not None:
        waiting = (met.join(groups.select(F.col("node").alias("text_key"), "component"), "text_key", "left")
                   .withColumn("own", F.coalesce("component", "text_key")).drop("component"))
    split = (waiting.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.min("own").alias("low"), F.max("own").alias("high"))
             .where("low != high").select("hub", "n"))
    waiting = stored(waiting.join(split, "hub").select("text_key", "weight", "own", "hub", "n"), "split-groups")
    if not waiting.isEmpty():
        compared = waiting.select(F.explode(F.array("text_key", "hub")).alias("text_key")).distinct()
        texts = stored(texts.join(compared, "text_key", "left_semi"), "split-group-texts")
        small = waiting.where(F.col("n") <= SMALL_GROUP)
        others = small.select("hub", *(F.col(c).alias(f"other_{c}") for c in ["text_key", "own", "weight"]))
        pairs = (small.join(others, "hub").where("own != other_own and text_key < other_text_key")
                 .select("text_key", "weight", F.col("other_text_key").alias("hub"), F.col("other_weight").alias("hub_weight")))
        further = alike(pairs.unionByName(_sharing_edits(waiting.where(F.col("n") > SMALL_GROUP), texts, idf, least)))
        if not further.isEmpty():
            groups = component_groups(links.unionByName(further))

    if groups is None:
        named = nodes.select("text_key", F.col("text_key").alias("component"), F.col("least_id").alias("class_id"))
    else:
        grouped = nodes.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").select(
            "text_key", "least_id", F.coalesce("component", "text_key").alias("component"))
        classes = grouped.groupBy("component").agg(F.min("least_id").alias("class_id"))
        named = grouped.select("text_key", "component").join(classes, "component")
    return signed.select("doc_id", "text_key").join(named, "text_key").select(
        "doc_id", *(F.lower(F.hex(c)).alias(c) for c in ["text_key", "component"]), "class_id")


def keep_one_of_each(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row of ``documents`` for each class of texts, with all its columns: the one with the least ``doc_id``
    (NULL only if no row of the class has an id), then the least digest of its text. Rows of different classes
    all stay, also where their ids are NULL or repeated."""
    classes = stored(duplicate_classes(documents, least).select("doc_id", "text_key", "component"), "duplicate-classes")
    rows = classes.groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n"))
    winners = stored(rows.groupBy("component").agg(first.alias("first"))
                     .select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"), F.col("first.n").alias("_rows")), "kept-texts")
    key = F.md5(F.coalesce("text", F.lit("")))
    kept = documents.withColumn("_text", key).join(winners, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))).drop("_id", "_text")
    if winners.where("_rows > 1").isEmpty():
        return kept.drop("_rows", "_key")
    single, repeated = kept.where("_rows = 1"), kept.where("_rows > 1")
    return single.unionByName(repeated.dropDuplicates(["_key"])).drop("_rows", "_key")
