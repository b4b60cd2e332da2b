"""Exact k-means over a large table of vectors that looks again only at vectors whose cluster may have changed.

A vector's gap is the distance to its second nearest centroid minus that to its nearest. When centroids move, the
gap of a vector in cluster c shrinks by at most the drift of c plus the greatest drift of another centroid. Each
cluster adds these amounts up. A vector enters its cluster's heap with its gap plus what the cluster had added up by
then; once the sum reaches that key, the gap may have closed, and the vector is popped and compared with all
centroids again.

The heaps are tables in the shared folder: tasks write the vectors of each cluster in order of their keys, so popping
is a range of keys, which the scan finds from the files' statistics. Sums only grow, so the keys already passed are
exactly the vectors already popped. Nothing is rewritten: a popped vector enters a heap of the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepulse.llm.shared_files import stored
from casepulse.llm.textblocks import prepare_tasks

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
#: Components become whole numbers in units of 1 / SCALE.
SCALE = 256
#: Greatest whole component for which squared distances fit in 64 bits.
GREATEST = 2 ** 27
#: Vectors compared at a time, which bounds a task's memory.
BLOCK = 4096


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered vectors. Where all terms fit in the 53 bits of a double, a matrix
    product gives them; greater numbers are subtracted centroid by centroid."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < 2 ** 22:
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (ties: the smaller number), squared distance to it, and the vector's gap. The gap is rounded
    down a little, so that rounding never hides a vector whose gap has closed."""
    squares = squared_distances(vectors, centroids)
    cluster = squares.argmin(axis=1)
    line = np.arange(len(vectors))
    least = squares[line, cluster]
    if len(centroids) == 1:
        return cluster, least, np.full(len(vectors), np.inf)
    distances = np.sqrt(squares.astype(np.float64))
    own = distances[line, cluster]
    distances[line, cluster] = np.inf
    second = distances.min(axis=1)
    return cluster, least, second - own - 1e-12 * (second + own) - 1e-9


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of the usable vectors, their components rounded down to whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    # NULL, NaN and infinite components fail this test, and so do those too great for exact distances.
    small = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < GREATEST, F.lit(False)))
    return (embeddings.where((F.size("embedding") == DIMENSIONS) & small)
            .select("vec_id", whole.cast("array<int>").alias("vector")))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS) -> np.ndarray:
    """The vectors with the least digests of their ids. NULL ids come last; equal ids go by their vectors."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(F.asc_nulls_last(digest), "vector").limit(clusters).select("vector").collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64).reshape(len(rows), DIMENSIONS)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, BLOCK):
        part = batch.slice(at, BLOCK)
        yield part, part.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, DIMENSIONS)


def _into_heaps(centroids: np.ndarray, passed: np.ndarray) -> Callable:
    """Task that assigns vectors and gives each its key: its gap plus what its cluster has added up so far."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors in _blocks(batch):
                cluster, _, gap = nearest(vectors, centroids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("vector"), part.column("cluster"), pa.array(cluster, pa.int32()), pa.array(gap + passed[cluster])],
                    names=["vec_id", "vector", "previous", "cluster", "key"])
    return assign


def _changes(moved: DataFrame, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """What the vectors that changed their cluster add to each cluster's component sums and count. The driver
    receives one row per pair of clusters at most."""
    sums, counts = np.zeros((clusters, DIMENSIONS), dtype=object), np.zeros(clusters, dtype=object)
    rows = (moved.where(~F.col("previous").eqNullSafe(F.col("cluster"))).groupBy("previous", "cluster")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("vector")[i]) for i in range(DIMENSIONS)]).alias("total")).collect())
    for r in rows:
        total = np.array(r["total"], dtype=object)
        sums[r["cluster"]] += total
        counts[r["cluster"]] += r["n"]
        if r["previous"] is not None:
            sums[r["previous"]] -= total
            counts[r["previous"]] -= r["n"]
    return sums, counts


def _reached(passed: np.ndarray) -> Column:
    """Entries whose key the sum of their cluster has reached. The greatest sum bounds the keys to read."""
    return (F.col("key") <= float(passed.max())) & (F.col("key") <= F.lit(passed.tolist())[F.col("cluster")])


def _live(heaps: list[DataFrame], popped: np.ndarray) -> list[DataFrame]:
    """What is left in each heap after the last popping, which the newest heap has not seen yet."""
    return [h.where(F.col("key") > F.lit(popped.tolist())[F.col("cluster")]) for h in heaps[:-1]] + heaps[-1:]


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Assign every usable vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means:
    ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``.

    Usable vectors have 64 components, none NULL, NaN, infinite or 2**19 and more; other rows are left out. All
    arithmetic is exact, so the result does not depend on how the table is partitioned. Repeated rows count each;
    with fewer vectors than ``clusters`` each starts a centroid, and without any the result is empty. Other columns
    are ignored."""
    spark = embeddings.sparkSession
    prepare_tasks(spark, rows=10_000)
    vectors = whole_vectors(embeddings)
    centroids = first_centroids(vectors, clusters)
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    entry = f"vec_id {id_type}, vector array<int>, previous int, cluster int, key double"
    passed = np.zeros(len(centroids))
    popped = vectors.withColumn("cluster", F.lit(None).cast("int"))
    sums, counts = np.zeros(centroids.shape, dtype=object), np.zeros(len(centroids), dtype=object)
    heaps: list[DataFrame] = []
    for _ in range(rounds):
        moved = stored(popped.mapInArrow(_into_heaps(centroids, passed), entry).sortWithinPartitions("cluster", "key"), "heaps")
        more_sums, more_counts = _changes(moved, len(centroids))
        sums, counts = sums + more_sums, counts + more_counts
        before = centroids
        centroids = np.array([s // n if n else c for s, n, c in zip(sums, counts, before)], dtype=np.int64)
        drift = np.sqrt(((centroids - before).astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-12)
        others = np.array([np.delete(drift, c).max(initial=0) for c in range(len(drift))])
        heaps.append(moved)
        live = reduce(DataFrame.unionByName, _live(heaps, passed))
        passed = passed + drift + others
        popped = live.where(_reached(passed)).select("vec_id", "vector", "cluster")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors in _blocks(batch):
                known = part.column("cluster").to_numpy()
                distance = ((vectors - centroids[known]) ** 2).sum(axis=1)
                due = np.flatnonzero(part.column("key").to_numpy() <= passed[known])
                cluster = known.copy()
                if len(due):
                    cluster[due], distance[due], _ = nearest(vectors[due], centroids)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    final = stored(live.select("vec_id", "vector", "cluster", "key").mapInArrow(measure, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
