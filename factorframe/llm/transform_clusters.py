"""K-means on integer vectors, searched through their Walsh-Hadamard transforms.

Vectors and centroids are turned into integers and transformed exactly, by
additions alone. Squared distances between transforms are those between the
vectors times a constant, and a few coarse coefficients often tell most of
them: differences are added up coarse to fine, and a centroid is given up as
soon as its sum alone exceeds the full distance of another. Those left are
compared on all coefficients, so the nearest one found is exact, ties included.

Only centroids and their sums pass through Spark's driver, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.scratch import written

# Coefficients that are compared before each look at which centroids are left.
STEPS = (4, 8, 16, 32)

# Beyond this size of a scaled component, squared distances would not fit into 64 bits.
LARGEST = 2**24

# Vectors compared at once.
_ROWS = 4096


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row of integers, coefficients with fewer sign changes first.

    The length of rows must be a power of two.
    """
    size = rows.shape[1]
    out, width = rows.astype(np.int64), 1
    while width < size:
        pairs = out.reshape(len(rows), -1, 2, width)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        width *= 2
    return out.reshape(len(rows), size)[:, _coarse_to_fine(size)]


def _coarse_to_fine(size: int) -> np.ndarray:
    """Order of the coefficients by the sign changes of what they measure."""
    signs = np.ones((1, 1), np.int8)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each transformed vector's nearest transformed centroid, and their squared distance.

    Ties go to the smaller number.
    """
    size, found = vectors.shape[1], [np.zeros(0, np.int64)] * 2
    parts = []
    for at in range(0, len(vectors), _ROWS):
        own = vectors[at:at + _ROWS]
        # Pairs of a vector and a centroid that may still be its nearest, and their sums so far.
        row, centre = (x.ravel() for x in np.indices((len(own), len(centroids))))
        sums, done = np.zeros(len(row), np.int64), 0
        for step in [s for s in STEPS if s < size]:
            sums += ((own[row, done:step] - centroids[centre, done:step]) ** 2).sum(axis=1)
            done = step
            least = np.full(len(own), np.iinfo(np.int64).max)
            np.minimum.at(least, row, sums)
            first = np.full(len(own), len(centroids))
            ahead = sums == least[row]
            np.minimum.at(first, row[ahead], centre[ahead])
            full = ((own - centroids[first]) ** 2).sum(axis=1)
            left = sums <= full[row]
            row, centre, sums = row[left], centre[left], sums[left]
        sums += ((own[row, done:] - centroids[centre, done:]) ** 2).sum(axis=1)
        order = np.lexsort((centre, sums, row))
        order = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
        parts.append((centre[order], sums[order] // size))
    return tuple(map(np.concatenate, zip(*parts))) if parts else tuple(found)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _fingerprint(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, *,
                    seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every vector of ``size`` components to one of ``clusters`` centroids.

    Components x become floor(scale * x). The first centroids are the vectors
    whose ids, after ``seed`` and a colon, have the smallest SHA-256; a null id
    is never one of them. Each round assigns all vectors and moves each
    centroid to the mean of its vectors, rounded down; one without vectors
    stays. Then vectors are assigned once more.

    Returns the id, cluster, distance (squared), cluster_inertia and inertia
    (sums of distances over the cluster and over all) and centroid_sha256
    (of the centroid's components in decimal, joined by commas). Vectors of
    another length, with a null or non-finite component, or with one whose
    integer is 2**24 or more in size, are left out. Repeated rows are each
    assigned. Without vectors there are no rows; with fewer than ``clusters``,
    as many clusters as vectors.
    """
    if size < 1 or size & (size - 1):
        raise ValueError(f"size must be a power of two, got {size}")
    scaled = F.transform(vector_column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("int"))
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) * scale < LARGEST))
    rows = written(vectors.where((F.size(vector_column) == size) & usable).select(
        F.col(id_column).alias("id"), scaled.alias("vector")), "integer-vectors")
    spark, id_type = vectors.sparkSession, dict(rows.dtypes)["id"]

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where(F.col("id").isNotNull()).select(hashed.alias("hash"), "vector").orderBy(
        "hash", "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], f"`{id_column}` {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")

    for _ in range(rounds):
        for row in _sums(rows, centroids).collect():
            centroids[row.cluster] = [int(total) // row.n for total in row.sums]

    targets = transform(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(transform(_matrix(batch.column(1))), targets)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    assigned = written(rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(
        F.sum("distance").alias("total")).collect()}
    totals = spark.createDataFrame(
        [(k, total, sum(inertia.values()), _fingerprint(centroids[k])) for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _sums(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Number of vectors nearest to each centroid, and their sums by component; each task adds up its own first."""
    targets, size = transform(centroids), centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(targets), size), np.int64), np.zeros(len(targets), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1)).astype(np.int64)
                cluster, _ = nearest(transform(vectors), targets)
                np.add.at(sums, cluster, vectors)
                counts += np.bincount(cluster, minlength=len(targets))
        own = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(counts[own]),
                                          pa.array(sums[own].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = rows.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(size)]).alias("sums"))
