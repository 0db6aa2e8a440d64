"""Nearest neighbours of many query vectors through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under the
leaf that greedy descent leads to. A query visits leaves best bin first: a
priority queue holds tree nodes by the distance of their centres, and the
nearest is opened next. How many leaves to visit is calibrated: a sample of
queries is answered by brute force over the whole table, and visits widen
until the leaves seen hold the wanted share of the true neighbours.

Leaves of any size are searched in blocks, against their queries in chunks,
so neither a crowded leaf nor a popular one becomes one large task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.llm.scratch import written

# Vectors that the tree is fitted on, and those of them below which a node is a leaf.
SAMPLE_VECTORS = 20_000
LEAF_SAMPLE = 64
BRANCHES = 8
KMEANS_ROUNDS = 8

# Queries answered by brute force for calibration, and the recall to reach on them.
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.96

# Vectors in a block, and queries in a chunk, that one group compares.
BLOCK_VECTORS = 8192
CHUNK_QUERIES = 2048


@dataclass
class Tree:
    """Nodes with their centres; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def descend(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.zeros(len(vectors), np.int64)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            rows = np.flatnonzero(at == node)
            if self.children[node] and len(rows):
                own = np.array(self.children[node])
                at[rows] = own[_nearest(vectors[rows], np.stack([self.centres[k] for k in own]))]
                open_nodes += self.children[node]
        return at

    def visits(self, vector: np.ndarray, most: int, sizes: dict[int, int] | None = None, wanted: int = 0) -> list[int]:
        """The first ``most`` leaves, best bin first, and further ones until they hold ``wanted`` vectors.

        ``sizes`` has the number of vectors filed under each leaf.
        """
        queue, leaves, held = [(0.0, 0)], [], 0
        while queue and (len(leaves) < most or held < wanted):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                leaves.append(node)
                held += (sizes or {}).get(node, 0)
            for child in self.children[node]:
                heapq.heappush(queue, (float(((vector - self.centres[child]) ** 2).sum()), child))
        return leaves


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit_tree(sample: np.ndarray) -> Tree:
    """Split the sample by k-means, and its parts again, down to LEAF_SAMPLE vectors."""
    tree, random = Tree(), np.random.default_rng(11)

    def grow(vectors: np.ndarray) -> int:
        node = len(tree.centres)
        tree.centres.append(vectors.mean(axis=0) if len(vectors) else np.zeros(sample.shape[1]))
        tree.children.append([])
        if len(vectors) > LEAF_SAMPLE:
            centres = vectors[random.choice(len(vectors), BRANCHES, replace=False)]
            for _ in range(KMEANS_ROUNDS):
                part = _nearest(vectors, centres)
                centres = np.stack([vectors[part == k].mean(axis=0) if (part == k).any() else centres[k]
                                    for k in range(BRANCHES)])
            part = _nearest(vectors, centres)
            if len(np.unique(part)) > 1:
                tree.children[node] = [grow(vectors[part == k]) for k in np.unique(part)]
        return node

    grow(sample)
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _closest(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int):
    """Rows of the k nearest other vectors with their distances, ties to smaller ids."""
    distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    distances[ids == query_id] = np.inf
    last = np.partition(distances, min(k, len(ids)) - 1)[min(k, len(ids)) - 1]
    near = np.flatnonzero((distances <= last) & np.isfinite(distances))
    near = near[np.lexsort((ids[near], distances[near]))][:k]
    return near, distances[near]


def _found(rows: list[tuple]) -> pa.Table:
    """rows: (query_id, vec_ids, scores, leaves)."""
    query, ids, scores, leaves = [np.concatenate(x) if rows else np.zeros(0) for x in (
        [np.full(len(r[1]), r[0]) for r in rows], *([r[k] for r in rows] for k in (1, 2, 3)))]
    return pa.table({"query_id": pa.array(query, pa.int64(), from_pandas=True), "vec_id": pa.array(ids, pa.int64()),
                     "score": pa.array(scores, pa.float64()), "leaf": pa.array(leaves, pa.int64())})


_FOUND = "query_id long, vec_id long, score double, leaf long"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _calibrated_visits(index: DataFrame, tree: Tree, k: int, target: float) -> int:
    """The fewest leaf visits that find the target share of the true neighbours of sampled queries."""
    sample = index.orderBy(F.xxhash64("vec_id", F.lit("calibration"))).limit(CALIBRATION_QUERIES).collect()
    queries = [(row.vec_id, np.array(row.vector, np.float64)) for row in sample]

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, vectors, leaves = batch.column(0).to_numpy(), _matrix(batch.column(1)), batch.column(2).to_numpy()
                rows = []
                for query_id, query in queries:
                    near, scores = _closest(ids, vectors, query_id, query, k)
                    rows.append((query_id, ids[near], scores, leaves[near]))
                yield from _found(rows).to_batches()

    true = _ranked(index.select("vec_id", "vector", "leaf").mapInArrow(brute_force, _FOUND), k).collect()
    place = {query_id: {leaf: n for n, leaf in enumerate(tree.visits(query, len(tree.centres)), 1)}
             for query_id, query in queries}
    needed = sorted(place[row.query_id][row.leaf] for row in true)
    return needed[min(len(needed) - 1, int(target * len(needed)))] if needed else 1


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_column: str = "vec_id",
                       vector_column: str = "embedding", *, k: int = 10,
                       recall: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest other rows (Euclidean) of every row for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the distance in double
    precision; ties go to the smaller id. Null and all-zero vectors, those
    with a null or non-finite component or of another length than most, and
    rows with a null id take no part. Repeated rows count once. If there are
    fewer than k other rows, all are returned; an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).dropDuplicates(["vec_id"])
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == length.n)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"]
    tree = fit_tree(_matrix(sample.combine_chunks()))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(tree.descend(_matrix(batch.column(1))))],
                    ["vec_id", "vector", "is_query", "leaf"])

    index = written(rows.mapInArrow(file, "vec_id long, vector array<double>, is_query boolean, leaf long"
                                    if dict(rows.dtypes)["vector"] == "array<double>" else
                                    "vec_id long, vector array<float>, is_query boolean, leaf long"), "vectors")
    most = _calibrated_visits(index, tree, k, recall)
    # One number for each leaf. A query's own vector is no neighbour.
    filed, wanted = {row.leaf: row["count"] for row in index.groupBy("leaf").count().collect()}, k + 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [tree.visits(query, most, filed, wanted) for query in _matrix(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(leaves, pa.list_(pa.int64()))],
                                                 ["query_id", "leaves"])

    visits = written(index.where("is_query").select("vec_id", "vector").mapInArrow(
        visit, "query_id long, leaves array<long>").select("query_id", F.explode("leaves").alias("leaf")), "visits")
    # One row for each leaf, of which there are fewer than sampled vectors.
    sizes = index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")).join(
        visits.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK_QUERIES).alias("chunks")), "leaf")
    blocks = index.select("vec_id", "vector", "leaf").join(F.broadcast(sizes), "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), "vec_id", "vector")
    asked = visits.join(index.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id").join(
        F.broadcast(sizes), "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("query_id"), "chunks").alias("chunk"), "query_id", "query")

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and queries.num_rows:
            ids = candidates["vec_id"].to_numpy()
            matrix = _matrix(candidates["vector"].combine_chunks())
            asking = zip(queries["query_id"].to_pylist(), _matrix(queries["query"].combine_chunks()))
            for query_id, query in asking:
                near, scores = _closest(ids, matrix, query_id, query, k)
                found.append((query_id, ids[near], scores, np.zeros(len(near), np.int64)))
        return _found(found)

    group = ["leaf", "block", "chunk"]
    found = blocks.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(compare, _FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
