"""Quality scores by held-out accuracy; clusters and conversation tries by brute force."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.llm import conversation_trie, queries, quality_model, transform_clusters


def made_up_documents(n: int) -> list[tuple]:
    """doc_id, text, quality: plain prose against shouting, symbols and repeats, all made up."""
    rng, rows = random.Random(4), []
    for doc_id in range(n):
        words = ["".join(rng.choices("abcdeiort", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 300))]
        kind = rng.choice(["good", "good", "shout", "symbols", "repeat"])
        text = {"good": " ".join(words), "shout": " ".join(words).upper(), "symbols": "%% ".join(words),
                "repeat": " ".join(words[:2] * len(words))}[kind]
        rows.append((doc_id, text, int(kind == "good")))
    return rows


def test_quality_model_tells_unseen_documents_apart(spark):
    rows = [*made_up_documents(900), (-1, None, 0), (-2, "", None), (-3, "word " * 400_000, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = table.where("doc_id < 600").select("doc_id", F.col("score").alias("quality"))
    model = quality_model.fit_quality(table, labels.union(labels.limit(5)))
    found = {row.doc_id: row.score for row in model.score(table).collect()}
    assert len(found) == len(rows) and all(0 <= score <= 1 for score in found.values())
    assert found[-1] == found[-2] and found[-3] < 0.5
    unseen = [(found[doc_id] >= 0.5) == bool(good) for doc_id, _, good in rows[600:900]]
    assert sum(unseen) > 0.95 * len(unseen)
    assert model.score(table.limit(0)).count() == 0
    blank = quality_model.fit_quality(table, labels.limit(0))
    assert {row.score for row in blank.score(table.limit(3)).collect()} == {0.5}


def test_pairs_explain_what_single_measures_cannot():
    rng = np.random.default_rng(3)
    measures = rng.uniform(size=(3000, 3))
    truth = ((measures[:, 0] > 0.5) ^ (measures[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(measures[:2000], truth[:2000])
    right = (model.probability(measures[2000:]) >= 0.5) == truth[2000:]
    assert right.mean() > 0.9
    model.pairs = {}
    assert ((model.probability(measures[2000:]) >= 0.5) == truth[2000:]).mean() < 0.7


def test_transforms_keep_distances_and_ties():
    rng = np.random.default_rng(5)
    vectors, centroids = rng.integers(-9, 9, (5000, 16)), rng.integers(-9, 9, (12, 16))
    centroids[7] = centroids[3]
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    moved = transform_clusters.transform(vectors)
    assert (moved[:, 0] == vectors.sum(axis=1)).all()
    cluster, distance = transform_clusters.nearest(moved, transform_clusters.transform(centroids))
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_clusters(vectors: dict[int, list], k: int, rounds: int) -> dict[int, tuple]:
    rows = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [rows[i] for i in ids[:k]]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in rows.items()}

    for _ in range(rounds):
        at = assigned()
        for n in range(len(centroids)):
            own = [rows[i] for i in rows if at[i][1] == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    at = assigned()
    return {i: (n, d, sum(e for e, m in at.values() if m == n), sum(e for e, _ in at.values()),
                hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in at.items()}


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(6)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(300, 8)).round(3).tolist())}
    vectors |= {300 + i: vectors[0] for i in range(100)}
    odd = [(900, None), (901, [1.0] * 7), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8),
           (904, [float("inf")] * 8), (905, [1e9] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    found = transform_clusters.cluster_vectors(table, 6, 3, 8)
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == plain_clusters(vectors, 6, 3)
    assert transform_clusters.cluster_vectors(table.limit(0), 6, 3, 8).columns == found.columns
    assert {row.distance for row in transform_clusters.cluster_vectors(table.where("vec_id < 3"), 6, 3, 8).collect()} == {0}
    with pytest.raises(ValueError):
        transform_clusters.cluster_vectors(table, size=12)


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Every node by walking all prefixes; conversations hold (role, text) in order."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def made_up_chats() -> dict[int, list[tuple]]:
    """Made-up chats of few different turns, so that many begin alike; some are equal, some have no turn."""
    rng = random.Random(8)
    return {c: [(rng.choice(["user", ""]), rng.choice(["é", "yes", "", "no " * 40])) for _ in range(rng.randint(0, 7))]
            for c in range(400)}


def as_turns(spark, chats):
    rows = [(c, k, role or None, text or None) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return (spark.createDataFrame([*rows, (None, 0, "user", "x")], "conv_id long, turn int, role string, text string"),
            spark.createDataFrame([(c,) for c in [*chats, 5, None]], "conv_id long"))


def test_trie_equals_a_walk_over_all_prefixes(spark):
    chats = made_up_chats()
    found = queries.conversation_nodes(*as_turns(spark, chats)).collect()
    assert len(found) == len({(row.conv_id, row.depth) for row in found})
    assert {tuple(row) for row in found} == plain_trie(chats)


def test_paths_longer_than_a_block_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK_ROWS", 7)
    monkeypatch.setattr(conversation_trie, "CROWDED_PARENTS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        chats = made_up_chats() | {500: [("user", "é")] * 60, 501: [("user", "é")] * 45 + [("", "end")]}
        assert {tuple(row) for row in queries.conversation_nodes(*as_turns(spark, chats)).collect()} == plain_trie(chats)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_trie_of_nothing_has_no_nodes(spark):
    turns, ids = as_turns(spark, {})
    assert queries.conversation_nodes(turns, ids.limit(0)).count() == 0


def test_slots_are_distinct_and_verified():
    keys = np.random.default_rng(9).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = conversation_trie.SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
