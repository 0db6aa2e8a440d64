"""Toxicity by a classifier chain of linear models.

Categories are predicted one after another. Each link is a logistic
regression on the distinct words of a text and on the probabilities of the
categories before it. For training, those probabilities come from models
that did not see the document (out of fold), as they will when new documents
are scored. Models are fitted on a bounded sample of the labelled documents;
the texts of the sample are prepared, and all documents scored, by Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.scratch import written

# Labelled documents that models are fitted on: those with the smallest hashes of their ids.
SAMPLE_DOCUMENTS = 10_000

# The most frequent words of the sample are features if MIN_DOCUMENTS of it have them.
VOCABULARY = 60_000
MIN_DOCUMENTS = 4

FOLDS = 3
STEPS = 30
PENALTY = 1e-4

# Past steps from which the curvature is estimated.
MEMORY = 10

_WORD = re.compile(r"[^\W_]+")


def distinct_words(text: str | None) -> set[str]:
    """Lower-case runs of letters and digits."""
    return set(_WORD.findall((text or "").lower()))


@dataclass
class Link:
    """A logistic regression on word features and earlier probabilities."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """For documents 0, 1, ...: ``rows`` and ``columns`` list which has which word."""
        margin = np.bincount(rows, self.words[columns], len(earlier)) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_link(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, truth: np.ndarray, size: int) -> Link:
    """Minimise the penalised log loss by L-BFGS; rows whose truth is NaN don't count."""
    known = ~np.isnan(truth)
    target, share = np.nan_to_num(truth), known / max(known.sum(), 1)

    def link_of(weights: np.ndarray) -> Link:
        return Link(weights[:size], weights[size:-1], float(weights[-1]))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        chance = link_of(weights).probability(rows, columns, earlier)
        error = (chance - target) * share
        kept = weights * PENALTY
        kept[-1] = 0
        value = -(share * np.log(np.where(target == 1, chance, 1 - chance) + 1e-15)).sum() + kept @ weights / 2
        return value, np.concatenate([np.bincount(columns, error[rows], size), error @ earlier, [error.sum()]]) + kept

    weights = np.zeros(size + earlier.shape[1] + 1)
    value, slope = loss(weights)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(STEPS):
        way, scales = -slope, []
        for step, turn in reversed(past):
            scales.append((step @ way) / (step @ turn))
            way = way - scales[-1] * turn
        if past:
            way = way * (past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1])
        for (step, turn), scale in zip(past, reversed(scales)):
            way = way + step * (scale - (turn @ way) / (step @ turn))
        length = 1.0 if past else 1 / max(np.abs(slope).sum(), 1e-12)
        while length > 1e-10:
            next_value, next_slope = loss(weights + length * way)
            if next_value <= value + 1e-4 * length * (slope @ way):
                break
            length /= 2
        else:
            break
        step, turn = length * way, next_slope - slope
        weights, value, slope = weights + step, next_value, next_slope
        if step @ turn > 1e-14:
            past = [*past, (step, turn)][-MEMORY:]
    return link_of(weights)


def best_threshold(probability: np.ndarray, truth: np.ndarray) -> float:
    """Midway between the two probabilities where flagging from the upper one on gives the best F1."""
    known = ~np.isnan(truth)
    order = np.argsort(-probability[known], kind="stable")
    chances, hits = probability[known][order], np.cumsum(truth[known][order])
    if not len(order) or not hits[-1]:
        return 1.0
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])
    last = int(f1.argmax())
    return float((chances[last] + (chances[last + 1] if last + 1 < len(chances) else 0)) / 2)


@dataclass
class ToxicityChain:
    """The features, one link per category in order, and the threshold of the last."""

    categories: list[str]
    vocabulary: dict[str, int]
    links: list[Link]
    threshold: float

    def _features(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        found = [[self.vocabulary[w] for w in distinct_words(text) if w in self.vocabulary] for text in texts]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return rows, np.array([k for f in found for k in f], np.int64)

    def score(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Probability of each category (p_<category>), and whether the last one is predicted (flagged).

        One row per input row. A null or empty text has no words and gets the
        probabilities of a text that shows no sign of anything.
        """
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, columns = self._features([text.as_py() for text in batch.column(1)])
                chances = np.zeros((batch.num_rows, 0))
                for link in self.links:
                    chances = np.column_stack([chances, link.probability(rows, columns, chances)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, chances.T), pa.array(chances[:, -1] >= self.threshold)], names)

        names = ["id", *(f"p_{category}" for category in self.categories), "flagged"]
        kinds = [dict(documents.dtypes)[id_column], *["double"] * len(self.categories), "boolean"]
        scored = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            score, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))
        return scored.withColumnRenamed("id", id_column)


def fit_chain(documents: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id",
              text_column: str = "text", *, sample: int = SAMPLE_DOCUMENTS) -> ToxicityChain:
    """Fit a chain on at most ``sample`` labelled documents.

    ``labels`` has id_column and a 0/1 column per category. Null labels are
    left out of that category's model; repeated labels of a document count
    once. Without any labelled document nothing is ever flagged.
    """
    chosen = labels.where(F.col(id_column).isNotNull()).dropDuplicates([id_column]).orderBy(
        F.xxhash64(id_column, F.lit("fit"))).limit(sample).select(
        id_column, *(F.col(c).cast("double").alias(f"is_{c}") for c in categories))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([sorted(distinct_words(t.as_py())) for t in batch.column(0)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([words, *batch.columns[1:]], ["words", *categories])

    labelled = documents.join(F.broadcast(chosen), id_column).select(
        F.col(text_column).alias("text"), *(F.col(f"is_{c}").alias(c) for c in categories))
    rows = written(labelled.mapInArrow(
        prepare, "words array<string>, " + ", ".join(f"`{c}` double" for c in categories)), "labelled")
    frequent = rows.select(F.explode("words").alias("word")).groupBy("word").count().where(
        F.col("count") >= MIN_DOCUMENTS).orderBy(F.desc("count"), "word").limit(VOCABULARY)
    chain = ToxicityChain(categories, {row.word: k for k, row in enumerate(frequent.collect())}, [], 1.0)

    # The sample's word numbers and labels: a bounded table.
    examples = rows.toArrow()
    words = examples["words"].to_pylist()
    owners = np.repeat(np.arange(len(words)), [len(own) for own in words])
    numbers = np.array([chain.vocabulary.get(word, -1) for own in words for word in own], np.int64)
    owners, numbers = owners[numbers >= 0], numbers[numbers >= 0]
    fold = np.random.default_rng(5).integers(0, FOLDS, examples.num_rows)
    earlier, size = np.zeros((examples.num_rows, 0)), len(chain.vocabulary)
    for category in categories:
        truth = examples[category].to_numpy().astype(float)
        chain.links.append(fit_link(owners, numbers, earlier, truth, size))
        held_out = np.zeros(examples.num_rows)
        for k in range(FOLDS):
            model = fit_link(owners, numbers, earlier, np.where(fold == k, np.nan, truth), size)
            held_out[fold == k] = model.probability(owners, numbers, earlier)[fold == k]
        earlier = np.column_stack([earlier, held_out])
        chain.threshold = best_threshold(held_out, truth)
    return chain
