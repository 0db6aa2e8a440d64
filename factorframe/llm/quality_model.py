"""Document quality by an additive model with pairwise interactions.

A text is measured by a dozen numbers. Each number has a lookup table over
its bins, and so has each of the pairs that interact most; a document's score
is the sum of its table entries, turned into a probability. The tables are
learned by cyclic boosting: shallow trees are fitted to what is still
unexplained, one number after another, round after round, and their leaves
are added to the tables. Every effect can so be read off its table.

Models are fitted on a bounded sample of the labelled documents, which Spark
measures; all documents are scored by Spark.
"""

from __future__ import annotations

import itertools
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that the model is fitted on: those with the smallest hashes of their ids.
SAMPLE_DOCUMENTS = 20_000

BINS = 64
PAIR_BINS = 12
PAIRS = 10
ROUNDS = 150
RATE = 0.1

# Weight that a leaf needs, and by which its value is shrunk towards 0.
LEAF_WEIGHT = 2.0
SHRINKAGE = 1.0

_PUNCTUATION = ".,;:?'\"()-"
_CLASSES = (string.ascii_uppercase, string.ascii_lowercase, string.digits, " ", "\n", _PUNCTUATION,
            "".join(set(string.punctuation) - set(_PUNCTUATION)), "".join(map(chr, range(128, 256))))
_CLASS_OF_BYTE = np.array([[chr(b) in own for own in _CLASSES] for b in range(256)], float)

# Bytes whose classes are counted at once.
_SLICE = 1 << 20

MEASURES = ("words", "upper", "lower", "digits", "spaces", "newlines", "punctuation", "symbols", "non_ascii",
            "word_length", "distinct_words", "commonest_word", "distinct_lines")


def measure(text: str | None) -> list[float]:
    """The numbers named in MEASURES: a logarithm of the length, then shares and means.

    A null text counts as empty, and an empty one has 0 throughout.
    """
    if not text:
        return [0.0] * len(MEASURES)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = sum(np.bincount(data[at:at + _SLICE], minlength=256) for at in range(0, len(data), _SLICE))
    words, lines = text.split(), text.split("\n")
    repeats, n = Counter(words), max(len(words), 1)
    return [float(np.log1p(len(words))), *(counts @ _CLASS_OF_BYTE / len(data)).tolist(),
            sum(map(len, words)) / n, len(repeats) / n, max(repeats.values(), default=0) / n,
            len(set(lines)) / len(lines)]


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Where to cut a row of bins in two, and what the cut gains; (0, 0) if no cut helps."""
    left, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right, v = slope.sum() - left, weight.sum() - w
    gain = left**2 / (w + SHRINKAGE) + right**2 / (v + SHRINKAGE) - slope.sum()**2 / (weight.sum() + SHRINKAGE)
    gain = np.where((w >= LEAF_WEIGHT) & (v >= LEAF_WEIGHT), gain, 0.0)
    best = int(gain.argmax()) if len(gain) else 0
    return (float(gain[best]), best + 1) if len(gain) and gain[best] > 1e-9 else (0.0, 0)


def _leaf(slope: np.ndarray, weight: np.ndarray) -> float:
    return float(slope.sum() / (weight.sum() + SHRINKAGE))


def tree_over_bins(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value of each bin by a tree of at most 2**depth leaves."""
    cut = _best_cut(slope, weight)[1] if depth else 0
    if not cut:
        return np.full(len(slope), _leaf(slope, weight))
    return np.concatenate([tree_over_bins(slope[:cut], weight[:cut], depth - 1),
                           tree_over_bins(slope[cut:], weight[cut:], depth - 1)])


def tree_over_pairs(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Value of each cell by the better tree that cuts one axis, then each half along the other; its gain first."""
    found = (-1.0, np.zeros(slope.shape))
    for turned in (False, True):
        g, h = (slope.T, weight.T) if turned else (slope, weight)
        for cut in range(1, len(g)):
            gain, values = 0.0, np.zeros(g.shape)
            for half in (slice(None, cut), slice(cut, None)):
                across, own = g[half].sum(axis=0), h[half].sum(axis=0)
                values[half] = tree_over_bins(across, own, 1)
                gain += float((values[half][0] * across).sum())
            if gain > found[0] + 1e-12:
                found = (gain, values.T if turned else values)
    return found


@dataclass
class AdditiveModel:
    """Bin edges of each measure, and the tables whose entries add up to the log odds."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def probability(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        margin = np.full(len(measures), self.start)
        for column, edges, table in zip(measures.T, self.edges, self.tables):
            margin += table[np.searchsorted(edges, column, "right")]
        for (a, b), table in self.pairs.items():
            margin += table[np.searchsorted(self.pair_edges[a], measures[:, a], "right"),
                            np.searchsorted(self.pair_edges[b], measures[:, b], "right")]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def score(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Each row's id and ``score``, the probability of label 1.

        One row per input row; texts are read whole, and null and empty ones
        are scored alike. An empty table gives no rows.
        """
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.array([measure(text.as_py()) for text in batch.column(1)]).reshape(-1, len(MEASURES))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(self.probability(rows))], ["id", "score"])

        rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_column)


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)


def fit(measures: np.ndarray, truth: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of measures and their 0/1 labels.

    Without rows every document scores 0.5. The single measures are learned
    first; then the pairs that explain most of what is left.
    """
    start = float(np.log((truth.sum() + 0.5) / (len(truth) - truth.sum() + 0.5)))
    model = AdditiveModel(start, [_edges(column, BINS) for column in measures.T], [],
                          [_edges(column, PAIR_BINS) for column in measures.T])
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    margin = np.full(len(truth), start)

    def boost(places: list[np.ndarray], tables: list[np.ndarray], grow: Callable) -> None:
        for place, table in itertools.chain.from_iterable(itertools.repeat(list(zip(places, tables)), ROUNDS)):
            slope, weight = _unexplained(place, table.shape, margin, truth)
            step = RATE * grow(slope, weight)
            table += step
            margin[:] += step.ravel()[place]

    places = [np.searchsorted(edges, column, "right") for edges, column in zip(model.edges, measures.T)]
    boost(places, model.tables, tree_over_bins)
    coarse = [np.searchsorted(edges, column, "right") for edges, column in zip(model.pair_edges, measures.T)]
    gains = {}
    for a, b in itertools.combinations(range(len(coarse)), 2):
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        place = coarse[a] * shape[1] + coarse[b]
        gains[a, b] = tree_over_pairs(*_unexplained(place, shape, margin, truth))[0], place, shape
    chosen = sorted(gains, key=lambda pair: (-gains[pair][0], pair))[:PAIRS]
    model.pairs = {pair: np.zeros(gains[pair][2]) for pair in chosen}
    boost([gains[pair][1] for pair in chosen], list(model.pairs.values()), lambda g, h: tree_over_pairs(g, h)[1])
    return model


def _unexplained(place: np.ndarray, shape: tuple[int, ...], margin: np.ndarray,
                 truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log loss, added up by table entry."""
    chance, size = 1 / (1 + np.exp(-margin)), int(np.prod(shape))
    return (np.bincount(place, truth - chance, size).reshape(shape),
            np.bincount(place, chance * (1 - chance), size).reshape(shape))


def fit_quality(documents: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
                text_column: str = "text", *, sample: int = SAMPLE_DOCUMENTS) -> AdditiveModel:
    """Fit a model on at most ``sample`` labelled documents.

    Null labels and ids don't count, and repeated labels of a document count
    once. Only the text is used, whatever other columns there are.
    """
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(
        F.col(id_column).alias("id")).agg(F.max(F.col(label_column).cast("double")).alias("label")).orderBy(
        F.xxhash64("id", F.lit("quality"))).limit(sample)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([measure(text.as_py()) for text in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, batch.column(2)], ["id", "measures", "label"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").mapInArrow(
        prepare, f"id {dict(texts.dtypes)['id']}, measures array<double>, label double").toArrow().sort_by("id")
    return fit(np.array(rows["measures"].to_pylist(), float).reshape(-1, len(MEASURES)), rows["label"].to_numpy())
