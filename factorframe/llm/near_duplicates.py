"""Near-duplicate documents by an LSH forest of MinHash signatures.

Each document's set of word shingles gets TREES signatures of LEVELS 16-bit
hashes. A tree is the list of all documents sorted by one signature, so
documents that share a long prefix stand together. A run is all documents of
a tree that share MIN_LEVELS hashes or more, and a region is at most
REGION_SIZE neighbours of a run: the denser the documents, the deeper the
prefix that a region's members have in common. The shortest prefix has 64 bits,
so unrelated documents share none, however many there are, and only documents
in a run of several have their shingles stored.

Documents with equal sets form a class, which the smallest id represents.
First, each region gives the links of its maximum spanning tree, by the share
of equal places in whole signatures. Then, where a run still holds documents
of several components, all its pairs across components are compared, so no
link depends on the choice of a tree or region. A run of one region compares
those whose signatures are alike. A longer one is dealt into blocks, and each
two blocks that are not of one component are compared in a task of their own:
an original links with thousands of copies that are not alike among
themselves. Every link is confirmed on the full shingle sets.

At similarity 0.8, two documents share the shortest prefix in no tree with
probability (1 - 0.8**4)**24, about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.components import connected_components
from factorframe.llm.scratch import written
from factorframe.llm.words import WordHashes, shingle_set, split_words

TREES = 24
LEVELS = 8
MIN_LEVELS = 4
REGION_SIZE = 40

# Candidates whose signatures agree in a smaller share of places than the
# threshold less this margin (four standard deviations) are not compared.
SIGNATURE_MARGIN = 0.115

# Rows of a tree that a task holds at once; a longer run of neighbours has several regions.
TREE_ROWS = 500_000

# Most documents and, but for the last one's, most shingles in a block of a long run.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1 << 20

_BINS = TREES * LEVELS
_PROBES = np.random.default_rng(7).integers(0, _BINS, (256, _BINS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """A 16-bit hash for each of the TREES * LEVELS bins of a sorted shingle set.

    A bin keeps the smallest hash of its range; an empty one borrows from the
    first filled bin of its own fixed random sequence.
    """
    edges = (np.arange(_BINS + 1, dtype=object) * 2**64 // _BINS)[:-1].astype(np.uint64)
    first = np.searchsorted(shingles, edges)
    filled = first < np.append(first[1:], len(shingles))
    values = np.zeros(_BINS, np.uint16)
    values[filled] = shingles[first[filled]].astype(np.uint16)
    empty = np.flatnonzero(~filled)
    for probe in _PROBES:
        if not len(empty):
            break
        source = probe[empty]
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty = empty[~found]
    return values


def _sketches(shingle_words: int, lower: bool):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            ids, counts, marks, signatures = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(table.of(split_words(text.as_py(), lower)), shingle_words)
                ids.append(doc_id)
                counts.append(len(shingles))
                marks.append(np.array([shingles.sum(), (shingles * (shingles >> np.uint64(7))).sum()],
                                      np.uint64).tobytes() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(signatures, pa.binary())], ["id", "n_shingles", "set_mark", "signature"])

    return sketch


def _shingle_sets(shingle_words: int, lower: bool):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            shingles = [shingle_set(table.of(split_words(text.as_py(), lower)), shingle_words).tobytes()
                        for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shingles, pa.binary())], ["id", "shingles"])

    return sets


def _whole_runs(batches: Iterator[pa.RecordBatch], starts, limit: int) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches, cut where a run starts or after ``limit`` rows."""
    held = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        held = columns if held is None else [np.concatenate(both) for both in zip(held, columns)]
        last = np.flatnonzero(starts(held))[-1:]
        end = int(last[0]) if len(last) and last[0] else len(held[0]) if len(held[0]) >= limit else 0
        if end:
            yield [column[:end] for column in held]
            held = [column[end:] for column in held]
    if held is not None and len(held[0]):
        yield held


def _prefix_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Rows that share fewer than MIN_LEVELS hashes with the row before."""
    return _new_key(columns, 2)


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    region = TaskContext.get().partitionId() << 40
    for columns in _whole_runs(batches, _prefix_starts, TREE_ROWS):
        starts = _prefix_starts(columns)
        firsts = np.flatnonzero(starts)
        lengths = np.diff(np.append(firsts, len(starts)))
        place = np.arange(len(starts)) - np.repeat(firsts, lengths)
        number = np.cumsum(place % REGION_SIZE == 0)
        several = np.repeat(lengths > 1, lengths)
        several[[0, -1]] = True  # Their runs may go on in another task.
        run = columns[1] ^ (columns[0].astype(np.int64) << 58)
        yield pa.RecordBatch.from_arrays(
            [pa.array(run[several], pa.int64()), pa.array(region + number[several], pa.int64()),
             pa.array(columns[3][several], pa.int64())], ["run", "region", "id"])
        region += len(starts)


def _regions(classes: DataFrame) -> DataFrame:
    """(run, region, id) of every document that shares a run with another, and of a few that don't."""
    def hashes(level: int, levels: int):
        return F.conv(F.hex(F.substring("signature", 1 + 2 * level, 2 * levels)), 16, -10).cast("long")

    keys = [F.struct(hashes(first, MIN_LEVELS).alias("prefix"),
                     hashes(first + MIN_LEVELS, LEVELS - MIN_LEVELS).alias("deeper"))
            for first in range(0, _BINS, LEVELS)]
    trees = classes.select(F.posexplode(F.array(*keys)).alias("tree", "key"), "id").select("tree", "key.*", "id")
    order = ["tree", "prefix", "deeper", "id"]
    return trees.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _cut_regions, "run long, region long, id long")


def _spanning_tree(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of the maximum spanning tree of a full matrix of likeness."""
    size = len(alike)
    best, origin = alike[0].copy(), np.zeros(size, np.int64)
    best[0] = -1
    left, right = np.zeros(size - 1, np.int64), np.zeros(size - 1, np.int64)
    reached = np.arange(size) == 0
    for k in range(size - 1):
        node = int(best.argmax())
        left[k], right[k] = origin[node], node
        reached[node] = True
        closer = (alike[node] > best) & ~reached
        best[closer], origin[closer] = alike[node][closer], node
        best[node] = -1
    return left, right


def _candidates(least: float, across: bool):
    """Pairs of a region whose signatures agree in at least that share of places.

    Those of its spanning tree, or all ``across`` components.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _whole_runs(batches, _new_key, TREE_ROWS):
            ids, components = columns[1], columns[2]
            signatures = np.frombuffer(b"".join(columns[3]), np.uint16).reshape(-1, _BINS)
            edges = np.append(np.flatnonzero(_new_key(columns)), len(ids))
            found = []
            for start, end in zip(edges[:-1], edges[1:]):
                own = signatures[start:end]
                alike = (own[:, None] == own[None]).mean(axis=2)
                if across:
                    part = components[start:end]
                    left, right = np.nonzero(np.triu((part[:, None] != part[None]) & (alike >= least)))
                else:
                    left, right = _spanning_tree(alike)
                    close = alike[left, right] >= least
                    left, right = left[close], right[close]
                found.append(np.stack([ids[start + left], ids[start + right]]))
            both = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(both[0], pa.int64()), pa.array(both[1], pa.int64())], ["a", "b"])

    return pairs


def _confirmed(percent: int):
    """Keep pairs with 100 * intersection >= percent * union of the full sets."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return check


def _new_key(columns: list[np.ndarray], keys: int = 1) -> np.ndarray:
    """Rows that differ from the row before in one of the first columns."""
    changed = np.any([column[1:] != column[:-1] for column in columns[:keys]], axis=0)
    return np.append(True, changed)[:len(columns[0])]


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 40
    for columns in _whole_runs(batches, _new_key, TREE_ROWS):
        starts = _new_key(columns)
        weights = np.maximum(columns[3], BLOCK_SHINGLES // BLOCK_ROWS)
        before = np.cumsum(weights) - weights
        firsts = np.flatnonzero(starts)
        before -= np.repeat(before[firsts], np.diff(np.append(firsts, len(starts))))
        number = np.cumsum(starts | _new_key([before // BLOCK_SHINGLES]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (columns[0], block + number, *columns[1:3])],
            ["run", "block", "component", "id"])
        block += len(starts)


def _in_common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set on the left with each on the right."""
    if left is right:
        shared, counts = np.unique(np.concatenate(left), return_counts=True)
        shared = shared[counts > 1]
    else:
        shared = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(own) for own in sets])
        place = np.searchsorted(shared, values)
        found = np.flatnonzero(np.append(shared, 0)[place] == values)
        found = found[place[found] < len(shared)]
        found = found[np.argsort(place[found], kind="stable")]
        return rows[found], place[found]

    def marks(size: int, rows: np.ndarray, place: np.ndarray, at: int, width: int) -> np.ndarray:
        low, high = np.searchsorted(place, [at, at + width])
        table = np.zeros((size, width), np.float32)
        table[rows[low:high], place[low:high] - at] = 1
        return table

    common = np.zeros((len(left), len(right)), np.int64)
    own, other = places(left), places(right)
    for at in range(0, len(shared), 4096):
        width = min(4096, len(shared) - at)
        common += (marks(len(left), *own, at, width) @ marks(len(right), *other, at, width).T).astype(np.int64)
    return common


def _joining(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[int]]:
    """Of the close pairs, as few as join all components that they join."""
    names, numbers = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, joined = numbers[:len(left)], numbers[len(left):], np.arange(len(names))
    rows, others = [], []
    for row in np.flatnonzero(close.any(axis=1)):
        near = np.flatnonzero(close[row])
        found, first = np.unique(joined[right[near]], return_index=True)
        own = joined[left[row]]
        new = near[first[found != own]]
        if len(new):
            rows += [row] * len(new)
            others += new.tolist()
            joined[np.isin(joined, found)] = own
    return rows, others


def _block_links(percent: int):
    """Links across components between the two blocks of each pair, by their full sets."""

    def new_pair(columns: list[np.ndarray]) -> np.ndarray:
        return _new_key(columns, 2)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _whole_runs(batches, new_pair, TREE_ROWS):
            edges = np.append(np.flatnonzero(new_pair(columns)), len(columns[0]))
            for start, end in zip(edges[:-1], edges[1:]):
                first, second, block, ids, components, packed = (column[start:end] for column in columns)
                sets = [np.frombuffer(own, np.uint64) for own in packed]
                cut = int(np.searchsorted(block, first[0], "right"))
                one, other = slice(0, cut), slice(0 if first[0] == second[0] else cut, None)
                left = sets[one]
                right = left if first[0] == second[0] else sets[other]
                if not left or not right:
                    continue
                common = _in_common(left, right)
                sizes = np.array([len(own) for own in sets])
                close = 100 * common >= percent * (sizes[one][:, None] + sizes[other][None] - common)
                close &= components[one][:, None] != components[other][None]
                rows, others = _joining(close, components[one], components[other])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[one][rows], pa.int64()), pa.array(ids[other][others], pa.int64())], ["a", "b"])

    return links


def _links_of_long_runs(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links across components in runs of several regions, given as (run, component, id, n_shingles)."""
    blocks = written(placed.select("run", "component", "id", "n_shingles").repartitionByRange(
        "run", "component", "id").sortWithinPartitions("run", "component", "id").mapInArrow(
        _cut_blocks, "run long, block long, component long, id long"), "blocks")
    spans = blocks.groupBy("run", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    pairs = spans.toDF("run", "first", "low", "high").join(spans.toDF("run", "second", "low_2", "high_2"), "run").where(
        "first <= second and least(low, low_2) < greatest(high, high_2)")
    dealt = pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    compared = dealt.join(blocks, "block").join(sets, "id").select(
        "first", "second", "block", "id", "component", "shingles")
    return written(compared.repartition("first", "second").sortWithinPartitions("first", "second", "block").mapInArrow(
        _block_links(percent), "a long, b long").distinct(), "links")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    left, right = (table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")) for end in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", f"{column}_a", f"{column}_b")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                    shingle_words: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: (id_column, n_shingles, component_id,
    kept). ``component_id`` is the smallest id that links lead to, the row's
    own included, and ``kept`` marks the row with that id. A text with fewer
    words than a shingle is one shingle; null, empty or blank texts have none
    and link with nothing. Repeated rows with one id share its component. A
    row with a null id belongs to no component and is kept. Other columns are
    ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = written(texts.mapInArrow(_sketches(shingle_words, lower),
                                        "id long, n_shingles long, set_mark binary, signature binary"), "sketches")
    usable = sketches.where("id is not null and set_mark is not null")
    leaders = written(usable.groupBy("set_mark").agg(F.min("id").alias("class_id"),
                                                     F.min_by("signature", "id").alias("signature"),
                                                     F.min("n_shingles").alias("n_shingles")), "classes")
    classes = leaders.select(F.col("class_id").alias("id"), "signature", "n_shingles").dropDuplicates(["id"])
    regions = written(_regions(classes), "regions")

    members = regions.select("id").distinct()
    sets = written(texts.join(members, "id", "left_semi").mapInArrow(
        _shingle_sets(shingle_words, lower), "id long, shingles binary"), "shingles").dropDuplicates(["id"])

    def links(placed: DataFrame, across: bool) -> DataFrame:
        pairs = placed.join(classes, "id").select("region", "id", "component", "signature").repartition(
            "region").sortWithinPartitions("region").mapInArrow(
            _candidates(percent / 100 - SIGNATURE_MARGIN, across), "a long, b long").distinct()
        return written(_with_both(pairs, sets, "shingles").mapInArrow(_confirmed(percent), "a long, b long"), "links")

    near = links(regions.withColumn("component", F.col("id")), across=False)
    grown = written(connected_components(near), "components")
    placed = regions.join(grown, F.col("id") == F.col("node"), "left").select(
        "run", "region", "id", F.coalesce("component", "id").alias("component"))
    several = placed.groupBy("run").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        (F.min("region") < F.max("region")).alias("long")).where("low < high").select("run", "long")
    apart = written(placed.join(several, "run"), "runs")
    more = links(apart.where("not long"), across=True).union(
        _links_of_long_runs(apart.where("long").join(classes, "id"), sets, percent))
    components = connected_components(grown.toDF("a", "b").union(more))

    classed = sketches.join(leaders.select("set_mark", "class_id"), "set_mark", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "class_id", "id"))
    return classed.join(components, F.col("class_id") == F.col("node"), "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
