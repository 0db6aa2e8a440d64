"""Passages that repeat across documents, found by seeding and extending.

A passage repeats when a run of at least ``min_words`` words also stands in a
document with a smaller id. Seeds are winnowed: of all SEED_WORDS-word
phrases within ``min_words`` consecutive words, the one with the smallest
hash. Two documents that share a run of that length share its seed, so

1. documents are joined on their seeds, and a seed of one document is dropped;
2. each shared seed is extended to both sides: every run of ``min_words``
   words around it is looked up among the runs of the other documents;
3. matching runs that overlap or touch merge into maximal passages.

Seeds and runs travel as packed arrays, dealt out by hash, and so do the
answers on their way back to groups of documents. Before that, each
task settles what its own documents already answer: a seed found in several
of them is shared, and only the first document with a run has to ask about
it. So however many documents share a passage, each task sends it once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.scratch import written
from factorframe.llm.words import WordHashes, phrase_hashes, split_words

SEED_WORDS = 5

# Characters of text whose seeds or runs are compared in one group.
GROUP_CHARS = 48_000_000

_PACKED = "part int, settled boolean, keys binary, ids binary, places binary, marks binary"
# Documents are told by marks, half as long as keys, which of their seeds are shared. Where another seed
# has the same mark, a few more runs are looked up.
_KINDS = {"keys": np.uint64, "ids": np.int64, "places": np.int32, "marks": np.uint32}
_PACKS = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("keys", pa.binary()), ("ids", pa.binary()),
                    ("places", pa.binary()), ("marks", pa.binary())])
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def seeds(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """The seed of each run of ``min_words`` words: its smallest phrase hash."""
    phrases = phrase_hashes(hashes, SEED_WORDS)
    span, reach = min_words - SEED_WORDS + 1, 1
    while reach < span and len(phrases):
        step = min(reach, span - reach)
        phrases = np.minimum(phrases[:-step], phrases[step:])
        reach += step
    return phrases


def _pack(entries: dict[str, np.ndarray], parts: int, settled: bool) -> list[dict]:
    """Rows of packed entries: open ones by their key, settled ones by document."""
    part = (entries["ids"].astype(np.uint64) if settled else entries["keys"] >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    return [{"part": k, "settled": settled, **{name: values[own].tobytes() for name, values in entries.items()}}
            for k in range(parts) if len(own := order[edges[k]:edges[k + 1]])]


def _groups(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by (key, id); for each entry in it, the first and last id of its key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    return order, np.repeat(ids[starts], sizes), np.repeat(ids[starts + sizes - 1], sizes)


def _shared(keys, ids):
    """Entries whose key several documents have, and those that still need an answer."""
    order, first, last = _groups(keys, ids)
    own = ids[order]
    return order[first < last], order[(own == first) | (own == last)]


def _later(keys, ids):
    """Entries whose key a smaller document has, and those of the smallest document."""
    order, first, _ = _groups(keys, ids)
    return order[ids[order] > first], order[ids[order] == first]


def _packer(entries: Callable, judge: Callable, column: str, parts: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            found = [x for row in zip(*batch.columns) if len((x := entries(table, *(v.as_py() for v in row)))[0])]
            if not found:
                continue
            columns = {name: np.concatenate([x[k] for x in found]) for k, name in enumerate(("keys", "ids", "places"))}
            columns["marks"] = _marks(columns["keys"])
            known, asked = judge(columns["keys"], columns["ids"])
            rows = (_pack({name: columns[name][known] for name in ("ids", column)}, parts, True)
                    + _pack({name: columns[name][asked] for name in {"keys", "ids", column} - {"marks"}}, parts, False))
            yield pa.RecordBatch.from_pylist(rows, _PACKS)

    return pack


def _marks(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def _joined(group: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in group[name].to_pylist() if x), _KINDS[name])


def _answers(judge: Callable, column: str, parts: int):
    """What is settled in a group and what its documents settle together, packed by document."""

    def answer(group: pa.Table) -> pa.Table:
        is_settled = group["settled"].combine_chunks()
        settled, asked = group.filter(is_settled), group.filter(pc.invert(is_settled)).combine_chunks()
        keys = _joined(asked, "keys") if asked.num_rows else np.zeros(0, np.uint64)
        won = judge(keys, _joined(asked, "ids"))[0] if len(keys) else np.zeros(0, np.int64)
        values = _marks(keys) if column == "marks" else _joined(asked, column)
        found = {"ids": np.concatenate([_joined(asked, "ids")[won], _joined(settled, "ids")]),
                 column: np.concatenate([values[won], _joined(settled, column)])}
        return pa.Table.from_pylist(_pack(found, parts, True), _PACKS)

    return answer


def _by_document(column: str):
    """One row per document with all that was found of it."""

    def gather(group: pa.Table) -> pa.Table:
        ids, values = _joined(group, "ids"), _joined(group, column)
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(ids))
        return pa.table({"id": pa.array(ids[starts], pa.int64()),
                         "found": pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return gather


def repeated_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """Places where a run of ``min_words`` words repeats one of a smaller document.

    ``documents`` has the columns id and text. Returns one row per document
    with such runs: id, whole (a smaller document has the same text) and
    found, the packed 32-bit word positions at which runs start.
    """
    if min_words < SEED_WORDS:
        raise ValueError(f"min_words must be at least {SEED_WORDS}")
    usable = documents.where("id is not null and text is not null")
    marks = written(usable.select("id", F.md5("text").alias("mark"), F.length("text").alias("chars")), "texts")
    parts = int((marks.agg(F.sum("chars")).first()[0] or 0) // GROUP_CHARS) + 1
    firsts = marks.groupBy("mark").agg(F.min("id").alias("first"))
    copies = marks.join(firsts, "mark").where("id > first").select("id").distinct()

    def seed_entries(table, doc_id, text):
        keys = np.unique(seeds(table.of(split_words(text)), min_words))
        return keys, np.full(len(keys), doc_id, np.int64), np.zeros(len(keys), np.int32)

    def run_entries(table, doc_id, text, shared):
        hashes = table.of(split_words(text))
        wanted = np.frombuffer(shared, np.uint32)
        places = np.flatnonzero(np.isin(_marks(seeds(hashes, min_words)), wanted))
        return phrase_hashes(hashes, min_words)[places], np.full(len(places), doc_id, np.int64), places.astype(np.int32)

    def exchange(rows, entries, judge, column):
        packed = rows.mapInArrow(_packer(entries, judge, column, parts), _PACKED)
        answers = packed.groupBy("part").applyInArrow(_answers(judge, column, parts), _PACKED)
        return answers.groupBy("part").applyInArrow(_by_document(column), "id long, found binary")

    shared = exchange(usable.select("id", "text"), seed_entries, _shared, "marks").join(copies, "id", "left_anti")
    seeded = usable.join(shared, "id").select("id", "text", "found")
    runs = exchange(seeded, run_entries, _later, "places")
    return runs.select("id", F.lit(False).alias("whole"), "found").union(
        copies.select("id", F.lit(True), F.lit(b"")))


def _cutter(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, whole, found in zip(*(batch.column(k) for k in (1, 2, 3))):
                text, whole = text.as_py(), whole.as_py()
                data = (text or "").encode("utf-8", "surrogatepass")
                if whole is None:
                    texts.append(text), counts.append(len(data.split())), removed.append(0)
                    continue
                spans = [m.span() for m in _WORD.finditer(data)]
                covered = np.zeros(len(spans) + 1, np.int64)
                if whole:
                    covered[0] = len(spans) >= min_words
                else:
                    starts = np.unique(np.frombuffer(found.as_py(), np.int32))
                    covered[starts] += 1
                    np.subtract.at(covered, starts + min_words, 1)
                gone = np.cumsum(covered)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept, at = [], 0
                for a, b in zip(edges[::2], edges[1::2]):
                    kept.append(data[at:spans[a][0]])
                    at = spans[b][0] if b < len(spans) else len(data)
                kept.append(data[at:])
                texts.append(b"".join(kept).decode("utf-8", "surrogatepass"))
                counts.append(len(spans)), removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), batch.column(4)], ["id", "text", "n_words", "n_removed", "rest"])

    return cut


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                             min_words: int = 50, carried: list[str] = ()) -> DataFrame:
    """Cut out passages of ``min_words`` or more words that a smaller document also has.

    Runs are judged on the texts as given, not on what is left of them, and
    words compare exactly, case included. Returns (id_column, text_column,
    n_words, n_removed), one row per input row: the text without the repeated
    passages and otherwise as it was, the number of its words and the number
    cut. A null text stays null and has no words; rows with a null id are
    left as they are; repeated rows with one id are no repeats of each other.
    Columns named in ``carried`` are passed on, all others left out.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = repeated_runs(texts, min_words)
    rest = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                            F.struct(F.lit(0), *carried).alias("rest"))
    kind = dict(rest.dtypes)["rest"]
    cut = rest.join(found, "id", "left").select("id", "text", "whole", "found", "rest").mapInArrow(
        _cutter(min_words), f"id long, text string, n_words long, n_removed long, rest {kind}")
    return cut.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "n_words", "n_removed",
                      *(F.col(f"rest.{c}") for c in carried))
