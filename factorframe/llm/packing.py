"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest; all
others stay whole. Pieces are dealt at random into groups of about
GROUP_PIECES, and each group is packed by bin completion: take the largest
piece left, enumerate undominated fillings of the space beside it, and go on
with the one that wastes least. A branch ends as soon as the waste so far
rules out fewer sequences than the incumbent (at first the best-fit
solution) has; the search then returns to the next filling. It stops at the
lower bound, total tokens over the sequence length, or after a fixed number
of steps, so a group can be at most a sequence or so above the optimum.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.scratch import written
from factorframe.llm.tokens import WordTokens

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1

# Pieces that one task packs together.
GROUP_PIECES = 20_000

# Fillings considered for one sequence, and sequences filled per group for
# each sequence of the incumbent, before the search settles for the incumbent.
FILLINGS = 3
SEARCH_EFFORT = 4


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _tokenise(tokenizer: str, capacity: int, separator: int):
    end = np.array([separator], "<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTokens(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = table.packed(text.as_py()) + end
                rows += [(doc_id, k, at // 4, min(len(data) - at, 4 * capacity) // 4,
                          zlib.crc32(data[at:at + 4 * capacity]))
                         for k, at in enumerate(range(0, len(data), 4 * capacity))]
            ids, *rest = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(rest[0], pa.int32()), *(pa.array(x, pa.int64()) for x in rest[1:])],
                ["id", "piece", "start", "length", "ids_crc32"])

    return tokenise


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Largest first, each into the fullest sequence that still has room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit r is set while a sequence with r free tokens is open
    bins: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        fits = filled >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            k = room[free].pop()
            if not room[free]:
                filled ^= 1 << free
        else:
            free, k = capacity, len(bins)
            bins.append([])
        bins[k].append(length)
        room[free - length].append(k)
        filled |= 1 << (free - length)
    return bins


def _fillings(counts: dict[int, int], present: int, space: int) -> list[list[int]]:
    """A few undominated ways to fill ``space``, least waste first.

    Each starts from another largest piece and goes on with the largest that
    fits, except that a last pair is chosen to fill the space exactly if one
    does. No piece in them could be swapped for a larger one that is free.
    """
    found, first = [], space
    while len(found) < FILLINGS:
        below = present & ((1 << (first + 1)) - 1)
        if not below:
            break
        first = below.bit_length() - 1
        filling, left = [first], space - first
        while below := present & ((1 << (left + 1)) - 1):
            largest = below.bit_length() - 1
            choice = largest
            if largest != left:
                for other in range(largest, max(largest - 64, (left - 1) // 2), -1):
                    rest = left - other
                    if (present >> other & 1 and present >> rest & 1
                            and counts[other] > filling.count(other)
                            and counts[rest] > filling.count(rest) + (rest == other)):
                        choice = other
                        break
            while choice and (not present >> choice & 1 or counts[choice] <= filling.count(choice)):
                smaller = present & ((1 << choice) - 1)
                choice = smaller.bit_length() - 1 if smaller else 0
            if choice <= 0:
                break
            filling.append(choice)
            left -= choice
        found.append((left, filling))
        if not left:
            break
        first -= 1
    return [filling for _, filling in sorted(found, key=lambda x: x[0])]


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Lengths of the pieces in each sequence, in as few sequences as the search finds."""
    incumbent = _best_fit(lengths, capacity)
    total = sum(lengths)
    fewest = math.ceil(total / capacity)
    steps = SEARCH_EFFORT * len(incumbent)
    counts: dict[int, int] = {}
    for length in lengths:
        counts[length] = counts.get(length, 0) + 1
    present = sum(1 << length for length in counts)
    bins: list[list[int]] = []
    waits: list[list[list[int]]] = []  # fillings not tried yet, for each sequence in bins
    waste = 0

    def change(filling, by):
        nonlocal present
        for length in filling:
            counts[length] += by
            present = present | 1 << length if counts[length] else present & ~(1 << length)

    while len(incumbent) > fewest and steps > 0:
        steps -= 1
        allowed = (len(incumbent) - 1) * capacity - total  # waste that still leaves fewer sequences
        if present and waste <= allowed:
            largest = present.bit_length() - 1
            change([largest], -1)
            options = [[largest, *f] for f in _fillings(counts, present, capacity - largest)] or [[largest]]
            change([largest], 1)
        else:
            if not present and waste <= allowed:
                incumbent = list(bins)
            options = []
            while bins and not options:
                done = bins.pop()
                waste -= capacity - sum(done)
                change(done, 1)
                options = waits.pop()
            if not options:
                break
        change(options[0], -1)
        bins.append(options[0])
        waits.append(options[1:])
        waste += capacity - sum(options[0])
    return incumbent


def _place(capacity: int):
    def place(group: pa.Table) -> pa.Table:
        lengths, part = group["length"].to_pylist(), group["part"][0].as_py()
        by_length: dict[int, list[int]] = {}
        for row, length in enumerate(lengths):
            by_length.setdefault(length, []).append(row)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, members in enumerate(pack(lengths, capacity)):
            at = 0
            for length in members:
                row = by_length[length].pop()
                sequence[row], offset[row] = (part << 32) + k, at
                at += length
        return group.drop_columns(["part"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    return place


def pack_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                   tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   separator: int = SEPARATOR_ID) -> DataFrame:
    """Tokenise ``documents`` and place each in a sequence of at most ``capacity`` tokens.

    A document is its token ids and the ``separator`` id. Returns one row per
    piece: id_column, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset (its place there, without gaps). A null or empty
    text is the separator alone; null ids and repeated rows are packed like
    any other. ``tokenizer`` is the path of the vocabulary, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = written(texts.mapInArrow(
        _tokenise(tokenizer or default_tokenizer(), capacity, separator),
        "id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    parts = pieces.count() // GROUP_PIECES + 1
    part = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts))
    columns = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(_place(capacity), columns).withColumnRenamed(
        "id", id_column)
