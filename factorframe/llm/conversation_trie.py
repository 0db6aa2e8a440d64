"""What conversations share: the trie of their prefixes, with sums over its subtrees.

Conversations that begin with the same turns share the nodes of those turns.
A node is known by the digest of all turns up to it. Spark counts the
conversations at each digest; sums over subtrees are then taken in blocks of
whole paths. In a block, a minimal perfect hash gives every distinct digest a
slot in flat arrays. Each node's own amount is scattered into its slot, and
amounts are added up through the parents' slots, deepest nodes first. What a
node gets in several blocks is added up by Spark.

Texts are hashed where they are read, so only short rows are shuffled. A
block holds a bounded number of rows; a conversation longer than that goes on
in the next one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.scratch import written
from factorframe.llm.words import mixed

# Rows of paths that one block adds up.
BLOCK_ROWS = 200_000

# At most so many nodes have more than this share of all nodes as children.
CROWDED_PARENTS = 10_000

# Characters of a text that order turns with equal numbers; its digest decides beyond them.
_ORDER_CHARACTERS = 32

_ROOT = bytes(16)
_NO_PARENT = b"\xff" * 16


class SlotTable:
    """Minimal perfect hash: slots 0, 1, ... for distinct 128-bit keys, given as rows of two numbers.

    Keys that share a place at one level are dealt out again at the next.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros_like(keys)
        used = 0
        while len(keys):
            places = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys))[places] == 1
            slots = np.arange(used, used + alone.sum())
            self.levels.append(np.full(2 * len(keys), -1))
            self.levels[-1][places[alone]] = slots
            self.keys[slots] = keys[alone]
            keys, used = keys[~alone], used + len(slots)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for one that the table doesn't hold."""
        found, rows = np.full(len(keys), -1), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            slot = slots[self._places(keys[rows], level, len(slots))]
            found[rows] = slot
            rows = rows[slot < 0]
        held = found >= 0
        held[held] = (self.keys[found[held]] == keys[held]).all(axis=1)
        return np.where(held, found, -1)


def add_up_subtrees(digests: np.ndarray, parents: np.ndarray, depths: np.ndarray,
                    amounts: np.ndarray) -> tuple[SlotTable, np.ndarray]:
    """The slots of the distinct digests; by slot, the amounts of its rows and of all rows below it.

    Rows may repeat a node. A parent that has no row of its own gets nothing.
    """
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    table = SlotTable(digests[order][(np.diff(digests[order], axis=0, prepend=~digests[order][:1]) != 0).any(axis=1)])
    slots = table.find(digests)
    parent, depth = np.full(len(table.keys), -1), np.zeros(len(table.keys), np.int64)
    parent[slots], depth[slots] = table.find(parents), depths
    totals = np.zeros((len(table.keys), amounts.shape[1]), np.int64)
    np.add.at(totals, slots, amounts)
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(totals, parent[level], totals[level])
    return table, totals


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, the root's included; ``turns`` may hold ids without a turn."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for conv_id, turn, n_bytes in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2))):
                if last is None or last[0] != conv_id:
                    if last:
                        rows.append((*last, True))
                    last = (conv_id, 0, _ROOT, _NO_PARENT, 0)
                if turn is not None:
                    rows.append((*last, False))
                    digest = hashlib.blake2b(last[2] + turn, digest_size=16).digest()
                    last = (conv_id, last[1] + 1, digest, last[2], n_bytes)
            if rows:
                yield _prefix_batch(rows)
        if last:
            yield _prefix_batch([(*last, True)])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "role", "start", "turn")
    return ordered.select("conv_id", "turn", "n_bytes").mapInArrow(
        extend, "conv_id long, depth long, digest binary, parent binary, n_bytes long, is_end boolean")


def _prefix_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      ["conv_id", "depth", "digest", "parent", "n_bytes", "is_end"])


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """digest, n_leaves and saved_tokens of every node, from what each node has of its own.

    A node's own amounts stand in the path of the conversation it is named
    after, on which all of its ancestors lie.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, carried = [], (None, np.zeros(2, np.int64))
        for batch in _with_end(batches):
            if batch is not None:
                held.append(batch)
            if not held or (batch is not None and sum(b.num_rows for b in held) < BLOCK_ROWS):
                continue
            table = pa.Table.from_batches(held)
            conv_ids, depths = (table[name].to_numpy() for name in ("conv_id", "depth"))
            cut = len(conv_ids)
            if batch is not None:
                # Rows of one node of a path stay together.
                while cut and conv_ids[cut - 1] == conv_ids[-1] and depths[cut - 1] == depths[-1]:
                    cut -= 1
            held = table.slice(cut).to_batches()
            if not cut:
                continue
            table, conv_ids, depths = table.slice(0, cut), conv_ids[:cut], depths[:cut]
            amounts = np.stack([table["leaves"].to_numpy(), table["saved"].to_numpy()], axis=1)
            if conv_ids[0] == carried[0]:
                # What the block before couldn't hand on to this path's next node.
                amounts[0] += carried[1]
            digests, parents = _keys(table["digest"]), _keys(table["parent"])
            slots, totals = add_up_subtrees(digests, parents, depths, amounts)
            # Other paths through the last node would have brought its parent along.
            handed_on = slots.find(parents[-1:])[0] >= 0
            carried = conv_ids[-1], totals[slots.find(digests[-1:])[0]] * (not handed_on)
            some = totals.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.tobytes() for key in slots.keys[some]], pa.binary()),
                 *map(pa.array, totals[some].T.copy())],
                ["digest", "n_leaves", "saved_tokens"])

    own = nodes.select("conv_id", "depth", "digest", "parent", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    none = F.lit(0).cast("long")
    rows = paths.select("conv_id", "depth", "digest", "parent", none.alias("leaves"), none.alias("saved")).unionAll(own)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    return rows.mapInArrow(add_up, "digest binary, n_leaves long, saved_tokens long").groupBy("digest").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _with_parent_conversations(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id; nodes with very many children are looked up without a shuffle of these."""
    crowd = max(nodes.count() // CROWDED_PARENTS, 1)
    parents = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.broadcast(parents.where(F.col("n_children") > crowd).drop("n_children"))
    others = parents.where(F.col("n_children").between(1, crowd)).drop("n_children")
    return nodes.join(crowded, "parent").unionByName(
        nodes.join(crowded, "parent", "left_anti").join(others, "parent", "left"))


@dataclass
class ConversationTrie:
    """``nodes``, one row each, and ``ends``: the node (digest) at which each conversation (conv_id) ends."""

    nodes: DataFrame
    ends: DataFrame

    def end_fingerprints(self) -> DataFrame:
        """digest and ends_sha256: SHA-256 of the ids that end at a node, ascending and joined by commas.

        Ids are read in order and never held together, so any number may end at one node.
        """
        def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            node, state = None, None
            for batch in _with_end(batches):
                done = []
                for digest, conv_id in zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None, None)]:
                    if digest == node and node is not None:
                        state.update(b",%d" % conv_id)
                        continue
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = digest, hashlib.sha256(b"%d" % conv_id) if digest is not None else None
                if done:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["digest", "ends_sha256"])

        ordered = self.ends.select("digest", "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id")
        return ordered.mapInArrow(fingerprint, "digest binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
               order_column: str = "turn", role_column: str = "role", text_column: str = "text") -> ConversationTrie:
    """The trie of all conversations in ``turns``, and of those in ``conversations`` that have none.

    A node stands for a sequence of turns, each a role and a text; the root is
    the empty one. Columns of ``nodes``: digest; parent (its digest);
    conv_id, the smallest of the conversations that begin so; depth;
    parent_conv_id (null for the root); n_convs; n_children; n_leaves, the
    nodes without children in the subtree, itself included; saved_tokens, the
    UTF-8 bytes of text that need not be read again when every node of the
    subtree is read once.

    Turns are ordered by ``order_column``, null first, then by role and text.
    A null role or text counts as empty. Ids are whole numbers; rows without
    one belong to no conversation. Repeated rows are turns of their own.
    Without conversations there are no nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role_column, text_column))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col(id_column).cast("long").alias("conv_id"), F.col(order_column).alias("place"),
                        role.alias("role"), F.left(text, F.lit(_ORDER_CHARACTERS)).alias("start"),
                        digest.alias("turn"), F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_column).cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    paths = written(_prefixes(rows.where(F.col("conv_id").isNotNull())), "prefixes")
    counted = paths.groupBy("digest", "parent", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    children = counted.groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("n_children"))
    nodes = written(counted.join(children, "digest", "left").fillna(0, "n_children"), "nodes")
    found = _with_parent_conversations(nodes).join(_subtree_sums(paths, nodes), "digest")
    return ConversationTrie(
        found.select("digest", F.when(F.col("depth") > 0, F.col("parent")).alias("parent"), "conv_id", "depth",
                     "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        paths.where("is_end").select("digest", "conv_id"))
