"""Trie of the turns that conversations begin with.

Two conversations share a node for each equal beginning, so the trie shows how
much of a training set is context that could be computed once.

Each turn becomes a 128-bit number, the start of a digest of its role and
text, and a conversation the key of its numbers, big-endian and of fixed
width.  Conversations with equal keys are combined first.  The keys are then
dealt in byte order, so that each task reads a stretch of the trie, and go
into adaptive radix trees of bounded size.  A tree gives a node only where a
turn ends.  Nodes on the paths to the first and the last key of a tree may go
on in its neighbours; these few are combined afterwards.

Defined results for odd rows: a null role or text counts as empty; turns with
the same place come in the order of their numbers; a conversation without turns
belongs to the root alone; an empty table gives an empty result; other columns
are ignored.  The turn numbers of one conversation, not its texts, must fit
into the memory of a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.radix_tree import RadixTree
from chainsift.session import cut_lineage

#: Bytes of a turn's number.
WIDTH = 16
#: Bytes of keys that a tree takes before the next one begins.
TREE_BYTES = 8 << 20
#: Conversations whose ids differ in the lowest bits alone are gathered at once.
ID_BITS = 16
NO_IDS = sha256(b"").hexdigest()


def conversation_paths(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, the number and the
    length in code points of each turn, in order.  Texts are not shuffled."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    # The length of the role tells where it ends, whatever the two contain.
    digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
    turn = F.struct("turn", F.substring(digest, 1, 2 * WIDTH).alias("id"), F.length(text).cast("long").alias("chars"))
    turns = F.sort_array(F.collect_list(turn))
    return messages.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["id"], t["chars"])).alias("path"))


def _distinct_keys(paths: DataFrame) -> DataFrame:
    """Distinct keys with the ids of their conversations as text, in runs of
    neighbouring ids, so that no row gathers a large group of copies."""
    ids = F.sort_array(F.collect_list("conv_id"))
    runs = paths.select("conv_id", F.array_join("path.id", "").alias("key"), F.col("path.chars").alias("chars"))
    return runs.groupBy("key", F.shiftright("conv_id", ID_BITS).alias("run")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(ids.cast("array<string>"), ",").alias("ids"), F.first("chars").alias("chars"),
    ).withColumn("key", F.unhex("key"))


@dataclass
class _End:
    """What is known of the conversations that end at a key."""

    conv_id: int
    chars: list[int]
    n_convs: int = 0
    ids: object = field(default_factory=sha256)
    #: Depth down to which other trees may hold nodes of this key, and their names.
    open_depth: int = 0
    open_names: list[bytes] = field(default_factory=list)


NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("chars", pa.int64()),
])
_NODES_SQL = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
              "n_leaves long, saved_tokens long, ends_sha256 string, chars long")


def _shared_turns(key: bytes, other: bytes) -> int:
    depth = 0
    while depth * WIDTH < min(len(key), len(other)) and key[depth * WIDTH : (depth + 1) * WIDTH] == other[depth * WIDTH : (depth + 1) * WIDTH]:
        depth += 1
    return depth


def _path_names(key: bytes) -> list[bytes]:
    """A digest of each beginning of a key, from the root to the whole key."""
    digest, names = sha256(), []
    names.append(digest.digest()[:WIDTH])
    for at in range(0, len(key), WIDTH):
        digest.update(key[at : at + WIDTH])
        names.append(digest.digest()[:WIDTH])
    return names


class _Below:
    """Sums over the part of the trie below one place of the tree."""

    def __init__(self, end: _End | None = None):
        self.any = end  # the end below that shares most with other trees
        self.conv_id = end.conv_id if end else None
        self.n_convs = end.n_convs if end else 0
        self.leaves = self.saved = 0
        self.tops: list[list] = []  # rows of the highest nodes

    def take(self, other: _Below) -> None:
        if self.any is None or other.any.open_depth > self.any.open_depth:
            self.any = other.any
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.leaves += other.leaves
        self.saved += other.saved
        self.tops += other.tops

    def add_node(self, depth: int, end: _End | None) -> list:
        """Row of the node above everything taken so far.

        A node that may go on in another tree carries its name, and its sums
        leave out itself and other such nodes; its children name it as parent."""
        shared, names = self.any.open_depth, self.any.open_names
        chars = self.any.chars[depth - 1] if depth else 0
        closed = [row for row in self.tops if row[0] is None]
        digest = end.ids.hexdigest() if end else None
        name = names[depth] if depth <= shared else None
        if name is None:
            for row in closed:
                row[4] = self.conv_id
            self.leaves = self.leaves or 1
            self.saved += (self.n_convs - 1) * chars
            digest = digest or NO_IDS
        row = [name, names[depth - 1] if 0 < depth <= shared + 1 else None, self.conv_id, depth, None, self.n_convs,
               len(closed), self.leaves, self.saved, digest, chars]
        if name is not None:
            self.leaves = self.saved = 0
        self.tops = [row]
        return row


def _nodes_of(ends: dict[bytes, _End]) -> pa.RecordBatch:
    """Nodes of one tree, from keys in byte order."""
    tree = RadixTree()
    borders = [(key, _path_names(key)) for key in (next(iter(ends)), next(reversed(ends)))]
    for key, end in ends.items():
        end.open_depth, end.open_names = max((_shared_turns(key, border), names) for border, names in borders)
        tree.insert(key, end)
    rows: list[list] = []
    done: dict[int, _Below] = {}
    for node, length in tree.bottom_up():
        below = _Below(node.value)
        for _, child in node.children.items():
            below.take(done.pop(id(child)))
        if length % WIDTH == 0:
            rows.append(below.add_node(length // WIDTH, node.value))
        # Turns that end inside the compressed bytes, from the lowest up.
        for depth in range((length - 1) // WIDTH, (length - len(node.prefix)) // WIDTH, -1):
            rows.append(below.add_node(depth, None))
        done[id(node)] = below
    return pa.RecordBatch.from_arrays([pa.array(values, kind.type) for values, kind in zip(zip(*rows), NODES)], schema=NODES)


def _grow_trees(tree_bytes: int):
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[bytes, _End] = {}
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                end = ends.get(row["key"])
                if end is None:
                    if size >= tree_bytes:
                        yield _nodes_of(ends)
                        ends, size = {}, 0
                    end = ends[row["key"]] = _End(row["conv_id"], row["chars"])
                    size += len(row["key"]) + WIDTH
                else:
                    end.ids.update(b",")
                end.n_convs += row["n_convs"]
                end.ids.update(row["ids"].encode())
        if ends:
            yield _nodes_of(ends)

    return grow


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the open nodes over their subtrees; rows come deepest first."""
    children: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0])
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            below = children.pop(row["node"], (0, 0, 0))
            row["n_children"] += below[0]
            row["n_leaves"] = row["n_leaves"] + below[1] or 1
            row["saved_tokens"] += below[2] + (row["n_convs"] - 1) * row["chars"]
            if row["parent"] is not None:
                above = children[row["parent"]]
                above[0] += 1
                above[1] += row["n_leaves"]
                above[2] += row["saved_tokens"]
        yield pa.RecordBatch.from_pylist(rows, schema=NODES)


def prefix_nodes(paths: DataFrame, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """Nodes of the trie over conversations given as ``conv_id`` and ``path``
    (see ``conversation_paths``), one row each.

    ``conv_id`` is the smallest conversation that begins with the node's
    turns, ``depth`` their number, ``parent_conv_id`` the parent's conv_id,
    ``n_convs`` the conversations beginning with them, ``n_children`` the
    nodes right below, ``n_leaves`` the childless nodes of the subtree,
    ``saved_tokens`` the code points of turns that need no second computation
    in the subtree, and ``ends_sha256`` a digest of the ids of conversations
    that end here."""
    keys = _distinct_keys(paths).repartitionByRange("key").sortWithinPartitions("key", "run")
    nodes = cut_lineage(keys.mapInArrow(_grow_trees(tree_bytes), _NODES_SQL))
    # Two paths for each tree: few rows, so one task can sum them up, a level at a time.
    merged = nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.coalesce(F.max("ends_sha256"), F.lit(NO_IDS)).alias("ends_sha256"),
        F.max("chars").alias("chars"),
    )
    open_nodes = cut_lineage(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_sum_up, _NODES_SQL))
    parents = open_nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("_open_parent"))
    every = nodes.where("node IS NULL").unionByName(open_nodes).join(parents, "parent", "left")
    return every.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_open_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
