"""Trie of conversation beginnings, to see what prefix caching or packing would save.

Conversations are sorted by their turns, so those with a common beginning stand
together, and neighbours are linked by how many turns they share.  A union-find
takes these links from the deepest on: each merge of components makes their
common beginning a branching node, and everything below it is final.  Blocks of
conversations are worked on alone.  Only the nodes on the path of a block's
first and last conversation can go on in the next block; these few are merged
afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.scratch import Scratch
from twofold.llm.textscan import runs

KEY_BYTES = 16
#: Bytes of turn keys that are worked on together.
BLOCK_BYTES = 32 << 20
NODES = (
    "conv_id long, depth long, parent_conv_id long, parent_key binary, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node_key binary, chars long, ends array<long>"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def shared_turns(keys: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the next, from all turn keys in a row."""
    start = np.cumsum(count) - count
    common = np.minimum(count[:-1], count[1:])
    differs = np.flatnonzero((keys[runs(start[:-1], common)] != keys[runs(start[1:], common)]).any(axis=1))
    begin = np.cumsum(common) - common
    first = np.append(differs, np.iinfo(np.int64).max)[np.searchsorted(differs, begin)]
    return np.minimum(first - begin, common)


class _Component:
    """Conversations with a common beginning of ``depth`` turns, as far as they are joined."""

    __slots__ = ("depth", "member", "n", "least", "at_edge", "children", "leaves", "saved", "below", "ends")

    def __init__(self, depth: int, member: int, conv_id: int, at_edge: bool):
        self.depth, self.member, self.n, self.least, self.at_edge = depth, member, 1, conv_id, at_edge
        self.children = self.leaves = self.saved = 0
        self.below, self.ends = [], [conv_id]

    def absorb(self, other: _Component) -> None:
        self.n += other.n
        self.least = min(self.least, other.least)
        self.at_edge |= other.at_edge
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        for name in ("below", "ends"):
            mine, theirs = getattr(self, name), getattr(other, name)
            if len(mine) < len(theirs):
                mine, theirs = theirs, mine
            mine.extend(theirs)
            setattr(self, name, mine)


def ends_digest(conv_ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest()


def block_nodes(conv_ids: list[int], paths: list[bytes], chars: list[list[int]]) -> list[list]:
    """Nodes of a block of sorted conversations, as rows of ``NODES``.

    Nodes on the path of the first or last conversation have a ``node_key``.
    Their sums leave out other such nodes, and nodes below them name their key.
    """
    count = np.array([len(p) // KEY_BYTES for p in paths])
    shared = shared_turns(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), count)
    last = len(paths) - 1
    rows = []

    def lift(part: _Component, depth: int) -> None:
        """Finish the nodes of a component that are deeper than ``depth``."""
        while part.depth > depth:
            path = paths[part.member][: part.depth * KEY_BYTES]
            size = chars[part.member][part.depth - 1] if part.depth else 0
            if part.at_edge:
                key = hashlib.md5(path).digest()
                above = hashlib.md5(path[:-KEY_BYTES]).digest() if part.depth else None
                for row in part.below:
                    rows[row][3] = key
                rows.append([part.least, part.depth, None, above, part.n, part.children, part.leaves, part.saved, None, key, size, part.ends])
                part.children = part.leaves = part.saved = 0
                part.below = []
            else:
                for row in part.below:
                    rows[row][2] = part.least
                part.leaves = part.leaves or 1
                part.saved += (part.n - 1) * size
                rows.append([part.least, part.depth, None, None, part.n, part.children, part.leaves, part.saved, ends_digest(part.ends) if part.ends else NO_ENDS, None, None, None])
                part.children, part.below = 1, [len(rows) - 1]
            part.ends = []
            part.depth -= 1

    parts = [_Component(n, k, c, k in (0, last)) for k, (n, c) in enumerate(zip(count.tolist(), conv_ids))]
    leader = list(range(len(paths)))

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = leader[leader[k]]
            k = leader[k]
        return k

    for k in np.argsort(-shared, kind="stable").tolist():
        a, b, depth = find(k), find(k + 1), int(shared[k])
        lift(parts[a], depth)
        lift(parts[b], depth)
        if parts[a].n < parts[b].n:
            a, b = b, a
        parts[a].absorb(parts[b])
        leader[b], parts[b] = a, None
    lift(parts[find(0)], -1)
    return rows


def _blocks(batches):
    """Nodes of sorted conversations, a block at a time."""
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.int64(), pa.list_(pa.int64())]
    names = [field.split(" ")[0] for field in NODES.split(", ")]

    def nodes(block):
        columns = zip(*block_nodes(*block))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    block, size = ([], [], []), 0
    for batch in batches:
        for have, column in zip(block, batch.columns):
            have.extend(column.to_pylist())
        size += batch.column(1).nbytes
        if size > BLOCK_BYTES:
            yield nodes(block)
            block, size = ([], [], []), 0
    if block[0]:
        yield nodes(block)


def _merge_edges(batches):
    """Add up nodes that several blocks have, from the deepest on.

    There are at most two paths for each block, so one task holds them.
    """
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    least = {key: conv for key, _, _, _, conv, *_ in rows}
    sums, done = {}, []
    for key, above, depth, chars, conv, n, children, leaves, saved in sorted(rows, key=lambda r: -r[2]):
        more = sums.pop(key, (0, 0, 0))
        children += more[0]
        leaves = leaves + more[1] or 1
        saved += more[2] + (n - 1) * chars
        so_far = sums.get(above, (0, 0, 0))
        sums[above] = (so_far[0] + 1, so_far[1] + leaves, so_far[2] + saved)
        done.append((key, conv, depth, least.get(above), n, children, leaves, saved))
    if done:
        kinds = [pa.binary()] + [pa.int64()] * 7
        names = ["node_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)


def _digest_ends(batches):
    """Digest the sorted ids of one node after another, keeping no list of them."""
    key, digest, done = None, None, []
    for batch in batches:
        for node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if node != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = node, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b"," + str(conv_id).encode())
    if digest:
        done.append((key, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (pa.binary(), pa.string()))], names=["node_key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings of conversations, given as rows ``conv_id, turn, role, text``.

    A node is a distinct sequence of first turns, from the empty one (depth 0)
    on; a conversation belongs to every node that it starts with.  Returns per
    node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes from here down), ``saved_tokens`` (characters of repeated turns from
    here down, which are stored or computed once) and ``ends_sha256`` (digest of
    the ids of the members that end here, ascending and joined by commas).

    Turns are equal if role and text are; null is the empty text.  They come by
    ``turn``, null first; equal ones in a fixed order.  A repeated row is a turn
    of its own.  ``conversations`` may list more ids in ``conv_id``, for
    conversations without any turns.  Rows without a ``conv_id`` take no part.
    Without conversations there are no nodes.  A conversation travels as 16
    bytes and a length for each turn, never with its texts.
    """
    spark = turns.sparkSession
    scratch = Scratch(spark, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("key"), F.length(text).cast("long").alias("chars")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    said = F.array_sort(F.collect_list("said"))
    # array_sort puts null fields first, as the order of turns wants
    whole = rows.groupBy("conv_id").agg(said.alias("said"))
    whole = whole.select("conv_id", F.unhex(F.array_join("said.key", "")).alias("path"), F.col("said.chars").alias("chars"))
    placed = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = scratch.table(placed.mapInArrow(_blocks, NODES), "nodes")
    edge = nodes.where("node_key is not null")
    summed = edge.groupBy("node_key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = summed.coalesce(1).mapInArrow(_merge_edges, "node_key binary, " + ", ".join(f"{c} long" for c in names))
    merged = scratch.table(merged, "edges")
    ends = edge.select("node_key", F.explode("ends").alias("conv_id")).repartition("node_key").sortWithinPartitions("node_key", "conv_id")
    ends = ends.mapInArrow(_digest_ends, "node_key binary, ends_sha256 string")
    shared = merged.join(ends, "node_key", "left").select(*names, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    above = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("_above"))
    inner = nodes.where("node_key is null").join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return inner.select(*names, "ends_sha256").unionByName(shared)
