"""Prefix trie of conversations: which openings are shared, and how much text a shared cache of them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrefinery.llm.common import stored

# Turns that one task orders at once; about 150 bytes each.
SHARD_TURNS = 1 << 20
# Turns in one padded matrix.  Longer conversations go on in further matrices, which hold no shorter ones.
WIDTH = 8
_PAD = np.iinfo(np.int64).min
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
# Nodes at the edge of a shard also carry their own and their parent's key, the
# size of their last text, and the conversations that end there.
_PARTS = f"{_NODES}, node_key binary, parent_key binary, n_bytes bigint, ends string"


class _Level:
    """Nodes of one depth in the order of their paths; ``parent`` points into the level above."""

    def __init__(self, conv, rows, starts, parent, n_bytes, ended):
        self.parent, self.n_bytes = parent, n_bytes
        self.conv = np.minimum.reduceat(conv[rows], starts)
        self.n_convs = np.diff(starts, append=len(rows))
        node = np.repeat(np.arange(len(starts)), self.n_convs)
        ids, owner = conv[rows[ended]], node[ended]
        self.ends = np.split(ids, np.flatnonzero(np.diff(owner)) + 1) if len(ids) else []
        self.ending = np.unique(owner)
        self.n_children = np.zeros(len(starts), np.int64)
        self.n_leaves = np.zeros(len(starts), np.int64)
        self.saved = np.zeros(len(starts), np.int64)


def _levels(conv: np.ndarray, length: np.ndarray, offset: np.ndarray, ids: np.ndarray, size: np.ndarray):
    """All levels of one shard's trie, and its first and last row in path order."""
    order = np.lexsort((conv, length > 0))
    levels = [_Level(conv, order, np.array([0]), np.array([-1]), np.array([0]), length[order] == 0)]
    node = np.zeros(len(conv), np.int64)
    start = 0
    while True:
        place = np.flatnonzero(length[order] > start)
        rows = order[place]
        if not len(rows):
            return levels, order[0], order[-1]
        at = start + np.arange(WIDTH)
        inside = at < length[rows, None]
        matrix = np.where(inside[..., None], ids[np.where(inside, offset[rows, None] + at, 0)], _PAD)
        columns = matrix.reshape(len(rows), 2 * WIDTH)
        by = np.lexsort((conv[rows], length[rows], *columns.T[::-1], node[rows]))
        rows, matrix = rows[by], matrix[by]
        order[place] = rows
        # A row starts a node at some depth if any turn up to there differs from the row before.
        changed = np.ones((len(rows), WIDTH), bool)
        changed[1:] = (matrix[1:] != matrix[:-1]).any(2)
        changed[1:, 0] |= node[rows[1:]] != node[rows[:-1]]
        changed = np.logical_or.accumulate(changed, axis=1)
        for column in range(WIDTH):
            depth = start + column + 1
            reach = np.flatnonzero(length[rows] >= depth)
            if not len(reach):
                break
            starts = np.flatnonzero(changed[reach, column])
            here = rows[reach]
            firsts = here[starts]
            levels.append(_Level(conv, here, starts, node[firsts], size[offset[firsts] + depth - 1], length[here] == depth))
            node[here] = np.repeat(np.arange(len(starts)), levels[-1].n_convs)
        start += WIDTH


def _shard_parts(conv, length, offset, ids, size) -> Iterator[dict]:
    """Columns of every node of one shard, level by level.

    A node that holds the shard's first or last row may go on in the next
    shard.  Its sums leave out itself and other such nodes.
    """
    levels, first, last = _levels(conv, length, offset, ids, size)
    inner, keys = [], []
    for depth, level in enumerate(levels):
        key = [None] * len(level.conv)
        for row, at in ((first, 0), (last, len(key) - 1)):
            if length[row] >= depth:
                key[at] = hashlib.md5(depth.to_bytes(8) + ids[offset[row] : offset[row] + depth].tobytes()).digest()
        keys.append(key)
        inner.append(np.array([k is None for k in key]))
    for level, above, own in zip(levels[:0:-1], levels[-2::-1], inner[:0:-1]):
        level.n_leaves += own & (level.n_children == 0)
        level.saved += own * (level.n_convs - 1) * level.n_bytes
        parent = level.parent[own]
        np.add.at(above.n_children, parent, 1)
        np.add.at(above.n_leaves, parent, level.n_leaves[own])
        np.add.at(above.saved, parent, level.saved[own])
    for depth, level in enumerate(levels):
        digest, ends = [_NO_ENDS] * len(level.conv), [None] * len(level.conv)
        for at, ids_here in zip(level.ending.tolist(), level.ends):
            text = ",".join(map(str, ids_here.tolist()))
            if keys[depth][at] is None:
                digest[at] = hashlib.sha256(text.encode()).hexdigest()
            else:
                ends[at] = text
        above = [keys[depth - 1][p] for p in level.parent.tolist()] if depth else [None]
        yield {
            "conv_id": level.conv,
            "depth": np.full(len(level.conv), depth),
            "parent_conv_id": pa.array(levels[depth - 1].conv[level.parent] if depth else [None], pa.int64()),
            "n_convs": level.n_convs, "n_children": level.n_children, "n_leaves": level.n_leaves,
            "saved_tokens": level.saved, "ends_sha256": digest,
            "node_key": pa.array(keys[depth], pa.binary()), "parent_key": pa.array(above, pa.binary()),
            "n_bytes": level.n_bytes, "ends": pa.array(ends, pa.string()),
        }


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    path, size = (table.column(c).combine_chunks() for c in ("path", "n_bytes"))
    length = size.value_lengths().to_numpy().astype(np.int64)
    offset = np.cumsum(length) - length
    ids = path.flatten().to_numpy().reshape(-1, 2)
    for part in _shard_parts(table.column("conv_id").to_numpy(), length, offset, ids, size.flatten().to_numpy()):
        yield pa.RecordBatch.from_pydict(part)


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that several shards share: deepest first, each adds its sums to its parent."""
    nodes = {row["node_key"]: row for batch in batches for row in batch.to_pylist()}
    ordered = sorted(nodes.values(), key=lambda n: -n["depth"])
    for n in ordered:
        n["n_leaves"] += n["n_children"] == 0
        n["saved_tokens"] += (n["n_convs"] - 1) * n["n_bytes"]
        above = nodes.get(n["parent_key"])
        n["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += n["n_leaves"]
            above["saved_tokens"] += n["saved_tokens"]
    names = ["node_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    types = [pa.binary()] + [pa.int64()] * 7
    yield pa.RecordBatch.from_arrays([pa.array([n[c] for n in ordered], t) for c, t in zip(names, types)], names=names)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversations from pieces that arrive in order; keeps one hash state."""
    key, state, done = None, None, []
    for batch in batches:
        for node, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
            if node != key:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = node, hashlib.sha256(piece.as_py().encode())
            else:
                state.update(b"," + piece.as_py().encode())
    if state:
        done.append((key, state.hexdigest()))
    columns = list(zip(*done)) or [(), ()]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.string())], names=["node_key", "hash"])


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """One row per node: a different sequence of first turns (role and text), from the empty one at depth 0.

    ``conv_id`` is the smallest conversation that starts with the sequence and
    ``parent_conv_id`` that of the sequence one turn shorter.  ``n_convs``
    counts these conversations, ``n_children`` the next turns they take,
    ``n_leaves`` the childless nodes from here on, itself included.
    ``saved_tokens`` sums ``(n_convs - 1)`` times the UTF-8 bytes of the last
    text over the node and all below.  ``ends_sha256`` is the hash of the ids,
    ascending and comma-joined, of conversations that end here.

    Turns are ordered by ``turn``, null first, then by role and by a hash of
    the text.  Null roles and texts count as empty.  Repeated rows are turns of
    their own; rows with a null key are left out; other columns are ignored.
    ``conversations`` may name conversations without any turn: they end at the
    empty sequence.  Without a conversation there are no nodes.

    Turns are told apart by two 64-bit hashes.  Conversations are dealt in the
    order of their turns, equal ones by id, so copies split over tasks.  Per
    shard, only the paths of its first and last conversation meet again in one
    task.  A single conversation's hashes, 24 bytes a turn, stay in one task.
    """
    role_text = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    one = F.struct(
        F.col(turn).alias("turn"), role_text[0].alias("role"),
        F.xxhash64(*role_text).alias("a"), F.xxhash64(F.lit(1), *role_text).alias("b"),
        F.octet_length(role_text[1]).cast("long").alias("n_bytes"),
    )
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), one.alias("t"))
    if conversations is not None:
        ids = conversations.select(F.col(key).cast("long").alias("conv_id"))
        rows = rows.unionByName(ids.withColumn("t", F.lit(None).cast(rows.schema["t"].dataType)))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    paths = ordered.select(
        "conv_id",
        F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("path"),
        F.col("t.n_bytes").alias("n_bytes"),
    )
    paths = stored(paths, "conversation-paths")
    n_turns = paths.agg(F.sum(F.size("n_bytes") + 1)).first()[0] or 0
    shards = paths.repartitionByRange(max(1, -(-n_turns // shard_turns)), "path", "conv_id")
    parts = stored(shards.mapInArrow(_build_shard, _PARTS), "trie-parts")

    inner, edges = parts.where("node_key IS NULL"), parts.where("node_key IS NOT NULL")
    summed = edges.groupBy("node_key").agg(
        F.min("parent_key").alias("parent_key"), F.min("depth").alias("depth"), F.min("n_bytes").alias("n_bytes"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    names = [c.split()[0] for c in _NODES.split(", ")]
    whole = "node_key binary, " + _NODES.replace(", ends_sha256 string", "")
    joined = stored(summed.repartition(1).mapInArrow(_join_edges, whole), "trie-edges")
    first_end = F.substring_index("ends", ",", 1).cast("long").alias("first_end")
    pieces = edges.where("ends IS NOT NULL").select("node_key", "ends", first_end)
    in_order = pieces.repartition("node_key").sortWithinPartitions("node_key", "first_end")
    hashes = in_order.select("node_key", "ends").mapInArrow(_hash_ends, "node_key binary, hash string")
    at_edge = joined.join(hashes, "node_key", "left").withColumn("ends_sha256", F.coalesce("hash", F.lit(_NO_ENDS)))

    # Below a shared node, the smallest conversation of the parent may lie in another shard.
    parents = joined.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("smallest"))
    below = inner.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("smallest"))
    return inner.where("parent_key IS NULL").select(names).unionByName(below.select(names)).unionByName(at_edge.select(names))
