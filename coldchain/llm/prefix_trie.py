"""A trie of conversation prefixes: what do conversations that begin alike share?

Each distinct sequence of first turns is a node. Equal conversations are counted
together first. The distinct ones are sorted by their turns and cut into shards of
neighbours, so that a popular beginning is spread over as many shards as it fills. A
task packs its shard into a double-array trie over dense turn ids and walks all
conversations through it at once. Only nodes on the first and last path of a shard can
reach into others; their sums are merged over all shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.session import ensure_checkpoint_dir

PART_BITS = 16  # ids of equal conversations are joined in parts of 65,536
BROADCAST_ROWS = 500_000  # merged nodes that are sent to all executors; more are joined by a shuffle
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, "
               # Set for nodes that other shards may hold as well, and for their children.
               "edge binary, above binary, shard long, opens boolean, words long, path_words long")


def dense_ids(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Number the distinct (high, low) pairs 0, 1, 2 ..."""
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    ids = np.empty(len(order), np.int64)
    ids[order] = np.cumsum(new) - 1
    return ids


class DoubleArrayTrie:
    """Children of the node in slot ``s`` stand in the slots ``base[s] + turn`` whose ``check`` is ``s``.

    Slot 0 is the root. ``turns`` holds the dense turn ids of all sequences one after
    another, each from its place in ``starts`` on.
    """

    def __init__(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.turns, self.starts, self.lengths = turns, starts, lengths
        parents, labels = self._nodes()
        bases = self._fit(parents, labels)
        slots = np.append(0, bases[parents] + labels)
        size = int(slots.max()) + 1
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1)
        self.base[slots] = bases
        self.check[slots[1:]] = slots[parents]

    def levels(self):
        """Per depth, the sequences that go on there and their next turns."""
        by_length = np.argsort(-self.lengths, kind="stable")
        ending = -self.lengths[by_length]
        for depth in range(int(self.lengths.max(initial=0))):
            going = by_length[:np.searchsorted(ending, -depth)]
            yield going, self.turns[self.starts[going] + depth]

    def _nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Parent and last turn of each node but the root, which is node 0."""
        at, total, width = np.zeros(len(self.lengths), np.int64), 1, int(self.turns.max(initial=0)) + 1
        parents, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for going, turns in self.levels():
            pairs, found = np.unique(at[going] * width + turns, return_inverse=True)
            parents.append(pairs // width)
            labels.append(pairs % width)
            at[going] = total + found
            total += len(pairs)
        return np.concatenate(parents), np.concatenate(labels)

    def _fit(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """A base for each node that puts its children into free slots: nodes with most
        children first, then all with a single child into what is left."""
        counts = np.bincount(parents, minlength=len(parents) + 1)
        first = np.cumsum(counts) - counts
        order = np.argsort(parents, kind="stable")
        bases, taken = np.zeros(len(counts), np.int64), np.zeros(2 * len(counts) + int(labels.max(initial=0)) + 2, bool)
        taken[0] = True
        several = np.flatnonzero(counts > 1)
        for node in several[np.argsort(-counts[several], kind="stable")].tolist():
            turns = labels[order[first[node]:first[node] + counts[node]]]
            spread = turns - turns.min()
            if spread.max() + len(counts) >= len(taken) // 2:
                taken = np.append(taken, np.zeros(len(taken), bool))
            free, tried, step = np.flatnonzero(~taken[:len(taken) - spread.max()]), 0, 16
            while True:
                places = free[tried:tried + step]
                fits = ~taken[places[:, None] + spread].any(axis=1)
                if fits.any():
                    place = places[fits.argmax()]
                    break
                tried, step = tried + step, step * 2
            bases[node] = place - turns.min()
            taken[place + spread] = True
        single = np.flatnonzero(counts == 1)
        free = np.flatnonzero(~taken)[:len(single)]
        bases[single] = free - labels[order[first[single]]]
        return bases

    def walk(self):
        """Take all sequences through the trie; per depth, those that go on and their nodes' slots."""
        at = np.zeros(len(self.lengths), np.int64)
        for going, turns in self.levels():
            slots = self.base[at[going]] + turns
            if (self.check[slots] != at[going]).any():
                raise AssertionError("a sequence has left its trie")
            at[going] = slots
            yield going, slots


def path_digests(high: np.ndarray, low: np.ndarray) -> list[bytes]:
    """A digest of each beginning of one sequence, the empty one included."""
    running = hashlib.blake2b(digest_size=16)
    found = [running.digest()]
    for turn in np.stack([high, low], 1):
        running.update(turn.tobytes())
        found.append(running.digest())
    return found


def shard_nodes(table: pa.Table, shard: int) -> pa.RecordBatch:
    """All nodes of one shard of distinct conversations, sorted by their turns."""
    turns = table.column("turns").combine_chunks()
    lengths = np.diff(turns.offsets.to_numpy()).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    high, low, words = (turns.flatten().field(name).to_numpy() for name in ("high", "low", "words"))
    copies, convs = table.column("n_convs").to_numpy(), table.column("conv_id").to_numpy()
    trie = DoubleArrayTrie(dense_ids(high, low), starts, lengths)

    size = len(trie.base)
    n, first = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    depth, own, last = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(len(lengths), np.int64)
    n[0], first[0], levels, edges = copies.sum(), convs.min(), [np.zeros(1, np.int64)], {0: [0], len(lengths) - 1: [0]}
    for level, (going, slots) in enumerate(trie.walk()):
        np.add.at(n, slots, copies[going])
        np.minimum.at(first, slots, convs[going])
        depth[slots], own[slots], last[going] = level + 1, words[starts[going] + level], slots
        levels.append(np.unique(slots))
        for row, path in edges.items():
            if lengths[row] > level:
                path.append(int(last[row]))
    nodes = np.concatenate(levels)
    children = np.bincount(trie.check[nodes[1:]], minlength=size)
    leaves, saved = (children == 0).astype(np.int64), (n - 1) * own
    for slots in levels[:0:-1]:
        np.add.at(leaves, trie.check[slots], leaves[slots])
        np.add.at(saved, trie.check[slots], saved[slots])

    ends = np.full(size, None, object)
    ends[last] = table.column("ends_sha256").to_pylist()
    edge, path_words, opens = np.full(size, None, object), np.zeros(size, np.int64), np.zeros(size, bool)
    for row, path in edges.items():
        mine = slice(starts[row], starts[row] + lengths[row])
        edge[path] = path_digests(high[mine], low[mine])
        path_words[path] = np.append(0, np.cumsum(words[mine]))
    opens[edges[0]] = True
    parent = trie.check[nodes]
    top = parent < 0
    return pa.RecordBatch.from_arrays([
        pa.array(first[nodes]), pa.array(depth[nodes]), pa.array(first[parent], mask=top), pa.array(n[nodes]),
        pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]), pa.array(ends[nodes], pa.string()),
        pa.array(edge[nodes], pa.binary()), pa.array(np.where(top, None, edge[parent]), pa.binary()),
        pa.array(np.full(len(nodes), shard)), pa.array(opens[nodes]), pa.array(own[nodes]), pa.array(path_words[nodes]),
    ], names=[field.split()[0] for field in NODE_SCHEMA.split(", ")])


def join_parts(batches):
    """Join the sorted parts of each group of equal conversations, and hash their ids as they pass."""
    def rows(groups):
        firsts = pa.Table.from_batches([first for _, first, _, _ in groups])
        yield from pa.Table.from_arrays(
            [firsts.column("turns"), firsts.column("conv_id"), pa.array([n for _, _, n, _ in groups], pa.int64()),
             pa.array([running.hexdigest() for *_, running in groups])],
            names=["turns", "conv_id", "n_convs", "ends_sha256"]).combine_chunks().to_batches()

    groups = []
    for batch in batches:
        keys = zip(batch.column("key").to_pylist(), batch.column("key2").to_pylist())
        for row, (key, n, ids) in enumerate(zip(keys, batch.column("n_convs").to_pylist(), batch.column("ids"))):
            if groups and groups[-1][0] == key:
                groups[-1][2] += n
                groups[-1][3].update(b"," + ids.as_py().encode())
            else:
                groups.append([key, batch.slice(row, 1), n, hashlib.sha256(ids.as_py().encode())])
        if len(groups) > 1:  # the last one may go on in the next batch
            yield from rows(groups[:-1])
            del groups[:-1]
    if groups:
        yield from rows(groups)


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Equal conversations as one row: ``turns`` (digest and words of each), ``conv_id`` (the
    smallest), ``n_convs``, and ``ends_sha256`` over all their ids in order.

    Texts are hashed where they are read and don't travel. A task holds the digests of one
    conversation's turns, 24 bytes each. Ids are joined in parts and hashed as a stream.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"),
                    F.xxhash64(role, text).alias("high"), F.xxhash64(text, role, F.lit(1)).alias("low"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.select(F.col("conv_id").cast("long"), F.transform(
        "turns", lambda t: F.struct(t.high.alias("high"), t.low.alias("low"), t.words.alias("words"))).alias("turns"))
    parts = (whole.groupBy(F.xxhash64("turns").alias("key"), F.xxhash64(F.lit(1), "turns").alias("key2"),
                           F.shiftright("conv_id", PART_BITS).alias("part"))
             .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"),
                  F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ordered = parts.repartition("key", "key2").sortWithinPartitions("key", "key2", "part")

    kind = whole.schema["turns"].dataType.simpleString()
    return ordered.select("key", "key2", "n_convs", "conv_id", "turns", "ids").mapInArrow(
        join_parts, f"turns {kind}, conv_id long, n_convs long, ends_sha256 string")


def merge_edges(edges: DataFrame) -> DataFrame:
    """Merge the nodes that stand on the first or last path of several shards.

    Sums over shards count what neighbours share once too often: on the path that a
    shard's first conversation has in common with earlier shards, each node has one child
    too many unless it is the last, and below it the words of the shared turns went unsaved. If an
    earlier conversation ends where that path ends, it was no leaf after all.
    """
    node, shard = Window.partitionBy("edge"), Window.partitionBy("shard", "common")
    rows = (edges.withColumn("common", F.col("opens") & (F.col("shard") > F.min("shard").over(node)))
            .withColumn("childless", (F.lag("n_children").over(node.orderBy("shard")) == 0).cast("long"))
            .withColumn("end", F.max(F.struct("depth", "path_words", "childless")).over(shard)))
    fixed = {"n_children": -(F.col("depth") < F.col("end.depth")).cast("long"), "n_leaves": -F.col("end.childless"),
             "saved_tokens": F.col("end.path_words") - F.col("path_words") + F.col("words")}
    return rows.groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        *[F.sum(F.col(c) + F.when(F.col("common"), fix).otherwise(0)).alias(c) for c, fix in fixed.items()],
        F.max("ends_sha256").alias("ends_sha256"), F.first("above").alias("above"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 500_000) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; those with the same number in a fixed order of
    their hashes. Null roles and texts count as empty, repeated rows as turns of their own.
    ``conversations`` (``conv_id``) may name conversations without any turn. Rows without a
    conv_id are left out; no conversations give no nodes. Other columns are ignored.

    One row per node, from the root at ``depth`` 0: ``conv_id``, the smallest of the ``n_convs``
    conversations that begin so; ``parent_conv_id``, that of the node above; ``n_children``;
    ``n_leaves``, childless nodes at or below it; ``saved_tokens``, the words that a shared
    cache of turns saves there and below; and ``ends_sha256``, over the ids of those that end here.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    distinct = distinct_conversations(turns, conversations).checkpoint()
    shards = (distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0) // shard_turns + 1

    def build(batches):
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            yield shard_nodes(pa.Table.from_batches(rows), TaskContext.get().partitionId())

    nodes = (distinct.repartitionByRange(shards, "turns").sortWithinPartitions("turns")
             .mapInArrow(build, NODE_SCHEMA).checkpoint())
    merged = merge_edges(nodes.where("edge is not null")).checkpoint()
    every = nodes.where("edge is null").unionByName(merged.drop("edge"), allowMissingColumns=True)
    tops = merged.select(F.col("edge").alias("above"), F.col("conv_id").alias("top"))
    if merged.count() <= BROADCAST_ROWS:
        tops = F.broadcast(tops)
    below = every.where("above is not null").join(tops, "above").withColumn("parent_conv_id", F.col("top"))
    return every.where("above is null").unionByName(below.drop("top")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
