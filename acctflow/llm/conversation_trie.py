"""The prefix trie of a table of conversations: which openings they share, and what that saves.

A node stands for a distinct sequence of first turns. The steps:

1. Every conversation becomes its path, a 16-byte digest for each turn; texts are not moved again.
2. Splitters drawn from a sample of paths cut the sorted order of all paths into shards. Only the
   nodes on the splitters' own paths, the skeleton, can have conversations in more than one shard.
   The trie of the splitter paths is small and goes to every task.
3. Each task walks its sorted shard once and finishes all other nodes. For skeleton nodes it emits
   partial aggregates, which are reduced over the shards and then summed up the skeleton.

Equal conversations are told apart by their ids in the sorted order, so even a conversation that
makes up a third of the table is spread over many shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.scratch import Scratch

DIGEST = 16
#: Conversations in a shard while there are few shards, and the most shards.
SHARD_ROWS, MOST_SHARDS = 200, 1024
#: Sampled paths for each shard. A longer path than SPLITTER_TURNS is sampled by its first turns.
SAMPLED, SPLITTER_TURNS = 16, 256
#: Ids of conversations that end at one skeleton node, in one piece of their list.
PIECE_IDS = 10_000
NO_ENDS = hashlib.sha256().hexdigest()

# part: "node" is a finished node, "skeleton" a partial aggregate, "ends" a piece of a list of ids.
# skeleton_node is the node's own number, or for finished nodes that of a parent in the skeleton.
PARTS = ("part string, skeleton_node int, shard int, piece int, conv_id long, depth int, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, last_bytes long, ends string")

TOP = ("skeleton_node int, conv_id long, depth int, parent_conv_id long, n_convs long, "
       "n_children long, n_leaves long, saved_tokens long, ends string")


class Skeleton(NamedTuple):
    """The trie of the splitter paths; nodes[i][d] is the number of splitter i's node at depth d, 0 the root."""

    splitters: list[tuple[bytes, int]]
    nodes: list[list[int]]
    parents: list[int]


class Node:
    """An open node of the walk: its conversations so far, and its finished children until its least id is known."""

    __slots__ = ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "bytes", "ends", "waiting", "number")

    def __init__(self, size: int, number: int | None):
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.bytes, self.number = size, number
        self.ends, self.waiting = None, []


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    most = min(len(a), len(b)) // DIGEST
    if a[: most * DIGEST] == b[: most * DIGEST]:
        return most
    low, high = 0, most - 1  # the first `low` turns are equal, the first `high` + 1 are not
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def build_skeleton(sample: list[tuple[bytes, int]], shards: int) -> Skeleton:
    """Evenly spaced splitters of a sorted sample, with numbered nodes."""
    sample = sorted(set(sample))
    splitters = sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []
    nodes: list[list[int]] = []
    parents = [-1]
    for i, (path, _) in enumerate(splitters):
        known = shared_turns(splitters[i - 1][0], path) if i else 0
        own = nodes[i - 1][: known + 1] if i else [0]
        for _ in range(known, len(path) // DIGEST):
            parents.append(own[-1])
            own.append(len(parents) - 1)
        nodes.append(own)
    return Skeleton(splitters, nodes, parents)


def _deal(shared):
    """A task function that adds each path's shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = shared.value.splitters
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(splitters, key) for key in keys], pa.int32()))
    return run


def walk_shard(skeleton: Skeleton, shard: int, rows: Iterator[tuple[bytes, int, list[int]]]) -> Iterator[tuple]:
    """PARTS of one shard from its (path, conv_id, bytes of each turn) in sorted order, holding one path at a time."""
    sides = [(skeleton.splitters[i][0], skeleton.nodes[i]) for i in (shard - 1, shard) if 0 <= i < len(skeleton.splitters)]
    stack = [Node(0, 0)]
    last = b""
    pieces = 0

    def close() -> Iterator[tuple]:
        """Take the deepest node off the stack: finished into its parent, or as a partial aggregate."""
        nonlocal pieces
        node, depth = stack.pop(), len(stack)
        for child in node.waiting:
            yield (*child[:6], node.conv_id, *child[7:])
        if node.number is not None:
            yield ("skeleton", node.number, shard, None, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.bytes, None)
            if node.ends:
                yield ("ends", node.number, shard, pieces, *[None] * 8, ",".join(node.ends))
                pieces += 1
            return
        parent = stack[-1]
        leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.bytes
        row = ("node", parent.number, None, None, node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved, None, node.ends.hexdigest() if node.ends else NO_ENDS)
        if parent.number is None:
            parent.waiting.append(row)
        else:
            yield row
        parent.n_children += 1
        parent.n_leaves += leaves
        parent.saved += saved

    for path, conv_id, sizes in rows:
        same = shared_turns(last, path)
        while len(stack) > same + 1:
            yield from close()
        if len(sizes) > same:
            common = [(shared_turns(path, side), numbers) for side, numbers in sides]
            for depth in range(same + 1, len(sizes) + 1):
                stack.append(Node(sizes[depth - 1], next((numbers[depth] for turns, numbers in common if depth <= turns), None)))
        for node in stack:
            node.n_convs += 1
            node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        end = stack[-1]
        if end.number is None:
            if end.ends is None:
                end.ends = hashlib.sha256()
            else:
                end.ends.update(b",")
            end.ends.update(b"%d" % conv_id)
        else:
            if end.ends is None:
                end.ends = []
            end.ends.append(str(conv_id))
            if len(end.ends) == PIECE_IDS:
                yield ("ends", end.number, shard, pieces, *[None] * 8, ",".join(end.ends))
                end.ends, pieces = None, pieces + 1
        last = path
    while stack:
        yield from close()


def _walk(shared):
    """A task function over rows sorted by shard, path and conv_id."""
    names = [column.split()[0] for column in PARTS.split(", ")]
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    schema = pa.schema([(column.split()[0], kinds[column.split()[1]]) for column in PARTS.split(", ")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id", "sizes")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        source = rows(batches)
        ahead = next(source, None)

        def one_shard(shard: int) -> Iterator[tuple[bytes, int, list[int]]]:
            nonlocal ahead
            while ahead is not None and ahead[0] == shard:
                yield ahead[1:]
                ahead = next(source, None)

        while ahead is not None:
            for part in walk_shard(shared.value, ahead[0], one_shard(ahead[0])):
                waiting.append(part)
                if len(waiting) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], names)
                    waiting = []
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], names)
    return run


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each skeleton node's list, from its pieces in order; no list is held whole."""
    done: list[tuple[int, str]] = []
    node, digest = None, hashlib.sha256()
    for batch in batches:
        for number, ends in zip(batch.column("skeleton_node").to_pylist(), batch.column("ends").to_pylist()):
            if number != node:
                done += [] if node is None else [(node, digest.hexdigest())]
                node, digest = number, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
    done += [] if node is None else [(node, digest.hexdigest())]
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int32()), pa.array([h for _, h in done], pa.string())], ["skeleton_node", "ends"])


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Rows (conv_id, path, sizes): digests and UTF-8 text sizes of each conversation's turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * DIGEST)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # collect_list leaves nulls out
    return listed.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))


def prefix_trie(spark: SparkSession, turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    turns has conv_id, turn, role and text; other columns are not read. Turns are ordered by turn, null
    first, and equal ones by their content. Null roles and texts are empty. Rows without conv_id are
    left out. `ids` may list conversations (column conv_id) that include some without any turn; these
    end at the root. Without conversations there is no node.

    conv_id is the least id of the node's conversations and names the node together with its depth;
    parent_conv_id is the parent's (null at the root). n_convs counts the conversations that begin with
    the node's turns, n_children and n_leaves its children and the childless nodes below or at it.
    saved_tokens sums, over the nodes below and at it, the bytes of the last text times the conversations
    beyond the first. ends_sha256 is the SHA-256 of the ids of conversations that end here, ascending
    and joined by commas.

    A conversation's digests, 20 bytes a turn, are held by one task. Copies of a conversation of more
    than SPLITTER_TURNS turns stay in one shard.
    """
    scratch = Scratch(spark, "conversation-trie")
    paths = scratch.save(conversation_paths(turns, ids), "paths")
    total = paths.count()
    shards = min(MOST_SHARDS, total // SHARD_ROWS + 1)
    every = max(1, total // (SAMPLED * shards))
    whole = F.octet_length("path") <= SPLITTER_TURNS * DIGEST
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select(F.substring("path", 1, SPLITTER_TURNS * DIGEST), F.when(whole, F.col("conv_id")).otherwise(-(1 << 63)))
    skeleton = build_skeleton([(bytes(path), conv_id) for path, conv_id in sample.collect()], shards)
    shared = spark.sparkContext.broadcast(skeleton)
    dealt = paths.mapInArrow(_deal(shared), "conv_id long, path binary, sizes array<int>, shard int").repartition(shards, "shard")
    parts = scratch.save(dealt.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(_walk(shared), PARTS), "parts")
    top = spark.createDataFrame(_join_skeleton(parts, skeleton), TOP)
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")]
    least = F.broadcast(top.select("skeleton_node", F.col("conv_id").alias("_parent")))
    finished = parts.where("part = 'node'").join(least, "skeleton_node", "left").withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    return finished.select(*columns).union(top.select(*columns))


def _join_skeleton(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's nodes from their reduced partial aggregates. There are at most MOST_SHARDS * SPLITTER_TURNS + 1."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    reduced = parts.where("part = 'skeleton'").groupBy("skeleton_node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("last_bytes").alias("last_bytes"))
    nodes = {r.skeleton_node: r.asDict() for r in reduced.collect()}
    lists = parts.where("part = 'ends'").repartition("skeleton_node").sortWithinPartitions("skeleton_node", "shard", "piece").select("skeleton_node", "ends")
    ends = {r.skeleton_node: r.ends for r in lists.mapInArrow(_hash_lists, "skeleton_node int, ends string").collect()}
    for number in sorted(nodes, reverse=True):  # a child's number is greater than its parent's
        node = nodes[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["last_bytes"]
        if number:
            parent = nodes[skeleton.parents[number]]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return [(n, x["conv_id"], x["depth"], nodes[skeleton.parents[n]]["conv_id"] if n else None,
             *(x[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), ends.get(n, NO_ENDS)) for n, x in nodes.items()]
