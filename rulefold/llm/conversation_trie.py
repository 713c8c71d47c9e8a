"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns and dealt out in ranges, so that those with a
common opening are neighbours. Each shard finishes the nodes that only it holds. The
nodes on the paths where one shard ends and the next begins, the skeleton, are known to
all tasks; each shard counts its part of them, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.llm.frames import in_small_batches
from rulefold.session import broadcast_if_bounded, reliable_checkpoint

#: Bytes that stand for a turn in a path.
TURN_BYTES = 16
#: Bytes of conversation ids that a task holds for one skeleton node, and rows that it returns at once.
ENDS_BYTES = 1024 * 1024
BATCH_ROWS = 16_384

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: ``skeleton`` numbers a skeleton node of which the row is a part, ``parent`` a finished node's parent in the skeleton.
PART = f"skeleton long, parent long, {NODE}, ends binary"


@dataclass(slots=True)
class Node:
    """A node whose conversations are still being read; the rows ``below`` wait for its least conversation."""

    depth: int
    chars: int
    skeleton: int | None = None
    least: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: Any = None
    below: list[list] = field(default_factory=list)

    def finish(self) -> None:
        """Add what the node itself contributes to its subtree; all its members are known."""
        self.leaves = self.leaves or 1
        self.saved += (self.members - 1) * self.chars

    def adopt(self, child: Node) -> None:
        self.add(child.least, child.members)
        self.children, self.leaves, self.saved = self.children + 1, self.leaves + child.leaves, self.saved + child.saved

    def add(self, least: int | None, members: int) -> None:
        self.least = least if self.least is None else self.least if least is None else min(self.least, least)
        self.members += members


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    if a == b:
        return len(a) // TURN_BYTES
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES] else (low, middle - 1)
    return low


class Skeleton:
    """The trie of the paths at which shards begin; its nodes are numbered from the root, parents first."""

    def __init__(self, splitters: list[tuple[bytes, int, list[int]]]):
        self.splitters = [(path, conv_id) for path, conv_id, _ in splitters]
        self.nodes, self.parents, self.chains = [Node(0, 0)], [-1], []
        before, chain = b"", [0]
        for path, _, chars in splitters:
            chain = chain[: shared_turns(before, path) + 1]
            for depth in range(len(chain), len(path) // TURN_BYTES + 1):
                self.parents.append(chain[-1])
                chain.append(len(self.nodes))
                self.nodes.append(Node(depth, chars[depth - 1]))
            self.chains.append(chain)
            before = path

    def on_path(self, path: bytes, conv_id: int) -> list[int]:
        """The numbers of the skeleton nodes on a path, from the root on."""
        at = bisect_right(self.splitters, (path, conv_id))
        near = [(shared_turns(path, self.splitters[i][0]), i) for i in (at - 1, at) if 0 <= i < len(self.splitters)]
        depth, i = max(near)
        return self.chains[i][: depth + 1]


def _shard(skeleton: Skeleton, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a shard's sorted conversations into finished nodes and parts of skeleton nodes."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        stack: list[Node] = []

        def close() -> Iterator[list]:
            node = stack.pop()
            if node.skeleton is not None:
                yield from ends_so_far(node)
                yield [node.skeleton, None, node.least, node.depth, None, node.members, node.children, node.leaves, node.saved, None, None]
                return
            node.finish()
            above = stack[-1]
            above.adopt(node)
            for row in node.below:
                row[4] = node.least
            mine = [None, above.skeleton, node.least, node.depth, None, node.members, node.children, node.leaves, node.saved, (node.ends or hashlib.sha256()).hexdigest(), None]
            yield from node.below
            if above.skeleton is None:
                above.below.append(mine)
            else:
                yield mine

        def ends_so_far(node: Node) -> Iterator[list]:
            if node.ends:
                yield [node.skeleton, None, node.ends[0], node.depth, None, 0, 0, 0, 0, None, b",".join(b"%d" % i for i in node.ends)]
                node.ends = None

        before = None
        for batch in batches:
            for conv_id, path, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "chars"))):
                if path != before:
                    same = shared_turns(before, path) if before is not None else -1
                    while len(stack) > same + 1:
                        yield from close()
                    numbers = skeleton.on_path(path, conv_id)
                    for depth in range(len(stack), len(chars) + 1):
                        stack.append(Node(depth, chars[depth - 1] if depth else 0, numbers[depth] if depth < len(numbers) else None))
                    before = path
                end = stack[-1]
                end.add(conv_id, 1)
                if end.skeleton is None:
                    end.ends = end.ends or hashlib.sha256()
                    end.ends.update(b"%d" % conv_id if end.members == 1 else b",%d" % conv_id)
                else:
                    end.ends = end.ends or []
                    end.ends.append(conv_id)
                    if 8 * len(end.ends) > ENDS_BYTES:
                        yield from ends_so_far(end)
        while stack:
            yield from close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        for row in nodes(batches):
            rows.append(row)
            if len(rows) >= BATCH_ROWS or row[-1]:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node's ids, whose pieces come in order; only one piece is held at a time."""
    node, total = None, hashlib.sha256()
    for batch in batches:
        for skeleton, ends in zip(batch["skeleton"].to_pylist(), batch["ends"]):
            if node is not None and node != skeleton:
                yield pa.RecordBatch.from_pydict({"skeleton": [node], "ends_sha256": [total.hexdigest()]})
            if node != skeleton:
                node, total = skeleton, hashlib.sha256()
            else:
                total.update(b",")
            total.update(ends.as_buffer())
    if node is not None:
        yield pa.RecordBatch.from_pydict({"skeleton": [node], "ends_sha256": [total.hexdigest()]})


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's turns as one string of hashes, ``path``, with the length of each text in ``chars``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, TURN_BYTES)
    step = F.struct(F.col("turn").alias("turn"), said.alias("said"), F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long"), step.alias("step")).unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).alias("step")))
    steps = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    path = F.unhex(F.array_join(F.transform("steps.said", F.hex), ""))
    return steps.select("conv_id", path.alias("path"), F.col("steps.chars").alias("chars"))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each different opening of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists every
    ``conv_id``, so that those without turns count too. Two turns are equal if role and text
    are. A node of depth d is a sequence of d turns with which at least one conversation
    starts. It has the smallest ``conv_id`` of its members (and its parent's), their number,
    its children, the leaves below, ``saved_tokens`` (characters that need not be read again
    if every node of the subtree is read once for all its members) and the hash of the
    sorted ids of the conversations that end there, joined by commas.

    Turns stand in the order of ``turn``, NULL first, those with equal numbers in the order
    of their hashes; repeated rows are turns of their own. A NULL role or text is an empty
    one. Rows without a ``conv_id`` are no conversation. Without conversations there are no
    nodes, not even the root. A conversation's hashes, 16 bytes a turn, are held in one row.
    """
    spark = turns.sparkSession
    paths = in_small_batches(_paths(turns, conversations))
    # The id breaks ties, so that a very common conversation is spread over many shards.
    shards = reliable_checkpoint(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    first = shards.groupBy(F.spark_partition_id()).agg(F.min(F.struct("path", "conv_id", "chars")).alias("first"))
    skeleton = Skeleton(sorted((bytes(r.first.path), r.first.conv_id, r.first.chars) for r in first.collect()))
    schema = pa.schema([(n, t) for n, t in zip(StructType.fromDDL(PART).names, [pa.int64()] * 9 + [pa.string(), pa.binary()])])
    parts = reliable_checkpoint(shards.mapInArrow(_shard(skeleton, schema), PART))

    ends = parts.where("ends is not null").repartition("skeleton").sortWithinPartitions("skeleton", "conv_id").select("skeleton", "ends")
    hashes = dict(ends.mapInArrow(_hash_ends, "skeleton long, ends_sha256 string").collect())
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    for part in parts.where("skeleton is not null").groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), *sums).collect():
        node = skeleton.nodes[part.skeleton]
        node.least, node.members, node.children, node.leaves, node.saved = part.conv_id, part.n_convs, part.n_children, part.n_leaves, part.saved_tokens
    if not skeleton.splitters:
        return spark.createDataFrame([], NODE)
    for node, parent in reversed(list(zip(skeleton.nodes, skeleton.parents))):
        node.finish()
        if parent >= 0:
            skeleton.nodes[parent].adopt(node)
    none = hashlib.sha256().hexdigest()
    top = spark.createDataFrame([
        (i, n.least, n.depth, skeleton.nodes[p].least if p >= 0 else None, n.members, n.children, n.leaves, n.saved, hashes.get(i, none))
        for i, (n, p) in enumerate(zip(skeleton.nodes, skeleton.parents))
    ], f"skeleton long, {NODE}")
    above = broadcast_if_bounded(top.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above")))
    own = parts.where("skeleton is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    names = StructType.fromDDL(NODE).names
    return own.select(names).union(top.select(names))
