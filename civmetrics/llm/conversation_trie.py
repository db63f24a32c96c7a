"""Prefix trie of conversations: where they share their first turns, found by intersecting bitmaps of turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civmetrics.llm.storage import stored

ROOT = bytes(16)

PART = "key binary, block long, depth int, conv_id long, n_convs long, n_ends long, length long, above array<binary>, ends string"
NODE = "key binary, depth int, conv_id long, n_convs long, n_ends long, length long, above array<binary>, ends_sha256 string"


class TurnBitmaps:
    """Vertical index of a block of conversations.

    For every (position, turn) one integer holds the conversations with that
    turn there: bit i stands for the i-th conversation. ``turns`` lists each
    conversation's turns as (digest, length).
    """

    def __init__(self, turns: list[list[tuple[bytes, int]]]):
        self.turns = turns
        self.having: dict[tuple[int, bytes], int] = {}
        self.ending: dict[int, int] = {}
        for i, talk in enumerate(turns):
            bit = 1 << i
            self.ending[len(talk)] = self.ending.get(len(talk), 0) | bit
            for at, (turn, _) in enumerate(talk):
                self.having[at, turn] = self.having.get((at, turn), 0) | bit

    def nodes(self) -> Iterator[tuple[list[bytes], int, int, int]]:
        """Depth first, every shared beginning: (keys from the root down, members, members that end here, last length).

        A node's key digests its turns in order, so equal beginnings have equal
        keys in every block. The list of keys is reused; read it before going on.
        """
        path: list[bytes] = []
        waiting = [(0, ROOT, (1 << len(self.turns)) - 1, 0)]
        while waiting:
            depth, key, members, length = waiting.pop()
            del path[depth:]
            path.append(key)
            ends = members & self.ending.get(depth, 0)
            yield path, members, ends, length
            rest = members ^ ends
            while rest:
                turn, length = self.turns[(rest & -rest).bit_length() - 1][depth]
                child = rest & self.having[depth, turn]
                rest ^= child
                waiting.append((depth + 1, hashlib.md5(key + turn).digest(), child, length))


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def _block_nodes(block: int, ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    for path, members, ends, length in TurnBitmaps(turns).nodes():
        depth = len(path) - 1
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        yield (path[-1], block, depth, ids[(members & -members).bit_length() - 1], members.bit_count(), ends.bit_count(), length,
               above, ",".join(str(ids[i]) for i in _members(ends)))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


PART_ARROW = pa.schema([("key", pa.binary()), ("block", pa.int64()), ("depth", pa.int32()), ("conv_id", pa.int64()),
                        ("n_convs", pa.int64()), ("n_ends", pa.int64()), ("length", pa.int64()),
                        ("above", pa.list_(pa.binary())), ("ends", pa.string())])
NODE_ARROW = pa.schema([("key", pa.binary()), ("depth", pa.int32()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                        ("n_ends", pa.int64()), ("length", pa.int64()), ("above", pa.list_(pa.binary())), ("ends_sha256", pa.string())])


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of every block; rows come in the order of block, conversation and turn."""

    def nodes() -> Iterator[tuple]:
        now, ids, turns = None, [], []
        for batch in batches:
            for block, conv, turn, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != now:
                    if ids:
                        yield from _block_nodes(now, ids, turns)
                    now, ids, turns = block, [], []
                if not ids or ids[-1] != conv:
                    ids.append(conv)
                    turns.append([])
                if turn is not None:
                    turns[-1].append((turn, length))
        if ids:
            yield from _block_nodes(now, ids, turns)

    yield from _batches(nodes(), PART_ARROW)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from the blocks' shares of it; rows come in the order of key and block.

    Blocks hold ascending ranges of ids, so the first share names the smallest
    member and the lists of ended conversations follow one another.
    """
    nothing = hashlib.sha256().hexdigest()

    def nodes() -> Iterator[tuple]:
        node, digest = None, None
        for batch in batches:
            for key, _, depth, conv, convs, n_ends, length, above, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node is None or node[0] != key:
                    if node is not None:
                        yield (*node, digest.hexdigest() if digest else nothing)
                    node, digest = [key, depth, conv, 0, 0, length, above], None
                node[3] += convs
                node[4] += n_ends
                if n_ends:
                    if digest:
                        digest.update(b",")
                    digest = digest or hashlib.sha256()
                    digest.update(ends.encode())
        if node is not None:
            yield (*node, digest.hexdigest() if digest else nothing)

    yield from _batches(nodes(), NODE_ARROW)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_bits: int = 10) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d is a sequence of d turns, equal in role and text, that at
    least one conversation begins with; depth 0 is the root of all. Columns:
    conv_id (smallest member; with ``depth`` it names the node), depth,
    parent_conv_id (null for the root), n_convs (members), n_children, n_leaves
    (childless nodes in the subtree, the node included), saved_tokens (over the
    subtree, members beyond the first times the characters of the node's last
    text: what storing shared turns once would save) and ends_sha256 (digest of
    the ascending, comma-joined ids of members that have no further turn).

    Turns are ordered by ``turn``, null first, and equal numbers by a digest of
    their content; repeated rows are repeated turns. Null role or text counts as
    empty. Rows without a conv_id are ignored. ``conversations`` may name
    conversations (conv_id) without any turn; they are members of the root.
    Other columns are ignored, and an empty table has no nodes.

    Conversations are dealt to blocks of 2**block_bits neighbouring ids. Each block
    walks its own bitmaps, and equal nodes of all blocks are merged. Only nodes
    with two members or more can have anything to add up, so just these go
    through the doubling rounds that sum over subtrees: after round k a node has
    summed all nodes less than 2**k levels below. A task holds one block, so
    memory follows the longest conversations.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), F.unhex(content).alias("digest"),
                        F.length(text).cast("long").alias("length"))
    if conversations is not None:
        kind = rows.schema["turn"].dataType
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(kind).alias("turn"),
                                                     F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("long").alias("length")))
    parts = (rows.where("conv_id is not null").withColumn("block", F.shiftright("conv_id", block_bits))
             .repartition("block").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
             .select("block", "conv_id", "digest", "length").mapInArrow(_index, PART))
    nodes = stored(parts.repartition("key").sortWithinPartitions("key", "block").mapInArrow(_merge, NODE), "trie-nodes")

    shared = nodes.where("n_convs > 1")
    parent = F.get("above", F.lit(0)).alias("parent")
    children = (nodes.where("depth > 0").select(parent, F.when(F.col("n_convs") == 1, 1).alias("alone"))
                .join(shared.select(F.col("key").alias("parent")), "parent")
                .groupBy("parent").agg(F.count("*").alias("n_children"), F.count("alone").alias("alone")))
    sums = stored(shared.join(children, F.col("key") == F.col("parent"), "left").select(
        "key", "depth", "above", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("alone", F.lit(0)).alias("alone"), "n_convs", "length")
        .select("key", "depth", "above", "n_children",
                (F.col("alone") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
                ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens")), "trie-sums")
    deepest, reach = sums.agg(F.max("depth")).first()[0] or 0, 0
    while 1 << reach <= deepest:
        below = (sums.where(F.col("depth") >= 1 << reach).groupBy(F.get("above", F.lit(reach)).alias("top"))
                 .agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")))
        sums = stored(sums.join(below, F.col("key") == F.col("top"), "left").select(
            "key", "depth", "above", "n_children", (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens")), "trie-sums")
        reach += 1

    owners = shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("owner"))
    return (nodes.join(sums.drop("depth", "above"), "key", "left").withColumn("parent", parent).join(owners, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"),
                    F.when(F.col("depth") > 0, F.coalesce("owner", "conv_id")).alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", F.col("n_convs") - F.col("n_ends")).alias("n_children"),
                    F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"), "ends_sha256"))
