"""The trie of conversation prefixes: which conversations begin alike, for how long, and what sharing them saves.

Conversations are dealt into shards of neighbouring ids. A shard indexes its turns
vertically: for each position and turn, a bitset of the conversations that have this
turn there. Walking depth first, the conversations below a node are its own bitset,
and one intersection with an index entry gives each child's. A node has the same name in
every shard, so counts are added up and merged by name.

What a node's subtree adds up to is counted without gathering the subtree. Every node
belongs to the smallest conversation that passes through it, and what a conversation
owns is always the end of its path. So each shard knows which of its conversations'
nodes count there, and adds them up towards the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisample.llm.tables import cut

#: Conversations and turns of one shard; a longer conversation is a shard of its own.
CONVERSATIONS, TURNS = 4096, 65_536
#: Bytes of a turn's name and of a node's.
NAME = 16
ROOT = bytes(NAME)
#: Rows handed over at a time.
ROWS = 8192


def named_turns(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row per conversation: conv_id, and its turns in order as 16-byte names and lengths of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length of the role tells where it ends.
    name = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, NAME)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", name.alias("name"), F.octet_length(text).alias("size"))
    found = (turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    if ids is not None:
        found = ids.select("conv_id").where("conv_id is not null").distinct().join(found, "conv_id", "left")
    return found.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("t.name", F.array().cast("array<binary>")).alias("names"),
                        F.coalesce("t.size", F.array().cast("array<int>")).alias("sizes"))


def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The conversations of a task in shards of bounded size."""
    shard, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            turns += len(row["names"])
            if shard and (len(shard) == CONVERSATIONS or turns > TURNS):
                yield shard
                shard, turns = [], len(row["names"])
            shard.append(row)
    if shard:
        yield shard


def members_of(bitset: int) -> Iterator[int]:
    """The numbers in a bitset, smallest first."""
    while bitset:
        low = bitset & -bitset
        yield low.bit_length() - 1
        bitset ^= low


def walk(shard: list[dict]) -> Iterator[tuple[bytes, bytes | None, int, int, int]]:
    """Every node of a shard's trie, parents first.

    Its name, its parent's, its depth, and the bitsets of its conversations and of those that end there.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, row in enumerate(shard):
        for position, name in enumerate(row["names"]):
            postings[position, name] = postings.get((position, name), 0) | 1 << i
        ended[len(row["names"])] = ended.get(len(row["names"]), 0) | 1 << i
    stack = [(ROOT, None, 0, (1 << len(shard)) - 1)]
    while stack:
        node, parent, depth, members = stack.pop()
        ends = members & ended.get(depth, 0)
        yield node, parent, depth, members, ends
        rest = members ^ ends
        while rest:
            turn = shard[next(members_of(rest))]["names"][depth]
            child = rest & postings[depth, turn]
            stack.append((hashlib.sha256(node + turn).digest()[:NAME], node, depth + 1, child))
            rest ^= child


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded length."""
    rows = iter(rows)
    while held := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def count_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of each shard: its conversations, the smallest of them, and the list of those that end there."""
    def rows() -> Iterator[tuple]:
        for shard in shards(batches):
            for node, parent, depth, members, ends in walk(shard):
                ended = [shard[i]["conv_id"] for i in members_of(ends)]
                yield (node, parent, depth, shard[next(members_of(members))]["conv_id"], members.bit_count(),
                       ",".join(map(str, ended)) or None, ended[0] if ended else None)

    return _batches(rows(), pa.schema([
        ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
        ("ends", pa.string()), ("first_end", pa.int64())]))


def count_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of each shard, what the shard's conversations add to its leaves and to the text saved below it.

    Rows carry ``owned``, the depth from which on a conversation owns its path (null: nowhere),
    and ``leaf``, whether it owns a node without children. A conversation saves the texts
    on its path that it does not own.
    """
    def rows() -> Iterator[tuple]:
        for shard in shards(batches):
            leaf, shared = 0, {}
            for i, row in enumerate(shard):
                leaf |= bool(row["leaf"]) << i
                length = len(row["names"])
                for depth in range(1, length + 1 if row["owned"] is None else min(row["owned"], length + 1)):
                    shared[depth] = shared.get(depth, 0) | 1 << i
            nodes, saved = [], {}
            for node, parent, depth, members, _ in walk(shard):
                size = shard[next(members_of(members))]["sizes"][depth - 1] if depth else 0
                saved[node] = size * (members & shared.get(depth, 0)).bit_count()
                nodes.append((node, parent, (members & leaf).bit_count()))
            for node, parent, leaves in reversed(nodes):  # children come before their parents
                yield node, leaves, saved[node]
                if parent is not None:
                    saved[parent] += saved[node]

    return _batches(rows(), pa.schema([("node", pa.binary()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())]))


def hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, joined in the order in which they come; no list is held whole."""
    def rows() -> Iterator[tuple]:
        node, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["node"] != node:
                    if node is not None:
                        yield node, digest.hexdigest()
                    node, digest = row["node"], hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(row["ends"].encode())
        if node is not None:
            yield node, digest.hexdigest()

    return _batches(rows(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation, as a node of a trie.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are ordered
    by number, those without one first; turns of equal number are ordered by a hash of their
    content, and repeated rows are repeated turns. A null role or text is empty. Rows without
    a conv_id take no part. ``ids`` may list the conv_id of conversations that count even if
    they have no turns. Without any conversation there is no node.

    Returns for each node, the root without turns included: conv_id (its smallest
    conversation), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes without
    children in its subtree), saved_tokens (bytes of text in the subtree that are stored
    once instead of once per conversation) and ends_sha256 (SHA-256 of the ids of conversations
    that end there, ascending and joined by commas).
    """
    convs = cut(named_turns(turns, ids).repartitionByRange("conv_id").sortWithinPartitions("conv_id"))
    parts = cut(convs.select("conv_id", "names").mapInArrow(
        count_members, "node binary, parent binary, depth long, conv_id long, n_convs long, ends string, first_end long"))
    merged = parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = cut(merged.join(children, "node", "left"))
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max(F.col("n_children").isNull()).alias("leaf"))
    sums = (convs.join(owners, "conv_id", "left").mapInArrow(count_subtrees, "node binary, n_leaves long, saved_tokens long")
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    ends = (parts.where("ends is not null").select("node", "first_end", "ends").repartition("node")
            .sortWithinPartitions("node", "first_end").mapInArrow(hash_ends, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
