"""The prefix trie against one built in plain Python, on small made-up dialogues."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from equisample.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(dialogues: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv_id in sorted(dialogues):
        for depth in range(len(dialogues[conv_id]) + 1):
            members[tuple(dialogues[conv_id][:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
    return sorted(((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), *below[node],
                    hashlib.sha256(",".join(str(c) for c in ids if len(dialogues[c]) == len(node)).encode()).hexdigest())
                   for node, ids in members.items()), key=lambda r: r[:2])


def found(df) -> list[tuple]:
    assert df.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_random_dialogues(spark):
    rng = random.Random(5)
    dialogues = {c * 7 - 50: [(rng.choice(["user", "bot"]), rng.choice(["é", "b", "cc"])) for _ in range(rng.randrange(5))]
                 for c in range(150)}
    dialogues[2000] = [("user", "é")] * 500  # a long one
    rows = [(c, n, *turn, 1) for c, turns in dialogues.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in dialogues] * 2, "conv_id long")
    assert found(trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == expected(dialogues)


def test_shards_are_bounded():
    """Shards of any size hold every conversation once."""
    import pyarrow as pa

    rows = [{"conv_id": c, "names": [b"x"] * (c % 4)} for c in range(20_000)] + [{"conv_id": -1, "names": [b"x"] * 100_000}]
    shards = list(trie.shards(pa.RecordBatch.from_pylist(rows[i:i + 3000]) for i in range(0, len(rows), 3000)))
    assert [r for shard in shards for r in shard] == rows
    assert max(map(len, shards)) == trie.CONVERSATIONS and len(shards[-1]) == 1


def test_odd_rows(spark):
    """Null roles, texts, numbers and ids, repeated rows, and a text that looks like a role and a text."""
    rows = [(1, None, None, None, 1), (1, 2, "a", "b", 1), (1, 2, "a", "b", 1), (2, None, "", "", 1), (2, 1, "a", "b", 1),
            (None, 1, "a", "b", 1), (3, 1, "a:b", "c", 1), (4, 1, "a", "b:c", 1)]
    dialogues = {1: [("", ""), ("a", "b"), ("a", "b")], 2: [("", ""), ("a", "b")], 3: [("a:b", "c")], 4: [("a", "b:c")]}
    assert found(trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected(dialogues)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found(trie.prefix_trie(none)) == []
    only_ids = spark.createDataFrame([(3,), (1,), (None,)], "conv_id long")
    assert found(trie.prefix_trie(none, only_ids)) == expected({1: [], 3: []})
