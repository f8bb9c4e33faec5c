"""Near duplicates by exact Jaccard similarity of word shingles, with vertical partitioning.

The order of all shingles (by their numbers) is cut into fragments, alike for all
documents of similar size. Two sets that are similar enough differ in so few
shingles that at least one fragment holds the same shingles in both; documents
that share such a fragment meet in a group. Inside a group the overlap is counted
fragment by fragment and summed for each pair. Only links that join something new
leave a group, so no list of pairs is ever written, however many near copies a
text has.

The similarity is exact. What is not exact is naming: shingles and sets are known
by 64-bit numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisample.llm.links import components
from equisample.llm.shingles import ODD, mix, shingle_sets, slices
from equisample.llm.tables import cut, without_copies

#: Shingles of one side of a tile: large groups are compared tile by tile.
TILE = 1_000_000
#: Sets of one side of a tile; a task holds a matrix of the sets of both sides.
SETS = 2048
#: Columns of the overlap count that are held as a matrix at once.
WIDTH = 1024


def set_name(s: np.ndarray) -> int:
    """The number by which a set of shingles is known."""
    total = mix(s ^ ODD).sum(dtype=np.uint64) + np.uint64(len(s))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


class Fragments:
    """How the shingle order is cut for sets of a given size.

    Sizes fall into classes whose bounds grow by 100 / percent, so a pair that is
    similar enough has its smaller set in the class of the larger one or the class
    below. For the largest sizes of a class, two linked sets differ in at most
    ``differ`` shingles; with more fragments than that, one of them is equal.

    A fragment of very few shingles is weak: one common passage can fill it in many
    unlike documents. There are as many spare fragments as a set of the class usually has weak
    ones, so that an equal fragment remains when those are left out. A set
    with more weak fragments than that keeps them all, except empty ones, which say
    nothing. Two linked sets that both have more empty fragments than spare ones may
    have no other fragment in common; such sets also send pairs of their first shingles.
    """

    def __init__(self, percent: int):
        self.percent, self.tops, self.cuts = percent, [1], [None]

    @staticmethod
    def _spared(size: int, needed: int) -> tuple[int, int, int]:
        """Number of fragments, of spare ones among them, and the most shingles of a weak one."""
        for weak in (3, 2, 1, 0):
            spare = 0
            for _ in range(12):
                mean = size / (needed + spare)
                usual = (needed + spare) * sum(math.exp(-mean) * mean ** i / math.factorial(i) for i in range(weak + 1))
                spare = math.ceil(usual + 2 * math.sqrt(usual) + needed / 10)
                if spare > needed / 3 + 2:
                    break
            else:
                return needed + spare, spare, weak
        return needed, 0, 0

    def class_of(self, n: int) -> int:
        while self.tops[-1] < n:
            low = self.tops[-1] + 1
            top = max(low, (100 * low) // self.percent)
            differ = (2 * top * (100 - self.percent)) // (100 + self.percent)
            self.tops.append(top)
            self.cuts.append(self._spared(low, differ + 1) if differ else None)
        return int(np.searchsorted(self.tops, n))

    def _first_pairs(self, s: np.ndarray, c: int) -> np.ndarray:
        """A number for each pair of the first shingles: two linked sets have their first two common shingles among these."""
        common = -(-self.percent * len(s) // 100)
        if self.percent * (self.tops[c - 1] + 1) <= 100:  # linked sets of this class may have a single shingle in common
            return mix(s[:len(s) - common + 1] * ODD + np.uint64(c))
        i, j = np.triu_indices(min(len(s), len(s) - common + 2), 1)
        return mix(mix(s[i] + np.uint64(c)) * ODD + s[j])

    def keys(self, s: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For the class of a set and the next one: the class, one number for each fragment, and how many numbers a
        linked set shares at least when this is one of them."""
        own, found = self.class_of(len(s)), []
        self.class_of(self.tops[own] + 1)
        for c in (own, own + 1):
            if self.cuts[c] is None:
                continue
            count, spare, weak = self.cuts[c]
            at = ((s >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            strong = np.diff(starts, append=len(s)) > weak
            at, content = at[starts], np.add.reduceat(mix(s * ODD), starts)
            shared = spare + 1 - (count - int(strong.sum()))
            if shared > 0:
                at, content = at[strong], content[strong]
                shared = np.full(len(at), shared)
            else:
                # A linked set may have left out its weak fragments, so a single strong one is enough.
                shared = np.where(strong, 1, max(1, spare + 1 - (count - len(at))))
            keys = mix(content + mix(at + np.uint64(c << 32)) * ODD)
            if count - len(at) > spare:
                pairs = self._first_pairs(s, c)
                keys, shared = np.concatenate((keys, pairs)), np.concatenate((shared, np.ones(len(pairs), np.int64)))
            found.append((c, keys, shared))
        return found


def _longs(values) -> pa.Array:
    return pa.array(np.asarray(values).view(np.int64) if isinstance(values, np.ndarray) else values, pa.int64())


def shingle_facts(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, mark (a number of the text), n_shingles and node (the number of the shingle set; null without words), one row per row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [(len(s), set_name(s) if len(s) else None) for s in shingle_sets(part.column("text"), words)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("mark"), _longs([n for n, _ in sets]),
                                                  _longs([name for _, name in sets])], ["doc_id", "mark", "n_shingles", "node"])

    return (docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
            .mapInArrow(run, "doc_id long, mark long, n_shingles long, node long"))


def _fragment_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """key, node, size_class, shared: a row for each key of each set; ``shared`` is how many keys a linked set has in
    common at least when this is one of them. A task sends a set once, however many copies it reads."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, seen = Fragments(percent), set()
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for s in shingle_sets(part.column("text"), words):
                    if len(s) and (name := set_name(s)) not in seen:
                        seen.add(name)
                        found += [(keys, shared, name, c) for c, keys, shared in cuts.keys(s)]
                if found:
                    keys, shared, *rest = zip(*found)
                    rest = (np.repeat(np.array(x, dtype=np.int64), [len(k) for k in keys]) for x in rest)
                    yield pa.RecordBatch.from_arrays([_longs(np.concatenate(keys)), *map(_longs, rest), _longs(np.concatenate(shared))],
                                                     ["key", "node", "size_class", "shared"])

    return docs.select("text").mapInArrow(run, "key long, node long, size_class long, shared long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """node, shingles: the sets themselves."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text"), words) if len(s)]
                ends = np.cumsum([0, *map(len, sets)])
                flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [_longs([set_name(s) for s in sets]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _longs(flat))], ["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles array<long>")


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a group, at most one for each set."""
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, of = values[order], of[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    of = of[shared]
    column = np.cumsum(new[shared]) - 1
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = column[-1] + 1 if len(column) else 0
    for a in range(0, width, WIDTH):
        lo, hi = np.searchsorted(column, (a, a + WIDTH))
        part = np.zeros((len(sets), min(WIDTH, width - a)), dtype=np.float32)
        part[of[lo:hi], column[lo:hi] - a] = 1
        overlap += part @ part.T
    linked = np.concatenate([(100 + percent) * overlap[a:a + WIDTH].astype(np.int64) >= percent * (sizes[a:a + WIDTH, None] + sizes)
                             for a in range(0, len(sets), WIDTH)])
    links, left = [], np.ones(len(sets), dtype=bool)
    while left.any():
        start = int(np.argmax(left))
        left[start], reached = False, linked[start] & left
        while (more := reached & left).any():
            left &= ~more
            links += [(int(nodes[start]), int(x)) for x in nodes[more]]
            reached = linked[more].any(axis=0)
    return links


def _compare(groups: DataFrame, percent: int) -> DataFrame:
    """a, b: the links found in each tile; the rows of a tile arrive one after another."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = spanning_links(np.array(nodes), sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([_longs([a for a, _ in found]), _longs([b for _, b in found])], ["a", "b"])

        for batch in batches:
            shingles = batch.column("shingles")
            for i, (*at, node) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("hub", "i", "j", "node")))):
                if at != tile:
                    if len(sets) > 1:
                        yield links()
                    tile, nodes, sets = at, [], []
                if not nodes or nodes[-1] != node:
                    nodes.append(node)
                    sets.append(np.array(shingles[i].values.to_numpy(), dtype=np.int64))
        if len(sets) > 1:
            yield links()

    tiles = groups.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j", "node")
    return tiles.select("hub", "i", "j", "node", "shingles").mapInArrow(run, "a long, b long")


def _tiled(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """hub, node, i, j: the tiles in which each set of a group is compared, so that any two sets meet in one.

    ``members`` has hub and node, ``sizes`` node and n (shingles). Both the sets and the shingles of a tile are bounded.
    """
    tiles = (members.join(sizes, "node").groupBy("hub")
             .agg(F.ceil(F.greatest(F.sum("n") / TILE, F.count("*") / SETS)).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    return (members.join(tiles, "hub").withColumn("own", own)
            .select("hub", "node", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
            .select("hub", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _rooted(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The facts of each document with root, the number of its group of near duplicates; null without words."""
    facts = cut(shingle_facts(docs, words))
    by_key = Window.partitionBy("key")
    found = (_fragment_keys(docs, words, percent)
             .withColumn("hub", F.min("node").over(by_key)).withColumn("last", F.max("node").over(by_key)).where("hub < last"))
    # A set that has fewer keys in common with all others than one link needs is linked with none.
    members = cut(found.groupBy("node", "size_class").agg(F.count("*").alias("n"), F.min("shared").alias("shared"), F.collect_set("hub").alias("hubs"))
                  .where("n >= shared").select(F.explode("hubs").alias("hub"), "node").distinct())
    readers = (facts.join(members.select("node").distinct(), "node", "left_semi")
               .groupBy("node").agg(F.min("doc_id").alias("id")).select("id").distinct())
    sets = _sets(docs.join(readers, docs["doc_id"].eqNullSafe(readers["id"]), "left_semi"), words)
    sizes = facts.groupBy("node").agg(F.max("n_shingles").alias("n"))
    roots = components(_compare(_tiled(members, sizes).join(sets, "node"), percent))
    return facts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents are
    linked when ``percent`` in a hundred or more of all their distinct shingles of
    ``words`` words are common to both. A text of fewer words is one shingle; a text
    that is null or has no words is linked with nothing. Rows that repeat a doc_id
    are documents of their own. An empty table gives an empty result.

    Returns doc_id, n_shingles, component_id: the smallest doc_id that links lead to.
    """
    named = _rooted(docs, words, percent)
    firsts = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return named.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; all columns stay.

    The row with the smallest doc_id stays; a null doc_id comes after all others.
    Texts that are null or have no words all stay.
    """
    rows = (_rooted(docs, words, percent).where("root is not null").groupBy("root", "doc_id", "mark").agg(F.count("*").alias("n"))
            .withColumn("place", F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce("doc_id", F.lit(0)).alias("id"), "mark")))
    firsts = rows.groupBy("root").agg(F.min("place").alias("first"))
    copies = rows.join(firsts, "root").withColumn("kept", F.col("place") == F.col("first")).where("not kept or n > 1")
    return without_copies(docs, F.xxhash64("text"), copies.select("doc_id", "mark", "kept"))
