"""Mixing sources to target weights by the cube method.

Each source gets a target share of all words. A document is taken as many whole
times as its source's target asks for, and the rest is a probability. The cube
method turns these probabilities into yes or no: it moves them, three documents at
a time, along the direction that changes neither the number of documents nor the
number of words, until one of the three is decided. Blocks of a source do this
side by side and leave two open documents each; those are gathered into new blocks
until a source has a dozen left, which are decided together so that its words come
closest to the target.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisample.llm.shingles import count_words, slices
from equisample.llm.tables import cut

WEIGHTS = (5, 2, 1)
MOST_TIMES = 3
BLOCK = 4096
LANDING = 12


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size: the number of words of each whole text; null has none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("source"),
                                                  pa.array(count_words(part.column("text")), pa.int64())],
                                                 ["doc_id", "source", "size"])

    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    return rows.mapInArrow(run, "doc_id long, source string, size long")


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_TIMES) -> DataFrame:
    """source, place, source_size, docs, target: how many words the mix takes of each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    words of all. No target exceeds ``most`` times its source; what is left over goes
    to the others by weight. Works on one row per source.
    """
    everything = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    per = (rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
           .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
           .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
           .withColumn("top", F.col("source_size") * most).withColumn("ratio", F.col("top") / F.col("weight")))
    # If all sources with a smaller ratio stop at their top, the others get this many words per unit of weight.
    per = per.withColumn("unit", (F.sum("source_size").over(whole) - F.coalesce(F.sum("top").over(everything), F.lit(0)))
                         / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(everything), F.lit(0))))
    unit = F.min(F.when(F.col("ratio") > F.col("unit"), F.struct("ratio", "unit"))).over(whole)["unit"]
    return per.select("source", "place", "source_size", "docs", F.least(
        F.col("top").cast("double"), F.coalesce(unit * F.col("weight"), F.col("top").cast("double"))).alias("target"))


def flight(size: list[int], p: list[float], leave: int, rng: random.Random) -> None:
    """Move the probabilities ``p`` in place until ``leave`` (two at least) are undecided.

    The sums of ``p`` and of ``p`` times ``size`` stay as they are.
    """
    waiting = [i for i in range(len(p)) if 0 < p[i] < 1]
    waiting.reverse()
    undecided, held = len(waiting), []
    while undecided > max(2, leave):
        while len(held) < 3:
            held.append(waiting.pop())
        a, b, c = held
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(u):
            u = (1, -1, 0)
        up = min((1 - p[i]) / d if d > 0 else -p[i] / d for i, d in zip(held, u) if d)
        down = min(p[i] / d if d > 0 else (p[i] - 1) / d for i, d in zip(held, u) if d)
        step = up if rng.random() * (up + down) < down else -down
        for i, d in zip(held, u):
            p[i] += step * d
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = float(p[i] > 0.5)
        still = [i for i in held if 0 < p[i] < 1]
        undecided -= len(held) - len(still)
        held = still


def land(size: list[int], p: list[float]) -> None:
    """Decide the last few so that the number of words, then of documents, changes least."""
    left = [i for i in range(len(p)) if 0 < p[i] < 1]
    if left:
        choice = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
        change = choice - np.array([p[i] for i in left])
        words = np.abs(change @ np.array([size[i] for i in left], dtype=float))
        best = choice[np.lexsort((np.abs(change.sum(axis=1)), words))[0]]
        for i, x in zip(left, best):
            p[i] = float(x)


def _decide(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
    # Documents of all sizes come last, so that those left to land can make up for each other.
    last = group.index.isin(np.linspace(0, len(group) - 1, LANDING).astype(int))
    group = pd.concat([group[~last], group[last]])
    size, p = group["size"].tolist(), group["p"].tolist()
    place, block, blocks = (int(group[c].iloc[0]) for c in ("place", "block", "blocks"))
    flight(size, p, LANDING if blocks == 1 else 2, random.Random(f"{place} {block} {blocks}"))
    if blocks == 1:
        land(size, p)
    return group.assign(p=p)[["doc_id", "place", "size", "whole", "p"]]


def mix(docs: DataFrame) -> DataFrame:
    """How often each document is taken.

    ``docs`` needs doc_id, source and text; other columns are ignored. No document
    is taken more than three times. Documents without words are never taken more
    than their source's share of times, and count as size 0. Rows that repeat a
    doc_id are decided one by one. Running it again gives the same rows.

    Returns doc_id, size, source_size, target, taken (words), times.
    """
    rows = cut(sizes(docs))
    targets = cut(source_targets(rows))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (rows.join(targets, rows["source"].eqNullSafe(targets["source"]))
             .select("doc_id", "place", "size", F.floor(times).cast("int").alias("whole"), (times - F.floor(times)).alias("p")))
    done, columns = [], "doc_id long, place int, size long, whole int, p double"
    while True:
        done.append(state.where("p <= 0 or p >= 1"))
        state = state.where("p > 0 and p < 1")
        blocks = cut(state.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
        most = blocks.agg(F.max("blocks")).first()[0]
        if not most:
            break
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(len(done))), F.col("blocks")).cast("int")
        # Without its own shuffle, all blocks of a source would stay in the task that the join put them in.
        state = cut(state.join(blocks, "place").withColumn("block", block).repartition("place", "block")
                    .groupBy("place", "block").applyInPandas(_decide, columns))
    decided = reduce(DataFrame.unionByName, done).withColumn("times", (F.col("whole") + F.col("p")).cast("int"))
    return decided.join(targets.select("place", "source_size", "target"), "place").select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times")


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; all columns stay. Rows that share a doc_id go by the most taken."""
    times = mix(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("times").alias("times")).where("times > 0")
    rows = docs.join(times, docs["doc_id"].eqNullSafe(times["id"]))
    return rows.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "times")).alias("copy_")).drop("copy_")
