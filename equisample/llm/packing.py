"""Best-fit packing of tokenized documents into sequences, by bin completion.

How well lengths fit depends on how many pieces of each length there are, and
there are at most as many lengths as a sequence has tokens. So the search runs on
that small table: it takes the longest piece left, looks for the fillings of the
rest of its sequence, best first, and uses the chosen one as often as the counts
allow. Branches whose waste already exceeds that of the best packing known are
cut. Spark then numbers the pieces of each length and gives each its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisample.llm.tables import cut
from equisample.llm.tokens import encoder

CAPACITY = 2048
#: Fillings tried for one sequence, and sequences filled in all, before the best packing so far is taken.
BRANCHES, STEPS = 3, 4_000


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document: its ids, then id 0, cut only where a sequence is full.

    Also returns the task that made a piece and its number among that task's pieces
    of the same length.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, made, task = encoder(tokenizer).encode, np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + b"\0\0\0\0"
                for n, start in enumerate(range(0, len(ids) // 4, capacity)):
                    piece = ids[4 * start:4 * (start + capacity)]
                    length = len(piece) // 4
                    rows.append((doc_id, n, start, length, zlib.crc32(piece), task, int(made[length])))
                    made[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 7, names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, ", ".join(f"{n} long" for n in names))


@dataclass
class Filling:
    """Sequences that hold pieces of these lengths, ``times`` over."""

    lengths: tuple[int, ...]
    times: int


def fillings(left: np.ndarray, gap: int, most: int = BRANCHES) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``gap`` with pieces that are left, least waste first.

    Among those of equal waste, fewer and longer pieces come first, as short ones are
    easier to place later. A filling to which a piece could be added, or in which
    one piece could give way to a longer one that fits, is dominated.
    """
    have = np.flatnonzero(left[:gap + 1])
    if not len(have):
        return [()]
    found = {(int(have[-1]),): gap - int(have[-1])}
    if found[(int(have[-1]),)]:
        # Two pieces: for each longer one, the longest that still fits beside it.
        second = have[np.maximum(np.searchsorted(have, gap - have, side="right") - 1, 0)]
        fits = (have + second <= gap) & (second <= have) & ((second < have) | (left[have] > 1))
        waste = gap - have[fits] - second[fits]
        for i in np.argsort(waste * (gap + 1) - have[fits], kind="stable")[:8 * most]:
            a, b, rest = int(have[fits][i]), int(second[fits][i]), int(waste[i])
            filling = [a, b]
            while rest and len(more := have[have <= rest]):  # room for more: longest first
                c = next((int(x) for x in more[::-1] if left[x] > filling.count(x)), 0)
                if not c:
                    break
                filling.append(c)
                rest -= c
            found[tuple(filling)] = rest
        if min(found.values()):
            for a in have[::-1][:32]:  # three pieces that fill the gap exactly
                need = gap - int(a) - have
                ok = (need > 0) & (need <= have) & (have <= a)
                ok[ok] = left[need[ok]] > 0
                hit = next(((int(a), int(b), gap - int(a) - int(b)) for b in have[ok][::-1]), None)
                if hit and all(left[x] >= hit.count(x) for x in hit):
                    found[hit] = 0
                    break
    return sorted(found, key=lambda f: (found[f], len(f), [-x for x in f]))[:most]


def best_fit(counts: np.ndarray, capacity: int = CAPACITY) -> list[Filling]:
    """The packing in which each piece, longest first, goes where it leaves the smallest gap.

    Sequences that are filled alike are one entry, so the work grows with the number of
    lengths, not of pieces.
    """
    gaps: list[list[Filling]] = [[] for _ in range(capacity + 1)]
    for n in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[n])
        while left:
            gap = next((g for g in range(n, capacity) if gaps[g]), capacity)
            # A sequence with room for several pieces takes all of them, as its gap stays the smallest.
            each = min(gap // n, left)
            into = gaps[gap].pop() if gaps[gap] else Filling((), left)
            times = min(into.times, left // each)
            gaps[gap - each * n].append(Filling((*into.lengths, *[n] * each), times))
            if into.lengths and times < into.times:
                gaps[gap].append(Filling(into.lengths, into.times - times))
            left -= times * each
    return [filling for same in gaps for filling in same]


def complete(counts: np.ndarray, capacity: int = CAPACITY) -> list[Filling]:
    """Fill as few sequences as possible with ``counts[n]`` pieces of each length n, and never more than best fit does."""
    total = int(counts @ np.arange(len(counts)))
    least = max(-(-total // capacity), int(counts[capacity // 2 + 1:].sum()))
    best, steps = best_fit(counts, capacity), 0
    best_size = sum(filling.times for filling in best)
    if best_size == least:
        return best
    stack = [(counts.astype(np.int64), [], 0, 0)]
    while stack and steps < STEPS:
        left, chosen, size, waste = stack.pop()
        while True:
            if -(-(total + waste) // capacity) >= best_size:
                break
            longest = np.flatnonzero(left)
            if not len(longest):
                best, best_size = chosen, size
                break
            n = int(longest[-1])
            left[n] -= 1
            options = fillings(left, capacity - n)
            left[n] += 1
            for k, option in enumerate(options[::-1], 1 - len(options)):
                lengths = (n, *option)
                times = min(int(left[x]) // lengths.count(x) for x in set(lengths))
                rest = left.copy()
                for x in lengths:
                    rest[x] -= times
                state = (rest, [*chosen, Filling(lengths, times)], size + times, waste + times * (capacity - sum(lengths)))
                if k:
                    if len(stack) < 256:
                        stack.append(state)
                else:
                    left, chosen, size, waste = state
            steps += 1
        if best_size == least:
            break
    return best


def places(packing: list[Filling], capacity: int = CAPACITY) -> np.ndarray:
    """length, first number, first sequence and offset of each run of pieces, sorted by length and number."""
    used, rows, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
    for filling in packing:
        offset = 0
        for n in filling.lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += filling.times
            offset += n
        sequence += filling.times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer`` is the
    path of a vocabulary file that all executors can read. A null text is empty and
    takes one token, the end mark 0. Rows that repeat a doc_id are packed each for
    itself.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    made = cut(pieces(docs, tokenizer, capacity))
    runs = made.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = cut(runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in runs.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    table = places(complete(counts, capacity), capacity)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = np.int64(1 << 44)
        starts = table[:, 0] * wide + table[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(starts, length * wide + number, side="right") - 1
            sequence = table[at, 2] + number - table[at, 1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:5]), pa.array(sequence), pa.array(table[at, 3])], names)

    return (made.join(runs.select("length", "task", "before"), ["length", "task"])
            .select(*names[:5], (F.col("before") + F.col("nth")).alias("number"))
            .mapInArrow(run, ", ".join(f"{n} long" for n in names)))
