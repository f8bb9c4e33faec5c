"""Words and word shingles of whole texts as 64-bit numbers, computed column-wise.

A word is a run of bytes other than white space (\\x20, \\x09 to \\x0D); A-Z count
as a-z. Texts arrive as Arrow string columns and are never turned into Python
strings. Two different words or shingles share a number with a chance of about
one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTER = mix(np.arange(1, 257, dtype=np.uint64) * ODD)


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_BASE = 0xD6E8FEB86659FD93
_UP = _powers(_BASE, CHUNK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), CHUNK)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, and where each text starts (and the last ends)."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _long_word(data: np.ndarray, edge: np.ndarray, start: int) -> tuple[np.ndarray, int]:
    """The number of a word that may be longer than a chunk, and where it ends."""
    total, at = 0, start
    while at < len(data):
        part = data[at:at + CHUNK]
        gaps = np.flatnonzero(SPACE[part] | edge[at:at + len(part)])
        gaps = gaps[gaps + at > start]  # a text may start with the word
        part = part[:gaps[0]] if len(gaps) else part
        total += int((LETTER[LOWER[part]] * _UP[:len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at - start, 1 << 64)
        at += len(part)
        if len(gaps):
            break
    return mix(np.array([(total + (at - start) * int(ODD)) % (1 << 64)], dtype=np.uint64)), at


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number, and the index of its text, in reading order."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    numbers, starts, a = [], [], 0
    while a < len(data):
        b = min(a + CHUNK, len(data))
        if b < len(data) and not edge[b]:
            # Cut between words.
            gaps = np.flatnonzero(SPACE[data[a:b]] | edge[a:b])
            if len(gaps) and gaps[-1] > 0:
                b = a + int(gaps[-1])
            else:
                start = a + int(SPACE[data[a]])
                number, a = _long_word(data, edge, start)
                numbers.append(number)
                starts.append(np.array([start]))
                continue
        c = LOWER[data[a:b]]
        gap = SPACE[c]
        before, after = np.ones(len(c), dtype=bool), np.ones(len(c), dtype=bool)
        before[1:] = gap[:-1] | edge[a + 1:b]
        after[:-1] = gap[1:] | edge[a + 1:b]
        s, e = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
        total = np.zeros(len(c) + 1, dtype=np.uint64)
        np.cumsum(LETTER[c] * _UP[:len(c)], out=total[1:])
        numbers.append(mix((total[e] - total[s]) * _DOWN[s] + (e - s).astype(np.uint64) * ODD))
        starts.append(s + a)
        a = b
    if not numbers:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(numbers), np.searchsorted(bounds, np.concatenate(starts), side="right") - 1


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    g = mix(parts[0] + np.uint64(len(parts)))
    for p in parts[1:]:
        g = mix(g * ODD + p)
    return g


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``k`` words, sorted.

    A text of fewer words has its whole sequence as one shingle; a text without
    words, or null, has none.
    """
    data, bounds = text_bytes(column)
    h, of = words(data, bounds)
    counts = np.bincount(of, minlength=len(column))
    ends = np.cumsum(counts)
    g = _joined([h[i:len(h) - k + 1 + i] for i in range(k)]) if len(h) >= k else h[:0]
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= k:
            yield np.unique(g[end - n:end - k + 1])
        elif n:
            yield _joined([h[i:i + 1] for i in range(end - n, end)])
        else:
            yield g[:0]


def slices(batch: pa.RecordBatch, text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``most`` bytes of text, one row at least."""
    _, bounds = text_bytes(batch.column(text))
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + most, side="right")) - 1)
        yield batch.slice(a, b - a)
        a = b


def count_words(column: pa.Array) -> np.ndarray:
    """The number of words of each text."""
    data, bounds = text_bytes(column)
    word = ~SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    start[first] = word[first]
    return np.diff(np.concatenate(([0], np.cumsum(start)))[bounds])
