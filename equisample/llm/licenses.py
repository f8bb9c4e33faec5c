"""License notices in documents, found by patience alignment with known texts.

Words that occur once in a stretch of text and once in the notice are anchors; the
longest run of anchors in one order holds, and the gaps between them are aligned
in the same way. The share of the notice that is aligned is its coverage. Words
that tell licenses apart, such as names and versions, must be aligned at any coverage.

The full texts of GNU licenses do not say whether later versions hold as well; they
are reported without "only" or "or-later".
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\W_]+")

#: Short notices of common licenses, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}
#: Words that tell licenses apart, besides version numbers.
TELLING = frozenset("mit isc bsd apache mozilla gnu gpl lgpl agpl affero lesser library cc nc sa nd noncommercial sharealike noderivatives "
                    "noderivs endorse later".split())
#: A notice of more words is a full text, which names other licenses and versions too.
SHORT = 60


def known_notices() -> list[tuple[str, str]]:
    """SPDX identifier and text of all notices and full texts known here."""
    found = list(NOTICES.items())
    program, work = NOTICES["GPL-3.0-or-later"], NOTICES["GPL-3.0-only"]
    for short, kind, versions in (("GPL", "", "23"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3")):
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            for text, end in ((program, "or-later"), (work, "only"), (work[:-1] + " or later.", "or-later"),
                              (work[:-1] + " or any later version.", "or-later")):
                found.append((f"{name}-{end}", text.replace("General Public", f"{kind}General Public").replace("version 3", f"version {version}")))
    for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        found += [(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0."),
                  (f"CC-{short}-4.0", NOTICES["CC-BY-4.0"].replace("Attribution", long))]
    found += [(p.stem, p.read_text()) for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]
    return list(dict.fromkeys(found))


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first number, in which the second one rises."""
    tops, piles, back = [], [], []
    for n, (_, y) in enumerate(pairs):
        at = bisect_left(tops, y)
        tops[at:at + 1], piles[at:at + 1] = [y], [n]
        back.append(piles[at - 1] if at else -1)
    n, found = piles[-1] if piles else -1, []
    while n >= 0:
        found.append(pairs[n])
        n = back[n]
    return found[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of the words of ``a`` and ``b`` that patience alignment matches."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        ours, theirs = Counter(a[a0:a1]), Counter(b[b0:b1])
        once = {w: i for i, w in enumerate(b[b0:b1], b0) if theirs[w] == 1 and ours[w] == 1}
        anchors = rising([(i, once[w]) for i, w in enumerate(a[a0:a1], a0) if w in once])
        found += anchors
        ends = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
        if anchors:
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:])]
    return sorted(found)


class Notice:
    """A notice, and the words of which a text must have one to cover enough of it."""

    def __init__(self, name: str, text: str, coverage: float):
        self.name, self.words, self.coverage = name, WORD.findall(text.lower()), coverage
        self.counts, spare = Counter(self.words), (1 - coverage) * len(self.words)
        short = len(self.words) <= SHORT
        self.telling = {i for i, w in enumerate(self.words) if w == "endorse" or short and (w in TELLING or w.isdigit() and w != "0")}
        self.marks = []
        # Frequent words first, so that a few of them will do for a long text.
        for w in sorted(self.counts, key=lambda w: (len(w) < 6, -self.counts[w], -len(w), w)):
            if spare < 0:
                break
            self.marks.append(w)
            spare -= self.counts[w]

    def may_stand_in(self, counts: Counter) -> bool:
        """Whether words that occur so often can cover enough of the notice."""
        return sum(min(n, counts[w]) for w, n in self.counts.items()) >= self.coverage * len(self.words)

    def _names_this(self, words: list[str], matched: list[tuple[int, int]]) -> bool:
        """Whether all telling words are aligned, and no other one stands beside an aligned name, as in "GNU Affero"."""
        at = dict(matched)
        if not self.telling <= set(at.values()):
            return False
        return not any(words[i] in TELLING and i not in at and any(words[at_] in TELLING for at_ in (i - 1, i + 1) if at_ in at)
                       for i in range(matched[0][0], matched[-1][0]))

    def find(self, words: list[str]) -> Iterator[list[int]]:
        """The aligned words of each place where the notice stands."""
        size, marks, after = len(self.words), set(self.marks), 0
        slack = size // 2 + 2
        for at in (i for i, w in enumerate(words) if w in marks):
            if at < after:
                continue
            start = max(after, at - size - slack)
            # The part of the text that the notice can reach from this mark, without a second copy behind it.
            first = next(i for i, w in enumerate(self.words) if w == words[at])
            start = max(start, at - first - slack)
            part = words[start:at + size - first + slack]
            if not self.may_stand_in(Counter(part)):
                continue
            matched = align(part, self.words)
            if len(matched) >= self.coverage * size and self._names_this(part, matched):
                yield [start + i for i, _ in matched]
                after = start + matched[-1][0] + 1


def places(words: list[str], known: list[Notice]) -> Iterator[tuple[str, float, int, int]]:
    """License, coverage, first and last word of each notice; of notices that claim the same words, the longest match."""
    counts, taken = Counter(words), set()
    found = [(at, notice) for notice in known if notice.may_stand_in(counts) for at in notice.find(words)]
    for at, notice in sorted(found, key=lambda f: (-len(f[0]), len(f[1].words))):
        if 2 * len(taken.intersection(at)) < len(at):
            taken.update(at)
            yield notice.name, len(at) / len(notice.words), at[0], at[-1]


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """Every place in every whole text where a notice stands.

    ``docs`` needs doc_id and text; other columns are ignored. Texts without a
    notice, null and empty ones give no row; a text with several gives one for each.
    ``notices`` are pairs of license and text; without them, all known ones are sought.

    Returns doc_id, license, coverage (share of the notice's words), start and end (characters, from 0).
    """
    notices = known_notices() if notices is None else notices
    schema = "doc_id long, license string, coverage double, start int, end int"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(name, text, coverage) for name, text in notices]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                low = text.lower()
                near = [n for n in known if len(low) >= coverage * len(n.words) and any(m in low for m in n.marks)]
                if near:
                    at = list(WORD.finditer(text))
                    rows += [(doc_id, name, share, at[a].start(), at[b].end())
                             for name, share, a, b in places([m[0].lower() for m in at], near)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.replace(",", "").split()[::2])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
