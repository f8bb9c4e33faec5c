"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from equisample.llm import exact_dedup
from equisample.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from equisample.llm.jaccard import SETS, Fragments, _tiled, similar_documents, without_near_duplicates
from equisample.llm.links import components
from equisample.llm.shingles import CHUNK, count_words, shingle_sets

SPACE = r"[\x20\x09-\x0D]+"


def test_exact_duplicates_equal_brute_force(documents, prose):
    long = prose(3000, 1)
    rows = [(5, "a b"), (2, "a \t\nb"), (9, "a b "), (1, None), (3, ""), (4, " "), (6, long), (7, long.replace(" ", "\n")), (8, long + "x"),
            (10, long[:4096] + "é" + long[4096:]), (None, "a b"), (11, "A b")]
    got = {r.doc_id: r for r in exact_duplicates(documents(rows)).collect()}
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(SPACE, " ", t or ""), []).append(i)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(ids), i == keep)
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_of_repeated_rows_is_kept_and_columns_stay(documents):
    docs = documents([(1, "x"), (1, "x"), (2, "x"), (3, "y")])
    assert sorted(r.kept for r in exact_duplicates(docs).collect()) == [False, False, True, True]
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3}


@pytest.mark.parametrize("without", [without_exact_duplicates, without_near_duplicates])
def test_rows_are_dropped_by_their_own_identity(spark, documents, scratch, without):
    documents([(1, "x"), (1, "x"), (2, "x"), (2, "y"), (None, "z"), (None, "z"), (None, "x"), (3, "y"), (None, "w")]).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = without(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("w", None), ("x", 1), ("y", 2), ("z", None)]


def test_names_that_collide_are_made_anew(documents, monkeypatch):
    real = exact_dedup._name
    # Under the first salt every block has the same name.
    monkeypatch.setattr(exact_dedup, "_name", lambda salt, *parts: real(salt, *(parts if salt else [F.lit(0)])))
    got = exact_duplicates(documents([(1, "x"), (2, "y"), (3, "x")])).collect()
    assert {r.doc_id: r.keep_id for r in got} == {1: 1, 2: 2, 3: 1}


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected(rows, k, percent):
    sets, root = {i: shingles(t, k) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, prose, k, percent):
    r, rows = random.Random(k), [(0, None), (1, ""), (2, "one two"), (3, "ONE  two"), (4, "one two three"), (5, "Ä b"), (6, "ä b")]
    for base in range(6):
        text = prose(r.choice((8, 40, 150, 600)), base).split()
        for _ in range(12):
            copy = list(text)
            for _ in range(r.randrange(0, 2 + len(text) // 30)):
                copy[r.randrange(len(copy))] = f"new{r.randrange(5)}"
            rows.append((len(rows), " ".join(copy)))
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_documents(documents(rows), k, percent).collect()}
    assert got == expected(rows, k, percent)


def meet(cuts, a, b):
    """Whether two sets keep each other as candidates when there are no other sets."""
    mine, other = ({c: dict(zip(keys.tolist(), shared.tolist())) for c, keys, shared in cuts.keys(s)} for s in (a, b))
    for c in mine.keys() & other.keys():
        both = mine[c].keys() & other[c].keys()
        if both and all(len(both) >= min(x[c][k] for k in both) for x in (mine, other)):
            return True
    return False


def test_a_set_with_many_weak_fragments_meets_one_that_left_them_out():
    width = 2 ** 64 // 7 + 1
    b = [i * width + 1000 + (n << 40) for i, size in enumerate((1, 1, 1, 9, 8, 8, 7)) for n in range(size)]
    a = b + [i * width + 1000 + (99 << 40) for i in (0, 3, 4)]
    assert meet(Fragments(90), *(np.array(sorted(s), dtype=np.uint64) for s in (a, b)))


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_all_linked_sets_meet(percent):
    rng, cuts = np.random.default_rng(percent), Fragments(percent)
    for _ in range(2000):
        a = np.unique(rng.integers(0, 2 ** 64, rng.integers(1, 60), dtype=np.uint64))
        b = np.union1d(a[rng.random(len(a)) > 0.05], rng.integers(0, 2 ** 64, rng.integers(0, 3), dtype=np.uint64))
        both = len(np.intersect1d(a, b))
        linked = both and 100 * both >= percent * (len(a) + len(b) - both)
        assert not linked or np.array_equal(a, b) or meet(cuts, a, b)


def test_unlike_short_sets_do_not_meet():
    rng, cuts = np.random.default_rng(1), Fragments(80)
    keys = [k for _ in range(2000) for _, ks, _ in cuts.keys(np.unique(rng.integers(0, 2 ** 64, 4, dtype=np.uint64))) for k in ks.tolist()]
    assert len(set(keys)) == len(keys)


def test_tiles_hold_few_sets_however_short_they_are(spark):
    sets = spark.range(5 * SETS).select(F.lit(0).alias("hub"), F.col("id").alias("node"), F.lit(4).alias("n"))
    tiles = _tiled(sets.select("hub", "node"), sets.select("node", "n")).groupBy("i", "j").count().collect()
    assert len(tiles) == 15 and max(t["count"] for t in tiles) < 2.2 * SETS


def test_one_of_each_near_group_stays(documents, prose):
    text = prose(200, 3)
    docs = documents([(3, text), (2, text + " end"), (4, prose(200, 4)), (None, None)])
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == {2, 4, None}
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 300)} | {901: 900}


def test_words_are_alike_across_chunks():
    text = "ab " * (CHUNK // 3) + "cd ef gh"
    column = pa.array(["x y", None, text, "", "CD ef GH"])
    assert count_words(column).tolist() == [2, 0, CHUNK // 3 + 3, 0, 3]
    sets = list(shingle_sets(column, 3))
    assert len(sets[2]) == 4 and np.isin(sets[4], sets[2]).all()


def test_very_long_words_stay_whole():
    """A word is the same one wherever it stands, also when it is longer than what is read at a time."""
    long = "aB" * (3 << 19)
    texts = [f"{long} b", f" x {long}  b", long, f"{long}c", f"a {long.lower()}\tb", None, "b"]
    sets = list(shingle_sets(pa.array(texts), 2))
    assert [len(s) for s in sets] == [1, 2, 1, 1, 2, 0, 1]
    assert sets[0][0] in sets[1] and sets[0][0] in sets[4] and sets[2][0] != sets[3][0]
