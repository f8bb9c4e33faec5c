"""Mixing, packing, quality and toxicity."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equisample.llm.language_model import perplexities, score_quality, text_mark, train, without_low_quality
from equisample.llm.mixing import mix, mixed
from equisample.llm.packing import complete, pack
from equisample.llm.queries import vocabulary
from equisample.llm.tokens import encoder
from equisample.llm.toxicity import SETTINGS, SWITCHES, Grammar, score_toxicity


def test_mix_meets_the_targets(documents, prose):
    docs = documents([(i, prose(5 + i * 7 % 90, i)) for i in range(600)] + [(600, None), (601, "")])
    rows = mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(rows) == 602 and (rows["taken"] <= 3 * rows["size"]).all()
    per = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    total = per["size"].sum()  # s1 weighs 5, s2 weighs 2, null weighs 1; 5/8 of all stays below three times s1
    assert per["target"].tolist() == pytest.approx([total * 5 / 8, total * 2 / 8, total / 8])
    assert per["taken"].tolist() == pytest.approx(per["target"].tolist(), rel=0.01)
    again = mix(docs).toPandas().set_index("doc_id")["taken"]
    assert (again.loc[rows["doc_id"]].to_numpy() == rows["taken"].to_numpy()).all()
    assert mixed(docs).count() == rows["times"].sum()
    assert mix(docs.limit(0)).count() == 0


def test_targets_stop_at_three_times_a_source(documents):
    docs = documents([(1, "a b"), (2, "w " * 98)])  # s1 would get 5/7 of 100 words
    got = {r.doc_id: r.target for r in mix(docs).collect()}
    assert got == {1: 6.0, 2: pytest.approx(94.0)}


def test_fast_ids_are_those_of_the_tokenizer():
    slow, fast = Tokenizer.from_file(vocabulary()), encoder(vocabulary())
    texts = [f"a{chr(c)}B 'S {chr(c)}'ll" for c in [*range(1, 0x3000), 0x1F600]] + ["", "ΟΔΟΣ ΑΣ", "don't 123 <|endoftext|>x"]
    for text in texts:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == fast.slow.encode(text, add_special_tokens=False).ids, text
    assert slow.get_vocab_size() == 49408


def test_packing_is_gapless_and_complete(documents, prose):
    rows = [(i, prose(10 + i * 37 % 900, i)) for i in range(60)] + [(60, None), (61, ""), (62, prose(9000, 1)), (None, "x")]
    got = pack(documents(rows), vocabulary()).toPandas()
    slow = Tokenizer.from_file(vocabulary())
    for i, text in rows[:60:9] + rows[-4:-1]:
        ids = np.array([*slow.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        mine = got[got["doc_id"] == i].sort_values("piece")
        assert mine["start"].tolist() == list(range(0, len(ids), 2048)) and mine["length"].sum() == len(ids)
        assert mine["ids_crc32"].tolist() == [zlib.crc32(ids[a:a + 2048].tobytes()) for a in mine["start"]]
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *np.cumsum(s["length"])[:-1]] and s["length"].sum() <= 2048


def test_special_tokens_keep_their_ids(documents):
    texts = ["<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|> c", "end <|endoftext|>\n<|endoftext|>x", "<|endoftext"]
    fresh, found = Tokenizer.from_file(vocabulary()), encoder(vocabulary())
    for text in texts:
        assert np.frombuffer(found.encode(text), dtype="<u4").tolist() == fresh.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(found.encode(texts[0]), dtype="<u4").tolist() == [49407]


def fewest_sequences(lengths, capacity):
    """The size of the smallest packing, by trying all, and of the one that best fit gives."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def fill(i, gaps):
        if len(gaps) < best[0] and i == len(lengths):
            best[0] = len(gaps)
        elif len(gaps) < best[0]:
            for gap in {g for g in gaps if g >= lengths[i]}:
                rest = gaps.copy()
                rest.remove(gap)
                fill(i + 1, [*rest, gap - lengths[i]])
            fill(i + 1, [*gaps, capacity - lengths[i]])

    fill(0, [])
    gaps = []
    for n in lengths:
        gap = min((g for g in gaps if g >= n), default=None)
        gaps = [*gaps, capacity - n]
        if gap is not None:
            gaps.remove(gap)
            gaps[-1] = gap - n
    return best[0], len(gaps)


def test_packing_is_never_worse_than_best_fit():
    rng, optimal = np.random.default_rng(8), 0
    for _ in range(300):
        lengths = rng.integers(1, rng.choice([6, 11, 21]), rng.integers(9))
        counts = np.bincount(lengths, minlength=21)
        packing = complete(counts.copy(), 20)
        placed = [n for f in packing for n in f.lengths * f.times]
        assert sorted(placed) == sorted(lengths) and all(sum(f.lengths) <= 20 for f in packing)
        fewest, fit = fewest_sequences(lengths.tolist(), 20)
        assert fewest <= sum(f.times for f in packing) <= fit
        optimal += sum(f.times for f in packing) == fewest
    assert optimal >= 298


def test_packing_finds_perfect_fillings():
    counts = np.zeros(11, dtype=np.int64)
    counts[[6, 4, 5, 3, 2]] = 10, 10, 4, 2, 2
    assert sum(f.times for f in complete(counts, 10)) == 13
    assert complete(np.zeros(11, dtype=np.int64), 10) == []


def test_quality_keeps_prose_and_rejects_noise(spark, documents, prose):
    clean = [(i, prose(60, i)) for i in range(300)]
    noise = [(1000 + i, "%%".join(prose(60, i).upper().split())) for i in range(20)]
    docs = documents(clean + noise + [(5000, None), (5001, "")])
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in clean[:200]] + [(1000, 0, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in score_quality(docs, labels).collect()}
    assert sum(kept[i] for i, _ in clean) >= 290 and not any(kept[i] for i, _ in noise) and kept[5000] and kept[5001]
    assert score_quality(docs, labels.limit(0)).where("kept").count() == docs.count()


def kneser_ney(texts, off, order):
    """A function that gives a text's perplexity, worked out gram by gram from all ``texts``."""
    def steps(text):
        found = ["#"] * (order - 1) + text.lower().split() + ["#"]
        return [tuple(found[i:i + order]) for i in range(len(found) - order + 1)]

    levels = {order: Counter(g for t in texts for g in steps(t))}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])

    def p(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        level = levels[len(gram)]
        after = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        taken = sum(off[min(n, 3) - 1] for n in after)
        seen = level[gram] - off[min(level[gram], 3) - 1] if gram in level else 0.0
        return (seen + taken * p(gram[1:])) / sum(after)

    return lambda text: np.exp(-np.mean([np.log(p(g)) for g in steps(text)]))


@pytest.mark.parametrize("frequent, order", [(0, 3), (12, 3), (1 << 18, 3), (12, 2), (0, 4)])
def test_perplexity_is_that_of_a_word_model(spark, documents, frequent, order):
    texts = ["The ash and the elm", "the ash is old", "an elm is an elm", "so so old"]
    others = ["the elm is old", "so so", "ash ash ash", "Ясень и вяз", "the the yew", "old", texts[0]]
    docs = documents(list(enumerate([*others, others[1], "", None])))
    terms, unknown = train(documents(list(enumerate(texts))), order)
    got = {r.mark: r.perplexity for r in perplexities(docs, terms, unknown, frequent, order).collect()}
    expected = kneser_ney(texts, [0.5, 0.75, 0.9], order)
    marks = {r.text: r.mark for r in docs.select("text", text_mark().alias("mark")).collect()}
    assert len(got) == len(others)
    for text in others:
        assert got[marks[text]] == pytest.approx(expected(text), rel=1e-5), text


def test_quality_rejects_repeated_words_and_foreign_noise(spark, documents, prose):
    clean = [(i, prose(60, i)) for i in range(400)]
    # Made-up noise: one known word over and over, and Cyrillic letters in a random order.
    noise = [(1000, "fir7 " * 50), (1001, " ".join(prose(60, 1).translate({97 + i: 1072 + i for i in range(26)}).split()))]
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in clean[:300]], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in score_quality(documents(clean + noise), labels).collect()}
    assert not kept[1000] and not kept[1001] and sum(kept.values()) >= 385


def test_low_quality_rows_go_whole(spark, documents, prose):
    rows = [(i, prose(60, i)) for i in range(300)]
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in rows[:250]], "doc_id long, quality int, toxic int")
    # Made-up noise under ids that are null or taken, and a text without words.
    docs = documents([*rows, (None, "fir7 " * 50), (299, "fir7 " * 50), rows[3], (None, None)])
    kept = without_low_quality(docs, labels)
    texts = Counter(r.text for r in kept.collect())
    assert kept.columns == docs.columns and "fir7 " * 50 not in texts and texts[rows[3][1]] == 2 and texts[None] == 1
    assert kept.count() == score_quality(docs, labels).where("kept").count()


def test_the_setting_of_a_clause_counts_wherever_it_stands():
    # Made-up clauses around the made-up insult "grumbel".
    grammar = Grammar({"grumbel": 2.0})

    def settings(text):
        found = grammar.features(text)[:len(SETTINGS)]
        return {tuple(n for n, on in zip(SWITCHES, s) if on) for s, heat in zip(SETTINGS, found) if heat > 0}

    assert settings("I will kill you") == {("targeted",)} and settings("kill the process") == {()}
    assert settings("grumbel, she said") == settings("she said grumbel") == {("targeted", "reported")}
    assert settings("You. Grumbel! Never") == {()} and settings("a grumbel. you grumbel") == {(), ("targeted",)}
    assert settings("") == settings("you said no") == set()


def test_toxicity_is_learned_and_holds_for_unseen_texts(spark, documents, prose):
    # Made-up insults: any word that begins with "grum".
    toxic = {i: i % 4 == 0 for i in range(800)}
    docs = documents([(i, prose(40, i) + (f" you grum{'bdf'[i % 3]}el and grumpf" if t else "")) for i, t in toxic.items()] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in toxic.items()], "doc_id long, quality int, toxic int")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    got = score_toxicity(docs, labels, held_out).toPandas().set_index("doc_id")
    unseen = [i for i in toxic if zlib.crc32(str(i).encode()) % 5 == 0]
    assert got.loc[unseen, "held_out"].all() and got["score"].between(0, 1).all()
    assert np.mean([got.loc[i, "predicted"] == toxic[i] for i in unseen]) > 0.97 and got.loc[900, "predicted"] == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_stages_run_one_after_another(spark, data_dir):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").toPandas()
    assert len(out) and out.groupby("sequence_id")["length"].sum().max() <= 2048
