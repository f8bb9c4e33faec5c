"""A quality filter from an interpolated modified Kneser-Ney model of the words of trusted text.

The model predicts each word, and the end of the text, from the ``ORDER - 1`` words before it.
Runs of ``ORDER`` words (grams) are counted over all trusted text. A shorter gram counts as often
as there are different words before it, and is what a longer one backs off to. All tables are
sharded by gram, and grow with the corpus. A probability falls apart into terms for the
grams that end in the word, and for those that it follows::

    log p(w | u v) = surplus(u v w) + log rest(u v) + surplus(v w) + log rest(v) + log p(w)

where the terms of a gram that was never seen are 0. So a text is scored by joining its own
grams of all lengths, added up first, with the table of terms. The most frequent terms are
looked up where the text is read, and only the others are shuffled.

A document with a higher perplexity than nearly all trusted documents of its language is
rejected. A model knows the grams of the texts that it has counted too well to judge others by
them, so a tenth of the trusted texts is left out of the counts and sets the limits. A text of
one word over and over can look usual to the model, so texts in which words repeat the one
before them far more often than in trusted text are rejected as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.llm.shingles import slices, text_bytes, words
from equisample.llm.tables import cut
from equisample.session import run_folder
from equisample.sources.tables import remove

#: Words of the longest grams.
ORDER = 3
#: Stands before the first word of a text and after its last.
EDGE = np.uint64(1)
#: Terms that every task holds, at most.
FREQUENT = 1 << 18
#: A text may have this share of words that repeat the one before, even if no trusted text does.
REPEATED = 0.2
#: Whether Spark deletes shuffle files as soon as a query has ended.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _names(n: int, skip: int = 0) -> list[str]:
    """The columns of a gram of ``n`` words in reading order, without the last ``skip``; w0 is its last word."""
    return [f"w{i}" for i in reversed(range(skip, n))]


def _grams(column: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The words of all grams in reading order, one array for each place, and the index of each gram's text.

    There is one gram for each word and one for the end of the text; texts without words have none.
    """
    found, of = words(*text_bytes(column))
    first = np.flatnonzero(np.diff(of, prepend=-1))
    at = np.concatenate((np.append(first[1:], len(of))[:len(first)], np.repeat(first, order - 1)))
    found, of = np.insert(found, at, EDGE), np.insert(of, at, np.concatenate((of[first], np.repeat(of[first], order - 1))))
    start = np.flatnonzero(of[order - 1:] == of[:max(len(of) - order + 1, 0)])
    return [found[start + i] for i in range(order)], of[start]


def _number(gram: list[np.ndarray]) -> np.ndarray:
    """The number of each gram, as ``gram_number`` makes it."""
    return reduce(lambda n, word: (n << np.uint64(1)) ^ word, gram)


def gram_number(names: list[str]) -> Column:
    """The number of a gram, whose words are in the columns ``names``."""
    return reduce(lambda n, word: F.shiftleft(n, 1).bitwiseXOR(word), map(F.col, names))


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each gram of ``order`` words stands in all texts: its words (the last one is w0) and count."""
    names = _names(order)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                gram, _ = _grams(part.column("text"), order)
                _, at, n = np.unique(_number(gram), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*[pa.array(word[at].view(np.int64)) for word in gram], pa.array(n)], [*names, "count"])

    counts = texts.select("text").mapInArrow(run, ", ".join(f"{name} long" for name in [*names, "count"]))
    return counts.groupBy(*names).agg(F.sum("count").alias("count"))


def _written(table: DataFrame, order: str, path: str) -> DataFrame:
    """``table`` from Parquet files, which take far less room than a checkpoint for numbers sorted by ``order``."""
    spark = table.sparkSession
    before = spark.conf.get(RELEASE)
    spark.conf.set(RELEASE, "true")  # nothing reads the shuffled rows again
    try:
        table.sortWithinPartitions(order).write.parquet(path)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.parquet(path)


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count, by whether it is 1, 2, or 3 or more."""
    n = counts.agg(*[F.count_if(F.col("count") == i) for i in range(1, 5)]).first()
    off = [0.5, 0.75, 0.9]  # too little text to estimate them
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        off = [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.01), i + 0.99) for i in range(3)]
    return F.when(F.col("count") == 1, off[0]).when(F.col("count") == 2, off[1]).otherwise(off[2])


def train(texts: DataFrame, order: int = ORDER) -> tuple[DataFrame, float]:
    """The terms of all grams of up to ``order`` words in ``texts`` (gram, seen, bits), and the bits of an unknown word.

    The bits of a gram are those it saves against an unknown word, at its own end and in what follows it.
    """
    folder = run_folder(texts.sparkSession, "words")
    levels = {order: _written(count_grams(texts, order), "w1", f"{folder}/counts/{order}").withColumn("seen", F.col("count"))}
    for n in range(order - 1, 0, -1):
        # A gram is expected after an unusual word as often as there are different words that it follows.
        shorter = levels[n + 1].groupBy(*_names(n)).agg(F.count("*").alias("count"), F.sum("seen").alias("seen"))
        levels[n] = _written(shorter, "w0", f"{folder}/counts/{n}")
    off = {n: _discount(counts) for n, counts in levels.items()}
    kinds, types, taken = levels[1].agg(F.count("*"), F.sum("count"), F.sum(off[1])).first()
    unknown = (taken or 1.0) / (types or 1) / (kinds + 1)

    terms, opening = [], 0.0
    for n in range(1, order + 1):
        if n == 1:
            known, total, backed_off = levels[1], F.lit(types), F.lit(unknown)
        else:
            context = [F.col(f"w{i}").alias(f"w{i + 1}") for i in reversed(range(n - 1))]
            known = (levels[n].join(known.select(*_names(n - 1), F.col("p").alias("shorter")), _names(n - 1))
                     .join(follow.select(*context, "total", "rest"), _names(n, 1)))
            total, backed_off = F.col("total"), F.col("rest") * F.col("shorter")
        p = (F.col("count") - off[n]) / total + backed_off
        known = known.select(*_names(n), "seen", p.alias("p"), F.log2(p / backed_off).alias("bits"))
        if n < order:
            follow = levels[n + 1].groupBy(*[F.col(f"w{i + 1}").alias(f"w{i}") for i in reversed(range(n))]).agg(
                F.sum("count").alias("total"), (F.sum(off[n + 1]) / F.sum("count")).alias("rest"))
            follow = _written(follow, "w0", f"{folder}/counts/follow{n}")
            known = (known.join(follow.select(*_names(n), "rest"), _names(n), "left")
                     .withColumn("bits", F.col("bits") + F.coalesce(F.log2("rest"), F.lit(0.0))).drop("rest"))
            known = _written(known, "w0", f"{folder}/counts/known{n}")
            if n > 1:
                # Every text follows edges alone, which are no gram of it.
                edges = follow.where(" and ".join(f"{name} = {EDGE}" for name in _names(n))).select(F.log2("rest")).first()
                opening += edges[0] if edges else 0.0
        terms.append(known.select(gram_number(_names(n)).alias("gram"), "seen", F.col("bits").cast("float").alias("bits")))
    # So what they save is added to the one edge that every text ends with.
    terms[0] = terms[0].withColumn("bits", F.when(F.col("gram") == int(EDGE), F.col("bits") + F.lit(opening)).otherwise(F.col("bits")).cast("float"))
    terms = _written(reduce(DataFrame.unionByName, terms), "gram", f"{folder}/terms")
    remove(texts.sparkSession, f"{folder}/counts")
    return terms, float(-np.log2(unknown))


def perplexities(docs: DataFrame, terms: DataFrame, unknown: float, frequent: int = FREQUENT, order: int = ORDER) -> DataFrame:
    """mark, perplexity, repeated: one row per different text (column ``text``) with any word.

    ``mark`` is its ``text_mark``, ``repeated`` the share of words that repeat the one before.
    ``order`` is that of ``terms``.
    """
    rows = terms.count()
    least = 0
    if rows > frequent:
        least = terms.agg(F.percentile_approx("seen", 1 - frequent / rows, 10000)).first()[0]
    common = terms.where(F.col("seen") > least).select("gram", "bits").sort("gram").toArrow()  # about ``frequent`` rows
    shared = SparkSession.active().sparkContext.broadcast((common["gram"].to_numpy(), common["bits"].to_numpy()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bits = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                grams, of = _grams(part.column("text"), order)
                if not len(of):
                    continue
                mark, length = part.column("mark").to_numpy(), np.bincount(of, minlength=part.num_rows)
                repeated = np.bincount(of[grams[-1] == grams[-2]], minlength=part.num_rows)
                saved, rest = np.zeros(part.num_rows), []
                for n in range(1, order + 1):
                    gram = _number(grams[order - n:]).view(np.int64)
                    at = np.minimum(np.searchsorted(known, gram), max(len(known) - 1, 0))
                    hit = known[at] == gram if len(known) else np.zeros(len(gram), dtype=bool)
                    saved += np.bincount(of[hit], bits[at[hit]], part.num_rows)
                    rest.append((of[~hit], gram[~hit]))
                text, gram = (np.concatenate(x) for x in zip(*rest))
                by = np.lexsort((gram, text))
                text, gram = text[by], gram[by]
                first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(gram) != 0))[:len(text)])
                n, own = np.diff(np.append(first, len(text))), np.flatnonzero(length)
                # The first row of a text holds what was found here; its mark spreads these rows.
                whole = pa.StructArray.from_arrays([pa.array(x[own]) for x in (length, repeated, saved)], ["length", "repeated", "saved"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((mark[own], mark[text[first]]))), pa.array(np.concatenate((mark[own], gram[first]))),
                    pa.array(np.concatenate((np.zeros(len(own), np.int64), n))),
                    pa.concat_arrays([whole, pa.nulls(len(first), whole.type)])], ["mark", "gram", "n", "whole"])

    others = terms.where(F.col("seen") <= least).select("gram", "bits")
    saved = F.sum(F.coalesce("whole.saved", F.col("n") * F.col("bits")))
    # Copies of a text add to all sums alike.
    perplexity = F.exp((F.lit(unknown) - saved / F.sum("whole.length")) * F.lit(float(np.log(2))))
    texts = docs.select("text", text_mark().alias("mark"))
    own = texts.mapInArrow(run, "mark long, gram long, n long, whole struct<length: long, repeated: long, saved: double>")
    return own.join(others, "gram", "left").groupBy("mark").agg(
        perplexity.alias("perplexity"), (F.sum("whole.repeated") / F.sum("whole.length")).alias("repeated"))


def text_mark() -> Column:
    """A number that tells texts apart."""
    return F.xxhash64("text")


def quality(docs: DataFrame, labels: DataFrame, share: float = 0.995) -> tuple[DataFrame, DataFrame]:
    """Perplexity and repetition of each different text, and the most of both that each language allows.

    Trusted are all documents with label quality 1. The limits of a language are the
    quantiles ``share`` of its trusted documents that the model has not counted; the row
    with a null lang holds the limits over all of them, for languages without any.
    """
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    held_out = F.pmod(text_mark(), F.lit(10)) == 0
    # One kind of join at every size, so that the cost of a small run tells that of a large one.
    terms, unknown = train(docs.where(~held_out).select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left_semi"))
    scores = _written(perplexities(docs, terms, unknown), "mark", f"{run_folder(docs.sparkSession, 'perplexities')}/scores")
    limits = (docs.where(held_out).select("doc_id", "lang", text_mark().alias("mark")).join(trusted, "doc_id", "left_semi").join(scores, "mark")
              .rollup("lang").agg(F.grouping("lang").alias("all"),
                                  F.percentile_approx("perplexity", share, 10000).alias("limit"),
                                  F.greatest(F.lit(REPEATED), F.percentile_approx("repeated", share, 10000)).alias("most"))
              .where("lang is not null or all = 1").select("lang", "limit", "most"))
    return scores, cut(limits)


def judged(docs: DataFrame, limits: DataFrame) -> DataFrame:
    """``docs`` (with lang, perplexity and repeated) with the columns limit and kept."""
    limit, most = limits.where("lang is null").agg(F.min("limit"), F.min("most")).first()
    own = limits.where("lang is not null").select("lang", F.col("limit").alias("own"), "most")
    usual = (F.col("perplexity") <= F.col("limit")) & (F.col("repeated") <= F.coalesce("most", F.lit(most).cast("double")))
    return (docs.join(own, "lang", "left").withColumn("limit", F.coalesce("own", F.lit(limit).cast("double")))
            .withColumn("kept", F.coalesce(usual, F.lit(True))).drop("own", "most"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, limit, kept: one row per row of ``docs``.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id and quality. A text without
    words has no perplexity and is kept; so is everything if there is no trusted text to set a limit.
    """
    scores, limits = quality(docs, labels)
    rows = docs.select("doc_id", "lang", text_mark().alias("mark")).join(scores, "mark", "left")
    return judged(rows, limits).select("doc_id", "lang", "perplexity", "limit", "kept")


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected rows; all columns stay."""
    scores, limits = quality(docs, labels)
    rows = docs.select("lang", text_mark().alias("mark")).distinct().join(scores, "mark")
    rejected = cut(judged(rows, limits).where("not kept").select(F.col("lang").alias("bad_lang"), F.col("mark").alias("bad_mark")))
    return docs.join(rejected, (text_mark() == F.col("bad_mark")) & F.col("lang").eqNullSafe(F.col("bad_lang")), "left_anti")
