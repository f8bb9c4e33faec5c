"""Exact duplicates by deterministic block naming, in DataFrame functions only.

A text is cut into blocks of fixed size and every block gets an integer name.
Adjacent names are paired and the pairs are named in turn, until one name is
left: the identity of the document. Two texts have one identity exactly when
they are equal, because names are proven free of collisions: blocks (and pairs)
are grouped by their real content, and if two different ones ever share a name,
all are named anew under the next salt.

The text crosses the network once, for that proof; copies of a block are
combined before they are sent, so a text that a third of all rows share costs no
more than any other. Everything else moves names of 16 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisample.llm.tables import cut, without_copies

BLOCK_BYTES = 4096


def normalised(text: Column) -> Column:
    """The text with each run of white space (\\x20, \\x09 to \\x0D) replaced by one space; null is empty."""
    spaced = F.coalesce(text.cast("string"), F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    # Few texts hold two spaces in a row; the list of one element binds the text, so that it is made once.
    return F.get(F.transform(F.array(spaced), lambda t: F.when(
        F.contains(t, F.lit("  ")), F.regexp_replace(t, "  +", " ")).otherwise(t)), F.lit(0))


def _name(salt: int, *parts: Column) -> Column:
    """A 128-bit integer name, as two longs."""
    return F.struct(F.xxhash64(F.lit(2 * salt), *parts).alias("hi"), F.xxhash64(F.lit(2 * salt + 1), *parts).alias("lo"))


def _blocks(content: Column) -> Column:
    """The blocks of a binary value; an empty value is one empty block."""
    last = F.greatest(F.ceil(F.octet_length(content) / BLOCK_BYTES).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(content, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))


def _paired(salt: int, names: Column) -> Column:
    """One level up: each two adjacent names with the name of their pair; an odd last name stays as it is."""
    def pair(i: Column) -> Column:
        left, right = F.get(names, 2 * i), F.get(names, 2 * i + 1)
        return F.struct(F.when(right.isNull(), left).otherwise(_name(salt, left, right)).alias("name"),
                        left.alias("left"), right.alias("right"))

    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(names) / 2).cast("int") - 1), pair)


def _identity(salt: int, names: Column) -> Column:
    """The single name left of a list of names, and all pairs named on the way."""
    levels = F.ceil(F.log2(F.size(names).cast("double"))).cast("int")
    steps = F.when(levels > 0, F.sequence(F.lit(1), levels)).otherwise(F.array().cast("array<int>"))
    no_pairs = F.array().cast("array<struct<name:struct<hi:bigint,lo:bigint>,"
                              "left:struct<hi:bigint,lo:bigint>,right:struct<hi:bigint,lo:bigint>>>")

    def level(state: Column, _: Column) -> Column:
        # The list of one element binds the pairs, so that they are named once per level.
        return F.get(F.transform(F.array(_paired(salt, state["names"])), lambda pairs: F.struct(
            F.transform(pairs, lambda p: p["name"]).alias("names"),
            F.concat(state["pairs"], pairs).alias("pairs"))), F.lit(0))

    return F.reduce(steps, F.struct(names.alias("names"), no_pairs.alias("pairs")), level,
                    lambda s: F.struct(F.get(s["names"], F.lit(0)).alias("name"), s["pairs"].alias("pairs")))


def _shared_name(named: DataFrame) -> bool:
    """Whether two different contents bear one name."""
    return not named.distinct().groupBy("name").count().where("count > 1").isEmpty()


def identities(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, row (a number of its own), identity, text_sha256."""
    content = normalised(F.col("text")).cast("binary")
    salt = 0
    while True:
        facts = F.get(F.transform(F.array(content), lambda c: F.struct(
            F.sha2(c, 256).alias("text_sha256"), F.octet_length(c).alias("bytes"),
            _identity(salt, F.transform(_blocks(c), lambda b: _name(salt, b))).alias("id"))), F.lit(0))
        rows = cut(docs.select(F.col("doc_id"), F.monotonically_increasing_id().alias("row"), facts.alias("f"))
                   .select("doc_id", "row", "f.text_sha256", "f.bytes", "f.id"))
        blocks = docs.select(F.explode(F.get(F.transform(F.array(content), lambda c: F.transform(
            _blocks(c), lambda b: F.struct(_name(salt, b).alias("name"), b.alias("block")))), F.lit(0))).alias("b"))
        pairs = rows.select(F.explode("id.pairs").alias("p")).select("p.*").where("right is not null")
        if not _shared_name(blocks.select("b.*")) and not _shared_name(pairs):
            return rows.select("doc_id", "row", F.struct("id.name", "bytes").alias("identity"), "text_sha256")
        salt += 1


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are equal
    when they are identical after every run of white space became one space; a
    null text counts as empty. Of equal texts the row with the smallest doc_id
    stays; a null doc_id comes after all others, and of rows with one doc_id a
    single one stays. An empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256, one row per input row.
    """
    rows = identities(docs)
    groups = (rows.groupBy("identity")
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first"),
                   F.count("*").alias("group_size"))
              .where("group_size > 1"))
    alone = F.col("group_size").isNull()
    return rows.join(groups, "identity", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``exact_duplicates`` chooses it; all columns stay."""
    copies = (exact_duplicates(docs).groupBy("doc_id", F.col("text_sha256").alias("mark"))
              .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"))
    return without_copies(docs, F.sha2(normalised(F.col("text")).cast("binary"), 256), copies)
