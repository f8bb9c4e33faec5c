"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder of tables) and works on all documents that
the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equisample.llm.exact_dedup import without_exact_duplicates
from equisample.llm.jaccard import without_near_duplicates
from equisample.llm.language_model import without_low_quality
from equisample.llm.mixing import mixed
from equisample.llm.packing import pack
from equisample.llm.queries import vocabulary
from equisample.llm.tables import read
from equisample.session import run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the trusted text of their language."""
    return without_low_quality(docs, read(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, or up to three times."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return pack(docs, vocabulary())


STAGES = [("quality", keep_quality), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("mix", mix_sources), ("pack", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each one's result is written before the next reads it."""
    docs, out = read(spark, folder, "documents"), run_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{out}/{n}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
