"""The operators applied to whole tables of a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.llm.chat import perspectives
from equisample.llm.exact_dedup import exact_duplicates
from equisample.llm.jaccard import similar_documents
from equisample.llm.language_model import score_quality
from equisample.llm.licenses import scan_licenses
from equisample.llm.main_text import extract_text
from equisample.llm.mixing import mix
from equisample.llm.neighbours import nearest
from equisample.llm.packing import pack
from equisample.llm.tables import read
from equisample.llm.toxicity import score_toxicity
from equisample.llm.warc import captures, page_captures, read_records, write_archives
from equisample.session import run_folder


def vocabulary() -> str:
    """The word-based vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document of equal text that stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of texts that share nine tenths of their three-word shingles."""
    return similar_documents(read(spark, folder, "documents"), words=3, percent=90)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its perplexity under a model of trusted text and whether it is kept."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words a mix of all sources by weight takes."""
    return mix(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """For every piece of a document, its place in a training sequence."""
    return pack(read(spark, folder, "documents"), vocabulary())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how likely it is toxic; a fifth of the documents is never learned from."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    return score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), held_out)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then assemble its capture from the archives again."""
    archives = f"{run_folder(spark, 'archives')}/warc"
    write_archives(read(spark, folder, "pages"), archives)
    return page_captures(captures(read_records(spark, archives)))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants sees it."""
    return perspectives(read(spark, folder, "conversations"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in every document."""
    return scan_licenses(read(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, folder, "pages"))
