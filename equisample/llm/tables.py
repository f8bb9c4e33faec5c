"""Reading tables and cutting lineage, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.session import reliable_checkpoint


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the cluster's shared checkpoint folder.

    Later steps read the written rows, so they see one version of them even
    after executors are lost, and nothing is computed once per use.
    """
    return reliable_checkpoint(df)


def without_copies(docs: DataFrame, mark: Column, copies: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``copies`` names; all columns stay.

    Rows are told apart by doc_id and ``mark``, a value made from the text. ``copies``
    has doc_id, mark and kept: of the rows with that doc_id and mark a single one stays
    if kept is true, and none otherwise. Rows that it does not name all stay.
    """
    copies = cut(copies.select(F.col("doc_id").alias("copy_id"), F.col("mark").alias("copy_mark"), "kept"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", mark.alias("mark"))

    def joined(named: DataFrame, how: str) -> DataFrame:
        return rows.join(named, F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("mark") == F.col("copy_mark")), how)

    rest, repeated = joined(copies, "left_anti").select("doc.*"), copies.where("kept")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(joined(repeated, "left_semi").dropDuplicates(["doc_id", "mark"]).select("doc.*"))
