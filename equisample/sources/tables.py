"""Snapshot and stream access to the tables the jobs read and write.

Tables live in a folder, one per name (``<folder>/<name>.parquet`` or a table
directory). Parquet is the default format; ``delta`` is passed through on
clusters that ship it. Timestamps without a zone are read as UTC instants.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from equisample.operators.readings import instants


def _hadoop(spark: SparkSession, path: str):
    """The file system that Spark itself uses for ``path``, and the path in its terms."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    fs, p = _hadoop(spark, path)
    return fs.exists(p)


def publish(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the folder ``path``, whole or not at all; a folder that is already there stays as it is.

    The rows go to a hidden folder beside it, which readers skip, and which is
    renamed when complete. What a failed attempt wrote stays hidden.
    """
    spark = df.sparkSession
    fs, target = _hadoop(spark, path)
    if fs.exists(target):
        return
    parent, name = path.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex}"
    df.write.format(fmt).save(attempt)
    if not fs.rename(_hadoop(spark, attempt)[1], target):
        raise RuntimeError(f"could not publish {name} in {parent}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    fs, p = _hadoop(spark, path)
    fs.delete(p, True)


def table_path(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in ``folder``: one Parquet file or folder with that suffix, or a plain folder."""
    plain = f"{folder.rstrip('/')}/{name}"
    return f"{plain}.parquet" if fmt == "parquet" and path_exists(spark, f"{plain}.parquet") else plain


def utc_schema(schema: StructType) -> StructType:
    """The schema with zone-less timestamp columns declared as ``TIMESTAMP``.

    Parquet reads a zone-less timestamp column declared as ``TIMESTAMP`` as the
    stored UTC instant, with no per-row conversion, and time filters on it can
    still reach the scan.
    """
    return StructType([StructField(f.name, TimestampType() if isinstance(f.dataType, TimestampNTZType) else f.dataType,
                                   f.nullable, f.metadata) for f in schema.fields])


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Snapshot of the table at ``path``, with zone-less timestamps as UTC instants."""
    schema = spark.read.format(fmt).load(path).schema
    if fmt == "parquet":
        return spark.read.format(fmt).schema(utc_schema(schema)).load(path)
    return instants(spark.read.format(fmt).load(path))


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Snapshot of a table, with zone-less timestamps as UTC instants."""
    return read_path(spark, table_path(spark, folder, name, fmt), fmt)


def table_schema(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> StructType:
    """Declared schema of a table, as a stream over it must state it up front."""
    return spark.read.format(fmt).load(table_path(spark, folder, name, fmt)).schema


def stream_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> str:
    """Path to read table ``name`` as a stream.

    A file stream watches a directory; a table stored as one file is watched
    through a glob that matches only that file.
    """
    p = table_path(spark, folder, name, fmt)
    fs, path = _hadoop(spark, p)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return p[:-1] + "[" + p[-1] + "]"
    return p


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only table read as a stream, with a declared schema.

    With ``max_files_per_trigger=1`` each micro-batch holds one file, so a table
    written one commit per file is replayed commit by commit, in file order.
    """
    r = spark.readStream.format(fmt).schema(utc_schema(schema) if fmt == "parquet" else schema)
    if max_files_per_trigger is not None:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return instants(r.load(path))
