"""Table access: zone-less timestamps as UTC instants, and single-file tables as streams."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from equisample.operators.readings import instants
from equisample.sources.tables import read_path, read_stream, stream_source, table_schema, utc_schema


def write_ticks(folder: str) -> None:
    # Made-up counter rows, one before 1970, with zone-less times.
    t = pa.table({"timestamp": pa.array([-1_500, 0, 1_234_567], pa.timestamp("us")),
                  "value": pa.array([0, 1, 2], pa.int64())})
    os.makedirs(folder, exist_ok=True)
    pq.write_table(t, f"{folder}/ticks.parquet")


def test_declared_schema_reads_the_stored_instant(spark, scratch):
    write_ticks(scratch)
    df = read_path(spark, f"{scratch}/ticks.parquet")
    assert df.schema["timestamp"].dataType.typeName() == "timestamp"
    got = [r["us"] for r in df.select(F.unix_micros("timestamp").alias("us")).orderBy("value").collect()]
    assert got == [-1_500, 0, 1_234_567]
    converted = instants(spark.read.parquet(f"{scratch}/ticks.parquet"))
    same = [r["us"] for r in converted.select(F.unix_micros("timestamp").alias("us")).orderBy("value").collect()]
    assert same == got


def test_single_file_table_streams_through_a_glob(spark, scratch):
    write_ticks(scratch)
    src = stream_source(spark, scratch, "ticks")
    assert src.endswith("ticks.parque[t]")
    schema = table_schema(spark, scratch, "ticks")
    assert utc_schema(schema)["timestamp"].dataType.typeName() == "timestamp"
    q = (read_stream(spark, src, schema).writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination(120)
    assert read_path(spark, f"{scratch}/out").count() == 3
