"""Structured Streaming jobs: producer, ingest and processor, each checkpointed per query.

All three read an append-only table as a stream and append to another table,
so one job's sink is the next job's source. Each query names its own
checkpoint folder; restarting a query on the same checkpoint resumes where it
stopped without losing or repeating a row.
"""

from __future__ import annotations

import hashlib
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from equisample.operators.readings import bind_readings
from equisample.operators.summaries import summarise
from equisample.session import ship_package
from equisample.sources.tables import publish, read_path, read_stream
from equisample.streaming.processor import resample_stream

#: Timers need this state store; it writes what has changed instead of its whole content in every micro-batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_processor(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                    width_ms: int = 1000, lateness: str = "60 seconds", idle_ms: int | None = None, fmt: str = "parquet",
                    trigger: str | None = "availableNow", max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start the processor that fills silent sensors by timers: raw readings in ``source`` to sampled windows in ``sink``.

    Without ``idle_ms`` every sensor is filled as far as the watermark allows, and a run over
    what is there ends. With it, a sensor is filled after that much wall-clock time
    without news, and the query runs until it is stopped. Rows without a value or a time
    are dropped before the watermark.
    """
    ship_package(spark)
    raw = read_stream(spark, source, schema, fmt, max_files_per_trigger)
    out = resample_stream(bind_readings(raw, dedupe=False), width_ms, lateness, idle_ms)
    w = (out.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
         .option("path", sink))
    # A query keeps the settings that it was started with.
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    try:
        for k, v in STATE_STORE.items():
            spark.conf.set(k, v)
        return _trigger(w, trigger).start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def wait_until_read(query: StreamingQuery, written: float, after: int = -1) -> dict:
    """Progress of the first micro-batch beyond number ``after`` that began after ``written`` and found no rows.

    ``written`` is the time of the last delivery to the query's source. A query with wall-clock
    timers runs a micro-batch at every trigger, so one without rows has nothing left to read.
    """
    while query.isActive:
        p = query.lastProgress
        if p and p["batchId"] > after and not p["numInputRows"] and datetime.fromisoformat(p["timestamp"]).timestamp() > written:
            return p
        time.sleep(0.2)
    raise query.exception() or RuntimeError("the stream was stopped before it had read its source")


def stop_when_filled(query: StreamingQuery, sink: str, written: float, width_ms: int = 1000) -> None:
    """Stop a processor with wall-clock timers once every series in its table reaches the watermark.

    Such a query never comes to rest by itself, so it is judged by what it has committed.
    """
    spark, batch = SparkSession.active(), -1
    while True:
        p = wait_until_read(query, written, batch)
        batch, watermark = p["batchId"], datetime.fromisoformat(p["eventTime"]["watermark"]).timestamp() * 1000
        last = read_path(spark, sink).groupBy("id").agg(F.max("windowStart").alias("last"))
        reached = last.agg(F.min(F.unix_millis("last"))).first()[0]
        if reached is None or reached + 2 * width_ms > watermark:
            query.stop()
            return


def start_ingest(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                 fmt: str = "parquet", trigger: str | None = "availableNow",
                 max_files_per_trigger: int | None = None, summaries: str | None = None) -> StreamingQuery:
    """Start the ingest job: raw readings to a typed table of usable readings.

    With ``summaries``, a folder, each delivery also adds its hourly summary there (see ``operators/summaries.py``).

    The job keeps no state beyond its progress: copies of a write arrive in
    the same commit, so they are collapsed within each micro-batch. Each batch
    of a checkpoint has its own folder, published once even if the batch is replayed
    after a failure; a run on another checkpoint adds to the table and replaces nothing.
    A Delta table gets the same guarantee from its transaction identifiers.
    """
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    raw = read_stream(spark, source, schema, fmt, max_files_per_trigger)
    usable = raw.where(F.col("data").isNotNull() & F.col("eventTime").isNotNull()).select(
        "id", F.col("data").cast("double").alias("data"), "eventTime", "seq", "version")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, session = batch.distinct(), batch.sparkSession
        if fmt == "delta":
            (rows.write.format(fmt).option("txnAppId", run).option("txnVersion", batch_id)
             .mode("append").save(sink))
        else:
            publish(rows, f"{sink}/run={run}/batch={batch_id}", fmt)
            rows = session.read.format(fmt).schema(rows.schema).load(f"{sink}/run={run}/batch={batch_id}")
        if summaries is not None:
            publish(summarise(bind_readings(rows, keep=("eventTime",), dedupe=False)), f"{summaries}/run={run}/batch={batch_id}")

    w = usable.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def start_generator(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                    seed: int, fmt: str = "parquet", trigger: str | None = "availableNow",
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the producer: a counter table read as a stream to keyed breakpoint readings."""
    from equisample.plans.generation import breakpoints_from_counter

    ticks = read_stream(spark, source, schema, fmt, max_files_per_trigger)
    out = breakpoints_from_counter(ticks, seed)
    w = (out.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
         .option("path", sink))
    return _trigger(w, trigger).start()


def start_counter_feed(spark: SparkSession, sink: str, checkpoint: str, seed: int, start_ms: int, rows: int,
                       rows_per_batch: int, rows_per_second: int = 3, trigger: str | None = None) -> StreamingQuery:
    """The producer on Spark's counter source, for feeds without an input table.

    Counters from 0 to ``rows - 1`` become readings, ``rows_per_second`` for each second
    of event time from ``start_ms`` on. Each micro-batch holds ``rows_per_batch`` counters.
    Without ``trigger`` one micro-batch runs, and the next start on the same checkpoint
    goes on from there. ``seq`` is the counter and ``version`` its second, as the processor needs them.
    """
    from equisample.plans.generation import breakpoints_from_counter

    source = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch))
              .option("numPartitions", spark.sparkContext.defaultParallelism).load())
    at = F.lit(int(start_ms)) + F.floor(F.col("value") * 1000 / F.lit(int(rows_per_second))).cast("long")
    ticks = source.where(F.col("value") < rows).select(F.timestamp_millis(at).alias("timestamp"), "value")
    out = breakpoints_from_counter(ticks, seed).select(
        "id", "data", "eventTime", F.col("value").alias("seq"),
        F.floor(F.col("value") / F.lit(int(rows_per_second))).cast("long").alias("version"))
    w = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .option("path", sink))
    return _trigger(w, trigger).start()
