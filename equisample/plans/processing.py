"""Named jobs for the streaming processor's results on a bounded table.

The processor reads the breakpoint table as a stream, one commit per
micro-batch, with a 60 s watermark shared by all sensors, and emits closed
one-second windows. On a bounded table its result is fixed by the commit
order alone:

* a reading is late when it lies more than the lateness behind the largest
  reading time of all earlier commits;
* the processor has emitted every window below the frontier
  ``floor((max t - lateness) / w) * w``, idle sensors included;
* each emitted value follows the batch rule over the non-late readings.

``breakpoint_processor`` runs the stream; the other jobs, and ``processor_windows``
as a check on the stream, derive their part of that result with batch operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.functions.time import millis_to_timestamp
from equisample.operators.asof import latest_before
from equisample.operators.buckets import CHUNK_WINDOWS, bucket_stats, expand_windows, link_buckets, spread, window_mean
from equisample.operators.lateness import final_frontier, flag_late, prior_max_time
from equisample.operators.readings import STRETCH, bucket_column
from equisample.plans.resampling import SECOND_MS, sensor_readings
from equisample.session import reliable_checkpoint, run_folder, use_utc
from equisample.sources.tables import read_path, stream_source, table_schema
from equisample.streaming.commits import start_commit_processor

LATENESS_MS = 60_000


def versioned_readings(spark: SparkSession, tables: str, lateness_ms: int = LATENESS_MS, stretches: bool = False) -> DataFrame:
    """Usable readings with their commit's watermark and a ``late`` flag; ``stretches`` is as for ``sensor_readings``."""
    r = sensor_readings(spark, tables, keep=("eventTime", "version"), bucket_ms=SECOND_MS if stretches else None, stretches=stretches)
    # Copies of a reading do not change the largest time of a commit.
    path = run_folder(spark, "commit_times")
    prior_max_time(sensor_readings(spark, tables, keep=("version",), dedupe=False)).write.parquet(path)
    return flag_late(r, lateness_ms, prior=spark.read.parquet(path))


def _split_at_frontier(readings: DataFrame, width_ms: int, lateness_ms: int, before: bool, info: str) -> DataFrame:
    ok = flag_late(readings, lateness_ms).where(~F.col("late"))
    # The largest reading is never late, so it needs no lateness rule.
    frontier = final_frontier(readings, lateness_ms, width_ms)
    if not before:
        # Of the closed windows only a sensor's latest reading is needed, so they share one bucket.
        bucket = F.col("t") - F.pmod("t", F.lit(int(width_ms)))
        ok = ok.withColumn(bucket_column(width_ms), F.greatest(bucket, frontier - F.lit(int(width_ms))))
    stats = reliable_checkpoint(bucket_stats(ok, ["id"], width_ms))
    linked = link_buckets(stats, ["id"], width_ms, materialize=False)
    if before:
        win = expand_windows(linked, width_ms, end=frontier - F.lit(int(width_ms)))
    else:
        win = expand_windows(linked, width_ms, start=frontier)
    value = F.when(F.col("at_bucket"), window_mean()).otherwise(F.col("last_v"))
    return win.select("id", value.alias("value"), millis_to_timestamp("window_start").alias("windowStart"),
                      F.lit(int(width_ms)).cast("long").alias("windowSize"), F.lit(info).alias("info"))


def processor_windows(readings: DataFrame, width_ms: int = SECOND_MS, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """What a closed-window processor appends after consuming bound readings with ``version``."""
    return _split_at_frontier(readings, width_ms, lateness_ms, True, "closed windows below the final watermark")


def unfinished_windows(readings: DataFrame, width_ms: int = SECOND_MS, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """The windows from the final frontier to each key's last bucket, which the processor has not emitted."""
    return _split_at_frontier(readings, width_ms, lateness_ms, False, "finish from the final watermark")


def late_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings the streaming processor ignores as late, with how far behind they were."""
    f = versioned_readings(spark, tables)
    return f.where(F.col("late")).select("id", "eventTime", F.col("v").alias("data"), "seq", "version",
                                         (F.col("prior_max_t") - F.col("t")).alias("behind_ms"))


def run_processor(spark: SparkSession, tables: str, job: str, **options) -> DataFrame:
    """The output table after the processor has read all of ``readings`` as a stream."""
    use_utc(spark)
    folder = run_folder(spark, job)
    start_commit_processor(spark, stream_source(spark, tables, "readings"), table_schema(spark, tables, "readings"),
                           f"{folder}/table", f"{folder}/checkpoint", **options).awaitTermination()
    return read_path(spark, f"{folder}/table").select("id", "value", "windowStart", "windowSize", "info")


def breakpoint_processor(spark: SparkSession, tables: str) -> DataFrame:
    """Closed one-second windows of every sensor, appended by the streaming processor."""
    return run_processor(spark, tables, "breakpoint_processor")


def stream_resample_eager(spark: SparkSession, tables: str) -> DataFrame:
    """As the processor, with the window that holds the watermark written while it is still open."""
    return run_processor(spark, tables, "stream_resample_eager", eager=True)


def stream_late_carry(spark: SparkSession, tables: str) -> DataFrame:
    """As the processor, but a late reading can still become the carry of windows that are not written yet."""
    return run_processor(spark, tables, "stream_late_carry", late_carry=True)


def retire_silent_sensors(spark: SparkSession, tables: str, retire_ms: int = 3_600_000) -> DataFrame:
    """As the processor, but a sensor silent for over an hour is retired, and starts anew when it returns."""
    return run_processor(spark, tables, "retire_silent_sensors", retire_ms=retire_ms)


def stream_state_profile(spark: SparkSession, tables: str, version: int = 54_000) -> DataFrame:
    """What the processor holds per sensor once it has read all commits up to ``version``: open readings and carry."""
    r = sensor_readings(spark, tables, keep=("eventTime", "version")).where(F.col("version") <= version)
    ok = flag_late(r, LATENESS_MS).where(~F.col("late"))
    stats = reliable_checkpoint(bucket_stats(ok, ["id"], SECOND_MS, carry=["eventTime", "seq"]))
    f = final_frontier(stats.select(F.col("last_t").alias("t")), LATENESS_MS, SECOND_MS)
    b = stats.withColumn("f", f).withColumn("closed_b", F.when(F.col("b") < F.col("f"), F.col("b")))
    is_open = F.col("closed_b").isNull()
    carry = F.max_by(F.struct("last_eventTime", "last_v", "last_seq"), "closed_b")
    return (b.groupBy("id").agg(F.coalesce(F.sum(F.when(is_open, F.col("n"))), F.lit(0)).alias("pending_readings"),
                                F.count_if(is_open).alias("pending_buckets"), carry.alias("c"),
                                F.greatest(F.max("f"), F.min("b")).alias("next_b"))
            .select("id", "pending_readings", "pending_buckets", F.col("c.last_eventTime").alias("carry_time"),
                    F.col("c.last_v").alias("carry_value"), F.col("c.last_seq").alias("carry_seq"),
                    millis_to_timestamp("next_b").alias("next_window")))


def restate_late_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Windows in which a late reading counts, with the processor's value and the value over all readings.

    Only buckets touched by a late reading are expanded, and the old values are
    looked up as of each window, so the processor's whole output is not rebuilt.
    """
    r = versioned_readings(spark, tables, stretches=True).select("id", "t", "v", "seq", "late", STRETCH, bucket_column(SECOND_MS))
    # Sorted rows take far less room in the shuffle, and buckets are made and linked where it takes them.
    r = spread(reliable_checkpoint(r.sortWithinPartitions("id", "t")), "id", STRETCH)
    on_time = r.where(~F.col("late"))
    f = final_frontier(on_time, LATENESS_MS, SECOND_MS)
    series = r.groupBy("id").agg(F.every("late").alias("only_late"), F.max("t").alias("end_t"))
    late_buckets = r.where("late").select("id", (F.col("t") - F.pmod("t", F.lit(SECOND_MS))).alias("b")).distinct()
    linked = link_buckets(bucket_stats(r, ["id"], SECOND_MS, carry=["late"]), ["id"], SECOND_MS,
                          fields=("last_v", "last_late"))
    touched = (linked.join(late_buckets.withColumn("has_late", F.lit(True)), ["id", "b"], "left")
               .where(F.coalesce("has_late", F.lit(False)) | F.coalesce("prev_last_late", F.lit(False)))
               .join(series, "id").withColumn("last_window", f - F.lit(SECOND_MS)))
    end = F.when(F.col("only_late"), F.least("last_window", F.col("end_t") - F.pmod("end_t", F.lit(SECOND_MS)))) \
        .otherwise(F.col("last_window"))
    new = (expand_windows(touched, SECOND_MS, end=end).where(F.col("at_bucket") | F.col("last_late"))
           .select("id", F.col("window_start").alias("b"),
                   F.when(F.col("at_bucket"), window_mean()).otherwise(F.col("last_v")).alias("new_value")))
    written = link_buckets(bucket_stats(on_time, ["id"], SECOND_MS), ["id"], SECOND_MS).select(
        "id", "b", F.col("b").alias("old_b"), window_mean().alias("mean"), "last_v")
    both = latest_before(written, new, ["id"], "b", ["old_b", "mean", "last_v"],
                         F.lit(SECOND_MS * CHUNK_WINDOWS), strict=False)
    return both.select("id", millis_to_timestamp("b").alias("windowStart"),
                       F.when(F.col("old_b") == F.col("b"), F.col("mean")).otherwise(F.col("last_v")).alias("old_value"),
                       "new_value")


def finish_bounded_table(spark: SparkSession, tables: str) -> DataFrame:
    """After the stream stops, each sensor's windows from the frontier up to its last reading."""
    return unfinished_windows(sensor_readings(spark, tables, keep=("eventTime", "version")))
