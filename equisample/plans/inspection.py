"""Named jobs that bind, bucket, bound and profile the raw breakpoint table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.functions.time import bucket_start, epoch_micros
from equisample.operators.asof import values_as_of
from equisample.operators.audit import readings_profile
from equisample.operators.buckets import latest_key
from equisample.plans.resampling import HOUR_MS, SECOND_MS, sensor_readings, utc_ms
from equisample.session import use_utc
from equisample.sources.tables import read_table

# The sensor shown by the series view: the grid-frequency meter.
VIEW_SENSOR = "central-grid/intertie-01/frequency_hz"
# The instant of the snapshot job: 2026-02-02 09:00 UTC.
SNAPSHOT_MS = utc_ms(2026, 2, 2, 9)


def clean_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Usable readings: one row per write with a value and a time, value widened to DOUBLE."""
    r = sensor_readings(spark, tables, keep=("eventTime", "version"))
    return r.select("seq", "id", "eventTime", F.col("t").alias("t_ms"), F.col("v").alias("data"), "version")


def bucket_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's epoch-aligned one-second and one-hour windows, in epoch ms."""
    r = sensor_readings(spark, tables)
    return r.select("seq", "id", F.col("t").alias("t_ms"), bucket_start("t", SECOND_MS).alias("bucket_1s"),
                    bucket_start("t", HOUR_MS).alias("bucket_1h"))


def series_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor: first and last reading time, latest value and number of readings."""
    r = sensor_readings(spark, tables, keep=("eventTime",)).withColumn("_ord", latest_key())
    return r.groupBy("id").agg(F.min("eventTime").alias("first_time"), F.max("eventTime").alias("last_time"),
                               F.max_by("v", "_ord").alias("last_value"), F.count(F.lit(1)).alias("readings"))


def values_asof(spark: SparkSession, tables: str, instant_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Every sensor's latest reading strictly before one instant."""
    r = sensor_readings(spark, tables, keep=("eventTime",), before_ms=instant_ms)
    s = values_as_of(r, ["id"], instant_ms, fields=("eventTime", "v", "seq"))
    return s.select("id", "eventTime", F.col("v").alias("value"), "seq")


def series_view(spark: SparkSession, tables: str, sensor: str = VIEW_SENSOR) -> DataFrame:
    """One sensor's raw rows in time order (null times last, then by seq), copied unchanged."""
    use_utc(spark)
    raw = read_table(spark, tables, "readings")
    return (raw.where(F.col("id") == F.lit(sensor))
            .select("eventTime", "data", "seq", "version")
            .orderBy(F.col("eventTime").asc_nulls_last(), F.col("seq").asc()))


def readings_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor id as stored: rows, missing and NaN readings, missing times, replays, readings, time range."""
    use_utc(spark)
    return readings_profile(read_table(spark, tables, "readings"))


def reading_micros(spark: SparkSession, tables: str) -> DataFrame:
    """Usable readings with their event time also as epoch microseconds (``t_us``)."""
    r = sensor_readings(spark, tables, keep=("eventTime",))
    return r.withColumn("t_us", epoch_micros(F.col("eventTime")))

