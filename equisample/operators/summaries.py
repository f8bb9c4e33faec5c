"""Hourly summaries of readings, kept by ingest, that answer questions on whole histories.

A summary has one row per sensor and hour: how many readings there are, the first and
last time, and the latest reading. Every delivery adds the summary of its own rows, and
rows of the same sensor and hour merge when they are read. So the bounds of a series, or
its value at an instant, need the summaries and at most one hour of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisample.functions.time import bucket_start
from equisample.operators.buckets import latest_key

HOUR_MS = 3_600_000


def summarise(readings: DataFrame) -> DataFrame:
    """The summary of bound readings (``id, t, v, seq, eventTime``): id, hour, readings, first_time, last_time, latest."""
    latest = F.struct("t", "seq", "eventTime", "v")
    return (readings.withColumn("hour", bucket_start(F.col("t"), F.lit(HOUR_MS).cast("long"))).groupBy("id", "hour")
            .agg(F.count("*").alias("readings"), F.min("eventTime").alias("first_time"), F.max("eventTime").alias("last_time"),
                 F.max_by(latest, latest_key()).alias("latest")))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries with one row for each value of ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.max_by("latest", latest_key("latest.t", "latest.seq")).alias("latest"))


def bounds(summaries: DataFrame) -> DataFrame:
    """Per sensor: first and last reading time, latest value and number of readings."""
    return merged(summaries, "id").select("id", "first_time", "last_time", F.col("latest.v").alias("last_value"), "readings")


def values_at(summaries: DataFrame, readings: DataFrame, instant_ms: int) -> DataFrame:
    """Each sensor's latest reading strictly before the instant.

    Whole hours before it come from the summaries. Of ``readings`` (``id, eventTime, data,
    seq``, as ingest writes them) only those of the hour that holds the instant are read.
    """
    hour = instant_ms - instant_ms % HOUR_MS
    inside = (F.col("eventTime") >= F.timestamp_millis(F.lit(hour))) & (F.col("eventTime") < F.timestamp_millis(F.lit(instant_ms)))
    newest = readings.where(inside).select("id", F.struct(
        F.unix_millis("eventTime").alias("t"), "seq", "eventTime", F.col("data").alias("v")).alias("latest"))
    found = summaries.where(F.col("hour") < hour).select("id", "latest").unionByName(newest)
    return (found.groupBy("id").agg(F.max_by("latest", latest_key("latest.t", "latest.seq")).alias("latest"))
            .select("id", "latest.eventTime", F.col("latest.v").alias("value"), "latest.seq"))
