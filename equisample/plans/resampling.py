"""Named batch resampling jobs over a folder of tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame. No rows are collected, but bucket statistics are computed and
checkpointed while the job is being built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.functions.time import millis_to_timestamp
from equisample.operators.buckets import bucket_stats, link_buckets, window_mean
from equisample.operators.readings import bind_readings
from equisample.operators.requests import quarantine, serve_requests
from equisample.operators.resample import resample, resample_levels, resample_windows
from equisample.operators.shape import overlay
from equisample.session import task_slots, use_utc
from equisample.sources.tables import read_table

SECOND_MS = 1000
HOUR_MS = 3_600_000


def utc_ms(*parts: int) -> int:
    """Epoch milliseconds of a UTC date and time given as year, month, day, hour, ..."""
    return int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp() * 1000)


# The fixed range of the range job: 2026-02-02 08:00 to 09:00 UTC, both ends included.
RANGE_START_MS = utc_ms(2026, 2, 2, 8)
RANGE_END_MS = utc_ms(2026, 2, 2, 9)


def sensor_readings(spark: SparkSession, tables: str, keep: tuple[str, ...] = (),
                    from_ms: int | None = None, before_ms: int | None = None, bucket_ms: int | None = None,
                    dedupe: bool = True, stretches: bool = False) -> DataFrame:
    """Usable readings of the ``readings`` table, one per write.

    With ``from_ms`` and ``before_ms``, only readings with ``from_ms <= t < before_ms``; the
    conditions are put on the stored event time, where they reach the Parquet scan. Use
    ``stretches`` (see ``bind_readings``) where the readings become linked buckets of ``bucket_ms``.
    """
    use_utc(spark)
    raw = read_table(spark, tables, "readings")
    if before_ms is not None:
        # t < T exactly when the event time lies before the instant T ms.
        raw = raw.where(F.col("eventTime") < F.timestamp_millis(F.lit(int(before_ms))))
    if from_ms is not None:
        raw = raw.where(F.col("eventTime") >= F.timestamp_millis(F.lit(int(from_ms))))
    return bind_readings(raw, keep=keep, bucket_ms=bucket_ms, dedupe=dedupe, stretches=stretches,
                         tasks=task_slots(spark) if bucket_ms is not None else None)


def resample_dashboard_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Every sensor at one minute, ten minutes and one hour, the zoom levels of a dashboard, from one pass over the readings."""
    return resample_levels(sensor_readings(spark, tables, bucket_ms=60_000), (60_000, 600_000, HOUR_MS))


def resample_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Every sensor's breakpoints as one-second means, from its first to its last reading."""
    return resample(sensor_readings(spark, tables, bucket_ms=SECOND_MS, stretches=True), SECOND_MS)


def resample_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Every sensor's breakpoints as hourly means, the coarse view for dashboards."""
    return resample(sensor_readings(spark, tables), HOUR_MS)


def resample_range(spark: SparkSession, tables: str, start_ms: int = RANGE_START_MS,
                   end_ms: int = RANGE_END_MS) -> DataFrame:
    """All sensors over one fixed range of one-second windows; earlier readings give the carry.

    Readings from the end of the last window on can neither sit in a window nor
    be a carry, so they are filtered at the scan; of the readings before the range
    only each sensor's latest one is kept.
    """
    readings = sensor_readings(spark, tables, from_ms=start_ms, before_ms=end_ms + SECOND_MS, bucket_ms=SECOND_MS)
    history = sensor_readings(spark, tables, before_ms=start_ms, dedupe=False)
    return resample(readings, SECOND_MS, start=start_ms, end=end_ms, history=history)


def resample_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Windows of every valid request of the ``range_requests`` table."""
    use_utc(spark)
    requests = read_table(spark, tables, "range_requests")
    out = serve_requests(sensor_readings(spark, tables), requests)
    return out.select("request_id", "id", millis_to_timestamp("window_start").alias("windowStart"),
                      "value", "windowSize")


def request_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid requests of the ``range_requests`` table with the rules they break."""
    use_utc(spark)
    return quarantine(read_table(spark, tables, "range_requests"))


def _event_series(spark: SparkSession, tables: str, key: str) -> DataFrame:
    use_utc(spark)
    events = read_table(spark, tables, "events")
    r = bind_readings(events, keys=(key,), time="ts", value="value", seq="event_id", dedupe=False)
    out = resample_windows(r, [key], HOUR_MS, tie_on_value=True)
    return out.select(key, millis_to_timestamp("window_start").alias("windowStart"), "value")


def resample_events_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly series of event values for each user; repeated events all count."""
    return _event_series(spark, tables, "user_id")


def resample_events_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly series of event values for each event type, a dense key with few series."""
    return _event_series(spark, tables, "event_type")


def occupied_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Each occupied one-second window: count, sum, latest reading and carry-inclusive mean."""
    r = sensor_readings(spark, tables)
    linked = link_buckets(bucket_stats(r, ["id"], SECOND_MS), ["id"], SECOND_MS)
    return linked.select("id", millis_to_timestamp("b").alias("windowStart"), F.col("n").alias("readings"),
                         "total", F.col("last_v").alias("last_value"), window_mean().alias("value"))


def overlay_raw_resampled(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw reading beside the sampled value of its one-second window."""
    r = sensor_readings(spark, tables, keep=("eventTime",))
    o = overlay(r, "id", SECOND_MS)
    return o.select("seq", "id", "eventTime", F.col("v").alias("data"),
                    millis_to_timestamp("window_start").alias("windowStart"), "value")


def correlate_with_sensor(spark: SparkSession, tables: str,
                          sensor: str = "central-grid/intertie-01/frequency_hz") -> DataFrame:
    """Pearson's correlation of every sensor with ``sensor`` on the one-second windows that both have."""
    readings = sensor_readings(spark, tables)

    def sampled(rows: DataFrame) -> DataFrame:
        return resample(rows, SECOND_MS).where(~F.isnan("value"))

    chosen = sampled(readings.where(F.col("id") == sensor)).select("windowStart", F.col("value").alias("chosen"))
    both = sampled(readings.where(F.col("id") != sensor)).join(chosen, "windowStart")
    varied = (F.min("value") < F.max("value")) & (F.min("chosen") < F.max("chosen"))
    return both.groupBy("id").agg(F.count("*").alias("windows"),
                                  F.when(varied, F.try_divide(
                                      F.covar_pop("value", "chosen"), F.stddev_pop("value") * F.stddev_pop("chosen"))).alias("correlation"))
