"""Named jobs that check and relabel an equally sampled table (``window_series``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equisample.operators.audit import repaired_windows, repeated_windows, sampled_checks, signal_failures
from equisample.operators.audit import sampling_breaks as breaks
from equisample.operators.publishing import publish_passing
from equisample.operators.shape import label_midpoints
from equisample.plans.resampling import SECOND_MS, sensor_readings
from equisample.session import run_folder, use_utc
from equisample.sources.tables import read_table


def _series(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "window_series")


def duplicate_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every (sensor, window start) written more than once, to find and repair double emission."""
    return repeated_windows(_series(spark, tables))


def resampled_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor: NaN values, null values and windows written twice, with an ``ok`` flag; warns if any is not ok."""
    return signal_failures(sampled_checks(_series(spark, tables)))


def publish_series(spark: SparkSession, tables: str) -> DataFrame:
    """Resample all sensors and publish the series without NaN; reports every sensor, and warns if any is held back."""
    folder = run_folder(spark, "publish_series")
    return signal_failures(publish_passing(sensor_readings(spark, tables, bucket_ms=SECOND_MS), folder), "published")


def window_midpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Each sampled window labelled by its midpoint, for plotting against raw readings."""
    s = label_midpoints(_series(spark, tables))
    return s.select("id", "windowStart", "windowSize", "midpoint", "value")


def repair_window_series(spark: SparkSession, tables: str) -> DataFrame:
    """The table with one row for each sensor and window, as the repair after ``duplicate_windows``."""
    return repaired_windows(_series(spark, tables))


def sampling_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every place where a written series misses a window or leaves its step."""
    return breaks(_series(spark, tables))
