"""Named jobs that thin series for storage and charts, and compare equally sampled series with each other and their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.operators import thinning
from equisample.operators.comparison import group_profile, reconcile
from equisample.plans.inspection import reading_micros
from equisample.plans.resampling import SECOND_MS, sensor_readings
from equisample.session import use_utc
from equisample.sources.tables import read_table


def compress_breakpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Raw readings reduced to those at which a sensor's value changes; the step curve stays the same."""
    kept = thinning.true_breakpoints(reading_micros(spark, tables))
    return kept.select("id", "eventTime", F.col("v").alias("data"), "seq", "held", "held_until")


def chart_points(spark: SparkSession, tables: str, columns: int = 600) -> DataFrame:
    """Every sensor's readings thinned to what a chart ``columns`` points wide can show."""
    shown = thinning.chart_points(sensor_readings(spark, tables, keep=("eventTime",)), columns)
    return shown.select("id", "seq", "eventTime", F.col("v").alias("data"), "chart_column")


def fleet_profile(spark: SparkSession, tables: str) -> DataFrame:
    """All sensors of one quantity (the last part of the id) summarised second by second."""
    readings = sensor_readings(spark, tables, bucket_ms=SECOND_MS)
    return group_profile(readings, F.substring_index("id", "/", -1), SECOND_MS).withColumnRenamed("grp", "quantity")


def reconcile_series(spark: SparkSession, tables: str) -> DataFrame:
    """The written series table against the raw readings, to see which sensors must be resampled again."""
    use_utc(spark)
    return reconcile(sensor_readings(spark, tables), read_table(spark, tables, "window_series"))
