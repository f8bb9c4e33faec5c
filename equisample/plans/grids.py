"""Named jobs for the building blocks of resampling: grids, carries, members and step curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.functions.time import millis_to_timestamp
from equisample.operators.asof import window_carries
from equisample.operators.grid import align_with_grid, stepped_range as stepped
from equisample.operators.grid import time_grid as grid
from equisample.operators.shape import step_vertices
from equisample.plans.inspection import reading_micros
from equisample.plans.resampling import RANGE_END_MS, RANGE_START_MS, SECOND_MS, sensor_readings
from equisample.session import use_utc
from equisample.sources.tables import read_table


def time_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor's one-second grid from its first to its last reading, empty windows included."""
    g = grid(sensor_readings(spark, tables), ["id"], SECOND_MS)
    return g.select("id", millis_to_timestamp("window_start").alias("windowStart"))


def stepped_range(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's window starts, from its start in steps of its width, end excluded."""
    use_utc(spark)
    req = read_table(spark, tables, "range_requests").select(
        "request_id", F.unix_micros("startTime").alias("s"), F.unix_micros("endTime").alias("e"),
        (F.col("windowSize") * 1000).alias("w"))
    out = stepped(req, "s", "e", "w", ["request_id"])
    return out.select("request_id", F.timestamp_micros("window_start").alias("windowStart"))


def grid_align(spark: SparkSession, tables: str, grid_start_ms: int = RANGE_START_MS,
               grid_end_ms: int = RANGE_END_MS) -> DataFrame:
    """Occupied one-second buckets aligned with a fixed grid, keeping empty and outside windows."""
    a = align_with_grid(sensor_readings(spark, tables), ["id"], SECOND_MS, grid_start_ms, grid_end_ms)
    return a.select("id", millis_to_timestamp("window_start").alias("windowStart"), "in_grid", "readings")


def carry_asof(spark: SparkSession, tables: str) -> DataFrame:
    """For every one-second window of every sensor, the latest reading strictly before it."""
    r = sensor_readings(spark, tables, keep=("eventTime",), bucket_ms=SECOND_MS, stretches=True)
    c = window_carries(r, ["id"], SECOND_MS, carry=("eventTime", "v", "seq"))
    return c.select("id", millis_to_timestamp("window_start").alias("windowStart"),
                    F.col("carry_eventTime").alias("carry_time"), F.col("carry_v").alias("carry_data"),
                    F.col("carry_seq").alias("carry_seq"))


def forward_fill_members(spark: SparkSession, tables: str) -> DataFrame:
    """Members of each one-second window: its own readings plus the carried earlier reading."""
    r = sensor_readings(spark, tables, keep=("eventTime",), bucket_ms=SECOND_MS, stretches=True)
    own = r.select("id", (F.col("t") - F.pmod(F.col("t"), F.lit(SECOND_MS).cast("long"))).alias("window_start"),
                   "seq", F.col("eventTime").alias("member_time"), F.col("v").alias("member_value"),
                   F.lit(False).alias("is_carry"))
    carried = (window_carries(r, ["id"], SECOND_MS, carry=("eventTime", "v", "seq"))
               .where(F.col("carry_seq").isNotNull())
               .select("id", "window_start", F.col("carry_seq").alias("seq"),
                       F.col("carry_eventTime").alias("member_time"), F.col("carry_v").alias("member_value"),
                       F.lit(True).alias("is_carry")))
    m = own.unionByName(carried)
    return m.select("id", millis_to_timestamp("window_start").alias("windowStart"), "seq", "member_time",
                    "member_value", "is_carry")


def step_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices of each sensor's step curve, each value held until the next breakpoint."""
    return step_vertices(reading_micros(spark, tables), "id", "t_us")
