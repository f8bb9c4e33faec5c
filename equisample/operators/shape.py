"""Reshaping series for plotting and comparison: step curves, midpoint labels, overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisample.functions.time import midpoint
from equisample.operators.buckets import bucket_stats, link_buckets, window_mean
from equisample.operators.ordered import rank_with_previous


def step_vertices(readings: DataFrame, key: str = "id", time_us: str = "t_us") -> DataFrame:
    """Vertices of each key's step curve: each value is held until the next breakpoint.

    With readings ordered by time then ``seq`` as ``(t0, v0) ... (tn-1, vn-1)``,
    vertex ``2k`` is ``(tk, vk)`` and vertex ``2k-1`` is ``(tk, vk-1)``. Input:
    bound readings with ``time_us`` (epoch microseconds) and ``eventTime``.
    Returns ``key, vertex, time, value``.
    """
    r = rank_with_previous(readings, [key], time_us, "seq", ["v"])
    own = r.select(key, (F.col("rank") * 2).alias("vertex"), F.col("eventTime").alias("time"),
                   F.col("v").alias("value"))
    hold = r.where(F.col("rank") > 0).select(key, (F.col("rank") * 2 - 1).alias("vertex"),
                                             F.col("eventTime").alias("time"), F.col("prev_v").alias("value"))
    return own.unionByName(hold)


def label_midpoints(series: DataFrame, start: str = "windowStart", width: str = "windowSize") -> DataFrame:
    """Adds ``midpoint``, half a window after its start, in exact microseconds."""
    return series.withColumn("midpoint", midpoint(start, width, series.schema[start].dataType))


def overlay(readings: DataFrame, key: str = "id", width_ms: int = 1000) -> DataFrame:
    """Each reading beside the sampled value of the window it falls in.

    Returns the reading's columns plus ``window_start`` (epoch ms) and ``value``.
    The join is on (key, window), which spreads a hot key over its windows.
    """
    stats = bucket_stats(readings, [key], width_ms)
    linked = link_buckets(stats, [key], width_ms)
    win = linked.select(key, F.col("b").alias("window_start"), window_mean().alias("value"))
    r = readings.withColumn("window_start", F.col("t") - F.pmod(F.col("t"), F.lit(int(width_ms)).cast("long")))
    return r.join(win, [key, "window_start"], "inner")
