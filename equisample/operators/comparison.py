"""Equally sampled series side by side: all series of a group, and written series against their readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisample.functions.time import millis_to_timestamp
from equisample.operators.asof import latest_before
from equisample.operators.buckets import bucket_stats, expand_windows, link_buckets, spread, window_mean
from equisample.operators.readings import STRETCH_WINDOWS
from equisample.session import reliable_checkpoint

# Windows of a group that are expanded and summarised together.
CHUNK_WINDOWS = 60
# Tasks that the readings of one series are spread over at most when they meet its window sizes.
SALTS = 64
# Values further apart than this differ.
TOLERANCE = 0.000001


def group_profile(readings: DataFrame, group: Column, width_ms: int = 1000) -> DataFrame:
    """Window by window, a summary over the series of each group (an expression of ``id``).

    Every series counts once in a window, however many readings it has there; a
    NaN value is counted apart. Returns ``grp, windowStart, sensors, nan_values,
    total, mean, lowest, highest``.

    Windows outnumber readings by far, so they are never shuffled: occupied buckets
    go to the task of their group and stretch of time, and are expanded and summed up there.
    """
    width, chunk = F.lit(width_ms).cast("long"), F.lit(width_ms * CHUNK_WINDOWS).cast("long")
    linked = link_buckets(bucket_stats(readings, ["id"], width_ms), ["id"], width_ms).select(
        group.alias("grp"), "b", F.coalesce(F.col("next_b") - width, F.col("b")).alias("until"), window_mean().alias("mean"), "last_v")
    first = F.col("b") - F.pmod("b", chunk)
    pieces = spread(linked.withColumn("chunk", F.explode(F.sequence(first, F.col("until"), chunk))), "grp", "chunk")
    start, end = F.greatest("b", "chunk"), F.least(F.col("until"), F.col("chunk") + chunk - width)
    windows = pieces.withColumn("at", F.explode(F.sequence(start, end, width)))
    windows = windows.withColumn("value", F.when(F.col("at") == F.col("b"), F.col("mean")).otherwise(F.col("last_v")))
    number = F.when(~F.isnan("value"), F.col("value"))
    return (windows.groupBy("grp", "chunk", "at")
            .agg(F.count("*").alias("sensors"), F.count_if(F.isnan("value")).alias("nan_values"), F.sum(number).alias("total"),
                 F.avg(number).alias("mean"), F.min(number).alias("lowest"), F.max(number).alias("highest"))
            .select("grp", millis_to_timestamp("at").alias("windowStart"), "sensors", "nan_values", "total", "mean", "lowest", "highest"))


def reconcile(readings: DataFrame, series: DataFrame, default_ms: int = 1000) -> DataFrame:
    """Written series (``id, windowSize, windowStart, value``) against what the readings give.

    One row per written ``id`` and ``windowSize``, and one of ``default_ms`` for each id that
    has readings but is not written. Returns the windows ``expected``, ``missing``, ``unexpected``
    and ``differing``, and the ``largest_difference`` between two numbers. A window written several
    times counts once, and differs if any of its values does.

    How many windows are expected follows from the first and last reading. Of the expected windows
    only those that were written are made, each from the latest bucket up to it.
    """
    keys = ["id", "windowSize"]
    number = F.when(~F.isnan("value"), F.col("value"))
    written = reliable_checkpoint(series.groupBy(*keys, F.unix_micros("windowStart").alias("at")).agg(
        F.count_if(F.col("value").isNull()).alias("nulls"), F.count_if(F.isnan("value")).alias("nans"),
        F.min(number).alias("low"), F.max(number).alias("high")))
    sizes = written.select(*keys).distinct().withColumn("written", F.lit(True))
    salted = sizes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    sized = (readings.withColumn("salt", F.pmod("seq", F.lit(SALTS)).cast("int")).join(salted, ["id", "salt"], "left").withColumn("windowSize", F.coalesce("windowSize", F.lit(default_ms).cast("long")))
             .where("windowSize > 0"))
    # Sorted rows take far less room in the shuffles to come.
    stats = reliable_checkpoint(bucket_stats(sized, [*keys, "written"], "windowSize").sortWithinPartitions(*keys, "b"))
    expected = stats.groupBy(*keys).agg(F.expr("(max(b) - min(b)) div first(windowSize) + 1").alias("expected"))
    size = F.when(F.col("windowSize") > 0, F.col("windowSize"))
    linked = link_buckets(stats.where("written").drop("written"), keys, "windowSize").select(
        *keys, (F.col("b") * 1000).alias("at"), "b", "next_b", "last_v", window_mean().alias("mean"))
    found = latest_before(linked, written, keys, "at", ["b", "next_b", "last_v", "mean"], size * 1000 * STRETCH_WINDOWS, strict=False)
    # No window is expected off the grid, or after the last bucket of its series.
    expected_here = (F.pmod("at", size * 1000) == 0) & (F.col("next_b").isNotNull() | (F.col("at") == F.col("b") * 1000))
    at = F.floor(F.col("at") / 1000).cast("long")
    windows = expand_windows(found.where(expected_here), "windowSize", start=at, end=at)
    value = F.when(F.col("at_bucket"), F.col("mean")).otherwise(F.col("last_v"))
    both = (windows.select(*written.columns, value.alias("value"))
            .unionByName(found.where(~F.coalesce(expected_here, F.lit(False))).select(*written.columns, F.lit(None).cast("double").alias("value"))))
    apart = F.when(~F.isnan("value"), F.greatest(F.abs(F.col("low") - F.col("value")), F.abs(F.col("high") - F.col("value"))))
    differs = ((F.col("nulls") > 0) | F.when(F.isnan("value"), F.col("low").isNotNull()).otherwise(F.col("nans") > 0)
               | F.coalesce(apart > TOLERANCE, F.lit(False)))
    found = F.col("value").isNotNull()
    compared = both.groupBy(*keys).agg(F.count_if(found).alias("matched"), F.count_if(~found).alias("unexpected"),
                                       F.count_if(found & differs).alias("differing"), F.max(apart).alias("largest_difference"))
    none = F.lit(0).cast("long")
    return expected.join(compared, keys, "full").select(
        *keys, F.coalesce("expected", none).alias("expected"),
        (F.coalesce("expected", none) - F.coalesce("matched", none)).alias("missing"),
        F.coalesce("unexpected", none).alias("unexpected"), F.coalesce("differing", none).alias("differing"), "largest_difference")
