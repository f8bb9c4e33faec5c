"""Publishing equally sampled series that pass their audit, and holding back the others.

A series is judged as a whole, since leaving out single windows would break equal sampling.
The audit needs no look at the finished windows: an occupied bucket tells how many
windows it fills and whether they are NaN. So the report is made from the buckets,
both tables are written in one go, and what Spark counts while it writes has to agree
with the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from equisample.functions.time import millis_to_timestamp
from equisample.operators.buckets import bucket_stats, expand_windows, link_buckets, window_mean
from equisample.session import reliable_checkpoint


def series_report(linked: DataFrame, width_ms: int) -> DataFrame:
    """Per id: windows, nan_windows, first_nan and published, from linked buckets."""
    width = F.lit(int(width_ms)).cast("long")
    empty = F.coalesce((F.col("next_b") - F.col("b")) / width - 1, F.lit(0)).cast("long")
    own, rest = F.isnan(window_mean()), F.isnan("last_v") & (empty > 0)
    b = linked.select("id", (empty + 1).alias("windows"), (own.cast("long") + F.when(rest, empty).otherwise(0)).alias("nans"),
                      F.when(own, F.col("b")).when(rest, F.col("b") + width).alias("at"))
    return b.groupBy("id").agg(F.sum("windows").alias("windows"), F.sum("nans").alias("nan_windows"),
                               millis_to_timestamp(F.min("at")).alias("first_nan"), (F.sum("nans") == 0).alias("published"))


def publish_passing(readings: DataFrame, folder: str, width_ms: int = 1000) -> DataFrame:
    """Resample bound readings, and write the series to ``folder/published=true`` and ``folder/published=false``.

    Returns one row per id: windows, nan_windows, first_nan, and whether it was published.
    Raises if the written tables do not hold what the report says.
    """
    linked = reliable_checkpoint(link_buckets(bucket_stats(readings, ["id"], width_ms), ["id"], width_ms))
    report = reliable_checkpoint(series_report(linked, width_ms))
    windows = expand_windows(linked.join(report.select("id", "published"), "id"), width_ms)
    value = F.when(F.col("at_bucket"), window_mean()).otherwise(F.col("last_v"))
    series = windows.select("id", value.alias("value"), millis_to_timestamp("window_start").alias("windowStart"),
                            F.lit(int(width_ms)).cast("long").alias("windowSize"), "published")
    written = Observation("written")
    (series.observe(written, F.count("*").alias("windows"), F.count_if(F.isnan("value")).alias("nan_windows"),
                    F.count_if(F.col("value").isNull()).alias("null_windows"),
                    F.count_if(F.isnan("value") & F.col("published")).alias("published_nans"))
     .write.partitionBy("published").parquet(folder))
    want = report.agg(F.coalesce(F.sum("windows"), F.lit(0)), F.coalesce(F.sum("nan_windows"), F.lit(0))).first()
    if tuple(written.get.values()) != (*want, 0, 0):
        raise RuntimeError(f"the tables in {folder} do not match their audit: {written.get}, expected {tuple(want)}")
    return report
