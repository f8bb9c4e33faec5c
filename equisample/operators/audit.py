"""Profiles and checks of raw and equally sampled tables.

Every audit is a two-level aggregation: first per (key, row identity), which
collapses copies and runs on a well-spread hash, then per key, where map-side
partial aggregation leaves one row per key and task to shuffle.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisample.session import reliable_checkpoint, task_slots


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def readings_profile(raw: DataFrame, key: str = "id", time: str = "eventTime", value: str = "data",
                     seq: str = "seq") -> DataFrame:
    """Per key: rows, missing and NaN readings, missing times, replayed rows, usable readings, time range.

    Rows sharing a ``seq`` are copies of one write; ``repeated_rows`` counts the
    copies beyond the first and ``readings`` counts distinct usable writes.
    """
    usable = F.col(value).isNotNull() & F.col(time).isNotNull()
    # Hardly any rows share a write, so they are shuffled first: grouping them in the scan tasks
    # would only fill memory there.
    rows = raw.select(key, seq, time, value).repartition(task_slots(raw.sparkSession), key, seq)
    per_write = (rows.groupBy(key, seq).agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(_flag(F.col(value).isNull())).alias("nd"),
        F.sum(_flag(F.isnan(F.col(value)))).alias("nn"),
        F.sum(_flag(F.col(time).isNull())).alias("nt"),
        F.max(_flag(usable)).alias("u"),
        F.min(F.when(usable, F.col(time))).alias("ft"),
        F.max(F.when(usable, F.col(time))).alias("lt")))
    return per_write.groupBy(key).agg(
        F.sum("c").alias("rows"),
        F.sum("nd").alias("null_data"),
        F.sum("nn").alias("nan_data"),
        F.sum("nt").alias("null_time"),
        (F.sum("c") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("u").alias("readings"),
        F.min("ft").alias("first_time"),
        F.max("lt").alias("last_time"))


def window_multiplicity(series: DataFrame, key: str = "id", start: str = "windowStart",
                        value: str = "value") -> DataFrame:
    """Per (key, window start): copies, NaN and null values, and distinct non-null values (NaN counts once)."""
    return series.groupBy(key, start).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(_flag(F.isnan(F.col(value)))).alias("nan_values"),
        F.sum(_flag(F.col(value).isNull())).alias("null_values"),
        F.count_distinct(F.col(value)).alias("distinct_values"))


def repeated_windows(series: DataFrame, key: str = "id", start: str = "windowStart",
                     value: str = "value") -> DataFrame:
    """Every (key, window start) written more than once, with its copies and distinct values."""
    m = window_multiplicity(series, key, start, value)
    return m.where(F.col("copies") > 1).select(key, start, "copies", "distinct_values")


def sampled_checks(series: DataFrame, key: str = "id", start: str = "windowStart",
                   value: str = "value") -> DataFrame:
    """Per key: rows, NaN values, null values, windows written twice, and ``ok`` when all are 0.

    Faults are reported, never repaired.
    """
    per_window = series.groupBy(key, start).agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(_flag(F.isnan(F.col(value)))).alias("nn"),
        F.sum(_flag(F.col(value).isNull())).alias("nu"))
    rep = per_window.groupBy(key).agg(
        F.sum("c").alias("rows"),
        F.sum("nn").alias("nan_values"),
        F.sum("nu").alias("null_values"),
        F.sum(_flag(F.col("c") > 1)).alias("repeated_windows"))
    ok = (F.col("nan_values") == 0) & (F.col("null_values") == 0) & (F.col("repeated_windows") == 0)
    return rep.withColumn("ok", ok)


def assert_checks_ok(checks: DataFrame) -> None:
    """Raise when any key of a ``sampled_checks`` report is not ok."""
    bad = checks.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise AssertionError(f"equally sampled table failed its checks, e.g. {[r.asDict() for r in bad]}")


class FailedChecks(UserWarning):
    """A job has found faulty series. ``warnings.simplefilter("error", FailedChecks)`` makes such a job fail."""


def signal_failures(report: DataFrame, ok: str = "ok") -> DataFrame:
    """Warn with ``FailedChecks`` when any series of a report is not ok, and return the report all the same.

    The report is computed once; it has one row per series.
    """
    report = reliable_checkpoint(report)
    bad = report.where(~F.col(ok))
    if count := bad.count():
        warnings.warn(f"{count} series failed, e.g. {bad.first().asDict()}", FailedChecks, stacklevel=2)
    return report


def repaired_windows(series: DataFrame) -> DataFrame:
    """One row for each (id, windowStart) of an equally sampled table that holds some of them several times.

    Rows with a number as value come first; then the one of the earliest call, which
    the text ``info`` starts with, since a written window is not changed by later calls;
    then the smallest windowSize, info and value. The whole row is kept as it is.
    """
    call = F.regexp_extract("info", "^[0-9]+", 0)
    call = F.when(F.length(call).between(1, 18), call).cast("long")
    order = F.struct((F.col("value").isNull() | F.isnan("value")).alias("unusable"), call.isNull().alias("uncalled"), call.alias("call"),
                     "windowSize", "info", F.col("value").isNull().alias("missing"), "value")
    return (series.groupBy("id", "windowStart").agg(F.min(order).alias("kept"))
            .select("id", "kept.value", "windowStart", "kept.windowSize", "kept.info"))


def sampling_breaks(series: DataFrame) -> DataFrame:
    """Every window whose next one in its series (id and windowSize) does not start exactly windowSize ms later."""
    starts = series.select("id", "windowSize", "windowStart", F.unix_micros("windowStart").alias("at")).distinct()
    following = Window.partitionBy("id", "windowSize").orderBy("at")
    return (starts.withColumn("next_start", F.lead("windowStart").over(following))
            .where(F.unix_micros("next_start") - F.col("at") != F.col("windowSize") * 1000)
            .select("id", "windowSize", "windowStart", "next_start"))
