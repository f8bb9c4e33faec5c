"""Hand-worked rows for true breakpoints, chart points, group profiles and reconciled series."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from equisample.operators.comparison import group_profile, reconcile
from equisample.operators.thinning import chart_points, true_breakpoints

UTC = dt.timezone.utc
NAN = math.nan


def at(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(milliseconds=ms)


def bound(spark, rows):
    """Bound readings from (id, ms, value); seq counts up from 0."""
    made = spark.createDataFrame([(i, t, float(v), n, at(t)) for n, (i, t, v) in enumerate(rows)],
                                 "id string, t long, v double, seq long, eventTime timestamp")
    return made.withColumn("t_us", F.unix_micros("eventTime"))


def test_breakpoints_hold_until_the_value_changes(spark):
    hour = 3_600_000
    readings = bound(spark, [("a", 0, 1), ("a", 5, 1), ("a", hour, 1), ("a", 2 * hour, NAN), ("a", 2 * hour + 1, NAN),
                             ("a", 3 * hour, 0.0), ("a", 3 * hour, -0.0), ("a", 3 * hour + 1, 1), ("b", 7, 1)])
    kept = true_breakpoints(readings)
    got = [(r.id, r.seq, r.held, r.until) for r in kept.withColumn("until", F.unix_millis("held_until")).orderBy("seq").collect()]
    assert got == [("a", 0, 3, hour), ("a", 3, 2, 2 * hour + 1), ("a", 5, 2, 3 * hour), ("a", 7, 1, 3 * hour + 1), ("b", 8, 1, 7)]
    again = true_breakpoints(kept.select("id", "eventTime", "v", "seq", F.unix_micros("eventTime").alias("t_us")))
    assert again.count() == len(got) and again.where("held <> 1").isEmpty()


def test_chart_columns_keep_first_last_lowest_and_highest(spark):
    readings = bound(spark, [("a", 0, 5), ("a", 1, 9), ("a", 2, 9), ("a", 3, NAN), ("a", 4, 1), ("a", 5, 6), ("a", 5, 7),
                             ("a", 10, 2), ("a", 11, 2), ("b", 3, NAN)])
    shown = chart_points(readings, 2)
    assert sorted((r.chart_column, r.seq) for r in shown.collect()) == [(0, 0), (0, 1), (0, 4), (0, 5), (0, 9), (1, 7), (1, 8)]
    assert chart_points(shown.withColumn("t", F.unix_millis("eventTime")).drop("chart_column"), 2).count() == 7


def test_group_profile_counts_each_series_once(spark):
    readings = bound(spark, [("x/p", 0, 1), ("x/p", 100, 3), ("x/p", 120_000, 5), ("y/p", 60_000, 10), ("y/p", 61_000, NAN), ("q", 0, 7)])
    got = {(r.grp, r.ms): r for r in group_profile(readings, F.substring_index("id", "/", -1)).withColumn("ms", F.unix_millis("windowStart")).collect()}
    assert len(got) == 122 and got["p", 0].total == 2 and got["q", 0].mean == 7
    assert (got["p", 60_000].sensors, got["p", 60_000].total, got["p", 60_000].mean, got["p", 60_000].highest) == (2, 13, 6.5, 10)
    assert (got["p", 61_000].sensors, got["p", 61_000].nan_values, got["p", 61_000].total) == (2, 1, 3)
    assert got["p", 120_000].total == 4


def test_reconciled_series_tell_missing_from_differing_windows(spark):
    readings = bound(spark, [("a", 0, 1), ("a", 3000, 3), ("unwritten", 0, 1), ("unwritten", 9000, 1)])
    rows = [("a", 1000, at(0), 1.0), ("a", 1000, at(0), 1.0), ("a", 1000, at(1000), 1.5), ("a", 1000, at(1500), 1.0), ("a", 1000, at(3000), None),
            ("a", 0, at(0), 1.0), ("silent", 1000, at(0), 4.0)]
    series = spark.createDataFrame(rows, "id string, windowSize long, windowStart timestamp, value double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reconcile(readings, series).collect()}
    assert got == {("a", 1000): (4, 1, 1, 2, 0.5), ("a", 0): (0, 0, 1, 0, None), ("silent", 1000): (0, 0, 1, 0, None),
                   ("unwritten", 1000): (10, 10, 0, 0, None)}
    assert reconcile(readings.limit(0), series.limit(0)).isEmpty()
