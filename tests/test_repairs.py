"""Hand-worked rows for ties, sub-millisecond ranges, early times, repairs and correlation."""

from __future__ import annotations

import datetime as dt
import math

from equisample.operators.audit import repaired_windows, sampling_breaks
from equisample.operators.buckets import bucket_stats
from equisample.plans.grids import stepped_range
from equisample.plans.resampling import correlate_with_sensor
from equisample.streaming.jobs import start_ingest

UTC = dt.timezone.utc


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=round(seconds * 1e6))


def test_a_number_wins_a_tie_against_nan(spark):
    rows = spark.createDataFrame([("a", 10, math.nan, 1), ("a", 10, 2.0, 1)], "id string, t long, v double, seq long")
    assert bucket_stats(rows, ["id"], 1000, tie_on_value=True).first()["last_v"] == 2.0


def test_stepped_range_keeps_microseconds(spark, scratch):
    rows = [(1, "a", at(1.50025), at(3.5003), 1000)]
    spark.createDataFrame(rows, "request_id long, id string, startTime timestamp, endTime timestamp, windowSize long").write.parquet(
        f"{scratch}/range_requests.parquet")
    got = stepped_range(spark, scratch).selectExpr("unix_micros(windowStart) AS t").orderBy("t").collect()
    assert [r.t for r in got] == [1_500_250, 2_500_250, 3_500_250]


def test_repair_keeps_the_earliest_call_with_a_number(spark):
    rows = [("a", None, at(0), 1000, "1 x"), ("a", 5.0, at(0), 1000, "10 x"), ("a", 6.0, at(0), 1000, "9 x"),
            ("a", math.nan, at(1), 1000, "3 x"), ("a", 7.0, at(2), 1000, "x"), ("a", 8.0, at(2), 1000, "2 x")]
    series = spark.createDataFrame(rows, "id string, value double, windowStart timestamp, windowSize long, info string")
    got = {r.windowStart.second: r.value for r in repaired_windows(series).collect()}
    assert got[0] == 6.0 and math.isnan(got[1]) and got[2] == 8.0


def test_breaks_are_gaps_and_windows_off_the_step(spark):
    series = spark.createDataFrame([("a", 1000, at(t)) for t in (0, 1, 1, 3, 3.5, 4.5)], "id string, windowSize long, windowStart timestamp")
    got = sampling_breaks(series).selectExpr("unix_millis(windowStart) AS a", "unix_millis(next_start) AS b").orderBy("a").collect()
    assert [tuple(r) for r in got] == [(1000, 3000), (3000, 3500)]


def test_correlation_of_opposite_and_constant_series(spark, scratch):
    rows = [(s, v, at(100 + t), i * 10 + t, t) for i, (s, f) in enumerate({"k": lambda t: t, "up": lambda t: 3 * t + 1, "down": lambda t: -t,
                                                                         "flat": lambda t: 4}.items()) for t in range(5) for v in [float(f(t))]]
    spark.createDataFrame(rows, "id string, data float, eventTime timestamp, seq long, version long").write.parquet(f"{scratch}/readings.parquet")
    got = {r.id: (r.windows, r.correlation) for r in correlate_with_sensor(spark, scratch, "k").collect()}
    assert got["flat"] == (5, None) and set(got) == {"up", "down", "flat"}
    assert abs(got["up"][1] - 1) < 1e-9 and abs(got["down"][1] + 1) < 1e-9


def test_a_second_ingest_adds_rows_and_replaces_none(spark, scratch):
    for run in (1, 2):
        rows = [("a", 1.0, at(run), 10 * run + i, run) for i in range(3)]
        df = spark.createDataFrame(rows, "id string, data float, eventTime timestamp, seq long, version long")
        df.write.parquet(f"{scratch}/in{run}")
        start_ingest(spark, f"{scratch}/in{run}", df.schema, f"{scratch}/out", f"{scratch}/checkpoint{run}").awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [10, 11, 12, 20, 21, 22]
