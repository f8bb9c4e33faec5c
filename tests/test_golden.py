"""Small hand-built cases of the resampling rule and its parts, including odd rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from equisample.functions.time import bucket_start
from equisample.operators.buckets import bucket_stats, link_buckets
from equisample.operators.grid import stepped_range, time_grid

SCHEMA = "id string, t long, v double, seq long"


def readings(spark, rows, key="a"):
    data = [(key, t, float(v), i) for i, (t, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def values(df):
    return [(r["window_start"], r["value"]) for r in df.orderBy("window_start").collect()]


@pytest.mark.parametrize("t,w,b", [(10, 11, 0), (10, 9, 9), (11, 9, 9), (17, 9, 9), (18, 9, 18), (10, 10, 10),
                                   (-1, 1000, -1000), (-1000, 1000, -1000)])
def test_bucket_floor(spark, t, w, b):
    got = spark.range(1).select(bucket_start(F.lit(t).cast("long"), w).alias("b")).first()["b"]
    assert got == b


def test_stepped_range_matches_python_range(spark):
    cases = [(1, 10, 2), (5, 15, 2), (5, 16, 2), (5, 14, 3), (15, 200, 15)]
    cases += [(s, e, st) for s in range(0, 11) for e in range(11, 51, 7) for st in range(1, 11, 3)]
    cases += [(5, 5, 1), (6, 5, 1), (0, 10, 0), (0, 10, -1)]
    df = spark.createDataFrame([(i, s, e, st) for i, (s, e, st) in enumerate(cases)], "k long, s long, e long, w long")
    got = stepped_range(df, "s", "e", "w", ["k"]).groupBy("k").agg(F.sort_array(F.collect_list("window_start")).alias("x"))
    got = {r["k"]: list(r["x"]) for r in got.collect()}
    for i, (s, e, st) in enumerate(cases):
        want = list(range(s, e, st)) if st > 0 else []
        assert got.get(i, []) == want, (s, e, st)


def test_time_grid_law(spark):
    r = readings(spark, [(-1500, 1), (2500, 2), (9999, 3)], key="k") \
        .unionByName(readings(spark, [(5, 1)], key="j"))
    g = time_grid(r, ["id"], 1000).groupBy("id").agg(F.count("*").alias("n"), F.min("window_start").alias("lo"))
    got = {x["id"]: (x["n"], x["lo"]) for x in g.collect()}
    assert got == {"k": (12, -2000), "j": (1, 0)}


def test_bucket_stats_latest_reading(spark):
    r = spark.createDataFrame([("a", 5, 1.0, 9), ("a", 5, 2.0, 3), ("a", 4, 7.0, 1)], SCHEMA)
    s = bucket_stats(r, ["id"], 10).first()
    assert (s["n"], s["total"], s["last_v"]) == (3, 10.0, 2.0)
    linked = link_buckets(bucket_stats(r, ["id"], 10), ["id"], 10).first()
    assert linked["prev_last_v"] is None and linked["next_b"] is None
