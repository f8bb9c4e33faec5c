"""Laws of the jobs whose output is not fixed row by row: generation and the chained audit."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from equisample.plans.generation import breakpoints_from_counter, generate_breakpoints, generate_then_resample
from equisample.operators.requests import quarantine


def test_generated_rows_follow_the_producer_rules(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    g = generate_breakpoints(spark, d, seed=7)
    ticks = spark.read.parquet(f"{d}/ticks.parquet")
    assert g.count() == ticks.count()
    m = F.unix_millis("eventTime")
    outage = F.pmod(m, F.lit(240000)) < 35000
    stats = g.agg(
        F.count_if(outage & F.col("data").isNotNull()).alias("in_outage"),
        F.count_if(F.col("data").isNotNull() & (F.col("data") != F.pmod("value", F.lit(240)).cast("float")))
        .alias("bad_value"),
        F.avg(F.when(F.col("id") == "A", 1.0).otherwise(0.0)).alias("share_a"),
        F.avg(F.when(~outage, F.when(F.col("data").isNotNull(), 1.0).otherwise(0.0))).alias("share_kept"),
        F.count_if(~F.col("id").isin("A", "B")).alias("bad_id")).first()
    assert stats["in_outage"] == 0 and stats["bad_value"] == 0 and stats["bad_id"] == 0
    # 2,000 ticks only: the 0.03 band of the law holds from 10,000 ticks; allow sampling error here.
    assert abs(stats["share_a"] - 0.5) < 0.06 and abs(stats["share_kept"] - 0.5) < 0.06


def test_generation_shares_on_many_ticks(spark):
    ticks = spark.range(0, 50_000).select(F.timestamp_millis(F.col("id") * 1000).alias("timestamp"),
                                          F.col("id").alias("value"))
    g = breakpoints_from_counter(ticks, seed=123)
    m = F.unix_millis("eventTime")
    s = g.agg(F.avg(F.when(F.col("id") == "A", 1.0).otherwise(0.0)).alias("a"),
              F.avg(F.when(F.pmod(m, F.lit(240000)) >= 35000,
                           F.when(F.col("data").isNotNull(), 1.0).otherwise(0.0))).alias("kept")).first()
    assert abs(s["a"] - 0.5) < 0.03 and abs(s["kept"] - 0.5) < 0.03


def test_same_seed_same_rows_any_layout(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    ticks = spark.read.parquet(f"{d}/ticks.parquet")
    a = breakpoints_from_counter(ticks.repartition(7), seed=5)
    b = breakpoints_from_counter(ticks.coalesce(1), seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = breakpoints_from_counter(ticks, seed=6)
    assert a.join(c, "value").where(a.id != c.id).count() > 0


def test_chain_audit_is_clean(spark, data_dir, scratch):
    d = os.path.join(data_dir, "sf0.001")
    rows = {r["id"]: r for r in generate_then_resample(spark, d, seed=3, out=f"{scratch}/chain").collect()}
    assert set(rows) <= {"A", "B"} and rows
    g = generate_breakpoints(spark, d, seed=3).where(F.col("data").isNotNull())
    spans = {r["id"]: r["n"] for r in g.groupBy("id").agg(
        ((F.floor(F.max(F.unix_millis("eventTime")) / 1000) - F.floor(F.min(F.unix_millis("eventTime")) / 1000))
         + 1).alias("n")).collect()}
    for k, r in rows.items():
        assert r["ok"] and r["rows"] == spans[k]


def test_quarantine_names_each_broken_rule(spark):
    # Made-up requests, one per broken rule and one valid.
    rows = [(1, "s", "2026-02-02 08:00:00", "2026-02-02 08:01:00", 0),
            (2, "s", "2026-02-02 08:00:00", None, 1000),
            (3, "s", "2026-02-02 08:00:00", "2026-02-02 07:00:00", 1000),
            (4, "s", "2026-02-02 08:00:00.5", "2026-02-02 08:01:00", 1000),
            (5, "s", "2026-02-02 08:00:00", "2026-02-02 08:01:00", 1000)]
    df = spark.createDataFrame(rows, "request_id long, id string, s string, e string, windowSize long") \
        .select("request_id", "id", F.to_timestamp("s").alias("startTime"), F.to_timestamp("e").alias("endTime"),
                "windowSize")
    got = {r["request_id"]: r["rule"] for r in quarantine(df).collect()}
    assert got == {1: "window_size_not_positive", 2: "end_time_missing", 3: "end_before_start", 4: "start_off_grid"}
