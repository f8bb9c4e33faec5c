"""Streaming jobs replayed delivery by delivery against a plain statement of their result."""

from __future__ import annotations

import math
import os
import random
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    FloatType, LongType, StringType, StructField, StructType, TimestampType,
)

from equisample.sources.tables import read_path
from equisample.streaming.jobs import start_ingest, start_processor, stop_when_filled, wait_until_read
from frames import assert_same_rows, to_pandas

RAW = StructType([StructField("id", StringType()), StructField("data", FloatType()),
                  StructField("eventTime", TimestampType()), StructField("seq", LongType()),
                  StructField("version", LongType())])


def made_up_commits(seed: int = 3) -> pd.DataFrame:
    """Made-up sensor writes: late rows, copies, ties, null and NaN readings, an idle sensor, a 1969 clock."""
    rnd = random.Random(seed)
    rows, seq = [], 0
    base = 1_770_012_000_000
    for version in range(40):
        now = base + version * 7_000
        for _ in range(rnd.randint(1, 6)):
            sensor = rnd.choice(["hot", "hot", "hot", "cold", "Hot "])
            if sensor == "cold" and version > 12:
                sensor = "hot"  # the cold sensor falls silent
            t = now - (rnd.choice([0, 0, 0, 90_000, 200_000]) if version > 3 else 0) + rnd.randint(0, 6999)
            data = rnd.choice([float(rnd.randint(0, 50)), float(rnd.randint(0, 50)), None, math.nan])
            rows.append((sensor, data, t, seq, version))
            if rnd.random() < 0.15:
                rows.append((sensor, data, t, seq, version))  # a replayed write
            seq += 1
        if version == 5:
            rows.append(("hot", 3.0, now + 1, seq, version))  # two readings in one millisecond
            rows.append(("hot", 4.0, now + 1, seq + 1, version))
            seq += 2
    rows.append(("rtu", 5.0, -4_000, seq, 30))  # a sensor whose clock was never set: late
    df = pd.DataFrame(rows, columns=["id", "data", "t", "seq", "version"])
    df["eventTime"] = pd.to_datetime(df["t"] * 1000, unit="us")
    return df.drop(columns="t")


def write_commits(df: pd.DataFrame, folder: str, versions=None) -> None:
    """One Parquet file per commit, with modification times in commit order; NaN counts as missing unless ``nan`` says otherwise."""
    os.makedirs(folder, exist_ok=True)
    for v, g in df.groupby("version"):
        if versions is not None and v not in versions:
            continue
        nan = g["nan"] if "nan" in g else [False] * len(g)
        data = [math.nan if n else (None if pd.isna(x) else x) for x, n in zip(g["data"], nan)]
        t = pa.table({"id": pa.array(g["id"], pa.string()), "data": pa.array(data, pa.float32(), from_pandas=False),
                      "eventTime": pa.array(g["eventTime"], pa.timestamp("us", tz="UTC")),
                      "seq": pa.array(g["seq"], pa.int64()), "version": pa.array(g["version"], pa.int64())})
        path = f"{folder}/commit-{v:05d}.parquet"
        pq.write_table(t, path)
        os.utime(path, (1_000_000 + v, 1_000_000 + v))


def deliveries(seed: int) -> pd.DataFrame:
    """Made-up sensor writes in eight deliveries; every second missing value is NaN instead."""
    df = made_up_commits(seed)
    return df.assign(version=df["version"] // 5, nan=df["data"].isna() & (df["seq"] % 2 == 0))


def timer_replay(df: pd.DataFrame, runs: tuple[int, ...] = (), width: int = 1000, lateness: int = 60_000) -> pd.DataFrame:
    """Windows of a processor that reads one delivery at a time.

    Late is what lies behind the watermark that held when the delivery before was read. At
    the end of a run, here after the deliveries in ``runs``, the watermark catches up.
    """
    df = df[df["data"].notna() | df["nan"]].drop_duplicates("seq")
    df = df.assign(t=df["eventTime"].astype("datetime64[ms]").astype("int64"))
    known, marks, kept = [], [-math.inf], []
    for version, part in df.groupby("version"):
        kept += [(r.id, r.t, -r.seq, math.nan if r.nan else r.data) for r in part.itertuples() if r.t >= marks[-1]]
        marks.append(max(known, default=-math.inf))
        known.append(part["t"].max() - lateness)
        if version in runs:
            marks.append(max(known))
    end = max(known) // width * width
    rows = []
    for sensor in {k[0] for k in kept}:
        own = sorted(k[1:] for k in kept if k[0] == sensor)
        for b in range(own[0][0] // width * width, end, width):
            members = [v for t, _, v in own if b <= t < b + width] + [v for t, _, v in own if t < b][-1:]
            rows.append((sensor, b, sum(members) / len(members)))
    out = pd.DataFrame(rows, columns=["id", "windowStart", "value"])
    return out.assign(windowStart=pd.to_datetime(out["windowStart"], unit="ms"))


def assert_written(spark, sink: str, want: pd.DataFrame) -> None:
    """The table holds these windows once each, and no value is null where it should be NaN."""
    written = read_path(spark, sink)
    assert written.where("value is null").count() == 0
    assert_same_rows(to_pandas(written), want, ["id", "windowStart"])


def test_processor_fills_every_sensor_to_the_watermark(spark, scratch):
    df = deliveries(3)
    write_commits(df, f"{scratch}/src")
    start_processor(spark, f"{scratch}/src", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination(300)
    want = timer_replay(df)
    assert len(want) > 500 and want["value"].isna().any()
    assert_written(spark, f"{scratch}/out", want)


def test_processor_resumes_without_loss_or_repeat(spark, scratch):
    df = deliveries(11)
    for part in ({0, 1, 2}, {3, 4, 5, 6, 7, 8}):
        write_commits(df, f"{scratch}/src", versions=part)
        start_processor(spark, f"{scratch}/src", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination(300)
    assert_written(spark, f"{scratch}/out", timer_replay(df, runs=(2,)))


def test_silent_sensors_are_filled_by_the_clock(spark, scratch):
    """The run ends by itself once the windows of silent sensors are written, and NaN spreads through them as NaN."""
    df = deliveries(3)
    df = df[df["version"] < 4]
    write_commits(df, f"{scratch}/src", versions={0})
    query = start_processor(spark, f"{scratch}/src", RAW, f"{scratch}/out", f"{scratch}/ck", idle_ms=1_000,
                            trigger="100 milliseconds", max_files_per_trigger=None)
    for version in (1, 2, 3):
        wait_until_read(query, time.time())
        write_commits(df, f"{scratch}/src", versions={version})
    stop_when_filled(query, f"{scratch}/out", time.time())
    assert_written(spark, f"{scratch}/out", timer_replay(df, runs=(0, 1, 2)))
    assert read_path(spark, f"{scratch}/out").where("info like '%timeout path%'").count() > 0


def test_open_readings_of_one_sensor_are_spread(spark, scratch):
    rows = [("hot", float(n), n * 700, n, 0) for n in range(80)]  # made up: 56 s of one sensor, all still open
    df = pd.DataFrame(rows, columns=["id", "data", "t", "seq", "version"])
    write_commits(df.assign(eventTime=pd.to_datetime(df["t"] * 1000, unit="us")), f"{scratch}/src")
    start_processor(spark, f"{scratch}/src", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination(300)
    held = spark.read.format("statestore").option("operatorId", 1).load(f"{scratch}/ck").groupBy("partition_id").count().collect()
    assert len(held) == 8 and sum(r["count"] for r in held) == 56


def test_first_delivery_before_1970_is_kept(spark, scratch):
    # Made-up readings near the epoch: a first delivery from before 1970 is not late.
    rows = [("u", 1.0, -4_000, 0, 0), ("u", 2.0, -1_500, 1, 0), ("v", 9.0, 70_000, 2, 1),
            ("u", 3.0, 30_500, 3, 2), ("v", 4.0, 150_000, 4, 3), ("u", 8.0, 1_000, 5, 5)]
    df = pd.DataFrame(rows, columns=["id", "data", "t", "seq", "version"])
    df = df.assign(eventTime=pd.to_datetime(df["t"] * 1000, unit="us"), nan=False).drop(columns="t")
    write_commits(df, f"{scratch}/src")
    start_processor(spark, f"{scratch}/src", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination(300)
    want = timer_replay(df)
    assert want["windowStart"].min() < pd.Timestamp("1970-01-01")
    assert_written(spark, f"{scratch}/out", want)


def test_ingest_keeps_each_write_once(spark, scratch):
    df = made_up_commits(seed=5)
    versions = sorted(df["version"].unique())
    write_commits(df, f"{scratch}/src", versions=set(versions[:20]))
    start_ingest(spark, f"{scratch}/src", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination(300)
    write_commits(df, f"{scratch}/src", versions=set(versions[20:]))
    start_ingest(spark, f"{scratch}/src", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination(300)
    got = read_path(spark, f"{scratch}/out").drop("batch").toPandas()
    usable = df[df["data"].notna() & df["eventTime"].notna()].drop_duplicates("seq")
    assert sorted(got["seq"]) == sorted(usable["seq"])
    assert got["data"].dtype == "float64"
