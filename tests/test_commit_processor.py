"""The processor on micro-batches of many commits, against a plain replay of the rule."""

from __future__ import annotations

import math
import os
import re
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from equisample.sources.tables import read_path
from equisample.streaming import commits as commits_module
from equisample.streaming.commits import STATE, closed_windows, start_commit_processor
from frames import assert_same_rows, to_pandas
from test_streaming import RAW, made_up_commits


def replay(df: pd.DataFrame, width: int = 1000, lateness: int = 60_000, retire: float = math.inf) -> pd.DataFrame:
    """The rule, commit by commit and window by window; readings older than ``retire`` are not carried."""
    df = df[df["data"].notna() | df["nan"]].drop_duplicates("seq")
    df = df.assign(t=df["eventTime"].astype("datetime64[ms]").astype("int64"))
    largest, kept = None, []
    for _, commit in df.groupby("version"):
        for r in commit.itertuples():
            if largest is None or r.t >= largest - lateness:
                kept.append((r.id, r.t, r.seq, math.nan if r.nan else r.data))
        largest = int(commit["t"].max()) if largest is None else max(largest, int(commit["t"].max()))
    end = (largest - lateness) // width * width
    rows = []
    for sensor in {k[0] for k in kept}:
        own = sorted((t, -seq, v) for i, t, seq, v in kept if i == sensor)
        for b in range(own[0][0] // width * width, end, width):
            inside = [v for t, _, v in own if b <= t < b + width]
            before = [v for t, _, v in own if b - retire <= t < b][-1:]
            if inside + before:
                rows.append((sensor, b, sum(inside + before) / len(inside + before)))
    out = pd.DataFrame(rows, columns=["id", "windowStart", "value"])
    out["windowStart"] = pd.to_datetime(out["windowStart"], unit="ms")
    return out


def replay_with_late_carry(df: pd.DataFrame, width: int = 1000, lateness: int = 60_000) -> pd.DataFrame:
    """Each window from the readings that have arrived when the largest time first closes it."""
    df = df[df["data"].notna() | df["nan"]].drop_duplicates("seq")
    df = df.assign(t=df["eventTime"].astype("datetime64[ms]").astype("int64"))
    first = df[df["version"] == df["version"].min()]["t"]
    # The first commit closes all windows before this one, and has no readings for them.
    largest, arrived, rows, done = None, [], [], min(first.min(), first.max() - lateness) // width * width
    for _, commit in df.groupby("version"):
        arrived += [(r.id, r.t, -r.seq, math.nan if r.nan else r.data) for r in commit.itertuples()]
        largest = int(commit["t"].max()) if largest is None else max(largest, int(commit["t"].max()))
        while done + width + lateness <= largest:
            for sensor in {a[0] for a in arrived if a[1] < done + width}:
                own = sorted(a[1:] for a in arrived if a[0] == sensor and a[1] < done + width)
                members = [v for t, _, v in own if t >= done] + [v for t, _, v in own if t < done][-1:]
                rows.append((sensor, done, sum(members) / len(members)))
            done += width
    out = pd.DataFrame(rows, columns=["id", "windowStart", "value"])
    out["windowStart"] = pd.to_datetime(out["windowStart"], unit="ms")
    return out


def write(spark, df: pd.DataFrame, folder: str) -> None:
    """One more file of made-up commits in the source folder."""
    rows = [(r.id, math.nan if r.nan else (None if pd.isna(r.data) else float(r.data)),
             r.eventTime.tz_localize("UTC").to_pydatetime(), int(r.seq), int(r.version)) for r in df.itertuples()]
    spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def commits() -> pd.DataFrame:
    df = made_up_commits()
    df["nan"] = [isinstance(x, float) and math.isnan(x) and s % 2 == 0 for x, s in zip(df["data"], df["seq"])]
    return df


@pytest.mark.parametrize("cuts", [[], [0], [7, 8, 25]])
def test_split_and_restart_change_only_info(spark, scratch, commits, cuts):
    bounds = [-1, *cuts, 1_000]
    for lo, hi in zip(bounds, bounds[1:]):
        part = commits[(commits["version"] > lo) & (commits["version"] <= hi)]
        write(spark, part, f"{scratch}/in")
        start_commit_processor(spark, f"{scratch}/in", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = to_pandas(read_path(spark, f"{scratch}/out"))
    assert_same_rows(got, replay(commits), ["id", "windowStart"])
    form = re.compile(r"(\d+) (data|idle) path: (\S+) -> (\S+)")
    for info, batch, start in zip(got["info"], got["batch"], got["windowStart"]):
        call, _, lo, hi = form.fullmatch(info).groups()
        assert int(call) == batch and pd.Timestamp(lo) <= start <= pd.Timestamp(hi)


@pytest.mark.parametrize("cuts", [[], [7, 8, 25]])
def test_late_readings_become_carry(spark, scratch, commits, cuts):
    want = replay_with_late_carry(commits)
    plain = replay(commits).merge(want, on=["id", "windowStart"])
    assert (plain["value_x"] != plain["value_y"]).any()
    bounds = [-1, *cuts, 1_000]
    for lo, hi in zip(bounds, bounds[1:]):
        write(spark, commits[(commits["version"] > lo) & (commits["version"] <= hi)], f"{scratch}/in")
        start_commit_processor(spark, f"{scratch}/in", RAW, f"{scratch}/out", f"{scratch}/ck",
                               late_carry=True).awaitTermination()
    assert_same_rows(to_pandas(read_path(spark, f"{scratch}/out")), want, ["id", "windowStart"])


@pytest.mark.parametrize("retire_ms", [None, 20_000])
def test_commits_split_over_micro_batches_and_compacted_state(spark, scratch, monkeypatch, commits, retire_ms):
    """Files that cut commits in two give the same rows, and only the state still needed stays."""
    monkeypatch.setattr(commits_module, "COMPACT", 3)
    order = commits.sort_values("version", kind="stable")
    for k in range(0, 130, 13):
        part = order.iloc[k:] if k == 117 else order.iloc[k:k + 13]
        write(spark, part, f"{scratch}/in")
        if k == 52:
            start_commit_processor(spark, f"{scratch}/in", RAW, f"{scratch}/out", f"{scratch}/ck", retire_ms=retire_ms,
                                   trigger="1 second", max_files_per_trigger=1).processAllAvailable()
            for query in spark.streams.active:
                query.stop()
    start_commit_processor(spark, f"{scratch}/in", RAW, f"{scratch}/out", f"{scratch}/ck", retire_ms=retire_ms,
                           max_files_per_trigger=1).awaitTermination()
    want = replay(commits, retire=retire_ms or math.inf)
    assert_same_rows(to_pandas(read_path(spark, f"{scratch}/out")), want, ["id", "windowStart"])
    assert len(want) < len(replay(commits)) if retire_ms else len(want) > 500
    # Ten micro-batches: the state as of the ninth, the changes since, and what the first run left behind.
    assert sorted(os.listdir(f"{scratch}/ck/state/buckets")) == ["2", "8"]
    assert sorted(os.listdir(f"{scratch}/ck/state/changes")) == ["3", "4", "9"]


def test_a_micro_batch_writes_only_sensors_it_touches(spark, scratch, commits):
    for part in (commits[commits["version"] < 20], commits[(commits["version"] >= 20) & (commits["id"] == "hot")]):
        write(spark, part, f"{scratch}/in")
        start_commit_processor(spark, f"{scratch}/in", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    touched = [{r["id"] for r in spark.read.parquet(f"{scratch}/ck/state/changes/{n}").select("id").distinct().collect()} for n in (0, 1)]
    assert len(touched[0]) > 1 and touched[1] == {"hot"}


def test_empty_source_table(spark, scratch):
    spark.createDataFrame([], RAW).coalesce(1).write.parquet(f"{scratch}/in")
    start_commit_processor(spark, f"{scratch}/in", RAW, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert read_path(spark, f"{scratch}/out").count() == 0


def test_eager_writes_the_open_window_once(spark, scratch):
    # Made-up readings: 70.5 s puts the watermark at 10.5 s, inside the window that starts at 10 s.
    at = lambda ms: pd.Timestamp(ms, unit="ms")
    first = pd.DataFrame([("a", 2.0, at(10_100), 0, 0, False), ("b", 1.0, at(70_500), 1, 1, False)],
                         columns=["id", "data", "eventTime", "seq", "version", "nan"])
    second = pd.DataFrame([("a", 8.0, at(10_900), 2, 2, False), ("b", 1.0, at(72_000), 3, 3, False)],
                          columns=first.columns)
    for part in (first, second):
        write(spark, part, f"{scratch}/in")
        start_commit_processor(spark, f"{scratch}/in", RAW, f"{scratch}/out", f"{scratch}/ck",
                               eager=True).awaitTermination()
    got = read_path(spark, f"{scratch}/out").where("id = 'a'").orderBy("windowStart").select("value").collect()
    assert [r.value for r in got] == [2.0, 8.0, 8.0]


def test_text_is_made_once_for_each_sensor(spark, capsys):
    state = spark.createDataFrame([("s", 0, 1, 2.0, 2.0, 10, 1, True), ("s", 5000, 1, 4.0, 4.0, 5010, 2, True)],
                                  "id string, b long, n long, total double, last_v double, last_t long, last_seq long, fresh boolean")
    assert state.columns == [*STATE, "fresh"]
    windows = closed_windows(state, 2000, 8000, 1000, 3)
    assert {r.info for r in windows.collect()} == {"3 data path: 1970-01-01T00:00:02.000 -> 1970-01-01T00:00:07.999"}
    capsys.readouterr()
    windows.explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert plan.index("Generate") < plan.index("format_string")  # what is further down runs first


def test_times_are_written_as_whole_numbers(spark, commits, scratch):
    write(spark, commits, f"{scratch}/source")
    start_commit_processor(spark, f"{scratch}/source", RAW, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    files = [pq.ParquetFile(f) for f in Path(f"{scratch}/table").rglob("*.parquet")]
    assert files
    for f in files:
        assert f.schema.column(f.schema.names.index("windowStart")).physical_type == "INT64"
        assert {f.metadata.row_group(g).column(0).compression for g in range(f.num_row_groups)} <= {"ZSTD"}
