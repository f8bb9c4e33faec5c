"""Answers from hourly summaries against those from all readings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from equisample.operators.summaries import bounds, values_at
from equisample.plans.inspection import SNAPSHOT_MS, series_bounds, values_asof
from equisample.sources.tables import read_path, read_table
from equisample.streaming.jobs import start_ingest
from frames import assert_same_rows, to_pandas


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summaries_of_three_deliveries(spark, data_dir, scratch, folder):
    tables = os.path.join(data_dir, folder)
    raw = read_table(spark, tables, "readings")
    for n in range(3):
        raw.where(F.floor(F.col("version") / 7) % 3 == n).write.mode("append").parquet(f"{scratch}/in")
        start_ingest(spark, f"{scratch}/in", raw.schema, f"{scratch}/table", f"{scratch}/checkpoint",
                     summaries=f"{scratch}/summaries").awaitTermination()
    summaries, table = read_path(spark, f"{scratch}/summaries"), read_path(spark, f"{scratch}/table")
    assert summaries.select("batch").distinct().count() == 3
    assert_same_rows(to_pandas(bounds(summaries)), to_pandas(series_bounds(spark, tables)), ["id"])
    for instant in (SNAPSHOT_MS, SNAPSHOT_MS + 1_234_567, -5_000):
        found = values_at(summaries, table, instant)
        assert_same_rows(to_pandas(found), to_pandas(values_asof(spark, tables, instant)), ["id"])
    # Only the hour of the instant is read from the table.
    assert "GreaterThanOrEqual(eventTime" in found._jdf.queryExecution().toString()
