"""Audits that deliver their report and signal failure."""

from __future__ import annotations

import datetime as dt
import math
import os
import warnings

import pytest

from equisample.operators.audit import FailedChecks, assert_checks_ok, sampled_checks, signal_failures
from equisample.operators.publishing import publish_passing

READINGS = "id string, t long, v double, seq long"


def start(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def test_no_readings(spark, scratch):
    assert publish_passing(spark.createDataFrame([], READINGS), f"{scratch}/series").count() == 0
    assert os.path.isdir(f"{scratch}/series")


def test_failure_is_signalled_and_the_report_delivered(spark):
    rows = [("a", 1.0, start(0)), ("a", 1.0, start(1)), ("b", None, start(0)), ("c", 2.0, start(0)), ("c", 2.0, start(0))]
    series = spark.createDataFrame(rows, "id string, value double, windowStart timestamp")
    with pytest.warns(FailedChecks, match="2 series failed"):
        report = signal_failures(sampled_checks(series))
    assert {r.id: (r.rows, r.nan_values, r.null_values, r.repeated_windows, r.ok) for r in report.collect()} == {
        "a": (2, 0, 0, 0, True), "b": (1, 0, 1, 0, False), "c": (2, 0, 0, 1, False)}
    with warnings.catch_warnings():
        warnings.simplefilter("error", FailedChecks)
        assert signal_failures(sampled_checks(series.where("id = 'a'"))).count() == 1
        with pytest.raises(FailedChecks):
            signal_failures(sampled_checks(series))
    assert_checks_ok(sampled_checks(series.where("id = 'a'")))
    with pytest.raises(AssertionError, match="failed its checks"):
        assert_checks_ok(sampled_checks(series))
