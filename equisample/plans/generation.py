"""Named jobs that produce breakpoint readings from a counter, and the generate-resample-audit chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisample.functions.generate import breakpoint_reading, pick_key
from equisample.functions.time import as_instant, epoch_millis
from equisample.operators.audit import assert_checks_ok, sampled_checks
from equisample.operators.readings import bind_readings
from equisample.operators.resample import resample
from equisample.session import run_folder, use_utc
from equisample.sources.tables import read_path, read_table

DEFAULT_SEED = 42


def breakpoints_from_counter(ticks: DataFrame, seed: int = DEFAULT_SEED, counter: str = "value",
                             time: str = "timestamp") -> DataFrame:
    """Keyed, gappy readings ``(value, id, data, eventTime)`` from a counter ``(timestamp, value)``.

    Zone-less counter times are read as UTC.
    """
    v = F.col(counter)
    dtype = ticks.schema[time].dataType
    return ticks.select(v.alias("value"), pick_key(seed, v).alias("id"),
                        breakpoint_reading(seed, v, epoch_millis(F.col(time), dtype)).alias("data"),
                        as_instant(F.col(time), dtype).alias("eventTime"))


def generate_breakpoints(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Batch producer: turn the ``ticks`` counter into keyed breakpoint readings."""
    use_utc(spark)
    return breakpoints_from_counter(read_table(spark, tables, "ticks"), seed)


def generate_then_resample(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED,
                           out: str | None = None) -> DataFrame:
    """Produce, store, resample, store and audit; fails when the sampled table is not clean.

    Both intermediate tables are written under ``out`` (by default a fresh folder
    under the session's checkpoint root), which also cuts the lineage between
    the three steps.
    """
    use_utc(spark)
    folder = out or run_folder(spark, "generate_then_resample")
    generate_breakpoints(spark, tables, seed).write.mode("errorifexists").parquet(f"{folder}/breakpoints")
    raw = read_path(spark, f"{folder}/breakpoints")
    readings = bind_readings(raw, seq="value")
    resample(readings, 1000).write.mode("errorifexists").parquet(f"{folder}/sampled")
    checks = sampled_checks(read_path(spark, f"{folder}/sampled"))
    assert_checks_ok(checks)
    return checks
