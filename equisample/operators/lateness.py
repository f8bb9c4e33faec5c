"""Which readings a streaming processor ignores as late, computed on a bounded table.

A table replayed as a stream delivers one commit (``version``) per micro-batch,
in version order. The event-time watermark of a batch is the largest reading
time of all earlier batches minus the allowed lateness; a reading below it is
late and ignored. The last watermark fixes the frontier below which every
window has been emitted.

The running maximum over versions is a prefix scan. It runs distributed: each
block of versions is scanned on its own, and only one summary row per block
goes through the small scan over blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Versions per block of the two-level running maximum.
VERSION_BLOCK = 4096


def prior_max_time(readings: DataFrame, version: str = "version", block: int = VERSION_BLOCK) -> DataFrame:
    """Per version, ``prior_max_t``: the largest ``t`` among readings of all earlier versions (null for the first)."""
    per_v = (readings.groupBy(version).agg(F.max("t").alias("_vmax"))
             .withColumn("_blk", F.floor(F.col(version) / F.lit(int(block))).cast("long")))
    inner = Window.partitionBy("_blk").orderBy(version).rowsBetween(Window.unboundedPreceding, -1)
    per_v = per_v.withColumn("_in_prior", F.max("_vmax").over(inner))
    blocks = per_v.groupBy("_blk").agg(F.max("_vmax").alias("_bmax"))
    # One row per block of versions: a single-partition scan of a table whose
    # size is the number of versions divided by the block size.
    across = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_blk", F.max("_bmax").over(across).alias("_blk_prior"))
    return (per_v.join(blocks, "_blk", "left")
            .select(version, F.greatest(F.col("_in_prior"), F.col("_blk_prior")).alias("prior_max_t")))


def flag_late(readings: DataFrame, lateness_ms: int = 60_000, version: str = "version",
              earlier: int | Column | None = None, prior: DataFrame | None = None) -> DataFrame:
    """Adds ``watermark`` (prior maximum minus lateness, null for the first version) and ``late``.

    ``earlier`` is the largest reading time of versions that came before ``readings``, or a column that gives it for each version.
    ``prior`` is the result of ``prior_max_time`` where it is written already: its size is known then, and
    Spark need not shuffle the readings to join a short table.
    """
    pm = prior_max_time(readings, version) if prior is None else prior
    if earlier is not None:
        known = earlier if isinstance(earlier, Column) else F.lit(int(earlier))
        pm = pm.withColumn("prior_max_t", F.greatest("prior_max_t", known.cast("long")))
    r = readings.join(pm, version, "left")
    wm = F.col("prior_max_t") - F.lit(int(lateness_ms))
    return (r.withColumn("watermark", wm)
            .withColumn("late", F.coalesce(F.col("t") < F.col("watermark"), F.lit(False))))


def final_frontier(readings: DataFrame, lateness_ms: int = 60_000, width_ms: int = 1000) -> Column:
    """Scalar column: the window start below which a stream over ``readings`` has emitted everything.

    ``floor((max t - lateness) / w) * w``, evaluated as a scalar subquery.
    """
    wm = readings.select((F.max("t") - F.lit(int(lateness_ms))).alias("_wm"))
    f = wm.select((F.col("_wm") - F.pmod(F.col("_wm"), F.lit(int(width_ms)).cast("long"))).alias("_f"))
    return f.scalar()
