"""Time grids: every window start of a range, empty windows included.

A grid grows with the time span, not with the input, so one long range must
not become one huge array in one task. Ranges are first cut into pieces of at
most ``piece_windows`` windows; the pieces are spread over the cluster by a
hash of (key, piece) and only then expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisample.operators.buckets import bucket_stats, spread, width_col

PIECE_WINDOWS = 4096


def expand_range(df: DataFrame, lo: Column, hi: Column, width_ms: int | str | Column, out: str = "window_start",
                 piece_windows: int = PIECE_WINDOWS, spread_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``lo, lo + w, ...`` up to ``hi`` inclusive (none when ``hi < lo``).

    With ``spread_by``, pieces are hash-partitioned on those columns plus the
    piece start before expansion, so a single long range is generated by many
    tasks.
    """
    w = width_col(width_ms)
    step = w * F.lit(int(piece_windows))
    df = df.select("*", F.explode(F.when(hi >= lo, F.sequence(lo, hi, step))).alias("_piece"),
                   hi.alias("_piece_hi"))
    if spread_by is not None:
        df = spread(df, *spread_by, "_piece")
    piece = F.sequence(F.col("_piece"), F.least(F.col("_piece") + step - w, F.col("_piece_hi")), w)
    return df.select("*", F.explode(piece).alias(out)).drop("_piece", "_piece_hi")


def key_bounds(readings: DataFrame, keys: Sequence[str], width_ms: int) -> DataFrame:
    """Per key, its first and last bucket start (``first_b``, ``last_b``) in epoch ms."""
    w = int(width_ms)
    return (readings.groupBy(*keys)
            .agg(F.min("t").alias("_min_t"), F.max("t").alias("_max_t"))
            .select(*keys,
                    (F.col("_min_t") - F.pmod(F.col("_min_t"), F.lit(w).cast("long"))).alias("first_b"),
                    (F.col("_max_t") - F.pmod(F.col("_max_t"), F.lit(w).cast("long"))).alias("last_b")))


def time_grid(readings: DataFrame, keys: Sequence[str], width_ms: int) -> DataFrame:
    """Each key's grid from its first to its last bucket: ``keys..., window_start``."""
    b = key_bounds(readings, keys, width_ms)
    g = expand_range(b, F.col("first_b"), F.col("last_b"), width_ms, spread_by=list(keys))
    return g.select(*keys, "window_start")


def stepped_range(df: DataFrame, start: str, end: str, width: str, keys: Sequence[str]) -> DataFrame:
    """``start, start + w, ...`` strictly below ``end``; nothing for ``end <= start`` or ``w <= 0``.

    The start need not be aligned; all three columns are in one unit of time. Rows with a null bound or width give nothing.
    """
    w = F.col(width).cast("long")
    ok = (w > 0) & F.col(end).isNotNull() & F.col(start).isNotNull() & (F.col(end) > F.col(start))
    src = df.where(ok)
    # The last start below end: start + floor((end - 1 - start) / w) * w.
    span = F.col(end) - F.lit(1) - F.col(start)
    hi = F.col(start) + (span - F.pmod(span, w))
    return expand_range(src, F.col(start), hi, F.col(width), spread_by=list(keys)).select(*keys, "window_start")


def align_with_grid(readings: DataFrame, keys: Sequence[str], width_ms: int, grid_start: int,
                    grid_end: int) -> DataFrame:
    """Occupied buckets aligned with a fixed grid ``[grid_start, grid_end]``.

    One row per key and window that is a grid window (for every key with a
    reading) or an occupied bucket, with ``in_grid`` and ``readings`` (0 for an
    empty grid window). It is a full outer join of grid and buckets on
    (key, window), written as a union and one aggregation.
    """
    occ = bucket_stats(readings, keys, width_ms).select(
        *keys, F.col("b").alias("window_start"), F.col("n").alias("readings"),
        ((F.col("b") >= F.lit(grid_start)) & (F.col("b") <= F.lit(grid_end))).alias("in_grid"))
    ids = readings.select(*keys).distinct()
    grid = expand_range(ids, F.lit(int(grid_start)).cast("long"), F.lit(int(grid_end)).cast("long"), width_ms,
                        spread_by=list(keys))
    grid = grid.select(*keys, "window_start", F.lit(0).cast("long").alias("readings"), F.lit(True).alias("in_grid"))
    return (occ.unionByName(grid).groupBy(*keys, "window_start")
            .agg(F.max("in_grid").alias("in_grid"), F.sum("readings").alias("readings")))
