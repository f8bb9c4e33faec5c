"""Occupied buckets: per key and epoch-aligned window, the partial sums of its readings.

The resampling rule for a key and a window ``[b, b + w)`` is

    value = mean(readings in the window, plus the carry)

where the carry is the latest reading strictly before ``b``. The latest reading
before ``b`` is the last reading of the nearest earlier occupied bucket, so the
whole rule reduces to per-bucket ``count``, ``sum`` and ``last`` plus a link from
every occupied bucket to the previous and next occupied bucket of its key.

Scale notes
-----------
* ``bucket_stats`` is a plain ``groupBy`` whose aggregates (count, sum and a
  ``max_by`` over a DECIMAL ordering key) all run in ``HashAggregate`` with a
  map-side partial step, so a hot sensor is reduced to at most one row per
  bucket before the shuffle.
* ``link_buckets`` never puts all buckets of a key into one task. It partitions
  by ``(key, time chunk)``, links buckets inside each chunk with ``lag``/``lead``,
  and links chunks through the first and last bucket of each.
* Readings bound with ``stretches`` are shuffled once, by key and chunk. Their buckets are
  made, linked and expanded where they are; only the first and last ones of a chunk move again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisample.functions.time import bucket_start
from equisample.operators.readings import STRETCH, bucket_column
from equisample.session import reliable_checkpoint, task_slots

# Buckets per chunk when linking buckets across a key's time line.
CHUNK_WINDOWS = 4096

_TWO_POW_64 = "18446744073709551616"
_LONG_MAX = "9223372036854775807"


def latest_key(t: str = "t", seq: str = "seq") -> Column:
    """Ordering key for "latest reading": larger ``t`` first, then smaller ``seq``.

    Packed exactly into one DECIMAL(38,0), ``t * 2^64 + (2^63 - 1 - seq)``, so that
    ``max_by`` over it keeps a fixed-width buffer and plans as a hash aggregate.
    Exact for any ``seq`` and for ``|t|`` below 5e18 ms.
    """
    tt = F.col(t).cast("decimal(38,0)") * F.expr(f"CAST({_TWO_POW_64} AS DECIMAL(38,0))")
    ss = F.expr(f"CAST({_LONG_MAX} AS DECIMAL(38,0))") - F.col(seq).cast("decimal(38,0)")
    return (tt + ss).cast("decimal(38,0)")


def packed_order(major: str, minor: str) -> Column:
    """DECIMAL(38,0) key ordering rows by ``major`` then ``minor``, both ascending LONGs."""
    mj = F.col(major).cast("decimal(38,0)") * F.expr(f"CAST({_TWO_POW_64} AS DECIMAL(38,0))")
    mn = F.col(minor).cast("decimal(38,0)") + F.expr(f"CAST({_LONG_MAX} AS DECIMAL(38,0))") + F.lit(1)
    return (mj + mn).cast("decimal(38,0)")


def width_col(width_ms: int | str | Column) -> Column:
    """A window width given as milliseconds, a column name or a column."""
    if isinstance(width_ms, Column):
        return width_ms.cast("long")
    if isinstance(width_ms, str):
        return F.col(width_ms).cast("long")
    return F.lit(int(width_ms)).cast("long")


def bucket_stats(readings: DataFrame, keys: Sequence[str], width_ms: int | str | Column,
                 carry: Sequence[str] = (), tie_on_value: bool = False) -> DataFrame:
    """One row per key and occupied bucket ``b``.

    Columns: ``keys..., b, n, total, last_v, last_t`` and ``last_<c>`` for each
    column ``c`` in ``carry``, all taken from the bucket's latest reading (largest ``t``, then
    smallest ``seq``; with ``tie_on_value`` then smallest ``v``). When the width
    varies per row, name its column among ``keys``. The stretch of readings that have one is kept.
    """
    w = width_col(width_ms)
    if tie_on_value:
        # A NaN counts as the largest value, so any number comes before it.
        order = F.struct(latest_key().alias("k"), (~F.isnan("v")).alias("number"), (-F.col("v")).alias("nv"))
    else:
        order = latest_key()
    known = isinstance(width_ms, int) and bucket_column(width_ms) in readings.columns
    b = F.col(bucket_column(width_ms)) if known else bucket_start(F.col("t"), w)
    df = readings.withColumn("b", b).withColumn("_ord", order)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"),
            F.max_by("v", "_ord").alias("last_v"), F.max("t").alias("last_t")]
    aggs += [F.max_by(c, "_ord").alias(f"last_{c}") for c in carry if c not in ("t", "v")]
    stretch = [STRETCH] if known and STRETCH in readings.columns else []
    return df.groupBy(*keys, *stretch, "b").agg(*aggs)


def link_buckets(stats: DataFrame, keys: Sequence[str], width_ms: int | str | Column,
                 fields: Sequence[str] = ("last_v",), chunk_windows: int = CHUNK_WINDOWS,
                 materialize: bool = True) -> DataFrame:
    """Link each occupied bucket to its key's previous and next occupied bucket.

    Adds ``prev_<f>`` (field ``f`` of the previous occupied bucket, null for the
    key's first bucket) for every ``f`` in ``fields``, and ``next_b`` (null for the
    key's last bucket).

    Only the first and last bucket of a chunk have neighbours in other chunks. They are linked
    apart, so no other bucket is shuffled again. With ``materialize`` the buckets are
    checkpointed once they are linked inside their chunks, instead of being computed for both parts.
    """
    keys, columns = list(keys), [c for c in stats.columns if c != STRETCH]
    if STRETCH not in stats.columns:
        stats = in_stretches(stats, keys, width_ms, chunk_windows)
    inner = Window.partitionBy(*keys, STRETCH).orderBy("b")
    linked = stats.select(*columns, *[F.lag(f).over(inner).alias(f"prev_{f}") for f in fields],
                          F.lead("b").over(inner).alias("next_b"), F.lag("b").over(inner).isNull().alias("_first"))
    if materialize and not stats.isStreaming:
        linked = reliable_checkpoint(linked)
    at_end = F.col("_first") | F.col("next_b").isNull()
    # Before the first bucket of a chunk comes the last one of the chunk before.
    outer = Window.partitionBy(*keys).orderBy("b")
    ends = linked.where(at_end).select(
        *columns, *[F.when(F.col("_first"), F.lag(f).over(outer)).otherwise(F.col(f"prev_{f}")).alias(f"prev_{f}") for f in fields],
        F.coalesce("next_b", F.lead("b").over(outer)).alias("next_b"))
    return linked.where(~at_end).drop("_first").unionByName(spread(ends, *keys, "b"))


def in_stretches(stats: DataFrame, keys: Sequence[str], width_ms: int | str | Column,
                 chunk_windows: int = CHUNK_WINDOWS) -> DataFrame:
    """Buckets shuffled by key and time chunk, which ``link_buckets`` and ``latest_so_far`` then use as they are."""
    chunk = F.floor(F.col("b") / (width_col(width_ms) * F.lit(int(chunk_windows)))).cast("long")
    return spread(stats.withColumn(STRETCH, chunk), *keys, STRETCH)


def latest_so_far(stats: DataFrame, keys: Sequence[str], width_ms: int | str | Column,
                  chunk_windows: int = CHUNK_WINDOWS) -> DataFrame:
    """Buckets whose ``last_v`` is the latest reading of the bucket and all earlier ones of its key.

    Needed where a bucket can hold readings from before its own window. A running
    maximum over (``last_t``, ``last_seq``) inside each time chunk, with one summary row per chunk.
    """
    chunk = [*keys, STRETCH]
    base = stats if STRETCH in stats.columns else in_stretches(stats, keys, width_ms, chunk_windows)
    base = base.withColumn("_latest", F.struct("last_t", (-F.col("last_seq")).alias("s"), "last_v"))
    inner = Window.partitionBy(*chunk).orderBy("b")
    outer = Window.partitionBy(*keys).orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    before = (base.groupBy(*chunk).agg(F.max("_latest").alias("_m"))
              .select(*chunk, F.max("_m").over(outer).alias("_before")))
    running = base.withColumn("_latest", F.max("_latest").over(inner)).join(before, chunk)
    return running.withColumn("last_v", F.greatest("_latest", "_before")["last_v"]).select(*[c for c in stats.columns if c != STRETCH], STRETCH)


def expand_windows(linked: DataFrame, width_ms: int | str | Column, start: int | Column | None = None,
                   end: int | Column | None = None, chunk_windows: int = CHUNK_WINDOWS) -> DataFrame:
    """Expand linked buckets into the windows each one determines.

    An occupied bucket ``b`` determines window ``b`` itself and the empty windows
    after it, up to the window before the next occupied bucket. ``start`` (an
    aligned window start) drops windows before it, but buckets before ``start``
    still fill the empty windows after it. ``end`` (a window start, inclusive)
    caps the windows and fills a key's last bucket forward up to it; without
    ``end`` a key stops at its last occupied bucket.

    Adds ``window_start`` (epoch ms) and ``at_bucket`` (true for window ``b``).
    Buckets are expanded where they are, which ``link_buckets`` has spread over all tasks.
    Only a range of more than ``chunk_windows`` windows is cut into pieces of that many, which
    are hash-partitioned on the whole row first: a long gap is generated by many tasks,
    and no array grows with its length.
    """
    w = width_col(width_ms)
    lo = F.col("b") if start is None else F.greatest(F.col("b"), _as_col(start))
    if end is None:
        hi = F.coalesce(F.col("next_b") - w, F.col("b"))
    else:
        e = _as_col(end)
        hi = F.least(F.coalesce(F.col("next_b") - w, e), e)
    step = w * F.lit(int(chunk_windows))
    found = linked.withColumn("_lo", lo).withColumn("_hi", hi)
    is_long = F.col("_hi") - F.col("_lo") >= step
    short = found.where((F.col("_hi") >= F.col("_lo")) & ~is_long).withColumn("window_start", F.explode(F.sequence("_lo", "_hi", w)))
    pieces = spread(found.where(is_long).withColumn("_lo", F.explode(F.sequence("_lo", "_hi", step))), *linked.columns, "_lo")
    long = pieces.withColumn("window_start", F.explode(F.sequence("_lo", F.least(F.col("_lo") + step - w, "_hi"), w)))
    return short.unionByName(long).drop("_lo", "_hi").withColumn("at_bucket", F.col("window_start") == F.col("b"))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` over all task slots (see ``task_slots``)."""
    return df.repartition(task_slots(df.sparkSession), *[F.col(c) for c in cols])


def _as_col(x: int | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(int(x)).cast("long")


def window_mean(total: str = "total", n: str = "n", carry: str = "prev_last_v") -> Column:
    """Unweighted mean of a window's readings plus its carry; the readings alone without one."""
    return F.when(F.col(carry).isNull(), F.col(total) / F.col(n)) \
        .otherwise((F.col(total) + F.col(carry)) / (F.col(n) + F.lit(1)))
