"""Ordered scans within a key that do not put a whole key into one task.

Ranking and "previous row" over all readings of a key need a global order per
key. A hot key would make a single-partition window, so the scan is split by
time chunk: rank and ``lag`` run inside (key, chunk), and each chunk gets its
offset and its predecessor's last row from one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisample.operators.buckets import packed_order

# Width of the time chunks of an ordered scan, in the units of its position column.
CHUNK_SPAN = 60_000_000


def rank_with_previous(df: DataFrame, keys: Sequence[str], pos: str, tie: str, fields: Sequence[str],
                       chunk_span: int = CHUNK_SPAN) -> DataFrame:
    """Add ``rank`` (0-based, by ``pos`` then ``tie``) and ``prev_<f>`` for each field.

    ``pos`` and ``tie`` are LONG columns; (pos, tie) must be unique per key.
    ``prev_<f>`` is field ``f`` of the row ranked just before (null for rank 0).
    """
    keys = list(keys)
    base = df.withColumn("_chunk", F.floor(F.col(pos) / F.lit(int(chunk_span))).cast("long"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(pos, tie)
    s = base.select("*", (F.row_number().over(inner) - 1).alias("_rn"),
                    *[F.lag(f).over(inner).alias(f"_in_prev_{f}") for f in fields])
    summ = base.withColumn("_o", packed_order(pos, tie)).groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.max_by(f, "_o").alias(f"_c_last_{f}") for f in fields])
    outer = Window.partitionBy(*keys).orderBy("_chunk")
    summ = summ.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_cnt").over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        *[F.lag(f"_c_last_{f}").over(outer).alias(f"_ch_prev_{f}") for f in fields])
    j = s.join(summ, [*keys, "_chunk"], "inner")
    out = [F.col(c) for c in df.columns] + [(F.col("_off") + F.col("_rn")).alias("rank")]
    for f in fields:
        out.append(F.when(F.col("_rn") == 0, F.col(f"_ch_prev_{f}")).otherwise(F.col(f"_in_prev_{f}"))
                   .alias(f"prev_{f}"))
    return j.select(*out)
