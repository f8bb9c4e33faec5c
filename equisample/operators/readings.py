"""Binding raw breakpoint tables to (key, time, value) readings.

A raw table holds one row per breakpoint: a sensor writes only when its value
changes. Rows without a value or a time carry no reading; replayed writes repeat
a row with its sequence number. Everything downstream works on the bound form:

``keys..., t (epoch ms, LONG), v (DOUBLE), seq (LONG)`` plus any kept columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisample.functions.time import as_instant, bucket_start, epoch_millis

#: Start of the stretch of time in which a reading lies; see ``bind_readings``.
STRETCH = "_stretch"
#: Buckets in a stretch. Its readings meet in one task, so a hot sensor is spread over as many tasks as it has stretches.
STRETCH_WINDOWS = 512


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def instants(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace ``TIMESTAMP_NTZ`` columns by ``TIMESTAMP`` instants, reading them as UTC."""
    names = set(cols) if cols is not None else None
    out = []
    for f in df.schema.fields:
        if (names is None or f.name in names) and f.dataType.typeName() == "timestamp_ntz":
            out.append(as_instant(F.col(f.name), f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def bucket_column(width_ms: int) -> str:
    """Name of the column that holds a reading's bucket start of one width."""
    return f"_bucket_{int(width_ms)}"


def bind_readings(raw: DataFrame, keys: Sequence[str] = ("id",), time: str = "eventTime",
                  value: str = "data", seq: str | None = "seq", keep: Sequence[str] = (),
                  dedupe: bool = True, bucket_ms: int | None = None, stretches: bool = False,
                  tasks: int | None = None) -> DataFrame:
    """Usable readings of a raw table.

    Drops rows whose value, time or key is null, keeps one row per ``seq`` when
    ``dedupe`` (replayed rows are whole-row copies, so equal ``seq`` means equal row), widens the value to DOUBLE
    (NaN is kept) and adds ``t``, the event time in epoch milliseconds.

    De-duplication shuffles on ``seq``, which spreads evenly whatever the key
    distribution, so a hot sensor does not land in one task. With ``bucket_ms`` it
    shuffles on the keys and the bucket of that width instead, which copies share,
    and adds the bucket's start as a column that ``bucket_stats`` uses: aggregating
    to such buckets then needs no second shuffle. With ``stretches`` it shuffles on the keys
    and the stretch of ``STRETCH_WINDOWS`` buckets, which is kept as a column too: then
    linking the buckets needs no further shuffle either. ``tasks`` is the number of its partitions,
    if Spark is not to choose it.
    """
    cond = F.col(value).isNotNull() & F.col(time).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    cols = list(dict.fromkeys([*keys, time, value, *([seq] if seq else []), *keep]))
    df = raw.where(cond).select(*cols)
    bucket = []
    if bucket_ms is not None:
        bucket = [bucket_column(bucket_ms)]
        df = df.withColumn(bucket[0], bucket_start(epoch_millis(F.col(time), _dtype(raw, time)),
                                                   F.lit(int(bucket_ms)).cast("long")))
        if stretches:
            df = df.withColumn(STRETCH, bucket_start(F.col(bucket[0]), F.lit(int(bucket_ms) * STRETCH_WINDOWS).cast("long")))
            bucket.append(STRETCH)
    if dedupe and seq:
        # Rows that share a seq are whole-row copies, so a distinct over the
        # kept columns is the de-duplication; unlike dropDuplicates it groups
        # on keys only and runs as a hash aggregate. Hash-partitioning on some of
        # its columns satisfies the distinct's distribution, so the aggregate runs
        # after the one shuffle, in parallel, instead of in the scan tasks.
        by = [*keys, STRETCH] if stretches else [*keys, *bucket] if bucket else [seq]
        df = df.repartition(*([tasks] if tasks else []), *by).distinct()
    tdt = _dtype(raw, time)
    out: list[Column] = [F.col(k) for k in keys]
    out.append(epoch_millis(F.col(time), tdt).alias("t"))
    out.append(F.col(value).cast("double").alias("v"))
    out.append((F.col(seq).cast("long") if seq else F.lit(0).cast("long")).alias("seq"))
    for c in keep:
        if c not in keys and c not in ("t", "v", "seq"):
            dt = _dtype(raw, c)
            out.append(as_instant(F.col(c), dt).alias(c) if dt.typeName() == "timestamp_ntz" else F.col(c))
    return df.select(*out, *bucket)
