"""Column expressions for epoch arithmetic on event times.

All window arithmetic in the library runs on whole epoch milliseconds held in
``LongType`` columns, so that bucketing and grids are exact integer operations
that stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

_EPOCH_NTZ = _dt.datetime(1970, 1, 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(col: Column | str, dtype: DataType | None = None) -> Column:
    """Epoch microseconds of a timestamp column.

    ``TIMESTAMP_NTZ`` values are read as UTC wall-clock times, independent of the
    session time zone; ``TIMESTAMP`` values are instants already.
    """
    c = _c(col)
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)
    return F.unix_micros(c)


def as_instant(col: Column | str, dtype: DataType | None = None) -> Column:
    """The column as a ``TIMESTAMP`` instant, reading ``TIMESTAMP_NTZ`` as UTC."""
    c = _c(col)
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_micros(epoch_micros(c, dtype))
    return c


def epoch_millis(col: Column | str, dtype: DataType | None = None) -> Column:
    """Epoch milliseconds; sub-millisecond digits are floored away, also before 1970."""
    return F.unix_millis(as_instant(col, dtype))


def bucket_start(t_ms: Column | str, width_ms: int | Column) -> Column:
    """Start of the epoch-aligned window of ``width_ms`` holding ``t_ms``: floor(t/w)*w."""
    t = _c(t_ms)
    w = width_ms if isinstance(width_ms, Column) else F.lit(int(width_ms)).cast("long")
    return t - F.pmod(t, w)


def millis_to_timestamp(ms: Column | str) -> Column:
    """``TIMESTAMP`` instant from epoch milliseconds."""
    return F.timestamp_millis(_c(ms))


def micros_to_timestamp(us: Column | str) -> Column:
    """``TIMESTAMP`` instant from epoch microseconds."""
    return F.timestamp_micros(_c(us))


def midpoint(window_start: Column | str, width_ms: Column | str, dtype: DataType | None = None) -> Column:
    """Instant half a window after its start, computed in microseconds so nothing rounds."""
    us = epoch_micros(window_start, dtype) + _c(width_ms).cast("long") * F.lit(500).cast("long")
    return F.timestamp_micros(us)
