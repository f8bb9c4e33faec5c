"""Seeded column expressions that turn a counter into keyed, gappy breakpoint readings.

Every random choice is a hash of the seed, a purpose tag and the counter value,
so the same seed and counter give the same row on any cluster layout, in
batch or in a stream, however the input is split or replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The producer's parameters: two sensors with equal odds, readings dropped with
# probability 1/2, an outage in the first 35 s of every 240 s, and a sawtooth
# signal of period 240 counts.
DEFAULT_KEYS = ("A", "B")
GAP_PROBABILITY = 0.5
OUTAGE_PERIOD_MS = 240_000
OUTAGE_MS = 35_000
SAWTOOTH_PERIOD = 240

_UNIT = 1 << 53


def uniform(seed: int, tag: str, counter: Column) -> Column:
    """A value in [0, 1) that depends only on the seed, the tag and the counter."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(tag), counter)
    return F.pmod(h, F.lit(_UNIT).cast("long")).cast("double") / F.lit(float(_UNIT))


def pick_key(seed: int, counter: Column, keys: Sequence[str] = DEFAULT_KEYS) -> Column:
    """One of ``keys`` with equal odds."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit("key"), counter)
    idx = (F.pmod(h, F.lit(len(keys)).cast("long")) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(k) for k in keys]), idx)


def outage(t_ms: Column, period_ms: int = OUTAGE_PERIOD_MS, outage_ms: int = OUTAGE_MS) -> Column:
    """True in the first ``outage_ms`` of every ``period_ms``, for all keys."""
    return F.pmod(t_ms, F.lit(int(period_ms)).cast("long")) < F.lit(int(outage_ms))


def sawtooth(counter: Column, period: int = SAWTOOTH_PERIOD) -> Column:
    """``counter mod period`` as FLOAT."""
    return F.pmod(counter, F.lit(int(period)).cast("long")).cast("float")


def breakpoint_reading(seed: int, counter: Column, t_ms: Column, gap_probability: float = GAP_PROBABILITY,
                       period_ms: int = OUTAGE_PERIOD_MS, outage_ms: int = OUTAGE_MS,
                       sawtooth_period: int = SAWTOOTH_PERIOD) -> Column:
    """The reading for a counter: null in an outage, else null with ``gap_probability``, else the sawtooth."""
    keep = ~outage(t_ms, period_ms, outage_ms) & (uniform(seed, "gap", counter) >= F.lit(float(gap_probability)))
    return F.when(keep, sawtooth(counter, sawtooth_period))
