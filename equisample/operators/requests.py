"""Serving a table of resampling requests, each with its own sensor, range and window width.

Invalid requests are quarantined with the rules they break. A valid request
``(id, start, end, w)`` gets one row per window ``start + k*w <= end`` that is not
before the sensor's first bucket at width ``w``; readings before ``start`` still
provide the carry.

Plan: the readings of requested sensors are reduced to one row per millisecond and
stored once. They are bucketed at a width only where a request of that width covers
them, found by an equi-join on (sensor, ten-minute slot). Before its start a request
needs one reading, found by a sort-based as-of join. Each request's buckets are then
linked and expanded as in batch resampling. No join forms all pairs of a sensor's
requests and readings, so a sensor asked for by many requests stays spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisample.operators.asof import latest_before
from equisample.operators.buckets import bucket_stats, expand_windows, link_buckets, window_mean
from equisample.operators.grid import expand_range
from equisample.session import reliable_checkpoint

# Time slots that match requests with readings, and chunks of history searched for the reading before a request.
SLOT_MS = 600_000
HISTORY_MS = 3_600_000

# A valid request: sensor, window width, start and end.
REQUEST = ["request_id", "id", "w", "s", "e"]

# Validity rules, in the order they are checked.
RULE_NAMES = ("window_size_not_positive", "end_time_missing", "end_before_start", "start_off_grid")


def rules() -> list[tuple[str, Column]]:
    """Each validity rule with the condition that breaks it."""
    w = F.col("windowSize")
    return list(zip(RULE_NAMES, [
        w <= 0,
        F.col("endTime").isNull(),
        F.col("endTime") < F.col("startTime"),
        (w > 0) & (F.pmod(F.unix_millis(F.col("startTime")), F.greatest(w, F.lit(1)).cast("long")) != 0),
    ]))


def check_requests(requests: DataFrame) -> DataFrame:
    """Adds ``broken_rules`` (array of rule names, empty when valid) and ``valid``."""
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules()]),
                      lambda x: x.isNotNull())
    return requests.withColumn("broken_rules", broken).withColumn("valid", F.size("broken_rules") == 0)


def quarantine(requests: DataFrame) -> DataFrame:
    """Invalid requests with ``rule`` (the first rule broken) and ``broken_rules`` (all of them)."""
    return (check_requests(requests).where(~F.col("valid"))
            .withColumn("rule", F.col("broken_rules")[0]).drop("valid"))


def serve_requests(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Sampled windows of every valid request.

    ``readings`` are bound readings (``id, t, v, seq``); ``requests`` have
    ``request_id, id, startTime, endTime, windowSize``. Returns ``request_id, id,
    window_start (epoch ms), value, windowSize``.
    """
    valid = (check_requests(requests).where(F.col("valid"))
             .select("request_id", "id", F.col("windowSize").cast("long").alias("w"),
                     F.unix_millis("startTime").alias("s"), F.unix_millis("endTime").alias("e")))
    w, t = F.col("w"), F.col("t")
    asked = readings.join(valid.select("id").distinct(), "id", "left_semi")
    # At a width of 1 ms a bucket is an instant, and its last value decides among equal times.
    instants = reliable_checkpoint(bucket_stats(asked, ["id"], 1).select("id", F.col("b").alias("t"), "n", "total", "last_v"))
    first_slot = F.col("s") - F.pmod("s", F.lit(SLOT_MS))
    last_instant = F.col("e") - F.pmod("e", w) + w - 1
    slots = expand_range(valid, first_slot, last_instant, SLOT_MS, out="slot", spread_by=["request_id"])
    covered = (instants.withColumn("slot", t - F.pmod(t, F.lit(SLOT_MS)))
               .join(slots.select("id", "w", "slot").distinct(), ["id", "slot"]))
    buckets = covered.groupBy("id", "w", (t - F.pmod(t, w)).alias("b")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max_by("last_v", "t").alias("last_v"))
    inside = (buckets.withColumn("slot", F.col("b") - F.pmod("b", F.lit(SLOT_MS))).join(slots, ["id", "w", "slot"])
              .where(F.col("b").between(F.col("s"), F.col("e"))).select(*REQUEST, "b", "n", "total", "last_v"))
    before = latest_before(instants, valid.withColumn("t", F.col("s")), ["id"], "t", ["last_v"], F.lit(HISTORY_MS))
    before = before.where(F.col("last_v").isNotNull()).select(
        *REQUEST, (F.col("s") - w).alias("b"), F.lit(1).cast("long").alias("n"), F.col("last_v").alias("total"), "last_v")
    linked = link_buckets(inside.unionByName(before), REQUEST, "w")
    win = expand_windows(linked, "w", start=F.col("s"), end=F.col("e"))
    value = F.when(F.col("at_bucket"), window_mean()).otherwise(F.col("last_v"))
    return win.select("request_id", "id", "window_start", value.alias("value"), w.alias("windowSize"))
