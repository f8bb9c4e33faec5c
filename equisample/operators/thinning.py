"""Smaller tables that keep what a series shows: true breakpoints, and the points of a chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisample.operators.ordered import rank_with_previous
from equisample.session import reliable_checkpoint

# Breakpoints of a key that one task puts in order.
CHUNK_BREAKPOINTS = 10_000
# Length of the stretches of time by which readings are spread over tasks.
STRETCH_MS = 60_000


def true_breakpoints(readings: DataFrame, key: str = "id", time_us: str = "t_us") -> DataFrame:
    """The readings at which a key's value changes, each with the stretch that it stands for.

    Input: bound readings with ``time_us`` (epoch microseconds) and ``eventTime``, ordered
    by time, then ``seq``. NaN equals NaN, and 0.0 equals -0.0. Returns ``key, eventTime, v,
    seq``, ``held`` (readings up to the next breakpoint, itself included) and ``held_until``
    (time of the last of these).

    An end mark behind each key's last reading closes its last stretch. Breakpoints are
    then scanned backwards, so that the "previous" one is the one that follows in time.
    """
    ranked = reliable_checkpoint(rank_with_previous(readings, [key], time_us, "seq", ["v", "eventTime"])
                                 .select(key, "eventTime", "v", "seq", "rank", "prev_v", "prev_eventTime"))
    changes = (ranked.where((F.col("rank") == 0) | ~F.col("v").eqNullSafe(F.col("prev_v")))
               .select(key, "eventTime", "v", "seq", F.col("rank").alias("at"), F.col("prev_eventTime").alias("before")))
    ends = ranked.groupBy(key).agg((F.max("rank") + 1).alias("at"), F.max("eventTime").alias("before"))
    marked = changes.unionByName(ends, allowMissingColumns=True).withColumn("back", -F.col("at"))
    scanned = rank_with_previous(marked, [key], "back", "at", ["at", "before"], chunk_span=CHUNK_BREAKPOINTS)
    return scanned.where("seq is not null").select(key, "eventTime", "v", "seq", (F.col("prev_at") - F.col("at")).alias("held"),
                                                   F.col("prev_before").alias("held_until"))


def chart_points(readings: DataFrame, columns: int = 600, key: str = "id") -> DataFrame:
    """The readings that a chart ``columns`` points wide can show: first, last, lowest and highest of each column.

    The columns divide the time from a key's first to its last reading evenly. Ties go to
    the earlier reading, then to the lower ``seq``; NaN is never lowest or highest. Input:
    bound readings with ``eventTime``. Returns ``key, seq, eventTime, v, chart_column``.

    Readings learn the ends of their series by key and stretch of time, so no task holds a whole series.
    """
    readings = readings.withColumn("stretch", F.floor(F.col("t") / STRETCH_MS))
    series = Window.partitionBy(key)
    bounds = (readings.groupBy(key, "stretch").agg(F.min("t").alias("a"), F.max("t").alias("z"))
              .select(key, "stretch", F.min("a").over(series).alias("a"), F.max("z").over(series).alias("z")))
    column = F.expr(f"(t - a) * {int(columns)} div (z - a + 1)")
    number = ~F.isnan("v")

    def least(*order: Column) -> Column:
        return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], F.struct("seq", "eventTime", "v").alias("row"))

    t, v, seq = F.col("t"), F.col("v"), F.col("seq")
    chosen = (readings.join(bounds, [key, "stretch"]).groupBy(key, column.alias("chart_column"))
              .agg(F.min(least(t, seq)).alias("first"), F.min(least(-t, seq)).alias("last"),
                   F.min(F.when(number, least(v, t, seq))).alias("lowest"), F.min(F.when(number, least(-v, t, seq))).alias("highest")))
    rows = F.array_distinct(F.array_compact(F.array("first.row", "last.row", "lowest.row", "highest.row")))
    return chosen.select(key, "chart_column", F.explode(rows).alias("row")).select(key, "row.*", "chart_column")
