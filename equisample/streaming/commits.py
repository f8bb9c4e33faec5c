"""The breakpoint processor on tables whose micro-batches hold many commits.

A reading is late when it lies more than the lateness behind the largest reading
time of all earlier commits, so the result depends on the commits alone, not on
how they are dealt over micro-batches. Each micro-batch is one distributed job:

1. late readings are dropped, and the others are reduced to one row per sensor
   and bucket, so a hot sensor is spread over many tasks. These rows are all that a
   micro-batch writes as state: the sensors without news cost nothing;
2. they are merged with the buckets of earlier micro-batches that still count: those that
   are open, and per sensor the latest closed one, whose last reading is the carry;
3. all windows between the old and the new frontier are written, those of silent
   sensors included.

Every ``COMPACT`` micro-batches the merged buckets are written as a whole, and what came before
goes, so the state grows with the sensors and the lateness, not with the history.

A commit may arrive in several micro-batches. So the frontier follows the commits before
the newest one, which counts in full once a later one has arrived, or once a run over
what is there has read all of it.

State and output are published once per micro-batch, by renaming a finished
folder. A micro-batch that is repeated after a failure finds what it has already
published and adds only what is missing.

With ``late_carry`` a late reading is not dropped. The windows that are already
written stay as they are, and from the first open window on it counts as carry if it
is the latest reading so far. It is kept as a bucket without readings of its own,
placed just before that window.

With ``retire_ms`` a reading is carried for no longer than that. A sensor silent for so long is
retired: its series ends, its state goes, and its next reading starts a new series.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from equisample.functions.time import bucket_start, millis_to_timestamp
from equisample.operators.buckets import (
    bucket_stats, expand_windows, in_stretches, latest_key, latest_so_far, link_buckets, window_mean,
)
from equisample.operators.lateness import flag_late, prior_max_time
from equisample.operators.readings import STRETCH, bind_readings, bucket_column
from equisample.sources.tables import path_exists, publish, read_path, read_stream, remove

STATE = ["id", "b", "n", "total", "last_v", "last_t", "last_seq"]

#: Micro-batches after which the state is written as a whole. A query has to keep it over restarts.
COMPACT = 16

#: How far a stream has read: its newest commit and that one's rows, the largest reading time
#: before that commit and in all, and the window start below which everything is written.
PROGRESS = "newest long, newest_rows long, settled long, largest long, written long"


def frontier(largest: int | None, width_ms: int, lateness_ms: int, eager: bool = False) -> int | None:
    """The window start below which all can be written; ``eager`` includes the window that holds the watermark."""
    if largest is None:
        return None
    watermark = largest - lateness_ms
    return watermark - watermark % width_ms + (width_ms if eager else 0)


def one_row(session: SparkSession, row: dict, schema: str) -> DataFrame:
    """``row`` as a table with the columns of ``schema``, made without starting Python workers."""
    fields = [column.split() for column in schema.split(", ")]
    return session.range(0, 1, 1, 1).select(*[F.lit(row[name]).cast(kind).alias(name) for name, kind in fields])


def read_up_to(batch: DataFrame, before: dict | None) -> dict:
    """``PROGRESS`` after ``batch``, but for ``written``."""
    times = bind_readings(batch, keep=("version",), dedupe=False)
    newest = F.greatest(F.max("version"), F.lit(before and before["newest"]).cast("long"))
    newest = batch.agg(newest.alias("newest")).first()[0]
    if newest is None:
        return {"newest": None, "newest_rows": 0, "settled": None, "largest": None}
    rows = batch.where(F.col("version") == newest).count()
    settled, largest = times.agg(F.max(F.when(F.col("version") < newest, F.col("t"))), F.max("t")).first()
    if before and before["newest"] is not None:
        same = before["newest"] == newest
        rows += before["newest_rows"] if same else 0
        settled = max((t for t in (settled, before["settled" if same else "largest"]) if t is not None), default=None)
        largest = max((t for t in (largest, before["largest"]) if t is not None), default=None)
    return {"newest": newest, "newest_rows": rows, "settled": settled, "largest": largest}


def merged(buckets: DataFrame) -> DataFrame:
    """One row per sensor and bucket; ``fresh`` marks those with a reading of this micro-batch."""
    both = buckets.withColumn("_ord", latest_key("last_t", "last_seq"))
    stretch = [STRETCH] if STRETCH in buckets.columns else []
    return both.groupBy("id", *stretch, "b").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max_by("last_v", "_ord").alias("last_v"),
        F.max("last_t").alias("last_t"), F.max_by("last_seq", "_ord").alias("last_seq"), F.max("fresh").alias("fresh"))


def open_buckets(state: DataFrame, written: int | None, retire_ms: int | None = None) -> DataFrame:
    """What later windows need of a state: buckets from ``written`` on, and each sensor's latest one before it."""
    if written is None:
        return state
    row = F.struct(*[F.col(c) for c in state.columns if c != "id"])
    closed = F.col("b") < written
    if retire_ms is not None:
        closed &= F.col("last_t") >= written - retire_ms
    # Late readings and buckets of several micro-batches can leave more than one; the latest reading decides.
    carry = (state.where(closed).groupBy("id")
             .agg(F.max_by(row, latest_key("last_t", "last_seq")).alias("r"))
             .select("id", "r.*"))
    return state.where(F.col("b") >= written).unionByName(carry)


def late_as_carry(readings: DataFrame, width_ms: int) -> DataFrame:
    """Buckets of flagged readings; those whose window is written lie, as mere carry, just before the first open one.

    Such carry from several stretches of time comes as several rows, which ``merged`` makes one.
    """
    bucket = F.col(bucket_column(width_ms))
    first_open = F.col("watermark") - F.pmod("watermark", F.lit(width_ms))
    late = F.coalesce(bucket < first_open, F.lit(False))
    placed = readings.withColumn("late", late).withColumn(
        bucket_column(width_ms), F.when(F.col("late"), first_open - width_ms).otherwise(bucket))
    stats = bucket_stats(placed, ["id", "late"], width_ms, carry=["seq"])
    return (stats.withColumn("n", F.when(F.col("late"), 0).otherwise(F.col("n")))
            .withColumn("total", F.when(F.col("late"), 0.0).otherwise(F.col("total"))))


def new_buckets(batch: DataFrame, before: dict | None, width_ms: int, lateness_ms: int, late_carry: bool = False,
                prior: DataFrame | None = None) -> DataFrame:
    """The raw readings of ``batch`` by sensor and bucket, without late ones unless these can be carry.

    ``prior`` is as for ``flag_late``.
    """
    earlier = None
    if before and before["newest"] is not None:
        # More rows of a commit that has begun are measured against the commits before it.
        earlier = F.when(F.col("version") <= before["newest"], F.lit(before["settled"])).otherwise(F.lit(before["largest"]))
    readings = flag_late(bind_readings(batch, keep=("version",), bucket_ms=width_ms, stretches=True), lateness_ms,
                         earlier=earlier, prior=prior)
    new = (late_as_carry(readings, width_ms) if late_carry
           else bucket_stats(readings.where(~F.col("late")), ["id"], width_ms, carry=["seq"]))
    # Sorted rows take far less room, here and in the shuffle of whoever reads them.
    return new.select(*STATE).sortWithinPartitions("id", "b")


def closed_windows(state: DataFrame, start: int | None, end: int | None, width_ms: int, call: int,
                   late_carry: bool = False, retire_ms: int | None = None) -> DataFrame:
    """Windows from ``start`` up to but not including ``end``, with the call, path and range that wrote them."""
    if end is None:
        state, end = state.limit(0), 0
    if late_carry:
        state = latest_so_far(state, ["id"], width_ms)
    linked = link_buckets(state, ["id"], width_ms, ("last_v", "last_t"), materialize=late_carry)
    last = F.lit(end - width_ms)
    if retire_ms is not None:
        carried = F.col("prev_last_t") >= F.col("b") - retire_ms
        linked = linked.withColumn("prev_last_v", F.when(carried, F.col("prev_last_v")))
        last = F.least(last, bucket_start(F.col("last_t") + retire_ms, F.lit(width_ms).cast("long")))
    first = F.min("b") if start is None else F.greatest(F.min("b"), F.lit(start))
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSS"
    info = F.format_string("%d %s path: %s -> %s", F.lit(call), F.when(F.max("fresh"), "data").otherwise("idle"),
                           F.date_format(F.timestamp_millis(first), iso),
                           F.date_format(F.timestamp_millis(F.lit(end - 1)), iso))
    # Made once for each sensor: text made for every window would take longer than all the rest.
    series = state.groupBy("id").agg(info.alias("info"))
    win = expand_windows(linked.join(series, "id"), width_ms, start=start, end=last)
    value = (F.when(~F.col("at_bucket"), F.col("last_v")).when(F.col("n") > 0, window_mean())
             .otherwise(F.col("prev_last_v")))
    out = win.select("id", value.alias("value"), millis_to_timestamp("window_start").alias("windowStart"),
                     F.lit(width_ms).cast("long").alias("windowSize"), "info")
    # A late reading's own place is no window of a sensor that had nothing before it.
    return out.where(F.col("value").isNotNull()) if late_carry else out


def start_commit_processor(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                           width_ms: int = 1000, lateness_ms: int = 60_000, eager: bool = False,
                           late_carry: bool = False, retire_ms: int | None = None, fmt: str = "parquet",
                           trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the processor: raw readings with ``version`` in ``source`` to sampled windows in ``sink``.

    Without ``trigger`` the query reads what is there and ends. Started again on
    the same checkpoint it goes on where it stopped. State lies under ``checkpoint``.
    With ``eager`` the window that holds the watermark is written at the end of each
    micro-batch; readings that reach it later only count as carry. ``late_carry`` keeps
    late readings as carry of the windows to come; it cannot be combined with ``retire_ms``.
    """
    if late_carry and retire_ms is not None:
        raise ValueError("late_carry and retire_ms exclude each other")
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    made: dict[str, int] = {}  # state folders of this run, and the last micro-batch that needs them
    newest, newest_rows = None, None
    if not trigger:
        found = read_path(spark, source, fmt)
        newest = found.agg(F.max("version")).first()[0]
        newest_rows = found.where(F.col("version") == newest).count()

    def stored(session: SparkSession, kind: str, n: int, make: Callable[[], DataFrame], until: int) -> DataFrame:
        """A state table of micro-batch ``n``, made unless it is there already."""
        path = f"{checkpoint}/state/{kind}/{n}"
        if not path_exists(session, path):
            publish(make(), path)
            made[path] = until
        return session.read.parquet(path)

    def write_batch(batch: DataFrame, n: int) -> None:
        session = batch.sparkSession  # the stream's own
        # Whole numbers are written faster than Spark's older form of a time, which has 12 bytes.
        session.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        session.conf.set("spark.sql.parquet.compression.codec", "zstd")
        whole = n - n % COMPACT - 1  # the last micro-batch with all buckets of its time
        next_whole = whole + 2 * COMPACT
        before = session.read.parquet(f"{checkpoint}/state/progress/{n - 1}").first().asDict() if n else None
        written = before and before["written"]

        def changes() -> DataFrame:
            # Copies of a reading do not change the largest time of a commit.
            times = bind_readings(batch, keep=("version",), dedupe=False)
            prior = stored(session, "times", n, lambda: prior_max_time(times), n)
            return new_buckets(batch, before, width_ms, lateness_ms, late_carry, prior)

        new = stored(session, "changes", n, changes, whole + COMPACT)
        old = [f"{checkpoint}/state/changes/{k}" for k in range(whole + 1, n)]
        old += [f"{checkpoint}/state/buckets/{whole}"] if whole >= 0 else []
        state = new.withColumn("fresh", F.lit(True))
        if old:
            state = state.unionByName(session.read.schema(new.schema).parquet(*old).withColumn("fresh", F.lit(False)))
        if old or late_carry:
            state = open_buckets(merged(in_stretches(state, ["id"], width_ms)), written, retire_ms)

        now = read_up_to(batch, before)
        complete = newest is not None and now["newest"] == newest and now["newest_rows"] >= newest_rows
        end = frontier(now["largest" if complete else "settled"], width_ms, lateness_ms, eager)
        now["written"] = max((b for b in (end, written) if b is not None), default=None)
        publish(closed_windows(state, written, now["written"], width_ms, n, late_carry, retire_ms), f"{sink}/run={run}/batch={n}")
        if n % COMPACT == COMPACT - 1:
            stored(session, "buckets", n, lambda: open_buckets(state, now["written"], retire_ms).select(*STATE), next_whole)
        stored(session, "progress", n, lambda: one_row(session, now, PROGRESS), n + 1)
        for path in [p for p, until in made.items() if until < n]:
            remove(session, path)
            del made[path]

    raw = read_stream(spark, source, schema, fmt, max_files_per_trigger)
    w = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)).start()
