"""How often the rows of a table are shuffled on their way to equally sampled series."""

from pyspark.sql import functions as F

from equisample.operators.audit import readings_profile
from equisample.operators.buckets import bucket_stats, expand_windows, link_buckets
from equisample.operators.comparison import reconcile
from equisample.operators.readings import bind_readings
from equisample.plans.resampling import sensor_readings


def readings(spark, n=3000):
    """Made-up readings of three sensors, 700 ms apart, with a gap of two hours after every 500th."""
    at = F.col("id") * 700 + F.floor(F.col("id") / 500) * 7_200_000
    return spark.range(n).select(F.concat(F.lit("s"), F.col("id") % 3).alias("id"), F.timestamp_millis(at).alias("eventTime"),
                                 F.rand(1).alias("data"), F.col("id").alias("seq"))


def shuffles(df, capsys):
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]


def test_buckets_are_made_and_linked_after_one_shuffle(spark, capsys):
    bound = bind_readings(readings(spark), bucket_ms=1000, stretches=True)
    linked = link_buckets(bucket_stats(bound, ["id"], 1000), ["id"], 1000, materialize=False)
    assert len(shuffles(linked.where(F.col("next_b").isNotNull()), capsys)) == 4  # one in each part, and two of the ends of stretches
    plain = link_buckets(bucket_stats(bind_readings(readings(spark)), ["id"], 1000), ["id"], 1000, chunk_windows=7)
    assert sorted(map(str, linked.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_only_long_gaps_are_shuffled_to_be_filled(spark, capsys):
    linked = link_buckets(bucket_stats(bind_readings(readings(spark)), ["id"], 1000), ["id"], 1000)
    windows = expand_windows(linked, 1000)
    spread = [line for line in shuffles(windows, capsys) if "_lo" in line]
    assert spread and len(spread) < len(shuffles(windows, capsys))
    first, last, n, different = windows.where("id = 's0'").agg(
        F.min("window_start"), F.max("window_start"), F.count("*"), F.count_distinct("window_start")).first()
    assert n == different == (last - first) // 1000 + 1


def test_reconcile_makes_only_written_windows(spark):
    bound = bind_readings(readings(spark))
    written = spark.createDataFrame([("s0", 1000, 0, 0.0), ("s0", 1000, 500, 0.0), ("s0", 1000, 10**9, 0.0), ("s1", 0, 0, 0.0)],
                                    "id string, windowSize long, at long, value double")
    got = {(r.id, r.windowSize): r for r in reconcile(bound, written.select(
        "id", "windowSize", F.timestamp_millis("at").alias("windowStart"), "value")).collect()}
    row = got["s0", 1000]
    assert (row.unexpected, row.missing) == (2, row.expected - 1)
    assert (got["s1", 0].expected, got["s1", 0].unexpected) == (0, 1)


def test_writes_are_not_grouped_before_they_are_shuffled(spark, capsys):
    rows = readings(spark).unionByName(readings(spark).where("seq < 30"))
    profile = readings_profile(rows)
    capsys.readouterr()
    profile.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" not in plan[plan.index("hashpartitioning(id#", plan.index("seq#")):]
    assert {r.id: (r.rows, r.readings, r.repeated_rows) for r in profile.collect()} == {f"s{i}": (1010, 1000, 10) for i in range(3)}


def test_bucketed_readings_are_spread_over_all_tasks(spark, scratch):
    readings(spark).write.parquet(f"{scratch}/readings.parquet")
    # Small partitions are not merged into a few large ones, each of which one task would have to hold.
    assert sensor_readings(spark, scratch, bucket_ms=60_000).rdd.getNumPartitions() >= 8
