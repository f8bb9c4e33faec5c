"""Session settings the jobs rely on, and where durable files may go."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: instants rendered in UTC and adaptive execution,
# which coalesces small shuffle partitions, splits skewed join partitions and
# turns joins with a small measured side into broadcast joins at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "equisample",
                  extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session for local runs and tests; on a cluster, use the cluster's own builder.

    In local mode the driver JVM runs all tasks, so ``driver_memory`` is the
    memory of the whole engine.
    """
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.driver.memory", driver_memory)
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render instants in UTC, as all tables of the library are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def task_slots(spark: SparkSession) -> int:
    """The configured shuffle partitions, or all task slots if these are more.

    A shuffle with an explicit partition count is not coalesced by adaptive execution,
    which would leave too few tasks where small rows each generate much output.
    """
    return max(int(spark.sparkContext.defaultParallelism), int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage-cutting tables must survive the loss of an
    executor, so they go to the cluster's shared checkpoint folder, never to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder (never a local checkpoint).

    Cuts the lineage, so a diamond in the plan reads the materialized rows
    instead of computing them once per branch, and survives executor loss.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/equisample/rdd")
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/equisample/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executors' Python workers.

    Stateful streaming runs library code inside Python workers. When the
    package is not installed on the cluster, a zip of it is written once per
    session under the checkpoint root and added with ``addPyFile``.
    """
    import io
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if getattr(sc, "_equisample_shipped", False):
        return
    package = Path(__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        for f in sorted(package.rglob("*")):
            if f.suffix in (".py", ".sql"):
                z.write(f, f.relative_to(package.parent))
    archive = f"{run_folder(spark, 'package')}/equisample.zip"
    path = spark._jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content.getvalue()))
    out.close()
    sc.addPyFile(archive)
    sc._equisample_shipped = True
