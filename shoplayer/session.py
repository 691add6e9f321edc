"""Session set-up and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHOP_ZONE = "+08:00"


def build_session(master: str | None = None, app_name: str = "shoplayer",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle output at run time,
    and splits skewed join partitions; the session zone is pinned to UTC so
    that stored timestamps never shift (all calendar logic takes an explicit
    zone instead).  For large inputs pass ``shuffle_partitions`` of about the
    shuffled bytes over 128 MB (for example 20000 at 100 TB of change log);
    adaptive execution merges the small ones back to the advisory size, so
    partitions fit executor memory without spilling at either end.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
        "spark.sql.files.maxPartitionBytes": "128MB",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    Taken from the session's ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh temporary folder, which then
    also becomes the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="shoplayer-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where a plan would otherwise recompute an expensive input (such as
    the parsed click log) once per consumer; it also cuts the lineage, so a
    lost executor recomputes from the written table.
    """
    path = f"{new_run_dir(spark, label)}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores before CPU-heavy work.

    Large inputs already scan as many partitions and are left alone; a small
    file with few row groups would otherwise be parsed by a few cores.
    Round-robin repartitioning sorts first, so its output is deterministic on retry.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


BROADCAST_BYTES = 64_000_000


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast a reference side (rules, a dictionary, a word list) after checking its size.

    Such sides join facts on keys with few distinct values (a table name, a
    grade code), so a shuffled join would put every fact of a hot key in one
    task.  The side's text is measured first (a small action over reference
    data), with 16 bytes added for each cell: within ``max_bytes`` it is
    broadcast; beyond that it is left to a shuffled join, where adaptive
    execution splits skewed partitions.
    """
    if df.isStreaming:
        return df
    cells = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(16) for c in df.columns]
    size = df.agg(F.sum(sum(cells[1:], cells[0]).cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
