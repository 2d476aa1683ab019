"""Spark session settings shared by every job.

The settings favour large inputs: adaptive execution re-plans joins and partition
counts from runtime statistics, broadcasts only sides that measure under the
threshold at runtime, and splits skewed join partitions.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (per-session click lists, seen sale-line ids) grows with the input;
    # RocksDB keeps it on local disk and checkpoints it incrementally, not in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Defaults for a cluster only (a local session keeps its own small counts): shuffles
# start with many partitions, which adaptive execution coalesces to the advisory size
# and splits where a key is skewed, so a 100 TB shuffle never lands in oversized tasks.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
}


def build_session(app_name: str = "spark_insights", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not spark.sparkContext.master.startswith("local"):
        launched = spark.sparkContext.getConf()
        for key, value in CLUSTER_CONF.items():
            if key not in (conf or {}) and not launched.contains(key):
                spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; it is read from the session and
    never replaced. Only a local-mode session (one machine, as in tests) with nothing set
    gets a fresh folder under the system temporary directory; on a cluster an unset
    folder is an error, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        import tempfile

        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")

        root = tempfile.mkdtemp(prefix="spark-insights-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's written state."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used by iterative jobs so that a lost executor recomputes from the checkpoint, not
    from the original scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_rows(df, key: str, rows_per_task: int = 2000):
    """``df``, materialised, with its rows dealt by ``key`` over up to as many tasks as there are cores.

    Partitions are sized by bytes, so a small table is one task however long each row takes.
    Jobs that pass over such a table many times, as fitting forests does, then use one core.
    Tables of up to ``rows_per_task`` rows, and those in enough partitions already, stay as they are.
    """
    df = cut_lineage(df)
    tasks = min(math.ceil(df.count() / rows_per_task), df.sparkSession.sparkContext.defaultParallelism)
    if tasks <= df.rdd.getNumPartitions():
        return df
    return cut_lineage(df.repartition(tasks, key).sortWithinPartitions(key))
