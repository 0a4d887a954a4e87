"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that persist state (saved models, exactly-once sinks, stream checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``. That folder
must be on shared storage on a cluster; only a local session may fall back to a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are tuned for, on a laptop or a large cluster.

    AQE re-plans at run time (coalesces small shuffle partitions, splits skewed
    join partitions, turns small joins into broadcasts, sizes rebalanced
    writes); ``shuffle_partitions`` is the upper bound it coalesces from, so on
    a cluster set it to a few times the total cores. Streams keep their state
    in RocksDB (off-heap, spills to local disk, checkpointed to the shared
    folder) instead of the JVM heap.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "engagekit", driver_memory: str = "8g") -> SparkSession:
    """Session with ``recommended_conf`` settings, UTC and no UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    spark = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a temporary folder, which
    becomes Spark's checkpoint directory and so stays the same for the session; a
    cluster session must configure it, because a machine-local folder is not visible
    to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="engagekit-"))
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's state below the checkpoint root."""
    return "/".join([checkpoint_root(spark), "engagekit", *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job that must not exist yet (never reused)."""
    return work_dir(spark, job, f"run-{uuid.uuid4().hex}")
