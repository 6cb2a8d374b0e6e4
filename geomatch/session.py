"""Session settings and the shared folder that jobs write their tables to.

Jobs write intermediate and output tables under the checkpoint folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster),
each run in a folder of its own so that reruns never collide. Only a local
session without that setting gets a fresh scratch folder, which is then
registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at run
# time: it broadcasts a side only when its measured size is under the
# threshold, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "200",
    # Join and dedupe state of streams lives on disk, not on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "geomatch") -> SparkSession:
    """A local session with the recommended settings, for tests and trials."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf["spark.driver.memory"] = "8g"
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). A local session without one gets a fresh scratch folder; a
    cluster session without one is an error, since a machine-local folder is
    not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="geomatch-")
    spark.sparkContext.setCheckpointDir(root)
    return root


class RunDir:
    """A fresh folder for one run of a job under the checkpoint root."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        base = root or checkpoint_root(spark)
        self.path_str = f"{base}/geomatch-runs/{job}/{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.path_str}/{name}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table stored as ``<name>.parquet`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
