"""Session helpers: building a session and finding shared scratch space.

Streaming jobs need a checkpoint folder and materialized tables need a home. Both
live under the folder the cluster names in ``spark.checkpoint.dir``; on a
cluster that must be shared storage (HDFS, object store) so that a lost
executor or a restarted driver finds the same files. Only a local-mode session
with no setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "rillet", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, Arrow on.

    Streaming state uses the RocksDB store, which keeps large state (such as
    every record identity seen by a deduplicating stream) on local disk per
    task and checkpoints it to shared storage, instead of in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Root of shared scratch space, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder (and
    uses it as its checkpoint dir). Any other session without it is refused:
    a machine-local folder would not survive the loss of an executor.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rillet-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (HDFS or object store)")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/rillet/{label}-{uuid.uuid4().hex[:12]}"
