"""Session settings and the shared working folder.

Stored tables, streaming checkpoints and lineage cuts live under the folder
the cluster names in ``spark.checkpoint.dir``. The folder must be visible to
every executor (HDFS, S3, a shared mount). Only a local session without that
setting gets a fresh private temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC rendering of instants, ANSI mode (malformed
# values fail instead of turning null) and adaptive execution (coalescing small
# shuffles, splitting skewed join partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON that repeats a key keeps the last value, as most parsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOT_KEY = "spark.sparkelt.localSharedDir"


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared working folder, from ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a new private folder is
    made under the system temporary directory once per session and used as
    the checkpoint directory too. On a cluster the setting is required.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    local_root = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if local_root:
        return local_root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    local_root = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(_LOCAL_ROOT_KEY, local_root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(local_root, "checkpoints"))
    return local_root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has somewhere shared to write."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_dir(spark)}/sparkelt/{purpose}/{uuid.uuid4().hex}"


def spread(df):
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer
    partitions than that (for example one small file), before per-row work
    that is costly. Inputs already split into enough partitions are left as
    they are, so no shuffle is added at scale."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
