"""Session helpers: recommended settings and the shared work folder.

Jobs that cut lineage, keep stream checkpoints or land intermediate tables write below the folder
the session names in ``spark.checkpoint.dir``. On a cluster that setting points at shared storage
(HDFS, object store); jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join partitions (one
    # listener or one category can hold a tenth of the rows), pick broadcast joins from real sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Windows are aligned to the Unix epoch in UTC.
    "spark.sql.session.timeZone": "UTC",
}

# Settings that must be in place before the session starts, sized for a large cluster.
CLUSTER_CONF = {
    # Start with many shuffle partitions and let AQE coalesce them to the advisory size.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Running counts and de-duplication keep large state: RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs are tuned for (AQE, skew-join splitting, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage before running encore jobs"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/encore/{job}/{uuid.uuid4().hex}"
