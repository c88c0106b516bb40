"""Session settings the jobs rely on, and where jobs keep their outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for any session that runs these jobs.  Adaptive execution
# coalesces small shuffle partitions, splits skewed join and rebalance
# partitions at run time, and switches joins to broadcast only when a side
# measures under the threshold.  Input splits and target shuffle partitions
# are sized for large tables (hundreds of MB per task rather than the
# defaults, which would mean hundreds of thousands of tasks over 100 TB).
# Streaming state lives in RocksDB, off the JVM heap.  UTC keeps day
# boundaries independent of the machine.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "dayroll", **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the session does not name one, a folder of the warehouse serves, as
    all executors can reach it; it is set for later checkpoints of this session, too.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        current = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(current)
        try:
            spark.conf.set("spark.checkpoint.dir", current)
        except Exception:
            # Some deployments refuse runtime changes of core settings; the
            # context's checkpoint folder is set either way.
            pass
    return current.rstrip("/")


def run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
