"""Session settings the library relies on and the shared storage folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change results or plan quality. The time zone must be UTC
# because load days and timestamps are compared as UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Kept results of a few rows then lie in few partitions, so that reading them takes few tasks.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on (UTC time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this folder must be set by the deployment, since it has to be
    visible to every executor. In local mode, where the one machine is the
    whole cluster, a fresh folder is created and registered when none is set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="retail-marts-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_storage_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/retail_marts/{label}-{uuid.uuid4().hex[:12]}"
