"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs. Times are stored without zone and read
# as UTC; minute truncation and date casts must not shift them.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; the cluster must name a folder that
    every executor can reach. The SparkContext's checkpoint folder is aligned
    with it so that ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root is None and current is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and outputs"
        )
    if current is None:
        sc.setCheckpointDir(root)
        current = sc.getCheckpointDir()
    return root or current


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/staychain/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small intermediate tables that several branches of a job read
    (such as one row per chain), so that the work behind them runs once and a
    lost executor re-reads the checkpoint files instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
