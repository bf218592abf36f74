"""Session settings and the shared scratch location for materialized stages."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "gigledger",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session tuned for the marketplace jobs.

    Adaptive execution re-plans joins and coalesces partitions at runtime, and
    splits skewed join partitions (one project can hold a large share of all
    payments).  Sessions and time zones are pinned so that day boundaries do not
    depend on the machine.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Takes effect only when this call starts the JVM (in local mode all tasks run there).
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for materialized stages and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local session without
    one gets a private temporary folder; a cluster session must name a shared
    folder, since executors cannot read each other's local disks.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="gigledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the scratch root for one run's output."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
