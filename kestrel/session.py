"""Session helpers: a tuned local session for tests and the command line, and the
shared work folder that checkpoints, scratch tables and saved models live in."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: ANSI casts, UTC timestamps and adaptive execution
#: (runtime broadcast decisions against ``autoBroadcastJoinThreshold``, partition
#: coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "kestrel") -> SparkSession:
    """A single-machine session for tests and the command line."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("KESTREL_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the cluster, if any."""
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only when none is configured.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    a machine-local fallback is only created for a local-mode session.
    """
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(found)
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running kestrel jobs")
    path = tempfile.mkdtemp(prefix="kestrel-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared work area, unique to this call."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/kestrel-work/{name}-{uuid.uuid4().hex[:12]}"
