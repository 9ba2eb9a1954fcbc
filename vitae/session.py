"""Session settings the engine relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job needs.  Duplicate JSON keys are legal in stored
# documents and the last one wins; timestamps are UTC throughout.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Tuning that is safe for every job; applied only where the user left it unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Python holds a batch of documents as objects, many times their size; a limit
    # on rows alone lets it grow with the tasks and with the documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
}

# Number of partitions input tables are redistributed to; unset, they stay as read.
READ_PARTITIONS = "vitae.read.partitions"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the engine's expressions depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without one, a fresh folder is made and registered, so
    that tests and single-machine runs work; a cluster must name its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="vitae-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str = "run") -> str:
    """A new, unique folder under the shared checkpoint folder for one job's tables."""
    return f"{checkpoint_dir(spark)}/vitae/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "vitae", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the engine's settings, for tests and small runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set(READ_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    return configure(spark)
