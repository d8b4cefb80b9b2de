"""Session settings and the shared working folder.

Jobs that write (sinks, the batch load, streaming checkpoints) need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and only filled in when
unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster deployment of these jobs should carry.  AQE coalesces the
# many small shuffle partitions of a light batch and splits skewed join
# partitions (one synthetic-monitor session can hold a large share of events).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app: str = "keyfall", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Master and shuffle partitions stay as ``spark-submit`` or the cluster sets
    them unless given here.
    """
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one.  Only a local session without one gets a fresh folder,
    registered as its checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="keyfall-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a URI of the file system that Spark itself opens for it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = system.makeQualified(jvm_path).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and "://" not in uri else uri
