"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keeps the state of streams on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "kestrel", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Only UTC session time is required for correct results (days are UTC
    calendar days); the rest are performance defaults a cluster may override.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every job that writes intermediate tables, models, stream checkpoints or
    sinks without an explicit path puts them below this folder, so that they
    survive the loss of any executor. A local session without one gets a
    private temporary folder; on a cluster a missing setting is an error.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("kestrel.shared.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        # setCheckpointDir appends a unique child folder; share its parent.
        base = checkpoint.rstrip("/").rsplit("/", 1)[0] if checkpoint else None
    if not base and spark.sparkContext.master.partition("[")[0] == "local":
        # A single-machine session has no cluster folder; a private temporary
        # folder is shared by all of its executor threads.
        base = tempfile.mkdtemp(prefix="kestrel-shared-")
        spark.sparkContext.setCheckpointDir(base + "/rdd-checkpoints")
        spark.conf.set("kestrel.shared.dir", base)
        return base
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job outputs"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
