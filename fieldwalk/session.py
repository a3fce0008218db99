"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "fieldwalk", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    UTC session time (days and timestamps are UTC), adaptive execution with
    skew-join splitting, and no web UI.  On a cluster leave ``master`` unset
    and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so the
    files survive the loss of an executor.  The folder must be set by whoever
    starts the session; jobs never invent a machine-local one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; start the session with a shared "
        "checkpoint folder (for example --conf spark.checkpoint.dir=hdfs:///...)")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint folder for one staged table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/fieldwalk-{label}-{uuid.uuid4().hex}"


def remove_work_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run staged at a ``work_path`` and no longer reads."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(name, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return the reloaded frame.

    Reliable checkpoints keep the data on shared storage, so a lost executor
    re-reads them instead of replaying the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame that is read by fewer tasks than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks, and
    work that multiplies its rows (pairing, per-column statistics) would stay
    in those tasks.  Frames already read by enough tasks are returned as they
    are, so at scale this adds nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
