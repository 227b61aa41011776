"""Session settings and shared working folders.

Jobs run with the session time zone set to UTC: every month, window and ISO
timestamp the jobs produce is defined in UTC.

Intermediate tables that cut lineage, job outputs written by default and
streaming checkpoints live under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system path on a real cluster).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "reelspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # the state of a stream lies on disk, so that it may outgrow memory
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session's wall-clock functions (year, month, date_format) UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode an unset folder is created on the one machine. On a cluster
    it raises instead: a machine-local folder would not survive the loss of an
    executor, so the jobs do not invent one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # local mode runs on one machine, so a folder of this machine is shared by every task
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelspark-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    return "/".join([checkpoint_root(spark), "reelspark", *parts, uuid.uuid4().hex])


def output_dir_for(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """Where a job writes its tables: the given folder, else a fresh shared one."""
    return output_dir.rstrip("/") if output_dir else work_dir(spark, "out", job)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Cuts lineage with a written table (survives executor loss) and lets several
    later steps reuse one computation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
