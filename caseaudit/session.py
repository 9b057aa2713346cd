"""Session helpers: a local session for development and the shared work folder for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "caseaudit") -> SparkSession:
    """A local session configured for the jobs (adaptive execution on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is created and set as
    the checkpoint folder; on a cluster the setting is required, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="caseaudit-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name for one job's published tables, under the checkpoint folder.

    The folder does not exist yet; the first write creates it.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/caseaudit/{purpose}-{uuid.uuid4().hex[:12]}"


def written_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint folder, and read back.

    Unlike a cached table it needs no release, and a lost executor costs no recomputation.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
