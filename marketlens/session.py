"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution is on so that small dimension sides are broadcast only after
    their real size is known, skewed shuffle partitions are split and tiny shuffle
    partitions are coalesced. The web UI is off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local session without either gets a fresh temporary folder; a cluster session
    without a shared folder is an error, since a machine-local folder would be lost
    with its executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if conf_dir:
        return conf_dir.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="marketlens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one run of a job."""
    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    For results that are read several times: later jobs read the files, also after executors were
    lost, and no executor memory stays occupied.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder, using the shared work folder."""
    try:
        if spark.sparkContext.getCheckpointDir():
            return
    except Exception:
        return
    spark.sparkContext.setCheckpointDir(work_dir(spark))
