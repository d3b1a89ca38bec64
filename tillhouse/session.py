"""Spark session settings and shared work folders.

The library never picks a machine-local folder on its own: jobs that write
intermediate tables put them under the session's ``spark.checkpoint.dir``,
which a cluster points at shared storage.  Only when the setting is missing,
as in a local test, does :func:`work_root` make one under the system temp
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session-level SQL settings the jobs rely on.  Adaptive execution coalesces
# small shuffle partitions and splits skewed join partitions (one product sits
# on about a tenth of all sale lines); UTC keeps timestamp text stable.  A master
# table of a few million rows goes whole to each executor, which costs less than
# moving and sorting every sale line to meet it.  Lines kept between the steps of
# a load are nearly all numbers without repeats: looking for a way to compress
# them takes longer than pricing them, and saves a tenth of their memory.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "tillhouse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the warehouse jobs (no web UI)."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` to an existing session.

    Adaptive and join settings are set only where unset.  The session time zone is
    pinned to UTC so staged times print the same everywhere; no computation
    depends on it (sale times are parsed and compared as wall-clock
    ``timestamp_ntz``, lateness is taken against UTC explicitly).
    """
    for key, value in SQL_SETTINGS.items():
        if key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint dir.

    A session on one machine may do without the setting and gets a fresh
    temporary folder.  On a cluster that would scatter the files, so there the
    setting is required.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillhouse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder name, unique to this run, under :func:`work_root`."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any storage that Spark reads."""
    hadoop_path, storage = _file_system(spark, path)
    return [status.getPath().getName() for status in storage.listStatus(hadoop_path)]


def storage_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Files, bytes and last change of a file or folder; differs after anything is added or replaced."""
    hadoop_path, storage = _file_system(spark, path)
    summary = storage.getContentSummary(hadoop_path)
    changed = storage.getFileStatus(hadoop_path).getModificationTime()
    return summary.getFileCount(), summary.getLength(), changed


def folder_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, storage = _file_system(spark, path)
    return storage.exists(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    hadoop_path, storage = _file_system(spark, path)
    storage.delete(hadoop_path, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
