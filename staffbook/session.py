"""Session settings and scratch folders.

Jobs that must write intermediate folders (report folders that are read
back, stored tables, stream checkpoints) put them under the session's
checkpoint directory, which on a cluster is a shared, fault-tolerant folder.
It is read from the session, never chosen here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for local runs; on a cluster these come from the deployment.
LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "staffbook") -> SparkSession:
    """A local session with adaptive execution and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises if none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for scratch data")
    return found


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/staffbook-{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df to a new scratch folder and read it back.

    What follows then sees one fixed set of rows, however often it reads them and
    whichever executors are lost meanwhile.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, folder: str):
    """A folder's path and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    path, system = file_system(spark, folder)
    system.delete(path, True)
