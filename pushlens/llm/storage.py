"""Intermediate tables in the folder that every executor can reach."""

from __future__ import annotations

import tempfile
import time
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Where `stored` wrote each table.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir; a temporary one is set only where none is named."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="pushlens-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under the shared folder; Spark removes what is written there when the application ends."""
    folder = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{folder}/rows"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written as Parquet and read again: computed once, and safe from lost executors."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    rows = df.sparkSession.read.schema(df.schema).parquet(folder)
    _FOLDERS[rows] = folder
    return rows


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that `stored` wrote in this run, once nothing reads them any more."""
    for rows in tables:
        spark = rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(rows))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished jobs now, for use between steps that shuffle about as much as their input.

    Spark deletes them once the JVM has collected a job's plan. Left to itself that may take so long that the files of all
    steps lie on disk together. Some of a plan's parts are held by others and go with a later collection only.
    """
    for _ in range(3):
        spark._jvm.System.gc()
        time.sleep(0.1)
