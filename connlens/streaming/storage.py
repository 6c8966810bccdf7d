"""Small file-system helpers over the Hadoop FileSystem API of the session.

They touch metadata only (exists, list, rename, delete) and work on any Hadoop file
system: local disk, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    return bool(fs.rename(src, dst))


def delete(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively; callers pass only paths they created themselves."""
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, True))


def write_marker(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` (or the
    context's checkpoint directory), also made the context's checkpoint directory so
    ``DataFrame.checkpoint`` writes there.

    On a cluster an unset folder is an error: a machine-local folder would not be seen
    by other executors. In local mode the machine is the whole cluster, so a fresh
    temporary folder is used when none is set.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        folder = tempfile.mkdtemp(prefix="connlens-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/connlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Later steps read the table instead of repeating the work that made it, also after
    executors are lost.
    """
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
