"""Batch readers.

A data root is a folder holding one Parquet table per name (``<root>/<name>.parquet``):
the message topics as landed records, the archive, the storage listing and the text of
the sink files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.schemas import ARCHIVE


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One named table of a data root."""
    return spark.read.parquet(table_path(root, name))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The raw archive as written by the archive sink: headered CSV folders.

    The schema is explicit, so a folder without data files gives an empty table instead
    of a schema-inference error, and headers are never counted as rows.
    """
    return (
        spark.read.schema(ARCHIVE)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw archive with each row's ``path``, ``line_no`` and the file's ``modification_time``.

    Rows of a file are numbered without gaps in their order, not from any set number; a file
    is read by one task.
    """
    rows = read_archive(spark, path)
    return rows.select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        *rows.columns,
    )


def list_files(spark: SparkSession, path: str, chunk: int = 100_000) -> DataFrame:
    """Listing of every file under ``path`` as (path, length, modification_time),
    hidden and marker files (``_SUCCESS``, ``_spark_metadata/``, ``.crc``) included.

    The listing walks the Hadoop FileSystem and reads metadata only. For very large
    storage areas, pass the storage system's inventory table to the analyses instead.
    """
    import datetime as dt

    from connlens.schemas import FILE_LISTING

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    frames, batch = [], []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        batch.append(
            (
                status.getPath().toString(),
                int(status.getLen()),
                dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc),
            )
        )
        if len(batch) >= chunk:
            frames.append(spark.createDataFrame(batch, FILE_LISTING))
            batch = []
    frames.append(spark.createDataFrame(batch, FILE_LISTING))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
