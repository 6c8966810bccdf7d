"""Streaming sinks.

* ``append_sink``: file sink in append mode (JSON lines, CSV or Parquet). Spark's
  commit manifest (``_spark_metadata``) makes each batch visible atomically, and readers
  of the folder see committed files only.
* ``snapshot_sink``: a whole result table replaced every batch, for complete-mode
  running totals. A transactional (Delta) table where the connector is installed,
  otherwise one complete folder per batch id (``batch_id=N`` with ``_SUCCESS``), of
  which readers take the newest complete one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from connlens.streaming import storage

# CSV options that keep text exact on a round trip: doubled-quote escaping, no
# trimming, microsecond times.
CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

FORMATS = ("json", "csv", "parquet")


def _trigger(writer, trigger: dict | None):
    if trigger is None:
        return writer
    return writer.trigger(**trigger)


def append_sink(
    df: DataFrame,
    path: str,
    fmt: str = "json",
    checkpoint: str | None = None,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = (),
    query_name: str | None = None,
) -> StreamingQuery:
    """Start an append-mode file sink at ``path`` with its checkpoint at
    ``<path>_checkpoint`` unless given."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported sink format {fmt!r}; use one of {FORMATS}")
    writer = (
        df.writeStream.outputMode("append")
        .format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint or f"{path}_checkpoint")
    )
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def delta_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("io.delta.tables.DeltaTable")
        return True
    except Exception:
        return False


_BATCH = re.compile(r"^batch_id=(\d+)$")


def snapshot_writer(spark: SparkSession, path: str, fmt: str = "parquet", keep: int = 3):
    """``foreachBatch`` function writing each batch as ``<path>/batch_id=N``.

    A batch id whose snapshot is already complete is skipped, so a replayed batch gives
    the same snapshot and no duplicates. Snapshots older than the newest ``keep`` that
    this writer wrote itself are removed.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch_id={batch_id}"
        if storage.exists(spark, f"{target}/_SUCCESS"):
            return
        batch.write.mode("overwrite").format(fmt).save(target)
        written.append(batch_id)
        while len(written) > keep:
            storage.delete(spark, f"{path}/batch_id={written.pop(0)}")

    return write


def snapshot_sink(
    df: DataFrame,
    path: str,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a complete-mode query whose whole result replaces the table each batch.

    A new checkpoint numbers its batches from 0 again, so it is refused where complete
    snapshots already lie: readers would keep the older ones.
    """
    spark = df.sparkSession
    checkpoint = checkpoint or f"{path}_checkpoint"
    if fmt != "delta" and not storage.list_names(spark, f"{checkpoint}/offsets") and latest_snapshot_id(spark, path) is not None:
        raise ValueError(f"{path} holds snapshots of another checkpoint; use its checkpoint or a new folder")
    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if fmt == "delta":
        if not delta_available(spark):
            raise RuntimeError("the Delta connector is not installed; use fmt='parquet'")
        writer = writer.format("delta").option("path", path)
    else:
        writer = writer.foreachBatch(snapshot_writer(spark, path, fmt))
    return _trigger(writer, trigger).start()


def latest_snapshot_id(spark: SparkSession, path: str) -> int | None:
    """Newest complete snapshot id under ``path``, or None."""
    ids = []
    for name in storage.list_names(spark, path):
        m = _BATCH.match(name)
        if m and storage.exists(spark, f"{path}/{name}/_SUCCESS"):
            ids.append(int(m.group(1)))
    return max(ids) if ids else None


def read_snapshot(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """The table readers should see: the newest complete snapshot (or the Delta table)."""
    if fmt == "delta":
        return spark.read.format("delta").load(path)
    latest = latest_snapshot_id(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(f"{path}/batch_id={latest}")


def read_committed(spark: SparkSession, path: str, schema, fmt: str = "json") -> DataFrame:
    """The committed rows of an append sink folder (its manifest decides)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_WRITE).option("multiLine", "true")
    return reader.load(path)
