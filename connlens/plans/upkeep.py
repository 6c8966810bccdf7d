"""Jobs that put stored data right: the raw archive, the metric log and the storage area.

Each reads what is there and writes to folders of its own or appends; none changes or removes
files that it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.operators import compaction, corrections, decode, storage
from connlens.plans.archive_reports import archive
from connlens.plans.decoding import csv_messages
from connlens.sources import read_table
from connlens.streaming.jobs import FINALISED_FOLDERS
from connlens.streaming.sinks import CSV_WRITE
from connlens.streaming.storage import exists, new_work_folder, stored

_EVENT = ["timestamp", "ip", "browser", "event_time"]


def backfill(messages: DataFrame, archived: DataFrame, folder: str) -> DataFrame:
    """Append the events of CSV topic records that the archive lacks to ``folder``, and return them.

    ``archived`` holds all archive rows, those in ``folder`` included. So a run repeated after a
    failure finds what the first one appended and adds only the rest. ``folder`` must not be a
    streaming sink's, whose readers see only files that its manifest lists.
    """
    spark = messages.sparkSession
    if exists(spark, f"{folder}/_spark_metadata"):
        raise ValueError(f"{folder} is a streaming sink folder, where readers would not see appended files")
    events = decode.decode_csv(messages.withColumnRenamed("timestamp", "arrival"), keep=["arrival"])
    missing = stored(corrections.missing_events(events, archived).drop("arrival"), "missing")
    missing.select(*_EVENT).write.mode("append").options(**CSV_WRITE).csv(folder)
    return missing


def backfill_archive(spark: SparkSession, root: str) -> DataFrame:
    """Events of the CSV topic that the raw archive lacks, appended to a new archive folder."""
    return backfill(csv_messages(spark, root), archive(spark, root), f"{new_work_folder(spark, 'backfill')}/raw")


def correct_metrics(messages: DataFrame, streamed: DataFrame, target: str) -> DataFrame:
    """Recount the finalised metrics of CSV topic records and write them to folders under ``target``.

    ``streamed`` holds the counts that the stream stored, as ``(metric, window_start, key_value,
    connection_count)``. Returns those that are wrong, also written to ``<target>/corrections``.
    """
    recount = stored(corrections.finalised_counts(decode.decode_csv(messages, outputs=("ip", "browser", "event_time"))), "metrics")
    for metric, folder in FINALISED_FOLDERS.items():
        start, key = {"ip": ("window_start", "ip"), "agent": ("window_start", "browser"), "day": ("date", None)}[metric]
        keys = [F.col("window_start").alias(start)] + ([F.col("key_value").alias(key)] if key else [])
        recount.where(F.col("metric") == metric).select(*keys, "connection_count").write.json(f"{target}/{folder}")
    found = corrections.count_corrections(streamed, recount)
    found.write.parquet(f"{target}/corrections")
    return messages.sparkSession.read.schema(found.schema).parquet(f"{target}/corrections")


def correct_stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stored metric counts that late or lost messages left wrong, with what they should be."""
    committed = storage.committed_lines(read_table(spark, root, "storage_files"), read_table(spark, root, "sink_lines"))
    streamed = corrections.stored_counts(storage.typed_metric_rows(committed), FINALISED_FOLDERS)
    return correct_metrics(csv_messages(spark, root), streamed, new_work_folder(spark, "corrected"))


def repair(lines: DataFrame, target: str) -> DataFrame:
    """Write archive lines without repeated stretches to ``target``, partitioned by date, and read them back."""
    if exists(lines.sparkSession, target):
        raise ValueError(f"{target} exists; a repaired archive gets a folder of its own")
    repaired = corrections.repaired_archive(lines)
    compaction.write_partitioned_by_date(repaired, target)
    return lines.sparkSession.read.schema(repaired.schema).parquet(target)


def repair_archive(spark: SparkSession, root: str) -> DataFrame:
    """The raw archive with each connection once and each agent in one spelling."""
    return repair(read_table(spark, root, "archive_lines"), f"{new_work_folder(spark, 'repaired')}/raw_by_date")


def clean_storage(spark: SparkSession, root: str) -> DataFrame:
    """Files of the storage area that can be deleted, and why; deleting them is left to the operator."""
    return storage.removable_files(read_table(spark, root, "storage_files"), read_table(spark, root, "sink_lines"))
