"""Batch reporting and table-maintenance jobs that write to storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from connlens.operators import compaction, reports
from connlens.operators.compaction import stamp_now
from connlens.plans.archive_reports import archive
from connlens.streaming.sinks import CSV_WRITE
from connlens.streaming.storage import new_work_folder, stored

REPORT_FOLDERS = {"ip": "connections_by_ip", "agent": "connections_by_agent", "day": "connections_by_day"}
_REPORT_KEYS = {"ip": "ip", "agent": "browser", "day": "date"}


def check_report_root(archive_root: str, reports_root: str) -> None:
    """Reports get their own root: never inside the archive or a streaming sink."""
    a, r = archive_root.rstrip("/"), reports_root.rstrip("/")
    if r == a or r.startswith(a + "/") or a.startswith(r + "/"):
        raise ValueError("the reports root must not nest with the archive root")


def save_reports(counts: DataFrame, reports_root: str, stamp: str | None = None) -> str:
    """Write the ip, agent and day reports as headered CSV folders
    ``<report>_batch_<stamp>`` under one shared run stamp; returns the stamp.

    ``counts`` is the result of ``reports.report_counts``, already stored: the three
    writes each read it.
    """
    stamp = stamp or stamp_now()
    for report, folder in REPORT_FOLDERS.items():
        key = _REPORT_KEYS[report]
        rows = counts.filter(F.col("report") == report).select(
            F.col("key_value").alias(key), "connection_count"
        )
        if report == "day":
            rows = rows.orderBy(F.col(key).asc_nulls_first())
        else:
            rows = rows.orderBy(F.col("connection_count").desc(), F.col(key).asc_nulls_first())
        rows.write.mode("errorifexists").options(**CSV_WRITE).csv(f"{reports_root.rstrip('/')}/{folder}_batch_{stamp}")
    return stamp


def run_reports(spark: SparkSession, events: DataFrame, reports_root: str) -> DataFrame:
    """One run of the batch reporter over ``events`` (archive rows): returns the counts
    after writing them. The archive is counted once, into a table in the shared folder."""
    counts = stored(reports.report_counts(events.select("timestamp", "ip", "browser")), "counts")
    save_reports(counts, reports_root)
    return counts


def batch_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Total, per-ip, per-agent and per-day counts over the whole archive, saved as
    versioned CSV reports under a fresh reports root."""
    reports_root = f"{new_work_folder(spark, 'reports')}/data/reports"
    return run_reports(spark, archive(spark, root), reports_root)


ARCHIVE_COLUMNS = ["timestamp", "ip", "browser", "event_time"]
_PARTITIONED = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("ip", StringType()),
        StructField("browser", StringType()),
        StructField("event_time", StringType()),
        StructField("date", DateType()),
    ]
)


def partition_archive(archive_rows: DataFrame, path: str) -> None:
    """Write archive rows partitioned by the UTC date of their parsed wire time,
    replacing only the dates present."""
    dated = reports.with_parsed_time(archive_rows.select(*ARCHIVE_COLUMNS)).drop("parsed_time")
    compaction.write_partitioned_by_date(dated, path)


def compact_partitioned_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The archive written as a date-partitioned table, read back."""
    path = f"{new_work_folder(spark, 'by-date')}/raw_by_date"
    partition_archive(archive(spark, root), path)
    return spark.read.schema(_PARTITIONED).parquet(path).select(*ARCHIVE_COLUMNS, "date")
