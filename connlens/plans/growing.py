"""Jobs over an archive that keeps growing: reports and summaries that read only what is new, and a clustered copy.

State lies in folders of numbered versions (``batch_id=N``); readers take the newest complete
one, so a run that breaks off changes nothing and can be repeated.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connlens.operators import clustering, reports, sketches
from connlens.plans.archive_reports import archive
from connlens.plans.maintenance import save_reports
from connlens.sources import read_archive, read_table
from connlens.streaming.sinks import latest_snapshot_id, read_snapshot
from connlens.streaming.storage import exists, new_work_folder, rename

COUNTS = "report string, key_value string, connection_count long"
SPANS = "level int, span int, sketch binary"


def _write_version(df: DataFrame, folder: str) -> None:
    latest = latest_snapshot_id(df.sparkSession, folder)
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={0 if latest is None else latest + 1}")


def _added(*counts: DataFrame) -> DataFrame:
    both = counts[0]
    for more in counts[1:]:
        both = both.unionByName(more)
    return both.groupBy("report", "key_value").agg(F.sum("connection_count").alias("connection_count"))


def update_reports(spark: SparkSession, archive_root: str, state: str, reports_root: str, stamp: str | None = None) -> list[str]:
    """Report on the whole archive after reading only the files that no earlier run took in; returns these.

    ``state`` keeps the counts so far and the files that are in them, in one table, so no file
    counts twice. Archive files must stay as they were written.
    """
    held = read_snapshot(spark, state, COUNTS)
    rows = read_archive(spark, archive_root)
    # Rows name their file with one slash where the path has no host.
    listed = spark.createDataFrame([(re.sub("^([a-z0-9]+):///", r"\1:/", f),) for f in rows.inputFiles()], "key_value string")
    new = [r[0] for r in listed.join(held.where("report = 'file'"), "key_value", "left_anti").collect()]
    if new or latest_snapshot_id(spark, state) is None:
        # Spark leaves out all other files when it plans the scan.
        fresh = rows.where(F.col("_metadata.file_path").isin(new)) if new else rows.limit(0)
        counts = reports.report_counts(fresh.select("timestamp", "ip", "browser"))
        taken = spark.createDataFrame([("file", f, 1) for f in new], COUNTS)
        _write_version(_added(held, counts, taken), state)
    save_reports(read_snapshot(spark, state, COUNTS), reports_root, stamp)
    return new


def incremental_batch_reports(spark: SparkSession, root: str) -> DataFrame:
    """What each day's run of the incremental reports adds to every count, and the count after it.

    A day's run takes in the archive files written on that day.
    """
    lines = read_table(spark, root, "archive_lines")
    written = F.date_from_unix_date(F.floor(F.unix_micros(F.max("modification_time")) / 86_400_000_000).cast("int"))
    runs = lines.groupBy("path").agg(written.alias("run_date"))
    dated = reports.with_parsed_time(lines.select("path", "timestamp", "ip", "browser"))
    of = lambda report, key: F.struct(F.lit(report).alias("report"), key.cast("string").alias("key_value"))
    keys = F.array(of("total", F.lit(None)), of("ip", F.col("ip")), of("agent", F.col("browser")), of("day", F.date_format("date", "yyyy-MM-dd")))
    per_file = dated.select("path", F.inline(keys)).groupBy("path", "report", "key_value").agg(F.count(F.lit(1)).alias("n"))
    gained = per_file.join(runs, "path").groupBy("run_date", "report", "key_value").agg(F.sum("n").alias("new_connections"))
    so_far = Window.partitionBy("report", "key_value").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return gained.withColumn("connection_count", F.sum("new_connections").over(so_far))


def update_summaries(events: DataFrame, state: str) -> None:
    """Add the addresses of archive rows to the stored summaries; rows added twice change nothing.

    Earlier rows are not needed: their sketches are merged with those of the new rows. The
    summaries' size follows the number of dates.
    """
    new = sketches.span_sketches(reports.with_parsed_time(events.select("timestamp", "ip")), "ip")
    held = read_snapshot(events.sparkSession, state, SPANS)
    _write_version(sketches.merged_spans(held.unionByName(new)), state)


def distinct_ips_of_ranges(spark: SparkSession, state: str) -> DataFrame:
    """Estimated distinct addresses between any two dates that have some, from stored summaries alone."""
    spans = read_snapshot(spark, state, SPANS)
    dates = spans.where("level = 0").select(sketches.date_of_span(F.col("span")).alias("first_date"))
    onward = Window.orderBy("first_date").rowsBetween(0, Window.unboundedFollowing)
    ranges = dates.withColumn("later", F.collect_list("first_date").over(onward)).select("first_date", F.explode("later").alias("last_date"))
    found = sketches.range_estimates(ranges, spans)
    return found.withColumnRenamed("estimated_distinct", "estimated_distinct_ips")


def approx_distinct_ips_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct addresses of the archive between any two of its dates."""
    state = new_work_folder(spark, "summaries")
    update_summaries(archive(spark, root), state)
    return distinct_ips_of_ranges(spark, state)


def cluster(rows: DataFrame, target: str, files: int = 64) -> DataFrame:
    """Write archive rows to ``files`` files under ``target`` so that lookups by time or address open few of them.

    The copy is compared with the source before it gets its name, so readers never see a
    partial one.
    """
    spark = rows.sparkSession
    if exists(spark, target):
        raise ValueError(f"{target} exists; a clustered archive gets a folder of its own")
    staging = f"{target}_tmp"
    placed = clustering.clustered(rows, "ip", "event_time", files)
    placed.repartition(files, "file_no").sortWithinPartitions("file_no", "event_time").write.partitionBy("file_no").parquet(staging)
    schema = placed.schema
    if clustering.content(spark.read.schema(schema).parquet(staging).drop("file_no")) != clustering.content(rows):
        raise RuntimeError(f"{staging} does not hold the same rows as its source")
    if not rename(spark, staging, target):
        raise RuntimeError(f"could not move {staging} to {target}")
    return spark.read.schema(schema).parquet(target)


def cluster_archive(spark: SparkSession, root: str) -> DataFrame:
    """The raw archive rewritten to 64 files, with the file of each row."""
    rows = archive(spark, root).select("timestamp", "ip", "browser", "event_time")
    return cluster(rows, f"{new_work_folder(spark, 'clustered')}/raw")
