"""The streaming jobs: one decoded message stream fanned out to several sinks.

Each job takes a stream of topic records (Kafka, or landed records through
``file_message_stream``), the wire format, output paths and the sink format, starts
its queries and returns them as a ``QueryGroup``. Every query has its own checkpoint,
at ``<output>_checkpoint``, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.operators import decode, windows
from connlens.operators.events import first_seen
from connlens.operators.sketches import HLL_LG_K
from connlens.schemas import EVENT_COLUMNS
from connlens.streaming import storage
from connlens.streaming.group import QueryGroup
from connlens.streaming.sinks import append_sink, snapshot_sink

# Output folder names under a job's root, in the storage area's standard layout.
FINALISED_FOLDERS = {"ip": "connections_by_ip", "agent": "connections_by_agent", "day": "connections_by_day"}
RUNNING_FOLDERS = {"ip_5min": "ip_counts", "agent_5min": "agent_counts", "day": "daily_counts"}


def decoded(messages: DataFrame, wire: str) -> DataFrame:
    """Events of a record stream in the given wire format ('csv' or 'json')."""
    if wire == "csv":
        events = decode.decode_csv(messages)
    elif wire == "json":
        events = decode.decode_json(messages)
    else:
        raise ValueError(f"unknown wire format {wire!r}")
    return events.select(*EVENT_COLUMNS)


def finalised_metrics(
    messages: DataFrame,
    archive_path: str,
    metrics_root: str,
    wire: str = "csv",
    sink_format: str = "json",
    trigger: dict | None = None,
) -> QueryGroup:
    """Raw archive plus per-minute IP and agent counts and daily totals.

    The archive keeps every decoded event, late ones included, as headered CSV. The
    metrics are watermarked (1 minute, 1 minute, 1 day) and appended once final.
    """
    events = decoded(messages, wire)
    root = metrics_root.rstrip("/")
    specs = {"ip": windows.MINUTE_BY_IP, "agent": windows.MINUTE_BY_AGENT, "day": windows.DAILY_FINALISED}
    queries = {"archive": append_sink(events, archive_path, "csv", trigger=trigger)}
    for metric, spec in specs.items():
        path = f"{root}/{FINALISED_FOLDERS[metric]}"
        queries[metric] = append_sink(windows.windowed_counts(events, spec), path, sink_format, trigger=trigger)
    return QueryGroup(queries)


def running_metrics(
    messages: DataFrame, root: str, wire: str = "json", table_format: str = "parquet", trigger: dict | None = None
) -> QueryGroup:
    """Running 5-minute IP and agent counts and daily totals, each a table replaced
    whole every batch. No watermark: every window is kept and late rows still count."""
    events = decoded(messages, wire)
    specs = {
        "ip_5min": windows.RUNNING_5MIN_BY_IP,
        "agent_5min": windows.RUNNING_5MIN_BY_AGENT,
        "day": windows.RUNNING_DAILY,
    }
    base = root.rstrip("/")
    return QueryGroup(
        {
            metric: snapshot_sink(
                windows.windowed_counts(events, spec), f"{base}/{RUNNING_FOLDERS[metric]}", fmt=table_format, trigger=trigger
            )
            for metric, spec in specs.items()
        }
    )


def hourly_ip(messages: DataFrame, output: str, wire: str = "json", trigger: dict | None = None) -> QueryGroup:
    """Running hourly count per address, written as a Parquet snapshot each batch."""
    events = decoded(messages, wire).select("ip", "event_time")
    counts = windows.windowed_counts(events, windows.RUNNING_HOURLY_BY_IP)
    return QueryGroup({"hourly_ip": snapshot_sink(counts, output, fmt="parquet", trigger=trigger)})


def single_window(
    messages: DataFrame, spec: windows.WindowSpec, output: str, wire: str, sink_format: str = "json", trigger: dict | None = None
) -> QueryGroup:
    """One window metric on its own: appended when ``spec`` has a lateness, else a
    snapshot table."""
    counts = windows.windowed_counts(decoded(messages, wire), spec)
    if spec.lateness is None:
        return QueryGroup({"metric": snapshot_sink(counts, output, fmt="parquet", trigger=trigger)})
    return QueryGroup({"metric": append_sink(counts, output, sink_format, trigger=trigger)})


def archive_events(messages: DataFrame, archive_path: str, wire: str = "csv", trigger: dict | None = None) -> QueryGroup:
    """Append every decoded event to the raw archive as headered CSV."""
    return QueryGroup({"archive": append_sink(decoded(messages, wire), archive_path, "csv", trigger=trigger)})


def distinct_ips_hourly(
    messages: DataFrame, output: str, wire: str = "csv", lateness: str = "10 minutes", trigger: dict | None = None
) -> QueryGroup:
    """HLL estimate of distinct addresses per event-time hour, appended once final."""
    events = decoded(messages, wire).filter(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
    estimates = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("window"))
        .agg(F.hll_sketch_agg("ip", HLL_LG_K).alias("sketch"))
        .select(
            F.col("window.start").alias("window_start"),
            F.hll_sketch_estimate("sketch").cast("double").alias("estimated_distinct_ips"),
        )
    )
    return QueryGroup({"distinct_ips": append_sink(estimates, output, "parquet", trigger=trigger)})


def ip_sessions_stream(
    messages: DataFrame, output: str, wire: str = "csv", gap: str = "30 minutes", lateness: str = "30 minutes",
    sink_format: str = "parquet", trigger: dict | None = None,
) -> QueryGroup:
    """Sessions per address, appended once final: a session closes after ``gap`` of
    silence and is emitted when the watermark (latest event time minus ``lateness``)
    passes its end, so its state is then freed."""
    events = decoded(messages, wire).filter(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
    sessions = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.col("ip"), F.session_window(F.col("event_time"), gap).alias("session"))
        .agg(F.count(F.lit(1)).alias("connection_count"))
        .select(
            "ip",
            F.col("session.start").alias("session_start"),
            F.col("session.end").alias("session_end"),
            "connection_count",
        )
    )
    return QueryGroup({"sessions": append_sink(sessions, output, sink_format, trigger=trigger)})


def first_seen_stream(
    messages: DataFrame, seen_path: str, checkpoint: str, wire: str = "csv", trigger: dict | None = None
) -> QueryGroup:
    """First connection of every address, emitted once and never again after a restart.

    Each micro-batch takes its earliest event per address (least event time, then
    broker time, partition, offset) and appends only addresses absent from the table
    already written at ``seen_path`` (an anti-join), so a replayed batch adds nothing.
    An address's row is its first batch's earliest event; rows arriving later with an
    earlier time do not change it.
    """
    spark = messages.sparkSession
    schema = "ip string, first_seen timestamp, first_partition int, first_offset bigint"

    def append_new(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and not storage.exists(spark, seen_path):
            spark.createDataFrame([], schema).write.mode("append").parquet(seen_path)
        events = decode.decode_csv(batch, keep=["arrival"]) if wire == "csv" else decode.decode_json(batch, keep=["arrival"])
        earliest = first_seen(events)
        seen = spark.read.schema(schema).parquet(seen_path).select("ip")
        earliest.join(seen, "ip", "left_anti").write.mode("append").parquet(seen_path)

    renamed = messages.withColumnRenamed("timestamp", "arrival")
    query = renamed.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
    if trigger is not None:
        query = query.trigger(**trigger)
    return QueryGroup({"first_seen": query.start()})

