"""Traffic, quality and lateness jobs over the decoded message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.functions import utc_date
from connlens.operators import decode, events, payloads, reports, sketches, visitors, windows
from connlens.plans.archive_reports import archive
from connlens.sources import read_table
from connlens.plans.decoding import (
    CSV_TOPIC,
    JSON_TOPIC,
    csv_events_with_arrival,
    csv_messages,
    message_events,
    wire_events,
)

# The span of the landed topics, for the minute grid of the anomaly report.
ANOMALY_SPAN = ("2026-03-02 00:00:00", "2026-03-16 00:00:00")


def decode_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    return events.decode_quality_hourly(message_events(spark, root))


def invalid_ip_values(spark: SparkSession, root: str) -> DataFrame:
    return events.invalid_ip_values(wire_events(spark, root, ("ip",)))


def _both_topics(spark: SparkSession, root: str) -> DataFrame:
    """Both topics' records as landed."""
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    return read_table(spark, root, CSV_TOPIC).select(*cols).unionByName(read_table(spark, root, JSON_TOPIC).select(*cols))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.duplicate_payloads(_both_topics(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return events.offset_gaps(_both_topics(spark, root))


def lateness_profile_hourly(spark: SparkSession, root: str) -> DataFrame:
    return events.lateness_profile_hourly(message_events(spark, root))


def late_arrivals_minute(spark: SparkSession, root: str) -> DataFrame:
    """CSV messages that arrive after the one-minute watermark passed their window."""
    arrivals = csv_messages(spark, root).select(F.col("timestamp").alias("arrival"))
    return events.late_arrivals(csv_events_with_arrival(spark, root), arrivals)


def dedupe_retried_messages(spark: SparkSession, root: str) -> DataFrame:
    """CSV messages without producer retries, decoded."""
    messages = csv_messages(spark, root).select("topic", "partition", "offset", "timestamp", "value")
    return decode.decode_csv(payloads.dedupe_retries(messages))


def ip_sessions(spark: SparkSession, root: str) -> DataFrame:
    return windows.sessions(wire_events(spark, root, ("ip", "event_time"), ("csv",)))


def peak_open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The most client sessions open at the same time on each date."""
    return visitors.peak_open_sessions(ip_sessions(spark, root))


def new_ip_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return events.first_seen(csv_events_with_arrival(spark, root))


def sliding_10min_by_ip(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_counts(wire_events(spark, root, ("ip", "event_time"), ("csv",)), "10 minutes", "1 minute", "ip")


def distinct_agents_per_ip(spark: SparkSession, root: str) -> DataFrame:
    return events.distinct_agents_per_ip(wire_events(spark, root, ("ip", "browser")))


def archive_stream_reconcile(spark: SparkSession, root: str) -> DataFrame:
    archive_days = reports.with_parsed_time(archive(spark, root).select("timestamp")).select("date")
    stream_days = wire_events(spark, root, ("event_time",), ("csv",)).select(utc_date(F.col("event_time")).alias("date"))
    return events.daily_reconcile(archive_days, stream_days)


def agent_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    return events.agent_share_by_day(wire_events(spark, root, ("browser", "event_time"), ("csv",)))


def hourly_connections_by_wire(spark: SparkSession, root: str) -> DataFrame:
    return events.hourly_by_wire(wire_events(spark, root, ("event_time",)))


def volume_anomaly_minutes(spark: SparkSession, root: str) -> DataFrame:
    start, end = ANOMALY_SPAN
    return events.volume_anomalies(wire_events(spark, root, ("event_time",), ("csv",)), start, end)


def rate_limit_alerts(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    return events.rate_limit_alerts(wire_events(spark, root, ("ip", "event_time"), ("csv",)), threshold)


def approx_distinct_ips_per_day(spark: SparkSession, root: str) -> DataFrame:
    timed = wire_events(spark, root, ("ip", "event_time")).filter(F.col("event_time").isNotNull() & F.col("ip").isNotNull())
    dated = timed.select(utc_date(F.col("event_time")).alias("date"), "ip")
    return sketches.approx_distinct(dated, ["date"], "ip", "estimated_distinct_ips")


def approx_heavy_hitter_ips(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitters(wire_events(spark, root, ("ip",)).select("ip"), "ip")


def approx_top_agents(spark: SparkSession, root: str) -> DataFrame:
    return sketches.top_items(wire_events(spark, root, ("browser",)).select("browser"), "browser", k=20)
