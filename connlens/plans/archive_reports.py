"""Batch reports over the raw archive (the ``archive_rows`` table of a data root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.operators import reports, sketches, visitors
from connlens.sources import read_table

ARCHIVE_TABLE = "archive_rows"


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARCHIVE_TABLE)


def total_connections(spark: SparkSession, root: str) -> DataFrame:
    """All archive rows, repeats and rows with null fields included."""
    return reports.total_connections(archive(spark, root))


def connections_by_ip(spark: SparkSession, root: str) -> DataFrame:
    """Connections per address as stored, busiest first."""
    return reports.connections_by(archive(spark, root).select("ip"), "ip")


def connections_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Connections per agent string as stored (quotes included), busiest first."""
    return reports.connections_by(archive(spark, root).select("browser"), "browser")


def connections_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Connections per UTC date of the parsed wire time, in date order."""
    return reports.connections_by_day(archive(spark, root).select("timestamp"))


def connections_by_day_and_ip(spark: SparkSession, root: str) -> DataFrame:
    return reports.connections_by_day_and(archive(spark, root).select("timestamp", "ip"), "ip")


def connections_by_day_and_agent(spark: SparkSession, root: str) -> DataFrame:
    return reports.connections_by_day_and(archive(spark, root).select("timestamp", "browser"), "browser")


def top_ips_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest addresses of each date."""
    return reports.top_ips_per_day(archive(spark, root).select("timestamp", "ip"))


def ip_subnet_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.ip_subnet_counts(archive(spark, root).select("ip"))


def agent_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.agent_product_counts(archive(spark, root).select("browser"))


def distinct_ips_per_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_ips_per_day(archive(spark, root).select("timestamp", "ip"))


def ip_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.ip_activity_span(archive(spark, root).select("timestamp", "ip"))


def busiest_minute_per_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_minute_per_day(archive(spark, root).select("timestamp"))


def ip_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.ip_day_rollup(archive(spark, root).select("timestamp", "ip"))


def approx_ip_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate q50/q90/q99 of per-address daily counts, per date."""
    counts = reports.connections_by_day_and(archive(spark, root).select("timestamp", "ip"), "ip")
    counts = counts.filter(F.col("date").isNotNull() & F.col("ip").isNotNull())
    return sketches.count_quantiles(counts, "date", "connection_count")


def agent_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Legacy-quoted and plain spellings of each agent in the archive."""
    return reports.agent_spellings(archive(spark, root).select("browser"))


def archive_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate rows of the archive with their copy counts."""
    return reports.duplicate_rows(archive(spark, root))


def weekly_active_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct addresses of the seven days up to each date."""
    return visitors.active_in_span(reports.with_parsed_time(archive(spark, root).select("timestamp", "ip")))


def ip_return_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Addresses by the date they were first seen and how many days later they connect again."""
    return visitors.return_cohorts(reports.with_parsed_time(archive(spark, root).select("timestamp", "ip")))


def archive_duplicate_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of archive lines that restarted writers wrote again."""
    return visitors.duplicate_stretches(read_table(spark, root, "archive_lines"), read_table(spark, root, "writer_starts"))
