"""Batch connection reports over the whole raw archive.

Every report is a count of rows, so repeated rows count each time and a null key is a
group of its own. Aggregations run as partial (map-side) then final hash aggregates,
so a hot key such as a scanner address is pre-combined before the shuffle. Sorts run on
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connlens.functions import (
    ipv4_subnet24,
    is_plain_ipv4,
    parse_event_time,
    strip_legacy_quotes,
    utc_date,
    utc_minute,
)
from connlens.operators.fences import settled


def with_parsed_time(archive: DataFrame) -> DataFrame:
    """Archive rows plus ``parsed_time`` (the wire time text under the event-time rule)
    and its UTC ``date``; the stored event_time column is not trusted."""
    parsed = parse_event_time(F.col("timestamp"))
    return archive.withColumn("parsed_time", parsed).withColumn("date", utc_date(F.col("parsed_time")))


def total_connections(archive: DataFrame) -> DataFrame:
    """One row: the number of archive rows (0 for an empty archive)."""
    return archive.agg(F.count(F.lit(1)).alias("connection_count"))


def _busiest_first(counts: DataFrame, key: str) -> DataFrame:
    return counts.orderBy(F.col("connection_count").desc(), F.col(key).asc_nulls_first())


def connections_by(archive: DataFrame, key: str) -> DataFrame:
    """Connections per distinct value of ``key`` as stored, busiest first, ties by key."""
    counts = archive.groupBy(key).agg(F.count(F.lit(1)).alias("connection_count"))
    return _busiest_first(counts, key)


def connections_by_day(archive: DataFrame) -> DataFrame:
    """Connections per UTC date of the parsed wire time, null date first."""
    dated = with_parsed_time(archive)
    counts = dated.groupBy("date").agg(F.count(F.lit(1)).alias("connection_count"))
    return counts.orderBy(F.col("date").asc_nulls_first())


def connections_by_day_and(archive: DataFrame, key: str) -> DataFrame:
    """Connections per (date, key); null date and null key are values of their own."""
    dated = with_parsed_time(archive)
    return dated.groupBy("date", key).agg(F.count(F.lit(1)).alias("connection_count"))


def top_k_per_group(
    rows: DataFrame, group: list[str], order: list, k: int, spread: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their 1-based ``rank``.

    Two stages keep a large group from landing in one task: rows are first ranked
    inside (group, hash bucket) slices, which keeps at most ``k`` per slice, and only
    those candidates are ranked per group.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    bucket = F.abs(F.xxhash64(*[F.col(c) for c in rows.columns])) % spread
    sliced = Window.partitionBy(*group, "_slice").orderBy(*order_cols)
    candidates = (
        rows.withColumn("_slice", bucket)
        .withColumn("_r", F.row_number().over(sliced))
        .filter(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    ranked = Window.partitionBy(*group).orderBy(*order_cols)
    return candidates.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def top_ips_per_day(archive: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest addresses of each date, ties by address."""
    counts = connections_by_day_and(archive, "ip").filter(
        F.col("date").isNotNull() & F.col("ip").isNotNull()
    )
    top = top_k_per_group(
        counts, ["date"], [F.col("connection_count").desc(), F.col("ip").asc()], k
    )
    return top.select("date", F.col("rank").cast("int"), "ip", "connection_count")


def ip_subnet_counts(archive: DataFrame) -> DataFrame:
    """Connections and distinct valid addresses per /24 network."""
    valid = archive.filter(is_plain_ipv4(F.col("ip")))
    per_ip = valid.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy(ipv4_subnet24(F.col("ip")).alias("subnet")).agg(
        F.sum("n").alias("connection_count"), F.count(F.lit(1)).alias("distinct_ips")
    )


def agent_product(browser):
    """Product name of an agent: the text before the first '/', after undoing legacy
    quoting; null for a null or empty agent."""
    agent = strip_legacy_quotes(browser)
    product = F.substring_index(agent, "/", 1)
    return F.when(agent.isNotNull() & (agent != ""), product), agent


def agent_product_counts(archive: DataFrame) -> DataFrame:
    """Connections and distinct (unquoted) agents per product name."""
    product, agent = agent_product(F.col("browser"))
    per_agent = archive.groupBy(product.alias("product"), agent.alias("agent")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_agent.groupBy("product").agg(
        F.sum("n").alias("connection_count"), F.count("agent").alias("distinct_agents")
    )


def distinct_ips_per_day(archive: DataFrame) -> DataFrame:
    """Exact distinct non-null addresses and all connections per date.

    Distinct counting is a two-level aggregation on (date, ip) then date, so it
    shuffles pre-combined pairs, not rows.
    """
    per_pair = connections_by_day_and(archive, "ip")
    return per_pair.groupBy("date").agg(
        F.count("ip").alias("distinct_ips"), F.sum("connection_count").alias("connection_count")
    )


def ip_activity_span(archive: DataFrame) -> DataFrame:
    """First and last parsed time, active days and connections per non-null address."""
    dated = with_parsed_time(archive).filter(F.col("ip").isNotNull())
    per_day = dated.groupBy("ip", "date").agg(
        F.min("parsed_time").alias("first_seen"),
        F.max("parsed_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_day.groupBy("ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("date").cast("int").alias("active_days"),
        F.sum("n").alias("connection_count"),
    )


def busiest_minute_per_day(archive: DataFrame) -> DataFrame:
    """Each date's minute with the most connections, the earliest one on ties.

    The arg-max is a hash aggregate over (count, -minute) pairs, so no group is sorted.
    """
    dated = with_parsed_time(archive).filter(F.col("parsed_time").isNotNull())
    per_minute = dated.groupBy("date", utc_minute(F.col("parsed_time")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("connection_count")
    )
    best = per_minute.groupBy("date").agg(
        F.max(
            F.struct(
                F.col("connection_count"),
                (-F.unix_micros("minute_start")).alias("neg_minute"),
                F.col("minute_start"),
            )
        ).alias("best")
    )
    return best.select(
        "date",
        F.col("best.minute_start").alias("minute_start"),
        F.col("best.connection_count").alias("connection_count"),
    )


def ip_day_rollup(archive: DataFrame) -> DataFrame:
    """(date, ip), date and overall counts in one result.

    One ROLLUP pass computes all three levels; ``grouping_id`` tells a rolled-up row
    from a null address. The overall row is joined onto a one-row frame so an empty
    archive still reports 0.
    """
    dated = with_parsed_time(archive)
    rolled = settled(
        dated.rollup("date", "ip").agg(F.count(F.lit(1)).alias("connection_count"), F.grouping_id().alias("gid"))
    )
    detail = rolled.filter(F.col("gid") < 3).select(
        F.when(F.col("gid") == 0, "date_ip").otherwise("date").alias("level"),
        "date",
        "ip",
        "connection_count",
    )
    overall = rolled.filter(F.col("gid") == 3).select(F.lit(1).alias("_one"), "connection_count")
    one = archive.sparkSession.range(1).select(F.lit(1).alias("_one"))
    all_row = one.join(overall, "_one", "left").select(
        F.lit("all").alias("level"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("ip"),
        F.coalesce(F.col("connection_count"), F.lit(0)).cast("bigint").alias("connection_count"),
    )
    return detail.unionByName(all_row)


def report_counts(archive: DataFrame) -> DataFrame:
    """Total, per-ip, per-agent and per-day counts from one GROUPING SETS pass.

    Rows are (report, key_value, connection_count) with the day as 'yyyy-MM-dd'. The
    total row comes from a one-row frame, so an empty archive gives exactly the total 0.
    """
    dated = with_parsed_time(archive).withColumn("day", F.date_format("date", "yyyy-MM-dd"))
    grouped = settled(
        dated.groupingSets([["ip"], ["browser"], ["day"], []], "ip", "browser", "day").agg(
            F.count(F.lit(1)).alias("connection_count"), F.grouping_id().alias("gid")
        )
    )
    # grouping_id bits are (ip, browser, day): 0b011 = by ip, 0b101 = by browser,
    # 0b110 = by day, 0b111 = total.
    keyed = grouped.filter(F.col("gid") != 7).select(
        F.when(F.col("gid") == 3, "ip").when(F.col("gid") == 5, "agent").otherwise("day").alias("report"),
        F.when(F.col("gid") == 3, F.col("ip"))
        .when(F.col("gid") == 5, F.col("browser"))
        .otherwise(F.col("day"))
        .alias("key_value"),
        "connection_count",
    )
    total = grouped.filter(F.col("gid") == 7).select(F.lit(1).alias("_one"), "connection_count")
    one = archive.sparkSession.range(1).select(F.lit(1).alias("_one"))
    total_row = one.join(total, "_one", "left").select(
        F.lit("total").alias("report"),
        F.lit(None).cast("string").alias("key_value"),
        F.coalesce(F.col("connection_count"), F.lit(0)).cast("bigint").alias("connection_count"),
    )
    return keyed.unionByName(total_row)


def agent_spellings(archive: DataFrame) -> DataFrame:
    """Per agent (after undoing legacy quoting): rows stored with the legacy quotes and
    rows stored plain, to track how much of the archive still carries old keys."""
    agent = strip_legacy_quotes(F.col("browser"))
    quoted = agent != F.col("browser")
    return (
        archive.filter(F.col("browser").isNotNull())
        .groupBy(agent.alias("agent"))
        .agg(
            F.sum(quoted.cast("long")).alias("quoted_rows"),
            F.sum((~quoted).cast("long")).alias("plain_rows"),
        )
    )


def duplicate_rows(archive: DataFrame) -> DataFrame:
    """Archive rows stored more than once (all four columns equal, nulls equal), with
    their number of copies: the trace of writers that repeated a stretch on restart."""
    cols = ["timestamp", "ip", "browser", "event_time"]
    return (
        archive.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
