"""Analytics over decoded events: data quality, lateness, skew and traffic shape.

Inputs are decoded events carrying their topic key and broker ``arrival`` time where a
job needs them (see ``connlens.plans.decoding.message_events``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connlens.functions import epoch_floor, is_plain_ipv4, utc_date, utc_hour, utc_minute
from connlens.operators.fences import settled
from connlens.operators.ranks import exact_rank_values
from connlens.streaming.storage import stored

_MICROS = 1_000_000


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def decode_quality_hourly(events: DataFrame) -> DataFrame:
    """Per topic and broker-arrival hour: messages and how many lack each field, how
    many trail arrival by more than 60 s and how many are ahead of it."""
    lag = F.unix_micros("arrival") - F.unix_micros("event_time")
    return events.groupBy("topic", utc_hour(F.col("arrival")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(F.col("timestamp").isNull() & F.col("ip").isNull() & F.col("browser").isNull()).alias("undecoded"),
        _count_if(F.col("event_time").isNull()).alias("null_time"),
        _count_if(F.col("ip").isNull()).alias("null_ip"),
        _count_if(F.col("browser").isNull()).alias("null_agent"),
        _count_if(lag > 60 * _MICROS).alias("late"),
        _count_if(lag < 0).alias("ahead"),
    )


def invalid_ip_values(events: DataFrame) -> DataFrame:
    """Every address value, per wire, that is not a plain dotted IPv4 address."""
    bad = events.filter(F.col("ip").isNull() | ~is_plain_ipv4(F.col("ip")))
    return bad.groupBy("wire", "ip").agg(F.count(F.lit(1)).alias("connection_count"))


def offset_gaps(messages: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of absent offsets between each topic partition's least and greatest.

    Offsets are sorted inside fixed-size buckets of one partition, in parallel; the
    gaps that cross a bucket edge come from each bucket's least and greatest offset,
    a table of one row per bucket.
    """
    offsets = messages.select("topic", "partition", "offset")
    offsets = settled(offsets.withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket_size))))
    inside = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    within = (
        offsets.withColumn("_next", F.lead("offset").over(inside))
        .filter(F.col("_next") - F.col("offset") > 1)
        .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    edges = offsets.groupBy("topic", "partition", "_bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    across_w = Window.partitionBy("topic", "partition").orderBy("_bucket")
    across = (
        edges.withColumn("_next_lo", F.lead("lo").over(across_w))
        .filter(F.col("_next_lo") - F.col("hi") > 1)
        .select("topic", "partition", (F.col("hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    gaps = within.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def lateness_profile_hourly(events: DataFrame) -> DataFrame:
    """Per wire and arrival hour: how far event times trail arrival, in seconds.

    p50 and p99 are exact nearest-rank percentiles (see ``exact_rank_values``).
    """
    timed = events.filter(F.col("event_time").isNotNull()).select(
        "wire",
        utc_hour(F.col("arrival")).alias("hour"),
        ((F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(float(_MICROS))).alias("lateness"),
    )
    # Decoded once; the percentiles pass over these three columns again.
    timed = stored(timed, "lateness")
    stats = timed.groupBy("wire", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("lateness").alias("max_lateness"),
        _count_if(F.col("lateness") > 60).alias("over_60s"),
    )
    picks = exact_rank_values(timed, ["wire", "hour"], "lateness", [0.5, 0.99]).groupBy("wire", "hour").agg(
        F.min(F.when(F.col("_p") == 0, F.col("_v"))).alias("p50"),
        F.min(F.when(F.col("_p") == 1, F.col("_v"))).alias("p99"),
    )
    return stats.join(picks, ["wire", "hour"]).select(
        "wire", "hour", "events", "p50", "p99", "max_lateness", "over_60s"
    )


def _arrival_ranges(df: DataFrame, arrivals: DataFrame, ranges: int) -> DataFrame:
    """Adds ``_range``: contiguous arrival-time ranges of about equal size.

    Boundaries are approximate quantiles of the ``arrival`` column of ``arrivals``
    (``ranges`` - 1 numbers on the driver), read without decoding anything. A range
    holds whole timestamps, so ordering inside ranges and then across them is the
    global arrival order.
    """
    from pyspark.ml.feature import Bucketizer

    micros = F.unix_micros("arrival")
    probs = [i / ranges for i in range(1, ranges)]
    cuts = arrivals.select(micros.alias("m")).approxQuantile("m", probs, 0.5 / ranges) if probs else []
    inner = sorted(set(float(c) for c in cuts)) or [0.0]
    splits = [-float("inf")] + inner + [float("inf")]
    with_micros = df.withColumn("_m", micros.cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_m", outputCol="_range", handleInvalid="keep").transform(with_micros)
    return bucketed.withColumn("_range", F.col("_range").cast("int")).drop("_m")


def late_arrivals(
    events: DataFrame, arrivals: DataFrame, delay_seconds: int = 60, window_seconds: int = 60, ranges: int | None = None
) -> DataFrame:
    """Events whose window had already closed when they arrived.

    ``arrivals`` holds the ``arrival`` times of the same messages, not decoded; the arrival
    ranges are cut from it.

    The watermark of an event is the greatest event time of all events strictly earlier
    in arrival order (broker time, then partition, then offset), minus the delay. It is
    a running maximum over the global arrival order, computed as a running maximum
    inside arrival ranges plus the maximum of all earlier ranges (a table of one row per
    range), so no task sees more than one range. By default there are four ranges per
    shuffle partition, so the work spreads as far as the cluster does.
    """
    spark = events.sparkSession
    if ranges is None:
        ranges = max(64, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    timed = events.filter(F.col("event_time").isNotNull())
    # One exchange on the range feeds the running maximum and the per-range maximum;
    # the fence keeps column pruning from giving the two consumers different subtrees.
    ranged = settled(_arrival_ranges(timed, arrivals, ranges).repartition("_range"))
    order = ["arrival", "partition", "offset"]
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max("event_time").over(inside))
    per_range = ranged.groupBy("_range").agg(F.max("event_time").alias("_range_max"))
    before = per_range.withColumn(
        "_prior_max",
        F.max("_range_max").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_range", "_prior_max")
    joined = local.join(before, "_range")
    seen = F.greatest(F.col("_local_max"), F.col("_prior_max"))
    watermark = seen - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    window_end = epoch_floor(F.col("event_time"), window_seconds) + F.expr(f"INTERVAL {window_seconds} SECONDS")
    return (
        joined.withColumn("watermark", watermark)
        .filter(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
        .select("topic", "partition", "offset", "event_time", "arrival", "watermark")
    )


def first_seen(events: DataFrame) -> DataFrame:
    """First connection of every address: least event time, then broker time,
    partition and offset. A hash aggregate over a struct, so no group is sorted."""
    timed = events.filter(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
    best = timed.groupBy("ip").agg(
        F.min(F.struct("event_time", "arrival", "partition", "offset")).alias("m")
    )
    return best.select(
        "ip",
        F.col("m.event_time").alias("first_seen"),
        F.col("m.partition").alias("first_partition"),
        F.col("m.offset").alias("first_offset"),
    )


def distinct_agents_per_ip(events: DataFrame, minimum: int = 3) -> DataFrame:
    """Addresses presenting at least ``minimum`` distinct agents."""
    pairs = events.filter(F.col("ip").isNotNull() & F.col("browser").isNotNull()).groupBy("ip", "browser").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        pairs.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("distinct_agents"), F.sum("n").alias("connection_count"))
        .filter(F.col("distinct_agents") >= minimum)
    )


def agent_share_by_day(events: DataFrame) -> DataFrame:
    """Each agent's share of its date's connections; shares of a date sum to 1.

    Per-date totals are a table of one row per date, joined back to the per-(date,
    agent) counts; Spark broadcasts it only when its measured size allows.
    """
    dated = events.filter(F.col("event_time").isNotNull()).withColumn("date", utc_date(F.col("event_time")))
    counts = dated.groupBy("date", "browser").agg(F.count(F.lit(1)).alias("connection_count"))
    totals = counts.groupBy("date").agg(F.sum("connection_count").alias("_day_total"))
    return counts.join(totals, "date").select(
        "date", "browser", "connection_count", (F.col("connection_count") / F.col("_day_total")).alias("share")
    )


def hourly_by_wire(events: DataFrame) -> DataFrame:
    """Events per UTC event-time hour, per wire and together."""
    timed = events.filter(F.col("event_time").isNotNull())
    counts = timed.groupBy(utc_hour(F.col("event_time")).alias("hour")).agg(
        _count_if(F.col("wire") == "csv").alias("csv_count"),
        _count_if(F.col("wire") == "json").alias("json_count"),
    )
    return counts.withColumn("total", F.col("csv_count") + F.col("json_count"))


def volume_anomalies(events: DataFrame, start: str, end: str, sigmas: float = 3.0) -> DataFrame:
    """Minutes of [start, end), both UTC, whose count exceeds the mean plus ``sigmas`` population
    standard deviations of all minutes of the same UTC hour of day.

    Minutes without events count 0: the minute grid is generated with ``range`` over
    the span (one row per minute), and counts are joined onto it.
    """
    spark = events.sparkSession
    lo, hi = (F.to_timestamp(F.lit(f"{x} UTC"), "yyyy-MM-dd HH:mm:ss VV") for x in (start, end))
    bounds = spark.range(1).select(
        (F.unix_micros(lo) / F.lit(60 * _MICROS)).cast("long").alias("a"),
        (F.unix_micros(hi) / F.lit(60 * _MICROS)).cast("long").alias("b"),
    )
    grid = bounds.select(F.explode(F.sequence("a", F.col("b") - 1)).alias("m"))
    timed = events.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    counts = timed.groupBy(
        F.floor(F.unix_micros("event_time") / F.lit(60 * _MICROS)).alias("m")
    ).agg(F.count(F.lit(1)).alias("n"))
    minutes = grid.join(counts, "m", "left").select(
        F.timestamp_micros(F.col("m") * F.lit(60 * _MICROS)).alias("minute_start"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("connection_count"),
    ).withColumn("_hod", F.pmod(F.floor(F.unix_micros("minute_start") / F.lit(3600 * _MICROS)), F.lit(24)))
    stats = minutes.groupBy("_hod").agg(
        F.avg("connection_count").alias("hour_mean"), F.stddev_pop("connection_count").alias("hour_stddev")
    )
    return (
        minutes.join(stats, "_hod")
        .filter(F.col("connection_count") > F.col("hour_mean") + F.lit(sigmas) * F.col("hour_stddev"))
        .select("minute_start", "connection_count", "hour_mean", "hour_stddev")
    )


def rate_limit_alerts(events: DataFrame, threshold: int = 20) -> DataFrame:
    """(minute, address) pairs with at least ``threshold`` connections."""
    timed = events.filter(F.col("event_time").isNotNull() & F.col("ip").isNotNull())
    return (
        timed.groupBy(utc_minute(F.col("event_time")).alias("window_start"), "ip")
        .agg(F.count(F.lit(1)).alias("connection_count"))
        .filter(F.col("connection_count") >= threshold)
    )


def daily_reconcile(archive_days: DataFrame, stream_days: DataFrame) -> DataFrame:
    """Per date on either side (null date included): archive and stream counts and
    their difference. A union and one aggregate, so null dates match without a join."""
    a = archive_days.select("date", F.lit(1).alias("a"), F.lit(0).alias("s"))
    s = stream_days.select("date", F.lit(0).alias("a"), F.lit(1).alias("s"))
    both = a.unionByName(s).groupBy("date").agg(
        F.sum("a").cast("bigint").alias("archive_count"), F.sum("s").cast("bigint").alias("stream_count")
    )
    return both.withColumn("difference", F.col("archive_count") - F.col("stream_count"))
