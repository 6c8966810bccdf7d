"""How client addresses come and go: activity over a week, returns, and open sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connlens.operators.fences import settled

_HOUR = 3600


def _ip_days(dated: DataFrame) -> DataFrame:
    """The distinct ``(date, ip)`` pairs of dated archive rows; every later step sees only these."""
    return dated.filter(F.col("date").isNotNull() & F.col("ip").isNotNull()).select("date", "ip").distinct()


def active_in_span(dated: DataFrame, days: int = 7) -> DataFrame:
    """Per date with an address: the distinct addresses of the ``days`` days up to it."""
    pairs = settled(_ip_days(dated))
    reach = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date")
    active = pairs.select(reach, "ip").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("active_ips"))
    return active.join(pairs.select("date").distinct(), "date", "left_semi")


def return_cohorts(dated: DataFrame) -> DataFrame:
    """Per first date and days later: how many addresses of that first date connect again, and their share."""
    first = F.min("date").over(Window.partitionBy("ip"))
    later = _ip_days(dated).withColumn("first_date", first)
    counts = later.groupBy("first_date", F.datediff("date", "first_date").alias("days_later")).agg(F.count(F.lit(1)).alias("ips"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("ips"))).over(Window.partitionBy("first_date"))
    return counts.withColumn("share", F.col("ips") / size)


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC date: the most sessions open at one instant, and the earliest such instant.

    Sessions are open from ``session_start`` up to, not including, ``session_end``. They are
    cut at full hours, so each hour is counted on its own; a day is the best of its hours.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    second = 1_000_000
    hours = F.sequence(F.floor(start / (_HOUR * second)), F.floor((end - 1) / (_HOUR * second)))
    cut = sessions.select(start.alias("start"), end.alias("end"), F.explode(hours).alias("hour"))
    begins = F.greatest("start", F.col("hour") * _HOUR * second)
    inside = F.col("end") < (F.col("hour") + 1) * _HOUR * second
    steps = F.array(F.struct(begins.alias("at"), F.lit(1).alias("change")), F.struct(F.when(inside, F.col("end")).alias("at"), F.lit(-1).alias("change")))
    changes = cut.select("hour", F.inline(steps)).filter(F.col("at").isNotNull()).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    open_now = changes.select("hour", "at", F.sum("change").over(running).alias("n"))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("date")
    best = open_now.groupBy(day).agg(F.max(F.struct("n", (-F.col("at")).alias("back"))).alias("best"))
    return best.select("date", F.col("best.n").alias("peak_sessions"), F.timestamp_micros(-F.col("best.back")).alias("peak_at"))


def duplicate_stretches(lines: DataFrame, starts: DataFrame) -> DataFrame:
    """Stretches of consecutive archive lines that repeat earlier rows of their writer.

    Each comes with its length and the writer start that it followed: a writer restarted
    after a crash writes a stretch of earlier rows again.
    """
    root = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    place = F.struct("modification_time", "path", "line_no")
    same = Window.partitionBy("root", "timestamp", "ip", "browser", "event_time")
    repeated = lines.withColumn("root", root).withColumn("first", F.min(place).over(same)).filter(place != F.col("first"))
    in_file = Window.partitionBy("path").orderBy("line_no")
    runs = repeated.select("root", "path", "line_no", "modification_time", (F.col("line_no") - F.row_number().over(in_file)).alias("run"))
    stretches = runs.groupBy("root", "path", "run").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("duplicate_rows"), F.min_by("modification_time", "line_no").alias("at")
    )
    # Starts and stretches of a writer in one order: the last start before a stretch wrote it.
    begun = starts.select("root", F.col("started").alias("at"), F.lit(0).alias("kind"), "start_id", F.struct("start_id", "started").alias("start"))
    both = begun.unionByName(stretches.drop("run").withColumn("kind", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("root").orderBy("at", "kind", "start_id").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("start", F.last("start", ignorenulls=True).over(so_far)).filter("kind = 1")
    return found.select("path", "first_line", "duplicate_rows", F.col("start.start_id").alias("start_id"), F.col("start.started").alias("started"))
