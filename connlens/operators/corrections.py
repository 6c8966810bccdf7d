"""Corrections of stored data: events that the archive lacks, repeated archive rows, and metric counts that a recount contradicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connlens.functions import epoch_floor, nonempty, parse_event_time, strip_legacy_quotes, utc_date
from connlens.streaming.storage import stored

_MINUTE = 60
_DAY = 86_400

#: So many stretches of lines, some 20 MB, are sent to every task instead of shuffling the lines.
FEW = 100_000

#: Lines of a file are compared with the stretches among as many line numbers.
BLOCK = 1_000


def agent_spelling(browser: Column) -> Column:
    """The agent in its one spelling: without the quotes of older decoders, null if nothing is left."""
    return nonempty(strip_legacy_quotes(browser))


def missing_events(events: DataFrame, archive: DataFrame) -> DataFrame:
    """The rows of ``events`` that ``archive`` lacks, repeated events counted as often as they were sent.

    Events are equal if time text, address and agent are, whatever the agent's spelling; an
    empty text is null and equals null. Where the archive holds an event ``a`` times, its first
    ``a`` rows in order of ``arrival``, partition and offset are there and the later ones are
    missing. Events are counted per minute of arrival first, so that of an event sent very
    often only the minute in which the archive ends is put in order row by row.
    """
    same = F.struct(nonempty(F.col("timestamp")).alias("t"), nonempty(F.col("ip")).alias("i"), agent_spelling(F.col("browser")).alias("b")).alias("event")
    minute = F.floor(F.unix_micros("arrival") / (_MINUTE * 1_000_000)).alias("minute")
    sent = events.select(same, minute).groupBy("event", "minute").agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("archived"))
    held = archive.select(same).groupBy("event").agg(F.lit(None).cast("long").alias("minute"), F.lit(0).cast("long").alias("n"), F.count("*").alias("archived"))
    so_far = Window.partitionBy("event").orderBy(F.col("minute").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = sent.select("event", "minute", "n", "archived").unionByName(held)
    counted = counted.select("event", "minute", "n", (F.sum("archived").over(so_far) - F.sum("n").over(so_far) + F.col("n")).alias("left"))
    # What the archive still holds when a minute begins covers that many of its rows.
    short = stored(counted.where("n > left").select("event", "minute", F.greatest("left", F.lit(0)).alias("covered")), "short")
    arrived = Window.partitionBy("event", "minute").orderBy("arrival", "partition", "offset")
    found = events.select("*", same, minute).join(short, ["event", "minute"])
    return found.withColumn("place", F.row_number().over(arrived)).where("place > covered").select(*events.columns)


def finalised_counts(events: DataFrame) -> DataFrame:
    """``(metric, window_start, key_value, connection_count)`` of all final windows, counted at once.

    These are the counts that the finalised streaming metrics would hold if no message had come
    late: per minute and address or agent, and per day. A window is final once the latest event
    lies its delay, a minute or a day, past its end.
    """
    timed = events.where("event_time is not null")
    of = lambda metric, seconds, key: F.struct(F.lit(metric).alias("metric"), epoch_floor(F.col("event_time"), seconds).alias("window_start"), key.alias("key_value"))
    windows = F.array(of("ip", _MINUTE, F.col("ip")), of("agent", _MINUTE, F.col("browser")), of("day", _DAY, F.lit(None).cast("string")))
    counts = timed.select(F.unix_micros("event_time").alias("at"), F.inline(windows)).groupBy("metric", "window_start", "key_value")
    counts = stored(counts.agg(F.count("*").alias("connection_count"), F.max("at").alias("latest")), "recount")
    latest = counts.agg(F.max("latest")).first()[0] or 0
    length = F.when(F.col("metric") == "day", _DAY).otherwise(_MINUTE).cast("long") * 1_000_000
    return counts.where(F.unix_micros("window_start") + 2 * length <= latest).drop("latest")


def stored_counts(rows: DataFrame, folders: dict[str, str]) -> DataFrame:
    """Typed sink rows (see ``storage.typed_metric_rows``) as ``(metric, window_start, key_value, connection_count)``.

    ``folders`` names the folder of each metric. Rows of other folders, and those without a
    time or a count, are left out.
    """
    name = F.regexp_extract("folder", r"([^/]+)$", 1)
    metric, key = F.lit(None).cast("string"), F.lit(None).cast("string")
    for m, folder in folders.items():
        metric = F.when(name == folder, m).otherwise(metric)
    key = F.when(metric == "ip", F.col("ip")).when(metric == "agent", F.col("browser"))
    start = F.when(metric == "day", F.col("date")).otherwise(F.col("window_start"))
    found = rows.select(metric.alias("metric"), start.alias("window_start"), key.alias("key_value"), "connection_count")
    return found.where("metric is not null and window_start is not null and connection_count is not null")


def count_corrections(stored_rows: DataFrame, recount: DataFrame) -> DataFrame:
    """Every metric, window and key whose stored counts do not add up to the recount, and by how much."""
    key = ["metric", "window_start", "key_value"]
    count, none = F.col("connection_count"), F.lit(0).cast("long")
    both = stored_rows.select(*key, count.alias("s"), none.alias("r")).unionByName(recount.select(*key, none.alias("s"), count.alias("r")))
    sums = both.groupBy(*key).agg(F.sum("s").alias("stored_count"), F.sum("r").alias("recounted"))
    return sums.where("stored_count <> recounted").withColumn("correction", F.col("recounted") - F.col("stored_count"))


def repaired_archive(lines: DataFrame, least: int = 2) -> DataFrame:
    """``(path, line_no, timestamp, ip, browser, event_time, date)``: archive lines without repeated stretches.

    A line repeats if an equal one comes earlier under the same root, in order of writing.
    ``least`` or more such lines in a row were written again by a restarted writer and go; fewer
    may be connections of their own. Agents get one spelling, and times are read anew.

    The first line of each kind is found by an aggregate, so lines repeated very often are
    reduced in every task; stretches are then found file by file. Both need only the places of
    lines, so the lines themselves are shuffled just to drop more than ``FEW`` stretches.
    """
    root = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1).alias("root")
    firsts = lines.groupBy(root, "timestamp", "ip", "browser", "event_time").agg(F.min(F.struct("modification_time", "path", "line_no")).alias("first"))
    repeated = lines.select("path", "line_no").join(firsts.select("first.path", "first.line_no"), ["path", "line_no"], "left_anti")
    # Repeated lines in a row are as far from their number among the file's repeated lines.
    run = F.col("line_no") - F.count("*").over(Window.partitionBy("path").orderBy("line_no"))
    length = F.count("*").over(Window.partitionBy("path", "run"))
    again = repeated.withColumn("run", run).withColumn("length", length).where(F.col("length") >= least)
    # One row for all lines in a row of a block; copies of a line share its number.
    block = F.floor(F.col("line_no") / BLOCK)
    in_row = F.col("line_no") - F.dense_rank().over(Window.partitionBy("path").orderBy("line_no"))
    again = again.select(F.col("path").alias("in_file"), block.alias("in_block"), in_row.alias("in_row"), "line_no")
    again = again.groupBy("in_file", "in_block", "in_row").agg(F.min("line_no").alias("from"), F.max("line_no").alias("to"))
    again = stored(again.drop("in_row"), "repeated")
    again = again.hint("broadcast" if again.count() <= FEW else "merge")
    same_block = F.col("path").eqNullSafe(F.col("in_file")) & block.eqNullSafe(F.col("in_block"))
    # Lines without a number have a block of their own.
    inside = F.coalesce(F.col("line_no").between(F.col("from"), F.col("to")), F.lit(True))
    kept = lines.join(again, same_block & inside, "left_anti")
    parsed = parse_event_time(F.col("timestamp"))
    kept = kept.select("path", "line_no", "timestamp", "ip", agent_spelling(F.col("browser")).alias("browser"), parsed.alias("event_time"))
    return kept.withColumn("date", utc_date(F.col("event_time")))
