"""Storage-area analyses over a file listing ``(path, length, modification_time)``.

The listing comes from ``connlens.sources.list_files`` (or any inventory with those
columns), and sink text from reading the files as lines ``(path, line_no, line)``.
Everything is an aggregation over paths, so a listing of billions of files is handled
like any other table.

A table folder is a path's first two segments after ``data/``:
``<root>/data/<area>/<name>``. Below it, a path is a data file when none of its
segments starts with '_' or '.'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connlens.functions import is_one_json_object, parse_event_time
from connlens.operators.fences import settled

_FOLDER = r"^(.*?/data/[^/]+/[^/]+)/(.+)$"
_AREA_FILE = r"^(.*?/data/[^/]+)/([^/]+)$"
SMALL_FILE_BYTES = 1_048_576


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _sum_if(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")


def with_folders(files: DataFrame) -> DataFrame:
    """Files inside a table folder, with ``folder``, ``rest`` (path below the folder),
    ``name`` (folder name) and ``is_data``."""
    folder = F.regexp_extract("path", _FOLDER, 1)
    rest = F.regexp_extract("path", _FOLDER, 2)
    inside = files.withColumn("folder", folder).withColumn("rest", rest).filter(F.col("folder") != "")
    return inside.withColumn("name", F.regexp_extract("folder", r"([^/]+)$", 1)).withColumn(
        "is_data", ~F.col("rest").rlike(r"(^|/)[_.]")
    )


def storage_inventory(files: DataFrame) -> DataFrame:
    """Per table folder: files, bytes, empty files, small data files, last write."""
    f = with_folders(files)
    return f.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        _count_if(F.col("length") == 0).alias("empty_files"),
        _count_if(F.col("is_data") & (F.col("length") < SMALL_FILE_BYTES)).alias("small_files"),
        F.max("modification_time").alias("last_modified"),
    )


def _extension(path: Column) -> Column:
    return (
        F.when(path.endswith(".parquet"), "parquet")
        .when(path.endswith(".json"), "json")
        .when(path.endswith(".csv"), "csv")
    )


def compaction_plan(files: DataFrame) -> DataFrame:
    """Per table folder: compact it, copy its committed rows elsewhere, or skip it.

    Rules, first match wins: '_checkpoint' folders, staging copies ('_tmp_', '_old_',
    '_new_'), transactional tables ('_delta_log/') are skipped; streaming sink folders
    ('_spark_metadata/') are copied, never rewritten in place; folders without data
    files are skipped as empty, CSV or mixed formats as unsupported; the rest are
    compacted to 4 Parquet files or 1 JSON file. A file lying directly in an area gets
    a 'not_a_folder' row.
    """
    f = with_folders(files)
    per_folder = f.groupBy("folder", "name").agg(
        F.max(F.col("rest").rlike(r"(^|/)_delta_log/").cast("int")).alias("_delta"),
        F.max(F.col("rest").rlike(r"(^|/)_spark_metadata/").cast("int")).alias("_manifest"),
        _count_if(F.col("is_data")).alias("data_files"),
        _sum_if(F.col("is_data"), F.col("length")).alias("data_bytes"),
        F.array_sort(F.collect_set(F.when(F.col("is_data"), _extension(F.col("rest"))))).alias("_formats"),
    )
    # A file lying directly in an area is its own row; it counts as a data file unless
    # its name starts with '_' or '.'.
    area_files = files.withColumn("folder", F.regexp_extract("path", _AREA_FILE, 0)).filter(F.col("folder") != "")
    name = F.regexp_extract("folder", r"([^/]+)$", 1)
    is_data = ~name.rlike(r"^[_.]")
    loose = area_files.select(
        "folder",
        name.alias("name"),
        F.lit(0).alias("_delta"),
        F.lit(0).alias("_manifest"),
        F.when(is_data, 1).otherwise(0).cast("bigint").alias("data_files"),
        F.when(is_data, F.col("length")).otherwise(0).cast("bigint").alias("data_bytes"),
        F.array_compact(F.array(F.when(is_data, _extension(F.col("path"))))).alias("_formats"),
        F.lit(True).alias("_loose"),
    )
    rows = per_folder.withColumn("_loose", F.lit(False)).unionByName(loose)
    fmt = F.when(F.size("_formats") == 0, F.lit(None)).when(F.size("_formats") == 1, F.col("_formats")[0]).otherwise("mixed")
    rows = rows.withColumn("format", fmt)
    name = F.col("name")
    skip_reason = (
        F.when(F.col("_loose"), "not_a_folder")
        .when(name.endswith("_checkpoint"), "checkpoint")
        .when(name.contains("_tmp_") | name.contains("_old_") | name.contains("_new_"), "staging")
        .when(F.col("_delta") == 1, "transactional")
        .when(F.col("_manifest") == 1, None)
        .when(F.col("data_files") == 0, "empty")
        .when(F.col("format").isin("csv", "mixed"), "unsupported")
    )
    is_copy = skip_reason.isNull() & (F.col("_manifest") == 1) & ~F.col("_loose")
    action = F.when(skip_reason.isNotNull(), "skip").when(is_copy, "copy").otherwise("compact")
    target = F.when(F.col("format") == "parquet", 4).when(F.col("format") == "json", 1).cast("int")
    return rows.select(
        "folder",
        "format",
        action.alias("action"),
        skip_reason.alias("reason"),
        "data_files",
        "data_bytes",
        target.alias("target_files"),
    )


_LEFTOVER = r"^(.*)_(tmp|old|new)_(\d{8}_\d{6})$"


def swap_leftovers(files: DataFrame) -> DataFrame:
    """Staging ('_tmp_'), set-aside ('_old_') and new ('_new_') copies of interrupted
    compactions, with the action that restores their target folder."""
    f = with_folders(files)
    folders = settled(f.groupBy("folder").agg(F.max((F.col("rest") == "_SUCCESS").cast("int")).alias("_success")))
    left = folders.filter(F.col("folder").rlike(_LEFTOVER)).select(
        F.col("folder").alias("leftover"),
        F.regexp_extract("folder", _LEFTOVER, 1).alias("target"),
        F.regexp_extract("folder", _LEFTOVER, 2).alias("kind"),
        F.regexp_extract("folder", _LEFTOVER, 3).alias("_stamp"),
        (F.col("_success") == 1).alias("complete"),
    )
    present = folders.select(F.col("folder").alias("target"), F.lit(True).alias("target_exists"))
    new_done = left.filter((F.col("kind") == "new") & F.col("complete")).select(
        "target", "_stamp", F.lit(True).alias("_new_done")
    ).distinct()
    joined = left.join(present, "target", "left").join(new_done, ["target", "_stamp"], "left")
    exists = F.coalesce(F.col("target_exists"), F.lit(False))
    action = (
        F.when(exists, "delete")
        .when(F.col("kind") == "new", F.when(F.col("complete"), "move_in").otherwise("delete"))
        .when(F.col("kind") == "old", F.when(F.coalesce(F.col("_new_done"), F.lit(False)), "delete").otherwise("restore"))
        .otherwise("delete")
    )
    return joined.select("leftover", "target", "kind", "complete", exists.alias("target_exists"), action.alias("action"))


_SNAPSHOT = r"^batch_id=(\d+)/(.+)$"


def latest_snapshots(files: DataFrame) -> DataFrame:
    """Per snapshot table: newest complete snapshot id, its data files and bytes, and
    how many newer snapshots are unfinished (all unfinished ones when none is complete)."""
    f = with_folders(files).filter(F.col("rest").rlike(_SNAPSHOT))
    f = f.withColumn("_id", F.regexp_extract("rest", _SNAPSHOT, 1).cast("bigint")).withColumn(
        "_sub", F.regexp_extract("rest", _SNAPSHOT, 2)
    )
    snaps = f.groupBy("folder", "_id").agg(
        F.max((F.col("_sub") == "_SUCCESS").cast("int")).alias("_complete"),
        _count_if(~F.col("_sub").rlike(r"(^|/)[_.]")).alias("_files"),
        _sum_if(~F.col("_sub").rlike(r"(^|/)[_.]"), F.col("length")).alias("_bytes"),
    )
    latest = snaps.groupBy("folder").agg(
        F.max(F.when(F.col("_complete") == 1, F.col("_id"))).alias("latest_batch_id")
    )
    joined = snaps.join(latest, "folder")
    return joined.groupBy("folder", "latest_batch_id").agg(
        F.max(F.when(F.col("_id") == F.col("latest_batch_id"), F.col("_files"))).alias("files"),
        F.max(F.when(F.col("_id") == F.col("latest_batch_id"), F.col("_bytes"))).alias("bytes"),
        _count_if(
            (F.col("_complete") == 0) & (F.col("_id") > F.coalesce(F.col("latest_batch_id"), F.lit(-1)))
        ).alias("pending"),
    )


_REPORT = r"/data/reports/(connections_by_ip|connections_by_agent|connections_by_day)_batch_(\d{8}_\d{6})$"


def report_runs(files: DataFrame) -> DataFrame:
    """Per storage root and run stamp: how many of the three reports were written
    completely (hold '_SUCCESS')."""
    f = with_folders(files).filter(F.col("folder").rlike(_REPORT))
    per_report = f.groupBy("folder").agg(F.max((F.col("rest") == "_SUCCESS").cast("int")).alias("_success"))
    runs = per_report.select(
        F.regexp_extract("folder", r"^(.*?/data)/", 1).alias("root"),
        F.regexp_extract("folder", _REPORT, 2).alias("_stamp"),
        "_success",
    )
    agg = runs.groupBy("root", "_stamp").agg(F.sum("_success").cast("int").alias("written"))
    run_time = F.try_to_timestamp(F.concat(F.col("_stamp"), F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))
    return agg.select("root", run_time.alias("run_time"), "written", (F.col("written") == 3).alias("complete"))


def checkpoint_progress(files: DataFrame) -> DataFrame:
    """Per streaming checkpoint: last planned and committed batch, whether a restart
    re-runs a batch, and the size of its state."""
    f = with_folders(files).filter(F.col("name").endswith("_checkpoint"))
    planned = F.regexp_extract("rest", r"^offsets/(\d+)$", 1)
    committed = F.regexp_extract("rest", r"^commits/(\d+)$", 1)
    agg = f.groupBy("folder").agg(
        F.max(F.when(planned != "", planned.cast("bigint"))).alias("last_planned"),
        F.max(F.when(committed != "", committed.cast("bigint"))).alias("last_committed"),
        _count_if(F.col("rest").startswith("state/")).alias("state_files"),
        _sum_if(F.col("rest").startswith("state/"), F.col("length")).alias("state_bytes"),
    )
    rerun = F.coalesce(
        F.col("last_planned") > F.col("last_committed"),
        F.col("last_committed").isNull() & F.col("last_planned").isNotNull(),
    )
    return agg.select("folder", "last_planned", "last_committed", rerun.alias("rerun"), "state_files", "state_bytes")


def sink_folders(files: DataFrame) -> DataFrame:
    """Table folders holding a commit manifest (``_spark_metadata/``)."""
    f = with_folders(files)
    return f.filter(F.col("rest").startswith("_spark_metadata/")).select("folder").distinct()


def committed_paths(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(folder, path) of every data file that a manifest line of its folder adds."""
    manifests = with_folders(files).filter(F.col("rest").rlike(r"^_spark_metadata/[^/]+$")).select(
        "folder", F.col("path").alias("_manifest")
    )
    entries = lines.join(manifests, lines["path"] == manifests["_manifest"]).select(
        "folder", F.from_json("line", "path string, action string").alias("_e")
    )
    return (
        entries.filter(F.col("_e.action") == "add")
        .select("folder", F.col("_e.path").alias("path"))
        .filter(F.col("path").isNotNull())
        .distinct()
    )


def orphan_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data files lying directly in a sink folder that no manifest of the folder lists."""
    sinks = sink_folders(files)
    f = with_folders(files).join(sinks, "folder", "left_semi")
    data = f.filter(~F.col("rest").contains("/") & ~F.col("rest").rlike(r"^[_.]"))
    listed = committed_paths(files, lines)
    return data.join(listed, ["folder", "path"], "left_anti").select("folder", "path", "length", "modification_time")


def committed_lines(files: DataFrame, lines: DataFrame, area: str = "metrics") -> DataFrame:
    """Lines of committed data files of the sink folders of one area."""
    listed = committed_paths(files, lines).filter(F.col("folder").rlike(rf"/data/{area}/[^/]+$"))
    return lines.join(listed, "path").select("folder", "path", "line_no", "line")


def _json_kind(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), None)
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def json_object(line: Column) -> Column:
    """The line as a variant when it is exactly one JSON object without repeated keys, else null."""
    return F.when(is_one_json_object(line), F.try_parse_json(line))


def _count_value(v: Column) -> Column:
    x = F.try_variant_get(v, "$.connection_count", "variant")
    schema = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    return (
        F.when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(x, "$", "bigint"))
        .when((schema == "STRING") & text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    )


def typed_metric_rows(committed: DataFrame) -> DataFrame:
    """Committed metric lines that are JSON objects, as typed metric rows."""
    v = json_object(F.col("line"))
    rows = committed.withColumn("_v", v).filter(F.col("_v").isNotNull())

    def text(key: str) -> Column:
        return F.try_variant_get(F.col("_v"), f"$.{key}", "string")

    return rows.select(
        "folder",
        "path",
        "line_no",
        parse_event_time(text("window_start")).alias("window_start"),
        parse_event_time(text("date")).alias("date"),
        text("ip").alias("ip"),
        text("browser").alias("browser"),
        _count_value(F.col("_v")).alias("connection_count"),
    )


def union_schema(committed: DataFrame) -> DataFrame:
    """Per folder and top-level key: the JSON types of its values and how many lines
    hold it."""
    v = json_object(F.col("line"))
    fields = committed.select("folder", F.explode(F.try_variant_get(v, "$", "map<string,variant>")).alias("field", "value"))
    kinds = fields.select("folder", "field", F.coalesce(_json_kind(F.col("value")), F.lit("null")).alias("kind"))
    return kinds.groupBy("folder", "field").agg(
        F.array_sort(F.collect_set("kind")).alias("types"), F.count(F.lit(1)).alias("lines")
    )


UNION_COLUMNS = ["window_start", "date", "ip", "browser", "connection_count"]


def union_rows(committed: DataFrame) -> DataFrame:
    """Every committed line under the union schema: a JSON object's values as text,
    any other line kept whole in ``corrupt_line``."""
    is_object = is_one_json_object(F.col("line"))
    doc = F.from_json("line", ", ".join(f"{c} string" for c in UNION_COLUMNS))
    return committed.select(
        "folder",
        *[F.when(is_object, doc.getField(c)).alias(c) for c in UNION_COLUMNS],
        F.when(~is_object, F.col("line")).alias("corrupt_line"),
    )


def _superseded(items: DataFrame, group: str, order: str, keep: int) -> DataFrame:
    """Per ``group``, the ``order`` value of its ``keep``-th newest complete item; older items are not needed."""
    newest = Window.partitionBy(group).orderBy(F.col(order).desc())
    ranked = items.filter(F.col("complete") & F.col(order).isNotNull()).withColumn("_rank", F.row_number().over(newest))
    return ranked.filter(F.col("_rank") == keep).select(group, F.col(order).alias("_oldest_kept"))


def removable_files(files: DataFrame, lines: DataFrame, keep: int = 3, age_hours: int = 24) -> DataFrame:
    """Files that no reader needs any more, with the first reason that holds.

    'leftover': in a copy of an interrupted compaction that recovery would delete; 'orphan':
    a sink's data file that no manifest lists; 'snapshot' and 'report': ``keep`` complete
    snapshots of the table, or report runs of the root, are newer. Files written less than
    ``age_hours`` before the newest file stay, as their writers may still be at work.
    """
    f = with_folders(files)
    newest = files.agg(F.max(F.unix_micros("modification_time"))).first()[0] or 0
    f = f.filter(F.unix_micros("modification_time") <= newest - age_hours * 3_600_000_000)

    leftovers = swap_leftovers(files).filter("action = 'delete'").select(F.col("leftover").alias("folder"), F.lit(True).alias("_leftover"))
    orphans = orphan_files(files, lines).select("path", F.lit(True).alias("_orphan"))

    snapshot_id = F.regexp_extract("rest", _SNAPSHOT, 1).try_cast("bigint")
    is_marker = F.regexp_extract("rest", _SNAPSHOT, 2) == "_SUCCESS"
    in_snapshots = with_folders(files).filter(F.col("rest").rlike(_SNAPSHOT))
    snapshots = in_snapshots.groupBy("folder", snapshot_id.alias("_id")).agg(F.max(is_marker).alias("complete"))
    snapshots = _superseded(snapshots, "folder", "_id", keep).withColumnRenamed("_oldest_kept", "_oldest_snapshot")

    runs = _superseded(report_runs(files), "root", "run_time", keep).withColumnRenamed("_oldest_kept", "_oldest_run")
    stamp = F.regexp_extract("folder", _REPORT, 2)
    run_time = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))

    f = f.withColumn("root", F.when(F.col("folder").rlike(_REPORT), F.regexp_extract("folder", r"^(.*?/data)/", 1)))
    f = f.join(leftovers, "folder", "left").join(orphans, "path", "left").join(snapshots, "folder", "left").join(runs, "root", "left")
    reason = (
        F.when(F.col("_leftover"), "leftover")
        .when(F.col("_orphan"), "orphan")
        .when(F.col("rest").rlike(_SNAPSHOT) & (snapshot_id < F.col("_oldest_snapshot")), "snapshot")
        .when(run_time < F.col("_oldest_run"), "report")
    )
    return f.select("path", reason.alias("reason"), "length", "modification_time").filter(F.col("reason").isNotNull())
