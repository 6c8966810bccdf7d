"""Command-line launcher for the long-running and scheduled jobs.

    python -m connlens finalised-metrics --servers B --topic T --archive P --metrics P [--format json]
    python -m connlens running-metrics   --servers B --topic T --root P [--table-format parquet|delta]
    python -m connlens hourly-ip         --servers B --topic T --output P
    python -m connlens archive-events    --servers B --topic T --archive P
    python -m connlens revised-counts    --servers B --topic T --output P
    python -m connlens quarantine        --servers B --topic T --events P --quarantine P --checkpoint P
    python -m connlens batch-report      --archive P --reports P
    python -m connlens backfill-archive  --servers B --topic T --archive P [P ...] --into P
    python -m connlens correct-metrics   --servers B --topic T --metrics P --target P
    python -m connlens repair-archive    --archive P --target P
    python -m connlens removable-files   --tables P --output P [--keep N] [--age-hours N]
    python -m connlens report-new        --archive P --state P --reports P
    python -m connlens cluster-archive   --archive P --target P [--count N]
    python -m connlens compact-sweep     --copy-root P ROOT [ROOT ...]
    python -m connlens compact-json      --tables P --target P [--verbatim]

Streaming jobs read Kafka (``--files PATH`` reads landed topic records instead) and run
until stopped; ``--available-now`` processes what is there and exits. The session's
``spark.checkpoint.dir`` must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from connlens.sources import file_message_stream, kafka_records, kafka_stream, read_archive, read_archive_lines, read_table
from connlens.streaming import jobs
from connlens.streaming.group import QueryGroup


def _records(spark: SparkSession, args, starting: str, fail_on_loss: bool):
    if args.files:
        return file_message_stream(spark, args.files)
    return kafka_stream(spark, args.servers, args.topic, starting_offsets=starting, fail_on_data_loss=fail_on_loss)


def _record_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--topic", help="Kafka topic")
    p.add_argument("--files", help="landed topic records to read instead of Kafka")


def _batch_records(spark: SparkSession, args) -> DataFrame:
    return spark.read.parquet(args.files) if args.files else kafka_records(spark, args.servers, args.topic)


def _stream_args(p: argparse.ArgumentParser, wire: str) -> None:
    _record_args(p)
    p.add_argument("--wire", default=wire, choices=["csv", "json"])
    p.add_argument("--available-now", action="store_true", help="process what is available, then stop")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="connlens")
    sub = top.add_subparsers(dest="job", required=True)
    p = sub.add_parser("finalised-metrics", help="raw archive plus per-minute and daily counts, emitted once final")
    _stream_args(p, "csv")
    p.add_argument("--archive", required=True)
    p.add_argument("--metrics", required=True)
    p.add_argument("--format", default="json", choices=["json", "csv", "parquet"])
    p = sub.add_parser("running-metrics", help="running 5-minute and daily tables, replaced every batch")
    _stream_args(p, "json")
    p.add_argument("--root", required=True)
    p.add_argument("--table-format", default="parquet", choices=["parquet", "delta"])
    p = sub.add_parser("hourly-ip", help="running hourly count per address as a Parquet snapshot")
    _stream_args(p, "json")
    p.add_argument("--output", required=True)
    p = sub.add_parser("archive-events", help="append every decoded event to the raw archive")
    _stream_args(p, "csv")
    p.add_argument("--archive", required=True)
    p = sub.add_parser("revised-counts", help="per-minute counts, published early and again when late events change them")
    _stream_args(p, "csv")
    p.add_argument("--output", required=True)
    p = sub.add_parser("quarantine", help="write passing events and failing messages to their own tables")
    _stream_args(p, "csv")
    p.add_argument("--events", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)
    p = sub.add_parser("batch-report", help="one run of the batch reports over the raw archive")
    p.add_argument("--archive", required=True)
    p.add_argument("--reports", required=True)
    p = sub.add_parser("backfill-archive", help="append the topic's events that the archive lacks")
    _record_args(p)
    p.add_argument("--archive", required=True, nargs="+", help="all folders that hold the archive")
    p.add_argument("--into", required=True, help="archive folder for the missing events, not a streaming sink's")
    p = sub.add_parser("correct-metrics", help="recount the finalised metrics and list the stored counts that are wrong")
    _record_args(p)
    p.add_argument("--metrics", required=True)
    p.add_argument("--target", required=True, help="new folder for the corrected metrics")
    p = sub.add_parser("repair-archive", help="rewrite the archive without the stretches that restarted writers repeated")
    p.add_argument("--archive", required=True)
    p.add_argument("--target", required=True, help="new folder for the repaired archive")
    p = sub.add_parser("removable-files", help="list the files of the storage area that no reader needs")
    p.add_argument("--tables", required=True, help="data root with storage_files and sink_lines")
    p.add_argument("--output", required=True, help="new folder for the list, as CSV")
    p.add_argument("--keep", type=int, default=3, help="complete snapshots and report runs to keep")
    p.add_argument("--age-hours", type=int, default=24, help="age from which on files may go")
    p = sub.add_parser("report-new", help="batch reports over the whole archive that read only its new files")
    p.add_argument("--archive", required=True)
    p.add_argument("--state", required=True, help="folder for the counts so far and the files in them")
    p.add_argument("--reports", required=True)
    p = sub.add_parser("cluster-archive", help="rewrite the archive so that lookups by time or address open few files")
    p.add_argument("--archive", required=True)
    p.add_argument("--target", required=True, help="new folder for the clustered archive")
    p.add_argument("--count", type=int, default=64, help="number of files")
    p = sub.add_parser("compact-sweep", help="compact or copy every table folder under the roots")
    p.add_argument("--copy-root", required=True)
    p.add_argument("--inventory", help="Parquet table (path, length, modification_time) to use instead of listing the roots")
    p.add_argument("roots", nargs="+")
    p = sub.add_parser("compact-json", help="compact the committed metric lines, one file per folder")
    p.add_argument("--tables", required=True, help="data root with storage_files and sink_lines")
    p.add_argument("--target", required=True, help="new folder for the compacted files")
    p.add_argument("--verbatim", action="store_true", help="keep every line byte for byte")
    return top


def _upkeep(spark: SparkSession, args) -> None:
    from functools import reduce

    from connlens.operators.storage import removable_files
    from connlens.plans import upkeep
    from connlens.plans.streams import read_finalised_metrics
    from connlens.streaming.storage import exists

    if args.job == "backfill-archive":
        folders = [p for p in dict.fromkeys([*args.archive, args.into]) if exists(spark, p)]
        empty = spark.createDataFrame([], "timestamp string, ip string, browser string, event_time timestamp")
        archived = reduce(DataFrame.unionByName, [read_archive(spark, p) for p in folders], empty)
        upkeep.backfill(_batch_records(spark, args), archived, args.into)
    elif args.job == "correct-metrics":
        upkeep.correct_metrics(_batch_records(spark, args), read_finalised_metrics(spark, args.metrics), args.target)
    elif args.job == "repair-archive":
        upkeep.repair(read_archive_lines(spark, args.archive), args.target)
    else:
        files, lines = (read_table(spark, args.tables, name) for name in ("storage_files", "sink_lines"))
        removable_files(files, lines, args.keep, args.age_hours).write.option("header", True).csv(args.output)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"connlens-{args.job}").getOrCreate()
    trigger = {"availableNow": True} if getattr(args, "available_now", False) else None
    if args.job == "finalised-metrics":
        records = _records(spark, args, "earliest", True)
        group = jobs.finalised_metrics(records, args.archive, args.metrics, args.wire, args.format, trigger)
    elif args.job == "running-metrics":
        records = _records(spark, args, "latest", False)
        group = jobs.running_metrics(records, args.root, args.wire, args.table_format, trigger)
    elif args.job == "hourly-ip":
        records = _records(spark, args, "latest", False)
        group = jobs.hourly_ip(records, args.output, args.wire, trigger)
    elif args.job == "archive-events":
        group = jobs.archive_events(_records(spark, args, "earliest", True), args.archive, args.wire, trigger)
    elif args.job == "revised-counts":
        from connlens.streaming.revisions import revised_metrics

        group = revised_metrics(_records(spark, args, "earliest", True), args.output, args.wire, trigger=trigger)
    elif args.job == "quarantine":
        from connlens.plans.decoding import quarantine_stream

        records = _records(spark, args, "earliest", True)
        query = quarantine_stream(records, args.wire, args.events, args.quarantine, args.checkpoint, trigger)
        group = QueryGroup({"quarantine": query})
    elif args.job in ("backfill-archive", "correct-metrics", "repair-archive", "removable-files"):
        _upkeep(spark, args)
        return 0
    elif args.job == "report-new":
        from connlens.plans.growing import update_reports
        from connlens.plans.maintenance import check_report_root

        check_report_root(args.archive, args.reports)
        update_reports(spark, args.archive, args.state, args.reports)
        return 0
    elif args.job == "cluster-archive":
        from connlens.plans.growing import cluster

        cluster(read_archive(spark, args.archive), args.target, args.count)
        return 0
    elif args.job == "compact-json":
        from connlens.plans import storage_area

        compact = storage_area.compact_json_verbatim if args.verbatim else storage_area.compact_json_union
        compact(spark, args.tables, args.target)
        return 0
    elif args.job == "batch-report":
        from connlens.plans.maintenance import check_report_root, run_reports

        check_report_root(args.archive, args.reports)
        run_reports(spark, read_archive(spark, args.archive), args.reports)
        return 0
    else:
        from connlens.operators.compaction import sweep

        listing = spark.read.parquet(args.inventory) if args.inventory else None
        for row in sweep(spark, args.roots, args.copy_root, listing).collect():
            print(row["folder"], row["action"], row["outcome"], row["error"] or "")
        return 0
    try:
        group.wait()
    finally:
        group.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
