"""Compaction, swaps and recovery on real folders, and the sink-line jobs against
plain-Python JSON parsing."""

import json
import os

import brute
import pytest
from connlens.plans import maintenance


def _files(path, suffix):
    return [f for _, _, fs in os.walk(path) for f in fs if f.endswith(suffix)]


def test_partitioned_archive_replaces_only_present_dates(spark, workdir, sf001):
    path = f"{workdir}/raw_by_date"
    archive = spark.read.parquet(f"{sf001}/archive_rows.parquet")
    maintenance.partition_archive(archive, path)
    before = spark.read.parquet(path).groupBy("date").count().collect()
    one_day = archive.filter(archive.timestamp.startswith("2026-03-05"))
    maintenance.partition_archive(one_day, path)
    after = {r["date"]: r["count"] for r in spark.read.parquet(path).groupBy("date").count().collect()}
    for r in before:
        if str(r["date"]) != "2026-03-05":
            assert after[r["date"]] == r["count"]
    assert "date=__HIVE_DEFAULT_PARTITION__" in os.listdir(path)


def test_report_run_writes_three_sorted_reports(spark, workdir, sf001):
    root = f"{workdir}/data/reports"
    archive = spark.read.parquet(f"{sf001}/archive_rows.parquet")
    maintenance.run_reports(spark, archive, root)
    names = sorted(os.listdir(root))
    assert [n.split("_batch_")[0] for n in names] == ["connections_by_agent", "connections_by_day", "connections_by_ip"]
    assert len({n.split("_batch_")[1] for n in names}) == 1
    ip = [n for n in names if n.startswith("connections_by_ip")][0]
    rows_ = spark.read.option("header", True).csv(f"{root}/{ip}").collect()
    counts = [int(r["connection_count"]) for r in rows_]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == archive.count()


def test_empty_archive_gives_total_zero(spark):
    from connlens.operators.reports import report_counts
    from connlens.schemas import ARCHIVE

    empty = spark.createDataFrame([], ARCHIVE)
    assert [tuple(r) for r in report_counts(empty).collect()] == [("total", None, 0)]


def _committed_lines(root):
    import pyarrow.parquet as pq

    files = pq.read_table(f"{root}/storage_files.parquet").to_pylist()
    lines = pq.read_table(f"{root}/sink_lines.parquet").to_pylist()
    by_path = {}
    for ln in lines:
        by_path.setdefault(ln["path"], []).append(ln)
    committed = set()
    import re

    for f in files:
        m = re.match(r"^(.*?/data/metrics/[^/]+)/_spark_metadata/[^/]+$", f["path"])
        if not m:
            continue
        for ln in by_path.get(f["path"], []):
            try:
                doc = json.loads(ln["line"])
            except ValueError:
                continue
            if isinstance(doc, dict) and doc.get("action") == "add" and isinstance(doc.get("path"), str):
                committed.add((m.group(1), doc["path"]))
    out = []
    for folder, path in committed:
        for ln in by_path.get(path, []):
            out.append((folder, ln["path"], ln["line_no"], ln["line"]))
    return out


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _obj(line):
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)
