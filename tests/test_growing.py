"""Jobs over a growing archive: only new files are read, ranges are estimated well, lookups open few files."""

import os

import pytest
from compare import spark_rows

from connlens.__main__ import main
from connlens.operators import reports, sketches
from connlens.plans import growing
from connlens.plans.archive_reports import archive
from connlens.streaming.sinks import CSV_WRITE


def test_incremental_reports_read_each_file_once(spark, sf001, workdir):
    rows = archive(spark, sf001)
    folder, state = f"{workdir}/raw", f"{workdir}/state"
    parts = rows.randomSplit([0.5, 0.3, 0.2], 4)
    seen = set()
    for i, part in enumerate(parts):
        part.coalesce(2).write.mode("append").options(**CSV_WRITE).csv(folder)
        new = growing.update_reports(spark, folder, state, f"{workdir}/reports", stamp=f"run{i}")
        assert new and not seen & set(new)
        seen |= set(new)
        # Files that were taken in are never opened again, so their contents no longer matter.
        for name in os.listdir(folder):
            if name.endswith(".csv"):
                with open(f"{folder}/{name}", "w") as f:
                    f.write("timestamp,ip,browser,event_time\nbroken,broken,broken,\n")
                if os.path.exists(f"{folder}/.{name}.crc"):
                    os.remove(f"{folder}/.{name}.crc")
    assert growing.update_reports(spark, folder, state, f"{workdir}/reports", stamp="again") == []
    expected = spark_rows(reports.connections_by(rows, "ip"))
    for stamp in ("run2", "again"):
        saved = spark.read.options(**CSV_WRITE).schema("ip string, connection_count long").csv(f"{workdir}/reports/connections_by_ip_batch_{stamp}")
        assert spark_rows(saved) == expected


def test_reports_of_an_empty_archive(spark, workdir):
    os.makedirs(f"{workdir}/raw")
    assert main(["report-new", "--archive", f"{workdir}/raw", "--state", f"{workdir}/state", "--reports", f"{workdir}/reports"]) == 0
    assert len(os.listdir(f"{workdir}/reports")) == 3


def exact_ranges(dated):
    by_date = {}
    for r in dated.where("date is not null and ip is not null").select("date", "ip").distinct().collect():
        by_date.setdefault(r.date, set()).add(r.ip)
    found, dates = {}, sorted(by_date)
    for i, first in enumerate(dates):
        so_far = set()
        for last in dates[i:]:
            so_far |= by_date[last]
            found[first, last] = len(so_far)
    return found


def test_any_range_is_estimated_from_summaries(spark, sf001, workdir):
    """Dates taken in one after the other, one of them twice, give the same summaries as all at once."""
    dated = reports.with_parsed_time(archive(spark, sf001))
    exact = exact_ranges(dated)
    middle = sorted({d for d, _ in exact})[len({d for d, _ in exact}) // 2]
    for part in (dated.where(dated.date < middle), dated.where(dated.date >= middle), dated.where(dated.date == middle)):
        growing.update_summaries(part, f"{workdir}/state")
    got = {(r.first_date, r.last_date): r.estimated_distinct_ips for r in growing.distinct_ips_of_ranges(spark, f"{workdir}/state").collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n and (n >= 100 or got[k] == n) for k, n in exact.items())
    at_once = {tuple(r)[:2]: r[2] for r in growing.approx_distinct_ips_any_range(spark, sf001).collect()}
    assert at_once == pytest.approx(got, rel=0.01)


def test_ranges_use_few_spans(spark):
    """Each range is covered exactly once, by at most two spans of a level."""
    import datetime as dt

    start = dt.date(1969, 12, 20)
    days = spark.createDataFrame([(start + dt.timedelta(i), str(i)) for i in range(45)], "date date, v string")
    ranges = spark.createDataFrame([(start + dt.timedelta(a), start + dt.timedelta(b)) for a in range(45) for b in range(a, 45)], "first_date date, last_date date")
    found = sketches.range_estimates(ranges, sketches.span_sketches(days, "v")).collect()
    assert len(found) == 45 * 46 // 2 and all(r.estimated_distinct == (r.last_date - r.first_date).days + 1 for r in found)


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_lookups_in_the_clustered_archive_open_few_files(spark, request, sample):
    root = request.getfixturevalue(sample)
    rows = archive(spark, root).select("timestamp", "ip", "browser", "event_time")
    got = growing.cluster_archive(spark, root)
    assert spark_rows(got.drop("file_no")) == spark_rows(rows)
    held = got.toPandas()
    sizes = held.file_no.value_counts()
    assert set(sizes.index) == set(range(64)) and sizes.max() <= 2 * len(held) / 64
    for column in ("ip", "event_time"):
        known = held[held[column].notna()].assign(key=lambda x: x[column].str.encode("utf-8"))
        ends = known.groupby("file_no").key.agg(["min", "max"])
        counts = known.key.value_counts()
        for value in counts[counts <= len(held) / 100].index[::7]:
            assert ((ends["min"] <= value) & (ends["max"] >= value)).sum() <= 24


def test_clustering_refuses_an_existing_folder_and_keeps_few_rows(spark, workdir):
    rows = spark.createDataFrame([("t", None, "b", None), ("t", None, "b", None), (None, "1", None, "2")], "timestamp string, ip string, browser string, event_time string")
    assert spark_rows(growing.cluster(rows, f"{workdir}/c", files=6).drop("file_no")) == spark_rows(rows)
    with pytest.raises(ValueError):
        growing.cluster(rows, f"{workdir}/c")
