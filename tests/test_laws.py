"""Orders, cross-wire agreement and the streaming validator."""

import os

from pyspark.sql import functions as F

from connlens.operators import decode
from connlens.plans import archive_reports, decoding


def _ordered(rows, key):
    def sort_key(r):
        k = r[key]
        return (-r["connection_count"], k is not None, k if k is not None else "")

    return [tuple(r) for r in rows] == [tuple(r) for r in sorted(rows, key=sort_key)]


def test_busiest_first_orders(spark, odd):
    assert _ordered(archive_reports.connections_by_ip(spark, odd).collect(), "ip")
    assert _ordered(archive_reports.connections_by_agent(spark, odd).collect(), "browser")


def test_day_report_in_date_order_null_first(spark, odd):
    dates = [r["date"] for r in archive_reports.connections_by_day(spark, odd).collect()]
    assert dates[0] is None
    assert dates[1:] == sorted(dates[1:])


def test_reports_sum_to_total(spark, odd):
    total = archive_reports.total_connections(spark, odd).first()[0]
    for job in (archive_reports.connections_by_ip, archive_reports.connections_by_agent, archive_reports.connections_by_day):
        assert job(spark, odd).agg(F.sum("connection_count")).first()[0] == total


def test_same_events_on_both_wires_decode_alike(spark, sf001):
    csv = decoding.decode_csv_events(spark, sf001).filter("timestamp is not null and ip is not null and browser is not null")
    as_json = csv.select(
        "topic",
        "partition",
        "offset",
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(1).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"),
        F.to_json(
            F.struct(
                F.col("timestamp").alias("timestamp"),
                F.struct(F.col("ip").alias("ip_address"), F.col("browser").alias("browser")).alias("device_info"),
            )
        )
        .cast("binary")
        .alias("value"),
    )
    back = decode.decode_json(as_json)
    assert back.exceptAll(csv).count() == 0 and csv.exceptAll(back).count() == 0


def test_archive_folders_without_rows_and_with_several_headers(spark, workdir):
    from connlens.operators import reports
    from connlens.sources import read_archive

    empty = f"{workdir}/empty"
    os.makedirs(empty)
    assert reports.total_connections(read_archive(spark, empty)).first()[0] == 0
    header_only = f"{workdir}/header_only"
    os.makedirs(header_only)
    with open(f"{header_only}/part-0.csv", "w") as f:
        f.write("timestamp,ip,browser,event_time\n")
    assert read_archive(spark, header_only).count() == 0
    several = f"{workdir}/several"
    os.makedirs(several)
    # Made-up archive rows for the test.
    for i in range(3):
        with open(f"{several}/part-{i}.csv", "w") as f:
            f.write("timestamp,ip,browser,event_time\n")
            f.write(f'2024-01-01 23:59:59,10.0.0.{i},"Kit (a, b)",2024-01-01T23:59:59.000000Z\n')
            f.write(f"2024-01-02 00:00:00,10.0.0.{i},Desk,\n")
    archive = read_archive(spark, several)
    assert archive.count() == 6
    days = {str(r["date"]): r["connection_count"] for r in reports.connections_by_day(archive).collect()}
    assert days == {"2024-01-01": 3, "2024-01-02": 3}
    assert {r["browser"] for r in archive.collect()} == {"Kit (a, b)", "Desk"}
