"""Long fields, joined JSON objects, partition values, interrupted swaps and other edges."""

import os

import pytest
from pyspark.sql import functions as F

from connlens.functions import is_plain_ipv4, utf8_text
from connlens.operators import decode, events, payloads, sketches

MESSAGE = "topic string, partition int, offset long, timestamp timestamp, value binary"


def messages(spark, values):
    rows = [("t", 0, i, None, v if isinstance(v, (bytes, type(None))) else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def test_long_fields_are_decoded_whole(spark):
    plain, quoted = "x" * 200_000, "a, " + '""' * 100_000
    got = decode.decode_csv(messages(spark, [f"2026-03-02 00:00:00,1.1.1.1,{plain}", f'2026-03-02 00:00:00,1.1.1.1,"{quoted}",more'])).orderBy("offset").collect()
    assert got[0].browser == plain
    assert got[1].browser == "a, " + '"' * 100_000


def test_each_invalid_byte_is_replaced(spark):
    # Made-up payloads: cut-off characters, stray bytes, overlong forms, halves of surrogates.
    broken = [b"a\xe2\x82", b"\xf0\x9f\x98 x", b"\xff\xfe", b"\xc0\xafz", b"\xed\xa0\x80", "größe €😀".encode() + b"\xe2", b"", b"ok\n\x80\n"]

    def plain(data):
        out, at = "", 0
        while at < len(data):
            for n in (1, 2, 3, 4):
                try:
                    out += data[at : at + n].decode()
                    at += n
                    break
                except UnicodeDecodeError:
                    continue
            else:
                out, at = out + "\ufffd", at + 1
        return out

    got = spark.createDataFrame([(x,) for x in broken], "value binary").select("value", utf8_text(F.col("value")).alias("text")).collect()
    assert {bytes(r.value): r.text for r in got} == {x: plain(x) for x in broken}


# Made-up broken documents: joined objects, text after the object, brackets that close the wrapping.
NOT_ONE = ['{"timestamp":"a"}{"timestamp":"b"}', '{"timestamp":"a"} junk }', '{"timestamp":"a"},{"b":1}', '{"timestamp":"a"}] [{"b":1}', '{"timestamp":"a"}} {"b":{}}', '[{"timestamp":"a"}]', "{", ""]


def test_only_one_whole_json_object_is_read(spark):
    good = ['{"timestamp":"2026-03-02 00:00:00","device_info":{"ip_address":"1.1.1.1","browser":"b"}}', ' {"timestamp":"a","timestamp":"b"}\n']
    table = messages(spark, NOT_ONE + good)
    read = {r.offset: r.timestamp for r in decode.decode_json(table).collect()}
    assert [read[i] for i in range(len(NOT_ONE))] == [None] * len(NOT_ONE)
    assert [read[len(NOT_ONE)], read[len(NOT_ONE) + 1]] == ["2026-03-02 00:00:00", "b"]
    reasons = {r.offset: r.reason for r in decode.json_reason(table).select("offset", "reason").collect()}
    assert {reasons[i] for i in range(len(NOT_ONE) - 1)} == {"not_json"}
    assert (reasons[len(NOT_ONE)], reasons[len(NOT_ONE) + 1]) == (None, "bad_time")


def test_address_with_a_line_break_is_not_plain(spark):
    rows = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",)], "ip string").select(is_plain_ipv4(F.col("ip"))).collect()
    assert [r[0] for r in rows] == [True, False]


def test_anomalies_do_not_depend_on_the_session_zone(spark):
    table = spark.range(20_000).select(F.timestamp_micros(F.lit(1772409600_000_000) + F.col("id") * 60_000_000 * F.when(F.col("id") % 50 == 0, 0).otherwise(1)).alias("event_time"))
    run = lambda: sorted(r.minute_start.timestamp() for r in events.volume_anomalies(table, "2026-03-02 00:00:00", "2026-03-16 00:00:00").collect())
    here = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert run() == here and here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_frequent_items_against_counts(spark):
    table = spark.range(200_000).select(F.when(F.col("id") % 10 < 3, "hot").when(F.col("id") % 50 == 7, "warm").otherwise(F.col("id").cast("string")).alias("ip"))
    table = table.union(spark.createDataFrame([(None,)] * 5000, "ip string"))
    found = {r.ip: r.estimated_count for r in sketches.heavy_hitters(table, "ip").collect()}
    assert set(found) == {"hot", "warm"}
    assert abs(found["hot"] - 60_000) <= 200 and abs(found["warm"] - 4000) <= 200
    assert [r.ip for r in sketches.top_items(table, "ip", 2).orderBy("rank").collect()] == ["hot", "warm"]


def test_count_quantiles_are_near_their_rank(spark):
    counts = spark.range(5000).select(F.lit("d").alias("day"), (F.col("id") * F.col("id") % 7919).alias("n"))
    ordered = sorted(i * i % 7919 for i in range(5000))
    r = sketches.count_quantiles(counts, "day", "n").first()
    assert r.addresses == 5000
    for p, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
        assert ordered[int(p * 5000 - 50)] <= v <= ordered[min(4999, int(p * 5000 + 49))]


def test_duplicate_payloads_shuffle_once(spark):
    table = messages(spark, ["a", "b", "a", None, None])
    assert [(bytes(r.value), r.copies) for r in payloads.duplicate_payloads(table).collect()] == [(b"a", 2)]
