"""Decoders against plain-Python statements of the rules, on whole tables and on
hand-made odd payloads."""

import datetime as dt

import brute
import pytest
from pyspark.sql import Row

from connlens.operators import decode
from connlens.plans import decoding
from connlens.schemas import MESSAGE

T = dt.datetime(2024, 1, 1, 10, 0, 0)


def _messages(spark, payloads):
    rows = [
        Row(topic="t", partition=0, offset=i, timestamp=T, timestamp_type=1, key=None, value=p)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGE)


def _events(df):
    return [(r["timestamp"], r["ip"], r["browser"], r["event_time"]) for r in df.orderBy("offset").collect()]


# Made-up payloads for the test, several deliberately malformed.
CSV_CASES = [
    (b'2024-01-01 10:00:00,10.0.0.1,"Desk/1.0"', ("2024-01-01 10:00:00", "10.0.0.1", "Desk/1.0", T)),
    (b'2024-01-01 10:00:00,10.0.0.1,"Kit (a, b)"', ("2024-01-01 10:00:00", "10.0.0.1", "Kit (a, b)", T)),
    (b'2024-01-01 10:00:00,10.0.0.1,"a ""b"" c"', ("2024-01-01 10:00:00", "10.0.0.1", 'a "b" c', T)),
    (b"2024-01-01 10:00:00,10.0.0.1,Desk,extra", ("2024-01-01 10:00:00", "10.0.0.1", "Desk", T)),
    (b"2024-01-01 10:00:00,10.0.0.1", ("2024-01-01 10:00:00", "10.0.0.1", None, T)),
    (b"2024-01-01 10:00:00,,Desk", ("2024-01-01 10:00:00", None, "Desk", T)),
    (b'2024-01-01 10:00:00,10.0.0.1,"open', ("2024-01-01 10:00:00", "10.0.0.1", "open", T)),
    (b"junk,10.0.0.1,Desk", ("junk", "10.0.0.1", "Desk", None)),
    (b"2024-02-30 00:00:00,10.0.0.1,Desk", ("2024-02-30 00:00:00", "10.0.0.1", "Desk", None)),
    (b'2024-01-01 10:00:00,10.0.0.1,""', ("2024-01-01 10:00:00", "10.0.0.1", None, T)),
    (b',10.0.0.1,"Desk"', (None, "10.0.0.1", "Desk", None)),
    (b"2024-01-01T12:00:00+02:00,10.0.0.1,D", ("2024-01-01T12:00:00+02:00", "10.0.0.1", "D", T)),
    (b"2024-01-01T10:00:00.5Z,10.0.0.1,D", ("2024-01-01T10:00:00.5Z", "10.0.0.1", "D", T.replace(microsecond=500000))),
    (b"2024-01-01 10:00:00.1234567,1,D", ("2024-01-01 10:00:00.1234567", "1", "D", None)),
    (b'2024-01-01 10:00:00,1,"x\xff\xfe"', ("2024-01-01 10:00:00", "1", "x��", T)),
    (b"", (None, None, None, None)),
    (None, (None, None, None, None)),
]


def test_csv_cases(spark):
    got = _events(decode.decode_csv(_messages(spark, [p for p, _ in CSV_CASES])))
    assert got == [e for _, e in CSV_CASES]


def test_csv_keep_quotes(spark):
    payloads = [b'T,1,"Desk/1.0"', b'T,1,"a ""b"" c"', b'T,1,"open', b"T,1,plain", b"T,1,", b'T,1,""']
    got = [r["browser"] for r in decode.decode_csv(_messages(spark, payloads), keep_quotes=True).orderBy("offset").collect()]
    assert got == ['"Desk/1.0"', '"a ""b"" c"', '"open', "plain", None, '""']


# Made-up payloads for the test, several deliberately malformed.
JSON_CASES = [
    b'{"timestamp":"2024-01-01 10:00:00","device_info":{"ip_address":"10.0.0.1","browser":"Desk"}}',
    b'{"timestamp":"2024-01-01 10:00:00","x":1,"device_info":{"ip_address":"10.0.0.1"}}',
    b'{"timestamp":"2024-01-01 10:00:00"}',
    b'{"timestamp":"2024-01-01 10:00:00","device_info":"text"}',
    b'{"timestamp":"2024-01-01T12:00:00+02:00"}',
    b'{"timestamp":',
    b'2024-01-01 10:00:00,10.0.0.1,"Desk"',
    b'{"timestamp":"2024-01-01 10:00:00","device_info":{"ip_address":3232235777,"browser":""}}',
    b'{ "timestamp": "2024-01-01 10:00:00",\n "device_info": {"browser": "M\\u00f6rser"} }\n',
    b'{"timestamp":"2024-01-01 10:00:00"} trailing text',
    b'[{"timestamp":"2024-01-01 10:00:00"}]',
    b"",
    None,
]


def test_json_cases(spark):
    got = _events(decode.decode_json(_messages(spark, JSON_CASES)))
    assert got == [brute.decode_json(p) for p in JSON_CASES]
    assert got[3] == ("2024-01-01 10:00:00", None, None, T)
    assert got[7][1:3] == ("3232235777", "")


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("wire", ["csv", "keep", "json"])
def test_whole_tables_match_rules(spark, request, sample, wire):
    root = request.getfixturevalue(sample)
    topic = "json_messages" if wire == "json" else "csv_messages"
    job = {"csv": decoding.decode_csv_events, "keep": decoding.decode_csv_keep_quotes, "json": decoding.decode_json_events}[wire]
    rule = {"csv": brute.decode_csv, "keep": lambda v: brute.decode_csv(v, True), "json": brute.decode_json}[wire]
    values = {
        (r["partition"], r["offset"]): r["value"]
        for r in spark.read.parquet(f"{root}/{topic}.parquet").select("partition", "offset", "value").collect()
    }
    got = {(r["partition"], r["offset"]): (r["timestamp"], r["ip"], r["browser"], r["event_time"]) for r in job(spark, root).collect()}
    assert len(got) == len(values)
    assert [k for k, v in values.items() if got[k] != rule(v)] == []


def test_ansi_off_gives_same_events(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = _events(decode.decode_csv(_messages(spark, [p for p, _ in CSV_CASES])))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == [e for _, e in CSV_CASES]


def _csv_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_payload"
    if value == b"":
        return "empty_payload"
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    text = value.decode("utf-8")
    if text.count('"') % 2 == 1:
        return "unclosed_quote"
    if len(brute.split_fields(text)) < 3:
        return "short_line"
    ts, ip, browser, t = brute.decode_csv(value)
    if t is None:
        return "bad_time"
    if ip is None:
        return "missing_ip"
    if browser is None:
        return "missing_agent"
    return None


def test_csv_quarantine_reasons(spark, sf001):
    values = {(r["partition"], r["offset"]): r["value"] for r in decoding.csv_messages(spark, sf001).collect()}
    got = {(r["partition"], r["offset"]): r["reason"] for r in decoding.csv_decode_quarantine(spark, sf001).collect()}
    expected = {k: _csv_reason(v) for k, v in values.items() if _csv_reason(v) is not None}
    assert got == expected


def test_quarantine_and_pass_split_the_table(spark, sf001):
    for reason_of, topic in [(decode.csv_reason, decoding.csv_messages), (decode.json_reason, decoding.json_messages)]:
        messages = topic(spark, sf001)
        with_reason = reason_of(messages)
        bad = decode.quarantined(with_reason).count()
        good = decode.passed(with_reason)
        assert bad + good.count() == messages.count()
        assert good.filter("event_time is null or ip is null or browser is null").count() == 0


def test_json_quarantine_reasons(spark):
    payloads = [
        None,
        b"",
        b'{"timestamp":',
        b'2024-01-01 10:00:00,1,"x"',
        b'{"timestamp":"2024-01-01 10:00:00","device_info":"text"}',
        b'{"timestamp":"2024-01-01 10:00:00","device_info":{"ip_address":3232235777,"browser":"x"}}',
        b'{"timestamp":"junk","device_info":{"ip_address":"1","browser":"x"}}',
        b'{"timestamp":"2024-01-01 10:00:00","device_info":{"browser":"x"}}',
        b'{"timestamp":"2024-01-01 10:00:00","device_info":{"ip_address":"1","browser":null}}',
        b'{"timestamp":"2024-01-01 10:00:00","seq":[1],"device_info":{"ip_address":"1","browser":"x"}}',
        b'{"timestamp":"2024-01-01 10:00:00","device_info":{"ip_address":"1","browser":"x"}} tail',
    ]
    got = [r["reason"] for r in decode.json_reason(_messages(spark, payloads)).orderBy("offset").collect()]
    assert got == [
        "null_payload",
        "empty_payload",
        "not_json",
        "not_json",
        "wrong_type",
        "wrong_type",
        "bad_time",
        "missing_ip",
        "missing_agent",
        None,
        "not_json",
    ]


def test_unified_events_keep_every_row(spark, sf001):
    unified = decoding.unified_events(spark, sf001)
    counts = {r["wire"]: r["count"] for r in unified.groupBy("wire").count().collect()}
    assert counts == {
        "csv": decoding.csv_messages(spark, sf001).count(),
        "json": decoding.json_messages(spark, sf001).count(),
    }
