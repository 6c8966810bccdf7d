"""Shapes of malformed payloads: planted ones, odd rows, and all rejected messages of the tables."""

from collections import Counter

from connlens.operators.shapes import payload_shapes
from connlens.plans import decoding

SCHEMA = "id long, value binary, reason string"


def test_planted_shapes_are_found(spark):
    # Made-up payloads of three faulty producers, with odd rows between them.
    rows = [(f"2024-01-{i % 28 + 1:02},host{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]} down".encode(), "short_line") for i in range(100)]
    rows += [(f"ERROR {i} retry".encode(), "short_line") for i in range(40)]
    rows += [(b"{" + b"x " * 50, "bad_time")] * 3
    rows += [(None, "null_payload"), (b"", "empty_payload"), (b"\xff\xfe", "bad_utf8")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    got = payload_shapes(table).collect()
    assert sorted(r.id for r in got) == list(range(len(rows)))
    assert Counter((r.reason, r["shape"]) for r in got) == {
        ("short_line", "0-0-0,* down"): 100,
        ("short_line", "ERROR 0 retry"): 40,
        ("bad_time", "{" + "x " * 7 + "…"): 3,
        ("null_payload", ""): 1,
        ("empty_payload", ""): 1,
        ("bad_utf8", "* "): 1,
    }
    assert payload_shapes(table.limit(0)).collect() == []


def test_every_quarantined_message_has_one_shape(spark, sf001):
    key = lambda r: (r.topic, r.partition, r.offset, r.reason)
    bad = [key(r) for f in (decoding.csv_decode_quarantine, decoding.json_decode_quarantine) for r in f(spark, sf001).collect()]
    got = decoding.malformed_payload_shapes(spark, sf001).collect()
    assert bad and sorted(map(key, got)) == sorted(bad)
    assert {r["shape"] for r in got if r.reason in ("null_payload", "empty_payload")} == {""}
    assert 1 < len({(r.reason, r["shape"]) for r in got}) < len(bad)
