"""Retry removal on a payload hot enough to span many slices, against the plain walk."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Row

from connlens.operators.payloads import dedupe_retries
from connlens.schemas import MESSAGE


def _brute(rows, window):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.value is None:
            kept.append((r.partition, r.offset))
            continue
        key = (r.topic, bytes(r.value))
        if key not in last or r.timestamp - last[key] > window:
            last[key] = r.timestamp
            kept.append((r.partition, r.offset))
    return sorted(kept)


@pytest.mark.parametrize("slices", [5, 24, 97])
def test_hot_payload_across_slices(spark, slices):
    rng = np.random.default_rng(11)
    base = dt.datetime(2026, 3, 2)
    rows, offset = [], 0
    # Made-up payloads: one sent very often, a few sent rarely, some null.
    plan = [(b"hot,1.2.3.4,x", 3000, 240), (b"warm", 200, 900), (b"rare", 3, 5000), (None, 20, 600)]
    for value, n, spread_s in plan:
        t = base
        for _ in range(n):
            gap = 0 if rng.random() < 0.1 else float(rng.exponential(spread_s / 3))
            if rng.random() < 0.02:
                gap += 1200
            t = t + dt.timedelta(seconds=gap)
            rows.append(Row(topic="t", partition=int(rng.integers(0, 3)), offset=offset, timestamp=t, timestamp_type=1, key=None, value=value))
            offset += 1
    df = spark.createDataFrame(rows, MESSAGE)
    got = sorted((r["partition"], r["offset"]) for r in dedupe_retries(df, 600, slices=slices).collect())
    assert got == _brute(rows, dt.timedelta(seconds=600))
