"""Real streams: windows against brute force, lateness by batch, restart, snapshots
and query groups."""

import datetime as dt
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import rows
from frames import events
from connlens.schemas import MESSAGE
from connlens.streaming.sinks import latest_snapshot_id, read_snapshot, snapshot_writer


def _window_counts(e, size, key, lateness=None):
    e = e[e["event_time"].notna()].copy()
    e["start"] = e["event_time"].dt.floor(size)
    keys = ["start"] + ([key] if key else [])
    g = e.groupby(keys, dropna=False).size().reset_index(name="n")
    if lateness is not None:
        cut = e["event_time"].max() - lateness
        g = g[g["start"] + pd.Timedelta(size) <= cut]
    return g


def _flat(g):
    return rows(tuple(x.to_pydatetime() if isinstance(x, pd.Timestamp) else (None if x is None or x != x else x) for x in r) for r in g.itertuples(index=False))


def _struct(g, size):
    out = []
    for r in g.itertuples(index=False):
        start = r[0]
        rest = tuple(None if (x is None or x != x) else x for x in r[1:])
        out.append(((start.to_pydatetime(), (start + pd.Timedelta(size)).to_pydatetime()),) + rest)
    return rows(out)


# F5-style late data: one file per micro-batch, times on 2024-01-01.
BATCHES = [
    ["00:00:10", "00:00:50", "00:01:00"],
    ["00:03:30"],
    ["00:00:20"],
    ["00:00:30", "00:02:05"],
    ["00:05:00"],
]


def _write_batches(folder, batches, first_offset=0):
    os.makedirs(folder, exist_ok=True)
    offset = first_offset
    base = time.time() - 1000
    for i, times in enumerate(batches):
        recs = []
        for t in times:
            # Made-up CSV payloads for the test.
            recs.append(
                {
                    "topic": "t",
                    "partition": 0,
                    "offset": offset,
                    "timestamp": dt.datetime(2024, 1, 1),
                    "timestamp_type": 1,
                    "key": None,
                    "value": f'2024-01-01 {t},10.0.0.1,"Desk/1.0"'.encode(),
                }
            )
            offset += 1
        table = pa.Table.from_pylist(recs, schema=spark_arrow_schema())
        path = os.path.join(folder, f"part-{first_offset + i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + first_offset + i, base + first_offset + i))
    return offset


def spark_arrow_schema():
    return pa.schema(
        [
            ("topic", pa.string()),
            ("partition", pa.int32()),
            ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")),
            ("timestamp_type", pa.int32()),
            ("key", pa.binary()),
            ("value", pa.binary()),
        ]
    )


SCHEMA = "window_start timestamp, ip string, connection_count bigint"


def _by_start(df):
    return {r["window_start"].strftime("%H:%M"): r["connection_count"] for r in df.collect()}


def test_replayed_snapshot_batch_is_skipped(spark, workdir):
    path = f"{workdir}/snap"
    write = snapshot_writer(spark, path)
    df = spark.range(3)
    write(df, 0)
    write(spark.range(10), 0)
    write(df, 1)
    assert latest_snapshot_id(spark, path) == 1
    assert spark.read.parquet(f"{path}/batch_id=0").count() == 3
    os.remove(f"{path}/batch_id=1/_SUCCESS")
    assert latest_snapshot_id(spark, path) == 0


def test_snapshot_keeps_recent_versions_only(spark, workdir):
    path = f"{workdir}/snap"
    write = snapshot_writer(spark, path, keep=2)
    for i in range(5):
        write(spark.range(i + 1), i)
    assert sorted(os.listdir(path)) == ["batch_id=3", "batch_id=4"]
    assert read_snapshot(spark, path, "id long").count() == 5


def test_message_schema_matches_landed_tables(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/csv_messages.parquet").schema
    assert [f.name for f in landed] == [f.name for f in MESSAGE]
