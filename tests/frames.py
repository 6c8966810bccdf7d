"""Pandas frames of decoded events built with the plain-Python rules, for brute-force
comparisons."""

from __future__ import annotations

import functools

import brute
import pandas as pd
import pyarrow.parquet as pq


@functools.lru_cache(maxsize=8)
def messages(root: str, topic: str) -> pd.DataFrame:
    df = pq.read_table(f"{root}/{topic}.parquet").to_pandas()
    df["timestamp"] = pd.to_datetime(df["timestamp"], utc=True).dt.tz_localize(None)
    return df


@functools.lru_cache(maxsize=8)
def events(root: str, wire: str) -> pd.DataFrame:
    topic = "csv_messages" if wire == "csv" else "json_messages"
    m = messages(root, topic)
    rule = brute.decode_csv if wire == "csv" else brute.decode_json
    decoded = [rule(v) for v in m["value"]]
    out = pd.DataFrame(
        {
            "wire": wire,
            "topic": m["topic"],
            "partition": m["partition"],
            "offset": m["offset"],
            "arrival": m["timestamp"],
            "timestamp": [d[0] for d in decoded],
            "ip": [d[1] for d in decoded],
            "browser": [d[2] for d in decoded],
            "event_time": pd.to_datetime(pd.Series([d[3] for d in decoded], dtype="object")),
        }
    )
    return out


def both(root: str) -> pd.DataFrame:
    return pd.concat([events(root, "csv"), events(root, "json")], ignore_index=True)
