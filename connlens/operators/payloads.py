"""Payload-level jobs: duplicate deliveries and retry removal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.streaming.storage import stored

_MICROS = 1_000_000

#: Earlier than any arrival, in microseconds.
_NEVER = -(1 << 62)


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered two or more times on a topic, with copies and arrival span.

    One aggregation by the exact bytes; copies are pre-combined in every task.
    """
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .filter(F.col("copies") >= 2)
    )


def _runs(pdf: pd.DataFrame) -> list[tuple[int, int]]:
    """Start and end of each stretch of rows with the same topic and payload."""
    topics, values = pdf["topic"].to_numpy(), pdf["value"].to_numpy()
    changes = np.flatnonzero((values[1:] != values[:-1]) | (topics[1:] != topics[:-1])) + 1
    edges = [0, *changes.tolist(), len(pdf)]
    return list(zip(edges[:-1], edges[1:]))


def _walk(times: np.ndarray, last: int, window: int) -> tuple[list[int], int]:
    """Positions kept among ascending arrivals after the last kept one, and the new last kept."""
    kept = []
    while (at := int(np.searchsorted(times, last + window, side="right"))) < len(times):
        kept.append(at)
        last = int(times[at])
    return kept, last


def _slice_summary(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """What a slice does to the retry chain of the payload that it starts with.

    First a row with the slice's first and last payload and the last arrival kept of the
    latter; then, for the first payload, ``(until, last)``: if the first arrival kept here is at
    most ``until``, the last one is ``last``. Only arrivals within the window of the first one
    can be kept first, and steps with the same outcome are joined.
    """
    number, first_key, last_key, last, single = None, None, None, _NEVER, True
    first_times: list[np.ndarray] = []
    for pdf in batches:
        if not len(pdf):
            continue
        times = pdf["_t"].to_numpy()
        for a, b in _runs(pdf):
            key = (pdf["topic"].iloc[a], bytes(pdf["value"].iloc[a]))
            if number is None:
                number, first_key = int(pdf["_slice"].iloc[0]), key
            elif key != last_key:
                single = False
            if key != last_key:
                last_key, last = key, _NEVER
            if single:
                first_times.append(times[a:b])
            else:
                _, last = _walk(times[a:b], last, window)
    if number is None:
        return
    times = np.unique(np.concatenate(first_times))
    options = times[: int(np.searchsorted(times, times[0] + window, side="right")) + 1]
    outcomes = np.array([_walk(times, int(t) - window - 1, window)[1] for t in options])
    steps = np.append(outcomes[1:] != outcomes[:-1], True)
    until, outcome = options[steps], outcomes[steps]
    head = [number, *first_key, *last_key, single, None, None if last == _NEVER else last]
    rest = [[number, None, None, None, None, None, int(x), int(y)] for x, y in zip(until, outcome)]
    columns = ["slice", "first_topic", "first_value", "last_topic", "last_value", "single", "until", "last"]
    table = pd.DataFrame([head, *rest], columns=columns, dtype=object)
    yield table.astype({"slice": "int32", "single": "boolean", "until": "Int64", "last": "Int64"})


def _resolved(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """For each slice, in order, the last arrival kept before it of the payload it starts with."""
    carried_key, carried, head, done = None, _NEVER, None, True
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if pd.isna(row.until):
                head, done = row, False
                key = (row.first_topic, bytes(row.first_value))
                before = carried if key == carried_key else _NEVER
                out.append((row.slice, before))
                # Until a step below says otherwise, this slice keeps none of its first payload.
                carried_key, carried = key, before
                if not row.single:
                    carried_key, carried, done = (row.last_topic, bytes(row.last_value)), int(row.last), True
            elif not done and row.until > carried + window:
                carried, done = int(row.last), True
        yield pd.DataFrame(out, columns=["slice", "before"])


def dedupe_retries(messages: DataFrame, window_seconds: int = 600, slices: int | None = None) -> DataFrame:
    """The messages left after dropping producer retries, with all their columns.

    Per payload, in arrival order (broker time, partition, offset), a message is kept if it
    is the first or arrived more than ``window_seconds`` after the last kept message; null
    payloads are always kept.

    Messages are range-partitioned once by (payload, arrival) into slices, so a payload sent
    very often spreads over many tasks. A slice depends on those before it only through the
    last arrival kept of the payload it starts with. Each slice states what follows from
    that arrival; one task reads these statements in slice order, row by row, and a second
    pass over the slices keeps the messages. Two numbers per slice reach the driver.
    """
    spark = messages.sparkSession
    window = window_seconds * _MICROS
    cols = messages.columns
    if slices is None:
        slices = max(8, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["topic", "_hash", "value", "_t", "partition", "offset"]
    dealt = (
        messages.filter(F.col("value").isNotNull())
        .withColumns({"_hash": F.xxhash64("value"), "_t": F.unix_micros("timestamp")})
        .repartitionByRange(slices, *order)
        .sortWithinPartitions(*order)
        .checkpoint()
        .withColumn("_slice", F.spark_partition_id())
    )
    schema = (
        "slice int, first_topic string, first_value binary, last_topic string, last_value binary, "
        "single boolean, until long, last long"
    )
    summaries = stored(dealt.mapInPandas(lambda x: _slice_summary(x, window), schema), "retry-slices")
    in_order = summaries.repartition(1).sortWithinPartitions("slice", F.col("until").asc_nulls_first())
    before = {r["slice"]: r["before"] for r in in_order.mapInPandas(lambda x: _resolved(x, window), "slice int, before long").collect()}

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last = None, _NEVER
        for pdf in batches:
            times, kept = pdf["_t"].to_numpy(), []
            for a, b in _runs(pdf) if len(pdf) else []:
                key = (pdf["topic"].iloc[a], bytes(pdf["value"].iloc[a]))
                if key != last_key:
                    last = before[int(pdf["_slice"].iloc[0])] if last_key is None else _NEVER
                    last_key = key
                more, last = _walk(times[a:b], last, window)
                kept += [a + i for i in more]
            yield pdf.iloc[kept][cols]

    return messages.filter(F.col("value").isNull()).unionByName(dealt.mapInPandas(keep, messages.schema))
