"""Window counts that are published early and again whenever late events change them.

A window's counts are first published a minute after its end. Events that arrive later are added
to them and published at the end of the minute in which they arrived. Each window keeps its counts
in state until no event can change it any more. Everything depends on broker times only, so the
results do not depend on how the stream is cut into batches.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from connlens.functions import utc_minute
from connlens.operators import decode
from connlens.streaming.group import QueryGroup
from connlens.streaming.sinks import append_sink

_MINUTE, _HOUR = 60_000, 3_600_000

#: Parts, by key, in which the windows of an hour are kept.
SLICES = 4

_OUT = "metric string, start long, key_value string, revision int, published long, connection_count long"


class WindowCounts:
    """Counts by window and key, with what waits for its time of publication (in milliseconds)."""

    def __init__(self, text: str | None = None):
        held = json.loads(text) if text else [[], []]
        #: Last revision and count per window and key.
        self.published: dict[tuple[int, str | None], tuple[int, int]] = {(w, k): (r, n) for w, k, r, n in held[0]}
        self.waiting: dict[int, Counter] = defaultdict(Counter)
        for at, window, key, n in held[1]:
            self.waiting[at][window, key] = n

    def add(self, times: Iterable[int], windows: Iterable[int], keys: Iterable[str | None]) -> None:
        """Count events, given by their times of publication, windows and keys."""
        for at, window, key in zip(times, windows, keys):
            self.waiting[at][window, key] += 1

    def text(self) -> str:
        published = [(window, key, revision, n) for (window, key), (revision, n) in self.published.items()]
        waiting = [(at, window, key, n) for at, counts in self.waiting.items() for (window, key), n in counts.items()]
        return json.dumps([published, waiting])

    def publish(self, until: int) -> Iterator[tuple[int, str | None, int, int, int]]:
        """``(window, key, revision, time, count)`` of all that is due, in order of time."""
        for at in sorted(t for t in self.waiting if t <= until):
            for x, n in self.waiting.pop(at).items():
                revision, count = self.published.get(x, (-1, 0))
                self.published[x] = revision + 1, count + n
                yield *x, revision + 1, at, count + n

    def forget(self, before: int) -> None:
        """Drop the counts of windows that start before the given time."""
        self.published = {x: held for x, held in self.published.items() if x[0] >= before}


def revised_counts(events: DataFrame, accept: int, delay: str) -> DataFrame:
    """Per-minute counts per address and agent of a stream with ``arrival`` times, with all their revisions.

    Events that arrive more than ``accept`` minutes after their window's end are left out.
    ``delay`` is how far arrival times may lag behind the latest one seen. The windows of an
    hour share their state, in ``SLICES`` parts by key.
    """
    of = lambda metric, key: F.struct(F.lit(metric).alias("metric"), F.col(key).alias("key_value"))
    millis = lambda time: (F.unix_micros(time) / 1000).cast("long")
    start = millis(utc_minute(F.col("event_time"))).alias("start")
    end = F.col("start") + _MINUTE
    rows = events.where("event_time is not null").select("arrival", start, F.inline(F.array(of("ip", "ip"), of("agent", "browser"))))
    rows = rows.where(F.unix_micros("arrival") <= (end + accept * _MINUTE) * 1000)
    published = F.greatest(end + _MINUTE, millis(utc_minute(F.col("arrival"))) + _MINUTE)
    hour = F.floor(F.col("start") / _HOUR) * _HOUR
    rows = rows.select("*", published.alias("published"), hour.alias("hour"), F.pmod(F.xxhash64("key_value"), F.lit(SLICES)).alias("slice"))

    def revise(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        metric, hour, _ = group
        counts = WindowCounts(state.get[0] if state.exists else None)
        for batch in batches:
            keys = (key if isinstance(key, str) else None for key in batch["key_value"].tolist())
            counts.add(batch["published"].tolist(), batch["start"].tolist(), keys)
        now = state.getCurrentWatermarkMs()
        due = list(counts.publish(now))
        counts.forget(now - (accept + 1) * _MINUTE)
        if counts.waiting or counts.published:
            state.update((counts.text(),))
            # The timer fires once the watermark has passed it.
            state.setTimeoutTimestamp(max(now, min(counts.waiting) - 1 if counts.waiting else int(hour) + _HOUR + accept * _MINUTE))
        elif state.exists:
            state.remove()
        if due:
            start, key, revision, published, count = zip(*due)
            # Typed arrays spare pandas the search for each column's type.
            numbers = {"start": start, "revision": revision, "published": published, "connection_count": count}
            yield pd.DataFrame({"metric": metric, "key_value": key} | {name: np.array(values) for name, values in numbers.items()})

    found = rows.withWatermark("arrival", delay).groupBy("metric", "hour", "slice").applyInPandasWithState(
        revise, _OUT, "counts string", "append", GroupStateTimeout.EventTimeTimeout
    )
    time = lambda column: F.timestamp_millis(column)
    return found.select("metric", time("start").alias("window_start"), "key_value", "revision", time("published").alias("published_at"), "connection_count")


def revised_metrics(
    messages: DataFrame, output: str, wire: str = "csv", accept: int = 24 * 60, delay: str = "10 minutes", trigger: dict | None = None
) -> QueryGroup:
    """Append every published count of a record stream to ``output`` as Parquet."""
    renamed = messages.withColumnRenamed("timestamp", "arrival")
    decoder = decode.decode_csv if wire == "csv" else decode.decode_json
    events = decoder(renamed, keep=["arrival"], outputs=("ip", "browser", "event_time"))
    return QueryGroup({"revisions": append_sink(revised_counts(events, accept, delay), output, "parquet", trigger=trigger)})
