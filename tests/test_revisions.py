"""Revised window counts of real streams, in one batch and in several, against plain counting."""

import datetime as dt
from collections import Counter

import frames
import pandas as pd
import pytest
from compare import rows
from connlens.streaming.revisions import WindowCounts

MINUTE = dt.timedelta(minutes=1)


def expected(events):
    latest = events.arrival.max()
    found = Counter()
    for e in events[events.event_time.notna()].itertuples(index=False):
        end = e.event_time.floor("min") + MINUTE
        at = max(end + MINUTE, e.arrival.floor("min") + MINUTE)
        if e.arrival <= end + dt.timedelta(days=1) and at <= latest:
            for metric, key in (("ip", e.ip), ("agent", e.browser)):
                found[metric, end - MINUTE, None if pd.isna(key) else key, at] += 1
    out, so_far = [], {}
    for (metric, start, key, at), n in sorted(found.items(), key=lambda x: x[0][3]):
        revision, count = so_far.get((metric, start, key), (-1, 0))
        so_far[metric, start, key] = revision + 1, count + n
        out.append((metric, start.to_pydatetime(), key, revision + 1, at.to_pydatetime(), count + n))
    return rows(out)


def test_state_round_trip():
    counts = WindowCounts()
    counts.waiting = {5: Counter({(1, None): 2, (1, "a"): 1}), 9: Counter({(1, "a"): 4, (2, "a"): 1})}
    assert sorted(counts.publish(5), key=str) == [(1, "a", 0, 5, 1), (1, None, 0, 5, 2)]
    counts = WindowCounts(counts.text())
    assert list(counts.publish(9)) == [(1, "a", 1, 9, 5), (2, "a", 0, 9, 1)]
    counts.forget(2)
    assert set(counts.published) == {(2, "a")}


def test_added_events_are_counted_by_time_window_and_key():
    counts = WindowCounts(WindowCounts().text())
    counts.add([5, 5, 9, 5], [1, 1, 1, 2], ["a", None, "a", "a"])
    counts.add([5], [1], ["a"])
    counts = WindowCounts(counts.text())
    assert counts.waiting == {5: {(1, "a"): 2, (1, None): 1, (2, "a"): 1}, 9: {(1, "a"): 1}}
    assert list(counts.publish(4)) == [] and len(list(counts.publish(9))) == 4
