"""Open sessions against a plain count at every instant."""

import datetime as dt
from collections import defaultdict

import pytest

from connlens.operators.visitors import peak_open_sessions
from connlens.plans import traffic


def brute(sessions):
    """Sessions open at each start and each midnight, counted one by one."""
    day, best = dt.timedelta(days=1), {}
    instants = defaultdict(int)
    for start, end in sessions:
        instants[start] += 0
        midnight = start.replace(hour=0, minute=0, second=0, microsecond=0) + day
        while midnight < end:
            instants[midnight] += 0
            midnight += day
    for at in sorted(instants):
        n = sum(start <= at < end for start, end in sessions)
        if n > best.get(at.date(), (0, None))[0]:
            best[at.date()] = (n, at)
    return {(date, *x) for date, x in best.items()}


def test_peak_over_the_sessions_of_a_table(spark, sf001):
    sessions = [(r.session_start, r.session_end) for r in traffic.ip_sessions(spark, sf001).collect()]
    days = {r.date: r for r in traffic.peak_open_sessions(spark, sf001).collect()}
    starts, ends = sorted(s for s, _ in sessions), sorted(e for _, e in sessions)
    from bisect import bisect_right

    for date, r in days.items():
        assert r.peak_sessions == bisect_right(starts, r.peak_at) - bisect_right(ends, r.peak_at)
        on_day = [s for s in starts if s.date() == date]
        assert all(bisect_right(starts, s) - bisect_right(ends, s) <= r.peak_sessions for s in on_day)


@pytest.mark.parametrize("minutes", [[(0, 30), (30, 60), (30, 45)], [(1420, 1500), (1430, 1445), (10, 4000)], [(59, 61), (60, 62), (61, 63)]])
def test_peak_of_few_sessions(spark, minutes):
    base = dt.datetime(2026, 3, 2)
    sessions = [(base + dt.timedelta(minutes=a), base + dt.timedelta(minutes=b)) for a, b in minutes]
    table = spark.createDataFrame(sessions, "session_start timestamp, session_end timestamp")
    assert {tuple(r) for r in peak_open_sessions(table).collect()} == brute(sessions)
