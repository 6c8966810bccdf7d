"""Traffic, quality and lateness jobs against brute-force pandas versions."""

import math

import numpy as np
import pandas as pd
import pytest
from compare import rows, spark_rows
from frames import both, events, messages

from connlens.plans import traffic

MIN = pd.Timedelta(minutes=1)


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def frame_rows(df: pd.DataFrame) -> list:
    return rows([tuple(_none(x) for x in r) for r in df.itertuples(index=False)])


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_decode_quality_hourly(spark, root):
    e = both(root)
    e["hour"] = e["arrival"].dt.floor("h")
    lag = e["arrival"] - e["event_time"]
    e["undecoded"] = e["timestamp"].isna() & e["ip"].isna() & e["browser"].isna()
    e["null_time"] = e["event_time"].isna()
    e["null_ip"] = e["ip"].isna()
    e["null_agent"] = e["browser"].isna()
    e["late"] = lag > pd.Timedelta(seconds=60)
    e["ahead"] = lag < pd.Timedelta(0)
    g = e.groupby(["topic", "hour"]).agg(
        messages=("wire", "size"),
        undecoded=("undecoded", "sum"),
        null_time=("null_time", "sum"),
        null_ip=("null_ip", "sum"),
        null_agent=("null_agent", "sum"),
        late=("late", "sum"),
        ahead=("ahead", "sum"),
    ).reset_index()
    assert spark_rows(traffic.decode_quality_hourly(spark, root)) == frame_rows(g)


def _valid_ip(ip):
    if ip is None:
        return False
    parts = ip.split(".")
    if len(parts) != 4:
        return False
    for p in parts:
        if not p.isascii() or not p.isdigit() or (len(p) > 1 and p[0] == "0") or int(p) > 255:
            return False
    return True


def test_invalid_ip_values(spark, root):
    e = both(root)
    bad = e[[not _valid_ip(i) for i in e["ip"]]]
    g = bad.groupby(["wire", "ip"], dropna=False).size().reset_index(name="n")
    assert spark_rows(traffic.invalid_ip_values(spark, root)) == frame_rows(g)


def test_duplicate_payloads(spark, root):
    m = pd.concat([messages(root, "csv_messages"), messages(root, "json_messages")])
    m = m[m["value"].notna()]
    g = m.groupby(["topic", "value"]).agg(copies=("offset", "size"), first=("timestamp", "min"), last=("timestamp", "max"))
    g = g[g["copies"] >= 2].reset_index()
    assert spark_rows(traffic.duplicate_payloads(spark, root)) == frame_rows(g)


def test_offset_gaps(spark, root):
    m = pd.concat([messages(root, "csv_messages"), messages(root, "json_messages")])
    out = []
    for (topic, part), g in m.groupby(["topic", "partition"]):
        offs = np.unique(g["offset"].to_numpy())
        for a, b in zip(offs[:-1], offs[1:]):
            if b - a > 1:
                out.append((topic, int(part), int(a + 1), int(b - 1), int(b - a - 1)))
    assert spark_rows(traffic.offset_gaps(spark, root)) == rows(out)


def test_lateness_profile_hourly(spark, root):
    e = both(root)
    e = e[e["event_time"].notna()].copy()
    e["hour"] = e["arrival"].dt.floor("h")
    e["lat"] = (e["arrival"] - e["event_time"]).dt.total_seconds()
    out = []
    for (wire, hour), g in e.groupby(["wire", "hour"]):
        v = np.sort(g["lat"].to_numpy())
        n = len(v)
        out.append((wire, hour.to_pydatetime(), n, float(v[math.ceil(0.5 * n) - 1]), float(v[math.ceil(0.99 * n) - 1]), float(v[-1]), int((v > 60).sum())))
    assert spark_rows(traffic.lateness_profile_hourly(spark, root)) == rows(out)


def test_late_arrivals_minute(spark, root):
    e = events(root, "csv")
    e = e[e["event_time"].notna()].sort_values(["arrival", "partition", "offset"])
    prior = e["event_time"].cummax().shift(1)
    wm = prior - MIN
    end = e["event_time"].dt.floor("min") + MIN
    late = e[wm.notna() & (end <= wm)].assign(watermark=wm)
    expected = late[["topic", "partition", "offset", "event_time", "arrival", "watermark"]]
    assert spark_rows(traffic.late_arrivals_minute(spark, root)) == frame_rows(expected)


def test_dedupe_retried_messages(spark, root):
    m = messages(root, "csv_messages").sort_values(["timestamp", "partition", "offset"])
    kept = []
    last = {}
    for r in m.itertuples(index=False):
        if r.value is None:
            kept.append((r.partition, r.offset))
            continue
        t = last.get(r.value)
        if t is None or r.timestamp - t > pd.Timedelta(minutes=10):
            last[r.value] = r.timestamp
            kept.append((r.partition, r.offset))
    got = sorted((r["partition"], r["offset"]) for r in traffic.dedupe_retried_messages(spark, root).collect())
    assert got == sorted(kept)


def test_ip_sessions(spark, root):
    e = events(root, "csv")
    e = e[e["event_time"].notna() & e["ip"].notna()]
    out = []
    for ip, g in e.groupby("ip"):
        t = np.sort(g["event_time"].to_numpy())
        start, last, n = t[0], t[0], 1
        for x in t[1:]:
            if x - last >= np.timedelta64(30, "m"):
                out.append((ip, start, last + np.timedelta64(30, "m"), n))
                start, n = x, 0
            last = x
            n += 1
        out.append((ip, start, last + np.timedelta64(30, "m"), n))
    out = [(a, pd.Timestamp(b).to_pydatetime(), pd.Timestamp(c).to_pydatetime(), d) for a, b, c, d in out]
    assert spark_rows(traffic.ip_sessions(spark, root)) == rows(out)


def test_new_ip_first_seen(spark, root):
    e = events(root, "csv")
    e = e[e["event_time"].notna() & e["ip"].notna()]
    first = e.sort_values(["event_time", "arrival", "partition", "offset"]).groupby("ip").head(1)
    assert spark_rows(traffic.new_ip_first_seen(spark, root)) == frame_rows(first[["ip", "event_time", "partition", "offset"]])


def test_sliding_10min_by_ip(spark, root):
    e = events(root, "csv")
    e = e[e["event_time"].notna()]
    parts = []
    for k in range(10):
        start = e["event_time"].dt.floor("min") - k * MIN
        parts.append(pd.DataFrame({"start": start, "ip": e["ip"]}))
    w = pd.concat(parts)
    g = w.groupby(["start", "ip"], dropna=False).size().reset_index(name="n")
    expected = rows((((s.to_pydatetime(), (s + 10 * MIN).to_pydatetime()), ip, n)) for s, ip, n in g.itertuples(index=False))
    got = rows(((r["window"]["start"], r["window"]["end"]), r["ip"], r["connection_count"]) for r in traffic.sliding_10min_by_ip(spark, root).collect())
    assert got == expected


def test_distinct_agents_per_ip(spark, root):
    e = both(root)
    e = e[e["ip"].notna() & e["browser"].notna()]
    g = e.groupby("ip").agg(d=("browser", "nunique"), n=("browser", "size")).reset_index()
    assert spark_rows(traffic.distinct_agents_per_ip(spark, root)) == frame_rows(g[g["d"] >= 3])


def test_agent_share_by_day(spark, root):
    e = events(root, "csv")
    e = e[e["event_time"].notna()].copy()
    e["date"] = e["event_time"].dt.date
    g = e.groupby(["date", "browser"], dropna=False).size().reset_index(name="n")
    g["share"] = g["n"] / g.groupby("date")["n"].transform("sum")
    got = traffic.agent_share_by_day(spark, root)
    assert spark_rows(got) == frame_rows(g)
    sums = {r[0]: r[1] for r in got.groupBy("date").sum("share").collect()}
    assert all(abs(v - 1) < 1e-9 for v in sums.values())


def test_hourly_connections_by_wire(spark, root):
    e = both(root)
    e = e[e["event_time"].notna()].copy()
    e["hour"] = e["event_time"].dt.floor("h")
    g = e.pivot_table(index="hour", columns="wire", values="offset", aggfunc="size", fill_value=0).reset_index()
    for w in ["csv", "json"]:
        if w not in g:
            g[w] = 0
    g["total"] = g["csv"] + g["json"]
    assert spark_rows(traffic.hourly_connections_by_wire(spark, root)) == frame_rows(g[["hour", "csv", "json", "total"]])


def test_volume_anomaly_minutes(spark, root):
    e = events(root, "csv")
    lo, hi = pd.Timestamp("2026-03-02"), pd.Timestamp("2026-03-16")
    t = e["event_time"]
    t = t[(t >= lo) & (t < hi)]
    grid = pd.date_range(lo, hi, freq="min", inclusive="left")
    counts = t.dt.floor("min").value_counts().reindex(grid, fill_value=0)
    df = pd.DataFrame({"m": grid, "n": counts.to_numpy()})
    df["hod"] = df["m"].dt.hour
    stats = df.groupby("hod")["n"].agg(["mean", lambda s: s.std(ddof=0)])
    stats.columns = ["mean", "sd"]
    df = df.join(stats, on="hod")
    flagged = df[df["n"] > df["mean"] + 3 * df["sd"]][["m", "n", "mean", "sd"]]
    assert spark_rows(traffic.volume_anomaly_minutes(spark, root)) == frame_rows(flagged)


@pytest.mark.parametrize("threshold", [3, 20])
def test_rate_limit_alerts(spark, root, threshold):
    e = events(root, "csv")
    e = e[e["event_time"].notna() & e["ip"].notna()].copy()
    e["m"] = e["event_time"].dt.floor("min")
    g = e.groupby(["m", "ip"]).size().reset_index(name="n")
    assert spark_rows(traffic.rate_limit_alerts(spark, root, threshold)) == frame_rows(g[g["n"] >= threshold])


def test_archive_stream_reconcile(spark, root):
    import brute

    a = pd.read_parquet(f"{root}/archive_rows.parquet")
    ad = pd.Series([None if (t := brute.parse_time(x)) is None else t.date() for x in a["timestamp"]], dtype="object")
    e = events(root, "csv")
    sd = pd.Series([None if pd.isna(x) else x.date() for x in e["event_time"]], dtype="object")
    ac = ad.value_counts(dropna=False)
    sc = sd.value_counts(dropna=False)
    keys = set(ac.index) | set(sc.index)
    out = []
    for k in keys:
        x, y = int(ac.get(k, 0)), int(sc.get(k, 0))
        out.append((None if k is None or (isinstance(k, float) and math.isnan(k)) else k, x, y, x - y))
    assert spark_rows(traffic.archive_stream_reconcile(spark, root)) == rows(out)


def test_approx_distinct_ips_per_day(spark, root):
    e = both(root)
    e = e[e["event_time"].notna() & e["ip"].notna()].copy()
    e["date"] = e["event_time"].dt.date
    exact = e.groupby("date")["ip"].nunique().to_dict()
    got = {r["date"]: r["estimated_distinct_ips"] for r in traffic.approx_distinct_ips_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


def test_approx_heavy_hitter_ips(spark, root):
    e = both(root)
    ips = e["ip"].dropna()
    n = len(ips)
    exact = ips.value_counts()
    got = {r["ip"]: r["estimated_count"] for r in traffic.approx_heavy_hitter_ips(spark, root).collect()}
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
    for ip, est in got.items():
        assert exact[ip] >= 0.009 * n
        assert abs(est - exact[ip]) <= 0.001 * n


def test_approx_top_agents(spark, root):
    e = both(root)
    b = e["browser"].dropna()
    n = len(b)
    exact = b.value_counts()
    c20 = exact.iloc[19] if len(exact) >= 20 else exact.iloc[-1]
    got = traffic.approx_top_agents(spark, root).collect()
    assert len(got) <= 20
    reported = {r["browser"]: r["estimated_count"] for r in got}
    for agent, c in exact.items():
        if c > c20 + 0.001 * n:
            assert agent in reported
    for agent, est in reported.items():
        assert exact[agent] >= c20 - 0.001 * n
        assert abs(est - exact[agent]) <= 0.001 * n
    ranks = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranks] == list(range(1, len(got) + 1))
    assert [(-r["estimated_count"], r["browser"]) for r in ranks] == sorted((-r["estimated_count"], r["browser"]) for r in ranks)
