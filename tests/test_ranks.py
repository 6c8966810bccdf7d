"""Bracketed exact percentiles against numpy on built rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from connlens.operators.ranks import exact_rank_values


def test_exact_rank_values_match_nearest_rank(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g, n in [("one", 1), ("two", 2), ("ties", 500), ("wide", 30000)]:
        if g == "ties":
            vals = rng.integers(0, 4, n).astype(float)
        else:
            vals = rng.normal(0, 100, n).round(3)
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0001, 0.5, 0.99, 1.0]
    got = {(r["g"], r["_p"]): r["_v"] for r in exact_rank_values(df, ["g"], "v", probs).collect()}
    for g in {r[0] for r in rows}:
        v = np.sort([x for k, x in rows if k == g])
        for i, p in enumerate(probs):
            assert got[(g, i)] == v[max(1, math.ceil(p * len(v))) - 1], (g, p)
    assert df.agg(F.count("*")).first()[0] == len(rows)
