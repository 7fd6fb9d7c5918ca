"""Sketch bounds, robust statistics and learners against exact brute-force answers."""

from __future__ import annotations

import math
import random

import numpy as np
from feedforge.operators.sketches import distinct_estimate, group_quantiles, heavy_hitters


def test_heavy_hitters_bounds_on_skewed_rows(spark):
    rnd = random.Random(11)
    # made-up skewed keys: one key holds a third of the rows
    values = ["hot"] * 20000 + [f"k{int(rnd.paretovariate(1.2))}" for _ in range(40000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "m string").repartition(6)
    n = len(values)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    got = {r.value: r.lower_count for r in heavy_hitters(df, "m", k=200).collect()}
    for v, c in exact.items():
        est = got.get(v, 0)
        assert est <= c and c - est <= n / 201
    assert got["hot"] >= exact["hot"] - n / 201


def test_group_quantiles_exact_for_small_groups(spark):
    df = spark.createDataFrame([("a", float(i)) for i in range(1, 101)] + [("b", 5.0)], "k string, x double")
    got = {r.k: (r.n, r.q0, r.q1) for r in group_quantiles(df, "k", "x", [0.5, 0.9]).collect()}
    assert got == {"a": (100, 50.0, 90.0), "b": (1, 5.0, 5.0)}


def test_distinct_estimate_exact_when_small_and_close_when_large(spark):
    rows = [("small", f"c{i % 37}") for i in range(500)] + [("big", f"c{i}") for i in range(30000)] + [(None, "x"), (None, None)]
    df = spark.createDataFrame(rows, "g string, c string")
    got = {r.g: (r.rows, r.estimate) for r in distinct_estimate(df, ["g"], "c").collect()}
    assert got["small"] == (500, 37.0) and got[None] == (2, 1.0)
    assert abs(got["big"][1] - 30000) <= 0.05 * 30000


def auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
