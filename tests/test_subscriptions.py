"""Subscription reports against plain Python loops over small made-up services."""

from __future__ import annotations

import datetime as dt
import random

from feedforge.plans import subscriptions
from tests.bags import bag

SCHEMA = (
    "service_key string, unified_user_id string, service_name_canonical string, source_system string,"
    " service_category string, start_date timestamp_ntz, end_date timestamp_ntz"
)


def made_up_services(n=600):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        # one person holds a third of all services; some rows lack a value or end before they start
        person = "hot" if i % 3 == 0 else rnd.choice(["p1", "p2", "p3", None])
        start = dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randrange(400))
        end = rnd.choice([None, *[start + dt.timedelta(days=rnd.randrange(-2, 9))] * 30])
        rows.append((f"k{i:04}", person, rnd.choice(["Data", "Voice", None]), "s", rnd.choice(["D", "V", None]),
                     None if i % 50 == 0 else start, end))
    return rows


def test_overlaps_equal_pairwise_comparison(spark):
    rows = made_up_services()
    running = [r for r in rows if r[1] and r[2] and r[5] and (r[6] is None or r[6] > r[5])]
    want = {}
    for r in running:
        ends = [o[6] for o in running if o[1:3] == r[1:3] and (o[5], o[0]) < (r[5], r[0])]
        if any(e is None or e > r[5] for e in ends):
            want[r[0]] = None if None in ends else max(ends)
    got = subscriptions.overlaps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(want) and {r.service_key: r.covered_until for r in got} == want


def test_monthly_movement_equals_counting(spark):
    rows = made_up_services()
    kept = [(r[4], r[5].date(), r[6] and r[6].date()) for r in rows if r[5] and (r[6] is None or r[6] >= r[5])]
    first = min(k[1] for k in kept).replace(day=1)
    months = [dt.date(y, m, 1) for y in (2024, 2025) for m in range(1, 13) if first <= dt.date(y, m, 1) <= dt.date(2024, 9, 1)]
    want = {}
    for category in {k[0] for k in kept}:
        mine = [k for k in kept if k[0] == category]
        for m in months:
            later = (m + dt.timedelta(days=32)).replace(day=1)
            want[(category, m, sum(m <= s < later for _, s, _ in mine), sum(e is not None and m <= e < later for _, _, e in mine),
                  sum(s < later and (e is None or e >= later) for _, s, e in mine))] = 1
    df = spark.createDataFrame(rows, SCHEMA)
    assert bag(subscriptions.monthly_movement(df, dt.date(2024, 9, 15))) == want
    assert subscriptions.monthly_movement(df, dt.date(2020, 1, 1)).count() == 0
    assert subscriptions.monthly_movement(df.limit(0)).count() == 0
