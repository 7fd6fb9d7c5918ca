"""Stored identities that grow load by load give the ids of a full run."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedforge.operators.graph import ComponentsDidNotConverge
from feedforge.operators.identity import resolve_records
from feedforge.operators.identity_store import add_records, id_history

SCHEMA = "user_key string, source_system string, email string, phone_number string"


def invented_records(n=90, seed=3):
    """People who share made-up contacts, chains of them, and one phone that many hold."""
    rng = random.Random(seed)
    email = lambda: rng.choice([None, f"e{rng.randint(0, n)}@x.test"])
    phone = lambda: rng.choice([None, "966500000000", *[f"9665{rng.randint(0, n):08d}" for _ in range(6)]])
    rows = [(f"k{i}", rng.choice("ab"), email(), phone()) for i in range(n)]
    return [r for r in rows if r[2] or r[3]]


def test_loads_equal_full_runs(spark, scratch_dir):
    rows = invented_records()
    random.Random(1).shuffle(rows)
    days = [dt.date(2024, month, 1) for month in (1, 4, 7)]
    parts = [rows[:20], rows[20:60] + rows[:5], rows[60:]]
    held = {}  # ids by record in the order in which they were given, from full runs
    for k, (day, part) in enumerate(zip(days, parts, strict=True)):
        so_far = sum(parts[: k + 1], [])
        full = resolve_records(spark.createDataFrame(so_far, SCHEMA).distinct())
        for key, person in full.select("user_key", "global_id").collect():
            if not held.get(key) or held[key][-1][0] != person:
                held.setdefault(key, []).append((person, day))
        assert add_records(spark, scratch_dir, spark.createDataFrame(part, SCHEMA), day) == len(set(part) - set(sum(parts[:k], [])))
    want = {
        (key, person, since, ids[i + 1][1] if i + 1 < len(ids) else None) for key, ids in held.items() for i, (person, since) in enumerate(ids)
    }
    read = lambda: [tuple(r) for r in id_history(spark, scratch_dir).drop("source_system").collect()]
    assert any(until for *_, until in want)
    assert (len(read()), set(read())) == (len(want), want)
    assert add_records(spark, scratch_dir, spark.createDataFrame(rows[:50], SCHEMA), dt.date(2025, 1, 1)) == 0
    assert set(read()) == want


def test_failed_load_leaves_the_store_as_it_was(spark, scratch_dir):
    first = spark.createDataFrame([("a", "s", "a@x.test", "1")], SCHEMA)
    add_records(spark, scratch_dir, first, dt.date(2024, 1, 1))
    before = id_history(spark, scratch_dir).collect()
    chain = spark.createDataFrame([(f"c{i}", "s", f"{i}@x.test", str(i + k)) for i in range(2, 20) for k in (0, 1)], SCHEMA)
    with pytest.raises(ComponentsDidNotConverge):
        add_records(spark, scratch_dir, chain, dt.date(2024, 4, 1), max_rounds=1)
    assert id_history(spark, scratch_dir).collect() == before
    assert id_history(spark, f"{scratch_dir}/none").filter(F.lit(True)).collect() == []
