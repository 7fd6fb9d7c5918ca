"""Table comparison, renamed JSON keys and merchants found by name, on invented rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from feedforge.functions.text import spelling_key
from feedforge.operators.compare import compare_tables
from feedforge.operators.renames import propose_renames
from feedforge.operators.semistructured import parse_column
from feedforge.plans.transactions import recovered_merchant_ids

ROW = "id string, name string, amount double"


def plain_differences(original, copy):
    found = set()
    for key in {r[0] for r in original + copy}:
        a, b = (Counter(r for r in side if r[0] == key) for side in (original, copy))
        if a == b:
            continue
        kind = "missing" if not b else "extra" if not a else "repeated" if set(a) == set(b) else "changed"
        columns = [c for i, c in enumerate(("id", "name", "amount")) if {r[i] for r in a} != {r[i] for r in b}]
        found.add((key, a.total(), b.total(), kind, tuple(sorted(columns)) if kind == "changed" else ()))
    return found


def test_every_difference_is_named(spark):
    rng = random.Random(4)
    original = [(rng.choice([None, *map(str, range(80))]), rng.choice([None, "a", "b "]), rng.choice([None, 1.0])) for _ in range(200)]
    copy = [r for r in original if r[0] != "7"] + [("new", None, None), original[0], original[3]]
    copy[5], copy[9] = (copy[5][0], "A", copy[5][2]), (copy[9][0], copy[9][2] and "z", 2.0)
    copy[20] = (copy[20][0], None if copy[20][2] else "1.0", None)
    rng.shuffle(copy)
    frames = [spark.createDataFrame(rows, ROW) for rows in (original, copy)]
    got = {(*r[:4], tuple(r[4])) for r in compare_tables(*frames, "id", buckets=16).collect()}
    assert got == plain_differences(original, copy)
    assert {kind for *_, kind, _ in got} == {"missing", "extra", "repeated", "changed"}
    assert compare_tables(frames[0], frames[0].orderBy("name"), "id").collect() == []


def test_renamed_keys_are_proposed(spark):
    old = [f'{{"shop": {{"id": "M{i % 50}", "open": true}}, "sum": {i}}}' for i in range(300)]
    # The shop's id moves to another key; sums are written as decimals; the rest is new or shares no value.
    new = [f'{{"shop": {{"shop_id": "M{i % 40}", "open": true}}, "total": {i}.0, "note": "n{i}", "tags": ["M1"], "gone": null}}' for i in range(100)]
    both = ['{"sum": 1, "sum_text": "1", "copy": 1}'] * 30
    docs = parse_column(spark.createDataFrame([(t,) for t in old + new + both], "text string"), "text")
    got = propose_renames(docs, ["$.shop.id", "$.sum", "$.shop.open"]).collect()
    assert {tuple(r) for r in got} == {("$.shop.id", "$.shop.shop_id", 100, 1.0), ("$.sum", "$.total", 100, 1.0)}


def test_merchants_are_found_by_spelling(spark):
    fact = [
        ("1", "M1", "Café Noël", 1.0), ("2", "M2", "مُحَمَّد", 1.0), ("3", "M3", "Twin", 1.0), ("4", "M4", "TWIN ", 1.0), ("5", "M5", None, 1.0),
        ("a", None, "\tCAFE NOËL", 2.0), ("b", None, "محمد", 2.0), ("c", None, "twin", 2.0), ("d", None, "Unknown", None), ("e", None, " ", 2.0), ("f", None, None, 2.0),
    ]
    rows = spark.createDataFrame(fact, "transaction_id string, merchant_id string, merchant_name string, transaction_amount double")
    got = {r[0]: tuple(r)[1:] for r in recovered_merchant_ids(rows).collect()}
    assert got == {
        "a": ("\tCAFE NOËL", 1, "M1", 2.0), "b": ("محمد", 1, "M2", 2.0), "c": ("twin", 2, None, 2.0), "d": ("Unknown", 0, None, None)
    }
    words = spark.createDataFrame([("ΟΔΌΣ", "οδος"), ("Ａ", "A"), ("Й", "и"), ("Łódź", "łodz")], "a string, b string")
    assert [r[0] for r in words.select(spelling_key(F.col("a")) == spelling_key(F.col("b"))).collect()] == [True, False, True, True]
