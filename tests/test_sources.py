"""CSV round trips and versioned tables."""

from __future__ import annotations

from feedforge.sources.csv import read_text_csv, write_text_csv
from feedforge.sources.store import publish, read_published
from tests.bags import bag


def test_csv_round_trip_keeps_nulls_empties_and_line_breaks(spark, scratch_dir):
    # made-up feed rows with embedded quotes, commas, line breaks and padding
    rows = [
        ("T1", None, '{"a": "x""y",\n "b": [1, 2]}', ""),
        ("T2", "", None, "  "),
        ("T3", ' say "hi" ', "a,b", "c\r\nd"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    write_text_csv(df, f"{scratch_dir}/csv")
    back = read_text_csv(spark, f"{scratch_dir}/csv", ["a", "b", "c", "d"])
    assert bag(back) == bag(df)


def test_publish_makes_new_versions(spark, scratch_dir):
    t = f"{scratch_dir}/table"
    publish(spark.createDataFrame([(1,)], "x int"), t)
    publish(spark.createDataFrame([(2,), (3,)], "x int"), t)
    assert sorted(r.x for r in read_published(spark, t).collect()) == [2, 3]
