"""Column normalisers on hand-written inputs, including the odd shapes sources send."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from feedforge.functions.casts import digits_to_long, numeric_text_to_double, safe_cast_with_default
from feedforge.functions.contacts import normalize_email, normalize_phone, normalize_status
from feedforge.functions.json import (
    dead_letter_type,
    json_date,
    json_exact_decimal,
    json_number,
    json_text,
    json_true,
    safe_json_extract,
    strict_parse,
)
from feedforge.functions.keys import surrogate_key
from feedforge.functions.text import nullify_sentinels, strip_ws
from feedforge.functions.times import instant_to_local, to_local_time


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_email(spark):
    got = one_col(
        spark,
        ["Kim@Example.ORG", "  Kim@Example.ORG \t\n", "kim@host", "", None, "ｋｉｍ＠example.org", "نستدقط@example.sa"],
        normalize_email,
    )
    assert got == ["kim@example.org", "kim@example.org", None, None, None, "kim@example.org", None]


def test_email_as_written_rejects_padding(spark):
    got = one_col(spark, ["  Kim@Example.ORG", "Kim@Example.ORG"], lambda c: normalize_email(c, as_written=True))
    assert got == [None, "kim@example.org"]


def test_email_is_idempotent(spark):
    first = one_col(spark, [" A.B@X.CO ", "x@y.zz", "bad"], normalize_email)
    second = one_col(spark, first, normalize_email)
    assert first == second


def test_phone(spark):
    got = one_col(
        spark,
        ["055 111 2222", "551112222", "+966-55-111-2222", "00966551112222", "123", "n/a", "", None,
         "٠٥٥١١١٢٢٢٢", "(055) 1112222", "0500000000"],
        normalize_phone,
    )
    assert got == ["966551112222", "966551112222", "966551112222", "00966551112222", "123", None, None, None,
                   "966551112222", "966551112222", "966500000000"]


def test_phone_as_written_keeps_empty(spark):
    assert one_col(spark, ["n/a", " "], lambda c: normalize_phone(c, as_written=True)) == ["", None]


def test_status(spark):
    got = one_col(spark, ["yes", "ina", "pending", " Active ", "0", "t", None, "ENABLED\n"], normalize_status)
    assert got == [True, False, None, True, False, None, None, True]


def test_local_time_shapes(spark):
    values = [
        "2023-12-31T22:00:00Z", "2023-12-31 22:00:00", "2023-12-31", "2023-12-31T22:00:00",
        "2023-12-31T22:00:00+02:00", "TZ", "0000-00-00 00:00:00", "", None, "2024-03-10 07:30:00.250",
        "2023-12-31T22:00:00.5Z",
    ]
    got = one_col(spark, values, to_local_time)
    assert got == [
        dt.datetime(2024, 1, 1, 1, 0), dt.datetime(2024, 1, 1, 1, 0), dt.datetime(2023, 12, 31, 0, 0),
        dt.datetime(2024, 1, 1, 1, 0), dt.datetime(2023, 12, 31, 23, 0), None, None, None, None,
        # 02:30 local in New York does not exist that day; the wall clock here is Riyadh's.
        dt.datetime(2024, 3, 10, 10, 30, 0, 250000), dt.datetime(2024, 1, 1, 1, 0, 0, 500000),
    ]


def test_instant_to_local_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-07-01T00:00:00Z",)], "s string").select(F.col("s").cast("timestamp").alias("t"))
    assert df.select(instant_to_local(F.col("t"))).first()[0] == dt.datetime(2024, 7, 1, 3, 0)


def test_surrogate_key_null_and_empty_collide(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"))).collect()]
    assert keys[0] == keys[1]
    import hashlib

    assert keys[0] == hashlib.md5(b"a|").hexdigest()


def test_safe_cast_with_default(spark):
    assert one_col(spark, ["x", None, "12", "1.0"], lambda c: safe_cast_with_default(c, "bigint", -1)) == [-1, -1, 12, -1]
    assert one_col(spark, ["y", "true", "1"], lambda c: safe_cast_with_default(c, "boolean")) == [None, True, None]
    assert one_col(spark, ["2020", "2020-01-02"], lambda c: safe_cast_with_default(c, "date")) == [None, dt.date(2020, 1, 2)]


def test_shape_checked_numbers(spark):
    assert one_col(spark, [" 123 ", "n/a", "1x3", "99999999999999999999", ""], digits_to_long) == [123, None, None, None, None]
    assert one_col(spark, ["1,2O0.00", "12", "-3.50", "abc", "1e3", "nan"], numeric_text_to_double) == [None, 12.0, -3.5, None, None, None]


def test_sentinels_and_strip(spark):
    assert one_col(spark, ["", " NULL ", "0000-00-00", "x", None], nullify_sentinels) == [None, None, None, "x", None]
    assert one_col(spark, ["\t a b \n", " x　"], strip_ws) == ["a b", "x"]


def test_strict_json_validity(spark):
    texts = [None, "   ", '{"a":1', '{"a":1} x', "{}", "[]", '{"a":1,"a":2}', "{'a':1}", '{"a": {"b": [1, 2]}}',
             '{"a":1}, "zzz"', "null", ' {"a": 1} ']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    valid, _ = strict_parse(F.col("t"))
    got = [r[0] for r in df.select(valid).collect()]
    assert got == [False, False, False, False, True, True, False, False, True, False, True, True]
    kinds = [r[0] for r in df.select(dead_letter_type(F.col("t"), valid)).collect()]
    assert kinds[:4] == ["NULL_JSON", "EMPTY_JSON", "INVALID_JSON_FORMAT", "INVALID_JSON_FORMAT"]
    assert kinds[4] is None


def test_json_extraction(spark):
    doc_text = (
        '{"m": {"id": "M1", "obj": {"x": 1}, "arr": [1], "nul": null, "num": 12, "dec": 1.50},'
        ' "amt": {"n": 190.06, "s": " 190.06 ", "bad": "abc", "b": true, "x": 1.23455},'
        ' "c": {"t": true, "ts": "true", "y": "yes", "one": 1},'
        ' "d": {"ok": "2024-06-30", "eu": "30/06/2024"}}'
    )
    df = spark.createDataFrame([(doc_text,)], "t string")
    _, doc = strict_parse(F.col("t"))
    row = df.select(
        json_text(doc, "$.m.id"), json_text(doc, "$.m.obj"), json_text(doc, "$.m.arr"), json_text(doc, "$.m.nul"),
        json_text(doc, "$.m.missing"), json_text(doc, "$.m.num"), json_text(doc, "$.m.dec"),
        json_number(doc, "$.amt.n"), json_number(doc, "$.amt.s"), json_number(doc, "$.amt.bad"), json_number(doc, "$.amt.b"),
        json_true(doc, "$.c.t"), json_true(doc, "$.c.ts"), json_true(doc, "$.c.y"), json_true(doc, "$.c.one"), json_true(doc, "$.c.none"),
        json_date(doc, "$.d.ok"), json_date(doc, "$.d.eu"),
        json_exact_decimal(doc, "$.amt.x"), json_exact_decimal(doc, "$.amt.s"), json_exact_decimal(doc, "$.amt.bad"),
    ).first()
    assert list(row) == [
        "M1", None, None, None, None, "12", "1.5",
        190.06, 190.06, None, None,
        True, True, False, False, False,
        dt.date(2024, 6, 30), None,
        Decimal("1.2346"), Decimal("190.0600"), None,
    ]


def test_safe_json_extract_kinds(spark):
    df = spark.createDataFrame([('{"a": {"n": "12", "f": 2.5, "b": "true", "d": "2024-01-02", "t": "2024-01-02T03:04:05"}}',), ("bad",)], "t string")
    rows = df.select(
        safe_json_extract(F.col("t"), "$.a.n", "INT64"), safe_json_extract(F.col("t"), "$.a.f", "FLOAT64"),
        safe_json_extract(F.col("t"), "$.a.b", "BOOL"), safe_json_extract(F.col("t"), "$.a.d", "DATE"),
        safe_json_extract(F.col("t"), "$.a.t", "DATETIME"), safe_json_extract(F.col("t"), "$.a", "STRING"),
    ).collect()
    assert list(rows[0]) == [12, 2.5, True, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5), None]
    assert list(rows[1]) == [None] * 6


def test_wall_clock_arithmetic_ignores_daylight_saving_gaps(spark):
    from feedforge.functions.times import wall_clock_as_instant, whole_units_between

    # 02:30 does not exist in New York on 2023-03-12 (the session zone of these tests)
    df = spark.createDataFrame([("2023-03-12 02:30:00", "2023-03-12 01:00:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    row = df.select(
        whole_units_between(F.col("b"), F.col("a"), 1_000_000).alias("secs"),
        F.unix_micros(wall_clock_as_instant(F.col("a"))).alias("micros"),
    ).first()
    assert row.secs == 5400 and row.micros == 1678588200000000


def test_dates_with_a_final_line_break_are_no_dates(spark):
    row = spark.range(1).select(
        safe_json_extract(F.lit('{"d": "2024-07-01\\n"}'), "$.d", "DATE"), safe_json_extract(F.lit('{"d": "2024-07-01"}'), "$.d", "DATE")
    ).first()
    assert row[0] is None and str(row[1]) == "2024-07-01"


def test_strip_ws_removes_every_unicode_white_space(spark):
    points = [c for c in range(1, 0x3100) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c, f"{chr(c)}a b{chr(c)}\n") for c in points], "c int, t string")
    stripped = {r["c"] for r in df.filter(strip_ws(F.col("t")) == "a b").collect()}
    assert stripped == {r["c"] for r in df.filter(F.regexp_replace("t", r"(?U)^\s+|\s+$", "") == "a b").collect()}
    assert {0x20, 0x85, 0xA0, 0x3000} < stripped


def test_sentinels_in_any_case(spark):
    df = spark.createDataFrame([(" NuLl ",), ("0000-00-00",), ("\u3000",), ("nullable",), ("2024-01-01",)], "t string")
    assert [r[0] for r in df.select(nullify_sentinels(F.col("t"))).collect()] == [None, None, None, "nullable", "2024-01-01"]


def test_json_values_that_look_like_containers(spark):
    text = """{"s": "{not an object", "l": "[1]", "o": {"a": 1}, "a": [1], "n": 1e2, "t": " 7.5 ", "b": true, "d": "true"}"""
    _, doc = strict_parse(F.lit(text))
    row = spark.range(1).select(
        *[json_text(doc, f"$.{k}").alias(k) for k in "sloa"],
        *[json_number(doc, f"$.{k}").alias(f"{k}_number") for k in "ntbo"],
        *[json_true(doc, f"$.{k}").alias(f"{k}_true") for k in "bdso"],
    ).first()
    assert tuple(row) == ("{not an object", "[1]", None, None, 100.0, 7.5, None, None, True, True, False, False)
