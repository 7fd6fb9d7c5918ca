"""Transaction validation and flattening against Python's strict JSON reading."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from feedforge.plans import transactions
from feedforge.sources.feeds import FEED_SCHEMAS


def python_reading(text):
    if text is None or text.strip() == "":
        return False, None

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return True, json.loads(text, object_pairs_hook=no_repeats)
    except ValueError:
        return False, None


def dig(doc, *path):
    for p in path:
        if not isinstance(doc, dict):
            return None
        doc = doc.get(p)
    return doc


def test_staging_matches_python_json(spark, odd):
    got = transactions.stage_transactions(spark, odd).toPandas()
    raw = pd.read_parquet(f"{odd}/txn_feed.parquet")
    assert len(got) == len(raw)
    for text, g in zip(raw.transaction_data, got.itertuples()):
        ok, doc = python_reading(text)
        assert ok == g.is_valid_json, text
        if not ok:
            assert g.merchant_id is None and g.is_halal_certified is False
            continue
        mid = dig(doc, "merchant", "id")
        mid = None if isinstance(mid, (dict, list)) else mid
        assert (mid if mid is None or isinstance(mid, str) else json.dumps(mid)) == g.merchant_id
        cert = dig(doc, "certification", "halal_certified")
        assert (cert is True or cert == "true") == g.is_halal_certified
        cur = dig(doc, "transaction", "amount", "currency")
        if isinstance(cur, str):
            assert cur.upper() == g.currency_code


def test_fact_plus_dead_letters_equal_distinct_input(spark, odd):
    raw = transactions.raw_transactions(spark, odd)
    fact = transactions.fact_transactions(spark, odd)
    dlq = transactions.dead_letter_rows(raw)
    assert fact.count() + dlq.count() == raw.distinct().count()
    assert fact.select("transaction_id").distinct().count() == fact.count()
    types = {r.error_type for r in dlq.select("error_type").distinct().collect()}
    assert types <= {"NULL_JSON", "EMPTY_JSON", "INVALID_JSON_FORMAT"}


def test_made_up_documents(spark):
    # made-up transaction rows covering the document shapes the feed sends
    rows = [
        ("T1", "Shop", '{"merchant": {"id": "M1"}, "transaction": {"amount": {"value": "12.5", "currency": " sar"},'
         ' "timestamp": "2024-01-01T10:00:00"}, "certification": {"halal_certified": "true", "expiry_date": "2024-07-01"}}',
         "2024-01-01 07:05:00"),
        ("T2", "Shop", "{}", "2024-01-01 07:05:00"),
        ("T3", " shop ", None, "2024-01-01 07:05:00"),
        ("T4", "Shop", '{"merchant": {"id": "M1"}} trailing', "2024-01-01 07:05:00"),
        ("T5", "Shop", '{"merchant": {"merchant_id": "M9"}, "certification": {"halal_certified": 1, "expiry_date": "30/06/2024"}}',
         "2024-01-01 07:05:00"),
    ]
    raw = spark.createDataFrame(rows, FEED_SCHEMAS["txn_feed"])
    staged = {r.transaction_id: r for r in transactions.stage_transaction_rows(raw).collect()}
    t1 = staged["T1"]
    assert t1.is_valid_json and t1.transaction_amount == 12.5 and t1.currency_code == " SAR"
    assert t1.is_halal_certified and str(t1.transaction_timestamp) == "2024-01-01 13:00:00"
    assert staged["T2"].is_valid_json and staged["T2"].merchant_name_resolved == "Shop" and not staged["T2"].is_halal_certified
    assert not staged["T3"].is_valid_json and staged["T3"].merchant_name_resolved == " shop "
    assert not staged["T4"].is_valid_json
    assert staged["T5"].merchant_id is None and not staged["T5"].is_halal_certified and staged["T5"].certificate_expiry_date is None
    fact = {r.transaction_id: r for r in transactions.transactions_fact(transactions.stage_transaction_rows(raw)).collect()}
    assert fact["T1"].is_certificate_valid and fact["T1"].days_until_certificate_expiry == 0
    assert fact["T1"].transaction_hour == 13 and set(fact) == {"T1", "T2", "T5"}


def test_reconcile_and_registry(spark, odd):
    assert all(r.ok for r in transactions.reconcile_transactions(spark, odd).collect())
    reg = {r.path: r for r in transactions.json_key_registry(spark, odd).collect()}
    for path in transactions.WHITELISTED_PATHS:
        assert reg[path].known
    assert reg["$.merchant"].known and reg["$.merchant"].missing_count == 0
    leaf = reg["$.merchant.id"]
    valid = transactions.parsed_rows(transactions.raw_transactions(spark, odd).distinct()).filter("is_valid_json").count()
    assert leaf.doc_count + leaf.missing_count == valid


def test_alias_resolution(spark, odd):
    df = transactions.json_alias_resolution(spark, odd)
    assert df.filter((F.col("id_source") == "alias") & F.col("merchant_id").isNull()).count() == 0
    assert df.filter(F.col("id_source").isNull() & F.col("merchant_id").isNotNull()).count() == 0
