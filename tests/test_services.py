"""Service linking: one row per service, both feeds link, references resolve."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedforge.plans import services, users


def test_fact_has_one_row_per_service_and_links_both_feeds(spark, sf0001):
    members = users.members_of(spark, sf0001)
    fact = services.user_service_facts(spark, sf0001, members=members)
    staged = services.stage_services(spark, sf0001)
    assert fact.count() == staged.select("service_key").distinct().count()
    linked = {r.source_system for r in fact.filter(F.col("unified_user_id").isNotNull()).select("source_system").distinct().collect()}
    assert linked == {"system_d", "system_e"}
    dim_ids = users.unified_users(spark, sf0001, members=members).select(F.col("user_id").alias("unified_user_id"))
    assert fact.filter(F.col("unified_user_id").isNotNull()).join(dim_ids, "unified_user_id", "left_anti").count() == 0


def test_relationship_check_and_orphans(spark, sf0001):
    assert services.check_relationship(spark, sf0001).first().failures == 0
    orphans = services.orphan_services(spark, sf0001)
    assert {r.reason for r in orphans.select("reason").distinct().collect()} <= {"no_match", "ambiguous"}
    assert orphans.filter(F.col("user_reference").isNull()).count() == 0


def test_catalog_alignment_and_activity(spark):
    # made-up services and catalog
    svc = spark.createDataFrame(
        [("k1", "system_d", "1", "g1", "Data", " data-plus ", "p", True, "2024-01-01", None),
         ("k2", "system_e", "S2", None, "Thing", "UNKNOWN", "v", False, "2024-01-01", "2024-07-01"),
         ("k3", "system_e", "S3", None, "Other", None, "v", None, None, "2024-08-01")],
        "service_key string, source_system string, service_id string, unified_user_id string, service_name string,"
        " service_code string, provider string, is_active boolean, start_date string, end_date string",
    ).withColumn("start_date", F.col("start_date").cast("timestamp_ntz")).withColumn("end_date", F.col("end_date").cast("timestamp_ntz"))
    cat = spark.createDataFrame([("DATA-PLUS", "Data Plus 50GB", "DATA", None)], "service_code string, canonical_service_name string, service_category string, description string")
    import datetime as dt

    rows = {r.service_key: r for r in services.service_fact(svc, cat, dt.date(2024, 7, 1)).collect()}
    assert rows["k1"].service_name_canonical == "Data Plus 50GB" and rows["k1"].service_category == "DATA"
    assert rows["k1"].is_currently_active and rows["k1"].service_duration_days == 182
    assert rows["k2"].service_category == "UNKNOWN" and rows["k2"].service_name_canonical == "Thing"
    assert rows["k2"].is_currently_active is False and rows["k2"].service_duration_days == 182
    assert rows["k3"].service_duration_days is None and rows["k3"].is_currently_active
