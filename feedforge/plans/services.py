"""Services: stage two service feeds, link them to resolved people, align to the catalog.

Service feed D references users by raw source id (looked up in the identity crosswalk),
feed E by email (looked up among the emails of each identity's member records). The
catalog is a small reference table; Spark broadcasts it when its size allows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.calendar import days_between
from feedforge.functions.contacts import normalize_email, normalize_status
from feedforge.functions.keys import surrogate_key
from feedforge.functions.text import strip_ws
from feedforge.functions.times import LOCAL_ZONE, to_local_time
from feedforge.operators.quality import NOT_NULL, RELATIONSHIPS, UNIQUE, Rule, quality_report, raise_on_errors
from feedforge.plans import users
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.feeds import read_feed
from feedforge.sources.store import publish, read_published

DEFAULT_AS_OF = dt.date(2024, 7, 1)


@dataclass(frozen=True)
class ServiceFeed:
    """Column mapping of one service source system; one of the user references is set."""

    table: str
    service_id: str
    name: str
    code: str
    provider: str
    status: str
    start: str
    end: str
    user_id: str | None = None
    user_email: str | None = None


SERVICE_FEEDS = (
    ServiceFeed("services_d", "service_id", "service_name", "service_code", "provider", "status", "start_date", "end_date", user_id="user_id"),
    ServiceFeed("services_e", "svc_id", "svc_description", "category", "vendor", "active_flag", "activation_dt", "expiry_dt", user_email="user_reference"),
)

STAGED_SERVICE_COLUMNS = [
    "source_system", "service_id", "service_key", "service_name", "service_code", "user_id_raw",
    "user_reference_email", "provider", "is_active", "status_raw", "start_date", "end_date",
]

FACT_COLUMNS = [
    "service_key", "source_system", "service_id", "unified_user_id", "service_name_raw",
    "service_name_canonical", "service_category", "service_description", "provider", "is_active",
    "start_date", "end_date", "is_currently_active", "service_duration_days",
]


def stage_service_feed(raw: DataFrame, feed: ServiceFeed, zone: str = LOCAL_ZONE) -> DataFrame:
    service_id = F.col(feed.service_id).cast("string")
    none = F.lit(None).cast("string")
    return raw.select(
        F.col("source_system"),
        service_id.alias("service_id"),
        surrogate_key(F.col("source_system"), service_id).alias("service_key"),
        F.col(feed.name).alias("service_name"),
        F.col(feed.code).alias("service_code"),
        (F.col(feed.user_id) if feed.user_id else none).alias("user_id_raw"),
        (normalize_email(F.col(feed.user_email)) if feed.user_email else none).alias("user_reference_email"),
        F.col(feed.provider).alias("provider"),
        normalize_status(F.col(feed.status)).alias("is_active"),
        F.col(feed.status).alias("status_raw"),
        to_local_time(F.col(feed.start), zone).alias("start_date"),
        to_local_time(F.col(feed.end), zone).alias("end_date"),
    )


def stage_service_rows(spark: SparkSession, root: str) -> DataFrame:
    parts = [stage_service_feed(read_feed(spark, root, f.table), f) for f in SERVICE_FEEDS]
    return parts[0].unionByName(parts[1])


def stage_catalog_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.upper(strip_ws(F.col("service_code"))).alias("service_code"),
        "canonical_service_name",
        "service_category",
        "description",
    )


def lookup_code(c: Column) -> Column:
    return F.upper(strip_ws(c))


def link_services(services: DataFrame, xwalk: DataFrame, emails: DataFrame) -> DataFrame:
    """Attach ``unified_user_id`` and ``_claims`` (identities claiming the reference).

    Raw ids go through the crosswalk and emails through the email claims; both are
    equi-joins on one key, so no service row can fan out.
    """
    by_id = xwalk.select(
        F.col("source_system").alias("_xs"),
        F.col("user_id_raw").alias("_xid"),
        F.col("global_user_id").alias("_xgid"),
        F.col("claim_count").alias("_xclaims"),
    )
    by_email = emails.select(
        F.col("email").alias("_em"),
        F.col("global_user_id").alias("_egid"),
        F.col("claim_count").alias("_eclaims"),
    )
    keyed = services.withColumn("_sys", users.user_id_system(F.col("user_id_raw"))).withColumn(
        "_rid", strip_ws(F.col("user_id_raw"))
    )
    joined = keyed.join(
        by_id, (F.col("_sys") == F.col("_xs")) & (F.col("_rid") == F.col("_xid")), "left"
    ).join(by_email, F.col("user_reference_email") == F.col("_em"), "left")
    return joined.withColumn(
        "unified_user_id", F.coalesce(F.col("_xgid"), F.col("_egid"))
    ).withColumn(
        "_claims", F.coalesce(F.col("_xclaims"), F.col("_eclaims"), F.lit(0))
    ).drop("_sys", "_rid", "_xs", "_xid", "_xgid", "_xclaims", "_em", "_egid", "_eclaims")


def service_fact(linked: DataFrame, catalog: DataFrame, as_of: dt.date = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalog alignment, current flag and duration for linked services."""
    cat = catalog.select(
        F.col("service_code").alias("_code"),
        F.col("canonical_service_name").alias("_name"),
        F.col("service_category").alias("_category"),
        F.col("description").alias("_description"),
    )
    joined = linked.join(cat, lookup_code(F.col("service_code")) == F.col("_code"), "left")
    as_of_midnight = F.lit(as_of).cast("timestamp_ntz")
    end_or_as_of = F.coalesce(F.to_date("end_date"), F.lit(as_of))
    return joined.select(
        "service_key",
        "source_system",
        "service_id",
        "unified_user_id",
        F.col("service_name").alias("service_name_raw"),
        F.coalesce(F.col("_name"), F.col("service_name")).alias("service_name_canonical"),
        F.coalesce(F.col("_category"), F.col("service_code")).alias("service_category"),
        F.col("_description").alias("service_description"),
        "provider",
        "is_active",
        "start_date",
        "end_date",
        (F.col("end_date").isNull() | (F.col("end_date") > as_of_midnight)).alias("is_currently_active"),
        F.when(F.col("start_date").isNotNull(), days_between(end_or_as_of, F.col("start_date"))).alias(
            "service_duration_days"
        ),
        *keep,
    )


def services_with_links(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    keep: tuple[str, ...] = (),
    members: DataFrame | None = None,
) -> DataFrame:
    members = members if members is not None else users.members_of(spark, root)
    services = stage_service_rows(spark, root).dropDuplicates(["service_key"])
    linked = link_services(services, users.crosswalk(members), users.email_claims(members))
    catalog = stage_catalog_rows(read_feed(spark, root, "service_catalog"))
    return service_fact(linked, catalog, as_of, keep)


def user_service_facts(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, members: DataFrame | None = None
) -> DataFrame:
    """The user-services fact as a lazy DataFrame (not stored)."""
    return services_with_links(spark, root, as_of, members=members)


def service_rules() -> list[Rule]:
    t = "fct_user_services"
    return [
        Rule(t, "service_key", NOT_NULL),
        Rule(t, "service_key", UNIQUE),
        Rule(t, "unified_user_id", RELATIONSHIPS, parent=("dim_unified_users", "user_id")),
    ]


# ---------------------------------------------------------------------------------------
# Jobs and reports over the raw feeds in ``root``.
# ---------------------------------------------------------------------------------------


def stage_services(spark: SparkSession, root: str) -> DataFrame:
    """Both service feeds in one staged shape (repeats kept)."""
    return stage_service_rows(spark, root)


def stage_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with codes trimmed and upper-cased for lookup."""
    return stage_catalog_rows(read_feed(spark, root, "service_catalog"))


def build_user_services(
    spark: SparkSession,
    root: str,
    table_path: str,
    dim: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    loaded_at: dt.datetime | None = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """Full rebuild of the stored fact; checks keys and the user reference before publishing."""
    fact = cut_lineage(user_service_facts(spark, root, as_of, members))
    raise_on_errors(quality_report({"fct_user_services": fact, "dim_unified_users": dim}, service_rules()))
    stamp = F.lit(loaded_at) if loaded_at else F.current_timestamp()
    publish(fact.withColumn("_loaded_at", stamp).withColumn("_as_of", F.lit(as_of)), table_path)
    return fact


def fct_user_services(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Whole service job: linked, catalog-aligned services stored as one row per service."""
    table = f"{out_dir or new_run_dir(spark, 'fct_user_services')}/fct_user_services"
    members = users.members_of(spark, root)
    build_user_services(spark, root, table, users.unified_users(spark, root, members=members), as_of, members=members)
    return read_published(spark, table).select(*FACT_COLUMNS)


def fct_user_services_as_written(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Only email-referenced services link, to every pair-level user with that email."""
    dim = users.as_written_dimension(users.contact_records(spark, root)).select(
        F.col("email").alias("_em"), F.col("user_id").alias("unified_user_id")
    ).filter(F.col("_em").isNotNull())
    services = stage_service_rows(spark, root).dropDuplicates(["service_key"])
    linked = services.join(dim, F.col("user_reference_email") == F.col("_em"), "left").drop("_em")
    linked = linked.withColumn(
        "unified_user_id", F.when(F.col("user_reference_email").isNotNull(), F.col("unified_user_id"))
    )
    catalog = stage_catalog_rows(read_feed(spark, root, "service_catalog"))
    return service_fact(linked, catalog, as_of).select(
        "service_key", "source_system", "service_id", "unified_user_id", "service_name_canonical",
        "service_category", "is_currently_active", "service_duration_days",
    )


def active_user_services_from(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per active unified user with services: distinct services, categories and names."""
    people = dim.filter(F.col("is_active")).select("user_id", "email", "phone_number", "source_systems")
    held = fact.select("unified_user_id", "service_key", "service_category", "service_name_canonical")
    names = F.array_sort(F.collect_set("service_name_canonical"))
    return (
        people.join(held, F.col("user_id") == F.col("unified_user_id"))
        .groupBy("user_id", "email", "phone_number", "source_systems")
        .agg(
            F.count_distinct("service_key").alias("total_services"),
            F.count_distinct("service_category").alias("service_categories"),
            F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("services_list"),
        )
        .orderBy(F.col("total_services").desc())
    )


def active_user_services(spark: SparkSession, root: str) -> DataFrame:
    """Per active unified user with services: distinct services, categories and names."""
    members = users.members_of(spark, root)
    return active_user_services_from(
        users.unified_users(spark, root, members=members), user_service_facts(spark, root, members=members)
    )


def orphan_services(spark: SparkSession, root: str) -> DataFrame:
    """Services whose user reference matches no person, or several."""
    fact = services_with_links(spark, root, keep=("user_id_raw", "user_reference_email", "_claims"))
    reference = F.coalesce(strip_ws(F.col("user_id_raw")), F.col("user_reference_email"))
    return fact.filter(
        (F.col("user_id_raw").isNotNull() | F.col("user_reference_email").isNotNull())
        & F.col("unified_user_id").isNull()
    ).select(
        "service_key",
        "source_system",
        reference.alias("user_reference"),
        F.when(F.col("_claims") > 1, F.lit("ambiguous")).otherwise(F.lit("no_match")).alias("reason"),
    )


def catalog_misses(spark: SparkSession, root: str) -> DataFrame:
    """Normalised service codes the catalog does not know, with their service counts."""
    services = stage_service_rows(spark, root).select(
        "service_key", "source_system", lookup_code(F.col("service_code")).alias("code")
    )
    known = stage_catalog(spark, root).select(F.col("service_code").alias("_code"))
    return (
        services.join(known, F.col("code") == F.col("_code"), "left_anti")
        .groupBy("code", "source_system")
        .agg(F.count_distinct("service_key").alias("service_count"))
    )


def services_by_category_provider(spark: SparkSession, root: str) -> DataFrame:
    return user_service_facts(spark, root).groupBy("service_category", "provider").agg(
        F.count("*").alias("service_count"),
        F.count_if(F.col("is_currently_active")).alias("current_count"),
        F.count_if(F.col("unified_user_id").isNotNull()).alias("linked_count"),
        F.avg("service_duration_days").cast("double").alias("avg_duration_days"),
    )


def user_service_tenure(spark: SparkSession, root: str) -> DataFrame:
    return (
        user_service_facts(spark, root)
        .filter(F.col("unified_user_id").isNotNull())
        .groupBy("unified_user_id")
        .agg(
            F.count("*").alias("service_count"),
            F.count_if(F.col("is_currently_active")).alias("current_service_count"),
            F.sum("service_duration_days").cast("bigint").alias("total_duration_days"),
            F.max("service_duration_days").alias("max_duration_days"),
            F.min("start_date").alias("first_start"),
        )
    )


def service_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    fact = user_service_facts(spark, root)
    return fact.filter(
        F.col("is_active").isNotNull() & (F.col("is_active") != F.col("is_currently_active"))
    ).select(
        "service_key",
        "source_system",
        "is_active",
        "is_currently_active",
        "end_date",
        F.when(F.col("is_active"), F.lit("active_but_ended")).otherwise(F.lit("inactive_but_open")).alias("conflict"),
    )


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Service-to-user references with no unified user; NULL references pass."""
    members = users.members_of(spark, root)
    fact = user_service_facts(spark, root, members=members).filter(F.col("unified_user_id").isNotNull())
    parent = users.unified_users(spark, root, members=members).select(F.col("user_id").alias("_uid"))
    flagged = fact.join(parent, F.col("unified_user_id") == F.col("_uid"), "left").select(
        F.col("_uid").isNull().alias("_missing")
    )
    return flagged.agg(
        F.count("*").alias("checked"), F.count_if(F.col("_missing")).alias("failures")
    )


# ---------------------------------------------------------------------------------------
# Expected results in SQL (DuckDB, raw tables as views) for the catalog queries; tests compare.
# ---------------------------------------------------------------------------------------

STAGED_CATALOG_SQL = (
    "SELECT upper(regexp_replace(service_code, '^\\s+|\\s+$', '', 'g')) AS service_code, "
    "canonical_service_name, service_category, description FROM service_catalog"
)

CATALOG_MISSES_SQL = (
    "WITH s AS ("
    "SELECT DISTINCT md5(source_system || '|' || CAST(service_id AS VARCHAR)) AS service_key, source_system, "
    "upper(regexp_replace(service_code, '^\\s+|\\s+$', '', 'g')) AS code FROM services_d "
    "UNION ALL "
    "SELECT DISTINCT md5(source_system || '|' || svc_id), source_system, "
    "upper(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) FROM services_e), "
    f"c AS ({STAGED_CATALOG_SQL}) "
    "SELECT code, source_system, count(DISTINCT service_key) AS service_count FROM s "
    "WHERE code IS NULL OR code NOT IN (SELECT service_code FROM c) GROUP BY code, source_system"
)
