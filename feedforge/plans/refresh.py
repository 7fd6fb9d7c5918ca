"""The daily refresh: bring all marts up to date from the rows that arrived since the last one.

Beside the marts, the store keeps what later refreshes need of the rows seen so far: staged user records and
their identities, staged services, current bills and flattened transactions. A refresh stages the newly
arrived rows, merges them into these tables, and derives the marts from them; it reads no earlier feed
row again. The marts then equal a full rebuild over all rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.times import instant_to_local
from feedforge.operators.identity import with_pair_id
from feedforge.operators.identity_store import add_records, current_ids, stored
from feedforge.operators.quality import raise_on_errors
from feedforge.plans import bills, quality, services, transactions, users
from feedforge.plans.marts import publish_checked
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.bucketed import merge_changes, read_buckets
from feedforge.sources.feeds import read_feed
from feedforge.sources.store import current_version, read_published

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def arrived(time: Column, since: dt.datetime | None, until: dt.datetime | None) -> Column:
    """Whether a local ``time`` lies in [since, until); rows without a time belong to the first load."""
    after = F.lit(True) if since is None else F.coalesce(time >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    return after if until is None else after & F.coalesce(time < F.lit(until).cast("timestamp_ntz"), F.lit(True))


def new_rows(spark: SparkSession, root: str, since: dt.datetime | None, until: dt.datetime | None) -> dict[str, tuple]:
    """Per stored table: the staged rows that arrived in [since, until), their key, and the order of a key's versions."""
    people = users.contact_records(spark, root).filter(arrived(F.col("created_at"), since, until))
    held = services.stage_service_rows(spark, root).filter(arrived(F.col("start_date"), since, until))
    extracts = bills.raw_bills(spark, root).filter(arrived(instant_to_local(F.col("extracted_at")), since, until))
    versions = bills.accepted_rows(extracts).select(*bills.CURRENT_BILL_COLUMNS)
    sales = transactions.raw_transactions(spark, root).filter(arrived(F.col("created_at").try_cast("timestamp_ntz"), since, until))
    return {
        # Every distinct record counts for its person, so a record is its own key.
        "user_records": (people.withColumn("record", F.sha2(F.to_json(F.struct("*")), 256)), "record", []),
        "services": (held, "service_key", []),
        "current_bills": (versions, "bill_id", bills.VERSION_ORDER),
        "transactions": (transactions.fact_of(sales), "transaction_id", []),
    }


def marts_of(spark: SparkSession, root: str, store: str, schemas: dict[str, object]) -> dict[str, DataFrame]:
    """The marts over all rows that the store has seen; only the service catalog is read from ``root``."""
    tables = {name: read_buckets(spark, f"{store}/{name}", schema) for name, schema in schemas.items()}
    identities = f"{store}/identities"
    ids = stored(spark, identities, "records").join(current_ids(stored(spark, identities, "replaced")), "first_id", "left")
    ids = ids.select("pair_id", F.coalesce("current_id", "first_id").alias("global_user_id")).distinct()
    members = cut_lineage(with_pair_id(tables["user_records"]).join(ids, "pair_id"))
    linked = services.link_services(tables["services"], users.crosswalk(members), users.email_claims(members))
    catalog = services.stage_catalog_rows(read_feed(spark, root, "service_catalog"))
    return {
        "dim_unified_users": users.dimension(users.survivors(members)),
        "fct_user_services": services.service_fact(linked, catalog),
        "fct_bills": bills.bills_fact(tables["current_bills"]),
        "fct_transactions": tables["transactions"],
    }


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row: how many rows ``new`` has, and how many keys it gained, changed and lost against ``old``."""
    columns = [c for c in new.columns if c not in ("_loaded_at", "_as_of")]
    side = lambda df, name: df.select(F.col(key).alias(f"{name}_key"), F.struct(*columns).alias(name))
    both = side(old, "old").join(side(new, "new"), F.col("old_key") == F.col("new_key"), "full")
    before, after = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(
        F.count_if(after).alias("row_count"),
        F.count_if(after & ~before).alias("inserted_rows"),
        F.count_if(after & before & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated_rows"),
        F.count_if(before & ~after).alias("deleted_rows"),
    )


def refresh_marts(
    spark: SparkSession, root: str, store: str, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Add the rows that arrived in [since, until) (local time) to the marts in ``store``; return what changed in each.

    Marts are published together once they fulfil their error rules. Adding the same rows again changes
    no row, so a refresh that failed can be repeated.
    """
    before = {name: current_version(spark, f"{store}/{name}") for name in quality.MART_KEYS}
    loaded_at = dt.datetime.now(dt.timezone.utc)
    found = new_rows(spark, root, since, until)
    for name, (rows, key, order) in found.items():
        rows = cut_lineage(rows)
        if rows.isEmpty():
            continue
        merge_changes(spark, f"{store}/{name}", rows, [key], order)
        if name == "user_records":
            add_records(spark, f"{store}/identities", rows, (until or loaded_at).date())
    # Derived even if nothing was merged: an earlier try may have failed between the merges and this step.
    frames = marts_of(spark, root, store, {name: rows.schema for name, (rows, *_) in found.items()})
    publish_checked(spark, frames, quality.mart_rules(), store, users.DEFAULT_AS_OF, loaded_at, together=True)
    raise_on_errors(read_published(spark, f"{store}/quality_report"))
    reports = []
    for name, key in quality.MART_KEYS.items():
        new = read_published(spark, f"{store}/{name}")
        old = spark.read.parquet(before[name]) if before[name] else new.limit(0)
        reports.append(changed_rows(old, new, key).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def incremental_refresh(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Marts of the rows before ``cutoff``, unless ``out_dir`` has them, then refreshed with the later rows; what that changed."""
    store = out_dir or new_run_dir(spark, "incremental_refresh")
    if current_version(spark, f"{store}/fct_transactions") is None:
        refresh_marts(spark, root, store, until=cutoff)
    return refresh_marts(spark, root, store, since=cutoff)
