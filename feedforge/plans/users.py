"""User unification: stage three user feeds, resolve identities, pick surviving values.

Flow: raw feeds -> ``stage_user_rows`` -> ``combine`` -> ``resolve_identities`` ->
survivorship -> the unified-user dimension. Source systems are data (``UserFeed``),
so adding a feed is adding a mapping and a priority.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.calendar import days_between
from feedforge.functions.contacts import normalize_email, normalize_phone, normalize_status
from feedforge.functions.keys import surrogate_key
from feedforge.functions.text import nullify_sentinels, strip_ws
from feedforge.functions.times import LOCAL_ZONE, to_local_time
from feedforge.operators.graph import connected_components
from feedforge.operators.identity import contact_pairs, one_hop_membership, resolve_pairs, resolve_records
from feedforge.operators.identity_store import add_records, id_history
from feedforge.operators.quality import require_unique_not_null
from feedforge.operators.survivorship import SurvivorshipRules, survive
from feedforge.operators.windows import running_rank
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.feeds import read_feed
from feedforge.sources.store import publish, read_published


@dataclass(frozen=True)
class UserFeed:
    """Column mapping of one user source system."""

    table: str
    user_id: str
    email: str
    phone: str
    status: str
    created: str
    updated: str


USER_FEEDS = (
    UserFeed("users_a", "user_id", "email", "phone_number", "status", "created_at", "last_updated"),
    UserFeed("users_b", "userid", "email_address", "mobile", "is_active", "registration_date", "modified_date"),
    UserFeed("users_c", "user_guid", "user_email", "msisdn", "status_code", "created_timestamp", "updated_timestamp"),
)

# Survivorship priority of each source system, higher wins; unknown systems get the default.
SOURCE_PRIORITY = {"system_a": 10, "system_b": 9, "system_c": 8}
DEFAULT_PRIORITY = 5

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Local wall-clock time that separates an earlier identity run from the current one.
DEFAULT_REKEY_CUTOFF = dt.datetime(2024, 7, 1)

# The longest user id that the unified tables accept, in characters.
MAX_USER_ID_LENGTH = 64

# How a raw user id in another feed names the user source system that issued it.
USER_ID_SYSTEMS = ((r"^[0-9]+$", "system_a"), (r"^U", "system_b"))

STAGED_USER_COLUMNS = [
    "source_system", "user_id_raw", "user_key", "email", "phone_number", "is_active",
    "status_raw", "created_at", "last_updated",
]

SURVIVORSHIP = SurvivorshipRules(
    order=("source_priority_rank", "last_updated", "user_key"),
    first_non_null=("email", "phone_number"),
    first=("is_active",),
    earliest=("created_at",),
    latest=("last_updated",),
    listed={"source_systems": "source_system"},
)


def stage_feed(raw: DataFrame, feed: UserFeed, zone: str = LOCAL_ZONE, keep_raw: bool = False) -> DataFrame:
    """One staged row per raw row of one user feed."""
    user_id_raw = F.col(feed.user_id).cast("string")
    cols = [
        F.col("source_system"),
        user_id_raw.alias("user_id_raw"),
        surrogate_key(F.col("source_system"), user_id_raw).alias("user_key"),
        normalize_email(F.col(feed.email)).alias("email"),
        normalize_phone(F.col(feed.phone)).alias("phone_number"),
        normalize_status(F.col(feed.status)).alias("is_active"),
        F.col(feed.status).alias("status_raw"),
        to_local_time(F.col(feed.created), zone).alias("created_at"),
        to_local_time(F.col(feed.updated), zone).alias("last_updated"),
    ]
    if keep_raw:
        cols += [
            F.col(feed.email).alias("email_raw"),
            F.col(feed.phone).cast("string").alias("phone_raw"),
            F.col(feed.created).alias("created_at_raw"),
        ]
    return raw.select(*cols)


def stage_user_rows(spark: SparkSession, root: str, zone: str = LOCAL_ZONE, keep_raw: bool = False) -> DataFrame:
    """All user feeds staged into one shape (repeats kept)."""
    staged = [stage_feed(read_feed(spark, root, f.table), f, zone, keep_raw) for f in USER_FEEDS]
    out = staged[0]
    for df in staged[1:]:
        out = out.unionByName(df)
    return out


def user_id_system(raw_id: Column) -> Column:
    """The user source system whose id format a raw user id has (NULL if none)."""
    trimmed = strip_ws(raw_id)
    out = F.lit(None).cast("string")
    for pattern, system in reversed(USER_ID_SYSTEMS):
        out = F.when(trimmed.rlike(pattern), F.lit(system)).otherwise(out)
    return out


def priority_rank(source: Column, priorities: dict[str, int] = SOURCE_PRIORITY, default: int = DEFAULT_PRIORITY) -> Column:
    rank = F.lit(default)
    for system, p in sorted(priorities.items(), key=lambda kv: kv[1]):
        rank = F.when(source == system, F.lit(p)).otherwise(rank)
    return rank.cast("bigint")


def contactable(staged: DataFrame, priorities: dict[str, int] = SOURCE_PRIORITY) -> DataFrame:
    """Distinct staged records with an email or a phone, with their source priority."""
    kept = staged.distinct().filter(F.col("email").isNotNull() | F.col("phone_number").isNotNull())
    return kept.select(
        *STAGED_USER_COLUMNS,
        priority_rank(F.col("source_system"), priorities).alias("source_priority_rank"),
    )


def combine(staged: DataFrame, priorities: dict[str, int] = SOURCE_PRIORITY) -> DataFrame:
    """Contactable records plus their freshness rank within the same (email, phone) pair."""
    return running_rank(
        contactable(staged, priorities),
        ["email", "phone_number"],
        [F.col("last_updated").desc_nulls_last(), F.col("user_key").desc()],
        rank_col="freshness_rank",
    )


def combined_users(spark: SparkSession, root: str) -> DataFrame:
    """Contactable records with priority and freshness rank."""
    return combine(stage_user_rows(spark, root))


def contact_records(spark: SparkSession, root: str) -> DataFrame:
    """Contactable records with priority: the input of identity resolution and survivorship.

    The freshness rank is left out because no later step reads it.
    """
    return contactable(stage_user_rows(spark, root))


def resolved_members(combined: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Combined records with ``global_user_id`` and ``component_size``."""
    return resolve_records(combined, max_rounds=max_rounds).withColumnRenamed(
        "global_id", "global_user_id"
    )


def survivors(members: DataFrame) -> DataFrame:
    out = survive(members, "global_user_id", SURVIVORSHIP)
    return out.select(
        "global_user_id", "email", "phone_number", "is_active", "created_at", "last_updated",
        "source_systems", "source_record_count",
    )


def dimension(survived: DataFrame, as_of: dt.date = DEFAULT_AS_OF, key: str = "global_user_id") -> DataFrame:
    """The unified-user dimension from surviving values."""
    return survived.select(
        F.col(key).alias("user_id"),
        "email",
        "phone_number",
        "is_active",
        F.col("created_at").alias("first_seen_at"),
        F.col("last_updated").alias("last_seen_at"),
        "source_systems",
        "source_record_count",
        days_between(F.lit(as_of), F.col("last_updated")).alias("days_since_last_update"),
    )


def crosswalk(members: DataFrame) -> DataFrame:
    """Raw source id -> global id; NULL when several identities claim the id."""
    return members.groupBy("source_system", "user_id_raw").agg(
        F.count_distinct("global_user_id").alias("claim_count"),
        F.min("global_user_id").alias("_gid"),
    ).select(
        "source_system",
        "user_id_raw",
        F.when(F.col("claim_count") == 1, F.col("_gid")).alias("global_user_id"),
        "claim_count",
    )


def email_claims(members: DataFrame) -> DataFrame:
    """Normalised email -> global id of the records holding it (NULL when several)."""
    return members.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.count_distinct("global_user_id").alias("claim_count"),
        F.min("global_user_id").alias("_gid"),
    ).select(
        "email",
        F.when(F.col("claim_count") == 1, F.col("_gid")).alias("global_user_id"),
        "claim_count",
    )


def as_written_dimension(combined: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One user per distinct contact pair, over the records sharing its email or phone.

    Equal to survivorship over one-hop membership, computed without materialising the
    membership: each pair combines the aggregates of its email's holders and its phone's
    holders, and the record count subtracts the records holding both.
    """
    order = F.struct(*[F.col(c) for c in SURVIVORSHIP.order])

    def key_stats(key: str, p: str) -> DataFrame:
        e_ord = F.when(F.col("email").isNotNull(), order)
        ph_ord = F.when(F.col("phone_number").isNotNull(), order)
        return combined.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.max(e_ord).alias(f"{p}_eo"), F.max_by(F.col("email"), e_ord).alias(f"{p}_ev"),
            F.max(ph_ord).alias(f"{p}_po"), F.max_by(F.col("phone_number"), ph_ord).alias(f"{p}_pv"),
            F.max(order).alias(f"{p}_ao"), F.max_by(F.col("is_active"), order).alias(f"{p}_av"),
            F.min("created_at").alias(f"{p}_c"), F.max("last_updated").alias(f"{p}_u"),
            F.collect_set("source_system").alias(f"{p}_s"), F.count("*").alias(f"{p}_n"),
        ).withColumnRenamed(key, f"{p}_key")

    by_email = key_stats("email", "E")
    by_phone = key_stats("phone_number", "P")
    both = combined.filter(F.col("email").isNotNull() & F.col("phone_number").isNotNull()).groupBy(
        "email", "phone_number"
    ).agg(F.count("*").alias("B_n")).withColumnsRenamed({"email": "B_e", "phone_number": "B_p"})
    pairs = contact_pairs(combined)
    j = (
        pairs.join(by_email, F.col("email") == F.col("E_key"), "left")
        .join(by_phone, F.col("phone_number") == F.col("P_key"), "left")
        .join(both, (F.col("email") == F.col("B_e")) & (F.col("phone_number") == F.col("B_p")), "left")
    )

    def pick(a_ord: str, a_val: str, b_ord: str, b_val: str) -> Column:
        return (
            F.when(F.col(a_ord).isNull(), F.col(b_val))
            .when(F.col(b_ord).isNull(), F.col(a_val))
            .when(F.col(a_ord) >= F.col(b_ord), F.col(a_val))
            .otherwise(F.col(b_val))
        )

    empty = F.array().cast("array<string>")
    sources = F.array_sort(F.array_union(F.coalesce("E_s", empty), F.coalesce("P_s", empty)))
    survived = j.select(
        F.col("pair_id").alias("global_user_id"),
        pick("E_eo", "E_ev", "P_eo", "P_ev").alias("email"),
        pick("E_po", "E_pv", "P_po", "P_pv").alias("phone_number"),
        pick("E_ao", "E_av", "P_ao", "P_av").alias("is_active"),
        F.least("E_c", "P_c").alias("created_at"),
        F.greatest("E_u", "P_u").alias("last_updated"),
        F.when(F.size(sources) > 0, F.array_join(sources, ", ")).alias("source_systems"),
        (F.coalesce("E_n", F.lit(0)) + F.coalesce("P_n", F.lit(0)) - F.coalesce("B_n", F.lit(0)))
        .cast("bigint")
        .alias("source_record_count"),
    )
    return dimension(survived, as_of)


# ---------------------------------------------------------------------------------------
# Jobs and reports over the raw feeds in ``root``.
# ---------------------------------------------------------------------------------------


def stage_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage the three user feeds and write the staged users table."""
    table = f"{out_dir or new_run_dir(spark, 'stage_users')}/staged_users"
    publish(stage_user_rows(spark, root), table)
    return read_published(spark, table).select(*STAGED_USER_COLUMNS)


def contract_rejects(staged: DataFrame) -> DataFrame:
    """Staged records (with their raw values) that break the user type contract, with the reasons.

    A creation time or a status that holds a value must be readable, and an id must fit the
    unified tables. Blank text and stand-ins for a missing value are no violation.
    """
    reasons = F.array_compact(
        F.array(
            F.when(nullify_sentinels(F.col("created_at_raw")).isNotNull() & F.col("created_at").isNull(), F.lit("created_at")),
            F.when(nullify_sentinels(F.col("status_raw")).isNotNull() & F.col("is_active").isNull(), F.lit("is_active")),
            F.when(F.length("user_id_raw") > MAX_USER_ID_LENGTH, F.lit("user_id")),
        )
    )
    columns = ["source_system", "user_id_raw", "created_at_raw", "status_raw"]
    return staged.select(*columns, reasons.alias("reject_reasons")).filter(F.size("reject_reasons") > 0).distinct()


def user_contract_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of user records that break the type contract, written to its table."""
    table = f"{out_dir or new_run_dir(spark, 'user_contract_rejects')}/user_rejects"
    publish(contract_rejects(stage_user_rows(spark, root, keep_raw=True)), table)
    return read_published(spark, table)


def combine_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct contactable staged users with source priority and freshness rank."""
    return combined_users(spark, root)


def identity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One-hop membership: each record with every pair sharing its email or phone."""
    return one_hop_membership(
        contact_records(spark, root), ["user_key", "source_system", "email", "phone_number"]
    )


def resolve_identities(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Transitive identity resolution: one global id per connected component of pairs, published per record."""
    table = f"{out_dir or new_run_dir(spark, 'resolve_identities')}/record_identities"
    resolved = resolved_members(contact_records(spark, root))
    publish(resolved.select("user_key", "source_system", "global_user_id", "component_size"), table)
    return read_published(spark, table)


def identity_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Each source's raw user id mapped to its resolved global id."""
    return crosswalk(resolved_members(contact_records(spark, root)))


def rekey_map(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Each person id of the ``earlier`` records with the id its records have among ``current``.

    A person's id is the smallest pair id among their contact pairs, so an old id is itself a
    pair of the current run and finds its new id in one equi-join.
    """
    old = resolve_pairs(earlier).select(F.col("global_id").alias("old_user_id")).distinct()
    new = resolve_pairs(current).select("pair_id", F.col("global_id").alias("new_user_id"))
    mapped = cut_lineage(old.join(new, old["old_user_id"] == new["pair_id"]).select("old_user_id", "new_user_id"))
    merged = mapped.groupBy(F.col("new_user_id").alias("_new")).agg(F.count("*").alias("merged_people"))
    return mapped.join(merged, F.col("new_user_id") == F.col("_new")).select(
        "old_user_id", "new_user_id", (F.col("old_user_id") != F.col("new_user_id")).alias("is_changed"), "merged_people"
    )


def identity_rekey_map(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_REKEY_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Person ids of the records created before ``cutoff`` mapped to today's ids, stored for jobs that hold old ids."""
    table = f"{out_dir or new_run_dir(spark, 'identity_rekey_map')}/identity_rekey_map"
    records = cut_lineage(contact_records(spark, root).select("email", "phone_number", "created_at"))
    earlier = records.filter(F.col("created_at").isNull() | (F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")))
    publish(rekey_map(earlier, records), table)
    return read_published(spark, table)


def incremental_identity_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the user records quarter by quarter of their creation into stored identities; return every record's id history.

    Each load reads its own quarter and the stored identities. Records without a creation time come with the first one.
    Calling it again with the same ``out_dir`` adds only records that are not stored yet.
    """
    folder = out_dir or new_run_dir(spark, "incremental_identity_load")
    quarter = F.to_date(F.date_trunc("quarter", F.col("created_at")))
    arrived = contact_records(spark, root).select("user_key", "source_system", "email", "phone_number", quarter.alias("quarter"))
    publish(arrived, f"{folder}/arrived", partition_by=("quarter",))
    arrived = read_published(spark, f"{folder}/arrived")
    quarters = sorted(row[0] for row in arrived.select("quarter").distinct().collect() if row[0]) or [DEFAULT_AS_OF]
    for since in quarters:
        new = F.col("quarter") == F.lit(since)
        add_records(spark, f"{folder}/identities", arrived.filter(new | F.col("quarter").isNull() if since == quarters[0] else new), since)
    return id_history(spark, f"{folder}/identities")


def user_survivorship(spark: SparkSession, root: str) -> DataFrame:
    """Surviving contact, status and lifetime values per resolved person."""
    return survivors(resolved_members(contact_records(spark, root)))


def members_of(spark: SparkSession, root: str) -> DataFrame:
    """Combined user records with their resolved identity, stored once.

    Identity resolution runs when this is called; pass the result to the functions below
    that accept ``members`` so one job resolves identities and stages the feeds once.
    """
    # Resolution reads the records three times, so they are stored as well.
    return cut_lineage(resolved_members(cut_lineage(contact_records(spark, root))))


def unified_users(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, members: DataFrame | None = None
) -> DataFrame:
    """The unified-user dimension as a lazy DataFrame (not stored)."""
    members = members if members is not None else members_of(spark, root)
    return dimension(survivors(members), as_of)


def build_unified_users(
    spark: SparkSession,
    root: str,
    table_path: str,
    as_of: dt.date = DEFAULT_AS_OF,
    loaded_at: dt.datetime | None = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """Full rebuild of the stored dimension; checks the key before publishing."""
    dim = cut_lineage(unified_users(spark, root, as_of, members))
    require_unique_not_null(dim, "user_id", "dim_unified_users")
    stamp = F.lit(loaded_at) if loaded_at else F.current_timestamp()
    publish(dim.withColumn("_loaded_at", stamp).withColumn("_as_of", F.lit(as_of)), table_path)
    return dim


def dim_unified_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Whole user job: raw feeds to the stored unified-user dimension."""
    table = f"{out_dir or new_run_dir(spark, 'dim_unified_users')}/dim_unified_users"
    dim = build_unified_users(spark, root, table, as_of)
    return read_published(spark, table).select(*dim.columns)


def dim_unified_users_as_written(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One user per distinct contact pair from one-hop membership."""
    return as_written_dimension(contact_records(spark, root), as_of)


def contact_key_frequency(spark: SparkSession, root: str, min_pairs: int = 3) -> DataFrame:
    """Emails and phones held by at least ``min_pairs`` distinct contact pairs."""
    combined = contact_records(spark, root)
    pairs = contact_pairs(combined)
    parts = []
    for key_type, key in (("email", "email"), ("phone", "phone_number")):
        pair_counts = pairs.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("pair_count"))
        record_counts = combined.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.count_distinct("user_key").alias("record_count"),
            F.count_distinct("source_system").alias("source_count"),
        )
        parts.append(
            pair_counts.filter(F.col("pair_count") >= min_pairs)
            .join(record_counts, key)
            .select(
                F.lit(key_type).alias("key_type"),
                F.col(key).alias("key_value"),
                "pair_count",
                "record_count",
                "source_count",
            )
        )
    return parts[0].unionByName(parts[1])


def source_participation_from(dim: DataFrame) -> DataFrame:
    """Users per source record count, with their percentage of all users."""
    counts = dim.groupBy("source_record_count").agg(F.count("*").alias("user_count"))
    total = F.sum("user_count").over(Window.partitionBy())
    return counts.select(
        "source_record_count",
        "user_count",
        F.round(F.col("user_count") * 100.0 / total, 2).cast("double").alias("percentage"),
    ).orderBy("source_record_count")


def source_participation(spark: SparkSession, root: str) -> DataFrame:
    """Users per source record count, with their percentage of all users."""
    return source_participation_from(unified_users(spark, root))


def multi_source_users_from(dim: DataFrame) -> DataFrame:
    """Unified users built from more than one record, largest first."""
    return (
        dim.filter(F.col("source_record_count") > 1)
        .select("user_id", "email", "phone_number", "source_systems", "source_record_count", "days_since_last_update")
        .orderBy(F.col("source_record_count").desc())
    )


def multi_source_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unified users built from more than one record, largest first."""
    return multi_source_users_from(unified_users(spark, root, as_of))


def unified_user_count(spark: SparkSession, root: str) -> DataFrame:
    return unified_users(spark, root).agg(F.count("*").alias("user_count"))


def users_by_record_count(spark: SparkSession, root: str) -> DataFrame:
    return unified_users(spark, root).groupBy("source_record_count").agg(F.count("*").alias("user_count"))


def survivorship_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Identities whose members disagree on email, phone or status."""
    members = resolved_members(contact_records(spark, root))
    out = members.groupBy("global_user_id").agg(
        F.count_distinct("email").alias("distinct_emails"),
        F.count_distinct("phone_number").alias("distinct_phones"),
        F.count_distinct("is_active").alias("distinct_statuses"),
        F.count("*").alias("source_record_count"),
    )
    return out.filter(
        (F.col("distinct_emails") > 1) | (F.col("distinct_phones") > 1) | (F.col("distinct_statuses") > 1)
    )


def contact_normalization_audit(spark: SparkSession, root: str) -> DataFrame:
    """How normalisation treated each raw email and phone, counted per source."""
    staged = stage_user_rows(spark, root, keep_raw=True)

    def outcome(raw: Column, norm: Column) -> Column:
        return (
            F.when(raw.isNull(), F.lit("null_input"))
            .when(strip_ws(raw) == "", F.lit("blank"))
            .when(norm.isNull(), F.lit("rejected"))
            .when(norm != raw, F.lit("changed"))
            .otherwise(F.lit("unchanged"))
        )

    long = staged.select(
        "source_system",
        F.explode(
            F.array(
                F.struct(F.lit("email").alias("field"), outcome(F.col("email_raw"), F.col("email")).alias("outcome")),
                F.struct(F.lit("phone").alias("field"), outcome(F.col("phone_raw"), F.col("phone_number")).alias("outcome")),
            )
        ).alias("o"),
    )
    return long.groupBy("source_system", F.col("o.field").alias("field"), F.col("o.outcome").alias("outcome")).agg(
        F.count("*").alias("rows")
    )


# ---------------------------------------------------------------------------------------
# Scoped and fuzzy identity resolution.
# ---------------------------------------------------------------------------------------


def _scoped(key: Column, scope: Column) -> Column:
    return F.when(key.isNotNull(), F.concat(scope, F.lit("|"), key))


def provider_scoped_identities(spark: SparkSession, root: str) -> DataFrame:
    """Identities resolved separately within each service provider of feed D.

    A user record belongs to the scope of every provider whose D services reference its
    raw id. Within a scope, records are linked by a shared email or phone; scoping is
    done by prefixing the keys with the provider, so components never cross providers
    and one connected-components run resolves all scopes at once.
    One row per (provider, record): provider, user_key, source_system,
    scoped_user_id (smallest scoped pair id of the component), component_size.
    """
    combined = contact_records(spark, root)
    refs = (
        read_feed(spark, root, "services_d")
        .filter(F.col("provider").isNotNull() & F.col("user_id").isNotNull())
        .select(
            F.col("provider"),
            user_id_system(F.col("user_id")).alias("_sys"),
            strip_ws(F.col("user_id")).alias("_rid"),
        )
        .distinct()
    )
    scoped = combined.join(
        refs, (F.col("source_system") == F.col("_sys")) & (F.col("user_id_raw") == F.col("_rid"))
    ).select(
        "provider",
        "user_key",
        "source_system",
        _scoped(F.col("email"), F.col("provider")).alias("scoped_email"),
        _scoped(F.col("phone_number"), F.col("provider")).alias("scoped_phone"),
    )
    resolved = resolve_records(scoped, email="scoped_email", phone="scoped_phone")
    return resolved.select(
        "provider", "user_key", "source_system",
        F.col("global_id").alias("scoped_user_id"), "component_size",
    )


def email_name_key(email: Column) -> Column:
    """How the name in an email's local part sounds: its first letter and its later consonants.

    Spellings that differ in vowels or doubled letters (ahmed, ahmad, ahmmed) share a key.
    NULL when the local part has no letter.
    """
    name = F.lower(F.regexp_replace(F.substring_index(email, "@", 1), r"(?U)[^\p{L}]", ""))
    sound = F.regexp_replace(F.regexp_replace(name, "(?<!^)[aeiouy]", ""), r"(.)\1+", "$1")
    return F.when(F.length(sound) > 0, sound)


def phone_near_keys(phone: Column) -> Column:
    """The phone and each variant with one digit removed (symmetric deletion keys).

    Two phones equal up to one substituted, inserted or removed digit share a key, so
    near-equal phones meet in an equi-join without comparing all pairs.
    """
    n = F.length(phone)
    variants = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(phone, F.lit(1), i - 1), F.substring(phone, i + 1, n))
    )
    return F.when(n > 0, F.array_union(F.array(phone), variants))


def fuzzy_identity_matching(spark: SparkSession, root: str) -> DataFrame:
    """Extends exact identities with records of similar names and near-equal phones.

    Records are blocked on (sound of the email's local part, phone deletion key). Each
    block links its identities to the block's smallest identity (a star, so edges grow
    with the records, not with their pairs), and connected components over exact
    identities plus these links give the extended identity. One row per record:
    user_key, source_system, global_user_id, extended_user_id, fuzzy_linked.
    """
    members = resolved_members(contact_records(spark, root))
    blocked = members.select(
        "global_user_id",
        email_name_key(F.col("email")).alias("_name"),
        F.explode(phone_near_keys(F.col("phone_number"))).alias("_phone_key"),
    ).filter(F.col("_name").isNotNull())
    block_min = blocked.groupBy("_name", "_phone_key").agg(F.min("global_user_id").alias("_min"))
    links = (
        blocked.join(block_min, ["_name", "_phone_key"])
        .filter(F.col("global_user_id") != F.col("_min"))
        .select(F.col("global_user_id").alias("a"), F.col("_min").alias("b"))
        .distinct()
    )
    extended = connected_components(links)
    return members.join(extended, members["global_user_id"] == extended["node"], "left").select(
        "user_key",
        "source_system",
        "global_user_id",
        F.coalesce(F.col("component"), F.col("global_user_id")).alias("extended_user_id"),
        F.col("component").isNotNull().alias("fuzzy_linked"),
    )


def identity_component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Resolved identities by size: how many people combine n distinct contact pairs.

    One row per component_size with identities (people of that size) and records (their
    member records). A growing tail of very large components is the sign of a hot
    contact key (a placeholder phone or shared mailbox) over-merging people.
    """
    members = members_of(spark, root)
    per_identity = members.groupBy("global_user_id").agg(
        F.first("component_size").alias("component_size"), F.count("*").alias("records")
    )
    return per_identity.groupBy("component_size").agg(
        F.count("*").alias("identities"), F.sum("records").alias("records")
    )
