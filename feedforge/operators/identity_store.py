"""Stored identities that grow with each load of new records, without reading old records again.

A load links the new records' contacts to each other and to the people that already hold them:
connected components run over the new contact pairs only, with a known contact standing for its
person. New pairs can join people but never part them. A person's id is the smallest pair id
among their contact pairs, so it can only be replaced by a smaller one and never comes back.

The store is a folder with one subfolder per load:

* ``records``: the load's new records with the id that they were given first,
* ``contacts``: emails and phones met for the first time, with the id that they were given first,
* ``replaced``: for every first id that was ever replaced, the ids that followed and their dates.

The first two are never written again; the third grows with merged people only. A load counts once it
stands in the store's log, which is written last, so that a load that fails leaves no trace for readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.graph import connected_components
from feedforge.operators.identity import with_pair_id
from feedforge.session import ensure_checkpoint_dir
from feedforge.sources.store import current_version, publish, read_published, version_name

SCHEMAS = {
    "records": "user_key string, source_system string, pair_id string, first_id string, since date",
    "contacts": "contact string, first_id string",
    "replaced": "first_id string, global_user_id string, valid_from date, valid_to date",
}
LOG = "folder string, since date"


def contact_keys() -> list[Column]:
    """Email and phone as keys of one namespace; NULL stays NULL."""
    return [F.concat(F.lit("e:"), F.col("email")), F.concat(F.lit("p:"), F.col("phone_number"))]


def logged_loads(spark: SparkSession, store: str) -> list[tuple[str, dt.date]]:
    """(folder, date) of each committed load, oldest first."""
    if current_version(spark, f"{store}/log") is None:
        return []
    return sorted(tuple(row) for row in read_published(spark, f"{store}/log", LOG).collect())


def stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the store as of its last committed load."""
    folders = [f"{store}/{folder}/{table}" for folder, _ in logged_loads(spark, store)]
    if not folders:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*(folders[-1:] if table == "replaced" else folders))


def current_ids(replaced: DataFrame) -> DataFrame:
    """(first_id, current_id) of the first ids that are no longer in use."""
    return replaced.filter("valid_to IS NULL").select("first_id", F.col("global_user_id").alias("current_id"))


def linked_pairs(pairs: DataFrame, known: DataFrame, max_rounds: int) -> tuple[DataFrame, DataFrame]:
    """(pair_id, email key, phone key, global_user_id) of new pairs, and (old_id, new_id) of the people they change.

    ``known`` has (contact, person) for contacts of stored people.
    """
    email, phone = contact_keys()
    ends = pairs.select("pair_id", email.alias("e"), phone.alias("p"))
    for end in ("e", "p"):
        # A person's id as a vertex sorts and reads apart from contacts.
        person = known.select(F.col("contact").alias(end), F.concat(F.lit("#"), F.col("person")).alias(f"{end}_person"))
        ends = ends.join(person, end, "left").withColumn(f"{end}_vertex", F.coalesce(f"{end}_person", end))
    ends = ends.select("pair_id", "e", "p", "e_vertex", "p_vertex").checkpoint()
    edges = ends.filter("e_vertex IS NOT NULL AND p_vertex IS NOT NULL").select(F.col("e_vertex").alias("a"), F.col("p_vertex").alias("b"))
    group = connected_components(edges, max_rounds=max_rounds).withColumnRenamed("component", "group")
    vertex = F.coalesce("e_vertex", "p_vertex")
    grouped = ends.withColumn("node", vertex).join(group, "node", "left").withColumn("group", F.coalesce("group", "node")).checkpoint()
    old = lambda c: F.when(F.col(c).startswith("#"), F.substring(c, 2, 32))
    people = grouped.select("group", F.explode(F.array("e_vertex", "p_vertex")).alias("vertex")).select("group", old("vertex").alias("old_id"))
    people = people.filter("old_id IS NOT NULL").distinct()
    ids = grouped.select("group", F.col("pair_id").alias("id")).unionAll(people.select("group", "old_id"))
    ids = ids.groupBy("group").agg(F.min("id").alias("global_user_id")).checkpoint()
    changed = people.join(ids, "group").filter("old_id != global_user_id").select("old_id", F.col("global_user_id").alias("new_id"))
    return grouped.join(ids, "group").select("pair_id", "e", "p", "global_user_id"), changed


def with_replacements(replaced: DataFrame, changed: DataFrame, since: dt.date) -> DataFrame:
    """``replaced`` after people ``changed`` their ids on the date ``since``."""
    day, never = F.lit(since), F.lit(None).cast("date")
    in_use = F.col("valid_to").isNull() & F.col("new_id").isNotNull()
    # An id that is replaced for the first time has been in use from the start.
    first = changed.select(F.col("old_id").alias("first_id"), F.col("old_id").alias("global_user_id"), never.alias("valid_from"), never.alias("valid_to"))
    rows = replaced.unionByName(first).join(changed, F.col("global_user_id") == F.col("old_id"), "left")
    closed = F.struct("first_id", "global_user_id", "valid_from", F.when(in_use, day).otherwise(F.col("valid_to")).alias("valid_to"))
    opened = F.when(in_use, F.struct("first_id", F.col("new_id").alias("global_user_id"), day.alias("valid_from"), never.alias("valid_to")))
    return rows.select(F.explode(F.array_compact(F.array(closed, opened))).alias("row")).select("row.*")


def add_records(spark: SparkSession, store: str, records: DataFrame, since: dt.date, max_rounds: int = 60) -> int:
    """Add ``records`` (user_key, source_system, email, phone_number) to the store; return how many were new.

    Records that the store has already, with the same contacts, are left out, so that adding them again changes
    nothing. Raises without storing anything if the components do not converge.
    """
    ensure_checkpoint_dir(spark)
    rows = with_pair_id(records.select("user_key", "source_system", "email", "phone_number").distinct())
    new = rows.join(stored(spark, store, "records").select("user_key", "pair_id"), ["user_key", "pair_id"], "left_anti").checkpoint()
    count = new.count()
    if not count:
        return 0
    pairs = new.select("pair_id", "email", "phone_number").distinct()
    replaced = stored(spark, store, "replaced")
    met = new.select(F.explode(F.array_compact(F.array(*contact_keys()))).alias("contact")).distinct()
    # Only contacts of the new records are looked up.
    known = stored(spark, store, "contacts").join(met, "contact").join(current_ids(replaced), "first_id", "left")
    known = known.select("contact", F.coalesce("current_id", "first_id").alias("person")).checkpoint()
    linked, changed = linked_pairs(pairs, known, max_rounds)
    contacts = linked.select(F.explode(F.array_compact(F.array("e", "p"))).alias("contact"), F.col("global_user_id").alias("first_id")).distinct()

    folder = version_name()
    tables = {
        "records": new.join(linked, "pair_id").withColumns({"first_id": F.col("global_user_id"), "since": F.lit(since)}),
        "contacts": contacts.join(known, "contact", "left_anti"),
        "replaced": with_replacements(replaced, changed, since),
    }
    for name, table in tables.items():
        table.select(*[column.split()[0] for column in SCHEMAS[name].split(", ")]).write.parquet(f"{store}/{folder}/{name}")
    publish(spark.createDataFrame([*logged_loads(spark, store), (folder, since)], LOG).coalesce(1), f"{store}/log")
    return count


def id_history(spark: SparkSession, store: str) -> DataFrame:
    """One row per record and id that it has held; ``valid_to`` is NULL for the current one."""
    replaced = stored(spark, store, "replaced").withColumnsRenamed({"first_id": "of", "valid_from": "from"})
    rows = stored(spark, store, "records").join(replaced, F.col("first_id") == F.col("of"), "left")
    held = rows.select(
        "user_key", "source_system", F.coalesce("global_user_id", "first_id").alias("global_user_id"),
        F.greatest("since", "from").alias("valid_from"), "valid_to",
    )
    return held.filter("valid_to IS NULL OR valid_to > valid_from").distinct()
