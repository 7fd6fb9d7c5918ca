"""Identity resolution over contact keys.

Records carry a normalised email and phone. A distinct (email, phone) pair is a node;
two pairs belong to one person when they share an email or a phone, directly or through
a chain. Pairs are linked through their keys: the graph whose vertices are the emails
and phones and whose edges are the pairs has the same components, with one edge per
pair, so a phone shared by thousands of pairs costs thousands of edges, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions.keys import surrogate_key
from feedforge.operators.graph import connected_components

BLOCK_PAIRS = 2000


def with_pair_id(df: DataFrame, email: str = "email", phone: str = "phone_number") -> DataFrame:
    """Adds ``pair_id`` = MD5 of ``email|phone`` with NULL as empty text."""
    return df.withColumn("pair_id", surrogate_key(F.col(email), F.col(phone)))


def contact_pairs(records: DataFrame, email: str = "email", phone: str = "phone_number") -> DataFrame:
    """Distinct (email, phone) pairs with their ``pair_id``."""
    return with_pair_id(records.select(email, phone).distinct(), email, phone)


def one_hop_membership(
    records: DataFrame,
    keep: list[str],
    email: str = "email",
    phone: str = "phone_number",
) -> DataFrame:
    """Each record attached to every distinct pair sharing its email or its phone.

    Two equi-joins instead of an OR join (which Spark can only run as a nested loop): one
    on email, and one on phone that skips pairs already matched by email. NULL never
    matches, and a pair matching on both keys appears once. The output is as large as
    the number of (record, pair) matches, which is quadratic in a key's holders.
    """
    pairs = contact_pairs(records, email, phone).select(
        F.col(email).alias("_pe"), F.col(phone).alias("_pp"), "pair_id"
    )
    by_email = _join_in_blocks(records, pairs, email, "_pe")
    by_phone = _join_in_blocks(records, pairs, phone, "_pp").filter(~F.coalesce(F.col(email) == F.col("_pe"), F.lit(False)))
    cols = [*keep, "pair_id"]
    return by_email.select(*cols).unionByName(by_phone.select(*cols))


def _join_in_blocks(records: DataFrame, pairs: DataFrame, key: str, pair_key: str) -> DataFrame:
    """Records joined to the pairs with the same key, a much shared key in blocks of about ``BLOCK_PAIRS`` pairs.

    Its matches are then made by many tasks, and the few pair ids of a block take little room once they are stored.
    """
    shared = pairs.filter(F.col(pair_key).isNotNull()).groupBy(F.col(pair_key).alias("_shared")).agg(
        F.ceil(F.count("*") / BLOCK_PAIRS).cast("int").alias("_blocks")
    ).filter(F.col("_blocks") > 1)
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    held = records.filter(F.col(key).isNotNull()).join(shared, F.col(key) == F.col("_shared"), "left")
    held = held.select(*records.columns, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_block"))
    dealt = pairs.filter(F.col(pair_key).isNotNull()).join(shared, F.col(pair_key) == F.col("_shared"), "left")
    dealt = dealt.select(*pairs.columns, F.pmod(F.xxhash64("pair_id"), blocks).cast("int").alias("_pair_block"))
    return held.join(dealt, (F.col(key) == F.col(pair_key)) & (F.col("_block") == F.col("_pair_block")))


def resolve_pairs(records: DataFrame, email: str = "email", phone: str = "phone_number", max_rounds: int = 60) -> DataFrame:
    """``(pair_id, global_id, component_size)`` for every distinct contact pair.

    ``global_id`` is the smallest ``pair_id`` of the connected component, so a pair
    that shares no key keeps its own id; ``component_size`` counts distinct pairs.
    """
    pairs = contact_pairs(records, email, phone)
    pairs = pairs.withColumn(
        "_node",
        F.coalesce(F.concat(F.lit("e:"), F.col(email)), F.concat(F.lit("p:"), F.col(phone))),
    )
    edges = pairs.filter(F.col(email).isNotNull() & F.col(phone).isNotNull()).select(
        F.concat(F.lit("e:"), F.col(email)).alias("a"),
        F.concat(F.lit("p:"), F.col(phone)).alias("b"),
    )
    components = connected_components(edges, max_rounds=max_rounds)
    labelled = pairs.join(components, pairs["_node"] == components["node"], "left").select(
        "pair_id", F.coalesce(F.col("component"), F.col("_node")).alias("_component")
    )
    per_component = labelled.groupBy("_component").agg(
        F.min("pair_id").alias("global_id"), F.count("*").alias("component_size")
    )
    return labelled.join(per_component, "_component").select(
        "pair_id", "global_id", "component_size"
    )


def resolve_records(
    records: DataFrame, email: str = "email", phone: str = "phone_number", max_rounds: int = 60
) -> DataFrame:
    """``records`` with ``global_id`` and ``component_size`` attached through their pair."""
    keyed = with_pair_id(records, email, phone)
    resolved = resolve_pairs(records, email, phone, max_rounds)
    return keyed.join(resolved, "pair_id").drop("pair_id")
