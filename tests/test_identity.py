"""Identity resolution against brute-force references on small made-up and real rows."""

from __future__ import annotations

from tests.bags import bag

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedforge.operators import identity
from feedforge.operators.graph import ComponentsDidNotConverge, connected_components
from feedforge.operators.identity import one_hop_membership, resolve_pairs
from feedforge.plans import users


def md5_pair(e, p):
    return hashlib.md5(f"{e or ''}|{p or ''}".encode()).hexdigest()


def union_find_components(pairs):
    """Reference: pairs sharing an email or phone are one component; id = min pair id."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for e, p in pairs:
        pid = md5_pair(e, p)
        find(pid)
        for k in (("e", e), ("p", p)):
            if k[1] is not None:
                if k in by_key:
                    union(by_key[k], pid)
                else:
                    by_key[k] = pid
    groups = {}
    for e, p in pairs:
        groups.setdefault(find(md5_pair(e, p)), []).append(md5_pair(e, p))
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(set(members)))
    return out


def test_chain_and_nulls(spark):
    # made-up contact pairs: a chain through e1/p2 and two email-only records
    rows = [("e1", "p1"), ("e1", "p2"), ("e2", "p2"), ("e3", None), ("e4", None), (None, "p9")]
    df = spark.createDataFrame(rows, "email string, phone_number string")
    got = {r.pair_id: (r.global_id, r.component_size) for r in resolve_pairs(df).collect()}
    assert got == union_find_components(rows)
    chain = {md5_pair(*r) for r in rows[:3]}
    assert len({got[p][0] for p in chain}) == 1 and got[md5_pair("e1", "p1")][1] == 3


def test_components_match_union_find_on_random_graphs(spark):
    rnd = random.Random(7)
    rows = list({(f"e{rnd.randrange(60)}" if rnd.random() > 0.1 else None,
                  f"p{rnd.randrange(60)}" if rnd.random() > 0.1 else None) for _ in range(300)})
    rows = [r for r in rows if r != (None, None)]
    # one hot phone shared by many pairs
    rows += [(f"h{i}", "p_hot") for i in range(40)]
    df = spark.createDataFrame(rows, "email string, phone_number string")
    got = {r.pair_id: (r.global_id, r.component_size) for r in resolve_pairs(df).collect()}
    assert got == union_find_components(rows)


def test_long_chain_converges(spark):
    rows = [(f"e{i}", f"p{i}") for i in range(200)] + [(f"e{i+1}", f"p{i}") for i in range(199)]
    df = spark.createDataFrame(rows, "email string, phone_number string")
    got = {r.global_id for r in resolve_pairs(df).collect()}
    assert len(got) == 1


def test_round_limit_raises(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(50)], "a string, b string")
    with pytest.raises(ComponentsDidNotConverge):
        connected_components(edges, max_rounds=1)


def test_resolution_matches_reference_on_feeds(spark, sf0001, odd):
    for root in (sf0001, odd):
        combined = users.contact_records(spark, root)
        pairs = [(r.email, r.phone_number) for r in combined.select("email", "phone_number").distinct().collect()]
        ref = union_find_components(pairs)
        got = users.resolved_members(combined).select("email", "phone_number", "global_user_id", "component_size").distinct()
        for r in got.collect():
            assert (r.global_user_id, r.component_size) == ref[md5_pair(r.email, r.phone_number)]


def test_resolution_independent_of_partitioning(spark, sf0001):
    combined = users.contact_records(spark, sf0001)
    a = {tuple(r) for r in users.resolved_members(combined).select("user_key", "global_user_id").collect()}
    b = {tuple(r) for r in users.resolved_members(combined.repartition(13)).select("user_key", "global_user_id").collect()}
    assert a == b


def test_one_hop_membership_equals_or_join(spark, sf0001):
    combined = users.contact_records(spark, sf0001)
    recs = [(r.user_key, r.email, r.phone_number) for r in combined.collect()]
    pairs = {(e, p) for _, e, p in recs}
    expected = {
        (k, md5_pair(pe, pp))
        for k, e, p in recs
        for pe, pp in pairs
        if (e is not None and e == pe) or (p is not None and p == pp)
    }
    got = one_hop_membership(combined, ["user_key"]).collect()
    assert len(got) == len(expected)
    assert {(r.user_key, r.pair_id) for r in got} == expected


def test_as_written_dimension_equals_survivorship_over_membership(spark, odd):
    combined = users.contact_records(spark, odd)
    membership = one_hop_membership(combined, ["user_key"])
    members = membership.join(combined, "user_key").withColumnRenamed("pair_id", "global_user_id")
    brute = users.dimension(users.survivors(members))
    fast = users.as_written_dimension(combined)
    assert bag(brute) == bag(fast)


def test_survivorship_rules(spark):
    # made-up records of one identity; the top-priority record lacks email and status
    rows = [
        ("g", "system_a", "k1", None, "966500000001", None, None, None, 10),
        ("g", "system_b", "k2", "b@x.sa", None, True, None, None, 9),
        ("g", "system_c", "k3", "c@x.sa", "966500000003", False, None, None, 8),
    ]
    df = spark.createDataFrame(
        rows,
        "global_user_id string, source_system string, user_key string, email string, phone_number string,"
        " is_active boolean, created_at timestamp_ntz, last_updated timestamp_ntz, source_priority_rank bigint",
    )
    out = users.survivors(df).first()
    assert out.email == "b@x.sa" and out.phone_number == "966500000001" and out.is_active is None
    assert out.source_systems == "system_a, system_b, system_c" and out.source_record_count == 3


def test_crosswalk_marks_ambiguous_ids(spark):
    df = spark.createDataFrame(
        [("system_a", "1", "g1"), ("system_a", "1", "g2"), ("system_a", "2", "g1")],
        "source_system string, user_id_raw string, global_user_id string",
    )
    got = {(r.user_id_raw, r.global_user_id, r.claim_count) for r in users.crosswalk(df).collect()}
    assert got == {("1", None, 2), ("2", "g1", 1)}


def test_combine_drops_contactless_and_ranks_freshness(spark, sf0001):
    combined = users.combined_users(spark, sf0001)
    assert combined.filter(F.col("email").isNull() & F.col("phone_number").isNull()).count() == 0
    assert combined.groupBy("user_key").count().filter("count > 1").count() == 0
    top = combined.filter("freshness_rank = 1").groupBy("email", "phone_number").count()
    assert top.filter("count != 1").count() == 0


def test_a_widely_shared_phone_is_matched_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(identity, "BLOCK_PAIRS", 10)
    # made-up records that share one phone
    rows = [(f"k{i}", f"u{i}@example.com", "966500000000") for i in range(80)] + [("x", None, "966500000001"), ("y", "u1@example.com", None)]
    records = spark.createDataFrame(rows, "user_key string, email string, phone_number string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = one_hop_membership(records, ["user_key"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(setting)
    assert len(found) == len({(r["user_key"], r["pair_id"]) for r in found}) == 80 * 80 + 1 + 3
    tasks = Counter(r["task"] for r in found)
    assert max(tasks.values()) < 80 * 80 * 0.75


def test_transitive_versus_one_hop_on_a_chain(spark):
    # made-up records: (e1, p1), (e1, p2), (e2, p2) are one person transitively,
    # but three pair-level users of 2, 3 and 2 records one hop away
    rows = [
        ("system_a", "1", "k1", "e1", "p1", True, None, None, 10),
        ("system_b", "U2", "k2", "e1", "p2", True, None, None, 9),
        ("system_c", "g3", "k3", "e2", "p2", False, None, None, 8),
    ]
    recs = spark.createDataFrame(
        rows,
        "source_system string, user_id_raw string, user_key string, email string, phone_number string,"
        " is_active boolean, created_at timestamp_ntz, last_updated timestamp_ntz, source_priority_rank bigint",
    )
    transitive = users.dimension(users.survivors(users.resolved_members(recs))).collect()
    assert len(transitive) == 1 and transitive[0].source_record_count == 3
    one_hop = sorted(r.source_record_count for r in users.as_written_dimension(recs).collect())
    assert one_hop == [2, 2, 3]


def test_stage_users_keeps_every_row(spark, odd):
    staged = users.stage_user_rows(spark, odd)
    raw = sum(spark.read.parquet(f"{odd}/{t}.parquet").count() for t in ("users_a", "users_b", "users_c"))
    assert staged.count() == raw


def test_similar_names_and_phones_of_any_length_share_keys(spark):
    from feedforge.plans.users import email_name_key, phone_near_keys

    mails = ["ahmed.ali@a.com", "ahmad_ali7@b.com", "ali@a.com", "omar@a.com", "7@a.com", None]
    keys = [r[0] for r in spark.createDataFrame([(m,) for m in mails], "m string").select(email_name_key(F.col("m"))).collect()]
    assert keys[0] == keys[1] and len({*keys[1:4]}) == 3 and keys[4:] == [None, None]
    long = "12345678901234567890"
    phones = [long, long[:-1] + "9", long[:-2], None]
    near = [r[0] for r in spark.createDataFrame([(p,) for p in phones], "p string").select(phone_near_keys(F.col("p"))).collect()]
    assert set(near[0]) & set(near[1]) and not set(near[0]) & {near[2][0]} and near[3] is None
