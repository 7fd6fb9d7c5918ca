"""Contact and identity jobs over a few made-up user records, with results worked out by hand."""

from __future__ import annotations

import pytest

from feedforge.plans import users
from feedforge.sources.feeds import FEED_SCHEMAS, feed_path
from tests.bags import bag

# Made-up people: three records share a mailbox, and two spell one name and one phone differently.
FEEDS = {
    "users_a": [
        ("system_a", 1, "desk@x.co", "0501111111", "ACTIVE", "2024-01-01", "2024-06-01"),
        ("system_a", 2, " Desk@x.co", "0552222222", "ACTIVE", "2024-01-01", "2024-06-01"),
        ("system_a", 3, "ahmed.ali@x.co", "0501234567", "ACTIVE", "2024-01-01", "2024-06-01"),
        ("system_a", 4, "not an address", "0569999999", "ACTIVE", "2024-01-01", "2024-06-01"),
    ],
    "users_b": [
        ("system_b", "U1", "desk@x.co", "0533333333", "Y", "2024-02-01", "2024-12-22"),
        ("system_b", "U2", "ahmad.ali@y.co", "0501234568", "Y", "2024-02-01", "2024-12-22"),
    ],
    "users_c": [("system_c", "g1", None, "0577777777", "ACTIVE", "2024-01-01", "2024-01-01")],
    "services_d": [
        ("system_d", 7, "Data", "DP", "1", "north", "ACTIVE", "2024-01-01", None),
        ("system_d", 8, "Data", "DP", "U1", "north", "ACTIVE", "2024-02-01", None),
        ("system_d", 9, "Data", "DP", "U1", "south", "ACTIVE", "2024-02-01", None),
    ],
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("people"))
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).write.parquet(feed_path(root, name))
    return root


def test_shared_contacts_are_counted(spark, feeds):
    assert [tuple(r) for r in users.contact_key_frequency(spark, feeds).collect()] == [("email", "desk@x.co", 3, 3, 2)]


def test_normalization_outcomes(spark, feeds):
    rows = users.contact_normalization_audit(spark, feeds).filter("field = 'email'").collect()
    assert {(r["source_system"], r["outcome"]): r["rows"] for r in rows} == {
        ("system_a", "unchanged"): 2,
        ("system_a", "changed"): 1,
        ("system_a", "rejected"): 1,
        ("system_b", "unchanged"): 2,
        ("system_c", "null_input"): 1,
    }


def test_similar_names_with_near_phones_are_linked(spark, feeds):
    rows = users.fuzzy_identity_matching(spark, feeds).collect()
    linked = [r for r in rows if r["fuzzy_linked"]]
    assert len(rows) == 7
    assert sorted(r["source_system"] for r in linked) == ["system_a", "system_b"]
    assert len({r["global_user_id"] for r in linked}) == 2 and len({r["extended_user_id"] for r in linked}) == 1


def test_people_are_linked_within_a_provider_only(spark, feeds):
    rows = users.provider_scoped_identities(spark, feeds).collect()
    assert sorted((r["provider"], r["source_system"]) for r in rows) == [("north", "system_a"), ("north", "system_b"), ("south", "system_b")]
    north, south = ({r["scoped_user_id"] for r in rows if r["provider"] == p} for p in ("north", "south"))
    assert len(north) == len(south) == 1 and north != south


def test_feeds_are_staged_once_to_resolve_people(spark, feeds, monkeypatch):
    resolve, sources = users.resolved_members, []

    def resolved(records):
        members = resolve(records)
        sources.append(members.inputFiles())
        return members

    monkeypatch.setattr(users, "resolved_members", resolved)
    members = users.members_of(spark, feeds)
    assert sources == [[]]  # it reads the stored records, not the feeds
    assert bag(members) == bag(resolve(users.contact_records(spark, feeds)))
