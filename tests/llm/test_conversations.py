"""Conversation repair and the prefix trie against plain versions, on made-up chat turns."""

import hashlib
import heapq
import random
from collections import Counter

import pytest

from feedforge.llm import conversation_repair, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def made_up_turns(seed, conversations=60):
    """Turns with gaps, repeated rows and numbers, nulls, blanks and cut sentences, all invented."""
    rng = random.Random(seed)
    texts = ["Hello.", "Yes!", "And then", "So ", "", " \n", None, "No?\n", "é  ", "Why not. "]
    rows = []
    for conv in [*range(conversations), None]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"] * 6 + ["system", "tool", None, ""])
            row = (conv, rng.choice([turn] * 9 + [None]), role, rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}.", "x")
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def in_order(rows, empty=None):
    """(turn, role, text) lists by conversation."""
    low = lambda v: (v is not None, v or "")
    found = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, low(r[2]), low(r[3]))):
        found.setdefault(conv, []).append((turn, role if role is not None else empty, text if text is not None else empty))
    return found


def plain_repair(rows):
    """Shortest path over (turns used, last role), by cost and then by letters."""
    faults, seen = [], set()
    for _, role, text in rows:
        solid = (text or "").strip(SPACES)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        push = lambda more, letter, used, role, line: heapq.heappush(heap, (cost + more, letters + letter, i + used, role, (*out, *line)))
        for r in set(NEXT[last]) & set(ROLES):
            push(2, "I", 0, r, [f"{ROLES[r]}:"])
        if i < len(rows):
            push(3, "D", 1, last, [])
            if faults[i] not in ("blank", "duplicate"):
                role, text, cut = (rows[i][1] or " "), rows[i][2], faults[i] == "truncated"
                if role[0] in NEXT[last]:
                    push(cut, "K", 1, role[0], [f"{role}:{text}"])
                for r in set(NEXT[last]) & set(ROLES):
                    push(2 + cut, "R", 1, r, [f"{ROLES[r]}:{text}"])
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [(a[1] or " ")[0] + (b[1] or " ")[0] for a, b in zip(rows, rows[1:])]
    count = Counter(faults)
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, count["blank"], count["duplicate"], count["truncated"],
        sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


@pytest.mark.parametrize("held", [16 << 20, 50])
def test_repairs_are_the_cheapest(spark, monkeypatch, held):
    monkeypatch.setattr(conversation_repair, "HELD_BYTES", held)  # the small one sends every chunk to disk
    monkeypatch.setattr(conversation_repair, "SEEN_NEW", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = made_up_turns(held)
        turns = spark.createDataFrame(rows, SCHEMA)
        got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(turns, turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {conv: plain_repair(own) for conv, own in in_order(rows).items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 2, "user", "Are you", ""), (1, 3, "assistant", " ", ""), (2, 5, "assistant", "Well.", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = conversation_repair.repair_conversations(turns).orderBy("conv_id", "position").drop("position").collect()
    assert [tuple(r) for r in got] == [
        (1, "keep", 0, "user", "Hi.", "user", None),
        (1, "rerole", 2, "assistant", "Are you", "user", "truncated"),
        (1, "delete", 3, "assistant", " ", "assistant", "blank"),
        (2, "insert", None, "user", "", None, None),
        (2, "keep", 5, "assistant", "Well.", "assistant", None),
    ]


def test_conversations_without_turns(spark):
    none, ids = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    empty = hashlib.sha256().hexdigest()
    assert {tuple(r) for r in conversation_repair.repair_report(none, ids).collect()} == {(i, 0, 0, 0, 0, 0, 0, "", empty) for i in (4, None)}
    assert conversation_repair.repair_conversations(none).collect() == []
    assert {tuple(r) for r in conversation_trie.trie_report(none, ids).collect()} == {(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,null").hexdigest())}
    assert conversation_trie.trie_report(none, ids.limit(0)).collect() == []


def plain_trie(found):
    """``found``: (role, text) tuples by conversation."""
    nodes, leaves, saved, children = {}, Counter(), Counter(), Counter()
    for conv, said in found.items():
        for depth in range(len(said) + 1):
            nodes.setdefault(said[:depth], []).append(conv)
    for at in sorted(nodes, key=len, reverse=True):
        leaves[at] = leaves[at] or 1
        words = [w for w in (at[-1][1] if at else "").translate(dict.fromkeys(map(ord, SPACES), " ")).split(" ") if w]
        saved[at] += (len(nodes[at]) - 1) * len(words)
        if at:
            children[at[:-1]] += 1
            leaves[at[:-1]] += leaves[at]
            saved[at[:-1]] += saved[at]
    ends = lambda at: ",".join(str(c) for c in sorted(nodes[at]) if len(found[c]) == len(at))
    return {
        (min(own), len(at), min(nodes[at[:-1]]) if at else None, len(own), children[at], leaves[at], saved[at], hashlib.sha256(ends(at).encode()).hexdigest())
        for at, own in nodes.items()
    }


@pytest.mark.parametrize("shard_turns", [1 << 16, 30])
def test_trie_matches_plain_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    said = {c: tuple((rng.choice(["user", ""]), rng.choice(["Hi there.", "Oh", "", "a  b\n"])) for _ in range(rng.randint(0, 5))) for c in range(100)}
    said |= {c: (("user", "The same."), ("assistant", "Again and again.")) * 2 for c in range(100, 160)}  # a group larger than a task's share
    rows = [(c, i or None, role or None, text or None, "x") for c, own in said.items() for i, (role, text) in enumerate(own)]
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = conversation_trie.trie_report(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_trie(said)
