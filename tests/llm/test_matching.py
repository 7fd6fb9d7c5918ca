"""Fingerprints, near duplicates, passages, decontamination, boilerplate, licenses and packing against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedforge.llm import decontamination, fingerprints, licenses, line_templates, packing, simhash_dedup

from .texts import ODD, prose, table


def plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = [prose(i % 40, 90) + (f" w{i}" * (i // 40)) for i in range(160)] + ODD + ODD
    rows = simhash_dedup.near_duplicates(table(spark, texts)).collect()
    marks = {r["doc_id"]: r["fp"] % 2**64 for r in rows}
    assert marks == {i: plain_simhash(t) for i, t in enumerate(texts)}
    label = list(range(len(texts)))
    while True:
        new = [min(label[j] for j in label_range if (marks[i] ^ marks[j]).bit_count() <= 2) for label_range in [range(len(texts))] for i in range(len(texts))]
        if new == label:
            break
        label = new
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(label))
    kept = simhash_dedup.keep_one_of_each(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))
    assert simhash_dedup.near_duplicates(table(spark, [])).collect() == []


def test_one_row_of_each_group_stays(spark):
    texts = {"a": prose(1, 90), "b": prose(2, 90), "c": prose(3, 90), "d": prose(4, 90)}
    ids = [(5, "a"), (5, "a"), (7, "a"), (5, "b"), (None, "b"), (None, "c"), (None, "c"), (None, "d"), (9, None), (8, None)]
    docs = spark.createDataFrame([(i, texts.get(t), t, 1) for i, t in ids], "doc_id long, text string, row string, text_hash int")
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["row"]) for r in kept.collect()) == Counter([(5, "a"), (5, "b"), (None, "c"), (None, "d"), (8, None)])


def test_fingerprints_of_edited_texts(spark):
    texts = [prose(i, 60) for i in range(120)] + ODD[:-1]
    rows = fingerprints.fingerprint_with_edits(table(spark, texts), slices=7).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    assert len(rows) == len(texts)
    for i, r in enumerate(rows):
        k = len(plain[i]) // 4
        edited = plain[i][: len(plain[i]) - k] + plain[(i + 1) % len(plain)][:k]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["next_fp"] == rows[(i + 1) % len(rows)]["fp"]
    assert rows[120]["fp"] == rows[121]["fp"] == 0
    assert fingerprints.fingerprint_with_edits(table(spark, [])).collect() == []


def test_radius_search_counts_every_near_fingerprint(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(63) for _ in range(20)]
    held = [b ^ sum(1 << k for k in rng.sample(range(63), rng.randint(0, 5))) for b in base for _ in range(20)]
    frame = spark.createDataFrame([(h,) for h in held], "fp long")
    got = {r["fp"]: r["n_near"] for r in fingerprints.near_counts(frame, frame.filter("fp % 3 = 0")).collect()}
    assert got == {q: sum((q ^ h).bit_count() <= 3 for h in held) for q in held if q % 3 == 0}


def edit_distance_anywhere(pattern, text):
    row = list(range(len(pattern) + 1))
    best = (row[-1], 0)
    for j, c in enumerate(text):
        new = [0]
        for i, p in enumerate(pattern):
            new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
        row = new
        if row[-1] < best[0]:
            best = (row[-1], j + 1)
    return best


def test_bit_parallel_distance():
    rng = random.Random(3)
    for _ in range(500):
        pattern = "".join(rng.choices("ab", k=rng.randint(1, 9)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 15)))
        assert decontamination.nearest_end(pattern, text) == edit_distance_anywhere(pattern, text)


def covered(rows, doc_id):
    return sorted({w for r in rows if r["doc_id"] == doc_id for w in range(r["start"], r["end"])})


def test_edited_test_items_are_found(spark):
    items = [prose(100 + i, 30) for i in range(12)] + ["", None, "12"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    changed = items[4][:50] + "xyz" + items[4][52:]
    texts = [prose(i, 50) for i in range(20)] + [f"é {items[2].upper()} {prose(1, 9)}", f"{prose(2, 9)}\n{changed}!", items[5][:80], *ODD]
    rows = decontamination.find_passages(table(spark, texts), benchmark, items_per_block=5).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(20, 2), (21, 4)}
    whole = next(r for r in rows if r["item_id"] == 2)
    assert texts[20][whole["start"] : whole["end"]] == items[2].upper() and whole["distance"] == 0
    kept = decontamination.remove_contaminated(table(spark, texts), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(len(texts)) if i not in (20, 21)]
    shared = spark.createDataFrame([(1, items[2], 0), (1, texts[0], 1), (None, items[2], 2), (None, texts[1], 3)], "doc_id long, text string, text_hash int")
    assert sorted(r["text_hash"] for r in decontamination.remove_contaminated(shared, benchmark).collect()) == [1, 3]


def test_recurring_lines_are_cut_but_once(spark):
    # Boilerplate with a field that varies and a number, among prose; all made up for the test.
    texts = [f"{prose(i, 20)}\nWelcome back dear {prose(i, 1)}x, read {i} new stories today\n{prose(i + 100, 20)}" for i in range(40)]
    texts += [prose(7000, 30) + "\n" + prose(7001, 30)] * 30 + ODD[:-1]
    docs = table(spark, texts).withColumn("cut_lines", F.lit("taken"))
    rows = line_templates.without_recurring_lines(docs).orderBy("doc_id").collect()
    assert rows[0]["text"] == texts[0]
    assert all(r["cut_lines"] == [1] and "Welcome" not in r["text"] and r["text"].count("\n") == 1 for r in rows[1:40])
    assert [r["text"] for r in rows[40:]] == texts[40:]
    assert line_templates.without_recurring_lines(table(spark, [])).collect() == []


def test_short_recurring_lines_are_cut(spark):
    texts = [f"{prose(i, 20)}\nAll rights reserved.\n\n12\n{prose(i + 100, 20)}" for i in range(40)]
    texts += [f"{prose(i + 200, 20)}\nSeldom seen" for i in range(12)]
    rows = line_templates.without_recurring_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["cut_lines"] for r in rows] == [[]] + [[1]] * 39 + [[]] * 12


def test_kinds_of_boilerplate_that_begin_alike_are_cut(spark):
    # Made-up boilerplate: three kinds with the same length and first words, each with a varying name.
    kinds = ["sign up now {} to read our daily letter", "sign up now {} and win some great prizes", "sign up now {} for free tickets every week"]
    texts = [f"{prose(i, 20)}\n{kinds[i % 3].format(f'{prose(i, 1)}x')}\n{prose(i + 100, 20)}" for i in range(60)]
    rows = line_templates.without_recurring_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["cut_lines"] for r in rows] == [[]] * 3 + [[1]] * 57


def test_prose_that_begins_alike_stays(spark):
    # Made-up prose: equal first words and a common word at the same place, the rest differs.
    word = lambda i: prose(i, 1) + "x"
    texts = [f"it was a {word(4 * i)} {word(4 * i + 1)} of {word(4 * i + 2)} {word(4 * i + 3)}" for i in range(300)]
    rows = line_templates.without_recurring_lines(table(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts))


def test_lines_with_a_word_of_their_own_stay(spark):
    word = F.concat(*[F.char(97 + F.floor(F.col("id") / 26**k) % 26) for k in range(4)])
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the old town "), word).alias("text"))
    assert line_templates.without_recurring_lines(docs).filter(F.size("cut_lines") > 0).count() == 0


def plain_recurring_lines(texts):
    """Line numbers that each document loses, from templates of every set of common tokens."""
    lines = []
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            tokens = tuple(None if re.search("[0-9]", t) else t for t in re.findall("[^\t\n\r ]+", line))
            if any(tokens):
                lines.append((i, k, tokens))
    leaves = {}
    for line in lines:
        leaves.setdefault((len(line[2]), line[2][:3]), []).append(line)
    lost = {}
    for leaf in leaves.values():
        long = [t for _, _, t in leaf if sum(x is not None for x in t) >= 4]
        count = Counter((at, x) for t in long for at, x in enumerate(t) if x)
        kinds = {}
        for i, k, tokens in leaf:
            kinds.setdefault(tokens, []).append((i, k))
            if tokens in long:
                common = {(at, x): count[at, x] for at, x in enumerate(tokens) if x and count[at, x] >= max(10, len(long) / 10)}
                for least in set(common.values()):
                    kept = frozenset(part for part, n in common.items() if n >= least)
                    if len(kept) >= max(4, 0.75 * len(tokens)) and len(set(long)) > 1:
                        kinds.setdefault(kept, []).append((i, k))
        for kind, places in kinds.items():
            wide, owners = isinstance(kind, frozenset), {texts[i] for i, _ in places}
            needed = 10 if wide or sum(x is not None for x in kind) >= 4 else 30
            if len(owners) >= needed and (not wide or len(places) >= len(long) / 10):
                for i, k in places:
                    if i != min(places)[0]:
                        lost.setdefault(i, set()).add(k)
    return [sorted(lost.get(i, ())) for i in range(len(texts))]


def test_recurring_lines_match_a_plain_version(spark):
    rng = random.Random(5)
    words = "sun moon star sky".split()
    line = lambda: " ".join(["to", "the", rng.choice(words[:2]), *rng.choices([*words, "7"], [9, 3, 1, 1, 1], k=rng.randint(0, 4))])
    texts = ["\n".join(line() for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows = line_templates.without_recurring_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["cut_lines"] for r in rows] == plain_recurring_lines(texts)


def test_license_labels(spark):
    texts = [
        "Released under the MIT License.",
        "x Licensed under the Apache License, Version 2.0 and CC BY-NC 4.0",
        "the GNU General Public License, version 3. SPDX-License-Identifier: BSD-3-Clause",
        "GNU Lesser General Public License v3",
        "permit licensee",
        *ODD,
    ]
    rows = licenses.scan_licenses(table(spark, texts).withColumn("labels", F.lit(1))).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows[:5]] == ["mit", "apache-2,cc-by-nc", "bsd-3,gpl-3", "lgpl-3", ""]
    assert (rows[0]["n_words"], rows[0]["n_base"], rows[0]["first_word"], rows[0]["base_labels"]) == (5, 1, 1, "mit")
    assert (rows[1]["first_word"], rows[1]["last_word"], rows[1]["n_base"]) == (4, 10, 2)
    assert all((r["labels"], r["n_base"], r["first_word"]) == ("", 0, None) for r in rows[5:])
    assert [r["n_words"] for r in rows[5:]] == [0, 0, 0, 1, 1, 2, 2, 30000]


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_give_back_every_token(spark, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [prose(i, 10 + 37 * i % 900) for i in range(60)] + ["it's x,'s <|endoftext|>b", "x\x01y “q”, İ", *ODD]
    rows = packing.pack(table(spark, texts), tokenizer_file).orderBy("doc_id", "start").collect()
    ids, filled = {}, {}
    for r in rows:
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert (len(own), r["start"]) == (r["length"], len(ids.get(r["doc_id"], [])))
        ids.setdefault(r["doc_id"], []).extend(own)
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096 and at & (at - 1) == 0


def test_costs_are_balanced():
    lengths = np.array([1000, 900, 800, 700, 600, 500, 400, 300] * 20)
    pieces = packing.balance(lengths, 4096, 2048)
    cost = Counter()
    for _, _, n, s, _ in pieces:
        cost[s] += n + n * n / 2048
    full = [cost[s] for s in range(len(packing.capacities(int(lengths.sum()), 4096)) - 3)]
    assert max(full) < 1.15 * min(full)
