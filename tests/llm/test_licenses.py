"""License scan: every signature against its example, base phrases against a plain search."""

import re

import pytest
from pyspark.sql import functions as F

from feedforge.llm import license_rules, licenses

from .texts import ODD, prose, table

EXAMPLES = [(label, example) for group, _ in license_rules.GROUPS for label, _, _, example in group]


def labels_of(spark, texts):
    return [r["labels"] for r in licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()]


def test_every_rule_matches_its_example_alone(spark):
    texts = [f"{prose(i, 5)}.\n{example}\n{prose(i + 1, 5)}" for i, (_, example) in enumerate(EXAMPLES)]
    rows = licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    found = [{d["label"] for d in r["detections"]} for r in rows]
    assert [(e, f) for (label, e), f in zip(EXAMPLES, found, strict=True) if f != {label}] == []


def test_each_pattern_finds_its_own_example(spark):
    pairs = [(pattern, keywords, example) for (keywords, pattern, *_), (_, example) in zip(licenses.rules(), EXAMPLES, strict=True)]
    rows = spark.createDataFrame(pairs, "pattern string, keywords array<string>, example string")
    gated = F.forall("keywords", lambda k: F.contains(F.lower("example"), k))
    assert rows.filter(~gated | ~F.rlike("example", F.col("pattern"))).collect() == []


@pytest.mark.parametrize(
    "text",
    [
        "a driving license and a permit for the licensee",
        "success by accident",
        "the general public may redistribute leaflets in the public domain of the park",
        "permission is hereby granted to enter the building",
        "er fuhr mit Lizenz und mit Licht",
        "the gplus page, agplomerate, wtfplain, eclipse of the sun, mozilla browser",
        "SPDX-License-Identifier: MITRE",
        "apache helicopters, version 2",
    ],
)
def test_other_texts_have_no_label(spark, text):
    assert labels_of(spark, [text]) == [""]


def test_overlapping_and_joined_statements(spark):
    texts = [
        "SPDX-License-Identifier: (MIT OR Apache-2.0)",
        "dual licensed under GPLv2 and the Mozilla Public License 1.1",
        "GNU\n * Lesser General\n * Public License v3",
        "MIT License. " * 300,
    ]
    assert labels_of(spark, texts) == ["apache-2,mit", "gpl-2,mpl-1", "lgpl-3", "mit"]


def test_base_phrases_match_a_plain_search(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = [
        "Under the MIT\x00License; under, the: mit license",
        "apache license version 20, Apache-License (Version) 2",
        "CC\x01BY\x7fNC cc by nc cc by né acc by nc",
        "UNDER THE MİT LICENSE under the mit license",
        "under the mit under the mit license",
        *ODD,
    ]
    rows = licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        held = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in held]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(held), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in held}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
