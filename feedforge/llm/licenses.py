"""License scan: ordered signature rules over whole texts, in Spark's own functions.

The signatures stand in ``license_rules``: machine-readable tags, sentences of the licenses, names,
addresses, abbreviations and bare families. A rule runs only on texts that hold all its keywords,
and only texts that hold one of a few common signs are looked at more closely. Where detections
overlap, the better group wins; within a group, one inside a longer one is dropped.

Three base phrases are also counted word by word. Null and empty texts have no words and no labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.common import let, read_documents, with_struct
from feedforge.llm.license_rules import ADDRESSES, GROUPS, TAGS

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]++"

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Every text that some rule matches or that holds a base phrase has one of these signs or the short form, in lower case.
SIGNS = sorted({keywords.split()[0] for group, _ in GROUPS for _, keywords, *_ in group} - {"cc", "cc0"})
SHORT_FORM = "cc(?:0|[^a-z0-9]++by)"

GAP = r"[\s\p{Punct}]+"
VERSION = rf"(?:{GAP}(?:(?:version|ver|v)[\s\p{{Punct}}]*)?)"
TAGGED = r"(?<=spdx-license-identifier:[^\n]{0,120})(?<![\w.-])"


def rules() -> list[tuple[list[str], str, str, int, float]]:
    """(keywords, pattern, label, priority, confidence) of every signature, the best priority being 0."""
    out = []
    for priority, (group, confidence) in enumerate(GROUPS):
        before, after = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
        if group is TAGS:
            before, after = TAGGED, r"(?![\w-]|\.\w)"
        elif group is ADDRESSES:
            after = ""
        for label, keywords, pattern, _ in group:
            if group is not TAGS and group is not ADDRESSES:
                pattern = pattern.replace("~?", r"[\s\p{Punct}]*").replace("~", GAP).replace("@", VERSION)
            out.append((keywords.split(), f"(?is){before}(?:{pattern}){after}", label, priority, confidence))
    return out


def places(text: Column, pattern: Column) -> Column:
    """(start, end) in code points of every match: the pieces between matches give the positions."""
    sizes = F.struct(
        F.transform(F.split(text, pattern, -1), F.length).alias("between"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("found"),
    )

    def step(seen: Column, size: Column) -> Column:
        start = seen["at"] + size["between"]
        end = start + size["found"]
        return F.struct(end.alias("at"), F.concat(seen["out"], F.array(F.struct(start.alias("start"), end.alias("end")))).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("out"))
    pairs = lambda s: F.filter(F.arrays_zip(s["between"], s["found"]), lambda z: z["found"].isNotNull())
    return let(sizes, lambda s: F.aggregate(pairs(s), first, step, lambda seen: seen["out"]))


def detections(text: Column) -> Column:
    """The license detections of a text that survive overlaps: (label, start, end, priority, confidence)."""
    names = ("keywords", "pattern", "label", "priority", "confidence")
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, r, strict=True)]) for r in rules()])
    fired = let(F.lower(text), lambda low: F.filter(table, lambda r: F.forall(r["keywords"], lambda k: F.contains(low, k)) & F.rlike(text, r["pattern"])))
    found = F.flatten(
        F.transform(
            fired,
            lambda r: F.transform(
                places(text, r["pattern"]),
                lambda p: F.struct(r["label"].alias("label"), p["start"].alias("start"), p["end"].alias("end"), r["priority"].alias("priority"), r["confidence"].alias("confidence")),
            ),
        )
    )

    def beaten(d: Column, e: Column) -> Column:
        overlap = (e["start"] < d["end"]) & (d["start"] < e["end"])
        inside = (e["start"] <= d["start"]) & (d["end"] <= e["end"]) & (e["end"] - e["start"] > d["end"] - d["start"])
        return overlap & ((e["priority"] < d["priority"]) | (inside & (e["priority"] == d["priority"])))

    return let(found, lambda all_: F.filter(all_, lambda d: ~F.exists(all_, lambda e: beaten(d, e))))


def phrase_starts(words: Column, phrase: str) -> Column:
    """The word numbers (from 0) where a phrase stands in an array of words."""
    parts = phrase.split()
    last = F.size(words) - len(parts)
    numbers = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    here = lambda i: reduce(lambda a, b: a & b, [F.get(words, i + k) == part for k, part in enumerate(parts)])
    return F.filter(numbers, here)


def license_scan(text: Column) -> Column:
    """Struct of a text's word count, base phrase places and labels, all labels, score and detections."""
    text = F.coalesce(text, F.lit(""))
    signs = lambda low: reduce(lambda a, b: a | b, [F.contains(low, F.lit(s)) for s in SIGNS])
    near = let(F.lower(text), lambda low: signs(low) | F.rlike(low, F.lit(SHORT_FORM)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(WORD), F.lit(0))
    starts = let(words, lambda w: F.array(*[phrase_starts(w, phrase) for phrase in BASE_PHRASES]))
    kind = "array<struct<label: string, start: int, end: int, priority: int, confidence: double>>"
    closer = F.struct(starts.cast("array<array<int>>").alias("starts"), detections(text).cast(kind).alias("detections"))
    nothing = F.struct(F.array().cast("array<array<int>>").alias("starts"), F.array().cast(kind).alias("detections"))
    found = F.struct(F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.when(near, closer).otherwise(nothing).alias("held"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    def summary(f: Column) -> Column:
        starts, rules_found = f["held"]["starts"], f["held"]["detections"]
        all_places = F.flatten(starts)
        held = [F.when(F.size(F.get(starts, F.lit(i))) > 0, F.lit(v)) for i, v in enumerate(BASE_PHRASES.values())]
        base = F.array_compact(F.array(*held))
        sure = F.coalesce(F.array_max(F.transform(rules_found, lambda d: d["confidence"])), F.lit(0.0))
        return F.struct(
            f["n_words"].alias("n_words"),
            F.size(all_places).cast("long").alias("n_base"),
            F.array_min(all_places).cast("long").alias("first_word"),
            F.array_max(all_places).cast("long").alias("last_word"),
            joined(base).alias("base_labels"),
            joined(F.concat(base, F.transform(rules_found, lambda d: d["label"]))).alias("labels"),
            F.when(F.size(base) > 0, F.lit(1.0)).otherwise(sure).alias("score"),
            rules_found.alias("detections"),
        )

    return let(found, summary)


RESULT = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the license columns ``RESULT`` to rows with a ``text`` column (same-named columns are replaced)."""
    return with_struct(docs, license_scan(F.col("text")), {name: name for name in RESULT})


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_documents(spark, root).select("doc_id", "text")).select("doc_id", *RESULT)
