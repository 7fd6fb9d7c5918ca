"""Quality measures against a plain version, and limits that follow their group."""

import re
from collections import Counter

from feedforge.llm.quality_rules import judge, measured

from .texts import ODD, prose, table

SPACE = r"\x20\x09-\x0D"


def plain_measures(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_version(spark):
    texts = [*ODD, "a b c d e " * 3 + "f", "a b c d e a b c d e", "x\n x\nx\n\n\ny x\r\nx\r", "# a | b <c> 100%", "  a　b"]
    texts += [" ".join(f"w{i * k % 7}" for i in range(90)) for k in range(1, 12)] + [prose(i, 40) + "\n" + prose(i % 3, 12) for i in range(20)]
    rows = measured(table(spark, texts)).collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    code = lambda i: " ".join(f"{w} |" if k % 2 else w for k, w in enumerate(prose(i, 60).split()))
    rows = [(i, prose(i, 60), "en", "news") for i in range(150)] + [(i, code(i), "en", "code") for i in range(200, 350)]
    rows += [(400, code(400), "en", "news"), (401, prose(401, 60), None, None), (402, code(402), None, None), (403, None, "en", None), (404, "Too short.", "en", "news")]
    rows += rows[-5:]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, limits string")
    got = judge(docs).collect()
    assert len(got) == len(rows)
    # Symbols are usual in one source and break the rule in the other; a tiny group has wider limits.
    assert {r["doc_id"] for r in got if not r["kept"]} == {400, 403, 404}
    assert {r["doc_id"] for r in got if r["base_failed"]} == {403, 404}
    assert judge(docs.limit(0)).collect() == []
