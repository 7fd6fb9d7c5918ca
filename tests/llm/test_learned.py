"""Language identification, toxicity and personal data: held-out accuracy and odd rows."""

import random
import re

import numpy as np

from feedforge.llm import language, personal_data, toxicity

from .texts import ODD, prose, table


def test_languages_of_unseen_texts(spark):
    rows = [(i, prose(i, 5 + i % 60, lang), lang) for i in range(300) for lang in ("en", "de")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(i, prose(i, 20, lang), lang) for i in range(1000, 1050) for lang in ("en", "de")]
    found = language.identify_languages(spark.createDataFrame(unseen, "doc_id long, text string, score string"), model).collect()
    assert np.mean([r["lang_pred"] == lang for r, (*_, lang) in zip(found, unseen, strict=True)]) >= 0.98
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = {r["text"]: r for r in language.identify_languages(table(spark, [*ODD, "12 ..", "—"]), model).collect()}
    for text in (None, "", " \n\t", "12 ..", "—"):
        assert (odd[text]["lang_pred"], odd[text]["score"], odd[text]["rejected"]) == ("und", 0, True)
    assert odd["é"]["lang_pred"] in ("en", "de")


def test_languages_without_labels(spark):
    model = language.fit_languages(table(spark, []))
    assert [r["lang_pred"] for r in language.identify_languages(table(spark, ["some text"]), model).collect()] == ["und"]


def segments_by_definition(scores):
    """The best segment, then the same left and right of it."""
    sums = [(sum(scores[a:b]), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(sums, default=(0, 0, 0))
    if best[0] <= 1e-9:
        return []
    a, b = -best[1], best[2]
    right = [(x + b, y + b, s) for x, y, s in segments_by_definition(scores[b:])]
    return segments_by_definition(scores[:a]) + [(a, b, best[0])] + right


def test_maximal_segments_match_their_definition():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.gauss(-0.2, 1) for _ in range(rng.randint(0, 12))]
        got, want = toxicity.maximal_segments(scores), segments_by_definition(scores)
        assert [s[:2] for s in got] == [s[:2] for s in want]
        assert np.allclose([s[2] for s in got], [s[2] for s in want])


def test_toxicity_of_unseen_texts(spark):
    # "zug" words stand for insults that the test makes up.
    def text(i, toxic):
        words = prose(i, 60).split()
        for k in range(3 * toxic):
            words.insert(7 * k + i % 5, "zugzug" + prose(i + k, 1))
        return " ".join(words)

    rows = [(i, text(i, i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    unseen = spark.createDataFrame([(i, text(i, i % 2), "x") for i in range(9000, 9060)], "doc_id long, text string, passages string")
    found = toxicity.score_toxicity(unseen, model).collect()
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in found]) >= 0.95
    hit = next(r for r in found if r["predicted"])
    span = hit["passages"][0]
    assert b"zugzug" in hit["text"].encode()[span["start"] : span["end"]]
    odd = toxicity.score_toxicity(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] < 0.3 for r in odd)


def test_toxicity_without_labels(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert 0 <= toxicity.score_toxicity(table(spark, ["text"]), model).first()["score"] <= 1


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_matches(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            valid = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
            good = [True, all(int(p or 0) <= 255 for p in m[0].split(".")) if kind == 1 else False, 16 <= len(digits) <= 19 and valid, 8 <= len(digits) <= 15]
            if good[kind]:
                out.append((kind, *m.span()))
    return out


def test_well_formed_data_matches_the_patterns():
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choice(rng.choice(["a@.", "12.", "0+ ()-", "a1-@.é"])) for _ in range(rng.randint(0, 40)))
        assert personal_data.well_formed(text) == plain_matches(text), text


def test_segment_probabilities_sum_over_all_segmentations():
    scores, follows = np.array([[0.5, -1, 0, 1]] * 3), np.zeros((5, 4))
    _, p = personal_data.marginals(3, [(0, 1), (1, 2), (0, 2)], scores, follows)
    weight = np.exp(scores[0]).sum()
    total = 1 + weight + weight + weight * weight + weight  # none, either short one, both, the long one
    assert np.allclose(p.sum(axis=(1, 2)), [(weight + weight**2) / total, (weight + weight**2) / total, weight / total])


def test_personal_data_in_looser_forms(spark):
    # Numbers and addresses are made up for the test.
    texts = [f"{prose(i, 6)} +1 ({200 + i}) 555-{1000 + i} {prose(i, 5)} a{i}@mail{i}.example.com. {prose(i, 4)} 10.0.{i % 200}.7 x" for i in range(120)]
    model = personal_data.fit_from(table(spark, texts))
    got = personal_data.find_personal_data(table(spark, ["call 1 (555) 234-1234 now", "é +1 (555) 234-1234.", *ODD]), model).collect()
    spans = [[(s["kind"], r["text"][s["start"] : s["end"]], s["base"]) for s in r["found"]] for r in got]
    assert spans[0] == [("phone", "1 (555) 234-1234", False)]
    assert spans[1] == [("phone", "+1 (555) 234-1234", True)]
    assert all(s == [] for s in spans[2:])
