"""Personal data by a semi-Markov conditional random field over whole candidate spans.

Well-formed e-mail addresses, IP addresses, card numbers (Luhn) and international phone
numbers always count. They also teach the field what such data looks like: it scores whole
segments - grouping of digits, separators, check sums, neighbouring characters - and the
transitions between them, and a dynamic programme over segments of at most
``MAX_ENTITY`` characters picks boundaries and types together. It thus adds data in forms that
the strict patterns miss, such as a phone number without its plus sign or an address with
"(at)". Added spans never overlap the well-formed ones.

Null and empty texts have no spans.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value
from feedforge.llm.bytetext import blocks, byte_class, lower_ascii
from feedforge.llm.common import hashed_share, read_documents, with_struct

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
MAX_ENTITY = 64
FEATURES = 1 << 10
SPANS = "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"


def luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return sum(own[0::2]) % 10 == sum(d // 5 + 2 * d % 10 for d in own[1::2]) % 10 * 9 % 10 if own else False


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of well-formed data, leftmost and without overlaps within a kind; linear in the text."""
    out, last = [], 0
    for at in re.finditer("@", text):
        # The address starts where the run of allowed characters before the sign does.
        start = at.start()
        while start > last and re.match(r"[A-Za-z0-9._%+-]", text[start - 1]):
            start -= 1
        domain = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+").match(text, at.start())
        if start < at.start() and domain:
            last = domain.end()
            out.append((0, start, last))
    for m in re.finditer(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append((1, *m.span()))
    for m in re.finditer(r"[0-9](?:[ -]?[0-9])++", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may be data: neighbouring digit groups, and names around a spelled-out "at"."""
    out, groups = [], []

    def grouped() -> None:
        for i in range(len(groups)):
            digits = 0
            for j in range(i, min(i + 8, len(groups))):
                digits += groups[j][1] - groups[j][0]
                start, end = groups[i][0], groups[j][1]
                start -= start > 0 and text[start - 1] == "(" and ")" in text[start:end]
                if 8 <= digits <= 19 and end - start <= MAX_ENTITY:
                    out.append((start, end))

    for m in re.finditer(r"[0-9]++", text):
        if groups and not re.fullmatch(r"[ ().-]{1,3}", text[groups[-1][1] : m.start()]):
            grouped()
            groups = []
        groups.append(m.span())
    grouped()
    for m in re.finditer(r"(?i) ?[\[({] ?at ?[\])}] ?", text):
        name = re.search(r"[A-Za-z0-9._%+-]+$", text[max(0, m.start() - MAX_ENTITY // 2) : m.start()])
        domain = re.compile(r"(?i)[a-z0-9-]{1,30}(?: ?(?:\.|[\[({] ?dot ?[\])}]) ?[a-z0-9-]{1,30}){1,3}").match(text, m.end())
        if name and domain:
            out.append((m.start() - len(name[0]), domain.end()))
    return out


def span_features(text: str, start: int, end: int) -> list[int]:
    """Hashed features of a whole span; the plus sign is left out, so that it is not needed."""
    own = text[start:end].lstrip("+")
    groups = re.findall("[0-9]+", own)
    digits = "".join(groups)
    before, after = text[max(0, start - 1) : start].lstrip("+"), text[end : end + 1]
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", lambda m: str(min(len(m[0]), 9)), own)) if len(own) <= 24 else "long"
    spelled = bool(re.search(r"(?i)@|[\[({] ?at ?[\])}]", own))
    facts = [
        "any",
        f"shape {'mail' if spelled else shape}",
        f"digits {min(len(digits), 20)} {spelled}",
        f"signs {''.join(sorted(set(re.sub('[A-Za-z0-9]', '', own))))} {spelled}",
        f"luhn {len(digits) >= 16 and luhn(digits)}",
        f"bytes {len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)}",
        f"inside {before.isalnum()} {after.isalnum()}",
        f"letters {any(c.isalpha() for c in own)}",
    ]
    return [zlib.crc32(f.encode()) % FEATURES for f in facts]


@dataclass
class SpanField:
    """Weights of span features by kind, and of a kind following another (the last row: none before)."""

    spans: np.ndarray = field(default_factory=lambda: np.zeros((len(KINDS), FEATURES)))
    follows: np.ndarray = field(default_factory=lambda: np.zeros((len(KINDS) + 1, len(KINDS))))


def lattice(segments: list[tuple[int, int]]) -> tuple[int, list[tuple[int, int]]]:
    """Number of distinct boundaries, and each segment as a pair of boundary numbers."""
    cuts = sorted({p for s in segments for p in s})
    number = {p: i for i, p in enumerate(cuts)}
    return len(cuts), [(number[a], number[b]) for a, b in segments]


def marginals(size: int, edges: list[tuple[int, int]], scores: np.ndarray, follows: np.ndarray) -> tuple[float, np.ndarray]:
    """log Z, and the probability of each (segment, kind before, kind) over all segmentations."""
    none = len(KINDS)
    ahead = np.full((size, none + 1), -np.inf)
    ahead[0, none] = 0
    back = np.zeros((size, none + 1))
    step = follows[None] + scores[:, None, :]  # segment, kind before, kind
    for i in range(1, size):
        ahead[i] = ahead[i - 1]
        for e, (a, b) in enumerate(edges):
            if b == i:
                ahead[i, :none] = np.logaddexp(ahead[i, :none], np.logaddexp.reduce(ahead[a][:, None] + step[e], axis=0))
    for i in range(size - 2, -1, -1):
        back[i] = back[i + 1]
        for e, (a, b) in enumerate(edges):
            if a == i:
                back[i] = np.logaddexp(back[i], np.logaddexp.reduce(step[e] + back[b][None, :none], axis=1))
    total = np.logaddexp.reduce(ahead[-1])
    p = [np.exp(ahead[a][:, None] + step[e] + back[b][None, :none] - total) for e, (a, b) in enumerate(edges)]
    return float(total), np.array(p)


def best_segments(size: int, edges: list[tuple[int, int]], scores: np.ndarray, follows: np.ndarray) -> list[tuple[int, int]]:
    """(segment number, kind) of the best segmentation."""
    none = len(KINDS)
    value = np.full((size, none + 1), -np.inf)
    value[0, none] = 0
    came: dict[tuple[int, int], tuple[int, int, int]] = {}
    ending: dict[int, list[int]] = {}
    for e, (_, b) in enumerate(edges):
        ending.setdefault(b, []).append(e)
    for i in range(1, size):
        value[i] = value[i - 1]
        for k in range(none + 1):
            if (i - 1, k) in came:
                came[i, k] = came[i - 1, k]
        for e in ending.get(i, ()):
            a = edges[e][0]
            total = value[a][:, None] + follows + scores[e][None]
            for k in range(none):
                before = int(total[:, k].argmax())
                if total[before, k] > value[i, k]:
                    value[i, k] = total[before, k]
                    came[i, k] = (e, before, a)
    at, kind, out = size - 1, int(value[-1].argmax()), []
    while (at, kind) in came:
        e, before, a = came[at, kind]
        out.append((e, kind))
        at, kind = a, before
    return out[::-1]


def fit_field(texts: list[str], epochs: int = 6, rate: float = 0.3) -> SpanField:
    """Maximise the likelihood of the well-formed spans among all candidates, by gradient steps per text."""
    model, lessons = SpanField(), []
    for text in texts:
        gold: dict[tuple[int, int], int] = {}
        for kind, a, b in sorted(well_formed(text), key=lambda s: s[1]):
            if b - a <= MAX_ENTITY and all(b <= x or y <= a for x, y in gold):
                gold[a, b] = kind
        taught = {(a + (text[a] == "+"), b) for a, b in gold}
        segments = sorted({*gold, *(c for c in candidates(text) if c not in taught)})
        if segments:
            lessons.append(([span_features(text, a, b) for a, b in segments], *lattice(segments), [gold.get(s) for s in segments]))
    rng = np.random.default_rng(3)
    for _ in range(epochs):
        for i in rng.permutation(len(lessons)):
            features, size, edges, kinds = lessons[i]
            scores = np.array([model.spans[:, f].sum(axis=1) for f in features])
            off = -marginals(size, edges, scores, model.follows)[1]
            before = len(KINDS)
            for e, kind in enumerate(kinds):
                if kind is not None:
                    off[e, before, kind] += 1
                    before = kind
            for f, d in zip(features, off.sum(axis=1), strict=True):
                model.spans[:, f] += rate * d[:, None] / len(f)
            model.follows += 0.1 * rate * off.sum(axis=0)
    return model


def find_spans(text: str, model: SpanField) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, well-formed) of all data in a text, by kind and start."""
    base = well_formed(text)
    taken = sorted((a, b) for _, a, b in base)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else []
    free = []
    for a, b in sorted(set(candidates(text))):
        i = int(np.searchsorted(starts, b)) - 1
        if i < 0 or reach[i] <= a:
            free.append((a, b))
    out = [(kind, a, b, True) for kind, a, b in base]
    if free:
        scores = np.array([model.spans[:, span_features(text, a, b)].sum(axis=1) for a, b in free])
        for e, kind in best_segments(*lattice(free), scores, model.follows):
            out.append((kind, *free[e], False))
    return sorted(out)


def texts_with_signs(texts) -> np.ndarray:
    """Row numbers of the texts that can hold data: an at sign, "(at", or at least four digits."""
    rows = []
    for block in blocks(texts):
        data = lower_ascii(block.data)
        digits = np.add.reduceat(byte_class("0123456789", high=False)[data].astype(np.int32), block.starts)
        signs = data == 64
        spelled = (data[:-1] == 97) & (data[1:] == 116)
        opened = byte_class("[({", high=False)[data]
        signs[1:-1] |= spelled[1:] & (opened[:-2] | np.concatenate([[False], opened[:-3] & (data[1:-2] == 32)]))
        rows.append(block.first + np.flatnonzero((digits >= 4) | np.logical_or.reduceat(signs, block.starts)))
    return np.concatenate(rows) if rows else np.zeros(0, np.int64)


def personal_data(text: Column, model: SpanField) -> Column:
    """The personal data of each text as an array of (kind, start, end, base), in code points."""

    def run(texts):
        import pyarrow as pa

        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in texts_with_signs(texts).tolist():
            found[i] = [{"kind": KINDS[k], "start": a, "end": b, "base": base} for k, a, b, base in find_spans(texts[i].as_py(), model)]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
        return pa.array(found, pa.list_(kind))

    return F.arrow_udf(run, SPANS).asNondeterministic()(text)


def fit_from(docs: DataFrame, sample_rows: int = 1500) -> SpanField:
    """Train on about ``sample_rows`` of the documents that hold digits and a sign of personal data."""
    held = docs.filter(F.rlike("text", F.lit(r"@|\+[0-9]|[0-9]{7}|[0-9]\.[0-9]"))).select("doc_id", "text")
    share = sample_rows / max(held.count(), 1)
    around = F.regexp_extract_all("text", F.lit(r"(?s).{0,40}(?:@|[0-9]{3}).{0,60}"), F.lit(0))
    # Only the surroundings of such signs travel to the driver, at most 100 for each text.
    rows = held.filter(hashed_share(F.col("doc_id"), 11) < share).select(F.slice(around, 1, 100).alias("parts")).collect()
    return fit_field([part for r in rows for part in r["parts"]])


def find_personal_data(docs: DataFrame, model: SpanField) -> DataFrame:
    """Add ``found`` (see ``personal_data``) to rows with a ``text`` column; a same-named column is replaced."""
    return with_struct(docs, F.struct(personal_data(F.col("text"), model).alias("found")), {"found": "found"})


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    docs = read_documents(spark, root).select("doc_id", "text")
    found = find_personal_data(docs, fit_from(docs))
    base = F.filter("found", lambda s: s["base"])
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))
