"""Toxic passages as maximum-scoring segments of token log-odds.

Every word scores the log-odds of standing in a toxic rather than a clean document. The
odds come from document counts with Dirichlet priors that nest: a word's prior is what its
longer prefix showed, that prefix's prior is what its shorter one showed, down to the share
of toxic documents; unseen inflections of a toxic stem thus score high and rare words near
zero. Counts live in a fixed number of hash buckets, so the model's size does not depend on
the vocabulary.

One linear scan (Ruzzo and Tompa, 1999) finds all maximal-scoring segments of a text. The
best segment of a clean text of n words follows an extreme-value (Gumbel) distribution
whose location grows with log n; segments are measured against it, and the significant
ones add up to the document's evidence, which a logistic curve turns into a probability.

Null and empty texts, and texts without a positive word, have no segment: they get the
probability of no evidence.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value
from feedforge.llm.bytetext import ALPHANUMERIC, Block, SpanHasher, blocks, byte_class, lower_ascii, spans
from feedforge.llm.common import balanced_sample, hashed_share, read_documents, with_struct

ship_by_value(__name__)

PREFIX_BYTES = (4, 6, 8, 64)
BUCKET_BITS = 17


@dataclass
class ToxicityModel:
    toxic: np.ndarray  # per prefix length and bucket: toxic documents that hold it
    seen: np.ndarray  # the same for all documents
    base: float  # share of toxic (document, word) pairs
    prior: float  # documents that a prior is worth
    drift: float  # taken from every word's log-odds, so that clean text scores below zero
    location: float = 0.0  # the clean texts' Gumbel distribution: location = this + scale * log n
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


def word_buckets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of a block's words, and their buckets by prefix length.

    A word no longer than the next shorter prefix has bucket -1: it has nothing to add there.
    """
    data = lower_ascii(block.data)
    starts, ends = spans(byte_class(ALPHANUMERIC)[data])
    hashed, out = SpanHasher(data), np.empty((len(PREFIX_BYTES), len(starts)), np.int64)
    shorter = 0
    for level, length in enumerate(PREFIX_BYTES):
        h = hashed(starts, np.minimum(ends, starts + length)) >> np.uint64(64 - BUCKET_BITS)
        out[level] = np.where(ends - starts > shorter, h.astype(np.int64), -1)
        shorter = length
    return starts, ends, out


def count_documents(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(toxic, all) documents by prefix length and bucket, over every row of (text, toxic)."""
    size = 1 << BUCKET_BITS

    def run(batches):
        import pyarrow as pa

        counts = np.zeros((2, len(PREFIX_BYTES), size), np.int64)
        for batch in batches:
            label = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), np.int64)
            for block in blocks(batch.column(0)):
                starts, _, buckets = word_buckets(block)
                text = block.text_of(starts)
                for level, own in enumerate(buckets):
                    held = own >= 0
                    pairs = np.unique(text[held] << BUCKET_BITS | own[held])
                    at = pairs & (size - 1)
                    toxic = label[block.first + (pairs >> BUCKET_BITS)]
                    counts[0, level] += np.bincount(at[toxic > 0], minlength=size)
                    counts[1, level] += np.bincount(at, minlength=size)
        counts = counts.reshape(2, -1)
        at = np.flatnonzero(counts[1])
        yield pa.record_batch([pa.array(at), pa.array(counts[0][at]), pa.array(counts[1][at])], ["at", "toxic", "seen"])

    rows = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "at long, toxic long, seen long")
    table = rows.groupBy("at").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")).toArrow()
    out = np.zeros((2, len(PREFIX_BYTES) * size), np.float32)
    for k, name in enumerate(("toxic", "seen")):
        out[k, table["at"].to_numpy()] = table[name].to_numpy()
    return out[0].reshape(len(PREFIX_BYTES), -1), out[1].reshape(len(PREFIX_BYTES), -1)


def word_scores(buckets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Log-odds of every word under the nested priors, less the drift."""
    share = np.full(buckets.shape[1], model.base, np.float32)
    for level, own in enumerate(buckets):
        toxic, seen = model.toxic[level][own], model.seen[level][own]
        share = np.where(own >= 0, (toxic + model.prior * share) / (seen + model.prior), share)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share)) - np.log(model.base / (1 - model.base)) - model.drift


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last + 1, score) of a sequence, in linear time."""
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum up to its end
    total = 0.0
    for i, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        start, left = i, before
        while True:
            j = len(found) - 1
            passed = []
            while j >= 0 and found[j][2] >= left:
                passed.append(j)
                j -= 1
            if j < 0 or found[j][3] >= total:
                # Nothing to the left starts lower, or what does already ends as high.
                found.append((start, i + 1, left, total))
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, right - left) for a, b, left, right in found]


def text_segments(texts, model: ToxicityModel):
    """Per text of an Arrow column: (number of words, [(first byte, end byte, score)])."""
    for block in blocks(texts):
        starts, ends, buckets = word_buckets(block)
        scores = word_scores(buckets, model)
        bounds = np.searchsorted(starts, np.append(block.starts, len(block.data)))
        high = scores > 0
        # A run of words that score below zero acts as one: only positive words and the sums
        # between them enter the scan.
        sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
        at = np.flatnonzero(high)
        cuts = np.searchsorted(at, bounds)
        for i in range(len(block.starts)):
            own = at[cuts[i] : cuts[i + 1]]
            if not len(own):
                yield int(bounds[i + 1] - bounds[i]), []
                continue
            items = np.empty(2 * len(own) - 1)
            items[0::2] = scores[own]
            items[1::2] = sums[own[1:]] - sums[own[:-1] + 1]
            yield int(bounds[i + 1] - bounds[i]), [
                (int(starts[own[a // 2]] - block.starts[i]), int(ends[own[(b - 1) // 2]] - block.starts[i]), s)
                for a, b, s in maximal_segments(items.tolist())
            ]


def evidence(words: int, segments: list[tuple[int, int, float]], model: ToxicityModel) -> float:
    """Sum of how far the segments stand above a clean text's best one, in Gumbel scales."""
    floor = model.location + model.scale * np.log(max(words, 1))
    return float(sum(max(0.0, s - floor) for *_, s in segments) / model.scale)


def probability(x: float, model: ToxicityModel) -> float:
    return float(1 / (1 + np.exp(-(model.offset + model.slope * np.log1p(x)))))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct (score, passages): the probability, and each significant passage's UTF-8 byte span and score."""

    def run(texts):
        import pyarrow as pa

        scores, passages = [], []
        for words, segments in text_segments(texts, model):
            floor = model.location + model.scale * np.log(max(words, 1))
            scores.append(probability(evidence(words, segments, model), model))
            passages.append([{"start": a, "end": b, "score": s} for a, b, s in segments if s > floor])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, kind)], names=["score", "passages"])

    kind = "score double, passages array<struct<start: bigint, end: bigint, score: double>>"
    return F.arrow_udf(run, kind).asNondeterministic()(text)


def fit_toxicity(
    labelled: DataFrame,
    calibration_rows: int = 4000,
    prior: float = 10.0,
    drift: float = 1.5,
    label_counts: dict[int, int] | None = None,
) -> ToxicityModel:
    """Learn from all rows of (doc_id, text, toxic) whose label is not null.

    ``label_counts`` tells how common the labels are where ``labelled`` is a sample that is not.

    Words are counted over four fifths of the documents. The other fifth, of which at most about
    ``calibration_rows`` of each label are scored, fits the Gumbel distribution and the curve.
    """
    labelled = labelled.filter(F.col("toxic").isNotNull()).select("doc_id", "text", "toxic")
    share = hashed_share(F.col("doc_id"), seed=3)
    toxic, seen = count_documents(labelled.filter(share >= 0.2))
    base = min(max(float(toxic[0].sum() / max(seen[0].sum(), 1)), 1e-3), 0.5)
    model = ToxicityModel(toxic, seen, base, prior, drift)

    def run(texts):
        import pyarrow as pa

        made = [(n, [s for *_, s in segments]) for n, segments in text_segments(texts, model)]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in made], pa.int64()), pa.array([s for _, s in made], pa.list_(pa.float64()))], names=["n", "s"]
        )

    kept = labelled.filter(share < 0.2)
    sizes = label_counts or {r["toxic"]: r["count"] for r in kept.groupBy("toxic").count().collect()}
    made = F.arrow_udf(run, "n long, s array<double>")(F.col("text"))
    rows = balanced_sample(kept, "toxic", "doc_id", calibration_rows, seed=5).select("toxic", made.alias("m")).collect()
    if len({r["toxic"] for r in rows}) < 2:
        return model
    y = np.array([r["toxic"] for r in rows], float)
    n = np.array([max(r["m"]["n"], 1) for r in rows], float)
    best = np.array([max(r["m"]["s"], default=0.0) for r in rows])
    # Moments of the clean texts' best segment, less the growth with log n.
    clean = y == 0
    scale = max(float(np.std(best[clean]) * np.sqrt(6) / np.pi), 0.1)
    for _ in range(20):
        scale = max(float(np.std(best[clean] - scale * np.log(n[clean])) * np.sqrt(6) / np.pi), 0.1) * 0.5 + scale * 0.5
    location = float(np.mean(best[clean] - scale * np.log(n[clean])) - 0.5772 * scale)
    model = replace(model, location=location, scale=scale)
    x = np.log1p([evidence(r["m"]["n"], [(0, 0, s) for s in r["m"]["s"]], model) for r in rows])
    # Logistic regression by Newton's method; weights give both labels their true shares.
    weight = np.where(clean, sizes[0] / max(clean.sum(), 1), sizes[1] / max((~clean).sum(), 1))
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    weight = weight / weight.sum() * len(weight)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (weight * (y - p)) - 0.1 * beta
        beta = beta + np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return replace(model, offset=float(beta[0]), slope=max(float(beta[1]), 0.01))


def score_toxicity(df: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add score, predicted and toxic passages to rows with a ``text`` column (same-named columns are replaced)."""
    made = with_struct(df, toxicity(F.col("text"), model), {"score": "score", "passages": "passages"})
    return made.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str, rows_per_label: int = 20_000) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training.

    The model learns from about ``rows_per_label`` documents of each label. That bounds the sample's
    ids, which go to the documents, so that no text is shuffled.
    """
    docs = read_documents(spark, root).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    labels = labels.filter(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    sample = balanced_sample(labels, "toxic", "doc_id", rows_per_label, seed=9)
    model = fit_toxicity(docs.join(F.broadcast(sample), "doc_id"), label_counts=counts)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
