"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of the embeddings of its words' byte 3-grams and 4-grams (word
boundaries included), hashed to a fixed number of rows; a linear softmax over that average
gives the languages' probabilities. The model is trained by stochastic gradient descent on
a bounded sample of labelled rows, and a temperature fitted on rows kept out of training
makes its probabilities mean what they say: a text whose best language is less likely than
``min_confidence`` is rejected.

A null text, and one without a letter, has no language: ``und``, score 0, rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value
from feedforge.llm.bytetext import ALPHANUMERIC, Block, blocks, byte_class, lower_ascii
from feedforge.llm.common import balanced_sample, read_documents, with_struct

ship_by_value(__name__)

UNKNOWN = "und"
BUCKETS = 1 << 14


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # (BUCKETS, languages): each subword's embedding times the softmax weights
    bias: np.ndarray
    temperature: float = 1.0


def subword_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all subwords of a block, and where each text's subwords start.

    Every text has at least one entry: bucket 0 stands for a gap and weighs nothing.
    """
    letters = byte_class(ALPHANUMERIC[10:])
    data = np.where(letters[block.data], lower_ascii(block.data), np.uint8(32))
    data = np.concatenate([data, np.full(3, 32, np.uint8)])
    n = len(block.data)
    solid = data != 32
    three = data[:n].astype(np.uint32) | data[1 : n + 1].astype(np.uint32) << 8 | data[2 : n + 2].astype(np.uint32) << 16
    four = three | data[3 : n + 3].astype(np.uint32) << 24
    inner = solid[1 : n + 1]
    out = np.zeros((n, 2), np.int32)
    for column, grams, valid in ((0, three, inner), (1, four, inner & solid[2 : n + 2])):
        out[:, column] = np.where(valid, (grams * np.uint32(2654435769)) >> np.uint32(18), 0)
    return out.reshape(-1), block.starts * 2


def has_letter(texts, rows: np.ndarray) -> np.ndarray:
    return np.array([any(map(str.isalpha, texts[int(i)].as_py() or "")) for i in rows], bool)


def logits(texts, model: LanguageModel) -> np.ndarray:
    """Log-odds of each language for every text; rows without subwords are all bias."""
    out = np.zeros((len(texts), len(model.languages)), np.float32)
    for block in blocks(texts):
        buckets, starts = subword_buckets(block)
        rows = slice(block.first, block.first + len(block.starts))
        counts = np.maximum(np.add.reduceat((buckets > 0).astype(np.int32), starts), 1)
        for k in range(len(model.languages)):
            column = np.ascontiguousarray(model.table[:, k])
            out[rows, k] = np.add.reduceat(column[buckets], starts) / counts
    return out + model.bias


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def predict(texts, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(language number or -1, calibrated probability) for every text of an Arrow column."""
    p = softmax(logits(texts, model) / model.temperature)
    best, score = p.argmax(axis=1), p.max(axis=1)
    plain = byte_class(ALPHANUMERIC[10:], high=False)
    bare = np.ones(len(texts), bool)
    for block in blocks(texts):
        bare[block.first : block.first + len(block.starts)] = ~np.logical_or.reduceat(plain[block.data], block.starts)
    rows = np.flatnonzero(bare)
    none = rows[~has_letter(texts, rows)]
    best[none], score[none] = -1, 0
    return best, score


def identified(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of each text."""

    def run(texts):
        import pyarrow as pa

        best, score = predict(texts, model)
        names = pa.array([*model.languages, UNKNOWN])
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.where(best < 0, len(model.languages), best))), pa.array(score.astype(np.float64))],
            names=["lang", "score"],
        )

    return F.arrow_udf(run, "lang string, score double").asNondeterministic()(text)


def sampled_features(rows: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], list[str]]:
    """Bucket numbers, their shares and the label of each sampled row, computed by tasks."""

    def run(texts):
        import pyarrow as pa

        ids, shares = [], []
        for block in blocks(texts):
            buckets, starts = subword_buckets(block)
            for a, b in zip(starts, [*starts[1:], len(buckets)], strict=True):
                own, counts = np.unique(buckets[a:b], return_counts=True)
                own, counts = own[own > 0], counts[own > 0]
                ids.append(own)
                shares.append((counts / max(counts.sum(), 1)).astype(np.float32))
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["ids", "shares"]
        )

    made = F.arrow_udf(run, "ids array<int>, shares array<float>")(F.col("text"))
    table = rows.select(made.alias("f"), "lang").select("f.ids", "f.shares", "lang").toArrow().combine_chunks()
    column = lambda name: [x.values.to_numpy() for x in table[name]]
    return column("ids"), column("shares"), table["lang"].to_pylist()


def fit_languages(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    dim: int = 16,
    epochs: int = 12,
    rate: float = 20.0,
    batch: int = 32,
) -> LanguageModel:
    """Train on about ``rows_per_language`` rows of each language of (doc_id, text, lang).

    Every fifth sampled row is kept for the temperature. Without labelled rows the model
    knows no language and every text is ``und``.
    """
    sample = balanced_sample(labelled.select("doc_id", "text", "lang"), "lang", "doc_id", rows_per_language)
    ids, shares, labels = sampled_features(sample)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    kept, train = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 5 else order
    embeddings = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dim, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for i, r in enumerate(rows):
            x[i, ids[r]] = shares[r]
        return x

    steps, step = epochs * -(-len(train) // batch), 0
    for _ in range(epochs):
        rng.shuffle(train)
        for at in range(0, len(train), batch):
            rows = train[at : at + batch]
            x = dense(rows)
            hidden = x @ embeddings
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= (1 - step / steps) / len(rows)
            step += 1
            used = np.flatnonzero(x.any(axis=0))
            down = rate * (x[:, used].T @ (error @ weights.T))
            weights -= hidden.T @ error
            bias -= 0.1 * error.sum(axis=0)
            embeddings[used] -= down
    table = embeddings @ weights
    table[0] = 0
    raw = np.concatenate([dense(kept[i : i + 256]) @ table for i in range(0, len(kept), 256)]) + bias
    loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(kept)), y[kept]] + 1e-9).mean()
    return LanguageModel(languages, table, bias, float(min(np.geomspace(0.25, 8, 26), key=loss)))


def identify_languages(df: DataFrame, model: LanguageModel, min_confidence: float = 0.5) -> DataFrame:
    """Add lang_pred, score and rejected to rows with a ``text`` column (same-named columns are replaced)."""
    made = with_struct(df, identified(F.col("text"), model), {"lang": "lang_pred", "score": "score"})
    return made.withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_confidence))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out of training."""
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
