"""SimHash fingerprints of documents and a search within a Hamming radius, in Spark's own functions.

Terms are pairs of neighbouring words, weighted by their length: rare words are long and common
ones short. Each term's 64-bit hash votes with its weight for or against every bit. The votes
are plain sums: a long holds the sums of two bits, and one aggregate per document adds them up.

The search cuts fingerprints into blocks. Two fingerprints within r bits agree on all but r
blocks, so tables keyed by each choice of the other blocks bring all near ones together.

A text without a word (null, empty) has fingerprint zero. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm.common import read_documents
from feedforge.session import ensure_checkpoint_dir

WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]++"
GAP = r"[\x00-/:-@\[-`{-\x7F]++"
PAIR = f"(?=({WORD}(?:{GAP}{WORD})?)){WORD}"
LANES = 32
BOTH = 0x0000000100000001


def voted_fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and the fingerprint ``fp`` of each row's text; rows of equal keys count as one text."""
    terms = texts.select(*keys, F.explode_outer(F.regexp_extract_all(F.lower(text), F.lit(PAIR), F.lit(1))).alias("term"))
    votes = terms.select(*keys, F.xxhash64("term").alias("h"), F.coalesce(F.length("term"), F.lit(0)).cast("long").alias("w"))
    lane = lambda k: F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(BOTH)) * F.col("w")).alias(f"v{k}")
    summed = votes.groupBy(*keys).agg(F.sum("w").alias("w"), *map(lane, range(LANES)))

    def bit(k: int) -> Column:
        votes_for = F.col(f"v{k % LANES}").bitwiseAND(F.lit(0xFFFFFFFF)) if k < LANES else F.shiftrightunsigned(f"v{k % LANES}", 32)
        return F.when(votes_for * 2 > F.col("w"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0)).cast("long")

    return summed.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(64))).alias("fp"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def near_counts(fingerprints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """(fp, n_near) for each distinct fingerprint of ``queries``: the rows of ``fingerprints`` within ``radius`` bits."""
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    tables = [sum(chosen) for chosen in combinations(masks, blocks - radius)]
    signed = [F.lit(int(np.uint64(m).astype(np.int64))) for m in tables]
    tabled = lambda df: df.select("*", F.posexplode(F.array(*signed)).alias("table", "mask")).withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
    held = tabled(fingerprints.groupBy("fp").agg(F.count("*").alias("n")))
    asked = tabled(queries.select("fp").distinct()).select(F.col("fp").alias("query"), "table", "key")
    differ = F.col("fp").bitwiseXOR(F.col("query"))
    # A pair that several tables bring together counts in the first of them.
    first = F.array_position(F.transform(F.array(*signed), lambda m: differ.bitwiseAND(m)), F.lit(0)) == F.col("table") + 1
    met = held.join(asked, ["table", "key"]).filter((F.bit_count(differ) <= radius) & first)
    return met.groupBy(F.col("query").alias("fp")).agg(F.sum("n").alias("n_near"))


def in_slices(docs: DataFrame, slices: int) -> DataFrame:
    """``docs`` in about equal ranges of doc_id (column ``slice``), each with a copy (``guest``) of the row after it.

    The last range's guest is the first row of all. At most ``slices`` row keys pass through the driver.
    """
    inner = docs.approxQuantile("doc_id", [i / slices for i in range(1, slices)], 0.25 / slices) if slices > 1 else []
    bounds = [-float("inf"), *sorted({0.0, *inner}), float("inf")]
    cut = Bucketizer(splits=bounds, inputCol="doc_id", outputCol="slice", handleInvalid="keep")
    own = cut.transform(docs).withColumn("guest", F.lit(False))
    heads = sorted((r["slice"], r["head"]) for r in own.groupBy("slice").agg(F.min("doc_id").alias("head")).collect())
    if not heads:
        return own
    after = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    after = docs.sparkSession.createDataFrame(after, f"doc_id {kind}, slice double")
    guests = docs.join(F.broadcast(after), "doc_id").select(*docs.columns, "slice", F.lit(True).alias("guest"))
    return own.unionByName(guests)


def fingerprint_with_edits(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """Fingerprint every row of (doc_id, text), and its text with the last quarter taken from the next document."""
    slices = slices or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("slice").orderBy("guest", "doc_id", "text")
    size, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next", F.lit(1), quarter))
    rows = in_slices(docs, slices).select("*", F.lead("text", 1, "").over(order).alias("next"), F.row_number().over(order).alias("place"))
    rows = rows.select("slice", "place", "guest", "doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    # All that follows stays within a slice: the texts are shuffled once.
    keys = ["slice", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    both = F.array(F.struct(F.lit(0).alias("which"), F.col("text")), F.struct(F.lit(1).alias("which"), F.col("edited").alias("text")))
    texts = rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(*keys, F.explode(both).alias("t")).select(*keys, "t.which", "t.text")
    marks = voted_fingerprints(texts, [*keys, "which"], "text")
    of = lambda which: F.max(F.when(F.col("which") == which, F.col("fp")))
    pairs = marks.groupBy(*keys).agg(of(0).alias("fp"), of(1).alias("edited_fp"))
    along = Window.partitionBy("slice").orderBy("place")
    return pairs.withColumn("next_fp", F.lead("fp").over(along)).filter(~F.col("guest")).drop("slice", "place", "guest")


def document_fingerprints(spark: SparkSession, root: str, search_every: int = 50) -> DataFrame:
    """Fingerprints of all documents and their edited texts.

    For doc_ids divisible by ``search_every``, ``n_near`` counts the documents within 3 bits, itself included.
    """
    ensure_checkpoint_dir(spark)
    marked = fingerprint_with_edits(read_documents(spark, root)).checkpoint()
    asked = F.col("doc_id") % search_every == 0
    near = near_counts(marked.select("fp"), marked.filter(asked).select("fp"))
    found = marked.join(near, "fp", "left")
    hexed = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hexed("fp").alias("fingerprint"),
        hexed("edited_fp").alias("edited_fingerprint"),
        likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        likeness(F.col("fp"), F.col("next_fp")).alias("near_next"),
        F.when(asked, F.col("n_near")).alias("n_near"),
    )
